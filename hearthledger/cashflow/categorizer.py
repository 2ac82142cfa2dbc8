"""Predict a ledger entry's category from its note and amount.

The model is naive Bayes with three kinds of features: note tokens, the full note and an amount
bucket. It is stored as a table with one row per term, trained by aggregation and applied with
joins, so the vocabulary can scale to the payees of all households.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, upper

from hearthledger.cashflow.codes import CATEGORY_NAMES
from hearthledger.cashflow.ledger import (
    filter_actuals,
    preaggregate_with_account,
    with_account,
)
from hearthledger.functions.text import normalize_note
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate
from hearthledger.sources.scratch import materialize

# Signed log2 bucket of the amount, with at most 129 distinct values.
_AMOUNT_BUCKET = "int(sign(amount) * ceil(log2(abs(double(amount)) + 1))) AS size"

# Pseudocount for additive smoothing, distributed across categories according to the prior.
_SMOOTHING = 0.5

# Log odds are stored as fixed-point integers so that their sum does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model: a single-row ``prior`` and per-category log odds by feature value."""

    prior: DataFrame
    by_term: DataFrame
    by_size: DataFrame

    @classmethod
    def fit(cls, entries: DataFrame, accounts: DataFrame) -> "CategoryModel":
        """Train on ledger entries, using each entry's account category as its label."""
        labelled = preaggregate_with_account(
            entries, accounts, ["note", _AMOUNT_BUCKET], n="1L"
        )
        count_exprs = {
            f"n{code}": f"sum(IF(category_code = {code}, n, 0))"
            for code in CATEGORY_NAMES
        }
        counts = materialize(
            aggregate(labelled, ["note", "size"], **count_exprs), "note-counts"
        )
        prior = _sum_counts(counts, []).filter("n > 0")
        prior = prior.selectExpr(
            *(f"n{code} / n AS share{code}" for code in CATEGORY_NAMES)
        )
        by_term = _log_odds(_tokenize_notes(counts), "term", prior)
        return cls(prior, by_term, _log_odds(counts, "size", prior))

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add ``predicted_code`` and ``confidence``; both are null for an empty training set."""
        term_scores = lookup_join(
            _tokenize_notes(entries.select("note").distinct()), self.by_term, ["term"]
        )
        note_scores = aggregate(
            term_scores,
            ["note"],
            **{f"term{code}": f"sum(term{code})" for code in CATEGORY_NAMES},
        )
        # A category absent from the training data has a null log prior, so it is never predicted.
        scores_sql = ", ".join(
            f"struct(ln(prior.share{code}) + (coalesce(term{code}, 0) + coalesce(size{code}, 0))"
            f" / {_FIXED_POINT_SCALE} AS score, {code} AS code)"
            for code in CATEGORY_NAMES
        )
        softmax_denominator = " + ".join(
            f"coalesce(exp(scores[{index}].score - best.score), 0)"
            for index in range(len(CATEGORY_NAMES))
        )
        return (
            lookup_join(
                entries.selectExpr("*", _AMOUNT_BUCKET), note_scores, ["note"], "left"
            )
            .transform(_with_prior, self.prior)
            .join(broadcast(self.by_size), "size", "left")
            .selectExpr(
                *entries.columns,
                f"array({scores_sql}) AS scores",
                "array_max(scores) AS best",
            )
            .selectExpr(
                *entries.columns,
                "IF(best.score IS NULL, NULL, best.code) AS predicted_code",
                f"try_divide(1, {softmax_denominator}) AS confidence",
            )
        )


def predict_category(
    ledger: DataFrame, accounts: DataFrame, split_date: date
) -> DataFrame:
    """Train on actual entries with notes before ``split_date`` and classify those from then on."""
    with_notes = filter_actuals(ledger).filter("note <> ''")
    model = CategoryModel.fit(
        with_notes.filter(f"t_date < DATE'{split_date}'"), accounts
    )
    holdout = with_notes.filter(f"t_date >= DATE'{split_date}'")
    predictions = with_account(model.predict(holdout), accounts)
    return predictions.filter(model.prior.exists()).selectExpr(
        "household_id",
        "entry_id",
        "category_code AS actual_code",
        "predicted_code",
        "confidence",
    )


def _tokenize_notes(rows: DataFrame) -> DataFrame:
    """Explode each note into its distinct tokens, plus the full note if it has multiple tokens."""
    normalized = rows.withColumn("plain", normalize_note(upper("note")))
    term_expr = (
        "explode(array_distinct(array_append(split(plain, ' '), plain))) AS term"
    )
    return normalized.selectExpr(*rows.columns, term_expr)


def _sum_counts(counts: DataFrame, group_keys: list[str]) -> DataFrame:
    sum_exprs = {f"n{code}": f"sum(n{code})" for code in CATEGORY_NAMES}
    return aggregate(counts, group_keys, n=" + ".join(sum_exprs.values()), **sum_exprs)


def _log_odds(counts: DataFrame, feature_col: str, prior: DataFrame) -> DataFrame:
    """Compute smoothed ``ln(P(category | value) / P(category))`` for each feature value."""
    return _with_prior(_sum_counts(counts, [feature_col]), prior).selectExpr(
        feature_col,
        *(
            f"bigint({_FIXED_POINT_SCALE} * ln((try_divide(n{code}, prior.share{code}) + {_SMOOTHING}D)"
            f" / (n + {_SMOOTHING}D))) AS {feature_col}{code}"
            for code in CATEGORY_NAMES
        ),
    )


def _with_prior(rows: DataFrame, prior: DataFrame) -> DataFrame:
    return rows.withColumn("prior", prior.selectExpr("struct(*)").scalar())
