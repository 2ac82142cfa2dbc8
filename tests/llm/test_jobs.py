"""Test the jobs and the pipeline on the sample corpus and on empty input."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthledger.llm import jobs
from hearthledger.llm.jobs import JOBS
from hearthledger.llm.sql import CONTAMINATION_REPORT, IMPORTANCE_SAMPLE
from hearthledger.llm.staging import stage
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_doc_id
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)


def write_tables(folder, **rows):
    for name, columns in jobs.TABLES.items():
        pq.write_table(
            create_arrow_table(columns, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_all_jobs(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(JOBS, pool.map(lambda job: job(spark, str(folder)).toArrow(), JOBS))
        )


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(folder / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_all_jobs(spark, folder)


def index_by_doc_id(table, *columns):
    return {
        row["doc_id"]: tuple(row[column] for column in columns)
        for row in table.to_pylist()
    }


def test_jobs_return_one_row_per_document_or_page(results, texts, folder):
    page_ids = pq.read_table(folder / "pages.parquet")["page_id"].to_pylist()
    for job in results.keys() - {jobs.training_triples}:
        expected = page_ids if job in (jobs.url_verdicts, jobs.page_texts) else texts
        assert sorted(results[job][0].to_pylist()) == sorted(expected)


def test_empty_input_returns_no_rows_and_same_column_types(spark, results, tmp_path):
    for job, table in run_all_jobs(spark, write_tables(tmp_path)).items():
        assert (len(table), table.schema.types) == (0, results[job].schema.types)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_license_report_counts_common_license_names(results, texts):
    licenses = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    for row in results[jobs.license_report].to_pylist():
        text = texts[row["doc_id"]]
        positions = {
            licenses[name]: brute_force.find_phrase_positions(text, name)
            for name in licenses
        }
        starts = sorted(sum(positions.values(), []))
        labels = sorted(label for label in positions if positions[label])
        assert (row["n_base"], row["base_labels"]) == (len(starts), ",".join(labels))
        assert [row["first_word"], row["last_word"]] == (
            starts[:1] + starts[-1:] or [None, None]
        )
        assert set(labels) <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"])


@pytest.mark.parametrize(
    ("job", "statement", "finding"),
    [
        (jobs.contamination_report, CONTAMINATION_REPORT, "contaminated"),
        (jobs.importance_draw, IMPORTANCE_SAMPLE, "rank"),
    ],
    ids=["contamination", "importance"],
)
def test_report_matches_reference_sql(results, folder, job, statement, finding):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'")
    actual = results[job].to_pylist()
    assert any(row[finding] for row in actual)
    assert_same_rows(map(dict.values, actual), connection.sql(statement).fetchall())


def test_page_texts_extracts_article_text_blocks(results, folder):
    actual = {row["page_id"]: row for row in results[jobs.page_texts].to_pylist()}
    for page in pq.read_table(folder / "pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.pop("html"))[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert actual[page["page_id"]] == page | {"text": text, "n_chars": len(text)}


def test_triples_have_same_label_positive_and_different_label_negative(results, folder):
    table = pq.read_table(folder / "embeddings.parquet")
    labels = dict(zip(table["vec_id"].to_pylist(), table["label"].to_pylist()))
    triples = results[jobs.training_triples].to_pylist()
    assert triples
    for row in triples:
        assert (
            labels[row["positive_id"]]
            == labels[row["anchor_id"]]
            != labels[row["negative_id"]]
        )
        assert (
            0.8 * row["positive_score"]
            <= row["negative_score"]
            <= row["positive_score"]
        )


@pytest.mark.parametrize(("scale", "recall"), [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_toxicity_classifier_generalizes_to_held_out_documents(
    spark, sample_dir, scale, recall
):
    folder = sample_dir / scale
    scores = jobs.toxicity_scores(spark, str(folder)).toArrow()
    predictions = index_by_doc_id(scores, "held_out", "predicted")
    assert all(
        predictions[n][0] == (zlib.crc32(str(n).encode()) % 3 == 1) for n in predictions
    )
    confusion_matrix = Counter(
        (label["toxic"], predictions[label["doc_id"]][1])
        for label in pq.read_table(folder / "labels.parquet").to_pylist()
        if predictions[label["doc_id"]][0]
    )
    assert confusion_matrix[1, 1] >= recall * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_repeated_bytes_report_hashes_deduplicated_text(results, texts):
    table = results[jobs.repeated_bytes_report]
    assert index_by_doc_id(table, "n_bytes", "n_removed", "n_spans", "kept_sha256") == {
        doc_id: (n_bytes, n_bytes - len(deduped), n_spans, sha256(deduped).hexdigest())
        for doc_id, (n_spans, deduped) in brute_force.remove_duplicate_substrings(
            texts, 50
        ).items()
        for n_bytes in [len(texts[doc_id].encode())]
    }


def test_quality_report_drops_base_failures_and_keeps_good_documents(
    results, texts, folder
):
    actual = index_by_doc_id(results[jobs.quality_report], "base_failed", "kept")
    for doc_id, (base_failed, is_kept) in actual.items():
        n_words, *_, n_repeat_words = brute_force.compute_quality_signals(texts[doc_id])
        assert base_failed == (n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        assert not (base_failed and is_kept)
    labels = pq.read_table(folder / "labels.parquet").to_pylist()
    assert all(
        any(actual[label["doc_id"]]) for label in labels if label["quality"] == 1
    )


def test_near_duplicate_groups_match_brute_force(results, texts):
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text in texts.items()
    }
    components = brute_force.find_connected_components(fingerprints, 2)
    assert index_by_doc_id(
        results[jobs.near_duplicate_groups], "fingerprint", "component_id"
    ) == {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    }


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    generator = TextGenerator(15)
    footer = generator.text(12)
    question = generator.text(15)
    story = generator.words(90)
    cases = {
        "clean": f"{generator.text(80)}\n{footer}",
        "same footer": f"{generator.text(80)}\n{footer}",
        "null": None,
        "spam": "buy now " * 50,
        "story": " ".join(story),
        "copy": " ".join(story),
        "rewrapped": "\n".join(
            " ".join(story[start : start + 30]) for start in (0, 30, 60)
        ),
        "leak": f"{generator.text(40)} {question}",
        "long": generator.text(20_000),
    }
    rows = [
        (n, text, None, None, len(text or ""), "x")
        for n, text in enumerate(cases.values())
    ]
    docs = create_df(spark, jobs.TABLES["documents"] + ", doc string", rows)
    input_dir = write_tables(tmp_path, benchmark=[(1, question)])
    dtypes = docs.dtypes
    dropped = []
    remaining = set(cases)
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, input_dir), name)
        output = {
            list(cases)[n]: row
            for n, row in collect_by_doc_id(docs, "text", "n_chars").items()
        }
        assert docs.dtypes == dtypes
        assert all(len(text) == n_chars for text, n_chars in output.values())
        dropped.append(remaining - output.keys())
        remaining = set(output)
    assert dropped == [{"null", "spam"}, {"copy"}, {"rewrapped"}, {"leak"}]
    assert footer in output["clean"][0] and footer not in output["same footer"][0]

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    n_words = sum(len(text.split()) for text, _ in output.values())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * n_words, abs=0.5
    )


def test_pipeline_handles_duplicate_rows_null_ids_and_existing_epoch_column(
    spark, tmp_path
):
    generator = TextGenerator(16)
    dup_text = generator.text(40)
    null_id_text = generator.text(40)
    rows = [
        (n, text, None, None, None, "x")
        for n, text in [(1, dup_text)] * 2 + [(None, null_id_text)]
    ]
    docs = create_df(
        spark, jobs.TABLES["documents"] + ", epoch string", [*rows, (2, *rows[0][1:])]
    )
    input_dir = write_tables(tmp_path)
    for name, transform in corpus_pipeline.STAGES:
        prev_docs, docs = docs, stage(transform(spark, docs, input_dir), name)
    assert collect_sorted_rows(prev_docs, "doc_id", "epoch") == [
        (None, "x"),
        (1, "x"),
        (1, "x"),
    ]
    assert collect_sorted_rows(
        docs.filter("epoch = 0"), "doc_id", "text"
    ) == collect_sorted_rows(prev_docs, "doc_id", "text")
    assert sum(len(row.text.split()) for row in docs.collect()) == 180
