"""Jobs that run each operator on the full corpus in an input directory, with production settings.

The directory holds the ``TABLES`` as ``<table>.parquet``. Every job except triple mining returns
one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from hearthledger.llm import quality
from hearthledger.llm.decontamination import find_contamination
from hearthledger.llm.hard_negatives import mine_hard_negatives
from hearthledger.llm.html_extraction import extract_main_text
from hearthledger.llm.importance import sample_by_weight, compute_importance_weights
from hearthledger.llm.license_templates import COMMON_NAMES, TEMPLATES
from hearthledger.llm.licenses import scan_licenses
from hearthledger.llm.line_dedup import remove_repeated_lines
from hearthledger.llm.mixing import MixConfig, allocate
from hearthledger.llm.passage_dedup import remove_repeated_passages
from hearthledger.llm.simhash import group_near_duplicates
from hearthledger.llm.suffix_dedup import remove_repeated_bytes
from hearthledger.llm.toxicity import score_toxicity, train_toxicity
from hearthledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    listed_verdicts,
    mine_url_rules,
)
from hearthledger.llm.urls import url_path
from hearthledger.operators.joins import lookup_join

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>, label int",
}

MIX_RECIPE = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.7

# Manually curated rules, as (host, path, verdict).
LISTED_URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` with only its declared columns. Fails if a column is missing."""
    columns = (
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(TABLES[name])
    )
    return spark.read.parquet(f"{input_dir}/{name}.parquet").select(*columns)


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the highest match ``score``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only matches on the names of
    the three most common licenses.
    """
    base_template_ids = ", ".join(
        str(TEMPLATES.index(template)) for template in COMMON_NAMES
    )
    scanned = scan_licenses(read_table(spark, input_dir, "documents"))
    scanned = scanned.selectExpr(
        "*", f"filter(matches, m -> m.template IN ({base_template_ids})) AS base"
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the number of words to take from each document under ``MIX_RECIPE``."""
    return allocate(read_table(spark, input_dir, "documents"), MIX_RECIPE)


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. One third are ``held_out`` of training for evaluation."""
    docs = read_table(spark, input_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, input_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_bytes_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report bytes removed per document by 50-byte substring dedup, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, input_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality signals and verdict, using ``source`` as its host.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    base_rules = lit([quality.TOO_SHORT.name, quality.REPETITIVE.name])
    return quality.evaluate_quality(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
        "host_rejected",
    )


def repeated_passages_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report words removed per document by passage deduplication, and their source documents."""
    return remove_repeated_passages(
        read_table(spark, input_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "array_sort(array_distinct(passages.source_id)) AS source_doc_ids",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its group."""
    return group_near_duplicates(read_table(spark, input_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text after line deduplication and the number of characters removed."""
    docs = read_table(spark, input_dir, "documents")
    docs = docs.select("doc_id", "text", length("text").alias("before"))
    return remove_repeated_lines(docs).selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(before - length(text), 0)) AS n_removed_chars",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page, applying ``LISTED_URL_RULES`` and then rules mined from labels.

    For rule mining, a page matched by a listed rule is labelled with that rule's verdict. Any other
    page whose path ends in the id of a labelled document is labelled as blocked if that document
    is toxic or low quality, and as allowed otherwise.
    """
    pages = read_table(spark, input_dir, "pages")
    listed_rules = spark.createDataFrame(
        LISTED_URL_RULES, "host string, path string, verdict string"
    )
    path_doc_id = regexp_extract(url_path("url"), r"/(\d+)(?:\.\w+|/)?$", 1).try_cast(
        "long"
    )
    urls = pages.select("url", path_doc_id.alias("doc_id")).distinct()
    url_labels = lookup_join(
        urls, read_table(spark, input_dir, "labels"), ["doc_id"], "left"
    )
    examples = url_labels.join(
        listed_verdicts(pages, listed_rules), "url", "left"
    ).selectExpr(
        "url", f"coalesce(verdict = '{BLOCK}', toxic = 1 OR quality = 0) AS blocked"
    )
    return classify_urls(pages, listed_rules, mine_url_rules(examples))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(read_table(spark, input_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def training_triples(
    spark: SparkSession, input_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triples for ids divisible by ``anchor_every``."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def importance_draw(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, with a ``rank`` for the sampled 5%."""
    weighted_docs = compute_importance_weights(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return sample_by_weight(weighted_docs).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


JOBS = (
    deduplicated_lines,
    repeated_passages_report,
    repeated_bytes_report,
    near_duplicate_groups,
    toxicity_scores,
    url_verdicts,
    quality_report,
    license_report,
    contamination_report,
    source_mix,
    page_texts,
    training_triples,
    importance_draw,
)
