"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output, and the input directory. All stages pass
extra columns through regardless of name and return empty output for empty input. Filter stages
operate on ids: rows with the same id are kept or dropped together, and rows with null ids are kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hearthledger.llm.decontamination import decontaminate
from hearthledger.llm.jobs import MIX_RECIPE, read_table
from hearthledger.llm.line_dedup import remove_repeated_lines
from hearthledger.llm.mixing import mix
from hearthledger.llm.quality import filter_quality
from hearthledger.llm.simhash import drop_near_duplicates
from hearthledger.llm.staging import stage
from hearthledger.llm.words import NON_BLANK


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null or empty text counts as too short. Documents with a null source are evaluated individually.
    """
    return filter_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, then drop documents whose text is blank or null.

    The occurrence with the lowest id and line number is kept.
    """
    return _update_char_count(
        remove_repeated_lines(docs).filter(col("text").rlike(NON_BLANK))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null and empty texts count as duplicates of each other. Line dedup has already removed shared
    lines, so this stage catches what it misses, such as the same text with different line breaks.
    """
    return drop_near_duplicates(docs, shingle=3, distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark.

    Null or empty documents and benchmark items never match. An empty benchmark drops nothing.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, with one row per document and epoch.

    Any existing ``epoch`` column is overwritten. A null source is treated like any other, null
    text counts as zero words, and every duplicate row counts towards its source's share.
    """
    return _update_char_count(mix(docs, MIX_RECIPE))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
