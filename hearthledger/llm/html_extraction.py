"""Extract the main text of web pages using per-host wrapper induction.

Each page is parsed once into text blocks and a structural outline. Only outlines are shuffled to
infer the wrappers. A host's outlines are merged by tree reduction: they are hashed into buckets
(the ``lane`` column), each bucket is generalised into one wrapper, and this repeats until a single
wrapper remains. Every page contributes, large hosts are spread across tasks, and the result does
not depend on partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh64_digest

from hearthledger.llm.batches import Columns, arrow_schema, map_texts, encode_utf8
from hearthledger.llm.html_tokens import TextBlock, tokenize
from hearthledger.llm.main_text import find_main_blocks
from hearthledger.llm.staging import stage
from hearthledger.llm.urls import url_host
from hearthledger.llm.wrappers import (
    from_json,
    generalise,
    infer_page_wrapper,
    to_json,
    prune_wrapper,
)
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, first_per_key, union_all
from hearthledger.operators.sizing import spread

_LANE_WRAPPERS = 64
_PARSED_SCHEMA = (
    "page_id long, url string, gist binary, sample string, outline string, text string"
)
_PARTIAL_WRAPPER_SCHEMA = "host string, lanes long, lane long, wrapper string"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return the id, URL and main ``text`` per row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the article with boilerplate removed, one line per block, with character references
    decoded and whitespace collapsed to single spaces. A line break ends a block. A plain paragraph
    among the article's paragraphs is always kept, even if it appears on every page. ``wrappers``
    may come from ``infer_wrappers`` on an earlier crawl; by default they are inferred from all of
    ``pages``.

    Null or empty pages produce empty text, and malformed markup is recovered as a browser would.
    Pages with no host or wrapper fall back to single-page extraction. Every row is returned, so ids
    may be null or duplicated.
    """
    parsed = stage(_parse_html(pages), "parsed-pages")
    wrappers = (
        _infer_from_parsed(parsed)
        if wrappers is None
        else first_per_key(wrappers, ["host"], "wrapper")
    )
    page_outlines = parsed.selectExpr("page_id", "url", "host", "outline", "text")
    with_wrappers = lookup_join(
        page_outlines, wrappers.select("host", "wrapper"), ["host"], "left"
    )
    return map_texts(
        with_wrappers, _extract_batch, "page_id long, url string, text string"
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host``, serialized as JSON for ``wrappers.from_json``.

    Pages are deduplicated by main text so that a widely copied article is not mistaken for part of
    the template.
    """
    return _infer_from_parsed(
        stage(_parse_html(pages).drop("outline", "text"), "parsed-pages")
    )


def _parse_html(pages: DataFrame) -> DataFrame:
    typed_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), encode_utf8("html")
    )
    return map_texts(typed_df, _parse_batch, _PARSED_SCHEMA).withColumn(
        "host", url_host("url")
    )


def _parse_batch(batch: pa.RecordBatch) -> Columns:
    """Parse pages into text lines, outlines with and without block indices, and main-text hashes."""
    columns = {name: [] for name in ("gist", "sample", "outline", "text")}
    for page in batch["text"].to_pylist():
        tokens = tokenize(page.decode(errors="replace"))
        lines, page_wrapper = [
            token.text for token in tokens if isinstance(token, TextBlock)
        ], infer_page_wrapper(tokens)
        columns["gist"].append(
            xxh64_digest(
                "\n".join(lines[i] for i in find_main_blocks(page_wrapper)).encode()
            )
        )
        columns["sample"].append(to_json(prune_wrapper(page_wrapper)))
        columns["outline"].append(to_json(page_wrapper, with_blocks=True))
        columns["text"].append("\n".join(lines))
    return {"page_id": batch["page_id"], "url": batch["url"], **columns}


def _infer_from_parsed(parsed: DataFrame) -> DataFrame:
    samples = parsed.filter("host <> ''").selectExpr(
        "host", "gist", "sample AS wrapper"
    )
    page_counts = aggregate(samples, ["host"], lanes="count(*)")
    samples = first_per_key(samples, ["host", "gist"], "wrapper")
    pending = lookup_join(samples, page_counts, ["host"]).withColumn(
        "lane", xxhash64("gist")
    )
    merge_partition = partial(
        _merge_partial_wrappers, arrow_schema(_PARTIAL_WRAPPER_SCHEMA)
    )
    completed = []
    while not completed or not pending.isEmpty():
        num_buckets_expr = f"ceil(lanes / {_LANE_WRAPPERS})"
        bucketed = pending.selectExpr(
            "host",
            f"{num_buckets_expr} AS lanes",
            f"pmod(lane, {num_buckets_expr}) AS lane",
            "lane AS turn",
            "wrapper",
        )
        bucketed = spread(bucketed, "host", "lane").sortWithinPartitions(
            "host", "lane", "turn"
        )
        merged = stage(
            bucketed.mapInArrow(merge_partition, _PARTIAL_WRAPPER_SCHEMA), "wrappers"
        )
        completed.append(merged.filter("lanes = 1"))
        pending = merged.filter("lanes > 1")
    return union_all(completed).select("host", "wrapper")


def _merge_partial_wrappers(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, bucket_rows in groupby(rows, itemgetter("host", "lanes", "lane")):
        partial_wrappers = (from_json(row["wrapper"]) for row in bucket_rows)
        merged = reduce(
            lambda acc, wrapper: prune_wrapper(generalise(acc, wrapper)),
            partial_wrappers,
        )
        yield pa.record_batch(
            [[value] for value in (*key, to_json(merged))], schema=schema
        )


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    texts, load_wrapper = [], lru_cache(from_json)
    for row in batch.select(["wrapper", "outline", "text"]).to_pylist():
        page_wrapper, lines = from_json(row["outline"]), row["text"].split("\n")
        merged = (
            generalise(load_wrapper(row["wrapper"]), page_wrapper)
            if row["wrapper"]
            else page_wrapper
        )
        texts.append("\n".join(lines[i] for i in find_main_blocks(merged)))
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
