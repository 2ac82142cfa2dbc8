"""Parse CSV exports of workbook tabs into cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, regexp_replace

from hearthledger.feeds.documents import TAB_CSV, filter_by_feed
from hearthledger.functions.csv import csv_fields, csv_records, unquote


def read_cells(documents: DataFrame) -> DataFrame:
    """Return one row per non-empty field of every export named ``<workbook>/<tab>.csv``.

    ``row_no`` and ``col_no`` give the cell's position in the original tab, counting empty lines.
    """
    return split_exports_into_cells(
        parse_export_names(documents), ["fetch_id", "workbook", "sheet"]
    )


def parse_export_names(documents: DataFrame) -> DataFrame:
    """Return the tab exports, with ``workbook`` and ``sheet`` parsed from the file name."""
    return filter_by_feed(documents, TAB_CSV).selectExpr(
        "*",
        r"regexp_extract(file_name, r'(?s)\A(.*)/') AS workbook",
        r"regexp_replace(substring_index(file_name, '/', -1), r'\.csv\z', '') AS sheet",
    )


def split_exports_into_cells(exports: DataFrame, key_cols: list[str]) -> DataFrame:
    """Explode each export into one row per non-empty cell, keeping the export's ``key_cols``."""
    records = csv_records(regexp_replace("body", r"\A\x{FEFF}", ""))
    return (
        exports.select(*key_cols, posexplode(records).alias("row", "record"))
        .select(
            *key_cols, "row", posexplode(csv_fields("record")).alias("col", "field")
        )
        .filter("""field NOT IN ('', '""')""")
        .withColumn("cell_text", unquote(col("field")))
        .selectExpr(*key_cols, "row + 1 AS row_no", "col + 1 AS col_no", "cell_text")
    )
