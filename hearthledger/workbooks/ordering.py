"""Order each household's landed and exported cash-flow workbooks in a single sequence.

Loads treat a household's highest ``book_no`` as its active workbook. Exported workbooks are usually
older, so they cannot be appended to the sequence and all workbooks must be renumbered. Only the
order is persisted. It is applied at read time, so loads never see a stale copy of the cells.
"""

from pyspark.sql import DataFrame

from hearthledger.feeds.documents import latest_per_key
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.keys import require_unique
from hearthledger.operators.rows import aggregate, with_expressions, union_all
from hearthledger.sources.quarantine import rejection_reason, replace_quarantine
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store
from hearthledger.sources.tables import CELLS, EXPORTED_CELLS, WORKBOOK_ORDER
from hearthledger.workbooks.books import list_workbooks
from hearthledger.workbooks.cells import parse_export_names, split_exports_into_cells
from hearthledger.workbooks.layout import BOOK, STOCK_BOOK, TAB

# Each row identifies either an export by ``workbook`` or a landed workbook by ``old_book_no``.
EXPLICIT_ORDER_SCHEMA = (
    "household_id bigint, workbook string, old_book_no int, place int"
)

_LANDED_BOOK_KEY = ["household_id", "old_book_no"]
_EXPORT_NAME_PATTERN = r"r'\Abook-([1-9][0-9]*)-([0-9]{4})/[^/]*\.csv\z'"


def read_ordered_cells(
    store: Store, landed_cells: DataFrame | None = None
) -> DataFrame:
    """Read the current cells for cash-flow loads, with workbooks renumbered in the stored order.

    ``landed_cells`` defaults to the cells in the input directory. Workbooks that landed after the
    order was stored are numbered last.
    """
    if not store.has_written(WORKBOOK_ORDER):
        return store.read(CELLS) if landed_cells is None else landed_cells
    landed_cells = store.read_optional(CELLS) if landed_cells is None else landed_cells
    landed_cells = landed_cells.withColumnRenamed("book_no", "old_book_no")
    landed_books = (
        landed_cells.filter(f"old_book_no > {STOCK_BOOK}")
        .select(_LANDED_BOOK_KEY)
        .distinct()
    )
    books = _number_by_position(
        store.read(WORKBOOK_ORDER).join(landed_books, _LANDED_BOOK_KEY, "full")
    )
    books = materialize(books, "workbook-numbers")

    renumbered = lookup_join(
        landed_cells,
        books.select(*_LANDED_BOOK_KEY, "book_no"),
        _LANDED_BOOK_KEY,
        "left",
    )
    renumbered = with_expressions(renumbered, book_no="coalesce(book_no, old_book_no)")
    exported_cells = lookup_join(
        store.read(EXPORTED_CELLS), books.select("workbook", *BOOK), ["workbook"]
    )
    return union_all([renumbered, exported_cells]).select(CELLS.schema.names)


def order_workbooks(
    store: Store, documents: DataFrame, explicit_order: DataFrame | None
) -> DataFrame:
    """Persist the order and exported cells, quarantine unlisted exports, and return the workbooks.

    ``explicit_order`` follows ``EXPLICIT_ORDER_SCHEMA``; landed workbooks that it omits come last.
    Without it, landed workbooks and exports named ``book-<household>-<year>`` are sorted together
    by year.
    """
    cells = store.read_optional(CELLS)
    exports = parse_export_names(documents)
    if explicit_order is None:
        exports = with_expressions(
            exports,
            workbook=f"IF(file_name RLIKE {_EXPORT_NAME_PATTERN}, workbook, NULL)",
        )
        books = _number_by_year(_list_landed_workbooks(cells), exports)
    else:
        books = _number_by_explicit_order(_list_landed_workbooks(cells), explicit_order)
    books = materialize(books, "workbook-order")

    book_keys = books.select("workbook", *BOOK)
    latest_exports = lookup_join(
        latest_per_key(exports, ["workbook", "sheet"]), book_keys, ["workbook"]
    )
    store.replace(
        EXPORTED_CELLS, split_exports_into_cells(latest_exports, ["workbook", "sheet"])
    )
    store.replace(WORKBOOK_ORDER, with_expressions(books, place="book_no"))
    keyed_exports = lookup_join(exports, book_keys, ["workbook"], "left")
    reason = rejection_reason({"unlisted workbook": "book_no IS NULL"}).alias("reason")
    replace_quarantine(
        store, "exports", keyed_exports.select("fetch_id", "file_name", reason)
    )
    return books


def describe_order(books: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each workbook's new and old number, year, ``is_last`` and non-empty cell count."""
    non_empty = (
        cells.filter("cell_text <> ''").select(*TAB, "row_no", "col_no").distinct()
    )
    return books.join(
        aggregate(non_empty, BOOK, cells="count(*)"), BOOK, "left"
    ).selectExpr(*BOOK, "old_book_no", "year", "is_last", "coalesce(cells, 0) AS cells")


def _list_landed_workbooks(cells: DataFrame) -> DataFrame:
    return list_workbooks(cells).withColumnRenamed("book_no", "old_book_no")


def _number_by_year(landed_books: DataFrame, exports: DataFrame) -> DataFrame:
    exported_books = exports.selectExpr(
        "workbook",
        f"try_cast(regexp_extract(file_name, {_EXPORT_NAME_PATTERN}, 1) AS BIGINT) AS household_id",
        f"try_cast(regexp_extract(file_name, {_EXPORT_NAME_PATTERN}, 2) AS INT) AS year",
    )
    return _numbered(
        union_all([landed_books, exported_books.dropna().distinct()]),
        "year, old_book_no",
    )


def _number_by_explicit_order(
    landed_books: DataFrame, explicit_order: DataFrame
) -> DataFrame:
    is_invalid = "household_id IS NULL OR place IS NULL OR (workbook IS NULL) = (old_book_no IS NULL)"
    if row := explicit_order.filter(f"{is_invalid} OR old_book_no < 1").first():
        raise ValueError(
            f"not one cash-flow workbook with a household and a place: {row.asDict()}"
        )
    require_unique(explicit_order, [*_LANDED_BOOK_KEY, "workbook"])
    require_unique(explicit_order, ["household_id", "place"])
    return _number_by_position(
        explicit_order.join(landed_books, _LANDED_BOOK_KEY, "full")
    )


def _number_by_position(books: DataFrame) -> DataFrame:
    return _numbered(books, "place NULLS LAST, old_book_no")


def _numbered(books: DataFrame, order_by: str) -> DataFrame:
    window = f"OVER (PARTITION BY household_id ORDER BY {order_by})"
    return with_expressions(
        books,
        book_no=f"row_number() {window}",
        is_last=f"lead(household_id) {window} IS NULL",
    )
