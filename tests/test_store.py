"""Test that table writes are atomic and never delete previously written files."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hearthledger.plans.maintenance import compact_store
from hearthledger.sources.footers import max_id
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import PartitionLayoutError, Store
from hearthledger.sources.tables import PRICES, QUOTE_ARCHIVE
from tests.support import (
    read_file_contents,
    create_df,
    collect_sorted_rows,
    write_inputs,
)

EXPORTED_ROWS = [
    (1, "1.00", None),
    (2, "2.00", "2014-01-01"),
    (3, "3.00", "2015-01-01"),
]
NEW = (4, "4.00", "2015-06-01")


@pytest.fixture
def store(spark, input_dir, store_dir):
    return Store(spark, write_inputs(input_dir, st_price=EXPORTED_ROWS), store_dir)


def prices(store, *rows):
    return create_df(store.spark, PRICES.columns, rows)


def test_append_adds_rows_without_modifying_export_files(store):
    before = read_file_contents(store.input_dir)
    assert collect_sorted_rows(store.append(PRICES, prices(store, NEW))) == [NEW]
    assert collect_sorted_rows(store.read(PRICES)) == [*EXPORTED_ROWS, NEW]
    assert collect_sorted_rows(store.read(PRICES, [0, 2015])) == [
        EXPORTED_ROWS[0],
        EXPORTED_ROWS[2],
        NEW,
    ]
    assert read_file_contents(store.input_dir) == before


def test_empty_append_does_not_create_store(store):
    assert store.append(PRICES, prices(store)).isEmpty()
    assert store.read(QUOTE_ARCHIVE).isEmpty()
    assert not Path(store.path).exists()


def test_replace_from_same_table_keeps_old_snapshot_readable(store):
    old_df = store.replace(PRICES, store.read(PRICES))
    new_df = store.replace(PRICES, old_df.filter("stock_id > 1"))
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        EXPORTED_ROWS,
        EXPORTED_ROWS[1:],
    )


@pytest.mark.parametrize("taken_over", [False, True])
def test_replace_partitions_overwrites_or_empties_only_target_partitions(
    store, taken_over
):
    if taken_over:
        store.replace(PRICES, store.read(PRICES))
    store.append(PRICES, prices(store, (5, "5.00", "2014-05-05")))
    store.replace_partitions(PRICES, prices(store, NEW), [2014, 2015])
    store.append(PRICES, prices(store, (6, "6.00", "2014-06-06")))
    assert collect_sorted_rows(store.read(PRICES), "stock_id") == [(1,), (4,), (6,)]


def test_failed_write_leaves_table_unchanged(store):
    with pytest.raises(PySparkException, match="st_price.price must not be null"):
        store.replace(PRICES, prices(store, NEW, (5, None, None)).repartition(2))
    assert collect_sorted_rows(store.read(PRICES)) == EXPORTED_ROWS
    assert collect_sorted_rows(store.replace(PRICES, prices(store, NEW))) == [NEW]


def test_compaction_preserves_rows_and_lists_unused_folders_without_deleting(
    spark, store
):
    for _ in range(3):
        store.append(PRICES, prices(store, NEW))
    assert compact_store(spark, store.input_dir, store.path, max_writes=3).isEmpty()
    unused = compact_store(spark, store.input_dir, store.path, max_writes=2).collect()
    assert collect_sorted_rows(store.read(PRICES)) == [*EXPORTED_ROWS, NEW, NEW, NEW]
    assert [Path(row.unused_folder).is_dir() for row in unused] == [True] * 3
    assert not any(
        row[1] in file for row in unused for file in store.read(PRICES).inputFiles()
    )


def test_empty_overwrite_supersedes_export_and_is_not_listed_as_unused(store):
    store.replace(PRICES, prices(store))
    store.append(PRICES, prices(store, NEW))
    assert collect_sorted_rows(store.read(PRICES)) == [NEW]
    assert store.unused_folders(PRICES) == []


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    (file,) = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert checkpoint_dir.removeprefix("file:") in file


def test_empty_append_to_existing_store_leaves_no_new_files(store):
    store.append(PRICES, prices(store, NEW))
    before = sorted(Path(store.path).rglob("*"))
    assert store.append(PRICES, store.read(PRICES).filter("price > 99")).isEmpty()
    assert sorted(Path(store.path).rglob("*")) == before


def test_subpartitions_are_replaced_independently(store):
    monthly_table = replace(PRICES, subpartition="coalesce(month(b_date), 0)")
    store.append(monthly_table, prices(store, NEW))
    store.replace_partitions(monthly_table, prices(store), [201501])
    assert collect_sorted_rows(store.read(monthly_table), "stock_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(store.read(monthly_table, [0, 201506]), "stock_id") == [
        (1,),
        (4,),
    ]

    store.append(PRICES, prices(store, NEW))
    with pytest.raises(PartitionLayoutError):
        store.read(monthly_table)


def test_read_in_parts_separates_bucketed_data_from_later_writes(store):
    assert (
        collect_sorted_rows(store.replace_bucketed(PRICES, store.read(PRICES), 3))
        == EXPORTED_ROWS
    )
    store.replace_partitions(PRICES, prices(store, (5, "5.00", "2014-05-05")), [2014])
    store.append(PRICES, prices(store, NEW))
    parts = [
        collect_sorted_rows(part_df, "stock_id")
        for part_df in store.read_in_parts(PRICES)
    ]
    assert parts == [[(1,), (3,)], [(4,), (5,)]]


def test_max_id_with_and_without_parquet_statistics(store):
    assert max_id(store, [QUOTE_ARCHIVE], "stock_id") == 0
    store.append(PRICES, prices(store, NEW))
    assert max_id(store, [PRICES], "stock_id") == 4
    no_stats_path = f"{store.input_dir}/st_price.parquet/bare.parquet"
    pq.write_table(pa.table({"stock_id": [9]}), no_stats_path, write_statistics=False)
    assert max_id(store, [PRICES], "stock_id") == 9
