"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hearthledger.llm.staging import stage


def prefix_sums(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], /, **sums: str
) -> DataFrame:
    """Add one column per keyword, summing its SQL expression over the group's preceding rows.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned into
    blocks that are summed independently, and a group spanning several blocks carries its total
    forward. The order of rows that tie on ``order_by`` is unspecified.
    """
    group_key = struct(lit(0), *partition_by)
    blocks = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    # Range boundaries are sampled, so materialise the blocks to keep both reads below consistent.
    blocks = stage(blocks, "sorted-blocks").withColumn("_group", group_key)

    block_totals = blocks.groupBy("_group", "_block").agg(
        *(F.expr(f"sum({expr})").alias(name) for name, expr in sums.items())
    )
    block_window = _preceding_rows_window(["_group"], ["_block"])
    offsets = block_totals.select(
        "_group",
        "_block",
        count("*").over(block_window).alias("_blocks_before"),
        struct(*(F.sum(name).over(block_window).alias(name) for name in sums)).alias(
            "_carry"
        ),
    )
    # Only a block's first group can start in an earlier block, so each has at most one offset row.
    offsets = broadcast(offsets.filter("_blocks_before > 0"))

    row_window = _preceding_rows_window(["_group", "_block"], order_by)
    return blocks.join(offsets, ["_group", "_block"], "left").select(
        *df.columns,
        *(
            (
                zeroifnull(col("_carry")[name])
                + zeroifnull(F.sum(F.expr(expr)).over(row_window))
            ).alias(name)
            for name, expr in sums.items()
        ),
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
