"""Global prefix sums and row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltsift.schema import to_ddl
from voltsift.session import materialize, create_small_dataframe


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    about_rows: int | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum in ``order_by`` order for each named, non-null integer expression in ``amounts``.

    Rows are range-partitioned, and each sum is the total of earlier partitions plus a window sum within the partition.
    Only one row per partition is collected and broadcast. The result does not depend on the partition boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        about_rows,
    )
    partition_sums = sorted(
        partitioned.groupBy("_range")
        .agg(*[F.sum(amounts[name]).alias(name) for name in amounts])
        .collect()
    )
    offsets = {
        f"_before_{name}": accumulate([row[name] for row in partition_sums], initial=0)
        for name in amounts
    }
    offset_rows = zip(
        [row[0] for row in partition_sums], *offsets.values(), strict=False
    )
    offsets_df = create_small_dataframe(
        df.sparkSession,
        offset_rows,
        to_ddl({"_range": "int", **dict.fromkeys(offsets, "bigint")}),
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(f"_before_{name}") + F.zeroifnull(F.sum(amounts[name]).over(window))
        for name in amounts
    }
    return (
        partitioned.join(F.broadcast(offsets_df), "_range")
        .withColumns(prefix_sums)
        .drop(*offsets_df.columns)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    first: int = 1,
    about_rows: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the global row number in ``order_by`` order, starting at ``first``."""
    return with_prefix_sums(
        df, order_by, {output_col: F.lit(1)}, about_rows
    ).withColumn(output_col, F.col(output_col) + first)
