"""Join and union helpers: a size-aware broadcast, a null-safe join, and a union by name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from voltsift.session import materialize

BROADCAST_LIMIT_SETTING = "spark.voltsift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

_WORD_BYTES = 8
_MAX_FILTER_WORDS = 2**22


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup, or a negative value if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits within :func:`get_broadcast_limit`. It should be cheap to rescan."""
    size_bytes = (
        df.agg(F.sum(_estimate_bytes(F.struct(*df.columns), df.schema))).collect()[0][0]
        or 0
    )
    return size_bytes <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. It should be cheap to rescan.

    Larger DataFrames get a sort-merge hint, so adaptive query execution can split skewed keys. Spark's own size
    estimate is not used because it is based on compressed file sizes and misses row fan-out.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def materialize_lookup(df: DataFrame, about_rows: int | None = None) -> DataFrame:
    """Materialize the smaller side of a join, then choose the join strategy from its measured size."""
    return broadcast_if_small(materialize(df, about_rows))


class KeyBloomFilter:
    """A Bloom filter over 64-bit hashes, with occasional false positives and no false negatives.

    Only non-zero words are stored, at most ``_MAX_FILTER_WORDS``, so it can be broadcast for any number of keys.
    """

    def __init__(self, df: DataFrame, key: Column) -> None:
        word_index, mask = self._locate(key)
        self._words = F.broadcast(
            materialize(
                df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
            )
        )

    def mark(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only if ``key`` is definitely not in the set."""
        word_index, mask = self._locate(key)
        joined = df.join(self._words, word_index == F.col("_word"), "left")
        return joined.withColumn(
            output_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        ).drop("_word", "_bits")

    @staticmethod
    def _locate(key: Column) -> tuple[Column, Column]:
        positions = [
            F.shiftrightunsigned(key, shift).cast("int") for shift in (40, 46, 52)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        ]
        return F.pmod(key, F.lit(_MAX_FILTER_WORDS)), reduce(
            lambda acc, mask: acc.bitwiseOR(mask), masks
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on the in-memory size of a scalar, string, numeric array or nested struct of these."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(2 * _WORD_BYTES),
        )
    if isinstance(data_type, StringType):
        return F.zeroifnull(F.octet_length(value)) + 2 * _WORD_BYTES
    if isinstance(data_type, ArrayType):
        return F.zeroifnull(F.array_size(value)) * (_WORD_BYTES + 1) + 3 * _WORD_BYTES
    return F.lit(_WORD_BYTES)
