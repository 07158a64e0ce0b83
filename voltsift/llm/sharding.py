"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

Every row has a 62-bit shard key (its ``address``), and a shard holds the rows whose shard keys share a prefix. Starting
from the empty prefix, a bucket splits on its next bit only if it is too large, so as the data grows, shards that still
fit keep their ids and rows. The first 32 bits hash the key columns and the rest hash the content: rows with the same
key stay in one shard if they fit, and are otherwise split like any other bucket.

A prefix is encoded as an integer: a sentinel 1 bit followed by the prefix bits. The directory is multi-level, so that
one deep bucket does not double its whole size. Each entry holds either a shard or the bit depth of the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_long
from voltsift.llm.frames import unique_column_name
from voltsift.operators.joins import broadcast_if_small
from voltsift.session import materialize

DEFAULT_SHARD_BYTES = 16 * 2**20

_KEY_BITS, _CONTENT_BITS = 32, 30
_ADDRESS_BITS = _KEY_BITS + _CONTENT_BITS


def text_bytes() -> Column:
    """Return the default row size: the UTF-8 byte length of ``text``, or 0 if it is null."""
    return F.zeroifnull(F.octet_length("text")).cast("long")


def row_shard_key(
    key: Sequence[str] = ("doc_id",),
    content: Sequence[str] = ("doc_id", "text"),
    seed: int = 42,
) -> Column:
    """Return a row's 62-bit shard key: a hash of the ``key`` columns followed by a hash of the ``content`` columns."""
    key_hash = F.shiftrightunsigned(hash_to_long(key, seed), 64 - _KEY_BITS)
    content_hash = F.shiftrightunsigned(
        hash_to_long(content, seed + 1), 64 - _CONTENT_BITS
    )
    return F.shiftleft(key_hash, _CONTENT_BITS) + content_hash


def assign_shards(
    df: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    size: Column | None = None,
    address: Column | None = None,
) -> DataFrame:
    """Add or replace ``shard_id``, ``shard_prefix`` (a bit string), ``shard_depth`` and ``shard_bytes``.

    ``size`` defaults to :func:`text_bytes` and ``address`` to :func:`row_shard_key`. Null is treated like any other
    key. Every shard has at most ``max_bytes``, unless it holds a single shard key: one oversized row, or duplicates
    of one row. Empty input returns no rows. The rows are not shuffled as long as the directory, which has a few
    entries per shard, can be broadcast.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = text_bytes() if size is None else F.zeroifnull(size)
    address_col, entry_col, lookup_col = (
        unique_column_name(df, name) for name in ("address", "entry", "listed")
    )
    keyed_df = df.withColumn(
        address_col, row_shard_key() if address is None else address
    )
    levels = _build_shard_directory(
        materialize(
            keyed_df.select(F.col(address_col).alias("address"), size.alias("bytes"))
        ),
        max_bytes,
    )
    keyed_df = keyed_df.withColumn(entry_col, _directory_entry(depth=F.lit(0)))
    for level_df in levels:
        # Rows already assigned to a shard join on their negated shard key, which matches nothing and avoids a hot key.
        join_key = F.coalesce(
            _key_prefix(F.col(address_col), F.col(entry_col)["depth"]),
            -F.col(address_col),
        )
        lookup_df = broadcast_if_small(
            level_df.select(F.struct("slot", "entry").alias(lookup_col))
        )
        joined_df = keyed_df.join(
            lookup_df, join_key == F.col(lookup_col)["slot"], "left"
        )
        keyed_df = joined_df.withColumn(
            entry_col, F.coalesce(F.col(lookup_col)["entry"], entry_col)
        ).drop(lookup_col)
    shard_id = F.col(entry_col)["shard"]
    prefix = F.substr(F.bin(F.col(entry_col)["shard"]), F.lit(2))
    shard_columns = {
        "shard_id": shard_id,
        "shard_prefix": prefix,
        "shard_depth": F.length(prefix),
    }
    return keyed_df.withColumns(
        {**shard_columns, "shard_bytes": F.col(entry_col)["bytes"]}
    ).drop(address_col, entry_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet file per shard to the ``shard_id=<id>`` partitions under ``path``, which must not exist."""
    sharded_df.repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def _build_shard_directory(sizes_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Build the directory levels (``slot``, ``entry``), each from the rows not yet assigned to a shard."""
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    is_valid_shard = (F.col("bytes") <= max_bytes) | (F.col("low") == F.col("high"))
    # For an oversized slot, skip its rows' common prefix and add the estimated number of bits needed to fit max_bytes.
    common_prefix_bits = _ADDRESS_BITS - _bit_length(
        F.col("low").bitwiseXOR(F.col("high"))
    )
    next_depth = F.least(
        common_prefix_bits + _bit_length(F.floor(F.col("bytes") / max_bytes)) + 1,
        F.lit(_ADDRESS_BITS),
    )
    entry = F.coalesce("entry", _directory_entry(depth=next_depth)).alias("entry")

    n_rows = sizes_df.count()
    levels = []
    pending_df = sizes_df.withColumns({"depth": F.lit(0), "new_bits": F.lit(1)})
    while True:
        slotted_df = pending_df.withColumns(
            {
                "slot": _key_prefix(F.col("address"), F.col("depth")),
                "low": F.col("address"),
                "high": F.col("address"),
            }
        )
        slots_df = materialize(
            slotted_df.groupBy("slot", "new_bits").agg(*aggregations), n_rows
        )
        prefixes = F.transform(
            F.sequence(F.lit(0), F.col("new_bits") - 1),
            lambda bits: _shift_right(F.col("slot"), bits),
        )
        slot_prefixes_df = slots_df.withColumn("bucket", F.explode(prefixes))
        buckets_df = (
            slot_prefixes_df.groupBy("bucket").agg(*aggregations).filter(is_valid_shard)
        )
        candidates_df = buckets_df.select(
            "bucket", _directory_entry(F.col("bucket"), F.col("bytes")).alias("entry")
        )
        shortest_prefix_df = (
            slot_prefixes_df.join(candidates_df, "bucket")
            .groupBy("slot")
            .agg(F.min("entry").alias("entry"))
        )
        levels.append(
            materialize(
                slots_df.join(shortest_prefix_df, "slot", "left").select("slot", entry),
                slots_df.count(),
            )
        )
        oversized_df = (
            levels[-1]
            .filter("entry.shard IS NULL")
            .select("slot", F.col("entry.depth").alias("next"))
        )
        if not oversized_df.count():
            return levels
        pending_df = slotted_df.join(broadcast_if_small(oversized_df), "slot").select(
            "address",
            "bytes",
            F.col("next").alias("depth"),
            (F.col("next") - F.col("depth")).alias("new_bits"),
        )


def _directory_entry(
    shard: Column | None = None, size: Column | None = None, depth: Column | None = None
) -> Column:
    """Build a directory entry holding either a shard id and its byte size, or the bit depth of the next level."""
    return F.struct(F.lit(shard), F.lit(size), F.lit(depth)).cast(
        "struct<shard: long, bytes: long, depth: int>"
    )


def _key_prefix(address: Column, depth: Column) -> Column:
    return _shift_right(address + 2**_ADDRESS_BITS, _ADDRESS_BITS - depth)


def _shift_right(prefix: Column, bits: Column) -> Column:
    return F.call_function("shiftright", prefix, bits)


def _bit_length(number: Column) -> Column:
    return F.length(F.bin(number))
