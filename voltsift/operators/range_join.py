"""Point-in-interval range join of timestamps to the intervals of the same metering point.

Spark has no native range join, and joining on the meter alone would compare each reading with all of that meter's
intervals. Instead, time is split into blocks of a few days, assigned round-robin to the meter's *salt buckets* (their
count is in ``_lanes``), and the join key is meter and bucket. Each reading falls in one bucket. Each interval is
replicated to the buckets of its blocks, at most once per bucket, even if it spans years or is open-ended.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.times import (
    MICROS_PER_DAY,
    add_micros,
    epoch_day,
    micros_since_midnight,
    integer_divide,
)
from voltsift.operators.joins import KeyBloomFilter, materialize_lookup, fits_broadcast

DAYS_PER_BLOCK = 2
SALT_BUCKETS = 16

# Salt bucket count for meters whose interval count exceeds each threshold. Others get one bucket and no replication.
SALT_BUCKETS_BY_THRESHOLD = {24: SALT_BUCKETS, 256: 1024}

_MAX_INLINED_METERS = 1000


class SkewTiers:
    """Assigns each metering point a skew tier: the number of ``thresholds`` that its interval count exceeds.

    A small set of skewed meters is inlined in the query plan as literals. A larger set is looked up with a join.
    """

    def __init__(self, intervals: DataFrame, thresholds: Sequence[int]) -> None:
        tier = sum((F.count("*") > threshold).cast("int") for threshold in thresholds)
        skewed_meters = (
            intervals.groupBy(F.col("eic").alias("_crowded"))
            .agg(tier.alias("_grade"))
            .filter("_grade > 0")
        )
        self._listed = skewed_meters.take(_MAX_INLINED_METERS + 1)
        self._table = (
            materialize_lookup(skewed_meters)
            if len(self._listed) > _MAX_INLINED_METERS
            else None
        )

    def __bool__(self) -> bool:
        return bool(self._listed)

    def graded(self, df: DataFrame) -> DataFrame:
        """Add the skew tier of each row's meter as ``_grade``."""
        if self._table is not None:
            joined = df.join(self._table, F.col("eic") == F.col("_crowded"), "left")
            return joined.drop("_crowded").fillna(0, "_grade")
        cases = [
            F.when(
                F.col("eic").isin(
                    [meter for meter, meter_tier in self._listed if meter_tier == tier]
                ),
                tier,
            )
            for tier in {tier for _, tier in self._listed}
        ]
        return df.withColumn("_grade", F.coalesce(*cases, F.lit(0)))


class IntervalLookup:
    """Materialized intervals (``eic``, ``start_time``, ``end_time`` and any other columns), salted for a range join.

    Each meter gets ``SALT_BUCKETS`` buckets, or with ``fit_lanes`` a count tuned to its skew tier. Tuning costs a scan
    of the intervals but lets much larger inputs stay within the broadcast limit. It never changes the result.
    """

    def __init__(self, intervals: DataFrame, fit_lanes: bool = False) -> None:
        self._stored = intervals.filter("start_time < end_time")
        self._crowding = (
            SkewTiers(self._stored, list(SALT_BUCKETS_BY_THRESHOLD))
            if fit_lanes
            else None
        )
        first_block = _block(F.col("start_time"))
        last_block = _block(add_micros("end_time", -1))
        blocks = F.explode(
            F.sequence(
                first_block, F.least(last_block, first_block + F.col("_lanes") - 1)
            )
        )
        exploded = self._with_lanes(self._stored).withColumn("_block", blocks)
        salted = exploded.withColumn("_key", _key(F.col("_block"))).drop(
            "_block", "_lanes"
        )
        self.is_broadcast = fits_broadcast(salted)
        self.rows = salted.withColumnRenamed("eic", "_meter").hint(
            "broadcast" if self.is_broadcast else "merge"
        )

    def join(
        self, df: DataFrame, time_col: str = "t_utc", how: str = "left"
    ) -> DataFrame:
        """Join each row of ``df`` to its meter's intervals where ``start_time <= time_col < end_time``."""
        timestamp = F.col(time_col)
        meter = F.col("_meter")
        conditions = [
            _key(_block(timestamp)) == F.col("_key"),
            timestamp >= F.col("start_time"),
            timestamp < F.col("end_time"),
            # Guard against hash collisions. Use between, since Spark would add an equality to the join key.
            F.col("eic").between(meter, meter),
        ]
        return (
            self._with_lanes(df)
            .join(self.rows, conditions, how)
            .drop("_meter", "_key", "_lanes")
        )

    def mark_start_days(self, readings: DataFrame, output_col: str) -> DataFrame:
        """Flag readings on days when an interval starts after midnight, without a shuffle. May give false positives."""
        return self._start_days.mark(readings, _day_join_key("t_utc"), output_col)

    @cached_property
    def _start_days(self) -> KeyBloomFilter:
        return KeyBloomFilter(
            self._stored.filter(micros_since_midnight("start_time") > 0),
            _day_join_key("start_time"),
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if self._crowding is None:
            return df.withColumn("_lanes", F.lit(SALT_BUCKETS))
        num_buckets = F.lit([1, *SALT_BUCKETS_BY_THRESHOLD.values()])[F.col("_grade")]
        return (
            self._crowding.graded(df).withColumn("_lanes", num_buckets).drop("_grade")
        )


def _key(block: Column) -> Column:
    """Hash the meter and salt bucket into one 64-bit key, for which Spark has a much faster hash table and sort."""
    return F.xxhash64("eic", F.pmod(block, F.col("_lanes")))


def _day_join_key(time_col: str) -> Column:
    return F.xxhash64("eic", epoch_day(time_col))


def _block(timestamp: Column) -> Column:
    return integer_divide(F.unix_micros(timestamp), DAYS_PER_BLOCK * MICROS_PER_DAY)
