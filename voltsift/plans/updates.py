"""Jobs that update daily tables incrementally, without rescanning historical readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_long
from voltsift.functions.moments import POOLED_STATISTICS
from voltsift.operators import daily
from voltsift.operators.cleaning import mask_nan
from voltsift.operators.deliveries import truncate_timestamps
from voltsift.operators.joins import broadcast_if_small, null_safe_join, stack
from voltsift.operators.labeling import (
    apply_late_faults,
    build_fault_timeline,
    label_days,
)
from voltsift.schema import (
    DATED_FAULT_REPORTS,
    DAY_KEY,
    RAW_READINGS,
    TARGETS,
    statistic_columns,
)
from voltsift.session import materialize, overridden, run_concurrently
from voltsift.sources.inputs import InputFolder, validate_file_schemas
from voltsift.sources.ledger import ContentFingerprint, IngestionLedger, file_version
from voltsift.sources.tables import OutputFolder, Table

LATE_REPORT_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)

# A mergeable daily aggregation needs just over 100 buffer fields. Past that default limit, Spark disables
# whole-stage code generation and runs several times slower.
WIDE_CODEGEN_SETTINGS = {"spark.sql.codegen.maxFields": "128"}


def refresh_daily_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivery into ``daily_statistics`` and return the updated table.

    The first run builds the table from the stored readings. Files may be added to the delivery folder between runs:
    only new files are read, and redelivered rows are not double-counted.
    ``merge_action`` is ``kept`` for days with only stored readings, ``inserted`` for days with only delivered
    readings, and ``updated`` for days with both.
    """
    inputs = InputFolder(spark, data_dir)
    table = OutputFolder(spark, output_dir).table("daily_statistics", DAY_KEY)
    readings = inputs.measurements()
    raw = inputs.raw_readings()
    ledger = IngestionLedger(table)
    validate_file_schemas(spark, ledger.new_paths(raw.inputFiles()), RAW_READINGS)
    initial_stats = daily.aggregate_daily(
        mask_nan(readings), daily.channel_aggregates(names=POOLED_STATISTICS)
    )
    with overridden(spark, WIDE_CODEGEN_SETTINGS):
        table.write_once(
            initial_stats.drop("last_time").withColumn("merge_action", F.lit("kept"))
        )
    _merge_new_files(table, ledger, raw)
    is_complete = daily.is_complete().alias("is_complete")
    return table.read().select(
        *DAY_KEY, "n_samples", is_complete, *statistic_columns(), "merge_action"
    )


def relabel_after_late_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_from: datetime = LATE_REPORT_CUTOFF,
) -> DataFrame:
    """Apply reports logged at or after ``late_from`` and return the changed days with their old and new labels.

    The first run builds ``day_labels`` from the remaining reports. After that, only changed days are upserted.
    """
    inputs = InputFolder(spark, data_dir)
    readings = inputs.measurements()
    reports = inputs.fault_log(DATED_FAULT_REPORTS)
    table = OutputFolder(spark, output_dir).table("day_labels", DAY_KEY)
    is_late = F.coalesce(F.col("logged_at") >= late_from, F.lit(False))
    old_labels = {
        "old_binary": F.col("target_binary"),
        "old_multiclass": F.col("target_multiclass"),
    }

    def write_initial_labels() -> None:
        if not table.exists():
            days = label_days(
                daily.aggregate_daily(readings),
                build_fault_timeline(reports.filter(~is_late), for_days=True),
            )
            table.write(days.withColumns(old_labels))

    _, late_timeline = run_concurrently(
        spark,
        [
            write_initial_labels,
            lambda: build_fault_timeline(reports.filter(is_late), for_days=True),
        ],
    )
    table.upsert(apply_late_faults(table.read(), late_timeline))
    changed_days = table.read().filter(
        "old_binary != target_binary OR old_multiclass != target_multiclass"
    )
    return changed_days.select(*DAY_KEY, *old_labels, *TARGETS)


def upsert_daily_aggregates(
    table: Table, new_stats: DataFrame, change_id: str, others: Sequence[Column] = ()
) -> None:
    """Merge materialized aggregates of new readings with existing days and upsert. Idempotent per ``change_id``."""
    affected_days = _find_affected_days(table.read(near=new_stats), new_stats)
    table.upsert(
        daily.merge_daily_aggregates(stack(new_stats, affected_days), others=others),
        change_id,
    )


def _merge_new_files(table: Table, ledger: IngestionLedger, raw: DataFrame) -> None:
    """Merge new files into the table, computing their daily aggregates and ledger checksums in a single scan."""
    known_files = ledger.known_files(raw.inputFiles())
    tracking_columns = {
        "file": file_version(),
        "checksum": hash_to_long(list(RAW_READINGS), seed=0).cast("decimal(20)"),
    }
    new_readings = truncate_timestamps(
        raw.filter(~file_version().isin(list(known_files))).withColumns(
            tracking_columns
        )
    )
    aggregates = {
        **daily.channel_aggregates(names=POOLED_STATISTICS),
        "checksum": F.sum("checksum"),
    }
    with overridden(table.spark, WIDE_CODEGEN_SETTINGS):
        new_stats = materialize(
            daily.aggregate_daily(mask_nan(new_readings), aggregates, by=["file"])
        )
    file_totals = new_stats.groupBy("file").sum("n_samples", "checksum").collect()
    files_to_merge, change_id = ledger.enter(
        {
            file: ContentFingerprint(n_rows, int(checksum))
            for file, n_rows, checksum in file_totals
        },
        known_files.values(),
    )
    if files_to_merge:
        action = F.when(
            F.max("merge_action").isin("kept", "updated"), "updated"
        ).otherwise("inserted")
        upsert_daily_aggregates(
            table,
            new_stats.filter(F.col("file").isin(files_to_merge)),
            change_id,
            [action.alias("merge_action")],
        )


def _find_affected_days(existing_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Return the existing rows whose day key also appears in ``new_stats``.

    Most of a delivery is newer than any stored day. Joining on only the late-arriving keys usually allows a
    broadcast, which avoids shuffling the stored table.
    """
    latest_day = existing_stats.agg(F.max(F.unix_date("day"))).collect()[0][0]
    late_keys = new_stats.filter(
        F.isnull("day") | (F.unix_date("day") <= latest_day)
    ).select(*DAY_KEY)
    return null_safe_join(
        existing_stats, broadcast_if_small(late_keys), DAY_KEY, "left_semi"
    )
