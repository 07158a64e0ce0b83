"""Streaming jobs that incrementally maintain one row per metering point and day as deliveries arrive.

The first run fits and stores the limits and the model. Later runs load them, so all of a day's readings are
cleaned and scored consistently regardless of arrival time.

Arbitrarily late rows must be included, so no watermark could ever evict a day from Spark's state store. These streams
are therefore stateless: each micro-batch is aggregated and merged into ``<name>_totals`` under its batch ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltsift.functions.moments import POOLED_STATISTICS
from voltsift.operators.cleaning import (
    ChannelLimits,
    clean,
    fit_limits,
    limits_from_frame,
)
from voltsift.operators.daily import (
    filter_complete_days,
    aggregate_daily,
    channel_aggregates,
)
from voltsift.operators.deliveries import truncate_timestamps
from voltsift.operators.models import DayModel
from voltsift.plans.cleaning import LIMITS_TABLE, store_limits
from voltsift.plans.models import FOREST_FOLDER, fit_fault_forest
from voltsift.plans.updates import WIDE_CODEGEN_SETTINGS, upsert_daily_aggregates
from voltsift.schema import DAY_KEY, RAW_READINGS, statistic_columns
from voltsift.session import materialize, overridden, run_concurrently
from voltsift.sources.inputs import InputFolder
from voltsift.sources.model_store import ModelStore
from voltsift.sources.tables import OutputFolder
from voltsift.streaming.runner import (
    Transform,
    read_input_stream,
    for_each_batch,
    empty_dataframe_like,
)


def stream_daily_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``live_profiles`` with features per complete day, cleaned using limits fitted on the stored readings."""
    inputs = InputFolder(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    raw_df = read_input_stream(inputs, outputs, "raw_readings", RAW_READINGS)
    limits = _load_frozen_limits(inputs, outputs)
    columns = [*DAY_KEY, "n_samples", *statistic_columns()]
    return _upsert_complete_days(
        outputs, "live_profiles", raw_df, limits, lambda df: df.select(*columns)
    )


def stream_score_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``live_verdicts`` with each complete day's fault probability, rescoring days changed by late data."""
    inputs = InputFolder(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    raw_df = read_input_stream(inputs, outputs, "raw_readings", RAW_READINGS)
    limits, model = run_concurrently(
        spark,
        [
            lambda: _load_frozen_limits(inputs, outputs),
            lambda: _load_frozen_model(inputs, outputs),
        ],
    )

    def score_days(days_df: DataFrame) -> DataFrame:
        return model.predict_fault(days_df).select(
            *DAY_KEY, "n_samples", "skipped", "probability", "prediction"
        )

    return _upsert_complete_days(outputs, "live_verdicts", raw_df, limits, score_days)


def _upsert_complete_days(
    outputs: OutputFolder,
    name: str,
    raw_df: DataFrame,
    limits: list[ChannelLimits],
    transform: Transform,
) -> DataFrame:
    """Apply ``transform`` to the complete days changed by each micro-batch, upsert them and return the final table."""

    def clean_and_aggregate(df: DataFrame) -> DataFrame:
        return aggregate_daily(
            clean(truncate_timestamps(df), limits),
            channel_aggregates(names=POOLED_STATISTICS),
        ).drop("last_time")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        # A micro-batch runs in its own SparkSession, so settings must be applied to that session.
        batch_outputs = OutputFolder(batch_df.sparkSession, outputs.path)
        totals_table = batch_outputs.table(f"{name}_totals", DAY_KEY)
        with overridden(batch_df.sparkSession, WIDE_CODEGEN_SETTINGS):
            if not totals_table.exists():
                totals_table.upsert(clean_and_aggregate(batch_df), change_id)
            elif not totals_table.has_applied(change_id):
                upsert_daily_aggregates(
                    totals_table, materialize(clean_and_aggregate(batch_df)), change_id
                )
        batch_outputs.table(name, DAY_KEY).upsert(
            transform(filter_complete_days(totals_table.read_change(change_id))),
            change_id,
        )

    for_each_batch(outputs, name, raw_df, process_batch)
    table = outputs.table(name, DAY_KEY)
    return (
        table.read()
        if table.exists()
        else transform(clean_and_aggregate(empty_dataframe_like(raw_df)))
    )


def _load_frozen_limits(
    inputs: InputFolder, outputs: OutputFolder
) -> list[ChannelLimits]:
    table = outputs.table(LIMITS_TABLE)
    limits_df = (
        table.read()
        if table.exists()
        else store_limits(fit_limits(inputs.measurements(), exact=True), outputs)
    )
    return limits_from_frame(limits_df)


def _load_frozen_model(inputs: InputFolder, outputs: OutputFolder) -> DayModel:
    store = ModelStore(inputs.spark, outputs.location(FOREST_FOLDER))
    if not store.exists():
        store.save(fit_fault_forest(inputs.day_archive()))
    return store.load()
