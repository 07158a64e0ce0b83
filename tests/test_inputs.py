"""Tests for input schema validation and raw delivery conversion."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table, parse_utc, make_reading, write_part
from tests.comparing import collect_records, rows
from voltsift.operators.deliveries import convert_or_fail
from voltsift.plans import ingest, labeling
from voltsift.schema import CHANNELS, MEASUREMENTS, RAW_READINGS, SchemaError
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder

TIMES = [1_700_000_000_123_456_000, 1_700_000_000_123_456_999, -1_500, None]


def write_raw_readings(data_dir):
    write_part(
        data_dir,
        "raw_readings",
        RAW_READINGS,
        [("A", 1, epoch_nanos, *[1.0] * 6) for epoch_nanos in TIMES],
    )


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    schema = {**MEASUREMENTS, "t_utc": "string"}
    del schema["i3_norm"]
    write_part(tmp_path, "meter_readings", schema, [])
    with pytest.raises(
        SchemaError,
        match="t_utc is string, expected timestamp; column i3_norm is missing",
    ):
        ingest.read_measurements(spark, str(tmp_path))


def test_preserves_extra_columns_and_drops_device_column(spark, tmp_path):
    schema = {**MEASUREMENTS, "elektromer": "bigint", "region": "string"}
    write_part(
        tmp_path,
        "meter_readings",
        schema,
        [(*make_reading("A", "2024-01-01"), 5, "north")],
    )
    assert ingest.read_measurements(spark, str(tmp_path)).columns == [
        *MEASUREMENTS,
        "region",
    ]


def test_reads_naive_timestamps_as_utc_and_widens_floats(spark, tmp_path):
    channels = {channel: pa.array([0.5], pa.float32()) for channel in CHANNELS}
    table = pa.table({"eic": ["A"], "t_utc": [datetime(2024, 1, 1, 12)], **channels})
    pq.write_table(table, tmp_path / "meter_readings.parquet")
    readings_df = ingest.read_measurements(spark, str(tmp_path))
    assert dict(readings_df.dtypes) == MEASUREMENTS
    assert tuple(collect_records(readings_df)[0].values()) == make_reading(
        "A", "2024-01-01 12:00", 0.5
    )


def test_reads_parquet_nanosecond_timestamps_as_epoch_nanos(spark, tmp_path):
    table = make_arrow_table(RAW_READINGS, [("A", 1, TIMES[1], *[1.0] * 6)])
    table = table.set_column(2, "t_utc", table["t_utc"].cast(pa.timestamp("ns", "UTC")))
    pq.write_table(table, tmp_path / "raw_readings.parquet")
    (row,) = collect_records(ingest.truncate_nanosecond_times(spark, str(tmp_path)))
    assert (row["t_utc"], row["lost_nanos"]) == (
        parse_utc("2023-11-14 22:13:20.123456"),
        999,
    )


def test_truncates_timestamps_toward_zero(spark, tmp_path):
    write_raw_readings(tmp_path)
    actual = rows(
        ingest.truncate_nanosecond_times(spark, str(tmp_path)).select(
            "t_utc", "lost_nanos"
        )
    )
    timestamp = parse_utc("2023-11-14 22:13:20.123456")
    assert actual == [
        (timestamp, 0),
        (timestamp, 999),
        (parse_utc("1969-12-31 23:59:59.999999"), -500),
        (None, None),
    ]


def test_strict_conversion_error_includes_rejected_timestamp(spark, tmp_path):
    write_raw_readings(tmp_path)
    raw_df = InputFolder(spark, str(tmp_path)).raw_readings()
    assert collect_records(convert_or_fail(raw_df.limit(1)))[0]["t_utc"] == parse_utc(
        "2023-11-14 22:13:20.123456"
    )
    with pytest.raises(Exception, match=f"{TIMES[1]} ns is not a whole number"):
        convert_or_fail(raw_df).collect()


def test_splits_delivery_into_converted_and_quarantined_rows(spark, tmp_path):
    write_raw_readings(tmp_path)
    result_df = ingest.prepare_readings_copy(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    converted_df, quarantine_df = ingest.read_converted_delivery(
        OutputFolder(spark, str(tmp_path / "out"))
    )
    assert rows(converted_df) == rows(result_df)
    assert [row["t_utc"] for row in collect_records(result_df)] == [
        parse_utc("2023-11-14 22:13:20.123456"),
        None,
    ]
    assert rows(quarantine_df) == [
        ("A", 1, epoch_nanos, *[1.0] * 6) for epoch_nanos in TIMES[1:3]
    ]
    parquet_file = pq.ParquetFile(
        next(tmp_path.glob(f"out/{ingest.DELIVERY_TABLE}/*/lossy=false/*.parquet"))
    )
    assert parquet_file.schema_arrow.field("t_utc").type == pa.timestamp("us", "UTC")
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_rerun_does_not_rewrite_files(spark, tmp_path):
    write_raw_readings(tmp_path)
    first_result = collect_records(
        ingest.prepare_readings_copy(spark, str(tmp_path), str(tmp_path / "out"))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_records(
            ingest.prepare_readings_copy(spark, str(tmp_path), str(tmp_path / "out"))
        )
        == first_result
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_uncommitted_snapshot_is_not_reused(spark, tmp_path):
    write_raw_readings(tmp_path)
    uncommitted_dir = (
        tmp_path / "out" / ingest.DELIVERY_TABLE / "00000001-snapshot-ffffffff"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(MEASUREMENTS, [make_reading("LEFT OVER", None)]),
        uncommitted_dir / "part-0.parquet",
    )
    for _ in range(2):
        result_df = ingest.prepare_readings_copy(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert [row["eic"] for row in collect_records(result_df)] == ["A", "A"]


def test_validates_all_inputs_before_writing(spark, tmp_path):
    write_raw_readings(tmp_path)
    write_part(tmp_path, "fault_workbooks", {"file_name": "string"}, [])
    with pytest.raises(SchemaError, match="file_bytes is missing"):
        labeling.label_raw_delivery(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_fault_sheet_requires_at_least_four_columns(spark, tmp_path):
    write_part(tmp_path, "fault_sheet", dict.fromkeys("abc", "string"), [])
    with pytest.raises(SchemaError, match="at least 4 columns"):
        ingest.coerce_fault_sheet(spark, str(tmp_path))
