"""Raw file reading, validation, quarantine and the parsed table writers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from dockflow.schema import RAW_COLUMNS, STORED_COLUMNS
from dockflow.sources import files, ingest, parse
from tests.conftest import raw_rows


def _record(**over):
    # A made-up raw record; fields can be overridden or removed (value None drops the key).
    rec = {
        "_id": "r1",
        "user_day_code": "u1",
        "idplug_base": 3,
        "user_type": 1,
        "idunplug_base": 5,
        "travel_time": 600,
        "idunplug_station": 64,
        "ageRange": 4,
        "idplug_station": 90,
        "unplug_hourTime": {"$date": "2018-01-01T07:00:00.000+0100"},
        "zip_code": "28005",
    }
    rec.update(over)
    return {k: v for k, v in rec.items() if v is not None}


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_json_round_trip_keeps_every_field_and_file(spark, scratch_dir):
    lines_a = [json.dumps(_record(_id=f"a{i}", travel_time=100 + i)) for i in range(5)]
    lines_b = [json.dumps(_record(_id="b0", unplug_hourTime="2018-02-03T10:00:00.000+0100"))]
    _write_lines(scratch_dir, "201801_trips.json", lines_a)
    _write_lines(scratch_dir, "201802_trips.json", lines_b)
    _write_lines(scratch_dir, "notes.txt", ["not trip data"])
    raw = files.read_trip_json(spark, scratch_dir)
    assert raw.columns == RAW_COLUMNS
    rows = {r._id: r for r in raw.collect()}
    assert set(rows) == {"a0", "a1", "a2", "a3", "a4", "b0"}
    assert rows["a3"].travel_time == 103 and rows["a3"].source_file == "201801_trips.json"
    assert rows["a0"].unplug_hourTime == "2018-01-01T07:00:00.000+0100"
    assert rows["b0"].unplug_hourTime == "2018-02-03T10:00:00.000+0100"


def test_bad_and_unusual_lines(spark, scratch_dir):
    lines = [
        json.dumps(_record(_id="ok")),
        "",
        '{"_id": "trunc", "ageRange": 4, "idunplug_st',
        json.dumps(_record(_id="no_age", ageRange=None)),
        json.dumps(_record(_id="feb29", unplug_hourTime="2017-02-29T10:00:00.000+0100")),
        json.dumps(_record(_id="quoted", idunplug_station="64", travel_time="75")),
        json.dumps(_record(_id="extra", colour="red")),
        json.dumps(_record(_id="odd_type", user_type=7)),
        json.dumps(_record(_id="negative", travel_time=-30)),
    ]
    _write_lines(scratch_dir, "201801_trips.json", lines)
    raw = files.read_trip_json(spark, scratch_dir)
    assert raw.count() == 8  # the blank line is skipped
    valid = {r.record_id: r for r in parse.parse_trips(raw).collect()}
    assert set(valid) == {"ok", "quoted", "extra", "odd_type", "negative"}
    assert valid["quoted"].start_station == 64 and valid["quoted"].travel_time_s == 75
    assert valid["odd_type"].user_type == 7
    bad = {(r.record_id, r.reason) for r in parse.quarantine(raw).collect()}
    assert bad == {(None, "date"), ("no_age", "age_range"), ("feb29", "date")}


def test_fail_mode_stops_on_invalid_record(spark):
    raw = raw_rows(spark, [{"_id": "x", "source_file": "201801_trips.json", "unplug_hourTime": "2018-13-01"}])
    with pytest.raises(Exception, match="invalid trip record x"):
        parse.parse_trips(raw, on_error="fail").collect()


def test_every_raw_row_is_either_valid_or_quarantined(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/trip_records.parquet")
    assert parse.parse_trips(raw).count() + parse.quarantine(raw).count() == raw.count()


def test_scan_files_selects_json_names_once(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet")
    one = files.scan_trip_files(raw, ["201801_trips.json", "201801_trips.json", "notes.txt"])
    assert one.count() == raw.filter("source_file = '201801_trips.json'").count()
    assert files.scan_trip_files(raw, []).count() == 0


def test_directory_and_year_selection(spark):
    listing = spark.createDataFrame(
        [
            ("201801_trips.json", 10, False),
            ("201812_trips_fix.json", 5, False),
            ("201813_trips.json", 1, False),
            ("_SUCCESS", 0, False),
            (".201805_trips.json.crc", 1, False),
            ("201807_trips.json.tmp", 0, False),
            ("201903_trips.json.gz", 9, False),
            ("notes.txt", 3, False),
            ("archive", 4096, True),
        ],
        "file_name string, size_bytes bigint, is_directory boolean",
    )
    read = {r.file_name for r in files.scan_trip_directory(listing).collect()}
    assert read == {"201801_trips.json", "201812_trips_fix.json", "201813_trips.json"}
    year = {(r.file_name, r.month) for r in files.scan_trip_year(listing, 2018).collect()}
    assert year == {("201801_trips.json", 1), ("201812_trips_fix.json", 12)}
    assert files.scan_trip_year(listing, 2020).count() == 0


def test_loading_again_gives_the_same_table(spark, data_root, scratch_dir):
    raw = spark.read.parquet(f"{data_root}/odd/trip_records.parquet")
    store = ingest.TripStore(spark, scratch_dir)
    for _ in range(2):
        store.load(raw)
        assert store.trips().count() == parse.parse_trips(raw).count()
        assert store.quarantine().count() == parse.quarantine(raw).count()


def test_files_loaded_one_by_one_equal_a_bulk_load(spark, data_root, scratch_dir):
    raw = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    names = sorted(r.source_file for r in raw.select("source_file").distinct().collect())[:4]
    store = ingest.TripStore(spark, scratch_dir)
    store.load(raw.filter(F.col("source_file").isin(names[:2])))
    # A load that stopped before it was listed: its records are there, but no reader takes them.
    ingest._records(raw.filter(F.col("source_file") == names[2]), "stopped").write.mode("append").partitionBy(
        "load", "valid", "year", "month"
    ).parquet(f"{scratch_dir}/records")
    assert store.resume(raw, names) == names[2:] and store.resume(raw, names) == []
    expected = ingest.stored_trips(raw.filter(F.col("source_file").isin(names)))
    assert sorted(map(tuple, store.trips().select(*STORED_COLUMNS).collect())) == sorted(map(tuple, expected.collect()))


def test_late_rows_and_corrected_files(spark, scratch_dir):
    def deliver(name, *days):
        _write_lines(f"{scratch_dir}/in", name, [json.dumps(_record(_id=d, unplug_hourTime=f"{d}T09:00:00.000+0100")) for d in days])
        store.load_json(f"{scratch_dir}/in/{name}")
        return sorted(r.record_id for r in store.trips().collect())

    store = ingest.TripStore(spark, f"{scratch_dir}/store")
    january = [f"2018-01-{day}" for day in range(10, 20)]
    assert deliver("201801_trips.json", *january, "2018-01-99") == january
    assert deliver("201802_trips.json", "2018-01-31", "2018-02-01") == [*january, "2018-01-31", "2018-02-01"]
    assert [r.record_id for r in store.quarantine().collect()] == ["2018-01-99"]
    assert deliver("201801_trips.json", "2018-03-05") == ["2018-01-31", "2018-02-01", "2018-03-05"]
    assert store.quarantine().count() == 0
    with pytest.raises(Exception, match="invalid trip record"):
        store.load(raw_rows(spark, [{"_id": "x", "source_file": "201802_trips.json"}]), on_error="fail")
    assert store.trips().count() == 3


def test_union_keeps_duplicates_and_empty_is_typed(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    jan = files.scan_trip_files(raw, ["201801_trips.json"])
    both = files.union_trips([jan, jan])
    assert both.count() == 2 * jan.count()
    empty = files.union_trips([], spark)
    assert empty.count() == 0 and empty.columns == RAW_COLUMNS


def test_readers_open_only_the_loads_in_use(spark, scratch_dir):
    # Made-up record that is delivered three times under the same file name.
    raw = raw_rows(spark, [{"_id": "a", "user_day_code": "u", "source_file": "201801_trips.json", "ageRange": 1, "user_type": 1, "idunplug_station": 1,
                            "idplug_station": 2, "unplug_hourTime": "2018-01-02T08:00:00.000+0100", "travel_time": 60}])
    store = ingest.TripStore(spark, f"{scratch_dir}/store")
    for _ in range(3):
        store.load(raw)
    assert store.trips().count() == 1
    scan = store.trips()._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1]
    assert "load#" in scan.split("]")[0]
