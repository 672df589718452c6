"""Streaming ingestion and running counts over trip files as they land.

Sources read new ``*.json`` and ``*.json.gz`` files of a landing folder with the fixed raw schema; Spark's file
source logs which files each micro-batch took, so after a restart from the same checkpoint a
file is neither lost nor read twice, and a file landing again under a seen name is ignored.

Sinks are exactly-once:

* parsed trips, quarantined records and deduplicated trips go to Parquet file sinks, whose
  commit log makes every micro-batch's output appear once;
* running counts are additive, so each micro-batch writes its own partial counts into the
  partition ``batch_id=N`` by dynamic overwrite - a replayed batch replaces its partition -
  and the current totals are the sum of the partials (:func:`read_running_totals`). This keeps
  no streaming state at all, which matters because records of any age must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.filters import scope_trips
from dockflow.schema import DEFAULT_DISTRICT, JSON_READ_SCHEMA, STORED_COLUMNS, TRIP_COLUMNS
from dockflow.sources.files import JSON_SUFFIX, type_raw
from dockflow.sources.parse import VALID_TRIPS_SQL, parse_trips, quarantine

# Keep the names of seen files for ten years, so that a re-delivered file is ignored.
SEEN_FILE_AGE = "3650d"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def trip_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip records of files landing in ``landing_dir`` (raw table layout).

    Files may be compressed with gzip; ``source_file`` is their name without ``.gz``.
    """
    reader = (
        spark.readStream.schema(JSON_READ_SCHEMA)
        .option("pathGlobFilter", f"*{JSON_SUFFIX}{{,.gz}}")
        .option("maxFileAge", SEEN_FILE_AGE)
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.json(landing_dir).withColumn("source_file", F.regexp_replace("_metadata.file_name", r"\.gz$", ""))
    return type_raw(rows)


def _trigger(writer, available_now: bool):
    """Run continuously, or (``available_now``) process what has landed and stop."""
    return writer.trigger(availableNow=True) if available_now else writer


def start_trip_ingest(
    raw_stream: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Append valid trips (partitioned by year and month) and quarantined records, once each."""
    parsed = parse_trips(raw_stream).withColumns(
        {"year": F.year("trip_date"), "month": F.month("trip_date")}
    ).select(*STORED_COLUMNS)
    trips_q = _trigger(
        parsed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", f"{checkpoint_dir}/trips")
        .partitionBy("year", "month")
        .outputMode("append"),
        available_now,
    ).start()
    bad_q = _trigger(
        quarantine(raw_stream)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append"),
        available_now,
    ).start()
    return [trips_q, bad_q]


def start_dedup(raw_stream: DataFrame, table_path: str, checkpoint_dir: str,
                available_now: bool = False) -> StreamingQuery:
    """Append each valid record id once, whatever the order copies arrive in.

    The ids seen so far live in the query's state store (its checkpoint), so re-deliveries
    are dropped across restarts; a RocksDB state store keeps that state on disk.
    """
    spark = raw_stream.sparkSession
    # Every id ever seen is state: keep it on local disk (RocksDB) rather than in executor
    # memory, unless the session already chose a state store. The choice is recorded in the
    # checkpoint on the first run.
    if spark.conf.get(STATE_STORE_CONF, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    valid = parse_trips(raw_stream).select("record_id", *TRIP_COLUMNS)
    return _trigger(
        valid.dropDuplicates(["record_id"])
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"),
        available_now,
    ).start()


def _start_partials(
    raw_stream: DataFrame,
    partials_path: str,
    checkpoint_dir: str,
    summarise: Callable[[DataFrame], DataFrame],
    available_now: bool = False,
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            summarise(batch)
            .withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials_path)
        )

    return _trigger(
        raw_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir),
        available_now,
    ).start()


def hourly_departures(raw: DataFrame) -> DataFrame:
    """Departures per origin station and local hour window as written (offset ignored)."""
    trips = parse_trips(raw).filter(F.col("hour").isNotNull())
    start = F.make_timestamp_ntz(
        F.year("trip_date"), F.month("trip_date"), F.dayofmonth("trip_date"), F.col("hour"), F.lit(0), F.lit(0)
    )
    return trips.groupBy(start.alias("window_start"), F.col("start_station").alias("station")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def report_counts(raw: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Scoped trips and total seconds per year, dimension (age_range, user_type) and code."""
    scoped = scope_trips(parse_trips(raw), district, season)
    entries = F.array(
        F.struct(F.lit("age_range").alias("dimension"), F.col("age_range").alias("code")),
        F.struct(F.lit("user_type").alias("dimension"), F.col("user_type").alias("code")),
    )
    rows = scoped.select(F.year("trip_date").alias("year"), "travel_time_s", F.explode(entries).alias("e"))
    return rows.groupBy("year", "e.dimension", F.col("e.code").cast("int").alias("code")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("travel_time_s").alias("total_seconds")
    )


def start_hourly_departures(raw_stream: DataFrame, partials_path: str, checkpoint_dir: str,
                            available_now: bool = False) -> StreamingQuery:
    """Keep per-batch departure counts per station and hour; late records count in their hour."""
    return _start_partials(raw_stream, partials_path, checkpoint_dir, hourly_departures, available_now)


def start_running_report_counts(raw_stream: DataFrame, partials_path: str, checkpoint_dir: str,
                                district=DEFAULT_DISTRICT, season=None, available_now: bool = False) -> StreamingQuery:
    """Keep per-batch yearly counts and seconds by age range and user type."""
    return _start_partials(
        raw_stream, partials_path, checkpoint_dir, lambda b: report_counts(b, district, season), available_now
    )


def read_running_totals(
    spark: SparkSession,
    partials_path: str,
    keys: list[str],
    values: list[str],
    snapshot_path: str | None = None,
) -> DataFrame:
    """Current totals: the per-batch partials summed per key.

    With ``snapshot_path`` (written by :func:`snapshot_running_totals`), the snapshot's
    totals are combined with only the partials of later micro-batches, so reading does not
    grow with the stream's history.
    """
    partials = spark.read.parquet(partials_path)
    if snapshot_path is not None:
        snapshot = spark.read.parquet(snapshot_path)
        covered = snapshot.agg(F.max("through_batch")).scalar()
        partials = partials.filter(F.col("batch_id") > covered).select(*keys, *values).unionByName(
            snapshot.select(*keys, *values)
        )
    return partials.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def snapshot_running_totals(
    spark: SparkSession,
    partials_path: str,
    keys: list[str],
    values: list[str],
    snapshot_path: str,
    previous_snapshot: str | None = None,
) -> None:
    """Write the current totals to a new ``snapshot_path``, tagged with the last micro-batch
    they include. Nothing is deleted: old partials stay for audit, and readers given the
    snapshot skip the batches it covers."""
    partials = spark.read.parquet(partials_path)
    through = partials.agg(F.max("batch_id")).scalar()
    totals = read_running_totals(spark, partials_path, keys, values, previous_snapshot)
    totals.withColumn("through_batch", through).write.mode("errorifexists").parquet(snapshot_path)


def start_monthly_counts_with_watermark(
    raw_stream: DataFrame, sink_path: str, checkpoint_dir: str, lateness: str = "31 days",
    available_now: bool = False,
) -> StreamingQuery:
    """Emit each month's final trip count once the watermark closes it.

    Event time is the first day of the trip's month as written. The watermark trails the
    latest month seen by ``lateness``; a month is emitted (append mode, once) at the end of
    the micro-batch in which the watermark passes it, and its records arriving in any later
    micro-batch are dropped.

    A record dated after the month of the file delivering it cannot be a real delivery (the
    trip had not happened yet); such misfiled records are left out here, since a single one
    dated years ahead would move the watermark past every month still being delivered.
    """
    trips = parse_trips(raw_stream)
    file_month = F.regexp_extract("source_file", r"^([0-9]{6})", 1)
    trip_month = F.date_format("trip_date", "yyyyMM")
    trips = trips.filter((file_month == F.lit("")) | (trip_month <= file_month))
    month_start = F.to_timestamp(F.trunc("trip_date", "month"))
    counts = (
        trips.select(month_start.alias("month_start"))
        .withWatermark("month_start", lateness)
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.year("month_start").alias("year"), F.month("month_start").alias("month"), "trips"
        )
    )
    return _trigger(
        counts.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"),
        available_now,
    ).start()


# DuckDB statements of the per-batch summaries over trip_records; summed over every
# micro-batch they are also the final streamed totals.
HOURLY_DEPARTURES_SQL = f"""
SELECT make_timestamp(year(trip_date), month(trip_date), day(trip_date), hour, 0, 0) AS window_start,
       start_station AS station, count(*) AS trips
FROM ({VALID_TRIPS_SQL}) v WHERE hour IS NOT NULL GROUP BY ALL
"""
REPORT_COUNTS_SQL = f"""
WITH s AS (SELECT * FROM ({VALID_TRIPS_SQL}) v WHERE start_station BETWEEN 64 AND 91)
SELECT CAST(year(trip_date) AS INTEGER) AS year, 'age_range' AS dimension, age_range AS code, count(*) AS trips,
       CAST(sum(travel_time_s) AS BIGINT) AS total_seconds FROM s GROUP BY ALL
UNION ALL
SELECT CAST(year(trip_date) AS INTEGER), 'user_type', user_type, count(*), CAST(sum(travel_time_s) AS BIGINT)
FROM s GROUP BY ALL
"""

__all__ = [
    "hourly_departures",
    "read_running_totals",
    "report_counts",
    "start_dedup",
    "start_hourly_departures",
    "start_monthly_counts_with_watermark",
    "start_running_report_counts",
    "start_trip_ingest",
    "trip_file_stream",
]
