"""The trip warehouse: one stored table from which every analysis reads.

A trip carries its hour, season, docks, cleaned postal code and districts, so that no analysis has to
parse raw files or look up the catalogue again. Each build writes a folder of its own and is then
entered in a list of finished builds. Readers use the latest entry: a build that stops midway
changes nothing for them, and a rerun replaces the table in one step. Earlier builds stay readable
by name until their folders under ``builds`` are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.functions.calendar import season_sql
from dockflow.operators.common import small_side
from dockflow.operators.quality import clean_zip
from dockflow.schema import RAW_SCHEMA
from dockflow.session import materialize
from dockflow.sources.parse import CALENDAR_TRIPS_SQL, validate

WAREHOUSE_COLUMNS = [
    "record_id", "source_file", "is_repeat", "user_day_code", "age_range", "user_type", "trip_date", "year", "month", "hour", "season",
    "start_station", "end_station", "start_dock", "end_dock", "start_district", "end_district", "travel_time_s", "zip",
]
BUILDS = "build string, finished_at timestamp"
# Hashes of repeated ids sent to every task, at most; with more, the rows of all ids are shuffled.
MAX_REPEATED = 4_000_000


def mark_repeats(records: DataFrame) -> DataFrame:
    """Add ``is_repeat``, false for one row per ``record_id`` and validity: one from the earliest file by name.

    Few ids come more than once, as a rule. Then only their rows are shuffled, and all others stay where they are.
    """
    hashed = records.withColumn("id_hash", F.xxhash64("record_id"))
    repeated = materialize(hashed.groupBy("id_hash").count().filter("count > 1").select("id_hash"))
    if repeated.count() > MAX_REPEATED:
        return _mark_repeated(records)
    repeated = F.broadcast(repeated)
    # An id that shares its hash with another is looked at too, which changes nothing.
    rest = hashed.join(repeated, "id_hash", "left_anti").drop("id_hash").withColumn("is_repeat", F.lit(False))
    return rest.unionByName(_mark_repeated(hashed.join(repeated, "id_hash", "left_semi").drop("id_hash")))


def _mark_repeated(records: DataFrame) -> DataFrame:
    """Add ``is_repeat`` by comparing the rows of each ``record_id``.

    Equal rows are counted first. What is then ordered per record is one row for each file that
    holds it, however often a file repeats it.
    """
    columns = records.columns
    first = Window.partitionBy("record_id", F.col("reason").isNull()).orderBy("source_file", *sorted(set(columns) - {"record_id", "source_file", "reason"}))
    counted = records.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn("place", F.row_number().over(first))
    return counted.selectExpr(*columns, "explode(sequence(1L, copies)) AS copy", "place").selectExpr(*columns, "place > 1 OR copy > 1 AS is_repeat")


def warehouse_records(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """All raw records in the layout of the warehouse, invalid ones with the ``reason``.

    A missing hour, dock, postal code or catalogue row never drops or multiplies a trip.
    """
    records = mark_repeats(validate(raw, {"start_dock": "idunplug_base", "end_dock": "idplug_base"}).drop("departure_text"))
    districts = small_side(stations.select("id", "district").dropDuplicates(["id"]))
    for end in ("start", "end"):
        records = records.join(districts.toDF(f"{end}_station", f"{end}_district"), f"{end}_station", "left")
    return records.withColumns({
        "year": F.year("trip_date"), "month": F.month("trip_date"), "season": F.expr(season_sql("trip_date")), "zip": clean_zip(F.col("zip_code")),
        "start_district": F.coalesce("start_district", F.lit("unknown")), "end_district": F.coalesce("end_district", F.lit("unknown")),
        "valid": F.col("reason").isNull(),
    }).select(*WAREHOUSE_COLUMNS, "reason", "valid")


class TripWarehouse:
    """A folder with the builds of the warehouse; trips lie apart from invalid records, by year and month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        spark.createDataFrame([], BUILDS).write.mode("ignore").parquet(f"{self.path}/finished")

    def build(self, raw: DataFrame, stations: DataFrame) -> str:
        """Replace the table by one made from all records of ``raw``; returns the build's name."""
        name = uuid.uuid4().hex
        records = warehouse_records(raw, stations)
        # Gather each month into files of full size instead of a small one from every task.
        records.hint("rebalance", "valid", "year", "month").write.partitionBy("valid", "year", "month").parquet(f"{self.path}/builds/{name}")
        entry = self.spark.range(1).select(F.lit(name).alias("build"), F.current_timestamp().alias("finished_at"))
        entry.write.mode("append").parquet(f"{self.path}/finished")
        return name

    def builds(self) -> list[str]:
        """Names of the finished builds, the latest first."""
        finished = self.spark.read.schema(BUILDS).parquet(f"{self.path}/finished")
        return [r.build for r in finished.orderBy(F.desc("finished_at"), "build").collect()]

    def trips(self, build: str | None = None) -> DataFrame:
        """The valid trips of the latest build, or of a named one; a filter on ``year`` reads that year only."""
        return self._records(build).filter("valid").select(*WAREHOUSE_COLUMNS)

    def quarantine(self, build: str | None = None) -> DataFrame:
        """Invalid records with their file and the first failing check."""
        return self._records(build).filter("NOT valid").select("source_file", "record_id", "reason")

    def _records(self, build: str | None) -> DataFrame:
        names = self.builds()
        if not names or build not in (None, *names):
            raise ValueError(f"no finished build {build or ''} in {self.path}")
        empty = warehouse_records(self.spark.createDataFrame([], RAW_SCHEMA), self.spark.createDataFrame([], "id long, district string"))
        return self.spark.read.schema(empty.schema).parquet(f"{self.path}/builds/{build or names[0]}")


# DuckDB statement of the trips; which of several equal rows is the repeat does not matter.
TRIP_WAREHOUSE_SQL = f"""
SELECT c.record_id, c.source_file,
       row_number() OVER (PARTITION BY c.record_id ORDER BY c.source_file) > 1 AS is_repeat,
       c.user_day_code, c.age_range, c.user_type, c.trip_date, c.year, c.month, c.hour,
       CASE WHEN c.month * 100 + c.day BETWEEN 320 AND 620 THEN 'Spring' WHEN c.month * 100 + c.day BETWEEN 621 AND 921 THEN 'Summer'
            WHEN c.month * 100 + c.day BETWEEN 922 AND 1220 THEN 'Fall' ELSE 'Winter' END AS season,
       c.start_station, c.end_station, d.idunplug_base AS start_dock, d.idplug_base AS end_dock,
       COALESCE(s.district, 'unknown') AS start_district, COALESCE(e.district, 'unknown') AS end_district, c.travel_time_s,
       CASE WHEN regexp_full_match(regexp_replace(COALESCE(c.zip_code, ''), '\\s', '', 'g'), '[0-9]{{5}}')
            THEN regexp_replace(c.zip_code, '\\s', '', 'g') ELSE 'unknown' END AS zip
FROM ({CALENDAR_TRIPS_SQL}) c
JOIN (SELECT DISTINCT _id, source_file, idunplug_base, idplug_base FROM trip_records) d ON d._id = c.record_id AND d.source_file = c.source_file
LEFT JOIN bike_stations s ON s.id = c.start_station
LEFT JOIN bike_stations e ON e.id = c.end_station
"""
