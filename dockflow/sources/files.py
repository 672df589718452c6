"""Reading raw monthly trip files and choosing which files belong to the data.

Raw files are line-delimited JSON, one record per line, named ``YYYYMM_*.json``. They are
read with a fixed schema - every field as text, so quoted numbers survive - and typed with
``try_cast`` into the raw table layout (``RAW_SCHEMA``), with the file name attached. Blank
lines are skipped; a malformed line becomes a record of NULLs that validation rejects.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockflow.schema import JSON_READ_SCHEMA, RAW_SCHEMA

JSON_SUFFIX = ".json"


def departure_text(value: Column) -> Column:
    """The departure time text, whether written as a string or as ``{"$date": "..."}``."""
    return F.when(F.ltrim(value).startswith("{"), F.get_json_object(value, "$['$date']")).otherwise(value)


def type_raw(json_rows: DataFrame) -> DataFrame:
    """Cast text fields read from JSON into the raw table layout."""
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name == "source_file":
            cols.append(F.col("source_file"))
        elif field.name == "unplug_hourTime":
            cols.append(departure_text(F.col(field.name)).alias(field.name))
        elif field.dataType == StringType():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return json_rows.select(*cols)


def read_trip_json(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw trip records of the given files or folders (not recursed), ``*.json`` only.

    Works with any Hadoop file system URI. Names starting with ``_`` or ``.`` are skipped,
    as Spark skips hidden files. An empty list gives an empty table with the raw schema.
    """
    path_list = [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))
    if not path_list:
        return spark.createDataFrame([], RAW_SCHEMA)
    rows = (
        spark.read.schema(JSON_READ_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", f"*{JSON_SUFFIX}")
        .json(path_list)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    return type_raw(rows)


def scan_trip_files(raw: DataFrame, file_names: Iterable[str] | None = None) -> DataFrame:
    """Raw records of the listed files whose names end in ``.json``; repeats kept.

    ``raw`` is the raw table of all delivered lines (``source_file`` says where each came
    from); ``None`` takes every file. Listing a file twice reads it once.
    """
    if file_names is None:
        return raw.filter(F.col("source_file").endswith(JSON_SUFFIX))
    names = sorted({n for n in file_names if n.endswith(JSON_SUFFIX)})
    if not names:
        return raw.filter(F.lit(False))
    return raw.filter(F.col("source_file").isin(names))


def union_trips(batches: Iterable[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """Concatenate raw batches by column name, keeping duplicates; none gives an empty table."""
    batches = list(batches)
    if not batches:
        if spark is None:
            raise ValueError("a SparkSession is needed to build an empty table")
        return spark.createDataFrame([], RAW_SCHEMA)
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def is_read_by_directory_scan(name: Column, is_directory: Column) -> Column:
    """Whether a directory read takes an entry as trip data: a visible ``*.json`` file."""
    return (
        ~is_directory
        & name.endswith(JSON_SUFFIX)
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def scan_trip_directory(listing: DataFrame) -> DataFrame:
    """Entries of a folder listing that a directory read takes as trip data.

    ``listing`` has ``file_name``, ``size_bytes`` and ``is_directory``; sub-folders are not
    entered. Output ``file_name, size_bytes``.
    """
    return listing.filter(is_read_by_directory_scan(F.col("file_name"), F.col("is_directory"))).select(
        "file_name", "size_bytes"
    )


MONTHLY_NAME = r"^([0-9]{4})(0[1-9]|1[0-2])_.*\.json$"


def scan_trip_year(listing: DataFrame, year: int) -> DataFrame:
    """Monthly files of one year by name: ``YYYYMM_*.json`` with month 01-12.

    Output ``file_name, month``; a correction file shares its month with the regular one.
    """
    name = F.col("file_name")
    ok = (
        ~F.col("is_directory")
        & name.rlike(MONTHLY_NAME)
        & (F.regexp_extract(name, MONTHLY_NAME, 1) == F.lit(f"{int(year):04d}"))
    )
    return listing.filter(ok).select("file_name", F.regexp_extract(name, MONTHLY_NAME, 2).cast("int").alias("month"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of one folder (``file_name, directory, size_bytes, modified_at,
    is_directory``) through the Hadoop file system API, for any supported URI."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for st in fs.listStatus(hpath):
        rows.append(
            (
                st.getPath().getName(),
                folder,
                int(st.getLen()),
                datetime.datetime.fromtimestamp(st.getModificationTime() / 1000.0, tz=datetime.timezone.utc),
                bool(st.isDirectory()),
            )
        )
    return spark.createDataFrame(
        rows, "file_name string, directory string, size_bytes bigint, modified_at timestamp, is_directory boolean"
    )


SCAN_TRIP_FILES_SQL = "SELECT * FROM trip_records WHERE source_file LIKE '%.json'"
SCAN_TRIP_DIRECTORY_SQL = """
SELECT file_name, size_bytes FROM trip_files
WHERE NOT is_directory AND file_name LIKE '%.json' AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
"""
SCAN_TRIP_YEAR_SQL = """
SELECT file_name, CAST(substr(file_name, 5, 2) AS INTEGER) AS month FROM trip_files
WHERE NOT is_directory AND regexp_full_match(file_name, '[0-9]{4}(0[1-9]|1[0-2])_.*[.]json')
  AND substr(file_name, 1, 4) = '2018'
"""
UNION_TRIPS_SQL = """
SELECT * FROM trip_records WHERE source_file IN (
  SELECT file_name FROM trip_files WHERE NOT is_directory AND regexp_full_match(file_name, '201[789](0[1-9]|1[0-2])_.*[.]json'))
"""
