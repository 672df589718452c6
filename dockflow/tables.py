"""Loading the input tables of a data folder.

A data folder holds ``trip_records`` (raw trip lines), ``bike_stations`` (the station
catalogue) and ``trip_files`` (a listing of the raw input folder), each as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.sources.ingest import TripStore
from dockflow.sources.parse import parse_trips


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records, one row per line of a monthly file."""
    return read_table(spark, data_dir, "trip_records")


def parsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed trips with lineage columns (see :func:`dockflow.sources.parse.validate`)."""
    return parse_trips(raw_trips(spark, data_dir))


def stored_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trips of a :class:`dockflow.sources.ingest.TripStore`, for repeated analysis.

    They hold every parsed column, so no operator has to parse raw text again, and a filter on
    ``year`` or ``month`` prunes partitions.
    """
    return TripStore(spark, path).trips()


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_stations")


def trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_files")
