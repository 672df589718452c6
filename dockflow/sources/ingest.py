"""The stored trip table: parsed trips and invalid records, loaded in bulk or file by file.

Every load writes its records into a partition of its own and then names, in a list of loads, the
files it held. Readers take each file's records from the load that held it last. A file that is
delivered again is thus replaced in one step, a load that stops midway changes nothing for readers,
and loading one file never touches another's records, whatever months they fall in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.schema import RAW_SCHEMA, STORED_COLUMNS
from dockflow.sources.files import read_trip_json
from dockflow.sources.parse import parse_trips, validate

LOADS = "file_name string, load string, loaded_at timestamp"


def stored_trips(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parsed trips in the stored layout: the seven trip columns, year, month, source file."""
    parsed = parse_trips(raw, on_error)
    return parsed.withColumns({"year": F.year("trip_date"), "month": F.month("trip_date")}).select(*STORED_COLUMNS)


def _records(raw: DataFrame, load: str, on_error: str = "drop") -> DataFrame:
    if on_error == "drop":
        checked = validate(raw)
    else:
        checked = parse_trips(raw, on_error).withColumn("reason", F.lit(None).cast("string"))
    return checked.withColumns({
        "load": F.lit(load), "valid": F.col("reason").isNull(), "year": F.year("trip_date"), "month": F.month("trip_date"),
    })


class TripStore:
    """A folder with the stored trips, partitioned by load, validity, year and month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = _records(spark.createDataFrame([], RAW_SCHEMA), "").schema
        spark.createDataFrame([], LOADS).write.mode("ignore").parquet(f"{self.path}/loads")

    def load(self, raw: DataFrame, files: Iterable[str] = (), on_error: str = "drop") -> None:
        """Store the records of ``raw``, replacing all earlier records of the same files.

        ``files`` names files that may have come without any record. ``on_error="fail"`` stops at
        the first invalid record, leaving the stored trips as they were. The input is read once.
        """
        load = uuid.uuid4().hex
        _records(raw, load, on_error).write.mode("append").partitionBy("load", "valid", "year", "month").parquet(f"{self.path}/records")
        held = self._all_records().filter(F.col("load") == load).select(F.col("source_file").alias("file_name"))
        named = self.spark.createDataFrame([(name,) for name in files], "file_name string")
        entries = held.unionByName(named).distinct().withColumns({"load": F.lit(load), "loaded_at": F.current_timestamp()})
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def load_json(self, path: str | Iterable[str], on_error: str = "drop") -> None:
        """Load raw JSON trip files: files or folders, any Hadoop URI."""
        paths = [path] if isinstance(path, str) else list(path)
        self.load(read_trip_json(self.spark, paths), [p.rsplit("/", 1)[-1] for p in paths if p.endswith(".json")], on_error)

    def loaded_files(self) -> list[str]:
        """Names of the files loaded so far."""
        return sorted(r.file_name for r in self._loads().select("file_name").distinct().collect())

    def resume(self, raw: DataFrame, file_names: Iterable[str]) -> list[str]:
        """Load the files not loaded yet one by one, in name order, from a table that holds them all."""
        pending = sorted(set(file_names).difference(self.loaded_files()))
        for name in pending:
            self.load(raw.filter(F.col("source_file") == name), [name])
        return pending

    def trips(self) -> DataFrame:
        """Valid trips with ``year``, ``month`` and every parsed column; filters on year prune files."""
        return self._current().filter("valid").drop("valid", "reason")

    def quarantine(self) -> DataFrame:
        """Invalid records with their file and the first failing check."""
        return self._current().filter("NOT valid").select("source_file", "record_id", "reason")

    def _loads(self) -> DataFrame:
        return self.spark.read.schema(LOADS).parquet(f"{self.path}/loads")

    def _all_records(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(f"{self.path}/records")

    def _current(self) -> DataFrame:
        latest = self._loads().groupBy(F.col("file_name").alias("source_file")).agg(F.max_by("load", "loaded_at").alias("load"))
        # Naming the loads keeps readers from opening the files of those that were replaced or stopped.
        loads = [r.load for r in latest.select("load").distinct().collect()]
        return self._all_records().filter(F.col("load").isin(loads)).join(latest, ["source_file", "load"], "left_semi").drop("load")
