"""Intermediate tables in the shared checkpoint folder, removed once they are not needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import new_work_dir


class Workspace:
    """A new folder for the intermediate tables of one run.

    Every table is written as Parquet and read back: later steps start from the files, so a
    lost executor costs no recomputation of earlier steps. Leaving the ``with`` block deletes
    the folder; whatever a caller returns must have been written elsewhere before.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = new_work_dir(spark, purpose)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error) -> None:
        self._delete(self.path)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete one table that no later step reads."""
        self._delete(f"{self.path}/{name}")

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result into a folder of its own and return the table that reads it."""
    return Workspace(df.sparkSession, purpose).keep(df, "result")
