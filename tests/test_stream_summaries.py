"""The per-micro-batch summaries of the streaming jobs, run as batch over whole tables."""

import gzip

import duckdb
import pytest

from dockflow import tables
from dockflow.streaming import jobs as sj


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("summary, sql", [(sj.hourly_departures, sj.HOURLY_DEPARTURES_SQL),
                                          (sj.report_counts, sj.REPORT_COUNTS_SQL)])
def test_batch_summary_matches_duckdb(spark, data_root, dataset, summary, sql):
    d = f"{data_root}/{dataset}"
    got = sorted(tuple(map(str, r)) for r in summary(tables.raw_trips(spark, d)).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trip_records AS SELECT * FROM read_parquet('{d}/trip_records.parquet')")
    assert got == sorted(tuple(map(str, r)) for r in con.execute(sql).fetchall())


def test_stream_reads_compressed_files_under_their_plain_name(spark, scratch_dir):
    # Made-up records: one in a compressed file and one in a plain file.
    with gzip.open(f"{scratch_dir}/201803_trips.json.gz", "wt") as packed, open(f"{scratch_dir}/201804_trips.json", "w") as plain:
        packed.write('{"_id": "a", "travel_time": 60}\n')
        plain.write('{"_id": "b", "travel_time": 90}\n')
    stream = sj.trip_file_stream(spark, scratch_dir)
    query = stream.writeStream.format("memory").queryName("landed_files").trigger(availableNow=True).start()
    query.awaitTermination()
    found = spark.table("landed_files").select("_id", "source_file", "travel_time").collect()
    assert sorted(map(tuple, found)) == [("a", "201803_trips.json", 60), ("b", "201804_trips.json", 90)]
