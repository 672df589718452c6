"""Physical plans: filters reach the scan, only needed columns are read, no Python runs."""

import re

import pytest

from dockflow import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(spark, data_root):
    # Scan details are cut at 100 characters in plan strings by default.
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_district_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(jobs.top_departure_by_weekday(spark, data_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "In(idunplug_station" in pushed and "IsNotNull(ageRange)" in pushed


def test_only_needed_columns_are_read(spark, data_dir):
    plan = _plan(jobs.trips_by_age(spark, data_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert "zip_code" not in cols and "_id" not in cols and "user_day_code" not in cols
    assert {"ageRange", "idunplug_station", "unplug_hourTime"} <= cols


@pytest.mark.parametrize("name", ["station_traffic", "top_arrival_by_age", "mean_duration_by_user_type",
                                  "trips_by_month", "age_share", "year_coverage", "od_matrix", "dedup_trips",
                                  "file_quality_summary", "duration_outliers", "user_day_chains"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_partial_aggregation_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_departure_by_user_type(spark, data_dir))
    assert "partial_count" in plan
