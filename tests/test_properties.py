"""Invariants: seasons partition trips, results ignore time zone and partitioning."""

from dockflow import tables
from dockflow.functions.calendar import with_season
from dockflow.operators import filters, stations, usage


def test_seasons_partition_the_trips(spark, data_root):
    trips = tables.parsed_trips(spark, f"{data_root}/odd")
    total = trips.count()
    parts = sum(filters.filter_season(trips, s).count() for s in ["Spring", "Summer", "Fall", "Winter"])
    assert parts == total
    assert with_season(trips).filter("season IS NULL").count() == 0


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    trips = tables.parsed_trips(spark, f"{data_root}/sf0.01")
    before = sorted(map(tuple, stations.top_departure_by_weekday(trips).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = sorted(map(tuple, stations.top_departure_by_weekday(trips).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_results_do_not_depend_on_partitioning(spark, data_root):
    trips = tables.parsed_trips(spark, f"{data_root}/sf0.01")
    a = sorted(map(tuple, usage.mean_duration_by_user_type(trips).collect()))
    b = sorted(map(tuple, usage.mean_duration_by_user_type(trips.repartition(7)).collect()))
    assert a == b


def test_counts_by_age_and_type_and_month_agree(spark, data_root):
    trips = tables.parsed_trips(spark, f"{data_root}/sf0.01")
    def per_year(df):
        return {r.year: r.t for r in df.groupBy("year").agg({"trips": "sum"}).withColumnRenamed("sum(trips)", "t").collect()}
    assert per_year(usage.trips_by_age(trips)) == per_year(usage.trips_by_user_type(trips)) == per_year(
        usage.trips_by_month(trips))
