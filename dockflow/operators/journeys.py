"""What riders do within a day: chains of connected trips, and sequences of stations that many share.

Both follow the order of a rider-day's trips. Trips are sorted across all tasks into parts of similar
size, and every part is walked by itself. What a part needs from those before it is one row each,
so a rider-day with very many trips is spread over as many tasks as any others with as many trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.operators.common import small_side
from dockflow.operators.quality import dedup_trips
from dockflow.session import materialize
from dockflow.sources.parse import VALID_TRIPS_SQL

DAY = ["user_day_code", "trip_date"]
IN_PART = "OVER (PARTITION BY part ORDER BY place)"


def _ordered_legs(trips: DataFrame) -> DataFrame:
    """The trips of all rider-days in order, each with the trip before it.

    Adds ``part`` and ``place``, which ascend in that order, and ``last``: the rider-day and
    destination of the previous trip.
    """
    order = [*DAY, "hour", "start_station", "end_station", "travel_time_s", "record_id"]
    legs = trips.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    legs = materialize(legs.withColumn("part", F.expr("shiftright(place, 33)")))
    # Every part goes to a task of its own: dealt by hash, several could meet in one and fill its memory.
    legs = legs.repartitionByRange(max(1, 2 * legs.rdd.getNumPartitions()), "part")
    own = f"struct({', '.join(DAY)}, end_station)"
    ends = legs.groupBy("part").agg(F.expr(f"max_by({own}, place) AS end")).selectExpr("part", "lag(end) OVER (ORDER BY part) AS before")
    return legs.join(F.broadcast(ends), "part").withColumn("last", F.expr(f"coalesce(lag({own}) {IN_PART}, before)")).drop("before")


def user_day_chains(trips: DataFrame) -> DataFrame:
    """Chains of a rider-day's trips, each starting where the previous trip ended.

    Trips of one code and date are ordered by departure hour as written, then origin, destination
    and duration; a trip whose origin differs from the previous destination opens a new chain. Trips
    without a code are left out. Chains are numbered within each part first. The number of chains that a
    rider-day opened in earlier parts is then added, and the pieces of a chain are joined.
    """
    follows = F.expr("last.user_day_code <=> user_day_code AND last.trip_date <=> trip_date AND last.end_station <=> start_station")
    legs = _ordered_legs(trips.filter("user_day_code IS NOT NULL")).withColumn("opens", (~follows).cast("long"))
    so_far = Window.partitionBy("part", *DAY).orderBy("place")
    pieces = materialize(
        legs.withColumn("chain", F.sum("opens").over(so_far)).groupBy("part", *DAY, "chain").agg(
            F.count("*").alias("legs"), F.min_by("start_station", "place").alias("first"), F.max_by("end_station", "place").alias("last"),
            F.max("place").alias("place"),
        )
    )
    # Only the rider-day at the end of a part can go on in the next.
    ends = pieces.groupBy("part").agg(F.max_by(F.struct(*DAY, "chain"), "place").alias("end")).select("part", "end.*")
    running = F.sum("chain").over(Window.partitionBy(*DAY).orderBy("part"))
    opened = ends.withColumn("opened", running).select(
        *DAY, F.lead("part").over(Window.orderBy("part")).alias("part"), "opened"
    ).filter("part IS NOT NULL")
    chains = pieces.join(F.broadcast(opened), ["part", *DAY], "left").withColumn("chain", F.expr("chain + coalesce(opened, 0)"))
    return chains.groupBy(*DAY, "chain").agg(
        F.sum("legs").alias("legs"), F.min_by("first", "part").alias("first_station"), F.max_by("last", "part").alias("last_station")
    ).selectExpr(*DAY, "CAST(chain AS INT) AS chain_no", "legs", "first_station", "last_station")


def _visits(trips: DataFrame) -> DataFrame:
    """Stations in the order of their visits: ``seq`` counts all visits and ``day`` all rider-days."""
    same_day = "(last.user_day_code <=> user_day_code AND last.trip_date <=> trip_date)"
    stops = _ordered_legs(trips).selectExpr(
        "part", "place", f"CAST(NOT {same_day} AS LONG) AS new_day",
        f"concat(IF({same_day} AND last.end_station = start_station, array(), array(start_station)), IF(end_station = start_station, array(), array(end_station))) AS stops",
    )
    stops = materialize(stops.selectExpr("part", "stops", "new_day", f"sum(new_day) {IN_PART} AS day", f"sum(size(stops)) {IN_PART} - size(stops) AS seq"))
    before = stops.groupBy("part").agg(F.sum("new_day").alias("days"), F.sum(F.size("stops")).alias("visits")).selectExpr(
        "part", "sum(days) OVER (ORDER BY part) - days AS days", "sum(visits) OVER (ORDER BY part) - visits AS visits"
    )
    return stops.join(F.broadcast(before), "part").selectExpr("day + days AS day", "seq + visits AS seq", "posexplode(stops) AS (i, station)").selectExpr(
        "seq + i AS seq", "day", "station"
    )


def frequent_station_sequences(trips: DataFrame, k: int = 5) -> DataFrame:
    """Sequences of two or more stations visited one directly after the other on ``k`` or more rider-days.

    Repeated records count once, and trips without a readable hour are left out. A rider-day visits
    each trip's origin, then its destination; a station that follows itself is one visit. It counts
    once for a sequence, however often it holds it. A sequence can only be frequent if both the one
    without its last visit and the one without its first are. So each round joins the places of two
    frequent sequences that overlap in all but one visit, and only frequent ones are carried on.
    """
    places = materialize(_visits(dedup_trips(trips, also=["hour"]).filter("hour IS NOT NULL")).selectExpr("seq", "day", "station AS name", "station AS last"))
    frequent = places.select("name", F.array("name").alias("stations")).distinct()
    found = []
    while True:
        # A sequence is named by its first place in the visits.
        following = places.selectExpr("seq - 1 AS seq", "day", "name AS right", "last")
        longer = materialize(places.selectExpr("seq", "day", "name AS left").join(following, ["seq", "day"]))
        counts = longer.groupBy("left", "right", "last").agg(F.count_distinct("day").alias("rider_days"), F.min("seq").alias("name"))
        frequent = materialize(
            counts.filter(F.col("rider_days") >= k).join(frequent.select(F.col("name").alias("left"), "stations"), "left")
            .select("left", "right", "name", F.concat("stations", F.array("last")).alias("stations"), "rider_days")
        )
        found.append(frequent)
        if frequent.isEmpty():
            break
        places = materialize(longer.join(small_side(frequent.select("left", "right", "name")), ["left", "right"]).select("seq", "day", "name", "last"))
    result = found[0]
    for sequences in found[1:]:
        result = result.unionByName(sequences)
    return result.select("stations", F.size("stations").alias("visits"), "rider_days")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

USER_DAY_CHAINS_SQL = f"""
WITH t AS (SELECT * FROM ({VALID_TRIPS_SQL}) v WHERE user_day_code IS NOT NULL),
m AS (SELECT *, row_number() OVER w AS seq, lag(end_station) OVER w AS prev_end FROM t
      WINDOW w AS (PARTITION BY user_day_code, trip_date
                   ORDER BY hour NULLS FIRST, start_station, end_station, travel_time_s)),
c AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR prev_end <> start_station THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_day_code, trip_date ORDER BY seq ROWS UNBOUNDED PRECEDING) AS chain_no FROM m)
SELECT user_day_code, trip_date, CAST(chain_no AS INTEGER) AS chain_no, count(*) AS legs,
       arg_min(start_station, seq) AS first_station, arg_max(end_station, seq) AS last_station
FROM c GROUP BY user_day_code, trip_date, chain_no
"""
FREQUENT_STATION_SEQUENCES_SQL = f"""
WITH once AS (SELECT * FROM ({VALID_TRIPS_SQL}) v QUALIFY row_number() OVER (
  PARTITION BY record_id ORDER BY source_file, travel_time_s, start_station, age_range, user_day_code, end_station, trip_date, user_type) = 1),
days AS (SELECT user_day_code, trip_date,
                flatten(list([start_station, end_station] ORDER BY hour, start_station, end_station, travel_time_s)) AS stops
         FROM once WHERE hour IS NOT NULL GROUP BY ALL),
visits AS (SELECT row_number() OVER () AS day, list_filter(stops, lambda x, i: i = 1 OR stops[i - 1] <> x) AS stops FROM days),
starts AS (SELECT day, stops, unnest(range(1, len(stops))) AS low FROM visits),
parts AS (SELECT DISTINCT day, stops[low:high] AS stations FROM (SELECT *, unnest(range(low + 1, len(stops) + 1)) AS high FROM starts) s)
SELECT stations, CAST(len(stations) AS INTEGER) AS visits, count(*) AS rider_days FROM parts GROUP BY stations HAVING count(*) >= 5
"""
