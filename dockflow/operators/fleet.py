"""Bikes and docks where riders need them: the stock a station starts its day with, the bikes to
carry after each day, and the stations where new docks help most.

Trips are counted per station and hour or day before anything else, so all later steps work on
tables bounded by stations and days, however many trips there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.operators.common import small_side
from dockflow.operators.network import station_daily_net_flow
from dockflow.session import materialize
from dockflow.sources.parse import VALID_TRIPS_SQL

EARTH_RADIUS_M = 6_371_000

# A bike that is away for more than a thousand years (a corrupt duration) counts as never returned.
MAX_TRIP_SECONDS = 1000 * 366 * 86_400


def hourly_moves(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per ``station, day, hour``; trips without a readable hour are left out.

    A trip leaves within its departure hour and arrives its duration after that hour's start,
    possibly on a later day. Negative durations count as 0 and clock changes are ignored.
    """
    seconds = "(hour * 3600 + greatest(travel_time_s, 0L))"
    departure = "named_struct('station', start_station, 'day', trip_date, 'hour', hour, 'departures', 1L, 'arrivals', 0L)"
    arrival = (
        f"named_struct('station', end_station, 'day', date_add(trip_date, CAST({seconds} DIV 86400 AS INT)), "
        f"'hour', CAST({seconds} % 86400 DIV 3600 AS INT), 'departures', 0L, 'arrivals', 1L)"
    )
    ends = f"IF(travel_time_s > {MAX_TRIP_SECONDS}, array({departure}), array({departure}, {arrival}))"
    return trips.filter("hour IS NOT NULL").selectExpr(f"inline({ends})").groupBy("station", "day", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )


def station_opening_stock(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes and free docks that each catalogue station needs when its day starts.

    Within an hour departures come first when bikes are counted and arrivals come first when free
    docks are, so the stock suffices in whatever order the trips of an hour happen. ``fits`` says
    whether the station has docks for both needs, that is, whether it gets through the day without
    a truck. One row per station and day with a departure or an arrival.
    """
    docks = small_side(stations.select(F.col("id").alias("station"), "total_bases").dropDuplicates(["station"]))
    so_far = Window.partitionBy("station", "day").orderBy("hour")
    gone, come = F.sum("departures").over(so_far), F.sum("arrivals").over(so_far)
    running = hourly_moves(trips).join(docks, "station").withColumns({
        "bikes": gone - come + F.col("arrivals"), "free": come - gone + F.col("departures"),
    })
    needs = running.groupBy("station", "day", "total_bases").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.expr("greatest(max(bikes), 0L) AS bikes_needed"), F.expr("greatest(max(free), 0L) AS docks_needed"),
    )
    return needs.selectExpr(
        "station", "day", "departures", "arrivals", "bikes_needed", "docks_needed", "bikes_needed + docks_needed <= total_bases AS fits"
    )


def allocate_new_docks(opening_stock: DataFrame, stations: DataFrame, n: int = 100) -> DataFrame:
    """Where to build ``n`` new docks so that stations run short as little as possible.

    ``opening_stock`` is the result of :func:`station_opening_stock`. A station's shortage on a day is
    what it needs beyond its docks. Its d-th new dock helps on every day with a shortage of d or more,
    so each dock helps at most as much as the one before it, and taking the ``n`` most helpful docks of
    all stations gives the least total shortage. Ties go to the lowest station id. Docks that would
    help on no day are not built.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    docks = small_side(stations.select(F.col("id").alias("station"), "total_bases").dropDuplicates(["station"]))
    short = materialize(
        opening_stock.join(docks, "station").selectExpr("station", "bikes_needed + docks_needed - total_bases AS shortage")
        .filter("shortage > 0").groupBy("station", "shortage").agg(F.count("*").alias("days"))
    )
    from_worst = Window.partitionBy("station").orderBy(F.desc("shortage"))
    built = (
        short.withColumns({"helped": F.sum("days").over(from_worst), "below": F.lead("shortage", 1, 0).over(from_worst)})
        .selectExpr("station", "helped", f"explode(sequence(below + 1, least(shortage, below + {int(n)}))) AS dock")
        .orderBy(F.desc("helped"), "station", "dock").limit(int(n))
        .groupBy("station").agg(F.count("*").alias("new_docks"), F.sum("helped").alias("relieved"))
    )
    before = short.groupBy("station").agg(F.sum(F.col("shortage") * F.col("days")).alias("shortage_before"))
    return built.join(before, "station").selectExpr("station", "new_docks", "shortage_before", "shortage_before - relieved AS shortage_after")


def great_circle(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Metres between positions in degrees; arrays broadcast."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def cheapest_transfers(surplus: np.ndarray, lack: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How many bikes each giver (row) sends to each taker (column) at the least total cost.

    As many bikes are moved as the smaller of both totals allows. Every round sends bikes to the
    taker that is cheapest to serve: straight from a giver with bikes left, or by taking over what
    another giver sends to one taker so that this giver can serve the next. ``cost`` holds whole numbers.
    """
    far = np.int64(1) << 60
    surplus, lack, sent = surplus.copy(), lack.copy(), np.zeros(cost.shape, np.int64)
    givers, takers = np.arange(len(surplus)), np.arange(len(lack))
    while surplus.any() and lack.any():
        to_giver, to_taker = np.where(surplus > 0, 0, far), np.full(len(lack), far)
        giver_before, taker_before = np.zeros(len(lack), np.int64), np.full(len(surplus), -1)
        while True:
            paths = to_giver[:, None] + cost
            giver = paths.argmin(0)
            better = paths[giver, takers] < to_taker
            if not better.any():
                break
            to_taker[better], giver_before[better] = paths[giver, takers][better], giver[better]
            paths = np.where(sent > 0, to_taker - cost, far)
            taker = paths.argmin(1)
            better = paths[givers, taker] < to_giver
            to_giver[better], taker_before[better] = paths[givers, taker][better], taker[better]
        last = taker = int(np.where(lack > 0, to_taker, far).argmin())
        more, less = [], []
        while True:
            giver = int(giver_before[taker])
            more.append((giver, taker))
            taker = int(taker_before[giver])
            if taker < 0:
                break
            less.append((giver, taker))
        bikes = min(surplus[giver], lack[last], *(sent[way] for way in less))
        for way in more:
            sent[way] += bikes
        for way in less:
            sent[way] -= bikes
        surplus[giver] -= bikes
        lack[last] -= bikes
    return sent


def _transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The transfers of every row, which lists the stations of one day and district."""
    for batch in batches:
        ends = np.cumsum(batch["net"].value_lengths().to_numpy())
        station, net, lat, lon = (batch[c].flatten().to_numpy() for c in ("station", "net", "latitude", "longitude"))
        found = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0),)]
        for row, own in enumerate(np.split(np.arange(len(net)), ends[:-1])):
            give, take = own[net[own] > 0], own[net[own] < 0]
            metres = great_circle(lat[give, None], lon[give, None], lat[take], lon[take])
            sent = cheapest_transfers(net[give], -net[take], np.rint(metres * 1000).astype(np.int64))
            i, j = np.nonzero(sent)
            found.append((np.full(len(i), row), station[give[i]], station[take[j]], sent[i, j], metres[i, j]))
        row, start, end, bikes, metres = map(np.concatenate, zip(*found))
        yield pa.record_batch({
            "trip_date": batch["trip_date"].take(pa.array(row)), "district": batch["district"].take(pa.array(row)),
            "from_station": start, "to_station": end, "bikes": bikes, "metres": metres,
        })


def plan_rebalancing(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes to carry after each day between the stations of a district, over the least distance.

    Stations that gained bikes that day give them to stations that lost some, as many as both sides
    allow; no plan moves as many bikes over fewer bike metres. Stations that the catalogue lacks or
    gives no position for take no part. Each day and district is solved by itself, from one entry per station.
    """
    catalogue = small_side(
        stations.select(F.col("id").alias("station"), "district", "latitude", "longitude").dropna().dropDuplicates(["station"])
    )
    net = station_daily_net_flow(trips).filter("net <> 0").select("trip_date", "station", "net").join(catalogue, "station")
    days = (
        net.groupBy("trip_date", "district").agg(F.array_sort(F.collect_list(F.struct("station", "net", "latitude", "longitude"))).alias("s"))
        .filter("exists(s, x -> x.net > 0) AND exists(s, x -> x.net < 0)")
        .select("trip_date", "district", "s.station", "s.net", "s.latitude", "s.longitude")
    )
    # The rows are small but take long, so they are dealt out by number instead of by size.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return days.repartition(tasks, "trip_date", "district").mapInArrow(
        _transfers, "trip_date date, district string, from_station long, to_station long, bikes long, metres double"
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

STATION_OPENING_STOCK_SQL = f"""
WITH t AS (SELECT *, CAST(trip_date AS TIMESTAMP) + to_hours(hour) AS leaves FROM ({VALID_TRIPS_SQL}) v WHERE hour IS NOT NULL),
moves AS (SELECT start_station AS station, leaves AS since, 1 AS dep, 0 AS arr FROM t
          UNION ALL SELECT end_station, date_trunc('hour', leaves + to_seconds(greatest(travel_time_s, 0))), 0, 1 FROM t),
hourly AS (SELECT station, CAST(since AS DATE) AS day, since, sum(dep) AS dep, sum(arr) AS arr FROM moves GROUP BY ALL),
running AS (SELECT *, sum(dep - arr) OVER (PARTITION BY station, day ORDER BY since) AS lost FROM hourly)
SELECT station, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(greatest(max(lost + arr), 0) AS BIGINT) AS bikes_needed, CAST(greatest(max(dep - lost), 0) AS BIGINT) AS docks_needed,
       greatest(max(lost + arr), 0) + greatest(max(dep - lost), 0) <= any_value(total_bases) AS fits
FROM running JOIN bike_stations ON id = station GROUP BY station, day
"""
ALLOCATE_NEW_DOCKS_SQL = f"""
WITH short AS (SELECT station, bikes_needed + docks_needed - total_bases AS shortage
               FROM ({STATION_OPENING_STOCK_SQL}) o JOIN bike_stations ON id = station WHERE NOT fits),
docks AS (SELECT station, dock, count(*) AS helped FROM (SELECT station, unnest(range(shortage)) AS dock FROM short) d GROUP BY ALL),
built AS (SELECT * FROM docks ORDER BY helped DESC, station, dock LIMIT 100)
SELECT station, count(*) AS new_docks,
       (SELECT CAST(sum(shortage) AS BIGINT) FROM short s WHERE s.station = b.station) AS shortage_before,
       (SELECT CAST(sum(shortage) AS BIGINT) FROM short s WHERE s.station = b.station) - CAST(sum(helped) AS BIGINT) AS shortage_after
FROM built b GROUP BY station
"""
# How many bikes a plan moves per day and district; which pairs it uses may differ between plans.
BIKES_TO_MOVE_SQL = f"""
WITH ends AS (SELECT trip_date, start_station AS station, -1 AS gain FROM ({VALID_TRIPS_SQL}) v
              UNION ALL SELECT trip_date, end_station, 1 FROM ({VALID_TRIPS_SQL}) w),
net AS (SELECT trip_date, district, station, sum(gain) AS net FROM ends JOIN bike_stations ON id = station GROUP BY ALL)
SELECT trip_date, district, CAST(least(sum(greatest(net, 0)), sum(greatest(-net, 0))) AS BIGINT) AS bikes
FROM net GROUP BY trip_date, district HAVING least(sum(greatest(net, 0)), sum(greatest(-net, 0))) > 0
"""
