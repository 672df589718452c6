"""Lasting changes in how much a station is used."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import materialize


def best_runs(departures: np.ndarray, totals: np.ndarray, penalty: float) -> list[int]:
    """The first month of each run, for the split of a station's months with the least sum of costs.

    A run of months costs ``-2 X ln(X / N)`` plus the penalty, with X the station's departures in them and N
    those of all stations. The best split up to each month is found from those before it. A start
    that costs more than the best split, penalty aside, can never catch up and is dropped. Of equal
    sums, fewer runs win, then earlier breaks.
    """
    own, all_stations = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (departures, totals))
    sums, runs, starts = np.zeros(len(own)), [[]], np.array([0])
    for end in range(1, len(own)):
        part = own[end] - own[starts]
        cost = sums[starts] - 2 * part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, all_stations[end] - all_stations[starts], 1))
        slack = 1e-12 * (1 + abs(cost.min()))
        equal = starts[cost <= cost.min() + slack]
        runs.append(min(([*runs[i], int(i)] for i in equal), key=lambda own_starts: (len(own_starts), own_starts)))
        sums[end] = cost.min() + penalty
        starts = np.append(starts[cost <= sums[end] + slack], end)
    return runs[-1]


def station_usage_breaks(trips: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Runs of months in which a station kept its share of all departures, one row per station and run.

    A new run starts where the share changed lastingly, for instance after works or when a station opened
    nearby. A season that changes all stations alike makes no break. Months without any trip are
    skipped. A higher ``penalty`` leaves fewer runs. A task gets one number per month for each of its stations.
    """
    monthly = materialize(
        trips.groupBy(F.col("start_station").alias("station"), F.expr("CAST(trunc(trip_date, 'MM') AS DATE) AS month")).agg(F.count("*").alias("departures"))
    )
    calendar = monthly.groupBy("month").agg(F.sum("departures").alias("total")).agg(F.array_sort(F.collect_list(F.struct("month", "total")))).scalar()
    series = monthly.groupBy("station").agg(F.map_from_entries(F.collect_list(F.struct("month", "departures"))).alias("own")).withColumn(
        "calendar", calendar
    ).selectExpr(
        "station", "calendar.month AS months", "calendar.total AS totals", "transform(calendar, m -> coalesce(try_element_at(own, m.month), 0L)) AS departures"
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                starts = best_runs(np.array(row["departures"]), np.array(row["totals"]), penalty)
                for run, (low, high) in enumerate(zip(starts, [*starts[1:], len(row["months"])]), 1):
                    own, total = sum(row["departures"][low:high]), sum(row["totals"][low:high])
                    rows.append((row["station"], run, row["months"][low], row["months"][high - 1], own, own / total))
            if rows:
                types = (pa.int64(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["station", "run", "first_month", "last_month", "departures", "share"])

    return series.mapInArrow(split, "station long, run int, first_month date, last_month date, departures long, share double")
