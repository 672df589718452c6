"""Annual and multi-year usage reports, and their rendering as text.

A report needs six station rankings, counts and mean durations by age and user type, and
monthly counts. Rather than one scan per section, every trip is unpivoted into one *fact*
per section inside the scan stage - (section, code, station) plus its duration - and all
facts are counted in a single partial aggregate. That base aggregate is small (years x
sections x codes x stations); it is checkpointed once and every section is derived from the
checkpoint, so the whole report reads the input once. (Left lazy, the optimizer would push
each section's filter below the shared aggregate and scan the input once per section.)
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import weekday_sql
from dockflow.operators.common import fill_domain, years_table
from dockflow.operators.filters import check_season, scope_condition
from dockflow.operators.usage import WEEKDAY_NAMES, month_counts_filled
from dockflow.schema import AGE_LABELS, AGE_RANGES, DEFAULT_DISTRICT, USER_TYPE_LABELS, USER_TYPES, WEEKDAYS
from dockflow.session import materialize

REPORT_COLUMNS = ["year", "metric", "code", "station", "trips", "mean_minutes"]

# Ranking sections: (metric, dimension, station column, code domain).
TOP_SECTIONS = [
    ("top_departure_by_weekday", "weekday", "start_station", WEEKDAYS),
    ("top_arrival_by_weekday", "weekday", "end_station", WEEKDAYS),
    ("top_departure_by_user_type", "user_type", "start_station", USER_TYPES),
    ("top_arrival_by_user_type", "user_type", "end_station", USER_TYPES),
    ("top_departure_by_age", "age_range", "start_station", AGE_RANGES),
    ("top_arrival_by_age", "age_range", "end_station", AGE_RANGES),
]

# Sections in report order; monthly counts come last.
SECTION_ORDER = [s[0] for s in TOP_SECTIONS] + [
    "trips_by_age",
    "mean_duration_by_age",
    "trips_by_user_type",
    "mean_duration_by_user_type",
    "trips_by_month",
]


def _fact(kind: str, code: str, station: str | None) -> str:
    return (
        f"named_struct('kind', '{kind}', 'code', CAST({code} AS INT), "
        f"'station', CAST({station if station is not None else 'NULL'} AS BIGINT))"
    )


def base_aggregate(
    trips: DataFrame,
    district: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
    with_coverage: bool = False,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Trips and total seconds per (year, kind, code, station), for every report section.

    Kinds: the six ranking metrics (code and station set), ``age_range`` and ``user_type``
    (code set, with durations), ``month`` (code is the month) and, with ``with_coverage``,
    ``coverage`` - the months of *all* trips, ignoring the scope - for the completeness test.
    ``also_by`` names further columns of ``trips`` to count by.
    """
    dims = {"weekday": weekday_sql("trip_date"), "user_type": "user_type", "age_range": "age_range"}
    scoped = [_fact(metric, dims[dim], col) for metric, dim, col, _ in TOP_SECTIONS]
    scoped += [
        _fact("age_range", "age_range", None),
        _fact("user_type", "user_type", None),
        _fact("month", "month(trip_date)", None),
    ]
    facts = f"CASE WHEN {scope_condition(district, season)} THEN array({', '.join(scoped)}) ELSE array() END"
    if with_coverage:
        facts = f"concat({facts}, array({_fact('coverage', 'month(trip_date)', None)}))"
    exploded = trips.selectExpr("year(trip_date) AS year", *also_by, "travel_time_s", f"explode({facts}) AS f")
    return exploded.groupBy("year", *also_by, "f.kind", "f.code", "f.station").agg(
        F.expr("count(1) AS trips"), F.expr("sum(travel_time_s) AS seconds")
    )


REPORT_SQL_COLUMNS = [
    "CAST(year AS INT) AS year",
    "metric",
    "CAST(code AS INT) AS code",
    "CAST(station AS BIGINT) AS station",
    "CAST(trips AS BIGINT) AS trips",
    "CAST(mean_minutes AS DOUBLE) AS mean_minutes",
]


def _top_rows(base: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """All six rankings in one pipeline: the code is keyed by section (100 * section + code).

    Codes outside a section's domain get the key -1, so that they only make their year appear.
    """
    keys = [100 * i + c for i, (_, _, _, domain) in enumerate(TOP_SECTIONS) for c in domain]
    kinds = ", ".join(f"'{m}'" for m, _, _, _ in TOP_SECTIONS)
    known = " OR ".join(f"kind = '{m}' AND code IN ({', '.join(map(str, domain))})" for m, _, _, domain in TOP_SECTIONS)
    counts = base.filter(f"kind IN ({kinds})").selectExpr(
        "year", f"IF({known}, (array_position(array({kinds}), kind) - 1) * 100 + code, -1) AS key", "station", "trips"
    )
    best = counts.groupBy("year", "key").agg(
        F.expr("max(named_struct('t', trips, 's', -station)) AS b")
    ).selectExpr("year", "key", "-b.s AS station", "b.t AS trips")
    filled = fill_domain(best, "key", keys, years, {"station": ("station", None), "trips": ("trips", "CAST(0 AS BIGINT)")})
    return filled.selectExpr(
        "year", f"element_at(array({kinds}), CAST(key DIV 100 AS INT) + 1) AS metric", "key % 100 AS code",
        "station", "trips", "NULL AS mean_minutes",
    ).selectExpr(*REPORT_SQL_COLUMNS)


def _count_and_mean_rows(base: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Counts and mean minutes by age range and user type: two rows per observed code."""
    rows = base.filter("kind IN ('age_range', 'user_type')")
    if years is not None:
        rows = rows.join(years_table(base.sparkSession, years), "year", "left_semi")
    metric = "CASE kind WHEN 'age_range' THEN '{a}' ELSE '{b}' END"
    pair = (
        f"array(named_struct('metric', {metric.format(a='trips_by_age', b='trips_by_user_type')}, "
        "'trips', trips, 'mean_minutes', CAST(NULL AS DOUBLE)), "
        f"named_struct('metric', {metric.format(a='mean_duration_by_age', b='mean_duration_by_user_type')}, "
        "'trips', CAST(NULL AS BIGINT), 'mean_minutes', CAST(seconds AS DOUBLE) / trips / 60.0D))"
    )
    return rows.selectExpr("year", "code", f"inline({pair})").selectExpr(
        "year", "metric", "code", "NULL AS station", "trips", "mean_minutes"
    ).selectExpr(*REPORT_SQL_COLUMNS)


def sections_from_base(
    base: DataFrame,
    years: Iterable[int] | None = None,
    month_range: Mapping[int, tuple[int, int]] | None = None,
    months_for_years: DataFrame | None = None,
) -> DataFrame:
    """Every report section derived from :func:`base_aggregate`, as report rows.

    ``months_for_years``, when given, is a one-column (``year``) table of the years that get
    monthly rows; otherwise every year does.
    """
    month_rows = base.filter("kind = 'month'").selectExpr("year", "code AS month", "trips")
    months = month_counts_filled(month_rows, years, month_range)
    if months_for_years is not None:
        months = months.join(months_for_years, "year", "left_semi")
    month_part = months.selectExpr(
        "year", "'trips_by_month' AS metric", "month AS code", "NULL AS station", "trips", "NULL AS mean_minutes"
    ).selectExpr(*REPORT_SQL_COLUMNS)
    return _top_rows(base, years).unionByName(_count_and_mean_rows(base, years)).unionByName(month_part)


def multi_year_report(
    trips: DataFrame,
    district: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
    years: Iterable[int] | None = None,
    month_range: Mapping[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """The usage report for every year (or the given ones), monthly counts always included.

    Columns ``year, metric, code, station, trips, mean_minutes``; one scan of ``trips``. A given
    year without scoped trips has its zero-filled rows only; an empty ``years`` gives no rows.
    """
    check_season(season)
    years = None if years is None else sorted({int(year) for year in years})
    base = materialize(base_aggregate(trips, district, season))
    return sections_from_base(base, years, month_range)


def annual_report(
    trips: DataFrame,
    year: int,
    district: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
) -> DataFrame:
    """One year's report; monthly counts only when the year's trips cover all 12 months.

    Completeness is judged on all trips of the year, ignoring district and season, in the
    same pass as the scoped sections.
    """
    check_season(season)
    one_year = trips.filter(f"year(trip_date) = {int(year)}")
    if "year" in trips.columns:  # the stored table has a partition for each year
        one_year = one_year.filter(f"year = {int(year)}")
    base = materialize(base_aggregate(one_year, district, season, with_coverage=True))
    complete = (
        base.filter("kind = 'coverage'")
        .groupBy("year")
        .agg(F.expr("count(1) AS months_present"))
        .filter("months_present = 12")
        .select("year")
    )
    return sections_from_base(base.filter("kind <> 'coverage'"), [int(year)], None, complete)


def write_report(report: DataFrame, path: str) -> None:
    """Store the report as Parquet partitioned by year; a rerun replaces only its years."""
    (
        report.repartition("year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def _label_sql(labels: dict[int, str]) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"coalesce(CASE code {cases} END, 'unknown')"


def _code_text_sql(metric: str) -> str:
    names = ", ".join(f"'{n}'" for n in WEEKDAY_NAMES)
    if "weekday" in metric:
        return f"format_string('%s (weekday %d)', element_at(array({names}), code + 1), code)"
    if "user_type" in metric:
        return f"format_string('user type %d (%s)', code, {_label_sql(USER_TYPE_LABELS)})"
    if "age" in metric:
        return f"format_string('age range %d (%s)', code, {_label_sql(AGE_LABELS)})"
    return "format_string('month %d', code)"


def _sentence_sql(metric: str) -> str:
    what = _code_text_sql(metric)
    if metric.startswith("top_"):
        role = "origin" if "departure" in metric else "destination"
        return (
            f"format_string('For %s the busiest {role} station is %s with %d trips.', {what}, "
            "coalesce(CAST(station AS STRING), 'none'), trips)"
        )
    if metric.startswith("mean_"):
        return f"format_string('For %s the mean trip lasts %.2f minutes.', {what}, mean_minutes)"
    return f"format_string('For %s there are %d trips.', {what}, trips)"


def report_lines(report: DataFrame) -> DataFrame:
    """One English sentence per report row: ``year, section, line_no, line``.

    ``line_no`` counts a year's section from 1 in ascending code order. The sentence names
    the code (number and label), the station or ``none``, and the trips or mean minutes.
    """
    line = "CASE metric " + " ".join(f"WHEN '{m}' THEN {_sentence_sql(m)}" for m in SECTION_ORDER) + " END"
    return report.selectExpr(
        "year",
        "metric AS section",
        "CAST(row_number() OVER (PARTITION BY year, metric ORDER BY code) AS INT) AS line_no",
        f"{line} AS line",
    )


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write one text folder per year (``year=YYYY``), sections in report order, each
    preceded by a heading line. A rerun replaces the folders of the years it writes."""
    order = F.array_position(F.array(*[F.lit(s) for s in SECTION_ORDER]), F.col("section"))
    headings = lines.select("year", "section").distinct().select(
        "year", "section", F.lit(0).alias("line_no"),
        F.concat(F.lit("== "), F.regexp_replace("section", "_", " "), F.lit(" ==")).alias("line"),
    )
    text = lines.unionByName(headings).withColumn("section_order", order)
    (
        text.repartition("year")
        .sortWithinPartitions("year", "section_order", "line_no")
        .select("year", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .text(path)
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the default reports, composed from the section statements.

def _report_sql(year: int | None = None) -> str:
    from dockflow.operators import stations as st
    from dockflow.operators import usage as us

    tops = {
        "top_departure_by_weekday": (st.TOP_DEPARTURE_BY_WEEKDAY_SQL, "weekday"),
        "top_arrival_by_weekday": (st.TOP_ARRIVAL_BY_WEEKDAY_SQL, "weekday"),
        "top_departure_by_user_type": (st.TOP_DEPARTURE_BY_USER_TYPE_SQL, "user_type"),
        "top_arrival_by_user_type": (st.TOP_ARRIVAL_BY_USER_TYPE_SQL, "user_type"),
        "top_departure_by_age": (st.TOP_DEPARTURE_BY_AGE_SQL, "age_range"),
        "top_arrival_by_age": (st.TOP_ARRIVAL_BY_AGE_SQL, "age_range"),
    }
    parts = [
        f"SELECT year, '{m}' AS metric, {c} AS code, station, trips, CAST(NULL AS DOUBLE) AS mean_minutes FROM ({q}) x"
        for m, (q, c) in tops.items()
    ]
    parts += [
        f"SELECT year, 'trips_by_age', age_range, NULL, trips, NULL FROM ({us.TRIPS_BY_AGE_SQL}) x",
        f"SELECT year, 'mean_duration_by_age', age_range, NULL, NULL, mean_minutes FROM ({us.MEAN_DURATION_BY_AGE_SQL}) x",
        f"SELECT year, 'trips_by_user_type', user_type, NULL, trips, NULL FROM ({us.TRIPS_BY_USER_TYPE_SQL}) x",
        f"SELECT year, 'mean_duration_by_user_type', user_type, NULL, NULL, mean_minutes FROM ({us.MEAN_DURATION_BY_USER_TYPE_SQL}) x",
    ]
    months = f"SELECT year, 'trips_by_month', month, NULL, trips, NULL FROM ({us.TRIPS_BY_MONTH_SQL}) x"
    if year is not None:
        months += f" WHERE year IN (SELECT year FROM ({us.YEAR_COVERAGE_SQL}) y WHERE is_complete)"
    parts.append(months)
    union = "\nUNION ALL\n".join(parts)
    where = f"WHERE year = {int(year)}" if year is not None else ""
    return f"SELECT CAST(year AS INTEGER) AS year, metric, CAST(code AS INTEGER) AS code, CAST(station AS BIGINT) AS station, CAST(trips AS BIGINT) AS trips, mean_minutes FROM ({union}) r {where}"


MULTI_YEAR_REPORT_SQL = _report_sql()
ANNUAL_REPORT_SQL = _report_sql(2018)
