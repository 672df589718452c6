"""Calendar columns derived from the departure date and hour as written.

The departure date is the local date printed in the record (its first ten characters), so
none of these depend on the session time zone. Each helper is given a column name and
returns one SQL expression, which keeps plan building to a single call per projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.schema import SEASONS


def date_sql(text: str) -> str:
    """SQL for the calendar date in the first ten characters of ``text`` (yyyy-MM-dd).

    Four, two and two digits are required; an impossible date (Feb 29 of a common year,
    month 13) or any other layout gives NULL.
    """
    head = f"substring({text}, 1, 10)"
    return f"CASE WHEN {head} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({head}, 'yyyy-MM-dd') END"


def hour_sql(text: str) -> str:
    """SQL for the local hour at characters 12-13 of the departure text; NULL unless 00..23."""
    digits = f"substring({text}, 12, 2)"
    return f"CASE WHEN {digits} RLIKE '^([01][0-9]|2[0-3])$' THEN CAST({digits} AS INT) END"


def weekday_sql(date: str) -> str:
    """Monday 0 .. Sunday 6."""
    return f"weekday({date})"


def season_sql(date: str) -> str:
    """Season by month and day, bounds inclusive; NULL date gives NULL."""
    md = f"(month({date}) * 100 + dayofmonth({date}))"
    spring, summer, fall, winter = SEASONS
    return (
        f"CASE WHEN {date} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {md} BETWEEN 320 AND 620 THEN '{spring}' "
        f"WHEN {md} BETWEEN 621 AND 921 THEN '{summer}' "
        f"WHEN {md} BETWEEN 922 AND 1220 THEN '{fall}' ELSE '{winter}' END"
    )


# Month-day bounds (MMdd, inclusive) of each season; Winter wraps around the new year.
SEASON_BOUNDS = {"Spring": (320, 620), "Summer": (621, 921), "Fall": (922, 1220), "Winter": (1221, 319)}


def season_condition_sql(season: str, date: str) -> str:
    """SQL condition: ``date`` falls in ``season``. The date is referenced once, so pushing
    the condition below the projection that defines it does not repeat that definition."""
    md = f"CAST(date_format({date}, 'MMdd') AS INT)"
    lo, hi = SEASON_BOUNDS[season]
    if lo <= hi:
        return f"{md} BETWEEN {lo} AND {hi}"
    return f"NOT ({md} BETWEEN {hi + 1} AND {lo - 1})"


def weekday_name_sql(date: str) -> str:
    """Full English day name with an initial capital (Monday .. Sunday)."""
    return f"date_format({date}, 'EEEE')"


def date_from_text(text: str) -> Column:
    return F.expr(date_sql(text))


def hour_from_text(text: str) -> Column:
    return F.expr(hour_sql(text))


def weekday_of(date: str = "trip_date") -> Column:
    return F.expr(weekday_sql(date))


def season_of(date: str = "trip_date") -> Column:
    return F.expr(season_sql(date))


def weekday_name_of(date: str = "trip_date") -> Column:
    return F.expr(weekday_name_sql(date))


def with_calendar(trips: DataFrame, date_col: str = "trip_date", year_override: int | None = None) -> DataFrame:
    """Add weekday (Monday 0), day, month and year of the departure date.

    ``year_override`` dates every trip in the given year instead of its own (month and day
    kept), as a batch run told "these are the 2018 files" would; a Feb 29 that does not exist
    in that year gives NULL parts. By default each record's own year is used.
    """
    date = date_col
    if year_override is not None:
        date = (
            f"try_to_date(format_string('%04d-%02d-%02d', {int(year_override)}, month({date_col}), "
            f"dayofmonth({date_col})), 'yyyy-MM-dd')"
        )
    return trips.selectExpr(
        "*",
        f"{weekday_sql(date)} AS weekday",
        f"dayofmonth({date}) AS day",
        f"month({date}) AS month",
        f"year({date}) AS year",
    )


def with_weekday_name(trips: DataFrame, date_col: str = "trip_date") -> DataFrame:
    """Add the English weekday name of the departure date."""
    return trips.selectExpr("*", f"{weekday_name_sql(date_col)} AS weekday_name")


def with_season(trips: DataFrame, date_col: str = "trip_date") -> DataFrame:
    """Add the season of the departure date."""
    return trips.selectExpr("*", f"{season_sql(date_col)} AS season")
