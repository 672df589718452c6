"""DuckDB statements of the column-adding transforms, over the raw table ``trip_records``."""

from dockflow.operators.filters import _trips_sql, duckdb_season

WITH_CALENDAR_SQL = f"""
SELECT *, CAST(isodow(trip_date) - 1 AS INTEGER) AS weekday, CAST(day(trip_date) AS INTEGER) AS day,
       CAST(month(trip_date) AS INTEGER) AS month, CAST(year(trip_date) AS INTEGER) AS year
FROM ({_trips_sql()}) t
"""
WITH_WEEKDAY_NAME_SQL = f"SELECT *, dayname(trip_date) AS weekday_name FROM ({_trips_sql()}) t"
WITH_SEASON_SQL = f"SELECT *, {duckdb_season()} AS season FROM ({_trips_sql()}) t"
WITH_USER_TYPE_LABEL_SQL = f"""
SELECT *, CASE user_type WHEN 0 THEN 'undetermined' WHEN 1 THEN 'annual pass' WHEN 2 THEN 'occasional'
       WHEN 3 THEN 'company worker' END AS user_type_label
FROM ({_trips_sql()}) t
"""
WITH_AGE_LABEL_SQL = f"""
SELECT *, CASE age_range WHEN 0 THEN 'undetermined' WHEN 1 THEN '0-16' WHEN 2 THEN '17-18' WHEN 3 THEN '19-26'
       WHEN 4 THEN '27-40' WHEN 5 THEN '41-65' WHEN 6 THEN '66+' END AS age_label
FROM ({_trips_sql()}) t
"""
