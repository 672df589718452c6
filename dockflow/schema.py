"""Schemas, column names and code domains shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw record layout, one row per line of a monthly trip file.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("user_day_code", T.StringType()),
        T.StructField("idplug_base", T.IntegerType()),
        T.StructField("user_type", T.IntegerType()),
        T.StructField("idunplug_base", T.IntegerType()),
        T.StructField("travel_time", T.LongType()),
        T.StructField("idunplug_station", T.LongType()),
        T.StructField("ageRange", T.IntegerType()),
        T.StructField("idplug_station", T.LongType()),
        T.StructField("unplug_hourTime", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Schema used to read the JSON lines: every field as text, so that both 64 and "64" survive
# and are typed afterwards with try_cast. The departure time may be an object {"$date": ...}
# or a plain string; reading it as a string keeps either form.
JSON_READ_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in RAW_SCHEMA.fields if f.name != "source_file"]
)

# The seven columns of a parsed trip, in order.
TRIP_COLUMNS = [
    "age_range",
    "user_day_code",
    "start_station",
    "end_station",
    "trip_date",
    "travel_time_s",
    "user_type",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("age_range", T.IntegerType()),
        T.StructField("user_day_code", T.StringType()),
        T.StructField("start_station", T.LongType()),
        T.StructField("end_station", T.LongType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("travel_time_s", T.LongType()),
        T.StructField("user_type", T.IntegerType()),
    ]
)

# Parsed trip table as stored: the trip columns plus partition and lineage columns.
STORED_COLUMNS = TRIP_COLUMNS + ["year", "month", "source_file"]

# User type codes and their labels.
USER_TYPE_LABELS = {
    0: "undetermined",
    1: "annual pass",
    2: "occasional",
    3: "company worker",
}

# Age range codes and their labels.
AGE_LABELS = {
    0: "undetermined",
    1: "0-16",
    2: "17-18",
    3: "19-26",
    4: "27-40",
    5: "41-65",
    6: "66+",
}

WEEKDAYS = list(range(7))  # Monday 0 .. Sunday 6
USER_TYPES = sorted(USER_TYPE_LABELS)
AGE_RANGES = sorted(AGE_LABELS)
SHARE_USER_TYPES = [1, 2, 3]

# Seasons by month and day, bounds inclusive; Winter is everything else (Dec 21 - Mar 19).
SEASONS = ["Spring", "Summer", "Fall", "Winter"]

# The default district: stations 64 to 91 inclusive.
DEFAULT_DISTRICT = tuple(range(64, 92))

# Dimensions a trip can be grouped by, with the code domain used by the top-station reports.
DIMENSION_DOMAINS = {
    "weekday": WEEKDAYS,
    "user_type": USER_TYPES,
    "age_range": AGE_RANGES,
}
