"""Mean durations reproduce published yearly figures to the last digit.

For each (dimension, code, year) the published trip count and total seconds are turned into
synthetic trips - made up for the test, with durations spread so that they add up to the
total - and the mean must equal seconds / trips / 60 exactly.
"""

import pytest
from pyspark.sql import functions as F

from dockflow.operators import usage

# (dimension, code, year, trips, total seconds), from published yearly usage reports.
PUBLISHED = [
    ("age_range", 0, 2017, 100086, 151624863), ("age_range", 0, 2018, 195259, 256919367),
    ("age_range", 0, 2019, 137145, 198614892), ("age_range", 1, 2017, 13188, 18770757),
    ("age_range", 1, 2018, 10033, 25708204), ("age_range", 1, 2019, 4716, 14277140),
    ("age_range", 2, 2017, 10309, 12106026), ("age_range", 2, 2018, 8414, 7686914),
    ("age_range", 2, 2019, 2975, 2282485), ("age_range", 3, 2017, 51458, 52848060),
    ("age_range", 3, 2018, 41683, 40498224), ("age_range", 3, 2019, 20858, 24690538),
    ("age_range", 4, 2017, 192871, 257709009), ("age_range", 4, 2018, 193838, 219148361),
    ("age_range", 4, 2019, 95037, 101426812), ("age_range", 5, 2017, 120094, 149909417),
    ("age_range", 5, 2018, 153705, 194126254), ("age_range", 5, 2019, 92961, 117770663),
    ("age_range", 6, 2017, 3216, 4960162), ("age_range", 6, 2018, 3601, 5408793),
    ("age_range", 6, 2019, 2200, 3408072), ("user_type", 0, 2017, 17579, 32732649),
    ("user_type", 0, 2018, 387, 925648), ("user_type", 0, 2019, 399, 1132516),
    ("user_type", 1, 2017, 400536, 377273718), ("user_type", 1, 2018, 526100, 470884710),
    ("user_type", 1, 2019, 312178, 270951605), ("user_type", 2, 2017, 8167, 24210223),
    ("user_type", 2, 2018, 12882, 39208925), ("user_type", 2, 2019, 6300, 19653225),
    ("user_type", 3, 2017, 64940, 213711704), ("user_type", 3, 2018, 67164, 238476834),
    ("user_type", 3, 2019, 37015, 170733256),
]


@pytest.fixture(scope="module")
def synthetic(spark):
    parts = []
    for i, (dim, code, year, n, seconds) in enumerate(PUBLISHED):
        base, extra = divmod(seconds, n)
        parts.append(
            spark.range(n).select(
                F.lit(i).alias("group"),
                F.lit(code).cast("int").alias("age_range" if dim == "age_range" else "user_type"),
                F.lit(1 if dim == "age_range" else 0).cast("int").alias("user_type" if dim == "age_range" else "age_range"),
                F.make_date(F.lit(year), F.lit(5), F.lit(1)).alias("trip_date"),
                (F.lit(base) + F.when(F.col("id") < extra, 1).otherwise(0)).cast("bigint").alias("travel_time_s"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_means_match_published_figures(synthetic):
    got = {}
    for r in usage.mean_duration_by_code(synthetic.filter("group < 21"), "age_range").collect():
        got[("age_range", r.age_range, r.year)] = r.mean_minutes
    for r in usage.mean_duration_by_code(synthetic.filter("group >= 21"), "user_type").collect():
        got[("user_type", r.user_type, r.year)] = r.mean_minutes
    for dim, code, year, n, seconds in PUBLISHED:
        assert got[(dim, code, year)] == seconds / n / 60
