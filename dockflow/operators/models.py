"""Models over trips and stations, trained and applied with Spark ML.

Features are built with Spark SQL expressions and models are Spark ML estimators, so both
training and scoring run distributed; nothing is collected beyond fitted model parameters
(a few centres or coefficients).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import season_sql, weekday_sql
from dockflow.operators.common import small_side
from dockflow.schema import SEASONS
from dockflow.session import materialize

# Profile cells of a station: weekday (Monday 0) x hour, 168 in all.
PROFILE_CELLS = 7 * 24


def station_zones_kmeans(stations: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Service zones: k-means over station positions (degrees, scaled to unit variance).

    Output ``station, zone, zone_stations, center_latitude, center_longitude``; the centre is
    the mean position of the zone's stations.
    """
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="position").transform(
        stations.select(F.col("id").alias("station"), "latitude", "longitude")
    )
    scaled = StandardScaler(inputCol="position", outputCol="features").fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(scaled)
    zoned = model.transform(scaled).select("station", "latitude", "longitude", F.col("zone").cast("int"))
    centres = zoned.groupBy("zone").agg(
        F.count("*").alias("zone_stations"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
    )
    return zoned.join(centres, "zone").select("station", "zone", "zone_stations", "center_latitude", "center_longitude")


def station_profiles(trips: DataFrame) -> DataFrame:
    """Per origin station, the share of its departures in each weekday x hour cell (168)."""
    cells = trips.filter("hour IS NOT NULL").selectExpr(
        "start_station AS station", f"{weekday_sql('trip_date')} * 24 + hour AS cell"
    ).groupBy("station", "cell").agg(F.expr("count(1) AS n"))
    per_station = cells.groupBy("station").agg(
        F.expr("map_from_entries(collect_list(struct(cell, n))) AS m"), F.expr("sum(n) AS trips")
    )
    return per_station.selectExpr(
        "station",
        "trips",
        f"transform(sequence(0, {PROFILE_CELLS - 1}), i -> CAST(coalesce(m[i], 0) AS DOUBLE) / trips) AS profile",
    )


def station_usage_profile_clusters(trips: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by their weekday x hour departure profile (commuter vs leisure).

    Every station with a departure at a readable hour takes part.
    Output ``station, cluster, trips, weekday_share`` (Monday-Friday share of departures),
    ``peak_hour`` (the hour of day with most departures, ties to the earlier hour).
    """
    features = station_profiles(trips).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    hours = "transform(sequence(0, 23), h -> aggregate(sequence(0, 6), 0D, (acc, d) -> acc + profile[d * 24 + h]))"
    return clustered.selectExpr(
        "station",
        "CAST(cluster AS INT) AS cluster",
        "trips",
        "aggregate(slice(profile, 1, 120), 0D, (a, x) -> a + x) AS weekday_share",
        f"CAST(array_position({hours}, array_max({hours})) - 1 AS INT) AS peak_hour",
    )


def rider_day_anomalies(trips: DataFrame, stations: DataFrame, threshold: float = 3.5,
                        short_seconds: int = 300, far_km: float = 1.5) -> DataFrame:
    """Rider-days whose trips are unusual, scored by robust z-scores.

    Per rider-day (code and date): trips, short trips (under ``short_seconds``) between
    stations more than ``far_km`` apart by catalogue position, and total duration. Each feature
    is compared with its median over all rider-days in units of the median absolute deviation
    (medians from quantile summaries); the score is the sum of positive deviations. Rider-days
    with score above ``threshold`` are returned with their features.
    """
    pos = small_side(stations.select(F.col("id").alias("station"), "latitude", "longitude"))
    start = pos.select(F.col("station").alias("start_station"), F.col("latitude").alias("lat1"),
                       F.col("longitude").alias("lon1"))
    end = pos.select(F.col("station").alias("end_station"), F.col("latitude").alias("lat2"),
                     F.col("longitude").alias("lon2"))
    located = trips.filter("user_day_code IS NOT NULL").join(start, "start_station", "left").join(end, "end_station", "left")
    km = (
        "2 * 6371.0 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2) + "
        "cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))"
    )
    days = located.selectExpr(
        "user_day_code", "trip_date", "travel_time_s",
        f"travel_time_s < {int(short_seconds)} AND coalesce({km}, 0) > {float(far_km)} AS short_far",
    ).groupBy("user_day_code", "trip_date").agg(
        F.expr("count(1) AS trips"),
        F.expr("count(CASE WHEN short_far THEN 1 END) AS short_far_trips"),
        F.expr("sum(travel_time_s) AS total_seconds"),
    )
    # Medians and deviations read the rider-day table three times: compute it once.
    days = materialize(days)
    feats = ["trips", "short_far_trips", "total_seconds"]
    med = days.agg(*[F.percentile_approx(f, 0.5, 10_000).alias(f) for f in feats])
    with_med = days
    for f in feats:
        with_med = with_med.withColumn(f"{f}_med", med.select(f).scalar())
    mad = with_med.agg(*[F.percentile_approx(F.abs(F.col(f) - F.col(f"{f}_med")), 0.5, 10_000).alias(f) for f in feats])
    scored = with_med
    parts = []
    for f in feats:
        scale = F.greatest(mad.select(f).scalar().cast("double") * 1.4826, F.lit(1.0))
        parts.append(F.greatest((F.col(f) - F.col(f"{f}_med")) / scale, F.lit(0.0)))
    score = parts[0]
    for p in parts[1:]:
        score = score + p
    scored = scored.withColumn("score", score)
    return scored.filter(F.col("score") > threshold).select("user_day_code", "trip_date", *feats, "score")


def forecast_station_demand(trips: DataFrame, horizon_days: int = 14, weeks: int = 4) -> DataFrame:
    """Daily departures per station for the ``horizon_days`` after the last trip date.

    A seasonal-naive forecast: the mean departures of the same weekday over the last
    ``weeks`` weeks of data, scaled by the ratio of the target season's mean daily volume
    to that of the recent weeks' season (both over the whole history). Every origin station
    has a row for each day; it is 0 where the weekday had no recent departure.
    Output ``station, forecast_date, weekday, departures``.
    """
    # Daily departures per station (bounded by stations x days) feed every part below.
    daily = materialize(
        trips.groupBy(F.col("start_station").alias("station"), "trip_date").agg(F.expr("count(1) AS departures"))
    )
    last = daily.agg(F.max("trip_date")).scalar()
    recent = daily.filter(F.col("trip_date") > F.date_sub(last, 7 * weeks)).selectExpr(
        "station", f"{weekday_sql('trip_date')} AS weekday", "departures"
    ).groupBy("station", "weekday").agg(F.expr(f"sum(departures) / {int(weeks)} AS base"))
    season_volume = daily.selectExpr(f"{season_sql('trip_date')} AS season", "trip_date", "departures").groupBy(
        "season"
    ).agg(F.expr("sum(departures) / count(DISTINCT trip_date) AS per_day"))
    volume = season_volume.agg(F.map_from_entries(F.collect_list(F.struct("season", "per_day")))).scalar()
    days = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
    target = daily.select("station").distinct().select("station", days.alias("forecast_date")).selectExpr(
        "*", f"{weekday_sql('forecast_date')} AS weekday", f"{season_sql('forecast_date')} AS season"
    )
    recent_season = F.expr(season_sql("d")).alias("s")
    now_season = trips.sparkSession.range(1).select(last.alias("d")).select(recent_season).scalar()
    joined = target.join(recent, ["station", "weekday"], "left")
    factor = F.coalesce(F.element_at(volume, F.col("season")) / F.element_at(volume, now_season), F.lit(1.0))
    return joined.select("station", "forecast_date", "weekday", F.coalesce(F.col("base") * factor, F.lit(0.0)).alias("departures"))


def _trip_features(trips: DataFrame) -> DataFrame:
    return trips.filter("hour IS NOT NULL").selectExpr(
        "*",
        f"{weekday_sql('trip_date')} AS weekday",
        f"array_position(array({', '.join(repr(s) for s in SEASONS)}), {season_sql('trip_date')}) - 1 AS season_idx",
        "log1p(greatest(travel_time_s, 0)) AS log_duration",
        "CAST(start_station = end_station AS DOUBLE) AS round_trip",
        "year(trip_date) * 12 + month(trip_date) AS month_index",
    )


def _held_out(feats: DataFrame, test_months: int) -> tuple[DataFrame, DataFrame]:
    last = feats.agg(F.max("month_index")).scalar()
    test = feats.filter(F.col("month_index") > last - test_months)
    train = feats.filter(F.col("month_index") <= last - test_months)
    return train, test


def predict_user_type(trips: DataFrame, test_months: int = 3, max_iter: int = 50) -> DataFrame:
    """Multinomial logistic regression of user type on origin station, hour, weekday, season,
    age range, duration and round trip; trained on all but the last ``test_months`` months and scored
    on them. Output one row per true user type: ``user_type, trips, correct, recall``,
    plus the overall accuracy in ``accuracy``.
    """
    feats = _trip_features(trips).filter("user_type BETWEEN 0 AND 3 AND age_range BETWEEN 0 AND 6")
    train, test = _held_out(feats, test_months)
    # The stations are few; one that no training trip uses gets a place of its own.
    station = StringIndexer(inputCol="start_station", outputCol="station_idx", handleInvalid="keep")
    encode = OneHotEncoder(inputCols=["station_idx", "hour", "weekday", "season_idx", "age_range"],
                           outputCols=["station_v", "hour_v", "weekday_v", "season_v", "age_v"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["station_v", "hour_v", "weekday_v", "season_v", "age_v", "log_duration", "round_trip"], outputCol="features"
    )
    model = Pipeline(stages=[station, encode, assemble, LogisticRegression(
        labelCol="label", featuresCol="features", maxIter=max_iter, family="multinomial")]).fit(
        train.withColumn("label", F.col("user_type").cast("double")))
    scored = model.transform(test.withColumn("label", F.col("user_type").cast("double")))
    per_type = scored.groupBy("user_type").agg(
        F.expr("count(1) AS trips"), F.expr("count(CASE WHEN prediction = label THEN 1 END) AS correct")
    )
    accuracy = scored.agg(F.expr("avg(CAST(prediction = label AS DOUBLE))")).scalar()
    return per_type.select("user_type", "trips", "correct", (F.col("correct") / F.col("trips")).alias("recall"),
                           accuracy.alias("accuracy"))


def predict_travel_time(trips: DataFrame, test_months: int = 3) -> DataFrame:
    """Linear regression of log duration on hour, weekday, season, user type, age range and
    whether the trip is a round trip, plus the route's mean log duration in the training
    months; evaluated on the last ``test_months`` months. Output one row of ``rmse_log``,
    ``mae_seconds``, ``r2_log``, ``train_trips``, ``test_trips``.
    """
    feats = _trip_features(trips).filter("travel_time_s > 0 AND travel_time_s <= 86400")
    train, test = _held_out(feats, test_months)
    route = train.groupBy("start_station", "end_station").agg(F.avg("log_duration").alias("route_mean"))
    overall = train.agg(F.avg("log_duration")).scalar()

    def with_route(df: DataFrame) -> DataFrame:
        return df.join(route, ["start_station", "end_station"], "left").withColumn(
            "route_mean", F.coalesce("route_mean", overall)
        ).withColumn("user_type_c", F.when(F.col("user_type").between(0, 3), F.col("user_type")).otherwise(4)).withColumn(
            "age_c", F.when(F.col("age_range").between(0, 6), F.col("age_range")).otherwise(7))

    encode = OneHotEncoder(inputCols=["hour", "weekday", "season_idx", "user_type_c", "age_c"],
                           outputCols=["hour_v", "weekday_v", "season_v", "type_v", "age_v"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["hour_v", "weekday_v", "season_v", "type_v", "age_v", "round_trip",
                                          "route_mean"], outputCol="features")
    model = Pipeline(stages=[encode, assemble, LinearRegression(labelCol="log_duration", featuresCol="features")]).fit(
        with_route(train))
    scored = model.transform(with_route(test))
    y = F.col("log_duration")
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("log_duration"), 2))).alias("rmse_log"),
        F.avg(F.abs(F.expm1("prediction") - F.col("travel_time_s"))).alias("mae_seconds"),
        # Total sum of squares as sum(y^2) - (sum y)^2 / n, within the same aggregate.
        (F.lit(1.0) - F.sum(F.pow(F.col("prediction") - y, 2))
         / (F.sum(y * y) - F.sum(y) * F.sum(y) / F.count("*"))).alias("r2_log"),
        train.agg(F.count("*")).scalar().alias("train_trips"),
        F.count("*").alias("test_trips"),
    )
