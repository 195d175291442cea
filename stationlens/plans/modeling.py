"""Learned and statistical jobs: next-day forecasts, climate zones and anomaly flags.

Models are fitted with Spark MLlib, so fitting and scoring are distributed
like any other job. Feature rows come from the upserted daily table; windows
are partitioned by station, which holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlens.plans import climate, neighbors
from stationlens.session import shared_dir, sized_broadcast

TRAIN_END = "2019-12-31"
TEST_START = "2020-01-01"
TEST_END = "2025-12-31"

def _d(c: str) -> Column:
    return F.col(c).cast("double")


FORECAST_FEATURES = ["prev_tmax", "prev2_tmax", "mean7_tmax", "mean15_tmax", "mean30_tmax"]

# Temperatures outside this range (degrees C) are treated as damaged readings.
PLAUSIBLE_TEMP = (-90.0, 60.0)


def _plausible(c: Column) -> Column:
    return F.when(c.between(*PLAUSIBLE_TEMP), c)


def forecast_features(daily: DataFrame) -> DataFrame:
    """Per station and day d: tmax of d-1 and d-2 and the mean tmax over the
    7, 15 and 30 calendar days before d, all from the station's own earlier
    rows (never d itself).

    The previous day's tmax must be reported. Damaged readings are left out
    of the means and replaced by them as inputs, so one bad cell cannot swing
    a prediction. Windows are ranges over the station's days, bounded by the
    calendar.
    """
    day = F.unix_date("time")
    by_day = Window.partitionBy("station").orderBy(day)
    ok = _plausible(_d("tmax"))

    def mean_before(days: int) -> Column:
        return F.avg(ok).over(by_day.rangeBetween(-days, -1))

    def value_before(days: int) -> Column:
        return F.max(ok).over(by_day.rangeBetween(-days, -days))

    feats = daily.select(
        "station",
        "time",
        _d("tmax").alias("tmax"),
        F.max(F.when(F.col("tmax").isNotNull(), F.lit(1))).over(by_day.rangeBetween(-1, -1)).alias("has_prev"),
        value_before(1).alias("x1"),
        value_before(2).alias("x2"),
        mean_before(7).alias("m7"),
        mean_before(15).alias("m15"),
        mean_before(30).alias("m30"),
    ).where(F.col("has_prev").isNotNull())
    base = F.coalesce("x1", "m7", "m15", "m30", F.lit(15.0))
    return feats.select(
        "station",
        "time",
        "tmax",
        base.alias("prev_tmax"),
        F.coalesce("x2", base).alias("prev2_tmax"),
        F.coalesce("m7", base).alias("mean7_tmax"),
        F.coalesce("m15", "m7", base).alias("mean15_tmax"),
        F.coalesce("m30", "m15", "m7", base).alias("mean30_tmax"),
    )


def _persistence_examples(spark: SparkSession) -> DataFrame:
    """Eleven training rows saying "tomorrow is like today", from -50 to 50 degrees.

    They always join the training rows: next to a real history they weigh
    nothing, and with little or no history they are what the model falls back on.
    """
    degrees = (F.col("id") * 10).cast("double")
    return spark.range(-5, 6).select(*[degrees.alias(c) for c in ["tmax", *FORECAST_FEATURES]])


def forecast_next_day_tmax(daily: DataFrame) -> DataFrame:
    """Next-day maximum temperature for 2020-2025 from a linear model fitted on 1970-2019."""
    feats = forecast_features(daily)
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    history = feats.where((F.col("time") <= F.lit(TRAIN_END).cast("date")) & _plausible(F.col("tmax")).isNotNull())
    examples = history.select("tmax", *FORECAST_FEATURES).unionByName(_persistence_examples(daily.sparkSession))
    # Huber loss keeps the few damaged targets that remain from steering the fit.
    model = LinearRegression(featuresCol="features", labelCol="tmax", loss="huber", regParam=0.0, maxIter=200).fit(
        assembler.transform(examples)
    )
    test = feats.where(
        F.col("time").between(F.lit(TEST_START).cast("date"), F.lit(TEST_END).cast("date")) & F.col("tmax").isNotNull()
    )
    scored = model.transform(assembler.transform(test))
    return scored.select("station", "time", F.col("prediction").alias("predicted_tmax"))


def climate_zones(daily: DataFrame, zones: int = 4, seed: int = 7) -> DataFrame:
    """Places grouped into `zones` climate zones by k-means over their standardised monthly normals.

    Fewer differing places than zones leave some zones empty; without any
    place that reports temperatures in the normal period there are no rows.
    """
    normals = climate.climate_normals(daily)
    wide = normals.groupBy("capital_id").pivot("month", list(range(1, 13))).agg(
        F.first("tmax_normal").alias("t"), F.first("prcp_per_day").alias("p")
    )
    t_cols = [f"{m}_t" for m in range(1, 13)]
    p_cols = [f"{m}_p" for m in range(1, 13)]

    def mean_of(cols: list[str]) -> Column:
        reported = F.array_compact(F.array(*cols))
        total = F.aggregate(reported, F.lit(0.0), lambda a, x: a + x)
        return total / F.greatest(F.lit(1), F.size(reported))

    names = daily.select("capital_id", "capital").distinct()
    filled = wide.join(names, "capital_id").select(
        "capital_id",
        "capital",
        F.size(F.array_compact(F.array(*t_cols))).alias("months"),
        *[F.coalesce(F.col(c), mean_of(t_cols)).alias(c) for c in t_cols],
        *[F.coalesce(F.col(c), mean_of(p_cols)).alias(c) for c in p_cols],
    ).where(F.col("months") > 0)
    # One row per place: stored once, as fitting reads it again and again.
    shared_dir(daily.sparkSession)
    vectors = VectorAssembler(inputCols=t_cols + p_cols, outputCol="raw").transform(filled).checkpoint()
    if vectors.isEmpty():  # nothing to fit a model on
        return vectors.select("capital_id", "capital", F.lit(0).alias("zone"), "months")
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vectors).transform(vectors)
    # The row solver copes with fewer differing places than zones.
    model = KMeans(k=zones, seed=seed, solver="row", featuresCol="features", predictionCol="zone").fit(scaled)
    return model.transform(scaled).select("capital_id", "capital", F.col("zone").cast("int").alias("zone"), "months")


# Plausible ranges of each measure in its unit.
PLAUSIBLE = {
    "temp": (-90.0, 60.0),
    "tmax": (-90.0, 60.0),
    "tmin": (-90.0, 60.0),
    "rhum": (0.0, 100.0),
    "prcp": (0.0, 500.0),
    "snwd": (0.0, 10000.0),
    "wspd": (0.0, 400.0),
    "wpgt": (0.0, 500.0),
    "pres": (850.0, 1090.0),
    "tsun": (0.0, 1440.0),
    "cldc": (0.0, 8.0),
}
HISTORY_Z = 5.0
HISTORY_MIN_VALUES = 30
NEIGHBOUR_DEPARTURE = 15.0


def anomaly_detection(daily: DataFrame, catalog: DataFrame, min_history: int = HISTORY_MIN_VALUES) -> DataFrame:
    """Station days whose readings look implausible, with the measure, reason and a score.

    Reasons: `range` (outside physical limits), `inconsistent` (tmin above
    tmax), `history` (tmax at least five standard deviations from the
    station's own mean for that calendar month, judged from `min_history`
    values on, as fewer give no usable deviation) and `neighbours` (tmax at
    least 15 degrees from the mean of stations within 50 km that day).

    The first three need only the station's own rows and are found in one pass.
    """
    def flag(measure: str, reason: str, cond: Column, score: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(measure).alias("measure"), _d(measure).alias("value"),
                F.lit(reason).alias("reason"), score.cast("double").alias("score"),
            ),
        )

    same_month = Window.partitionBy("station", F.month("time"))
    judged = daily.select(
        "station", "time", *PLAUSIBLE,
        F.avg(_d("tmax")).over(same_month).alias("_mean"),
        F.stddev(_d("tmax")).over(same_month).alias("_sd"),
        F.count("tmax").over(same_month).alias("_n"),
    )
    z = F.abs(F.try_divide(_d("tmax") - F.col("_mean"), F.col("_sd")))
    flags = [
        flag(m, "range", (_d(m) < lo) | (_d(m) > hi), F.greatest(F.lit(lo) - _d(m), _d(m) - F.lit(hi)))
        for m, (lo, hi) in PLAUSIBLE.items()
    ]
    flags.append(flag("tmin", "inconsistent", _d("tmin") > _d("tmax"), _d("tmin") - _d("tmax")))
    flags.append(flag("tmax", "history", (F.col("_n") >= min_history) & (z >= HISTORY_Z), z))
    own = judged.select("station", "time", F.inline(F.array_compact(F.array(*flags))))

    reported = daily.where(F.col("tmax").isNotNull()).select("station", "time", _d("tmax").alias("tmax"))
    # Most catalog stations may have no days here: only neighbours that have some multiply a station's rows.
    heard = catalog.join(daily.select(F.col("station").alias("id")).distinct(), "id", "left_semi")
    around = (
        reported.join(sized_broadcast(neighbors.station_pairs(heard)), "station")
        .join(reported.select(F.col("station").alias("donor"), "time", F.col("tmax").alias("n_tmax")), ["donor", "time"])
        .groupBy("station", "time", "tmax")
        .agg(F.avg("n_tmax").alias("n_mean"))
    )
    departure = F.abs(F.col("tmax") - F.col("n_mean"))
    nearby = around.where(departure >= NEIGHBOUR_DEPARTURE).select(
        "station", "time", F.lit("tmax").alias("measure"), F.col("tmax").alias("value"),
        F.lit("neighbours").alias("reason"), departure.alias("score"),
    )
    return own.unionByName(nearby)
