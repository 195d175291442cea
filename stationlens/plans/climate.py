"""Climate summaries of places from the upserted daily table.

Daily rows are `upsert_observations` rows (one per station and day) joined
to the places their station serves. A place has one linked station, so it
has at most one daily row per calendar day; windows partitioned by station
or place are therefore bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions.conditions import is_foggy
from stationlens.operators.runs import consecutive_runs
from stationlens.plans.places import attach_places
from stationlens.tables import MEASURES

# Thirty-year normal period.
NORMAL_START = "1991-01-01"
NORMAL_END = "2020-12-31"


def daily_rows(upserted: DataFrame, links: DataFrame, seed: DataFrame) -> DataFrame:
    """Upserted daily rows, with the measures they carry, attached to their places."""
    joined = attach_places(upserted, links, seed)
    measures = [m for m in MEASURES if m in upserted.columns]
    return joined.select("capital_id", "capital", "station", F.col("time").alias("weather_date"), *measures)


def _mean(c: str) -> Column:
    # Averaging the decimals directly would round the mean to six places.
    return F.avg(F.col(c).cast("double"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _total(c: str) -> Column:
    return F.sum(c).cast("decimal(20,2)")


def monthly_climate(daily: DataFrame) -> DataFrame:
    return daily.groupBy(
        "capital_id", F.year("weather_date").alias("year"), F.month("weather_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        _mean("tmax").alias("tmax_mean"),
        _mean("tmin").alias("tmin_mean"),
        _total("prcp").alias("prcp_total"),
        _count_if(F.col("prcp") > 0).alias("rainy_days"),
        _count_if(F.col("snwd") > 0).alias("snow_days"),
        _total("tsun").alias("sun_minutes"),
    )


# Peak gust (km/h) from which a day counts as a gale day.
GALE_GUST_KMH = 75.0


def wind_climate(daily: DataFrame, gale_gust: float = GALE_GUST_KMH) -> DataFrame:
    """Monthly wind summary of every place: mean wind speed, strongest gust and gale days."""
    gale = F.col("wpgt") >= F.lit(gale_gust).cast("decimal(10,2)")
    return daily.groupBy(
        "capital_id", F.year("weather_date").alias("year"), F.month("weather_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        _mean("wspd").alias("wspd_mean"),
        F.max("wpgt").alias("wpgt_max"),
        _count_if(gale).alias("gale_days"),
    )


def yearly_climate(daily: DataFrame) -> DataFrame:
    return daily.groupBy("capital_id", F.year("weather_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        _mean("tmax").alias("tmax_mean"),
        _mean("tmin").alias("tmin_mean"),
        _total("prcp").alias("prcp_total"),
        _count_if(F.col("prcp") > 0).alias("rainy_days"),
        _count_if(F.col("snwd") > 0).alias("snow_days"),
        _count_if(F.col("tmin") < 0).alias("frost_days"),
        _count_if(F.col("tmax") < 0).alias("ice_days"),
    )


def climate_normals(daily: DataFrame, start: str = NORMAL_START, end: str = NORMAL_END) -> DataFrame:
    """Monthly temperature and precipitation normals over a thirty-year period."""
    period = daily.where(F.col("weather_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return period.groupBy("capital_id", F.month("weather_date").alias("month")).agg(
        _mean("tmax").alias("tmax_normal"),
        _mean("tmin").alias("tmin_normal"),
        _mean("prcp").alias("prcp_per_day"),
        F.count_distinct(F.year("weather_date")).alias("years"),
    )


def _first_extreme(value: str, when: Column, highest: bool) -> Column:
    """Struct (key, value, when) whose minimum is the extreme value reached first."""
    key = -F.col(value) if highest else F.col(value)
    return F.min(F.when(F.col(value).isNotNull(), F.struct(key.alias("k"), F.col(value).alias("v"), when.alias("w"))))


def record_extremes_per_place(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("capital_id").agg(
        _first_extreme("tmax", F.col("weather_date"), True).alias("_h"),
        _first_extreme("tmin", F.col("weather_date"), False).alias("_l"),
    )
    return agg.select(
        "capital_id",
        F.col("_h.v").alias("record_high"),
        F.col("_h.w").alias("high_date"),
        F.col("_l.v").alias("record_low"),
        F.col("_l.w").alias("low_date"),
    )


def calendar_day_records(daily: DataFrame) -> DataFrame:
    year = F.year("weather_date")
    agg = (
        daily.where(F.col("tmax").isNotNull() | F.col("tmin").isNotNull())
        .groupBy("capital_id", F.month("weather_date").alias("month"), F.dayofmonth("weather_date").alias("day"))
        .agg(_first_extreme("tmax", year, True).alias("_h"), _first_extreme("tmin", year, False).alias("_l"))
    )
    return agg.select(
        "capital_id",
        "month",
        "day",
        F.col("_h.v").alias("record_high"),
        F.col("_h.w").alias("high_year"),
        F.col("_l.v").alias("record_low"),
        F.col("_l.w").alias("low_year"),
    )


def heat_waves(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least `min_days` consecutive days with tmax at or above `threshold`."""
    hot = daily.where(F.col("tmax") >= F.lit(threshold).cast("decimal(10,2)"))
    runs = consecutive_runs(hot, ["capital_id"], "weather_date", "days", peaks={"peak_tmax": "tmax"})
    return runs.where(F.col("days") >= min_days).select("capital_id", "start_date", "end_date", "days", "peak_tmax")


def cold_waves(daily: DataFrame, threshold: float = -10.0, min_days: int = 3) -> DataFrame:
    """Runs of at least `min_days` consecutive days with tmin at or below `threshold`."""
    cold = daily.where(F.col("tmin") <= F.lit(threshold).cast("decimal(10,2)")).withColumn("_neg", -F.col("tmin"))
    runs = consecutive_runs(cold, ["capital_id"], "weather_date", "days", peaks={"_deepest": "_neg"})
    return runs.where(F.col("days") >= min_days).select(
        "capital_id", "start_date", "end_date", "days", (-F.col("_deepest")).alias("lowest_tmin")
    )


def degree_days(daily: DataFrame, base: float = 18.0) -> DataFrame:
    """Monthly heating and cooling degree days from daily mean temperature, as exact decimals."""
    b = F.lit(base).cast("decimal(10,2)")
    zero = F.lit(0).cast("decimal(10,2)")
    rows = daily.where(F.col("temp").isNotNull())
    return rows.groupBy(
        "capital_id", F.year("weather_date").alias("year"), F.month("weather_date").alias("month")
    ).agg(
        F.sum(F.greatest(zero, b - F.col("temp"))).cast("decimal(20,2)").alias("hdd"),
        F.sum(F.greatest(zero, F.col("temp") - b)).cast("decimal(20,2)").alias("cdd"),
        F.count(F.lit(1)).alias("days"),
    )


def rolling_precipitation(upserted: DataFrame, days: int = 7) -> DataFrame:
    """Trailing precipitation total over the last `days` calendar days, per station."""
    w = Window.partitionBy("station").orderBy(F.unix_date("time")).rangeBetween(-(days - 1), 0)
    return upserted.select(
        "station",
        "time",
        F.sum("prcp").over(w).cast("decimal(20,2)").alias("prcp_7d"),
        F.count("prcp").over(w).alias("days_7d"),
    )


def fog_share_by_month(daily: DataFrame) -> DataFrame:
    humid = daily.where(F.col("rhum").isNotNull())
    agg = humid.groupBy("capital_id", F.month("weather_date").alias("month")).agg(
        F.count(F.lit(1)).alias("humid_days"), _count_if(is_foggy()).alias("foggy_days")
    )
    return agg.withColumn(
        "percentage", F.round(F.col("foggy_days").cast("double") / F.col("humid_days") * F.lit(100), 1)
    )


def hottest_place_per_year(daily: DataFrame, min_days: int = 300) -> DataFrame:
    """Per year, the place with the highest mean tmax among places with enough tmax days."""
    per_place = (
        daily.where(F.col("tmax").isNotNull())
        .groupBy(F.year("weather_date").alias("year"), "capital_id", "capital")
        .agg(_mean("tmax").alias("mean_tmax"), F.count(F.lit(1)).alias("days"))
        .where(F.col("days") >= min_days)
    )
    best = F.min(F.struct((-F.col("mean_tmax")).alias("k"), "capital_id", "capital", "mean_tmax", "days"))
    return per_place.groupBy("year").agg(best.alias("_b")).select(
        "year",
        F.col("_b.capital_id").alias("capital_id"),
        F.col("_b.capital").alias("capital"),
        F.col("_b.mean_tmax").alias("mean_tmax"),
        F.col("_b.days").alias("days"),
    )


def pressure_drops(upserted: DataFrame, drop: float = 10.0) -> DataFrame:
    """Days whose pressure fell by at least `drop` hPa from the previous calendar day."""
    w = Window.partitionBy("station").orderBy("time")
    prev = upserted.select(
        "station",
        "time",
        "pres",
        F.lag("time").over(w).alias("prev_time"),
        F.lag("pres").over(w).alias("prev_pres"),
    )
    fall = (F.col("prev_pres") - F.col("pres")).cast("decimal(11,2)")
    return prev.where(
        (F.col("prev_time") == F.date_sub("time", 1))
        & F.col("pres").isNotNull()
        & F.col("prev_pres").isNotNull()
        & (fall >= F.lit(drop))
    ).select("station", "time", "pres", "prev_pres", fall.alias("fall"))


def temperature_anomalies(daily: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Days whose tmax departs from the place's monthly normal by at least `threshold`."""
    normals = climate_normals(daily).select("capital_id", "month", F.col("tmax_normal").alias("normal"))
    rows = daily.where(F.col("tmax").isNotNull()).withColumn("month", F.month("weather_date"))
    joined = rows.join(normals.where(F.col("normal").isNotNull()), ["capital_id", "month"])
    anomaly = F.col("tmax").cast("double") - F.col("normal")
    return joined.where(F.abs(anomaly) >= threshold).select(
        "capital_id", "weather_date", "tmax", "normal", anomaly.alias("anomaly")
    )


def snow_seasons(daily: DataFrame) -> DataFrame:
    """First and last snow day and snow-day count per place and July-to-June season."""
    snow = daily.where(F.col("snwd") > 0)
    season = F.when(F.month("weather_date") >= 7, F.year("weather_date")).otherwise(F.year("weather_date") - 1)
    return snow.groupBy("capital_id", season.alias("season")).agg(
        F.min("weather_date").alias("first_snow"),
        F.max("weather_date").alias("last_snow"),
        F.count(F.lit(1)).alias("snow_days"),
    )


def frost_dates(daily: DataFrame) -> DataFrame:
    """Last spring frost, first autumn frost and the frost-free days between, per place and year."""
    frost = F.col("tmin") < 0
    spring = F.month("weather_date") <= 6
    agg = daily.groupBy("capital_id", F.year("weather_date").alias("year")).agg(
        F.max(F.when(frost & spring, F.col("weather_date"))).alias("last_spring_frost"),
        F.min(F.when(frost & ~spring, F.col("weather_date"))).alias("first_autumn_frost"),
    )
    return agg.withColumn(
        "frost_free_days", (F.datediff("first_autumn_frost", "last_spring_frost") - F.lit(1)).cast("int")
    )


def fill_short_gaps(upserted: DataFrame, longest_gap: int = 3) -> DataFrame:
    """Temperatures of missing days in short gaps, interpolated along a straight line."""
    w = Window.partitionBy("station").orderBy("time")
    temps = ["temp", "tmax", "tmin"]
    pairs = upserted.select(
        "station",
        "time",
        *temps,
        F.lead("time").over(w).alias("next_time"),
        *[F.lead(t).over(w).alias(f"next_{t}") for t in temps],
    )
    span = F.datediff("next_time", "time")
    gaps = pairs.where((span - 1 >= 1) & (span - 1 <= longest_gap)).withColumn("_span", span)
    filled = gaps.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_span") - 1)))
    return filled.select(
        "station",
        F.date_add("time", F.col("_k")).alias("time"),
        *[
            (
                F.col(t).cast("double")
                + (F.col(f"next_{t}").cast("double") - F.col(t).cast("double")) * F.col("_k") / F.col("_span")
            ).alias(t)
            for t in temps
        ],
    )


def monthly_anomaly_series(daily: DataFrame) -> DataFrame:
    """Each place's monthly mean tmax and precipitation against its 1991-2020 normals.

    tmax_anomaly is the month's mean tmax minus the normal for that calendar
    month; prcp_expected is the normal daily precipitation times the month's
    days that report precipitation, and prcp_anomaly the total minus it.
    """
    months = daily.groupBy(
        "capital_id", F.year("weather_date").alias("year"), F.month("weather_date").alias("month")
    ).agg(
        _mean("tmax").alias("tmax_mean"),
        _total("prcp").alias("prcp_total"),
        F.count("prcp").alias("prcp_days"),
    )
    normals = climate_normals(daily).select("capital_id", "month", "tmax_normal", "prcp_per_day")
    joined = months.join(normals, ["capital_id", "month"], "left")
    expected = F.col("prcp_per_day") * F.col("prcp_days")
    return joined.select(
        "capital_id",
        "year",
        "month",
        "tmax_mean",
        "tmax_normal",
        (F.col("tmax_mean") - F.col("tmax_normal")).alias("tmax_anomaly"),
        "prcp_total",
        expected.alias("prcp_expected"),
        (F.col("prcp_total").cast("double") - expected).alias("prcp_anomaly"),
    )


# Share of a place's rainy days that count as heavy: those above this percentile.
HEAVY_PERCENTILE = 0.95


def heavy_precipitation_days(daily: DataFrame, percentile: float = HEAVY_PERCENTILE) -> DataFrame:
    """Per place and year, the days whose precipitation exceeds the place's own
    95th percentile of rainy-day precipitation (exact, interpolated), with that threshold."""
    rainy = daily.where(F.col("prcp") > 0)
    thresholds = rainy.groupBy("capital_id").agg(
        F.percentile(F.col("prcp").cast("double"), percentile).alias("threshold")
    )
    heavy = rainy.join(thresholds, "capital_id").where(F.col("prcp").cast("double") > F.col("threshold"))
    return heavy.groupBy("capital_id", F.year("weather_date").alias("year")).agg(
        F.first("threshold").alias("threshold"),
        F.count(F.lit(1)).alias("heavy_days"),
        F.max("prcp").alias("wettest"),
    )


DAYS_PER_DECADE = 3652.5


def warming_trends(daily: DataFrame) -> DataFrame:
    """The linear trend of each place's daily maximum, without its seasonal cycle, in degrees per decade.

    A day's departure is its maximum less the mean of its calendar month over
    all years; the trend is the slope of the least-squares line through the
    departures. It follows from sums that tasks merge, one row a place and
    month. They are whole numbers (days, hundredths of a degree), so they stay
    exact, and adding a constant to all maxima changes nothing. Null for a
    single day.
    """
    day, value = F.unix_date("weather_date").cast("long"), (F.col("tmax") * 100).cast("long")
    months = daily.where(F.col("tmax").isNotNull()).groupBy("capital_id", F.month("weather_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(day).alias("x"),
        F.sum(value).alias("y"),
        F.sum(day * value).alias("xy"),
        F.sum(day * day).alias("xx"),
        F.min("weather_date").alias("first_day"),
        F.max("weather_date").alias("last_day"),
    )

    def centred(products: str, a: str, b: str) -> Column:
        """The sum of products of deviations from the means; only the last step rounds."""
        n, ab, a, b = (F.col(c).cast("decimal(19,0)") for c in ("n", products, a, b))
        return (n * ab - a * b).cast("double") / F.col("n")

    places = months.withColumn("together", centred("xy", "x", "y")).groupBy("capital_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "x", "xx", "together")], F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    trend = F.try_divide("together", centred("xx", "x", "x")) / 100 * DAYS_PER_DECADE
    return places.select(
        "capital_id", F.col("n").alias("days"), "first_day", "last_day",
        F.when(F.abs(trend) < 1e-9, F.lit(0.0)).otherwise(trend).alias("trend"),
    )


#: A year can stand for a month only with so many days that report a temperature.
TYPICAL_DAYS = 25


def typical_year(daily: DataFrame, least_days: int = TYPICAL_DAYS) -> DataFrame:
    """For each place and calendar month, the days of the year whose temperatures are spread most as usual.

    A year's deviation is the mean distance, over its days, between the share of
    all years' days that are no warmer and the same share of its own days. The
    smallest one wins, ties to the earliest year. 29 February is left out. Both
    shares come from windows over one month of one place.
    """
    day, month, year = F.day("weather_date"), F.month("weather_date"), F.year("weather_date")
    rows = daily.where(F.col("temp").isNotNull() & ~((month == 2) & (day == 29))).select(
        "capital_id", month.alias("month"), day.alias("day"), year.alias("year"), *MEASURES
    )
    every, own = Window.partitionBy("capital_id", "month"), Window.partitionBy("capital_id", "month", "year")

    def counted(w) -> tuple[Column, Column]:
        """Days no warmer than this one, and all days."""
        return F.count(F.lit(1)).over(w.orderBy("temp")), F.count(F.lit(1)).over(w)

    (below, n), (own_below, own_n) = counted(every), counted(own)
    # Whole numbers until the last division, so that equal deviations are equal.
    ranked = rows.select("*", below.alias("below"), n.alias("n"), own_below.alias("own_below"), own_n.alias("own_n"))
    apart = F.sum(F.abs(F.col("below") * F.col("own_n") - F.col("own_below") * F.col("n"))).over(own)
    judged = ranked.where(F.col("own_n") >= least_days).withColumn("deviation", apart / (F.col("n") * F.col("own_n") * F.col("own_n")))
    best = F.min(F.struct("deviation", "year")).over(every)
    chosen = judged.withColumn("best", best).where(F.col("year") == F.col("best.year"))
    return chosen.select("capital_id", "month", "day", "year", "deviation", *MEASURES)
