"""The livability profile per ZIP, its county roll-up and preference-based ranking."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = [
    "zip_code", "income_level", "age_level", "family_percent_level", "state_code", "city", "county",
    "state_name", "area_land_meters", "internal_point_lat", "internal_point_lon", "population_density",
    "citybike_station_num", "price_square_feet", "crime_index", "food_store_num", "quiet_community",
    "good_street_condition", "country",
]


def zip_profile(
    base: DataFrame,
    bikes: DataFrame,
    prices: DataFrame,
    crime: DataFrame,
    food: DataFrame,
    scores: DataFrame,
    country: str = "United States",
    crime_rollup: str | None = "avg",
) -> DataFrame:
    """One row per spine ZIP with every indicator left-attached; absent indicators stay NULL.

    A ZIP in several precincts has several crime rows; with ``crime_rollup="avg"``
    they are averaged first (NULLs ignored) so the profile keeps one row per ZIP.
    ``crime_rollup=None`` keeps one profile row per crime row instead. Every
    indicator is already aggregated per ZIP, so the joins are between ZIP-sized tables.
    """
    if crime_rollup == "avg":
        crime_per_zip = crime.groupBy("zip_code").agg(F.avg("crime_index").alias("crime_index"))
    elif crime_rollup is None:
        crime_per_zip = crime.select("zip_code", "crime_index")
    else:
        raise ValueError("crime_rollup must be 'avg' or None")
    return (
        base.join(bikes.select("zip_code", "citybike_station_num"), "zip_code", "left")
        .join(prices.select("zip_code", "price_square_feet"), "zip_code", "left")
        .join(crime_per_zip, "zip_code", "left")
        .join(food.select("zip_code", "food_store_num"), "zip_code", "left")
        .join(scores.select("zip_code", "quiet_community", "good_street_condition"), "zip_code", "left")
        .withColumn("country", F.lit(country))
        .select(*PROFILE_COLUMNS)
    )


def county_summary(profile: DataFrame) -> DataFrame:
    """Profile rolled up per county (NULL county is its own group)."""
    return profile.groupBy("county").agg(
        F.count(F.lit(1)).alias("zips"),
        F.avg("price_square_feet").alias("avg_price_square_feet"),
        F.avg("crime_index").alias("avg_crime_index"),
        F.sum("food_store_num").cast("bigint").alias("food_stores"),
        F.sum("citybike_station_num").cast("bigint").alias("bike_stations"),
    )


def zip_report(profile: DataFrame, subway: DataFrame, hospital: DataFrame, timeline: DataFrame, forecast_year: int) -> DataFrame:
    """The profile with each ZIP's subway routes, hospitals and past prices as lists, and its forecast.

    Every table is gathered to one row per ZIP before it is joined, so lists multiply neither rows nor
    each other. A ZIP without entries has an empty list. Nulls come last within a list.
    """

    def listed(rows: DataFrame, name: str, columns: list[str], order: list[str]) -> DataFrame:
        entry = F.struct(*columns)
        key = F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))], entry.alias("entry"))
        return rows.groupBy("zip_code").agg(F.transform(F.array_sort(F.collect_list(key)), lambda e: e["entry"]).alias(name))

    known = F.coalesce(*[F.col(c).cast("string") for c in ("hospital_type", "hospital_count", "patient_type", "average_payment")]).isNotNull()
    ahead = F.col("sale_year") == forecast_year
    lists = {
        "subway": listed(subway, "subway", ["subway_routes", "subway_station_num"], ["subway_routes"]),
        "hospitals": listed(hospital.where(known), "hospitals", ["hospital_type", "hospital_count", "patient_type", "average_payment"], ["hospital_type", "patient_type"]),
        "prices": listed(timeline.where(~ahead), "prices", ["sale_year", "price_square_feet"], ["sale_year"]),
    }
    report = profile
    for table in lists.values():
        report = report.join(table, "zip_code", "left")
    forecast = timeline.where(ahead).select("zip_code", F.col("price_square_feet").alias("forecast_price"), F.col("price_growth_rate").alias("forecast_growth_rate"))
    report = report.join(forecast, "zip_code", "left")
    full = [F.coalesce(name, F.array().cast(table.schema[name].dataType)).alias(name) for name, table in lists.items()]
    return report.select(*profile.columns, *full, "forecast_price", "forecast_growth_rate")


# Default preference profile: cheaper and safer is better, more amenities and
# fewer complaints are better. Negative weights prefer low values.
DEFAULT_WEIGHTS: dict[str, float] = {
    "price_square_feet": -2.0,
    "crime_index": -1.0,
    "citybike_station_num": 1.0,
    "food_store_num": 1.0,
    "quiet_community": 1.0,
    "good_street_condition": 1.0,
}


def recommend_zips(
    profile: DataFrame,
    weights: dict[str, float] | None = None,
    k: int = 10,
    filters: F.Column | None = None,
) -> DataFrame:
    """The ``k`` best ZIPs for a weighted preference over profile indicators.

    Each indicator is min-max scaled over the (filtered) rows, flipped for a
    negative weight; a NULL value or an indicator with equal minimum and
    maximum scores 0.5. The score is the mean of the scaled values weighted by
    absolute weight. Ties go to the smaller ZIP. The scaling bounds are one
    global aggregate, read back as literals (one row, whatever the data size);
    the top k is taken per partition and merged, never by a global window.
    """
    weights = weights or DEFAULT_WEIGHTS
    rows = profile.where(filters) if filters is not None else profile
    bounds = rows.agg(
        *[F.min(c).cast("double").alias(f"min_{c}") for c in weights],
        *[F.max(c).cast("double").alias(f"max_{c}") for c in weights],
    ).first()
    total = sum(abs(w) for w in weights.values())
    parts = []
    for c, w in weights.items():
        lo, hi = bounds[f"min_{c}"], bounds[f"max_{c}"]
        if lo is None or hi is None or lo == hi:
            scaled = F.lit(0.5)
        else:
            s = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
            if w < 0:
                s = F.lit(1.0) - s
            scaled = F.coalesce(s, F.lit(0.5))
        parts.append(F.lit(abs(w)) * scaled)
    score = parts[0]
    for p in parts[1:]:
        score = score + p
    top = (
        rows.select("zip_code", (score / F.lit(total)).alias("score"))
        .orderBy(F.col("score").desc(), F.col("zip_code").asc())
        .limit(k)
    )
    # At most k rows remain, so this ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("zip_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "zip_code", "score")


def recommend_zips_for_users(profile: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ZIPs of every user, by that user's own filter and weights.

    ``users`` has user_id, age_level (the wanted level, NULL for any) and one weight per
    indicator of ``DEFAULT_WEIGHTS``; negative weights prefer low values. Indicators are scaled
    over the rows of the wanted level, as in ``recommend_zips``. Scores are rounded to nine
    decimals; ties go to the smaller ZIP. A user without any weight has no rows.

    Users with equal preferences share one ranking. It sorts an array that holds the ZIPs of a
    level, whose length the number of ZIPs bounds, so users never meet ZIPs in a join.
    """
    indicators = list(DEFAULT_WEIGHTS)
    level = Window.partitionBy("wanted")
    rows = profile.withColumn("wanted", F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), "age_level"))))

    def scaled(c: str) -> F.Column:
        value, low, high = F.col(c).cast("double"), F.min(c).over(level), F.max(c).over(level)
        return F.coalesce(F.when(high > low, (value - low) / (high - low)), F.lit(0.5)).alias(c)

    rows = rows.select("wanted", "zip_code", *[scaled(c) for c in indicators])
    levels = rows.groupBy("wanted").agg(F.collect_list(F.struct("zip_code", *indicators)).alias("zips"))

    weight = {c: F.col("preference")[c] for c in indicators}
    total = reduce(add, [F.abs(w) for w in weight.values()])

    def rated(row: F.Column) -> F.Column:
        parts = [F.abs(w) * F.when(w < 0, 1 - row[c]).otherwise(row[c]) for c, w in weight.items()]
        return F.struct((-F.round(reduce(add, parts) / total, 9)).alias("below"), row["zip_code"].alias("zip_code"))

    wishes = users.select("user_id", F.struct("age_level", *[F.col(c).cast("double").alias(c) for c in indicators]).alias("preference"))
    best = (
        wishes.select("preference").distinct().where(total > 0)
        .join(levels, F.col("preference.age_level").eqNullSafe(F.col("wanted")))
        .select("preference", F.slice(F.array_sort(F.transform("zips", rated)), 1, k).alias("best"))
    )
    ranked = wishes.join(best, "preference").select("user_id", F.posexplode("best").alias("place", "zip"))
    return ranked.select("user_id", (F.col("place") + 1).alias("rank"), "zip.zip_code", (-F.col("zip.below")).alias("score"))
