"""Amenities per ZIP: food stores, bike stations and subway stations and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.functions.zips import zip5_text
from zipscope.session import reliable_checkpoint


def count_by_zip(df: DataFrame, name: str, zip_col: str = "zip_code") -> DataFrame:
    """Rows per non-NULL ZIP, named ``name``."""
    return (
        df.where(F.col(zip_col).isNotNull())
        .groupBy(F.col(zip_col).alias("zip_code"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def bike_station_extract(stations: DataFrame) -> DataFrame:
    """The bike-station columns the jobs use: id, position, name and region."""
    return stations.select("station_id", "latitude", "longitude", "name", "region_id")


def food_store_zips(stores: DataFrame) -> DataFrame:
    """Stores with their stated ZIP normalised; four digits regain the leading zero."""
    return stores.withColumn("zip_code", zip5_text("zipcode", pad_four_digits=True))


def food_stores_by_zip(stores: DataFrame) -> DataFrame:
    return count_by_zip(food_store_zips(stores), "food_store_num")


FOOD_ZIP_SQL = (
    "CASE WHEN regexp_full_match(trim(zipcode), '[0-9]{5}(-[0-9]{4})?') THEN substr(trim(zipcode), 1, 5) "
    "WHEN regexp_full_match(trim(zipcode), '[0-9]{4}') THEN '0' || trim(zipcode) END"
)

FOOD_STORES_BY_ZIP_SQL = f"""
SELECT zip_code, count(*) AS food_store_num
FROM (SELECT {FOOD_ZIP_SQL} AS zip_code FROM food_stores) t WHERE zip_code IS NOT NULL GROUP BY zip_code
"""


def station_routes(subway: DataFrame) -> DataFrame:
    """One row per station position (id, lat, lon) with its routes joined by one space.

    Routes of all records are kept as written, repeats included, sorted by
    binary text order; a position whose records all lack routes gets NULL.
    Records are first counted per distinct route value (combined map-side), so
    a position with very many records gathers one entry per distinct value.
    """
    key = ["station_id", "station_lat", "station_lon"]
    per_value = subway.groupBy(*key, "daytime_routes").agg(F.count(F.lit(1)).alias("n"))
    values = F.array_sort(
        F.filter(F.collect_list(F.struct("daytime_routes", "n")), lambda v: v["daytime_routes"].isNotNull())
    )
    grouped = per_value.groupBy(*key).agg(values.alias("_values"))
    repeated = F.flatten(F.transform("_values", lambda v: F.array_repeat(v["daytime_routes"], v["n"].cast("int"))))
    return grouped.select(*key, F.when(F.size("_values") > 0, F.array_join(repeated, " ")).alias("daytime_routes"))


SUBWAY_STATION_ROUTES_SQL = """
SELECT station_id, station_lat, station_lon,
       string_agg(daytime_routes, ' ' ORDER BY daytime_routes) AS daytime_routes
FROM subway_stations GROUP BY station_id, station_lat, station_lon
"""


def route_counts(geocoded_routes: DataFrame) -> DataFrame:
    """Route tokens per (ZIP, route): split on single spaces, empty tokens ignored, case kept.

    A route repeated at a station counts each time.
    """
    return (
        geocoded_routes.where(F.col("zip_code").isNotNull() & F.col("daytime_routes").isNotNull())
        .select("zip_code", F.explode(F.split("daytime_routes", " ")).alias("subway_routes"))
        .where(F.col("subway_routes") != "")
        .groupBy("zip_code", "subway_routes")
        .agg(F.count(F.lit(1)).alias("subway_station_num"))
    )


def zip_amenity_counts(zip_areas: DataFrame, bikes: DataFrame, subway: DataFrame, food: DataFrame) -> DataFrame:
    """Bike stations, subway stations and food stores for every ZIP row; zero when none."""
    return (
        zip_areas.select("zip_code")
        .join(bikes, "zip_code", "left")
        .join(subway, "zip_code", "left")
        .join(food, "zip_code", "left")
        .select(
            "zip_code",
            F.coalesce("citybike_station_num", F.lit(0)).cast("bigint").alias("bike_stations"),
            F.coalesce("sub_station_num", F.lit(0)).cast("bigint").alias("subway_stations"),
            F.coalesce("food_store_num", F.lit(0)).cast("bigint").alias("food_stores"),
        )
    )


def station_lines(geocoded_routes: DataFrame) -> DataFrame:
    """Distinct routes of each station position, with its ZIP or null; stations without routes have none."""
    routes = geocoded_routes.select("station_id", "station_lat", "station_lon", "zip_code", F.explode(F.split("daytime_routes", " ")).alias("route"))
    return routes.where("route <> ''").distinct()


def route_changes(lines: DataFrame) -> DataFrame:
    """Fewest changes of train from each route to each other that can be reached; 0 to itself.

    Routes meet at stations. The search goes one change further per step, over routes and not over
    stations, and ends when a step finds no new pair.
    """
    station = ["station_id", "station_lat", "station_lon"]
    stops = lines.select(*station, "route")
    meet = reliable_checkpoint(stops.join(stops.withColumnRenamed("route", "next"), station).select("route", "next").distinct())
    found = frontier = reliable_checkpoint(lines.select(F.col("route").alias("first"), "route").distinct().withColumn("changes", F.lit(0)))
    while not frontier.isEmpty():
        further = frontier.join(meet, "route").select("first", F.col("next").alias("route"), (F.col("changes") + 1).alias("changes")).distinct()
        frontier = reliable_checkpoint(further.join(found, ["first", "route"], "left_anti"))
        found = reliable_checkpoint(found.unionByName(frontier))
    return found


def transfers_between_zips(lines: DataFrame) -> DataFrame:
    """Fewest changes of train between the stations of any two ZIPs that trains connect."""
    served = lines.where("zip_code is not null").select("zip_code", "route").distinct()
    starts = served.select(F.col("zip_code").alias("from_zip"), F.col("route").alias("first"))
    reached = starts.join(route_changes(lines), "first").groupBy("from_zip", "route").agg(F.min("changes").alias("changes"))
    pairs = reached.join(served.withColumnRenamed("zip_code", "to_zip"), "route").where("from_zip <> to_zip")
    return pairs.groupBy("from_zip", "to_zip").agg(F.min("changes").alias("transfers"))


def transfers_between_zips_sql(geocoded_sql: str) -> str:
    """The same from a statement of geocoded stations, for networks of up to 20 changes."""
    return f"""
WITH RECURSIVE l AS MATERIALIZED (SELECT DISTINCT station_id, station_lat, station_lon, zip_code, unnest(string_split(daytime_routes, ' ')) AS route FROM ({geocoded_sql}) g),
m AS MATERIALIZED (SELECT DISTINCT a.route, b.route AS next FROM l a JOIN l b USING (station_id, station_lat, station_lon) WHERE a.route <> '' AND b.route <> ''),
c AS (SELECT DISTINCT route AS first, route, 0 AS n FROM m UNION SELECT first, next, n + 1 FROM c JOIN m USING (route) WHERE n < 20),
d AS (SELECT first, route, min(n) AS n FROM c GROUP BY ALL),
z AS (SELECT DISTINCT zip_code, route FROM l WHERE zip_code IS NOT NULL AND route <> '')
SELECT a.zip_code AS from_zip, b.zip_code AS to_zip, min(n) AS transfers FROM z a JOIN d ON a.route = d.first JOIN z b ON b.route = d.route
WHERE a.zip_code <> b.zip_code GROUP BY ALL
"""
