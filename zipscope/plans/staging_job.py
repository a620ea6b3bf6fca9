"""Staging and audit jobs: typed sales, quarantine, year partitions, request state, ZIP quality.

Functions take ``(spark, input_dir)``; those that publish a table write it
under the session's work folder (or ``output_dir``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.functions.numeric import parse_numeric_text
from zipscope.functions.zips import zip5_text
from zipscope.operators import amenities, complaint_types, complaints, geocode, housing, quality
from zipscope.plans.profile_job import ProfileInputs
from zipscope.session import reliable_checkpoint, table_dir
from zipscope.sources.schemas import RAW_SCHEMAS, RAW_TABLES, schema_of
from zipscope.sources.merged import merge_latest, read_merged
from zipscope.sources.sinks import overwrite_partitions, write_and_read
from zipscope.sources.tables import input_fingerprint, load_table


def _state_path(spark: SparkSession, name: str, input_dir: str, *tables: str) -> str:
    """Default place of a table that later runs add to: another one once the input files change."""
    return table_dir(spark, f"{name}-{input_fingerprint(spark, input_dir, *tables)}", input_dir)


def _path(spark: SparkSession, name: str, output_dir: str | None, input_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}" if output_dir else table_dir(spark, name, input_dir)


def sales_typed_load(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed, deduplicated property sales, written as the staging table.

    The raw table is read with its declared schema; a column of another type
    stops the load.
    """
    typed = housing.typed_sales(load_table(spark, input_dir, "property_sales"))
    return write_and_read(spark, typed, _path(spark, "sales_typed", output_dir, input_dir))


def sales_quarantine(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sales that cannot feed the price jobs (no ZIP, no year or no price) with the first reason.

    The rejected raw rows, with their reason, are written to the quarantine table.
    """
    raw = load_table(spark, input_dir, "property_sales").distinct()
    reason = (
        F.when(zip5_text("zip_code").isNull(), "zip")
        .when(F.col("sale_year").isNull(), "year")
        .when(parse_numeric_text("sale_price").isNull(), "price")
    )
    rejected = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    stored = write_and_read(spark, rejected, _path(spark, "sales_quarantine", output_dir, input_dir))
    return stored.select("sale_id", "reason")


def sales_staged_by_year(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed sales written as folders per sale year (only this run's years replaced); rows per year of this run.

    Rows are gathered by year before the write, so a year has few files; large years are split.
    """
    path = f"{output_dir.rstrip('/')}/sales_by_year" if output_dir else _state_path(spark, "sales_by_year", input_dir, "property_sales")
    typed = housing.typed_sales(load_table(spark, input_dir, "property_sales"))
    overwrite_partitions(typed.hint("rebalance", "sale_year"), path, ["sale_year"])
    stored = spark.read.parquet(path)
    if output_dir:  # years of earlier runs may lie there too
        stored = stored.join(F.broadcast(typed.select("sale_year").distinct().alias("t")), stored["sale_year"].eqNullSafe(F.col("t.sale_year")), "left_semi")
    return stored.groupBy("sale_year").agg(F.count(F.lit(1)).alias("rows"))


SALES_STAGED_BY_YEAR_SQL = f"""
SELECT sale_year, count(*) AS rows FROM ({housing.TYPED_SALES_SQL}) s GROUP BY sale_year
"""


def complaints_typed_load(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """All deliveries of service requests with their declared types, written as the staging table.

    Meant for CSV exports: a file with another header or a value of another type stops the load.
    """
    return write_and_read(spark, load_table(spark, input_dir, "complaints"), _path(spark, "complaints_typed", output_dir, input_dir))


def complaints_latest_state(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    """Merge service-request versions into the current-state table keyed by ``unique_key``.

    Merging the same rows again leaves the same rows.
    """
    raw = load_table(spark, input_dir, "complaints")
    path = target or _state_path(spark, "complaints_current", input_dir, "complaints")
    merge_latest(spark, raw, path, "unique_key", "received_at")
    return read_merged(spark, path, "unique_key", "received_at").select(*complaints.COMPLAINT_COLUMNS)


def complaint_zip_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest ZIP point for current requests whose stated ZIP is missing or invalid."""
    src = ProfileInputs(spark, input_dir)
    missing = src.complaints_latest("incident_zip", "latitude", "longitude").where(zip5_text("incident_zip").isNull()).select("unique_key", "latitude", "longitude")
    return src.geocoded(missing).select("unique_key", "zip_code", "distance_miles")


_LATEST_NO_ZIP_SQL = f"""
SELECT unique_key, latitude, longitude FROM ({complaints.COMPLAINTS_LATEST_STATE_SQL}) l
WHERE {housing.zip_rule_sql('incident_zip')} IS NULL
"""

COMPLAINT_ZIP_BACKFILL_SQL = f"""
SELECT m.unique_key, n.zip_code, n.distance_miles
FROM ({_LATEST_NO_ZIP_SQL}) m
LEFT JOIN ({geocode.nearest_zip_sql(_LATEST_NO_ZIP_SQL, ['unique_key'], 'latitude', 'longitude')}) n ON m.unique_key = n.unique_key
"""


def food_store_zip_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Food stores whose stated ZIP differs from the ZIP nearest to their coordinates."""
    src = ProfileInputs(spark, input_dir)
    located = amenities.food_store_zips(src.food_stores).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("license_number", F.col("zip_code").alias("stated_zip"), "latitude", "longitude")
    nearest = src.geocoded(located, zip_col="nearest_zip")
    return nearest.where(~F.col("stated_zip").eqNullSafe(F.col("nearest_zip"))).select(
        "license_number", "stated_zip", "nearest_zip", "distance_miles"
    )


_LOCATED_STORES_SQL = f"""
SELECT license_number, {amenities.FOOD_ZIP_SQL} AS stated_zip, latitude, longitude FROM food_stores
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

FOOD_STORE_ZIP_CHECK_SQL = f"""
SELECT s.license_number, s.stated_zip, n.zip_code AS nearest_zip, n.distance_miles
FROM ({_LOCATED_STORES_SQL}) s
LEFT JOIN ({geocode.nearest_zip_sql(_LOCATED_STORES_SQL, ['license_number'], 'latitude', 'longitude')}) n
  ON s.license_number = n.license_number
WHERE s.stated_zip IS DISTINCT FROM n.zip_code
"""


def geocode_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest-ZIP outcomes (matched, beyond the radius, no coordinates) per point source."""
    src = ProfileInputs(spark, input_dir)
    stores = src.geocoded(src.food_stores.select("latitude", "longitude"))
    requests = src.geocoded(src.complaints_latest("latitude", "longitude").select("latitude", "longitude"))
    parts = [
        quality.geocode_outcomes("bike_stations", src.bikes_geocoded, "latitude", "longitude"),
        quality.geocode_outcomes("subway_stations", src.stations_geocoded, "station_lat", "station_lon"),
        quality.geocode_outcomes("food_stores", stores, "latitude", "longitude"),
        quality.geocode_outcomes("complaints", requests, "latitude", "longitude"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _outcome_sql(source: str, points_sql: str, keys: list[str], lat: str, lon: str) -> str:
    on = " AND ".join(f"p.{k} IS NOT DISTINCT FROM n.{k}" for k in keys)
    return f"""
SELECT '{source}' AS source, count(*) AS points, count(n.zip_code) AS matched,
       count(*) - count(n.zip_code) - count(*) FILTER (WHERE p.{lat} IS NULL OR p.{lon} IS NULL) AS beyond_radius,
       count(*) FILTER (WHERE p.{lat} IS NULL OR p.{lon} IS NULL) AS no_coordinates
FROM ({points_sql}) p LEFT JOIN ({geocode.nearest_zip_sql(points_sql, keys, lat, lon)}) n ON {on}
"""


GEOCODE_MATCH_AUDIT_SQL = " UNION ALL ".join(
    [
        _outcome_sql("bike_stations", "SELECT * FROM bike_stations", ["station_id"], "latitude", "longitude"),
        _outcome_sql(
            "subway_stations", amenities.SUBWAY_STATION_ROUTES_SQL, ["station_id", "station_lat", "station_lon"],
            "station_lat", "station_lon",
        ),
        _outcome_sql("food_stores", "SELECT * FROM food_stores", ["license_number"], "latitude", "longitude"),
        _outcome_sql("complaints", complaints.COMPLAINTS_LATEST_STATE_SQL, ["unique_key"], "latitude", "longitude"),
    ]
)


def _zip_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    names = list(quality.TEXT_ZIP_SOURCES) + list(quality.INT_ZIP_SOURCES)
    return {n: load_table(spark, input_dir, n) for n in names}


def zip_code_normalization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every raw ZIP value of each source column with its normalised five-digit ZIP and row count."""
    return quality.zip_normalization(_zip_tables(spark, input_dir))


def zip_key_conformance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per source: rows with a known, an unknown or no valid ZIP."""
    normalized = quality.zip_normalization(_zip_tables(spark, input_dir))
    return quality.zip_conformance(normalized, load_table(spark, input_dir, "zip_areas"))


_TEXT_NORM_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{5}}(-[0-9]{{4}})?') THEN substr(trim({c}), 1, 5) "
    "WHEN regexp_full_match(trim({c}), '[0-9]{{4}}') THEN '0' || trim({c}) END"
)
_INT_NORM_SQL = "CASE WHEN {c} BETWEEN 1 AND 99999 THEN lpad(CAST({c} AS VARCHAR), 5, '0') END"

ZIP_CODE_NORMALIZATION_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS source, {c} AS raw_zip, {_TEXT_NORM_SQL.format(c=c)} AS zip_code, count(*) AS rows "
        f"FROM {t} GROUP BY {c}"
        for t, c in quality.TEXT_ZIP_SOURCES.items()
    ]
    + [
        f"SELECT '{t}' AS source, CAST({c} AS VARCHAR) AS raw_zip, {_INT_NORM_SQL.format(c=c)} AS zip_code, "
        f"count(*) AS rows FROM {t} GROUP BY {c}"
        for t, c in quality.INT_ZIP_SOURCES.items()
    ]
)

ZIP_KEY_CONFORMANCE_SQL = f"""
SELECT source, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(coalesce(sum(rows) FILTER (WHERE k.zip_code IS NOT NULL), 0) AS BIGINT) AS known,
       CAST(coalesce(sum(rows) FILTER (WHERE n.zip_code IS NOT NULL AND k.zip_code IS NULL), 0) AS BIGINT) AS unknown,
       CAST(coalesce(sum(rows) FILTER (WHERE n.zip_code IS NULL), 0) AS BIGINT) AS invalid
FROM ({ZIP_CODE_NORMALIZATION_SQL}) n LEFT JOIN (SELECT DISTINCT zip_code FROM zip_areas) k ON n.zip_code = k.zip_code
GROUP BY source
"""


def raw_null_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Null share of every column of the twelve raw input tables, as stored (extra columns included)."""
    return quality.null_audit({n: load_table(spark, input_dir, n) for n in RAW_TABLES})


RAW_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
    f"(count(*) - count({f.name})) / nullif(CAST(count(*) AS DOUBLE), 0) AS null_fraction FROM {t}"
    for t in RAW_SCHEMAS
    for f in schema_of(t).fields
)


def approx_median_price_per_sqft_by_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median untruncated price per square foot of land per ZIP, sales after 2013."""
    sales = housing.typed_sales(
        load_table(spark, input_dir, "property_sales"), ["zip_code", "sale_year", "sale_price", "land_square_feet"]
    )
    return housing.approx_median_price_per_sqft(sales)


def approx_distinct_properties_by_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate number of distinct properties (normalised addresses) sold per ZIP."""
    return housing.approx_distinct_properties(load_table(spark, input_dir, "property_sales"))


def daily_noise_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """On-time noise requests per ZIP and creation day over the whole complaints table.

    Same rule as the streaming job (a request more than three days behind the
    newest earlier arrival is dropped), for backfilling or reprocessing history.
    """
    from zipscope.operators.noise import daily_noise_counts as counts

    return counts(load_table(spark, input_dir, "complaints"))


def complaint_scores_backfilled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Complaint scores counting every current request under its stated ZIP or, when that is
    missing or invalid, the nearest ZIP point within three miles of its coordinates.

    ZIPs whose requests often carry unusable ZIP values are otherwise under-counted.
    """
    from zipscope.operators.complaints import complaint_scores

    src = ProfileInputs(spark, input_dir)
    stated = src.complaints_latest("incident_zip", "complaint_type", "latitude", "longitude").withColumn(
        "zip_code", zip5_text("incident_zip")
    )
    recovered = src.geocoded(
        stated.where(F.col("zip_code").isNull()).select("unique_key", "complaint_type", "latitude", "longitude")
    )
    effective = stated.where(F.col("zip_code").isNotNull()).select("zip_code", "complaint_type").unionByName(
        recovered.select("zip_code", "complaint_type")
    )
    counts = effective.groupBy("zip_code", "complaint_type").agg(F.count(F.lit(1)).alias("requests"))
    return complaint_scores(counts)


COMPLAINT_SCORES_BACKFILLED_SQL = f"""
WITH l AS ({complaints.COMPLAINTS_LATEST_STATE_SQL}),
b AS ({COMPLAINT_ZIP_BACKFILL_SQL}),
e AS (SELECT coalesce({housing.zip_rule_sql('l.incident_zip')}, b.zip_code) AS zip_code, l.complaint_type
      FROM l LEFT JOIN b ON l.unique_key = b.unique_key),
s AS (SELECT zip_code,
             CAST(sum(CASE WHEN complaint_type IN ('Noise', 'Noise - Residential', 'Noise - Commercial',
                                                   'Noise - Vehicle', 'Noise - Street/Sidewalk') THEN 1 END) AS BIGINT) AS noise_count,
             CAST(sum(CASE WHEN complaint_type = 'Street Condition' THEN 1 END) AS BIGINT) AS street_condition_count
      FROM e WHERE zip_code IS NOT NULL GROUP BY zip_code)
SELECT zip_code, noise_count, street_condition_count, 1.0e0 / noise_count AS quiet_community,
       1.0e0 / street_condition_count AS good_street_condition
FROM s WHERE noise_count IS NOT NULL OR street_condition_count IS NOT NULL
"""


def complaint_type_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Complaint types in an unusual spelling or language, how many requests have them, and the type they stand for."""
    return complaint_types.type_suggestions(reliable_checkpoint(ProfileInputs(spark, input_dir).complaint_counts))


def complaint_scores_all_spellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Complaint scores that count every spelling of a type, so that ZIPs with odd entries don't look quieter."""
    counts = reliable_checkpoint(ProfileInputs(spark, input_dir).complaint_counts)
    return complaints.complaint_scores(complaint_types.with_standard_types(counts, complaint_types.standard_types(counts)))
