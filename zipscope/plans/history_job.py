"""The history job: how ZIPs change over the years, and what surrounded each sale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipscope.functions.dates import utc_day
from zipscope.operators import census, complaints, crime, housing
from zipscope.plans.profile_job import ProfileInputs
from zipscope.session import reliable_checkpoint, table_dir
from zipscope.sources.sinks import write_and_read

HISTORY_MEASURES = [
    "price_square_feet", "crime_index", "noise_count", "street_condition_count", "quiet_community",
    "good_street_condition", "median_income",
]


def livability_history_by_year(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price, crime, complaint and income measures per New York ZIP and year; written as the history table.

    Each source is reduced to one row per ZIP and year first. Their union is then folded
    into one row by a single aggregation, so a year that only one source knows keeps its row.
    """
    src = ProfileInputs(spark, input_dir)
    sales = src.sales("zip_code", "sale_year", "sale_price", "land_square_feet", "building_age", "commercial_units", "total_units", "gross_square_feet", *housing.CRIME_COLUMNS)
    prices = housing.yearly_sales_panel(sales).select("zip_code", F.col("sale_year").alias("year"), "price_square_feet")

    crimes = reliable_checkpoint(crime.precinct_crimes(crime.populated_sales(src.sales_raw, src.population, year=None)))
    index = crime.crime_index(crimes, crime.precinct_zip_counts(crimes))
    safety = index.groupBy("zip_code", F.col("sale_year").alias("year")).agg(F.avg("crime_index").alias("crime_index"))

    requests = src.complaints_latest("incident_zip", "complaint_type", "created_date").where("created_date is not null")
    counts = complaints.complaint_type_counts(requests.withColumn("year", F.year(utc_day(F.col("created_date")))), "year")
    scores = complaints.complaint_scores(counts, "year")

    income = src.raw("income_yearly").select("zip_code", "year", "median_income")
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [prices, safety, scores, income])
    history = parts.groupBy("zip_code", "year").agg(*[F.max(c).alias(c) for c in HISTORY_MEASURES])
    history = history.where(F.coalesce(*[F.col(c).cast("double") for c in HISTORY_MEASURES]).isNotNull())
    path = f"{output_dir.rstrip('/')}/livability_history" if output_dir else table_dir(spark, "livability_history", input_dir)
    return write_and_read(spark, history.join(src.spine.select("zip_code"), "zip_code", "left_semi"), path)


def sales_with_complaint_history(spark: SparkSession, input_dir: str, days: int = 365) -> DataFrame:
    """Every sale with a ZIP, and the noise and street-condition requests of its ZIP in the ``days`` before it.

    Requests are counted per ZIP and day. A running window over those days and the days of
    sales gives each sale day its totals, so sales never meet single requests. Both totals are
    NULL where the requests on record do not span all of those days.
    """
    src = ProfileInputs(spark, input_dir)
    requests = src.complaints_latest("incident_zip", "complaint_type", "created_date").where("created_date is not null")
    counts = complaints.complaint_type_counts(requests.withColumn("day", utc_day(F.col("created_date"))), "day")
    total = lambda *types: F.coalesce(F.sum(F.when(F.col("complaint_type").isin(*types), F.col("requests"))), F.lit(0))
    daily = reliable_checkpoint(counts.groupBy("zip_code", "day").agg(
        total(*complaints.NOISE_TYPES).alias("noise"), total(complaints.STREET_CONDITION).alias("street")
    ))
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    sales = src.sales("sale_id", "zip_code", "sale_date", "sale_price", "land_square_feet").where("zip_code is not null")
    asked = sales.select("zip_code", F.col("sale_date").alias("day"), F.lit(0).alias("noise"), F.lit(0).alias("street")).distinct()
    timeline = daily.where("zip_code is not null").unionByName(asked).groupBy("zip_code", "day").agg(F.sum("noise").alias("noise"), F.sum("street").alias("street"))
    before = Window.partitionBy("zip_code").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    known = (F.date_sub("day", days) >= F.lit(first)) & (F.date_sub("day", 1) <= F.lit(last))
    past = timeline.select("zip_code", F.col("day").alias("sale_date"), *[
        F.when(known, F.coalesce(F.sum(c).over(before), F.lit(0))).alias(name)
        for c, name in (("noise", "noise_requests"), ("street", "street_condition_requests"))
    ])
    return sales.join(past, ["zip_code", "sale_date"], "left").select(
        "sale_id", "zip_code", "sale_date", housing.price_per_sqft().alias("price_square_feet"), "noise_requests", "street_condition_requests"
    )


_NOISE_SQL = "complaint_type IN ('Noise', 'Noise - Residential', 'Noise - Commercial', 'Noise - Vehicle', 'Noise - Street/Sidewalk')"
_REQUESTS_SQL = f"""
SELECT {housing.zip_rule_sql('incident_zip')} AS zip_code, complaint_type, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day
FROM ({complaints.COMPLAINTS_LATEST_STATE_SQL}) l WHERE created_date IS NOT NULL
"""

SALES_WITH_COMPLAINT_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({housing.TYPED_SALES_SQL}) t WHERE zip_code IS NOT NULL),
r AS ({_REQUESTS_SQL}),
b AS (SELECT min(day) AS first_day, max(day) AS last_day FROM r),
n AS (SELECT s.sale_id, count(*) FILTER ({_NOISE_SQL}) AS noise, count(*) FILTER (complaint_type = 'Street Condition') AS street
      FROM s JOIN r ON s.zip_code = r.zip_code AND r.day BETWEEN s.sale_date - 365 AND s.sale_date - 1 GROUP BY s.sale_id)
SELECT s.sale_id, s.zip_code, s.sale_date, CASE WHEN land_square_feet <> 0 THEN sale_price / land_square_feet END AS price_square_feet,
       CASE WHEN s.sale_date - 365 >= first_day AND s.sale_date - 1 <= last_day THEN coalesce(noise, 0) END AS noise_requests,
       CASE WHEN s.sale_date - 365 >= first_day AND s.sale_date - 1 <= last_day THEN coalesce(street, 0) END AS street_condition_requests
FROM s CROSS JOIN b LEFT JOIN n ON s.sale_id = n.sale_id
"""

LIVABILITY_HISTORY_BY_YEAR_SQL = f"""
WITH k AS (SELECT s.*, p.population
           FROM (SELECT {housing.zip_rule_sql('zip_code')} AS zip_code, sale_year AS year, precinct,
                        misdemeanor + non_major_felony + major_felony + violation AS crimes
                 FROM property_sales WHERE sale_year IS NOT NULL AND precinct IS NOT NULL) s
           JOIN ({census.POPULATION_BY_ZIP_SQL}) p ON s.zip_code = p.zip_code),
c AS (SELECT year, precinct, count(DISTINCT zip_code) AS zips FROM k GROUP BY ALL),
i AS (SELECT DISTINCT zip_code, k.year, least(crimes / nullif(CAST(population * zips AS DOUBLE), 0) * 1000.0e0, CASE WHEN crimes IS NOT NULL AND population * zips <> 0 THEN 100.0e0 END) AS crime_index
      FROM k JOIN c ON k.precinct = c.precinct AND k.year = c.year),
safety AS (SELECT zip_code, year, avg(crime_index) AS crime_index FROM i GROUP BY ALL),
r AS (SELECT zip_code, CAST(year(day) AS INTEGER) AS year, nullif(count(*) FILTER ({_NOISE_SQL}), 0) AS noise_count,
             nullif(count(*) FILTER (complaint_type = 'Street Condition'), 0) AS street_condition_count
      FROM ({_REQUESTS_SQL}) q GROUP BY ALL),
prices AS (SELECT zip_code, sale_year AS year, price_square_feet FROM ({housing.YEARLY_SALES_PANEL_SQL}) y),
income AS (SELECT DISTINCT zip_code, year, median_income FROM income_yearly),
keys AS (SELECT zip_code, year FROM safety UNION SELECT zip_code, year FROM r UNION SELECT zip_code, year FROM prices
         UNION SELECT zip_code, year FROM income)
SELECT zip_code, year, price_square_feet, crime_index, noise_count, street_condition_count, 1.0e0 / noise_count AS quiet_community,
       1.0e0 / street_condition_count AS good_street_condition, median_income
FROM keys LEFT JOIN prices USING (zip_code, year) LEFT JOIN safety USING (zip_code, year) LEFT JOIN r USING (zip_code, year)
LEFT JOIN income USING (zip_code, year)
WHERE zip_code IN (SELECT zip_code FROM ({census.STATE_ZIP_AREAS_SQL}) z)
  AND coalesce(price_square_feet, crime_index, noise_count, street_condition_count, median_income) IS NOT NULL
"""
