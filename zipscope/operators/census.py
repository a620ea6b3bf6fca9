"""Census bands, population totals and the ZIP spine of one state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPINE_COLUMNS = [
    "zip_code", "state_code", "city", "county", "state_name",
    "area_land_meters", "internal_point_lat", "internal_point_lon", "zip_code_geom",
]


def state_zip_areas(zip_areas: DataFrame, state: str = "NY") -> DataFrame:
    """ZIPs of one state (exact match on ``state_code``) with area, internal point and geometry.

    The geometry is carried as opaque text.
    """
    return zip_areas.where(F.col("state_code") == F.lit(state)).select(*SPINE_COLUMNS)


STATE_ZIP_AREAS_SQL = """
SELECT zip_code, state_code, city, county, state_name, area_land_meters,
       internal_point_lat, internal_point_lon, zip_code_geom
FROM zip_areas WHERE state_code = 'NY'
"""


def valid_census(census: DataFrame) -> DataFrame:
    """Rows with non-zero population, non-zero households and a known median income."""
    households = F.col("family_households") + F.col("nonfamily_households")
    return census.where(
        (F.col("total_pop") != 0) & (households != 0) & F.col("median_income").isNotNull()
    )


def income_level(income) -> F.Column:
    """Median income band; upper bounds inclusive."""
    c = F.col(income) if isinstance(income, str) else income
    return (
        F.when(c <= 25000, "low")
        .when(c <= 50000, "lower-middle")
        .when(c <= 75000, "middle")
        .when(c <= 100000, "higher-middle")
        .when(c.isNotNull(), "high")
    )


def age_level(age) -> F.Column:
    """Median age band; a NULL age has no band."""
    c = F.col(age) if isinstance(age, str) else age
    return F.when(c <= 35, "young").when(c <= 45, "middle").when(c.isNotNull(), "old")


def family_percent(family, nonfamily) -> F.Column:
    """100 x family households / all households, rounded half away from zero."""
    f = F.col(family) if isinstance(family, str) else family
    n = F.col(nonfamily) if isinstance(nonfamily, str) else nonfamily
    return F.round(F.try_divide(f.cast("double") * 100.0, (f + n).cast("double")), 0)


def family_level(share) -> F.Column:
    """Band of the rounded family share ('median' is the published spelling)."""
    c = F.col(share) if isinstance(share, str) else share
    return F.when(c >= 70, "high").when(c >= 40, "median").when(c.isNotNull(), "low")


def census_levels(census: DataFrame) -> DataFrame:
    """Income, age and family-share bands per valid census ZIP.

    One projection over one scan; a ZIP without an age or family band is dropped.
    """
    share = family_percent("family_households", "nonfamily_households")
    return (
        valid_census(census)
        .select(
            F.col("geo_id").alias("zip_code"),
            income_level("median_income").alias("income_level"),
            age_level("median_age").alias("age_level"),
            family_level(share).alias("family_percent_level"),
        )
        .na.drop(subset=["income_level", "age_level", "family_percent_level"])
    )


CENSUS_LEVELS_SQL = """
WITH v AS (
  SELECT geo_id, median_income, median_age,
         round(family_households * 100.0e0 / CAST(family_households + nonfamily_households AS DOUBLE)) AS fp
  FROM census_acs
  WHERE total_pop <> 0 AND family_households + nonfamily_households <> 0 AND median_income IS NOT NULL
)
SELECT geo_id AS zip_code,
       CASE WHEN median_income <= 25000 THEN 'low' WHEN median_income <= 50000 THEN 'lower-middle'
            WHEN median_income <= 75000 THEN 'middle' WHEN median_income <= 100000 THEN 'higher-middle'
            ELSE 'high' END AS income_level,
       CASE WHEN median_age <= 35 THEN 'young' WHEN median_age <= 45 THEN 'middle' ELSE 'old' END AS age_level,
       CASE WHEN fp >= 70 THEN 'high' WHEN fp >= 40 THEN 'median' ELSE 'low' END AS family_percent_level
FROM v WHERE median_age IS NOT NULL AND fp IS NOT NULL
"""


def population_by_zip(population_raw: DataFrame) -> DataFrame:
    """Total population per five-character ZIP from the whole-ZIP rows of the slices.

    Whole-ZIP rows have an empty (or NULL) gender and no age bounds; gender and
    age slices overlap them and are not added. Shorter ZIPs are dropped, not
    padded. Sorted by ZIP.
    """
    whole = (
        (F.coalesce(F.col("gender"), F.lit("")) == "")
        & F.col("minimum_age").isNull()
        & F.col("maximum_age").isNull()
    )
    return (
        population_raw.where(whole & (F.length("zipcode") == 5))
        .groupBy(F.col("zipcode").alias("zip_code"))
        .agg(F.sum("population").cast("bigint").alias("population"))
        .orderBy("zip_code")
    )


POPULATION_BY_ZIP_SQL = """
SELECT zipcode AS zip_code, CAST(sum(population) AS BIGINT) AS population
FROM zip_population
WHERE coalesce(gender, '') = '' AND minimum_age IS NULL AND maximum_age IS NULL AND length(zipcode) = 5
GROUP BY zipcode ORDER BY zipcode
"""


def population_density(df: DataFrame, population: str = "population", area: str = "area_land_meters") -> DataFrame:
    """People per square kilometre; NULL when the area is 0 or the population unknown. Drops the population."""
    density = F.try_divide(F.col(population) * F.lit(1_000_000.0), F.col(area))
    return df.withColumn("population_density", F.when(F.col(area) != 0, density)).drop(population)


def zip_base(spine: DataFrame, population: DataFrame, levels: DataFrame) -> DataFrame:
    """State spine with census bands and population density.

    Population and bands attach only for ZIPs present in both (an inner match);
    every spine row stays, one row each.
    """
    both = population.join(levels, "zip_code")
    base = spine.join(both, "zip_code", "left")
    return population_density(base).select(
        "zip_code", "income_level", "age_level", "family_percent_level", "state_code", "city", "county",
        "state_name", "area_land_meters", "internal_point_lat", "internal_point_lon", "population_density",
    )


ZIP_BASE_SQL = f"""
WITH spine AS ({STATE_ZIP_AREAS_SQL}),
levels AS ({CENSUS_LEVELS_SQL}),
pop AS ({POPULATION_BY_ZIP_SQL}),
both_ AS (SELECT p.zip_code, p.population, l.income_level, l.age_level, l.family_percent_level
          FROM pop p JOIN levels l ON p.zip_code = l.zip_code)
SELECT s.zip_code, b.income_level, b.age_level, b.family_percent_level, s.state_code, s.city, s.county,
       s.state_name, s.area_land_meters, s.internal_point_lat, s.internal_point_lon,
       CASE WHEN s.area_land_meters <> 0 THEN b.population * 1000000.0e0 / s.area_land_meters END AS population_density
FROM spine s LEFT JOIN both_ b ON s.zip_code = b.zip_code
"""
