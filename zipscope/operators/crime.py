"""Crime index per ZIP from the precinct crime counts attached to property sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.functions.zips import zip5_text
from zipscope.operators.census import POPULATION_BY_ZIP_SQL
from zipscope.operators.housing import CRIME_COLUMNS, zip_rule_sql


def populated_sales(raw_sales: DataFrame, population: DataFrame, year: int | None = 2018) -> DataFrame:
    """Raw sales of ``year`` with a precinct and a valid ZIP that has a population row.

    Without a year, sales of every year come with their ``sale_year``, and the
    functions below then work within each year.

    Repeated deliveries are kept; every consumer below reduces to distinct values.
    """
    wanted = F.col("sale_year").isNotNull() if year is None else F.col("sale_year") == year
    sales = raw_sales.where(wanted & F.col("precinct").isNotNull()).select(
        zip5_text("zip_code").alias("zip_code"), *["sale_year"] * (year is None), "precinct", *CRIME_COLUMNS
    )
    return sales.where(F.col("zip_code").isNotNull()).join(
        population.select("zip_code", "population"), "zip_code"
    )


def _year(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "sale_year"]


def precinct_crimes(kept: DataFrame) -> DataFrame:
    """Distinct (ZIP, precinct, population, crime sum) of the kept sales.

    Both the precinct counts and the index start from this reduction, so a hot
    ZIP contributes a handful of rows to every later join, and the two uses
    share one scan and one shuffle.
    """
    crimes = F.col("misdemeanor") + F.col("non_major_felony") + F.col("major_felony") + F.col("violation")
    return kept.select("zip_code", *_year(kept), "precinct", "population", crimes.alias("crimes")).distinct()


def precinct_zip_counts(per_zip: DataFrame) -> DataFrame:
    """Distinct populated ZIPs with a sale in each precinct (from ``precinct_crimes`` or kept sales)."""
    return per_zip.groupBy(*_year(per_zip), "precinct").agg(F.count_distinct("zip_code").alias("zip_count"))


def crime_index(per_zip: DataFrame, zip_counts: DataFrame, cap: float = 100.0) -> DataFrame:
    """Distinct (ZIP, crime index) pairs, capped at ``cap``.

    index = (misdemeanor + non-major felony + major felony + violation)
            / (ZIP population x ZIPs in the precinct) x 1000,
    from ``precinct_crimes`` rows. A NULL term or a zero divisor gives NULL,
    which stays NULL after the cap.
    """
    index = F.try_divide(
        F.col("crimes"), (F.col("population") * F.col("zip_count")).cast("double")
    ) * F.lit(1000.0)
    return (
        per_zip.join(zip_counts, [*_year(per_zip), "precinct"])
        .select("zip_code", *_year(per_zip), index.alias("crime_index"))
        .select("zip_code", *_year(per_zip), F.when(F.col("crime_index") >= cap, F.lit(cap)).otherwise(F.col("crime_index")).alias("crime_index"))
        .distinct()
    )


_KEPT_SQL = f"""
SELECT s.zip_code, s.precinct, s.misdemeanor, s.non_major_felony, s.major_felony, s.violation, p.population
FROM (SELECT {zip_rule_sql('zip_code')} AS zip_code, precinct, misdemeanor, non_major_felony, major_felony, violation
      FROM property_sales WHERE sale_year = 2018 AND precinct IS NOT NULL) s
JOIN ({POPULATION_BY_ZIP_SQL}) p ON s.zip_code = p.zip_code
"""

PRECINCT_ZIP_COUNTS_SQL = f"""
SELECT precinct, count(DISTINCT zip_code) AS zip_count FROM ({_KEPT_SQL}) k GROUP BY precinct
"""

CRIME_INDEX_BY_ZIP_SQL = f"""
WITH k AS ({_KEPT_SQL}),
c AS ({PRECINCT_ZIP_COUNTS_SQL}),
i AS (SELECT k.zip_code,
             (misdemeanor + non_major_felony + major_felony + violation)
               / nullif(CAST(population * zip_count AS DOUBLE), 0) * 1000.0e0 AS crime_index
      FROM k JOIN c ON k.precinct = c.precinct)
SELECT DISTINCT zip_code, CASE WHEN crime_index >= 100 THEN 100.0e0 ELSE crime_index END AS crime_index FROM i
"""
