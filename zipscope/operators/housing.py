"""Property sales: typed staging, price per square foot and the yearly ZIP panel.

Sales are delivered more than once; rows sharing a ``sale_id`` are copies of
one sale. Prices and areas are numeric text, parsed here once. Land area is the
price denominator throughout, as in the published profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.functions.numeric import parse_numeric_text, trunc_int
from zipscope.functions.zips import zip5_text

TYPED_SALES_COLUMNS = [
    "sale_id", "zip_code", "sale_date", "sale_year", "precinct", "sale_price", "land_square_feet",
    "gross_square_feet", "building_age", "commercial_units", "total_units", "misdemeanor",
    "non_major_felony", "major_felony", "violation",
]
CRIME_COLUMNS = ["misdemeanor", "non_major_felony", "major_felony", "violation"]
PANEL_MEASURES = [
    "price_square_feet", "building_age", "commercial_units", "total_units", "gross_square_feet",
    *CRIME_COLUMNS,
]


def typed_sales(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per distinct ``sale_id``, optionally only some of the typed columns.

    Numeric text becomes double (NULL when it is not a number), the ZIP is
    normalised (five digits or ZIP+4 give five digits, else NULL); other
    columns are copied. Re-delivered sales are exact copies, so removing
    repeated rows of the projected columns is removing repeated sales; it runs
    as a hash aggregate with map-side combine, so a sale delivered many times
    cannot overload one task, and asking for fewer columns shuffles less.
    """
    typed = {
        "sale_id": F.col("sale_id"),
        "zip_code": zip5_text("zip_code"),
        "building_class_category": F.col("building_class_category"),
        "sale_date": F.col("sale_date"),
        "sale_year": F.col("sale_year"),
        "precinct": F.col("precinct"),
        "sale_price": parse_numeric_text("sale_price"),
        "land_square_feet": parse_numeric_text("land_square_feet"),
        "gross_square_feet": parse_numeric_text("gross_square_feet"),
        **{c: F.col(c) for c in ["building_age", "commercial_units", "total_units", *CRIME_COLUMNS]},
    }
    wanted = columns or TYPED_SALES_COLUMNS
    if "sale_id" not in wanted:
        wanted = ["sale_id", *wanted]
    return raw.select(*[typed[c].alias(c) for c in wanted]).distinct()


_ZIP_RULE_SQL = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{5}}(-[0-9]{{4}})?') THEN substr(trim({c}), 1, 5) END"
_NUMERIC_SQL = (
    "CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN CAST(replace(trim({c}), ',', '') AS DOUBLE) END"
)


def zip_rule_sql(c: str) -> str:
    return _ZIP_RULE_SQL.format(c=c)


def numeric_sql(c: str) -> str:
    return _NUMERIC_SQL.format(c=c)


TYPED_SALES_SQL = f"""
SELECT sale_id, {zip_rule_sql('zip_code')} AS zip_code, sale_date, sale_year, precinct,
       {numeric_sql('sale_price')} AS sale_price, {numeric_sql('land_square_feet')} AS land_square_feet,
       {numeric_sql('gross_square_feet')} AS gross_square_feet, building_age, commercial_units, total_units,
       misdemeanor, non_major_felony, major_felony, violation
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id) AS rn FROM property_sales) t WHERE rn = 1
"""


SALES_QUARANTINE_SQL = f"""
SELECT sale_id, CASE WHEN zip_code IS NULL THEN 'zip' WHEN sale_year IS NULL THEN 'year' ELSE 'price' END AS reason
FROM ({TYPED_SALES_SQL}) s
WHERE zip_code IS NULL OR sale_year IS NULL OR sale_price IS NULL
"""


def price_per_sqft(price: str = "sale_price", land: str = "land_square_feet") -> F.Column:
    """Price / land area as double; NULL when either is NULL or the land area is 0."""
    return F.when(F.col(land) != 0, F.try_divide(F.col(price), F.col(land)))


def avg_price_per_sqft(sales: DataFrame, after_year: int = 2013) -> DataFrame:
    """Mean price per square foot of land and mean building age per ZIP for later sales.

    Each sale's price per square foot is truncated to an integer before the
    mean, and the mean is truncated again. No price floor.
    """
    return (
        sales.where(F.col("zip_code").isNotNull() & (F.col("sale_year") > after_year))
        .select("zip_code", "building_age", trunc_int(price_per_sqft()).alias("pps"))
        .groupBy("zip_code")
        .agg(
            trunc_int(F.avg("pps")).alias("price_square_feet"),
            trunc_int(F.avg("building_age")).alias("building_age"),
        )
    )


def _trunc_sql(expr: str) -> str:
    return f"TRY_CAST(trunc({expr}) AS INTEGER)"


AVG_PRICE_PER_SQFT_SQL = f"""
WITH s AS ({TYPED_SALES_SQL}),
p AS (SELECT zip_code, building_age,
             {_trunc_sql("CASE WHEN land_square_feet <> 0 THEN sale_price / land_square_feet END")} AS pps
      FROM s WHERE zip_code IS NOT NULL AND sale_year > 2013)
SELECT zip_code, {_trunc_sql("avg(pps)")} AS price_square_feet, {_trunc_sql("avg(building_age)")} AS building_age
FROM p GROUP BY zip_code
"""


def yearly_sales_panel(sales: DataFrame, min_price: float = 1000) -> DataFrame:
    """Per (ZIP, year), nine means of sales above ``min_price``, each truncated once to an integer.

    Price per square foot is averaged untruncated, then truncated; so are
    building age, units, gross area and the four crime counts.
    """
    kept = sales.where(
        F.col("zip_code").isNotNull() & F.col("sale_year").isNotNull() & (F.col("sale_price") > F.lit(float(min_price)))
    ).withColumn("price_square_feet", price_per_sqft())
    return kept.groupBy("zip_code", "sale_year").agg(
        *[trunc_int(F.avg(c)).alias(c) for c in PANEL_MEASURES]
    )


YEARLY_SALES_PANEL_SQL = f"""
WITH s AS ({TYPED_SALES_SQL}),
k AS (SELECT *, CASE WHEN land_square_feet <> 0 THEN sale_price / land_square_feet END AS pps
      FROM s WHERE zip_code IS NOT NULL AND sale_year IS NOT NULL AND sale_price > 1000)
SELECT zip_code, sale_year,
       {_trunc_sql("avg(pps)")} AS price_square_feet, {_trunc_sql("avg(building_age)")} AS building_age,
       {_trunc_sql("avg(commercial_units)")} AS commercial_units, {_trunc_sql("avg(total_units)")} AS total_units,
       {_trunc_sql("avg(gross_square_feet)")} AS gross_square_feet, {_trunc_sql("avg(misdemeanor)")} AS misdemeanor,
       {_trunc_sql("avg(non_major_felony)")} AS non_major_felony, {_trunc_sql("avg(major_felony)")} AS major_felony,
       {_trunc_sql("avg(violation)")} AS violation
FROM k GROUP BY zip_code, sale_year
"""


def next_year_label(panel: DataFrame) -> DataFrame:
    """Attach the same ZIP's price per square foot of exactly the following year.

    A range frame of one year ahead sees only that year's row, so a gap year
    gives NULL instead of jumping to a later year. The window is partitioned by
    ZIP, whose panel rows are bounded by the number of years.
    """
    ahead = Window.partitionBy("zip_code").orderBy("sale_year").rangeBetween(1, 1)
    return panel.withColumn("next_year_price", F.max("price_square_feet").over(ahead))


NEXT_YEAR_PRICE_LABEL_SQL = f"""
WITH p AS ({YEARLY_SALES_PANEL_SQL})
SELECT a.*, b.price_square_feet AS next_year_price
FROM p a LEFT JOIN p b ON a.zip_code = b.zip_code AND b.sale_year = a.sale_year + 1
"""


def price_history_growth(labelled: DataFrame) -> DataFrame:
    """Observed year-over-year growth per ZIP, stamped with the later year."""
    return labelled.where(
        F.col("price_square_feet").isNotNull() & F.col("next_year_price").isNotNull()
    ).select(
        "zip_code",
        (F.col("sale_year") + 1).alias("sale_year"),
        F.col("next_year_price").alias("price_square_feet"),
        F.col("price_square_feet").alias("previous_price"),
        F.when(
            F.col("price_square_feet") != 0,
            (F.col("next_year_price") - F.col("price_square_feet")) * 100.0 / F.col("price_square_feet"),
        ).alias("growth_rate"),
    )


PRICE_HISTORY_GROWTH_SQL = f"""
WITH l AS ({NEXT_YEAR_PRICE_LABEL_SQL})
SELECT zip_code, sale_year + 1 AS sale_year, next_year_price AS price_square_feet,
       price_square_feet AS previous_price,
       CASE WHEN price_square_feet <> 0 THEN (next_year_price - price_square_feet) * 100.0e0 / price_square_feet END AS growth_rate
FROM l WHERE price_square_feet IS NOT NULL AND next_year_price IS NOT NULL
"""


def approx_median_price_per_sqft(sales: DataFrame, after_year: int = 2013, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of untruncated price per square foot per ZIP, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per ZIP and merges sketches
    map-side, so a ZIP holding a large share of sales never gathers its rows in
    one place; its rank error is at most 1/``accuracy`` of the count.
    """
    return (
        sales.where(F.col("zip_code").isNotNull() & (F.col("sale_year") > after_year))
        .select("zip_code", price_per_sqft().alias("pps"))
        .where(F.col("pps").isNotNull())
        .groupBy("zip_code")
        .agg(
            F.count("pps").alias("sales"),
            F.percentile_approx("pps", 0.5, accuracy).alias("median_pps"),
        )
    )


def normalized_address(col: str = "address") -> F.Column:
    """Trimmed, inner space runs collapsed, lower-cased: the identity of a property."""
    return F.lower(F.regexp_replace(F.trim(F.col(col)), " +", " "))


def approx_distinct_properties(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct properties sold per ZIP (HyperLogLog++, mergeable map-side)."""
    return (
        raw.select(zip5_text("zip_code").alias("zip_code"), normalized_address().alias("property"))
        .where(F.col("zip_code").isNotNull())
        .groupBy("zip_code")
        .agg(F.approx_count_distinct("property", relative_sd).cast("bigint").alias("properties"))
    )
