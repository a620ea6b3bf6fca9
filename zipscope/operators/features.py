"""The yearly ZIP feature panel of the price forecast: enrichment, imputation and splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from zipscope.operators.housing import PANEL_MEASURES

PANEL_COLUMNS = [
    "sale_year", "zip_code", *PANEL_MEASURES, "gdp_growth_rate", "median_age", "median_income", "family_percent",
    "vacant_housing_percent", "percent_income_spent_on_rent", "food_store_num", "sub_station_num", "label",
]
INCOME_MEASURES = ["median_age", "median_income", "family_percent", "vacant_housing_percent", "percent_income_spent_on_rent"]
# Columns whose gaps are filled with the panel mean before training.
IMPUTED_COLUMNS = [
    "food_store_num", "sub_station_num", *INCOME_MEASURES,
    "misdemeanor", "non_major_felony", "major_felony", "violation",
]
# Model inputs in vector order; the ZIP code itself is read as a number.
FEATURE_COLUMNS = [
    "zip_code", "price_square_feet", "building_age", "commercial_units", "total_units", "gross_square_feet",
    "misdemeanor", "non_major_felony", "major_felony", "violation", "gdp_growth_rate", *INCOME_MEASURES,
    "food_store_num", "sub_station_num",
]


def feature_panel(
    labelled: DataFrame, gdp: DataFrame, income: DataFrame, food_counts: DataFrame, subway_counts: DataFrame
) -> DataFrame:
    """Left-attach GDP growth by year, income measures by (ZIP, year) and amenity counts by ZIP.

    Copies in the income table are dropped first so no panel row multiplies.
    The GDP table has one row per year; adaptive execution broadcasts it once
    its measured size is known. ``label`` is next year's price per square foot
    as double.
    """
    gdp_by_year = gdp.select(F.col("gdp_year").alias("sale_year"), "gdp_growth_rate")
    income_by_year = income.dropDuplicates(["zip_code", "year"]).select(
        "zip_code", F.col("year").alias("sale_year"), *INCOME_MEASURES
    )
    return (
        labelled.join(gdp_by_year, "sale_year", "left")
        .join(income_by_year, ["zip_code", "sale_year"], "left")
        .join(food_counts.select("zip_code", "food_store_num"), "zip_code", "left")
        .join(subway_counts.select("zip_code", "sub_station_num"), "zip_code", "left")
        .withColumn("label", F.col("next_year_price").cast("double"))
        .select(*PANEL_COLUMNS)
    )


def column_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mean) of the non-NULL values of each column, in one aggregate."""
    means = df.agg(*[F.avg(c).cast("double").alias(f"_m{i}") for i, c in enumerate(columns)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("mean")) for i, c in enumerate(columns)]
    )
    return means.select(F.inline(entries))


def fit_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Means of the columns as Python numbers (one aggregate row read back)."""
    row = df.agg(*[F.avg(c).cast("double").alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_with_mean(df: DataFrame, columns: list[str], means: dict[str, float | None] | None = None) -> DataFrame:
    """Replace NULLs with the column mean; integer columns take the mean truncated toward zero.

    ``means`` defaults to the means over ``df`` itself. A column whose mean is
    NULL (all values NULL) is left as it is. Types are unchanged.
    """
    means = means if means is not None else fit_means(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for c in columns:
        m = means.get(c)
        if m is None:
            continue
        value = math.trunc(m) if isinstance(types[c], IntegralType) else m
        fills[c] = F.coalesce(F.col(c), F.lit(value).cast(types[c]))
    return df.withColumns(fills) if fills else df


def tag_labelled_scoring(imputed: DataFrame, score_year: int = 2019) -> DataFrame:
    """Rows with a price: 'scoring' in ``score_year``; 'labelled' before it when the label is known."""
    split = (
        F.when(F.col("sale_year") == score_year, "scoring")
        .when((F.col("sale_year") < score_year) & F.col("label").isNotNull(), "labelled")
    )
    return imputed.where(F.col("price_square_feet").isNotNull()).withColumn("split", split).where(
        F.col("split").isNotNull()
    )


def tag_train_test(tagged: DataFrame, test_year: int = 2018, train_on: str = "earlier") -> DataFrame:
    """Labelled rows tagged 'train' or 'test'.

    ``train_on="earlier"`` trains on years before ``test_year`` and tests on it;
    ``"latest"`` trains on ``test_year`` and tests on the earlier years.
    """
    labelled = tagged.where(F.col("split") == "labelled")
    year = F.col("sale_year")
    if train_on == "earlier":
        split = F.when(year == test_year, "test").when(year < test_year, "train")
    elif train_on == "latest":
        split = F.when(year == test_year, "train").when(year < test_year, "test")
    else:
        raise ValueError("train_on must be 'earlier' or 'latest'")
    return labelled.withColumn("split", split).where(F.col("split").isNotNull())


def feature_array(columns: list[str] = FEATURE_COLUMNS) -> F.Column:
    """The feature values as array<double> in model order; NULLs stay NULL."""
    return F.array(*[F.col(c).try_cast("double") for c in columns])
