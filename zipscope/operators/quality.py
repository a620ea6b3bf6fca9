"""Data-quality reports: null shares, ZIP normalisation and key conformance, geocode outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.functions.zips import zip5_int, zip5_text


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, null_fraction) for every column of every table.

    One aggregate per table counts all rows and the non-NULL values of each
    column in a single scan; the one-row results are unpivoted and stacked.
    Empty text is a value, not a NULL.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"))
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries)).select(
                "table_name",
                "column_name",
                "rows",
                F.try_divide((F.col("rows") - F.col("non_null")).cast("double"), F.col("rows").cast("double")).alias(
                    "null_fraction"
                ),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_null_fractions(df: DataFrame) -> DataFrame:
    """(column_name, missing_fraction = 1 - non-NULL values / rows) per column; NULL when there are no rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.lit(1.0) - F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows").cast("double"))).alias(
                    "missing_fraction"
                ),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(entries))


# Where ZIP codes live in the raw tables; text columns and integer columns.
TEXT_ZIP_SOURCES = {"complaints": "incident_zip", "property_sales": "zip_code", "food_stores": "zipcode"}
INT_ZIP_SOURCES = {"medicare_charges": "provider_zipcode", "health_facilities": "zip_code"}


def zip_normalization(tables: dict[str, DataFrame]) -> DataFrame:
    """(source, raw_zip, zip_code, rows) for every raw ZIP value of each source column.

    Text: trimmed five digits or ZIP+4 give five digits, four digits gain a
    leading zero. Integers 1..99999 are left-padded to five digits. Anything
    else normalises to NULL. Each source is aggregated before the union.
    """
    parts = []
    for source, column in TEXT_ZIP_SOURCES.items():
        parts.append(
            tables[source]
            .groupBy(F.col(column).alias("raw_zip"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "raw_zip", zip5_text("raw_zip", pad_four_digits=True).alias("zip_code"), "rows")
        )
    for source, column in INT_ZIP_SOURCES.items():
        parts.append(
            tables[source]
            .groupBy(F.col(column).alias("raw_int"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(source).alias("source"),
                F.col("raw_int").cast("string").alias("raw_zip"),
                zip5_int("raw_int", strict=True).alias("zip_code"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def zip_conformance(normalized: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Per source: rows with a known ZIP, a well-formed but unknown ZIP, or no valid ZIP."""
    known = zip_areas.select("zip_code").distinct().withColumn("_known", F.lit(True))
    tagged = normalized.join(known, "zip_code", "left")
    return tagged.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("rows"))), F.lit(0)).cast("bigint").alias("known"),
        F.coalesce(
            F.sum(F.when(F.col("zip_code").isNotNull() & F.col("_known").isNull(), F.col("rows"))), F.lit(0)
        ).cast("bigint").alias("unknown"),
        F.coalesce(F.sum(F.when(F.col("zip_code").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("invalid"),
    )


def geocode_outcomes(source: str, geocoded: DataFrame, lat: str, lon: str, zip_col: str = "zip_code") -> DataFrame:
    """One row: points, matched, beyond_radius and no_coordinates of one geocoded source."""
    no_coords = F.col(lat).isNull() | F.col(lon).isNull()
    counts = geocoded.agg(
        F.count(F.lit(1)).alias("points"),
        F.count(zip_col).alias("matched"),
        F.count(F.when(no_coords, 1)).alias("no_coordinates"),
    )
    return counts.select(
        F.lit(source).alias("source"),
        "points",
        "matched",
        (F.col("points") - F.col("matched") - F.col("no_coordinates")).alias("beyond_radius"),
        "no_coordinates",
    )
