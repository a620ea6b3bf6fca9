"""Small table hygiene steps: casting, dropping incomplete rows, stacking yearly tables, sorting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def cast_columns(df: DataFrame, names: list[str], dtype: str) -> DataFrame:
    """Cast several columns at once; a malformed value becomes NULL instead of failing the job.

    Text becomes a whole number through a double where it has a fraction, so ``'2018.0'`` gives 2018.
    """
    cast = {n: F.col(n).try_cast(dtype) for n in names}
    if dtype.lower() in ("tinyint", "smallint", "int", "integer", "bigint", "long"):
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
        cast |= {n: F.coalesce(cast[n], F.col(n).try_cast("double").try_cast(dtype)) for n in names if n in text}
    return df.withColumns(cast)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (every column when omitted)."""
    return df.na.drop(subset=subset)


def union_years(tables: list[DataFrame]) -> DataFrame:
    """Stack yearly tables by column name, keeping repeated rows; a table with other columns fails."""
    return reduce(DataFrame.unionByName, tables)


def sort_by_zip(df: DataFrame, limit: int | None = None, zip_col: str = "zip_code") -> DataFrame:
    """Order by ZIP (a range-partitioned sort); with ``limit``, only the first rows."""
    ordered = df.orderBy(zip_col)
    return ordered.limit(limit) if limit is not None else ordered
