"""Loaders for raw and staged tables.

Every raw table is one Parquet dataset named ``<input_dir>/<table>.parquet``, headered
CSV named ``<input_dir>/<table>.csv``, or a catalog table ``<database>.<table>`` if the
input is the name of a database instead of a folder.
Loads compare the stored schema with the declared one first, so the jobs fail
loudly on a renamed column or a changed type, then read with the declared
schema so that projections and filters reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zipscope.sources.schemas import RAW_SCHEMAS, schema_of


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry its declared columns and types."""


def check_schema(actual: StructType, declared: StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its declared type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema after checking the stored one."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def _is_folder(name_or_path: str) -> bool:
    return "/" in name_or_path or ":" in name_or_path


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def _stored_path(spark: SparkSession, input_dir: str, name: str):
    """Hadoop path and file system of a raw table: its Parquet dataset or, without one, its CSV."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.hadoop.fs.Path(table_path(input_dir, name))
    csv = jvm.org.apache.hadoop.fs.Path(f"{input_dir.rstrip('/')}/{name}.csv")
    files = parquet.getFileSystem(conf)
    return (csv if not files.exists(parquet) and files.exists(csv) else parquet), files


def input_fingerprint(spark: SparkSession, input_dir: str, *names: str) -> str:
    """A short text that changes with the names, sizes or times of the tables' files."""
    marks = []
    conf, jvm = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm
    for name in names:
        if _is_folder(input_dir):
            roots = [_stored_path(spark, input_dir, name)[0]]
        else:  # a table's files change with every write to it
            roots = [jvm.org.apache.hadoop.fs.Path(f) for f in table_scan(spark, f"{input_dir}.{name}").inputFiles()]
        for path in roots:
            found = path.getFileSystem(conf).listFiles(path, True)
            while found.hasNext():
                status = found.next()
                marks.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(marks)).encode()).hexdigest()[:12]


def load_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Load one raw table by name with its declared schema.

    ``input_dir`` is a folder with Parquet or headered CSV, or the name of a catalog database.
    A CSV value that is not of its column's type stops the job, as a changed type does elsewhere.
    """
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    schema = schema_of(name)
    if not _is_folder(input_dir):
        table = table_scan(spark, f"{input_dir}.{name}")
        check_schema(table.schema, schema, f"{input_dir}.{name}")
        return table.select(*schema.names)
    path, _ = _stored_path(spark, input_dir, name)
    if str(path.getName()).endswith(".csv"):
        return csv_scan(spark, str(path), schema, bad_values="fail")
    return read_parquet_checked(spark, table_path(input_dir, name), schema)


#: How this library writes CSV and reads it back without a change: quotes are doubled inside quoted
#: text, null is nothing at all, empty text is a pair of quotes, and spaces and line ends are text.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, bad_values: str = "null") -> DataFrame:
    """Read a headered CSV file or folder from any Hadoop file system.

    Without a schema every column is text. With one, the header of every file must name exactly
    the declared columns in order, whichever of them are asked for; another one fails the read.
    ``bad_values`` says what becomes of values that are not of their column's type: ``"null"``,
    or ``"fail"`` to stop.

    Text keeps line ends, so a file is read by one task: write many files, not one large one, as
    ``sources.sinks.write_table`` does.
    """
    # Spark reads this text where a file has nothing. No stored text can be equal to it, as it is new.
    nothing = f"null-{uuid.uuid4()}"
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, nullValue=nothing, emptyValue="")
    if schema is not None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        mode = {"null": "PERMISSIVE", "fail": "FAILFAST"}[bad_values]
        reader = reader.schema(schema).options(enforceSchema=False, columnPruning=False, mode=mode)
    return reader.csv(path)


def table_scan(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a catalog table by name, or a Parquet table saved by an earlier step by path."""
    return spark.read.parquet(name_or_path) if _is_folder(name_or_path) else spark.table(name_or_path)
