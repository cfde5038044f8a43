"""CSV exports of the raw tables: read by header name into the declared types.

Fields are read as text and cast by column name, so the physical column
order of an export does not matter and unknown extra columns pass through
as text. Quoted fields may hold commas, doubled quotes and line breaks, as
review comments do. A file with line breaks in its fields is parsed whole by one
task, so this is on only for tables that have free text; an export of those
should be split into many files. Files of the other tables are split by Spark.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from emporium.operators.quality import multiset_mismatch
from emporium.sources.raw import bind_to_schema
from emporium.tables import raw_schema

# Tables whose fields may hold line breaks.
FREE_TEXT_TABLES = frozenset({"order_reviews"})

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with column types inferred from the data (one extra pass).

    Inference types a column from its values alone: an all-digit zip column
    such as '01037' becomes the integer 1037, and a column that is empty in
    one export and not in another changes type. Prefer :func:`read_csv_table`.
    """
    return spark.read.options(**{**CSV_OPTIONS, "inferSchema": "true"}).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str | None = None,
                   schema: StructType | None = None, lenient: bool = False,
                   multiline: bool | None = None) -> DataFrame:
    """Read a CSV export and bind its header names to the declared types of table ``name``.

    A value that does not convert raises an error, unless ``lenient``, where it becomes null.
    ``multiline`` says whether fields may hold line breaks; by default those of
    free-text tables and of tables without a declared name may.
    """
    if multiline is None:
        multiline = name is None or name in FREE_TEXT_TABLES
    schema = schema or raw_schema(name)
    return bind_to_schema(spark.read.options(**{**CSV_OPTIONS, "multiLine": str(multiline).lower()}).csv(path), schema, lenient)


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[
        (F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")) if isinstance(f.dataType, StringType)
         else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields])


def ingest_report(spark: SparkSession, exports: Mapping[str, str],
                  originals: Mapping[str, DataFrame]) -> DataFrame:
    """Read each export and reconcile it with its original table.

    One row per table: rows read, and rows in the multiset difference of the
    read rows and the original, both ways, with empty text taken as null.
    """
    frames = []
    for name, path in exports.items():
        original = originals[name]
        read = read_csv_table(spark, path, name).select(*original.columns)
        frames.append(multiset_mismatch(_empty_as_null(read), _empty_as_null(original)).select(
            F.lit(name).alias("table_name"), F.col("left_rows").cast("long").alias("row_count"),
            F.col("mismatched_rows").cast("long")))
    return reduce(DataFrame.unionByName, frames)
