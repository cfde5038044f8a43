"""Raw tables: one Parquet file or folder per table, bound to the declared types by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.tables import RAW_TABLES, raw_schema


def bind_to_schema(df: DataFrame, schema: StructType, lenient: bool = False) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    A declared column that the input lacks comes back null; columns the
    declaration does not name pass through after the declared ones. A value
    that does not convert raises an error, unless ``lenient``, where it
    becomes null.
    """
    present = set(df.columns)

    def convert(name, data_type):
        column = F.col(f"`{name}`")
        return column.try_cast(data_type) if lenient else column.cast(data_type)

    declared = [
        (convert(f.name, f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    names = {f.name for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*declared, *extra)


def table_path(source: str, name: str) -> str:
    """Location of raw table ``name`` under the folder ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Raw table ``name`` from ``source``, typed as declared."""
    df = spark.read.parquet(table_path(source, name))
    schema = raw_schema(name)
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    return bind_to_schema(df, schema)


def read_raw_tables(spark: SparkSession, source: str,
                    names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """All raw tables of ``source`` by name."""
    return {name: read_raw(spark, source, name) for name in names}
