"""Intermediate tables kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.session import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new shared folder and return it as read back.

    The result has a short lineage, a size the planner knows, and the same rows
    each time it is read, also where ``frame`` numbers its rows.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
