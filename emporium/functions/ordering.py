"""Deterministic choice of one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordering_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """The non-key columns in name order, each ascending with nulls last.

    Text compares by code point (Spark's binary string order).
    """
    return [F.col(c).asc_nulls_last() for c in sorted(set(df.columns) - set(keys))]


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Keep the first row of each key value; a null key part is a value of its own.

    ``order`` defaults to :func:`ordering_columns`. The plan is a ranked window
    limited to one row, which Spark also applies before the shuffle, so a key
    holding a large share of the rows is cut down on the map side.
    """
    order = list(order) if order is not None else ordering_columns(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
              .where(F.col("_rank") == 1)
              .drop("_rank"))
