"""The layered store: bronze, silver and gold folders of Parquet under one root."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Storage layers, the area for run reports such as the quality report, rows that cleaning rejected,
# and the buyers to leave out.
LAYERS = ("bronze", "silver", "gold", "reports", "quarantine", "erasures")


@dataclass(frozen=True)
class Lake:
    """Parquet tables at ``<root>/<layer>/<name>``; every write replaces the table.

    Replacing instead of appending is what makes each job safe to run again
    after a stop: a rerun rewrites the same folders from the layer below.
    """

    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: tuple[str, ...] = ()) -> int:
        """Replace table ``name`` of ``layer`` with the rows of ``df``; return the rows written.

        The count is observed at the root of the writing stage, where each
        partition is committed once, so it needs no second pass and stays
        exact when tasks are retried.
        """
        observation = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        return int(observation.get["rows"])

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def read_if_stored(self, layer: str, name: str) -> DataFrame | None:
        """The table, or None if it was never written."""
        try:
            return self.read(layer, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
