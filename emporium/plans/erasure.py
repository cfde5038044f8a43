"""Erasing buyers from every stored layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.audit import cleaning_audit
from emporium.operators.erasure import buyer_hashes
from emporium.operators.indicators import KPI_INPUTS
from emporium.plans.layers import MART_LAYERS, full_refresh, remaining
from emporium.sources.lake import Lake
from emporium.tables import RAW_TABLES, SILVER_NAMES

STORED = [*[("bronze", name) for name in RAW_TABLES], *[("silver", name) for name in SILVER_NAMES.values()],
          *[(layer, name) for name, layer in MART_LAYERS.items()], *[("gold", name) for name in KPI_INPUTS]]


def _rows(lake: Lake, layer: str, name: str) -> int:
    table = lake.read_if_stored(layer, name)
    return 0 if table is None else table.count()


def erase_buyers(lake: Lake, raw: Mapping[str, DataFrame], buyers: DataFrame) -> DataFrame:
    """Rid ``lake`` of the buyers in ``buyers`` (customer_unique_id): (layer, table_name, rows_before, rows_after).

    The buyers are first added to the lake's list of erased ones, which every refresh
    leaves out; then all layers are replaced from ``raw``. Started again after a stop, or
    for the same buyers, the job ends with the same tables. Quarantine tables are replaced
    too where the lake has some.
    """
    before = {table: _rows(lake, *table) for table in STORED}
    hashes = buyer_hashes(buyers)
    known = lake.read_if_stored("erasures", "buyers")
    if known is not None:
        hashes = hashes.join(known, "buyer_hash", "left_anti")
    hashes.write.mode("append").parquet(lake.path("erasures", "buyers"))
    after = full_refresh(lake, raw)
    if any(lake.read_if_stored("quarantine", name) is not None for name in RAW_TABLES):
        cleaning_audit(lake, remaining(lake, raw))
    counts = lake.spark.createDataFrame([(*table, n) for table, n in before.items()],
                                        "layer string, table_name string, rows_before bigint")
    return counts.join(after, ["layer", "table_name"]).select(
        "layer", "table_name", "rows_before", F.col("row_count").alias("rows_after"))
