"""The layered batch job: raw tables to bronze, silver, marts and indicator tables.

Every step replaces the tables it writes and reads what the step before it
stored, never the earlier step's plan. That cuts the lineage at each layer,
so the six-table item join is computed once per run rather than once per
indicator, and a run stopped at any point can simply be started again.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import cleaning, indicators, marts, places, quality
from emporium.operators.erasure import without_buyers
from emporium.session import shared_dir
from emporium.sources.lake import Lake
from emporium.sources.raw import read_raw_tables
from emporium.tables import SILVER_NAMES

log = logging.getLogger(__name__)
T = TypeVar("T")

MART_LAYERS = {"items_base": "silver", "mart_sales": "gold", "mart_delivery": "gold",
               "mart_payments": "gold", "mart_geo": "gold"}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Independent writes of one layer submitted at once, as concurrent Spark jobs.
CONCURRENT_WRITES = 4


def _all(tasks: list[Callable[[], T]], workers: int = CONCURRENT_WRITES) -> list[T]:
    """Run independent Spark actions concurrently; results in task order, errors raised."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report of per-table figures gathered by the job."""
    return spark.createDataFrame(rows, schema)


def default_lake(spark: SparkSession, source: str) -> Lake:
    """The lake of ``source`` below the session's shared folder, one per source folder."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return Lake(spark, f"{shared_dir(spark)}/emporium-lake/{tag}")


def remaining(lake: Lake, raw: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """``raw`` less the rows of buyers erased from ``lake``, so that no later run brings them back."""
    erased = lake.read_if_stored("erasures", "buyers")
    return raw if erased is None else without_buyers(raw, erased)


def _opened(spark: SparkSession, source: str) -> tuple[Lake, Mapping[str, DataFrame]]:
    """The lake of ``source`` and the raw tables that may be stored in it."""
    lake = default_lake(spark, source)
    return lake, remaining(lake, read_raw_tables(spark, source))


def load_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each raw table, counted in one pass each; schemas are logged."""
    for name, df in raw.items():
        log.info("raw table %s: %s", name, df.schema.simpleString())
    return _union([
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
               F.lit(len(df.columns)).alias("column_count"))
        for name, df in raw.items()])


def write_bronze(lake: Lake, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Copy each raw table unchanged to bronze; rows written per table."""
    counts = _all([partial(lake.write, df, "bronze", name) for name, df in raw.items()])
    written = list(zip(raw, counts))
    return _report(lake.spark, written, "table_name string, rows_written bigint")


def write_silver(lake: Lake, raw: Mapping[str, DataFrame],
                 raw_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Clean each raw table and store it under its silver name; raw and silver row counts.

    ``raw_rows`` gives the raw tables' row counts when the caller already
    knows them (as after writing bronze); otherwise each table is counted.
    """
    stored = _all([partial(lake.write, cleaning.CLEANERS[name](df), "silver", SILVER_NAMES[name])
                   for name, df in raw.items()])
    counted = ([raw_rows[name] for name in raw] if raw_rows is not None
               else _all([df.count for df in raw.values()]))
    rows = [(SILVER_NAMES[name], c, w) for name, c, w in zip(raw, counted, stored)]
    return _report(lake.spark, rows, "table_name string, raw_rows bigint, silver_rows bigint")


def stored_silver(lake: Lake, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The silver tables as stored (all, or those in ``names``), under their silver names."""
    wanted = list(names) if names is not None else list(SILVER_NAMES.values())
    return {silver_name: lake.read("silver", silver_name) for silver_name in wanted}


def write_quality_report(lake: Lake) -> int | None:
    """Check the stored silver tables and store the report; a failure is logged, not raised."""
    try:
        return lake.write(quality.quality_report(stored_silver(lake)), "reports", "quality_report")
    except Exception:
        log.exception("quality report failed; the run goes on")
        return None


def write_marts(lake: Lake) -> DataFrame:
    """Build the wide item table and the four marts from stored silver; rows per mart.

    The wide item table is stored first and the marts built on it read it
    back, so its joins run once.
    """
    s = stored_silver(lake)
    counts = {}
    base = marts.items_base(s["order_items"], s["orders"], s["products"], s["sellers"],
                            s["customers"], s["product_category_translation"])
    counts["items_base"] = lake.write(base, "silver", "items_base")
    base = lake.read("silver", "items_base")
    built = {
        "mart_sales": marts.mart_sales(base),
        "mart_delivery": marts.mart_delivery(base, s["reviews"]),
        "mart_payments": marts.mart_payments(s["payments"], s["orders"], s["customers"]),
        "mart_geo": marts.mart_geo(base, s["geolocation"]),
    }
    counts.update(zip(built, _all([partial(lake.write, df, "gold", name)
                                   for name, df in built.items()])))
    return _report(lake.spark, [(name, MART_LAYERS[name], counts[name]) for name in MART_LAYERS],
                   "mart_name string, layer string, row_count bigint")


def write_kpis(lake: Lake) -> DataFrame:
    """Compute the fifteen indicators from the stored marts, one gold table each."""
    stored = {"sales": lake.read("gold", "mart_sales"),
              "delivery": lake.read("gold", "mart_delivery"),
              "payments": lake.read("gold", "mart_payments")}
    names = list(indicators.KPI_INPUTS)
    counts = _all([partial(lake.write, indicators.kpi(name, stored), "gold", name)
                   for name in names])
    rows = list(zip(names, counts))
    return _report(lake.spark, rows, "kpi_name string, row_count bigint")


def full_refresh(lake: Lake, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Run every layer in order; one row (layer, table_name, row_count) per table written.

    Buyers erased from the lake are left out.
    """
    raw = remaining(lake, raw)
    bronze = write_bronze(lake, raw)
    bronze_rows = {r.table_name: r.rows_written for r in bronze.collect()}
    stored_raw = {name: lake.read("bronze", name) for name in raw}
    # Counted as stored, so that erased buyers are looked for only once.
    for row in load_report(stored_raw).collect():
        log.info("raw table %s: %d rows, %d columns", row.table_name, row.row_count, row.column_count)
    silver = write_silver(lake, stored_raw, bronze_rows)
    write_quality_report(lake)
    mart_rows = write_marts(lake)
    kpi_rows = write_kpis(lake)
    return _union([
        bronze.select(F.lit("bronze").alias("layer"), "table_name",
                      F.col("rows_written").alias("row_count")),
        silver.select(F.lit("silver").alias("layer"), "table_name",
                      F.col("silver_rows").alias("row_count")),
        mart_rows.select("layer", F.col("mart_name").alias("table_name"), "row_count"),
        kpi_rows.select(F.lit("gold").alias("layer"), F.col("kpi_name").alias("table_name"),
                        "row_count"),
    ])


# Runnable forms over a folder of raw tables, storing below the session's shared folder.

def raw_load_report(spark: SparkSession, source: str) -> DataFrame:
    """Row and column count of each of the nine raw tables."""
    return load_report(read_raw_tables(spark, source))


def bronze_copy(spark: SparkSession, source: str) -> DataFrame:
    """Copy every raw table to the bronze layer, replacing the previous copy."""
    return write_bronze(*_opened(spark, source))


def silver_build(spark: SparkSession, source: str) -> DataFrame:
    """Clean the raw tables into the silver layer; raw and silver row counts."""
    return write_silver(*_opened(spark, source))


def marts_build(spark: SparkSession, source: str) -> DataFrame:
    """Store the silver layer from the raw tables, then build and store the marts from it."""
    lake, raw = _opened(spark, source)
    write_silver(lake, raw)
    return write_marts(lake)


def kpi_tables_build(spark: SparkSession, source: str) -> DataFrame:
    """Store silver and marts from the raw tables, then the fifteen indicator tables."""
    lake, raw = _opened(spark, source)
    write_silver(lake, raw)
    write_marts(lake)
    return write_kpis(lake)


def full_refresh_run(spark: SparkSession, source: str) -> DataFrame:
    """The whole job from raw tables to indicator tables."""
    return full_refresh(default_lake(spark, source), read_raw_tables(spark, source))


def zip_directory_build(spark: SparkSession, source: str) -> DataFrame:
    """Store one agreed city, state and position per zip prefix as a silver table."""
    lake = default_lake(spark, source)
    lake.write(places.zip_directory(read_raw_tables(spark, source)["geolocation"]), "silver", "zip_directory")
    return lake.read("silver", "zip_directory")
