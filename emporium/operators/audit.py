"""What cleaning leaves out and replaces: rejected rows with a finding, and counts of defaults.

A rejected row has the finding of the first cleaning step that drops it. The steps
are those of ``cleaning``: one row per key or equal row, required ids, possible dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import lenient_int
from emporium.functions.ordering import first_per_key, ordering_columns
from emporium.operators.cleaning import possible_dates
from emporium.sources.lake import Lake

REPEATED, MISSING_ID, IMPOSSIBLE_DATES, DEFAULT_USED = "repeated", "missing_id", "impossible_dates", "default_used"
ROW = "_row"


@dataclass(frozen=True)
class Steps:
    """How a raw table is cleaned: its key (none: whole rows), required columns and columns with a default."""

    key: tuple[str, ...] | None
    required: tuple[str, ...]
    defaults: tuple[str, ...] = ()
    repeats: bool = True
    amounts: tuple[str, ...] = field(default=())


STEPS = {
    "market_orders": Steps(("order_id",), ("order_id", "customer_id"), ("order_status",)),
    "customers": Steps(("customer_id",), ("customer_id",), ("customer_city", "customer_state")),
    "order_items": Steps(None, ("order_id", "product_id", "seller_id"), amounts=("price", "freight_value")),
    "order_payments": Steps(None, ("order_id",), ("payment_type", "payment_installments"), amounts=("payment_value",)),
    "order_reviews": Steps(("review_id", "order_id"), ("review_id", "order_id"),
                           ("review_score", "review_comment_title", "review_comment_message")),
    "products": Steps(("product_id",), ("product_id",),
                      ("product_category_name", "product_weight_g", "product_length_cm", "product_height_cm",
                       "product_width_cm")),
    "sellers": Steps(("seller_id",), ("seller_id",), ("seller_city", "seller_state")),
    # Every reading counts towards the mean of its place, so none is a repeat.
    "geolocation": Steps(None, ("geolocation_zip_code_prefix",), repeats=False),
    "category_translation": Steps(None, ("product_category_name",)),
}


def _missing(column: str, steps: Steps) -> Column:
    value = F.col(column)
    if column == "review_score":
        return lenient_int(column).isNull()
    return value.isNull() | F.isnan(value) if column in steps.amounts else value.isNull()


def _rule_finding(name: str) -> Column:
    """The finding of a row that is no repeat; null if it is kept."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in STEPS[name].required])
    finding = F.when(missing, MISSING_ID)
    if name == "market_orders":
        finding = finding.when(~F.coalesce(possible_dates(), F.lit(False)), IMPOSSIBLE_DATES)
    return finding


def audit_table(numbered: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rejected rows of raw table ``name`` with their ``finding``, and (column_name, row_count) of defaults used.

    ``numbered`` is the raw table with a number ``_row`` of its own for every row, which
    tells equal rows apart. The rows that stay per key are found first, cut down before
    the shuffle, so a key with very many copies is not sorted in one task.
    """
    steps = STEPS[name]
    columns = [c for c in numbered.columns if c != ROW]
    preferred = numbered
    if steps.repeats:
        keys = list(steps.key or columns)
        raw = numbered.drop(ROW)
        preferred = first_per_key(numbered, keys, [*ordering_columns(raw, keys), F.asc(ROW)])
    judged = preferred.withColumn("finding", _rule_finding(name))
    rejected = judged.where("finding is not null")
    if steps.repeats:
        repeated = numbered.join(preferred.select(ROW), ROW, "left_anti").withColumn("finding", F.lit(REPEATED))
        rejected = rejected.unionByName(repeated)
    used = [*steps.defaults, *steps.amounts]
    counts = judged.where("finding is null").agg(
        *[F.count_if(_missing(c, steps)).alias(c) for c in used] or [F.lit(0)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("row_count")) for c in used]) if used else (
        F.lit(None).cast("array<struct<column_name:string,row_count:bigint>>"))
    return rejected.drop(ROW), counts.select(F.explode(pairs).alias("used")).select("used.*").where("row_count > 0")


def cleaning_audit(lake: Lake, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Store the rejected rows of each raw table and report every finding: table_name, finding, column_name, row_count.

    Quarantine tables have the raw columns unchanged and ``finding``. Raw rows are the
    cleaned rows plus those left out, but for geolocation, whose readings are averaged.
    """
    findings = []
    for name, df in raw.items():
        # Numbers are stored with the rows, so that every later read agrees on them.
        lake.write(df.withColumn(ROW, F.monotonically_increasing_id()), "reports", f"numbered_{name}")
        rejected, defaults = audit_table(lake.read("reports", f"numbered_{name}"), name)
        lake.write(rejected, "quarantine", name)
        left_out = (lake.read("quarantine", name).groupBy("finding").agg(F.count(F.lit(1)).alias("row_count"))
                    .withColumn("column_name", F.lit(None).cast("string")))
        found = left_out.unionByName(defaults.withColumn("finding", F.lit(DEFAULT_USED)))
        findings.append(found.select(F.lit(name).alias("table_name"), "finding", "column_name", "row_count"))
    return reduce(DataFrame.unionByName, findings)
