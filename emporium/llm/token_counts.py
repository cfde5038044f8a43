"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are counted by encoded length. Sums over all longer, or all shorter, lengths
then answer how many documents fit a limit, how many tokens are left when longer ones
are cut, and which length a given share of documents stays within.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import in_slices
from emporium.llm.storage import stored
from emporium.llm.token_ids import coded_words

# Lengths are summed in bands of this width, then the bands, so that no task gets all lengths.
BAND = 1024


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text, without added ones; a null text has none."""
    def count(texts: pa.Array) -> pa.Array:
        counts = [pa.array([], pa.int64())]
        for part in in_slices(texts.fill_null("")):
            starts = coded_words(part, tokenizer)[1]
            counts.append(pa.array(starts[1:] - starts[:-1], pa.int64()))
        return pa.concat_arrays(counts)
    return F.arrow_udf(count, "long")(text)


def length_report(lengths: DataFrame) -> DataFrame:
    """(n_tokens) -> one row per distinct length, for use as a context limit.

    Columns: ``context_limit``, ``documents`` of just that length, ``fitting_documents``
    and ``fitting_tokens`` up to it, ``longer_documents`` beyond it, ``truncated_tokens``
    (all tokens with longer documents cut at the limit) and ``quantile`` (share of
    documents that fit). An empty table gives no row; nulls are left out.
    """
    # Nulls go after storing: a filter before would compute each length a second time.
    histogram = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
                       .withColumn("band", F.floor(F.col("n_tokens") / BAND)), "length-histogram").where("n_tokens is not null")
    tokens = F.col("n_tokens") * F.col("documents")
    bands = histogram.groupBy("band").agg(F.sum("documents").alias("docs"), F.sum(tokens).alias("tokens"))
    upward = Window.orderBy("band")
    offsets = bands.select(
        "band", (F.sum("docs").over(upward) - F.col("docs")).alias("docs_before"),
        (F.sum("tokens").over(upward) - F.col("tokens")).alias("tokens_before"),
        F.sum("docs").over(Window.orderBy(F.col("band").desc())).alias("docs_from"))
    # Documents from a band on, less those of the band up to a length, are longer than it.
    within = Window.partitionBy("band").orderBy("n_tokens")
    report = histogram.select(
        "band", "n_tokens", "documents", F.sum("documents").over(within).alias("docs_within"),
        F.sum(tokens).over(within).alias("tokens_within")).join(offsets, "band")
    fitting, longer = F.col("docs_before") + F.col("docs_within"), F.col("docs_from") - F.col("docs_within")
    fitting_tokens = F.col("tokens_before") + F.col("tokens_within")
    return report.select(
        F.col("n_tokens").alias("context_limit"), "documents", fitting.alias("fitting_documents"),
        fitting_tokens.alias("fitting_tokens"), longer.alias("longer_documents"),
        (fitting_tokens + longer * F.col("n_tokens")).alias("truncated_tokens"), (fitting / (fitting + longer)).alias("quantile"))


def truncated_total(report: DataFrame, limit: int) -> int:
    """All tokens left when documents are cut at any ``limit``, also one that no document has as its length."""
    fitting = report.where(F.col("context_limit") <= limit).agg(
        F.max("fitting_tokens").alias("tokens"), F.max("fitting_documents").alias("docs")).first()
    everything = report.agg(F.max("fitting_documents")).first()[0] or 0
    return (fitting["tokens"] or 0) + limit * (everything - (fitting["docs"] or 0))
