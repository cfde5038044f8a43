"""Keyed upserts of raw rows arriving as a stream, restartable from a checkpoint.

The batch cleaners keep, per key, the first row in a fixed order of the other
columns. Each micro-batch is reduced to its own first row per key and stored in a
folder named by batch id, which is replaced if the batch is replayed after a failure.

The stored table is read by taking the same minimum over all stored rows; the
cleaning rules (required columns, defaults, row rules) are applied to that survivor.
A survivor that fails a rule therefore removes its key, whatever arrived before.

The minimum of minima is the minimum, so batches can be replaced by their survivors
at any time without changing what a reader gets: see :class:`RunBatches`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _ordering_struct(columns: Sequence[str]) -> Column:
    """A struct whose ordering is the columns in turn, each ascending with nulls last."""
    fields = []
    for i, c in enumerate(columns):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    return F.struct(*fields)


def first_per_key_min(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First row per key in name order of the other columns, as an aggregate.

    Works on batch and streaming frames alike; the aggregate is combined
    partially before the shuffle, so a hot key does not land whole in one task.
    """
    others = sorted(c for c in df.columns if c not in keys)
    return (df.groupBy(*keys)
            .agg(F.min(_ordering_struct(others)).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]))


def read_stream_folder(spark: SparkSession, landing: str, schema: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing``, oldest first, with a declared schema.

    Only the declared columns are kept: folders named ``key=value`` below
    ``landing`` would otherwise add a column, and rows repeated in two
    folders would no longer be equal.
    """
    declared = StructType.fromDDL(schema)
    reader = spark.readStream.schema(declared).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing).select(*declared.fieldNames())


class RunBatches:
    """The batch folders that one run of an upsert adds to ``table``, merged into one on request.

    Merging stores the survivors first and removes the merged folders afterwards. Until then
    their rows are stored twice, which changes no survivor; so a new reader finds the whole
    table at every moment, and a stop in between loses nothing. A read that had already
    begun when its folders were removed has to be started again. Only folders written by
    this object are ever removed: each earlier run leaves what it had stored.
    """

    def __init__(self, table: str, keys: Sequence[str], schema: StructType, merge_every: int | None = None):
        self.table, self.keys, self.schema, self.merge_every = table, keys, schema, merge_every
        self.folders: list[str] = []

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Store the first row per key of a micro-batch; merge when ``merge_every`` folders have piled up."""
        self._write(batch, f"{self.table}/batch={batch_id}")
        if self.merge_every and len(self.folders) > self.merge_every:
            self.merge(batch.sparkSession)

    def merge(self, spark: SparkSession) -> None:
        """Replace the folders of this run by one with at most one row per key."""
        merged = list(self.folders)
        if len(merged) < 2:
            return
        self._write(spark.read.schema(self.schema).parquet(*merged), f"{self.table}/batch=merged-{uuid.uuid4().hex}")
        for folder in merged:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            self.folders.remove(folder)

    def _write(self, rows: DataFrame, folder: str) -> None:
        first_per_key_min(rows, self.keys).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(folder)
        if folder not in self.folders:
            self.folders.append(folder)


def start_upsert(stream: DataFrame, batches: RunBatches, checkpoint: str,
                 available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start storing the first row per key of every micro-batch of ``stream`` in ``batches``.

    Rows with a null key part are left out: the cleaners drop them after
    deduplication, so they never reach the table.
    """
    writer = (stream.where(_all_not_null(batches.keys)).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batches.store))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()


def _all_not_null(keys: Sequence[str]) -> Column:
    condition = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        condition = condition & F.col(k).isNotNull()
    return condition


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows stored under ``table`` with the given schema; none if nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str], schema: StructType,
                  clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current rows of an upserted table: the survivor per key, cleaned."""
    columns = schema.fieldNames()
    stored = read_table(spark, table, schema)
    return clean(first_per_key_min(stored, keys).select(*columns))
