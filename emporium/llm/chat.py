"""Conversations as training text, with marks for what is learned.

A template says how a turn opens and ends, which roles are learned and which role may
follow which. Each turn gives three segments: opening, text and end. The first
character of every control string is escaped inside texts, so what was said can be
read back exactly, whatever it contains.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "(start)", "(end)"


@dataclass(frozen=True)
class Template:
    """``opening``, role, ``divider``, text and ``end`` make up a turn."""

    opening: str = "### "
    divider: str = ": "
    end: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    # States are the last role, or the start or end of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", END)})

    @property
    def control(self) -> str:
        """Pattern of the characters that are escaped."""
        return "[" + re.escape("\\" + self.opening[0] + self.divider[0] + self.end[0]) + "]"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, turn, role, text) -> the segments of all conversations.

    Returns conv_id, turn_no (from 1), part (0 opening, 1 text, 2 end), segment, loss
    and in_order (whether the turn may stand there, and may be the last if it is). A
    conversation in wrong order is formatted all the same. Turns go by ``turn``, a null
    one last; ties by role and text. A null role or text counts as empty; rows without
    conv_id are one conversation.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    allowed = F.array(*[F.struct(F.lit(a).alias("from"), F.lit(b).alias("to"))
                        for a, following in template.follows.items() for b in following])

    def may_follow(before: Column, after: Column) -> Column:
        return F.array_contains(allowed, F.struct(before.alias("from"), after.alias("to")))

    def escaped(text: str) -> Column:
        return F.regexp_replace(text, f"({template.control})", r"\\$1")

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.select(
        "conv_id", F.row_number().over(by_turn).alias("turn_no"), "role", "text",
        F.coalesce(F.lag("role").over(by_turn), F.lit(START)).alias("before"),
        F.lead("role").over(by_turn).alias("after"))
    in_order = may_follow(F.col("before"), F.col("role")) & (
        F.col("after").isNotNull() | may_follow(F.col("role"), F.lit(END)))
    parts = [(F.concat(F.lit(template.opening), escaped("role"), F.lit(template.divider)), F.lit(False)),
             (escaped("text"), F.col("role").isin(*template.learned)), (F.lit(template.end), F.lit(False))]
    segments = F.array(*[F.struct(F.lit(i).alias("part"), text.alias("segment"), loss.alias("loss"))
                         for i, (text, loss) in enumerate(parts)])
    return ordered.select("conv_id", "turn_no", in_order.alias("in_order"), F.explode(segments).alias("s")).select(
        "conv_id", "turn_no", "s.*", "in_order")


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, parsed from its formatted text alone.

    The first digest is of role, line end, text and line end of all turns, the second
    of the unescaped text under the loss mask. Conversations of any length pass
    through as a stream, one turn at a time.
    """
    # Possessive, so that a long text needs no memory to go back to.
    plain = f"(?:[^{template.control[1:]}++|\\\\.)*+"
    turn = re.compile(f"{re.escape(template.opening)}({plain}){re.escape(template.divider)}({plain}){re.escape(template.end)}", re.S)

    def unescaped(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[k])
                            for n, k in (c.split() for c in SUMMARY.split(", "))])
        state, held = None, ""

        def closed() -> dict:
            return state | {"turns_sha256": state["turns_sha256"].hexdigest(), "loss_sha256": state["loss_sha256"].hexdigest()}

        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if state is None or state["conv_id"] != r["conv_id"]:
                    if state is not None:
                        done.append(closed())
                    state = {"conv_id": r["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                             "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "in_order": True}
                held += r["segment"]
                state["formatted_chars"] += len(r["segment"])
                state["in_order"] &= r["in_order"]
                if r["loss"]:
                    text = unescaped(r["segment"])
                    state["loss_chars"] += len(text)
                    state["loss_sha256"].update(text.encode())
                if found := turn.fullmatch(held):
                    held = ""
                    state["n_turns"] += 1
                    state["turns_sha256"].update("".join(unescaped(x) + "\n" for x in found.groups()).encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    ordered = segments.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn_no", "part")
    return ordered.mapInArrow(summaries, SUMMARY)
