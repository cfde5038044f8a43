"""Language of a text: first its family, then the language within the family.

Each decision is made by linear support vector machines, one for every pair of
families, and one for every pair of languages of a family. Their features are
frequencies of three-byte sequences over the whole lower-cased text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import text_bytes

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNDETERMINED = "und"
LETTER = r"\p{L}"
# At most about so many texts of each language are used to fit the machines.
TEXTS_PER_LANGUAGE = 500
BUCKETS = 4096
STRIDE = 1 << 20
# Largest weight of one text in a machine, and passes over its texts.
PENALTY = 1.0
PASSES = 20


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def _trigrams(texts: pa.Array):
    """(row, buckets of its three-byte sequences), a long text in several pieces.

    Works through the batch in strides, so memory doesn't depend on text lengths.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts.fill_null("")))
    end = int(offsets[-1]) - 2
    for low in range(int(offsets[0]), end, STRIDE):
        piece = data[low:min(low + STRIDE, end) + 2].astype(np.uint32)
        bucket = (piece[:-2] * 0x9E3779B1 + piece[1:-1] * 0x85EBCA6B + piece[2:] * 0xC2B2AE35) >> 20
        first = int(np.searchsorted(offsets, low, side="right")) - 1
        last = int(np.searchsorted(offsets, low + len(bucket), side="left"))
        for row in range(first, last):
            own = bucket[max(0, offsets[row] - low):max(0, offsets[row + 1] - 2 - low)]
            if len(own):
                yield row, own


def _frequencies(texts: pa.Array) -> pa.Array:
    """Per text, the frequency of each bucket times their number."""
    counts = np.zeros((len(texts), BUCKETS))
    for row, buckets in _trigrams(texts):
        counts[row] += np.bincount(buckets, minlength=BUCKETS)
    counts *= BUCKETS / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), BUCKETS).cast(pa.list_(pa.float64()))


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """``_frequencies(texts) @ weights`` without making the frequencies; weights: (buckets, machines)."""
    sums, sizes = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    for row, buckets in _trigrams(texts):
        sums[row] += weights[buckets].sum(axis=0)
        sizes[row] += len(buckets)
    return sums * BUCKETS / np.maximum(sizes, 1)[:, None]


def _fit_machine(sample: pa.Table) -> pa.Table:
    """A linear support vector machine from (pair, positive, features), by dual coordinate descent."""
    x = np.stack(sample["features"].to_numpy())
    fixed = np.lexsort(x[:, :8].T)  # rows arrive in any order
    sample, x = sample.take(fixed), x[fixed]
    y = np.where(sample["positive"].to_numpy(), 1.0, -1.0)
    centre, scale = x.mean(axis=0), np.sqrt(x.var(axis=0).sum()) or 1.0
    x = np.hstack([(x - centre) / scale, np.ones((len(x), 1))])
    weights, alpha, norms = np.zeros(x.shape[1]), np.zeros(len(x)), (x * x).sum(axis=1)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / norms[i], 0.0), PENALTY)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    slope = weights[:-1] / scale
    return pa.table({"pair": sample["pair"][:1], "weights": [slope], "intercept": [weights[-1] - slope @ centre]})


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the pairwise machines: a positive margin speaks for the first of the pair."""

    languages: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def _choose(self, classes: list[str], votes: dict[tuple[str, str], np.ndarray], size: int):
        """Mean support of every class over its pairs; the best class and its support."""
        support = np.ones((size, len(classes)))
        if len(classes) > 1:
            for k, name in enumerate(classes):
                support[:, k] = sum(votes[a, b] if a == name else 1 - votes[a, b]
                                    for a, b in combinations(classes, 2) if name in (a, b)) / (len(classes) - 1)
        best = support.argmax(axis=1)
        return best, support[np.arange(size), best]

    def predict(self, texts: pa.Array) -> pa.Array:
        size = len(texts)
        margins = _margins(texts, self.weights) + self.intercepts
        # Two per unit of margin: a text on the machine's margin gets 0.88.
        votes = {pair: 1 / (1 + np.exp(-2 * np.clip(margins[:, i], -20, 20))) for i, pair in enumerate(self.pairs)}
        members: dict[str, list[str]] = {}
        for language in self.languages:
            members.setdefault(family_of(language), []).append(language)
        families = sorted(members)
        family, score = self._choose(families, votes, size)
        found = np.full(size, UNDETERMINED, dtype=object)
        for k, name in enumerate(families):
            language, support = self._choose(members[name], votes, size)
            own = family == k
            found[own] = np.array(members[name], dtype=object)[language[own]]
            score = np.where(own, score * support, score)
        letters = _has_letter(texts).to_numpy(zero_copy_only=False)
        found[~letters] = UNDETERMINED
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.where(letters, score, 0.0))],
                                          names=["language", "score"])


class NoLabelledText(ValueError):
    """There is no text with a language to learn from."""


def fit_if_labelled(labelled: DataFrame) -> LanguageModel | None:
    """The model of ``fit_language_model``, or none where there is no labelled text."""
    try:
        return fit_language_model(labelled)
    except NoLabelledText:
        return None


def fit_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the machines on (text, lang); rows without a text or language are left out.

    Takes about ``texts_per_language`` different texts of each language, chosen by a
    hash of the text, so the same ones are chosen however the rows are partitioned.
    Copies of a text count once. Raises NoLabelledText if no labelled text is there.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    texts = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {r["lang"]: r["texts"] for r in texts.collect()}
    if not sizes:
        raise NoLabelledText("no labelled text to learn from")
    languages = tuple(sorted(sizes))
    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("lang") == language, min(1.0, texts_per_language / sizes[language])).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    families = {language: family_of(language) for language in languages}
    pairs = [*combinations(sorted(set(families.values())), 2)]
    for family in sorted(set(families.values())):
        pairs += combinations([x for x in languages if families[x] == family], 2)
    if not pairs:
        return LanguageModel(languages, (), np.zeros((BUCKETS, 1)), np.zeros(1))
    # A text takes part in the machine of every pair that its language or family belongs to.
    sides = F.lit(None).cast("array<struct<pair:int,positive:boolean>>")
    for language in languages:
        own = {language, families[language]}
        sides = F.when(F.col("lang") == language, F.array(*[
            F.struct(F.lit(i).alias("pair"), F.lit(pair[0] in own).alias("positive"))
            for i, pair in enumerate(pairs) if own & set(pair)])).otherwise(sides)
    sample = chosen.select(F.arrow_udf(_frequencies, "array<double>")("text").alias("features"), sides.alias("sides"))
    machines = (sample.select("features", F.explode("sides").alias("side")).select("side.*", "features")
                .groupBy("pair")
                .applyInArrow(_fit_machine, "pair int, weights array<double>, intercept double").collect())
    fitted = {m["pair"]: m for m in machines}
    return LanguageModel(languages, tuple(pairs), np.array([fitted[i]["weights"] for i in range(len(pairs))]).T.copy(),
                         np.array([fitted[i]["intercept"] for i in range(len(pairs))]))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """struct<language, score>: a learned language, or ``und`` with score 0 without any letter or model."""
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    return F.arrow_udf(model.predict, "language string, score double")(text)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts.fill_null(""), LETTER)


def drop_unreadable(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text has a language; a null ``lang`` becomes the predicted one.

    Null texts and texts without any letter go; an uncertain language is no
    reason to drop a text. Without a model ``lang`` stays as it is.
    """
    if model is None:
        return docs.where(F.arrow_udf(_has_letter, "boolean")("text"))
    packed = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), model).alias("found"))
    lang = F.coalesce("doc.lang", "found.language")
    return (packed.where(F.col("found.language") != UNDETERMINED)
            .select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*"))
