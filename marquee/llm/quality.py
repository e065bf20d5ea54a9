"""Quality rules: text statistics, and the perplexity of a text under an n-gram model of the whole corpus.

Spark counts the 4-grams of all texts over 64 byte classes. From the counts a
modified Kneser-Ney model is made: for each order a sorted array of n-gram keys
beside an array of log probabilities, looked up by binary search. There are at
most 64**4 (16.8 million) 4-grams however large the corpus is, so the model can
be sent to every executor. Each language has its own band of usual bits per
byte, taken from all its texts; a text above or below the band is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.text_arrays import SPACE, TextChunk, chunks, mix, ranges_sum, whole_windows
from marquee.sources.tables import materialize

ORDER = 4
BITS = 6
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BAND_WIDTH = 3.0
MIN_SPREAD = 0.02
SHORT_TEXT_SLACK = 4.0
#: Up to so many languages, their bands are sent to all executors; more are joined by a shuffle.
FEW_LANGUAGES = 10000

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _byte_classes() -> np.ndarray:
    """Classes 0-63 of the 256 bytes: white space, digits, each letter in either case, other ASCII by
    its low bits, and the bytes of other scripts by theirs."""
    table = np.empty(256, dtype=np.int32)
    for b in range(256):
        if SPACE[b]:
            table[b] = 0
        elif chr(b).isdigit() and b < 128:
            table[b] = 1
        elif b < 128 and chr(b).isalpha():
            table[b] = 2 + ord(chr(b).lower()) - ord("a")
        elif b < 128:
            table[b] = 28 + b % 18
        else:
            table[b] = 46 + b % 18
    return table


_CLASSES = _byte_classes()


def _ngrams(chunk: TextChunk, once: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the 4-grams that lie inside one text, and how many each text has.

    With ``once``, those that end in a doubled byte are left out, so that a long
    run of one sign is as surprising as its first."""
    classes = _CLASSES[chunk.data]
    count = len(classes) - ORDER + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int32), np.zeros(len(chunk), dtype=np.int64)
    keys = classes[:count].copy()
    for k in range(1, ORDER):
        keys <<= BITS
        keys |= classes[k : k + count]
    inside = whole_windows(chunk.offsets, ORDER)
    if once:
        inside &= chunk.data[ORDER - 1 :] != chunk.data[ORDER - 2 : -1]
    ends = np.minimum(chunk.offsets, count)
    return keys[inside], ranges_sum(inside, ends)


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each 4-gram occurs in all texts, as ``ngram, n``; each task sends a sum for each n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << (ORDER * BITS), dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                np.add.at(totals, _ngrams(chunk)[0], 1)
        found = np.flatnonzero(totals)
        for start in range(0, len(found), 1 << 16):
            part = found[start : start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(totals[part])], ["ngram", "n"])

    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, "ngram int, n long")
    return parts.groupBy("ngram").agg(F.sum("n").alias("n"))


@dataclass
class _Level:
    keys: np.ndarray
    log_prob: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more; small tables without a spectrum get 0.5."""
    n = [float((counts == k).sum()) for k in range(1, 5)]
    if min(n) == 0:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class NgramModel:
    """Interpolated modified Kneser-Ney probabilities of the last class of a 4-gram given the others."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        order = np.argsort(ngrams)
        keys, counts = ngrams[order].astype(np.int32), counts[order].astype(np.int64)
        tables, occurs = [(keys, counts, counts)], counts
        for size in range(ORDER - 1, 0, -1):  # a shorter n-gram counts once for each class seen before it
            keys, owner, counts = np.unique(keys & ((1 << (BITS * size)) - 1), return_inverse=True, return_counts=True)
            occurs = np.bincount(owner, weights=occurs, minlength=len(keys)).astype(np.int64)
            tables.append((keys, counts, occurs))
        self.levels: list[_Level] = []
        self.unseen = np.float32(-BITS)
        for keys, counts, _ in reversed(tables):
            self.levels.append(self._level(keys, counts))
        # an n-gram that occurs once is known from one text only and must not make that text look usual
        for level, (_, _, occurs) in zip(self.levels, reversed(tables), strict=True):
            level.keys, level.log_prob = level.keys[occurs > 1], level.log_prob[occurs > 1]

    def _level(self, keys: np.ndarray, counts: np.ndarray) -> _Level:
        if not len(keys):
            return _Level(keys, np.zeros(0, np.float32), keys, np.zeros(0, np.float32))
        cut = _discounts(counts)[np.minimum(counts, 3)]
        contexts, first = np.unique(keys >> BITS, return_index=True)
        total = np.add.reduceat(counts, first).astype(float)
        backoff = np.add.reduceat(cut, first) / total
        own = np.repeat(np.arange(len(contexts)), np.diff(np.append(first, len(keys))))
        lower = np.exp2(self._score(keys & ((1 << (BITS * len(self.levels))) - 1), len(self.levels)))
        prob = (counts - cut) / total[own] + backoff[own] * lower
        return _Level(keys, np.log2(prob).astype(np.float32), contexts, np.log2(backoff).astype(np.float32))

    def _score(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Log2 probabilities by the model's first ``size`` orders."""
        if size == 0:
            return np.full(len(keys), self.unseen)
        level = self.levels[size - 1]
        if len(level.keys):
            at, seen = _lookup(level.keys, keys)
            scores, missed = level.log_prob[at], np.flatnonzero(~seen)
        else:
            scores, missed = np.full(len(keys), self.unseen), np.arange(len(keys))
        if len(missed) and len(level.contexts):
            context, known = _lookup(level.contexts, keys[missed] >> BITS)
            lower = self._score(keys[missed] & ((1 << (BITS * (size - 1))) - 1), size - 1)
            scores[missed] = lower + np.where(known, level.log_backoff[context], 0)
        return scores

    def score(self, keys: np.ndarray) -> np.ndarray:
        return self._score(keys, ORDER)


def fit_ngram_model(docs: DataFrame, text: str = "text") -> NgramModel:
    """The model of all texts. The counts that reach the driver number at most 64**4."""
    counts = count_ngrams(docs, text).toArrow()
    return NgramModel(counts["ngram"].to_numpy(), counts["n"].to_numpy())


def _repeated_words(chunk: TextChunk) -> np.ndarray:
    """For each text, the words in runs of eight words that it has twice or more."""
    first, hashes = chunk.word_windows(REPEAT_WORDS)
    owner = chunk.owner(chunk.word_offsets, first)
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(first), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(len(chunk.word_starts) + 1, dtype=np.int64)
    np.add.at(change, first[repeated], 1)
    np.add.at(change, first[repeated] + REPEAT_WORDS, -1)
    return ranges_sum(np.cumsum(change)[:-1] > 0, chunk.word_offsets)


def _repeated_lines(chunk: TextChunk) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.union1d(breaks + 1, chunk.offsets[:-1])
    starts = starts[starts < len(chunk.data)]
    if not len(starts):
        return np.zeros(len(chunk), dtype=np.int64)
    ends = np.append(starts[1:], len(chunk.data))
    ends = ends - ((ends > starts) & (chunk.data[ends - 1] == 10))
    words = np.searchsorted(chunk.word_starts, ends) > np.searchsorted(chunk.word_starts, starts)
    starts, ends = starts[words], ends[words]
    owner = chunk.owner(chunk.offsets, starts)
    keys = chunk.range_hash(starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, kept = np.unique(keys, return_index=True)
    return np.bincount(owner, minlength=len(chunk)) - np.bincount(owner[kept], minlength=len(chunk))


def text_quality(text: Column, model) -> Column:
    """A struct of the text's statistics and ``bits``, its mean log2 perplexity per byte (null for
    texts of fewer than four bytes). ``model`` is a broadcast ``NgramModel``."""
    kind = T.StructType([*(T.StructField(c, T.LongType()) for c in STATISTICS), T.StructField("bits", T.DoubleType()), T.StructField("n_scored", T.LongType())])

    def measure(column: pa.Array) -> pa.Array:
        rows = []
        for chunk in chunks(column):
            keys, n_scored = _ngrams(chunk, once=True)
            totals = np.concatenate([[0.0], np.cumsum(model.value.score(keys), dtype=np.float64)])
            at = np.concatenate([[0], np.cumsum(n_scored)])
            with np.errstate(invalid="ignore", divide="ignore"):
                bits = -(totals[at[1:]] - totals[at[:-1]]) / n_scored
            letters = ~chunk.space & ((chunk.data & 0xC0) != 0x80)
            rows.append(
                [
                    np.diff(chunk.word_offsets),
                    ranges_sum(letters, chunk.offsets),
                    ranges_sum(_SYMBOL[chunk.data], chunk.offsets),
                    _repeated_lines(chunk),
                    _repeated_words(chunk),
                    bits,
                    n_scored,
                ]
            )
        columns = [np.concatenate(x) for x in zip(*rows, strict=True)] if rows else [np.zeros(0)] * len(kind)
        arrays = [pa.array(x, type=pa.float64() if f.name == "bits" else pa.int64(), from_pandas=True) for x, f in zip(columns, kind, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=kind.names)

    def measure_all(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield measure(column)

    return F.arrow_udf(measure_all, kind)(text.cast("string"))


def base_failed(stats: str) -> Column:
    """Whether a text is too short or repeats itself too much."""
    words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", stats: str = "quality_stats", kept: str = "quality_kept") -> DataFrame:
    """All rows and columns of ``docs`` with a struct of statistics and the verdict.

    A row is kept if its text passes the base rules and its bits per byte lie
    within its language's band: the quartiles of all passing texts of that
    language, widened by ``BAND_WIDTH`` times their distance (``MIN_SPREAD`` at least)
    and, as short texts vary more, by ``SHORT_TEXT_SLACK`` over the root of
    their length. Null languages form one group; null and empty texts are
    rejected; repeated rows are judged alike; an empty table gives an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_ngram_model(docs, text))
    scored = materialize(docs.withColumn(stats, text_quality(F.col(text), model)))
    key = "quality_band_lang"
    quartiles = F.percentile_approx(f"{stats}.bits", [0.25, 0.75], 10000)
    bands = scored.where(~base_failed(stats)).groupBy(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias(key)).agg(quartiles.alias("quality_band"))
    bits, low, high = F.col(f"{stats}.bits"), F.col("quality_band")[0], F.col("quality_band")[1]
    room = BAND_WIDTH * F.greatest(high - low, F.lit(MIN_SPREAD)) + SHORT_TEXT_SLACK / F.sqrt(F.greatest(F.col(f"{stats}.n_scored"), F.lit(1)))
    bands = materialize(bands)
    if bands.count() <= FEW_LANGUAGES:
        bands = F.broadcast(bands)
    verdict = ~base_failed(stats) & F.coalesce(bits.between(low - room, high + room), F.lit(False))
    judged = scored.withColumn(key, F.coalesce(F.col(lang).cast("string"), F.lit(""))).join(bands, key, "left")
    return judged.withColumn(kept, verdict).drop(key, "quality_band")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with the columns they came with."""
    names = {c: f"column_{k}" for k, c in enumerate(docs.columns)}  # input columns may be named like the verdict's
    judged = judge_quality(docs.toDF(*names.values()), names["text"], names["lang"])
    return judged.where("quality_kept").select(*names.values()).toDF(*docs.columns)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: statistics, base verdict, final verdict and bits per byte."""
    stats = [F.col(f"quality_stats.{c}").alias(c) for c in STATISTICS]
    judged = judge_quality(docs.select("doc_id", "text", "lang"))
    return judged.select("doc_id", *stats, base_failed("quality_stats").alias("base_failed"), F.col("quality_kept").alias("kept"), F.col("quality_stats.bits").alias("bits_per_byte"))
