"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model learns from labelled texts by FTRL-proximal: each weight has its own
learning rate and stays at exactly zero until its evidence outweighs the L1
penalty, so few weights remain and the model is small enough to send to every
executor. A text's features are the different words, pairs of neighbouring
words and pairs with one word between them that it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import NOT_ALPHANUMERIC, TextChunk, chunks, mix
from marquee.sources.tables import materialize

FEATURE_BITS = 22
#: At most about so many labelled texts are learned from; beyond that, a share of them drawn by hash.
TRAINING_TEXTS = 16000
#: Each group of so many texts trains a model of its own; the weights are then averaged.
GROUP_TEXTS = 8000
PASSES = 8
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.0
HELD_OUT = 5


def word_features(chunk: TextChunk) -> Iterator[np.ndarray]:
    """Feature numbers below 2**FEATURE_BITS for all texts of a lower-cased chunk: for each kind of
    feature an array with one entry per word. Entries whose second word lies in another text are -1."""
    words = chunk.word_hash
    shift = np.uint64(64 - FEATURE_BITS)
    yield (words >> shift).astype(np.int32)
    ends = np.repeat(chunk.word_offsets[1:], np.diff(chunk.word_offsets))
    for kind, gap in enumerate((1, 2)):
        features = np.full(len(words), -1, dtype=np.int32)
        joined = mix(words[:-gap] * np.uint64(3) + words[gap:] * np.uint64(5) + np.uint64(kind)) if len(words) > gap else words[:0]
        inside = np.flatnonzero(np.arange(len(joined)) + gap < ends[: len(joined)])
        features[inside] = (joined[inside] >> shift).astype(np.int32)
        yield features


def _feature_sets(chunk: TextChunk) -> list[np.ndarray]:
    kinds = list(word_features(chunk))
    rows = []
    for a, b in zip(chunk.word_offsets[:-1], chunk.word_offsets[1:], strict=True):
        found = np.unique(np.concatenate([kind[a:b] for kind in kinds]))
        rows.append(found[found >= 0])
    return rows


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight and their weights; feature 2**FEATURE_BITS is the intercept, which has no penalty."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    l1 = np.full(size, L1)
    l1[-1] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        over = np.abs(z[at]) - l1[at]
        return np.where(over > 0, -np.sign(z[at]) * over / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for turn in range(passes):
        for row in np.random.default_rng(turn).permutation(len(rows)):
            at = np.append(rows[row], size - 1)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[row]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    used = np.flatnonzero((z != 0) & (np.abs(z) > l1))
    return used, weights(used)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of ``docs``: sorted features and weights.

    At most about ``TRAINING_TEXTS`` labelled rows are used, drawn by a hash of
    their ids. Rows without a label or id teach nothing.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_TEXTS / max(1, known.count()))
    drawn = materialize(known.where((F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))) | F.lit(share == 1.0)))
    groups = max(1, round(drawn.count() / GROUP_TEXTS))
    # the drawn labels are few by the bound above, so they go to the texts and not the texts to them
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    rows = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), "doc_id", "toxic", "text")

    def train(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        sets = [row for column in group["text"].chunks for chunk in chunks(column, lower=True, separators=NOT_ALPHANUMERIC) for row in _feature_sets(chunk)]
        used, weights = train_ftrl(sets, group["toxic"].to_numpy())
        return pa.table({"feature": pa.array(used, type=pa.int32()), "weight": weights})

    averaged = rows.groupBy("group").applyInArrow(train, "feature int, weight double").groupBy("feature").agg((F.sum("weight") / groups).alias("weight"))
    model = averaged.toArrow().sort_by("feature")
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def toxicity(text: Column, model) -> Column:
    """Probability that a text is toxic, by a broadcast model; null and empty texts get the base rate."""

    def score(column: pa.Array) -> pa.Array:
        features, weights = model.value
        intercept = float(weights[features == 1 << FEATURE_BITS].sum())
        table = np.zeros(1 << FEATURE_BITS, dtype=bool)
        table[features[features < 1 << FEATURE_BITS]] = True
        totals = []
        for chunk in chunks(column, lower=True, separators=NOT_ALPHANUMERIC):
            pairs = []
            for kind in word_features(chunk):
                hits = np.flatnonzero(table[kind] & (kind >= 0))
                pairs.append(chunk.owner(chunk.word_offsets, hits) << FEATURE_BITS | kind[hits])
            pairs = np.unique(np.concatenate(pairs))
            found = weights[np.searchsorted(features, pairs & ((1 << FEATURE_BITS) - 1))]
            totals.append(np.bincount(pairs >> FEATURE_BITS, weights=found, minlength=len(chunk)) + intercept)
        total = np.concatenate(totals) if totals else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return F.arrow_udf(score, "double")(text.cast("string"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    Held-out documents teach the model nothing. Null and empty texts are scored
    too; repeated rows get equal scores; without labels every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id")))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
