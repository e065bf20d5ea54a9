"""Log-probabilities of whole texts by a recurrent language model that learns from the corpus itself.

1. The words of all training texts are counted.
2. A network starts from these counts and a small sample of texts. Then every
   task goes on training a copy of it on all of its texts, and the copies are averaged.
3. Every text is scored whole. The network gives the probability of each word's
   class, and of the word itself if it is frequent; within a class of rare words
   the counts decide. The counts of words that are not sent to all tasks are joined.

A text is its lower-cased words followed by one end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import recurrent_model as rm
from marquee.llm.text_arrays import text_buffer
from marquee.sources.tables import materialize, new_workspace, replace_table

#: The most frequent words, whose counts every task holds.
KNOWN_WORDS = 1 << 17
#: About so many texts, drawn by hash, shape the network that all tasks start from.
SAMPLE_TEXTS = 1500
SAMPLE_PASSES = 2
#: Texts are read in pieces of about so many bytes; a longer text is never cut.
PIECE_BYTES = 20 << 20
#: Weights that travel in one row when copies are averaged.
SLICE = 1 << 12


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches and divide large ones (text column last), without cutting a text."""
    held, size = [], 0
    for batch in batches:
        lengths = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            before = int(lengths[first - 1]) if first else 0
            stop = int(np.searchsorted(lengths, before + PIECE_BYTES - size, side="right"))
            stop = max(stop, first if held else first + 1)
            if stop > first:
                held.append(batch.slice(first, stop - first))
                size += int(lengths[stop - 1]) - before
            if stop < len(batch) or size >= PIECE_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
            first = stop
    if held:
        yield pa.concat_batches(held)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts, and where each text's words end. Null texts have none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words, ends = lists.flatten(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    # white space at the start or end of a text leaves an empty piece
    real = pc.binary_length(words).to_numpy() > 0
    return words.filter(pa.array(real)), np.concatenate([[0], np.cumsum(real)])[ends]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            found = pc.value_counts(split_words(piece.column(0))[0])
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "count"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, count long")
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def _ending(word: Column) -> Column:
    """The class of a rare word by its last byte."""
    last = F.conv(F.hex(F.substring(word.cast("binary"), -1, 1)), 16, 10).cast("int")
    return last % rm.ENDINGS


@dataclass
class Vocabulary:
    """What every task knows of the counts: the frequent words' and the totals. Its size has a fixed bound."""

    words: pa.Array
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    rare_counts: np.ndarray
    rare_words: np.ndarray

    def symbol_counts(self) -> np.ndarray:
        counts = np.zeros(rm.SYMBOLS)
        frequent = self.counts[: rm.FREQUENT]
        counts[: len(frequent)] = frequent
        counts[rm.FREQUENT : rm.END] = self.rare_counts
        counts[rm.END] = self.texts
        return counts

    def read(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' words; each word's place among the frequent ones or -1; the symbols of all texts
        with their ends; and where each text ends among these."""
        words, ends = split_words(texts)
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        data, begins = text_buffer(words)
        last = data[begins[1:] - 1].astype(np.int64)
        symbols = np.full(len(words) + len(ends), rm.END, dtype=np.int16)
        stops = ends + np.arange(1, len(ends) + 1)
        inside = np.ones(len(symbols), dtype=bool)
        inside[stops - 1] = False
        symbols[inside] = np.where((place >= 0) & (place < rm.FREQUENT), place, rm.FREQUENT + last % rm.ENDINGS)
        return words, place, symbols, stops


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Gather what all tasks need from ``word, count`` and the number of texts."""
    # a short histogram tells from which frequency on there are few enough words
    level = F.floor(F.log2("count") * 16)
    room, least = KNOWN_WORDS, math.inf
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        room -= row["n"]
        if room < 0:
            break
        least = row["level"]
    top = counts.where(level >= F.lit(least)).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    words, known = pa.concat_arrays([pa.array([], pa.string()), *[c.cast(pa.string()) for c in top["word"].chunks]]), top["count"].to_numpy()
    totals = np.zeros((2, rm.ENDINGS))
    for row in counts.groupBy(_ending(F.col("word")).alias("ending")).agg(F.sum("count").alias("n"), F.count("*").alias("words")).collect():
        totals[:, row["ending"]] = row["n"], row["words"]
    tokens, distinct = int(totals[0].sum()), int(totals[1].sum())
    for word, count in zip(words[: rm.FREQUENT].to_pylist(), known, strict=False):
        totals[:, word.encode()[-1] % rm.ENDINGS] -= count, 1
    return Vocabulary(words, known, texts, tokens + texts, distinct + (texts > 0), *totals)


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of a network that has learned from all texts of ``docs``.

    Each task trains a copy on all its texts; the copies are averaged by the
    symbols they have read. All copies start from one network, learned from a
    sample of about ``SAMPLE_TEXTS`` texts.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    texts = docs.select(F.col("text").cast("string"))

    def copies(start, passes: int):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner = rm.Learner(*start.value)
            for piece in _pieces(batches):
                _, _, symbols, ends = shared.value.read(piece.column(0))
                for _ in range(passes):
                    learner.learn(symbols, ends)
            if learner.seen:
                for part, values in enumerate((learner.weights, learner.squares)):
                    for at in range(0, rm.SIZE, SLICE):
                        row = [[part * rm.SIZE + at], [float(learner.seen)], [values[at : at + SLICE]]]
                        yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1]), pa.array(row[2], pa.list_(pa.float32()))], ["at", "seen", "weights"])

        return learn

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for at, seen, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                total = sums.setdefault(at, [0.0, 0.0])
                total[0] += seen
                total[1] = total[1] + seen * values.values.to_numpy().astype(np.float64)
        for at, (seen, total) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([seen]), pa.array([(total / seen).astype(np.float32)], pa.list_(pa.float32()))], ["at", "seen", "weights"])

    def learned(rows: DataFrame, start: tuple, passes: int) -> tuple[np.ndarray, np.ndarray]:
        schema = "at int, seen double, weights array<float>"
        sent = context.broadcast(start)
        slices = rows.mapInArrow(copies(sent, passes), schema).repartition("at").mapInArrow(average, schema).toArrow()
        both = np.concatenate(start)
        for at, values in zip(slices["at"].to_pylist(), slices["weights"].to_pylist(), strict=True):
            both[at : at + len(values)] = values
        return both[: rm.SIZE], both[rm.SIZE :]

    first = rm.Learner(rm.starting_weights(vocabulary.symbol_counts()))
    share = SAMPLE_TEXTS / max(vocabulary.texts, SAMPLE_TEXTS)
    sample = docs.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 30)) < math.ceil(share * (1 << 30))).select(F.col("text").cast("string"))
    start = learned(sample.repartition(1), (first.weights, first.squares), SAMPLE_PASSES)
    return learned(texts, start, 1)[0]


def is_held_out(doc_id: Column) -> Column:
    """Whether the model learns nothing from a document: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def text_probabilities(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the network's log10 probability of the whole text, ``base_score``
    that of its words by their counts alone. ``n_known`` counts the tokens that
    occur in the training texts, ``train_tokens`` all tokens there. Null and empty
    texts are an end alone. Repeated rows are scored as often as they occur, and
    without training texts every token counts as unknown.
    """
    spark = docs.sparkSession
    held_out = is_held_out(F.col("doc_id"))
    training = docs.where(~held_out)
    counts = replace_table(count_words(training), new_workspace(spark, "words"))
    vocabulary = build_vocabulary(counts, training.count())
    shared = spark.sparkContext.broadcast((vocabulary, train(training, vocabulary)))
    ten = np.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        inside = np.log10(known.rare_counts + 0.5 * (known.rare_words + 1))
        log_counts = np.log10(np.append(known.counts, 0) + 0.5)
        for piece in _pieces(batches):
            words, place, symbols, ends = known.read(piece.column(piece.num_columns - 1))
            starts = np.concatenate([[0], ends[:-1]])
            network = rm.log_probabilities(weights, symbols, ends).astype(np.float64) / ten
            rare = (symbols >= rm.FREQUENT) & (symbols < rm.END)
            network[rare] -= inside[symbols[rare] - rm.FREQUENT]
            base = np.full(len(symbols), np.log10(known.texts + 0.5))
            is_word = symbols != rm.END
            # words that are not held here are left to the join
            base[is_word] = np.where(place >= 0, log_counts[place], 0.0)
            network[rare] += base[rare]
            found = np.full(len(symbols), int(known.texts > 0))
            found[is_word] = place >= 0
            unknown = np.flatnonzero(place < 0)
            word_ends = ends - np.arange(1, len(ends) + 1)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.searchsorted(unknown, word_ends)]).astype(np.int32)), words.take(pa.array(unknown)))
            sums = [np.add.reduceat(v, starts) for v in (found, base, network)]
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(ends - starts), *map(pa.array, sums), lists], names)

    names = ["row", "doc_id", "held_out", "n_tokens", "found", "base", "network", "rest"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), F.col("text").cast("string"))
    schema = f"row long, doc_id {kind}, held_out boolean, n_tokens long, found long, base double, network double, rest array<string>"
    scored = replace_table(rows.mapInArrow(score, schema), new_workspace(spark, "scores"))
    rest = scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left")
    joined = rest.groupBy("row").agg(F.count("count").alias("more"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("log"))
    every = F.col("n_tokens") * float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    log = F.coalesce("log", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + log - every).alias("base_score"), (F.col("network") + log).alias("score"),
    )
