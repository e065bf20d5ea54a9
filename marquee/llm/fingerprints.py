"""Fingerprints that stay alike when a text is edited: digests of its most improbable byte windows.

Each window of 64 bytes is ranked by how rare its entropy is over all documents.
The window with the rarest entropy in its neighbourhood is a feature; nearly
uniform windows, such as rules of dashes, come last, as they say little about a
text. Features go into a chain of Bloom filters of 2048
bits, 160 to a filter, and two chains are compared by the bits they share
beyond what chance would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import CHUNK_BYTES, TextChunk, chunks, mix, whole_windows

WINDOW = 64
NEIGHBOURS = 32
#: Steps between no entropy and that of 64 different bytes.
LEVELS = 1000
#: Windows of less entropy are ranked behind all others.
PLAIN_LEVEL = 100
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
#: Ranges of ids for each shuffle partition, so that partitions come out alike.
RANGES_PER_PARTITION = 4


_COUNTS = np.arange(WINDOW + 1)
#: c * log2(c) as whole numbers, so that a running sum over windows stays exact.
_COUNT_WEIGHT = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 20)).astype(np.int64)
_FULL_WEIGHT = int(_COUNT_WEIGHT[WINDOW])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the bytes of every window, from 0 (all equal) to ``LEVELS`` (all different).

    A window's entropy follows from the one before: one byte enters, one leaves,
    and each changes only the count of its own value.
    """
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    ahead, behind = np.zeros((2, len(data)), dtype=np.uint8)
    for gap in range(1, WINDOW):
        same = (data[:-gap] == data[gap:]).view(np.uint8)
        ahead[:-gap] += same
        behind[gap:] += same
    step = np.diff(_COUNT_WEIGHT)
    entered = np.cumsum(step[behind])[WINDOW - 1 :]
    entered[1:] -= np.cumsum(step[ahead[: len(entered) - 1]])
    return LEVELS - entered * LEVELS // _FULL_WEIGHT


def level_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level, the rarest over all windows of all texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                levels = entropy_levels(chunk.data)
                total += np.bincount(levels[whole_windows(chunk.offsets, WINDOW)], minlength=LEVELS + 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["level", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    seen = np.zeros(LEVELS + 1, dtype=np.int64)
    for row in counted.collect():  # at most one row for each level
        seen[row.level] = row.n
    levels = np.arange(LEVELS + 1)
    ranks = np.empty(LEVELS + 1, dtype=np.uint64)
    ranks[np.lexsort((levels, seen, levels < PLAIN_LEVEL))] = levels
    return ranks


def improbable_windows(chunk: TextChunk, ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that no neighbour beats; a window never leaves its text."""
    if len(chunk.data) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    starts = np.arange(len(chunk.data) - WINDOW + 1)
    key = ranks[entropy_levels(chunk.data)] << np.uint64(32) | chunk.range_hash(starts, starts + WINDOW) >> np.uint64(32)
    key[~whole_windows(chunk.offsets, WINDOW)] = np.uint64(2**64 - 1)
    least = np.full(len(key) + 2 * NEIGHBOURS, np.uint64(2**64 - 1))
    least[NEIGHBOURS:-NEIGHBOURS] = key
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((key == least) & (key != np.uint64(2**64 - 1)))


def bloom_chains(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's filters as rows of bytes. Texts shorter than a window are one feature as a whole;
    an empty text has no filter."""
    chains, first = [], 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_BYTES):
            size += len(texts[last])
            last += 1
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts[first:last]])])
        chunk = TextChunk(np.frombuffer(b"".join(texts[first:last]), dtype=np.uint8), offsets)
        starts = improbable_windows(chunk, ranks)
        ends = starts + WINDOW
        short = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < WINDOW))
        starts, ends = np.concatenate([starts, offsets[short]]), np.concatenate([ends, offsets[short + 1]])
        order = np.argsort(starts)
        hashes = mix(chunk.range_hash(starts[order], ends[order]))
        at = np.searchsorted(starts[order], offsets)
        for a, b in zip(at[:-1], at[1:], strict=True):
            bits = np.zeros((-(-(b - a) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
            number = np.arange(b - a) // FILTER_FEATURES
            for k in range(BITS_PER_FEATURE):
                bits[number, (hashes[a:b] >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
            chains.append(np.packbits(bits, axis=1))
        first = last
    return chains


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Between 0 (no more in common than chance) and 1 (equal): each filter of the shorter chain
    against its best match in the other. Two empty chains are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    count_a, count_b = (np.bitwise_count(x).sum(axis=1).astype(float) for x in (a, b))
    shared = np.stack([np.bitwise_count(row & b).sum(axis=1) for row in a])
    chance = count_a[:, None] * count_b / FILTER_BITS
    most = np.minimum(count_a[:, None], count_b)
    over = np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    return float(over.max(axis=1).mean())


def edited_text(text: str, other: str) -> str:
    """``text`` with its later half replaced by the beginning of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


FIELDS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ids, each followed by the first document after it.

    Columns ``id_range, follows, doc_id, text``, sorted by these within a
    partition; ``follows`` marks the copy of the next range's first document.
    After the last document comes the first. Null ids form a range of their own.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    shares = [k / parts for k in range(parts)]
    cuts = source.agg(F.percentile_approx("doc_id", shares, 100 * parts).alias("cuts"), F.min("doc_id").alias("least")).first()
    bounds = sorted({cuts["least"], *(cuts["cuts"] or [])} - {None})

    def place(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(np.array(bounds), ids.fill_null(0).to_numpy(zero_copy_only=False), side="right") - 1
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), -1, found).astype(np.int32))

    id_range = F.arrow_udf(place, "int")("doc_id")
    rows = source.select(id_range.alias("id_range"), F.lit(False).alias("follows"), "doc_id", "text")
    firsts = source.where(F.col("doc_id").isin(bounds)) if bounds else source.limit(0)
    before = F.pmod(F.arrow_udf(place, "int")("doc_id") - 1, F.lit(max(1, len(bounds)))).cast("int")
    copies = firsts.select(before.alias("id_range"), F.lit(True).alias("follows"), "doc_id", "text")
    return rows.union(copies).repartition("id_range").sortWithinPartitions("id_range", "follows", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, that of an edited copy, and how alike they are.

    The edited copy has its later half replaced by the beginning of the next
    document by id. Null texts count as empty; repeated ids follow each other;
    a row with a null id that no other follows is edited with an empty text.
    Fingerprints of different corpora have different ranks and can't be compared.
    """
    ranks = level_ranks(docs)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # range, id, text and filters of the row whose next one is still to come

        def finish(pairs: list[tuple]) -> pa.RecordBatch:
            edited = [edited_text(text, other[2] if other else "").encode() for (_, _, text, _), other in pairs]
            rows = []
            for (_, doc_id, text, own), (_, other), raw, chain in zip([p[0] for p in pairs], pairs, edited, bloom_chains(edited, ranks), strict=True):
                after = other[3] if other else own[:0]
                codes = [base64.b64encode(x.tobytes()).decode() for x in (own, chain)]
                rows.append((doc_id, len(text), hashlib.sha256(raw).hexdigest(), *codes, likeness(own, chain), likeness(own, after)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        schema = pa.schema([("doc_id", pa.int64()), *((n, types[t]) for n, t in (f.split() for f in FIELDS.split(", ")))])
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = [t or "" for t in part.column(3).to_pylist()]
                chains = bloom_chains([t.encode() for t in texts], ranks)
                pairs = []
                for id_range, follows, doc_id, text, chain in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_pylist(), texts, chains, strict=True):
                    row = (id_range, doc_id, text, chain)
                    if held:
                        pairs.append((held, row if held[0] == id_range else None))
                    held = None if follows else row
                yield finish(pairs)
        if held:
            yield finish([(held, None)])

    return with_next_document(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(digest, f"doc_id long, {FIELDS}")
