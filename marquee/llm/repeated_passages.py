"""Removing passages that occurred before: every byte covered by a 100-byte string seen earlier.

Two equal strings of 100 bytes have the same smallest 32-byte hash at the same
place. These anchors, about one in 35 bytes, lead equal strings to each other:

1. Each task gives its anchors with a hash of the text around them; what is
   equal within the task is settled there, so a passage in very many documents
   sends one row from each task.
2. Anchors meet by hash. Equal surroundings make the later ones repeats. Anchors
   with one text around them everywhere are done.
3. Where the surroundings differ, their bytes are gathered by anchor. An anchor with
   very many of them is made longer: a 100-byte string around 32 bytes holds at least
   34 more on one side, so each surrounding is dealt once by those before the anchor
   and once by those after it. Equal halves are settled as in step 2, and groups that
   are still large are dealt again, by 17 more bytes, and so on.
4. Surroundings that share no long stretch at the same distance from the anchor are left out.
   A suffix array with common prefixes over whole groups of the others finds the strings that occur twice.
5. Each document gets its repeated stretches and is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.suffix_arrays import common_prefixes, suffix_order
from marquee.llm.text_arrays import TextChunk, chunks, mix, text_buffer, whole_windows
from marquee.sources.tables import new_workspace, replace_table

MATCH = 100
ANCHOR = 32
AROUND = 2 * MATCH - ANCHOR
#: Places where a 100-byte string around an anchor can start.
STARTS = MATCH - ANCHOR + 1
#: Anchors that a task holds before it settles those that are equal.
HELD_ANCHORS = 1 << 21
#: Different surroundings that one suffix array takes.
GROUP_ROWS = 8192
#: Neighbouring starts whose strings are looked for by the bytes that they all hold.
STEP = 8


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The smallest or largest of every ``size`` neighbours."""
    covered = 1
    while 2 * covered <= size:
        values = pick(values[:-covered], values[covered:])
        covered *= 2
    return pick(values[: len(values) - (size - covered)], values[size - covered :]) if size > covered else values


def anchors(chunk: TextChunk) -> tuple[np.ndarray, ...]:
    """For each anchor: text number, first and last start of a 100-byte string around it, how many starts
    the text's beginning cuts off, its hash, and the hash of all bytes around it."""
    n, window = len(chunk.data), STARTS
    if n < MATCH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    starts = np.arange(n - ANCHOR + 1)
    key = chunk.range_hash(starts, starts + ANCHOR) | np.uint64(1)
    least = _sliding(key, window, np.minimum)
    least[~whole_windows(chunk.offsets, MATCH)] = 0
    padded = np.zeros(len(least) + 2 * (window - 1), dtype=np.uint64)
    padded[window - 1 : window - 1 + len(least)] = least
    places = np.flatnonzero(key == _sliding(padded, window, np.maximum))
    owner = chunk.owner(chunk.offsets, places)
    low = np.maximum(places - (MATCH - ANCHOR), chunk.offsets[owner])
    high = np.minimum(places, chunk.offsets[owner + 1] - MATCH)
    around = mix(chunk.range_hash(low, high + MATCH) + (places - low).astype(np.uint64))
    return owner, low - chunk.offsets[owner], high - chunk.offsets[owner], low - places + STARTS - 1, key[places], around


def merged(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inclusive ranges of each row joined where they touch."""
    order = np.lexsort((low, rows))
    rows, low, high = rows[order], low[order], high[order]
    if not len(rows):
        return rows, low, high
    base = (np.cumsum(np.append(False, rows[1:] != rows[:-1]))) << 40
    reach = np.maximum.accumulate(high + base)
    new = np.append(True, (low + base)[1:] > reach[:-1] + 1)
    first = np.flatnonzero(new)
    return rows[first], low[first], (reach - base)[np.append(first[1:], len(rows)) - 1]


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    places = {"low": np.int32, "high": np.int32, "skip": np.int32}
    arrays = [pa.array(c.astype(places.get(n, c.dtype), copy=False)) for n, c in zip(names.split(), columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names.split())


def _send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of a task's texts; repeats within the task as settled ranges under scattered hashes."""
    held: list[tuple[np.ndarray, ...]] = []

    def settle() -> Iterator[pa.RecordBatch]:
        row, low, high, skip, key, around = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()
        both = key ^ mix(around)
        order = np.lexsort((low, row, both))
        again = np.append(False, both[order[1:]] == both[order[:-1]])
        later, first = order[again], order[~again]
        done = merged(row[later], low[later], high[later])
        scattered = mix(done[0].astype(np.uint64) * np.uint64(31) + done[1].astype(np.uint64))
        none = np.zeros(len(scattered), dtype=np.int64)
        unsettled = (key[first].view(np.int64), around[first].view(np.int64), row[first], low[first], high[first], skip[first])
        for settled, columns in ((True, (scattered.view(np.int64), none, *done, none)), (False, unsettled)):
            for start in range(0, len(columns[0]), 1 << 17):
                part = [c[start : start + (1 << 17)] for c in columns]
                yield _batch("settled key around row low high skip", np.full(len(part[0]), settled), *part)

    count = 0
    for batch in batches:
        rows, at = batch.column(0).to_numpy(), 0
        for chunk in chunks(batch.column(1)):
            owner, *found = anchors(chunk)
            held.append((rows[at + owner], *found))
            at += len(chunk)
            count += len(owner)
            if count >= HELD_ANCHORS:
                yield from settle()
                count = 0
    if held:
        yield from settle()


def _compare_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From anchors sorted by hash, surroundings and place: repeated ranges, and anchors to look into.

    A first occurrence waits until the next different one shows whether its
    anchor has other surroundings too; nothing else is held.
    """
    last = None  # (key, around) of the row before
    waiting = None  # (key, row, low, high, skip, whether another of its key came before)
    for batch in batches:
        settled = batch.column(0).to_numpy(zero_copy_only=False)
        key, around, row, low, high, skip = (batch.column(k).to_numpy()[~settled] for k in range(1, 7))
        again = np.zeros(len(key), dtype=bool)
        again[1:] = (key[1:] == key[:-1]) & (around[1:] == around[:-1])
        if len(key) and last is not None:
            again[0] = last == (key[0], around[0])
        if len(key):
            last = (key[-1], around[-1])
        out = [[batch.column(k).to_numpy()[settled] for k in (3, 4, 5)], [c[again] for c in (row, low, high)]]
        none = np.zeros(sum(len(o[0]) for o in out), dtype=np.int64)
        yield _batch("row low high skip key", *(np.concatenate(c) for c in zip(*out, strict=True)), none, none)
        first = [c[~again] for c in (key, row, low, high, skip)]
        if not len(first[0]):
            continue
        if waiting is not None:
            first = [np.append(np.array([w], dtype=c.dtype), c) for w, c in zip(waiting, first, strict=False)]
        same = first[0][1:] == first[0][:-1]
        before = np.append(waiting is not None and waiting[5], same)
        look = before[:-1] | same
        yield _batch("row low high skip key", *(c[:-1][look] for c in (*first[1:], first[0])))
        waiting = (*(c[-1] for c in first), bool(before[-1]))
    if waiting is not None and waiting[5]:
        yield _batch("row low high skip key", *(np.array([w], dtype=np.int64) for w in (*waiting[1:5], waiting[0])))


def _pieces(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> pa.Array:
    """The byte strings that begin at ``begin`` and have ``size`` bytes."""
    ends = np.concatenate([[0], np.cumsum(size)])
    joined = data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined)])


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From texts with a list of anchors each, the bytes around every anchor."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        places = batch.column(2)
        owner = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy(zero_copy_only=False))
        key, low, high, skip = (places.flatten().field(k).to_numpy() for k in range(4))
        rows = batch.column(0).to_numpy()[owner]
        for start in range(0, len(key), 1 << 15):
            part = slice(start, start + (1 << 15))
            text = _pieces(data, offsets[owner[part]] + low[part], high[part] - low[part] + MATCH)
            yield pa.RecordBatch.from_arrays([*(pa.array(c[part]) for c in (key, rows, low, skip)), text], ["key", "row", "low", "skip", "text"])


def _halve(batches: Iterator[pa.RecordBatch], starts: int) -> Iterator[pa.RecordBatch]:
    """Surroundings of ``starts`` possible starts as two of half as many, each with the bytes that all its strings share as key."""
    half = (starts + 1) // 2
    for batch in batches:
        row, low, skip = (batch.column(k).to_numpy().astype(np.int64) for k in range(3))
        data, offsets = text_buffer(batch.column(3))
        chunk = TextChunk(data, offsets)
        for begin in (0, starts - half):
            first = np.maximum(skip, begin)
            last = np.minimum(skip + np.diff(offsets) - MATCH, begin + half - 1)
            some = np.flatnonzero(first <= last)
            first, last, origin = first[some], last[some], (offsets[:-1] - skip)[some]
            key = chunk.range_hash(origin + begin + half - 1, origin + begin + MATCH) | np.uint64(1)
            around = mix(chunk.range_hash(origin + first, origin + last + MATCH) + (first - begin).astype(np.uint64))
            numbers = (key.view(np.int64), around.view(np.int64), row[some], (low - skip)[some] + first, first - begin)
            text = _pieces(data, origin + first, last - first + MATCH)
            yield pa.RecordBatch.from_arrays([*_batch("key around row low skip", *numbers).columns, text], ["key", "around", "row", "low", "skip", "text"])


def _repeated_strings(rows: np.ndarray, low: np.ndarray, texts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and start of every 100-byte string of some surroundings that occurs earlier among them."""
    order = suffix_order(texts, lengths, MATCH)
    same = common_prefixes(texts, lengths, order, MATCH) >= MATCH
    column, text = order % AROUND, order // AROUND
    whole = column + MATCH <= lengths[text]
    group = np.cumsum(~same)[whole]
    row, start = rows[text[whole]], low[text[whole]] + column[whole]
    by_place = np.lexsort((start, row, group))
    new = np.append(True, group[by_place[1:]] != group[by_place[:-1]])
    source = by_place[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    later = (row[by_place] != row[source]) | (start[by_place] != start[source])
    return row[by_place[later]], start[by_place[later]]


def _may_repeat(key: np.ndarray, skip: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether surroundings may share a 100-byte string with others of their anchor.

    Equal strings start equally far from the anchor. Those of ``STEP`` neighbouring
    starts all hold the bytes from the last start to the first one's end.
    """
    chunk = TextChunk(data[offsets[0] : offsets[-1]], offsets - offsets[0])
    origin, size = chunk.offsets[:-1] - skip, skip + np.diff(offsets)
    shared = np.zeros(len(key), dtype=bool)
    for begin in range(0, STARTS, STEP):
        first, last = np.maximum(skip, begin), np.minimum(size - MATCH, begin + STEP - 1)
        some = np.flatnonzero(first <= last)
        stretch = chunk.range_hash(origin[some] + begin + STEP - 1, origin[some] + begin + MATCH) ^ mix(key[some].view(np.uint64))
        order = np.argsort(stretch)
        same = stretch[order[1:]] == stretch[order[:-1]]
        shared[some[order[1:][same]]] = True
        shared[some[order[:-1][same]]] = True
    return shared


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From surroundings sorted by anchor, the ranges of strings that occur earlier around the same anchor.

    Whole groups share a suffix array, up to ``GROUP_ROWS`` surroundings or one group.
    """
    held: pa.Table | None = None
    kept: list[pa.Table] = []

    def search() -> pa.RecordBatch:
        table = pa.concat_tables(kept).combine_chunks()
        kept.clear()
        data, offsets = text_buffer(table["text"].chunk(0))
        lengths = np.diff(offsets)
        texts = np.zeros((len(lengths), AROUND), dtype=np.uint8)
        texts[np.arange(AROUND) < lengths[:, None]] = data[offsets[0] : offsets[-1]]
        row, start = _repeated_strings(table["row"].to_numpy(), table["low"].to_numpy(), texts, lengths)
        return _batch("row low high", *merged(row, start, start))

    def keep(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        table = table.filter(pa.array(_may_repeat(table["key"].to_numpy(), table["skip"].to_numpy().astype(np.int64), *text_buffer(table["text"].chunk(0)))))
        if kept and sum(map(len, kept)) + len(table) > GROUP_ROWS:
            yield search()
        if len(table):
            kept.append(table)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while len(held) > GROUP_ROWS:
            key = held["key"].to_numpy()
            begins = np.flatnonzero(key[1:] != key[:-1]) + 1
            if not len(begins):
                break
            cut = int(begins[max(0, np.searchsorted(begins, GROUP_ROWS, side="right") - 1)])
            yield from keep(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None and len(held):
        yield from keep(held)
    if kept:
        yield search()


def _deal_large_groups(around: DataFrame, group_rows: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Surroundings in groups of at most ``group_rows``, and the ranges found to be repeated on the way.

    At most seven turns: then the key is a whole 100-byte string, and each has one row.
    """
    spark, starts = around.sparkSession, STARTS
    groups, repeated = [], []
    while True:
        counts = around.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > group_rows).select("key")
        large = replace_table(counts, new_workspace(spark, "large_groups"))
        if large.isEmpty():
            return [*groups, around], repeated
        groups.append(around.join(large, "key", "left_anti"))
        source = around.join(large, "key", "left_semi").select("row", "low", "skip", "text")
        halves = replace_table(source.mapInArrow(partial(_halve, starts=starts), "key long, around long, row long, low int, skip int, text binary"), new_workspace(spark, "halves"))
        first = halves.groupBy("key", "around").agg(F.min(F.struct("row", "low", "skip", "text")).alias("first"))
        around = replace_table(first.select("key", "around", "first.*"), new_workspace(spark, "surroundings"))
        place = around.select("key", "around", F.struct("row", "low").alias("first"))
        later = halves.join(place, ["key", "around"]).where(F.struct("row", "low") != F.col("first"))
        repeated.append(later.select("row", "low", (F.col("low") + F.length("text") - MATCH).alias("high")))
        starts = (starts + 1) // 2


def _number_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, row, text``: rows are numbered by their ids, or by id and text if ids repeat or are null."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = source.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if counts.isEmpty():
        return source.select("doc_id", F.col("doc_id").alias("row"), "text")
    ordered = source.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return replace_table(ordered.withColumn("row", F.monotonically_increasing_id()), new_workspace(docs.sparkSession, "numbered"))


def repeated_ranges(texts: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Ranges of starts (inclusive) of 100-byte strings of ``texts`` (``row, text``) that occur earlier.

    No task compares more than ``group_rows`` different surroundings of one anchor.
    """
    spark = texts.sparkSession
    sent = texts.select("row", "text").mapInArrow(_send_anchors, "settled boolean, key long, around long, row long, low int, high int, skip int")
    met = sent.repartition("key").sortWithinPartitions("key", "around", "row", "low")
    compared = replace_table(met.mapInArrow(_compare_surroundings, "row long, low int, high int, skip int, key long"), new_workspace(spark, "anchors"))
    # keys are odd numbers, so 0 marks the ranges that are known to be repeated
    places = compared.where("key <> 0").groupBy("row").agg(F.collect_list(F.struct("key", "low", "high", "skip")).alias("places"))
    cut = texts.select("row", "text").join(places, "row").select("row", "text", "places").mapInArrow(_cut_surroundings, "key long, row long, low int, skip int, text binary")
    groups, repeated = _deal_large_groups(replace_table(cut, new_workspace(spark, "surroundings")), group_rows)
    around = reduce(DataFrame.union, [g.select("key", "row", "low", "skip", "text") for g in groups])
    searched = around.repartition("key").sortWithinPartitions("key", "row", "low").mapInArrow(_search_groups, "row long, low int, high int")
    return reduce(DataFrame.union, [compared.where("key = 0").select("row", "low", "high"), searched, *repeated])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256``.

    ``kept`` is the text's bytes without those covered by a string of 100 bytes
    that also starts earlier, in a document with a smaller id or before it in
    the same one. Null texts count as empty. Rows that repeat an id follow each
    other in the order of their texts, after rows with a null id.
    """
    texts = _number_rows(docs)
    ranges = repeated_ranges(texts).groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            lists = batch.column(2)
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            low, high = (lists.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            owner, low, high = merged(owner, low, high + MATCH - 1)
            at = np.searchsorted(owner, np.arange(len(batch) + 1))
            kept, facts = [], []
            for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                edges = [0, *np.stack([low[a:b], high[a:b] + 1], axis=1).reshape(-1).tolist(), len(text)]
                kept.append(b"".join(text[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2], strict=True)))
                facts.append((len(text), len(text) - len(kept[-1]), b - a, hashlib.sha256(kept[-1]).hexdigest()))
            numbers = [pa.array([f[k] for f in facts], type=pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, type=pa.binary()), *numbers, pa.array([f[3] for f in facts], type=pa.string())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    joined = texts.join(ranges, "row", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
