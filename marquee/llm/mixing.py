"""Interleaving sources so that every stretch of the corpus has their target weights.

A source's documents are laid end to end in an order drawn by hash and cut into
blocks of equal length. With weight w, block i of a source is released at slot
i / w and due by slot (i + 1) / w; of the released blocks the one due earliest
takes the next slot. Up to any slot, each source is then within one block of
its exact share, however long the mix is. When a source has run out, the others
share its slots by their weights.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
#: Parts of one source that are summed side by side.
PARTS = 1024


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[str]:
    """The source of each slot, until all blocks are placed: of the released blocks, the one due earliest goes first.

    Time passes faster when fewer sources are left to share the slots, so the
    releases and deadlines of the others stay as they are when one runs out.
    """
    left = {s: n for s, n in sorted(blocks.items()) if n > 0}
    given = dict.fromkeys(left, 0)
    total, least = math.fsum(weights[s] for s in left), min((weights[s] for s in left), default=0)
    waiting, ready, now = [(0.0, s) for s in left], [], 0.0
    while waiting or ready:
        # a hair later, so that a release that rounding puts just behind this moment counts
        while waiting and (waiting[0][0] <= now * (1 + 1e-12) or not ready):
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, ((given[source] + 1) / weights[source], source))
        source = heapq.heappop(ready)[1]
        yield source
        now += 1 / total
        given[source] += 1
        if given[source] < left[source]:
            heapq.heappush(waiting, (given[source] / weights[source], source))
        else:
            total = max(total - weights[source], least)


def tempered_weights(sizes: dict[str, int], power: float) -> dict[str, float]:
    """Target weights from the sources' sizes: 1 keeps their shares, lower powers lift small sources."""
    return {s: max(n, 1) ** power for s, n in sizes.items()}


def mix_sources(docs: DataFrame, power: float = 1.0, weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each document stands in the mix: ``doc_id, source, n_bytes, block, slot, place, on_target``.

    ``block`` counts a source's blocks, ``slot`` orders the blocks of all
    sources, ``place`` orders the documents of a block. ``weights`` names each
    source's target; sources without one, and all if it is not given, get their
    size to the given power. No row is left out: when a source has run out, the
    others share its slots, and ``on_target`` tells the slots before that.
    Null sources form one source; null and empty texts take no room. The driver
    works out the slots from the sources' sizes, a few bytes for each block.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id")
    rows = docs.select(
        F.col("doc_id"), F.col("source"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("key"),
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        order.alias("drawn"), F.pmod(F.shiftright(order, 20), F.lit(PARTS)).alias("part"),
    )
    sums = rows.groupBy("key", "part").agg(F.sum("n_bytes").alias("bytes"))
    before = F.coalesce(F.sum("bytes").over(Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sums.select("key", "part", before.alias("before"))
    sizes = {r["key"]: r["bytes"] for r in sums.groupBy("key").agg(F.sum("bytes").alias("bytes")).collect()}

    targets = tempered_weights(sizes, power) if weights is None else {**tempered_weights(sizes, power), **{s: w for s, w in weights.items() if s in sizes}}
    # empty texts at the very end of a source may begin one more block
    blocks = {s: n // block_bytes + 1 for s, n in sizes.items()}
    names = sorted(blocks)
    number = {s: k for k, s in enumerate(names)}
    turns = np.fromiter((number[s] for s in schedule(targets, blocks)), dtype=np.int32)
    slots = np.argsort(turns, kind="stable")
    begins = np.searchsorted(turns[slots], np.arange(len(names) + 1))
    ends = min((int(slots[end - 1]) + 1 for end in begins[1:]), default=0)
    block = np.arange(len(slots)) - begins[turns[slots]]
    table = spark.createDataFrame(pa.table({"number": turns[slots], "block": block, "slot": slots}))
    numbers = spark.createDataFrame(list(number.items()), "key string, number int")

    running = Window.partitionBy("key", "part").orderBy("drawn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_bytes").over(running), F.lit(0))).join(starts, ["key", "part"])
    at = F.col("before") + F.col("inside")
    blocked = placed.withColumn("block", F.floor(at / block_bytes)).withColumn("place", F.pmod(at, F.lit(block_bytes)))
    slotted = blocked.join(F.broadcast(numbers), "key").join(F.broadcast(table), ["number", "block"])
    return slotted.select("doc_id", "source", "n_bytes", "block", "slot", "place", (F.col("slot") < ends).alias("on_target"))


def order_by_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` dealt and sorted by their place in the mix, with the columns they came with.

    Small sources are lifted as in ``tempered_mix``; no document is left out.
    """
    whole = docs.select("doc_id", F.struct("*").alias("row"))
    places = tempered_mix(docs).select(F.col("doc_id").alias("mixed_doc_id"), "slot", "place").dropDuplicates(["mixed_doc_id"])
    ordered = whole.join(places, whole["doc_id"].eqNullSafe(places["mixed_doc_id"]))
    return ordered.repartitionByRange("slot").sortWithinPartitions("slot", "place").select("row.*")


def tempered_mix(docs: DataFrame) -> DataFrame:
    """The mix that lifts small sources: target weights by size to the power 0.7."""
    return mix_sources(docs, power=0.7)
