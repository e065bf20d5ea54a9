"""Near-duplicate texts by HyperMinHash signatures, confirmed on whole shingle sets.

Texts are compared as sets of word shingles, of four words unless told otherwise. Each set is dealt over 128
buckets; a bucket's register keeps the leading-zero count of its smallest hash
and the ten bits after the first one. Four registers make a band of 64 bits.
Two sets with a similarity of 0.8 share none of their 32 bands about once in
twenty million times.

Equal sets are first merged into classes. Within a band's bucket every class is
then compared with the most central one, and after that only classes that are not
yet in one component are compared with each other, so a large group of copies
never turns into all of its pairs. A pair goes on to the comparison of whole
sets unless its estimated similarity is far below the threshold.

A large group may hold many texts that are almost, but not quite, similar enough.
Their registers cannot tell such pairs from links, so within a bucket the pairs
are also compared by their smallest shingle hashes, which for sets of up to
``SAMPLE`` shingles are the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.shingles import SHINGLE_WORDS, shingle_sets
from marquee.llm.text_arrays import chunks, mix
from marquee.sources.tables import materialize

SIMILAR_PERCENT = 80
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BANDS = BUCKETS // 4
CENTRE_GROUP = 256
BLOCK = 2048
#: A set's smallest hashes that are compared within a bucket.
SAMPLE = 1024
#: Chance that registers of unrelated sets agree: equal zero counts (about 0.4) and equal mantissas.
COLLISION = 0.4 / (1 << MANTISSA_BITS)
#: An estimate may lie this many standard deviations below the threshold and still be checked.
DEVIATIONS = 5.0

_EMPTY = np.uint64(2**64 - 1)
#: For each bucket, the order in which it borrows from the others when it is empty.
_BORROW = np.stack([np.random.default_rng(7 + b).permutation(BUCKETS) for b in range(BUCKETS)]).T


def _registers(smallest: np.ndarray) -> np.ndarray:
    """Leading-zero count and mantissa of each bucket's smallest value, in 16 bits."""
    value = np.maximum(smallest, np.uint64(1))
    top = np.frexp(value.astype(np.float64))[1].astype(np.int64) - 1
    top -= (value >> top.astype(np.uint64)) == 0  # rounding up to the next power of two
    aligned = value << (63 - top).astype(np.uint64)
    mantissa = (aligned << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return ((63 - top).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa.astype(np.uint16)


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 32 bands for each set of shingle hashes; empty sets get zeros."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    scrambled = mix(hashes + np.uint64(0x5851F42D4C957F2D))
    smallest = np.full(n * BUCKETS, _EMPTY)
    np.minimum.at(smallest, owner * BUCKETS + (scrambled >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), scrambled & np.uint64((1 << (64 - BUCKET_BITS)) - 1))
    smallest = smallest.reshape(n, BUCKETS)
    rows = np.flatnonzero((smallest == _EMPTY).any(axis=1) & (np.diff(offsets) > 0))
    own = smallest[rows]
    filled = own.copy()
    for turn in _BORROW:
        if not (filled == _EMPTY).any():
            break
        filled = np.where(filled == _EMPTY, own[:, turn], filled)
    smallest[rows] = filled
    registers = _registers(smallest)
    registers[np.diff(offsets) == 0] = 0
    return registers.view(np.int64)


def _describe(text: Column, words: int) -> Column:
    """Struct of the set's size, a 128-bit identity of the set, and its signature."""

    def describe(column: pa.Array) -> pa.Array:
        sizes, identities, bands = [], [], []
        for chunk in chunks(column, lower=True):
            hashes, offsets = shingle_sets(chunk, words)
            sizes.append(np.diff(offsets))
            sums = []
            for seed in (1, 2):
                total = np.zeros(len(hashes) + 1, dtype=np.uint64)
                np.cumsum(mix(hashes * np.uint64(2 * seed + 1)), out=total[1:])
                sums.append(total[offsets[1:]] - total[offsets[:-1]])
            identities.append(np.stack(sums, axis=1))
            bands.append(signatures(hashes, offsets))
        flat = np.concatenate(bands).reshape(-1) if bands else np.zeros(0, np.int64)
        identity = np.concatenate(identities).reshape(-1) if identities else np.zeros(0, np.uint64)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(sizes) if sizes else [], type=pa.int64()),
                pa.Array.from_buffers(pa.binary(16), len(column), [None, pa.py_buffer(identity.tobytes())]).cast(pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * BANDS, flat),
            ],
            names=["size", "identity", "bands"],
        )

    return F.arrow_udf(describe, "size long, identity binary, bands array<long>")(text.cast("string"))


def _estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less what collisions add."""
    equal = (a.view(np.uint16) == b.view(np.uint16)).mean(axis=-1)
    return (equal - COLLISION) / (1 - COLLISION)


def _lowest_estimate(sizes: np.ndarray) -> np.ndarray:
    """What a similar pair's estimate reaches; small sets fill few buckets of their own and vary more."""
    s = SIMILAR_PERCENT / 100
    return s - DEVIATIONS * np.sqrt(s * (1 - s) / np.clip(sizes, 1, BUCKETS))


def _likely(bands_a: Column, bands_b: Column, size: Column) -> Column:
    def likely(a: pa.Array, b: pa.Array, n: pa.Array) -> pa.Array:
        rows = [x.flatten().to_numpy(zero_copy_only=False).reshape(-1, BANDS) for x in (a, b)]
        return pa.array(_estimates(*rows) >= _lowest_estimate(n.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(likely, "boolean")(bands_a, bands_b, size)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Of the pairs ``a, b``, those whose whole sets are similar enough.

    Each ``a`` meets its partners in groups of about ``CENTRE_GROUP``; a task
    holds the set of one ``a`` and reads the partners after it one by one.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / CENTRE_GROUP).alias("parts"))
    dealt = pairs.join(groups, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    members = dealt.select("a", "part", F.col("b").alias("id"), F.lit(True).alias("partner")).union(
        dealt.select("a", "part", F.col("a").alias("id"), F.lit(False).alias("partner")).distinct()
    )
    rows = members.join(texts, "id").select("a", "part", "partner", "id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            a, partner, ids = batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()
            found, row = [], 0
            for chunk in chunks(batch.column(4), lower=True):
                hashes, offsets = shingle_sets(chunk, words)
                for i in range(len(chunk)):
                    own = hashes[offsets[i] : offsets[i + 1]]
                    if not partner[row]:
                        centre = own
                    else:
                        at = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                        both = int((centre[at] == own).sum())
                        if 100 * both >= SIMILAR_PERCENT * (len(centre) + len(own) - both):
                            found.append((a[row], ids[row]))
                    row += 1
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], type=pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows.repartition("a", "part").sortWithinPartitions("a", "part", "partner").mapInArrow(compare, "a long, b long")


def _samples(text: Column, words: int) -> Column:
    """The ``SAMPLE`` smallest of each set's shingle hashes in 31 bits, sorted; all of them for smaller sets."""

    def sample(column: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for chunk in chunks(column, lower=True):
            hashes, offsets = shingle_sets(chunk, words)
            owner = np.repeat(np.arange(len(chunk)), np.diff(offsets))
            drawn = (mix(hashes + np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(33)).astype(np.int32)
            drawn = drawn[np.lexsort((drawn, owner))]
            values.append(drawn[np.arange(len(drawn)) - offsets[owner] < SAMPLE])
            sizes.append(np.minimum(np.diff(offsets), SAMPLE))
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(values))

    return F.arrow_udf(sample, "array<int>")(text)


class _SampledSets:
    """Similarity of one set to many others, from their samples."""

    def __init__(self, samples: pa.ListArray, sizes: np.ndarray):
        self.values = samples.flatten().to_numpy()
        self.offsets = np.concatenate([[0], np.cumsum(samples.value_lengths().to_numpy())])
        self.codes = np.unique(self.values, return_inverse=True)[1]
        self.marked = np.zeros(len(self.values), dtype=bool)
        self.whole = sizes <= SAMPLE
        last = self.values[self.offsets[1:] - 1]
        #: Up to this value, a sample holds all of its set.
        self.reach = np.where(self.whole, np.iinfo(np.int32).max, last)

    def similar(self, x: int, others: np.ndarray) -> np.ndarray:
        """Which of the others may be similar enough to set ``x``; exact where both samples are whole sets."""
        begin, length = self.offsets[others], self.offsets[others + 1] - self.offsets[others]
        first = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(begin - first, length)
        reach = np.minimum(self.reach[others], self.reach[x])
        within = self.values[at] <= np.repeat(reach, length)
        own = slice(self.offsets[x], self.offsets[x + 1])
        self.marked[self.codes[own]] = True
        both = np.add.reduceat(self.marked[self.codes[at]] & within, first, dtype=np.int64)
        self.marked[self.codes[own]] = False
        union = np.add.reduceat(within, first, dtype=np.int64) + np.searchsorted(self.values[own], reach, side="right") - both
        s = SIMILAR_PERCENT / 100
        margin = np.where(self.whole[others] & self.whole[x], 0, DEVIATIONS * np.sqrt(s * (1 - s) / SAMPLE))
        return both >= (s - margin) * union - 1e-6


def _across(buckets: DataFrame, nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Likely pairs between different components within one bucket.

    ``buckets`` has ``key, pos, component, id``; ``nodes`` has ``id, size, bands``. A
    bucket is cut into blocks of about ``BLOCK`` rows, and each pair of blocks is one
    small group.
    """
    counts = buckets.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = materialize(buckets.join(counts.where("low <> high"), "key").select("key", "pos", "component", "id", F.col("blocks").cast("int").alias("blocks")))
    sets = texts.join(mixed.select("id").distinct(), "id").select("id", _samples(F.col("text"), words).alias("sample")).join(nodes, "id")
    dealt = (
        mixed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "pos", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "component", "id")
        .join(sets, "id")
    )

    def pairs(group: pa.Table) -> pa.Table:
        ids, component, size, block = (group[c].to_numpy() for c in ("id", "component", "size", "block"))
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        sets = _SampledSets(group["sample"].combine_chunks(), size)
        across, own = block.min() != block.max(), group["pos"][0].as_py()
        found = []
        for x in range(len(ids)):
            y = np.flatnonzero((component != component[x]) & (ids > ids[x]) & ((block != block[x]) | (not across)))
            y = y[(bands[y] == bands[x]).argmax(axis=1) == own]  # a pair counts in the first band that it shares
            y = y[_estimates(bands[x : x + 1], bands[y]) >= _lowest_estimate(np.minimum(size[x], size[y]))]
            if len(y):
                y = y[sets.similar(x, y)]
                found.append((np.full(len(y), ids[x]), ids[y]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2
        return pa.table({"a": columns[0], "b": columns[1]})

    return dealt.groupBy("key", "i", "j").applyInArrow(pairs, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of shingles of ``words`` words share at least 80 percent of
    their union; ``component_id`` is the smallest id that links lead to, and the
    document with that id is kept. Null, empty and blank texts are linked with
    nothing. Rows that repeat an id count as one document. Rows with a null id
    go if a row with an id has the same shingles, and stay otherwise. An empty
    table gives an empty one.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    described = materialize(source.select("id", _describe(F.col("text"), words).alias("s")).select("id", "s.*"))
    classes = materialize(described.where("size > 0").groupBy("identity").agg(F.min("id").alias("class"), F.first("size").alias("size"), F.first("bands").alias("bands")))

    band = classes.select(F.col("class").alias("id"), F.posexplode("bands")).select("id", "pos", F.xxhash64("pos", "col").alias("key"))
    sizes = band.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(band.join(sizes, "key"))
    # the text from which others were made shares more buckets with them than they do with each other
    central = shared.groupBy("id").agg(F.sum("n").alias("met"))
    centres = shared.join(central, "id").groupBy("key").agg(F.max(F.struct("met", "id"))["id"].alias("centre"))
    nodes = classes.select(F.col("class").alias("id"), "size", "bands")
    texts = materialize(source.join(shared.select("id").distinct(), "id").groupBy("id").agg(F.min("text").alias("text")))

    stars = shared.join(centres, "key").where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    left = nodes.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("bands").alias("bands_a"))
    right = nodes.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("bands").alias("bands_b"))
    likely = stars.join(left, "a").join(right, "b").where(_likely(F.col("bands_a"), F.col("bands_b"), F.least("size_a", "size_b"))).select("a", "b")
    links = materialize(_confirmed(materialize(likely), texts, words))

    known = connected_components(links).withColumnRenamed("node", "id")
    placed = shared.select("key", "pos", "id").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = _confirmed(materialize(_across(placed, nodes, texts, words)), texts, words)
    final = connected_components(links.union(more)).select(F.col("node").alias("class"), "component")

    of_class = classes.select("identity", "class").join(final, "class", "left").select("identity", F.coalesce("component", "class").alias("component"))
    labelled = described.drop("bands").join(of_class, "identity", "left")
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return labelled.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5) -> DataFrame:
    """The rows of ``docs`` whose document stands for its group of near copies, with their columns.

    Shingles of five words tell edited texts apart sooner than those of four, so fewer documents go.
    Of rows that repeat a document id, the one with the smallest text stays.
    """
    kept = near_duplicates(docs, words=words).where("kept").select(F.col("doc_id").alias("near_duplicates_kept_id")).distinct()
    staying = docs.join(kept, docs["doc_id"].cast("long").eqNullSafe(kept["near_duplicates_kept_id"]), "left_semi")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return staying
    repeated = materialize(repeated)
    smallest = F.min_by(F.struct(*docs.columns), F.coalesce(F.col("text").cast("string"), F.lit("")))
    one_each = staying.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(smallest.alias("smallest_row"))
    return staying.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(one_each.select("smallest_row.*"))
