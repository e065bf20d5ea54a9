"""Counting the rows that hold every key of a list, for many lists at once.

Rows and lists are dealt into cells of bounded size. In a cell every common key
becomes a bitmap with one bit per row, so a list is answered by joining a few
bitmaps, 64 rows at a time, and no pair of a list and a row is ever written out.
A rare key keeps its row numbers; a list that holds one is answered from these.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

#: Rows and lists of one cell.
CELL_ROWS = 1 << 17
CELL_LISTS = 1 << 16
#: Keys that the rows of one cell hold together, so that its memory does not grow with the keys of a row.
CELL_KEYS = 1 << 22
#: A key that one row in so many holds gets a bitmap.
COMMON = 64


class KeyBitmaps:
    """The rows of one cell by their keys.

    Rows with equal amounts stand together from the start of a 64-bit word on,
    so the amounts of the matching rows are summed by counting bits.
    """

    def __init__(self, keys: pa.ListArray, amounts: np.ndarray):
        kinds, kind = np.unique(amounts, axis=0, return_inverse=True)
        kind = kind.reshape(-1)
        sizes = -(-np.bincount(kind, minlength=len(kinds)) // 64) * 64
        self.begins, self.kinds = np.concatenate([[0], np.cumsum(sizes)[:-1]]) // 64, kinds
        self.words = int(sizes.sum()) // 64
        order = np.argsort(kind, kind="stable")
        place = np.empty(len(kind), dtype=np.int64)
        first = np.searchsorted(kind[order], np.arange(len(kinds)))
        place[order] = np.arange(len(kind)) - first[kind[order]] + self.begins[kind[order]] * 64
        self.amounts = np.zeros((self.words * 64, amounts.shape[1]), dtype=np.int64)
        self.amounts[place] = amounts
        self.everything = amounts.sum(axis=0)

        encoded = keys.flatten().dictionary_encode()
        self.codes = {key: code for code, key in enumerate(encoded.dictionary.to_pylist())}
        codes = encoded.indices.to_numpy()
        owner = np.repeat(place, keys.value_lengths().to_numpy(zero_copy_only=False))
        order = np.lexsort((owner, codes))
        self.owners = owner[order]
        self.starts = np.searchsorted(codes[order], np.arange(len(self.codes) + 1))
        common = np.flatnonzero(np.diff(self.starts) * COMMON > len(kind))
        self.bitmap = np.full(len(self.codes), -1)
        self.bitmap[common] = np.arange(len(common))
        self.bits = np.zeros((len(common), self.words), dtype=np.uint64)
        for k, code in enumerate(common):
            held = np.zeros(self.words * 64, dtype=bool)
            held[self._rows(code)] = True
            self.bits[k] = np.packbits(held, bitorder="little").view(np.uint64)

    def _rows(self, code: int) -> np.ndarray:
        return self.owners[self.starts[code] : self.starts[code + 1]]

    def sums(self, keys: list[str]) -> np.ndarray:
        """The summed amounts of the rows that hold all these keys."""
        if not keys:
            return self.everything
        codes = [self.codes.get(key) for key in keys]
        if None in codes:
            return np.zeros_like(self.everything)
        bitmaps = self.bitmap[codes]
        rare = [self._rows(code) for code, k in zip(codes, bitmaps.tolist(), strict=True) if k < 0]
        bitmaps = bitmaps[bitmaps >= 0]
        if not rare:
            bits = np.bitwise_and.reduce(self.bits[bitmaps])
            return np.add.reduceat(np.bitwise_count(bits), self.begins, dtype=np.int64) @ self.kinds
        rare.sort(key=len)
        rows = rare[0]
        for others in rare[1:]:
            rows = rows[np.isin(rows, others, assume_unique=True)]
        if len(bitmaps):
            bits = np.bitwise_and.reduce(self.bits[bitmaps[:, None], rows >> 6]) >> (rows & 63).astype(np.uint64)
            rows = rows[(bits & np.uint64(1)).astype(bool)]
        return self.amounts[rows].sum(axis=0)


def in_cells(rows: DataFrame, lists: DataFrame, row_id: str, list_id: str, n_keys: Column) -> PandasCogroupedOps:
    """Every row beside every list once, in cells of bounded size with the columns ``block`` and ``part``.

    Rows and lists are dealt by their ids; ``n_keys`` tells how many keys a row holds.
    """
    size = rows.agg(F.count("*").alias("rows"), F.sum(n_keys).alias("keys")).first()
    n_lists = lists.count()
    blocks = max(1, math.ceil(size["rows"] / CELL_ROWS), math.ceil((size["keys"] or 0) / CELL_KEYS))
    # every part gets a copy of all rows, so there are only as many as keep the cores busy;
    # a cell of few lists is not worth setting up its bitmaps
    busy = min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_lists / 256))
    parts = max(math.ceil(n_lists / CELL_LISTS), math.ceil(busy / blocks), 1)

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    left = rows.withColumn("block", dealt(row_id, blocks)).withColumn("part", all_of(parts))
    right = lists.withColumn("part", dealt(list_id, parts)).withColumn("block", all_of(blocks))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))


def sum_holders(rows: DataFrame, lists: DataFrame, row_id: str, amounts: list[str]) -> DataFrame:
    """For each distinct key list, the sums over all rows that hold every key of it.

    ``rows`` has ``keys``, the whole-numbered columns ``amounts`` and an id, by
    which the rows are dealt; ``lists`` has ``wanted``. Both are texts of distinct
    keys with a space between them. Returns ``wanted`` and the sums. An empty
    list is held by all rows; nulls are left out.
    """
    lists = lists.select("wanted").where("wanted is not null").distinct()
    rows = rows.select(row_id, "keys", F.array(*[F.col(a).cast("long") for a in amounts]).alias("amounts"))
    n_keys = F.length("keys") - F.length(F.replace("keys", F.lit(" "), F.lit(""))) + 1

    def answer(held: pa.Table, asked: pa.Table) -> pa.Table:
        wanted = asked["wanted"].combine_chunks()
        if not len(held) or not len(wanted):
            return pa.table({"wanted": wanted[:0], "sums": pa.array([], pa.list_(pa.int64()))})
        flat = held["amounts"].combine_chunks().flatten().to_numpy().reshape(len(held), -1)
        bitmaps = KeyBitmaps(pc.split_pattern(held["keys"].combine_chunks(), " "), flat)
        sums = np.array([bitmaps.sums([key for key in keys.split(" ") if key]) for keys in wanted.to_pylist()])
        # one block names the lists that no row holds
        told = pa.array(sums.any(axis=1) | (asked["block"][0].as_py() == 0))
        return pa.table({"wanted": wanted, "sums": pa.array(list(sums), pa.list_(pa.int64()))}).filter(told)

    cells = in_cells(rows, lists, row_id, "wanted", n_keys).applyInArrow(answer, "wanted string, sums array<long>")
    return cells.groupBy("wanted").agg(*[F.sum(F.col("sums")[i]).alias(a) for i, a in enumerate(amounts)])
