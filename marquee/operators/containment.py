"""Exact containment joins between a table of patterns and a table of texts.

Search, recommendation and prediction all ask the same question of the
catalog: which titles (or genre texts) contain a given piece of text, either as
a literal substring or as a set of characters. Answering it by pairing every
request with every movie grows with requests × movies. Instead the texts are
indexed by their short grams (all distinct substrings of one to three code
points), each distinct pattern picks its *rarest* gram from the index's own
frequency table, and only the texts holding that gram are candidates. Every
candidate is then checked with the real predicate, so the result is exact: a
text that contains the pattern contains each of its grams, the chosen one
included.

The work is the candidate count, which is at most the number of texts holding
the pattern's rarest gram — never the product of the two tables. The index and
the frequency table are plain aggregations, partitioned by gram; a very common
gram makes a large partition, which adaptive execution splits (skew join).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.sources.tables import materialize

MAX_GRAM = 3

#: With more texts than this, a search for first matches begins with a share of them.
FIRST_TEXTS = 1 << 16

# Characters with a bit of their own in a text's character signature, in order:
# the lower-case Latin letters, the digits and the space. Every other character
# is hashed into one of the remaining bits.
SIGNATURE_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789 "
_HASHED_BITS = 64 - len(SIGNATURE_ALPHABET)


def _char_bit(c: Column) -> Column:
    own = F.instr(F.lit(SIGNATURE_ALPHABET), c)
    return F.when(own > 0, own - 1).otherwise(F.lit(len(SIGNATURE_ALPHABET)) + F.pmod(F.hash(c), F.lit(_HASHED_BITS)))


def char_signature(text: Column) -> Column:
    """A 64-bit summary of the distinct characters of a text.

    If a text holds every character of a pattern, its signature contains the
    pattern's. For a pattern of letters, digits and spaces only the converse
    holds too, so the signature test is exact; otherwise it is a filter that
    the real check completes.
    """
    return F.aggregate(
        tx.code_points(text),
        F.lit(0).cast("bigint"),
        lambda acc, c: acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), _char_bit(c))),
    )


def signature_is_exact(pattern: Column) -> Column:
    """True when the pattern's characters all have a bit of their own."""
    return F.forall(tx.code_points(pattern), lambda c: F.instr(F.lit(SIGNATURE_ALPHABET), c) > 0)


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a small table that feeds heavy per-row work out over all cores.

    Adaptive execution packs small tables into one or two partitions; when each
    row then drives a lot of work (walking postings, building arrays), that
    leaves one task doing it all. An explicit partition count is kept.
    """
    n = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys) if keys else df.repartition(n)


def _covers(sig: Column, psig: Column) -> Column:
    return sig.bitwiseAND(psig) == psig


def _grams_of_length(text: Column, g: int) -> Column:
    """All substrings of exactly ``g`` code points (empty for shorter texts)."""
    n = F.length(text) - F.lit(g - 1)
    return F.when(
        n >= 1, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(text, i, g))
    ).otherwise(F.array().cast("array<string>"))


def text_grams(text: Column) -> Column:
    """Distinct substrings of one to ``MAX_GRAM`` code points of a text."""
    return F.array_distinct(F.concat(*[_grams_of_length(text, g) for g in range(1, MAX_GRAM + 1)]))


def pattern_grams(pattern: Column) -> Column:
    """The grams a text must hold to contain ``pattern``: all its substrings of
    ``min(len, MAX_GRAM)`` code points."""
    g = F.least(F.length(pattern), F.lit(MAX_GRAM))
    n = F.length(pattern) - g + F.lit(1)
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(pattern, i, g))
    )


class GramIndex:
    """An inverted index from short grams to the texts holding them.

    ``texts`` is ``(_key, _text, _sig)``; ``postings`` is ``(gram, _key, _sig)``,
    carrying each text's character signature so candidates can be rejected
    without fetching the text; ``frequency`` is ``(gram, df)``. The three can be
    computed from a table or read back from stored copies (``store``/``load``).
    """

    def __init__(
        self,
        texts: DataFrame,
        key: str | None = None,
        text: str | None = None,
        *,
        postings=None,
        frequency=None,
    ):
        if key is not None:
            texts = spread_rows(texts.select(F.col(key).alias("_key"), F.col(text).alias("_text"))).withColumn(
                "_sig", char_signature(F.col("_text"))
            )
        self.texts = texts
        self.postings = (
            postings
            if postings is not None
            else texts.select("_key", "_sig", F.explode(text_grams(F.col("_text"))).alias("gram"))
        )
        self.frequency = (
            frequency if frequency is not None else self.postings.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
        )

    def store(self, path: str) -> "GramIndex":
        """Write the index under ``path`` and return it read back."""
        spark = self.texts.sparkSession
        # in the order of the keys, so that a reader of the first ones skips the rest
        self.texts.write.mode("overwrite").parquet(f"{path}/texts")
        texts = spark.read.parquet(f"{path}/texts")
        parts = 4 * spark.sparkContext.defaultParallelism
        written = GramIndex(texts.repartitionByRange(parts, "_key").sortWithinPartitions("_key"))
        written.postings.write.mode("overwrite").parquet(f"{path}/postings")
        GramIndex(written.texts, postings=spark.read.parquet(f"{path}/postings")).frequency.write.mode(
            "overwrite"
        ).parquet(f"{path}/frequency")
        return GramIndex.load(spark, path)

    @staticmethod
    def load(spark, path: str) -> "GramIndex":
        return GramIndex(
            spark.read.parquet(f"{path}/texts"),
            postings=spark.read.parquet(f"{path}/postings"),
            frequency=spark.read.parquet(f"{path}/frequency"),
        )

    def candidates(self, patterns: DataFrame, grams: Column, chars: Column | None = None) -> DataFrame:
        """``(pattern, _key)`` for the texts holding each pattern's rarest gram
        and every character of the pattern (by signature).

        ``grams`` is an array column over ``patterns`` of the grams any match
        must hold; a pattern with a gram the index lacks matches nothing.
        ``chars`` is a text of the pattern's characters where the pattern is no text.
        """
        chars = F.col("pattern") if chars is None else chars
        wanted = patterns.select("pattern", F.explode(grams).alias("gram"))
        chosen = (
            wanted.join(self.frequency, "gram", "left")
            .groupBy("pattern")
            .agg(
                F.min_by("gram", F.col("df")).alias("gram"),
                F.count_if(F.col("df").isNull()).alias("missing"),
            )
            .where(F.col("missing") == 0)
            .select("pattern", "gram", char_signature(chars).alias("psig"), signature_is_exact(chars).alias("exact"))
        )
        # The pattern table is small but each pattern walks the postings of its
        # gram, so it is spread over all cores rather than left in the one or two
        # partitions adaptive execution would coalesce it into. The signature test
        # is part of the join condition, so a non-matching text emits no row.
        c = spread_rows(chosen, "pattern").alias("c")
        p = self.postings.alias("p")
        cond = (F.col("c.gram") == F.col("p.gram")) & _covers(F.col("p._sig"), F.col("c.psig"))
        return c.join(p, cond).select(F.col("c.pattern").alias("pattern"), F.col("p._key").alias("_key"), F.col("c.exact").alias("exact"))


def _everything(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """``(pattern, _key)`` for the empty pattern, which every text contains."""
    empty = patterns.where(F.col("pattern") == F.lit("")).select("pattern")
    return texts.select(F.lit("").alias("pattern"), "_key").join(empty, "pattern", "left_semi")


def first_substring_matches(patterns: DataFrame, index: GramIndex) -> DataFrame:
    """``(pattern, _key)`` for the first text by key that contains each pattern.

    Patterns are first looked for among the first texts only, where the common
    ones are found; the others go on among more texts, and last among all.
    """
    open_patterns = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    # a sample of bounded size tells which keys come first
    n = index.texts.count()
    drawn = index.texts.where(F.pmod(F.xxhash64("_key"), F.lit(max(1, n // 2000))) == 0).select("_key")
    keys = sorted(row["_key"] for row in drawn.collect()) if n > FIRST_TEXTS else []
    found = []
    for share in (1024, 32):
        if n // share > FIRST_TEXTS // 32 and len(keys) >= share:
            last = F.lit(keys[len(keys) // share])
            early = GramIndex(index.texts.where(F.col("_key") <= last), postings=index.postings.where(F.col("_key") <= last), frequency=index.frequency)
            hits = materialize(substring_matches(open_patterns, early.texts, "_key", "_text", early).groupBy("pattern").agg(F.min("_key").alias("_key")))
            found.append(hits)
            open_patterns = materialize(open_patterns.join(hits, "pattern", "left_anti"))
    found.append(substring_matches(open_patterns, index.texts, "_key", "_text", index).groupBy("pattern").agg(F.min("_key").alias("_key")))
    return reduce(DataFrame.unionByName, found)


def texts_with(patterns: DataFrame, index: GramIndex) -> DataFrame:
    """``(pattern, _key, _text)`` for the texts that contain each of some distinct, non-empty patterns literally."""
    cand = index.candidates(patterns, pattern_grams(F.col("pattern")))
    found = cand.join(index.texts.select("_key", "_text"), "_key").where(F.contains(F.col("_text"), F.col("pattern")))
    return found.select("pattern", "_key", "_text")


def substring_matches(patterns: DataFrame, texts: DataFrame, key: str, text: str, index: GramIndex | None = None) -> DataFrame:
    """All ``(pattern, key)`` pairs where ``text`` contains ``pattern`` literally.

    ``patterns`` has a ``pattern`` column; duplicates and nulls are dropped.
    The empty pattern matches every text.
    """
    index = index or GramIndex(texts, key, text)
    pats = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    nonempty = pats.where(F.length("pattern") > 0)
    checked = texts_with(nonempty, index).select("pattern", "_key")
    return checked.unionByName(_everything(pats, index.texts)).withColumnRenamed("_key", key)


def charset_matches(patterns: DataFrame, texts: DataFrame, key: str, text: str, index: GramIndex | None = None) -> DataFrame:
    """All ``(pattern, key)`` pairs where ``text`` holds every code point of
    ``pattern`` (order and repetition ignored). The empty pattern matches all.

    Candidates are the texts holding the pattern's rarest character. For
    patterns of letters, digits and spaces the signature test decides; the
    others are checked against the text.
    """
    index = index or GramIndex(texts, key, text)
    pats = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    nonempty = pats.where(F.length("pattern") > 0)
    cand = index.candidates(nonempty, tx.code_points(F.col("pattern")))
    decided = cand.where(F.col("exact")).select("pattern", "_key")
    checked = (
        cand.where(~F.col("exact"))
        .join(index.texts.select("_key", "_text"), "_key")
        .where(tx.has_all_chars(F.col("_text"), F.col("pattern")))
        .select("pattern", "_key")
    )
    return decided.unionByName(checked).unionByName(_everything(pats, index.texts)).withColumnRenamed("_key", key)


def word_list_key(words: Column) -> Column:
    """The canonical form of a word list for containment: its distinct non-empty
    words, sorted. The empty word is contained in every text, so it drops out,
    and a list of only empty words becomes ``[]``, which every text matches."""
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != F.lit(""))))


def all_words_matches(lists: DataFrame, texts: DataFrame, key: str, text: str, index: GramIndex | None = None) -> DataFrame:
    """All ``(pattern, key)`` pairs where ``text`` contains every word of the
    array ``pattern`` (build it with ``word_list_key``).

    The rarest gram of all words together is looked up, so a common word in a
    list costs nothing if another one is rare.
    """
    index = index or GramIndex(texts, key, text)
    pats = lists.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    grams = F.array_distinct(F.flatten(F.transform("pattern", pattern_grams)))
    checked = (
        index.candidates(pats.where(F.size("pattern") > 0), grams, F.array_join("pattern", ""))
        .join(index.texts.select("_key", "_text"), "_key")
        .where(F.forall(F.col("pattern"), lambda w: F.contains(F.col("_text"), w)))
        .select("pattern", "_key")
    )
    empty = pats.where(F.size("pattern") == 0).select("pattern")
    everything = index.texts.select(F.array().cast("array<string>").alias("pattern"), "_key").join(
        empty, "pattern", "left_semi"
    )
    return checked.unionByName(everything).withColumnRenamed("_key", key)
