"""Rating prediction for a proposed movie from the catalog movies that resemble it.

For a proposed title and genres (both lower-cased, split on single spaces with
empty pieces kept) the predictor

1. chooses a subset of the title words by *character* support: how many
   catalog rows hold every character of the subset's words joined by spaces;
2. chooses a subset by *word* support: how many rows contain every word;
3. takes A = rows matching the character choice, narrows A's distinct
   (title, year_raw, genres, avg_rating) tuples to those matching the word
   choice unless none do, then to those whose genres contain every genre word
   unless none do;
4. returns the mean of the remaining tuples' truncated ratings (0.0 when A is
   empty) and their count.

Two readings of the subset choice are offered. ``compat`` reproduces the
original program: all words when there are at least two and either a later
word has more support than the first or the first two words together have
any; otherwise the first word alone. ``corrected`` takes K = the longest
supported prefix length and the best-supported K-word subset (earliest on
ties); it enumerates subsets, so it answers titles of at most 16 words.

Predictions need only counts and sums. Every movie is described once by keys:
its title's characters, and those words of the requests that its title and
genres contain. How many movies hold all keys of a list is then counted with
bitmaps (``key_sets``), so no row is made for a request and a movie. Jobs that
name the matching movies find them with the gram-index containment joins, after
the counts have told how far the set is narrowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators.catalog import TUPLE_COLUMNS
from marquee.sources.tables import materialize
from marquee.operators.key_sets import sum_holders
from marquee.operators.containment import (
    GramIndex,
    spread_rows,
    all_words_matches,
    charset_matches,
    substring_matches,
    word_list_key,
)

COMPAT = "compat"
CORRECTED = "corrected"
MAX_SUBSET_WORDS = 16

TIER_EMPTY = "empty"
TIER_BOTH = "words_and_genres"
TIER_WORDS = "words"
TIER_GENRES = "genres"
TIER_CHARS = "chars"


def _check_mode(mode: str) -> None:
    if mode not in (COMPAT, CORRECTED):
        raise ValueError(f"mode must be {COMPAT!r} or {CORRECTED!r}, not {mode!r}")


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, t, words, n, gkey`` for prediction requests.

    ``t`` is the lower-cased title, ``words`` its single-space split, ``gkey``
    the canonical list of genre words.
    """
    t = F.lower(F.coalesce(F.col("title"), F.lit("")))
    genre_words = tx.words_on_space(F.lower(F.coalesce(F.col("genres"), F.lit(""))))
    return requests.select(
        "request_id", t.alias("t"), tx.words_on_space(t).alias("words"), F.size(tx.words_on_space(t)).alias("n"), word_list_key(genre_words).alias("gkey")
    )


class Matcher:
    """The catalog, indexed once, with the containment joins the predictor uses."""

    def __init__(self, catalog: DataFrame, titles: GramIndex | None = None):
        self.catalog = catalog
        self.titles = titles or GramIndex(catalog, "movie_id", "title")
        self.genre_texts = catalog.select("genres").distinct()
        self.genres = GramIndex(self.genre_texts, "genres", "genres")
        self._tuple_rows = None

    def tuple_rows(self) -> DataFrame:
        """Catalog rows with what the predictor reads: ``title``, ``genres``, the
        truncated rating ``r``, ``is_rep`` (the row with the smallest id among
        rows with equal (title, year_raw, genres, avg_rating), so each distinct
        tuple is counted once) and ``copies`` (how many rows share the tuple)."""
        if self._tuple_rows is not None:
            return self._tuple_rows
        same = Window.partitionBy(*TUPLE_COLUMNS)
        self._tuple_rows = materialize(self.catalog.select(
            "movie_id",
            *TUPLE_COLUMNS,
            tx.truncate(F.col("avg_rating")).alias("r"),
            (F.col("movie_id") == F.min("movie_id").over(same)).alias("is_rep"),
            F.count(F.lit(1)).over(same).alias("copies"),
        ))
        return self._tuple_rows

    def chars(self, patterns: DataFrame) -> DataFrame:
        return charset_matches(patterns, self.catalog, "movie_id", "title", self.titles)

    def substrings(self, patterns: DataFrame) -> DataFrame:
        return substring_matches(patterns, self.catalog, "movie_id", "title", self.titles)

    def all_words(self, lists: DataFrame) -> DataFrame:
        return all_words_matches(lists, self.catalog, "movie_id", "title", self.titles)

    def all_genre_words(self, lists: DataFrame) -> DataFrame:
        """``(pattern, movie_id)`` for rows whose genres contain every word of the list."""
        texts = all_words_matches(lists, self.genre_texts, "genres", "genres", self.genres)
        return texts.join(self.catalog.select("genres", "movie_id"), "genres").select("pattern", "movie_id")


def char_keys(text: Column) -> Column:
    """The keys of a title that holds every character of ``text``; a ``c`` alone stands for a space, as keys hold none."""
    return F.array_sort(F.transform(F.filter(tx.code_points(text), lambda c: c != ""), lambda c: F.concat(F.lit("c"), F.replace(c, F.lit(" "), F.lit("")))))


def word_keys(words: Column) -> Column:
    """The keys of a title that contains every word of an array."""
    return F.transform(word_list_key(words), lambda w: F.concat(F.lit("w"), w))


def genre_keys(words: Column) -> Column:
    """The keys of a genre text that contains every word of an array."""
    return F.transform(word_list_key(words), lambda w: F.concat(F.lit("g"), w))


def key_text(*keys: Column) -> Column:
    return F.array_join(F.concat(*keys), " ")


class Supports:
    """How many movies match, by characters, title words and genre words of some requests."""

    def __init__(self, m: Matcher, req: DataFrame):
        found = m.substrings(req.select(F.explode("words").alias("pattern")).where("pattern <> ''"))
        in_title = found.groupBy("movie_id").agg(F.collect_list(F.concat(F.lit("w"), "pattern")).alias("in_title"))
        asked = req.select(F.explode("gkey").alias("pattern"))
        in_genres = substring_matches(asked, m.genre_texts, "genres", "genres", m.genres).groupBy("genres").agg(
            F.collect_list(F.concat(F.lit("g"), "pattern")).alias("in_genres")
        )
        none = F.array().cast("array<string>")
        keys = key_text(char_keys(F.col("title")), F.coalesce("in_title", none), F.coalesce("in_genres", none))
        rep = F.col("is_rep").cast("long")
        self.rows = materialize(
            m.tuple_rows().join(in_title, "movie_id", "left").join(in_genres, "genres", "left").select(
                "movie_id", keys.alias("keys"), F.lit(1).alias("sup"), rep.alias("tuples"), (F.coalesce("r", F.lit(0)) * rep).alias("ratings")
            )
        )

    def of(self, lists: DataFrame) -> DataFrame:
        """``wanted, sup, tuples, ratings`` for each distinct list of keys: the movies that hold them all,
        the distinct tuples among these, and the sum of the tuples' truncated ratings."""
        return materialize(sum_holders(self.rows, lists, "movie_id", ["sup", "tuples", "ratings"]))


def _with_support(rows: DataFrame, supports: DataFrame) -> DataFrame:
    return rows.join(supports.select("wanted", "sup"), "wanted", "left").withColumn("sup", F.coalesce("sup", F.lit(0)))


# ------------------------------------------------------------ original choice


def compat_choice(s: Supports, req: DataFrame, offset: int = 0) -> DataFrame:
    """Per request, the original subset choice under both rules.

    Returns ``request_id, char_positions, char_support, word_positions,
    word_support, char_pattern, word_key``. ``offset`` is subtracted from every
    support (1 when each request's own movie, which matches everything, is left
    out of its catalog). All supports that the rule may read are counted at once.
    """
    words, w1 = F.col("words"), F.element_at("words", 1)
    first_two = F.slice("words", 1, 2)

    def kinds(keys) -> Column:
        """Every word alone (``pos`` from 0), the first two words (-1) and all words (-2)."""
        alone = F.transform(words, lambda w, i: F.struct(i.alias("pos"), key_text(keys(F.array(w))).alias("wanted")))
        pair, whole = (F.struct(F.lit(p).alias("pos"), key_text(keys(ws)).alias("wanted")) for p, ws in ((-1, first_two), (-2, words)))
        return F.explode(F.concat(alone, F.array(pair, whole))).alias("k")

    def by_chars(ws: Column) -> Column:
        return char_keys(F.array_join(ws, " "))

    lists = materialize(
        req.select("request_id", F.lit("c").alias("rule"), kinds(by_chars)).union(req.select("request_id", F.lit("w").alias("rule"), kinds(word_keys))).select(
            "request_id", "rule", "k.pos", "k.wanted"
        )
    )
    counted = _with_support(lists, s.of(lists)).groupBy("request_id").agg(
        *[
            F.max(F.when((F.col("rule") == rule) & which, F.col("sup"))).alias(f"{rule}_{name}")
            for rule in "cw"
            for name, which in (("first", F.col("pos") == 0), ("rest", F.col("pos") > 0), ("pair", F.col("pos") == -1), ("all", F.col("pos") == -2))
        ]
    )
    j = req.select("request_id", "t", "words", "n").join(counted, "request_id")

    def takes_all(rule: str) -> Column:
        later_wins = F.coalesce(f"{rule}_rest", F.lit(0)) > F.col(f"{rule}_first")
        return (F.col("n") >= 2) & (later_wins | (F.col(f"{rule}_pair") - offset > 0))

    every, first = F.sequence(F.lit(1), F.col("n")), F.array(F.lit(1))
    char_all, word_all = takes_all("c"), takes_all("w")
    return j.select(
        "request_id",
        F.when(char_all, every).otherwise(first).alias("char_positions"),
        (F.when(char_all, F.col("c_all")).otherwise(F.col("c_first")) - offset).cast("bigint").alias("char_support"),
        F.when(word_all, every).otherwise(first).alias("word_positions"),
        (F.when(word_all, F.col("w_all")).otherwise(F.col("w_first")) - offset).cast("bigint").alias("word_support"),
        F.when(char_all, F.col("t")).otherwise(w1).alias("char_pattern"),
        word_list_key(F.when(word_all, words).otherwise(F.array(w1))).alias("word_key"),
    )


def _positions(mask: str, n: str = "n") -> Column:
    """The 1-based word positions of a mask (first word = highest bit), ascending."""
    return F.expr(f"filter(sequence(1, {n}), j -> (shiftright({mask}, {n} - j) & 1) = 1)")


# ----------------------------------------------------------- corrected choice


def corrected_choice(s: Supports, req: DataFrame, offset: int = 0) -> DataFrame:
    """Per request of at most 16 words, the corrected choice under both rules,
    with the same columns and the same ``offset`` as ``compat_choice``.

    The supports of the prefixes tell the subset's size; only the subsets of that size are then counted.
    """

    def pick(pos: Column) -> Column:
        return F.transform(pos, lambda p: F.element_at(F.col("words"), p))

    def chosen(keys, prefix: str) -> DataFrame:
        prefixes = req.select("request_id", F.explode(F.transform(F.sequence(F.lit(1), F.col("n")), lambda k: F.struct(k.alias("size"), key_text(keys(F.slice("words", 1, k))).alias("wanted")))).alias("k"))
        prefixes = materialize(prefixes.select("request_id", "k.size", "k.wanted"))
        size = _with_support(prefixes, s.of(prefixes)).groupBy("request_id").agg(
            F.coalesce(F.max(F.when(F.col("sup") > offset, F.col("size"))), F.lit(1)).alias("size")
        )
        masks = F.expr("filter(sequence(1L, shiftleft(1L, n) - 1), m -> bit_count(m) = size)")
        subsets = req.select("request_id", "n", "words").join(size, "request_id").withColumn("mask", F.explode(masks))
        subsets = materialize(subsets.select("request_id", "n", "mask", key_text(keys(pick(_positions("mask")))).alias("wanted")))
        best = _with_support(subsets, s.of(subsets)).groupBy("request_id").agg(F.max(F.struct("sup", "mask", "n")).alias("best"))
        return best.select("request_id", _positions("best.mask", "best.n").alias(f"{prefix}_positions"), (F.col("best.sup") - offset).cast("bigint").alias(f"{prefix}_support"))

    by_chars = chosen(lambda ws: char_keys(F.array_join(ws, " ")), "char")
    by_words = chosen(word_keys, "word")
    return req.select("request_id", "words").join(by_chars, "request_id").join(by_words, "request_id").select(
        "request_id", "char_positions", "char_support", "word_positions", "word_support",
        F.array_join(pick(F.col("char_positions")), " ").alias("char_pattern"),
        word_list_key(pick(F.col("word_positions"))).alias("word_key"),
    )


def choose(s: Supports, req: DataFrame, mode: str, offset: int = 0) -> DataFrame:
    """The subset choice per request, computed once and stored (a checkpoint)."""
    _check_mode(mode)
    if mode == COMPAT:
        return materialize(compat_choice(s, req, offset))
    return materialize(corrected_choice(s, req.where(F.col("n") <= MAX_SUBSET_WORDS), offset))


# --------------------------------------------------------------- narrowing


def narrowest_sets(s: Supports, req: DataFrame, choice: DataFrame) -> DataFrame:
    """``request_id, level, wanted, n, total`` for every request that any movie matches by characters.

    The tuples of A∩B∩G, A∩B, A∩G and A (levels 0 to 3) are counted, and the
    narrowest set that holds any decides: its keys, its tuples and the sum of
    their truncated ratings. Where ``req`` has the columns ``own_tuples`` and
    ``own_ratings``, they belong to the request's own movie, which is in all
    four sets, and are taken off.
    """
    chars, words, genres = char_keys(F.col("char_pattern")), word_keys(F.col("word_key")), genre_keys(F.col("gkey"))
    sets = [key_text(chars, words, genres), key_text(chars, words), key_text(chars, genres), key_text(chars)]
    asked = choice.select("request_id", "char_pattern", "word_key").join(req, "request_id")
    own = ["own_tuples", "own_ratings"] if "own_tuples" in req.columns else []
    lists = materialize(asked.select("request_id", *own, F.posexplode(F.array(*sets)).alias("level", "wanted")))
    n, total = F.coalesce("tuples", F.lit(0)), F.coalesce("ratings", F.lit(0))
    if own:
        n, total = n - F.col("own_tuples"), total - F.col("own_ratings")
    counted = lists.join(s.of(lists), "wanted", "left").select("request_id", "level", "wanted", n.alias("n"), total.alias("total")).where("n > 0")
    return counted.groupBy("request_id").agg(F.min(F.struct("level", "wanted", "n", "total")).alias("best")).select("request_id", "best.*")


def predicted_ratings(s: Supports, req: DataFrame, choice: DataFrame) -> DataFrame:
    """``request_id, predicted_rating, n_similar`` for every request."""
    return req.select("request_id").join(narrowest_sets(s, req, choice), "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("total") / F.col("n"), F.lit(0.0)).cast("double").alias("predicted_rating"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_similar"),
    )


def _answer(m: Matcher, req: DataFrame, mode: str, offset: int = 0) -> DataFrame:
    """Predictions for all requests; under ``corrected``, titles of more than 16 words get nulls."""
    # each request makes long key lists, so the requests are spread over all cores first
    req = materialize(spread_rows(req))
    s = Supports(m, req)
    short = req if mode == COMPAT else req.where(F.col("n") <= MAX_SUBSET_WORDS)
    answered = predicted_ratings(s, short, choose(s, short, mode, offset))
    return answered if mode == COMPAT else req.select("request_id").join(answered, "request_id", "left")


def similar_movies(
    catalog: DataFrame, requests: DataFrame, mode: str = COMPAT, titles: GramIndex | None = None
) -> DataFrame:
    """Per request, the distinct tuples its prediction averages over.

    The narrowing is known from counts, so only movies of the narrowed set are
    listed where words narrow it, and those that match by characters elsewhere.
    """
    m = Matcher(catalog, titles)
    req = materialize(spread_rows(parse_requests(requests)))
    s, short = Supports(m, req), req if mode == COMPAT else req.where(F.col("n") <= MAX_SUBSET_WORDS)
    choice = choose(s, short, mode)
    level = narrowest_sets(s, short, choice).select("request_id", "level")
    asked = materialize(choice.select("request_id", "char_pattern", "word_key").join(short.select("request_id", "gkey"), "request_id").join(level, "request_id"))
    # an empty list of words narrows nothing, so the characters find fewer movies
    by_words = (F.col("level") <= 1) & (F.size("word_key") > 0)
    worded, others = asked.where(by_words), asked.where(~by_words)
    tuples = m.tuple_rows().where("is_rep").select("movie_id", *TUPLE_COLUMNS)
    in_g = (F.col("level") % 2 == 1) | F.forall("gkey", lambda g: F.contains(F.col("genres"), g))
    # movies are looked up once per pattern, and only then does each request get its rows
    found = [
        m.all_words(worded.select(F.col("word_key").alias("pattern"))).withColumnRenamed("pattern", "word_key").join(tuples, "movie_id")
        .join(worded, "word_key").where(tx.has_all_chars(F.col("title"), F.col("char_pattern"))),
        m.chars(others.select(F.col("char_pattern").alias("pattern"))).withColumnRenamed("pattern", "char_pattern").join(tuples, "movie_id")
        .join(others, "char_pattern"),
    ]
    return found[0].where(in_g).select("request_id", *TUPLE_COLUMNS).union(found[1].where(in_g).select("request_id", *TUPLE_COLUMNS))


def predict_batch(
    catalog: DataFrame, requests: DataFrame, mode: str = COMPAT, titles: GramIndex | None = None
) -> DataFrame:
    """One row per request. Under ``corrected``, titles of more than 16 words
    are rejected and get nulls."""
    _check_mode(mode)
    return _answer(Matcher(catalog, titles), parse_requests(requests), mode)


def popularity_batch(catalog: DataFrame, totals: DataFrame, requests: DataFrame, titles: GramIndex | None = None) -> DataFrame:
    """``request_id, n_movies, predicted_count, catalog_count``: the mean number of ratings of the movies that
    resemble each request, and of all catalog movies.

    Movies that share a tuple each count with their own ratings. ``totals`` has
    ``movie_id, rating_count``. Requests that nothing resembles get 0.
    """
    m, req = Matcher(catalog, titles), materialize(spread_rows(parse_requests(requests)))
    s = Supports(m, req)
    counted = materialize(s.rows.select("movie_id", "keys").join(totals.select("movie_id", F.lit(1).alias("n"), F.col("rating_count").alias("ratings")), "movie_id"))
    mean = counted.agg(F.try_divide(F.sum("ratings"), F.sum("n")).cast("double").alias("mean")).first()["mean"]
    # movies of one tuple hold the same keys, so those of the narrowest set are all that resemble the request
    sets = materialize(narrowest_sets(s, req, choose(s, req, COMPAT)).select("request_id", "wanted"))
    sums = sets.join(sum_holders(counted, sets, "movie_id", ["n", "ratings"]), "wanted").select("request_id", "n", "ratings")
    return requests.select("request_id").join(sums, "request_id", "left").select(
        "request_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_movies"),
        F.coalesce(F.col("ratings") / F.col("n"), F.lit(0.0)).cast("double").alias("predicted_count"),
        F.lit(mean or 0.0).cast("double").alias("catalog_count"),
    )


def narrowing_tiers(
    catalog: DataFrame, requests: DataFrame, mode: str = COMPAT, titles: GramIndex | None = None
) -> DataFrame:
    """Per request: the narrowing applied and the sizes of A, B and G (distinct tuples)."""
    m, req = Matcher(catalog, titles), materialize(spread_rows(parse_requests(requests)))
    s, short = Supports(m, req), req if mode == COMPAT else req.where(F.col("n") <= MAX_SUBSET_WORDS)
    choice = choose(s, short, mode)
    asked = choice.select("request_id", "char_pattern", "word_key").join(short.select("request_id", "gkey"), "request_id")
    sets = [key_text(char_keys(F.col("char_pattern"))), key_text(word_keys(F.col("word_key"))), key_text(genre_keys(F.col("gkey")))]
    lists = materialize(asked.select("request_id", F.posexplode(F.array(*sets)).alias("kind", "wanted")))
    sizes = lists.join(s.of(lists), "wanted", "left").groupBy("request_id").agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("tuples"))), F.lit(0)).cast("bigint").alias(name) for k, name in enumerate(("n_a", "n_b", "n_g"))]
    )
    tier = F.element_at(F.lit([TIER_BOTH, TIER_WORDS, TIER_GENRES, TIER_CHARS]), F.col("level") + 1)
    return sizes.join(narrowest_sets(s, short, choice), "request_id", "left").select(
        "request_id", F.coalesce(tier, F.lit(TIER_EMPTY)).alias("tier"), "n_a", "n_b", "n_g"
    )


def chosen_subsets(
    catalog: DataFrame, requests: DataFrame, mode: str = COMPAT, titles: GramIndex | None = None
) -> DataFrame:
    m = Matcher(catalog, titles)
    req = parse_requests(requests)
    return choose(Supports(m, req), req, mode).select("request_id", "char_positions", "char_support", "word_positions", "word_support")


def title_word_subsets(requests: DataFrame) -> DataFrame:
    """Every non-empty word subset of each title of at most 16 words, by size and
    then by position list, numbered from 1."""
    req = parse_requests(requests).where(F.col("n") <= MAX_SUBSET_WORDS)
    return _subsets(req).drop("mask")


#: How many ways there are to choose k of n words, at place 17 * n + k.
_CHOICES = [math.comb(n, k) for n in range(MAX_SUBSET_WORDS + 1) for k in range(MAX_SUBSET_WORDS + 1)]


def subset_number(positions: Column, n: Column) -> Column:
    """The number of a subset among all of ``n`` words, by size and then by position list, from 1."""

    def ways(n: Column, k: Column) -> Column:
        return F.element_at(F.lit(_CHOICES), n * (MAX_SUBSET_WORDS + 1) + k + 1)

    size = F.size(positions)
    up_to_size = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, k: total + ways(n, k))
    # of each size, those that differ from this one first by a later position come after it
    after = F.aggregate(F.transform(positions, lambda p, i: ways(n - p, size - i)), F.lit(0), lambda total, w: total + w)
    return up_to_size - after


def _subsets(req: DataFrame) -> DataFrame:
    masks = req.select("request_id", "n", "words", F.explode(F.expr("sequence(1L, shiftleft(1L, n) - 1)")).alias("mask"))
    placed = masks.withColumn("positions", _positions("mask"))
    return placed.select(
        "request_id",
        subset_number(F.col("positions"), F.col("n")).alias("subset_no"),
        "positions",
        F.transform("positions", lambda p: F.element_at(F.col("words"), p)).alias("words"),
        "mask",
    )


def subset_support(catalog: DataFrame, requests: DataFrame, rule: str, titles: GramIndex | None = None) -> DataFrame:
    """``request_id, subset_no, support`` for every subset of every title of at
    most 16 words, under ``rule`` (``chars`` or ``words``); zeros included."""
    req = materialize(spread_rows(parse_requests(requests).where(F.col("n") <= MAX_SUBSET_WORDS)))
    s = Supports(Matcher(catalog, titles), req)
    keys = char_keys(F.array_join("words", " ")) if rule == "chars" else word_keys(F.col("words"))
    subsets = materialize(_subsets(req).select("request_id", "subset_no", key_text(keys).alias("wanted")))
    return _with_support(subsets, s.of(subsets)).select("request_id", "subset_no", F.col("sup").cast("bigint").alias("support"))


def match_words(catalog: DataFrame, requests: DataFrame, titles: GramIndex | None = None) -> DataFrame:
    """``(request_id, movie_id)`` where the title contains every title word."""
    m = Matcher(catalog, titles)
    req = parse_requests(requests).select("request_id", word_list_key(F.col("words")).alias("pattern"))
    return req.join(m.all_words(req), "pattern").select("request_id", "movie_id")


def match_chars(catalog: DataFrame, requests: DataFrame, titles: GramIndex | None = None) -> DataFrame:
    """``(request_id, movie_id)`` where the title holds every character of the proposed title."""
    m = Matcher(catalog, titles)
    req = parse_requests(requests).select("request_id", F.col("t").alias("pattern"))
    return req.join(m.chars(req), "pattern").select("request_id", "movie_id")


def match_genres(catalog: DataFrame, requests: DataFrame, titles: GramIndex | None = None) -> DataFrame:
    """``(request_id, movie_id)`` where the genre text contains every genre word."""
    m = Matcher(catalog, titles)
    req = parse_requests(requests).select("request_id", F.col("gkey").alias("pattern"))
    return req.join(m.all_genre_words(req), "pattern").select("request_id", "movie_id")


def backtest(catalog: DataFrame, mode: str = COMPAT, titles: GramIndex | None = None) -> DataFrame:
    """Predict each catalog movie from the others: title and genres (``|`` read
    as a space) as the request, the movie's own row left out. Under ``corrected``,
    titles of more than 16 words get nulls."""
    _check_mode(mode)
    m = Matcher(catalog, titles)
    requests = catalog.select(F.col("movie_id").alias("request_id"), "title", F.regexp_replace("genres", "[|]", " ").alias("genres"))
    # a movie's tuple stays in its catalog if another movie shares it
    alone = (F.col("copies") == 1).cast("long")
    own = m.tuple_rows().select(F.col("movie_id").alias("request_id"), alone.alias("own_tuples"), (alone * F.coalesce("r", F.lit(0))).alias("own_ratings"))
    pred = _answer(m, parse_requests(requests).join(own, "request_id"), mode, offset=1)
    actual = catalog.select(F.col("movie_id").alias("request_id"), tx.truncate(F.col("avg_rating")).cast("int").alias("actual"))
    return pred.join(actual, "request_id").select(
        F.col("request_id").alias("movie_id"),
        "predicted_rating",
        "n_similar",
        "actual",
        F.abs(F.col("predicted_rating") - F.col("actual")).alias("abs_error"),
    )


def backtest_summary(results: DataFrame) -> DataFrame:
    """One row: movies, predicted movies, mean absolute error, RMSE, exact share."""
    p = F.col("n_similar") > 0
    return results.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count_if(p).alias("n_predicted"),
        F.avg(F.when(p, F.col("abs_error"))).alias("mean_abs_error"),
        F.sqrt(F.avg(F.when(p, F.col("abs_error") * F.col("abs_error")))).alias("rmse"),
        F.try_divide(F.count_if(p & (F.col("abs_error") == 0)), F.count_if(p)).cast("double").alias("share_exact"),
    )
