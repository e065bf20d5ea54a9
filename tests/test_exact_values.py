"""Values worked out by hand, apart from any reference SQL."""

from __future__ import annotations
from marquee.operators import containment as ct
from marquee.sources import lines as ln


def test_year_must_be_a_plain_integer(spark):
    lines = ["1::X (1999\r)::Drama", "2::X (1999)::Drama", "3::X (+1999)::Drama", "4::X ( 1999)::Drama", "5::X (1999\n)::Drama"]
    movies = ln.parse_movie_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert {r.movie_id: r.year for r in movies.collect()} == {"1": None, "2": 1999, "3": 1999, "4": None, "5": None}


def test_first_matches_among_many_texts(spark, monkeypatch):
    """Enough texts that the search begins with a share of them."""
    monkeypatch.setattr(ct, "FIRST_TEXTS", 40)
    texts = {f"{i:05d}": f"title {i % 7} {'rare' if i in (2900, 2950) else ''} {i}" for i in range(3000)}
    index = ct.GramIndex(spark.createDataFrame(list(texts.items()), "id string, title string"), "id", "title")
    wanted = ["title", "title 3", "rare", "2999", "", "nowhere", "6  6"]
    found = {r.pattern: r._key for r in ct.first_substring_matches(spark.createDataFrame([(w,) for w in [*wanted, None]], "pattern string"), index).collect()}
    assert found == {w: min(k for k, t in texts.items() if w in t) for w in wanted if any(w in t for t in texts.values())}
