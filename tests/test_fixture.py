"""Golden tests on a nine-movie catalog built by the test, in both readings,
plus parser edge cases on dirty lines. Expected values are worked out by hand
from the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import catalog as cat
from marquee.operators import predict as pr
from marquee.sources import lines as ln

MOVIES = [
    "0000001::The Dark Tower (2008)::Action|Crime",
    "0000002::Dark City (1998)::Mystery|Sci-Fi",
    "0000003::Tower and Day (2010)::Action|Comedy",
    "0000004::The Music Man (1962)::Comedy|Musical",
    "0000005::Night Train (1999)::",
    "0000006::Night Train (1999)::",
    "0000007::Unrated Film (2005)::Drama",
    "0000008::Star Road (1977)::Action|Sci-Fi",
    "0000009::Rats (2016)::Documentary",
]
RATINGS = {"0000001": [9, 10], "0000002": [7, 8, 8], "0000003": [6], "0000004": [8, 7], "0000005": [4],
           "0000006": [4], "0000008": [9, 8], "0000009": [0, 5], "0000099": [10]}
T0 = dt.datetime(2024, 1, 1)


def _lines(spark, values):
    return spark.createDataFrame([(v, T0) for v in values], "value string, arrived_at timestamp")


@pytest.fixture(scope="module")
def fixture_catalogs(spark):
    movies = _lines(spark, MOVIES)
    ratings = _lines(spark, [f"1::{m}::{r}::0" for m, rs in RATINGS.items() for r in rs])
    def build(mode):
        return cat.build_catalog(ln.parse_movie_lines(movies, mode), ln.parse_rating_lines(ratings)).cache()

    return {"compat": build("compat"), "corrected": build("corrected")}


def test_catalog(fixture_catalogs):
    rows = {r.movie_id: r for r in fixture_catalogs["compat"].collect()}
    assert sorted(rows) == ["0000001", "0000002", "0000003", "0000004", "0000005", "0000006", "0000008", "0000009"]
    assert rows["0000002"].avg_rating == pytest.approx(7.666666666666667)
    assert rows["0000001"].title == "the dark tower" and rows["0000001"].year == 2008
    assert rows["0000005"].genres == ""


PREDICTIONS = [
    ("dark", "action", (9.0, 1), (9.0, 1)),
    ("dark", "western", (8.0, 2), (8.0, 2)),
    ("dark tower", "action", (9.0, 1), (9.0, 1)),
    ("dark tower zzz", "action", (0.0, 0), (9.0, 1)),
    ("city the", "", (0.0, 0), (8.0, 2)),
    ("tars", "", (5.0, 2), (5.0, 2)),
    ("zzz", "action", (0.0, 0), (0.0, 0)),
    ("", "", (6.142857142857143, 7), (6.142857142857143, 7)),
]


def test_predictions(spark, fixture_catalogs):
    requests = spark.createDataFrame(
        [(i, t, g, T0) for i, (t, g, _, _) in enumerate(PREDICTIONS)],
        "request_id bigint, title string, genres string, asked_at timestamp",
    )
    for mode, col in (("compat", 2), ("corrected", 3)):
        got = {r.request_id: (r.predicted_rating, r.n_similar) for r in pr.predict_batch(fixture_catalogs[mode], requests, mode).collect()}
        for i, p in enumerate(PREDICTIONS):
            assert got[i][1] == p[col][1], (mode, p)
            assert got[i][0] == pytest.approx(p[col][0]), (mode, p)


DIRTY = [
    # line, compat (title, year_raw) or None when malformed, corrected likewise
    ("1::Bird (The Sequel) (2014)::Comedy", ("bird", "The Sequel)"), ("bird (the sequel)", "2014")),
    ("2::(500) Nights (2009)::Romance", ("(500) nights", "500) Nights"), ("(500) nights", "2009")),
    ("3::No Year::Drama", None, None),
    ("4::Tight(1999)::Drama", ("tight(1999)", "1999"), ("tight", "1999")),
    ('5::"Quoted": Été (2001)::Drama', ('"quoted": été', "2001"), ('"quoted": été', "2001")),
    ("6::Short (2001)", None, None),
    ("", None, None),
]


@pytest.mark.parametrize("line,compat,corrected", DIRTY)
def test_dirty_movie_lines(spark, line, compat, corrected):
    df = _lines(spark, [line])
    for mode, want in (("compat", compat), ("corrected", corrected)):
        rows = ln.parse_movie_lines(df, mode).collect()
        bad = ln.quarantine_movie_lines(df, mode).collect()
        if want is None:
            assert rows == [] and len(bad) == 1
        else:
            assert [(r.title, r.year_raw) for r in rows] == [want] and bad == []


@pytest.mark.parametrize(
    "line,rating,reason",
    [("1::7::7.5::0", None, "bad_rating"), ("1::7::10 ::0", 10, None), ("1::7::n/a::0", None, "bad_rating"),
     ("1::7::::0", None, "bad_rating"), ("1::7", None, "too_few_fields"), ("", None, "too_few_fields"),
     ("1::7::8\r", 8, None), ("1::7::-3::0::extra", -3, None)],
)
def test_dirty_rating_lines(spark, line, rating, reason):
    df = _lines(spark, [line])
    rows = ln.parse_rating_lines(df).collect()
    bad = ln.quarantine_rating_lines(df).collect()
    if reason is None:
        assert [r.rating for r in rows] == [rating] and bad == []
    else:
        assert rows == [] and [b.reason for b in bad] == [reason]
