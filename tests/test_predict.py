"""The predictor's Spark plans against a plain-Python model of its rules."""

from __future__ import annotations

from itertools import combinations

import pytest

from marquee.operators import predict as pr
from marquee.plans import predict_jobs as pj
from marquee.plans.catalog_jobs import catalog_table, rating_totals_job
from predict_model import predict


def _inputs(spark, data_dir, mode):
    catalog = catalog_table(spark, data_dir, mode)
    rows = [r.asDict() for r in catalog.collect()]
    requests = pj.predict_requests(spark, data_dir)
    return catalog, rows, requests, [r.asDict() for r in requests.collect()]


@pytest.mark.parametrize("mode", ["compat", "corrected"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_predictions_match_model(spark, request, folder, mode):
    data_dir = request.getfixturevalue(folder)
    catalog, rows, requests, reqs = _inputs(spark, data_dir, mode)
    got = {r.request_id: r for r in pr.predict_batch(catalog, requests, mode).collect()}
    chosen = {r.request_id: r for r in pr.chosen_subsets(catalog, requests, mode).collect()}
    similar = {}
    for r in pr.similar_movies(catalog, requests, mode).collect():
        similar.setdefault(r.request_id, set()).add((r.title, r.year_raw, r.genres, r.avg_rating))
    assert set(got) == {r["request_id"] for r in reqs}
    for r in reqs:
        want = predict(rows, r["title"], r["genres"], mode)
        g = got[r["request_id"]]
        if want is None:
            assert g.predicted_rating is None and g.n_similar is None
            assert r["request_id"] not in chosen
            continue
        assert g.n_similar == want["n_similar"]
        assert g.predicted_rating == pytest.approx(want["predicted_rating"], abs=1e-12)
        c = chosen[r["request_id"]]
        assert list(c.char_positions) == want["char_positions"]
        assert c.char_support == want["char_support"]
        assert list(c.word_positions) == want["word_positions"]
        assert c.word_support == want["word_support"]
        assert similar.get(r["request_id"], set()) == want["similar"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_narrowing_tiers_match_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog, rows, requests, reqs = _inputs(spark, data_dir, "compat")
    got = {r.request_id: r for r in pr.narrowing_tiers(catalog, requests).collect()}
    for r in reqs:
        want = predict(rows, r["title"], r["genres"], "compat")
        g = got[r["request_id"]]
        assert (g.tier, g.n_a, g.n_b, g.n_g) == (want["tier"], want["n_a"], want["n_b"], want["n_g"])


def _model_subsets(title):
    words = (title or "").lower().split(" ")
    out = []
    for size in range(1, len(words) + 1):
        out.extend(list(c) for c in combinations(range(len(words)), size))
    return words, out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_subsets_and_supports_match_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog, rows, requests, reqs = _inputs(spark, data_dir, "compat")
    titles = [r["title"] for r in rows]
    subsets = {(r.request_id, r.subset_no): r for r in pr.title_word_subsets(requests).collect()}
    words_sup = {(r.request_id, r.subset_no): r.support for r in pr.subset_support(catalog, requests, "words").collect()}
    chars_sup = {(r.request_id, r.subset_no): r.support for r in pr.subset_support(catalog, requests, "chars").collect()}
    expected = 0
    for r in reqs:
        words, subs = _model_subsets(r["title"])
        if len(words) > 16:
            continue
        for no, sub in enumerate(subs, start=1):
            expected += 1
            row = subsets[(r["request_id"], no)]
            assert list(row.positions) == [i + 1 for i in sub]
            assert list(row.words) == [words[i] for i in sub]
            pattern = " ".join(words[i] for i in sub)
            assert chars_sup[(r["request_id"], no)] == sum(1 for t in titles if all(c in t for c in pattern))
            assert words_sup[(r["request_id"], no)] == sum(1 for t in titles if all(words[i] in t for i in sub))
    assert len(subsets) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_match_tables_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog, rows, requests, reqs = _inputs(spark, data_dir, "compat")
    mw = {(r.request_id, r.movie_id) for r in pr.match_words(catalog, requests).collect()}
    mc = {(r.request_id, r.movie_id) for r in pr.match_chars(catalog, requests).collect()}
    mg = {(r.request_id, r.movie_id) for r in pr.match_genres(catalog, requests).collect()}
    ww, wc, wg = set(), set(), set()
    for r in reqs:
        t = (r["title"] or "").lower()
        g = (r["genres"] or "").lower().split(" ")
        for m in rows:
            if all(w in m["title"] for w in t.split(" ")):
                ww.add((r["request_id"], m["movie_id"]))
            if all(c in m["title"] for c in t):
                wc.add((r["request_id"], m["movie_id"]))
            if all(x in m["genres"] for x in g):
                wg.add((r["request_id"], m["movie_id"]))
    assert (mw, mc, mg) == (ww, wc, wg)


@pytest.mark.parametrize("mode", ["compat", "corrected"])
def test_backtest_matches_model(spark, sf0001, mode):
    catalog = catalog_table(spark, sf0001)
    rows = [r.asDict() for r in catalog.collect()]
    if mode == "corrected":  # the model walks every subset of a title, so long titles are left to the other tests
        rows = [r for r in rows if len(r["title"].split(" ")) <= 6 or len(r["title"].split(" ")) > 16]
        catalog = catalog.join(spark.createDataFrame([(r["movie_id"],) for r in rows], "movie_id string"), "movie_id", "left_semi")
    got = {r.movie_id: r for r in pr.backtest(catalog, mode).collect()}
    assert len(got) == len(rows)
    for i, m in enumerate(rows):
        others = rows[:i] + rows[i + 1 :]
        want = predict(others, m["title"], m["genres"].replace("|", " "), mode)
        g = got[m["movie_id"]]
        if want is None:
            assert (g.predicted_rating, g.n_similar, g.abs_error) == (None, None, None)
            continue
        assert g.n_similar == want["n_similar"], m
        assert g.predicted_rating == pytest.approx(want["predicted_rating"], abs=1e-12)
        assert g.actual == int(m["avg_rating"])


def test_popularity_equals_a_plain_count(spark, odd):
    catalog = [r.asDict() for r in catalog_table(spark, odd).collect()]
    ratings = {r.movie_id: r.rating_count for r in rating_totals_job(spark, odd).collect()}
    similar = {}
    for r in pj.similar_movies_job(spark, odd).collect():
        similar.setdefault(r.request_id, set()).add((r.title, r.year_raw, r.genres, r.avg_rating))
    rows = pj.predict_popularity_batch_job(spark, odd).collect()
    assert len(rows) == pj.predict_requests(spark, odd).count()
    for r in rows:
        counts = [ratings[m["movie_id"]] for m in catalog if (m["title"], m["year_raw"], m["genres"], m["avg_rating"]) in similar.get(r.request_id, ())]
        assert r.n_movies == len(counts)
        assert r.predicted_count == (sum(counts) / len(counts) if counts else 0.0)
        assert r.catalog_count == sum(ratings[m["movie_id"]] for m in catalog) / len(catalog)


def test_messages_stand_beside_their_movies(spark, odd):
    from marquee.plans import predict_jobs as jobs

    by_request = {}
    for r in jobs.similar_movies_display_job(spark, odd).collect():
        by_request.setdefault(r.request_id, []).append(r)
    assert len(by_request) == jobs.predict_requests(spark, odd).count()
    for rows in by_request.values():
        assert len({r.message for r in rows}) == 1
        ratings = [r.counted_rating for r in rows if r.title is not None]
        shown = float("".join(c for c in rows[0].message.split()[-1] if c.isdigit() or c == "."))
        assert abs(shown - (sum(ratings) / len(ratings) if ratings else 0.0)) <= 0.00501


@pytest.fixture
def listed(spark, monkeypatch):
    """A small catalog, a request whose words and genres narrow it, and how many patterns were listed by characters."""
    rows = [("1", "red star", "1990", "drama", 7.0), ("2", "tars red", "1991", "comedy", 6.0), ("3", "blue", "1992", "drama", 5.0)]
    catalog = spark.createDataFrame(rows, "movie_id string, title string, year_raw string, genres string, avg_rating double")
    requests = spark.createDataFrame([(1, "Red Star", "drama")], "request_id long, title string, genres string")
    patterns, chars = [], pr.Matcher.chars
    monkeypatch.setattr(pr.Matcher, "chars", lambda m, p: patterns.append(p.count()) or chars(m, p))
    return catalog, requests, patterns


def test_tiers_are_counted_without_listing_movies(listed):
    catalog, requests, patterns = listed
    assert [tuple(r) for r in pr.narrowing_tiers(catalog, requests).collect()] == [(1, "words_and_genres", 2, 1, 2)]
    assert sum(patterns) == 0


def test_popularity_is_counted_without_listing_movies(spark, listed):
    catalog, requests, patterns = listed
    totals = spark.createDataFrame([("1", 4), ("2", 6), ("3", 8)], "movie_id string, rating_count long")
    assert [tuple(r) for r in pr.popularity_batch(catalog, totals, requests).collect()] == [(1, 1, 4.0, 6.0)]
    assert sum(patterns) == 0


def test_only_movies_of_the_narrowed_set_are_listed(listed):
    catalog, requests, patterns = listed
    assert [tuple(r) for r in pr.similar_movies(catalog, requests).collect()] == [(1, "red star", "1990", "drama", 7.0)]
    assert sum(patterns) == 0


@pytest.mark.parametrize("rule, supports", [("chars", [2, 2, 2]), ("words", [2, 1, 1])])
def test_subsets_are_counted_without_listing_movies(listed, rule, supports):
    catalog, requests, patterns = listed
    found = pr.subset_support(catalog, requests, rule).orderBy("subset_no").collect()
    assert [r.support for r in found] == supports
    assert sum(patterns) == 0


def test_similar_movies_are_not_brought_together_by_request(spark, odd):
    """The messages, not the many movies, are what moves in the join of the two."""
    shown = pj.similar_movies_display_job(spark, odd)
    assert "Join LeftOuter, (request_id" not in shown._jdf.queryExecution().optimizedPlan().toString()


def test_similar_movies_are_looked_up_before_requests_get_their_rows(spark, odd):
    found = pj.similar_movies_corrected_job(spark, odd)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert "movie_id" not in joins[0]
