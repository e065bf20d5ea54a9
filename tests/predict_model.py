"""A plain-Python model of the rating predictor, written from its rules, used to
check the Spark plans on small inputs. It pairs every request with every movie
and is only meant for test-sized tables."""

from __future__ import annotations

from itertools import combinations


def _supports(titles, words):
    def chars(subset):
        pattern = " ".join(words[i] for i in subset)
        return sum(1 for t in titles if all(c in t for c in pattern))

    def whole(subset):
        return sum(1 for t in titles if all(words[i] in t for i in subset))

    return chars, whole


def choose_compat(n, support):
    if n >= 2 and (any(support([i]) > support([0]) for i in range(1, n)) or support([0, 1]) > 0):
        return list(range(n))
    return [0]


def choose_corrected(n, support):
    k = max([k for k in range(1, n + 1) if support(list(range(k))) > 0], default=1)
    best = None
    for subset in combinations(range(n), k):
        s = support(list(subset))
        if best is None or s > best[0]:
            best = (s, list(subset))
    return best[1]


def predict(catalog, title, genres, mode="compat"):
    """``(predicted_rating, n_similar, char_positions, char_support, word_positions,
    word_support, tier)`` for one request; ``None`` when the corrected reading
    rejects it. ``catalog`` is a list of dicts with the catalog columns."""
    t = (title or "").lower()
    words = t.split(" ")
    n = len(words)
    genre_words = (genres or "").lower().split(" ")
    if mode == "corrected" and n > 16:
        return None
    titles = [r["title"] for r in catalog]
    chars, whole = _supports(titles, words)
    choose = choose_compat if mode == "compat" else choose_corrected
    cs, ws = choose(n, chars), choose(n, whole)
    pattern = " ".join(words[i] for i in cs)

    def key(r):
        return (r["title"], r["year_raw"], r["genres"], r["avg_rating"])

    a = {key(r) for r in catalog if all(c in r["title"] for c in pattern)}
    b = {key(r) for r in catalog if all(words[i] in r["title"] for i in ws)}
    g = {key(r) for r in catalog if all(x in r["genres"] for x in genre_words)}
    f = a
    tier = "chars"
    if f & b:
        f = f & b
        tier = "words"
    if f & g:
        f = f & g
        tier = "words_and_genres" if tier == "words" else "genres"
    if not a:
        tier = "empty"
    rating = sum(int(x[3]) for x in f) / len(f) if f else 0.0
    return {
        "predicted_rating": rating,
        "n_similar": len(f),
        "char_positions": [i + 1 for i in cs],
        "char_support": chars(cs),
        "word_positions": [i + 1 for i in ws],
        "word_support": whole(ws),
        "tier": tier,
        "n_a": len(a),
        "n_b": len(b),
        "n_g": len(g),
        "similar": f,
    }
