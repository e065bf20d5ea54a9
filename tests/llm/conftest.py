"""Rows that the corpus tests share; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "ve", "zé", "chü", "dor"]


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + rng.choice([" ", " ", " ", " ", " ", " ", ". ", "\n"]) for w in words)


@pytest.fixture(scope="session")
def documents(spark):
    """Ordinary, copied, edited, empty, null, blank and very long texts, with clashing column names."""
    texts = [prose(i, 40 + i) for i in range(60)]
    texts += [texts[3], texts[3].upper(), texts[4].replace("ba", "xa", 1), texts[5] + " more", texts[5] + " more words"]
    texts += [None, "", " \n\t ", "one", "One two", "one two", "a b c", "\n\n\n", prose(99, 30000), "x" * 5000]
    texts += [(texts[7] + "\n") * 3, "same line here\n" * 12, "ß ÄÖ 漢字 🎬 " * 9, "### $$$ %%% &&& *** " * 30]
    rows = [(i, t, None if i % 7 == 0 else ["en", "fr"][i % 2], None if i % 11 == 0 else f"s{min(i % 10, 3)}", len(t or ""), i, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id long, key string").repartition(5)


@pytest.fixture(scope="session")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


@pytest.fixture(scope="session")
def odd_rows(spark, documents):
    """Repeated rows, repeated ids and null ids on top of the others."""
    extra = [(3, "other text under a used id", "en", "s1", 1, 0, ""), (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return documents.union(documents.where("doc_id < 9")).union(spark.createDataFrame(extra, documents.schema))
