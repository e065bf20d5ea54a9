import hashlib
import random
from collections import Counter

import numpy as np
from conftest import prose

from marquee.llm import repeated_passages as rp
from marquee.llm.suffix_arrays import common_prefixes, suffix_order


def expected(texts):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = True
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone[:-1], strict=True) if not g)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if data else 0
        result[doc_id] = (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return result


def check(docs, texts):
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rp.remove_repeated_passages(docs).collect()}
    assert rows == expected(texts)


def test_equals_a_plain_search(documents, texts):
    check(documents, texts)


def test_overlapping_pieces_of_many_lengths(spark):
    rng = random.Random(4)
    source = [prose(s, 300) for s in range(4)] + ["ab" * 300, "é" * 200]
    texts = {}
    for i in range(150):
        pieces = []
        for _ in range(rng.randint(1, 5)):
            text = rng.choice(source)
            at = rng.randrange(len(text))
            pieces.append(text[at : at + rng.choice([30, 90, 99, 100, 101, 150, 400])])
        texts[i] = "".join(pieces)
    check(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7), texts)


def test_copies_whose_ends_differ(spark):
    """Cut copies of a few passages between other letters, which often go on alike after a different byte."""
    rng = random.Random(11)
    pool = ["".join(rng.choices("abcdefghijkl", k=168)) for _ in range(60)]
    texts = {}
    for i in range(600):
        source, first, last = rng.choice(pool), rng.randrange(60), rng.randrange(108, 168)
        texts[i] = "".join([*rng.choices("abcdefghijkl", k=first), source[first:last], *rng.choices("abcdefghijkl", k=168 - last)])
    check(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3), texts)


def starts_of_ranges(rows):
    return {(r.row, start) for r in rows for start in range(r.low, r.high + 1)}


def test_one_anchor_with_many_surroundings(spark):
    """A phrase amid much different text, some of it repeated, and runs of one sign with overlapping anchors."""
    rng = random.Random(9)
    phrase = prose(1, 30)[:60]
    pool = [prose(s, 40)[:90] for s in range(10, 22)]
    texts = [rng.choice(pool)[rng.choice([0, 9]) :] + phrase + rng.choice(pool) for _ in range(150)]
    texts += [prose(100 + i, 30) + "-" * (60 + i) + prose(200 + i, 30) for i in range(40)]
    seen, want = set(), set()
    for row, text in enumerate(texts):
        data = text.encode()
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                want.add((row, start))
            seen.add(data[start : start + 100])
    source = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(6)
    assert starts_of_ranges(rp.repeated_ranges(source, group_rows=7).collect()) == want != set()
    assert starts_of_ranges(rp.repeated_ranges(source).collect()) == want


def test_no_task_gets_all_surroundings_of_one_anchor(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    search = rp._search_groups

    def counted(batches):
        held = list(batches)
        groups = Counter(key for b in held for key in b["key"].to_pylist())
        sizes.add(sum(n > 40 for n in groups.values()))
        yield from search(iter(held))

    monkeypatch.setattr(rp, "_search_groups", counted)
    phrase = prose(1, 30)[:60]
    source = spark.createDataFrame([(i, prose(1000 + i, 40) + phrase + prose(5000 + i, 40)) for i in range(400)], "row long, text string")
    assert rp.repeated_ranges(source, group_rows=40).count() == 0
    assert sizes.value == 0


def test_overlapping_anchors_of_one_text_do_not_repeat_each_other(spark):
    """Surroundings that overlap in one text share strings at the same place, also when dealt by their halves."""
    text = prose(3, 30) + "-" * 69 + prose(4, 30)
    source = spark.createDataFrame([(5, text), (6, prose(7, 30) + "-" * 69 + prose(8, 30))], "row long, text string")
    assert rp.repeated_ranges(source, group_rows=1).collect() == []


def test_rows_follow_the_number_of_surroundings(spark, monkeypatch):
    """A long phrase amid different text, in some texts repeated with its surroundings: few rows for each text."""
    sent = spark.sparkContext.accumulator(0)
    halve = rp._halve

    def counted(batches, starts):
        for batch in halve(batches, starts):
            sent.add(len(batch))
            yield batch

    monkeypatch.setattr(rp, "_halve", counted)
    phrase, rows = prose(1, 60)[:160], {}
    for n in (200, 800):
        sent.value = 0
        data = [(i, prose(1000 + i, 40) + phrase + prose(5000 + i, 40)) for i in range(n)]
        found = rp.repeated_ranges(spark.createDataFrame(data, "row long, text string"), group_rows=20).collect()
        size = len(phrase.encode())
        places = {(i, len(data[i][1].encode().split(phrase.encode())[0]) + k) for i in range(1, n) for k in range(size - 99)}
        assert places <= starts_of_ranges(found)
        rows[n] = sent.value
    assert 0 < rows[800] < 5 * rows[200]


def test_suffix_order_and_prefixes():
    rng = np.random.default_rng(2)
    strings = rng.choice([0, 65, 66, 200], (30, 40)).astype(np.uint8)
    lengths = rng.integers(20, 41, 30)
    strings[np.arange(40) >= lengths[:, None]] = 0
    suffix = {i * 40 + j: strings[i, j : lengths[i]].tobytes() if j < lengths[i] else b"" for i in range(30) for j in range(40)}
    order = suffix_order(strings, lengths, 25)
    assert [suffix[p][:25] for p in order] == sorted(s[:25] for s in suffix.values())
    shared = common_prefixes(strings, lengths, order, 25)
    for k in range(1, len(order)):
        a, b = suffix[order[k - 1]][:25], suffix[order[k]][:25]
        assert shared[k] == next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_prefixes_of_suffixes_that_are_equal_as_far_as_they_are_ordered():
    rng = np.random.default_rng(5)
    strings = np.array([np.concatenate([rng.integers(1, 9, 8), np.arange(20, 40), rng.integers(1, 9, 8)]) for _ in range(40)]).astype(np.uint8)
    order = suffix_order(strings, np.full(40, 36), 16)
    shared = common_prefixes(strings, np.full(40, 36), order, 16)
    ends = [strings[p // 36, p % 36 :][:16].tolist() for p in order]
    for k in range(1, len(order)):
        a, b = ends[k - 1], ends[k]
        assert shared[k] == next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_odd_and_empty_tables(odd_rows):
    assert rp.remove_repeated_passages(odd_rows).count() == odd_rows.count()
    assert rp.remove_repeated_passages(odd_rows.limit(0)).count() == 0
