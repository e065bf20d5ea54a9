import re

from marquee.llm.components import connected_components
from marquee.llm.near_duplicates import keep_one_of_each_group, near_duplicates
from conftest import prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(texts):
    sets, component = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in texts}


def check(rows, texts):
    want = expected(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_equals_comparison_of_all_pairs(documents, texts):
    check(near_duplicates(documents).collect(), texts)


def test_chains_of_edits_and_links_that_miss_the_smallest_member(spark):
    texts = {}
    for group in range(6):
        words = prose(group, 120).split()
        for step in range(12):
            words = words[:]
            for k in range(2 + group % 3):
                words[(step * 17 + k * 41) % len(words)] = f"edit{group}{step}{k}"
            texts[group * 100 + (step * 7) % 12] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check(near_duplicates(docs).collect(), texts)


def test_long_texts_just_above_and_below_the_threshold(spark):
    """Edited copies of one long text; their sets are larger than the samples that buckets compare."""
    base, texts = prose(5, 3000).split(), {}
    for copy in range(24):
        words = base[:]
        for k in range(60 + 5 * copy):
            words[(k * 23 + copy * 7) % len(words)] = f"edit{copy}x{k}"
        texts[copy] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert len({component for _, component in expected(texts).values()}) > 1
    check(near_duplicates(docs).collect(), texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (85, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 85: 80, 90: 80}


def test_texts_alike_by_four_words_but_not_by_five_both_stay(spark):
    words = [f"word{i}" for i in range(203)]
    edited = words[:]
    for at in (20, 60, 100, 140, 180):
        edited[at] = f"edit{at}"
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_duplicates(docs).where("kept").count() == 1
    assert keep_one_of_each_group(docs).count() == 2


def test_odd_and_empty_tables(odd_rows):
    assert near_duplicates(odd_rows).count() == odd_rows.count()
    kept = keep_one_of_each_group(odd_rows)
    assert kept.columns == odd_rows.columns
    assert kept.where("text = 'no id'").count() == 1
    assert near_duplicates(odd_rows.limit(0)).count() == 0
