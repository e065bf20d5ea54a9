import re
from collections import Counter

import numpy as np
from conftest import prose
from marquee.llm import quality


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(documents, texts):
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, want = rows[doc_id], expected(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)


def test_probabilities_of_a_context_sum_to_one():
    rng = np.random.default_rng(1)
    keys, counts = np.unique(rng.zipf(1.3, 20000) % (1 << 18), return_counts=True)
    model = quality.NgramModel(keys, counts + 1)
    for context in [keys[0] >> 6, keys[len(keys) // 2] >> 6]:
        total = np.exp2(model.score((context << 6) + np.arange(64, dtype=np.int32)).astype(float)).sum()
        assert 0.9 < total < 1.0001


def test_unusual_text_is_rejected_and_usual_text_kept(spark):
    usual = [(i, prose(i, 150), "en") for i in range(80)]
    rng = np.random.default_rng(3)
    odd = [(100, " ".join("".join(map(chr, rng.integers(33, 127, 6))) for _ in range(60)), "en")]
    source = spark.createDataFrame(usual + odd, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(source).where("not base_failed").collect()}
    assert kept[100] is False
    assert all(kept[i] for i in kept if i < 100)


def test_odd_and_empty_tables(odd_rows):
    assert quality.quality_verdicts(odd_rows).count() == odd_rows.count()
    kept = quality.keep_good_documents(odd_rows)
    assert kept.columns == odd_rows.columns
    assert kept.where("text is null").count() == 0
    assert quality.keep_good_documents(odd_rows.limit(0)).count() == 0
