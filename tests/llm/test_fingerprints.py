import hashlib
import math
from collections import Counter

import numpy as np
from conftest import prose

from marquee.llm.fingerprints import bloom_chains, fingerprint_documents, improbable_windows, level_ranks, likeness
from marquee.llm.text_arrays import TextChunk


def entropy_level(window):
    """0 for equal bytes, 1000 for 64 different ones."""
    weight = sum(round(n * math.log2(n) * 2**20) for n in Counter(window).values())
    return 1000 - weight * 1000 // (64 * 6 * 2**20)


def test_windows_of_the_rarest_entropy_are_chosen(spark):
    texts = [prose(1, 60), "-" * 90 + prose(2, 40), "", "short", prose(3, 9) + "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ!?#$%&", "x" * 64]
    raw = [t.encode() for t in texts]
    levels = [[entropy_level(t[i : i + 64]) for i in range(len(t) - 63)] for t in raw]
    seen = Counter(level for text in levels for level in text)
    order = sorted(range(1001), key=lambda level: (level < 100, seen[level], level))
    ranks = level_ranks(spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(3))
    assert ranks.tolist() == [order.index(level) for level in range(1001)]
    offsets = np.cumsum([0, *map(len, raw)])
    chunk = TextChunk(np.frombuffer(b"".join(raw), dtype=np.uint8), offsets)
    chosen = set(improbable_windows(chunk, ranks).tolist())
    for start, text in zip(offsets.tolist(), levels, strict=False):
        for i, level in enumerate(text):
            near = [order.index(x) for x in text[max(0, i - 32) : i + 33]]
            rank = order.index(level)
            if start + i in chosen:
                assert rank == min(near)
            elif rank == min(near):  # another window of this rank, with a smaller hash, is chosen instead
                assert near.count(rank) > 1
    assert all(any(start <= c < start + len(text) for c in chosen) for start, text in zip(offsets.tolist(), levels, strict=False) if text)


def test_every_document_meets_the_next_one(documents, texts):
    rows = {r.doc_id: r for r in fingerprint_documents(documents).collect()}
    ranks = level_ranks(documents)
    assert rows.keys() == texts.keys()
    ids = sorted(texts)
    for doc_id, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, half, row = texts[doc_id], len(texts[doc_id]) // 2, rows[doc_id]
        edited = text[: len(text) - half] + texts[after][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, other = bloom_chains([text.encode(), edited.encode(), texts[after].encode()], ranks)
        assert (row.near_edited, row.near_next) == (likeness(own, changed), likeness(own, other))
    assert len({(texts[i], rows[i].fingerprint) for i in ids}) == len(set(texts.values()))


def test_likeness_follows_the_shared_part(documents):
    text, other = prose(1, 2000), prose(2, 2000)
    chains = bloom_chains([t.encode() for t in (text, text, "new start " + text, text[:6000] + other[:2000], other)], level_ranks(documents))
    assert likeness(chains[0], chains[1]) == 1
    assert likeness(chains[0], chains[2]) > 0.8
    assert likeness(chains[0], chains[3]) > likeness(chains[0], chains[4]) + 0.3
    assert likeness(chains[0], chains[4]) < 0.1


def test_odd_and_empty_tables(odd_rows):
    assert fingerprint_documents(odd_rows).count() == odd_rows.count()
    assert fingerprint_documents(odd_rows.limit(0)).count() == 0
    assert fingerprint_documents(odd_rows.where("doc_id = 20")).first().near_next == 1
