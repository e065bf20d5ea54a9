import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.mixing import mix_sources, order_by_mix, schedule
from marquee.llm.packing import pack_documents


def test_every_source_stays_within_one_block_of_its_exact_share():
    weights = {"a": 0.5, "b": 0.30137, "c": 0.14999, "d": 0.04844, "e": 0.0002}
    given = defaultdict(int)
    for slot, source in enumerate(schedule(weights, dict.fromkeys(weights, 50000))):
        given[source] += 1
        for s, w in weights.items():
            assert abs(given[s] - (slot + 1) * w) < 1 + 1e-6
        if given[source] == 50000:
            break


def test_sources_that_run_out_leave_their_slots_to_the_others():
    blocks = {"a": 10, "b": 300, "c": 600, "none": 0}
    order = list(schedule({"a": 8, "b": 1, "c": 1, "none": 1}, blocks))
    assert Counter(order) == {"a": 10, "b": 300, "c": 600}
    assert abs(order[20:420].count("b") - 200) <= 2


def test_very_many_sources():
    """Each runs out after a few blocks."""
    sources = {f"s{i}": 1 + i % 5 for i in range(100000)}
    order = list(schedule({s: float(n) for s, n in sources.items()}, sources))
    assert Counter(order) == sources


def test_mix_places_every_document_once(spark, documents, odd_rows):
    weights = {"s1": 3.0, "s2": 1.0, "s3": 1.0, "s0": 1.0, "": 1.0}
    rows = mix_sources(documents, weights=weights, block_bytes=500).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents.select("doc_id").collect())
    slots = defaultdict(set)
    for r in rows:
        slots[r.slot].add((r.source, r.block))
    assert all(len(blocks) == 1 for blocks in slots.values())
    inside = defaultdict(int)
    for r in rows:
        inside[r.source, r.block] += r.n_bytes
    clashing = documents.withColumn("place", documents["n_chars"]).withColumn("slot", documents["lang"])
    assert sorted(order_by_mix(clashing).collect(), key=str) == sorted(clashing.collect(), key=str)
    ordered = order_by_mix(odd_rows)
    assert ordered.columns == odd_rows.columns and ordered.count() == odd_rows.count()
    assert mix_sources(odd_rows.limit(0)).count() == 0


def test_ordering_lifts_small_sources(spark):
    docs = spark.range(66).selectExpr("id as doc_id", "if(id < 6, 'small', 'large') as source", "repeat('x', 262144) as text")
    order = [r.source for r in order_by_mix(docs).select("source").collect()]
    assert order.count("small") == 6
    assert max(i for i, s in enumerate(order) if s == "small") < 45


def test_pieces_cover_each_document_and_fill_the_sequences(documents, odd_rows, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, used = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents).collect():
        pieces[r.doc_id].append(r)
        used[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for sequence, parts in used.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 4096 or sequence == max(used)
    assert pack_documents(odd_rows).count() >= odd_rows.count()
    assert pack_documents(odd_rows.limit(0)).count() == 0


def test_special_tokens_and_forgotten_words(monkeypatch):
    """Random texts with both special tokens, and a tokenizer that remembers few words."""
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, words = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    rng = random.Random(8)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "end", "The", " ", "  ", "\n", "né,", "a1!", "x\x00y", "漢", "words.", "Don't"]
    for _ in range(60):
        texts = ["".join(rng.choices(parts[rng.choice([0, 2]) :], k=rng.randrange(12))) + f" w{rng.randrange(999)}" for _ in range(5)]
        ids, at = words.encode(pa.array(texts))
        for text, a, b in zip(texts, at[:-1], at[1:], strict=True):
            assert ids[a:b].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], text
