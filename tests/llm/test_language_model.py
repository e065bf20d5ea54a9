"""The recurrent model: gradients, whole probabilities, and counts like those of plain Python."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import language_model as lm
from marquee.llm import recurrent_model as rm


def some_texts(rng, sizes):
    parts = [np.append(rng.integers(0, rm.END, n), rm.END) for n in sizes]
    return np.concatenate(parts).astype(np.int16), np.cumsum([len(p) for p in parts])


def slow_log_probabilities(weights, symbols):
    """One text, one symbol at a time, in double precision."""
    w = {k: v.astype(np.float64) for k, v in rm.views(weights).items()}
    size, h, before, found = rm.STATE, np.zeros(rm.STATE), rm.END, []

    def choose(x, k):
        t = x / math.log(2)
        scores = 2.0 ** np.floor(t) * (1 + t - np.floor(t))
        return math.log(scores[k] / scores.sum())

    for symbol in symbols.tolist():
        drive, back = w["inputs"][before], h @ w["recurrent"]
        r, z = (1 / (1 + np.exp(-(drive + back)[k * size : (k + 1) * size])) for k in range(2))
        new = np.tanh(drive[2 * size :] + r * back[2 * size :])
        h = new + z * (h - new)
        kind = int(rm.class_of(np.array(symbol)))
        log = choose(h @ w["classes"] + w["class_bias"], kind)
        if symbol < rm.FREQUENT:
            log += choose(h @ w["words"][kind] + w["word_bias"][kind], symbol % rm.CLASS_WORDS)
        found.append(log)
        before = symbol
    return np.array(found)


def test_state_is_carried_through_each_whole_text(monkeypatch):
    """Texts of very different length in few lanes, longer than many windows."""
    monkeypatch.setattr(rm, "LANES", 3)
    rng = np.random.default_rng(1)
    symbols, ends = some_texts(rng, [5, 0, 300, 1, 40, 33, 31, 32])
    weights = rng.normal(0, 0.5, rm.SIZE).astype(np.float32)
    found = rm.log_probabilities(weights, symbols, ends)
    slow = np.concatenate([slow_log_probabilities(weights, part) for part in np.split(symbols, ends[:-1])])
    assert np.allclose(found, slow, atol=2e-3)


def test_gradients_like_differences(monkeypatch):
    """With true exponentials, since the gradients are those of a softmax."""
    monkeypatch.setattr(rm, "steep", np.exp)
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.5, rm.SIZE).astype(np.float32)
    symbols = rng.integers(0, rm.SYMBOLS, (6, 4))
    symbols[4:, 3] = -1
    before = np.concatenate([np.full((1, 4), rm.END), np.maximum(symbols[:-1], 0)])
    state = np.zeros((rm.STATE, 4), np.float32)

    def loss(w):
        return -float(rm.Window(rm.views(w), before, symbols, state).outputs(False)[0].sum(dtype=np.float64))

    window = rm.Window(rm.views(weights), before, symbols, state)
    _, pushed, gradients = window.outputs(True)
    driven, gradients["recurrent"] = window.back(pushed)
    gradients["inputs"] = np.zeros((rm.SYMBOLS, 3 * rm.STATE))
    np.add.at(gradients["inputs"], before.reshape(-1), driven)
    for name, gradient in gradients.items():
        direction = np.zeros(rm.SIZE, np.float32)
        rm.views(direction)[name][:] = gradient / np.linalg.norm(gradient)
        slope = (loss(weights + 0.02 * direction) - loss(weights - 0.02 * direction)) / 0.04
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02), name


def made_up_corpus(n):
    """Made-up sentences in which each word tells much about the next one."""
    rng, rows = random.Random(3), []
    words = [f"w{chr(97 + i % 26)}{i}" for i in range(300)]
    for i in range(n):
        at, text = rng.randrange(300), []
        for _ in range(rng.randrange(5, 120)):
            text.append(words[at] if rng.random() < 0.9 else f"rare{rng.randrange(3000)}")
            at = (at * 7 + rng.randrange(3)) % 300
        rows.append((i, " ".join(text)))
    return rows


def check_counts(rows, texts):
    """Compare tokens, known tokens and the score by counts with plain Python."""

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in texts}
    counts = Counter(t for i, text in texts if not held[i] for t in tokens(text))
    total = sum(counts.values())
    wanted = Counter()
    for i, text in texts:
        words = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in words)
        wanted[i, held[i], len(words), sum(counts[t] > 0 for t in words), total, round(base, 6) + 0.0] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6) + 0.0) for r in rows) == wanted


def test_learns_from_the_corpus(spark, monkeypatch):
    """Few words are sent to all tasks, so that most rare ones come from the join."""
    monkeypatch.setattr(lm, "KNOWN_WORDS", 400)
    texts = made_up_corpus(3000)
    rows = lm.text_probabilities(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    check_counts(rows, texts)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)


def test_odd_rows(spark, odd_rows):
    result = lm.text_probabilities(odd_rows)
    assert result.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = result.collect()
    check_counts(rows, [(r.doc_id, r.text) for r in odd_rows.collect()])
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert lm.text_probabilities(odd_rows.limit(0)).count() == 0
    alone = odd_rows.where(lm.is_held_out(odd_rows["doc_id"]))
    check_counts(lm.text_probabilities(alone).collect(), [(r.doc_id, r.text) for r in alone.collect()])
