"""Sets of word shingles, lower-cased, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from marquee.llm.text_arrays import TextChunk, mix, windows

SHINGLE_WORDS = 4


def shingle_sets(chunk: TextChunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's shingles begin.

    A text with fewer words than a shingle has its whole word sequence as its
    only one; a text without words has none. The chunk must be lower-cased.
    """
    offsets = chunk.word_offsets
    first, hashes = windows(chunk.word_hash, offsets, size)
    owner = chunk.owner(offsets, first)
    n_words = np.diff(offsets)
    for short in range(1, size):
        texts = np.flatnonzero(n_words == short)
        if len(texts):
            joined = np.zeros(len(texts), dtype=np.uint64)
            for k in range(short):
                joined = mix(joined + chunk.word_hash[offsets[texts] + k])
            owner, hashes = np.concatenate([owner, texts]), np.concatenate([hashes, joined])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(chunk) + 1))
