"""Packing tokenized documents into sequences of fixed length, by concatenation.

The tasks that tokenize number their own tokens from 0. One sum over the tasks'
totals then gives each task its place in the whole stream, and the stream is
cut every 4096 tokens: only the last sequence is not full. Each piece records
which document it is from and where it lies, so that boundaries can be masked.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.language_model import split_words
from marquee.llm.text_arrays import text_buffer
from marquee.sources.tables import new_workspace, replace_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Words whose ids a task remembers. When there are more, the later half goes, as frequent words are met early.
REMEMBERED_WORDS = 3 << 18
#: Bytes of text that are tokenized together; a longer text is never cut.
TEXT_BYTES = 1 << 22
TOKENIZER_FILE = "word_bpe_49k.json"


_PLAIN = re.compile("([a-zà-öø-ÿ]+)([.,;:!?]*)")


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies use for bytes: printable ones stand for themselves, the others
    follow from 256 on. Space and line break stay, as they divide words here."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)} | {32: " ", 10: "\n"}


class WordTokenizer:
    """Token ids of whole texts for a byte-level tokenizer that lowers case and never joins across white space.

    Each different word is tokenized once and its ids are remembered. Words of
    plain letters need no normalizing and go straight to the vocabulary; all
    others take the whole tokenizer.
    """

    def __init__(self, definition: str, end: int = END_OF_DOCUMENT):
        self.tokenizer, self.whole = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        # words are in lower case here, while special tokens stand only for themselves as they are written
        self.tokenizer.encode_special_tokens = True
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        plain = json.loads(definition) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
        self.vocabulary = Tokenizer.from_str(json.dumps(plain))
        self.letters = _byte_letters()
        self.index: dict[str, int] = {"": 0}  # the end of a text, as no word is empty
        self.ids, self.starts = np.array([end], dtype=np.uint32), np.array([0, 1])

    def _forget(self) -> None:
        """Keep the words that were learned first."""
        keep = REMEMBERED_WORDS // 2
        self.index = dict(islice(self.index.items(), keep))
        self.ids, self.starts = self.ids[: self.starts[keep]].copy(), self.starts[: keep + 1].copy()

    def _learn(self, words: list[str]) -> None:
        plain, pieces, special, others = [], [], [], []
        for word in words:
            if match := _PLAIN.fullmatch(word):
                plain.append(word)
                pieces.append(f"{match[1]} {match[2]}" if match[2] else word)
            else:
                (special if word[0] == " " else others).append(word)
        pieces = "\n".join(pieces).encode().decode("latin-1").translate(self.letters).split("\n") if pieces else []
        ids = []
        for tokenizer, texts in ((self.vocabulary, pieces), (self.tokenizer, others), (self.whole, [text[1:] for text in special])):
            # what the tokenizer returns takes much room, so only the ids are kept
            for start in range(0, len(texts), 4096):
                ids += [found.ids for found in tokenizer.encode_batch_fast(texts[start : start + 4096], add_special_tokens=False)]
        words = [*plain, *others, *special]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), dtype=np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))])

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words, and where each text's words end. A text with special tokens is one word that begins with a space."""
        if not any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.special):
            return split_words(texts)
        lists = [[" " + t] if any(token in t for token in self.special) else split_words(pa.array([t]))[0].to_pylist() for t in texts.to_pylist()]
        return pa.array(list(chain.from_iterable(lists)), pa.string()), np.cumsum([len(words) for words in lists])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text's followed by the end id, and where each text begins."""
        if len(self.index) > REMEMBERED_WORDS:
            self._forget()
        texts = texts.fill_null("")
        words, ends = self._words(texts)
        encoded = words.dictionary_encode()
        different = encoded.dictionary.to_pylist()
        numbers = list(map(self.index.get, different))
        if None in numbers:
            self._learn([w for w, n in zip(different, numbers, strict=True) if n is None])
            numbers = [self.index[w] if n is None else n for w, n in zip(different, numbers, strict=True)]
        # a 0 after each text stands for its end
        stops = ends + np.arange(1, len(ends) + 1)
        all_numbers = np.zeros(len(words) + len(ends), dtype=np.int32)
        inside = np.ones(len(all_numbers), dtype=bool)
        inside[stops - 1] = False
        all_numbers[inside] = np.array(numbers, dtype=np.int32)[encoded.indices.to_numpy()]
        del words, encoded, different, numbers, inside
        sizes = np.diff(self.starts)[all_numbers]
        until = np.cumsum(sizes)
        place = np.repeat(self.starts[all_numbers] + sizes - until, sizes)
        place += np.arange(len(place))
        ids = self.ids[place]
        return ids, np.concatenate([[0], until[stops - 1]])


@lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which later tasks find with the words it has learned."""
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Each document's ids as little-endian 32-bit numbers: ``doc_id, ids, task, start``.

    ``start`` is the number of tokens that the same task made before. The result
    is written to the shared folder, so both passes see the same tasks.
    """
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, made = _word_tokenizer(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TEXT_BYTES, side="right")) - 1)
                ids, at = words.encode(batch.column(1).slice(first, last - first))
                column = pa.Array.from_buffers(
                    pa.large_binary(), last - first, [None, pa.py_buffer((at * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), column, pa.array(np.full(last - first, task), type=pa.int32()), pa.array(made + at[:-1], type=pa.int64())],
                    ["doc_id", "ids", "task", "start"],
                )
                made += int(at[-1])
                first = last

    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, f"doc_id {kind}, ids binary, task int, start long")
    return replace_table(tokens, new_workspace(docs.sparkSession, "tokens"))


def pack(tokens: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents: where each begins in its document and in its sequence."""
    totals = tokens.groupBy("task").agg(F.max(F.col("start") + F.octet_length("ids") / 4).cast("long").alias("total"))
    before = F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # one row per task that tokenized, so the side that is sent to all executors stays small
    offsets = F.broadcast(totals.select("task", F.coalesce(before, F.lit(0)).alias("before")))
    placed = tokens.join(offsets, "task").select("doc_id", "ids", (F.col("start") + F.col("before")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            begins = batch.column(2).to_numpy()
            rows, pieces = [], []
            for row, begin in enumerate(begins.tolist()):
                ids = data[offsets[row] : offsets[row + 1]]
                total, start = len(ids) // 4, 0
                while start < total:
                    length = min(total - start, size - (begin + start) % size)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append(row)
                    pieces.append((start, length, crc, total, (begin + start) // size, (begin + start) % size))
                    start += length
            columns = np.array(pieces, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, type=pa.int64())), *map(pa.array, columns)], ["doc_id", *PIECE])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in PIECE))


PIECE = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack all documents in the order in which they are read; one row per piece.

    Every token lies in exactly one piece. Null and empty texts hold only the
    end id; repeated rows are packed as often as they occur; an empty table
    gives no pieces. The tokenizer's folder defaults to ``TOKENIZER_DIR``.
    """
    return pack(tokenize(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))
