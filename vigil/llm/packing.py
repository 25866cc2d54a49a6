"""Packing tokenized documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. A document goes whole
into the window it fills best. When it fits in none, its first tokens complete
the fullest window, which is then finished, and the rest is placed again. At
the end of the partition the open windows are merged into full ones, and the
last tokens are cut into sequences of power-of-two lengths, which need no
padding. So memory does not grow with the partition, and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vigil.llm.shared import small_parts

SEQUENCE_LENGTH, OPEN_WINDOWS, END_ID = 2048, 64, 1
KEEP_WORDS = 400_000

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])

# A piece of a document: id, tokens before the piece, its ids, tokens of the document.
Piece = tuple[int, int, np.ndarray, int]


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and folds case.

    Plain Latin texts are split into the tokenizer's own units (runs of letters,
    single digits, runs of signs), and each distinct unit is encoded once. Of
    other texts each distinct stretch between spaces is, since such a tokenizer
    treats every stretch alone. A store that grows too large keeps only the parts in use.
    """

    PLAIN = re.compile(r"[ \n!-~À-ɏ]*")
    # Common letters come first because listing them is faster than the class of all letters.
    UNIT = re.compile(r"[a-zß-öø-ɏ]+[^\W\d_]*|\d|'(?:s|t|re|ve|m|ll|d)|[^\s\w]+(?:_+[^\s\w]*)*"
                      r"|_+(?:[^\s\w]+_*)*|[^\W\d_]+")
    AT_ONCE = 1000

    def __init__(self, definition: str, keep: int = KEEP_WORDS):
        self.tokenizer, self.keep = Tokenizer.from_str(definition), keep
        self.known: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each text with ``end_id`` after them; a null text is an empty one."""
        plain = [not t or (self.PLAIN.fullmatch(t) is not None and "<|" not in t) for t in texts]
        split = [self.UNIT.findall(t.lower()) if p and t else [] if p else t.replace("\n", " ").split(" ")
                 for t, p in zip(texts, plain)]
        self.units = self._learn(self.units, [s for s, p in zip(split, plain) if p], self._encode_units)
        self.known = self._learn(self.known, [s for s, p in zip(split, plain) if not p], self._encode_stretches)
        end = np.array([end_id], "<u4").tobytes()
        return [np.frombuffer(b"".join([*map((self.units if p else self.known).__getitem__, parts), end]), "<u4")
                for parts, p in zip(split, plain)]

    def _learn(self, store: dict[str, bytes], texts: list[list[str]], encode) -> dict[str, bytes]:
        """``store`` with all parts of ``texts``, and with nothing else if it would grow too large."""
        distinct = set().union(*texts)
        new = distinct.difference(store)
        if len(store) + len(new) > self.keep:
            store = {part: store[part] for part in distinct.difference(new)}
        store.update(encode(list(new)))
        return store

    def _encode_stretches(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return ((word, np.array(one.ids, "<u4").tobytes()) for word, one in zip(words, encoded))

    def _encode_units(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode units joined by spaces; each one's last id is a token that ends a word."""
        groups = [units[i:i + self.AT_ONCE] for i in range(0, len(units), self.AT_ONCE)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, one in zip(groups, encoded):
            ids = np.array(one.ids, "<u4")
            edges = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
            flat = ids.tobytes()
            yield from ((u, flat[a:b]) for u, a, b in zip(group, edges[:-1], edges[1:], strict=True))


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that its tasks share the words that are already encoded."""
    return WordTokenizer(definition)


class Packer:
    """Places pieces in a bounded number of open windows and hands out finished sequences."""

    def __init__(self, length: int, windows: int):
        self.length = length
        self.used = np.zeros(windows, np.int64)
        self.pieces: list[list[Piece]] = [[] for _ in range(windows)]

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that this completes."""
        at, total = 0, len(ids)
        while total - at >= self.length:
            yield [(doc_id, at, ids[at:at + self.length], total)]
            at += self.length
        while at < total:
            left = self.length - self.used
            fits = left >= total - at
            if fits.any():
                window = int(np.where(fits, left, self.length + 1).argmin())
                take = total - at
            else:
                window = int(self.used.argmax())
                take = int(left[window])
            self.pieces[window].append((doc_id, at, ids[at:at + take], total))
            self.used[window] += take
            at += take
            if self.used[window] == self.length:
                yield self.pieces[window]
                self.pieces[window], self.used[window] = [], 0

    def close(self) -> Iterator[list[Piece]]:
        """Merge what is left in the open windows into full sequences and power-of-two ones."""
        left = [p for w in np.argsort(-self.used, kind="stable") for p in self.pieces[w]]
        remaining = int(self.used.sum())
        sequence, room = [], self._next_length(remaining)
        for doc_id, start, ids, total in left:
            at = 0
            while at < len(ids):
                take = min(room, len(ids) - at)
                sequence.append((doc_id, start + at, ids[at:at + take], total))
                at, room, remaining = at + take, room - take, remaining - take
                if room == 0:
                    yield sequence
                    sequence, room = [], self._next_length(remaining)

    def _next_length(self, remaining: int) -> int:
        return self.length if remaining >= self.length else 1 << max(0, remaining.bit_length() - 1)


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer definition; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(documents: DataFrame, definition: str, length: int = SEQUENCE_LENGTH,
                   windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Pack every document (doc_id, text) into sequences; one row per piece of a document.

    ``ids`` holds the piece's ids as little-endian 32-bit integers, ``start``
    its document's tokens before it and ``offset`` its place in the sequence.
    Documents with a null or empty text are one ``end_id``. Repeated rows are
    packed as often as they occur. Other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def rows(sequences: Iterator[list[Piece]], first: int) -> list[tuple]:
        out, number = [], first
        for sequence in sequences:
            offset = 0
            for doc_id, start, ids, total in sequence:
                out.append((doc_id, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            number += 1
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task has one core; the library's own threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, packer = _worker_tokenizer(shared.value), Packer(length, windows)
        number = TaskContext.get().partitionId() << 40
        for batch in small_parts(batches):
            encoded = tokenizer.encode(list(batch["text"]), end_id)
            doc_ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            out = rows((s for i, ids in zip(doc_ids, encoded) for s in packer.add(i, ids)), number)
            if out:
                number = out[-1][5] + 1
                yield _frame(out)
        out = rows(packer.close(), number)
        if out:
            yield _frame(out)

    return documents.select("doc_id", "text").mapInPandas(run, PIECES)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=PIECES.names)
    return frame.astype({"doc_id": "Int64"})
