"""Byte-pair encoding with a SentencePiece model, and decoding back to text.

Spaces become part of the words: no piece of such a model holds a space after
another character, so a text can be cut before each run of spaces and every
word encoded once. All new words of a batch are encoded together in flat numpy
arrays: each round finds every word's best-ranked pair, merges its leftmost
occurrences at once, and drops the words in which no pair is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Spaces in a row join left to right into pieces of up to 16, so longer runs can be cut there.
WORD = re.compile(f"{SPACE}{{16}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_PAIR = np.iinfo(np.int64).max
KEEP_WORDS = 300_000
SMALL_ALPHABET = 1000


@dataclass
class PieceModel:
    """The pieces of a model as tables: what each pair of symbols merges into, and in which order."""

    pieces: list[str]
    characters: dict[str, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_pieces: np.ndarray
    ranks: np.ndarray
    several: np.ndarray
    decoded: list[bytes]


def load_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback, such as the ``.model`` files of public tokenizers."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = model.id_to_piece(list(range(size)))
    normal = {p: i for i, p in enumerate(pieces)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    scores = np.array([model.get_score(i) for i in range(size)])
    ranks = np.searchsorted(np.unique(-scores), -scores).astype(np.int64)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
    keys, merged, blocked = [], [], set()
    for piece, number in normal.items():
        for cut in range(1, len(piece)):
            left, right = normal.get(piece[:cut]), normal.get(piece[cut:])
            if left is not None and right is not None:
                keys.append(left * size + right)
                merged.append(number)
                blocked.update(x for x in (left, right) if ranks[number] <= ranks[x])
    order = np.argsort(np.array(keys, np.int64))
    # A piece that can at once be part of a better-ranked pair must be merged one at a time.
    several = np.ones(size, bool)
    several[list(blocked)] = False
    decoded = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    decoded[model.unk_id()] = " ⁇ ".encode()
    for b, i in enumerate(byte_ids):
        decoded[i] = bytes([b])
    return PieceModel(pieces, {p: i for p, i in normal.items() if len(p) == 1}, byte_ids,
                      np.array(keys, np.int64)[order], np.array(merged, np.int64)[order], ranks, several, decoded)


def _merged(model: PieceModel, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The piece each pair of symbols merges into, or -1."""
    size = len(model.pieces)
    key = np.where((left < size) & (right < size), left * size + right, -1)
    at = np.minimum(np.searchsorted(model.pair_keys, key), len(model.pair_keys) - 1)
    return np.where(model.pair_keys[at] == key, model.pair_pieces[at], -1)


def encode_words(model: PieceModel, words: list[str]) -> list[bytes]:
    """Ids of each word as little-endian 32-bit integers."""
    if not words:
        return []
    size = len(model.pieces)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    distinct = np.flatnonzero(np.bincount(codes))
    # Characters without a piece stay apart from all pairs until they are spelled in bytes.
    first = np.array([model.characters.get(chr(c), size + int(c)) for c in distinct], np.int64)
    place_of = np.zeros(distinct[-1] + 1, np.int64)
    place_of[distinct] = np.arange(len(distinct))
    character = place_of[codes]
    symbol = first[character]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done = []

    def pair_after(at: np.ndarray) -> np.ndarray:
        """Piece made by the symbols at ``at`` and after it; -1 at the end of a word."""
        after = np.minimum(at + 1, len(symbol) - 1)
        return np.where((after > at) & (word[after] == word[at]), _merged(model, symbol[at], symbol[after]), -1)

    if len(distinct) <= SMALL_ALPHABET:
        table = _merged(model, *(x.ravel() for x in np.broadcast_arrays(first[:, None], first[None, :])))
        pair = np.full(len(symbol), -1)
        pair[:-1] = np.where(word[1:] == word[:-1], table[character[:-1] * len(distinct) + character[1:]], -1)
    else:
        pair = pair_after(np.arange(len(symbol)))
    while len(symbol):
        rank = np.where(pair >= 0, model.ranks[pair], NO_PAIR)
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[starts, len(word)])
        lowest = np.minimum.reduceat(rank, starts)
        best = np.repeat(lowest, lengths)
        ended = best == NO_PAIR
        if ended.any():
            done.append((symbol[ended], word[ended]))
            live = ~ended
            symbol, word, pair, rank, best = symbol[live], word[live], pair[live], rank[live], best[live]
            if not len(symbol):
                break
        at = np.flatnonzero(rank == best)
        same_word = np.r_[False, word[at[1:]] == word[at[:-1]]]
        # Of overlapping occurrences (as in "aaa") every second one merges, from the left.
        run_start = np.flatnonzero(~(same_word & np.r_[False, np.diff(at) == 1]))
        place = np.arange(len(at)) - np.repeat(run_start, np.diff(np.r_[run_start, len(at)]))
        at = at[np.where(model.several[pair[at]], place % 2 == 0, ~same_word)]
        symbol[at] = pair[at]
        live = np.ones(len(symbol), bool)
        live[at + 1] = False
        moved = at - np.arange(len(at))
        symbol, word, pair = symbol[live], word[live], pair[live]
        pair[moved] = pair_after(moved)
        before = moved[moved > 0] - 1
        pair[before] = pair_after(before)
    sizes = sum(np.bincount(w, minlength=len(words)) for _, w in done)
    begin, symbol = np.cumsum(sizes) - sizes, np.zeros(sizes.sum(), np.int64)
    for part, owner in done:
        # Each word ends in one round, so its symbols are together and in order.
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        inside = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
        symbol[begin[owner] + inside] = part
    symbol, word = _spell(model, symbol, np.repeat(np.arange(len(words)), sizes))
    edges = 4 * np.searchsorted(word, np.arange(len(words) + 1))
    flat = symbol.astype("<i4").tobytes()
    return [flat[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def _spell(model: PieceModel, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that have no piece by the pieces of their UTF-8 bytes."""
    size = len(model.pieces)
    odd = np.flatnonzero(symbol >= size)
    if not len(odd):
        return symbol, word
    spelled = [model.byte_ids[list(chr(c - size).encode())] for c in symbol[odd].tolist()]
    width = np.ones(len(symbol), np.int64)
    width[odd] = [len(s) for s in spelled]
    out = np.repeat(symbol, width)
    out[np.repeat(symbol >= size, width)] = np.concatenate(spelled)
    return out, np.repeat(word, width)


class Encoder:
    """Encodes whole texts; words seen before are looked up. The store is emptied when it grows too large."""

    def __init__(self, model: PieceModel, keep: int = KEEP_WORDS):
        self.model, self.keep, self.known = model, keep, {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for a null or empty text."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.keep:
            self.known.clear()
            new = set().union(*split)
        new = list(new)
        self.known.update(zip(new, encode_words(self.model, new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a sequence of ids, without the space that encoding puts in front."""
    text = b"".join(map(model.decoded.__getitem__, ids.tolist())).decode("utf-8", errors="replace")
    return text[1:] if text.startswith(" ") else text


def encode_texts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids`` (array of int) and ``decoded_text`` to documents with a ``text``.

    A null or empty text has no ids and decodes to an empty text. Columns of
    these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("piece_ids array<int>, decoded_text string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = encoder.encode(list(batch))
            yield pd.DataFrame({"piece_ids": ids, "decoded_text": [decode(encoder.model, i) for i in ids]})

    return (
        documents.withColumn("piece_ids", run(F.col("text")))
        .withColumn("decoded_text", F.col("piece_ids.decoded_text"))
        .withColumn("piece_ids", F.col("piece_ids.piece_ids"))
    )
