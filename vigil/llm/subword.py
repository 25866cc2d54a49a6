"""Hashed character n-grams of words and a linear softmax over their average.

A word stands for the n-grams of ``<word>``; each n-gram hashes to one of a
fixed number of buckets with a small embedding. A bag of words is the average
of its n-grams' embeddings, which a linear layer turns into class scores.
Embeddings and layer are trained together by stochastic gradient descent.
Unseen words share n-grams with seen ones, so misspellings score alike.

After training only the product of embeddings and layer is needed: one score
per bucket and class. Its size is fixed by the bucket count, not by the data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

WORD = re.compile(r"[^\W\d_]+")
BUCKET_BITS = 17
SHORTEST, LONGEST = 2, 5
AT_ONCE = 20_000  # words hashed together, which bounds the memory for it
_FACTOR = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Runs of letters of a text in lower case; none for a null text."""
    return WORD.findall(text.lower()) if text else []


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram of every word: the word's position in ``words`` and the n-gram's bucket."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = "<" + "><".join(words) + ">"
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, buckets = [], []
    rolling = chars.copy()
    for n in range(2, LONGEST + 1):
        rolling = rolling[:-1] * _FACTOR + chars[n - 1:]
        if n < SHORTEST or not len(rolling):
            continue
        whole = owner[: len(rolling)] == owner[n - 1:]
        hashed = (rolling[whole] + np.uint64(n)) * _MIX
        hashed ^= hashed >> np.uint64(29)
        owners.append(owner[: len(rolling)][whole])
        buckets.append(((hashed * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class SubwordModel:
    """Score per bucket and class, plus a bias per class."""

    bucket_scores: np.ndarray
    bias: np.ndarray


def bag_scores(model: SubwordModel, per_word: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Class scores of consecutive bags: averages over their n-grams, through the layer.

    ``per_word`` has a row per word as ``word_scores`` gives it; ``edges`` holds each bag's
    first row. Bags must not be empty.
    """
    sums = np.add.reduceat(per_word, edges, axis=0)
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1) + model.bias


def word_scores(model: SubwordModel, words: list[str]) -> np.ndarray:
    """Per word: the sum of its n-grams' scores for each class, then its number of n-grams."""
    classes = model.bucket_scores.shape[1]
    out = np.zeros((len(words), classes + 1), np.float32)
    for at in range(0, len(words), AT_ONCE):
        part = words[at:at + AT_ONCE]
        owner, bucket = ngrams(part)
        for c in range(classes):
            out[at:at + len(part), c] = np.bincount(owner, model.bucket_scores[bucket, c], len(part))
        out[at:at + len(part), classes] = np.bincount(owner, minlength=len(part))
    return out


def buckets_by_word(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words' n-grams, word after word, and how many each word has."""
    buckets, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), AT_ONCE):
        part = words[at:at + AT_ONCE]
        owner, bucket = ngrams(part)
        buckets.append(bucket[np.argsort(owner, kind="stable")].astype(np.int32))
        counts.append(np.bincount(owner, minlength=len(part)))
    return np.concatenate(buckets), np.concatenate(counts)


def train(vocabulary: list[str], tokens: np.ndarray, start: np.ndarray, length: np.ndarray, labels: np.ndarray,
          classes: int, dim: int = 8, epochs: int = 4, rate: float = 20.0, batch: int = 256,
          seed: int = 7) -> SubwordModel:
    """Fit embeddings and the linear layer on labelled bags of words.

    Bag ``i`` is ``tokens[start[i]:start[i] + length[i]]``, positions in ``vocabulary``.
    """
    rng = np.random.default_rng(seed)
    bucket, count = buckets_by_word(vocabulary)
    first_gram = np.cumsum(count) - count
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer = rng.normal(0, 0.5, (dim, classes)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    target = np.eye(classes, dtype=np.float32)[labels]
    usable = np.flatnonzero(length > 0)
    steps, step = max(1, epochs * -(-len(usable) // batch)), 0
    for _ in range(epochs):
        rng.shuffle(usable)
        for at in range(0, len(usable), batch):
            chosen = usable[at:at + batch]
            words = tokens[_ranges(start[chosen], length[chosen])]
            sizes = count[words]
            grams = bucket[_ranges(first_gram[words], sizes)]
            bag = np.repeat(np.repeat(np.arange(len(chosen)), length[chosen]), sizes)
            total = np.bincount(bag, minlength=len(chosen)).astype(np.float32)[:, None]
            edges = np.searchsorted(bag, np.arange(len(chosen)))
            mean = np.add.reduceat(embedding[grams], edges, axis=0) / total
            error = softmax(mean @ layer + bias) - target[chosen]
            now = rate * (1 - step / steps) / len(chosen)
            # One n-gram is a small part of a bag, so its share of the gradient is scaled up.
            back = (-50.0 * now) * (error @ layer.T) / total
            layer -= 0.05 * now * (mean.T @ error)
            bias -= 0.05 * now * error.sum(axis=0)
            for d in range(dim):
                embedding[:, d] += np.bincount(grams, back[bag, d], 1 << BUCKET_BITS)
            step += 1
    return SubwordModel((embedding @ layer).astype(np.float32), bias)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all given ranges, one after the other."""
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return shift + np.arange(len(shift))


class Vocabulary:
    """Texts as arrays of word numbers."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}

    def add(self, words: list[str]) -> np.ndarray:
        return np.fromiter((self.number.setdefault(w, len(self.number)) for w in words), np.int64, len(words))

    def words(self) -> list[str]:
        return list(self.number)


class WordScores:
    """Scores of words under a model, kept per worker so that a repeated word is hashed once.

    The store is emptied when it exceeds ``keep`` words, so memory stays bounded.
    """

    def __init__(self, model: SubwordModel, keep: int = 300_000):
        self.model, self.keep = model, keep
        self._clear()

    def _clear(self) -> None:
        self.row: dict[str, int] = {}
        self.table = np.zeros((0, self.model.bucket_scores.shape[1] + 1), np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        """A row of ``word_scores`` for each of ``words``."""
        new = list(set(words).difference(self.row))
        if len(self.row) + len(new) > self.keep:
            self._clear()
            new = list(set(words))
        if new:
            self.row.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, word_scores(self.model, new)])
        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        return self.table[rows]
