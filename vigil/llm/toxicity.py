"""Toxicity scores of documents from the character n-grams of their words.

A document is cut into short windows of words. Each window is a bag of
character n-grams, averaged and put through a linear softmax (see
``subword``); the document's score is that of its worst window, so a few
insults count as much in a long text as in a short one.

Labels mark whole documents, though most windows of a toxic document are
harmless. Training therefore goes in rounds: the first takes the document's
label for every window, the later ones keep only the windows of toxic documents
that the model finds worst, against random and worst windows of clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import subword
from vigil.llm.shared import hash_sample

WINDOW = 4
TRAINING_DOCUMENTS = 2000  # of each label
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """Window model and the line that turns a worst window's margin into a probability."""

    windows: subword.SubwordModel
    slope: float
    offset: float

    def with_share(self, sampled: float, real: float) -> ToxicityModel:
        """The model for a corpus with another share of toxic documents than the training sample."""
        odds = [np.log(np.clip(p, 1e-6, 1 - 1e-6) / (1 - np.clip(p, 1e-6, 1 - 1e-6))) for p in (sampled, real)]
        return ToxicityModel(self.windows, self.slope, float(self.offset + odds[1] - odds[0]))

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def worst_margins(model: subword.SubwordModel, per_word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per document its worst window's margin; the plain bias where a document has no words."""
    out = np.full(len(sizes), model.bias[1] - model.bias[0], np.float64)
    edges, owner = _windows(sizes)
    if len(edges):
        scores = subword.bag_scores(model, per_word, edges)
        full = np.flatnonzero(sizes > 0)
        out[full] = np.maximum.reduceat(scores[:, 1] - scores[:, 0], np.searchsorted(owner, full))
    return out


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and document of each window, for documents of the given numbers of words."""
    per_document = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), per_document)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(per_document) - per_document, per_document)
    return (np.cumsum(sizes) - sizes)[owner] + inner * WINDOW, owner


def fit(texts: list[str | None], toxic: list[int], rounds: int = 3, seed: int = 11) -> ToxicityModel:
    """Train on labelled texts. With no toxic or no clean text every score is that share."""
    rng = np.random.default_rng(seed)
    vocabulary = subword.Vocabulary()
    documents = [vocabulary.add(subword.words_of(t)) for t in texts]
    label = np.asarray(toxic, np.int64)
    sizes = np.array([len(d) for d in documents], np.int64)
    tokens = np.concatenate([*documents, np.zeros(0, np.int64)]).astype(np.int64)
    words = vocabulary.words()
    start, owner = _windows(sizes)
    length = np.minimum(WINDOW, np.cumsum(sizes)[owner] - start)
    if not len(start) or label.min() == label.max():
        flat = subword.SubwordModel(np.zeros((1 << subword.BUCKET_BITS, 2), np.float32), np.zeros(2, np.float32))
        share = float(np.clip(label.mean() if len(label) else 0.0, 1e-4, 1 - 1e-4))
        return ToxicityModel(flat, 0.0, float(np.log(share / (1 - share))))
    order = rng.random(len(start))
    bad = label[owner] == 1
    chosen = bad | _top(order, owner, 8)
    for turn in range(rounds):
        pick = np.flatnonzero(chosen)
        model = subword.train(words, tokens, start[pick], length[pick], label[owner[pick]], 2, seed=seed + turn)
        per_word = subword.word_scores(model, words)[tokens]
        scores = subword.bag_scores(model, per_word, start)
        margin = scores[:, 1] - scores[:, 0]
        worst = _top(-margin, owner, 2)
        chosen = (bad & worst) | (~bad & (worst | _top(order, owner, 8)))
    return ToxicityModel(model, *_line(worst_margins(model, per_word, sizes), label))


def _top(key: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Marks the ``n`` windows of each document with the smallest key."""
    order = np.lexsort((key, owner))
    rank = np.arange(len(order)) - np.searchsorted(owner, owner[order])
    out = np.zeros(len(order), bool)
    out[order[rank < n]] = True
    return out


def _line(margin: np.ndarray, label: np.ndarray, steps: int = 400) -> tuple[float, float]:
    """Logistic regression of the label on the margin, which makes the score a probability."""
    middle, spread = margin.mean(), margin.std() + 1e-6
    x, a, b = (margin - middle) / spread, 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(a * x + b)))
        a -= 2.0 * ((p - label) * x).mean()
        b -= 2.0 * (p - label).mean()
    return float(a / spread), float(b - a * middle / spread)


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on the texts of about ``per_label`` documents of each label.

    ``labels`` has (doc_id, toxic). The sample is drawn from the labels alone and
    sent to the scan of ``documents`` (doc_id, text), so no other text moves. With
    no labelled text at all, every score is close to 0.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen, counts = hash_sample(known, "toxic", per_label)
    sample = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    model = fit(list(sample["text"]), [int(x) for x in sample["toxic"]])
    if len(set(sample["toxic"])) < 2:
        return model
    return model.with_share(float(sample["toxic"].mean()), counts.get(1, 0) / sum(counts.values()))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic. Null, empty and wordless texts get the model's base score."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = subword.WordScores(model.windows)
        for batch in batches:
            documents = [subword.words_of(t) for t in batch]
            sizes = np.array([len(d) for d in documents], np.int64)
            per_word = known.of([w for d in documents for w in d])
            yield pd.Series(model.probability(worst_margins(model.windows, per_word, sizes)))

    return score(text)
