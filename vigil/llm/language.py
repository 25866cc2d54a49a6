"""Language identification from character n-grams, with calibrated rejection.

A text is one bag of character n-grams, averaged and put through a linear
softmax (see ``subword``). A temperature fitted on texts kept out of training
makes the score a probability. It only weighs the learned languages against each
other, so rejection has a measure of its own: how usual the text's n-grams are in
the language found, as the mean logarithm of their frequency. A text far below
what texts kept out of training reach is in none of the learned languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import subword
from vigil.llm.shared import labelled_sample

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 500  # of each language
# A text counts as foreign if it lies this many standard deviations below the usual familiarity and its n-grams
# are, on average, this many times rarer than usual.
FENCE, RARER = 4.0, 9.0
UNSEEN = 0.1  # occurrences that an n-gram missing from the training texts counts as


@dataclass
class LanguageModel:
    """``words`` has a score for each language, then the familiarity in each language.

    ``usual`` is the familiarity of ordinary texts, ``text_spread`` how it differs
    between long texts and ``word_spread`` between single words.
    """

    languages: list[str]
    words: subword.SubwordModel
    temperature: float = 1.0
    usual: float = 0.0
    text_spread: float = np.inf
    word_spread: float = 0.0

    def judge(self, per_word: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per document: the best language's number, its probability, and whether the text is familiar in it."""
        out = _document_scores(self.words, per_word, sizes)
        p = subword.softmax(out[:, :len(self.languages)] / self.temperature)
        best = p.argmax(axis=1)
        rows = np.arange(len(best))
        reach = np.hypot(max(FENCE * self.text_spread, np.log(RARER)),
                         FENCE * self.word_spread / np.sqrt(np.maximum(sizes, 1)))
        return best, p[rows, best], out[rows, len(self.languages) + best] >= self.usual - reach


def _document_scores(model: subword.SubwordModel, per_word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Class scores per document; the bias alone where a document has no words."""
    out = np.tile(model.bias, (len(sizes), 1)).astype(np.float64)
    full = sizes > 0
    if full.any():
        out[full] = subword.bag_scores(model, per_word, (np.cumsum(sizes) - sizes)[full])
    return out


def _familiarity(words: list[str], tokens: np.ndarray, labels: np.ndarray, classes: int) -> np.ndarray:
    """Logarithm of each n-gram bucket's frequency in each language, from the labelled words ``tokens``."""
    out = np.zeros((1 << subword.BUCKET_BITS, classes), np.float32)
    bucket, count = subword.buckets_by_word(words)
    for c in range(classes):
        times = np.bincount(tokens[labels == c], minlength=len(words))
        seen = np.bincount(bucket, np.repeat(times, count), len(out)) + UNSEEN
        out[:, c] = np.log(seen / seen.sum())
    return out


def fit(texts: list[str | None], languages: list[str], pieces: int = 6, seed: int = 5) -> LanguageModel:
    """Train on labelled texts: ``pieces`` random stretches of 2 to 24 words from each."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    if not names:
        empty = subword.SubwordModel(np.zeros((1 << subword.BUCKET_BITS, 2), np.float32), np.zeros(2, np.float32))
        return LanguageModel([UNDETERMINED], empty)
    vocabulary = subword.Vocabulary()
    documents = [vocabulary.add(subword.words_of(t)) for t in texts]
    label = np.array([names.index(x) for x in languages], np.int64)
    sizes = np.array([len(d) for d in documents], np.int64)
    tokens = np.concatenate([*documents, np.zeros(0, np.int64)]).astype(np.int64)
    kept_out = np.arange(len(sizes)) % 5 == 4
    owner = np.repeat(np.flatnonzero(~kept_out & (sizes > 0)), pieces)
    length = np.minimum(rng.integers(2, 25, len(owner)), sizes[owner])
    start = (np.cumsum(sizes) - sizes)[owner] + (rng.random(len(owner)) * (sizes[owner] - length + 1)).astype(np.int64)
    words = vocabulary.words()
    model = subword.train(words, tokens, start, length, label[owner], len(names), seed=seed)
    learned = np.repeat(~kept_out, sizes)
    familiarity = _familiarity(words, tokens[learned], np.repeat(label, sizes)[learned], len(names))
    both = subword.SubwordModel(np.hstack([model.bucket_scores, familiarity]),
                                np.r_[model.bias, np.zeros(len(names), np.float32)])
    check = np.flatnonzero((kept_out if kept_out.sum() >= 50 else np.ones(len(sizes), bool)) & (sizes > 0))
    if not len(check):
        return LanguageModel(names, both)
    per_word = subword.word_scores(both, words)
    out = _document_scores(both, per_word[tokens], sizes)[check]
    scores, truth = out[:, :len(names)], label[check]

    def loss(t: float) -> float:
        return -np.log(subword.softmax(scores / t)[np.arange(len(truth)), truth] + 1e-9).mean()

    temperature = min(np.geomspace(0.25, 8, 21), key=loss)
    familiar = out[np.arange(len(truth)), len(names) + truth]
    checked = np.repeat(np.isin(np.arange(len(sizes)), check), sizes)
    single = per_word[tokens[checked], len(names) + np.repeat(label, sizes)[checked]] / per_word[tokens[checked], -1]
    # Half the distance between two quantiles that lie two standard deviations apart, so that odd texts weigh little.
    low, usual = np.quantile(familiar, [0.0228, 0.5])
    return LanguageModel(names, both, float(temperature), float(usual), float(usual - low) / 2, float(single.std()))


def train_language(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Train on a sample of ``documents`` (doc_id, text, lang): about ``per_language`` rows of each language."""
    sample, _ = labelled_sample(documents, "lang", per_language)
    return fit(list(sample["text"]), list(sample["lang"]))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for a text.

    A text that is null or has no letters is ``und`` with score 0 and is not accepted.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = subword.WordScores(model.words)
        names = np.array(model.languages, object)
        for batch in batches:
            documents = [subword.words_of(t) for t in batch]
            sizes = np.array([len(d) for d in documents], np.int64)
            per_word = known.of([w for d in documents for w in d])
            best, score, familiar = model.judge(per_word, sizes)
            empty = sizes == 0
            yield pd.DataFrame({
                "lang": np.where(empty, UNDETERMINED, names[best]),
                "score": np.where(empty, 0.0, score),
                "accepted": ~empty & familiar,
            })

    return detect(text)


def keep_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text is in one of the learned languages, with their own columns."""
    return documents.filter(detect_language(F.col("text"), model)["accepted"])
