"""Toxicity by a linear classifier that must not care which group a text names.

A text's features are its words and the beginnings of its words, so endings and
compounds of an insult count too. Training swaps each identity term in a
labelled text for another term or a neutral one, and penalises the change in
score. So a group that toxic texts often name does not make a text toxic.

Training runs in numpy on a bounded number of labelled texts; scoring reads
whole texts in Spark tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.sampling import sample_rows
from tablewright.llm.shingles import NO_LETTER, mix, text_slices, word_hashes

#: Bytes of word beginnings that are features, beside whole words (0).
BEGINNINGS = (0, 4, 5, 6)
#: Terms that name a group of people, and what else could stand in their place.
IDENTITY_TERMS = (
    "women men girls boys gay lesbian straight transgender black white asian latino jewish muslim christian hindu "
    "atheist immigrant immigrants refugee refugees disabled deaf blind old young mujeres hombres negros judíos "
    "musulmanes inmigrantes frauen männer schwarze juden muslime ausländer femmes hommes noirs juifs musulmans immigrés"
).split()
NEUTRAL_TERM = "people"
#: Texts whose features are looked up together.
_AT_ONCE = 128
SCORE_SCHEMA = "doc_id long, score double"


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of the texts, and the text of each; repeated where words are."""
    hashes, owners = [], []
    for size in BEGINNINGS:
        values, owner, *_ = word_hashes(texts, NO_LETTER, size)
        hashes.append(mix(values + np.uint64(size)))
        owners.append(owner)
    return np.concatenate(hashes), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Weights of the features that tell, sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each text with each of the model's features that it has, once; some texts at a time, to bound memory."""
        if len(texts) > _AT_ONCE:
            parts = [(at, self.present(texts[at : at + _AT_ONCE])) for at in range(0, len(texts), _AT_ONCE)]
            return np.concatenate([owner + at for at, (owner, _) in parts]), np.concatenate([feature for _, (_, feature) in parts])
        values, owner = features(texts)
        place = np.minimum(np.searchsorted(self.hashes, values), len(self.hashes) - 1)
        known = self.hashes[place] == values
        pairs = np.unique(owner[known] * len(self.hashes) + place[known])
        return np.divmod(pairs, len(self.hashes))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        total = np.full(len(texts), self.bias)
        if len(self.hashes):
            owner, feature = self.present(texts)
            total += np.bincount(owner, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def swapped(text: str, terms: tuple[str, ...] | list[str] = IDENTITY_TERMS, turn: int = 0) -> str:
    """The text with every identity term replaced: by the neutral term in even turns, by another term in odd ones."""
    following = {t: NEUTRAL_TERM if turn % 2 == 0 else terms[(i + 1 + turn) % len(terms)] for i, t in enumerate(terms)}
    return re.sub(r"\w+", lambda m: following.get(m[0].lower(), m[0]), text)


def train(
    texts: list[str],
    toxic: list[int],
    terms: tuple[str, ...] | list[str] = IDENTITY_TERMS,
    fairness: float = 5.0,
    candidates: int = 20_000,
    steps: int = 300,
) -> ToxicityModel:
    """Fit weights by proximal gradient descent, which leaves most of them zero.

    ``fairness`` weighs the squared score change of swapped texts. Features are
    the ``candidates`` whose presence differs most between the two labels."""
    label = np.array(toxic, dtype=np.float64)
    if not len(label) or label.min() == label.max():
        share = (label.sum() + 0.5) / (len(label) + 1) if len(label) else 0.25
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    plain = [t.encode() for t in texts]
    pairs = []
    for i, text in enumerate(plain):
        values = np.unique(features([text])[0])
        pairs.append((values, np.full(len(values), i, dtype=np.int32)))
    values, owner = (np.concatenate(x) for x in zip(*pairs))
    names, place = np.unique(values, return_inverse=True)
    n, n_toxic = len(label), label.sum()
    seen, seen_toxic = np.bincount(place), np.bincount(place, label[owner])
    expected = seen * n_toxic / n
    strength = (seen_toxic - expected) ** 2 / (expected * (1 - seen / (n + 1)) + 1e-9) * (seen > 1)
    model = ToxicityModel(np.sort(names[np.argsort(-strength, kind="stable")[:candidates]]), np.zeros(0), 0.0)

    rows, columns = model.present(plain)
    # Differences between a text and its swapped forms, as signed features.
    changed = [(t, s) for t in texts for turn in (0, 1) if (s := swapped(t, terms, turn)) != t]
    old, new = (model.present([x[i].encode() for x in changed]) if changed else (np.zeros(0, int),) * 2 for i in (0, 1))
    swap, feature = np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]])
    sign = np.concatenate([np.ones(len(old[0])), -np.ones(len(new[0]))])

    weight = np.where(label == 1, 0.5 / n_toxic, 0.5 / (n - n_toxic))
    size = len(model.hashes)
    w, bias, slopes = np.zeros(size), 0.0, np.full(size + 1, 1e-8)
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-(bias + np.bincount(rows, w[columns], minlength=n)))) - label)
        slope = np.bincount(columns, error[rows], minlength=size)
        if changed:
            change = np.bincount(swap, sign * w[feature], minlength=len(changed))
            slope += fairness / len(changed) * np.bincount(feature, sign * change[swap], minlength=size)
        slopes += np.append(slope, error.sum()) ** 2
        rate = 0.3 / np.sqrt(slopes)
        w = w - rate[:-1] * slope
        w = np.sign(w) * np.maximum(np.abs(w) - rate[:-1] * 1e-3, 0)
        bias -= rate[-1] * error.sum()
    told = w != 0
    return ToxicityModel(model.hashes[told], w[told], float(bias))


def fit_toxicity(labelled: DataFrame, sample: int = 2000, seed: int = 1) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1) of at most ``sample`` rows of each label, chosen by hash.

    Rows with a null in either column teach nothing."""
    usable = labelled.where("toxic in (0, 1) and text is not null").select("toxic", "text")
    rows = [r for label in (0, 1) for r in sample_rows(usable.where(F.col("toxic") == label), sample, seed)]
    return train([r.text for r in rows], [r.toxic for r in rows])


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch["text"]):
            ids = batch["doc_id"].slice(first, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(model.scores(texts))], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, from its text alone; null texts score as empty ones."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_score_batches, model=model), SCORE_SCHEMA)
