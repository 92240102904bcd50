"""Text quality from a document's own form and from the record of its site.

A small classifier judges each text by its form: shares of letter cases, digits
and signs, word and line lengths, repetition. A document's site adds what its
other documents say. Their verdicts are summed by host and by path, and each
rate is shrunk towards the level above it: a path's towards its host's, a host's
towards that of all documents. The strength of the shrinkage is estimated from
the spread between sites, so a site with few documents says little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.sampling import sample_rows
from tablewright.llm.shingles import text_slices, word_hashes
from tablewright.plans.workspace import Scratch, materialize

#: How much of a site's record, in log-odds, counts for a document.
SITE_WEIGHT = 0.5

_CLASS = np.full(256, 6)
for _i, _characters in enumerate((b" \t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?")):
    _CLASS[list(_characters)] = _i
_CLASS[128:] = 5


def text_form(texts: list[bytes]) -> np.ndarray:
    """One row of measures for each text: shares of byte classes, lengths and repetition."""
    size = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), size)
    shares = np.bincount(owner * 7 + _CLASS[data], minlength=7 * len(texts)).reshape(-1, 7) / np.maximum(size, 1)[:, None]
    hashes, text, *_ = word_hashes(texts)
    words = np.bincount(text, minlength=len(texts))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    distinct = np.bincount(text[new], minlength=len(texts))
    lines = [t.split(b"\n") for t in texts]
    n_lines, n_distinct = np.array([len(x) for x in lines]), np.array([len(set(x)) for x in lines])
    lengths = np.log1p([size, words, words / n_lines, size / np.maximum(words, 1)]).T
    # Long texts repeat words anyway, so distinct words are counted on a log scale.
    variety = np.log1p(distinct) / np.maximum(np.log1p(words), 1e-9)
    return np.column_stack([shares, lengths, variety, n_distinct / n_lines])


@dataclass
class FormClassifier:
    """A network with one hidden layer over scaled measures of a text's form."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        """How much each text's form speaks for good quality."""
        return _forward((text_form(texts) - self.centre) / self.scale, self.hidden, self.out)[1].clip(-8, 8)


def _forward(x: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    state = np.tanh(np.column_stack([x.clip(-6, 6), np.ones(len(x))]) @ hidden)
    return state, np.column_stack([state, np.ones(len(x))]) @ out


def train(texts: list[str], good: list[int], units: int = 12, steps: int = 1500, seed: int = 1) -> FormClassifier:
    """Fit the classifier by gradient descent with Adam; without both labels it is undecided."""
    label = np.array(good, dtype=np.float64)
    form = np.concatenate([text_form([t.encode()]) for t in texts or [""]])
    centre, scale = form.mean(axis=0), form.std(axis=0) + 1e-3
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.5, (form.shape[1] + 1, units)), np.zeros(units + 1)]
    if not len(label) or label.min() == label.max():
        return FormClassifier(centre, scale, *weights)
    x = (form - centre) / scale
    inputs = np.column_stack([x.clip(-6, 6), np.ones(len(x))])
    share = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum()))
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        state, odds = _forward(x, *weights)
        error = share * (1 / (1 + np.exp(-odds)) - label)
        back = np.outer(error, weights[1][:-1]) * (1 - state * state)
        slopes = [inputs.T @ back + 1e-4 * weights[0], np.append(state.T @ error, error.sum()) + 1e-4 * weights[1]]
        for k, slope in enumerate(slopes):
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope * slope - second[k])
            weights[k] = weights[k] - 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return FormClassifier(centre, scale, *weights)


def fit_form_classifier(labelled: DataFrame, sample: int = 2000, seed: int = 1) -> FormClassifier:
    """Train on ``text`` and ``quality`` (0 or 1) of at most ``sample`` rows of each label, chosen by hash.

    Rows with a null in either column teach nothing."""
    usable = labelled.where("quality in (0, 1) and text is not null").select("quality", "text")
    rows = [r for label in (0, 1) for r in sample_rows(usable.where(F.col("quality") == label), sample, seed)]
    return train([r.text for r in rows], [r.quality for r in rows])


def _evidence_batches(batches: Iterator[pa.RecordBatch], classifier: FormClassifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch["text"]):
            part = batch.slice(first, len(texts))
            columns = [part["doc_id"], part["host"], part["path"], pa.array(classifier.log_odds(texts))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "host", "path", "evidence"])


def _odds(rate: str) -> Column:
    return F.log(F.col(rate) / (1 - F.col(rate)))


def _site(column: Column | str) -> Column:
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def _shrunk(level: DataFrame, above: str, name: str) -> DataFrame:
    """Add ``name``, each site's rate of good documents shrunk towards ``above``.

    The weight of ``above``, in documents, is fitted to the spread between the
    level's sites by moments. Sites are summed in parallel to a single row."""
    rate, n = F.col("good") / F.col("docs"), F.col("docs")
    chance = F.col(above) * (1 - F.col(above))
    moments = level.agg(
        F.sum(n * F.pow(rate - F.col(above), 2)).alias("spread"), F.sum(chance).alias("by_chance"), F.sum((n - 1) * chance).alias("room")
    )
    spread, by_chance, room = (x or 0.0 for x in moments.first())
    # The share of a rate's variance that is between sites; near 0 if they differ by chance alone.
    between = min(max((spread - by_chance) / max(room, 1e-9), 1e-3), 0.5)
    prior_docs = 1 / between - 1
    return level.withColumn(name, (F.col("good") + prior_docs * F.col(above)) / (n + prior_docs))


def score_quality(docs: DataFrame, classifier: FormClassifier, host: Column | str, path: Column | str) -> DataFrame:
    """``doc_id, score, form_score, site_rate`` of every row.

    ``score`` is the probability of good quality, ``form_score`` that of the text
    alone, and ``site_rate`` the shrunken rate of the document's path. Documents
    with a null host or path share one site. Null and empty texts are judged by
    their form like others, as texts without any word. Repeated rows each count.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _site(host).alias("host"), _site(path).alias("path"), "text")
        judged = narrow.mapInArrow(partial(_evidence_batches, classifier=classifier), "doc_id long, host string, path string, evidence double")
        judged = scratch.store(judged.withColumn("form_score", 1 / (1 + F.exp(-F.col("evidence")))))
        paths = scratch.store(judged.groupBy("host", "path").agg(F.sum("form_score").alias("good"), F.count("*").alias("docs")))
        hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("docs").alias("docs"))
        good, total = (x or 0 for x in hosts.agg(F.sum("good"), F.sum("docs")).first())
        hosts = hosts.withColumn("overall", F.lit((good + 0.5) / (total + 1)))
        hosts = scratch.store(_shrunk(hosts, "overall", "host_rate"))
        paths = scratch.store(_shrunk(paths.join(hosts.select("host", "host_rate", "overall"), "host"), "host_rate", "site_rate"))
        record = SITE_WEIGHT * (_odds("site_rate") - _odds("overall"))
        score = 1 / (1 + F.exp(-(F.col("evidence") + record)))
        joined = judged.join(paths.select("host", "path", "site_rate", "overall"), ["host", "path"])
        return materialize(joined.select("doc_id", score.alias("score"), "form_score", "site_rate"), name="quality")
