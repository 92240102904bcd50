"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads a text forwards and one backwards; from both states it gives
every position a probability for each language, and a document's probability is
the mean over its positions. Training is backpropagation through time with
Adam, in numpy, on the session's driver and on a bounded number of text pieces.
Scoring reads whole texts, in windows that are run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.sampling import sample_rows
from tablewright.llm.shingles import NO_LETTER, text_slices

WINDOW = 64
#: Windows that are run side by side while scoring.
_SIDE_BY_SIDE = 2048
UNKNOWN = "und"
#: A text is dropped if it has this many bytes and the likeliest language at each position reaches this probability on average in none of its windows.
TOLD_FROM, LEAST_CERTAINTY = 512, 0.5
SCORE_SCHEMA = "doc_id long, lang_pred string, score double"


def _tables(rng: np.random.Generator, hidden: int, labels: int) -> dict[str, np.ndarray]:
    """Starting weights; ``x`` are the inputs of each byte, ``u`` those of the state, for update, reset and new state."""
    weights = {"out": rng.normal(0, 0.1, (2 * hidden, labels)), "bias": np.zeros(labels)}
    for way in ("f", "b"):
        weights[f"x{way}"] = rng.normal(0, 0.3, (256, 3 * hidden))
        weights[f"u{way}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden))
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(letters: np.ndarray, x: np.ndarray, u: np.ndarray, gates: list | None = None) -> np.ndarray:
    """States at every position of ``letters`` (positions by windows), read in order."""
    hidden = u.shape[0]
    state = np.zeros((letters.shape[1], hidden), dtype=np.float32)
    states = np.empty((*letters.shape, hidden), dtype=np.float32)
    for t, letter in enumerate(letters):
        given, kept = x[letter], state @ u
        both = _sigmoid(given[:, : 2 * hidden] + kept[:, : 2 * hidden])
        update, reset = both[:, :hidden], both[:, hidden:]
        new = np.tanh(given[:, 2 * hidden :] + reset * kept[:, 2 * hidden :])
        if gates is not None:
            gates.append((state, update, reset, new, kept[:, 2 * hidden :]))
        state = new + update * (state - new)
        states[t] = state
    return states


def _run_back(letters: np.ndarray, u: np.ndarray, gates: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte inputs and of the state weights, from those of the states."""
    hidden = u.shape[0]
    of_x, of_u = np.zeros((256, 3 * hidden), dtype=np.float32), np.zeros_like(u)
    carried = np.zeros_like(slopes[0])
    for t in range(len(letters) - 1, -1, -1):
        state, update, reset, new, kept = gates[t]
        slope = slopes[t] + carried
        of_new = slope * (1 - update) * (1 - new * new)
        of_update = slope * (state - new) * update * (1 - update)
        of_reset = of_new * kept * reset * (1 - reset)
        of_given = np.concatenate([of_update, of_reset, of_new], axis=1)
        of_kept = np.concatenate([of_update, of_reset, of_new * reset], axis=1)
        np.add.at(of_x, letters[t], of_given)
        of_u += state.T @ of_kept
        carried = slope * update + of_kept @ u.T
    return of_x, of_u


@dataclass
class Network:
    """A trained network and the languages it tells apart."""

    labels: list[str]
    weights: dict[str, np.ndarray]

    def positions(self, letters: np.ndarray) -> np.ndarray:
        """Probability of each language at every position of ``letters`` (positions by windows)."""
        w = self.weights
        hidden = w["uf"].shape[0]
        forward = _run(letters, w["xf"], w["uf"])
        backward = _run(letters[::-1], w["xb"], w["ub"])[::-1]
        scores = forward @ w["out"][:hidden] + backward @ w["out"][hidden:] + w["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's mean probability of each language over all its positions, and that of the likeliest at each in its clearest window; 0 for empty texts."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        windows = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        data = np.frombuffer(b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, windows.tolist())), np.uint8).reshape(-1, WINDOW)
        filled = np.minimum(WINDOW, lengths[owner] - (np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]) * WINDOW)
        sums, certain = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        for at in range(0, len(data), _SIDE_BY_SIDE):
            part = slice(at, at + _SIDE_BY_SIDE)
            given = self.positions(np.ascontiguousarray(data[part].T))
            given *= (np.arange(WINDOW)[:, None] < filled[part])[..., None]
            np.add.at(sums, owner[part], given.sum(axis=0, dtype=np.float64))
            np.maximum.at(certain, owner[part], given.max(axis=-1).sum(axis=0, dtype=np.float64) / filled[part])
        return sums / np.maximum(lengths, 1)[:, None], certain


def train(texts: list[str], labels: list[str], hidden: int = 12, steps: int = 500, batch: int = 256, seed: int = 1) -> Network:
    """Fit a network to labelled texts; each step takes a window of ``batch`` of them, languages in equal parts."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    weights = _tables(rng, hidden, len(names))
    data = [np.frombuffer((t + " " * WINDOW).encode(), np.uint8) for t in texts]
    label = np.array([names.index(x) for x in labels])
    by_label = [np.flatnonzero(label == i) for i in range(len(names))]
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(x, -(-batch // len(names))) for x in by_label])
        starts = [rng.integers(0, max(1, len(data[i]) - 2 * WINDOW + 1)) for i in chosen]
        letters = np.stack([data[i][s : s + WINDOW] for i, s in zip(chosen, starts)], axis=1)
        slopes = _slopes(letters, label[chosen], weights)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in slopes.items():
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope * slope - second[k])
            weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return Network(names, weights)


def _slopes(letters: np.ndarray, label: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions."""
    hidden = w["uf"].shape[0]
    gates: dict[str, list] = {"f": [], "b": []}
    forward = _run(letters, w["xf"], w["uf"], gates["f"])
    backward = _run(letters[::-1], w["xb"], w["ub"], gates["b"])[::-1]
    states = np.concatenate([forward, backward], axis=-1)
    scores = states @ w["out"] + w["bias"]
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    error = scores / scores.sum(axis=-1, keepdims=True)
    error[:, np.arange(len(label)), label] -= 1
    error /= letters.size
    slopes = {"out": np.einsum("tnh,tnl->hl", states, error), "bias": error.sum(axis=(0, 1))}
    back = error @ w["out"].T
    slopes["xf"], slopes["uf"] = _run_back(letters, w["uf"], gates["f"], back[..., :hidden])
    slopes["xb"], slopes["ub"] = _run_back(letters[::-1], w["ub"], gates["b"], back[::-1, :, hidden:])
    return slopes


def fit_language_network(labelled: DataFrame, sample: int = 4000, piece: int = 600, seed: int = 1) -> Network:
    """Train on ``text`` and ``lang`` of at most ``sample`` rows, chosen by hash.

    A piece of up to ``piece`` characters from anywhere in each text is used.
    Rows with a null in either column teach nothing. If no row is left, the
    network has no language and every text is ``und``.
    """
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "text"), F.greatest(F.length("text") - piece, F.lit(1))) + 1
    pieces = labelled.where("lang is not null and length(text) > 0").select("lang", F.substr("text", start.cast("int"), F.lit(piece)).alias("text"))
    rows = sample_rows(pieces, sample, seed)
    if not rows:
        return Network([], {})
    return train([r.text for r in rows], [r.lang for r in rows], seed=seed)


def has_letter(text: bytes) -> bool:
    """Whether a UTF-8 text has a letter of any script."""
    bare = text.translate(None, _NO_LETTERS)
    return bool(bare) and (any(c < 128 for c in bare) or any(c.isalpha() for c in bare.decode("utf-8", "ignore")))


_NO_LETTERS = bytes(np.flatnonzero(NO_LETTER).astype(np.uint8))


def _predict(texts: list[bytes], network: Network) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's language, its score, and how certain the network is of any language where the text is clearest."""
    known = np.array([has_letter(t) and bool(network.labels) for t in texts])
    score, certain = np.zeros(len(texts)), np.zeros(len(texts))
    best = np.zeros(len(texts), dtype=np.int64)
    if known.any():
        given, certain[known] = network.texts([t for t, k in zip(texts, known) if k])
        best[known], score[known] = given.argmax(axis=1), np.minimum(given.max(axis=1), 1.0)
    return [network.labels[b] if k else UNKNOWN for b, k in zip(best, known)], score, certain


def _score_batches(batches: Iterator[pa.RecordBatch], network: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch["text"]):
            languages, score, _ = _predict(texts, network)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(texts)), pa.array(languages, pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )


def _told(texts: list[bytes], network: Network) -> list[bool]:
    """Whether each text has a letter and, unless it is too short to judge, is in known languages."""
    languages, _, certain = _predict(texts, network)
    return [x != UNKNOWN and (len(t) < TOLD_FROM or c >= LEAST_CERTAINTY) for t, x, c in zip(texts, languages, certain)]


def _known_batches(batches: Iterator[pa.RecordBatch], column: str, network: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = (texts for _, texts in text_slices(batch[column]))
        if network.labels:
            keep = [told for texts in slices for told in _told(texts, network)]
        else:
            # A network that had nothing to learn from says nothing against a text.
            keep = [has_letter(t) for texts in slices for t in texts]
        yield batch.filter(pa.array(keep, pa.bool_()))


def identify_languages(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its text alone.

    Texts that are null or have no letter are ``und`` with score 0."""
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return narrow.mapInArrow(partial(_score_batches, network=network), SCORE_SCHEMA)


def with_language(docs: DataFrame, network: Network) -> DataFrame:
    """The documents in a language that can be told, with all their columns.

    Texts that are null or have no letter go, as do those in which the network
    wavers everywhere: from ``TOLD_FROM`` bytes on, the likeliest language at each
    position must reach ``LEAST_CERTAINTY`` on average in some window. So a text
    stays if any part of it can be told, whatever languages the parts are in."""
    return docs.mapInArrow(partial(_known_batches, column="text", network=network), docs.schema)
