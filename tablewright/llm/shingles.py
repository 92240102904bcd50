"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

Tasks call these helpers on slices of an Arrow batch. Nothing is cut: a text of
any length is hashed whole, and slices follow text boundaries.

Words are the runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Those characters are
single bytes in UTF-8 and never part of another character, so bytes suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All bytes but ASCII letters and those of other characters.
NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])

_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
#: A random 64-bit number for each byte, the same for both cases of a letter.
_BYTE_CODE = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWERED]

#: Bytes hashed in one step; bounds the memory of a task beside its longest text.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, in slices of about SLICE_BYTES, with the index of each slice's first; nulls are empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield first, texts.slice(first, last - first).cast(pa.binary()).fill_null(b"").to_pylist()
        first = last


def word_hashes(texts: list[bytes], between: np.ndarray = SPACE, beginning: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order; the text of each; its first byte and the byte after its last, in the texts joined by one space.

    ``between`` marks the bytes that part words. With ``beginning``, only so many bytes of each word are hashed.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    space = between[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[:-1], out=sums[1:])
    upto = np.minimum(starts + beginning, ends) if beginning else ends
    hashes = mix((sums[upto] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(ends_of_texts, starts, side="right"), starts, ends


def gram_hashes(text: bytes, q: int) -> np.ndarray:
    """Hash of the ``q`` bytes from each position, as far as there are that many."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < q:
        return np.zeros(0, dtype=np.uint64)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[:-1], out=sums[1:])
    return mix((sums[q:] - sums[:-q]) * down[: len(data) - q + 1])


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, one text after another, and each text's count.

    A text with fewer words than a shingle has is one shingle; a text without words has none.
    """
    hashes, owner, _, _ = word_hashes(texts)
    n_words = np.bincount(owner, minlength=len(texts))
    # Short texts get a start of their own: their single shingle takes only the words they have.
    n_shingles = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    first_word = np.cumsum(n_words) - n_words
    text = np.repeat(np.arange(len(texts)), n_shingles)
    start = first_word[text] + np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    last = (first_word + n_words)[text]
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    shingles = np.zeros(len(start), dtype=np.uint64)
    for k in range(words):
        shingles = mix(shingles * np.uint64(3) + np.where(start + k < last, padded[start + k], np.uint64(k + 1)))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.bincount(text[new], minlength=len(texts))
