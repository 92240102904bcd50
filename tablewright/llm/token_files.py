"""Token ids of a corpus as packed files, with compressed document boundaries.

The files are Parquet, so Spark can write them to any store and a task that is
run again leaves no half-written file. Each row is a block: the ids of
consecutive documents in one little-endian array, and where each document ends
as an Elias-Fano sequence. For ``n`` documents and ``m`` ids that takes about
``n * (2 + log2(m / n))`` bits instead of 64 bits each, and ``select`` finds a
single boundary without unpacking the others.

Blocks follow each other in ascending document id (null first); rows that share
an id are in text order. A document lies whole in one block, however long. Null
texts are empty and hold only the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids after which a block is closed.
BLOCK_IDS = 1 << 21

#: Words whose ids a worker remembers, and the longest such word.
_KNOWN_WORDS, _KNOWN_LENGTH = 1_000_000, 40

BLOCK_SCHEMA = """part int, block int, n_tokens long, n_docs int, id_bytes int,
    doc_ids array<long>, low_bits int, lows binary, highs binary, ids binary"""


def elias_fano(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Encode an ascending sequence of non-negative integers.

    Returns the number of low bits kept as they are, those bits packed, and the
    high parts in unary: value ``i`` sets bit ``high + i``.
    """
    n = len(values)
    if not n:
        return 0, b"", b""
    values = values.astype(np.uint64)
    low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if int(values[-1]) >= n else 0
    places = np.arange(low_bits, dtype=np.uint64)
    lows = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    highs = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    highs[ones] = 1
    return low_bits, lows.tobytes(), np.packbits(highs, bitorder="little").tobytes()


class EliasFano:
    """Reads one encoded sequence; ``select(i)`` gives value ``i``."""

    _STEP = 64

    def __init__(self, n: int, low_bits: int, lows: bytes, highs: bytes) -> None:
        self.n, self.low_bits = n, low_bits
        self._lows = np.frombuffer(lows, dtype=np.uint8)
        self._highs = np.frombuffer(highs, dtype=np.uint8)
        # Ones before each step of the high part: one number for 512 bits.
        counts = np.bitwise_count(self._highs)
        self._ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(counts, np.arange(0, len(counts), self._STEP), dtype=np.int64))]) if len(counts) else np.zeros(1, dtype=np.int64)

    def select(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        step = int(np.searchsorted(self._ranks, i, side="right")) - 1
        first = step * self._STEP
        bits = np.unpackbits(self._highs[first : first + self._STEP], bitorder="little")
        one = first * 8 + int(np.flatnonzero(bits)[i - int(self._ranks[step])])
        return ((one - i) << self.low_bits) | self._low(i)

    def _low(self, i: int) -> int:
        if not self.low_bits:
            return 0
        start = i * self.low_bits
        part = self._lows[start // 8 : (start + self.low_bits + 7) // 8]
        return (int.from_bytes(part.tobytes(), "little") >> (start % 8)) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """The whole sequence, unpacked at once."""
        ones = np.flatnonzero(np.unpackbits(self._highs, bitorder="little"))[: self.n]
        values = (ones - np.arange(self.n)) << self.low_bits
        if self.low_bits:
            bits = np.unpackbits(self._lows, bitorder="little")[: self.n * self.low_bits]
            values |= bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return values


class _WordEncoder:
    """Encodes texts word by word, remembering the words it has met.

    Holds for tokenizers that drop case and white space and never join letters
    to the punctuation after them, which ``words_stand_alone`` tests; others
    encode each text at once.
    """

    #: Stands between words that are encoded together; words that hold it are encoded alone.
    _MARK = b"\x01"
    _CLOSING = b".,;:!?%*&#$|"
    #: Begins the special tokens, which are looked for before letters are lowered; texts that hold it are encoded at once.
    _SPECIAL = b"<|"

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = self._ids(self._MARK.decode())
        self.by_word = words_stand_alone(self.tokenizer) and len(self.mark) == 1
        self.known: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.type)

    def _learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(self._CLOSING)
            if len(stem) < len(word) and stem[-1:].isalpha():
                parts[word] = stem, word[len(stem) :]
        new = list((words - parts.keys()).union(*parts.values()).difference(self.known))
        plain = [w for w in new if self._MARK not in w]
        ids = self._ids((b" " + self._MARK + b" ").join(plain).decode())
        marks = np.flatnonzero(ids == self.mark[0]) * self.type.itemsize
        starts, ends = [0, *(marks + self.type.itemsize).tolist()], [*marks.tolist(), ids.nbytes]
        packed = ids.tobytes()
        self.known.update(zip(plain, [packed[a:b] for a, b in zip(starts, ends)]))
        for word in new:
            if self._MARK in word:
                self.known[word] = self._ids(word.decode()).tobytes()
        for word, (stem, closing) in parts.items():
            self.known[word] = self.known[stem] + self.known[closing]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text."""
        if not self.by_word:
            return [self._ids(t.decode()).tobytes() for t in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known = {b"": b""}
        split = [[] if self._SPECIAL in t else t.lower().replace(b"\n", b" ").split(b" ") for t in texts]
        new = set().union(*split).difference(self.known)
        self._learn(new)
        packed = [b"".join(map(self.known.__getitem__, words)) if words else self._ids(t.decode()).tobytes() for t, words in zip(texts, split)]
        for word in new:
            if len(word) > _KNOWN_LENGTH:
                del self.known[word]
        return packed


def words_stand_alone(tokenizer) -> bool:
    """Whether lower-cased words, and the punctuation that closes them, can be encoded one by one."""
    words = "It 's a TEST , \n isn't it ? 12 ab %%% c d . Don't"
    text = words.replace(" ,", ",").replace(" ?", "?").replace(" %", "%").replace(" .", ".").replace(" '", "'")
    whole, *parts = [tokenizer.encode(t, add_special_tokens=False).ids for t in (text, *words.lower().split())]
    return whole == [i for part in parts for i in part]


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, once per worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _encoder(path: str) -> _WordEncoder:
    return _WordEncoder(path)


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path)
    end = np.array([end_id], dtype=encoder.type).tobytes()
    part, block = TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    held: list[bytes] = []
    size = 0

    def close() -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in held]) // encoder.type.itemsize
        low_bits, lows, highs = elias_fano(ends)
        row = (part, block, int(ends[-1]), len(held), encoder.type.itemsize, doc_ids, low_bits, lows, highs, b"".join(held))
        return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, schema)], schema=schema)

    for batch in batches:
        for at in range(0, len(batch), 256):
            piece = batch.slice(at, 256)
            texts = piece["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            for doc_id, packed in zip(piece["doc_id"].to_pylist(), encoder.encode(texts)):
                doc_ids.append(doc_id)
                held.append(packed + end)
                size += len(held[-1])
                if size >= BLOCK_IDS * encoder.type.itemsize:
                    yield close()
                    doc_ids, held, size, block = [], [], 0, block + 1
    if held:
        yield close()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of all documents and write the blocks to the new folder ``path``.

    ``tokenizer`` is the file of a tokenizer that every machine has. Documents
    are dealt out by ranges of their id, so that files are written in parallel.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(lambda batches: _blocks(batches, tokenizer, end_id, schema), BLOCK_SCHEMA)
    # The ids hardly compress, so pages are stored as they are.
    blocks.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano(row["n_docs"], row["low_bits"], row["lows"], row["highs"]).all()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}")
            crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["block_start"], pa.int64()),
                    "n_tokens": pa.array(ends - starts, pa.int64()),
                    "ids_crc32": pa.array(crcs, pa.int64()),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the whole id array, read from the files.

    Returns ``doc_id, start, n_tokens, ids_crc32`` (of its ids as little-endian
    32-bit integers).
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written part is summed in a single window, then the blocks within each part.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("part", "block", "n_tokens")
        .withColumn("start_in_part", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(parts, "part")
        .select("part", "block", (F.col("part_start") + F.col("start_in_part")).alias("block_start"))
    )
    # A block stands for two million ids, so the starts of 100 TB of text are about 200 MB; Spark
    # broadcasts them only below its threshold.
    return blocks.join(starts, ["part", "block"]).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
