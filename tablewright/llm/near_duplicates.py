"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least ``threshold``. The steps:

1. Each text becomes a set of shingle hashes, a signature of min-hashes and the
   keys of the signature's bands. Documents with the same set are one class
   from here on, so exact copies cost nothing further.
2. Classes that share a band key are compared within its bucket, signature
   batch by signature batch. A pair is given up as soon as the posterior
   probability that it reaches the threshold is below ``miss``.
3. In a first pass each bucket offers only enough pairs to hold together what
   looks alike. They are verified on the full sets, and what they link becomes
   one component. The second pass finds every class that may still link to
   another component. Classes that look alike lie together in shelves of a bounded
   size, and a class visits whole shelves: its full set is tested there against all that
   belong to other components. So neither thousands of copies nor thousands of texts
   just below the threshold become a row for each pair, yet no link between components is skipped.

Large buckets are cut into blocks of a bounded size; the first pass compares
within blocks, the second also every block with every other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.shingles import mix, shingle_sets, text_slices
from tablewright.plans.workspace import Scratch, materialize

#: 48 bands of 5 min-hashes: a pair at 0.75 shares no band with a probability of 2e-6.
BANDS, ROWS = 48, 5
#: Signature positions compared before the next decision to go on.
BATCH = 48
#: Classes of a bucket that are compared in one block.
BLOCK = 512
#: Classes whose full sets are held together, and the classes that visit them in one task.
SHELF, VISITORS = 256, 256
#: Bits of one of Spark's bitmaps.
MAP_BITS = 32768

_RANDOM = np.random.default_rng(75_025)
_FLIPS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)

FINGERPRINT_SCHEMA = "doc_id long, locator long, n_shingles long, set_hash binary, bands array<long>, signature binary"


def _fingerprints(shingles: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Set hashes, band keys and signatures of non-empty sets that follow each other."""
    starts = np.cumsum(counts) - counts
    sums = [np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts) for salt in (0x5BD1E995, 0xC2B2AE3D27D4EB4F)]
    hashes = np.stack(sums, axis=1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((BANDS * ROWS, len(counts)), dtype=np.uint32)
    for k in range(BANDS * ROWS):
        np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], starts, out=minima[k])
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], (BANDS, len(counts)))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(3) + minima[row::ROWS])
    return [h.tobytes() for h in hashes], keys.T.astype(np.int64), minima.T.astype(np.uint8)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch["text"]):
            shingles, counts = shingle_sets(texts, words)
            full = counts > 0
            set_hash: list[bytes | None] = [None] * len(texts)
            bands: list[np.ndarray | None] = [None] * len(texts)
            signature: list[bytes | None] = [None] * len(texts)
            if full.any():
                for i, h, b, s in zip(np.flatnonzero(full), *_fingerprints(shingles, counts[full])):
                    set_hash[i], bands[i], signature[i] = h, b, s.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, len(texts)),
                    batch["locator"].slice(first, len(texts)),
                    pa.array(counts, pa.int64()),
                    pa.array(set_hash, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signature, pa.binary()),
                ],
                names=["doc_id", "locator", "n_shingles", "set_hash", "bands", "signature"],
            )


def _locator() -> Column:
    """Finds a class's text again, also where ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


@cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """Fewest agreeing bytes, after each batch, with which a pair may still reach the threshold.

    Signature bytes agree with probability ``s + (1 - s) / 256`` at similarity
    ``s``. With a flat prior on ``s``, a pair is given up once the posterior
    probability of ``s >= threshold`` falls below ``miss``.
    """
    s = (np.arange(4000) + 0.5) / 4000
    agree = s + (1 - s) / 256
    limits = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(agree) + (n - m) * np.log1p(-agree)
            posterior = np.exp(log - log.max())
            if posterior[s >= threshold].sum() >= miss * posterior.sum():
                limits.append(m)
                break
    return tuple(limits)


def _alike(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, limits: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs stay in after all batches, and their agreeing bytes."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), dtype=np.int32)
    for k, limit in enumerate(limits):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches += (signatures[a[alive], part] == signatures[b[alive], part]).sum(axis=1, dtype=np.int32)
        stay = matches >= limit
        alive, matches = alive[stay], matches[stay]
    return alive, matches


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indices of the pairs, taken in order, that join what earlier ones had not joined."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        if (x := root(x)) != (y := root(y)):
            parent[x] = y
            kept.append(i)
    return np.array(kept, dtype=np.int64)


def _compare_batches(
    batches: Iterator[pa.RecordBatch], threshold: float, miss: float, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """What may still be linked in each group of rows with the same ``key, low, high``, which follow each other.

    If ``low < high`` the group holds two blocks, and only pairs across them count."""
    limits = least_matches(threshold, miss)
    columns = ("key", "low", "high", "block", "node", "n_shingles", "component", "members", "shelf")
    held: dict[str, np.ndarray] | None = None

    def compare(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        group = np.flatnonzero(_changes(rows)).tolist() + [len(rows["key"])]
        lefts, rights, size = [], [], 0
        for start, end in zip(group, group[1:]):
            a, b = _triangle(end - start)
            lefts.append(a + start)
            rights.append(b + start)
            size += len(a)
            if size > 200_000 or end == group[-1]:
                a, b, matches = likely(rows, np.concatenate(lefts), np.concatenate(rights))
                yield span(rows, a, b, matches) if spanning else visits(rows, a, b)
                lefts, rights, size = [], [], 0

    def likely(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = rows["n_shingles"]
        able = np.minimum(n[a], n[b]) >= threshold * np.maximum(n[a], n[b]) - 1e-9
        able &= (rows["low"][a] == rows["high"][a]) | (rows["block"][a] != rows["block"][b])
        able &= rows["component"][a] != rows["component"][b]
        a, b = a[able], b[able]
        alive, matches = _alike(rows["signature"], a, b, limits)
        return a[alive], b[alive], matches

    def span(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, matches: np.ndarray) -> pa.RecordBatch:
        a, b = rows["node"][a], rows["node"][b]
        order = np.lexsort((np.maximum(a, b), np.minimum(a, b), -matches))
        order = order[_forest(a[order], b[order])]
        return _unique_rows(a=np.minimum(a, b)[order], b=np.maximum(a, b)[order])

    def visits(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        # The class of the smaller component visits the shelf of the other; of equal ones always the same shelf is visited.
        sizes, shelves = rows["members"], rows["shelf"]
        swap = (sizes[a] > sizes[b]) | ((sizes[a] == sizes[b]) & (shelves[a] > shelves[b]))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        return _unique_rows(node=rows["node"][a], shelf=shelves[b])

    for batch in batches:
        if not len(batch):
            continue
        rows = {c: batch[c].to_numpy(zero_copy_only=False) for c in columns}
        rows["signature"] = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(len(batch), -1)
        if held is not None:
            rows = {c: np.concatenate([held[c], rows[c]]) for c in rows}
        last = int(np.flatnonzero(_changes(rows))[-1])
        held = {c: v[last:] for c, v in rows.items()}
        if last:
            yield from compare({c: v[:last] for c, v in rows.items()})
    if held is not None:
        yield from compare(held)


def _unique_rows(**columns: np.ndarray) -> pa.RecordBatch:
    rows = np.unique(np.stack(list(columns.values()), axis=1).astype(np.int64), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names=list(columns))


def _changes(rows: dict[str, np.ndarray]) -> np.ndarray:
    new = np.ones(len(rows["key"]), dtype=bool)
    new[1:] = np.any([rows[c][1:] != rows[c][:-1] for c in ("key", "low", "high")], axis=0)
    return new


@lru_cache(maxsize=16)
def _triangle(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def _compare(members: DataFrame, threshold: float, miss: float, spanning: bool) -> DataFrame:
    """What may be linked among the classes of each bucket.

    ``members`` has a row for each class of each bucket, with the bucket's
    ``size`` and the class's ``component``, the component's number of
    ``members`` and the class's ``shelf``. Returns pairs ``a < b`` that span what
    looks alike, or each ``shelf`` that a ``node`` must still be tested against."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = members.withColumn("block", F.pmod(F.xxhash64("node", "key"), blocks).cast("int"))
    if spanning:
        members = members.withColumns({"low": F.col("block"), "high": F.col("block")})
    else:
        # A member goes to every pair of blocks that its own is part of.
        members = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    group = ["key", "low", "high"]
    columns = [*group, "block", "node", "n_shingles", "component", "members", "shelf", "signature"]
    return (
        members.select(*columns)
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(
            lambda batches: _compare_batches(batches, threshold, miss, spanning),
            "a long, b long" if spanning else "node long, shelf long",
        )
        .distinct()
    )


def _confirm_batches(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        lefts, rights = batch["text_a"], batch["text_b"]
        for i in range(len(batch)):
            shingles, counts = shingle_sets([x.encode("utf-8", "surrogatepass") for x in (lefts[i].as_py(), rights[i].as_py())], words)
            union = len(np.unique(shingles))
            if 100 * (len(shingles) - union) >= percent * union:
                kept.append(i)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(lambda batches: _confirm_batches(batches, percent, words), "a long, b long")


def _visit_batches(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    """Test visitors against the shelf whose rows come before theirs; one link to each component in which a visitor has any."""
    shelf: tuple[int, int] | None = None
    hosts: list[tuple[int, int]] = []
    sets: list[np.ndarray] = []
    for batch in batches:
        found: list[tuple[int, int]] = []
        places = list(zip(batch["shelf"].to_pylist(), batch["turn"].to_pylist()))
        visiting, names, components = (batch[c].to_pylist() for c in ("visiting", "node", "component"))
        for first, texts in text_slices(batch["text"]):
            shingles, counts = shingle_sets(texts, words)
            for i, own in enumerate(np.split(shingles, np.cumsum(counts)[:-1]), start=first):
                if places[i] != shelf:
                    shelf, hosts, sets = places[i], [], []
                if not visiting[i]:
                    hosts.append((components[i], names[i]))
                    sets.append(own)
                    continue
                sizes = np.array([len(x) for x in sets])
                there = np.concatenate(sets)
                same = own[np.minimum(np.searchsorted(own, there), len(own) - 1)] == there
                shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
                linked = np.flatnonzero(100 * shared >= percent * (sizes + len(own) - shared))
                others = {component: node for component, node in (hosts[k] for k in linked) if component != components[i]}
                found += [(names[i], node) for node in others.values()]
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _visit(visits: DataFrame, groups: DataFrame, docs: DataFrame, percent: int, words: int, scratch: Scratch) -> DataFrame:
    """Links between the visiting classes and the members of the shelves they visit.

    A shelf with many visitors is held in several tasks, each with its turn of them."""
    turns = visits.groupBy("shelf").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("turns"))
    turn = F.pmod(F.xxhash64("node"), "turns").cast("int").alias("turn")
    rows = visits.join(turns, "shelf").join(groups.select("node", "component"), "node").select("node", "component", "shelf", turn, F.lit(True).alias("visiting"))
    each = F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn")
    hosts = groups.join(turns, "shelf").select("node", "component", "shelf", each, F.lit(False).alias("visiting"))
    rows = rows.unionByName(hosts)
    return (
        rows.join(_texts(docs, groups, rows.select("node").distinct(), scratch), "node")
        .repartition("shelf", "turn")
        .sortWithinPartitions("shelf", "turn", "visiting", "node")
        .mapInArrow(lambda batches: _visit_batches(batches, percent, words), "a long, b long")
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One document of each group of ``near_duplicates``, with all columns.

    Of repeated rows one stays. Texts without a word are in no group and all stay."""
    kept = near_duplicates(docs, words, percent, with_locator=True).where("kept").groupBy("locator")
    kept = materialize(kept.agg(F.count("*").alias("rows"), F.max("n_shingles").alias("n_shingles")), name="kept_documents")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("locator"))
    repeated = (F.col("rows") > 1) & (F.col("n_shingles") > 0)
    once = rows.join(kept.where(~repeated), "locator", "left_semi").select("doc.*")
    several = rows.join(kept.where(repeated), "locator", "left_semi").groupBy("locator").agg(F.first("doc").alias("doc"))
    return once.unionByName(several.select("doc.*"))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, miss: float = 1e-5, with_locator: bool = False
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Reads ``doc_id`` and ``text``. Returns for every row ``doc_id, n_shingles,
    component_id`` (smallest id that links lead to) and ``kept`` (whether that
    is the row's own id).

    A text with fewer than ``words`` words is a single shingle. Null and empty
    texts, and texts of white space, have no shingle and link with nothing.
    Rows without an id take part, but their id is never a component's; a group
    of such rows alone has a null component and keeps all. Repeated rows are
    copies of each other with one id, and are kept or dropped together.
    ``with_locator`` adds a hash of each row's id and text.
    """
    threshold = percent / 100
    with Scratch(docs.sparkSession, "near_duplicates") as scratch:
        narrow = docs.select(F.col("doc_id").cast("long"), "text", _locator().alias("locator"))
        prints = scratch.store(narrow.mapInArrow(lambda batches: _fingerprint_batches(batches, words), FINGERPRINT_SCHEMA))
        alike = prints.where("n_shingles > 0").groupBy("set_hash").agg(
            F.min("doc_id").alias("first_id"),
            F.min("locator").alias("locator"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        )
        classes = scratch.store(alike.withColumn("node", F.monotonically_increasing_id()))
        members = classes.select("node", F.explode("bands").alias("key"))
        sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        members = members.join(sizes, "key").join(classes.select("node", "n_shingles", "signature"), "node")
        members = scratch.store(members)

        # First pass: every class is a component of its own.
        alone = {"component": F.col("node"), "members": F.lit(1), "shelf": F.lit(0)}
        pairs = scratch.store(_compare(members.withColumns(alone), threshold, miss, spanning=True))
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        links = scratch.store(_confirm(pairs, _texts(narrow, classes, ends, scratch), percent, words))
        components = connected_components(links, scratch)

        # Second pass: what remains between components.
        counts = components.groupBy("component").agg(F.count("*").alias("members"))
        placed = components.join(counts, "component")
        placed = classes.select("node").join(placed, "node", "left").select("node", *[F.coalesce(c, alone[c]).alias(c) for c in ("component", "members")])
        members = members.join(placed, "node")
        unsettled = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
        members = scratch.store(members.join(unsettled.where("least != most").select("key"), "key", "left_semi"))
        # Classes of one large bucket look alike and share shelves.
        homes = scratch.store(members.groupBy("node").agg(F.max_by("key", "size").alias("home")))
        shelves = homes.groupBy("home").agg(F.ceil(F.count("*") / SHELF).alias("shelves"))
        shelf = F.xxhash64("home", F.pmod(F.xxhash64("node"), "shelves")).alias("shelf")
        shelves = homes.join(shelves, "home").select("node", shelf)
        groups = scratch.store(classes.select("node", "locator").join(placed, "node").join(shelves, "node"))
        visits = scratch.store(_compare(members.join(shelves, "node"), threshold, miss, spanning=False))
        more = scratch.store(_visit(visits, groups, narrow, percent, words, scratch))
        if not more.isEmpty():
            components = connected_components(links.unionByName(more), scratch)

        groups = classes.select("node", "set_hash", "first_id").join(components, "node", "left")
        groups = groups.withColumn("component", F.coalesce("component", "node"))
        smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
        found = scratch.store(groups.join(smallest, "component").select("set_hash", "component_id"))
        result = prints.select("doc_id", "n_shingles", "set_hash", *["locator"] * with_locator).join(found, "set_hash", "left")
        result = result.withColumn(
            "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        )
        kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return materialize(result.select("doc_id", "n_shingles", "component_id", kept, *["locator"] * with_locator), name="near_duplicates")


def _texts(docs: DataFrame, classes: DataFrame, nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """One text for each class in ``nodes``, as ``node, text``."""
    wanted = scratch.store(classes.select("node", "locator").join(nodes, "node", "left_semi"))
    return _likely_among(docs.select("locator", "text"), wanted).join(wanted, "locator").select("node", "text")


def _likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose ``locator`` is in ``wanted``, and few others.

    Few texts are wanted, but a join would move all of them. So each task first looks
    them up in a bitmap with 16 bits for each wanted one, or 32 MB if that is less."""
    parts = min(wanted.count() // (MAP_BITS // 16) + 1, 8192)
    part = F.pmod("locator", F.lit(parts)).alias("part")
    bit = F.pmod(F.xxhash64("locator"), F.lit(MAP_BITS))
    maps = wanted.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("map"))
    byte = F.conv(F.hex(F.substring("map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("part", part).join(F.broadcast(maps), "part").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(*docs.columns)
