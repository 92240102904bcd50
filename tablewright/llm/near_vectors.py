"""Near-duplicate embeddings by NN-descent.

Every vector keeps two lists of its nearest neighbours found so far, one within
its component and one outside it. The first lists come from blocks of vectors
that fall on the same side of some random planes. Each round then compares the
neighbours of every vector with each other, since a neighbour's neighbour is
likely near as well, and keeps the best. Blocks of new random planes lead out of
places where no neighbour knows better.

Links join vectors into components, and what a component holds leaves the outer
lists of its members. So a dense group can't crowd out a link to another one.
A list that holds nothing but links is saturated and grows.

Rounds go on until one joins hardly any components and an audit passes: it looks
up one vector of each of many components among all vectors, so a large group
counts no more than a pair. Where that would need most of the vectors, or the
rounds run out, the audit looks up all of them. Links that an audit finds are
added, and the result says which share the rounds had found without it. A last
pass counts each vector's links within its component, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.llm.arrow_groups import whole_groups
from tablewright.llm.components import connected_components
from tablewright.plans.workspace import Scratch, materialize

#: Vectors that are compared with each other in one go.
BLOCK = 512
#: A saturated list grows to this many times its usual length.
GROWTH = 4
#: Vectors that are looked up among all others in one pass, and those they meet at a time.
ASKED, MET = 16_384, 512
FOUND_SCHEMA = "node long, other long, cosine double"


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All components of the batch's vectors, each vector scaled to length 1, and where each vector starts."""
    values = batch["embedding"].flatten().to_numpy().astype(np.float64)
    ends = np.cumsum(pc.list_value_length(batch["embedding"]).to_numpy())
    starts = np.concatenate([[0], ends])
    size = np.diff(starts)
    # Scaled by the largest component first, so that squares stay finite.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts[:-1]), size)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts[:-1])), size)
    return values, starts


def _nearest_batches(batches: Iterator[pa.RecordBatch], keys: list[str], threshold: float, neighbours: int) -> Iterator[pa.RecordBatch]:
    """What each vector finds in its group that is better than the last of its lists, within its component and outside it."""
    for batch, edges in whole_groups(batches, keys):
        values, starts = _units(batch)
        nodes, component, inner, outer = (batch[c].to_numpy() for c in ("node", "component", "inner", "outer"))
        found = []
        for a, b in zip(edges, edges[1:] if edges[-1] == len(batch) else [*edges[1:], len(batch)]):
            if b - a < 2:
                continue
            unit = values[starts[a] : starts[b]].reshape(b - a, -1)
            cosine = unit @ unit.T
            np.fill_diagonal(cosine, -2)
            k = min(neighbours, b - a - 1)
            within = component[a:b, None] == component[a:b]
            for least, left_out in ((inner, ~within), (outer, within)):
                near = np.where(left_out, -2, cosine)
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                row, place = np.nonzero(np.take_along_axis(near, best, axis=1) > least[a:b, None])
                found.append((nodes[a + row], nodes[a + best[row, place]], near[row, best[row, place]]))
            # One shared partner ties a dense group together, whatever the lists hold.
            linked = near >= threshold
            row = np.flatnonzero(linked.any(axis=1))
            other = linked[row].argmax(axis=1)
            found.append((nodes[a + row], nodes[a + other], cosine[row, other]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "cosine"])


def _search(rows: DataFrame, keys: list[str], threshold: float, neighbours: int) -> DataFrame:
    """Compare the rows that share ``keys``, in blocks of a bounded size."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    block = F.pmod(F.xxhash64("node", *keys), F.ceil(F.col("size") / BLOCK)).cast("int")
    groups = [*keys, "block"]
    found = (
        rows.join(sizes, keys)
        .withColumn("block", block)
        .select(*groups, "node", "component", "inner", "outer", "embedding")
        .repartition(*groups)
        .sortWithinPartitions(*groups)
        .mapInArrow(lambda batches: _nearest_batches(batches, groups, threshold, neighbours), FOUND_SCHEMA)
    )
    return found.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))


def _sides(batches: Iterator[pa.RecordBatch], planes: int, seeds: list[int]) -> Iterator[pa.RecordBatch]:
    """For each vector, on which side of ``planes`` random planes it lies, for the planes of each seed."""
    drawn: dict[int, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        values, starts = _units(batch)
        size = np.diff(starts)
        sides = np.zeros((len(batch), len(seeds)), dtype=np.int64)
        for n in np.unique(size).tolist():
            normal = drawn.setdefault(n, np.stack([np.random.default_rng([n, s]).normal(size=(n, planes)) for s in seeds], axis=1))
            rows = np.flatnonzero(size == n)
            unit = values[starts[rows][:, None] + np.arange(n)]
            side = np.tensordot(unit, normal, 1) > 0
            # Vectors of other lengths never share a group.
            sides[rows] = (side << np.arange(planes)).sum(axis=2) + (n << 32)
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(list(sides), pa.list_(pa.int64()))], names=["node", "sides"])


def _between_batches(batches: Iterator[pa.RecordBatch], asked: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs of components that a link joins between an asked vector, whose component is ``a``, and any other."""
    tables = {}
    sizes = pc.list_value_length(asked["embedding"])
    for n in pc.unique(sizes).to_pylist():
        rows = asked.filter(pc.equal(sizes, n)).combine_chunks().to_batches()[0]
        tables[n] = _units(rows)[0].reshape(-1, n).T, rows["component"].to_numpy()
    for batch in batches:
        if not len(batch):
            continue
        values, starts = _units(batch)
        size, components = np.diff(starts), batch["component"].to_numpy()
        found = [np.zeros((0, 2), dtype=np.int64)]
        for n, (unit, own) in tables.items():
            rows = np.flatnonzero(size == n)
            for met in np.split(rows, range(MET, len(rows), MET)):
                linked = values[starts[met][:, None] + np.arange(n)] @ unit >= threshold
                linked &= components[met][:, None] != own
                row, place = np.nonzero(linked)
                found.append(np.unique(np.stack([own[place], components[met[row]]], axis=1), axis=0))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _links_between(placed: DataFrame, asked: DataFrame, number: int, threshold: float, scratch: Scratch) -> DataFrame:
    """``a, b``: components joined by a link of the ``number`` vectors in ``asked``, each looked up among all in ``placed``."""
    rows = placed.select("component", "embedding")
    passes = math.ceil(number / ASKED)
    found = None
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("node"), F.lit(passes)) == i).select("component", "embedding").toArrow()
        if len(part):
            pairs = scratch.store(rows.mapInArrow(partial(_between_batches, asked=part, threshold=threshold), "a long, b long").distinct())
            found = pairs if found is None else found.unionByName(pairs)
    return placed.sparkSession.createDataFrame([], "a long, b long") if found is None else found.distinct()


def _count_batches(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Rows that each vector links to in its group; in groups of two blocks, only those of the other block."""
    for batch, edges in whole_groups(batches, ["component", "low", "high"]):
        values, starts = _units(batch)
        nodes, copies, block = (batch[c].to_numpy() for c in ("node", "copies", "block"))
        across = batch["low"].to_numpy() != batch["high"].to_numpy()
        links = np.zeros(len(batch), dtype=np.int64)
        for a, b in zip(edges, edges[1:] if edges[-1] == len(batch) else [*edges[1:], len(batch)]):
            unit = values[starts[a] : starts[b]].reshape(b - a, -1)
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if across[a]:
                linked &= block[a:b, None] != block[a:b]
            links[a:b] = linked @ copies[a:b]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)], names=["node", "links"])


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: rows that each vector links to within its component, copies of itself aside."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    groups = ["component", "low", "high"]
    return (
        members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("beside", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("component", F.least("block", "beside").alias("low"), F.greatest("block", "beside").alias("high"), "block", "node", "copies", "embedding")
        .repartition(*groups)
        .sortWithinPartitions(*groups)
        .mapInArrow(lambda batches: _count_batches(batches, threshold), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, neighbours: int = 6, recall: float = 0.999, max_rounds: int = 8
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``threshold``.

    Reads ``vec_id`` and ``embedding``. Returns for every row ``vec_id, n_links``
    (other rows it links to), ``component_id`` (smallest id that links lead to),
    ``kept`` (whether that is the row's own id) and ``descent_recall``, the same
    in all rows: of the linked components audited last, the share to which the
    audit had nothing to add.

    Vectors that are null, empty or zero, or hold a null or a component that is
    not finite, link with nothing, nor do vectors of different lengths. Equal
    vectors link. Rows without an id take part; their id is never a component's.
    """
    spark = vectors.sparkSession
    with Scratch(spark, "near_vectors") as scratch:
        rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
        copies = rows.where(usable("embedding")).groupBy("embedding")
        classes = copies.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        classes = scratch.store(classes.withColumn("node", F.monotonically_increasing_id()))
        vector_of = classes.select("node", "embedding")
        number = classes.count()
        planes = max(0, math.ceil(math.log2(max(1, number) * 2 / BLOCK)))
        # More planes part more linked vectors; with so many sets, about one set in each round keeps them together.
        sets = math.ceil((1 - math.acos(threshold) / math.pi) ** -planes)

        def same_side(state: DataFrame, seeds: list[int]) -> DataFrame:
            sides = vector_of.mapInArrow(lambda batches: _sides(batches, planes, seeds), "node long, sides array<long>")
            drawn = sides.select("node", F.posexplode("sides").alias("drawn", "side"))
            return _search(drawn.join(state, "node"), ["drawn", "side"], threshold, neighbours)

        def place(links: DataFrame) -> tuple[DataFrame, DataFrame]:
            components = connected_components(links, scratch)
            joined = classes.join(components, "node", "left")
            return components, scratch.store(joined.withColumn("component", F.coalesce("component", "node")))

        fresh = {"component": F.col("node"), "inner": F.lit(-2.0), "outer": F.lit(-2.0)}
        found = scratch.store(same_side(vector_of.withColumns(fresh), list(range(sets))))
        links = spark.createDataFrame([], "a long, b long")
        lists = None
        apart = None
        for turn in range(max_rounds + 1):
            now = found.where(F.col("cosine") >= threshold).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            links = scratch.store(now.unionByName(links).distinct())
            components, placed = place(links)
            joined = components.select("component").distinct().count()
            before, apart = apart, number - components.count() + joined
            if turn == max_rounds or (turn and before - apart <= (1 - recall) * joined):
                # So many components hold enough linked ones to tell a share of ``recall``.
                audited = math.ceil(3 / max(1 - recall, 1e-9) * apart / max(1, joined))
                whole = turn == max_rounds or 2 * audited >= number
                missed, share = _audit(placed, number if whole else audited, number, threshold, scratch)
                if whole or share >= recall:
                    if not missed.isEmpty():
                        components, placed = place(links.unionByName(missed))
                    break
                links = links.unionByName(missed)
            lists = scratch.store(_merge(found, lists, placed, neighbours, threshold))
            state = lists.groupBy("node").agg(*[_to_beat(w, neighbours, threshold).alias(k) for k, w in (("inner", F.col("within")), ("outer", ~F.col("within")))])
            state = placed.select("node", "component", "embedding").join(state, "node", "left").withColumns({k: F.coalesce(k, fresh[k]) for k in ("inner", "outer")})
            near = lists.select(F.col("node").alias("centre"), F.col("other").alias("node"))
            near = near.unionByName(near.select(F.col("node").alias("centre"), F.col("centre").alias("node")))
            near = near.unionByName(placed.select(F.col("node").alias("centre"), "node")).distinct()
            around = _search(near.join(state, "node"), ["centre"], threshold, neighbours)
            found = scratch.store(around.unionByName(same_side(state, list(range(sets * (turn + 1), sets * (turn + 2))))))

        sizes = components.groupBy("component").agg(F.count("*").alias("members"))
        members = classes.join(components.join(sizes, "component"), "node")
        linked = _count_links(members, threshold)
        smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
        known = placed.join(smallest, "component").join(linked, "node", "left")
        known = known.select("embedding", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        result = rows.join(known, "embedding", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        result = result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        return materialize(result.withColumn("descent_recall", F.lit(share)), name="near_vectors")


def _merge(found: DataFrame, lists: DataFrame | None, placed: DataFrame, neighbours: int, threshold: float) -> DataFrame:
    """The best of old and new neighbours of each vector: ``neighbours`` of them ``within`` its component, more if all are links, and outside it."""
    every = found if lists is None else found.unionByName(lists.select("node", "other", "cosine"))
    every = every.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    own = placed.select("node", F.col("component").alias("own"))
    others = placed.select(F.col("node").alias("other"), F.col("component").alias("its"))
    every = every.join(own, "node").join(others, "other").select("node", "other", "cosine", (F.col("own") == F.col("its")).alias("within"))
    place = F.row_number().over(Window.partitionBy("node", "within").orderBy(F.desc("cosine"), "other"))
    room = F.when(F.col("cosine") >= threshold, GROWTH * neighbours).otherwise(neighbours)
    return every.withColumn("place", place).where(F.col("place") <= room).drop("place")


def _to_beat(listed: Column, neighbours: int, threshold: float) -> Column:
    """The cosine above which a new neighbour enters a list; null if any does. A saturated list takes further links until it has grown."""
    length, last = F.count_if(listed), F.min(F.when(listed, F.col("cosine")))
    return F.when(length >= GROWTH * neighbours, last).when(length >= neighbours, F.least(last, F.lit(threshold)))


def _audit(placed: DataFrame, audited: int, number: int, threshold: float, scratch: Scratch) -> tuple[DataFrame, float]:
    """Links that audited vectors have to other components, and the share of linked components without any.

    One vector of each of ``audited`` components is looked up, or every vector if that is their ``number``."""
    picked = F.min_by(F.struct("node", "embedding"), F.xxhash64("node", F.lit(1))).alias("picked")
    components = placed.groupBy("component").agg(picked, F.count("*").alias("members"))
    asked = placed
    if audited < number:
        components = scratch.store(components.orderBy(F.xxhash64("component"), "component").limit(audited))
        asked = components.select("component", "picked.*")
    missed = scratch.store(_links_between(placed, asked, audited, threshold, scratch))
    short = missed.select(F.col("a").alias("component")).distinct()
    linked = components.where("members > 1").select("component").unionByName(short).distinct().count()
    return missed, 1.0 - short.count() / max(1, linked)
