"""Finding near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction, at the
median; vectors close to a split go to both sides. Vectors that end in one leaf
of any tree are compared, so a pair is missed only if every tree parts it.

Splits would cut a large group of near vectors to pieces. So where vectors
crowd, they are taken out first: each ball around a crowd's centre is compared
with everything in reach of it, which finds all links of the vectors inside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from berthlake.operators.components import connected, cut

from .groups import in_block_pairs


@dataclass
class Tree:
    """Directions by level; by node, the range of projections that goes to both sides."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of ``vectors`` and leaf, for every leaf that a row falls into."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for direction in self.directions:
            at = (vectors @ direction)[row]
            left, right = at <= self.high[node], at >= self.low[node]
            row = np.r_[row[left], row[right]]
            node = np.r_[2 * node[left] + 1, 2 * node[right] + 2]
        return row, node


def grow_tree(sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator) -> Tree:
    """Split each node at the median of its sample, with a share ``spill`` of it going to both sides.

    Nodes that the sample hardly reaches are split where the whole level would be.
    """
    directions = rng.normal(size=(depth, sample.shape[1]))
    low, high = np.zeros(2**depth - 1), np.zeros(2**depth - 1)
    own, quantiles = [np.arange(len(sample))], [0.5 - spill / 2, 0.5 + spill / 2]
    for level, direction in enumerate(directions):
        at = sample @ direction
        whole = np.quantile(at, quantiles)
        below = []
        for node, rows in enumerate(own, 2**level - 1):
            low[node], high[node] = np.quantile(at[rows], quantiles) if len(rows) >= 8 else whole
            below += [rows[at[rows] <= high[node]], rows[at[rows] >= low[node]]]
        own = below
    return Tree(directions, low, high)


def find_crowds(sample: np.ndarray, cosine: float, least: int) -> np.ndarray:
    """Centres of balls, ``cosine`` wide, around every ``least`` or more vectors of the sample that lie together."""
    degree = np.concatenate([(sample[at:at + 500] @ sample.T >= cosine).sum(1) for at in range(0, len(sample), 500)])
    free, centres = np.ones(len(sample), bool), []
    for i in np.argsort(-degree, kind="stable")[:(degree >= least).sum()]:
        if free[i]:
            near = free & (sample @ sample[i] >= cosine)
            if near.sum() >= least:
                centre = sample[near].sum(0)
                centres.append(centre / np.sqrt(centre @ centre))
                free &= sample @ centres[-1] < cosine
    return np.array(centres).reshape(-1, sample.shape[1])


def in_crowds(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ball that holds each vector (or the number of balls), then row and ball wherever a vector has to be compared.

    What a vector in a ball links with lies within twice the ball's angle. A
    vector isn't sent to balls after its own, so each link is met in one ball.
    """
    reach = 2 * cosine**2 - 1 - 1e-9 if cosine > 0 else -2
    home, rows, balls = np.full(len(vectors), len(centres)), [], []
    for at in range(0, len(vectors) if len(centres) else 0, 500):
        close = vectors[at:at + 500] @ centres.T
        inside = close >= cosine
        home[at:at + 500] = np.where(inside.any(1), inside.argmax(1), len(centres))
        row, ball = np.nonzero((close >= reach) & (np.arange(len(centres)) <= home[at:at + 500, None]))
        rows.append(row + at)
        balls.append(ball)
    none = [np.zeros(0, np.int64)]
    return home, np.concatenate(rows or none), np.concatenate(balls or none)


@dataclass
class Forest:
    """How vectors of one length are dealt out: the centres of crowds, and trees for all vectors outside them."""

    crowds: np.ndarray
    trees: list[Tree]


def grow_forest(sample: np.ndarray, total: int, cosine: float, trees: int, leaf: int, spill: float, seed: int) -> Forest:
    """Fit the forest for ``total`` vectors to some of them."""
    crowds = find_crowds(sample, cosine, max(3, leaf * len(sample) // (2 * total)))
    alone = in_crowds(sample, crowds, cosine)[0] == len(crowds)
    depth = max(0, int(np.ceil(np.log2(max(total * alone.mean(), 1) / leaf))))
    rng = np.random.default_rng(seed)
    return Forest(crowds, [grow_tree(sample[alone] if alone.any() else sample, depth, spill, rng) for _ in range(trees if depth else 1)])


def one_leaf(length: int) -> Forest:
    """The forest for so few vectors that all are compared with each other."""
    return Forest(np.zeros((0, length)), [Tree(np.zeros((0, length)), np.zeros(0), np.zeros(0))])


def _roots(close: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that links lead to."""
    root = np.full(len(close), -1)
    for i in range(len(close)):
        new = np.array([i]) if root[i] < 0 else np.zeros(0, np.int64)
        while len(new):
            root[new] = i
            new = np.flatnonzero(close[new].any(0) & (root < 0))
    return root


def _unit(column: pa.Array | pa.ChunkedArray, n: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    v = np.asarray(column.flatten(), np.float64).reshape(n, -1)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def _count_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows behind the distinct partners of each id, and those counted before; an id's rows follow each other."""

    def count(table: pa.Table) -> pa.RecordBatch:
        near = table["near"].combine_chunks()
        flat = near.flatten()
        row = np.repeat(np.asarray(table["id"]), np.asarray(near.value_lengths()))
        partner, copies = np.asarray(flat.field("id")), np.asarray(flat.field("copies"))
        order = np.lexsort((partner, row))
        row, partner, copies = row[order], partner[order], copies[order]
        new = np.r_[True, (row[1:] != row[:-1]) | (partner[1:] != partner[:-1])][:len(row)]
        ids, first = np.unique(np.asarray(table["id"]), return_index=True)
        others = np.add.reduceat(np.asarray(table["counted"]), first) if len(ids) else copies[:0]
        np.add.at(others, np.searchsorted(ids, row[new]), copies[new])
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(others)], ["first_id", "others"])

    rest = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            # The last id may go on in the next batch.
            last = pc.equal(table["id"], table["id"][-1])
            yield count(table.filter(pc.invert(last)))
            rest = table.filter(last)
    if rest is not None:
        yield count(rest)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, trees: int = 10, leaf: int = 400, spill: float = 0.1,
                 sample: int = 20_000, block: int = 2_000, seed: int = 9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` has an integer ``vec_id`` and ``embedding``, an array of numbers.
    Vectors that are null, zero, or hold null or non-finite components link with
    nothing; others link only with vectors of their own length, as those of
    another model. Other columns are left out.

    Result, a row per row of ``vectors``: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable by links) and kept
    (whether it is this one). A row with a null id links with nothing.

    Equal vectors count as one until the end. For each length, crowds and the
    trees' splits are found on at most about ``sample`` vectors, whatever the
    size of the table: crowds of half a ``leaf`` or more, but of no less than
    three vectors of the sample. Vectors in crowds are compared with all in
    reach; the others are sent through the trees and every leaf is compared. A
    crowd or leaf of over ``block`` vectors is compared in pairs of blocks.
    """
    v = F.col("embedding")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    good = vectors.where(usable)
    distinct = cut(good.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    forests = {}
    for length, total in distinct.groupBy(F.size(v)).count().where(F.col("count") > leaf).collect():
        some = (distinct.where(F.size(v) == length).select("embedding").sample(min(1.0, sample / total), seed)
                .limit(2 * sample).toArrow())
        if some.num_rows:
            forests[length] = grow_forest(_unit(some["embedding"], some.num_rows), total, cosine, trees, leaf, spill, seed)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch["embedding"].value_lengths())
            for length in np.unique(lengths).tolist():
                alike = batch.take(pa.array(np.flatnonzero(lengths == length)))
                forest = forests.get(length) or one_leaf(length)
                unit = _unit(alike["embedding"], alike.num_rows)
                home, row, ball = in_crowds(unit, forest.crowds, cosine)
                alone = np.flatnonzero(home == len(forest.crowds))
                for number, tree in enumerate([None, *forest.trees], -1):
                    if tree:
                        row, ball = tree.leaves(unit[alone])
                        row = alone[row]
                    own = alike.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(row), length), pa.int32()), pa.array(np.full(len(row), number), pa.int32()),
                        pa.array(ball), pa.array(home[row] == ball), *own.columns],
                        ["length", "tree", "leaf", "inside", *own.schema.names])

    kind = distinct.schema["embedding"].dataType.simpleString()
    routed = distinct.mapInArrow(
        route, f"length int, tree int, leaf long, inside boolean, embedding {kind}, first_id long, copies long")
    place = ["length", "tree", "leaf"]
    sizes = routed.groupBy(*place).agg(F.count(F.lit(1)).alias("rows"))
    pair = pa.struct([("id", pa.int64()), ("copies", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        """Partners by leaf, which may meet again in other trees; for crowds, where each link is met once, their number."""
        unit = _unit(table["embedding"], table.num_rows)
        ids, copies, own = (np.asarray(table[c]) for c in ("first_id", "copies", "block"))
        two = table["block_a"][0].as_py() != table["block_b"][0].as_py()
        crowd, inside = table["tree"][0].as_py() < 0, np.asarray(table["inside"])
        near, label, counted = [], np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), 500):
            close = unit[at:at + 500] @ unit.T >= cosine
            close[np.arange(len(close)), at + np.arange(len(close))] = False
            if two:
                close &= own[at:at + 500, None] != own
            if crowd:
                close &= inside[at:at + 500, None] | inside
                counted[at:at + 500] = close @ copies.astype(np.float64)
            near.append(close if crowd else np.argwhere(close) + [at, 0])
        if crowd:
            rows = np.flatnonzero(counted)
            return pa.table({"id": ids[rows], "root": ids[_roots(np.concatenate(near))[rows]], "counted": counted[rows],
                             "near": pa.array([[]] * len(rows), pa.list_(pair))})
        a, b = np.concatenate(near).T
        while len(a):
            least = label.copy()
            np.minimum.at(least, a, label[b])
            least = least[least]
            if (least == label).all():
                break
            label = least
        rows, starts = np.unique(a, return_index=True)
        partners = pa.StructArray.from_arrays([pa.array(ids[b]), pa.array(copies[b])], fields=list(pair))
        return pa.table({"id": ids[rows], "root": ids[label[rows]], "counted": counted[rows], "near": pa.ListArray.from_arrays(
            pa.array(np.r_[starts, len(b)], pa.int32()), partners)})

    found = cut(in_block_pairs(routed.join(sizes, place), "first_id", F.col("rows"), block)
                .groupBy(*place, "block_a", "block_b")
                .applyInArrow(compare, "id long, root long, counted long, near array<struct<id:long,copies:long>>"))
    linked = (found.select("id", "counted", "near").repartition("id").sortWithinPartitions("id")
              .mapInArrow(_count_partners, "first_id long, others long"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first_id")
    distinct = distinct.join(linked, "first_id", "left").join(groups, "first_id", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component"))
    own = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return (vectors.withColumn("key", F.when(usable, v)).join(distinct.withColumnRenamed("embedding", "key"), "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
                    F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept")))
