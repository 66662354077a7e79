"""Nearest-neighbour search that visits only cells near a query.

Rows are points ``(id, label, vec array<double>)``; distances are Euclidean.
The training rows are dealt to about as many cells as there are rows in a cell.
Cell centres come from a few k-means steps on a sample.  A cell that turns out
more than twice as full as the average is cut into equal slices along the
direction in which it spreads most, so no dense region makes a cell large.  Equal vectors count as one point, the one of smallest id.

* ``approximate_neighbours`` scores the rows of the few nearest cells, which
  number about ``16 * sqrt(n)`` of ``n`` training rows.
* ``nearest_neighbours`` takes the distance found that way as a bound and
  then visits every block of neighbouring cells that the triangle inequality
  does not rule out.  The result is exact: ties go to the smaller id.

Queries and points meet in groups of bounded size, each scored by matrix products.

Every query row with a vector has a result if there is any training row.  Rows
whose vector is null are left out on both sides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.ranking import top_k_per_group
from sparkworks.session import checkpoint_root

#: Cells that the approximate search visits for each query.
NEAR_CELLS = 16
#: Most cells there can be at first; this bounds what every task holds.  Beyond its square of rows, cells grow.
MOST_CELLS = 16_384
#: Most rows that the centres are fitted on, and rows for each centre below that.
MOST_SAMPLED, SAMPLED_PER_CELL = 65_536, 32
#: Rows of a full cell that its slices are fitted on, and rounds of slicing.
SPLIT_SAMPLE, SPLIT_ROUNDS = 256, 20

#: Most queries, and about most points in a block of neighbouring cells, that meet in one group.
QUERIES_AT_ONCE, BLOCK_POINTS = 8_192, 16_384

# Relative slack when comparing distances, so rounding never excludes the true neighbour.
_SLACK = 1e-9
_ENTRIES_AT_ONCE = 1 << 22


def _squared_gaps(vecs: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of every row to every centre by one matrix product, and a bound on their rounding error."""
    own, other = np.einsum("ij,ij->i", vecs, vecs)[:, None], np.einsum("ij,ij->i", centres, centres)
    return own + other - 2 * vecs @ centres.T, (own + other) * (4 * (vecs.shape[1] + 4) * np.finfo(float).eps)


def _nearest(count: int) -> Callable:
    """Choose the ``count`` nearest centres of each row."""

    def choose(squared: np.ndarray, error: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        few = min(count, squared.shape[1])
        near = np.argpartition(squared, few - 1, axis=1)[:, :few]
        return np.repeat(np.arange(len(near)), few), near.ravel()

    return choose


def _visit(rows: DataFrame, vec: str, bound: str | None, centres: np.ndarray, choose: Callable, names: tuple[str, str]) -> DataFrame:
    """``rows`` repeated for each cell that ``choose`` picks, with the cell and the distance to its centre."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _ENTRIES_AT_ONCE // max(1, centres.size))
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                vecs = batch.column(vec).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                bounds = batch.column(bound).to_numpy() if bound else np.full(len(batch), math.inf)
                row, cell = choose(*_squared_gaps(vecs, centres), bounds)
                gap = np.linalg.norm(vecs[row] - centres[cell], axis=1)
                picked = batch.take(pa.array(row))
                yield pa.record_batch([*picked.columns, pa.array(cell.astype(np.int32)), pa.array(gap)], [*batch.schema.names, *names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(visit, f"{schema}, {names[0]} int, {names[1]} double")


def _means(sample: np.ndarray, count: int, steps: int = 4) -> np.ndarray:
    """``count`` centres by a few k-means steps from the first rows of ``sample``."""
    centres = sample[:count].copy()
    block = max(1, _ENTRIES_AT_ONCE // max(1, len(centres)))
    for _ in range(steps):
        parts = (_squared_gaps(sample[k : k + block], centres)[0].argmin(axis=1) for k in range(0, len(sample), block))
        own = np.concatenate(list(parts))
        sizes, sums = np.bincount(own, minlength=len(centres)), np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass
class Cells:
    """Distinct training points ``tid, tlabel, tvec, cell, tgap`` and the centre of each cell."""

    points: DataFrame
    centres: np.ndarray


def deal_to_cells(train: DataFrame) -> Cells:
    """Deal training rows to cells of at most about twice the average size.

    Only a different cell for equal points could shrink a cell further, and there are no equal
    points left.  Splitting ends after ``SPLIT_ROUNDS`` all the same; fuller cells cost time only.
    """
    checkpoint_root(train.sparkSession)
    points = (
        train.where("vec is not null")
        .groupBy(F.col("vec").alias("tvec"))
        .agg(F.min(F.struct(F.col("id").alias("tid"), F.col("label").alias("tlabel"))).alias("p"))
        .select("p.*", "tvec")
        .checkpoint(eager=True)
    )
    total = points.count()
    if not total:
        return Cells(points.select("*", F.lit(0).alias("cell"), F.lit(0.0).alias("tgap")), np.zeros((0, 1)))
    count = min(math.ceil(math.sqrt(total)), MOST_CELLS)
    fullest = 2 * math.ceil(total / count)
    by_chance = [F.xxhash64("tid"), F.col("tid")]
    sample = points.orderBy(*by_chance).limit(min(SAMPLED_PER_CELL * count, MOST_SAMPLED)).select("tvec").collect()
    centres = _means(np.array([r[0] for r in sample]), count)
    cells = _visit(points, "tvec", None, centres, _nearest(1), ("cell", "tgap")).checkpoint(eager=True)
    for _ in range(SPLIT_ROUNDS):
        full = {r["cell"]: r["count"] for r in cells.groupBy("cell").count().where(F.col("count") > fullest).collect()}
        if not full:
            break
        members = cells.where(F.col("cell").isin(list(full)))
        drawn: dict[int, list] = {}
        for cell, vec in top_k_per_group(members, ["cell"], by_chance, SPLIT_SAMPLE, "place").orderBy("cell", "place").select("cell", "tvec").collect():
            drawn.setdefault(cell, []).append(vec)
        slices = {}
        for cell, vecs in drawn.items():
            parts = min(max(2, math.ceil(1.3 * full[cell] / fullest)), SPLIT_SAMPLE // 8)
            direction, cuts, middles = _slices(np.array(vecs), parts)
            # The first slice takes the place of the old cell.
            slices[cell] = direction, cuts, np.array([cell, *range(len(centres), len(centres) + len(middles) - 1)])
            centres[cell] = middles[0]
            centres = np.concatenate([centres, middles[1:]])
        cells = cells.where(~F.col("cell").isin(list(full))).unionByName(_cut(members, slices, centres)).checkpoint(eager=True)
    return Cells(cells, centres)


def _slices(sample: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A direction, the cuts along it that give ``count`` equal slices, and the middle of each slice."""
    direction = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][0]
    places = sample @ direction
    parts = np.array_split(np.argsort(places, kind="stable"), min(count, len(sample)))
    return direction, np.array([places[part[0]] for part in parts[1:]]), np.array([sample[part].mean(axis=0) for part in parts])


def _cut(members: DataFrame, slices: dict[int, tuple], centres: np.ndarray) -> DataFrame:
    """Deal the points of full cells to the slices that replace their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column("cell").to_numpy()
            vecs = batch.column("tvec").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            cell = old.copy()
            for name in np.unique(old):
                direction, cuts, names = slices[name]
                own = old == name
                cell[own] = names[np.searchsorted(cuts, vecs[own] @ direction, "right")]
            gap = np.linalg.norm(vecs - centres[cell], axis=1)
            kept = [batch.column(c) for c in ("tid", "tlabel", "tvec")]
            yield pa.record_batch([*kept, pa.array(cell.astype(np.int32)), pa.array(gap)], ["tid", "tlabel", "tvec", "cell", "tgap"])

    return members.select("tid", "tlabel", "tvec", "cell", "tgap").mapInArrow(cut, members.schema)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vecs = column.combine_chunks()
    return vecs.flatten().to_numpy(zero_copy_only=False).reshape(len(vecs), -1)


def _closest(queries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of each query (ties: the first) and its squared distance.

    A matrix product finds the points that can be nearest within its rounding error; only those are measured.
    """
    own, other = np.einsum("ij,ij->i", queries, queries), np.einsum("ij,ij->i", points, points)
    gaps = other - 2 * queries @ points.T
    error = (own + other.max()) * (8 * (queries.shape[1] + 4) * np.finfo(float).eps)
    row, point = np.nonzero(~(gaps > (gaps.min(axis=1) + error)[:, None]))
    squared = np.zeros(len(row))
    for axis in range(queries.shape[1]):
        squared += (queries[row, axis] - points[point, axis]) ** 2
    order = np.lexsort((point, squared, row))
    first = order[np.searchsorted(row, np.arange(len(queries)))]
    return point[first], squared[first]


def _best(queries: DataFrame, points: DataFrame, slices: int) -> DataFrame:
    """Per query ``qid, qvec, cell``, the training point of smallest (distance, id) in its cells."""

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.take(pc.sort_indices(held, sort_keys=[("tid", "ascending")], null_placement="at_start"))
        found, squared = np.zeros(0, np.int64), np.zeros(0)
        if len(held) and len(asked):
            vecs, others = _matrix(asked.column("qvec")), _matrix(held.column("tvec"))
            step = max(1, _ENTRIES_AT_ONCE // len(others))
            parts = [_closest(vecs[k : k + step], others) for k in range(0, len(vecs), step)]
            found, squared = (np.concatenate(p) for p in zip(*parts))
        near = held.take(pa.array(found))
        return pa.table({"qid": asked.column("qid").slice(0, len(found)), "d2": squared, "tid": near.column("tid"), "tlabel": near.column("tlabel")})

    kinds = {f.name: f.dataType.simpleString() for f in [*queries.schema.fields, *points.schema.fields]}
    asked = queries.select("qid", "qvec", "cell", F.pmod(F.xxhash64("qid"), F.lit(slices)).cast("int").alias("slice"))
    held = points.select("tid", "tlabel", "tvec", "cell", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    scored = asked.groupBy("cell", "slice").cogroup(held.groupBy("cell", "slice")).applyInArrow(
        score, f"qid {kinds['qid']}, d2 double, tid {kinds['tid']}, tlabel {kinds['tlabel']}"
    )
    best = scored.groupBy("qid").agg(F.min(F.struct("d2", "tid", "tlabel")).alias("b"))
    return best.select(
        "qid",
        F.col("b.tid").alias("neighbour_id"),
        F.sqrt("b.d2").alias("distance"),
        F.col("b.tlabel").alias("prediction"),
    )


def _blocks(centres: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Neighbouring cells in blocks of at most ``BLOCK_POINTS`` points, unless one cell holds more."""
    left, blocks = [np.arange(len(centres))], []
    while left:
        part = left.pop()
        if len(part) == 1 or sizes[part].sum() <= BLOCK_POINTS:
            blocks.append(part)
            continue
        middle = centres[part] - centres[part].mean(axis=0)
        part = part[np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0], kind="stable")]
        half = np.searchsorted(np.cumsum(sizes[part]), sizes[part].sum() / 2)
        left += np.split(part, [min(max(1, half), len(part) - 1)])
    return blocks


def _search(queries: DataFrame, cells: Cells, choose: Callable, bound: str | None = None) -> DataFrame:
    slices = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    if not len(cells.centres):
        return _best(queries.withColumn("cell", F.lit(0)), cells.points, slices)
    return _best(_visit(queries, "qvec", bound, cells.centres, choose, ("cell", "gap")), cells.points, slices)


def _queries(test: DataFrame) -> DataFrame:
    return test.where("vec is not null").select(F.col("id").alias("qid"), F.col("vec").alias("qvec"))


def approximate_neighbours(test: DataFrame, train: DataFrame, near_cells: int = NEAR_CELLS) -> DataFrame:
    """The nearest training row among the ``near_cells`` nearest cells: ``qid, neighbour_id, distance, prediction``."""
    return _search(_queries(test), deal_to_cells(train), _nearest(near_cells))


def nearest_neighbours(test: DataFrame, train: DataFrame) -> DataFrame:
    """The exact nearest training row of each query: ``qid, neighbour_id, distance, prediction``."""
    cells = deal_to_cells(train)
    # The nearest two cells already give a bound; the rows that it rules out are never scored.
    first = _search(_queries(test), cells, _nearest(2))
    bounds = first.select("qid", F.col("distance").alias("bound")).checkpoint(eager=True)
    if not len(cells.centres):
        return first
    radii, sizes = np.zeros(len(cells.centres)), np.zeros(len(cells.centres), np.int64)
    for cell, radius, size in cells.points.groupBy("cell").agg(F.max("tgap"), F.count(F.lit(1))).collect():
        radii[cell], sizes[cell] = radius, size
    blocks = _blocks(cells.centres, sizes)
    order, starts = np.concatenate(blocks), np.cumsum([0, *map(len, blocks[:-1])])
    # A block goes by the name of its first cell.
    names = np.array([block[0] for block in blocks])

    def in_reach(squared: np.ndarray, error: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.sqrt(np.maximum(squared - error, 0))
        reached = (gaps - radii) <= bounds[:, None] * (1 + _SLACK) + _SLACK * (gaps + radii)
        row, block = np.nonzero(np.logical_or.reduceat(reached[:, order], starts, axis=1))
        return row, names[block]

    named = train.sparkSession.createDataFrame(
        [(int(cell), int(block[0])) for block in blocks for cell in block], "cell int, block int"
    )
    points = cells.points.join(F.broadcast(named), "cell").drop("cell").withColumnRenamed("block", "cell")
    return _search(_queries(test).join(bounds, "qid"), Cells(points, cells.centres), in_reach, "bound")
