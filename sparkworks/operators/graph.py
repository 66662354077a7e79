"""Property graphs as two DataFrames, and graph algorithms as Spark jobs.

A graph is ``vertices[id, ...]`` and ``edges[src, dst, ...]`` with 64-bit
ids.  Structure operators are joins, filters and aggregates.  The iterative
algorithms (components, PageRank, cheapest paths) are loops of joins and
aggregates driven from Python; each round's state is cut from its lineage
with a reliable ``checkpoint`` (in the session's checkpoint folder), so plans
stay small and a lost executor only recomputes the rounds since the last
checkpoint.  Loops stop on
convergence and raise when a round cap is reached, so a partial answer is
never returned as final.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sparkworks.functions.text import format_sentence
from sparkworks.operators.tables import arg_max, counts_side_by_side
from sparkworks.session import checkpoint_root


@dataclass(frozen=True)
class Graph:
    """A directed property multigraph: ``vertices[id, ...]`` and ``edges[src, dst, ...]``."""

    vertices: DataFrame
    edges: DataFrame


class NotConverged(RuntimeError):
    """An iterative algorithm hit its round cap before converging."""


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    checkpoint_root(df.sparkSession)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as ``src`` or ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(vertices: DataFrame, edges: DataFrame, defaults: Mapping[str, object]) -> Graph:
    """One row per vertex id; endpoints without a vertex row get ``defaults``.

    When an id has several vertex rows, the smallest attribute tuple wins.
    Parallel edges and loops stay.
    """
    attrs = [c for c in vertices.columns if c != "id"]
    if attrs:
        one = vertices.groupBy("id").agg(F.min(F.struct(*attrs)).alias("_a")).select("id", "_a.*")
    else:
        one = vertices.select("id").distinct()
    missing = endpoint_ids(edges).join(one.select("id"), "id", "left_anti")
    filled = missing.select("id", *[F.lit(defaults.get(c)).cast(dict(one.dtypes)[c]).alias(c) for c in attrs])
    return Graph(one.unionByName(filled), edges)


def graph_size(g: Graph) -> DataFrame:
    """``vertices, edges`` counts in one row."""
    return counts_side_by_side({"vertices": g.vertices, "edges": g.edges})


def filter_edges(g: Graph, cond: Column | str) -> Graph:
    """Keep the edges passing ``cond``; vertices are left as they are."""
    return Graph(g.vertices, g.edges.filter(cond))


def filter_vertices(g: Graph, cond: Column | str) -> Graph:
    """Vertices by attribute; edges are left as they are."""
    return Graph(g.vertices.filter(cond), g.edges)


def map_edges(g: Graph, exprs: Mapping[str, Column]) -> Graph:
    """Add or replace edge attributes from column expressions."""
    return Graph(g.vertices, g.edges.withColumns(dict(exprs)))


def map_vertices(g: Graph, exprs: Mapping[str, Column]) -> Graph:
    """Add or replace vertex attributes from column expressions."""
    return Graph(g.vertices.withColumns(dict(exprs)), g.edges)


def degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree, degree`` for every endpoint.

    Each edge contributes one row per endpoint and the counts combine
    map-side, so a vertex with a huge degree does not overload one task.
    A loop adds one to in, one to out and two to the total.
    """
    sides = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        )
    )
    return sides.groupBy("id").agg(
        F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree")
    ).withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degree(edges: DataFrame, direction: str = "in") -> DataFrame:
    """The vertex of highest in, out or total degree (ties: smallest id)."""
    col = {"in": "in_degree", "out": "out_degree", "total": "degree"}[direction]
    return arg_max(degrees(edges), "id", col)


def outer_join_vertices(g: Graph, table: DataFrame, defaults: Mapping[str, object]) -> Graph:
    """Attach ``table`` columns to every vertex; unmatched vertices get ``defaults``.

    Rows of ``table`` whose id is not a vertex are ignored.  ``matched`` tells
    whether a vertex found a row.
    """
    cols = [c for c in table.columns if c != "id"]
    joined = g.vertices.join(table.withColumn("_hit", F.lit(True)), "id", "left")
    filled = {
        c: F.when(F.col("_hit"), F.col(c)).otherwise(F.lit(defaults.get(c)).cast(dict(table.dtypes)[c]))
        for c in cols
    }
    out = joined.withColumns(filled).withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_hit")
    return Graph(out, g.edges)


def relationship_facts(g: Graph, template: str, src_attr: str, edge_attr: str, dst_attr: str) -> DataFrame:
    """One sentence per edge from its source, edge and destination attributes."""
    t = triplets(g, {src_attr: src_attr, dst_attr: dst_attr})
    return t.select(
        "src",
        "dst",
        format_sentence(template, f"src_{src_attr}", edge_attr, f"dst_{dst_attr}").alias("sentence"),
    )


def triplets(g: Graph, attrs: Mapping[str, str]) -> DataFrame:
    """Each edge with attributes of both endpoints.

    ``attrs`` maps a vertex column to the output name stem: column ``code``
    with stem ``code`` gives ``src_code`` and ``dst_code``.  Edges whose
    endpoint has no vertex row are dropped (inner joins).
    """
    v = g.vertices.select("id", *attrs.keys())
    src_v = v.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{s}") for c, s in attrs.items()])
    dst_v = v.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{s}") for c, s in attrs.items()])
    return g.edges.join(src_v, "src").join(dst_v, "dst")


def subgraph(g: Graph, vertex_cond: Column | str) -> Graph:
    """Passing vertices, and the edges whose two endpoints both pass."""
    kept = g.vertices.filter(vertex_cond)
    ids = frozen(kept.select("id"))
    edges = g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return Graph(kept, edges.select(*g.edges.columns))


def mask_graph(g: Graph, other: Graph) -> Graph:
    """Vertices and edges of ``g`` that also appear in ``other``, with ``g``'s attributes."""
    vertices = g.vertices.join(other.vertices.select("id"), "id", "left_semi")
    edges = g.edges.join(other.edges.select("src", "dst").distinct(), ["src", "dst"], "left_semi")
    return Graph(vertices, edges)


def frozen(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df``.

    A lookup table that comes straight from a ``groupBy`` on the join key has no
    shuffle of its own in the join, and adaptive execution can then not split a
    hot key.  Freezing the lookup first gives it one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, triangles``: the triangles of linked vertices that each endpoint belongs to.

    Direction, repeats and loops do not matter.  Every link points from its end
    with fewer links to the one with more, so no vertex has more than
    ``sqrt(2 * links)`` outgoing links, however popular it is.  Each triangle is
    then found once, as a common target of the two ends of a link.
    """
    links = frozen(
        edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    )
    ends = links.select(F.explode(F.array("a", "b")).alias("id"))
    degree = frozen(ends.groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    side = lambda k: degree.select(F.col("id").alias(k), F.struct("n", "id").alias(f"_{k}"))
    pointed = links.join(side("a"), "a").join(side("b"), "b").select(
        F.least("_a", "_b")["id"].alias("src"), F.greatest("_a", "_b")["id"].alias("dst")
    )
    pointed = frozen(pointed)
    targets = frozen(pointed.groupBy("src").agg(F.collect_list("dst").alias("targets")))
    closed = (
        pointed.join(targets, "src")
        .join(targets.select(F.col("src").alias("dst"), F.col("targets").alias("_onward")), "dst")
        .select("src", "dst", F.array_intersect("targets", "_onward").alias("_tops"))
        .where(F.size("_tops") > 0)
    )
    corner = lambda c, n: F.struct(F.col(c).alias("id"), n.alias("n"))
    corners = F.concat(
        F.array(corner("src", F.size("_tops").cast("long")), corner("dst", F.size("_tops").cast("long"))),
        F.transform("_tops", lambda t: F.struct(t.alias("id"), F.lit(1).cast("long").alias("n"))),
    )
    found = closed.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("triangles"))
    return endpoint_ids(edges).join(found, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, max_rounds: int = 200) -> DataFrame:
    """Weakly connected components labelled by their smallest id: ``id, component``.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014),
    which reach the star form in a logarithmic number of rounds even on long
    chains.  Every step is a group-by of neighbour minima and one join, so a
    vertex of huge degree is combined map-side.  Vertices with only loops, and
    extra ``vertices`` without edges, label themselves.
    """
    _ensure_checkpoint_dir(edges)
    ids = endpoint_ids(edges)
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id")).distinct()
    pairs = frozen(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    count = pairs.count()
    for _ in range(max_rounds):
        star = frozen(_small_star(_large_star(pairs)))
        new_count = star.count()
        changed = new_count != count or not star.join(pairs, ["a", "b"], "left_anti").isEmpty()
        pairs, count = star, new_count
        if not changed:
            break
    else:
        raise NotConverged(f"components did not converge in {max_rounds} rounds")
    labels = pairs.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return ids.join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def _neighbour_min(directed: DataFrame) -> DataFrame:
    """``u, m``: the smallest of u and its neighbours in ``directed[u, v]``."""
    return directed.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the smallest vertex near u."""
    directed = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = frozen(_neighbour_min(directed))
    return directed.filter(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    ).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    directed = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = frozen(_neighbour_min(directed))
    linked = directed.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(centre).filter(F.col("a") != F.col("b")).distinct()


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    tol: float = 0.001,
    reset: float = 0.15,
    max_rounds: int = 1000,
) -> DataFrame:
    """Unweighted PageRank run until no rank changes by more than ``tol``: ``id, rank``.

    The delta form of the iteration: every vertex starts with rank and delta
    equal to ``reset``; a vertex whose delta exceeds half of ``tol``
    passes ``delta / out_degree`` along each out-edge (parallel edges and
    loops count); a receiver adds ``(1 - reset) * messages`` to its rank and its
    delta.  A delta too small to send is kept and grows until it is sent, so a
    much-followed vertex misses little.  It stops when nothing is sent.  Ranks are then scaled to sum
    to the number of vertices.  Edges are partitioned by (source, salt) once
    and reused every round; only the active deltas move, each repeated once
    per salt of its vertex.
    """
    _ensure_checkpoint_dir(edges)
    spark = edges.sparkSession
    least_sent = tol / 2
    ids = endpoint_ids(edges)
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id")).distinct()
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    # A source whose out-edges exceed a partition's fair share is split over
    # several salts (by destination), so no task holds a hot source whole.
    total = edges.count()
    share = max(1, -(-total // n_parts))
    salts = frozen(
        out_deg.select(
            "src", "_out", F.least(F.lit(n_parts), F.ceil(F.col("_out") / F.lit(share))).cast("int").alias("_salts")
        )
    )
    weighted = (
        edges.select("src", "dst")
        .join(salts, "src")
        .select(
            "src",
            F.pmod(F.xxhash64("dst"), F.col("_salts")).cast("int").alias("_salt"),
            "dst",
            (F.lit(1.0) / F.col("_out")).alias("w"),
        )
        .repartition(n_parts, "src", "_salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    start = ids.join(salts.select(F.col("src").alias("id"), "_salts"), "id", "left").select(
        "id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta"), F.coalesce("_salts", F.lit(1)).alias("_salts")
    )
    state = frozen(start)

    def one_round(current: DataFrame) -> DataFrame:
        senders = current.filter(F.col("delta") > least_sent).select(
            F.col("id").alias("src"), "delta", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
        )
        msgs = (
            weighted.join(senders, ["src", "_salt"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("delta") * F.col("w")).alias("_msg"))
        )
        step = F.coalesce(F.col("_msg"), F.lit(0.0)) * F.lit(1.0 - reset)
        return current.join(msgs, "id", "left").select(
            "id", (F.col("rank") + step).alias("rank"), (F.when(F.col("delta") > least_sent, 0.0).otherwise(F.col("delta")) + step).alias("delta"), "_salts"
        )

    try:
        done = 0
        while not state.filter(F.col("delta") > least_sent).isEmpty():
            if done >= max_rounds:
                raise NotConverged(f"PageRank did not converge in {max_rounds} rounds")
            # Two rounds per checkpoint: a round after convergence sends nothing
            # and changes no rank, so the pairing never alters the result.
            state = frozen(one_round(one_round(state)))
            done += 2
    finally:
        weighted.unpersist()
    totals = state.agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n")).collect()[0]
    scale = 0.0 if not totals["s"] else totals["n"] / totals["s"]
    return state.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def _skip_pass_through(edges: DataFrame, source: int, max_rounds: int) -> tuple[DataFrame, int]:
    """``edges`` with every chain of pass-through vertices bridged, and the rounds that took.

    A vertex with exactly two neighbours is only passed through: a cheapest path enters it from
    one and leaves to the other.  So each edge out of such a vertex can start further back, at
    the vertex where its chain was entered.  Every round joins the stretch before each unfinished
    edge to it, which doubles the hops it spans.  The number of edges never grows.
    """
    near = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    through = (
        near.groupBy("src")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("dst").alias("_low"), F.max("dst").alias("_high"))
        .where((F.col("_n") == 2) & (F.col("src") != F.lit(source)))
        .drop("_n")
    )
    # ``edge_src`` and ``dst`` name an edge; it spans from ``src``, which is entered from ``before``.
    spans = frozen(
        edges.join(through, "src", "left").select(
            F.col("src").alias("edge_src"), "dst", "src", "w", F.when(F.col("_low") == F.col("dst"), F.col("_high")).otherwise(F.col("_low")).alias("before")
        )
    )
    left, rounds = spans.where("before IS NOT NULL").count(), 0
    while left:
        if rounds >= max_rounds:
            raise NotConverged(f"chains were not bridged in {max_rounds} rounds")
        earlier = spans.select(
            F.col("edge_src").alias("before"), F.col("dst").alias("src"), F.col("src").alias("_src"), F.col("w").alias("_w"), F.col("before").alias("_before")
        )
        # An edge that nothing leads to finds no earlier one and goes.
        longer = spans.join(earlier, ["before", "src"]).select(
            "edge_src", "dst", F.col("_src").alias("src"), (F.col("w") + F.col("_w")).alias("w"), F.col("_before").alias("before")
        )
        spans = frozen(spans.where("before IS NULL").unionByName(longer))
        rounds += 1
        unfinished = spans.where("before IS NOT NULL").count()
        if unfinished == left:
            # Only rings are left, which nothing outside them leads to.
            break
        left = unfinished
    return spans.where("before IS NULL AND src <> dst").select("src", "dst", "w"), rounds


def cheapest_paths(
    edges: DataFrame,
    vertices: DataFrame,
    source: int,
    weight: str = "fare",
    max_rounds: int | None = None,
) -> DataFrame:
    """Lowest total ``weight`` from ``source`` to every vertex: ``id, cost``.

    Chains of vertices with two neighbours are bridged first, in a number of rounds that
    grows with the logarithm of their length.  Then every round relaxes only the edges
    leaving vertices improved in the last one.  Parallel edges are alternatives.  Unreachable
    vertices get a null cost, and paths keep to ``vertices``.  Negative weights are rejected, since the search would not be
    well defined with negative cycles.  ``max_rounds`` bounds all rounds together.
    """
    _ensure_checkpoint_dir(edges)
    low = edges.agg(F.min(F.col(weight).cast("double"))).collect()[0][0]
    if low is not None and low < 0:
        raise ValueError("cheapest_paths needs non-negative weights")
    ids = vertices.select("id").distinct()
    cap = max_rounds if max_rounds is not None else ids.count() + 1
    cheapest = (
        edges.where("src <> dst")
        .groupBy("src", "dst")
        .agg(F.min(F.col(weight).cast("double")).alias("w"))
        .where("w IS NOT NULL")
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    weighted, used = _skip_pass_through(frozen(cheapest), source, cap)
    start = F.col("id") == F.lit(source)
    best = frozen(ids.select("id", F.when(start, F.lit(0.0)).alias("cost"), start.alias("improved")))
    for _ in range(cap - used):
        frontier = best.filter("improved").select(F.col("id").alias("src"), "cost")
        if frontier.isEmpty():
            break
        offers = (
            weighted.join(frontier, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min(F.col("cost") + F.col("w")).alias("offer"))
        )
        better = F.col("offer").isNotNull() & (F.col("cost").isNull() | (F.col("offer") < F.col("cost")))
        # One frame per round holds the new costs and which of them improved.
        best = frozen(
            best.join(offers, "id", "left").select(
                "id", F.when(better, F.col("offer")).otherwise(F.col("cost")).alias("cost"), better.alias("improved")
            )
        )
    else:
        raise NotConverged(f"cheapest paths did not converge in {cap} rounds")
    return best.select("id", "cost")
