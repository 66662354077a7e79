"""Graph operators against small plain-Python versions."""

from __future__ import annotations

import heapq
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.operators.graph import (
    Graph,
    NotConverged,
    build_graph,
    cheapest_paths,
    connected_components,
    degrees,
    mask_graph,
    max_degree,
    outer_join_vertices,
    pagerank,
    relationship_facts,
    subgraph,
    triangle_counts,
    triplets,
)
from tests.helpers import rows_of


def brute_components(edges, extra=()):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for v in extra:
        find(v)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def random_edges(seed, n, m):
    rnd = random.Random(seed)
    return [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    edges = random_edges(seed, 60, 45) + [(100, 100), (7, 7), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_components_on_a_long_chain_and_isolated_vertices(spark):
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(0, 300)]
    df = spark.createDataFrame(chain, "src long, dst long")
    extra = spark.createDataFrame([(1000,), (5,)], "id long")
    got = {r["id"]: r["component"] for r in connected_components(df, extra).collect()}
    assert set(got.values()) == {0, 1000}
    assert len(got) == 302


def test_components_raise_when_capped(spark):
    chain = [(i, i + 1) for i in range(64)]
    df = spark.createDataFrame(chain, "src long, dst long")
    with pytest.raises(NotConverged):
        connected_components(df, max_rounds=1)


def exact_pagerank(edges, vertices):
    ids = sorted(vertices)
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    m = np.zeros((n, n))
    for s, d in edges:
        m[index[d], index[s]] += 1.0 / out[s]
    x = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15))
    x = x * n / x.sum()
    return dict(zip(ids, x))


@pytest.mark.parametrize("seed", [4, 5])
def test_pagerank_within_tolerance_of_exact_ranks(spark, seed):
    edges = random_edges(seed, 40, 120) + [(3, 3), (3, 4), (3, 4)]
    vertices = {v for e in edges for v in e}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["rank"] for r in pagerank(df, tol=0.001).collect()}
    exact = exact_pagerank(edges, vertices)
    assert set(got) == vertices
    for v, x in exact.items():
        assert abs(got[v] - x) <= max(0.01 * x, 0.005), (v, got[v], x)
    assert abs(sum(got.values()) - len(vertices)) < 1e-6


def test_pagerank_small_follower_example(spark):
    edges = [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["rank"] for r in pagerank(df, tol=0.0001).collect()}
    expected = {1: 1.4595, 2: 1.3905, 7: 1.2982, 3: 1.0, 6: 0.7018, 4: 0.15}
    for v, x in expected.items():
        assert got[v] == pytest.approx(x, abs=0.01)


def dijkstra(edges, source, vertices):
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    best = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        c, v = heapq.heappop(heap)
        if c > best.get(v, float("inf")):
            continue
        for d, w in adj.get(v, []):
            if c + w < best.get(d, float("inf")):
                best[d] = c + w
                heapq.heappush(heap, (c + w, d))
    return {v: best.get(v) for v in vertices}


def test_cheapest_paths_match_dijkstra(spark):
    rnd = random.Random(9)
    edges = [(rnd.randrange(30), rnd.randrange(30), float(rnd.randint(1, 20))) for _ in range(90)]
    edges += [(0, 1, 5.0), (0, 1, 2.0), (2, 2, 1.0)]
    vertices = set(range(35))
    e = spark.createDataFrame(edges, "src long, dst long, fare double")
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    got = {r["id"]: r["cost"] for r in cheapest_paths(e, v, 0).collect()}
    want = dijkstra(edges, 0, vertices)
    assert got.keys() == want.keys()
    for k in want:
        assert (got[k] is None and want[k] is None) or got[k] == pytest.approx(want[k])


def costs_match(spark, edges, source, vertices, **limits):
    e = spark.createDataFrame(edges, "src long, dst long, fare double")
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    got = dict(cheapest_paths(e, v, source, **limits).collect())
    assert got == pytest.approx(dijkstra(edges, source, vertices))


def test_a_chain_of_a_thousand_takes_few_rounds(spark):
    chain = [(a, b, float(1 + (a * 7 + b) % 5)) for k in range(999) for a, b in ((k, k + 1), (k + 1, k))]
    costs_match(spark, chain, 0, range(1000), max_rounds=13)


def test_cheapest_paths_along_chains_rings_and_one_way_links(spark):
    rnd = random.Random(4)
    edges, fresh = [], iter(range(10, 10_000))
    link = lambda a, b: edges.extend((x, y, float(rnd.randint(1, 9))) for x, y in ((a, b), (b, a)) if rnd.random() < 0.95)
    for _ in range(14):
        # Chains between six hubs, and from a hub to nowhere or back to itself.
        at, end = rnd.randrange(6), rnd.choice([*range(6), None])
        for _ in range(rnd.randint(1, 12)):
            following = next(fresh)
            link(at, following)
            at = following
        if end is not None:
            link(at, end)
    for k in range(5):  # A ring that nothing leads to.
        link(20_000 + k, 20_000 + (k + 1) % 5)
    ids = {x for edge in edges for x in edge[:2]} | {30_000}
    for source in (0, 12, 20_002):
        costs_match(spark, edges, source, ids)


def test_cheapest_paths_reject_negative_weights(spark):
    e = spark.createDataFrame([(0, 1, -1.0)], "src long, dst long, fare double")
    v = spark.createDataFrame([(0,), (1,)], "id long")
    with pytest.raises(ValueError):
        cheapest_paths(e, v, 0)


def test_degrees_count_loops_twice_and_parallel_edges(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1)], "src long, dst long")
    assert rows_of(degrees(df)) == [(1, 1, 2, 3), (2, 3, 1, 4), (3, 0, 1, 1)]


def test_build_graph_defaults_unknown_endpoints_and_dedupes(spark):
    vertices = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (9, "iso")], "id long, name string")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 3)], "src long, dst long")
    g = build_graph(vertices, edges, {"name": "nobody"})
    assert rows_of(g.vertices) == [(1, "a"), (2, "c"), (3, "nobody"), (9, "iso")]
    t = triplets(g, {"name": "name"})
    assert rows_of(t.select("src", "dst", "src_name", "dst_name")) == [(1, 2, "a", "c"), (2, 3, "c", "nobody"), (3, 3, "nobody", "nobody")]


def test_subgraph_and_mask_keep_edges_between_kept_vertices(spark):
    vertices = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 1)], "id long, ok int")
    edges = spark.createDataFrame([(1, 2), (1, 3), (3, 4), (4, 4), (2, 4)], "src long, dst long")
    g = Graph(vertices, edges)
    sub = subgraph(g, F.col("ok") == 1)
    assert rows_of(sub.edges) == [(1, 3), (3, 4), (4, 4)]
    masked = mask_graph(g, sub)
    assert rows_of(masked.vertices) == [(1, 1), (3, 1), (4, 1)]


def test_outer_join_vertices_and_relationship_facts(spark):
    # Made-up users for the test.
    vertices = spark.createDataFrame([(3, "ana"), (7, "bo"), (5, "cy"), (2, "di")], "id long, name string")
    roles = spark.createDataFrame([(3, "student"), (7, "postdoc"), (99, "ghost")], "id long, role string")
    edges = spark.createDataFrame([(3, 7, "collab"), (5, 3, "advisor"), (2, 5, "colleague")], "src long, dst long, rel string")
    g = outer_join_vertices(Graph(vertices, edges), roles, {"role": "none"})
    assert rows_of(g.vertices) == sorted(
        [(3, "ana", "student", True), (7, "bo", "postdoc", True), (5, "cy", "none", False), (2, "di", "none", False)],
        key=repr,
    )
    facts = rows_of(relationship_facts(g, "%s is the %s of %s", "name", "rel", "name"))
    assert (5, 3, "cy is the advisor of ana") in facts and len(facts) == 3
    top = max_degree(edges, "total").collect()[0]
    assert (top["id"], top["degree"]) == (3, 2)


def test_follower_pagerank_on_the_table_matches_exact_ranks(spark, sf001):
    import os

    import pandas as pd

    from sparkworks.plans.followers import follower_pagerank, top_ranked_profiles

    edges = [tuple(x) for x in pd.read_parquet(os.path.join(sf001, "followers.parquet"))[["src", "dst"]].to_numpy()]
    vertices = {v for e in edges for v in e}
    exact = exact_pagerank(edges, vertices)
    got = {r["id"]: r["rank"] for r in follower_pagerank(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for v, x in exact.items():
        assert abs(got[v] - x) <= max(0.01 * x, 0.005), (v, got[v], x)
    top = top_ranked_profiles(spark, sf001).collect()
    assert [r["position"] for r in top] == [1, 2, 3, 4, 5]
    assert all(a["rank"] >= b["rank"] for a, b in zip(top, top[1:]))


def test_pagerank_with_a_hot_source_matches_exact_ranks(spark):
    # One source holds a third of all edges, so it is split over several salts.
    edges = [(0, d) for d in range(1, 301)] + random_edges(11, 300, 600)
    vertices = {v for e in edges for v in e}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["rank"] for r in pagerank(df, tol=0.001).collect()}
    exact = exact_pagerank(edges, vertices)
    for v, x in exact.items():
        assert abs(got[v] - x) <= max(0.01 * x, 0.005), (v, got[v], x)


def test_top_ranked_profiles_match_exact_subgraph_ranks(spark, sf001):
    import os

    import pandas as pd

    from sparkworks.plans.followers import top_ranked_profiles, valid_vertices

    valid = {r["id"] for r in valid_vertices(spark, sf001).select("id").collect()}
    edges = pd.read_parquet(os.path.join(sf001, "followers.parquet"))
    sub = [(s, d) for s, d in edges[["src", "dst"]].to_numpy() if s in valid and d in valid]
    exact = exact_pagerank(sub, valid)
    top = top_ranked_profiles(spark, sf001).collect()
    for r in top:
        assert abs(r["rank"] - exact[r["id"]]) <= max(0.01 * exact[r["id"]], 0.005)
    best = sorted(exact.values(), reverse=True)[:5]
    assert all(abs(r["rank"] - b) <= max(0.02 * b, 0.01) for r, b in zip(top, best))


def test_masked_components_keep_labels_of_removed_bridges(spark, scratch):
    import os

    from sparkworks.plans.followers import masked_components, profile_subgraph_edges

    # Made-up users: 1 is the smallest id but has a one-field profile, so it is
    # masked out; 2 and 3 are linked only through it.  User 9 has no profile.
    follows = [(2, 1), (1, 3), (4, 5), (5, 9), (6, 6)]
    profiles = [(1, ["one"]), (2, ["two", "Two"]), (3, ["three", "Three"]), (4, ["four", ""]),
                (5, ["five", "Five"]), (6, ["six", "Six"]), (6, ["six", "Six"]), (7, ["seven", "Seven"])]
    spark.createDataFrame(follows, "src long, dst long").write.parquet(os.path.join(scratch, "followers.parquet"))
    spark.createDataFrame(profiles, "user_id long, attrs array<string>").write.parquet(
        os.path.join(scratch, "profiles.parquet")
    )
    got = {r["id"]: r["component"] for r in masked_components(spark, scratch).collect()}
    assert got == {2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    edges = sorted(tuple(r) for r in profile_subgraph_edges(spark, scratch).collect())
    assert edges == [(4, 5), (6, 6)]


def test_route_graph_from_made_up_flights(spark, scratch):
    import os

    from sparkworks.plans.flights import FLIGHT_SCHEMA
    from sparkworks.plans.routes import (
        busiest_airports,
        top_hubs,
        cheapest_fares,
        long_routes,
        route_graph_edges,
        route_graph_vertices,
    )

    def flight(org, origin, dest, code, arrdelay, dist):
        return ("1", "3", "AA", "N1", 10, org, origin, dest, code, 1305.0, 1310.0, 5.0, 1500.0, 1500.0, arrdelay, 115.0, dist)

    # Made-up flights: 10->20 on time twice with two distances, 20->30 on time
    # (30 only ever a destination), a loop at 40, a late and a cancelled flight.
    rows = [
        flight(10, "AAA", 20, "BBB", 0.0, 1200),
        flight(10, "AAA", 20, "BBB", 0.0, 1250),
        flight(10, None, 20, "BBB", 0.0, 1200),
        flight(20, "BBB", 30, "CCC", 0.0, 1500),
        flight(40, "DDD", 40, "DDD", 0.0, 100),
        flight(20, "ABB", 10, "AAA", 0.0, 900),
        flight(10, "AAA", 50, "EEE", 7.0, 2000),
        flight(10, "AAA", 60, "FFF", None, 2000),
    ]
    spark.createDataFrame(rows, FLIGHT_SCHEMA).write.parquet(os.path.join(scratch, "flights.parquet"))
    vertices = sorted(tuple(r) for r in route_graph_vertices(spark, scratch).collect())
    assert vertices == [(10, "AAA", False), (20, "ABB", False), (30, "nowhere", True), (40, "DDD", False)]
    edges = sorted(tuple(r) for r in route_graph_edges(spark, scratch).collect())
    assert edges == [(10, 20, 1200), (10, 20, 1250), (20, 10, 900), (20, 30, 1500), (40, 40, 100)]
    ranked = [(r["rank"], r["src"], r["dst"], r["sentence"]) for r in long_routes(spark, scratch).orderBy("rank").collect()]
    assert ranked == [
        (1, 20, 30, "Distance 1500 from ABB to nowhere."),
        (2, 10, 20, "Distance 1250 from AAA to ABB."),
        (3, 10, 20, "Distance 1200 from AAA to ABB."),
    ]
    for query in (busiest_airports, top_hubs):
        assert query(spark, scratch)._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 2
    busiest = {r["direction"]: (r["id"], r["degree"]) for r in busiest_airports(spark, scratch).collect()}
    assert busiest == {"in": (20, 2), "out": (10, 2), "total": (20, 4)}
    fares = {r["id"]: r["cost"] for r in cheapest_fares(spark, scratch, source=10).collect()}
    assert fares == {10: 0.0, 20: 110.0, 30: 110.0 + 125.0, 40: None}


def test_pagerank_of_much_followed_users_stays_within_bound(spark):
    rng = random.Random(8)
    # Most of 3000 users follow few others, chosen from the first ids far more often.
    edges = [(k, int(3000 * rng.random() ** 4)) for k in range(3000) for _ in range(rng.randrange(1, 6))]
    got = {r["id"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src long, dst long")).collect()}
    exact = exact_pagerank(edges, sorted({v for e in edges for v in e}))
    assert all(abs(got[k] - exact[k]) <= max(0.01 * exact[k], 0.005) for k in exact)


def test_route_components_match_a_plain_search(spark, sf001):
    from sparkworks.plans.routes import route_components

    rows = [r for t in ("flights", "regional_flights") for r in spark.read.parquet(f"{sf001}/{t}.parquet").where("arrdelay = 0").select("org_id", "dest_id", "dist").distinct().collect()]
    edges = {tuple(r) for r in rows}
    degree, out, both = {}, {}, {}
    for a, b, _ in edges:
        for x, y in ((a, b), (b, a)):
            degree[x] = degree.get(x, 0) + 1
            both.setdefault(x, set()).add(y)
        out.setdefault(a, set()).add(b)

    def reach(start, links):
        seen, todo = {start}, [start]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        return seen

    reachable = reach(min(degree, key=lambda v: (-degree[v], v)), out)
    want = {(v, min(reach(v, both)), v in reachable) for v in degree}
    assert {tuple(r) for r in route_components(spark, sf001).collect()} == want


def test_triangles_match_a_count_of_all_triples(spark):
    rng = random.Random(5)
    # One vertex that everybody links to, repeats, loops, both directions, and a vertex with only a loop.
    edges = [(0, k) for k in range(1, 25)] + [(rng.randrange(25), rng.randrange(25)) for _ in range(120)] + [(0, 1), (99, 99)]
    linked = {frozenset(e) for e in edges if e[0] != e[1]}
    want = dict.fromkeys({v for e in edges for v in e}, 0)
    for triple in itertools.combinations(sorted(want), 3):
        if all(frozenset(p) in linked for p in itertools.combinations(triple, 2)):
            for v in triple:
                want[v] += 1
    found = triangle_counts(spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["triangles"] for r in found.collect()} == want
    assert triangle_counts(spark.createDataFrame([], "src long, dst long")).count() == 0


def best_suggestions(pairs, k):
    """``user, rank, suggested, shared`` worked out user by user."""
    follows = {u: {v for s, v in pairs if s == u} for pair in pairs for u in pair}
    found = set()
    for user, seen in follows.items():
        shared = Counter(c for v in seen for c in follows[v] if c != user and c not in seen)
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:k]
        found |= {(user, rank, c, n) for rank, (c, n) in enumerate(best, start=1)}
    return found


def test_follow_suggestions_through_hubs(spark, scratch, monkeypatch):
    """Users who follow the same hubs share one ranking; each still gets exactly the best candidates."""
    import random

    from sparkworks.plans import followers

    monkeypatch.setattr(followers, "HUB_LINKS", 8)
    rng = random.Random(3)
    pairs = {(u, v) for u in range(60) for v in rng.sample(range(60), 3) if u != v}
    pairs |= {(u, hub) for hub in range(4) for u in rng.sample(range(4, 60), 25)} | {(hub, v) for hub in range(4) for v in rng.sample(range(4, 60), 20)}
    spark.createDataFrame(sorted(pairs) * 2 + [(5, 5)], "src long, dst long").write.parquet(f"{scratch}/followers.parquet")
    expected = best_suggestions(pairs, 5)
    got = [tuple(r) for r in followers.follow_suggestions(spark, scratch, k=5).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_follow_suggestions_of_a_user_with_very_many_paths(spark, scratch, monkeypatch):
    """Partitions grow in number with the paths, and a user with more than fit in one takes several."""
    from sparkworks.plans import followers

    monkeypatch.setattr(followers, "HUB_LINKS", 8)
    monkeypatch.setattr(followers, "ROWS_PER_PART", 40, raising=False)
    rng = random.Random(5)
    pairs = {(u, v) for u in range(1, 80) for v in rng.sample(range(80), 4) if u != v} | {(0, v) for v in range(1, 60)}
    pairs |= {(u, 1) for u in range(20, 50)} | {(1, v) for v in range(40, 70)}
    spark.createDataFrame(sorted(pairs) * 2 + [(0, 0)], "src long, dst long").write.parquet(f"{scratch}/followers.parquet")
    found = followers.follow_suggestions(spark, scratch, k=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(user_id#\w+, share#\w+, (\d+)\)", plan)]
    assert parts and parts[0] > 20
    got = [tuple(r) for r in found.collect()]
    expected = best_suggestions(pairs, 3)
    assert len(got) == len(expected) and set(got) == expected


def test_follow_suggestions_without_follows(spark, scratch):
    from sparkworks.plans.followers import follow_suggestions

    spark.createDataFrame([(1, 1)], "src long, dst long").write.parquet(f"{scratch}/followers.parquet")
    assert follow_suggestions(spark, scratch).count() == 0
