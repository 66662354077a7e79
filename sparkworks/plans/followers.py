"""The follower graph with user profiles, and its analytics.

Vertices are the users appearing in follow edges; profile rows attach their
attribute lists (username, full name).  Every follow row is an edge, so
repeated follows are parallel edges and self-follows are loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.graph import connected_components, degrees, endpoint_ids, frozen, pagerank, triangle_counts
from sparkworks.operators.ranking import top_k, top_k_per_group
from sparkworks.operators.tables import ROWS_PER_PART
from sparkworks.session import new_scratch_path, read_table
from sparkworks.sources.text import read_tuple_text, write_tuple_text

# Name used in sentences for users without a profile name.
UNKNOWN_NAME = "unknown"

#: An account with more followers and more follows than this is a hub.
HUB_LINKS = 100


def followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follow-edge table."""
    return read_table(spark, data_dir, "followers")


def attach_profiles(ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """``id, has_profile, attrs`` for the given ids.

    Among an id's profile rows the smallest non-null list wins (element by
    element, a proper prefix first).
    """
    per_user = profiles.groupBy(F.col("user_id").alias("id")).agg(
        F.lit(True).alias("has_profile"), F.min("attrs").alias("attrs")
    )
    return ids.join(per_user, "id", "left").select(
        "id", F.coalesce("has_profile", F.lit(False)).alias("has_profile"), "attrs"
    )


def follower_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users appearing in follow edges, with their profile attributes."""
    ids = endpoint_ids(followers(spark, data_dir))
    return attach_profiles(ids, read_table(spark, data_dir, "profiles"))


_FOLLOWER_VERTICES_SQL = """
WITH ids AS (SELECT src AS id FROM followers UNION SELECT dst FROM followers),
p AS (SELECT user_id AS id, true AS has_profile, min(attrs) AS attrs FROM profiles GROUP BY user_id),
fv AS (SELECT ids.id, coalesce(p.has_profile, false) AS has_profile, p.attrs FROM ids LEFT JOIN p ON p.id = ids.id)
"""

FOLLOWER_VERTICES_SQL = _FOLLOWER_VERTICES_SQL + "SELECT id, has_profile, attrs FROM fv"


def _name(attrs: F.Column, i: int) -> F.Column:
    return F.when(F.size(attrs) > i, F.get(attrs, i))


def follower_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, edges, loops and backward edges in one pass."""
    sides = followers(spark, data_dir).select(
        F.posexplode(F.array("src", "dst")).alias("side", "id"), "src", "dst"
    )
    first = F.col("side") == 0
    return sides.agg(
        F.count_distinct("id").alias("vertices"),
        F.count_if(first).alias("edges"),
        F.count_if(first & (F.col("src") == F.col("dst"))).alias("loops"),
        F.count_if(first & (F.col("src") > F.col("dst"))).alias("backward"),
    )


FOLLOWER_GRAPH_SIZE_SQL = """
SELECT (SELECT count(*) FROM (SELECT src AS id FROM followers UNION SELECT dst FROM followers)) AS vertices,
       count(*) AS edges,
       count(*) FILTER (WHERE src = dst) AS loops,
       count(*) FILTER (WHERE src > dst) AS backward
FROM followers
"""


def follower_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every user."""
    return degrees(followers(spark, data_dir))


_FOLLOWER_DEGREES_SQL = """
WITH d AS (
  SELECT id, count(*) FILTER (WHERE side = 'in') AS in_degree, count(*) FILTER (WHERE side = 'out') AS out_degree
  FROM (SELECT src AS id, 'out' AS side FROM followers UNION ALL SELECT dst AS id, 'in' AS side FROM followers)
  GROUP BY id
)
"""

FOLLOWER_DEGREES_SQL = _FOLLOWER_DEGREES_SQL + "SELECT id, in_degree, out_degree, in_degree + out_degree AS degree FROM d"


def most_followed_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most followers (ties: smallest id), with usernames."""
    best = top_k(follower_degrees(spark, data_dir), [F.col("in_degree").desc(), F.col("id").asc()], k, "rank")
    # At most k rows: safe to broadcast, and only their profile rows are read on.
    ids = F.broadcast(best.select("id"))
    profiles = read_table(spark, data_dir, "profiles").join(
        ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi"
    )
    named = attach_profiles(ids, profiles)
    return best.join(F.broadcast(named), "id", "left").select(
        F.col("rank").cast("int"), "id", _name(F.col("attrs"), 0).alias("username"), "in_degree"
    )


MOST_FOLLOWED_USERS_SQL = _FOLLOWER_VERTICES_SQL + """
, d AS (SELECT dst AS id, count(*) AS in_degree FROM followers GROUP BY dst
        UNION ALL SELECT src, 0 FROM followers WHERE src NOT IN (SELECT dst FROM followers)),
r AS (SELECT (row_number() OVER (ORDER BY in_degree DESC, id))::INTEGER AS rank, id, in_degree
      FROM (SELECT id, max(in_degree) AS in_degree FROM d GROUP BY id))
SELECT r.rank, r.id, CASE WHEN len(fv.attrs) > 0 THEN fv.attrs[1] END AS username, r.in_degree
FROM r JOIN fv ON fv.id = r.id WHERE r.rank <= 10
"""


def follow_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<name of src> is the follower of <name of dst>' for every follow row."""
    edges = followers(spark, data_dir)
    vertices = follower_vertices(spark, data_dir)
    name = F.when(F.size("attrs") > 0, F.get(F.col("attrs"), 0)).otherwise(F.lit(UNKNOWN_NAME))
    names = frozen(vertices.select("id", name.alias("name")))
    joined = edges.join(names.select(F.col("id").alias("src"), F.col("name").alias("_s")), "src", "left").join(
        names.select(F.col("id").alias("dst"), F.col("name").alias("_d")), "dst", "left"
    )
    return joined.select("src", "dst", F.concat("_s", F.lit(" is the follower of "), "_d").alias("sentence"))


FOLLOW_SENTENCES_SQL = _FOLLOWER_VERTICES_SQL + """
, n AS (SELECT id, CASE WHEN len(attrs) > 0 THEN attrs[1] ELSE 'unknown' END AS name FROM fv)
SELECT f.src, f.dst, s.name || ' is the follower of ' || t.name AS sentence
FROM followers f JOIN n s ON s.id = f.src JOIN n t ON t.id = f.dst
"""


def valid_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose profile list has exactly two fields."""
    return follower_vertices(spark, data_dir).filter(F.size("attrs") == 2)


def profile_subgraph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow edges whose two users both have two-field profiles."""
    ids = frozen(valid_vertices(spark, data_dir).select("id"))
    edges = followers(spark, data_dir)
    return edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    ).select("src", "dst")


_VALID_SQL = _FOLLOWER_VERTICES_SQL + ", valid AS (SELECT id FROM fv WHERE len(attrs) = 2)\n"

PROFILE_SUBGRAPH_EDGES_SQL = _VALID_SQL + """
SELECT src, dst FROM followers
WHERE src IN (SELECT id FROM valid) AND dst IN (SELECT id FROM valid)
"""


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the follower graph, labelled by smallest id."""
    return connected_components(followers(spark, data_dir))


_COMPONENTS_SQL = """
, und AS (SELECT src AS a, dst AS b FROM followers UNION SELECT dst, src FROM followers),
lab(id, c) USING KEY (id) AS (
  SELECT DISTINCT a, a FROM und
  UNION
  SELECT u.b, min(l.c) FROM lab l JOIN und u ON u.a = l.id LEFT JOIN recurring.lab r ON r.id = u.b
  GROUP BY u.b HAVING min(l.c) < min(r.c)
),
comp AS (SELECT id, c AS component FROM lab)
"""

FOLLOWER_COMPONENTS_SQL = "WITH RECURSIVE x AS (SELECT 1)" + _COMPONENTS_SQL + "SELECT id, component FROM comp"


def masked_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-graph components, shown only for users with two-field profiles."""
    labels = follower_components(spark, data_dir)
    return labels.join(valid_vertices(spark, data_dir).select("id"), "id", "left_semi")


MASKED_COMPONENTS_SQL = _VALID_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + _COMPONENTS_SQL + "SELECT id, component FROM comp WHERE id IN (SELECT id FROM valid)"


def follower_pagerank(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """PageRank of every user, run to the tolerance."""
    return pagerank(followers(spark, data_dir), tol=tol)


# The delta iteration as a keyed recursive query: each step sees only the
# vertices updated in the step before, which include all possible senders.  An edge
# of weight zero to itself lets each sender clear what it has sent.
_PAGERANK_STEPS_SQL = """
, outdeg AS (SELECT src, count(*) AS n FROM g_edges GROUP BY src),
e AS (
  SELECT f.src, f.dst, 1.0 / o.n AS w FROM g_edges f JOIN outdeg o ON o.src = f.src
  UNION ALL SELECT id, id, 0.0 FROM g_ids
),
pr(id, rank, delta) USING KEY (id) AS (
  SELECT id, 0.15::DOUBLE, 0.15::DOUBLE FROM g_ids
  UNION
  SELECT e.dst, r.rank + 0.85 * sum(p.delta * e.w),
         CASE WHEN r.delta > 0.0005 THEN 0.0 ELSE r.delta END + 0.85 * sum(p.delta * e.w)
  FROM pr p JOIN e ON e.src = p.id JOIN recurring.pr r ON r.id = e.dst
  WHERE p.delta > 0.0005
  GROUP BY e.dst, r.rank, r.delta
),
ranked AS (SELECT id, rank * (SELECT count(*) FROM pr) / (SELECT sum(rank) FROM pr) AS rank FROM pr)
"""

FOLLOWER_PAGERANK_SQL = (
    "WITH RECURSIVE g_edges AS (SELECT src, dst FROM followers),\n"
    "g_ids AS (SELECT src AS id FROM followers UNION SELECT dst FROM followers)"
    + _PAGERANK_STEPS_SQL
    + "SELECT id, rank FROM ranked"
)


def top_ranked_profiles(spark: SparkSession, data_dir: str, k: int = 5, tol: float = 0.001) -> DataFrame:
    """The ``k`` highest-ranked users of the two-field-profile subgraph.

    The valid users are computed once, for the subgraph, the ranking and the
    name lookup.
    """
    valid = frozen(valid_vertices(spark, data_dir))
    ids = valid.select("id")
    edges = followers(spark, data_dir).join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    best = top_k(pagerank(edges, vertices=ids, tol=tol), [F.col("rank").desc(), F.col("id").asc()], k, "position")
    return best.join(valid, "id", "left").select(
        F.col("position").cast("int"),
        "id",
        _name(F.col("attrs"), 0).alias("username"),
        _name(F.col("attrs"), 1).alias("full_name"),
        "rank",
    )


def follower_pagerank_top(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-ranked users of the whole follower graph, with or without a profile."""
    best = frozen(top_k(follower_pagerank(spark, data_dir), [F.col("rank").desc(), F.col("id").asc()], k, "position"))
    named = attach_profiles(best.select("id"), read_table(spark, data_dir, "profiles"))
    return best.join(named, "id").select("position", "id", F.get("attrs", 0).alias("username"), "rank")


FOLLOWER_PAGERANK_TOP_SQL = f"""
SELECT (row_number() OVER (ORDER BY r.rank DESC, r.id))::INTEGER AS position, r.id, p.attrs[1] AS username, r.rank
FROM ({FOLLOWER_PAGERANK_SQL}) r
LEFT JOIN (SELECT user_id, min(attrs) AS attrs FROM profiles GROUP BY user_id) p ON p.user_id = r.id
ORDER BY position LIMIT 5
"""


def follower_tuple_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write follow pairs as '(src,dst)' lines to a new folder and parse them back."""
    path = path or new_scratch_path(spark, "follower-tuples")
    write_tuple_text(followers(spark, data_dir), path, ["src", "dst"])
    return read_tuple_text(spark, path, [("src", "long"), ("dst", "long")])


FOLLOWER_TUPLE_ROUNDTRIP_SQL = "SELECT src, dst FROM followers"

TOP_RANKED_PROFILES_SQL = (
    _FOLLOWER_VERTICES_SQL.replace("WITH ", "WITH RECURSIVE ", 1)
    + """, valid AS (SELECT id, attrs FROM fv WHERE len(attrs) = 2),
g_edges AS (SELECT src, dst FROM followers WHERE src IN (SELECT id FROM valid) AND dst IN (SELECT id FROM valid)),
g_ids AS (SELECT id FROM valid)"""
    + _PAGERANK_STEPS_SQL
    + """
SELECT position, id, username, full_name, rank FROM (
  SELECT (row_number() OVER (ORDER BY r.rank DESC, r.id))::INTEGER AS position, r.id,
         v.attrs[1] AS username, v.attrs[2] AS full_name, r.rank
  FROM ranked r JOIN valid v ON v.id = r.id
) WHERE position <= 5
"""
)


def follower_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triangles of linked users around every user, to find close-knit groups."""
    return triangle_counts(followers(spark, data_dir))


FOLLOWER_TRIANGLES_SQL = """
WITH links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM followers WHERE src <> dst),
t AS (
  SELECT x.a, x.b, y.b AS c FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b
),
n AS (SELECT id, count(*) AS n FROM (SELECT unnest([a, b, c]) AS id FROM t) GROUP BY id)
SELECT id, coalesce(n, 0) AS triangles
FROM (SELECT src AS id FROM followers UNION SELECT dst FROM followers) LEFT JOIN n USING (id)
"""


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts most often followed by those a user follows (ties: smallest id).

    Paths through most accounts are followed one by one.  A hub, an account with many followers
    and many follows, would give their product.  So users who follow the same hubs share one
    ranking of what those hubs follow.  Of it, a user needs only the first ``k`` places, and one
    more for each account that the user follows and for the user.

    All rows of a user then meet in one partition, or in several if they are very many, and only
    the best ``k`` of each move on.  The number of partitions follows the number of paths.
    """
    follows = frozen(followers(spark, data_dir).where("src != dst").select("src", "dst").distinct())
    first = follows.select(F.col("src").alias("user_id"), F.col("dst").alias("via"))
    second = follows.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    links = lambda paths, name: paths.groupBy("via").agg(F.count(F.lit(1)).alias(name))
    between = frozen(links(first, "followers").join(links(second, "leads"), "via"))
    is_hub = (F.col("followers") > HUB_LINKS) & (F.col("leads") > HUB_LINKS)
    hubs = between.where(is_hub).select("via")
    direct = first.join(between.where(~is_hub).select("via", "leads"), "via", "left")
    users = frozen(direct.groupBy("user_id").agg((F.count("via") + k + 1).alias("places"), F.sum(F.coalesce("leads", F.lit(0))).alias("paths")))

    to_hubs = first.join(hubs, "via", "left_semi").groupBy("user_id").agg(F.array_sort(F.collect_set("via")).alias("hubs"))
    sized = to_hubs.join(users.drop("paths"), "user_id")
    circles = frozen(sized.groupBy("hubs").agg(F.min("user_id").alias("circle"), F.max("places").alias("most")))
    members = frozen(sized.join(circles, "hubs").select("user_id", "circle", "places"))
    shared = frozen(
        circles.select("circle", F.explode("hubs").alias("via")).join(second, "via").groupBy("circle", "suggested_id").agg(F.count("via").alias("by_hubs"))
    )
    place = F.row_number().over(Window.partitionBy("circle").orderBy(F.col("by_hubs").desc(), F.col("suggested_id").asc()))
    ranking = shared.withColumn("place", place.cast("long")).join(circles.select("circle", "most"), "circle").where("place <= most")
    by_hubs = members.select("user_id", "circle", F.explode(F.sequence(F.lit(1).cast("long"), "places")).alias("place")).join(
        frozen(ranking.drop("most")), ["circle", "place"]
    )

    # Only accounts that a hub follows can have a count by hubs to add.
    known = frozen(second.join(hubs, "via", "left_semi").select("suggested_id").distinct())
    steps = lambda kind: direct.where("leads IS NOT NULL").join(second.join(known, "suggested_id", kind), "via").select("user_id", "suggested_id")
    others = steps("left_semi").groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("others"))
    both = others.join(members, "user_id", "left").join(shared, ["circle", "suggested_id"], "left")
    # What a user already follows meets the candidates in the same aggregate, with a mark that rules it out.
    met = (
        steps("left_anti").select("user_id", "suggested_id", F.lit(1).cast("long").alias("step"), F.lit(None).cast("long").alias("total"))
        .unionAll(both.select("user_id", "suggested_id", F.lit(None), F.col("others") + F.coalesce("by_hubs", F.lit(0))))
        .unionAll(by_hubs.select("user_id", "suggested_id", F.lit(None), "by_hubs"))
        .where("user_id != suggested_id")
        .unionAll(follows.select("src", "dst", F.lit(None), F.lit(None)))
    )
    rows = F.col("paths") + 2 * F.col("places")
    parts = users.agg(F.ceil(F.sum(rows) / ROWS_PER_PART)).first()[0] or 1
    # At most one user for each partition, so few enough to broadcast.
    crowded = users.where(rows > ROWS_PER_PART).select("user_id", F.ceil(rows / ROWS_PER_PART).alias("shares"))
    share = F.coalesce(F.pmod(F.xxhash64("suggested_id"), "shares"), F.lit(0))
    candidates = (
        met.join(F.broadcast(crowded), "user_id", "left")
        .withColumn("share", share)
        .repartition(parts, "user_id", "share")
        .groupBy("user_id", "share", "suggested_id")
        .agg(F.greatest(F.sum("step"), F.max("total")).alias("shared"), F.bool_or(F.coalesce("step", "total").isNull()).alias("followed"))
    )
    best = top_k_per_group(
        candidates.where("NOT followed").drop("followed", "share"), ["user_id"], [F.col("shared").desc(), F.col("suggested_id").asc()], k
    )
    return best.select("user_id", F.col("rank").cast("int").alias("rank"), "suggested_id", "shared")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM followers WHERE src <> dst),
c AS (SELECT a.src AS user_id, b.dst AS suggested_id, count(*) AS shared
      FROM e a JOIN e b ON b.src = a.dst WHERE b.dst <> a.src GROUP BY ALL),
r AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, suggested_id)::INTEGER AS rank,
             suggested_id, shared
      FROM c ANTI JOIN e ON e.src = c.user_id AND e.dst = c.suggested_id)
SELECT user_id, rank, suggested_id, shared FROM r WHERE rank <= 10
"""
