"""The on-time route graph of the flight table and its analytics.

Route rows are flights that arrived on time (``arrdelay = 0``).  Vertices are
their origin airports, named by their smallest code, plus destination-only
airports under the default name ``nowhere``; edges are the distinct
(origin, destination, distance) triples, so a route reported with two
distances gives two parallel edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import format_sentence, shift_scale
from sparkworks.operators.graph import Graph, cheapest_paths, connected_components, degrees, frozen, max_degree, triplets
from sparkworks.operators.joins import lookup_names
from sparkworks.operators.ranking import global_rank, top_k_per_group
from sparkworks.operators.tables import arg_max, counts_side_by_side
from sparkworks.session import read_table

# Name given to airports that appear only as a destination.
DEFAULT_AIRPORT = "nowhere"


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that arrived on time, the rows the route graph is built from."""
    return read_table(spark, data_dir, "flights").filter(F.col("arrdelay") == 0)


def route_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The on-time route graph: airport vertices and distinct route edges."""
    rows = route_rows(spark, data_dir)
    ends = rows.select(
        F.inline(
            F.array(
                F.struct(F.col("org_id").alias("id"), F.col("origin").alias("code"), F.lit(False).alias("is_default")),
                F.struct(F.col("dest_id").alias("id"), F.lit(None).cast("string").alias("code"), F.lit(True).alias("is_default")),
            )
        )
    )
    vertices = (
        ends.groupBy("id")
        .agg(F.min("code").alias("code"), F.min("is_default").alias("is_default"))
        .select("id", F.when(F.col("is_default"), F.lit(DEFAULT_AIRPORT)).otherwise(F.col("code")).alias("code"), "is_default")
    )
    edges = rows.select(
        F.col("org_id").alias("src"), F.col("dest_id").alias("dst"), F.col("dist").alias("distance")
    ).distinct()
    return Graph(vertices, edges)


_ROUTES_SQL = """
WITH r AS (SELECT * FROM flights WHERE arrdelay = 0),
v AS (
  SELECT org_id AS id, min(origin) AS code, false AS is_default FROM r GROUP BY org_id
  UNION ALL
  SELECT DISTINCT dest_id AS id, 'nowhere' AS code, true AS is_default FROM r
  WHERE dest_id NOT IN (SELECT org_id FROM r)
),
e AS (SELECT DISTINCT org_id AS src, dest_id AS dst, dist AS distance FROM r),
d AS (
  SELECT id, count(*) FILTER (WHERE side = 'in') AS in_degree, count(*) FILTER (WHERE side = 'out') AS out_degree
  FROM (SELECT src AS id, 'out' AS side FROM e UNION ALL SELECT dst AS id, 'in' AS side FROM e) GROUP BY id
)
"""


def route_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport vertices of the route graph with their codes."""
    return route_graph(spark, data_dir).vertices


ROUTE_GRAPH_VERTICES_SQL = _ROUTES_SQL + "SELECT id, code, is_default FROM v"


def route_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (origin, destination, distance) route edges."""
    return route_graph(spark, data_dir).edges


ROUTE_GRAPH_EDGES_SQL = _ROUTES_SQL + "SELECT src, dst, distance FROM e"


def route_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the route graph."""
    g = route_graph(spark, data_dir)
    return counts_side_by_side({"vertices": g.vertices, "edges": g.edges})


ROUTE_GRAPH_SIZE_SQL = _ROUTES_SQL + "SELECT (SELECT count(*) FROM v) AS vertices, (SELECT count(*) FROM e) AS edges"


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route edges with the codes of both airports."""
    g = route_graph(spark, data_dir)
    return triplets(g, {"code": "code"}).select("src", "dst", "distance", "src_code", "dst_code")


ROUTE_TRIPLETS_SQL = _ROUTES_SQL + """
SELECT e.src, e.dst, e.distance, s.code AS src_code, t.code AS dst_code
FROM e JOIN v s ON s.id = e.src JOIN v t ON t.id = e.dst
"""


def long_routes(spark: SparkSession, data_dir: str, min_distance: int = 1000) -> DataFrame:
    """Routes longer than ``min_distance``, ranked longest first, as sentences."""
    longer = route_triplets(spark, data_dir).filter(F.col("distance") > min_distance)
    ranked = global_rank(longer, [F.col("distance").desc(), F.col("src").asc(), F.col("dst").asc()], "rank")
    return ranked.select(
        F.col("rank").cast("int"),
        "src",
        "dst",
        "distance",
        "src_code",
        "dst_code",
        format_sentence("Distance %d from %s to %s.", "distance", "src_code", "dst_code").alias("sentence"),
    )


LONG_ROUTES_SQL = _ROUTES_SQL + """
SELECT (row_number() OVER (ORDER BY e.distance DESC, e.src, e.dst))::INTEGER AS rank,
       e.src, e.dst, e.distance, s.code AS src_code, t.code AS dst_code,
       'Distance ' || e.distance || ' from ' || s.code || ' to ' || t.code || '.' AS sentence
FROM e JOIN v s ON s.id = e.src JOIN v t ON t.id = e.dst
WHERE e.distance > 1000
"""


def route_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every airport in the route graph."""
    return degrees(route_graph(spark, data_dir).edges)


ROUTE_DEGREES_SQL = _ROUTES_SQL + "SELECT id, in_degree, out_degree, in_degree + out_degree AS degree FROM d"


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport of highest in, out and total degree (ties: smallest id)."""
    g = route_graph(spark, data_dir)
    columns = {"in": "in_degree", "out": "out_degree", "total": "degree"}
    # One aggregate finds all three; the smallest struct has the highest degree, then the smallest id.
    best = degrees(g.edges).agg(*[F.min(F.struct((-F.col(c)).alias("v"), "id")).alias(c) for c in columns.values()])
    rows = best.select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("direction"), F.col(c)["id"].alias("id"), (-F.col(c)["v"]).alias("degree")) for d, c in columns.items()]))
    )
    return lookup_names(rows, g.vertices.select("id", "code"), "id").select("direction", "id", "code", "degree")


BUSIEST_AIRPORTS_SQL = _ROUTES_SQL + """
SELECT direction, b.id, v.code, b.degree FROM (
  SELECT 'in' AS direction, arg_min(id, (-in_degree, id)) AS id, max(in_degree) AS degree FROM d
  UNION ALL SELECT 'out', arg_min(id, (-out_degree, id)), max(out_degree) FROM d
  UNION ALL SELECT 'total', arg_min(id, (-(in_degree + out_degree), id)), max(in_degree + out_degree) FROM d
) b LEFT JOIN v ON v.id = b.id
"""


def top_hubs(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` airports with most incoming and most outgoing routes."""
    g = route_graph(spark, data_dir)
    sides = degrees(g.edges).select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("direction"), "id", F.col(c).alias("routes")) for d, c in (("in", "in_degree"), ("out", "out_degree"))]))
    )
    rows = top_k_per_group(sides, ["direction"], [F.col("routes").desc(), F.col("id").asc()], k, "rank")
    return lookup_names(rows, g.vertices.select("id", "code"), "id").select("direction", "rank", "id", "code", "routes")


TOP_HUBS_SQL = _ROUTES_SQL + """
SELECT h.direction, h.rank, h.id, v.code, h.routes FROM (
  SELECT * FROM (SELECT 'in' AS direction, (row_number() OVER (ORDER BY in_degree DESC, id))::INTEGER AS rank, id, in_degree AS routes FROM d) WHERE rank <= 3
  UNION ALL
  SELECT * FROM (SELECT 'out' AS direction, (row_number() OVER (ORDER BY out_degree DESC, id))::INTEGER AS rank, id, out_degree AS routes FROM d) WHERE rank <= 3
) h LEFT JOIN v ON v.id = h.id
"""


def fares(edges: DataFrame) -> DataFrame:
    """Fare of a route: ``50 + distance / 20``."""
    return edges.withColumn("fare", shift_scale("distance", 50.0, 20.0))


def route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route edges with their fares."""
    return fares(route_graph(spark, data_dir).edges)


ROUTE_FARES_SQL = _ROUTES_SQL + "SELECT src, dst, distance, 50.0 + distance / 20.0 AS fare FROM e"


def busiest_source(edges: DataFrame) -> int | None:
    """The vertex with the most out-edges (ties: smallest id)."""
    row = arg_max(degrees(edges), "id", "out_degree").collect()
    return None if not row else row[0]["id"]


CHEAPEST_FARES_SQL = _ROUTES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, src AS (
  SELECT arg_min(id, (-out_degree, id)) AS id FROM d
), walk(id, cost) USING KEY (id) AS (
  SELECT id, 0.0::DOUBLE FROM src
  UNION
  SELECT e.dst, min(w.cost + 50.0 + e.distance / 20.0) FROM walk w JOIN e ON e.src = w.id
  LEFT JOIN recurring.walk r ON r.id = e.dst
  GROUP BY e.dst HAVING min(w.cost + 50.0 + e.distance / 20.0) < coalesce(min(r.cost), 1e308)
)
SELECT v.id, w.cost FROM v LEFT JOIN walk w ON w.id = v.id
"""


def cheapest_fares(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Lowest total fare from ``source`` (default: the busiest origin) to every airport."""
    g = route_graph(spark, data_dir)
    if source is None:
        source = busiest_source(g.edges)
    return cheapest_paths(fares(g.edges), g.vertices, source, "fare")


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every airport, regional airfields included, and whether the busiest airport reaches it.

    Components ignore the direction of routes; ``reachable`` follows it.
    """
    columns = ["org_id", "dest_id", "dist", "arrdelay"]
    regional = read_table(spark, data_dir, "regional_flights").select(*columns)
    landed = read_table(spark, data_dir, "flights").select(*columns).unionByName(regional).filter("arrdelay = 0")
    edges = frozen(landed.select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"), "dist").distinct())
    components = frozen(connected_components(edges))
    hub = max_degree(edges, "total").first()
    if hub is None:
        return components.withColumn("reachable", F.lit(False))
    reached = cheapest_paths(edges.withColumn("fare", F.lit(0.0)), components, hub["id"])
    return components.join(reached, "id").select("id", "component", F.col("cost").isNotNull().alias("reachable"))
