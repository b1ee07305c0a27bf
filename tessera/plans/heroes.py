"""Hero co-appearance graph jobs: degrees, most connected heroes, separation, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, relational
from tessera.sources import tables


def hero_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges_from_adjacency(tables.hero_lines(spark, data_dir))


def hero_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct co-appearance partners per hero with at least one out-edge."""
    return graph.degrees(hero_edges(spark, data_dir))


def most_connected_heroes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` heroes with highest degree (id ascending on ties) and their names."""
    top = relational.top_k(hero_degrees(spark, data_dir), [F.desc("degree")], ["hero_id"], n)
    return relational.attach_names(top, tables.hero_names(spark, data_dir), "hero_id").select(
        "hero_id", "name", "degree"
    ).orderBy(F.desc("degree"), "hero_id")


def hero_separation(spark: SparkSession, data_dir: str, source: int = 10, target: int = 20,
                    max_depth: int = 10) -> DataFrame:
    """Least hops from ``source`` to ``target`` (NULL beyond ``max_depth``) and the hit count."""
    return graph.separation(hero_edges(spark, data_dir), source, target, max_depth)


def hero_distances(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Least hop count from ``source`` to every hero within ``max_depth`` hops."""
    return graph.distances(hero_edges(spark, data_dir), source, max_depth)


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest hero id of each hero's undirected connected component."""
    return graph.connected_components(tables.hero_lines(spark, data_dir))


def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every hero: one counts for more when linked from influential heroes."""
    nodes = graph.nodes_of(tables.hero_lines(spark, data_dir))
    return graph.pagerank(hero_edges(spark, data_dir), nodes).select(F.col("node").alias("hero_id"), "rank")


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the partners of every hero are linked with one another."""
    nodes = graph.nodes_of(tables.hero_lines(spark, data_dir))
    return graph.clustering(hero_edges(spark, data_dir), nodes).withColumnRenamed("node", "hero_id")


def hero_names_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hero: names and distinct neighbours side by side, empty arrays where a side is missing."""
    rows = graph.adjacency_rows(tables.hero_lines(spark, data_dir))
    links = rows.select(F.col("src").alias("hero_id"), F.explode_outer("neighbours").alias("dst"))
    names = tables.hero_names(spark, data_dir)
    lg = links.groupBy("hero_id").agg(F.array_sort(F.collect_set("dst")).alias("neighbours"))
    ng = names.groupBy("hero_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return ng.join(lg, "hero_id", "full").select(
        "hero_id",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        F.coalesce("neighbours", F.array().cast("array<bigint>")).alias("neighbours"),
    )


_EDGES_CTE = r"""
toks AS (
  SELECT list_filter(regexp_split_to_array(value, '\s+'), lambda t: t <> '') AS t FROM hero_lines
),
rows AS (SELECT CAST(t[1] AS BIGINT) AS src, t[2:] AS nb FROM toks WHERE len(t) > 0),
edges AS (SELECT DISTINCT src, CAST(UNNEST(nb) AS BIGINT) AS dst FROM rows)"""

HERO_DEGREES_SQL = f"""
WITH {_EDGES_CTE}
SELECT src AS hero_id, COUNT(*) AS degree FROM edges GROUP BY src
"""

MOST_CONNECTED_HEROES_SQL = f"""
WITH {_EDGES_CTE},
d AS (SELECT src AS hero_id, COUNT(*) AS degree FROM edges GROUP BY src ORDER BY degree DESC, hero_id LIMIT 20)
SELECT d.hero_id, n.name, d.degree FROM d LEFT JOIN hero_names n ON n.hero_id = d.hero_id
ORDER BY d.degree DESC, d.hero_id
"""


def _bfs_sql(source: int) -> str:
    return f"""
WITH RECURSIVE {_EDGES_CTE.strip()},
walk(node, depth) AS (
  SELECT CAST({source} AS BIGINT), 0
  UNION
  SELECT e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.depth < 10
),
dist AS (SELECT node, MIN(depth) AS d FROM walk GROUP BY node)"""


HERO_DISTANCES_SQL = f"""
{_bfs_sql(1)}
SELECT node AS hero_id, CAST(d AS INTEGER) AS distance FROM dist
"""

HERO_SEPARATION_SQL = f"""
{_bfs_sql(10)},
t AS (SELECT MIN(d) AS d FROM dist WHERE node = 20),
h AS (SELECT COUNT(DISTINCT e.src) AS hits FROM edges e JOIN dist ON dist.node = e.src, t
      WHERE e.dst = 20 AND dist.d = t.d - 1)
SELECT CAST(t.d AS INTEGER) AS distance, CASE WHEN t.d IS NULL OR t.d = 0 THEN 0 ELSE h.hits END AS hits FROM t, h
"""

HERO_NAMES_AND_LINKS_SQL = f"""
WITH {_EDGES_CTE},
srcs AS (SELECT DISTINCT src AS hero_id FROM rows),
lg AS (SELECT s.hero_id, list_sort(list(DISTINCT e.dst) FILTER (WHERE e.dst IS NOT NULL)) AS neighbours
       FROM srcs s LEFT JOIN edges e ON e.src = s.hero_id GROUP BY s.hero_id),
ng AS (SELECT hero_id, list_sort(list(name)) AS names FROM hero_names GROUP BY hero_id)
SELECT COALESCE(ng.hero_id, lg.hero_id) AS hero_id, COALESCE(ng.names, []) AS names,
       COALESCE(lg.neighbours, CAST([] AS BIGINT[])) AS neighbours
FROM ng FULL OUTER JOIN lg ON ng.hero_id = lg.hero_id
"""

HERO_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE.strip()},
und AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
nodes AS (SELECT src AS node FROM rows UNION SELECT CAST(UNNEST(nb) AS BIGINT) FROM rows),
reach(node, r) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, und.b FROM reach JOIN und ON und.a = reach.r
)
SELECT node AS hero_id, MIN(r) AS component_id FROM reach GROUP BY node
"""

HERO_CLUSTERING_SQL = f"""
WITH {_EDGES_CTE},
und AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
nodes AS (SELECT src AS node FROM rows UNION SELECT CAST(UNNEST(nb) AS BIGINT) FROM rows),
deg AS (SELECT a, COUNT(*) AS n FROM und GROUP BY a),
tri AS (SELECT x.a, COUNT(*) AS n FROM und x JOIN und y ON y.a = x.a AND y.b > x.b JOIN und z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT node AS hero_id, COALESCE(deg.n, 0) AS partners, COALESCE(tri.n, 0) AS triangles,
       CASE WHEN deg.n > 1 THEN COALESCE(tri.n, 0) / (deg.n * (deg.n - 1) / 2) ELSE 0.0 END AS clustering
FROM nodes LEFT JOIN deg ON deg.a = node LEFT JOIN tri ON tri.a = node
"""
