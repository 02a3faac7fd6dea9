"""Network questions: routes between airports and co-star links between actors.

The route graph is bounded by the number of airport pairs however many
flights there are, though it can be dense (tens of thousands of routes among
a few hundred codes); the co-star graph grows with the cast table. Both are
handled by the iterative operators in ``tablecraft.operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.graph import (
    bipartite_distances,
    connected_components,
    pagerank,
    shared_group_pairs,
    shortest_hops,
)
from tablecraft.sources import load_table


def flown_route_edges(flights: DataFrame) -> DataFrame:
    """Directed airport pairs with at least one flight that was not cancelled."""
    flown = flights.where(F.col("CANCELLED") == 0)
    return flown.select(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst")).distinct()


def route_hops(flights: DataFrame) -> DataFrame:
    """Fewest flight legs between every ordered pair of airports over routes actually flown."""
    hops = shortest_hops(flown_route_edges(flights).where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    return hops.select(
        F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"), F.col("hops").cast("int").alias("hops")
    )


def route_hops_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_hops(load_table(spark, tables_dir, "flights"))


def airport_rank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-11) -> DataFrame:
    """PageRank of airports over routes weighted by flights that were not cancelled.

    Nodes are all airport codes seen in either role, cancelled flights included.
    """
    codes = flights.select(F.explode(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("node"))
    nodes = codes.where(F.col("node").isNotNull()).distinct()
    edges = (
        flights.where(F.col("CANCELLED") == 0)
        .groupBy(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )
    ranks = pagerank(edges, nodes, damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("airport_code"), "rank")


def airport_rank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_rank(load_table(spark, tables_dir, "flights"))


def cast_memberships(movie_actors: DataFrame) -> DataFrame:
    """Cast rows as graph memberships: the actor is the node, the movie its group."""
    return movie_actors.select(F.col("actor_id").alias("node"), F.col("movie_id").alias("group"))


def costar_components(movie_actors: DataFrame) -> DataFrame:
    """Each actor's co-star component (its smallest actor id) and the component's size."""
    comp = connected_components(cast_memberships(movie_actors))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, ["component"]).select(F.col("node").alias("actor_id"), "component", "component_size")


def costar_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costar_components(load_table(spark, tables_dir, "movie_actors"))


def actor_separation(movie_actors: DataFrame, source_actor_id: int | None = None) -> DataFrame:
    """Degrees of separation from one actor (by default the smallest id) to every reachable actor."""
    if source_actor_id is None:
        source = movie_actors.agg(F.min("actor_id").alias("node"))
    else:
        source = movie_actors.sparkSession.createDataFrame([(source_actor_id,)], "node bigint")
    dist = bipartite_distances(cast_memberships(movie_actors), source.where(F.col("node").isNotNull()))
    return dist.select(F.col("node").alias("actor_id"), F.col("degree").cast("int").alias("degree"))


def actor_separation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_separation(load_table(spark, tables_dir, "movie_actors"))


def costar_pairs(movie_actors: DataFrame, min_shared: int = 2, max_cast: int = 1000) -> DataFrame:
    """Actor pairs (smaller id first) who played together in at least ``min_shared`` distinct movies."""
    pairs = shared_group_pairs(cast_memberships(movie_actors), min_shared, max_cast)
    return pairs.select(
        F.col("node_a").alias("actor_a"), F.col("node_b").alias("actor_b"), F.col("shared").alias("shared_movies")
    )


def costar_pairs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costar_pairs(load_table(spark, tables_dir, "movie_actors"))


# The same answer in DuckDB SQL, for the tests, where plain SQL states it.
COSTAR_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT movie_id, actor_id FROM movie_actors)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_movies
FROM c a JOIN c b ON a.movie_id = b.movie_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ROUTE_HOPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT ORIGIN_AIRPORT AS src, DESTINATION_AIRPORT AS dst FROM flights
  WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
    AND ORIGIN_AIRPORT <> DESTINATION_AIRPORT
), bfs(src, dst, hops) USING KEY (src, dst) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT b.src, e.dst, b.hops + 1
  FROM bfs b JOIN e ON b.dst = e.src
  WHERE b.src <> e.dst AND NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.src = b.src AND r.dst = e.dst)
)
SELECT src AS from_airport, dst AS to_airport, CAST(hops AS INTEGER) AS hops FROM bfs
"""

ACTOR_SEPARATION_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT actor_id, movie_id FROM movie_actors),
bfs(actor_id, degree) USING KEY (actor_id) AS (
  SELECT min(actor_id), 0 FROM movie_actors
  UNION
  SELECT DISTINCT m2.actor_id, b.degree + 1
  FROM bfs b JOIN m m1 ON m1.actor_id = b.actor_id JOIN m m2 ON m2.movie_id = m1.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.actor_id = m2.actor_id)
)
SELECT actor_id, CAST(degree AS INTEGER) AS degree FROM bfs
"""

COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT actor_id, movie_id FROM movie_actors),
cc(actor_id, comp) USING KEY (actor_id) AS (
  SELECT DISTINCT actor_id, actor_id FROM m
  UNION
  SELECT m2.actor_id, min(c.comp)
  FROM cc c JOIN m m1 ON m1.actor_id = c.actor_id JOIN m m2 ON m2.movie_id = m1.movie_id
  JOIN recurring.cc r ON r.actor_id = m2.actor_id
  GROUP BY m2.actor_id, r.comp
  HAVING min(c.comp) < r.comp
)
SELECT actor_id, comp AS component, count(*) OVER (PARTITION BY comp) AS component_size FROM cc
"""
