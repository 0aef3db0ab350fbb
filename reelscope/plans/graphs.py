"""Director collaboration: groups of directors linked by co-directing and their
PageRank on the co-directing graph, over both platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import graph
from reelscope.sources import catalog


def co_director_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each director piece with its component (least linked piece) and component size."""
    t = catalog.titles(spark, data_dir).select("director")
    out = graph.components_with_size(graph.credit_nodes(t), graph.credit_links(t))
    return out.withColumnRenamed("node", "director")


def collaboration_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each director piece with its PageRank score (damping 0.85, scores sum to 1)."""
    t = catalog.titles(spark, data_dir).select("director")
    return graph.pagerank(graph.credit_nodes(t), graph.credit_edges(t)).withColumnRenamed(
        "node", "director")


# Components by label propagation in a recursive statement: every node
# collects the names of all nodes it reaches and keeps the least.  The work
# grows with the square of the component sizes, so it suits test scales.
CO_DIRECTOR_COMPONENTS_SQL = """
WITH RECURSIVE
p AS (SELECT DISTINCT list_distinct(list_filter(string_split(director, ', '), lambda x: x <> '')) AS l
      FROM catalog_titles WHERE director IS NOT NULL),
pieces AS (SELECT l, unnest(l) AS x FROM p),
nodes AS (SELECT DISTINCT x AS n FROM pieces),
e AS (SELECT DISTINCT a.x AS s, b.x AS d FROM pieces a JOIN pieces b ON a.l = b.l AND a.x <> b.x),
r(n, m) AS (SELECT n, n FROM nodes UNION SELECT e.d, r.m FROM r JOIN e ON e.s = r.n),
c AS (SELECT n, min(m) AS component FROM r GROUP BY n)
SELECT n AS director, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""
