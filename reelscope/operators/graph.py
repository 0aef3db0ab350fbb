"""Graph algorithms on the co-directing graph, as iterative DataFrame jobs.

Nodes are director pieces; two pieces are linked when they are credited on
the same title.  Edges are generated inside each row from its own (short)
director list, so no join or grouping pairs up titles.

Both algorithms iterate joins and aggregates over node and edge tables.  The
lineage is cut with reliable checkpoints (``DataFrame.checkpoint`` into the
cluster's checkpoint folder) -- every round for components, every ten rounds
for PageRank -- so a lost executor recomputes at most a few rounds, and each
convergence test is a single scalar read from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import pieces
from reelscope.session import reliable_checkpoint


def pairs_of(items: Column) -> Column:
    """All pairs (a, b) with a < b of a sorted, duplicate-free list, built inside the row."""
    return F.flatten(F.transform(
        items, lambda x, i: F.transform(F.slice(items, i + 2, F.greatest(F.size(items), F.lit(1))),
                                        lambda y: F.struct(x.alias("src"), y.alias("dst")))))


def credit_nodes(titles: DataFrame, column: str = "director") -> DataFrame:
    """Distinct non-empty pieces of a credit field, over all rows."""
    return (titles.select(F.explode(pieces(column, keep_empty=False)).alias("node"))
            .distinct())


def _credit_lists(titles: DataFrame, column: str) -> DataFrame:
    """The sorted distinct pieces of each row that credits at least two."""
    lists = titles.select(F.array_sort(F.array_distinct(pieces(column, keep_empty=False))).alias("l"))
    return lists.where(F.size("l") > 1)


def credit_links(titles: DataFrame, column: str = "director") -> DataFrame:
    """Edges from the first piece of each row to its others: the same components as all pairs, with fewer edges."""
    return (_credit_lists(titles, column)
            .select(F.get("l", F.lit(0)).alias("src"), F.explode(F.slice("l", F.lit(2), F.size("l"))).alias("dst")).distinct())


def credit_edges(titles: DataFrame, column: str = "director") -> DataFrame:
    """Undirected edges (src < dst) between distinct pieces credited on the same row."""
    return (_credit_lists(titles, column).select(F.explode(pairs_of(F.col("l"))).alias("e"))
            .select("e.src", "e.dst").distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the least node of its connected component.

    Each round a node takes the least label among itself and its neighbours
    (a min-aggregate with partial aggregation, so a node with many
    neighbours is reduced per task), then jumps to its label's label
    (pointer jumping), which shortens long chains quickly; the number of
    rounds grows with the logarithm of the longest shortest path.  Every
    round is checkpointed (it reads the previous labels several times).
    Rounds stop when no label changes; not converging within ``max_rounds``
    is an error rather than a partial answer.
    """
    arcs = _both_ways(edges).persist()
    labels = nodes.select("node", F.col("node").alias("label"))
    try:
        for _ in range(max_rounds):
            # The node's own row carries its current label, so the previous
            # label is known without joining the previous round again.
            offers = (arcs.join(labels.withColumnRenamed("node", "src"), "src")
                      .select(F.col("dst").alias("node"), "label", F.lit(None).alias("before")))
            own = labels.select("node", "label", F.col("label").alias("before"))
            best = (own.unionByName(offers).groupBy("node")
                    .agg(F.min("label").alias("label"), F.max("before").alias("before")))
            parents = best.select(F.col("node").alias("label"), F.col("label").alias("grand"))
            nxt = reliable_checkpoint(
                best.join(parents, "label", "left")
                .select("node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label")))
                        .alias("label"), "before"))
            changed = nxt.where(F.col("label") != F.col("before")).limit(1).count()
            labels = nxt.select("node", "label")
            if changed == 0:
                return labels
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    finally:
        arcs.unpersist()


def components_with_size(nodes: DataFrame, edges: DataFrame, **kw) -> DataFrame:
    """(node, component, size) for every node."""
    labels = connected_components(nodes, edges, **kw)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node"), F.col("label").alias("component"), "size"))


def _solve(weighted: DataFrame, x: DataFrame, damping: float, tol: float,
           max_rounds: int, checkpoint_every: int) -> DataFrame:
    """Solve ``x = 1 + d * P x`` over weighted arcs (src, dst, w, own) by Chebyshev iteration.

    Links go both ways, so the eigenvalues of ``d * P`` are real and lie between -d and d.  Each
    round therefore steps beyond the plain iteration, by a factor known in advance, and the error
    shrinks by 0.56 instead of 0.85 at d = 0.85.  At every checkpoint the largest relative change
    that a plain step would make is tested; not reaching ``tol`` within ``max_rounds`` is an error.
    """
    stride, x = 1.0, x.select("node", "x", F.lit(0.0).alias("before"))
    for i in range(max_rounds):
        own = lambda column: F.max(F.when(F.col("own"), F.col(column)))
        step = (weighted.join(x.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"))
                .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("x") * F.col("w"))).alias("plain"),
                     own("x").alias("old"), own("before").alias("before")))
        if (i + 1) % checkpoint_every == 0:
            step = reliable_checkpoint(step)
            delta = step.agg(F.max(F.abs(F.col("plain") - F.col("old")) / F.col("plain"))).first()[0]
            if delta is None or delta < tol:
                return step.select("node", F.col("plain").alias("x"))
        x = step.select("node", (F.col("before") + F.lit(stride) * (F.col("plain") - F.col("before"))).alias("x"),
                        F.col("old").alias("before"))
        stride = 1 / (1 - damping ** 2 / 2) if i == 0 else 1 / (1 - damping ** 2 * stride / 4)
    raise RuntimeError(f"PageRank did not converge to {tol} in {max_rounds} rounds")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, accuracy: float = 1e-7,
             max_rounds: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """PageRank on an undirected graph; nodes without neighbours share their mass uniformly.

    With N nodes the scores solve
    ``s(v) = (1 - d) / N + d * (sum over neighbours u of s(u) / deg(u) + D / N)``
    where D is the total score of nodes without neighbours.  The uniform
    terms are the same for every node, so ``s = x / sum(x)`` where ``x``
    solves ``x = 1 + d * P x``.  A node without neighbours has ``x = 1``.  For the others the
    equation is iterated with a join and an aggregate per round.  The sum of ``x`` over a component of n
    nodes is known to be n / (1 - d); starting from it, spread by degree, saves rounds.
    ``accuracy`` bounds the relative error of ``x``.
    """
    comps = components_with_size(nodes, edges).persist()
    arcs = _both_ways(edges)
    degree = arcs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # Each linked node also gets a weight-0 arc to itself carrying its current value, so one
    # join per round yields the new and the old value.
    weighted = (arcs.join(degree, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"), F.lit(False).alias("own"))
                .unionByName(degree.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("w"),
                                           F.lit(True).alias("own")))
                .repartition("src").persist())
    try:
        scores = comps.where(F.col("size") == 1).select("node", F.lit(1.0).alias("x"))
        if not weighted.isEmpty():
            linked = comps.join(degree.withColumnRenamed("src", "node"), "node")
            ends = linked.groupBy("component").agg(F.sum("deg").alias("ends"))
            start = reliable_checkpoint(linked.join(ends, "component").select(
                "node", (F.col("deg") * F.col("size") / F.col("ends") / F.lit(1 - damping)).alias("x")))
            change = accuracy * (1 - damping) / damping
            scores = scores.unionByName(_solve(weighted, start, damping, change, max_rounds, checkpoint_every))
        scores = reliable_checkpoint(scores)
        total = scores.agg(F.sum("x")).first()[0]
        return scores.select("node", (F.col("x") / F.lit(total)).alias("score"))
    finally:
        weighted.unpersist()
        comps.unpersist()
