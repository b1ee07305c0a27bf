"""Graph analytics over adjacency lines: edges, degrees, breadth-first search, components.

Iterative jobs keep the edge table cached and checkpoint the small per-level
state (frontier, visited set, labels) every round, so lineage stays flat and a
lost executor recomputes one level, not the whole search.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokens_on_whitespace
from tessera.runtime import checkpoint_root

#: Out-edges of a node that are kept in one list.
LINKS = 10_000


def adjacency_rows(lines: DataFrame, col: str = "value") -> DataFrame:
    """Per line: ``src`` (first token) and ``neighbours`` (the rest), as 64-bit ids.

    Empty tokens are dropped, so trailing spaces and blank lines change nothing;
    lines without any token disappear.  Tokens that are not integers become NULL
    and are left out.
    """
    toks = lines.select(tokens_on_whitespace(col).alias("_t")).filter(F.size("_t") > 0)
    return toks.select(
        F.get("_t", 0).try_cast("long").alias("src"),
        F.filter(
            F.transform(F.slice("_t", 2, F.size("_t")), lambda t: t.try_cast("long")),
            lambda x: x.isNotNull(),
        ).alias("neighbours"),
    ).filter(F.col("src").isNotNull())


def edges_from_adjacency(lines: DataFrame, col: str = "value") -> DataFrame:
    """Distinct directed edges ``(src, dst)``: the union of every line of a node."""
    rows = adjacency_rows(lines, col)
    return rows.select("src", F.explode("neighbours").alias("dst")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Distinct out-neighbours per node (nodes without out-edges are absent)."""
    return edges.groupBy(F.col("src").alias("hero_id")).agg(F.count(F.lit(1)).alias("degree"))


def nodes_of(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every id appearing as a source or neighbour token."""
    rows = adjacency_rows(lines, col)
    return rows.select(F.explode(F.array_union(F.array("src"), "neighbours")).alias("node")).distinct()


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _spread_edges(edges: DataFrame) -> DataFrame:
    """Edges cached once, dealt by both ends, so that those of a hub lie in many tasks.

    A small frontier is broadcast to them; with a large one, adaptive execution splits
    the hubs' partitions of the join.
    """
    return _persist(edges.select("src", "dst").repartition("src", "dst"))


def _expand(e: DataFrame, frontier: DataFrame, seen: list[DataFrame]) -> DataFrame:
    """Nodes one edge away from ``frontier`` that no earlier level holds, checkpointed."""
    reached = e.join(frontier, e["src"] == frontier["node"], "left_semi").select(F.col("dst").alias("node")).distinct()
    known = seen[0]
    for level in seen[1:]:
        known = known.unionByName(level)
    return reached.join(known, "node", "left_anti").checkpoint(eager=True)


def distances(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """Least hop count from ``source`` to every node reachable within ``max_depth`` edges.

    Level by level: the frontier's out-edges (a semi join on ``src``; the
    frontier is small and adaptive execution broadcasts it when it fits), minus
    nodes of earlier levels (an anti join).  Each level is checkpointed once and
    never rewritten; the loop stops at the first empty level.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = _spread_edges(edges)
    frontier = spark.createDataFrame([(int(source),)], "node long")
    levels = [frontier.select("node", F.lit(0).alias("distance"))]
    seen = [frontier]
    for depth in range(1, max_depth + 1):
        new = _expand(e, frontier, seen)
        if new.isEmpty():
            break
        levels.append(new.select("node", F.lit(depth).alias("distance")))
        seen.append(new)
        frontier = new
    e.unpersist()
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select(F.col("node").alias("hero_id"), F.col("distance").cast("int").alias("distance"))


def separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row ``(distance, hits)``: least hops from source to target within ``max_depth``
    (NULL if not reached) and the number of nodes one level earlier with an edge to
    the target.  Source equal to target gives distance 0 and 0 hits.

    One small action per level tells whether the new level is empty and whether
    it holds the target; the hit count is computed once, at the end.
    """
    spark = edges.sparkSession
    schema = "distance int, hits long"
    if source == target:
        return spark.createDataFrame([(0, 0)], schema)
    checkpoint_root(spark)
    e = _spread_edges(edges)
    frontier = spark.createDataFrame([(int(source),)], "node long")
    seen = [frontier]
    result = (None, 0)
    for depth in range(1, max_depth + 1):
        new = _expand(e, frontier, seen)
        probe = new.agg(F.count(F.lit(1)).alias("n"), F.max((F.col("node") == F.lit(target)).cast("int")).alias("hit")).first()
        if probe["hit"] == 1:
            hits = (
                e.filter(F.col("dst") == F.lit(target))
                .join(frontier, e["src"] == frontier["node"], "left_semi")
                .select("src").distinct().count()
            )
            result = (depth, hits)
            break
        if probe["n"] == 0:
            break
        seen.append(new)
        frontier = new
    e.unpersist()
    return spark.createDataFrame([result], schema)


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node of each component of the undirected graph ``(src, dst)``.

    Min-label propagation with pointer jumping.  Each round a node takes the
    least label among itself and its neighbours, then the label of that label
    (a smaller node of the same component), which shortens long paths quickly.
    Labels only fall and always name a node of the same component, so the loop
    ends when none changes.  Edges are checkpointed once and labels every round.
    Edges of a hub stay spread over many tasks: nothing is partitioned by node
    ahead of the joins, whose large partitions adaptive execution splits.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), F.col("label").alias("_offer"))
        best = offered.groupBy("node").agg(F.min("_offer").alias("_offer"))
        stepped = labels.join(best, "node").select("node", F.least("label", "_offer").alias("_step"), F.col("label").alias("_old"))
        lookup = labels.select(F.col("node").alias("_step"), F.col("label").alias("_jump"))
        updated = (
            stepped.join(lookup, "_step")
            .select("node", F.least("_step", "_jump").alias("label"), "_old")
            .checkpoint(eager=True)
        )
        labels = updated.select("node", "label")
        if updated.filter(F.col("label") < F.col("_old")).isEmpty():
            return labels


def connected_components(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(hero_id, component_id)``: the smallest id in each node's undirected component.

    Isolated nodes keep their own id.
    """
    nodes = nodes_of(lines, col)
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    labels = component_labels(edges_from_adjacency(lines, col).unionByName(own))
    return labels.select(F.col("node").alias("hero_id"), F.col("label").alias("component_id"))


def pagerank(edges: DataFrame, nodes: DataFrame, *, damping: float = 0.85, accuracy: float = 1e-4, steps: int = 3) -> DataFrame:
    """``(node, rank)``: each node's share of a random surfer's time; the ranks sum to 1.

    The surfer follows an edge ``(src, dst)`` with probability ``damping``, and otherwise,
    or at a node without out-edges, goes on at any node.  Nodes that no edge leads from
    only scale all ranks alike, so they are left out of the iteration
    ``x = 1 + damping * (what the in-neighbours pass on)`` and the result is scaled to 1.

    If no value moves by more than ``e`` in a step, each lies within ``e / (1 - e)`` of its
    exact value, because values are at least 1 and passing on is monotone.  So the loop
    ends when every rank is proven to be within ``accuracy`` of its own exact value.
    Between rounds all values are scaled to the sum that the exact ones must have, which
    settles the slowest part of the difference at once.
    Out-edges are packed into lists of at most about ``LINKS`` nodes, so that a step moves
    little more than one number for each edge, however many a hub has.  What a popular node
    receives is summed in every task first; each round of ``steps`` steps is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    shares = edges.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"), F.ceil(F.count(F.lit(1)) / LINKS).alias("lists"))
    listed = edges.join(shares, "src").groupBy("src", "share", F.pmod(F.xxhash64("dst"), "lists").alias("list"))
    out = listed.agg(F.sort_array(F.collect_list("dst")).alias("to")).select("src", "share", "to").checkpoint()
    ranks = nodes.select("node", F.lit(1 / (1 - damping)).alias("rank")).checkpoint()
    if ranks.isEmpty():
        return ranks
    while True:
        for _ in range(steps):
            sent = out.join(ranks, out["src"] == ranks["node"]).select(F.explode("to").alias("node"), (F.col("share") * F.col("rank")).alias("sent"))
            got = sent.groupBy("node").agg(F.sum("sent").alias("sent"))
            ranks = ranks.select("node", F.col("rank").alias("before")).join(got, "node", "left").select("node", (1 + F.coalesce("sent", F.lit(0.0))).alias("rank"), "before")
        ranks = ranks.checkpoint()
        count, moved, total, before = ranks.agg(F.count(F.lit(1)), F.max(F.abs(F.col("rank") - F.col("before"))), F.sum("rank"), F.sum("before")).first()
        if moved <= accuracy / 3:
            return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
        ranks = ranks.select("node", (F.col("rank") * F.lit(count / (before - total + count))).alias("rank"))


def clustering(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, partners, triangles, clustering)``: how closely the neighbours of each node are linked.

    Edges count without direction, repeats and self-references.  ``clustering`` is the share
    of a node's pairs of partners that are linked with each other, 0 without such a pair.

    Every link is kept once, at its end with fewer partners.  At most ``sqrt(2 * links)``
    links then stay at any node, however many a hub has, so these lists are safe to build
    and to send along; a triangle is found exactly once, where the lists of two linked
    nodes share a third.
    """
    checkpoint_root(edges.sparkSession)
    apart = edges.filter(F.col("src") != F.col("dst"))
    links = apart.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
    both = links.select(ends.alias("_e")).select("_e.*").checkpoint()
    partners = both.groupBy("node").agg(F.count(F.lit(1)).alias("partners")).checkpoint()

    # A place orders nodes by their number of partners, then by themselves.
    place = partners.select("node", F.struct("partners", "node").alias("place"))
    ranked = both.join(place, "node").select("other", F.col("place").alias("low")).join(
        place.select(F.col("node").alias("other"), F.col("place").alias("high")), "other"
    ).filter(F.col("low") < F.col("high"))
    lists = ranked.groupBy(F.col("low.node").alias("node")).agg(F.array_sort(F.collect_list("high")).alias("_high"))
    lists = lists.select("node", F.transform("_high", lambda p: p["node"]).alias("higher")).checkpoint()

    # The third node of a triangle comes after the second one in the list of the first.
    seconds = lists.select(F.col("node").alias("first"), "higher", F.posexplode("higher").alias("_at", "second")).select(
        "first", "second", F.slice("higher", F.col("_at") + 2, F.size("higher")).alias("rest")
    ).filter(F.size("rest") > 0)
    shared = seconds.join(lists.select(F.col("node").alias("second"), "higher"), "second").select(
        "first", "second", F.array_intersect("rest", "higher").alias("thirds")
    ).filter(F.size("thirds") > 0)
    one = F.lit(1).cast("long")
    corners = F.concat(
        F.array(F.struct(F.col("first").alias("node"), F.size("thirds").cast("long").alias("n")),
                F.struct(F.col("second").alias("node"), F.size("thirds").cast("long").alias("n"))),
        F.transform("thirds", lambda t: F.struct(t.alias("node"), one.alias("n"))),
    )
    triangles = shared.select(F.inline(corners)).groupBy("node").agg(F.sum("n").alias("triangles"))
    counts = nodes.select("node").join(partners, "node", "left").join(triangles, "node", "left").select(
        "node", F.coalesce("partners", F.lit(0)).cast("long").alias("partners"), F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )
    pairs = F.col("partners").cast("double") * (F.col("partners") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("partners") > 1, F.col("triangles") / pairs).otherwise(0.0))
