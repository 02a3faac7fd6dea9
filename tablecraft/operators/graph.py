"""Graph algorithms as iterative DataFrame jobs.

Every round is a join and an aggregate that Spark distributes. Lineage is cut
after each round by writing the round's table as Parquet under the session's
checkpoint folder (``spark.checkpoint.dir``) and reading it back: a lost
executor recomputes at most one round, and the plan of the next round starts
from file statistics instead of estimates compounded over all earlier
rounds. The only values brought to Python are per-round counts and sums used
to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root, scratch_path, shuffle_partitions


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _unfinished(rounds: int) -> RuntimeError:
    """The error for a search that its round limit would cut short."""
    return RuntimeError(f"not finished after {rounds} rounds; raise max_rounds")


def shortest_hops(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Fewest edges from every node to every other node it can reach.

    ``edges`` has columns ``src`` and ``dst`` (directed). The result has
    ``src``, ``dst`` and ``hops`` for each reachable ordered pair with
    ``src != dst``. It is a breadth-first search from all sources at once:
    each round extends the newest frontier by one edge and drops pairs that
    were already reached. Every round writes only its new pairs; the pairs
    reached so far are the union of those written tables.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # A small frontier can grow by orders of magnitude in one step, so it is
    # spread over the shuffle partitions before it is expanded.
    spread = shuffle_partitions(spark)
    e = _cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    step = e.select(F.col("src").alias("via"), F.col("dst").alias("next"))
    frontier = e.select("src", "dst", F.lit(1).alias("hops"))
    rounds = [frontier]
    hops = 1
    while hops < max_rounds:
        hops += 1
        reached = _union(rounds).select("src", "dst")
        spread_frontier = frontier.repartition(spread, "src", "dst")
        grown = (
            spread_frontier.join(step, spread_frontier["dst"] == step["via"])
            .select("src", F.col("next").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
        )
        fresh = _cut(grown.join(reached, ["src", "dst"], "left_anti").withColumn("hops", F.lit(hops)))
        if fresh.isEmpty():
            break
        rounds.append(fresh)
        frontier = fresh
    else:
        raise _unfinished(max_rounds)
    return _union(rounds)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_rounds: int = 2000,
    steps_per_write: int = 10,
) -> DataFrame:
    """PageRank of a weighted directed graph, by power iteration to a fixed point.

    ``edges`` has ``src``, ``dst`` and ``weight``; ``nodes`` has ``node``.
    A node whose out-weight is 0 is dangling and spreads its rank evenly over
    all nodes. Returns ``node`` and ``rank``, which sum to 1.

    Dangling rank travels through one extra sink node (a NULL id): dangling
    nodes send it their whole rank, and the sink sends ``1/N`` of its rank to
    every node over ``N`` ordinary edges. A power step is then one join and
    one aggregate over the previous step alone, so ``steps_per_write`` steps
    are planned as one job before the ranks are written out. Iteration stops
    when the L1 distance between two written rank vectors falls below ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = _cut(nodes.select("node").where(F.col("node").isNotNull()).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    w = edges.where(F.col("weight") > 0).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = w.groupBy("src").agg(F.sum("weight").alias("out_w"))
    dangling = nodes.join(out_w, nodes["node"] == out_w["src"], "left_anti")
    sink = F.lit(None).cast(nodes.schema["node"].dataType)
    trans = _cut(
        w.join(out_w, ["src"])
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .unionByName(dangling.select(F.col("node").alias("src"), sink.alias("dst"), F.lit(1.0).alias("p")))
        .unionByName(nodes.select(sink.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p")))
    )
    every = _cut(nodes.unionByName(spark.range(1).select(sink.alias("node"))))
    zero = every.select("node", F.lit(0.0).alias("inflow"))
    base = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        # Every node takes part with a zero contribution, so nodes without
        # inflow keep a row and a single aggregate yields the next vector.
        flow = ranks.join(trans, ranks["node"].eqNullSafe(trans["src"])).select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("inflow")
        )
        inflow = F.col("inflow")
        return (
            flow.unionByName(zero)
            .groupBy("node")
            .agg(F.sum("inflow").alias("inflow"))
            .select(
                "node",
                F.when(F.col("node").isNull(), inflow).otherwise(F.lit(base) + damping * inflow).alias("rank"),
            )
        )

    start = nodes.withColumn("rank", F.lit(1.0 / n)).unionByName(
        dangling.agg((F.count(F.lit(1)) / n).alias("rank")).select(sink.alias("node"), "rank")
    )
    ranks = _cut(start)
    done = 0
    while done < max_rounds:
        new = ranks
        for _ in range(steps_per_write):
            new = step(new)
        new = _cut(new)
        done += steps_per_write
        change = (
            new.alias("a")
            .join(ranks.alias("b"), F.col("a.node").eqNullSafe(F.col("b.node")))
            .where(F.col("a.node").isNotNull())
            .select(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))))
            .first()[0]
        )
        ranks = new
        if change is not None and change < tol:
            break
    else:
        raise _unfinished(max_rounds)
    return ranks.where(F.col("node").isNotNull())


def connected_components(memberships: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Connected components of the graph whose nodes share a group.

    ``memberships`` has ``node`` and ``group`` (an actor and a movie): two
    nodes are linked when they appear in one group. Returns ``node`` and
    ``component``, the smallest node id of its component.

    Labels start as the node ids and only fall. Each round works on the
    nodes whose label fell in the round before: the groups holding them take
    the least label of those nodes, the other members of those groups adopt it
    when it is lower, and every improved node then jumps to its new label's
    own label. Later rounds therefore touch only the shrinking part of the
    graph that still changes. Aggregates combine map-side, so a node in very
    many groups, or a very large group, is not a hot task. Nodes may be as many
    as the rows of a large table, so no join sends them through the driver.
    """
    checkpoint_root(memberships.sparkSession)
    m = _cut(memberships.select("node", "group").where(F.col("node").isNotNull()).distinct())
    labels = _cut(m.select("node").distinct().withColumn("label", F.col("node")))
    changed = labels
    for _ in range(max_rounds):
        group_min = (
            m.join(changed.hint("merge"), ["node"])
            .groupBy("group")
            .agg(F.min("label").alias("group_label"))
        )
        offered = (
            m.join(group_min.hint("merge"), ["group"])
            .groupBy("node")
            .agg(F.min("group_label").alias("offer"))
        )
        improved = (
            offered.join(labels.hint("merge"), ["node"])
            .where(F.col("offer") < F.col("label"))
            .select("node", F.col("offer").alias("label"))
        )
        hop = labels.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        improved = improved.join(hop.hint("merge"), improved["label"] == hop["via"], "left").select(
            "node", F.least("label", F.coalesce("via_label", "label")).alias("label")
        )
        improved = _cut(improved)
        if improved.isEmpty():
            break
        labels = _cut(labels.join(improved.hint("merge"), ["node"], "left_anti").unionByName(improved))
        changed = improved
    else:
        raise _unfinished(max_rounds)
    return labels.select("node", F.col("label").alias("component"))


def bipartite_distances(
    memberships: DataFrame, source: DataFrame, max_rounds: int = 10_000
) -> DataFrame:
    """Links from one source node to every node reachable through shared groups.

    ``memberships`` has ``node`` and ``group``; ``source`` is a one-row
    DataFrame with column ``node``. Returns ``node`` and ``degree`` (0 for the
    source). Each round expands only the frontier's groups that were never
    expanded before and keeps the nodes not reached yet; rounds write only
    their new rows.
    """
    checkpoint_root(memberships.sparkSession)
    m = _cut(memberships.select("node", "group").distinct())
    frontier = _cut(source.select("node").distinct())
    reached = [frontier.withColumn("degree", F.lit(0))]
    seen_groups: list[DataFrame] = []
    degree = 0
    while degree < max_rounds:
        groups = m.join(frontier, ["node"], "left_semi").select("group").distinct()
        if seen_groups:
            groups = groups.join(_union(seen_groups), ["group"], "left_anti")
        groups = _cut(groups)
        nodes = m.join(groups, ["group"], "left_semi").select("node").distinct()
        fresh = _cut(nodes.join(_union(reached).select("node"), ["node"], "left_anti"))
        if fresh.isEmpty():
            break
        degree += 1
        reached.append(fresh.withColumn("degree", F.lit(degree)))
        seen_groups.append(groups)
        frontier = fresh
    else:
        raise _unfinished(max_rounds)
    return _union(reached)


def shared_group_pairs(memberships: DataFrame, min_shared: int = 2, block_size: int = 1000) -> DataFrame:
    """Unordered node pairs sharing at least ``min_shared`` distinct groups.

    ``memberships`` has ``node`` and ``group``. Returns ``node_a < node_b``
    and ``shared``. Nodes in fewer than ``min_shared`` groups are dropped
    first. A group's members are spread over blocks of about ``block_size``,
    and every two blocks of a group meet under their own key, so no task has to
    pair up a whole large group.
    """
    m = memberships.select("node", "group").where(F.col("node").isNotNull() & F.col("group").isNotNull()).distinct()
    able = m.groupBy("node").count().where(F.col("count") >= min_shared).select("node")
    m = _cut(m.join(able, "node", "left_semi"))
    blocks = m.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("blocks"))
    placed = m.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Pairs outnumber memberships, so the expanding side is spread first.
    spread = shuffle_partitions(m.sparkSession)
    left = placed.select(
        F.col("node").alias("a"), "group", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j")
    ).repartition(spread, "group", "i", "j")
    right = placed.select(
        F.col("node").alias("b"), "group", F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j")
    )
    return (
        left.join(right, ["group", "i", "j"])
        .where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("node_a"), F.greatest("a", "b").alias("node_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )
