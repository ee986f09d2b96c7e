"""The money-flow graph between addresses: connected clusters and PageRank.

Both are iterative DataFrame jobs. Each round is a few joins and aggregations
over the edge table; lineage is cut by checkpointing to the shared checkpoint
folder every round, so a lost executor recomputes at most one round and plans
stay small.

Connected components use the alternating large-star and small-star rounds of
Kiveris et al. (2014), which finish in a logarithmic number of rounds even on
long chains and never gather a node's neighbours into one list.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_in_place, checkpoint_root

# Payments in one part of a graph that is ranked, at most, as soon as every core has a part.
_PART_ROWS = 2_000_000


def _undirected(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = (
        clean.select(F.col("sending_address").alias("node"))
        .unionByName(clean.select(F.col("receiving_address").alias("node")))
        .distinct()
    )
    pairs = clean.select(
        F.least("sending_address", "receiving_address").alias("u"),
        F.greatest("sending_address", "receiving_address").alias("v"),
    ).where(F.col("u") != F.col("v"))
    return nodes, pairs.distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    out = adj.join(low, "u").where(F.col("v") > F.col("u")).select(
        F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v")
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    spokes = adj.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = spokes.unionByName(centre).select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(clean: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Per address: the smallest address of its undirected component, and the component's size."""
    checkpoint_root(clean.sparkSession)
    nodes, edges = _undirected(clean)
    edges = edges.checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(edges)).checkpoint()
        changed = nxt.exceptAll(edges).limit(1).count() + edges.exceptAll(nxt).limit(1).count()
        edges = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    centre = _both_ways(edges).groupBy("u").agg(F.min("v").alias("_m"))
    labelled = nodes.join(centre, nodes.node == centre.u, "left").select(
        F.col("node").alias("address"), F.least(F.col("node"), F.coalesce("_m", "node")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("address", "component", "size")


def _node_key(salt: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(salt), *columns)


def _keyed_nodes(flows: DataFrame, name: str, parts: int) -> tuple[DataFrame, int]:
    """Every address of every group under a short key, and the salt that gives no two of them the same key."""
    nodes = flows.select(name, F.explode(F.array("sender", "receiver")).alias("address")).distinct()
    for salt in count():
        keyed = nodes.select(_node_key(salt, name, "address").alias("node"), name, "address")
        keyed = checkpoint_in_place(keyed.repartition(parts, "node"), parts)
        if keyed.groupBy("node").count().where("count > 1").isEmpty():
            return keyed, salt


def address_rank(
    clean: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rounds: int = 500,
    by: tuple[str, Column] | None = None,
) -> DataFrame:
    """PageRank of addresses over amount-weighted money flows; dangling rank is spread over all nodes.

    With ``by`` (an output name and an expression, such as a calendar month),
    one independent graph per group value is ranked, all groups in the same
    rounds. Iterates until every group's summed absolute change falls below
    ``tolerance`` (the remaining error is then below 2 * tolerance * damping /
    (1 - damping)).

    What an address sends to itself comes back in every later round, ever
    weaker. The sum of this series is known, so each round passes on what an
    address has after it, and only to others. This needs far fewer rounds than
    waiting for the series to fade. What is not passed on is spread evenly over
    the group, and only the last step scales the values to ranks.

    Rounds know addresses by a short key. Edges stay hash-partitioned by source
    and values by node across rounds, so a round shuffles only the summed
    inflow per node and part. Few large parts keep that small, so their number
    follows the number of payments. Each round's values are checkpointed, which
    cuts lineage and keeps that partitioning. The per-group sums travel as literals.

    Clusters that hardly pay each other settle slowly. Each round therefore
    starts from the mix of the last two results that would have changed least
    (Anderson acceleration). A group whose change grows goes on with plain
    rounds, and so do all groups in the second half of ``max_rounds``; plain
    rounds always converge.
    """
    spark = clean.sparkSession
    checkpoint_root(spark)
    name, expr = by if by else ("_graph", F.lit(0))
    flows = clean.select(expr.alias(name), F.col("sending_address").alias("sender"), F.col("receiving_address").alias("receiver"), "amount")
    flows = flows.persist(StorageLevel.MEMORY_AND_DISK)
    parts = max(spark.sparkContext.defaultParallelism, flows.count() // _PART_ROWS + 1)
    nodes, salt = _keyed_nodes(flows, name, parts)
    sizes = {r[0]: r[1] for r in nodes.groupBy(name).count().collect()}
    out_key = [name] if by else []
    if not sizes:
        return nodes.select(*out_key, "address", F.lit(0.0).alias("rank"))

    keys = [_node_key(salt, name, side).alias(end) for side, end in (("sender", "src"), ("receiver", "dst"))]
    weights = flows.select(*keys, "amount").repartition(parts, "src").groupBy("src", "dst").agg(F.sum("amount").alias("w"))
    to_self = F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("w"))), F.lit(0.0))
    senders = checkpoint_in_place(weights.groupBy("src").agg(F.sum("w").alias("_out"), (to_self / F.sum("w")).alias("own")), parts)
    # Per unit of value: what an address has with all that came back to it, and what it passes on to others.
    held = F.coalesce(F.lit(1.0) / (F.lit(1.0) - F.lit(damping) * F.col("own")), F.lit(1.0))
    passed = F.coalesce(F.lit(damping) * (F.lit(1.0) - F.col("own")), F.lit(0.0)) * held
    edges = checkpoint_in_place(
        weights.join(senders, "src")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst", (F.lit(damping) * held * F.col("w") / F.col("_out")).alias("p")),
        parts,
    )

    def per_group(values: dict) -> Column:
        pairs = [item for key, value in values.items() for item in (F.lit(key), F.lit(float(value)))]
        return F.element_at(F.create_map(*pairs), F.col(name))

    values = checkpoint_in_place(
        nodes.join(senders.select(F.col("src").alias("node"), "own"), "node", "left")
        .select(name, "node", held.alias("held"), passed.alias("passed"), per_group({g: 1.0 / n for g, n in sizes.items()}).alias("value")),
        parts,
    )
    flows.unpersist()
    moving = {r[0]: r[1] for r in values.groupBy(name).agg(F.sum(F.col("passed") * F.col("value"))).collect()}
    values = values.withColumns({"result": F.col("value"), "change": F.lit(None).cast("double")})
    changes, mixing = dict.fromkeys(sizes, float("inf")), set(sizes)
    for done in range(max_rounds):
        spread = per_group({g: (1.0 - moving[g]) / sizes[g] for g in sizes})
        flow = (
            edges.join(values.select(F.col("node").alias("src"), "value").hint("shuffle_hash"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("value") * F.col("p")).alias("_in"))
        )
        result = spread + F.coalesce("_in", F.lit(0.0))
        nxt = checkpoint_in_place(
            values.join(flow, "node", "left").select(
                name, "node", "held", "passed", result.alias("result"), (result - F.col("value")).alias("change"),
                F.col("result").alias("_result"), F.col("change").alias("_change"),
            ),
            parts,
        )
        turn = F.col("change") - F.col("_change")
        summary = nxt.groupBy(name).agg(
            F.sum(F.col("held") * F.abs("change")).alias("change"),
            F.sum(F.col("held") * F.col("result")).alias("total"),
            F.sum(F.col("passed") * F.col("result")).alias("moving"),
            F.sum(F.col("passed") * F.col("_result")).alias("moved"),
            F.sum(F.col("change") * turn).alias("along"),
            F.sum(turn * turn).alias("turned"),
        ).collect()
        back = dict.fromkeys(sizes, 0.0)
        for r in summary:
            change = r.change / r.total
            if change > changes[r[0]] or done >= max_rounds // 2:
                mixing.discard(r[0])
            if r[0] in mixing and r.turned and change >= tolerance:
                back[r[0]] = r.along / r.turned
            changes[r[0]] = change
            moving[r[0]] = r.moving - back[r[0]] * (r.moving - r.moved)
        if max(changes.values()) < tolerance:
            break
        mixed = F.col("result") - per_group(back) * (F.col("result") - F.col("_result"))
        values = nxt.select(name, "node", "held", "passed", mixed.alias("value"), "result", "change")
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    rank = F.col("held") * F.col("result") / per_group({r[0]: r.total for r in summary})
    return nxt.select("node", rank.alias("rank")).join(nodes, "node").select(*out_key, "address", "rank")


def address_rank_by_month(clean: DataFrame, **options) -> DataFrame:
    """PageRank of each calendar month's money-flow graph, months by UTC event time."""
    from ledgerlens.functions.parsing import utc_date

    dated = clean.where(F.col("timestamp").isNotNull())
    month = F.trunc(utc_date("timestamp"), "month")
    return address_rank(dated, by=("month", month), **options)


def _components_sql() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL

    return (
        f"WITH RECURSIVE clean AS ({CLEAN_ROWS_SQL}), "
        "e AS (SELECT sending_address AS a, receiving_address AS b FROM clean "
        "UNION SELECT receiving_address, sending_address FROM clean), "
        "nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e), "
        "reach(node, label) AS (SELECT node, node FROM nodes UNION "
        "SELECT e.b, r.label FROM reach r JOIN e ON r.node = e.a), "
        "comp AS (SELECT node, min(label) AS component FROM reach GROUP BY node) "
        "SELECT node AS address, component, count(*) OVER (PARTITION BY component) AS size FROM comp"
    )


# DuckDB equivalent: connected clusters by exhaustive reachability (quadratic; for small tables).
ADDRESS_CLUSTERS_SQL = _components_sql()
