"""Connected components and shortest chains, where nodes are linked by belonging to one group.

A group is never expanded into its pairs, and no node's neighbours are gathered in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from leafledger.operators.joins import (
    clear_partitioning_metadata,
    join_totals,
    union_all,
)
from leafledger.operators.lineage import materialize

_FIRST_PRUNING_HOP = 3


def build_star_edges(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """Links ``(a, b)`` from the lowest node of each group to its other nodes.

    They connect the same nodes as all pairs would, with one link per member.
    """
    hubs = (
        members.groupBy(*group)
        .agg(F.min(node).alias("a"), F.max(node).alias("_highest"))
        .filter("a < _highest")
    )
    return (
        join_totals(members, hubs, group)
        .select("a", col(node).alias("b"))
        .filter("a < b")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node that it is connected to, for links ``(a, b)``.

    Nodes without a link to another node are absent. Each pass hooks every node to its lowest
    neighbour and shrinks the trees that result to their roots. A node that joins nothing in one
    pass does so in the next, so even a long chain takes only logarithmically many.
    """
    links = materialize(_normalize_edges(links))
    merges = []
    while not links.isEmpty():
        merges.append(
            _resolve_roots(links.groupBy("b").agg(F.min("a")).toDF("node", "head"))
        )
        for end in ("a", "b"):
            renamed = links.join(merges[-1].toDF(end, "head"), end, "left")
            links = renamed.withColumn(end, coalesce("head", end)).drop("head")
        links = materialize(_normalize_edges(links))
    if not merges:
        return links.toDF("node", "component")
    labels = _resolve_roots(union_all(merges)) if len(merges) > 1 else merges[0]
    lowest = labels.select(col("head").alias("node"), "head").distinct()
    return clear_partitioning_metadata(labels.union(lowest)).toDF("node", "component")


def _normalize_edges(links: DataFrame) -> DataFrame:
    ends = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return links.select(*ends).filter("a < b").distinct()


def _resolve_roots(forest: DataFrame) -> DataFrame:
    """Move each node's ``head`` up to the root of its tree, three times as far in each step."""
    forest = materialize(forest)
    while True:
        jumped = materialize(
            forest.join(forest.toDF("head", "second"), "head", "left")
            .withColumn("second", coalesce("second", "head"))
            .join(forest.toDF("second", "third"), "second", "left")
            .select("node", coalesce("third", "second").alias("head"), "third")
        )
        forest = jumped.drop("third")
        if jumped.filter("third IS NOT NULL").isEmpty():
            return forest


def find_nearest_sources(
    members: DataFrame, sources: DataFrame, scope: str
) -> DataFrame:
    """Breadth-first search from many sources, in one separate graph per value of ``scope``.

    ``members`` has ``scope``, ``group`` and ``node``; two nodes of one group are one hop apart.
    ``sources`` has ``scope`` and ``node``. The result has each node that can be reached, its
    fewest ``hops``, and the lowest ``source`` at that distance. Each hop starts only from the
    nodes that the previous one found, and there is no limit to their number.

    Scopes are few, such as months. Each has its own folder, which is not read once its search has
    ended. Groups that were passed through are dropped whenever the number of hops has doubled.
    """

    def by_scope(rows: DataFrame) -> DataFrame:
        return materialize(rows.hint("rebalance", scope), folders_by=scope)

    members = by_scope(members.select(scope, "group", "node").distinct())
    frontier = materialize(
        sources.select(scope, "node", col("node").alias("source")).distinct()
    )
    levels, passed = [frontier], []
    while open_scopes := [
        row[0] for row in frontier.select(scope).distinct().collect()
    ]:
        remaining = members.filter(col(scope).isin(open_scopes))
        if len(passed) >= max(_FIRST_PRUNING_HOP, len(levels) // 2):
            remaining = by_scope(
                remaining.join(union_all(passed), [scope, "group"], "left_anti")
            )
            members, passed = remaining, []
        # Once written, a side is known to be small if it is, and the members are not shuffled.
        groups = _min_source_by_key(
            remaining.join(frontier, [scope, "node"]), scope, "group"
        )
        passed.append(materialize(groups))
        nodes = _min_source_by_key(
            remaining.join(passed[-1], [scope, "group"]), scope, "node"
        )
        # A neighbour of the frontier that was found before lies in one of the last two levels.
        known = union_all(levels[-2:])
        frontier = materialize(nodes.join(known, [scope, "node"], "left_anti"))
        levels.append(frontier)
    return union_all(
        level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
    )


def _min_source_by_key(reached: DataFrame, *key: str) -> DataFrame:
    return reached.groupBy(*key).agg(F.min("source").alias("source"))
