"""Linking member numbers that probably belong to one person registered more than once.

Members sharing identifying details are linked through a star: each member of a group is
linked to the smallest member number of that group (found by a partial aggregation), so a
group of n members gives n - 1 links instead of all pairs.  Clusters are the connected
components of the links, found by iterative minimum-label propagation: each round every node
takes the smallest label among itself and its neighbours, and then jumps to its label's
label.  Each round is one shuffle; the labels are checkpointed to the shared checkpoint
folder between rounds so the lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesrecon.operators.keys import DEFAULT_HOT_KEY_ROWS, HOT_KEYS_BROADCAST_LIMIT


def star_links(
    nodes: DataFrame, group_columns: Sequence[str], node: str = "member_id", hot_group_rows: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Links ``(src, dst)`` from every node of a group to the group's smallest node.

    Rows with a null in any group column do not link.  Nodes are shuffled once, by group.  Groups
    larger than ``hot_group_rows`` (at most ``rows / hot_group_rows`` of them) meet their head by
    broadcast instead, so a huge group never lands in one task.
    """
    cols = list(group_columns)
    present = nodes.select(node, *cols).dropna(subset=cols)
    head = F.min(node).over(Window.partitionBy(*cols))
    # A hash is shorter than the details of a group and is held by at least as many rows.
    if present.groupBy(F.xxhash64(*cols).alias("__hash")).count().where(F.col("count") > hot_group_rows).isEmpty():
        linked = present.withColumn("__head", head)
    else:
        heads = present.groupBy(*cols).agg(F.min(node).alias("__head"), F.count(F.lit(1)).alias("__size"))
        hot = heads.where(F.col("__size") > hot_group_rows).drop("__size")
        hot_side = F.broadcast(hot) if hot.count() <= HOT_KEYS_BROADCAST_LIMIT else hot
        cold_rows = present.join(hot_side, on=cols, how="left_anti").withColumn("__head", head)
        linked = cold_rows.unionByName(present.join(hot_side, on=cols, how="inner"))
    return linked.where(F.col(node) != F.col("__head")).select(F.col(node).alias("src"), F.col("__head").alias("dst"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Runs until no label changes.  Labels only ever get smaller, so an unchanged sum of all labels
    means that none has changed.
    """
    edges = links.select("src", "dst").union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.min("src")).alias("label")).checkpoint()
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before, now = None, labels.agg(total).first()[0]
    while now != before:
        known = labels.select(F.col("node").alias("__n"), F.col("label").alias("__l"))
        via_neighbours = edges.join(known, F.col("dst") == F.col("__n")).select(F.col("src").alias("node"), F.col("__l").alias("label"))
        # Pointer jumping: a node adopts the label of its label, which halves chain lengths.
        via_label = labels.join(known, F.col("label") == F.col("__n")).select("node", F.col("__l").alias("label"))
        labels = labels.union(via_neighbours).union(via_label).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        before, now = now, labels.agg(total).first()[0]
    return labels.withColumnRenamed("label", "component")


def identity_clusters(
    link_sets: Sequence[tuple[DataFrame, Sequence[str]]], hot_group_rows: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """``(member_id, cluster_id, cluster_size)`` for members in clusters of two or more.

    Each item of ``link_sets`` is a node table and the columns whose shared values link two
    of its nodes.
    """
    links = None
    for nodes, columns in link_sets:
        part = star_links(nodes, columns, hot_group_rows=hot_group_rows)
        links = part if links is None else links.union(part)
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, on="component").select(
        F.col("node").alias("member_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
