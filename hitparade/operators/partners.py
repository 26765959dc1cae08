"""Compressed co-membership graph, in which nodes are partners (neighbours) if they share a group.

A group of k nodes implies k * (k - 1) directed edges. Three techniques avoid materializing them:

- Nodes with identical group memberships (``twins``) collapse into one weighted equivalence class.
- Each class has a ``home`` group, its largest, whose members are implicitly its partners.
- Classes with the same large groups form a cluster (``circle``), regardless of their small groups.
  Partners in a large group other than the home group are stored per cluster.

Only partners from small groups are stored per class. Very large groups therefore cost a few rows
per member, unless they overlap in many different ways, and each partner is still counted once.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.operators.joins import lookup_join
from hitparade.sources.scratch import materialize

# Minimum number of nodes for a group to count as large.
LARGE_GROUP_THRESHOLD = 16


@dataclass(frozen=True)
class PartnerGraph:
    """A graph stored as four tables that reference equivalence classes by a numeric ``id``.

    ``twins``: maps each ``node`` to its class ``id``.
    ``classes``: ``id``, class size ``n_twins``, ``home`` group, and node degree ``n_partners``.
    ``members``: ``group`` and ``id``. Groups have even IDs and clusters have odd IDs.
    ``outside``: ``id`` and ``partner``, for partners outside the class's home group. ``partner`` is
    either a class ID or -1 minus a cluster ID.
    """

    twins: DataFrame
    classes: DataFrame
    members: DataFrame
    outside: DataFrame

    @classmethod
    def of(cls, groups: DataFrame) -> Self:
        """Build the graph from one row per group, whose ``nodes`` lists its distinct members."""
        new_id = F.monotonically_increasing_id
        memberships = materialize(
            groups.select(
                "nodes", F.size("nodes").alias("size"), (2 * new_id()).alias("group")
            )
            .select("size", "group", F.explode("nodes").alias("node"))
            .withColumn("seat", new_id()),
            "seats",
        )
        node_classes = materialize(_assign_equivalence_classes(memberships), "twins")

        # A class is represented by the node whose lowest membership ID (``seat``) is the class ID.
        representatives = node_classes.where(F.col("seat") == F.col("id")).drop("seat")
        members = materialize(
            lookup_join(memberships, representatives, "node", "inner"), "members"
        )
        external_partners = materialize(_find_external_partners(members), "partners")
        external_counts = external_partners.groupBy("id").agg(
            F.sum("n_outside").alias("n_outside")
        )
        n_partners = F.col("home_size") - 1 + F.zeroifnull("n_outside")
        classes = representatives.join(external_counts, "id", "left").select(
            "id", "n_twins", "home", n_partners.alias("n_partners")
        )
        return cls(
            node_classes.select("node", "id"),
            materialize(classes, "classes"),
            members.select("group", "id").union(
                representatives.select("circle", "id").dropna()
            ),
            external_partners.select("id", "partner"),
        )

    def per_node(self, class_df: DataFrame) -> DataFrame:
        """Left-join every ``node`` to ``class_df`` on its class ``id``."""
        return lookup_join(self.twins, class_df, "id")

    @property
    def nodes(self) -> DataFrame:
        """Every ``node`` with its degree (``n_partners``)."""
        return self.per_node(self.classes).select("node", "n_partners")


def _assign_equivalence_classes(memberships: DataFrame) -> DataFrame:
    """Assign each node a home group, class and cluster. Singleton groups never split a class."""

    def hash_groups(min_size: int) -> Column:
        hashes = (F.xxhash64(F.lit(seed), "group") for seed in range(2))
        return F.array(
            *(F.bit_xor(F.when(F.col("size") >= min_size, h)) for h in hashes)
        )

    nodes = memberships.groupBy("node").agg(
        F.min("seat").alias("seat"),
        F.max(F.struct("size", "group")).alias("largest"),
        hash_groups(2).alias("digest"),
        hash_groups(LARGE_GROUP_THRESHOLD).alias("large_groups"),
    )
    clusters = (
        nodes.where(F.col("largest.size") >= LARGE_GROUP_THRESHOLD)
        .groupBy("large_groups")
        .agg((2 * F.min("seat") + 1).alias("circle"), F.count("*").alias("circle_size"))
    )
    has_partners = F.col("largest.size") > 1
    nodes = nodes.select(
        "node",
        "seat",
        "large_groups",
        F.col("largest.group").alias("home"),
        F.col("largest.size").alias("home_size"),
        F.when(has_partners, F.col("digest"))
        .otherwise(F.array("seat"))
        .alias("digest"),
    )
    classes = nodes.groupBy("digest").agg(
        F.min("seat").alias("id"), F.count("*").alias("n_twins")
    )
    nodes = lookup_join(lookup_join(nodes, classes, "digest"), clusters, "large_groups")
    return nodes.drop("digest", "large_groups")


def _find_external_partners(members: DataFrame) -> DataFrame:
    """Return each class's partners outside its home group, with node counts (``n_outside``)."""
    is_large = F.col("size") >= LARGE_GROUP_THRESHOLD
    cluster = (-1 - F.col("circle")).alias("circle")
    external_memberships = members.where(F.col("group") != F.col("home"))
    clusters = (
        members.where(is_large)
        .select("group", cluster, "circle_size", cluster)
        .distinct()
    )
    classes = members.select("group", "id", "n_twins", cluster)
    cluster_pairs = _find_external_pairs(external_memberships.where(is_large), clusters)
    class_pairs = _find_external_pairs(external_memberships.where(~is_large), classes)
    return cluster_pairs.unionByName(
        class_pairs.join(cluster_pairs, ["id", "circle"], "left_anti")
    )


def _find_external_pairs(memberships: DataFrame, candidates: DataFrame) -> DataFrame:
    # External partners depend only on (home, group), so compute them once per distinct pair.
    candidates = candidates.toDF("group", "partner", "n_outside", "circle")
    home_members = candidates.select(F.col("group").alias("home"), "partner")
    external_partners = (
        memberships.select("home", "group")
        .distinct()
        .join(candidates, "group")
        .join(home_members, ["home", "partner"], "left_anti")
    )
    pairs = memberships.select("id", "home", "group").join(
        external_partners, ["home", "group"]
    )
    return pairs.drop("home", "group").distinct()
