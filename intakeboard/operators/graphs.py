"""Graph operators for cohorts connected by shared applicants."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from intakeboard.operators.joins import lookup_join
from intakeboard.sources.folders import materialize, release_materialized

BLOCK_ROWS = 1000


class EdgeList(NamedTuple):
    """An undirected graph stored as distinct (`low`, `high`) ID pairs."""

    every: DataFrame
    spanning: DataFrame
    """A subset of the edges with the same connected components, in which each clique is replaced by a star."""


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    group_size_col: str,
    salt_col: str,
) -> DataFrame:
    """Run a many-to-many equi-join, salting the key to spread large groups across tasks.

    Both sides must hold their group's size in `group_size_col`. Right rows are hashed into salt buckets by
    `salt_col`, and each left row is replicated to every bucket of its group.
    """
    num_buckets = ceil(col(group_size_col) / BLOCK_ROWS)
    replicated_left = left.withColumn(
        "_block", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_right = right.withColumn(
        "_block", pmod(xxhash64(salt_col), num_buckets)
    ).drop(group_size_col)
    return replicated_left.join(salted_right, [*on, "_block"]).drop("_block")


def find_co_occurring_products(memberships: DataFrame) -> EdgeList:
    """Return the product pairs that have at least two users in common.

    `memberships` must be unique on (user_id, product_id). Enumerating each user's product pairs would be quadratic for
    an account that applied to every product, even though a single account cannot link two products. Each link is a
    4-cycle of two users and two products, so cycles are enumerated only from their highest-degree node (Chiba and
    Nishizeki, 1985). This bounds the work per membership by the smaller of its two endpoint degrees.
    """
    user_degrees = (
        memberships.groupBy("user_id")
        .agg(count("*").alias("user_degree"))
        .filter(col("user_degree") > 1)
    )
    product_degrees = memberships.groupBy("product_id").agg(
        count("*").alias("product_degree")
    )
    edges = materialize(
        lookup_join(
            lookup_join(memberships, user_degrees, "user_id"),
            product_degrees,
            "product_id",
        )
    )
    is_product_leader = col("product_degree") >= col("user_degree")

    endpoints = [
        least("leader", "follower").alias("low"),
        greatest("leader", "follower").alias("high"),
    ]
    product_led_edges = materialize(
        _repeated_pairs(
            _wedges(edges, is_product_leader, ends="product", middle="user")
        ).select(endpoints)
    )
    # When the highest-degree node is a user, the products shared by the two users form a clique.
    user_pair_keys = ["leader", "follower"]
    user_wedges = materialize(
        _wedges(edges, ~is_product_leader, ends="user", middle="product")
    )
    shared_products = lookup_join(
        user_wedges, _repeated_pairs(user_wedges), user_pair_keys
    )
    other_products = shared_products.select(
        *user_pair_keys, "count", col("middle").alias("other")
    )
    clique_edges = salted_join(
        shared_products, other_products, user_pair_keys, "count", "other"
    ).select("middle", "other")
    star_edges = shared_products.select("lowest", "middle")
    return EdgeList(
        *(
            product_led_edges.union(pairs).filter("low < high").distinct()
            for pairs in (clique_edges, star_edges)
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the (`low`, `high`) edges to its `root`, the lowest ID in its component. Roots are omitted.

    Each iteration connects every node's neighbours to the lowest ID in its neighbourhood, first the higher neighbours
    and then the lower ones (large-star and small-star, Kiveris et al., 2014). The edge count never increases, and even
    a long chain converges to a star within a few iterations.
    """
    edges = edges.select("low", "high")
    while not _is_star_forest(edges):
        edges, previous_edges = materialize(_small_star(_large_star(edges))), edges
        release_materialized(previous_edges)
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _wedges(edges: DataFrame, is_leader: Column, ends: str, middle: str) -> DataFrame:
    """Return two-hop paths (leader - middle - follower) in which the leader has the highest degree of the three."""
    rank = struct(col(f"{ends}_degree").alias("degree"), col(f"{ends}_id").alias("id"))
    middle_columns = [
        col(f"{middle}_id").alias("middle"),
        col(f"{middle}_degree").alias("size"),
    ]
    leaders = edges.filter(is_leader).select(*middle_columns, rank.alias("leader"))
    followers = edges.select(*middle_columns, rank.alias("follower"))
    return (
        salted_join(leaders, followers, ["middle"], "size", "follower")
        .filter(col("follower") < col("leader"))
        .select(
            col("leader.id").alias("leader"),
            col("follower.id").alias("follower"),
            "middle",
        )
    )


def _repeated_pairs(wedges: DataFrame) -> DataFrame:
    pairs = wedges.groupBy("leader", "follower").agg(
        count("*").alias("count"), F.min("middle").alias("lowest")
    )
    return pairs.filter(col("count") > 1)


def _large_star(edges: DataFrame) -> DataFrame:
    with_min_neighbour = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return with_min_neighbour.select(
        coalesce("lowest", "low").alias("low"), "high"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, _min_neighbours(edges), "high")
        .select("lowest", new_high)
        .toDF("low", "high")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
