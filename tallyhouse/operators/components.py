"""Connected components of members linked by shared keys, directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.sources.scratch import Scratch


def connected_components(
    rows: DataFrame, member_col: str, keys: Sequence[str]
) -> DataFrame:
    """Map members connected by shared ``keys`` to their component's smallest member, ``root``.

    Null keys create no edges. The roots themselves are omitted from the result.
    ``rows`` is read several times, so it should be materialized. Each member is linked only to its
    key's smallest member, which gives fewer edges than members and avoids generating all pairs.
    """
    memberships = rows.select(*keys, col(member_col).alias("greater")).dropna()
    shared_keys = (
        memberships.groupBy(*keys)
        .agg(F.min("greater").alias("lesser"), count("*").alias("members"))
        .filter("members > 1")
    )
    with Scratch() as scratch:
        edges = lookup_join(
            memberships, materialize_if_large(shared_keys, scratch.store), keys
        )
        return linked_components(edges.select("greater", "lesser")).toDF(
            member_col, "root"
        )


def linked_components(pairs: DataFrame) -> DataFrame:
    """Map each ``member`` in the edge list ``pairs`` to the smallest reachable member, ``root``.

    The roots themselves are omitted from the result.

    Edges always point from the greater member to the lesser. Each iteration moves every edge one
    step closer to the root (connect, shortcut and alter, following Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). The number of edges never
    grows, and the number of iterations is logarithmic in the longest path. Each iteration is
    written to the checkpoint directory, replacing the previous one.
    """
    endpoints = greatest(*pairs.columns).alias("greater"), least(*pairs.columns).alias(
        "lesser"
    )
    with Scratch() as scratch:
        edges = scratch.store(
            pairs.select(*endpoints).filter("greater != lesser").distinct()
        )
        while True:
            previous_edges, edges = edges, scratch.store(
                _contract_edges(edges.select("greater", "lesser"))
            )
            scratch.free(previous_edges)
            if edges.filter("moved").isEmpty():
                return scratch.keep(edges).selectExpr(
                    "greater AS member", "lesser AS root"
                )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their parents (their smallest neighbours).

    An edge from a member to its own parent keeps the member and is redirected to the grandparent.
    """
    parents = edges.groupBy("greater").agg(F.min("lesser").alias("parent"))
    lesser_parents = parents.toDF("lesser", "lesser_parent")
    with_parent = lookup_join(edges, parents, ["greater"])
    with_both_parents = lookup_join(
        with_parent, lesser_parents, ["lesser"], "left", same_keys=edges
    )
    new_src = expr("if(lesser = parent, greater, parent)")
    new_dst = coalesce("lesser_parent", "lesser")
    return (
        with_both_parents.select(
            greatest(new_src, new_dst).alias("greater"),
            least(new_src, new_dst).alias("lesser"),
            expr("lesser != parent OR lesser_parent IS NOT NULL").alias("moved"),
        )
        .filter("greater != lesser")
        .groupBy("greater", "lesser")
        .agg(F.max("moved").alias("moved"))
    )
