"""Spark steps shared by the deduplication jobs."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.components import linked_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

LINK_SCHEMA = "one long, other long"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space for a job that materializes each step as a table.

    A step's shuffle files are not needed once its table is written. Within this context Spark
    deletes them immediately, so peak disk usage is that of the largest step, not of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch() as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def partition_into_bounded_cells(
    df: DataFrame,
    partitioners: Iterable[Callable[[DataFrame], DataFrame]],
    max_cell_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Partition ``df`` into cells small enough for one task, without dropping rows.

    Each partitioner assigns a finer-grained ``cell`` than the previous one. The first is applied
    to all rows, and each later one only to rows in cells that still exceed ``max_cell_rows``.
    """
    partitioners = iter(partitioners)
    assigned = scratch.store(next(partitioners)(df))
    completed = []
    for partitioner in partitioners:
        cell_sizes = assigned.groupBy("cell").count()
        oversized = scratch.store(
            cell_sizes.filter(col("count") > max_cell_rows).select("cell")
        )
        if oversized.isEmpty():
            break
        completed.append(lookup_join(assigned, oversized, ["cell"], "left_anti"))
        assigned = scratch.store(
            partitioner(lookup_join(assigned, oversized, ["cell"], "left_semi"))
        )
    return reduce(DataFrame.unionByName, completed, assigned)


def spanning_links(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the links to a forest with the same connected components."""
    vertices, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(vertices))
    return pa.record_batch(
        {"one": vertices[has_parent], "other": vertices[roots[has_parent]]}
    )


def assign_clusters(links: DataFrame, vertex_col: str) -> DataFrame:
    """Return each linked vertex as ``vertex_col``, with its connected component as ``cluster``.

    High-degree vertices must be in the ``other`` column. Links are repartitioned by ``one`` and
    contracted per batch, which saves passes over the full graph. They are sorted first so that a
    retried task produces identical links.
    """

    def contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield spanning_links(batch["one"].to_numpy(), batch["other"].to_numpy())

    sorted_links = (
        links.repartition("one").distinct().sortWithinPartitions("one", "other")
    )
    components = linked_components(sorted_links.mapInArrow(contract_links, LINK_SCHEMA))
    roots = components.select("root").distinct().selectExpr("root AS member", "root")
    return components.unionByName(roots).toDF(vertex_col, "cluster")
