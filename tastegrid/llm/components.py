"""Connected components of an edge list, using graph contraction and union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tastegrid.kernels.arrow import numbers
from tastegrid.llm.kernels.forest import union_find
from tastegrid.operators.joins import lookup_join, repartition_by_block
from tastegrid.session import Scratch, materialize_as_table

# Maximum number of edges passed to union-find in a single task.
BLOCK_LINKS = 1_000_000


def connected_components(links: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Label each node of the undirected (``id``, ``other_id``) edges with its smallest reachable id, ``component_id``.

    While the graph has more than ``block_links`` edges, every node merges into the minimum-hash node of its
    neighbourhood. That shrinks any graph, long chains included, by a constant factor, and uses only aggregations
    and joins that spread a high-degree node's edges across tasks. Union-find labels the remaining block.
    """
    with Scratch() as scratch:
        links = scratch.store(
            links.select("id", "other_id").where(col("id") != col("other_id"))
        )
        merges = []
        while links.count() > block_links:
            merges.append(scratch.store(_select_merge_targets(links, seed=len(merges))))
            links, previous_links = (
                scratch.store(_contract_graph(links, merges[-1])),
                links,
            )
            scratch.release(previous_links)

        block = repartition_by_block(links, lit(0), 1).groupBy("task")
        components = block.applyInArrow(
            _find_block_components, "id bigint, component_id bigint"
        )
        for merge_targets in reversed(merges):
            components = scratch.store(_propagate_components(merge_targets, components))
        return materialize_as_table(components)


def _select_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    priorities = [
        struct(xxhash64(lit(seed), end).alias("luck"), col(end).alias("node"))
        for end in links.columns
    ]
    endpoints = links.select(
        explode(array("id", "other_id")).alias("end"), least(*priorities).alias("best")
    )
    return endpoints.groupBy(col("end").alias("id")).agg(
        F.min("best")["node"].alias("merged")
    )


def _contract_graph(links: DataFrame, merges: DataFrame) -> DataFrame:
    for end in ("id", "other_id"):
        links = (
            lookup_join(links, merges.toDF(end, "merged"), end, "inner")
            .drop(end)
            .withColumnRenamed("merged", end)
        )
    ordered = links.select(
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
    )
    return ordered.where(col("id") != col("other_id")).distinct()


def _propagate_components(merges: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each node the component of its merge target. A target with no remaining edges is its own component.

    Contracted nodes reuse a neighbour's id, so each component is relabelled with its smallest member id at each level.
    """
    joined = lookup_join(merges, components.toDF("merged", "component_id"), "merged")
    members = joined.select("id", coalesce("component_id", "merged").alias("group"))
    labels = members.groupBy("group").agg(F.min("id").alias("component_id"))
    return lookup_join(members, labels, "group", "inner").select("id", "component_id")


def _find_block_components(links: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.concatenate([numbers(links["id"]), numbers(links["other_id"])]),
        return_inverse=True,
    )
    return pa.table(
        {
            "id": ids,
            "component_id": ids[union_find(len(ids), *endpoints.reshape(2, -1))],
        }
    )
