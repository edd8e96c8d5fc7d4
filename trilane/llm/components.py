"""Connected components of an arbitrary graph using randomized contraction.

In each iteration, tasks compute local components one batch of edges at a time, and every node is
relabelled with the lowest-ranked node found connected to it. Ranks are re-randomized per iteration,
which eliminates a constant fraction of the nodes each time, even on a path graph
(Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from trilane.operators.joins import lookup_join
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics

LINKS_PER_BATCH = 500_000


def compute_component_labels(
    edges: DataFrame, links_per_batch: int = LINKS_PER_BATCH
) -> DataFrame:
    """Return the component ``label`` of every ``node`` that is connected to another node.

    ``edges`` has BIGINT columns ``a`` and ``b``. Each component is labelled with the id of one of
    its nodes. No task holds more than one batch of edges in memory.
    """
    labels = edges.select(col("a").alias("node"), col("a").alias("label")).limit(0)
    for seed in count():
        endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
        remaining_edges = (
            edges.filter(col("a") != col("b")).select(endpoints).distinct()
        )
        edges, metrics = checkpoint_with_metrics(remaining_edges, links=F.count("*"))
        if not metrics["links"]:
            return labels
        coalesced_edges = edges.coalesce(math.ceil(metrics["links"] / links_per_batch))
        label_mapping = checkpoint(
            _contract_graph(coalesced_edges, seed, links_per_batch)
        )
        labels = (
            checkpoint(_relabel_nodes(labels, "label", label_mapping))
            if seed
            else label_mapping
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", label_mapping), "b", label_mapping
        )


def _contract_graph(edges: DataFrame, seed: int, links_per_batch: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(links_per_batch):
                buffer.append(sub_batch)
                if sum(map(len, buffer)) >= links_per_batch:
                    yield _label_batch_components(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _label_batch_components(pa.Table.from_batches(buffer))

    ranked_edges = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    local_labels = ranked_edges.mapInArrow(
        label_partition, "node BIGINT, first BIGINT, rank BIGINT"
    )
    return local_labels.groupBy("node").agg(min_by("first", "rank").alias("label"))


def _label_batch_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within the batch."""
    ranks, first_indices, endpoints = np.unique(
        np.concatenate([edges["rank_a"], edges["rank_b"]]),
        return_index=True,
        return_inverse=True,
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "first": nodes[root], "rank": ranks[root]})


def _relabel_nodes(
    pairs: DataFrame, node_col: str, label_mapping: DataFrame
) -> DataFrame:
    (other_col,) = set(pairs.columns) - {node_col}
    joined = lookup_join(
        pairs,
        label_mapping.toDF(node_col, "_new"),
        [node_col],
        "left",
        spread_by=other_col,
    )
    return joined.withColumn(node_col, coalesce("_new", node_col)).select(pairs.columns)
