"""Connected components using edge contraction within partitions and pointer jumping across them."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playfactor.llm.frames import salted_join
from playfactor.runtime.scratch import Scratch

EDGE_SCHEMA = "doc_id bigint, other_id bigint"


def connected_components(
    links: DataFrame, scratch: Scratch, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each id in the materialised ``links`` that is connected to a smaller id.

    ``component_id`` is the smallest such id. Each iteration contracts partitions of about ``edges_per_task`` edges
    into stars centred on their smallest ids, then redirects every edge to its target's parent, so the number of
    iterations is logarithmic in the longest path. Edges to a high-degree node are salted by their other endpoint.
    """
    tasks = max(1, math.ceil(links.count() / edges_per_task))
    if tasks == 1:
        return scratch.table(
            links.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
        ).toDF("doc_id", "component_id")

    links = links.mapInArrow(lambda batches: map(_contract_edges, batches), EDGE_SCHEMA)
    while True:
        forest = scratch.table(
            links.repartition(tasks, "doc_id")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
            .distinct()
        )
        parents = (
            forest.groupBy("doc_id")
            .agg(F.min("other_id"), count("*"))
            .toDF("other_id", "next_id", "parents")
        )
        joined = scratch.table(
            salted_join(forest, parents.drop("parents"), ["other_id"], "doc_id", "left")
        )
        if (
            joined.filter("next_id IS NOT NULL").isEmpty()
            and parents.filter("parents > 1").isEmpty()
        ):
            return forest.toDF("doc_id", "component_id")
        links = joined.selectExpr("doc_id", "nvl(next_id, other_id) AS other_id")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield _contract_edges(pa.concat_batches(batches))


def _contract_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root id to the smallest id in its component within this batch."""
    ids, edges = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    edges = edges.reshape(2, -1)
    root = np.arange(len(ids))
    while (edges := root[edges[:, root[edges[0]] != root[edges[1]]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(ids))
    return pa.record_batch(
        {"doc_id": ids[has_parent], "other_id": ids[root[has_parent]]}
    )
