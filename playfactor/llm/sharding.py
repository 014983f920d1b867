"""Sharding by balanced label propagation, using only DataFrame operations.

Documents with edges start evenly distributed. In each round, every one proposes a move to the shard that
holds most of its neighbours, and the highest-gain moves are accepted subject to shard capacity
(Ugander and Backstrom, WSDM 2013). Isolated documents are then assigned to balance the shard sizes.
"""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    crc32,
    expr,
    get,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from playfactor.llm.frames import (
    select_texts_with_id,
    with_running_total,
    salt,
    salted_join,
)
from playfactor.runtime.scratch import Scratch

# Moves are accepted in groups, prioritized by capped gain with ties broken by hash bucket.
_MAX_GAIN = 4
_TIE_BREAK_BUCKETS = 32

# Propagation stops when the edge cut exceeds this fraction of its value two rounds earlier.
_CONVERGENCE_RATIO = 0.99


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, digest)``: each text's UTF-8 size plus a separator, CRC-32 and SHA-256."""
    return select_texts_with_id(docs).select(
        "doc_id",
        (octet_length("text").cast("bigint") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        unhex(sha2("text", 256)).alias("digest"),
    )


def build_star_edges(df: DataFrame, key: str) -> DataFrame:
    """Return ``(doc_id, neighbour)`` edges from each row to the smallest id with the same ``key``, avoiding all pairs."""
    hubs = (
        df.groupBy(key)
        .agg(F.min("doc_id").alias("neighbour"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return salted_join(
        df.select("doc_id", key), hubs, [key], spread_by="doc_id"
    ).select("doc_id", "neighbour")


def assign_shards(
    sizes: DataFrame,
    raw_edges: DataFrame,
    scratch: Scratch,
    shards: int = 16,
    slack: float = 0.01,
    rounds: int = 10,
) -> DataFrame:
    """Partition a materialized ``(doc_id, size)`` table into similarly sized shards with a small edge cut.

    Returns ``(doc_id, size, shard, slot)``, with slots numbered from 0 in each shard. No move grows a shard
    beyond ``1 + slack`` times the mean size, so larger connected components are split. Only aggregates
    per source shard, target shard and priority are collected on the driver.

    Rows with the same id count as one document with their total size, null sizes count as 0, and rows with
    a null id are dropped. ``raw_edges`` holds ``(doc_id, neighbour)`` in either direction; duplicates, self-loops,
    nulls and unknown ids are ignored. Ties are broken by hash, so the result does not depend on partitioning.
    """
    if shards < 1 or slack < 0 or rounds < 0:
        raise ValueError(
            "shards must be positive, and slack and rounds must not be negative"
        )
    symmetrize_expr = "inline(array(struct(doc_id, neighbour), named_struct('doc_id', neighbour, 'neighbour', doc_id)))"
    edges = (
        raw_edges.filter("doc_id != neighbour").selectExpr(symmetrize_expr).distinct()
    )
    edges = scratch.table(edges.withColumn("salt", salt(scratch.spark, "doc_id")))

    # Collect the salts of each node's incoming edges, so joins on high-degree nodes spread across tasks to avoid skew.
    nodes = scratch.table(
        sizes.filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", "bigint(nvl(size, 0)) AS size")
        .unionByName(
            edges.selectExpr("neighbour AS doc_id", "salt"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"), collect_set("salt").alias("salts"))
        .filter("size IS NOT NULL")
    )
    total_size, mean_size = nodes.selectExpr(
        "nvl(sum(size), 0)", "nvl(avg(size), 0)"
    ).first()
    has_edges = F.size("salts") > 0

    initial_assignment = _balance_shards(nodes.filter(has_edges), [0] * shards)
    assignment = _propagate_labels(
        initial_assignment,
        edges,
        shards,
        (1 + slack) * total_size / shards,
        rounds,
        scratch,
    )
    # Assign small documents last to even out the imbalance left by large ones.
    for size_filter in (col("size") > mean_size, col("size") <= mean_size):
        isolated = nodes.filter(~has_edges & size_filter).drop("salts")
        assignment = assignment.unionByName(
            scratch.table(
                _balance_shards(isolated, _get_shard_loads(assignment, shards))
            )
        )
    with_slots = with_running_total(
        assignment, "slot", lit(1), identity=["doc_id"], within=["shard"]
    )
    return with_slots.select("doc_id", "size", "shard", "slot")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the assigned documents as Parquet, partitioned by shard and sorted by slot."""
    assigned_docs = docs.drop("shard", "slot").join(
        assignment.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _get_shard_loads(assignment: DataFrame, shards: int) -> list[int]:
    sizes = dict(assignment.groupBy("shard").sum("size").collect())
    return [sizes.get(shard, 0) for shard in range(shards)]


def _balance_shards(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Add a ``shard`` column to materialized nodes, equalizing the smallest ``loads`` by water-filling."""
    added_size = nodes.selectExpr("nvl(sum(size), 0)").first()[0]
    target_load = min(
        (added_size + load_sum) / count
        for count, load_sum in enumerate(itertools.accumulate(sorted(loads)), 1)
    )
    end_offsets = list(
        itertools.accumulate(max(0.0, target_load - load) for load in loads)
    )
    midpoint = col("before") + col("size") / 2
    shard = F.size(
        F.filter(
            lit(end_offsets[:-1]).cast("array<double>"), lambda end: end <= midpoint
        )
    )
    # Include the size in the hash so that this ordering is independent of the slot ordering.
    return (
        with_running_total(nodes, "before", col("size"), ["size", "doc_id"])
        .withColumn("shard", shard)
        .drop("before")
    )


def _propagate_labels(
    assignment: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    rounds: int,
    scratch: Scratch,
) -> DataFrame:
    """Run label propagation and return ``(doc_id, size, shard)`` from the round with the smallest edge cut."""
    assignment = scratch.table(assignment)
    assignment_history, cut_sizes = [], []
    for round_index in range(rounds + 1):
        proposals = scratch.table(_propose_moves(assignment, edges, round_index))
        sums = [F.sum(name).alias(name) for name in ("size", "cut")]
        move_groups = (
            proposals.groupBy("shard", "target", "priority").agg(*sums).collect()
        )
        assignment_history.append(proposals.select("doc_id", "size", "shard"))
        cut_sizes.append(sum(group.cut for group in move_groups))
        if not cut_sizes[-1] or (
            round_index >= 2 and cut_sizes[-1] > _CONVERGENCE_RATIO * cut_sizes[-3]
        ):
            break
        is_accepted = col("priority") >= get(
            lit(compute_admission_thresholds(move_groups, shards, capacity)),
            col("target"),
        )
        shard = when(is_accepted, col("target")).otherwise(col("shard"))
        assignment = proposals.select("doc_id", "size", "salts", shard.alias("shard"))
    return assignment_history[cut_sizes.index(min(cut_sizes))]


def _propose_moves(
    assignment: DataFrame, edges: DataFrame, round_index: int
) -> DataFrame:
    """Add each node's ``cut`` edge count and, if a move would reduce it, a ``target`` shard and a ``priority``.

    A node only targets shards holding a neighbour with a smaller id in even rounds, or a larger id in odd rounds.
    Otherwise two neighbours would swap shards indefinitely.
    """
    neighbour_shards = assignment.selectExpr(
        "doc_id AS neighbour", "explode(salts) AS salt", "shard AS target"
    )
    is_eligible = expr(
        "neighbour > doc_id" if round_index % 2 else "neighbour < doc_id"
    )
    votes = (
        edges.join(neighbour_shards, ["neighbour", "salt"])
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max(is_eligible).alias("open"))
    )
    is_cross_shard = col("target") != col("shard")
    candidate = struct(
        "votes", xxhash64("doc_id", "target", lit(round_index)), "target"
    )
    gain = col("best.votes") - col("at_home")
    tie_breaker = pmod(xxhash64("doc_id", lit(round_index)), lit(_TIE_BREAK_BUCKETS))
    return (
        assignment.join(votes, "doc_id", "left")
        .groupBy(*assignment.columns)
        .agg(
            F.sum(when(~is_cross_shard, col("votes")).otherwise(0)).alias("at_home"),
            F.sum(when(is_cross_shard, col("votes")).otherwise(0)).alias("cut"),
            F.max(when(is_cross_shard & col("open"), candidate)).alias("best"),
        )
        .select(
            *assignment.columns,
            "cut",
            when(gain > 0, col("best.target")).alias("target"),
            when(
                gain > 0, least(gain, lit(_MAX_GAIN)) * _TIE_BREAK_BUCKETS + tie_breaker
            ).alias("priority"),
        )
    )


def compute_admission_thresholds(
    move_groups: Sequence[Row], shards: int, capacity: float
) -> list[int]:
    """Return the minimum priority needed to move into each shard, given total ``size`` by shard, target and priority.

    All moves are accepted initially so that shards can swap documents. Any shard that would grow beyond
    capacity then rejects its lowest-priority moves, returning them to their source, until every shard fits.
    """
    current_loads = [0] * shards
    projected_loads = [0] * shards
    incoming_moves = defaultdict(list)
    for group in move_groups:
        current_loads[group.shard] += group.size
        projected_loads[
            group.shard if group.target is None else group.target
        ] += group.size
        if group.target is not None:
            heapq.heappush(
                incoming_moves[group.target], (group.priority, group.shard, group.size)
            )

    thresholds = [0] * shards
    while overloaded := [
        shard
        for shard in range(shards)
        if projected_loads[shard] > max(capacity, current_loads[shard])
    ]:
        shard = overloaded[0]
        thresholds[shard] = incoming_moves[shard][0][0] + 1
        while incoming_moves[shard] and incoming_moves[shard][0][0] < thresholds[shard]:
            _, source_shard, size = heapq.heappop(incoming_moves[shard])
            projected_loads[shard] -= size
            projected_loads[source_shard] += size
    return thresholds
