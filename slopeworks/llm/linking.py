"""Cluster similar members within groups of any size without materializing all pairs.

Each task compares the members of a bounded *tile* and returns one row per member. Large groups are
partitioned into blocks, and a few *hub* members are replicated to every block. In a group of near
duplicates, almost all members connect to a hub within their own block and need no cross-block
comparison. Members outside the largest cluster (the *core*) are then compared with all others.
The cost is therefore linear for a group of similar members, and no link is missed in any group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.arrays import lengths_to_offsets, slice_by_size
from slopeworks.llm.batches import Batches, map_batches, rebatch_by_group
from slopeworks.llm.frames import materialize
from slopeworks.sources.folders import Folder

RANDOM_HUBS = 3

# Takes a batch and returns a function that selects the candidate rows similar to a given row.
Comparison = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def link_within_groups(
    members: DataFrame,
    features: DataFrame,
    compare: Comparison,
    capacity: int,
    folder: Folder,
) -> DataFrame:
    """Return (``doc_id``, ``label``, ``group_size``) rows linking members that ``compare`` matches.

    ``members`` has the columns ``group``, ``doc_id``, ``weight`` and ``merit``. Each block has a
    total weight of about ``capacity``, and the member with the highest ``merit`` is always a hub.
    ``features`` has one row per ``doc_id``, with the columns that ``compare`` reads.

    ``label`` is the id of a document in the same group that is transitively connected by similarity.
    A member may have several rows per group; ``group_size`` is 0 in all but one of them.
    """
    random_hubs_sql = ", ".join(
        f"min_by(doc_id, xxhash64(doc_id, {seed}))" for seed in range(RANDOM_HUBS)
    )
    groups = members.groupBy("group").agg(
        F.expr("count(*) AS group_size"),
        F.expr(f"least(count(*), ceil(sum(weight) / {capacity})) AS blocks"),
        F.expr(f"array(max_by(doc_id, merit), {random_hubs_sql}) AS hubs"),
    )
    groups = materialize(groups.where("group_size > 1"), folder)
    is_hub_sql = "array_contains(hubs, doc_id)"
    blocks = members.join(groups, "group").selectExpr(
        "group",
        f"explode(if({is_hub_sql}, sequence(0, blocks - 1), array({_block_id_sql('blocks')}))) AS tile",
        f"blocks = 1 OR NOT {is_hub_sql} AS follows",
        "doc_id",
        "doc_id AS label",
        "weight",
        "group_size",
        f"{_block_id_sql('blocks')} AS own",
    )
    blocks = blocks.withColumn(
        "group_size", F.expr("if(tile = own, group_size, 0)")
    ).drop("own")
    links = materialize(_merge_tiles(blocks, features, compare, capacity), folder)

    multi_block_links = links.join(groups.where("blocks > 1"), "group", "left_semi")
    cluster_weights = multi_block_links.groupBy("group", "label").agg(
        F.expr("sum(weight) AS weight")
    )
    cores = cluster_weights.groupBy("group").agg(
        F.expr("max_by(label, weight) AS core"),
        F.expr(f"ceil(max(weight) / {capacity}) AS core_blocks"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {capacity}) AS loose_blocks"),
    )
    cores = materialize(cores.where("loose_blocks > 0"), folder)
    if not cores.isEmpty():
        tiles = _build_non_core_tiles(
            links.where("group_size > 0").join(cores, "group")
        )
        links = links.union(
            materialize(_merge_tiles(tiles, features, compare, capacity), folder)
        )
    return links.select("doc_id", "label", "group_size")


def _block_id_sql(num_blocks_col: str) -> str:
    return f"pmod(xxhash64(doc_id), {num_blocks_col})"


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each non-core block with itself, later non-core blocks and core blocks."""
    is_non_core_sql = "label != core"
    block_sql = f"if({is_non_core_sql}, {_block_id_sql('loose_blocks')}, loose_blocks + {_block_id_sql('core_blocks')})"
    paired_blocks_sql = (
        f"sequence(0, loose_blocks + if({is_non_core_sql}, core_blocks, 0) - 1)"
    )
    return members.selectExpr(
        "*", f"{block_sql} AS own", f"explode({paired_blocks_sql}) AS other"
    ).selectExpr(
        "group",
        "greatest(own, other) * loose_blocks + least(own, other) AS tile",
        "label = core AS follows",
        "doc_id",
        "label",
        "weight",
        "0L AS group_size",
    )


def _merge_tiles(
    tiles: DataFrame, features: DataFrame, compare: Comparison, capacity: int
) -> DataFrame:
    def cluster_partition(batches: Batches):
        for batch, tile_sizes in rebatch_by_group(batches, "group", "tile"):
            offsets = lengths_to_offsets(tile_sizes)
            tile_weights = np.add.reduceat(
                batch["weight"].to_numpy(), offsets[:-1], dtype=np.int64
            )
            for tile_slice in slice_by_size(tile_weights, capacity):
                rows = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
                find_similar = compare(rows)
                labels = rows["label"].to_numpy().copy()
                for start, size in zip(
                    lengths_to_offsets(tile_sizes[tile_slice]), tile_sizes[tile_slice]
                ):
                    _merge_labels(labels, np.arange(start, start + size), find_similar)
                yield rows["group"], rows["doc_id"], labels, rows["weight"], rows[
                    "group_size"
                ]

    sorted_tiles = (
        tiles.join(features, "doc_id")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "follows", "doc_id")
    )
    schema = (
        "group bigint, doc_id bigint, label bigint, weight bigint, group_size bigint"
    )
    return map_batches(sorted_tiles, cluster_partition, schema)


def _merge_labels(
    labels: np.ndarray, unvisited: np.ndarray, find_similar: Callable
) -> None:
    """Relabel each connected component in place with the label of its first row.

    Uses breadth-first search and skips comparisons between rows already known to be connected.
    """
    while len(unvisited) > 1:
        label = labels[unvisited[0]]
        in_component = labels[unvisited] == label
        queue = unvisited[in_component].tolist()
        unvisited = unvisited[~in_component]
        for row in queue:
            if not len(unvisited):
                return
            matches = find_similar(row, unvisited)
            if len(matches) == len(unvisited):
                labels[unvisited] = label
                return
            if len(matches):
                in_component = np.isin(labels[unvisited], labels[matches])
                labels[unvisited[in_component]] = label
                queue += unvisited[in_component].tolist()
                unvisited = unvisited[~in_component]
