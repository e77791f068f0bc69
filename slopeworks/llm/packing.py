"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopeworks.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from slopeworks.llm.batches import Batches, to_binary_array, chunks, map_batches
from slopeworks.llm.frames import broadcast_if_small, select_texts_with_id, materialize
from slopeworks.llm.packing_plan import Slot, plan_packing
from slopeworks.llm.tokens import Encoder
from slopeworks.session import get_shuffle_partitions
from slopeworks.sources.folders import workspace
from slopeworks.sources.tables import create_literal_df

ENCODE_BATCH_BYTES = 4 << 20
ID_BYTES = 4


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    window: int = 4096,
    depth: int = 8,
    max_padding: int = 4,
    checksum: bool = False,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and assign every token to a sequence.

    Returns one row per piece: ``length`` tokens from position ``start`` of a document with
    ``doc_tokens`` tokens. The piece is placed in ``sequence_id`` at ``offset``, and ``ids`` holds
    its token ids as little-endian uint32. Sequences are numbered from 0, and all but the last need
    at most ``max_padding`` padding tokens. Documents are split at multiples of the window, and
    elsewhere only when no whole piece is left to fill a sequence. ``depth`` limits the number of
    pieces in each combination considered by the solver.

    With ``checksum``, ``ids_crc32`` is the CRC-32 of ``ids``. If the caller drops ``ids``, token
    ids are shuffled only for sizes where at least one piece is split.

    A null or empty text produces only the EOS token. Duplicate rows are each packed, and rows with
    a null id are dropped. Pieces of equal length are placed by a hash of ``doc_id``. Other columns
    are ignored, and an empty input produces no pieces. Executors do not need the tokenizer file.
    """
    if window < 1 or depth < 1 or max_padding < 0:
        raise ValueError(
            "window and depth must be positive, and max_padding not negative"
        )
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = materialize(
        _tokenize_into_pieces(docs, definition, eos_id, window),
        workspace(spark, "tokens"),
    )
    histogram = np.zeros(window + 1, np.int64)
    for size, count in pieces.groupBy("size").count().collect():
        histogram[size] = count
    plan = plan_packing(histogram, depth, max_padding)
    slots = create_literal_df(
        spark, plan, ", ".join(f"{name} bigint" for name in Slot._fields)
    )
    slice_expr = (
        f"substring(ids_to_cut, int(skip * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    assigned_pieces = (
        _rank_within_size(_precompute_piece_columns(pieces, plan))
        .join(broadcast_if_small(slots), "size")
        .where("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "length",
            "doc_tokens",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * length AS offset",
            f"coalesce(whole_ids, {slice_expr}) AS ids",
            f"coalesce(whole_crc32, crc32({slice_expr})) AS ids_crc32",
        )
    )
    return assigned_pieces if checksum else assigned_pieces.drop("ids_crc32")


def sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the window and its document offsets."""
    sorted_parts = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    concat_expr = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts, F.expr("sum(length) AS n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            f"rpad({concat_expr}, {window * ID_BYTES}, {pad_literal}) AS ids",
        )
    )


def _tokenize_into_pieces(
    docs: DataFrame, definition: str, eos_id: int, window: int
) -> DataFrame:
    """Tokenize each document and split its token ids into full windows and a remainder."""
    # Workers cache broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_and_split(batches: Batches):
        if "encoder" not in tokenizer_state.value:
            tokenizer_state.value["encoder"] = Encoder(
                tokenizer_state.value["definition"]
            )
        for chunk in chunks(batches, limit=ENCODE_BATCH_BYTES):
            ids, counts = tokenizer_state.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids, lengths_to_offsets(counts)[1:], eos_id)
            counts = counts + 1
            n_windows = -(-counts // window)
            doc_indices = segment_ids(n_windows)
            start = concat_ranges(0, n_windows) * window
            size = np.minimum(counts[doc_indices] - start, window)
            packed_ids = to_binary_array(ids.astype("<u4", copy=False), size)
            yield chunk["doc_id"].take(doc_indices), start, size, counts[
                doc_indices
            ], packed_ids

    schema = "doc_id bigint, start bigint, size bigint, doc_tokens bigint, ids binary"
    return map_batches(select_texts_with_id(docs), tokenize_and_split, schema)


def _precompute_piece_columns(pieces: DataFrame, plan: list[Slot]) -> DataFrame:
    """Add the columns that can be derived from the token ids before slots are assigned.

    Token ids for sizes that the plan never splits go in a separate column. No later step inspects
    it, so Spark prunes it from the shuffle unless the caller selects ``ids``.
    """
    may_be_split = F.col("size").isin(
        sorted({slot.size for slot in plan if slot.length < slot.size})
    )
    whole_ids = F.when(~may_be_split, F.col("ids"))
    return pieces.withColumns(
        {
            "ids_hash": F.xxhash64("ids"),
            "whole_crc32": F.crc32(whole_ids),
            "whole_ids": whole_ids,
            "ids_to_cut": F.when(may_be_split, F.col("ids")),
        }
    ).drop("ids")


def _rank_within_size(pieces: DataFrame) -> DataFrame:
    """Assign each piece a 0-based rank within its size. Sizes are salted to mitigate skew."""
    n_salts = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), n_salts))
    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("salt"))
    counts = salted.groupBy("size", "salt").count()
    salt_offsets = counts.select(
        "size", "salt", (running_total - F.col("count")).alias("before")
    )
    window_spec = Window.partitionBy("size", "salt").orderBy(
        "doc_id", "start", "ids_hash"
    )
    # Compute row numbers first so that the join can reuse the sort order.
    numbered = salted.withColumn("number", F.row_number().over(window_spec))
    return numbered.join(salt_offsets, ["size", "salt"]).withColumn(
        "rank", F.expr("before + number - 1")
    )
