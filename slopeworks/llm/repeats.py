"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first ``length`` bytes only (their *window*), most significant digit
first. Suffixes that are still tied at that depth are exactly the duplicate windows.

The leading digit is the window's anchor, which serves as the shuffle key. Most anchors are unique
in the corpus, so their suffixes are pruned before any text is shuffled. The rest are shuffled as
runs of overlapping windows that share their bytes. Buckets too large for one task are repartitioned
by the bytes around the anchor. Each task then sorts its suffixes four bytes at a time. Hashes are
used only for partitioning; duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.anchors import WindowRuns, count_anchor_offsets, iter_anchored_runs
from slopeworks.llm.arrays import (
    change_mask,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from slopeworks.llm.batches import (
    Batches,
    to_binary_array,
    as_bytes,
    to_list_array,
    chunks,
    map_batches,
    rebatch_by_group,
)
from slopeworks.llm.frames import (
    broadcast_if_small,
    select_texts_with_id,
    materialize_result,
    materialize,
)
from slopeworks.llm.words import sliding_uint64
from slopeworks.sources.folders import Folder, temp_folder

RUNS_PER_BUCKET = 2048
BUCKET_SPLIT = 8
DIGIT_BYTES = 4
COUNTED_AT_ONCE = 8 << 20
COMPARE_BATCH_SIZE = 4 << 20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RUN_TYPES = {
    "doc_id": "bigint",
    "start": "bigint",
    "end": "bigint",
    "bucket": "bigint",
    "lead": "int",
    "bytes": "binary",
}


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every window of ``length`` bytes that has an earlier occurrence in the corpus.

    Occurrences are ordered by document id, then by start offset. Returns ``doc_id``, ``n_bytes``,
    the merged ``removed`` spans and the remaining bytes as ``kept``. That column is binary because
    a span boundary may split a character. Null text is treated as empty. Duplicate rows do not
    count as repeats of each other, and each appears in the output. Rows with a null id are dropped.
    Text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_texts_with_id(docs)
    with temp_folder(docs.sparkSession) as folder:
        candidate_spans = materialize(_shared_anchor_spans(texts, length), folder)
        runs = _extract_runs_in_spans(
            _with_spans(texts, candidate_spans, "inner"), length
        )
        duplicate_spans = materialize_result(
            "repeats", _repeated_spans(runs, length, folder)
        )

    def remove_spans(batches: Batches):
        for chunk in chunks(batches):
            data, offsets = as_bytes(chunk["text"])
            start, end, doc = _merge_row_spans(chunk["spans"])
            spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
            removed = to_list_array(spans, np.bincount(doc, minlength=len(chunk)))
            sizes = np.diff(offsets)
            kept_sizes = sizes - np.bincount(doc, end - start, len(chunk)).astype(
                np.int64
            )
            kept_bytes = np.delete(
                data, concat_ranges(offsets[doc] + start, end - start)
            )
            yield chunk["doc_id"], sizes, removed, to_binary_array(
                kept_bytes, kept_sizes
            )

    schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
    return map_batches(
        _with_spans(texts, duplicate_spans, "left"), remove_spans, schema
    )


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    span_lists = spans.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, end)) AS spans")
    )
    return texts.join(span_lists, "doc_id", how)


def _merge_row_spans(span_lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Merge the spans within each row and return their starts, ends and row indices."""
    start, end = (field.to_numpy() for field in span_lists.flatten().flatten())
    return merge_spans(
        start, end, segment_ids(span_lists.value_lengths().fill_null(0).to_numpy())
    )


def _shared_anchor_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the spans of windows with non-unique anchors. Only these windows can be duplicates.

    An anchor that repeats within a batch is resolved locally and emitted once, without a span.
    This limits skew: even the most frequent anchor shuffles only one row per batch.
    """

    def extract_anchors(batches: Batches):
        for chunk in chunks(batches, limit=COUNTED_AT_ONCE):
            if not (
                blocks := list(iter_anchored_runs(*as_bytes(chunk["text"]), length))
            ):
                continue
            runs = WindowRuns(*map(np.concatenate, zip(*blocks)))
            ids = chunk["doc_id"].to_numpy()
            end = runs.start + runs.windows + length - 1
            anchors, inverse, counts = np.unique(runs.anchor, False, True, True)
            unique = counts[inverse] == 1
            sizes = (end - runs.start)[unique]
            yield runs.anchor[unique], ids[runs.text[unique]], runs.start[unique], sizes
            nulls = pa.nulls(np.count_nonzero(counts > 1))
            yield anchors[counts > 1], nulls, nulls, nulls
            start, end, doc = merge_spans(
                runs.start[~unique], end[~unique], runs.text[~unique]
            )
            yield pa.nulls(len(doc)), ids[doc], start, end - start

    rows = map_batches(
        texts, extract_anchors, "anchor bigint, doc_id bigint, start bigint, size int"
    )
    anchor_count = "count(*) OVER (PARTITION BY anchor)"
    return (
        rows.withColumn("settled", F.isnull("anchor"))
        .withColumn("anchor", F.expr("coalesce(anchor, xxhash64(doc_id, start))"))
        .withColumn("settled", F.expr(f"settled OR {anchor_count} > 1"))
        .where("settled AND doc_id IS NOT NULL")
        .selectExpr("doc_id", "start", "start + size AS end")
    )


def _extract_runs_in_spans(texts: DataFrame, length: int) -> DataFrame:
    """Extract the runs inside each text's spans, deduplicating them within each batch.

    Rows with a null ``bucket`` are not runs; they hold the spans covered by the dropped duplicates.
    """

    def extract_runs(batches: Batches):
        for chunk in chunks(batches, limit=COMPARE_BATCH_SIZE):
            data, offsets = as_bytes(chunk["text"])
            start, end, doc = _merge_row_spans(chunk["spans"])
            data = data[concat_ranges(offsets[doc] + start, end - start)]
            offsets = lengths_to_offsets(end - start)
            blocks = []
            for runs in iter_anchored_runs(data, offsets, length):
                sizes = runs.windows + length - 1
                run_starts = start[runs.text] + runs.start
                run_bytes = to_binary_array(
                    data[concat_ranges(offsets[runs.text] + runs.start, sizes)], sizes
                )
                ids = chunk["doc_id"].take(doc[runs.text])
                columns = [
                    ids,
                    run_starts,
                    run_starts + sizes,
                    runs.anchor,
                    runs.lead,
                    run_bytes,
                ]
                blocks.append(
                    _deduplicate_runs(pa.record_batch(columns, list(_RUN_TYPES)))
                )
            runs, duplicate_spans = _deduplicate_runs(
                pa.concat_batches([runs for runs, _ in blocks])
            )
            yield runs.columns
            spans = list(
                map(
                    np.concatenate,
                    zip(duplicate_spans, *(spans for _, spans in blocks)),
                )
            )
            yield *spans, *[pa.nulls(len(spans[0]))] * 3

    return map_batches(
        texts, extract_runs, ", ".join(map(" ".join, _RUN_TYPES.items()))
    )


def _deduplicate_runs(
    runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, tuple[np.ndarray, ...]]:
    """Return the earliest occurrence of each run, in input order, and the duplicates' spans."""
    ids, starts, ends = (runs[name].to_numpy() for name in ("doc_id", "start", "end"))
    codes = runs["bytes"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((starts, ids, codes))
    earliest = order[change_mask(codes[order])]
    is_duplicate = (ids != ids[earliest][codes]) | (starts != starts[earliest][codes])
    start, end, doc = merge_spans(
        starts[is_duplicate], ends[is_duplicate], ids[is_duplicate]
    )
    return runs.take(np.sort(earliest)), (doc, start, end)


def _repeated_spans(runs: DataFrame, length: int, folder: Folder) -> DataFrame:
    """Return the spans of duplicate windows in the runs, excluding first occurrences."""
    runs = materialize(runs, folder)
    num_offsets = count_anchor_offsets(length)
    span_dfs = [runs.where("bucket IS NULL").select("doc_id", "start", "end")]
    runs = runs.where("bucket IS NOT NULL").drop("end")
    while True:
        sizes = runs.groupBy("bucket").count()
        hot_buckets = materialize(
            sizes.where(f"count > {RUNS_PER_BUCKET}").drop("count"), folder
        )
        hot_buckets = broadcast_if_small(hot_buckets)
        span_dfs.append(
            _sort_buckets(runs.join(hot_buckets, "bucket", "left_anti"), length)
        )
        if hot_buckets.isEmpty():
            break
        # Later copies of a run are duplicates in full, so only the first needs further processing.
        runs = runs.join(hot_buckets, "bucket", "left_semi")
        first_runs = runs.groupBy("bytes").agg(
            F.expr("min(struct(doc_id, start, lead)) AS first")
        )
        first_runs = materialize(first_runs.select("first.*", "bytes"), folder)
        all_spans = runs.selectExpr("doc_id", "start", "start + length(bytes) AS end")
        first_spans = first_runs.selectExpr(
            "doc_id", "start", "start + length(bytes) AS end"
        )
        span_dfs.append(all_spans.join(first_spans, all_spans.columns, "left_anti"))
        if num_offsets == 1:
            break
        num_offsets = max(num_offsets // BUCKET_SPLIT, 1)
        runs = materialize(_split_runs(first_runs, length, num_offsets), folder)
    return reduce(DataFrame.union, span_dfs)


def _split_runs(runs: DataFrame, length: int, num_offsets: int) -> DataFrame:
    """Split runs into parts whose anchor offsets fall within one range of size ``num_offsets``.

    All possible windows in a part share a core substring longer than the anchor, which becomes the
    next radix digit. When ``num_offsets`` is 1, each part is one window and the core is all of it.
    """
    last_start = f"length(bytes) - {length}"
    parts = runs.selectExpr(
        "*",
        f"explode(sequence((lead - ({last_start})) DIV {num_offsets}, lead DIV {num_offsets})) AS part",
    ).withColumn("core", F.expr(f"int(lead - part * {num_offsets})"))
    part_start = f"greatest(core - {num_offsets - 1}, 0)"
    return parts.selectExpr(
        f"xxhash64(part, substring(bytes, core + 1, {length - num_offsets + 1})) AS bucket",
        "doc_id",
        f"start + {part_start} AS start",
        f"lead - {part_start} AS lead",
        f"substring(bytes, {part_start} + 1, least(core, {last_start}) - {part_start} + {length}) AS bytes",
    )


def _sort_buckets(runs: DataFrame, length: int) -> DataFrame:
    def find_duplicate_spans(batches: Batches):
        for batch, _ in rebatch_by_group(batches, "bucket"):
            batch, duplicate_spans = _deduplicate_runs(batch)
            yield duplicate_spans

            ids, starts, leads = (
                batch[name].to_numpy() for name in ("doc_id", "start", "lead")
            )
            data, offsets = as_bytes(batch["bytes"])
            window_counts = np.diff(offsets) - length + 1
            run = segment_ids(window_counts)
            shift = concat_ranges(0, window_counts)
            buckets = np.cumsum(change_mask(batch["bucket"].to_numpy()))
            groups = buckets[run] * length + leads[run] - shift
            suffix, first = find_duplicate_windows(
                data, offsets[run] + shift, groups, length
            )
            ids, starts = ids[run], starts[run] + shift
            duplicates = suffix[
                (ids[suffix] != ids[first]) | (starts[suffix] != starts[first])
            ]
            start, end, doc = merge_spans(
                starts[duplicates], starts[duplicates] + length, ids[duplicates]
            )
            yield doc, start, end

    sorted_runs = runs.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "start"
    )
    sorted_runs = sorted_runs.withColumn("end", F.expr("start + length(bytes)"))
    return map_batches(
        sorted_runs, find_duplicate_spans, "doc_id bigint, start bigint, end bigint"
    )


def find_duplicate_windows(
    data: np.ndarray, positions: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at ``positions`` within each group, to a depth of ``length`` bytes.

    Returns the indices of the suffixes still tied at that depth and, for each, the index of its
    first occurrence. Every pass is stable and drops singleton groups.
    """
    packed_bytes = sliding_uint64(data)
    suffixes = np.arange(len(positions))
    for depth in range(0, length, DIGIT_BYTES):
        digits = packed_bytes[positions[suffixes] + depth] >> 64 - 8 * min(
            DIGIT_BYTES, length - depth
        )
        keys = groups << 8 * DIGIT_BYTES | digits.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        is_group_start = change_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[order][is_tied]
        groups = np.cumsum(is_group_start[is_tied]) - 1
    return suffixes, suffixes[change_mask(groups)][groups]
