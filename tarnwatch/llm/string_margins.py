"""Finds duplicate substrings that share a core by comparing their margins, the bytes on either side.

Each row represents all substrings around one occurrence of a core. Rows are range-partitioned by
core and margins, so a very frequent core is spread over many tasks. Cores contained in a single
batch are resolved locally. A core at a batch boundary may continue in another batch, so only the
substrings of those cores are emitted individually and matched in a second sort.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarnwatch.llm import doubling
from tarnwatch.llm.arrays import expand_ranges
from tarnwatch.llm.minimizers import find_runs
from tarnwatch.operators.columns import select_columns
from tarnwatch.runtime import passing_table
from tarnwatch.sources.outputs import Outputs

CORE_KEY_COLUMNS = ["first_rank", "last_rank", "n_phrases"]

# Approximate processing cost of an occurrence row relative to a rank row.
_ROW_WEIGHT = 8

_MARGIN_RESULT_SCHEMA = (
    "first_rank bigint, last_rank bigint, n_phrases int, lead int, margins binary,"
    " sequence bigint, start int, n_strings int"
)


def find_repeats_around_cores(occurrences: DataFrame, length: int) -> DataFrame:
    """Return ``sequence``, ``start``, ``end`` ranges covering the repeated substrings of ``length`` bytes.

    Each occurrence has the :data:`CORE_KEY_COLUMNS` and represents ``n_strings`` substrings at
    consecutive offsets from ``start``. The first has ``lead`` bytes before the core, and ``beside``
    holds all of their bytes outside the core. Occurrences with a null ``sequence`` are used for
    matching but produce no output.
    """
    scratch_writer = Outputs(occurrences.sparkSession)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _scan_sorted_margins(batch)

    with passing_table(occurrences) as staged:
        n_partitions = max(
            math.ceil(_ROW_WEIGHT * staged.count() / doubling.SORT_ROWS), 1
        )
        partitioned = staged.repartitionByRange(
            n_partitions, *CORE_KEY_COLUMNS, "beside", "sequence", "start"
        )
        scanned = partitioned.sortWithinPartitions(
            *CORE_KEY_COLUMNS, "beside"
        ).mapInArrow(scan_partition, _MARGIN_RESULT_SCHEMA)
        scan_results = scratch_writer.table("findings", scanned)

    unresolved = scan_results.where("margins IS NOT NULL")
    matched = doubling.rank_duplicate_keys(
        unresolved, [*CORE_KEY_COLUMNS, "lead", "margins"], unresolved.count()
    )
    repeated = scan_results.where("margins IS NULL").unionByName(
        matched, allowMissingColumns=True
    )
    end_expr = f"start + n_strings - 1 + {length}"
    return select_columns(
        repeated.where("sequence IS NOT NULL"), "sequence", "start", end=end_expr
    )


def _scan_sorted_margins(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated substrings in a sorted batch, then its boundary cores' distinct substrings."""
    first_rows, last_rows = find_runs(
        *(batch[name].to_numpy() for name in CORE_KEY_COLUMNS)
    )
    core_ids, _ = expand_ranges(last_rows - first_rows + 1)
    contexts = batch["beside"].to_pylist()
    core_offsets = batch["lead"].to_numpy()
    n_strings = batch["n_strings"].to_numpy()
    margin_lengths = pc.binary_length(batch["beside"]).to_numpy() - n_strings + 1
    row_idx, shifts = expand_ranges(n_strings)
    left_lengths = core_offsets[row_idx] - shifts

    context_splits = list(zip(contexts, core_offsets.tolist()))
    left_ids = _assign_prefix_ids(
        core_ids,
        [context[:pos][::-1] for context, pos in context_splits],
        row_idx,
        left_lengths,
    )
    right_ids = _assign_prefix_ids(
        core_ids,
        [context[pos:] for context, pos in context_splits],
        row_idx,
        margin_lengths[row_idx] - left_lengths,
    )
    string_ids, _ = pd.factorize(
        (left_lengths * len(batch) + left_ids) * len(batch) + right_ids
    )
    is_repeated = np.bincount(string_ids)[string_ids] > 1

    def build_batch(
        indices: np.ndarray,
        margins: pa.Array,
        keep_sequence: np.ndarray,
        counts: np.ndarray,
    ):
        source_rows = batch.drop_columns("beside").take(row_idx[indices])
        columns = {name: source_rows[name] for name in CORE_KEY_COLUMNS}
        columns |= {"lead": left_lengths[indices].astype(np.int32), "margins": margins}
        columns["sequence"] = pc.if_else(
            keep_sequence[indices], source_rows["sequence"], None
        )
        columns["start"] = pc.add(
            source_rows["start"], shifts[indices].astype(np.int32)
        )
        return pa.record_batch(columns | {"n_strings": counts.astype(np.int32)})

    is_reported = (
        is_repeated
        & batch["sequence"].is_valid().to_numpy(zero_copy_only=False)[row_idx]
    )
    run_starts, run_ends = (
        bounds[is_reported[bounds]] for bounds in find_runs(row_idx, is_reported)
    )
    yield build_batch(
        run_starts,
        pa.nulls(len(run_starts), pa.binary()),
        is_reported,
        run_ends - run_starts + 1,
    )

    boundary_idx = np.flatnonzero(
        ((core_ids == 0) | (core_ids == core_ids[-1]))[row_idx]
    )
    distinct_idx = boundary_idx[
        np.unique(string_ids[boundary_idx], return_index=True)[1]
    ]
    margins = [
        contexts[r][s : s + margin_lengths[r]]
        for r, s in zip(row_idx[distinct_idx], shifts[distinct_idx])
    ]
    yield build_batch(
        distinct_idx,
        pa.array(margins, pa.binary()),
        ~is_repeated,
        np.ones(len(distinct_idx)),
    )


def _assign_prefix_ids(
    groups: np.ndarray, texts: list[bytes], rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign ids to the prefixes of the given ``lengths`` of the ``texts`` at ``rows``.

    Two prefixes of equal length share an id if and only if their bytes and groups are equal.
    """
    width = max(map(len, texts)) + 1
    padded = np.array(texts, f"S{width}")
    order = np.lexsort((padded, groups))
    byte_matrix = padded[order].view(np.uint8).reshape(-1, width)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    lcp_lengths = np.append(
        -1, np.where(np.diff(groups[order]), -1, mismatches.argmax(axis=1))
    )
    positions = np.arange(len(texts), dtype=np.int32)[:, None]
    prefix_ids = np.maximum.accumulate(
        positions * (lcp_lengths[:, None] < np.arange(width))
    )
    return prefix_ids[np.argsort(order)[rows], lengths]
