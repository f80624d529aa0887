"""Find the longest common word prefix between a match's context and any earlier document's.

With contexts sorted by their words, the longest match is the nearest preceding or following row
from an earlier document. The sort is range-partitioned, so a hot key is spread over many tasks.
Rows outside a batch can only share prefixes of its first and last context, so each batch emits just
the earliest document per boundary prefix, and a small aggregation resolves them across batches.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import takewhile
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame

from tarnwatch.llm.documents import DOC_KEY_COLUMNS
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import fan_out_join
from tarnwatch.runtime import passing_table
from tarnwatch.sources.outputs import Outputs

DOC_KEY_STRUCT = f"struct({', '.join(DOC_KEY_COLUMNS)})"

_PASSTHROUGH_COLUMNS = [*DOC_KEY_COLUMNS, "node", "side", "start", "end"]


def sort_key(context: bytes) -> bytes:
    """Normalize whitespace so that contexts with a common word prefix sort next to each other."""
    return b" ".join(context.split()) + b" "


def to_doc_sort_keys(doc_ids: pa.Array, text_hashes: pa.Array) -> list[tuple]:
    """Convert document keys to tuples that sort in Python as they do in Spark, null ids first."""
    key_parts = (doc_ids.is_valid(), doc_ids.fill_null(0), text_hashes)
    return list(
        zip(*(part.to_numpy(zero_copy_only=False).tolist() for part in key_parts))
    )


def find_longest_context_matches(contexts: DataFrame) -> DataFrame:
    """Return the ``is_asked`` rows whose context shares a word prefix with an earlier document's.

    Rows are compared by ``sort_key`` within each ``node`` and ``side``. ``context`` is only required
    when its length differs from the sort key's. Both columns are replaced by ``n_bytes``, the length
    up to the end of the last matching word. A row may appear again with a shorter match.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_match_sorted_contexts, filter(len, batches))

    sort_cols = ["node", "side", "sort_key"]
    with passing_table(contexts) as staged_df:
        sorted_df = staged_df.repartitionByRange(
            *sort_cols, *DOC_KEY_COLUMNS, "start"
        ).sortWithinPartitions(*sort_cols)
        schema = select_columns(
            sorted_df,
            *_PASSTHROUGH_COLUMNS,
            n_bytes="int(NULL)",
            beginning="binary(NULL)",
        ).schema
        batch_matches = Outputs(contexts.sparkSession).table(
            "agreements", sorted_df.mapInArrow(match_batches, schema)
        )

    boundary_df = batch_matches.filter("beginning IS NOT NULL")
    join_keys = ["node", "side", "beginning"]
    earliest_df = aggregate_by(
        boundary_df, join_keys, earliest=f"min({DOC_KEY_STRUCT})"
    )
    resolved_df = (
        fan_out_join(boundary_df, earliest_df, join_keys)
        .filter(f"{DOC_KEY_STRUCT} > earliest")
        .drop("earliest")
    )
    matches = batch_matches.filter("beginning IS NULL").unionByName(resolved_df)
    return matches.filter("n_bytes > 0").drop("beginning")


def _match_sorted_contexts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return a sorted batch's matches, plus prefix hashes (``beginning``) to resolve globally."""
    keys = list(zip(rows["node"].to_numpy().tolist(), rows["side"].to_numpy().tolist()))
    doc_keys = to_doc_sort_keys(*rows.select(DOC_KEY_COLUMNS).columns)
    sort_keys, contexts, is_query = (
        rows[name].to_numpy(zero_copy_only=False).tolist()
        for name in ("sort_key", "context", "is_asked")
    )
    words = [key.split() for key in sort_keys]
    needs_match = [
        queried or key in (keys[0], keys[-1]) for queried, key in zip(is_query, keys)
    ]

    def count_common_words(row: int, other: int) -> int:
        return sum(takewhile(bool, map(eq, words[row], words[other])))

    match_lengths = [0] * len(keys)
    boundary_lengths = [0] * len(keys)
    for scan_order in (range(len(keys)), range(len(keys))[::-1]):
        stack = []
        for row in scan_order:
            if stack and keys[stack[-1]] != keys[row]:
                stack.clear()
            while stack and doc_keys[stack[-1]] >= doc_keys[row]:
                stack.pop()
            if stack and needs_match[row]:
                match_lengths[row] = max(
                    match_lengths[row], count_common_words(row, stack[-1])
                )
            elif not stack and keys[row] == keys[scan_order[0]]:
                boundary_lengths[row] = max(
                    boundary_lengths[row], count_common_words(row, scan_order[0])
                )
            stack.append(row)

    def count_prefix_bytes(row: int, n: int) -> int:
        if contexts[row]:
            return re.match(rb"(?:\s*+\S++){%d}" % n, contexts[row]).end()
        return n + sum(map(len, words[row][:n]))

    matches = [
        (row, count_prefix_bytes(row, n), None)
        for row, n in enumerate(match_lengths)
        if n and is_query[row]
    ]
    for row, (match_length, boundary_length) in enumerate(
        zip(match_lengths, boundary_lengths)
    ):
        for n in range(match_length + 1, boundary_length + 1):
            prefix_hash = blake2b(b" ".join(words[row][:n]), digest_size=16).digest()
            matches.append(
                (row, count_prefix_bytes(row, n) if is_query[row] else 0, prefix_hash)
            )
    row_indices, n_bytes, prefix_hashes = zip(*matches) if matches else ((), (), ())
    selected = rows.select(_PASSTHROUGH_COLUMNS).take(pa.array(row_indices, pa.int32()))
    with_lengths = selected.append_column("n_bytes", pa.array(n_bytes, pa.int32()))
    return with_lengths.append_column("beginning", pa.array(prefix_hashes, pa.binary()))
