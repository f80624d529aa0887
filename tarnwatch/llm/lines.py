"""Line-level deduplication: remove boilerplate lines that recur across documents.

Only a 128-bit hash of each line is shuffled, never its text. The hashes are range-partitioned and
sorted with their document and position, so first occurrences can be streamed even for a line that
appears in every document. The result is a run-length encoded keep bitmap per document.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tarnwatch.errors import InputError
from tarnwatch.llm.arrays import to_list_array, to_struct_array
from tarnwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    attach_results,
    select_keyed_text,
    join_results,
    merge_spans,
)
from tarnwatch.llm.repeats import find_repeated_rows
from tarnwatch.llm.texts import map_texts
from tarnwatch.operators.columns import with_columns_no_inline, select_columns
from tarnwatch.sources.outputs import Outputs

MIN_DOCUMENTS = 10
MIN_CHARS = 1


def compute_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    keep_first: bool = False,
    count_copies: bool = True,
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document's ``text``.

    A line's dedup key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a
    key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents,
    all its occurrences are dropped. ``keep_first`` retains the earliest occurrence in the document
    with the lowest id. With ``count_copies=False``, documents with identical text count as one, so
    a frequently duplicated document is not mistaken for boilerplate. That setting cannot be
    combined with ``keep_first``.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs`` for each row.
    ``keep_runs`` holds the lengths of alternating runs of kept and dropped lines, starting with a
    kept run. Null or empty text counts as one empty line. Duplicate rows count as one document, and
    null ids sort first. Other columns are not read, and empty input produces no rows.
    """
    if min_documents < 1:
        raise InputError("min_documents must be at least 1.")
    if keep_first and not count_copies:
        raise InputError("keep_first tells copies apart, so it needs count_copies.")
    hashed = map_texts(
        select_keyed_text(docs),
        partial(_hash_lines, min_chars=min_chars),
        "n_lines bigint, lines array<struct<high: bigint, low: bigint, line_no: int>>",
    )
    # Range partitioning makes an extra pass over the hashes; store them to avoid rereading the text.
    stored_hashes = Outputs(docs.sparkSession).table("line_hashes", hashed)
    lines = stored_hashes.selectExpr(*DOC_KEY_COLUMNS, "inline(lines)")
    doc_key_cols = DOC_KEY_COLUMNS if count_copies else ["text_hash"]
    position_cols = ["line_no"] if count_copies else ["doc_id", "line_no"]
    duplicates = find_repeated_rows(
        lines, ["high", "low"], doc_key_cols, position_cols, min_documents
    )
    dropped_lines = duplicates.filter("NOT first_place") if keep_first else duplicates
    dropped_spans = merge_spans(
        select_columns(
            dropped_lines, *DOC_KEY_COLUMNS, start="line_no", end="line_no + 1"
        )
    )

    run_boundaries = with_columns_no_inline(
        join_results(stored_hashes.drop("lines"), dropped_spans),
        turns="coalesce(flatten(transform(spans, gap -> array(gap.start, gap.end))), array())",
    )
    return select_columns(
        run_boundaries,
        *DOC_KEY_COLUMNS,
        "n_lines",
        n_dropped="coalesce(aggregate(spans, 0L, (n, gap) -> n + gap.end - gap.start), 0)",
        keep_runs="zip_with(array(0) || turns, turns || array(int(n_lines)), (a, b) -> b - a)",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each document using its keep bitmap.

    Returns the original row as the struct ``doc``, plus ``doc_id``, ``n_lines``, ``n_dropped`` and
    the filtered ``text``, joined with newlines. Text with no dropped lines is unchanged, including
    null text. If every line is dropped, the text is empty.
    """
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").distinct()
    keep_mask_expr = (
        "flatten(transform(keep_runs, (n, i) -> array_repeat(i % 2 = 0, n)))"
    )
    masked_lines_expr = rf"zip_with(split(doc.text, '\n'), {keep_mask_expr}, (line, stays) -> IF(stays, line, NULL))"
    newline_count_expr = (
        r"octet_length(doc.text) - octet_length(replace(doc.text, '\n'))"
    )
    return select_columns(
        attach_results(docs, bitmaps_with_drops),
        "doc",
        "doc_id",
        n_lines=f"coalesce(n_lines, {newline_count_expr} + 1, 1)",
        n_dropped="coalesce(n_dropped, 0)",
        text=rf"IF(keep_runs IS NULL, doc.text, array_join({masked_lines_expr}, '\n'))",
    )


def _hash_lines(texts: Sequence[bytes], min_chars: int) -> list:
    """Return each text's line count and the hash and index of lines that meet ``min_chars``."""
    n_lines = []
    offsets = [0]
    line_numbers = []
    digests = []
    for text in texts:
        lines = text.lower().split(b"\n")
        for line_no, key in enumerate(map(bytes.strip, lines)):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                line_numbers.append(line_no)
                digests.append(xxhash.xxh3_128_digest(key))
        n_lines.append(len(lines))
        offsets.append(len(line_numbers))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    line_hashes = to_struct_array(
        high=high, low=low, line_no=np.array(line_numbers, np.int32)
    )
    return [np.array(n_lines, np.int64), to_list_array(offsets, line_hashes)]
