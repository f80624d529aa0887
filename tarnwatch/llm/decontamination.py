"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame

from tarnwatch.llm.documents import join_results, merge_spans, exclude_documents
from tarnwatch.llm.phrase_index import (
    WINDOW_WORDS,
    build_index,
    find_matches,
    get_indexed_documents,
)
from tarnwatch.operators.columns import select_columns


def contamination_report(
    index: DataFrame, benchmark: DataFrame, *, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Report how much of each indexed row is covered by ``benchmark`` matches.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the matched ``item_ids`` sorted as
    strings, and the matched word ranges as ``spans``. A word covered by several matches is counted
    once. Items without an id are treated as one item, listed as null. Null and empty texts are
    uncontaminated, long texts are searched in full, and duplicate rows get the same result. An empty
    benchmark matches nothing, an empty index returns no rows, and other columns are not read.
    """
    matches = find_matches(index, benchmark, window=window, slop=slop)
    hits = merge_spans(
        matches, item_ids="sort_array(collect_set(struct(item_id)).item_id)"
    )
    return select_columns(
        join_results(get_indexed_documents(index), hits),
        "doc_id",
        "n_words",
        n_hit="coalesce(aggregate(spans, 0L, (n, span) -> n + span.end - span.start), 0)",
        contaminated="spans IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        spans="coalesce(spans, array())",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose text contains a word window from the ``benchmark``, preserving all columns.

    Filtering depends only on the text: null texts are kept and duplicate rows are treated alike.
    """
    return exclude_documents(
        docs, find_matches(build_index(docs), benchmark, window=window, slop=slop)
    )
