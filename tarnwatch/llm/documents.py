"""Join per-document operator results back to the input rows.

The document key is ``doc_id`` plus a hash of the text. Duplicate rows are therefore one document
and get the same result, while rows that only share an id, or have a null id, remain distinct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    require_columns,
    aggregate_by,
)
from tarnwatch.operators.skew import materialize_and_check_size, shuffle_lookup_join
from tarnwatch.runtime import materialize

DOC_KEY_COLUMNS = ("doc_id", "text_hash")

# Sort order that decides which document keeps duplicated content. Null ids sort last.
DOC_ORDER_FIELDS = "doc_id IS NULL AS unnamed, doc_id, text_hash"

_DOC_KEY_EXPRS = ("bigint(doc_id) AS doc_id", "xxhash64(string(text)) AS text_hash")

# Size, in 64-bit words, of the bitmap used to prefilter rows before a shuffle.
FILTER_WORDS = 2**19

# Prefiltering costs a second scan, so it only pays off if at most this fraction is still shuffled.
MAX_SHUFFLE_FRACTION = 0.5


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text`` to avoid column name collisions."""
    require_columns(docs, ["doc_id", "text"], "documents")
    return select_columns(docs, *_DOC_KEY_EXPRS, text="string(text)")


def prefilter_by_doc_id(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep all rows whose ``doc_id``, including null, is in ``ids_df``, plus some false positives.

    The ids are broadcast as a bounded-size bitmap. The false positive rate rises as it fills up.
    """
    return df.join(broadcast(_build_id_bitmap(ids_df)), _is_in_bitmap(), "semi")


def _bitmap_position_exprs() -> dict[str, str]:
    return {
        "word": f"pmod(xxhash64(doc_id), {FILTER_WORDS})",
        "bit": "shiftleft(1L, int(shiftrightunsigned(xxhash64(doc_id), 58)))",
    }


def _build_id_bitmap(ids_df: DataFrame) -> DataFrame:
    return aggregate_by(
        select_columns(ids_df, **_bitmap_position_exprs()), ["word"], bits="bit_or(bit)"
    )


def _is_in_bitmap() -> Column:
    return expr(
        "word = {word} AND bits & {bit} != 0".format_map(_bitmap_position_exprs())
    )


def join_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, at most one per document, to ``df`` on the document key.

    If the results are too large to broadcast but most rows have no match, only candidate rows are
    shuffled. Heavily duplicated rows are spread over several tasks to avoid skew. Both cases are
    detected from the ids alone, without reading the texts.
    """
    keyed_df, lookup_df = (
        with_columns(side, identity=f"struct({', '.join(DOC_KEY_COLUMNS)})")
        for side in (df, results)
    )
    lookup_df, can_broadcast = materialize_and_check_size(
        lookup_df.drop(*DOC_KEY_COLUMNS)
    )
    if can_broadcast:
        return keyed_df.join(broadcast(lookup_df), ["identity"], "left").drop(
            "identity"
        )

    def shuffle_join(left_df: DataFrame) -> DataFrame:
        return shuffle_lookup_join(
            left_df, lookup_df, ["identity"], key_part="doc_id"
        ).drop("identity")

    bitmap = broadcast(
        materialize(_build_id_bitmap(lookup_df.select("identity.doc_id")))
    )
    candidates_df = keyed_df.join(bitmap, _is_in_bitmap(), "semi")
    if candidates_df.count() > MAX_SHUFFLE_FRACTION * df.count():
        return shuffle_join(keyed_df)
    unmatched_df = df.join(bitmap, _is_in_bitmap(), "anti")
    return shuffle_join(candidates_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_distinct_documents(df: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join the distinct documents of ``df`` to large, materialized ``results``.

    Duplicate rows are collapsed before the shuffle, and the join reuses that shuffle.
    """
    key_expr = f"struct({', '.join(DOC_KEY_COLUMNS)})"
    candidates_df = select_columns(
        prefilter_by_doc_id(df, results), identity=key_expr, text="text"
    )
    deduplicated_df = aggregate_by(
        candidates_df, ["identity"], text="collect_set(text)[0]"
    )
    lookup_df = with_columns(results, identity=key_expr).hint("merge")
    return deduplicated_df.join(lookup_df, "identity").drop("identity")


def attach_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct with its document key and result, if any."""
    return join_results(docs.selectExpr("struct(*) AS doc", *_DOC_KEY_EXPRS), results)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose document key is in ``excluded_df``, preserving all columns."""
    exclusion_flags = select_columns(
        excluded_df, *DOC_KEY_COLUMNS, is_unwanted="true"
    ).distinct()
    return (
        attach_results(docs, exclusion_flags)
        .filter("is_unwanted IS NULL")
        .select("doc.*")
    )


def apply_rewritten_text(df: DataFrame) -> DataFrame:
    """Flatten ``doc``, replacing its text with ``text`` and updating ``n_chars`` if present."""
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in df.schema["doc"].dataType.names:
        n_chars = expr("IF(text <=> doc.text, doc.n_chars, length(text))")
        doc = doc.withField("n_chars", n_chars)
    return df.select(doc.alias("doc")).select("doc.*")


def merge_spans(spans: DataFrame, **aggregates: str) -> DataFrame:
    """Merge each document's ``start`` to ``end`` intervals into sorted, disjoint ``spans``.

    Additional ``aggregates`` are computed over the same rows, including those with a null ``start``.
    """
    ranges_expr = "collect_set(IF(start IS NULL, NULL, struct(start, end)))"
    grouped_df = aggregate_by(spans, DOC_KEY_COLUMNS, ranges=ranges_expr, **aggregates)
    endpoints_df = with_columns_no_inline(
        grouped_df, starts="sort_array(ranges.start)", ends="sort_array(ranges.end)"
    )
    # With starts and ends sorted separately, there is a gap wherever an end precedes the next start.
    merged_starts = "filter(starts, (start, i) -> i = 0 OR ends[i - 1] < start)"
    merged_ends = (
        "filter(ends, (stop, i) -> i + 1 = size(ends) OR stop < starts[i + 1])"
    )
    merged_spans = f"zip_with({merged_starts}, {merged_ends}, (a, b) -> named_struct('start', a, 'end', b))"
    return select_columns(
        endpoints_df, *DOC_KEY_COLUMNS, *aggregates, spans=merged_spans
    )
