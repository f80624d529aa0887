"""Tests that joining results back to documents preserves rows and handles skew from duplicates."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tarnwatch.llm import documents
from tarnwatch.llm.documents import (
    attach_results,
    select_keyed_text,
    prefilter_by_doc_id,
    exclude_documents,
)
from tarnwatch.operators.columns import select_columns
from tests.support import get_physical_plan, rows_of


def attach_lengths(docs):
    lengths = select_columns(
        select_keyed_text(docs), "doc_id", "text_hash", n="length(text)"
    ).distinct()
    return attach_results(docs, lengths)


@pytest.mark.parametrize("repeated_id", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, no_broadcasts, repeated_id):
    docs = select_columns(
        spark.range(3000, numPartitions=20),
        doc_id=f"IF(id % 3 = 0, {repeated_id}, id)",
        text="IF(id % 3 = 0, 'again', string(id))",
        tags="map('number', id)",
    )
    result = attach_lengths(docs).select(
        "doc.*", "n", spark_partition_id().alias("task")
    )
    rows = result.collect()
    assert sorted(row.tags["number"] for row in rows) == list(range(3000))
    assert all(row.n == len(row.text) for row in rows)
    assert len({row.task for row in rows if row.text == "again"}) >= 4


def test_distinct_texts_with_null_ids_keep_their_own_results(spark, no_broadcasts):
    docs = select_columns(
        spark.range(500), doc_id="bigint(NULL)", text="repeat('a', int(id))"
    )
    rows = attach_lengths(docs).select("n", "doc.text").collect()
    assert sorted(rows) == [(n, "a" * n) for n in range(500)]


def test_distinct_ids_use_plain_sort_merge_join(spark, no_broadcasts):
    result = attach_lengths(
        select_columns(spark.range(500), doc_id="id", text="string(id)")
    )
    plan = get_physical_plan(result)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert result.filter("n = length(doc.text)").count() == 500


@pytest.mark.parametrize(
    ("n_words", "most_moved"), [(1, 2000), (16, 700), (2**19, 202)]
)
def test_unmatched_rows_bypass_shuffle(
    spark, monkeypatch, no_broadcasts, n_words, most_moved
):
    monkeypatch.setattr(documents, "FILTER_WORDS", n_words)
    docs = select_columns(
        spark.range(2000, numPartitions=3), doc_id="nullif(id, 0)", text="string(id)"
    )
    sparse_results = select_columns(
        select_keyed_text(docs), "doc_id", "text_hash", n="int(text)"
    ).filter("n % 10 = 0")
    rows = (
        attach_results(docs, sparse_results)
        .selectExpr("int(doc.text)", "n", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [
        (n, None if n % 10 else n) for n in range(2000)
    ]
    join_partitions = {partition for _, n, partition in rows if n is not None}
    assert sum(partition in join_partitions for *_, partition in rows) <= most_moved


def test_edge_case_rows_that_bypass_shuffle_keep_all_columns(odd_docs, no_broadcasts):
    exclude_condition = "doc_id IS NULL AND text IS NULL"
    result = exclude_documents(
        odd_docs, select_keyed_text(odd_docs).filter(exclude_condition)
    )
    assert "LeftAnti" in get_physical_plan(result) and result.dtypes == odd_docs.dtypes
    assert rows_of(result) == rows_of(odd_docs.filter(f"NOT ({exclude_condition})"))


@pytest.mark.parametrize(("n_words", "most"), [(1, 5000), (64, 1200), (2**19, 505)])
def test_prefilter_has_no_false_negatives_at_any_bitmap_size(
    spark, monkeypatch, n_words, most
):
    monkeypatch.setattr(documents, "FILTER_WORDS", n_words)
    df = select_columns(spark.range(5000), doc_id="nullif(id, 0)")
    candidate_ids = [
        row.doc_id
        for row in prefilter_by_doc_id(df, df.filter("nvl(doc_id, 0) < 500")).collect()
    ]
    assert {None, *range(1, 500)} <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) <= most
