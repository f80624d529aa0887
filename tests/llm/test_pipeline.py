"""Tests for each corpus pipeline stage, including edge-case rows and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tarnwatch.llm.jobs import PIECE_TOKENIZER
from tarnwatch.llm.tables import tokenizer_path
from tarnwatch.sources.outputs import read_output
from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import collect_by_key, rows_of

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_its_injected_case_and_keeps_clean_text(
    spark, tiny_data, tmp_path
):
    docs = pq.read_table(f"{tiny_data}/documents.parquet")
    labels = pq.read_table(f"{tiny_data}/labels.parquet").to_pylist()
    texts = dict(zip(*docs.select(["doc_id", "text"]).to_pydict().values()))
    high_quality = dict.fromkeys(
        texts[row["doc_id"]] for row in labels if row["quality"]
    )
    # Build synthetic clean texts from every seventh word of the high-quality documents.
    clean = [
        " ".join(" ".join(high_quality).split()[offset::7][:400]) for offset in range(3)
    ]
    benchmark_text = (
        pq.read_table(f"{tiny_data}/benchmark.parquet")["text"][0]
        .as_py()
        .replace("\n", " ")
    )
    injected = {
        1000: clean[0],
        1001: clean[1].upper().replace(" ", "!! "),
        1002: clean[0] + " ",
    }
    injected |= {1003: f"{clean[2]} {benchmark_text}"}
    injected |= {
        1010 + n: f"{clean[1][n * 200 :][:190]}\nThe end of it." for n in range(10)
    }
    new_rows = [
        {"doc_id": i, "text": text, "n_chars": len(text)}
        for i, text in injected.items()
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(new_rows, docs.schema)])
    pq.write_table(docs, tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{tiny_data}/{name}")

    encoded = collect_by_key(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
    )
    stage_dfs = [
        read_output(spark, str(tmp_path / "out"), name) for name in list(STAGES)[:-1]
    ]
    assert all(df.columns == docs.column_names for df in stage_dfs)
    high_quality, line_deduped, simhash_deduped, decontaminated = (
        collect_by_key(df, "doc_id") for df in stage_dfs
    )
    assert set(injected) - set(high_quality) == {1001} and set(line_deduped) == set(
        high_quality
    )
    assert (line_deduped[1010].text, line_deduped[1010].n_chars) == (
        clean[1][:190],
        190,
    )
    assert set(injected) - set(simhash_deduped) == {1001, 1002}
    assert set(injected) - set(decontaminated) == {1001, 1002, 1003}
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))
    decoded = {doc_id: tokenizer.decode(row.ids) for doc_id, row in encoded.items()}
    assert decoded == {doc_id: row.text for doc_id, row in decontaminated.items()}
    assert decoded[1000] == clean[0]


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, tiny_data, odd_docs, name
):
    result_df = STAGES[name](spark, odd_docs, tiny_data)
    assert result_df.dtypes == odd_docs.dtypes
    rows = rows_of(result_df)
    assert set(rows) <= set(rows_of(odd_docs))
    expected = {
        "line_dedup": len(EDGE_CASE_ROWS),
        "simhash_dedup": 5,
        "decontamination": len(EDGE_CASE_ROWS),
    }
    assert name not in expected or len(rows) == expected[name]


def test_quality_filter_keeps_high_quality_docs_mixed_with_edge_case_rows(
    spark, small_data, odd_docs
):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    edge_case_df = odd_docs.withColumn("doc_id", -odd_docs.doc_id)
    combined_df = edge_case_df.unionByName(docs_df, allowMissingColumns=True)
    retained_ids = (
        STAGES["quality_filter"](spark, combined_df, small_data)
        .select("doc_id")
        .toPandas()
        .doc_id
    )
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pandas()
    retention_rates = labels.doc_id.isin(retained_ids).groupby(labels.quality).mean()
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.2


def test_line_dedup_drops_boilerplate_only_rows(spark, tiny_data):
    rows = [(doc_id, f"Menu\nstory {doc_id}") for doc_id in range(9)] + [
        (9, "menu\n \nMENU")
    ]
    deduped_df = STAGES["line_dedup"](spark, table(spark, rows), tiny_data)
    assert rows_of(deduped_df) == [(doc_id, f"story {doc_id}") for doc_id in range(9)]


def test_keeps_one_copy_of_frequent_text_and_strips_its_boilerplate(spark, tiny_data):
    unique_rows = [(doc_id, f"Menu\nstory {doc_id}") for doc_id in range(9)]
    duplicate_rows = [
        (doc_id, "Menu\na text that many sites carry") for doc_id in range(100, 125)
    ]
    docs_df = table(spark, unique_rows + duplicate_rows)
    for name in ("line_dedup", "simhash_dedup"):
        docs_df = STAGES[name](spark, docs_df, tiny_data)
    assert rows_of(docs_df.where("doc_id >= 100")) == [
        (100, "a text that many sites carry")
    ]


def test_encoding_stage_round_trips_all_edge_case_rows(spark, tiny_data, odd_docs):
    encoded_df = STAGES["piece_encoding"](spark, odd_docs, tiny_data)
    assert rows_of(encoded_df, "round_trip") == [(True,)] * len(EDGE_CASE_ROWS)


def test_empty_tables_pass_through_all_stages(spark, tiny_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{tiny_data}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
