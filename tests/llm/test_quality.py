"""Tests for the quality classifier's word vectors, calibration and held-out accuracy."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tarnwatch.llm import jobs, word_vectors
from tarnwatch.llm.network import fit_network, fit_temperature
from tarnwatch.llm.quality import QualityModel, drop_low_quality, train_quality_model
from tarnwatch.llm.word_vectors import RandomIndex, fit_word_vectors
from tests.llm.support import EDGE_CASE_ROWS, random_sentence, table, read_texts
from tests.support import rows_of

LABEL_SCHEMA = "doc_id bigint, quality int"
SMALL_INDEX = RandomIndex(n_rows=512, dimensions=16)


@pytest.fixture(scope="module")
def model(spark, small_data) -> QualityModel:
    return jobs.quality_model(spark, small_data)


def collect_scores(model: QualityModel, docs_df) -> list[tuple]:
    return rows_of(docs_df.select("doc_id", model.score(col("text"))))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def test_word_vectors_sum_context_index_vectors_within_each_document(spark):
    texts = [random_sentence(30, seed % 7) + "!! End." for seed in range(40)] + [
        "alone",
        "",
    ]
    index_vectors = np.zeros((SMALL_INDEX.n_rows, SMALL_INDEX.dimensions))
    for sign, positions in zip((1, -1, 1, -1), SMALL_INDEX.places()):
        index_vectors[np.arange(SMALL_INDEX.n_rows), positions] += sign
    contexts = np.zeros_like(index_vectors)
    for text in texts:
        _, rows = SMALL_INDEX.rows_of([text.encode()])
        for i, row in enumerate(rows):
            contexts[row] += (
                index_vectors[rows[max(i - 2, 0) : i + 3]].sum(axis=0)
                - index_vectors[row]
            )
    actual = fit_word_vectors(
        table(spark, enumerate(texts)).repartition(5), SMALL_INDEX
    )
    assert actual.vectors == pytest.approx(
        unit(unit(contexts) + unit(index_vectors)), abs=1e-5
    )


def reference_score(model: QualityModel, text: str) -> float:
    """Score a text by pooling its word vectors one by one and running a two-layer forward pass."""
    index, network = model.words.index, model.network
    words = re.findall(
        rb"[0-9A-Za-z\x80-\xFF]+|[^\s0-9A-Za-z\x80-\xFF]+", text.encode()
    )
    vectors = [
        model.words.vectors[index.rows_of([word])[1][0]].astype(float) for word in words
    ]
    mean = sum(vectors) / len(words)
    features = [*mean, mean @ mean, math.log(1 + len(words))]
    for distance in (1, 2):
        cosines = [a @ b for a, b in zip(vectors, vectors[distance:])]
        features += [
            sum(cosine**power for cosine in cosines) / len(words) for power in (1, 8)
        ]
    inputs = (features - network.centre) / network.scale
    hidden = np.maximum(inputs @ network.hidden_weights + network.hidden_bias, 0)
    logit = (hidden @ network.output_weights + network.output_bias).item()
    return 1 / (1 + math.exp(-logit / network.temperature))


def test_scores_match_reference_implementation(spark, model, tiny_data):
    texts = [text for text in read_texts(tiny_data).values() if text.strip()][:20]
    texts.append(random_sentence(9000, 1))
    expected = [
        (n, pytest.approx(reference_score(model, t), abs=1e-3))
        for n, t in enumerate(texts)
    ]
    assert collect_scores(model, table(spark, enumerate(texts))) == expected


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000], n_hidden=16, seed=0)
    assert ((network.probabilities(points[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_data, model, tmp_path
):
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    held_out = {
        i for i in read_texts(small_data) if zlib.crc32(str(i).encode()) % 5 == 0
    }
    flipped = [
        1 - label if i in held_out else label for i, label in true_labels.items()
    ]
    pq.write_table(pa.table(labels | {"quality": flipped}), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")

    rows = rows_of(jobs.quality_scores(spark, str(tmp_path)))
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert [(i, score) for i, _, score, _ in rows] == collect_scores(model, docs_df)
    assert {i for i, is_held_out, _, _ in rows if is_held_out} == held_out
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in rows)
    eval_rows = np.array(
        [
            (true_labels[i], s, p)
            for i, is_held_out, s, p in rows
            if is_held_out and i in true_labels
        ]
    )
    assert (eval_rows[:, 0] == eval_rows[:, 2]).mean() > 0.97
    assert ((eval_rows[:, 0] - eval_rows[:, 1]) ** 2).mean() < 0.02


def test_detects_low_quality_text_after_long_clean_prefix(spark, small_data, model):
    scores = collect_scores(
        model, spark.read.parquet(f"{small_data}/documents.parquet")
    )
    texts = read_texts(small_data)
    clean = "\n".join(texts[i] for i, score in scores[:60] if score > 0.9)
    docs_df = table(
        spark, [(1, clean), (2, clean + clean.replace(" ", "!! ").upper() * 9)]
    )
    assert rows_of(drop_low_quality(docs_df, model), "doc_id") == [(1,)]


def test_chunked_pooling_matches_unchunked_pooling(model, monkeypatch):
    texts = [random_sentence(100, 1).encode(), b"again " * 50, b""]
    unchunked = model.words.pool(texts)
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 7)
    assert model.words.pool(texts) == pytest.approx(unchunked, abs=1e-5)
    assert unchunked[1, -4:] == pytest.approx([0.98, 0.98, 0.96, 0.96], abs=1e-4)
    assert not unchunked[2].any()


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, path := (tmp_path / "models" / "quality.npz").as_uri())
    docs_df = table(spark, [(seed, random_sentence(20, seed)) for seed in range(5)])
    assert collect_scores(QualityModel.load(spark, path), docs_df) == collect_scores(
        model, docs_df
    )


def test_trains_on_and_scores_edge_case_rows(spark, odd_docs):
    labels_df = table(
        spark,
        [(1, 0), (4, 1), (5, 1), (5, 0), (None, 1), (2, None), (3, 7)],
        LABEL_SCHEMA,
    )
    model = train_quality_model(odd_docs, labels_df, index=SMALL_INDEX)
    scores = rows_of(odd_docs.select("text", model.score(col("text"))))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(set(scores)) == len({text for _, text in EDGE_CASE_ROWS})
    assert dict(scores)[None] == dict(scores)[""]
    assert rows_of(drop_low_quality(odd_docs, model, min_score=0)) == rows_of(odd_docs)


def test_predicts_smoothed_label_mean_with_fewer_than_two_classes(spark, no_docs):
    docs_df = table(spark, [(seed, random_sentence(9, seed)) for seed in range(9)])
    positive_labels_df = table(spark, [(seed, 1) for seed in range(9)], LABEL_SCHEMA)
    untrained_model = train_quality_model(
        no_docs, positive_labels_df, index=SMALL_INDEX
    )
    assert {score for _, score in collect_scores(untrained_model, docs_df)} == {0.5}
    assert collect_scores(untrained_model, no_docs) == []
    single_class_model = train_quality_model(
        docs_df, positive_labels_df, max_examples=3, index=SMALL_INDEX
    )
    assert [
        score for _, score in collect_scores(single_class_model, docs_df)
    ] == pytest.approx([4 / 5] * 9)
