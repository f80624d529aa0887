"""Text quality classifier: a calibrated network over pooled random-indexing word vectors.

Word vectors are fitted on all documents, while the network is fitted on a bounded sample of the
labelled ones. A document's score depends only on its text.
"""

import io
from dataclasses import asdict, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tarnwatch import files
from tarnwatch.functions.values import seeded_hash
from tarnwatch.llm.arrays import matrix_to_list_array
from tarnwatch.llm.network import Network, fit_network
from tarnwatch.llm.samples import bottom_k_sample
from tarnwatch.llm.texts import map_texts, iter_text_slices
from tarnwatch.llm.word_vectors import RandomIndex, WordVectors, fit_word_vectors
from tarnwatch.operators.columns import with_columns, aggregate_by
from tarnwatch.operators.skew import broadcast_if_small
from tarnwatch.runtime import materialize

MIN_SCORE = 0.3
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on its hyperparameters (about 16 MB by default)."""

    words: WordVectors
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the full text is high quality.

        Null text is scored as an empty string, and identical texts get identical scores.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": texts})])
            scores = (
                self.network.probabilities(self.words.pool(batch))
                for _, batch in slices
            )
            return pa.array(np.concatenate([[], *scores]))

        return quality_score(coalesce(text.cast("string"), lit("")).cast("binary"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file on any file system that Spark can access."""
        buffer = io.BytesIO()
        params = {**asdict(self.words.index), **asdict(self.network)}
        np.savez(buffer, vectors=self.words.vectors, **params)
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        with np.load(io.BytesIO(files.read_bytes(spark, path))) as archive:
            index = RandomIndex(
                *(int(archive[field.name]) for field in fields(RandomIndex))
            )
            network = Network(*(archive[field.name] for field in fields(Network)))
            return cls(WordVectors(index, archive["vectors"]), network)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    n_hidden: int = 32,
    index: RandomIndex = RandomIndex(),
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    The network is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their
    ids. Labels other than 0 and 1, or without a matching document, are ignored. Duplicate ids count
    once, using the mean of their labels. With fewer than two distinct labels, every text scores the
    smoothed label mean, which is 0.5 if either table is empty. Other columns are ignored.
    """
    texts_df = docs.select("doc_id", "text")
    word_vectors = fit_word_vectors(texts_df, index)

    targets_df = aggregate_by(
        labels.filter("quality IN (0, 1)"), ["doc_id"], target="avg(quality)"
    )
    matched_df = targets_df.join(texts_df.select("doc_id"), "doc_id", "left_semi")
    hashed_df = with_columns(
        matched_df, draw=seeded_hash(["doc_id"], index.seed, "quality examples")
    )
    sample_df = broadcast_if_small(
        bottom_k_sample(materialize(hashed_df), max_examples), max_examples
    )
    features_df = map_texts(
        texts_df.join(sample_df, "doc_id"),
        lambda texts: [matrix_to_list_array(word_vectors.pool(texts))],
        "features array<float>",
    )
    deduplicated_df = aggregate_by(
        features_df, ["draw", "doc_id", "target"], features="min(features)"
    )
    examples = deduplicated_df.toArrow().sort_by("draw")

    n_features = word_vectors.pool([b""]).shape[1]
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    network = fit_network(features, examples["target"].to_numpy(), n_hidden, index.seed)
    return QualityModel(word_vectors, network)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, preserving all columns.

    Each row is scored independently of its id and of other rows, with no shuffle.
    """
    return docs.filter(model.score(col("text")) >= min_score)
