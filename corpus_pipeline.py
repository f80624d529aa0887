"""Convert raw documents to token IDs for language model training.

Five stages run in order: quality filtering, line deduplication, near-duplicate removal, benchmark
decontamination and encoding. Each stage is written to Parquet and read back by the next, so losing
an executor does not recompute earlier stages. All but the last preserve their input columns,
including extra ones. Every stage handles very long texts without truncation and returns an empty
DataFrame for empty input.

    spark-submit corpus_pipeline.py run --input DATA --output OUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.cli import main
from tarnwatch.jobs import Job
from tarnwatch.llm.decontamination import drop_contaminated
from tarnwatch.llm.documents import apply_rewritten_text
from tarnwatch.llm.jobs import PIECE_TOKENIZER, quality_model
from tarnwatch.llm.lines import apply_bitmaps, compute_keep_bitmaps
from tarnwatch.llm.pieces import encode_documents
from tarnwatch.llm.quality import drop_low_quality
from tarnwatch.llm.simhash import drop_near_duplicates
from tarnwatch.llm.tables import BENCHMARK, read_documents, tokenizer_path
from tarnwatch.sources.outputs import Outputs
from tarnwatch.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring below 0.3 on a classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text. Null text is scored as an empty string, and duplicate rows
    are kept or dropped together.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more distinct texts and update ``n_chars``.

    Identical texts and duplicate rows count once, so copies of a frequent text reach the next
    stage, which keeps one of them. Rows reduced to whitespace are dropped. Null and empty texts
    are kept.
    """
    cleaned_df = apply_bitmaps(docs, compute_keep_bitmaps(docs, count_copies=False))
    return apply_rewritten_text(cleaned_df.filter(r"n_dropped = 0 OR text RLIKE r'\S'"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of SimHash near-duplicates.

    Fingerprints are built from three-word shingles and match within a Hamming distance of two.
    Null and empty texts form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and ``round_trip``.

    Null and empty texts produce no token IDs, and duplicate rows produce identical ones.
    """
    return encode_documents(docs, tokenizer_path(PIECE_TOKENIZER))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents, writing each result to a table named after its stage."""
    writer = Outputs(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = writer.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": Job(run, stores_result=True, gate=None)}))
