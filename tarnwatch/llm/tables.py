"""Schema definitions for the corpus tables."""

import os

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.errors import InputError
from tarnwatch.operators.skew import ensure_parallelism
from tarnwatch.sources.schemas import Table
from tarnwatch.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    optional=("lang", "source", "n_chars"),
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"})
BENCHMARK = Table("benchmark", {"item_id": "string", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string"})
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>"}, landing_format=None
)
LABELLED_FINDINGS = Table(
    "labelled_findings",
    {
        "value": "string",
        "before": "string",
        "after": "string",
        "path": "string",
        "is_secret": "boolean",
    },
    optional=("before", "after", "path"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned to use all cores even if it has few files."""
    return ensure_parallelism(read_table(spark, data_dir, DOCUMENTS))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.isfile(path):
        raise InputError(
            f"There is no tokenizer {path}; give its full path or set TOKENIZER_DIR."
        )
    return path
