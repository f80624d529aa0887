"""Small test corpora and brute-force helpers. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnwatch.llm.definitions import load_sql_definition
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "doc identity text_hash node start end score key value path n_lines n_dropped keep_runs "
    "fingerprint is_leader is_unwanted spans removed ids n_tokens features quality kept rule"
).split()


def random_words(n_words: int, seed: int) -> list[str]:
    """Generate random words with very few duplicates."""
    rng = random.Random(seed)
    lengths = (rng.randint(4, 9) for _ in range(n_words))
    return ["".join(rng.choices("aeioudlmnrsté", k=length)) for length in lengths]


def random_sentence(n_words: int, seed: int) -> str:
    """Generate a line of space-separated random words."""
    return " ".join(random_words(n_words, seed))


LONG_TEXT = random_sentence(160_000, seed=-1)
REPEATED_TEXT = random_sentence(60, seed=-2)

# Null ids and texts, empty texts, a text over 1 MB, duplicate rows and an id shared by two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, LONG_TEXT),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (5, random_sentence(30, seed=-3)),
    (None, random_sentence(40, seed=-4)),
    (None, None),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as SQL definition ``name`` run in DuckDB."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages", "benchmark"):
            conn.from_arrow(
                pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            ).create(table_name)
        assert_same_rows(
            df.toArrow(), conn.sql(load_sql_definition(name)).to_arrow_table()
        )


def read_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in ``data_dir``, keyed by ``doc_id``."""
    columns = pq.read_table(Path(data_dir, "documents.parquet")).to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
