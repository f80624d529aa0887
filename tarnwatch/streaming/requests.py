"""Streaming job that answers search requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.jobs import job
from tarnwatch.operators.lookup import Lookup
from tarnwatch.operators.search import validate_requests
from tarnwatch.runtime import create_scratch_dir
from tarnwatch.sources.gazetteer import read_gazetteer
from tarnwatch.sources.loads import TableSpec, TableStore
from tarnwatch.sources.monitoring import read_archive
from tarnwatch.sources.schemas import SEARCH_REQUESTS
from tarnwatch.sources.tables import stream_table
from tarnwatch.streaming.running import apply_batches

ANSWERS = TableSpec(
    "answers",
    {
        "request_id": "bigint",
        "status": "string",
        "step": "int",
        "data_source": "string",
        "n_measurements": "bigint",
        "n_sites": "bigint",
        "wqi": "double",
        "wqi_class": "string",
    },
    key=(),
    part="int(pmod(request_id DIV 4000000, 1024))",
)


@job(stores_result=True)
def stream_zip_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Answer each incoming search request once and append the answer to ``live_lookups``.

    Site lists are prepared once per run. Each batch reads only the locations and dates it needs.
    """
    tables = TableStore(
        spark, f"{output_dir or create_scratch_dir(spark)}/live_lookups"
    )
    gazetteer = read_gazetteer(spark, data_dir)
    archive = read_archive(spark, data_dir)

    def answer_requests(batch: DataFrame) -> dict[TableSpec, DataFrame]:
        return {
            ANSWERS: Lookup(
                validate_requests(batch, gazetteer), lambda: archive
            ).answers()
        }

    requests = stream_table(spark, data_dir, SEARCH_REQUESTS, files_per_batch)
    apply_batches(requests, tables, answer_requests, poll_seconds)
    return tables.read(ANSWERS)
