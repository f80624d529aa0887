"""Read input tables from Parquet or from their original download format.

A data directory holds each table as a file or directory named ``<table>.parquet``, or as landing
files named ``<table>.csv``, ``<table>.json`` or ``<table>.raw``. The output directory of a job that
writes the table can also be used as a data directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tarnwatch import files
from tarnwatch.errors import InputError
from tarnwatch.operators.columns import with_columns, select_columns, require_columns
from tarnwatch.operators.ranks import running_totals
from tarnwatch.runtime import materialize_with_metrics
from tarnwatch.sources.outputs import CSV_OPTIONS, has_output, read_output
from tarnwatch.sources.schemas import Table, to_ddl

log = logging.getLogger(__name__)

# Size of the ID range reserved for each document when record IDs are generated from position.
_RECORDS_PER_DOCUMENT = 2**31


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table and conform it to its declared schema."""
    return conform_to_schema(read_raw_table(spark, data_dir, table), table)


def read_raw_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with the columns present in its source files."""
    base_path = f"{data_dir}/{table.name}"
    if files.exists(spark, f"{base_path}.parquet"):
        return spark.read.parquet(f"{base_path}.parquet")
    landing_path = f"{base_path}.{table.landing_format}"
    if table.landing_format and files.exists(spark, landing_path):
        readers = {
            "csv": read_csv,
            "json": read_result_documents,
            "raw": read_downloads,
        }
        return readers[table.landing_format](spark, landing_path, table)
    if has_output(spark, data_dir, table.name):
        return read_output(spark, data_dir, table.name)
    raise InputError(f"There is no table {table.name} in {data_dir}.")


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving Parquet files with its declared schema."""
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.schema(to_ddl(table.columns)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{table.name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"There is no {path} to watch.")
    if files.is_file(spark, path):
        # The file stream source needs a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table.name}}}.parquet"
    return reader.parquet(path)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the declared schema; values that cannot be cast become null."""
    require_columns(df, table.required, table.name)
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == list(table.columns.items()):
        return df

    def build_cast_expr(name: str, dtype: str) -> str:
        if name not in actual_types:
            return f"CAST(NULL AS {dtype})"
        # Casting a struct matches fields by position, so leave it as is and read them by name.
        return name if dtype.startswith("struct") else f"try_cast({name} AS {dtype})"

    return select_columns(
        df,
        **{name: build_cast_expr(name, dtype) for name, dtype in table.columns.items()},
    )


def warn_on_column_mismatch(df: DataFrame, table: Table) -> None:
    """Log a warning if ``df`` is missing declared columns or has unexpected ones."""
    missing = [name for name in table.columns if name not in df.columns]
    unexpected = [name for name in df.columns if name not in table.columns]
    if missing or unexpected:
        log.warning(
            "%s differs from its schema: absent %s, unknown %s",
            table.name,
            missing,
            unexpected,
        )


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files by header name, using the declared types instead of schema inference.

    Values of the wrong type become null. The read fails if headers differ between files. Files are
    splittable unless the table allows multiline quoted fields.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=table.has_line_breaks, enforceSchema=False
    )
    headers = reader.csv(path).columns
    names = [table.published_names.get(header, header) for header in headers]
    column_types = {
        f"`{header}`": table.columns.get(name, "string")
        for header, name in zip(headers, names)
    }
    df = reader.schema(to_ddl(column_types)).csv(path).toDF(*names)
    require_columns(df, table.required, path)
    return df


def read_downloads(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read one row per downloaded file: a path hash as its ID, modification time and full text."""
    id_column = next(iter(table.columns))
    return select_columns(
        spark.read.format("binaryFile").load(path),
        **{id_column: "xxhash64(path)"},
        fetched_at="modificationTime",
        body="make_valid_utf8(string(content))",
    )


def read_result_documents(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read JSON documents into one row per element of their ``results`` arrays.

    An empty or unreadable file fails the read, whereas values of the wrong type become null.
    Missing IDs are generated from the file order and the record's position in the array.
    """
    documents = spark.read.schema("results array<string>").json(path, multiLine=True)
    n_files = len(documents.inputFiles())
    valid_documents = select_columns(
        documents, "results", file="_metadata.file_path"
    ).filter("size(results) > 0")
    sorted_files = valid_documents.select("file").distinct().orderBy("file")
    indexed_files, metrics = materialize_with_metrics(
        with_columns(sorted_files, place="monotonically_increasing_id()")
    )
    if not metrics.n_rows or metrics.n_rows < n_files:
        raise InputError(
            f"{path} holds files that are empty, unreadable or without results."
        )
    running_counts = running_totals(
        with_columns(indexed_files, everything="0", n="1L"), ["everything"], ["place"]
    )
    file_numbers = select_columns(running_counts, "file", file_no="n_before")
    entries = valid_documents.join(file_numbers, "file").selectExpr(
        "file_no", "posexplode(results)"
    )
    records = entries.selectExpr(
        f"file_no * {_RECORDS_PER_DOCUMENT} + pos + 1 AS place",
        f"from_json(col, '{to_ddl(table.columns)}') AS record",
    ).select("place", "record.*")
    id_column = next(iter(table.columns))
    return with_columns(records, **{id_column: f"coalesce({id_column}, place)"}).drop(
        "place"
    )
