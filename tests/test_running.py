"""Tests for the CLI, output directories and shared storage."""

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tarnwatch import cli, files, runtime
from tarnwatch.errors import JobError
from tarnwatch.sources.outputs import Outputs, read_output
from tests.support import rows_of


def run(job: str, data_dir: str, output_dir: str, *options: str) -> int:
    return cli.main([job, "--input", data_dir, "--output", output_dir, *options])


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    help_text = cli.build_parser().format_help()
    for name in cli.get_all_jobs():
        assert f"`{name}`" in readme and name in help_text, name


def test_cli_writes_output_under_job_name(spark, tiny_data, output_dir):
    assert run("site_recent_days", tiny_data, output_dir, "--days", "2") == 0
    output_df = read_output(spark, output_dir, "site_recent_days")
    assert set(rows_of(output_df, "recency")) == {(1,), (2,)}


def test_cli_exits_nonzero_on_invalid_input_or_failed_quality_gate(
    tiny_data, data_with, output_dir
):
    assert run("sample_index", output_dir, output_dir) == 1
    assert run("harvest_zip_samples", tiny_data, output_dir, "--zip-codes", "oops") == 1
    assert (
        run("calibrate_from_coverage", data_with(coverage_results=[]), output_dir) == 1
    )
    assert run("calibrate_from_coverage", tiny_data, output_dir) == 0


def test_failed_write_keeps_previous_table_version(spark, output_dir):
    Outputs(spark, output_dir).table("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        Outputs(spark, output_dir).table(
            "numbers", spark.range(9).selectExpr("1 DIV (id - 5) AS id")
        )
    assert read_output(spark, output_dir, "numbers").count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    def make_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_dirs = []
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session({}))
    assert (
        runtime.get_shared_dir(make_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]


@pytest.mark.parametrize(("master", "tasks"), [("local[2]", 4), ("yarn", 4000)])
def test_parallelism_uses_shuffle_partitions_during_cluster_startup(master, tasks):
    context = SimpleNamespace(master=master, defaultParallelism=2)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.shuffle.partitions": "4000"}
    )
    assert runtime.get_parallelism(session) == tasks


def test_temporary_table_is_deleted_on_context_exit(spark):
    with runtime.passing_table(spark.range(5)) as temp_df:
        paths = temp_df.inputFiles()
        total_df = runtime.materialize(temp_df.selectExpr("sum(id)"))
    assert total_df.first()[0] == 10
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_shuffle_cleanup_deletes_files_and_restores_session_conf(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(runtime._SHUFFLE_CLEANUP_CONF)
    with runtime.freeing_shuffles(spark):
        materialized_df = runtime.materialize(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before and materialized_df.count() == 1000
    assert spark.conf.get(runtime._SHUFFLE_CLEANUP_CONF) == original_setting
