"""Tests that skew-handling operators return exact results and spread hot keys across partitions."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tarnwatch.operators import skew
from tarnwatch.operators.medians import parameter_medians
from tarnwatch.operators.ranks import exact_quantiles, cumulative_value_counts
from tarnwatch.operators.skew import (
    fan_out_join,
    lookup_join,
    materialize_with_join_hint,
)
from tests.support import get_physical_plan, rows_of


def test_fan_out_join_is_exact_and_balanced_with_skew_on_both_sides(spark):
    facts = [("hot", n % 500) for n in range(1500)] + [
        ("cold", 1),
        ("alone", 2),
        (None, 3),
    ]
    links = [("hot", n) for n in range(200)] + [("cold", 1), ("cold", 1), (None, 3)]
    joined_df = fan_out_join(
        spark.createDataFrame(facts, "key string, fact int"),
        spark.createDataFrame(links, "key string, link int"),
        ["key"],
    )
    actual = rows_of(joined_df.withColumn("task", spark_partition_id()))
    expected = [
        (key, f, link)
        for key, f in facts
        for link_key, link in links
        if key and key == link_key
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4


def test_lookup_join_distributes_hot_key_and_keeps_unmatched_rows(spark):
    facts_df = spark.range(1500).selectExpr("IF(id < 1400, 0, id) AS key", "id AS fact")
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1400, "cold")], "key bigint, name string"
    )
    actual = rows_of(
        lookup_join(facts_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
    )
    assert [row[1] for row in actual] == list(range(1500))
    assert Counter(row[2] for row in actual) == {"hot": 1400, "cold": 1, None: 99}
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


def test_table_over_byte_limit_is_not_broadcast_despite_low_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    for length, join_strategy in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        right_df = spark.range(3).selectExpr(
            "id", f"array(struct(repeat('x', {length}))) AS notes"
        )
        assert join_strategy in get_physical_plan(
            spark.range(5).join(materialize_with_join_hint(right_df), "id")
        )


def test_ranks_and_quantiles_are_exact_across_partitions(spark):
    rng = np.random.default_rng(1)
    values = [*rng.normal(size=900).round(2), *[0.0, -0.0] * 250, 1e300, -1e300]
    pdf = pd.DataFrame({"kind": rng.choice(["a", "b"], len(values)), "value": values})
    pdf["rank"] = pdf.groupby("kind").value.rank()
    df = spark.createDataFrame(pdf)
    ranks = rows_of(
        cumulative_value_counts(df, ["kind"], "value"), "kind", "value", "mean_rank"
    )
    assert set(ranks) == set(pdf.itertuples(index=False, name=None))
    probabilities = {"least": 0.0, "odd": 0.137, "median": 0.5, "most": 1.0}
    for row in exact_quantiles(df, ["kind"], "value", probabilities).collect():
        expected = pdf[pdf.kind == row.kind].value.quantile(
            list(probabilities.values())
        )
        assert [row[name] for name in probabilities] == pytest.approx(list(expected))
