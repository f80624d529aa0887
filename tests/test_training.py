"""Tests for training tables, data quality reports, splits and feature preprocessing."""

import pytest

from tarnwatch.errors import InputError
from tarnwatch.functions.features import CORE_FEATURES
from tarnwatch.models.preparation import Preparation
from tarnwatch.parameters import DETERMINAND_CODES
from tarnwatch.plans import predictions, training
from tarnwatch.sources.outputs import read_output, read_report
from tarnwatch.sources.schemas import CONTEXT_COLUMNS
from tests.support import NAN, collect_by_key, make_timestamp, rows_of


def record(body_id: str, parameter: str, value: float, **overrides) -> dict:
    return {
        "water_body_id": body_id,
        "sample_year": 2005,
        "determinand_code": DETERMINAND_CODES[parameter],
        "mean_value": value,
        "country": "Aland",
        "category": "RW",
        **dict.fromkeys(CONTEXT_COLUMNS, 1.0),
        **overrides,
    }


RECORDS = [
    *(record(f"plain {n}", "ph", 7 + n / 100) for n in range(20)),
    record("outlier", "ph", 13.0),
    record("impossible", "ph", 15.0),
    record("no context", "ph", 7.0, gdp=NAN),
    record("twice", "nitrate", 10.0, category="L'W ${x}"),
    record("twice", "nitrate", 30.0, category="L'W ${x}"),
    record("twice", "ph", 7.0),
]


def test_dropped_rows_and_outliers_are_reported_and_rerun_replaces_table(
    spark, data_with, output_dir
):
    data_dir = data_with(waterbody_records=RECORDS)
    rows = collect_by_key(
        training.training_table_core(spark, data_dir, output_dir), "water_body_id"
    )
    assert len(rows) == 22 and "outlier" in rows
    assert (rows["twice"].nitrate, rows["twice"].ph) == (
        pytest.approx(20 * 0.2258),
        None,
    )

    loss_report = read_report(spark, output_dir, "training_losses")
    assert loss_report["dropped"] == [
        {"n_body_years": 23, "n_repeated_body_years": 1, "n_out_of_range": 1}
    ]
    assert sum(row["n_outliers"] for row in loss_report["outliers"]) == 1
    quality_report = read_report(spark, output_dir, "data_quality")
    assert quality_report["parameters"]["nitrate"]["missing_pct"] == 95.45
    assert (quality_report["n_rows"], quality_report["classes"]["n_unsafe"]) == (22, 1)

    training.training_table_core(spark, data_dir, output_dir, drop_outliers=True)
    assert read_output(spark, output_dir, "training_core").count() == 21


def test_full_table_sanitizes_and_disambiguates_one_hot_column_names(
    spark, data_with, output_dir
):
    data_dir = data_with(
        waterbody_records=[*RECORDS, record("lower", "ph", 7.0, category="rw")]
    )
    rows = collect_by_key(
        training.training_table_full(spark, data_dir, output_dir), "water_body_id"
    )
    assert (rows["twice"].indicators, rows["lower"].indicators) == (
        [1, 0, 0, 1],
        [0, 0, 1, 1],
    )
    assert (rows["twice"].ph_missing, rows["twice"].nitrate_missing) == (1, None)
    output_columns = set(read_output(spark, output_dir, "training_full").columns)
    assert {
        "category_l_w_x_",
        "category_rw",
        "category_rw_",
        "country_group_aland",
    } < output_columns
    assert {*CORE_FEATURES, *CONTEXT_COLUMNS, "wqi", "is_safe"} < output_columns


def test_training_requires_context_columns(spark, tmp_path):
    header = "water_body_id,sample_year,determinand_code,mean_value,country"
    (tmp_path / "waterbody_records.csv").write_text(f"{header}\nW,2001,X,1,Aland\n")
    with pytest.raises(InputError, match="category, population_density"):
        training.training_table_core(spark, str(tmp_path))


def test_reports_handle_empty_input(spark, data_with):
    data_dir = data_with(waterbody_records=[])
    quality_df = training.data_quality_report(spark, data_dir)
    assert rows_of(quality_df, "n_rows", "missing_pct") == [(0, None)] * 6
    outliers_df = training.iqr_outlier_report(spark, data_dir)
    assert rows_of(outliers_df, "q1", "n_outliers") == [(None, 0)] * 5
    assert training.label_distribution(spark, data_dir).isEmpty()
    assert training.training_table_full(spark, data_dir).isEmpty()


def test_feature_catalogue_flags_training_only_features(spark, data_with):
    catalogue = collect_by_key(
        training.feature_catalogue(spark, data_with(waterbody_records=RECORDS)),
        "feature",
    )
    assert {name for name, row in catalogue.items() if row.known_when_scoring} == set(
        CORE_FEATURES
    )
    assert (catalogue["gdp"].present_pct, catalogue["nitrate"].n_values) == (100, 1)


def test_stratified_split_has_exact_proportions_per_class(spark, rough_data):
    split = training.stratified_split(spark, rough_data).toPandas()
    for _, rows in split.groupby("is_safe"):
        for name, fraction in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
            assert abs((rows.split == name).sum() - fraction * len(rows)) <= 1
    assert abs(split.sample_year.corr(split.split == "train")) < 0.1


def test_preprocessing_reorders_columns_drops_extras_and_requires_all_features(spark):
    train_df = spark.createDataFrame(
        [(1.0, None), (3.0, None), (None, None)], "a double, b double"
    )
    preprocessor = Preparation.learn(train_df, ["a", "b"])
    inference_df = spark.createDataFrame(
        [("x", 4.0, None)], "extra string, b double, a double"
    )
    assert preprocessor.apply(inference_df).first().asDict() == {"a": 0.0, "b": 4.0}
    with pytest.raises(InputError, match="columns: b"):
        preprocessor.apply(inference_df.drop("b"))


def test_imputation_medians_exclude_held_out_folds(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (1, 1.0), (2, 5.0), (3, 9.0)], "fold int, a double"
    )
    preprocessors = Preparation.learn_without(df, ["a"], [[], [1], [2, 3], [1, 2, 3]])
    assert [preprocessor.medians for preprocessor in preprocessors] == [
        [3.0],
        [7.0],
        [1.0],
        [0.0],
    ]


def test_saved_scaling_is_reused_without_training_data(
    spark, tiny_data, data_with, output_dir
):
    predictions.impute_and_scale(spark, tiny_data, output_dir)
    preprocessor = Preparation(
        **read_report(spark, output_dir, "preparation")["figures"]
    )
    sample = {
        "sample_id": 1,
        "sample_date": make_timestamp(1).date(),
        "ph": preprocessor.means[1] + preprocessor.deviations[1],
    }
    scaled_df = predictions.impute_and_scale(
        spark, data_with(water_samples=[sample]), reuse_from=output_dir
    )
    assert scaled_df.first().ph == pytest.approx(1)


def test_unscorable_samples_are_rejected_with_reasons(
    spark, data_with, output_dir, caplog
):
    rows = [
        {
            "sample_id": 1,
            "sample_date": make_timestamp(1).date(),
            "nitrate": 45.0,
            "temperature": -1.0,
        },
        {"sample_id": 2, "ph": 15.0, "turbidity": -1.0},
    ]
    features_df = predictions.inference_features(
        spark, data_with(water_samples=rows), output_dir
    )
    assert rows_of(features_df, "sample_id", "do_temp_ratio", "conductance_low") == [
        (1, None, None)
    ]
    rejected_df = read_output(spark, output_dir, "rejected_samples")
    assert rows_of(rejected_df, "sample_id", "reasons") == [
        (2, ["no_date", "ph_out_of_range"])
    ]
    assert "NO3" in caplog.text


def test_full_table_raises_when_categories_exceed_limit(
    spark, data_with, output_dir, monkeypatch
):
    monkeypatch.setattr("tarnwatch.operators.training.MAX_CATEGORIES", 1)
    with pytest.raises(InputError, match="categories"):
        training.training_table_full(
            spark, data_with(waterbody_records=RECORDS), output_dir
        )
