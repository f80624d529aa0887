"""Jobs over the portal archive: station time series, forecasts, extracts and profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwatch.functions.ranges import MARINE_CONDUCTANCE
from tarnwatch.functions.values import literal
from tarnwatch.jobs import job
from tarnwatch.operators import series
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.indexing import (
    SITE_DAY_KEYS,
    find_skewed_site_days,
    daily_site_index,
)
from tarnwatch.operators.profiles import with_fences
from tarnwatch.operators.selection import StationSelection
from tarnwatch.operators.skew import (
    fan_out_join,
    broadcast_if_small,
    ensure_parallelism,
)
from tarnwatch.parameters import PARAMETER, PARAMETER_NAMES
from tarnwatch.runtime import materialize
from tarnwatch.sources import portal
from tarnwatch.sources.outputs import Outputs
from tarnwatch.sources.schemas import LAB_RESULTS
from tarnwatch.sources.tables import read_table

EXTRACT_CHARACTERISTICS = (*portal.INDEX_CHARACTERISTICS, "Nitrogen", "Phosphorus")

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2_000


def _compute_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, LAB_RESULTS)
    skewed_site_days = find_skewed_site_days(raw_df)
    if skewed_site_days is None:
        raw_df = ensure_parallelism(raw_df, *SITE_DAY_KEYS)
    return daily_site_index(portal.index_measurements(raw_df), skewed_site_days)


@job(stores_result=True)
def site_daily_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute every station's daily WQI from the medians of its raw results.

    Writes ``site_daily_index``.
    """
    return Outputs(spark, output_dir).table(
        "site_daily_index", _compute_daily_index(spark, data_dir)
    )


@job()
def site_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every station's daily WQI time series, including its latest value."""
    return series.summarise_series(_compute_daily_index(spark, data_dir), "site_id")


@job()
def site_recent_days(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Return every station's most recent daily WQI values."""
    return series.recent_days(_compute_daily_index(spark, data_dir), "site_id", days)


@job()
def site_forecast(spark: SparkSession, data_dir: str, *, months: int = 12) -> DataFrame:
    """Forecast every station's monthly WQI by extrapolating its recent trend."""
    trends_df = series.fit_trends(_compute_daily_index(spark, data_dir), "site_id")
    return series.extrapolate_trends(trends_df, "site_id", months)


@job()
def forecast_backtest(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Backtest every station's forecast from each historical date and measure the error."""
    daily_df = materialize(
        _compute_daily_index(spark, data_dir).select(*SITE_DAY_KEYS, "wqi")
    )
    return series.backtest(daily_df, "site_id", months)


@job()
def site_long_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every station's seasonally adjusted WQI trend over its full history."""
    return series.seasonal_trends(_compute_daily_index(spark, data_dir), "site_id")


@job()
def marine_station_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter out all results from stations with any conductance reading that indicates seawater.

    Writes ``marine_stations`` with each excluded station's count of readings above the threshold.
    """
    writer = Outputs(spark, output_dir)
    results_df = portal.standardise_results(read_table(spark, data_dir, LAB_RESULTS))
    conductance_stats_df = aggregate_by(
        results_df.filter(
            col("characteristic_name") == PARAMETER["conductance"].characteristic
        ),
        ["site_id"],
        n_over_limit=f"count_if(measured_value > {MARINE_CONDUCTANCE})",
        max_conductance="max(measured_value)",
    )
    marine_sites_df = writer.table(
        "marine_stations", conductance_stats_df.filter("n_over_limit > 0")
    )
    freshwater_df = results_df.join(
        broadcast_if_small(marine_sites_df, marine_sites_df.count()),
        "site_id",
        "left_anti",
    )
    columns = (
        "result_id",
        "site_id",
        "sample_date",
        "characteristic_name",
        "measured_value",
    )
    return freshwater_df.select(*columns)


@job(stores_result=True)
def extract_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start_date: date | None = None,
    end_date: date | None = None,
    characteristics: Sequence[str] = EXTRACT_CHARACTERISTICS,
    site_types: Sequence[str] = portal.SITE_GROUPS["surface"],
    box: Sequence[float] = (),
    circle: Sequence[float] = (),
    states: Sequence[str] = (),
    every_state: bool = False,
    county: str | None = None,
    site_ids: Sequence[str] = (),
) -> DataFrame:
    """Extract standardised results for the selected stations, dates and characteristics.

    Only the first station filter provided is applied, in this order: bounding box (west, south,
    east, north), circle (latitude, longitude, radius in miles), states, county, site IDs. Writes
    ``extract``, partitioned by state.
    """
    selection = StationSelection(box, circle, states, every_state, county, site_ids)
    stations_df = portal.read_stations(spark, data_dir).filter(
        selection.condition() & col("site_type").isin(list(site_types))
    )
    raw_df = read_table(spark, data_dir, LAB_RESULTS)
    filtered_df = raw_df.filter(col("characteristic_name").isin(list(characteristics)))
    if start_date:
        filtered_df = filtered_df.filter(col("sample_date") >= start_date)
    if end_date:
        filtered_df = filtered_df.filter(col("sample_date") <= end_date)
    site_states_df = stations_df.select("site_id", "state_code")
    extract_df = select_columns(
        fan_out_join(
            portal.standardise_results(filtered_df), site_states_df, ["site_id"]
        ),
        "state_code",
        "result_id",
        "site_id",
        "sample_date",
        "characteristic_name",
        "measured_value",
        "unit_code",
        state="url_encode(state_code)",
    )
    # Rebalance to limit the number of files per state and split large states across tasks.
    rebalanced_df = extract_df.hint("rebalance", "state")
    return (
        Outputs(spark, output_dir)
        .table("extract", rebalanced_df, ["state"])
        .drop("state")
    )


@job(stores_result=True)
def state_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2024,
) -> DataFrame:
    """Extract one year of surface-water results for all states, partitioned by state."""
    return extract_results(
        spark,
        data_dir,
        output_dir,
        start_date=date(year, 1, 1),
        end_date=date(year, 12, 31),
        every_state=True,
    )


@job()
def approx_parameter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter's yearly quartiles and outlier fences in one pass."""
    percentiles_df = aggregate_by(
        with_columns(
            portal.read_measurements(spark, data_dir), sample_year="year(sample_date)"
        ),
        ["parameter", "sample_year"],
        n_values="count(measured_value)",
        marks=f"percentile_approx(measured_value, array(0.25, 0.5, 0.75), {_SKETCH_ACCURACY})",
    )
    quartiles_df = with_columns(
        percentiles_df, q1="marks[0]", median_value="marks[1]", q3="marks[2]"
    )
    return with_fences(quartiles_df.filter("n_values > 0").drop("marks"))


@job()
def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and station-days that report each parameter in each state.

    Approximate counts would suffice, but each station belongs to one state, so exact per-station
    counts are additive. Summing them is also cheaper than a cardinality sketch, which would require
    joining the state onto every result.
    """
    count_exprs = {
        name: f"count(IF(parameter = '{name}', measured_value, NULL))"
        for name in PARAMETER_NAMES
    }
    count_exprs["any"] = "count(measured_value)"
    daily_counts_df = aggregate_by(
        portal.read_measurements(spark, data_dir),
        ["site_id", "sample_date"],
        **{f"n_{name}": expr for name, expr in count_exprs.items()},
    )
    station_counts_df = aggregate_by(
        daily_counts_df,
        ["site_id"],
        **{f"n_{name}": f"sum(n_{name})" for name in count_exprs},
        **{f"days_{name}": f"count_if(n_{name} > 0)" for name in count_exprs},
    )
    counts_with_state_df = with_columns(
        station_counts_df.join(
            portal.read_stations(spark, data_dir), "site_id", "left"
        ),
        state_code="coalesce(state_code, 'Unknown')",
    )
    count_rows = (
        {"parameter": literal(name), "n": f"n_{name}", "n_days": f"days_{name}"}
        for name in count_exprs
    )
    return aggregate_by(
        explode_rows(counts_with_state_df, ["state_code"], count_rows).filter("n > 0"),
        ["state_code", "parameter"],
        n_measurements="sum(n)",
        n_stations="count(*)",
        n_station_days="sum(n_days)",
    )
