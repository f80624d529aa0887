"""Jobs that estimate reporting station counts for any period from compact daily archive summaries.

Set ``summaries_dir`` to a previous run's output directory to reuse its summaries and skip reading
the lab results. Otherwise, each job first writes ``station_summaries``.
"""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.jobs import job
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.sketches import daily_summaries, with_period_counts
from tarnwatch.sources import portal
from tarnwatch.sources.monitoring import read_requests
from tarnwatch.sources.outputs import Outputs, read_output

_COUNT_COLUMNS = ("n_state_measurements", "n_state_stations", "n_stations")


def _get_station_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    summaries_dir: str | None,
) -> DataFrame:
    if summaries_dir:
        return read_output(spark, summaries_dir, "station_summaries")
    archive = portal.read_measurements(spark, data_dir), portal.read_stations(
        spark, data_dir
    )
    return Outputs(spark, output_dir).table(
        "station_summaries", daily_summaries(*archive)
    )


@job()
def station_counts_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    summaries_dir: str | None = None,
) -> DataFrame:
    """Estimate statewide and overall reporting station counts for each valid request's period."""
    summaries = _get_station_summaries(spark, data_dir, output_dir, summaries_dir)
    requests = read_requests(spark, data_dir).filter("status = 'ok'")
    periods = requests.select("request_id", "state_code", "start_date", "end_date")
    return with_period_counts(periods, summaries).select(
        "request_id", "state_code", *_COUNT_COLUMNS
    )


@job()
def network_growth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    summaries_dir: str | None = None,
    months: int = 12,
) -> DataFrame:
    """Estimate reporting station counts per state and month over a trailing window.

    The window spans ``months`` months. Each state's series runs from its first measurement until
    its last measurement leaves the window.
    """
    summaries = _get_station_summaries(spark, data_dir, output_dir, summaries_dir)
    month_ranges = aggregate_by(
        summaries.dropna(subset="state_code"),
        ["state_code"],
        first="trunc(min(sample_date), 'month')",
        last="trunc(max(sample_date), 'month')",
    )
    month_offsets = (
        f"explode(sequence(0, int(months_between(last, first)) + {months - 1}))"
    )
    periods = select_columns(
        with_columns(month_ranges, step=month_offsets),
        "state_code",
        month="add_months(first, step)",
        start_date=f"add_months(first, step - {months - 1})",
        end_date="last_day(add_months(first, step))",
    )
    return with_period_counts(periods, summaries).select(
        "state_code", "month", *_COUNT_COLUMNS
    )
