"""The ZIP code gazetteer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tarnwatch.functions import geometry
from tarnwatch.operators.columns import with_columns, select_columns
from tarnwatch.sources.schemas import ZIP_PLACES
from tarnwatch.sources.tables import read_table


def is_zip_code(expr: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is exactly five ASCII digits."""
    return rf"{expr} RLIKE r'\A[0-9]{{5}}\z'"


def merge_overrides(places_df: DataFrame) -> DataFrame:
    """Apply whole-row overrides by ZIP code, then drop rows without valid coordinates."""
    overrides_df = places_df.filter("is_override")
    unchanged_df = places_df.filter("NOT is_override").join(
        overrides_df, "zip_code", "left_anti"
    )
    return overrides_df.unionByName(unchanged_df).filter(
        geometry.is_valid_coordinate("latitude", "longitude")
    )


def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gazetteer from ``data_dir`` and apply its overrides."""
    return merge_overrides(read_table(spark, data_dir, ZIP_PLACES))


def join_gazetteer(
    df: DataFrame, gazetteer_df: DataFrame, code: str, **aliases: str
) -> DataFrame:
    """Left join aliased gazetteer columns on the ZIP code column ``code``; null if unmatched.

    There are at most 100,000 five-digit codes, so the gazetteer is always safe to broadcast.
    """
    lookup_df = select_columns(
        gazetteer_df.filter(is_zip_code("zip_code")), **{code: "zip_code"}, **aliases
    )
    return df.join(broadcast(lookup_df), code, "left")


def with_zip_distance(pairs_df: DataFrame, gazetteer_df: DataFrame) -> DataFrame:
    """Add ``distance_miles`` between ``zip_a`` and ``zip_b``; null if either code is unknown."""
    geocoded_df = join_gazetteer(
        pairs_df, gazetteer_df, "zip_a", _lat_a="latitude", _lon_a="longitude"
    )
    geocoded_df = join_gazetteer(
        geocoded_df, gazetteer_df, "zip_b", _lat_b="latitude", _lon_b="longitude"
    )
    miles = geometry.haversine_miles("_lat_a", "_lon_a", "_lat_b", "_lon_b")
    distances_df = with_columns(
        geocoded_df, distance_miles=f"IF(_lat_a + _lat_b IS NULL, NULL, {miles})"
    )
    return distances_df.select(*pairs_df.columns, "distance_miles")
