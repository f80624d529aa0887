"""Build labelled training tables from long-format water-body records."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from tarnwatch.errors import InputError
from tarnwatch.functions import ranges
from tarnwatch.functions.features import (
    CORE_FEATURES,
    DERIVED_FEATURES,
    TIME_FEATURES,
    nitrate_level,
    training_feature_exprs,
)
from tarnwatch.functions.units import NITROGEN_PER_NITRATE
from tarnwatch.functions.values import (
    TOLERANCE,
    count_non_null,
    is_finite,
    literal,
    is_in,
)
from tarnwatch.operators.columns import with_columns, aggregate_by
from tarnwatch.operators.indexing import with_index
from tarnwatch.parameters import DETERMINAND_CODES, MODEL_PARAMETERS
from tarnwatch.runtime import run_concurrently
from tarnwatch.sources.schemas import CONTEXT_COLUMNS

BODY_YEAR_KEYS = ("water_body_id", "sample_year")
LABEL_COLUMNS = ("wqi", "wqi_class", "is_safe")
CORE_COLUMNS = ("water_body_id", *CORE_FEATURES, *LABEL_COLUMNS)
DESCRIPTIVE_COLUMNS = ("country", "category", *CONTEXT_COLUMNS)

# One-hot encoding adds a column per category, so tables above this limit are rejected.
MAX_CATEGORIES = 1_000

# Parameters that are null in at least this percentage of rows get no missing-value flag.
MOSTLY_MISSING_PCT = 95
N_TOP_COUNTRIES = 10
OTHER_COUNTRY = "Other"

# Availability of each feature category when scoring field samples.
CATEGORY_AVAILABILITY = {
    "water_quality": "available",
    "derived_water_quality": "available",
    "missing_indicators": "available",
    "temporal": "partial",
    "water_body_type": "partial",
    "environmental_demographic": "training_only",
    "waste_management": "training_only",
    "geographic_country": "training_only",
    "derived_economic": "training_only",
}


def pivot_records(records: DataFrame) -> DataFrame:
    """Pivot to one row per water body and year with the mean of each parameter (nitrate as N).

    Records for the same water body and year may conflict on country, category or context. The
    version that sorts first is kept, and ``n_versions`` holds the number of versions.
    """
    valid_records = records.filter(
        f"{is_finite('mean_value')} AND {is_in('determinand_code', DETERMINAND_CODES.values())}"
    ).dropna(subset=[*BODY_YEAR_KEYS, *DESCRIPTIVE_COLUMNS])
    means = {
        name: f"avg(IF(determinand_code = {literal(code)}, mean_value, NULL))"
        for name, code in DETERMINAND_CODES.items()
    }
    means["nitrate"] += f" * {literal(NITROGEN_PER_NITRATE)}"
    versions = aggregate_by(
        valid_records, [*BODY_YEAR_KEYS, *DESCRIPTIVE_COLUMNS], **means
    )
    first_version = f"min(struct({', '.join([*DESCRIPTIVE_COLUMNS, *means])}))"
    deduplicated = aggregate_by(
        versions, BODY_YEAR_KEYS, version=first_version, n_versions="count(*)"
    )
    return deduplicated.selectExpr(
        *BODY_YEAR_KEYS, "version.*", "double(NULL) AS turbidity", "n_versions"
    )


def is_plausible() -> str:
    """Build the training range predicate for wide rows, tolerating rounding error in the means."""
    return ranges.TRAINING_RANGES.passes(TOLERANCE)


def label_rows(pivoted: DataFrame) -> DataFrame:
    """Filter to plausible rows and add the index, class, safety label and core features."""
    return with_columns(
        with_index(pivoted.filter(is_plausible())), **training_feature_exprs()
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted encoding for the full feature set: its missing-value flags and one-hot columns."""

    flagged: tuple[str, ...]
    categories: tuple[str, ...]
    countries: tuple[str, ...]

    @classmethod
    def learn(cls, labelled: DataFrame) -> "Vocabulary":
        """Fit the vocabulary on a materialized table of labelled rows."""
        counts = labelled.selectExpr(
            "count(*)", *(f"count({name})" for name in MODEL_PARAMETERS)
        )
        categories = labelled.select("category").distinct()
        country_counts = (
            labelled.groupBy("country").count().orderBy(desc("count"), "country")
        )
        [(n_rows, *non_null_counts)], category_rows, top_countries = run_concurrently(
            labelled.sparkSession,
            counts.collect,
            categories.limit(MAX_CATEGORIES + 1).collect,
            country_counts.limit(N_TOP_COUNTRIES + 1).collect,
        )
        if len(category_rows) > MAX_CATEGORIES:
            raise InputError(
                f"The records have over {MAX_CATEGORIES} categories; merge some first."
            )
        country_groups = {row.country for row in top_countries[:N_TOP_COUNTRIES]}
        if len(top_countries) > N_TOP_COUNTRIES:
            country_groups.add(OTHER_COUNTRY)
        flagged = (
            name
            for name, n_non_null in zip(MODEL_PARAMETERS, non_null_counts)
            if 100 * (n_rows - n_non_null) < MOSTLY_MISSING_PCT * n_rows
        )
        return cls(
            tuple(flagged),
            tuple(sorted(row.category for row in category_rows)),
            tuple(sorted(country_groups)),
        )

    @property
    def indicators(self) -> dict[str, tuple[str, str]]:
        """Mapping from each one-hot column name to the source column and value it encodes."""
        return {
            **_indicator_columns("category", self.categories),
            **_indicator_columns("country_group", self.countries),
        }

    @property
    def features(self) -> tuple[str, ...]:
        """Input columns for a model that uses the full feature set."""
        return (
            *CORE_FEATURES,
            *CONTEXT_COLUMNS,
            *self.indicators,
            "gdp_per_capita_proxy",
        )

    @property
    def feature_categories(self) -> dict[str, str]:
        """Mapping from each input feature and populated missing-value flag to its category."""
        waste_start_index = CONTEXT_COLUMNS.index("gdp") + 1
        features_by_category = {
            "water_quality": MODEL_PARAMETERS,
            "derived_water_quality": DERIVED_FEATURES,
            "missing_indicators": (
                *(f"{p}_missing" for p in self.flagged),
                "n_params_available",
            ),
            "temporal": TIME_FEATURES,
            "water_body_type": _indicator_columns("category", self.categories),
            "environmental_demographic": CONTEXT_COLUMNS[:waste_start_index],
            "waste_management": CONTEXT_COLUMNS[waste_start_index:],
            "geographic_country": _indicator_columns("country_group", self.countries),
            "derived_economic": ("gdp_per_capita_proxy",),
        }
        return {
            name: category
            for category, names in features_by_category.items()
            for name in names
        }

    def apply(self, labelled: DataFrame) -> DataFrame:
        """Add the features beyond the core set."""
        missing_flags = {
            f"{name}_missing": (
                f"int({name} IS NULL)" if name in self.flagged else "int(NULL)"
            )
            for name in MODEL_PARAMETERS
        }
        country = col("country")
        enriched = with_columns(
            labelled,
            nitrate_level=nitrate_level("nitrate"),
            **missing_flags,
            n_params_available=count_non_null(self.flagged) if self.flagged else "0",
            gdp_per_capita_proxy="try_divide(gdp, population_density + 1)",
        ).withColumn(
            "country_group",
            when(country.isin(list(self.countries)), country).otherwise(OTHER_COUNTRY),
        )
        return enriched.withColumns(
            {
                name: (col(source_column) == value).cast("int")
                for name, (source_column, value) in self.indicators.items()
            }
        )


def _indicator_columns(
    column: str, values: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Build sanitized, unique one-hot column names for values with arbitrary characters."""
    indicators = {}
    for value in values:
        name = f"{column}_{re.sub('[^a-z0-9]+', '_', value.lower())}"
        while name in indicators:
            name += "_"
        indicators[name] = (column, value)
    return indicators
