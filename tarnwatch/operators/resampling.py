"""Bootstrap and permutation replicates whose cost does not grow with table size.

Most metrics are functions of a few sums, so rows are hashed into a fixed number of buckets
(bundles) and pre-aggregated, and each replicate reweights bundles instead of rows. Random
bundles of independent rows are themselves i.i.d., so the variance of the replicates is
preserved. All rows are used: a small table has about one row per bundle, and a large one needs a
single pass rather than one pass per replicate.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tarnwatch.functions.values import seeded_hash
from tarnwatch.operators.columns import with_columns, aggregate_by
from tarnwatch.operators.skew import spread
from tarnwatch.operators.splits import SEED

N_RESAMPLES = 1_000
N_PERMUTATIONS = 10_000
N_BUNDLES = 2**16

# Bundles reweighted per task, and the approximate limit on weights a task holds in memory at once.
_BUNDLES_PER_TASK = 2**14
_MAX_WEIGHTS_PER_BLOCK = 2**20

# Maps row IDs and a block of replicate indices to a weight matrix of shape (rows, replicates).
WeightFunction = Callable[[np.ndarray, range], np.ndarray]


def _splitmix64_mix(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to decorrelate consecutive integers."""
    words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return words ^ (words >> np.uint64(31))


def _random_words(row_ids: np.ndarray, block: range, draws_per_word: int) -> np.ndarray:
    """Generate 64 random bits per row and ``draws_per_word`` replicates, deterministic by row ID."""
    counters = np.arange(
        block.start // draws_per_word,
        math.ceil(block.stop / draws_per_word),
        dtype=np.uint64,
    )
    return _splitmix64_mix(
        row_ids.astype(np.uint64)[:, None] + _splitmix64_mix(counters + np.uint64(SEED))
    )


def poisson_weights(row_ids: np.ndarray, block: range, mean: float = 1.0) -> np.ndarray:
    """Return Poisson bootstrap weights. Draws are independent, so tasks need no coordination."""
    pmf = [math.exp(-mean) * mean**count / math.factorial(count) for count in range(16)]
    inverse_cdf = np.searchsorted(np.cumsum(pmf), (np.arange(2**16) + 0.5) / 2**16)
    draws = _random_words(row_ids, block, 4).view(np.uint16)[:, : len(block)]
    return inverse_cdf.astype(np.int8).take(draws)


def random_signs(row_ids: np.ndarray, block: range) -> np.ndarray:
    """Return +1 or -1 with equal probability for each row and replicate."""
    words = _random_words(row_ids, block, 64)
    return 1 - 2 * np.unpackbits(words.view(np.uint8), axis=1, count=len(block)).view(
        np.int8
    )


def replicate_blocks(n_replicates: int, n_rows: int) -> list[range]:
    """Split replicate indices into word-aligned blocks whose weights for ``n_rows`` fit in memory."""
    size = 64 * max(1, _MAX_WEIGHTS_PER_BLOCK // (64 * max(n_rows, 1)))
    return [
        range(n_replicates)[start : start + size]
        for start in range(0, n_replicates, size)
    ]


def replicate_sums(
    df: DataFrame,
    key: str,
    id_col: str,
    terms: Mapping[str, str],
    weight_fn: WeightFunction,
    n_replicates: int,
    n_bundles: int = N_BUNDLES,
) -> DataFrame:
    """Return the reweighted sum of each named term per ``key`` (a string column) and ``replicate``."""
    bundle_id = f"pmod({seeded_hash([id_col], SEED, 'bundle')}, {n_bundles})"
    bundles = aggregate_by(
        with_columns(df, bundle=bundle_id),
        [key, "bundle"],
        **{name: f"sum(double({term}))" for name, term in terms.items()},
    )
    names = list(terms)

    def reweight_bundles(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bundle")
        row_ids = _splitmix64_mix(pdf["bundle"].to_numpy(np.uint64))
        sums = pdf[names].to_numpy()
        blocks = replicate_blocks(n_replicates, len(pdf))
        totals = np.hstack(
            [sums.T @ weight_fn(row_ids, block).astype(float) for block in blocks]
        )
        replicates = {key: pdf[key].iloc[0], "replicate": np.arange(n_replicates)}
        return pd.DataFrame({**replicates, **dict(zip(names, totals))})

    schema = ", ".join(
        [f"{key} string", "replicate int", *(f"{name} double" for name in names)]
    )
    partitioned = spread(
        with_columns(bundles, part=f"bundle DIV {_BUNDLES_PER_TASK}"), key, "part"
    )
    partial_sums = partitioned.groupBy(key, "part").applyInPandas(
        reweight_bundles, schema
    )
    return aggregate_by(
        partial_sums, [key, "replicate"], **{name: f"sum({name})" for name in names}
    )


def interval_aggregates(value: str) -> dict[str, str]:
    """Return aggregates for the 95% percentile interval of a group's non-null replicates.

    Bounds are rounded for reproducibility, as the last digits depend on distributed summation order.
    """
    bounds = {"ci_lower": 0.025, "ci_upper": 0.975}
    return {
        name: f"round(percentile({value}, {probability}D), 10)"
        for name, probability in bounds.items()
    }
