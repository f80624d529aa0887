"""Reproducible random splits, based on a hash of each row's key and independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnwatch.functions.values import first_matching_label, seeded_hash
from tarnwatch.operators.columns import with_columns, select_columns
from tarnwatch.operators.ranks import running_totals

SEED = 42
TUNING_FOLDS = 5


def with_fold(
    frame: DataFrame, keys: Sequence[str], n_folds: int, name: str = "fold"
) -> DataFrame:
    """Assign each row to a fold from 1 to ``n_folds``, independently of all other rows."""
    return with_columns(
        frame, **{name: f"int(pmod({seeded_hash(keys, SEED, name)}, {n_folds})) + 1"}
    )


def training_folds(n_folds: int) -> str:
    """Build a SQL array of the folds that train on a row: all except its own ``fold``."""
    return f"array_remove(sequence(1, {n_folds}), fold)"


def with_validation_split(
    frame: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Add ``split``: ``validation`` with probability ``fraction``, else ``train``."""
    random_value = f"pmod({seeded_hash(keys, SEED, 'validation')}, 1000000) / 1e6"
    return with_columns(
        frame, split=f"IF({random_value} < {float(fraction)}D, 'validation', 'train')"
    )


def with_shuffled_position(
    frame: DataFrame, keys: Sequence[str], stratum: str, seed: int = SEED
) -> DataFrame:
    """Randomly order each stratum and add the zero-based ``place`` and the ``stratum_size``."""
    hashed = with_columns(
        frame, _stratum=stratum, _ticket=seeded_hash(keys, seed, "shuffle"), _one="1L"
    )
    ranked = running_totals(hashed, ["_stratum"], ["_ticket", *keys], ["_one"])
    return select_columns(
        ranked, *frame.columns, place="_one_before", stratum_size="_one_total"
    )


def with_stratified_split(
    frame: DataFrame, keys: Sequence[str], label: str, seed: int = SEED
) -> DataFrame:
    """Add ``split``, exactly 60/20/20 within each class, and a round-robin tuning ``fold``."""
    split_conditions = {
        "train": "place < round(0.6D * stratum_size)",
        "validation": "place < round(0.8D * stratum_size)",
    }
    return select_columns(
        with_shuffled_position(frame, keys, label, seed),
        *frame.columns,
        split=first_matching_label(split_conditions, "test"),
        fold=f"int(place % {TUNING_FOLDS}) + 1",
    )
