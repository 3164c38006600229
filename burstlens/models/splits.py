"""Train/validation/test splits and cross-validation folds for labelled data."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.operators.ordering import NumberedRows, number_rows

TIME_ORDER = ("event_timestamp", "page_title", "label_id")
FOLD_TYPES = ("shuffled", "time_series")


@dataclass(frozen=True)
class Split:
    """Numbered rows with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def part(self, name: str) -> DataFrame:
        return self.rows.filter(f"split = '{name}'")

    @property
    def train(self) -> NumberedRows:
        return NumberedRows(self.part("train"), self.sizes["train"])


@dataclass(frozen=True)
class Folds:
    """``size`` rows assigned to ``count`` folds. ``fold`` is -1 for training-only rows.

    Fit k trains on the rows matching the :meth:`trains` predicate and is evaluated on the rows in
    fold k.
    """

    rows: DataFrame
    size: int
    count: int
    expanding: bool

    def trains(self, test_fold: int | str) -> str:
        """Return the SQL predicate on ``fold`` that selects the training rows for ``test_fold``."""
        return f"fold {'<' if self.expanding else '!='} {test_fold}"

    def roles(self) -> DataFrame:
        """Explode each row across the folds that use it, with a train or test ``fold_role``."""
        role_expr = "if(fold = fit, 'test', 'train')"
        return (
            self.rows.selectExpr("*", f"explode(sequence(0, {self.count - 1})) AS fit")
            .filter(f"fold = fit OR {self.trains('fit')}")
            .selectExpr(
                "fit AS fold", "* EXCEPT (fit, fold)", f"{role_expr} AS fold_role"
            )
        )


def number_rows_by_time(df: DataFrame) -> NumberedRows:
    """Number rows chronologically, so that held-out rows come after the training rows in time."""
    return number_rows(df, TIME_ORDER)


def number_rows_by_hash(
    df: DataFrame, seed: int, position_col: str = "row_pos"
) -> NumberedRows:
    """Number rows by a seeded hash of their keys, independent of the physical data layout."""
    keys = ", ".join(TIME_ORDER)
    return number_rows(
        df, [F.expr(f"xxhash64({seed:d}L, {keys})"), *TIME_ORDER], position_col
    )


def holdout(numbered: NumberedRows, test_fraction: float = 0.2) -> Split:
    """Hold out the last ``test_fraction`` of the rows as the test set, rounding its size up."""
    _validate_split_fractions(test_fraction)
    test_size = math.ceil(numbered.count * test_fraction)
    return _assign_splits(
        numbered, {"train": numbered.count - test_size, "test": test_size}
    )


def train_val_test(
    numbered: NumberedRows, val_fraction: float = 0.2, test_fraction: float = 0.1
) -> Split:
    """Hold out the combined fraction, then split the test set from it, rounding both sizes up."""
    _validate_split_fractions(val_fraction, test_fraction)
    holdout_fraction = val_fraction + test_fraction
    holdout_size = math.ceil(numbered.count * holdout_fraction)
    test_size = math.ceil(holdout_size * (test_fraction / holdout_fraction))
    return _assign_splits(
        numbered,
        {
            "train": numbered.count - holdout_size,
            "val": holdout_size - test_size,
            "test": test_size,
        },
    )


def shuffled_folds(train: NumberedRows, num_folds: int, seed: int) -> Folds:
    """Assign shuffled rows to folds round-robin, so fold sizes differ by at most one."""
    shuffled_df = number_rows_by_hash(train.rows, seed, "turn").rows
    folds_df = shuffled_df.withColumn(
        "fold", F.expr(f"int(turn % {num_folds:d})")
    ).drop("turn")
    return Folds(folds_df, train.count, num_folds, expanding=False)


def time_series_folds(train: NumberedRows, num_folds: int) -> Folds:
    """Split the last rows into equal-sized folds, each training on all preceding rows.

    The result is empty if there is too little data to give every fold a training and a test row.
    """
    fold_size = train.count // (num_folds + 1)
    if fold_size == 0:
        return Folds(
            train.rows.withColumn("fold", F.lit(-1)).limit(0),
            0,
            num_folds,
            expanding=True,
        )
    test_start = train.count - num_folds * fold_size
    fold = F.expr(
        f"if(row_pos < {test_start}, -1, int((row_pos - {test_start}) div {fold_size}))"
    )
    return Folds(
        train.rows.withColumn("fold", fold), train.count, num_folds, expanding=True
    )


def _assign_splits(numbered: NumberedRows, sizes: Mapping[str, int]) -> Split:
    boundaries = zip(sizes, accumulate(sizes.values()), strict=True)
    when_clauses = " ".join(
        f"WHEN row_pos < {end} THEN '{name}'" for name, end in boundaries
    )
    return Split(
        numbered.rows.withColumn("split", F.expr(f"CASE {when_clauses} END")), sizes
    )


def _validate_split_fractions(*fractions: float) -> None:
    if min(fractions) <= 0 or sum(fractions) >= 1:
        raise ValueError(
            f"held-out shares must be positive and leave rows to train on: {fractions}"
        )
