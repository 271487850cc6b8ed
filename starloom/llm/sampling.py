"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def chance(key: str, purpose: str) -> Column:
    """A number from 0 to 1 (exclusive) for each value of ``key``, fine enough for any number of rows."""
    coarse, fine = (F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(_STEPS)) for salt in (purpose, purpose + " fine"))
    return (coarse + fine / F.lit(_STEPS)) / F.lit(_STEPS)


def sample_by_label(rows: DataFrame, label: str, per_label: int, key: str = "text") -> DataFrame:
    """About ``per_label`` rows of each label, or all of a label that has fewer.

    Rows are chosen by a hash of ``key``, so a rerun chooses the same ones, and
    rows with equal keys are chosen together. NULL labels are left out.
    There are few labels, so their counts go to the rows, which are not shuffled.
    """
    counts = (
        rows.filter(F.col(label).isNotNull())
        .groupBy(F.col(label).alias("_label"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        rows.join(F.broadcast(counts), F.col(label) == F.col("_label"))
        .filter(chance(key, "sample") * F.col("_rows") < per_label)
        .drop("_label", "_rows")
    )
