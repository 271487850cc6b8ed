"""Row maintenance without mutation: upserts, joined deletes and change detection.

Parquet files are immutable, so ``DELETE`` and ``MERGE`` become anti joins
and unions whose result is written as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay."""
    keep = target.join(batch.select(*key), list(key), "left_anti")
    return keep.unionByName(batch.select(*target.columns))


def delete_by_join(target: DataFrame, doomed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``doomed`` (``DELETE t FROM t JOIN s ON key``)."""
    return target.join(doomed.select(*key).distinct(), list(key), "left_anti")


def changed_columns(columns: Sequence[str], left: str = "a", right: str = "b") -> Column:
    """The sorted names of columns that differ between aliases ``left`` and ``right``.

    NULL against a value is a difference; two NULLs are equal; strings
    compare exactly.
    """
    flags = [
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
        for c in sorted(columns)
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def detect_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Members present in both snapshots whose tracked columns differ, with those columns."""
    a = before.alias("a")
    b = after.alias("b")
    cond = F.lit(True)
    for k in key:
        cond = cond & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    changed = changed_columns(tracked)
    return (
        a.join(b, cond, "inner")
        .select(*[F.col(f"a.{k}").alias(k) for k in key], changed.alias("changed"))
        .filter(F.size("changed") > 0)
    )
