"""Audits of a Type 2 dimension's history.

All rules are evaluated per natural key with one window over that member's
versions (a handful of rows), never by comparing all pairs of rows: sorted
by start date, a version overlaps an earlier one exactly when it starts on
or before the latest end seen so far, and a later one exactly when the next
start falls inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OPEN_END = "9999-12-31"


def history_violations(
    dim: DataFrame, key: str, natural_key: Sequence[str], versioned: bool = True
) -> DataFrame:
    """One row per violated ``(rule, natural key)`` with the number of rows involved.

    Rules: ``key_repeated`` (a surrogate key on two rows, or a NULL key),
    ``many_current`` (two or more current rows), ``overlap`` (two versions
    whose closed ``[start_date, end_date]`` intervals intersect, NULL end
    meaning open) and ``inverted`` (an end before the start minus one day).
    A version ending the day before it starts is empty and allowed.
    Unversioned (Type 1) dimensions check keys and repeated natural keys.
    """
    nk = list(natural_key)
    key_rows = F.count(F.lit(1)).over(Window.partitionBy(key))
    keyed = dim.withColumn(
        "_bad_key", F.col(key).isNull() | (key_rows > 1)
    )
    rules = [keyed.filter("_bad_key").groupBy(*nk).agg(F.count(F.lit(1)).alias("violations"))
             .withColumn("rule", F.lit("key_repeated"))]
    if not versioned:
        repeated = dim.groupBy(*nk).agg(F.count(F.lit(1)).alias("violations")).filter(
            F.col("violations") > 1
        )
        rules.append(repeated.withColumn("rule", F.lit("many_current")))
    else:
        current = dim.filter(F.col("end_date").isNull()).groupBy(*nk).agg(
            F.count(F.lit(1)).alias("violations")
        ).filter(F.col("violations") > 1)
        rules.append(current.withColumn("rule", F.lit("many_current")))
        proper = dim.filter(
            F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
        ).withColumn("_end", F.coalesce(F.col("end_date"), F.lit(_OPEN_END).cast("date")))
        order = Window.partitionBy(*nk).orderBy("start_date", "_end")
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        flagged = proper.withColumn(
            "_overlaps",
            (F.col("start_date") <= F.max("_end").over(earlier))
            | (F.lead("start_date").over(order) <= F.col("_end")),
        )
        rules.append(
            flagged.filter("_overlaps").groupBy(*nk).agg(F.count(F.lit(1)).alias("violations"))
            .withColumn("rule", F.lit("overlap"))
        )
        inverted = dim.filter(F.col("end_date") < F.date_sub("start_date", 1))
        rules.append(
            inverted.groupBy(*nk).agg(F.count(F.lit(1)).alias("violations"))
            .withColumn("rule", F.lit("inverted"))
        )
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out.select("rule", *nk, F.col("violations").cast("long"))
