"""Parent-child hierarchies resolved by pointer jumping.

A recursive walk (``WITH RECURSIVE`` or one self-join per level) needs as
many rounds as the tree is deep and Spark caps recursion depth. Here every
unresolved node keeps a pointer to an ancestor and the distance to it; each
round replaces the pointer by the ancestor's own pointer, doubling the
distance. A chain of length ``L`` resolves in about ``log2(L)`` rounds, so an
unbounded depth costs few rounds. Each round's state is written to the shared
folder, which cuts the lineage and survives the loss of an executor.

A node resolves as ``root`` (no parent), ``reached`` (its chain ends at a
root), ``orphan`` (its chain reaches an id that is not a node) or ``loop``
(its chain never ends: it lies on or under a cycle, including a node that is
its own parent). A round that resolves nothing proves that every remaining
node is in a loop: the unresolved node nearest its chain's end always
resolves otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.sinks import materialise as _materialise

ROOT, REACHED, ORPHAN, LOOP = "root", "reached", "orphan", "loop"


def resolve_chains(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    label_col: str | None = None,
    separator: str = "\\ ",
) -> DataFrame:
    """Per node: ``level`` (steps to its root), ``root_id``, ``status`` and ``path``.

    ``path`` joins the labels from the root down with ``separator`` (NULL
    when any label on the way is NULL, or without ``label_col``). Level, root
    and path are NULL for orphans and loops. Ids must be unique.
    """
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    base = nodes.select(
        F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), label.alias("label")
    )
    is_root = F.col("parent").isNull()
    state = base.select(
        "id",
        "parent",
        F.when(is_root, F.lit(None).cast(base.schema["id"].dataType)).otherwise(F.col("parent")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("label").alias("seg"),
        F.when(is_root, F.lit(ROOT)).alias("status"),
        F.when(is_root, F.lit(0)).cast("long").alias("level"),
        F.when(is_root, F.col("id")).alias("root_id"),
        F.when(is_root, F.col("label")).alias("path"),
    )
    state = _materialise(state, "chains")
    pending = state.filter(F.col("status").isNull()).count()
    sep = F.lit(separator)
    while pending:
        a = state.select(*[F.col(c).alias(f"a_{c}") for c in state.columns])
        p = state.filter(F.col("status").isNull())
        done = state.filter(F.col("status").isNotNull())
        j = p.join(a, p["anc"] == a["a_id"], "left")
        missing = F.col("a_id").isNull()
        a_done = F.col("a_status").isNotNull()
        a_ok = F.col("a_status").isin(ROOT, REACHED)
        stepped = j.select(
            "id",
            "parent",
            F.when(missing | a_done, F.col("anc")).otherwise(F.col("a_anc")).alias("anc"),
            F.when(missing | a_done, F.col("dist")).otherwise(F.col("dist") + F.col("a_dist")).alias("dist"),
            F.when(missing | a_done, F.col("seg")).otherwise(F.concat(F.col("a_seg"), sep, F.col("seg"))).alias("seg"),
            F.when(missing, F.lit(ORPHAN))
            .when(a_ok, F.lit(REACHED))
            .when(a_done, F.col("a_status"))
            .alias("status"),
            F.when(a_ok, F.col("dist") + F.col("a_level")).alias("level"),
            F.when(a_ok, F.col("a_root_id")).alias("root_id"),
            F.when(a_ok, F.concat(F.col("a_path"), sep, F.col("seg"))).alias("path"),
        )
        state = _materialise(done.unionByName(stepped), "chains")
        left = state.filter(F.col("status").isNull()).count()
        if left == pending:
            state = _materialise(
                state.withColumn(
                    "status", F.coalesce(F.col("status"), F.lit(LOOP))
                ),
                "chains",
            )
            break
        pending = left
    return state.select(
        F.col("id").alias(id_col),
        F.col("parent").alias(parent_col),
        "status",
        F.col("level").cast("int").alias("level"),
        "root_id",
        "path",
    )


def loop_members(parents: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Of nodes whose chains never end (every parent also in ``parents``), those on a cycle.

    After ``m`` steps with ``m`` at least the longest tail, every chain stands
    on its cycle, and stepping ``m`` further from the cycle's nodes visits the
    whole cycle. So the set of ancestors at distance ``2**k >= len(parents)``
    is exactly the set of cycle nodes. Pointer doubling reaches that distance
    in ``k`` rounds.
    """
    state = _materialise(
        parents.select(F.col(id_col).alias("id"), F.col(parent_col).alias("anc")), "loops"
    )
    n = state.count()
    steps = 1
    while steps < max(n, 1):
        b = state.select(F.col("id").alias("b_id"), F.col("anc").alias("b_anc"))
        state = _materialise(
            state.join(b, state["anc"] == b["b_id"], "inner").select("id", F.col("b_anc").alias("anc")),
            "loops",
        )
        steps *= 2
    return state.select(F.col("anc").alias(id_col)).distinct()


def subtree_totals(
    tree: DataFrame, id_col: str, parent_col: str, value_col: str
) -> DataFrame:
    """Per node of a forest: direct children, all descendants, and the sum of their values.

    ``tree`` holds only nodes whose chains reach a root. With ``a_k(z)`` the
    ancestor ``2**k`` steps above ``z`` and ``C_k(M)`` the totals over
    descendants 1 to ``2**k`` levels below ``M``,
    ``C_{k+1}(M) = C_k(M) + sum of C_k(z) over z with a_k(z) = M``; pointers
    double alongside. Rounds stop when every pointer has left the forest,
    after about ``log2(depth)`` rounds, and no ancestor-descendant pairs are
    ever listed.
    """
    nodes = tree.select(
        F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.col(value_col).alias("v")
    )
    children = nodes.filter(F.col("parent").isNotNull()).groupBy(
        F.col("parent").alias("c_parent")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"))
    state = _materialise(
        nodes.join(children, F.col("id") == F.col("c_parent"), "left").select(
            "id",
            F.col("parent").alias("anc"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("direct"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("cnt"),
            F.coalesce(F.col("s"), F.lit(0)).cast("decimal(38,4)").alias("total"),
        ),
        "subtree",
    )
    while not state.filter(F.col("anc").isNotNull()).isEmpty():
        pushed = state.filter(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("up_to")).agg(
            F.sum("cnt").alias("up_cnt"), F.sum("total").alias("up_total")
        )
        hop = state.select(F.col("id").alias("h_id"), F.col("anc").alias("h_anc"))
        nxt = (
            state.join(pushed, F.col("id") == F.col("up_to"), "left")
            .join(hop, F.col("anc") == F.col("h_id"), "left")
            .select(
                "id",
                F.col("h_anc").alias("anc"),
                "direct",
                (F.col("cnt") + F.coalesce(F.col("up_cnt"), F.lit(0))).cast("long").alias("cnt"),
                (F.col("total") + F.coalesce(F.col("up_total"), F.lit(0))).cast("decimal(38,4)").alias("total"),
            )
        )
        state = _materialise(nxt, "subtree")
    return state.select(
        F.col("id").alias(id_col),
        F.col("direct").alias("direct_reports"),
        F.col("cnt").alias("all_reports"),
        F.col("total").alias("reports_total"),
    )
