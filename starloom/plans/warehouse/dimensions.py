"""The five dimensions: how each is staged, keyed and versioned.

Customers, products and suppliers are Type 2 (versioned by run date);
cities and salespeople are Type 1 (one row per natural key). Cities come
from the delivery cities of the customers stage, one row per
(city, province, country), so a city shared by many customers is one member.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys
from starloom.operators.scd import (
    DimensionSpec,
    scd1_apply,
    scd2_apply,
    scd2_replay,
    split_stage,
)
from starloom.plans.warehouse import extract
from starloom.session import in_parallel
from starloom.sources.sinks import SnapshotStore, require_rows
from starloom.sources.snapshots import as_date
from starloom.sources.tables import Sources

CUSTOMERS = DimensionSpec(
    name="dim_customers",
    key="customer_key",
    natural_key=("customer_name",),
    attributes=(
        "customer_category_name",
        "delivery_city_name", "delivery_state_prov_code", "delivery_country_name",
        "postal_city_name", "postal_state_prov_code", "postal_country_name",
    ),
    required=("customer_name",),
    null_safe=False,
)
PRODUCTS = DimensionSpec(
    name="dim_products",
    key="product_key",
    natural_key=("product_name",),
    attributes=("product_colour", "product_brand", "product_size"),
    required=("product_name",),
    null_safe=False,
)
SUPPLIERS = DimensionSpec(
    name="dim_suppliers",
    key="supplier_key",
    natural_key=("full_name",),
    attributes=("supplier_category_name", "phone_number", "fax_number", "website_url"),
    required=("full_name",),
    null_safe=False,
)
CITIES = DimensionSpec(
    name="dim_cities",
    key="city_key",
    natural_key=("city_name", "state_prov_name", "country_name"),
    attributes=("state_prov_code", "country_formal_name"),
    required=("city_name",),
    null_safe=True,
)
SALESPEOPLE = DimensionSpec(
    name="dim_salespeople",
    key="salesperson_key",
    natural_key=("full_name", "preferred_name", "logon_name"),
    attributes=("phone_number", "fax_number", "email_address"),
    required=("logon_name",),
    null_safe=True,
)

TYPE2 = (CUSTOMERS, PRODUCTS, SUPPLIERS)
TYPE1 = (CITIES, SALESPEOPLE)
ALL_DIMENSIONS = TYPE2 + TYPE1

# Run dates of the yearly dimension refresh used by default.
DEFAULT_RUN_DATES = (
    dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1),
    dt.date(2024, 12, 31),
)


def customers_image(stage: DataFrame, *extra) -> DataFrame:
    return stage.select(
        *extra,
        "customer_name", "customer_category_name",
        "delivery_city_name",
        F.col("delivery_state_province_code").alias("delivery_state_prov_code"),
        "delivery_country_name",
        "postal_city_name",
        F.col("postal_state_province_code").alias("postal_state_prov_code"),
        "postal_country_name",
    )


def cities_image(customer_stage: DataFrame, *extra) -> DataFrame:
    return customer_stage.select(
        *extra,
        F.col("delivery_city_name").alias("city_name"),
        F.col("delivery_state_province_code").alias("state_prov_code"),
        F.col("delivery_state_province_name").alias("state_prov_name"),
        F.col("delivery_country_name").alias("country_name"),
        F.col("delivery_formal_name").alias("country_formal_name"),
    ).distinct()


def products_image(stage: DataFrame, *extra) -> DataFrame:
    return stage.select(
        *extra,
        F.col("stock_item_name").alias("product_name"),
        F.col("color_name").alias("product_colour"),
        F.col("brand").alias("product_brand"),
        F.col("size").alias("product_size"),
    )


def suppliers_image(stage: DataFrame, *extra) -> DataFrame:
    return stage.select(
        *extra,
        F.col("supplier_name").alias("full_name"), "supplier_category_name", "phone_number",
        "fax_number", "website_url",
    )


def salespeople_image(stage: DataFrame) -> DataFrame:
    return stage.select(*extract.SALESPERSON_STAGE)


STAGERS: dict[str, Callable[[Sources, dt.date], DataFrame]] = {
    CUSTOMERS.name: lambda src, r: customers_image(extract.extract_customers(src, r)),
    CITIES.name: lambda src, r: cities_image(extract.extract_customers(src, r)),
    PRODUCTS.name: lambda src, r: products_image(extract.extract_products(src, r)),
    SUPPLIERS.name: lambda src, r: suppliers_image(extract.extract_suppliers(src, r)),
    SALESPEOPLE.name: lambda src, r: salespeople_image(extract.extract_salespeople(src, r)),
}
SPECS = {spec.name: spec for spec in ALL_DIMENSIONS}


@dataclass
class DimensionRun:
    """A dimension after its runs, and the staged rows each run rejected."""

    dimension: DataFrame
    rejects: DataFrame


def apply_run(
    spec: DimensionSpec, dim: DataFrame | None, stage: DataFrame, run_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_stage(stage, spec)
    if spec in TYPE2:
        image = scd2_apply(dim, accepted, rejected, spec, run_date)
    else:
        image = scd1_apply(dim, accepted, spec)
    return image, rejected.withColumn("run_date", F.lit(run_date))


def run_dimension(
    src: Sources,
    spec: DimensionSpec,
    run_dates: Sequence[dt.date | str],
    store: SnapshotStore,
    start: DataFrame | None = None,
) -> DimensionRun:
    """Run the dimension once per run date, in order, from ``start`` or its current snapshot.

    An empty extract raises error 50001 and changes nothing: it would end
    every member. Only a dimension without members yet waits for its first rows.

    Each run's dimension is written as a new snapshot in ``store`` before the
    next run reads it, which also cuts the lineage between runs. Rejected
    staged rows of every run are written beside it.
    """
    dates = sorted(as_date(d) for d in run_dates)
    dim = start if start is not None else store.read(spec.name)
    rejects: list[DataFrame] = []
    for run_date in dates:
        stage = STAGERS[spec.name](src, run_date)
        if run_date == dates[-1] or (dim is not None and not dim.isEmpty()):
            require_rows(stage, spec.name)
        image, rejected = apply_run(spec, dim, stage, run_date)
        dim = store.write(spec.name, image)
        rejects.append(rejected)
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    written = store.write(f"{spec.name}_rejects", all_rejects)
    return DimensionRun(dim, written)


def first_load(src: Sources, spec: DimensionSpec, run_date: dt.date | str) -> DimensionRun:
    """The dimension built by one run at ``run_date`` from empty, kept lazy."""
    day = as_date(run_date)
    image, rejected = apply_run(spec, None, STAGERS[spec.name](src, day), day)
    return DimensionRun(image, rejected)


def first_load_all(src: Sources, run_date: dt.date | str) -> dict[str, DataFrame]:
    """The five dimensions, each built by one run at ``run_date`` from empty."""
    return in_parallel(
        {spec.name: (lambda s=spec: first_load(src, s, run_date).dimension) for spec in ALL_DIMENSIONS}
    )


#: Of each dimension: its versioned source table and member id, and how rows of that become staged ones.
_HISTORY: dict[str, tuple[str, str, Callable[[DataFrame, Sources], DataFrame]]] = {
    CUSTOMERS.name: ("customer_accounts", "customer_id", lambda rows, src: customers_image(
        extract.flatten_customers(rows, src), "from_date", "to_date")),
    CITIES.name: ("customer_accounts", "customer_id", lambda rows, src: cities_image(
        extract.flatten_customers(rows, src), "from_date", "to_date")),
    PRODUCTS.name: ("stock_items", "stock_item_id", lambda rows, src: products_image(
        extract.with_colors(rows, src), "from_date", "to_date")),
    SUPPLIERS.name: ("supplier_accounts", "supplier_id", lambda rows, src: suppliers_image(
        extract.with_supplier_categories(rows, src), "from_date", "to_date")),
    SALESPEOPLE.name: ("people", "person_id", lambda rows, src: rows.filter("is_salesperson").select(
        "from_date", "to_date", *extract.SALESPERSON_STAGE)),
}


def _dates_with_rows(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Days on which a version in ``source`` starts or ends, without those on which none is ``staged``.

    A run on such an empty day would change nothing. One row a day at most.
    """
    changes = staged.filter("to_date is null or to_date > from_date").select(
        F.col("from_date").alias("run_date"), F.lit(1).alias("change")
    )
    ends = staged.filter("to_date > from_date").select("to_date", F.lit(-1))
    dates = source.select("from_date", F.lit(0)).union(source.select("to_date", F.lit(0)))
    daily = changes.union(ends).union(dates).filter("run_date is not null").groupBy("run_date").agg(F.sum("change").alias("change"))
    in_force = F.sum("change").over(Window.orderBy("run_date"))
    return daily.withColumn("rows", in_force).filter("rows > 0").select("run_date")


def dimension_history(src: Sources, spec: DimensionSpec, run_dates: DataFrame | None = None) -> DataFrame:
    """The dimension after a run on each of many dates, in one pass from empty.

    By default the run dates are every distinct date on which a version of the
    source starts or ends. Each version row is staged on the run dates ``R``
    with ``date(valid_from) <= R < date(valid_to)``, exactly the rows a snapshot
    as of ``R`` would hold. A Type 1 member keeps the attributes it was last staged with.
    """
    table, member, image = _HISTORY[spec.name]
    versions = src.table(table).dropDuplicates([member, "valid_from"]).withColumns(
        {"from_date": F.to_date("valid_from"), "to_date": F.to_date("valid_to")}
    )
    staged = image(versions, src)
    if run_dates is None:
        run_dates = _dates_with_rows(versions, staged)
    if run_dates.isEmpty():
        return apply_run(spec, None, staged.select(*spec.columns), dt.date.min)[0]
    history = scd2_replay(staged, run_dates, spec)
    if spec in TYPE2:
        return history
    last = history.groupBy(*spec.natural_key).agg(
        F.max_by(F.struct(*spec.attributes), "start_date").alias("last")
    ).select(*spec.natural_key, "last.*")
    return assign_keys(last, list(spec.natural_key), spec.key).select(spec.key, *spec.columns)


def customer_history(src: Sources, run_dates: DataFrame | None = None) -> DataFrame:
    """The Type 2 customer dimension replayed over many run dates in one pass."""
    return dimension_history(src, CUSTOMERS, run_dates)
