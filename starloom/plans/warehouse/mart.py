"""Reading a stored warehouse: facts joined to the members that their keys name.

Facts hold surrogate keys, so each names one version of a customer, product or
supplier for good, whatever happens to the member later. The jobs here read the
written fact and dimension tables only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.scalar import total_before_tax
from starloom.plans.warehouse.dimensions import CITIES, CUSTOMERS, PRODUCTS, SALESPEOPLE, SUPPLIERS
from starloom.plans.warehouse.facts import LOOKUPS
from starloom.plans.warehouse.load import DATE_DIMENSION, Warehouse
from starloom.session import tasks_for

#: Columns that facts show of each member: (dimension, its columns and their names here).
NAMED = (
    (CUSTOMERS, {"customer_name": "customer_name", "customer_category_name": "customer_category_name",
                 "start_date": "customer_start_date"}),
    (CITIES, {"city_name": "city_name", "state_prov_name": "state_prov_name", "country_name": "country_name"}),
    (PRODUCTS, {"product_name": "product_name", "product_colour": "product_colour", "start_date": "product_start_date"}),
    (SALESPEOPLE, {"logon_name": "logon_name"}),
    (SUPPLIERS, {"full_name": "supplier_full_name", "supplier_category_name": "supplier_category_name",
                 "start_date": "supplier_start_date"}),
)
NAMED_FACT_COLUMNS = [
    "date_key", "customer_name", "customer_category_name", "customer_start_date", "city_name", "state_prov_name",
    "country_name", "product_name", "product_colour", "product_start_date", "logon_name", "supplier_full_name",
    "supplier_category_name", "supplier_start_date", "quantity", "total_before_tax", "total_after_tax",
]
AMOUNT = "decimal(38,2)"


def named_facts(warehouse: Warehouse) -> DataFrame:
    """One row for each visible fact, with names and start dates of the versions it was loaded with."""
    dims, rows = warehouse.dimensions(), warehouse.visible_facts()
    for spec, columns in NAMED:
        members = dims[spec.name].select(spec.key, *(F.col(c).alias(name) for c, name in columns.items()))
        rows = rows.join(members, spec.key)
    return rows.select(*NAMED_FACT_COLUMNS)


def report_rows(warehouse: Warehouse, from_key: int) -> DataFrame:
    """Facts from the day ``from_key`` on with the star report's attributes; earlier days' folders aren't read."""
    dims = warehouse.dimensions()
    rows = warehouse.visible_facts().filter(F.col("date_key") >= from_key)
    for lookup in LOOKUPS:
        members = dims[lookup.dimension].select(lookup.key, *(F.col(c).alias(name) for c, name in lookup.carried))
        rows = rows.join(members, lookup.key)
    days = warehouse.dimension(DATE_DIMENSION).select("date_key", "date_value", "year", "month_name", "day_of_week_name")
    # One row a calendar day.
    return rows.join(F.broadcast(days), "date_key")


PLACE_LEVELS = {"all": (), "country": ("country_name",), "province": ("country_name", "state_prov_name"),
                "city": ("country_name", "state_prov_name", "city_name")}
PERIOD_LEVELS = {"all": (), "year": ("year",), "quarter": ("year", "quarter"), "month": ("year", "quarter", "month")}


def _levels(name: str, levels: dict[str, tuple[str, ...]], rows: DataFrame) -> Column:
    """A row for each level, with the columns finer than it NULL."""
    finest = max(levels.values(), key=len)
    return F.inline(F.array(*(
        F.struct(
            F.lit(level).alias(name),
            *(F.when(F.lit(c in kept), F.col(f"_{c}")).cast(rows.schema[f"_{c}"].dataType).alias(c) for c in finest),
        )
        for level, kept in levels.items()
    )))


def sales_by_place_and_period(warehouse: Warehouse) -> DataFrame:
    """Sums and distinct customers of the stored facts for each pair of place and period levels.

    Facts are summed up by city, month and customer first, so the sixteen
    levels multiply these sums and not the facts. The sums are then dealt by
    customer: each task adds up the levels of its own customers, and only the
    numbers of customers and the sums of each cell are shuffled again.
    """
    facts = warehouse.visible_facts()
    dims = warehouse.dimensions()
    days = warehouse.dimension(DATE_DIMENSION).select("date_key", *(F.col(c).alias(f"_{c}") for c in PERIOD_LEVELS["month"]))
    places = dims[CITIES.name].select("city_key", *(F.col(c).alias(f"_{c}") for c in PLACE_LEVELS["city"]))
    customers = dims[CUSTOMERS.name].select("customer_key", "customer_name")
    keys = ["city_key", "customer_key", *(f"_{c}" for c in PERIOD_LEVELS["month"])]
    measures = ["fact_rows", "quantity", "total_before_tax", "total_after_tax"]
    reduced = (
        facts.join(F.broadcast(days), "date_key").groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("fact_rows"), *(F.sum(c).alias(c) for c in measures[1:]))
        .join(places, "city_key").join(customers, "customer_key").drop("city_key", "customer_key")
        .repartition(tasks_for(facts), "customer_name")
    )
    by_place = reduced.select("*", _levels("place_level", PLACE_LEVELS, reduced))
    cells = by_place.select("*", _levels("period_level", PERIOD_LEVELS, reduced))
    names = ["place_level", *PLACE_LEVELS["city"], "period_level", *PERIOD_LEVELS["month"]]
    by_customer = cells.groupBy(*names, "customer_name").agg(*(F.sum(c).alias(c) for c in measures))
    return by_customer.groupBy(*names).agg(
        F.sum("fact_rows").alias("fact_rows"), F.count("customer_name").alias("customers"),
        F.sum("quantity").alias("quantity"), *(F.sum(c).cast(AMOUNT).alias(c) for c in measures[2:]),
    )


#: Of each dimension: its name in the comparison, the stage's columns of a member, and the dimension's.
COMPARED = (
    ("customers", CUSTOMERS, ("customer_name",), ("customer_name",)),
    ("cities", CITIES, ("city_name", "state_province_name", "country_name"), ("city_name", "state_prov_name", "country_name")),
    ("products", PRODUCTS, ("stock_item_name",), ("product_name",)),
    ("salespeople", SALESPEOPLE, ("logon_name",), ("logon_name",)),
    ("suppliers", SUPPLIERS, ("supplier_name",), ("full_name",)),
)


def reconcile(stage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare staged order lines with the stored facts, for each member of each dimension.

    Both sides are summed up by member and then added to one table, so a NULL
    name is a member like any other and members of one side only show up too.
    ``missing_rows`` and ``missing_total`` are what the stage has and the facts lack.
    A stage with surrogate keys may leave out the names of the members that they
    name (see ``resolve_orders``); these are added to the sums.
    """
    dims, facts = warehouse.dimensions(), warehouse.visible_facts()
    staged = stage.filter(F.col("quantity").isNotNull() | F.col("tax_rate").isNotNull()).withColumn(
        "_total", F.coalesce(total_before_tax("quantity", "unit_price"), F.lit(0))
    )
    parts = []
    for dimension, spec, staged_names, names in COMPARED:
        columns = ["member", "state_prov_name", "country_name"][: len(names)]
        members = dims[spec.name].select(spec.key, *(F.col(c).alias(out) for c, out in zip(names, columns)))
        keys = [spec.key] if spec.key in stage.columns else []
        source = staged.groupBy(*(F.col(c).alias(out) for c, out in zip(staged_names, columns)), *keys).agg(
            F.count(F.lit(1)).alias("staged_rows"), F.sum("_total").alias("staged_total")
        )
        if keys:
            found = members.withColumnsRenamed({c: f"_{c}" for c in columns})
            source = source.join(found, spec.key, "left").withColumns({
                c: F.when(F.col(spec.key).isNull(), F.col(c)).otherwise(F.col(f"_{c}")) for c in columns
            }).drop(spec.key, *(f"_{c}" for c in columns))
        loaded = (
            facts.groupBy(spec.key).agg(F.count(F.lit(1)).alias("loaded_rows"), F.sum("total_before_tax").alias("loaded_total"))
            .join(members, spec.key).drop(spec.key)
        )
        both = source.unionByName(loaded, allowMissingColumns=True).withColumn("dimension", F.lit(dimension))
        for missing in ["member", "state_prov_name", "country_name"][len(names):]:
            both = both.withColumn(missing, F.lit(None).cast("string"))
        parts.append(both)
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    sums = every.groupBy("dimension", "member", "state_prov_name", "country_name").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long" if c.endswith("rows") else AMOUNT).alias(c)
          for c in ("staged_rows", "staged_total", "loaded_rows", "loaded_total"))
    )
    return sums.select(
        "*", (F.col("staged_rows") - F.col("loaded_rows")).alias("missing_rows"),
        (F.col("staged_total") - F.col("loaded_total")).cast(AMOUNT).alias("missing_total"),
    )
