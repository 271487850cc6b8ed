"""The drone-rental schema: sixteen tables of stations, pilots, drones, accounts and repairs.

Stated as data so the generic schema audit can enforce it on any tables
shaped like it: every table has an identity key ``<table>_id``; text columns
carry their declared lengths (``CHAR`` columns are blank-padded, so only
longer values violate); defaults fill omitted columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import union_all
from starloom.operators.schema_audit import ColumnSpec as C
from starloom.operators.schema_audit import TableSpec, apply_defaults, audit_tables
from starloom.operators.schema_load import load_tables
from starloom.session import new_run_dir

MONEY = "decimal(19,4)"

DRONE_SCHEMA = (
    TableSpec("station", "station_id", (
        C("station_name", "string", True, 50), C("max_capacity", "int", True)),
        unique=("station_name",), checks=(("max_capacity >= 0", "max_capacity >= 0"),)),
    TableSpec("work_school_org", "work_school_org_id", (
        C("work_school_org_name", "string", True, 75),)),
    TableSpec("pilot", "pilot_id", (
        C("first_name", "string", True, 50), C("last_name", "string", True, 50),
        C("transport_canada_cert_number", "string", True, 75),
        C("pilot_sin", "string", True, 9, fixed_width=True), C("date_of_birth", "date", True),
        C("work_school_org_id", "bigint")),
        unique=("pilot_sin",),
        references=(("work_school_org_id", "work_school_org", "work_school_org_id"),),
        checks=(("date_of_birth <= run date", "date_of_birth <= DATE'{run_date}'"),)),
    TableSpec("equipment_type", "equipment_type_id", (
        C("equipment_type_name", "string", True, 50),)),
    TableSpec("manufacturer", "manufacturer_id", (C("manufacturer_name", "string", True, 75),)),
    TableSpec("model", "model_id", (
        C("model_name", "string", True, 75), C("manufacturer_id", "bigint")),
        references=(("manufacturer_id", "manufacturer", "manufacturer_id"),)),
    TableSpec("drone_equipment", "drone_equipment_id", (
        C("home_station_id", "bigint", True), C("current_station_id", "bigint", True),
        C("pilot_id", "bigint"), C("equipment_type_id", "bigint"),
        C("transport_canada_drone_ident_marking", "string", False, 75), C("model_id", "bigint"),
        C("serial_number", "string", True, 50), C("manufactured_date", "timestamp_ntz")),
        unique=("serial_number",),
        references=(("home_station_id", "station", "station_id"),
                    ("current_station_id", "station", "station_id"),
                    ("pilot_id", "pilot", "pilot_id"),
                    ("equipment_type_id", "equipment_type", "equipment_type_id"),
                    ("model_id", "model", "model_id"))),
    TableSpec("account", "account_id", (
        C("account_number", "string", True, 15, fixed_width=True),
        C("current_balance", MONEY, True, default="0"),
        C("account_open_date", "date", True, default="DATE'{run_date}'")),
        unique=("account_number",),
        checks=(("account_open_date <= run date", "account_open_date <= DATE'{run_date}'"),)),
    TableSpec("address", "address_id", (
        C("street", "string", False, 50), C("city", "string", False, 50, default="'London'"),
        C("province", "string", False, 50, default="'Ontario'"),
        C("postal", "string", False, 6, fixed_width=True))),
    TableSpec("pilot_account", "pilot_account_id", (
        C("pilot_id", "bigint", True), C("account_id", "bigint", True),
        C("pilot_account_start_date", "date", True)),
        references=(("pilot_id", "pilot", "pilot_id"), ("account_id", "account", "account_id"))),
    TableSpec("pilot_address", "pilot_address_id", (
        C("pilot_id", "bigint", True), C("address_id", "bigint", True),
        C("pilot_address_start_date", "date", True)),
        references=(("pilot_id", "pilot", "pilot_id"), ("address_id", "address", "address_id"))),
    TableSpec("technician", "technician_id", (
        C("first_name", "string", True, 50), C("last_name", "string", True, 50),
        C("technician_sin", "string", True, 9, fixed_width=True),
        C("hourly_rate", MONEY, True, default="19"), C("station_id", "bigint", True)),
        unique=("technician_sin",),
        references=(("station_id", "station", "station_id"),),
        checks=(("hourly_rate >= 19", "hourly_rate >= 19"),)),
    TableSpec("phone", "phone_id", (
        C("pilot_id", "bigint", True), C("phone_num", "string", True, 10, fixed_width=True),
        C("phone_type", "string", True, 50, default="'Mobile'")),
        unique=("phone_num",), references=(("pilot_id", "pilot", "pilot_id"),)),
    TableSpec("repair_description", "repair_description_id", (
        C("repair_description", "string", True, 100),)),
    TableSpec("part", "part_id", (
        C("part_name", "string", True, 50), C("manufacturer_id", "bigint", True),
        C("serial_num", "int", True)),
        unique=("serial_num",), references=(("manufacturer_id", "manufacturer", "manufacturer_id"),)),
    TableSpec("technician_drone", "technician_drone_id", (
        C("technician_id", "bigint", True), C("drone_equipment_id", "bigint", True),
        C("repair_description_id", "bigint", True), C("part_id", "bigint", True)),
        references=(("technician_id", "technician", "technician_id"),
                    ("drone_equipment_id", "drone_equipment", "drone_equipment_id"),
                    ("repair_description_id", "repair_description", "repair_description_id"),
                    ("part_id", "part", "part_id"))),
)
SPECS = {spec.name: spec for spec in DRONE_SCHEMA}


def conform_drone_tables(tables: dict[str, DataFrame], run_date: dt.date) -> dict[str, DataFrame]:
    """Each table with omitted columns defaulted and columns in declared order."""
    return {name: apply_defaults(tables[name], SPECS[name], run_date) for name in SPECS}


def audit_drone_schema(
    spark: SparkSession, tables: dict[str, DataFrame], run_date: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Every rule of the drone schema over ``tables``: one count per table and rule."""
    return audit_tables(spark, conform_drone_tables(tables, run_date), DRONE_SCHEMA, run_date)


def load_drone_rental(
    spark: SparkSession, tables: dict[str, DataFrame], target: str | None = None, run_date: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Load the drone tables into ``target`` (by default a new folder).

    Returns how many ``rows`` of each ``table_name`` had which ``outcome``:
    ``loaded``, or the first rule that kept them out.
    """
    loaded = load_tables(tables, DRONE_SCHEMA, target or new_run_dir(spark, "drone-rental"), run_date)
    outcomes = [
        rows.select(F.lit(name).alias("table_name"), F.coalesce(F.get("reasons", F.lit(0)), F.lit("loaded")).alias("outcome"))
        for name, rows in loaded.items()
    ]
    return union_all(outcomes).groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))
