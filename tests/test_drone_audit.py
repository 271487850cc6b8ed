"""The drone-schema audit on small made-up tables: planted violations are found, nothing else."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans.drone import DRONE_SCHEMA, audit_drone_schema, conform_drone_tables, load_drone_rental

RUN = dt.date(2024, 12, 31)


def valid_tables(spark):
    """One valid made-up row per table."""
    rows = {
        "station": ([(1, "North", 5)], "station_id long, station_name string, max_capacity int"),
        "work_school_org": ([(1, "College")], "work_school_org_id long, work_school_org_name string"),
        "pilot": ([(1, "Ann", "Lee", "TC-1", "123456789", dt.date(1990, 1, 1), 1)],
                  "pilot_id long, first_name string, last_name string, transport_canada_cert_number string, pilot_sin string, date_of_birth date, work_school_org_id long"),
        "equipment_type": ([(1, "Quad")], "equipment_type_id long, equipment_type_name string"),
        "manufacturer": ([(1, "Maker")], "manufacturer_id long, manufacturer_name string"),
        "model": ([(1, "M1", 1)], "model_id long, model_name string, manufacturer_id long"),
        "drone_equipment": ([(1, 1, 1, 1, 1, "X", 1, "SN1", None)],
                            "drone_equipment_id long, home_station_id long, current_station_id long, pilot_id long, equipment_type_id long, transport_canada_drone_ident_marking string, model_id long, serial_number string, manufactured_date timestamp_ntz"),
        "account": ([(1, "000000000000001", Decimal("0"), dt.date(2024, 1, 1))],
                    "account_id long, account_number string, current_balance decimal(19,4), account_open_date date"),
        "address": ([(1, "Main St", "A1B2C3")], "address_id long, street string, postal string"),
        "pilot_account": ([(1, 1, 1, dt.date(2024, 1, 1)), (2, 1, 1, dt.date(2024, 1, 1))],
                          "pilot_account_id long, pilot_id long, account_id long, pilot_account_start_date date"),
        "pilot_address": ([(1, 1, 1, dt.date(2024, 1, 1))],
                          "pilot_address_id long, pilot_id long, address_id long, pilot_address_start_date date"),
        "technician": ([(1, "Bo", "Ray", "987654321", Decimal("19"), 1)],
                       "technician_id long, first_name string, last_name string, technician_sin string, hourly_rate decimal(19,4), station_id long"),
        "phone": ([(1, 1, "5195550100")], "phone_id long, pilot_id long, phone_num string"),
        "repair_description": ([(1, "Prop")], "repair_description_id long, repair_description string"),
        "part": ([(1, "Prop", 1, 7)], "part_id long, part_name string, manufacturer_id long, serial_num int"),
        "technician_drone": ([(1, 1, 1, 1, 1)],
                             "technician_drone_id long, technician_id long, drone_equipment_id long, repair_description_id long, part_id long"),
    }
    return {name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()}


def violations(spark, tables):
    return {(r["table_name"], r["rule"]): r["violations"]
            for r in audit_drone_schema(spark, tables, RUN).collect()}


def test_valid_rows_pass_and_every_rule_is_reported(spark):
    found = violations(spark, valid_tables(spark))
    assert {t for t, _ in found} == {spec.name for spec in DRONE_SCHEMA}
    assert all(v == 0 for v in found.values()), {k: v for k, v in found.items() if v}


PLANTED = [
    ("station", "max_capacity", -1, ("station", "max_capacity >= 0")),
    ("technician", "hourly_rate", Decimal("18.99"), ("technician", "hourly_rate >= 19")),
    ("pilot", "date_of_birth", dt.date(2025, 6, 1), ("pilot", "date_of_birth <= run date")),
    ("drone_equipment", "home_station_id", 99, ("drone_equipment", "fk:home_station_id")),
    ("drone_equipment", "serial_number", None, ("drone_equipment", "not_null:serial_number")),
    ("pilot", "pilot_sin", "1234567890", ("pilot", "max_length:pilot_sin")),
]


@pytest.mark.parametrize("table,column,value,rule", PLANTED)
def test_planted_violation_is_found_alone(spark, table, column, value, rule):
    tables = valid_tables(spark)
    tables[table] = tables[table].withColumn(column, F.lit(value).cast(tables[table].schema[column].dataType))
    found = violations(spark, tables)
    assert found[rule] == 1
    assert {k for k, v in found.items() if v} == {rule}


def test_repeated_station_name_is_reported(spark):
    tables = valid_tables(spark)
    tables["station"] = spark.createDataFrame(
        [(1, "North", 5), (2, "North", 0)], "station_id long, station_name string, max_capacity int"
    )
    found = violations(spark, tables)
    assert found[("station", "unique:station_name")] == 2
    assert {k for k, v in found.items() if v} == {("station", "unique:station_name")}


def test_defaults_fill_omitted_columns_only(spark):
    tables = valid_tables(spark)
    tables["address"] = spark.createDataFrame(
        [(1, "Main St", None, "A1B2C3")], "address_id long, street string, city string, postal string"
    )
    explicit = conform_drone_tables(tables, RUN)["address"].collect()[0]
    assert explicit["city"] is None and explicit["province"] == "Ontario"
    omitted = conform_drone_tables(valid_tables(spark), RUN)["address"].collect()[0]
    assert omitted["city"] == "London"
    phone = conform_drone_tables(valid_tables(spark), RUN)["phone"].collect()[0]
    assert phone["phone_type"] == "Mobile"


def test_a_rejected_parent_rejects_its_children(spark, tmp_path):
    tables = valid_tables(spark)
    tables["station"] = spark.createDataFrame(
        [(1, "North", "5"), (1, "North", "5"), (2, "North", "7"), (3, "South", "many"), (4, "East", "-1"), (None, "West", "1")],
        "station_id long, station_name string, max_capacity string",
    )
    tables["technician"] = spark.createDataFrame(
        [(1, "Bo", "Ray", "98765", 3), (2, "Al", "Ray", "1234567890", 1), (3, "Cy", "Ray", "12345", 1)],
        "technician_id long, first_name string, last_name string, technician_sin string, station_id long",
    )
    target = str(tmp_path / "loaded")
    outcomes = {(r.table_name, r.outcome): r.rows for r in load_drone_rental(spark, tables, target, RUN).collect()}
    stations = {k[1]: n for k, n in outcomes.items() if k[0] == "station"}
    # Of the three stations called North one stays, whichever it is.
    assert stations.pop("type:max_capacity") == stations.pop("max_capacity >= 0") == stations.pop("not_null:station_id") == 1
    assert stations.pop("loaded") == 1 and sum(stations.values()) == 2
    kept = spark.read.parquet(f"{target}/station/rejected=false").first().station_id
    technicians = {r.technician_id: r for r in spark.read.parquet(f"{target}/technician").collect()}
    assert list(technicians[1].reasons) == ["fk:station_id"]
    assert "max_length:technician_sin" in technicians[2].reasons
    assert (technicians[3].rejected == "true") == (kept != 1)
    assert technicians[3].technician_sin == "12345    " and technicians[3].hourly_rate == Decimal("19")
    # The only repair was made by technician 1, who was rejected.
    repair = spark.read.parquet(f"{target}/technician_drone").first()
    assert repair.rejected == "true" and "fk:technician_id" in repair.reasons
