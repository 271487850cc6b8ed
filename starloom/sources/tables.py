"""Declared schemas of the source tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) pins column types,
so a re-delivered file with a drifted type fails at the scan rather than deep
inside a join, and Parquet only decodes the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_B, _D, _TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()
_MONEY = T.DecimalType(19, 4)
_PRICE = T.DecimalType(18, 2)
_RATE = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "code_lists": _schema(
        ("code_id", _I), ("list_name", _S), ("code_name", _S), ("is_active", _B)
    ),
    "state_provinces": _schema(
        ("state_province_id", _I), ("state_province_code", _S), ("state_province_name", _S),
        ("country_id", _I), ("country_name", _S), ("formal_name", _S), ("continent", _S),
    ),
    "cities": _schema(
        ("city_id", _L), ("city_name", _S), ("state_province_id", _I),
        ("latest_recorded_population", _L),
    ),
    "customer_accounts": _schema(
        ("customer_id", _L), ("customer_name", _S), ("customer_category_id", _I),
        ("delivery_city_id", _L), ("postal_city_id", _L), ("phone_number", _S),
        ("website_url", _S), ("credit_limit", _PRICE), ("account_opened_date", _D),
        ("valid_from", _TS), ("valid_to", _TS),
    ),
    "supplier_accounts": _schema(
        ("supplier_id", _L), ("supplier_name", _S), ("supplier_category_id", _I),
        ("phone_number", _S), ("fax_number", _S), ("website_url", _S), ("payment_days", _I),
        ("valid_from", _TS), ("valid_to", _TS),
    ),
    "stock_items": _schema(
        ("stock_item_id", _L), ("stock_item_name", _S), ("supplier_id", _L), ("color_id", _I),
        ("brand", _S), ("size", _S), ("unit_price", _PRICE), ("tax_rate", _RATE),
        ("is_chiller_stock", _B), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "people": _schema(
        ("person_id", _L), ("full_name", _S), ("preferred_name", _S), ("logon_name", _S),
        ("is_employee", _B), ("is_salesperson", _B), ("phone_number", _S), ("fax_number", _S),
        ("email_address", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "sales_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("salesperson_person_id", _L), ("order_date", _D),
        ("expected_delivery_date", _D), ("customer_purchase_order_number", _S),
        ("is_undersupply_backordered", _B), ("comments", _S), ("last_edited_when", _TS),
    ),
    "order_lines": _schema(
        ("order_line_id", _L), ("order_id", _L), ("stock_item_id", _L), ("description", _S),
        ("package_type", _S), ("quantity", _I), ("unit_price", _PRICE), ("tax_rate", _RATE),
        ("picked_quantity", _I), ("last_edited_when", _TS),
    ),
    "departments": _schema(
        ("department_id", _L), ("department_name", _S), ("department_desc", _S),
        ("created_at", _TS),
    ),
    "employees": _schema(
        ("employee_id", _L), ("department_id", _L), ("manager_employee_id", _L),
        ("first_name", _S), ("last_name", _S), ("salary", _MONEY), ("commission_bonus", _MONEY),
        ("file_folder", _S), ("hire_date", _D),
    ),
    "onboarding_requests": _schema(
        ("request_seq", _L), ("department_name", _S), ("first_name", _S), ("last_name", _S),
        ("salary", _MONEY), ("manager_first_name", _S), ("manager_last_name", _S),
        ("commission_bonus", _MONEY), ("requested_at", _TS),
    ),
}

# Versioned masters: one row per member and version, keyed by (id, valid_from).
MEMBER_IDS = {
    "customer_accounts": "customer_id",
    "supplier_accounts": "supplier_id",
    "stock_items": "stock_item_id",
    "people": "person_id",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy access to the source tables of one folder: ``Sources(spark, dir).order_lines``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        replaced: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        # Tables read from elsewhere (e.g. rows landed by a stream) instead of the folder.
        self._replaced = dict(replaced or {})

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """The same sources with some tables replaced by the given DataFrames."""
        return Sources(self.spark, self.source_dir, {**self._replaced, **tables})

    def reference(self, name: str) -> DataFrame:
        """A reference table; adaptive execution broadcasts it when it is small."""
        return self.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        return read_source(self.spark, self.source_dir, name)
