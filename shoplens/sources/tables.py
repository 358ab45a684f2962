"""Declared schemas of the shop tables and typed scans.

Tables are read with their declared schema, never inferred, so a file whose
column types do not fit fails the scan instead of being cast silently.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DDL = {
    "shop_users": "id bigint, name string, email string, first_name string, last_name string, "
    "phone string, city string, customer_tier string, is_active boolean, "
    "registration_date timestamp_ntz, created_at timestamp_ntz",
    "categories": "id bigint, name string, parent_id bigint, is_active boolean",
    "products": "id bigint, sku string, name string, description string, price decimal(18,2), "
    "category_id bigint, stock_quantity int, created_at timestamp_ntz",
    "shop_orders": "id bigint, user_id bigint, total_amount decimal(18,2), status string, region string, "
    "order_date date, created_at timestamp_ntz, sales_rep_id bigint, promo_code string, "
    "discount_applied decimal(18,2)",
    "order_items": "id bigint, order_id bigint, product_id bigint, quantity int, price decimal(18,2)",
    "reviews": "id bigint, user_id bigint, product_id bigint, rating int, review_text string, "
    "created_at timestamp_ntz",
    "org_units": "id bigint, name string, type string, parent_id bigint, is_active boolean",
    "employees": "id bigint, name string, email string, manager_id bigint, organization_id bigint, "
    "region string, status string",
    "sales_transactions": "id bigint, salesperson_id bigint, product_id bigint, amount decimal(18,2), "
    "quantity int, sale_date date, status string",
    "accounts": "id bigint, user_id bigint, account_type string, balance decimal(18,2), "
    "opening_balance decimal(18,2), is_active boolean, created_at timestamp_ntz",
    "transfers": "id bigint, seq bigint, from_account_id bigint, to_account_id bigint, amount decimal(18,2), "
    "status string, description string, created_at timestamp_ntz",
    "product_changes": "seq bigint, op string, product_id bigint, sku string, name string, description string, "
    "price decimal(18,2), category_id bigint, stock_quantity int, changed_at timestamp_ntz",
}

# What the shop's database logs about itself.
_LOGS = {
    "query_log": "id bigint, logged_at timestamp_ntz, query string, duration_ms decimal(18,2)",
    "lock_snapshots": "id bigint, snapshot_id bigint, snapshot_at timestamp_ntz, session_id bigint, user_name string, "
    "state string, query string, query_start timestamp_ntz, lock_type string, relation_name string, row_key bigint, "
    "mode string, granted boolean",
}

# Orders still to place.
_REQUESTS = {
    "order_requests": "id bigint, user_id bigint, account_id bigint, requested_at timestamp_ntz",
    "order_request_lines": "id bigint, request_id bigint, product_id bigint, quantity int",
}

# Declared schemas as DDL strings; readers accept them directly.
SCHEMAS: dict[str, str] = _DDL | _LOGS | _REQUESTS

TABLE_NAMES = tuple(_DDL)


def read_table(
    spark: SparkSession,
    location: str | None,
    schema: StructType | str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one table at ``location`` with a declared schema.

    ``schema`` may be a StructType, a DDL string, or None for a format that
    carries its own (parquet, orc, jdbc); CSV and JSON always need one. A
    table that lacks a declared column, or any file of which stores another
    type, is an error; decimals of fewer digits but the same scale fit.
    Sources addressed by options alone take ``location=None``; a JDBC table,
    for example, is read in parallel slices with the options ``url``,
    ``dbtable``, ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``.
    """
    reader = spark.read.format(fmt)
    if schema is not None and fmt in ("parquet", "orc") and location is not None:
        stored = reader.load(location)
        if len(stored.inputFiles()) > 1:
            # One job reads the schema of every file; files whose types disagree fail it.
            try:
                stored = spark.read.format(fmt).option("mergeSchema", "true").load(location)
            except (PySparkException, Py4JJavaError) as error:
                raise ValueError(f"{location} does not fit its schema (its files disagree)") from error
        _check_types(stored.schema, schema, location)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt not in ("parquet", "orc", "jdbc"):
        raise ValueError(f"format {fmt!r} needs a declared schema")
    if options:
        reader = reader.options(**options)
    return reader.load(location) if location is not None else reader.load()


def _check_types(stored: StructType, declared: StructType | str, location: str) -> None:
    """Refuse a file that lacks a declared column or stores it in another type."""
    declared = StructType.fromDDL(declared) if isinstance(declared, str) else declared
    types = {f.name: f.dataType.simpleString() for f in stored}
    wrong = [
        f"{f.name}: {types.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
        for f in declared if types.get(f.name) != f.dataType.simpleString()
    ]
    if wrong:
        raise ValueError(f"{location} does not fit its schema ({'; '.join(wrong)})")


def table_location(base: str, name: str) -> str:
    """Where table ``name`` lives under a folder of one-file-per-table Parquet data."""
    return f"{base.rstrip('/')}/{name}.parquet"


class ShopTables:
    """The shop tables under one folder, each read lazily with its declared schema."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return table_location(self.base, name)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location(name), SCHEMAS[name], self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def register_views(self, names=TABLE_NAMES) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
