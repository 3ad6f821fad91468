"""Declared schemas of the case-study tables and a reader that enforces them.

Every table is one Parquet file (or folder) named ``<table>.parquet`` under a data directory.
Reading with the declared schema (instead of inferring it) keeps types stable across files and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types of each input table, as Spark DDL.
_DDL = {
    # loyalty
    "menu": "product_id bigint, product_name string, price int",
    "purchases": "customer_id string, order_date date, product_id bigint",
    "members": "customer_id string, join_date date",
    # delivery
    "pizza_toppings": "topping_id bigint, topping_name string",
    "pizza_recipes": "pizza_id bigint, pizza_name string, toppings string",
    "customer_orders": ("order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                        "extras string, order_time timestamp_ntz"),
    "runner_orders": ("order_id bigint, runner_id bigint, pickup_time string, distance string, "
                      "duration string, cancellation string"),
    "runners": "runner_id bigint, registration_date date",
    "pizza_prices": "pizza_id bigint, price decimal(5,2), extra_charge decimal(5,2)",
    "runner_ratings": "order_id bigint, rating int",
    # subscriptions
    "subscriptions": "customer_id bigint, plan_id int, start_date date",
    "plans": "plan_id bigint, plan_name string, price decimal(5,2)",
    # bank
    "customer_nodes": ("customer_id bigint, region_id int, node_id int, start_date date, "
                       "end_date date"),
    "customer_transactions": "customer_id bigint, txn_date date, txn_type string, txn_amount int",
    # mart
    "weekly_sales": ("week_date string, region string, platform string, segment string, "
                     "customer_type string, transactions bigint, sales bigint"),
}

# Readers accept the DDL text directly, so no session is needed to import the schemas.
SCHEMAS: dict[str, str] = dict(_DDL)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame to the declared schema of table ``name`` (column order, names and types).

    Values that do not fit the declared type become null instead of failing the job.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
