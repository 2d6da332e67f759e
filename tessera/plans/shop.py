"""Jobs over the shop file: customers and orders interleaved in one tab-separated file.

``Customers`` lines carry ``customer_id, company, contact, country`` and
``Orders`` lines ``order_id, customer_id, order_date``; the first field
names the table and any other tag or width is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.session import read_table
from tessera.sources.tagged import parse_tagged_tables

SHOP_LAYOUTS = {
    "Customers": [("customer_id", "long"), ("company", "string"), ("contact", "string"), ("country", "string")],
    "Orders": [("order_id", "long"), ("customer_id", "long"), ("order_date", "date")],
}
CUSTOMER_COLUMNS = ("customer_id", "company", "contact", "country")
ORDER_COLUMNS = ("order_id", "order_customer_id", "order_date")


def shop_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(customers, orders)`` parsed from a frame of shop lines (column ``line``)."""
    tables = parse_tagged_tables(lines, SHOP_LAYOUTS)
    return tables["Customers"], tables["Orders"]


def _shop(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return shop_tables(read_table(spark, data_dir, "shop_lines").select("line"))


def _orders_for_join(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.col("customer_id").alias("order_customer_id"), "order_date")


def shop_customers_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer records of the shop file, repeats kept."""
    return _shop(spark, data_dir)[0]


def shop_orders_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order records of the shop file, repeats kept (invalid dates are null)."""
    return _shop(spark, data_dir)[1]


def shop_join(spark: SparkSession, data_dir: str, side: str | None = None) -> DataFrame:
    """Customers paired with their orders; ``side`` 'left' or 'right' keeps the unmatched rows too."""
    return join_tables(*_shop(spark, data_dir), side)


def join_tables(customers: DataFrame, orders: DataFrame, side: str | None = None) -> DataFrame:
    """Customer records paired with order records (inner, or keeping one side's unmatched rows)."""
    o = _orders_for_join(orders)
    if side is None:
        return relational.inner_join(customers, o, "customer_id", "order_customer_id").select(
            *CUSTOMER_COLUMNS, *ORDER_COLUMNS
        )
    return relational.outer_join(customers, o, "customer_id", "order_customer_id", side).select(
        *CUSTOMER_COLUMNS, *ORDER_COLUMNS
    )


def shop_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (customer record, order record) pair with equal, non-null customer ids."""
    return shop_join(spark, data_dir)


def shop_left_join(spark: SparkSession, data_dir: str, side: str = "left") -> DataFrame:
    """The inner pairs plus customer records that match no order."""
    return shop_join(spark, data_dir, side)


def shop_right_join(spark: SparkSession, data_dir: str, side: str = "right") -> DataFrame:
    """The inner pairs plus order records whose customer has no record."""
    return shop_join(spark, data_dir, side)


def shop_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer records with a non-null id that no order refers to."""
    customers, orders = _shop(spark, data_dir)
    ids = orders.select(F.col("customer_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known = customers.where(F.col("customer_id").isNotNull())
    return known.join(ids, known["customer_id"] == ids["_k"], "left_anti").distinct()


def shop_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer country: distinct matched orders and customers, first and last order date."""
    pairs = shop_join(spark, data_dir)
    return pairs.groupBy("country").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


# SQL (DuckDB) stating the results over the ``shop_lines`` table.
_SHOP_SQL = r"""
WITH parts AS (SELECT string_split(line, chr(9)) AS f FROM shop_lines),
customers AS (
  SELECT CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS customer_id,
         f[3] AS company, f[4] AS contact, f[5] AS country
  FROM parts WHERE len(f) = 5 AND f[1] = 'Customers'
),
orders AS (
  SELECT CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END AS order_date
  FROM parts WHERE len(f) = 4 AND f[1] = 'Orders'
),
pairs AS (
  SELECT c.customer_id, c.company, c.contact, c.country,
         o.order_id, o.customer_id AS order_customer_id, o.order_date
  FROM customers c JOIN orders o ON c.customer_id = o.customer_id
)"""
SHOP_CUSTOMERS_PARSE_SQL = _SHOP_SQL + "\nSELECT * FROM customers"
SHOP_ORDERS_PARSE_SQL = _SHOP_SQL + "\nSELECT * FROM orders"
SHOP_INNER_JOIN_SQL = _SHOP_SQL + "\nSELECT * FROM pairs"
SHOP_LEFT_JOIN_SQL = _SHOP_SQL + """
SELECT c.customer_id, c.company, c.contact, c.country,
       o.order_id, o.customer_id AS order_customer_id, o.order_date
FROM customers c LEFT JOIN orders o ON c.customer_id = o.customer_id"""
SHOP_RIGHT_JOIN_SQL = _SHOP_SQL + """
SELECT c.customer_id, c.company, c.contact, c.country,
       o.order_id, o.customer_id AS order_customer_id, o.order_date
FROM customers c RIGHT JOIN orders o ON c.customer_id = o.customer_id"""
SHOP_CUSTOMERS_WITHOUT_ORDERS_SQL = _SHOP_SQL + """
SELECT DISTINCT * FROM customers c
WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.customer_id = c.customer_id)"""
SHOP_ORDERS_BY_COUNTRY_SQL = _SHOP_SQL + """
SELECT country, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM pairs GROUP BY country"""
