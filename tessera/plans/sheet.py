"""Jobs over the order sheet: a header CSV whose cells all arrive as text.

Typing rules of the sheet: ``id``, ``customer`` and ``qty`` are 64-bit
integers (surrounding spaces trimmed), ``price`` is a money amount after a
one-character currency sign, as decimal(18,4), ``order_date`` is a
YYYY-MM-DD date; ``city`` and ``product`` stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, relational, sketch
from tessera.plans.shop import SHOP_CUSTOMERS_PARSE_SQL, shop_customers_parse
from tessera.session import new_work_dir, read_table
from tessera.sources.text_files import read_header_csv

SHEET_COLUMNS = ("id", "customer", "city", "product", "qty", "price", "order_date")
SHEET_RULES = {"id": "int", "customer": "int", "qty": "int", "price": "money", "order_date": "date"}
# Order in which failing columns are named.
FAILURE_ORDER = ("id", "customer", "qty", "price", "order_date")


def raw_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_sheet").select(*SHEET_COLUMNS)


def typed_sheet(raw: DataFrame) -> DataFrame:
    """The sheet with every cell typed by its column's rule (failures are null)."""
    return cleaning.clean_numeric(raw.select(*SHEET_COLUMNS), SHEET_RULES)


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """The order sheet from a header CSV, every column read as text."""
    return read_header_csv(spark, path).select(*SHEET_COLUMNS)


def clean_numbers(raw: DataFrame) -> DataFrame:
    """Type a raw sheet, write the typed table and return it as written."""
    spark = raw.sparkSession
    out = new_work_dir(spark, "typed_sheet")
    typed_sheet(raw).write.parquet(out)
    return spark.read.parquet(out)


def sheet_clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the order sheet, write the typed table and return it as written."""
    return clean_numbers(raw_sheet(spark, data_dir))


def sheet_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sheet into a typed table and a quarantine of rows with a failing cell.

    Both tables are written; the quarantine (raw strings plus the names of
    the failing columns) is returned.
    """
    clean, bad = cleaning.split_clean_and_failed(raw_sheet(spark, data_dir), SHEET_RULES, FAILURE_ORDER)
    out = new_work_dir(spark, "sheet_split")
    clean.write.parquet(f"{out}/typed")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def selection(raw: DataFrame, column: str = "qty", op: str = ">", value=10) -> DataFrame:
    """Distinct typed rows of a raw sheet where ``column op value`` holds."""
    return relational.select_where(typed_sheet(raw), column, op, value)


def sheet_selection(spark: SparkSession, data_dir: str, column: str = "qty", op: str = ">", value=10) -> DataFrame:
    """Distinct typed rows where ``column op value`` holds (default: qty > 10)."""
    return selection(raw_sheet(spark, data_dir), column, op, value)


def sheet_projection(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("city", "product")) -> DataFrame:
    """The chosen raw columns of every distinct raw row, in the order given."""
    return relational.project(raw_sheet(spark, data_dir), columns)


def sheet_distinct_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of distinct raw (city, product) pairs."""
    return raw_sheet(spark, data_dir).select("city", "product").distinct()


def group_aggregate(raw: DataFrame, key: str = "city", value: str = "price", func: str = "sum") -> DataFrame:
    """Group a typed raw sheet by ``key`` and apply count/min/max/avg/sum to ``value``."""
    return relational.group_aggregate(typed_sheet(raw), key, value, func)


def sheet_group_aggregate(spark: SparkSession, data_dir: str, key: str = "city", value: str = "price",
                          func: str = "sum") -> DataFrame:
    """Group the typed sheet by ``key`` and apply count/min/max/avg/sum to ``value``."""
    return group_aggregate(raw_sheet(spark, data_dir), key, value, func)


def sheet_group_aggregate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, least, greatest, average and total of every column, grouped by each column in turn.

    One pass: each row is counted under its seven keys, and map-side partial
    aggregates keep a frequent key from piling up.
    """
    typed = typed_sheet(raw_sheet(spark, data_dir))
    keys = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("key")) for c in SHEET_COLUMNS])
    measures = [F.count(F.lit(1)).alias("n_rows")]
    for c in SHEET_COLUMNS:
        average = total = F.lit(None)
        if SHEET_RULES.get(c) in ("int", "money"):
            average = relational.exact_average(F.col(c), 4 if SHEET_RULES[c] == "money" else 0)
            total = F.round(F.sum(F.col(c).cast("decimal(38,4)" if SHEET_RULES[c] == "money" else "decimal(38,0)")), 2)
        measures.append(F.struct(
            F.lit(c).alias("value_column"),
            F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value"),
            average.cast("decimal(38,2)").alias("avg_value"), total.cast("decimal(38,2)").alias("sum_value"),
        ).alias(f"of_{c}"))
    grouped = typed.select("*", F.inline(keys)).groupBy("key_column", "key").agg(*measures)
    rows = grouped.select("key_column", "key", "n_rows", F.inline(F.array(*[F.col(f"of_{c}") for c in SHEET_COLUMNS])))
    return rows.select("key_column", "key", "value_column", "n_rows", "min_value", "max_value", "avg_value", "sum_value")


def sheet_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue of the sheet per country recorded for the customer (null: none recorded).

    Rows are added up per customer first, so a customer with many orders joins as one row.
    """
    typed = typed_sheet(raw_sheet(spark, data_dir))
    per_customer = typed.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("qty").cast("decimal(20,0)") * F.col("price")).alias("revenue"))
    countries = shop_customers_parse(spark, data_dir).select("customer_id", "country").distinct()
    joined = per_customer.join(countries, F.col("customer") == F.col("customer_id"), "left")
    return joined.groupBy("country").agg(
        F.sum("n_rows").alias("n_rows"), F.round(F.sum("revenue"), 2).cast("decimal(38,2)").alias("revenue"))


def sheet_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: rows, least/greatest/average/total unit price and revenue (qty x price)."""
    typed = typed_sheet(raw_sheet(spark, data_dir))
    price = F.col("price")
    revenue = F.when(F.col("qty").isNotNull() & price.isNotNull(), F.col("qty").cast("decimal(20,0)") * price)
    return typed.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.round(F.sum(price) / F.count(price), 2).cast("decimal(38,2)").alias("avg_price"),
        F.round(F.sum(price), 2).cast("decimal(38,2)").alias("sum_price"),
        F.round(F.sum(revenue), 2).cast("decimal(38,2)").alias("revenue"),
    )


def approx_price_median_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median typed price per city (cities with at least one price)."""
    typed = typed_sheet(raw_sheet(spark, data_dir)).where(F.col("price").isNotNull())
    return sketch.approx_median(typed, "city", "price", "median_price")


# SQL (DuckDB) stating the results over the ``order_sheet`` table.
_TYPED_SHEET_SQL = r"""
WITH typed_all AS (
  SELECT
    id AS r_id, customer AS r_customer, qty AS r_qty, price AS r_price, order_date AS r_order_date,
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(trim(customer), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer) AS BIGINT) END AS customer,
    city, product,
    CASE WHEN regexp_full_match(trim(qty), '[+-]?[0-9]+') THEN TRY_CAST(trim(qty) AS BIGINT) END AS qty,
    CASE WHEN regexp_full_match(substr(price, 2), '[0-9]+(\.[0-9]{0,4})?')
         THEN TRY_CAST(substr(price, 2) AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(order_date AS DATE) END AS order_date
  FROM order_sheet
),
typed AS (SELECT id, customer, city, product, qty, price, order_date FROM typed_all)"""
SHEET_CLEAN_NUMBERS_SQL = _TYPED_SHEET_SQL + "\nSELECT * FROM typed"
SHEET_SELECTION_SQL = _TYPED_SHEET_SQL + "\nSELECT DISTINCT * FROM typed WHERE qty > 10"
SHEET_PROJECTION_SQL = "SELECT city, product FROM (SELECT DISTINCT * FROM order_sheet)"
SHEET_DISTINCT_PROJECTION_SQL = "SELECT DISTINCT city, product FROM order_sheet"
SHEET_GROUP_AGGREGATE_SQL = _TYPED_SHEET_SQL + """
SELECT city, round(sum(price), 2)::DECIMAL(38,2) AS result FROM typed GROUP BY city"""
# The average is rounded half up with integer arithmetic on units of 1e-4.
SHEET_CITY_SUMMARY_SQL = _TYPED_SHEET_SQL + """
SELECT city, count(*) AS n_rows, min(price) AS min_price, max(price) AS max_price,
  CASE WHEN count(price) > 0 THEN
    (((2 * (sum(price) * 10000)::HUGEINT + 100 * count(price)) // (200 * count(price))) * 0.01)
  END::DECIMAL(38,2) AS avg_price,
  round(sum(price), 2)::DECIMAL(38,2) AS sum_price,
  round(sum(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty * price END), 2)::DECIMAL(38,2) AS revenue
FROM typed GROUP BY city"""
SHEET_BAD_ROWS_SQL = _TYPED_SHEET_SQL + """
SELECT * FROM (
  SELECT r_id AS id, r_customer AS customer, city, product, r_qty AS qty, r_price AS price,
    r_order_date AS order_date,
    list_filter([
      CASE WHEN r_id IS NOT NULL AND id IS NULL THEN 'id' END,
      CASE WHEN r_customer IS NOT NULL AND customer IS NULL THEN 'customer' END,
      CASE WHEN r_qty IS NOT NULL AND qty IS NULL THEN 'qty' END,
      CASE WHEN r_price IS NOT NULL AND price IS NULL THEN 'price' END,
      CASE WHEN r_order_date IS NOT NULL AND order_date IS NULL THEN 'order_date' END], lambda x: x IS NOT NULL) AS failed
  FROM typed_all
) WHERE len(failed) > 0"""
SHEET_REVENUE_BY_COUNTRY_SQL = f"""
WITH sheet AS ({SHEET_CLEAN_NUMBERS_SQL}),
countries AS (SELECT DISTINCT customer_id, country FROM ({SHOP_CUSTOMERS_PARSE_SQL}))
SELECT country, count(*) AS n_rows, round(sum(qty * price), 2)::DECIMAL(38,2) AS revenue
FROM sheet LEFT JOIN countries ON customer = customer_id GROUP BY country"""
_KEYS_SQL = ", ".join(f"{{'c': '{c}', 'k': {c}::VARCHAR}}" for c in SHEET_COLUMNS)


def _column_summary_sql(column: str) -> str:
    """The rows of one value column; averages are rounded with integer arithmetic."""
    average = total = "NULL"
    if SHEET_RULES.get(column) in ("int", "money"):
        unit = 10000 if SHEET_RULES[column] == "money" else 1
        units = f"(sum({column}) * {unit})::HUGEINT"
        parts = f"(count({column}) * {unit})"
        average = f"CASE WHEN count({column}) > 0 THEN sign({units}) * ((abs({units}) * 200 + {parts}) // (2 * {parts})) * 0.01 END"
        total = f"round(sum({column}), 2)"
    return f"""
SELECT k.c AS key_column, k.k AS key, '{column}' AS value_column, count(*) AS n_rows,
  min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
  ({average})::DECIMAL(38,2) AS avg_value, ({total})::DECIMAL(38,2) AS sum_value
FROM keyed GROUP BY k.c, k.k"""


SHEET_GROUP_AGGREGATE_ALL_SQL = (
    f"WITH keyed AS (SELECT *, unnest([{_KEYS_SQL}]) AS k FROM ({SHEET_CLEAN_NUMBERS_SQL}))"
    + " UNION ALL ".join(map(_column_summary_sql, SHEET_COLUMNS)))
