"""Table rules the source database enforces row by row, run here over whole tables:
column constraints, primary and foreign keys, cascading and restricted deletes, column
defaults and serial keys. Checks return the offending rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (
    decode_payload,
    json_object,
    epoch_micros_to_timestamp,
    epoch_millis,
    with_parsed,
)
from tidemark.operators.keys import assign_serial_keys as serial_keys
from tidemark.plans.replica_sql import events_cte
from tidemark.plans.shop import REPLICATED, SNAPSHOT_TABLES, ShopData
from tidemark.tables import ORDERS, PRODUCTS, RECORD_ID, TableSpec

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def column_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Every (key, column, rule) broken by a row, in one scan of the table."""
    checks = []
    for c in spec.not_null:
        checks.append((c, "not_null", F.col(c).isNull()))
    for c, limit in spec.text_limits:
        checks.append((c, "too_long", F.length(F.col(c)) > limit))
    for c in spec.smallint_columns:
        checks.append((c, "out_of_range", (F.col(c) < SMALLINT_MIN) | (F.col(c) > SMALLINT_MAX)))
    for c, precision, scale in spec.numeric_limits:
        whole = F.lit(10).cast("decimal(38,0)") ** (precision - scale)
        wrong_scale = F.round(c, scale) != F.col(c)
        checks.append((c, "precision", (F.abs(F.col(c)) >= whole) | wrong_scale))
    broken = F.array(
        *[F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for c, rule, cond in checks]
    )
    exploded = rows.select(
        F.col(spec.key).alias("key_value"), F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("_v")
    )
    return exploded.select(
        F.lit(spec.name).alias("table_name"), "key_value", F.col("_v.column_name"), F.col("_v.rule")
    )


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot rows checked against the source table's column rules."""
    shop = ShopData(spark, source_dir)
    # As stored: conforming first would round away what the precision rule looks for.
    frames = [column_violations(shop.table(SNAPSHOT_TABLES[spec.name]), spec) for spec in REPLICATED]
    return reduce(lambda a, b: a.unionByName(b), frames)


CHECK_COLUMNS_SQL = """WITH v AS (
  SELECT 'products' AS table_name, product_id AS key_value, 'name' AS column_name, 'not_null' AS rule FROM catalog_products WHERE name IS NULL
  UNION ALL SELECT 'products', product_id, 'name', 'too_long' FROM catalog_products WHERE length(name) > 100
  UNION ALL SELECT 'products', product_id, 'price', 'not_null' FROM catalog_products WHERE price IS NULL
  UNION ALL SELECT 'products', product_id, 'price', 'precision' FROM catalog_products WHERE abs(price) >= 100000000
  UNION ALL SELECT 'products', product_id, 'stock_quantity', 'not_null' FROM catalog_products WHERE stock_quantity IS NULL
  UNION ALL SELECT 'orders', order_id, 'customer_name', 'not_null' FROM shop_orders WHERE customer_name IS NULL
  UNION ALL SELECT 'orders', order_id, 'customer_name', 'too_long' FROM shop_orders WHERE length(customer_name) > 100
  UNION ALL SELECT 'orders', order_id, 'address', 'not_null' FROM shop_orders WHERE address IS NULL
  UNION ALL SELECT 'orders', order_id, 'address', 'too_long' FROM shop_orders WHERE length(address) > 100
  UNION ALL SELECT 'orders', order_id, 'phone', 'not_null' FROM shop_orders WHERE phone IS NULL
  UNION ALL SELECT 'orders', order_id, 'phone', 'too_long' FROM shop_orders WHERE length(phone) > 10
  UNION ALL SELECT 'orders', order_id, 'status', 'too_long' FROM shop_orders WHERE length(status) > 50
  UNION ALL SELECT 'order_details', order_detail_id, 'order_id', 'not_null' FROM order_lines WHERE order_id IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'product_id', 'not_null' FROM order_lines WHERE product_id IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'unit_price', 'not_null' FROM order_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'quantity', 'not_null' FROM order_lines WHERE quantity IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'quantity', 'out_of_range' FROM order_lines WHERE quantity < -32768 OR quantity > 32767
  UNION ALL SELECT 'order_details', order_detail_id, 'discount', 'not_null' FROM order_lines WHERE discount IS NULL)
SELECT * FROM v"""


def key_violations(rows: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null or repeated key values with their row counts (partial counts before the shuffle)."""
    counts = rows.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.filter(F.col("key_value").isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), "key_value", "rows")


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated primary keys in the snapshot and export tables."""
    shop = ShopData(spark, source_dir)
    frames = [key_violations(shop.table(SNAPSHOT_TABLES[s.name]), s.key, SNAPSHOT_TABLES[s.name]) for s in REPLICATED]
    frames.append(key_violations(shop.order_exports(), ORDERS.key, "order_exports"))
    return reduce(lambda a, b: a.unionByName(b), frames)


CHECK_PRIMARY_KEY_SQL = """SELECT 'catalog_products' AS table_name, product_id AS key_value, count(*) AS rows FROM catalog_products GROUP BY 2 HAVING count(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'shop_orders', order_id, count(*) FROM shop_orders GROUP BY 2 HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'order_lines', order_detail_id, count(*) FROM order_lines GROUP BY 2 HAVING count(*) > 1 OR order_detail_id IS NULL
UNION ALL SELECT 'order_exports', order_id, count(*) FROM order_exports GROUP BY 2 HAVING count(*) > 1 OR order_id IS NULL"""


def foreign_key_violations(child: DataFrame, child_key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose ``column`` has no parent row (an anti join on the key)."""
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    orphans = child.join(parents, column, "left_anti")
    return orphans.select(child_key, F.lit(column).alias("column_name"), F.col(column).alias("missing_value"))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order or product is missing from the snapshots."""
    shop = ShopData(spark, source_dir)
    lines = shop.table("order_lines").select("order_detail_id", "order_id", "product_id")
    a = foreign_key_violations(lines, "order_detail_id", "order_id", shop.table("shop_orders"), "order_id")
    b = foreign_key_violations(lines, "order_detail_id", "product_id", shop.table("catalog_products"), "product_id")
    return a.unionByName(b)


CHECK_FOREIGN_KEYS_SQL = """SELECT order_detail_id, 'order_id' AS column_name, order_id AS missing_value FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT order_detail_id, 'product_id', product_id FROM order_lines
WHERE product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)"""


def _deletes(shop: ShopData, spec: TableSpec) -> DataFrame:
    ev = shop.events(spec).filter(F.col("reason").isNull() & (F.col("op") == "d"))
    return ev.select(spec.key, "offset", "ts_ms")


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line deletes implied by order deletes, timed by the order's last delete."""
    shop = ShopData(spark, source_dir)
    last = _deletes(shop, ORDERS).groupBy("order_id").agg(F.max_by("ts_ms", "offset").alias("_ts"))
    lines = shop.table("order_lines").select("order_detail_id", "order_id")
    return lines.join(last, "order_id").select(
        "order_detail_id", "order_id", F.timestamp_millis("_ts").alias("cdc_time")
    )


CASCADE_DELETE_SQL = f"""WITH {events_cte(ORDERS)},
d AS (SELECT order_id, arg_max(ts_ms, "offset") AS ts FROM orders_applied WHERE op = 'd' GROUP BY order_id)
SELECT l.order_detail_id, l.order_id, epoch_ms(d.ts) AS cdc_time FROM order_lines l JOIN d ON l.order_id = d.order_id"""


def restrict_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product deletes split into allowed and blocked by referencing order lines."""
    shop = ShopData(spark, source_dir)
    requested = _deletes(shop, PRODUCTS).select("product_id").distinct()
    refs = shop.table("order_lines").groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    joined = requested.join(refs, "product_id", "left")
    lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id", F.when(lines > 0, "blocked").otherwise("allowed").alias("outcome"), lines.alias("lines")
    )


RESTRICT_DELETE_SQL = f"""WITH {events_cte(PRODUCTS)},
d AS (SELECT DISTINCT product_id FROM products_applied WHERE op = 'd'),
r AS (SELECT product_id, count(*) AS n FROM order_lines GROUP BY product_id)
SELECT d.product_id, CASE WHEN coalesce(r.n, 0) > 0 THEN 'blocked' ELSE 'allowed' END AS outcome,
       coalesce(r.n, 0) AS lines
FROM d LEFT JOIN r ON d.product_id = r.product_id"""

# Inserted orders: the after image as a map, so an absent field differs from a JSON null.
_INSERT_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
        T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    ]
)


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted orders with omitted status and order_date filled by the table defaults."""
    shop = ShopData(spark, source_dir)
    recs = shop.records(ORDERS).select(*RECORD_ID, "value")
    parsed = with_parsed(recs, json_object(decode_payload(F.col("value")), _INSERT_SCHEMA), "_e")
    after = F.col("_e.after")
    inserts = parsed.filter((F.col("_e.op") == "c") & after[ORDERS.key].isNotNull())
    ts_ms = epoch_millis(F.col("_e.ts_ms"))
    # The insert time as UTC wall time without zone.
    insert_time = F.timestamp_add("MILLISECOND", ts_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    status = F.when(F.map_contains_key(after, F.lit("status")), after["status"]).otherwise(F.lit("pending"))
    order_date = F.when(
        F.map_contains_key(after, F.lit("order_date")),
        epoch_micros_to_timestamp(after["order_date"].try_cast("long")),
    ).otherwise(insert_time)
    out = inserts.select(
        *RECORD_ID,
        after[ORDERS.key].try_cast("long").alias("order_id"),
        status.alias("status"),
        order_date.alias("order_date"),
    )
    return out.dropDuplicates(RECORD_ID).select("order_id", "offset", "status", "order_date")


APPLY_DEFAULTS_SQL = """WITH r AS (
  SELECT DISTINCT "partition", "offset", CAST(decode(value) AS VARCHAR) AS j FROM change_log
  WHERE topic = 'ecommerce.public.orders' AND value IS NOT NULL),
o AS (SELECT * FROM r WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND json_extract_string(j, '$.op') = 'c' AND json_extract_string(j, '$.after.order_id') IS NOT NULL)
SELECT CAST(json_extract_string(j, '$.after.order_id') AS BIGINT) AS order_id, "offset",
       CASE WHEN json_exists(j, '$.after.status') THEN json_extract_string(j, '$.after.status') ELSE 'pending' END AS status,
       CASE WHEN json_exists(j, '$.after.order_date') THEN make_timestamp(TRY_CAST(json_extract_string(j, '$.after.order_date') AS BIGINT))
            ELSE make_timestamp(TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) * 1000) END AS order_date
FROM o"""


def assign_serial_keys(spark: SparkSession, source_dir: str, start: int = 1000) -> DataFrame:
    """Customer keys for distinct (customer_name, phone) pairs, in first-order order."""
    orders = ShopData(spark, source_dir).table("shop_orders")
    pairs = orders.groupBy("customer_name", "phone").agg(F.min("order_id").alias("first_order_id"))
    keyed = serial_keys(pairs, [F.col("first_order_id").asc()], start, "customer_key")
    return keyed.select("customer_name", "phone", "first_order_id", "customer_key")


ASSIGN_SERIAL_KEYS_SQL = """WITH p AS (SELECT customer_name, phone, min(order_id) AS first_order_id FROM shop_orders GROUP BY ALL)
SELECT customer_name, phone, first_order_id, 1000 + row_number() OVER (ORDER BY first_order_id) AS customer_key FROM p"""
