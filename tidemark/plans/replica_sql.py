"""Reference SQL (DuckDB dialect) for the replica rule, used to test the Spark plans.

Each constant is a list of common table expressions over the raw tables (``change_log``
and the snapshots) that later queries extend. The SQL states the rule directly with
``row_number`` windows; the Spark plans compute the same result with a partial and
final aggregate instead.
"""

from __future__ import annotations

from tidemark.tables import ORDER_DETAILS, ORDERS, PRODUCTS, TableSpec

SNAPSHOTS = {"products": "catalog_products", "orders": "shop_orders", "order_details": "order_lines"}


def _image_expr(spec: TableSpec, name: str) -> str:
    dtype = spec.schema[name].dataType.simpleString()
    raw = f"json_extract_string(j, '$.after.{name}')"
    if name in spec.micros_columns:
        return f"make_timestamp(TRY_CAST({raw} AS BIGINT))"
    sql_type = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR"}.get(dtype, dtype.upper())
    return f"TRY_CAST({raw} AS {sql_type})"


def events_cte(spec: TableSpec) -> str:
    """``<t>_ev``: every distinct record of the table's topic, decoded; ``<t>_applied``."""
    t = spec.name
    img = ",\n       ".join(
        f"CASE WHEN op IN ('c','u') THEN {_image_expr(spec, c)} END AS {c}" for c in spec.data_columns
    )
    return f"""{t}_rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM change_log
  WHERE topic = '{spec.topic}'),
{t}_txt AS (
  SELECT "partition", "offset", "timestamp", value, CAST(decode(value) AS VARCHAR) AS j FROM {t}_rec),
{t}_obj AS (
  SELECT *, json_extract_string(j, '$.op') AS op FROM {t}_txt
  WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'),
{t}_ev AS (
  SELECT "partition", "offset", "timestamp", op, j,
       CASE WHEN op IN ('c','u') THEN TRY_CAST(json_extract_string(j, '$.after.{spec.key}') AS BIGINT)
            WHEN op = 'd' THEN TRY_CAST(json_extract_string(j, '$.before.{spec.key}') AS BIGINT) END AS {spec.key},
       {img},
       TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) AS ts_ms
  FROM {t}_obj),
{t}_applied AS (
  SELECT * FROM {t}_ev WHERE op IN ('c','u','d') AND {spec.key} IS NOT NULL)"""


def replica_cte(spec: TableSpec, until_ms: int | str | None = None, with_snapshot: bool = True) -> str:
    """``<t>_replica``: one row per key with data, cdc_changed, cdc_time, cdc_seq and
    cdc_image_seq, from the snapshot (unless left out) and the applied events."""
    t = spec.name
    cols = ", ".join(spec.columns)
    data = ", ".join(f"i.{c}" for c in spec.columns)
    until = "" if until_ms is None else f" WHERE ts_ms <= {until_ms}"
    snapshot = (
        f"""SELECT {cols}, CAST(-1 AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS op, CAST(NULL AS BIGINT) AS ts_ms
  FROM {SNAPSHOTS[t]}
  UNION ALL
  """
        if with_snapshot
        else ""
    )
    return f"""{events_cte(spec)},
{t}_hist AS (
  {snapshot}SELECT {cols}, "offset" AS seq, op, ts_ms FROM {t}_applied{until}),
{t}_img AS (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY seq DESC) AS rn
  FROM {t}_hist WHERE op IS DISTINCT FROM 'd'),
{t}_mark AS (
  SELECT {spec.key}, op, ts_ms, seq, row_number() OVER (PARTITION BY {spec.key} ORDER BY seq DESC) AS rn
  FROM {t}_hist),
{t}_replica AS (
  SELECT {data},
         CASE m.op WHEN 'c' THEN 'inserted' WHEN 'u' THEN 'updated' WHEN 'd' THEN 'deleted' END AS cdc_changed,
         CASE WHEN m.op IS NOT NULL THEN epoch_ms(m.ts_ms) END AS cdc_time,
         m.seq AS cdc_seq, i.seq AS cdc_image_seq
  FROM {t}_img i JOIN {t}_mark m ON i.{spec.key} = m.{spec.key} AND i.rn = 1 AND m.rn = 1),
{t}_live AS (
  SELECT * FROM {t}_replica WHERE cdc_changed IS DISTINCT FROM 'deleted')"""


PRODUCTS_REPLICA_CTE = replica_cte(PRODUCTS)
ORDERS_REPLICA_CTE = replica_cte(ORDERS)
ORDER_DETAILS_REPLICA_CTE = replica_cte(ORDER_DETAILS)
ALL_REPLICAS_CTE = ",\n".join([PRODUCTS_REPLICA_CTE, ORDERS_REPLICA_CTE, ORDER_DETAILS_REPLICA_CTE])

ORDERS_REPLICA_COLUMNS = (
    "order_id, customer_name, address, phone, order_date, status, cdc_changed, cdc_time"
)

# The orders replica as readers see it.
ORDERS_REPLICA_SQL = f"WITH {ORDERS_REPLICA_CTE}\nSELECT {ORDERS_REPLICA_COLUMNS} FROM orders_replica"
PRODUCTS_REPLICA_SQL = (
    f"WITH {PRODUCTS_REPLICA_CTE}\nSELECT product_id, name, description, price, stock_quantity, "
    "cdc_changed, cdc_time FROM products_replica"
)
ORDER_DETAILS_REPLICA_SQL = (
    f"WITH {ORDER_DETAILS_REPLICA_CTE}\nSELECT order_detail_id, order_id, product_id, unit_price, "
    "quantity, discount, cdc_changed, cdc_time FROM order_details_replica"
)
