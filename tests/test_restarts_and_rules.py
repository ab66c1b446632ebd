"""Restarts on one folder, records that share an offset, cut-off messages and column rules."""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import record, records_df, rows_of
from tidemark.functions.envelope import parse_envelope
from tidemark.operators.components import connected_components
from tidemark.plans import rules
from tidemark.streaming import jobs
from tidemark.tables import ORDERS

NOON = 1772366400000


def insert(order, **fields):
    return {"before": None, "after": {"order_id": order, **fields}, "op": "c", "ts_ms": NOON}


def write_log(spark, folder, records, mode="append"):
    records_df(spark, records).coalesce(1).write.mode(mode).parquet(f"{folder}/change_log.parquet")


def write_orders(spark, folder, rows):
    spark.createDataFrame(rows, ORDERS.schema).write.parquet(f"{folder}/shop_orders.parquet")


def test_second_run_on_one_folder_goes_on(spark, tmp_path):
    folder, root = str(tmp_path / "shop"), str(tmp_path / "replica")
    write_orders(spark, folder, [(1, "Ann", "x", "0123456789", None, "pending")])
    write_log(spark, folder, [record(ORDERS.topic, {"order_id": 2}, insert(2, status="shipped"), 10)])
    first = jobs.replicate_table(spark, folder, ORDERS, root).store.read()
    assert {r["order_id"] for r in first.collect()} == {1, 2}
    write_log(spark, folder, [record(ORDERS.topic, {"order_id": 3}, insert(3, status="pending"), 11)])
    second = jobs.replicate_table(spark, folder, ORDERS, root).store.read()
    assert {(r["order_id"], r["cdc_changed"]) for r in second.collect()} == {(1, None), (2, "inserted"), (3, "inserted")}


def test_undeclared_captured_table_is_an_error(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(
        [("t.invoices", "public", "invoices", "invoice_id")], "topic string, schema_name string, table_name string, key_column string"
    ).write.parquet(f"{folder}/captured_tables.parquet")
    with pytest.raises(ValueError, match="invoices"):
        jobs.multi_table_streams(spark, folder)


def test_inserts_that_share_an_offset_both_appear(spark, tmp_path):
    recs = [record(ORDERS.topic, {"order_id": i}, insert(i), 5, partition=i) for i in (1, 2)]
    write_log(spark, str(tmp_path), [*recs, recs[0]])
    assert sorted(r["order_id"] for r in rules.apply_defaults(spark, str(tmp_path)).collect()) == [1, 2]


def test_message_cut_anywhere_is_no_object(spark):
    whole = json.dumps({**insert(1, status="new"), "source": {"table": "orders", "txId": 4}})
    texts = [(whole[:n], False) for n in range(1, len(whole))] + [(whole, True), (whole.replace('"txId": 4', '"txId": "x"'), True)]
    # Text after the object, further objects and brackets too many are no object either.
    texts += [(whole + more, more.isspace()) for more in (" ", "\n", " trailing", whole, "," + whole, "}", "]", "}},{", "null", ",")]
    texts += [(t, False) for t in ("", "5", "null", '"x"', "[1]", f"[{whole}]")] + [("{}", True)]
    df = spark.createDataFrame(texts, "text string, expected boolean").withColumn("e", parse_envelope(F.col("text"), ORDERS))
    assert df.filter(df["e"].isNotNull() != F.col("expected")).select("text").collect() == []


def test_price_precision_is_checked_as_stored(spark, tmp_path):
    folder = str(tmp_path)
    spark.sql(
        "SELECT id AS product_id, 'Lamp' AS name, '' AS description, price, 1 AS stock_quantity FROM VALUES "
        "(1L, 1.234BD), (2L, 123456789.000BD), (3L, 99999999.990BD) AS t(id, price)"
    ).write.parquet(f"{folder}/catalog_products.parquet")
    write_orders(spark, folder, [])
    spark.createDataFrame(
        [], "order_detail_id long, order_id long, product_id long, unit_price decimal(12,2), quantity int, discount decimal(5,4)"
    ).write.parquet(f"{folder}/order_lines.parquet")
    assert rows_of(rules.check_columns(spark, folder)) == [("products", k, "price", "precision") for k in (1, 2)]


def test_components_of_a_long_path(spark):
    ids = [(i * 37) % 101 for i in range(101)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}
