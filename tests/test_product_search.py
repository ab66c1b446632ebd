"""The word index over products. All products are made up."""

from tests.helpers import duck, record, rows_of, sql_rows
from tests.test_restarts_and_rules import NOON
from tidemark.streaming.search import PRODUCT_SEARCH_INDEX_SQL, product_search_index
from tidemark.tables import PRODUCTS


def test_result_equals_reference_sql(spark, sf001):
    assert rows_of(product_search_index(spark, sf001)) == sql_rows(duck(sf001), PRODUCT_SEARCH_INDEX_SQL)


def saved(product, name, description, offset, op="u"):
    image = {"product_id": product, "name": name, "description": description, "price": 1, "stock_quantity": offset}
    envelope = {"before": {"product_id": product}, "after": None if op == "d" else image, "op": op, "ts_ms": NOON}
    return record(PRODUCTS.topic, None, envelope, offset)
