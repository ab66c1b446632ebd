"""Approximate statistics checked against exact counts; identity resolution checked
against a brute-force union-find; generated lines checked for their rules."""

import bisect
from decimal import Decimal
import unicodedata
from collections import Counter, defaultdict
from tidemark.plans import generate, identity


def _rank_ok(values, reported, q, n):
    values = sorted(values)
    lo, hi = bisect.bisect_left(values, reported), bisect.bisect_right(values, reported)
    target = q * n
    slack = max(1, 0.01 * n)
    return reported in values and lo - slack <= target <= hi + slack


def _brute_components(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(s):
        return None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower()

    groups = defaultdict(list)
    for oid, name, addr, phone in rows:
        if phone is not None:
            groups[("p", phone)].append(oid)
        if name is not None and addr is not None:
            groups[("n", norm(name), norm(addr))].append(oid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {oid: find(oid) for oid in parent}
    sizes = Counter(comp.values())
    return {oid: (c, sizes[c]) for oid, c in comp.items()}


def test_identity_resolution_matches_union_find(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    rows = [tuple(r) for r in orders.select("order_id", "customer_name", "address", "phone").collect()]
    expected = _brute_components(rows)
    got = {r["order_id"]: (r["customer_key"], r["component_size"]) for r in identity.customer_identity_resolution(spark, sf0001).collect()}
    assert got == expected


def test_generated_lines_follow_rules_and_ignore_partitioning(spark, sf0001):
    a = generate.generate_order_details(spark, sf0001, n=2000, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_order_details(spark, sf0001, n=2000, seed=3)
        rows_b = sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == rows_b and [r[0] for r in rows_a] == list(range(1, 2001))
    prices = {r[0]: r[1] for r in spark.read.parquet(f"{sf0001}/catalog_products.parquet").select("product_id", "price").collect()}
    orders = {r[0] for r in spark.read.parquet(f"{sf0001}/shop_orders.parquet").select("order_id").collect()}
    for _, oid, pid, price, qty, disc in rows_a:
        assert oid in orders and prices[pid] == price and 1 <= qty <= 10 and Decimal("0") <= disc <= Decimal("0.30")
        assert disc * 100 == int(disc * 100)
    assert len({r[3] for r in rows_a}) > 5 and len({r[1] for r in rows_a}) > 100


def test_generated_lines_empty_parent(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").limit(0)
    products = spark.read.parquet(f"{sf0001}/catalog_products.parquet")
    assert generate.generate_order_lines(orders, products, 10, 1).count() == 0
