"""Seeded, distributed generation of test rows.

Pseudo-random choices are integer hashes of (seed, row id, purpose), so a row does not
depend on how the work is split. Order lines pick parents by equi-joining the hash modulo
the parent count against parents numbered 0..N-1 (serial keys), which needs no cross
join and no driver-side list of parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keys import assign_serial_keys
from tidemark.plans.shop import ShopData
from tidemark.tables import ORDERS, PRODUCTS


def pick(seed: int, row_id: Column, purpose: int, modulus: Column | int) -> Column:
    """A pseudo-random integer in [0, modulus) for one row and purpose."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(purpose))
    return F.pmod(h, F.lit(modulus) if isinstance(modulus, int) else modulus)


def _numbered(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    numbered = assign_serial_keys(df.select(key), [F.col(key).asc()], -1, "_idx")
    return numbered, numbered.count()


def generate_order_lines(orders: DataFrame, products: DataFrame, n: int, seed: int) -> DataFrame:
    """n order lines drawing orders and products with replacement, copying the price."""
    spark = orders.sparkSession
    o, n_orders = _numbered(orders, "order_id")
    p_num, n_products = _numbered(products, "product_id")
    if n_orders == 0 or n_products == 0:
        return spark.createDataFrame(
            [],
            "order_detail_id bigint, order_id bigint, product_id bigint, unit_price decimal(12,2), "
            "quantity int, discount decimal(5,4)",
        )
    p = p_num.join(products.select("product_id", "price"), "product_id")
    rows = spark.range(1, n + 1).select(
        F.col("id").alias("order_detail_id"),
        pick(seed, F.col("id"), 1, n_orders).alias("_o"),
        pick(seed, F.col("id"), 2, n_products).alias("_p"),
        (pick(seed, F.col("id"), 3, 10) + 1).cast("int").alias("quantity"),
        (pick(seed, F.col("id"), 4, 31).cast("decimal(5,0)") / F.lit(100)).cast("decimal(5,4)").alias("discount"),
    )
    with_order = rows.join(o.select(F.col("_idx").alias("_o"), "order_id"), "_o")
    with_product = with_order.join(p.select(F.col("_idx").alias("_p"), "product_id", "price"), "_p")
    return with_product.select(
        "order_detail_id",
        "order_id",
        "product_id",
        F.col("price").cast("decimal(12,2)").alias("unit_price"),
        "quantity",
        "discount",
    )


def generate_order_details(spark: SparkSession, source_dir: str, n: int = 100_000, seed: int = 7) -> DataFrame:
    """Test order lines over the orders and products snapshots."""
    shop = ShopData(spark, source_dir)
    return generate_order_lines(shop.snapshot(ORDERS), shop.snapshot(PRODUCTS), n, seed)
