"""Customer identity resolution: orders that share a phone, or a normalised name and
address, belong to one customer, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalise_text
from tidemark.operators.components import connected_components, star_edges
from tidemark.plans.shop import ShopData


def resolve_customers(orders: DataFrame) -> DataFrame:
    """Per order: customer_key (smallest order_id of its component) and component_size."""
    phone_edges = star_edges(orders, "order_id", [F.col("phone")])
    name_edges = star_edges(
        orders, "order_id", [normalise_text(F.col("customer_name")), normalise_text(F.col("address"))]
    )
    nodes = orders.select(F.col("order_id").alias("id"))
    labels = connected_components(nodes, phone_edges.unionByName(name_edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("order_id"), F.col("component").alias("customer_key"), "component_size"
    )


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer components over the orders snapshot."""
    return resolve_customers(ShopData(spark, source_dir).table("shop_orders"))
