"""Expected sales per product and day, for refilling stock in time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.shop import ShopData
from tidemark.tables import ORDER_DETAILS, ORDERS
from tidemark.workspace import stored

FORECAST_FROM = date(2026, 3, 22)
FORECAST_DAYS = 7
#: After so many days a sale counts half. The shop's total moves within weeks, a product's
#: share of it within months.
TOTAL_HALF_LIFE = 7.0
SHARE_HALF_LIFE = 56.0
#: Days of which the shop's totals are used.
HISTORY_DAYS = 365


def daily_outlook(totals: dict[int, float], first: date, days: int) -> list[tuple[date, float]]:
    """The shop's expected units on each coming day, from its total on each day before
    ``first`` (by age in days, from 1).

    The recent level is an exponentially weighted mean. Weekdays move it by half of what they
    differed by, because a weekday's mean rests on few days.
    """
    ages = range(1, max(totals, default=0) + 1)

    def mean(ages_, half_life: float) -> float:
        weights = {a: 0.5 ** (a / half_life) for a in ages_}
        return sum(w * totals.get(a, 0.0) for a, w in weights.items()) / sum(weights.values()) if weights else 0.0

    level = mean(ages, TOTAL_HALF_LIFE)
    by_weekday = [mean(ages[(-i - 1) % 7 :: 7], SHARE_HALF_LIFE) for i in range(7)]
    usual = sum(by_weekday) / 7
    factor = [(1 + m / usual) / 2 if usual and len(ages) >= 28 else 1.0 for m in by_weekday]
    return [(first + timedelta(days=i), level * factor[i % 7]) for i in range(days)]


def expected_units(sales: DataFrame, first: date, days: int = FORECAST_DAYS) -> DataFrame:
    """product_id, day, expected_units for each product in ``sales`` (product_id, day, units).

    A product gets its share of the shop's expected total. Sales on or after ``first``, and
    without a product or day, take no part. The driver receives one total per day of a year.
    """
    age = F.datediff(F.lit(first), "day")
    past = sales.filter(F.col("product_id").isNotNull() & (age > 0)).select("product_id", age.alias("age"), "units")
    recent = past.filter(F.col("age") <= HISTORY_DAYS).groupBy("age").agg(F.sum("units").cast("double").alias("units"))
    outlook = daily_outlook({r["age"]: r["units"] for r in recent.collect()}, first, days)
    weight = F.pow(F.lit(0.5), F.col("age") / SHARE_HALF_LIFE)
    products = past.groupBy("product_id").agg(F.sum(F.col("units") * weight).alias("weight"))
    whole = products.agg(F.sum("weight")).first()[0] or 1.0
    coming = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(total).alias("total")) for day, total in outlook])
    shares = products.select("product_id", (F.col("weight") / F.lit(whole)).alias("share"), F.inline(coming))
    return shares.select("product_id", "day", (F.col("share") * F.col("total")).alias("expected_units"))


def units_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per product and order day, over live lines of live orders."""
    shop = ShopData(spark, source_dir)
    orders = shop.live(ORDERS).select("order_id", F.to_date("order_date").alias("day"))
    lines = shop.live(ORDER_DETAILS).select("order_id", "product_id", "quantity")
    return lines.join(orders, "order_id").groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units that each product is expected to sell on each day of the coming week."""
    return expected_units(stored(units_per_day(spark, source_dir), "units-per-day"), FORECAST_FROM)
