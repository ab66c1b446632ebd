"""Access to the shop database's tables: snapshots, export, change records, capture list.

``ShopData`` reads each table from a folder of Parquet tables (``<folder>/<name>.parquet``)
and derives decoded change events and replicas from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import applied, decode_changes
from tidemark.operators.merge import build_replica, live_rows, replica_view
from tidemark.sources.changelog import distinct_records, for_topics, read_change_log
from tidemark.sources.snapshots import conform
from tidemark.tables import ORDER_DETAILS, ORDERS, PRODUCTS, TableSpec

# Snapshot table of each replicated table.
SNAPSHOT_TABLES = {
    "products": "catalog_products",
    "orders": "shop_orders",
    "order_details": "order_lines",
}
EXPORT_TABLE = "order_exports"
CHANGE_LOG_TABLE = "change_log"
CAPTURED_TABLES = "captured_tables"

REPLICATED = (PRODUCTS, ORDERS, ORDER_DETAILS)


class ShopData:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    # raw tables ----------------------------------------------------------------
    def snapshot(self, spec: TableSpec) -> DataFrame:
        return conform(self.table(SNAPSHOT_TABLES[spec.name]), spec)

    def order_exports(self) -> DataFrame:
        return self.table(EXPORT_TABLE)

    def change_log(self) -> DataFrame:
        return read_change_log(self.spark, self.path(CHANGE_LOG_TABLE))

    def captured_tables(self) -> DataFrame:
        return self.table(CAPTURED_TABLES)

    # decoded changes ---------------------------------------------------------------
    def records(self, spec: TableSpec, distinct: bool = False) -> DataFrame:
        recs = for_topics(self.change_log(), [spec.topic])
        return distinct_records(recs) if distinct else recs

    def events(self, spec: TableSpec, distinct: bool = False, **kwargs) -> DataFrame:
        """Decoded change events of one table (applied and skipped)."""
        return decode_changes(self.records(spec, distinct), spec, **kwargs)

    def applied_events(self, spec: TableSpec, distinct: bool = False) -> DataFrame:
        return applied(self.events(spec, distinct))

    # replicas ------------------------------------------------------------------------
    def stored_replica(self, spec: TableSpec, until_ms: int | None = None) -> DataFrame:
        """Stored-form replica: snapshot plus applied events (up to ``until_ms`` if given).

        Repeated records need no dedup pass: the merge rule is idempotent.
        """
        events = self.applied_events(spec)
        if until_ms is not None:
            events = events.filter(F.col("ts_ms") <= F.lit(until_ms))
        return build_replica(self.snapshot(spec), events, spec)

    def replica(self, spec: TableSpec, until_ms: int | None = None) -> DataFrame:
        return replica_view(self.stored_replica(spec, until_ms), spec)

    def live(self, spec: TableSpec) -> DataFrame:
        return live_rows(self.replica(spec))
