"""tidemark: keep analytical replicas of transactional tables current from their change logs.

The library loads table snapshots, decodes insert, update and delete change records,
and merges them by key into replicas that keep deleted rows flagged. Every operator is
a DataFrame-to-DataFrame function shared by batch jobs and Structured Streaming.
"""

from tidemark.tables import ORDERS, ORDER_DETAILS, PRODUCTS, TABLES, TableSpec

__all__ = ["ORDERS", "ORDER_DETAILS", "PRODUCTS", "TABLES", "TableSpec"]
