"""Declared tables: one description per replicated source table.

A single description (schema, key, topic, encodings) serves the snapshot path and the
change-stream path, so both read the same types.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Topic names follow <server prefix>.<schema>.<table>.
TOPIC_PREFIX = "ecommerce"
SOURCE_SCHEMA = "public"


def topic_for(table: str, prefix: str = TOPIC_PREFIX, schema: str = SOURCE_SCHEMA) -> str:
    return f"{prefix}.{schema}.{table}"


@dataclass(frozen=True)
class TableSpec:
    """A keyed source table.

    ``schema`` holds our types. ``micros_columns`` are timestamps that row images carry as
    epoch microseconds. ``text_limits`` and the other rule fields describe the source
    table's column constraints. ``others`` names a variant column for fields that row images
    have beyond the declared ones (see :meth:`with_others`).
    """

    name: str
    key: str
    schema: T.StructType
    micros_columns: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    text_limits: tuple[tuple[str, int], ...] = ()
    smallint_columns: tuple[str, ...] = ()
    numeric_limits: tuple[tuple[str, int, int], ...] = ()
    defaults: tuple[tuple[str, str], ...] = field(default=())
    others: str | None = None

    @property
    def topic(self) -> str:
        return topic_for(self.name)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def declared(self) -> list[str]:
        """Columns that the source table declares."""
        return [c for c in self.columns if c != self.others]

    def with_others(self, name: str = "other_fields") -> TableSpec:
        """This table with one more column, which keeps all undeclared fields."""
        return replace(self, schema=T.StructType([*self.schema.fields, T.StructField(name, T.VariantType())]), others=name)

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    def image_schema(self) -> T.StructType:
        """Schema of a row image as it appears in a change record's JSON."""
        fields = []
        for f in self.schema.fields:
            if f.name == self.others:
                continue
            dtype = T.LongType() if f.name in self.micros_columns else f.dataType
            fields.append(T.StructField(f.name, dtype, True))
        return T.StructType(fields)

    def key_schema(self) -> T.StructType:
        return T.StructType([T.StructField(self.key, T.LongType(), True)])


PRODUCTS = TableSpec(
    name="products",
    key="product_id",
    schema=T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("price", T.DecimalType(10, 2)),
            T.StructField("stock_quantity", T.IntegerType()),
        ]
    ),
    not_null=("name", "price", "stock_quantity"),
    text_limits=(("name", 100),),
    numeric_limits=(("price", 10, 2),),
)

ORDERS = TableSpec(
    name="orders",
    key="order_id",
    schema=T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("phone", T.StringType()),
            T.StructField("order_date", T.TimestampNTZType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    micros_columns=("order_date",),
    not_null=("customer_name", "address", "phone"),
    text_limits=(("customer_name", 100), ("address", 100), ("phone", 10), ("status", 50)),
    # Source defaults: status 'pending'; order_date the time of the insert.
    defaults=(("status", "pending"), ("order_date", "now")),
)

ORDER_DETAILS = TableSpec(
    name="order_details",
    key="order_detail_id",
    schema=T.StructType(
        [
            T.StructField("order_detail_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("unit_price", T.DecimalType(12, 2)),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("discount", T.DecimalType(5, 4)),
        ]
    ),
    not_null=("order_id", "product_id", "unit_price", "quantity", "discount"),
    smallint_columns=("quantity",),
)

TABLES: dict[str, TableSpec] = {t.name: t for t in (PRODUCTS, ORDERS, ORDER_DETAILS)}
TABLES_BY_TOPIC: dict[str, TableSpec] = {t.topic: t for t in TABLES.values()}

# The raw change-record shape, as a Kafka source delivers it.
CHANGE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]
