"""Change-envelope functions: decode, parse, classify, label and time change records.

All work stays in built-in Spark expressions (one ``from_json`` per record), so it runs
inside whole-stage code generation and needs no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.tables import TableSpec

END_OF_MESSAGE = "end of message"

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("ts_ms", T.StringType()),
    ]
)


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def change_label(op: Column) -> Column:
    """c -> inserted, u -> updated, d -> deleted; anything else null."""
    expr = F.when(op == "c", "inserted").when(op == "u", "updated").when(op == "d", "deleted")
    return expr


def epoch_millis(ts_ms: Column) -> Column:
    """Epoch milliseconds from a number or numeric string; null if it is neither."""
    return ts_ms.try_cast("long")


def change_time(ts_ms: Column) -> Column:
    """Event time as an instant, keeping milliseconds."""
    return F.timestamp_millis(epoch_millis(ts_ms))


def epoch_micros_to_timestamp(micros: Column) -> Column:
    """Exact epoch microseconds to a timestamp without zone, in integer arithmetic."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def timestamp_to_epoch_micros(ts: Column) -> Column:
    """Inverse of :func:`epoch_micros_to_timestamp`; independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def envelope_schema(spec: TableSpec) -> T.StructType:
    """The change envelope of one table: row images, op, times and the source block.

    ``payload`` is a variant, which tells a field that holds null from one that is absent.
    """
    return T.StructType(
        [
            T.StructField("before", spec.key_schema()),
            T.StructField("after", spec.image_schema()),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.StringType()),
            T.StructField("payload", T.VariantType()),
        ]
    )


def json_object(text: Column, fields: T.StructType) -> Column:
    """The fields of a text that is exactly one JSON object, else null.

    A wrongly typed field is null and leaves the others as they are. The parser itself stops
    behind the first object of a text, so the text is parsed as a field of a larger object whose
    last field is only reached if nothing else is wrong.
    """
    whole = T.StructType([T.StructField("message", fields), T.StructField(END_OF_MESSAGE, T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"message":'), text, F.lit(f',"{END_OF_MESSAGE}":true}}')), whole)
    return F.get(F.transform(F.array(parsed), lambda w: F.when(w[END_OF_MESSAGE], w["message"])), F.lit(0))


def parse_envelope(value_text: Column, spec: TableSpec) -> Column:
    """The change envelope in a message's text; null if the text is no JSON object."""
    return json_object(value_text, envelope_schema(spec))


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add a parsed column that is computed once per row.

    The optimizer would otherwise copy the parse into every predicate that reads one of
    its fields when it pushes filters down. Generating the column (an ``explode`` of a
    one-element array) stops that: filters on generated fields stay above the generator.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def other_fields(value_text: Column, spec: TableSpec) -> Column:
    """The after image's fields that the table does not declare, as one variant object."""
    image = json_object(value_text, T.StructType([T.StructField("after", T.MapType(T.StringType(), T.VariantType()))]))["after"]
    return F.call_function("to_variant_object", F.map_filter(image, lambda name, _: ~name.isin(spec.declared)))


def image_columns(env: Column, spec: TableSpec) -> list[Column]:
    """The after image's declared fields as typed row columns."""
    cols = []
    for name in spec.declared:
        c = env["after"][name]
        if name in spec.micros_columns:
            c = epoch_micros_to_timestamp(c)
        cols.append(c.alias(name))
    return cols


def decode_changes(
    records: DataFrame,
    spec: TableSpec,
    *,
    snapshot_reads: bool = False,
    keep_value: bool = False,
    extra: tuple[str, ...] = (),
    source_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Decode raw change records of one table into flat change events.

    Output columns: partition, offset, op, reason (null when the record applies), the key,
    the row-image columns, ts_ms (epoch ms), cdc_changed, cdc_time, tx_id and
    source_table. With ``snapshot_reads`` an ``r`` record applies as an upsert that
    carries no change label. ``source_fields`` names further fields of the source block, such
    as ``lsn``, to add as columns.
    """
    env = F.col("_env")
    parsed = with_parsed(records, parse_envelope(decode_payload(F.col("value")), spec), "_env")
    upsert_ops = ["c", "u", "r"] if snapshot_reads else ["c", "u"]
    key_value = F.when(env["op"].isin(*upsert_ops), env["after"][spec.key]).when(
        env["op"] == "d", env["before"][spec.key]
    )
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(env.isNull(), "bad_json")
        .when(env["op"].isNull() & env["payload"].isNotNull(), "wrapped")
        .when(~env["op"].isin(*upsert_ops, "d") | env["op"].isNull(), "unknown_op")
        .when(key_value.isNull(), "null_key")
    )
    is_upsert = env["op"].isin(*upsert_ops)
    cols = [
        F.col("partition"),
        F.col("offset"),
        env["op"].alias("op"),
        reason.alias("reason"),
        key_value.alias(spec.key),
    ]
    for c, name in zip(image_columns(env, spec), spec.declared):
        if name == spec.key:
            continue
        cols.append(F.when(is_upsert, c).alias(name))
    if spec.others:
        cols.append(F.when(is_upsert, other_fields(decode_payload(F.col("value")), spec)).alias(spec.others))
    ts_ms = epoch_millis(env["ts_ms"])
    cols += [
        ts_ms.alias("ts_ms"),
        change_label(env["op"]).alias("cdc_changed"),
        F.timestamp_millis(ts_ms).alias("cdc_time"),
        env["source"]["txId"].alias("tx_id"),
        env["source"]["table"].alias("source_table"),
    ]
    if keep_value:
        cols.append(F.col("value"))
    cols += [F.col(c) for c in extra] + [env["source"][c].alias(c) for c in source_fields]
    return parsed.select("topic", *cols)


def applied(events: DataFrame) -> DataFrame:
    return events.filter(F.col("reason").isNull())


def skipped(events: DataFrame) -> DataFrame:
    return events.filter(F.col("reason").isNotNull())
