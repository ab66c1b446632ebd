"""Tables kept as parts, each dealt into hash buckets of a key, and reduced when read.

Layout under a table's root folder, for a table of 64 buckets::

    of=64/part=base-<g>.<b>.<x>/bucket=<n>/    the whole table as of batch b and extra part x
    of=64/part=batch-<b>/bucket=<n>/           what one micro-batch adds
    of=64/part=extra-<x>/bucket=<n>/           rows added outside the stream

A write costs only the size of its batch, and a batch that runs again replaces its own part.
A read takes the newest complete base and the parts that it does not cover, and reduces them
to the table's rows. A read that names the keys it needs opens only their buckets.

Compaction writes a new base from the parts it has read and covers no others. So it can run
beside a stream: a batch that arrives in the meantime stays a part of its own. It also leaves
out the newest batch on request, because a stream that restarts may run that one again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.workspace import delete_own_path, list_children, path_exists


class BucketedTable:
    """``reduced`` turns the rows of any set of parts into at most one row per key; it gives
    the same result when its output is reduced again together with later parts."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str | list[str], reduced: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.by = [by] if isinstance(by, str) else by
        self.reduced = reduced
        self._own: set[str] = set()
        self._replaced: set[str] = set()

    # layout --------------------------------------------------------------------
    def buckets(self) -> int:
        """Set once, when the table is created: one bucket per shuffle partition. Rows that
        leave a shuffle by key are then already dealt into their buckets."""
        for name in list_children(self.spark, self.root):
            if name.startswith("of="):
                return int(name[len("of=") :])
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _path(self, part: str) -> str:
        return f"{self.root}/of={self.buckets()}/part={part}"

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.by), F.lit(self.buckets())).alias("bucket")

    def _numbers(self) -> dict[str, list]:
        """Numbers of the stored parts by kind; of bases only complete ones."""
        found: dict[str, list] = {"base": [], "batch": [], "extra": []}
        for name in list_children(self.spark, f"{self.root}/of={self.buckets()}"):
            if name.startswith("part="):
                kind, _, number = name[len("part=") :].partition("-")
                if kind != "base":
                    found[kind].append(int(number))
                elif self.is_complete(f"base-{number}"):
                    found[kind].append(tuple(map(int, number.split("."))))
        return found

    def is_complete(self, part: str) -> bool:
        return path_exists(self.spark, f"{self._path(part)}/_SUCCESS")

    def last_batch(self) -> int:
        """The newest batch in the table, -1 if there is none."""
        found = self._numbers()
        return max([*found["batch"], *(base[1] for base in found["base"]), -1])

    def parts(self, before_batch: int | None = None) -> list[str]:
        """The parts that make up the table, without those of a batch and later ones."""
        found = self._numbers()
        if not found["base"]:
            return []
        base = max(found["base"])
        batches = [b for b in sorted(found["batch"]) if b > base[1] and (before_batch is None or b < before_batch)]
        extras = [x for x in sorted(found["extra"]) if x > base[2]]
        return ["base-" + ".".join(map(str, base)), *[f"extra-{x}" for x in extras], *[f"batch-{b}" for b in batches]]

    def exists(self) -> bool:
        return bool(self.parts())

    # writes --------------------------------------------------------------------
    def _write(self, rows: DataFrame, part: str) -> None:
        self._own.add(part)
        rows.select(*self.schema.names, self._bucket()).write.mode("overwrite").partitionBy("bucket").parquet(self._path(part))

    def create(self, rows: DataFrame) -> None:
        """Start the table with ``rows`` as its base."""
        self._write(rows.repartition(self.buckets(), *self.by), "base-0.-1.-1")

    def create_empty(self) -> None:
        self.create(self.spark.createDataFrame([], self.schema))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store what one micro-batch adds. Writing the same batch id again replaces it."""
        if not self.exists():
            raise RuntimeError(f"table {self.root} has no base; create it first")
        self._write(rows, f"batch-{batch_id}")

    def amend(self, rows: DataFrame) -> None:
        """Store rows that no batch brought."""
        if not self.exists():
            raise RuntimeError(f"table {self.root} has no base; create it first")
        found = self._numbers()
        self._write(rows, f"extra-{max([*found['extra'], max(found['base'])[2]]) + 1}")

    # reads ---------------------------------------------------------------------
    def read_parts(self, parts: list[str] | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Rows as stored; with ``keys`` (which has the bucketing columns) only theirs.

        The touched buckets are the only thing that the driver learns of the keys, at most
        one number per bucket.
        """
        parts = self.parts() if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())]))
        rows = reader.option("basePath", f"{self.root}/of={self.buckets()}").parquet(*map(self._path, parts))
        if keys is not None:
            keys = keys.select(*self.by).distinct()
            touched = [r["bucket"] for r in keys.select(self._bucket()).distinct().collect()]
            same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.by])
            rows = rows.filter(F.col("bucket").isin(touched)).join(keys.toDF(*[f"_{c}" for c in self.by]), same, "left_semi")
        return rows.select(*self.schema.names)

    def keys_of(self, batch_id: int) -> DataFrame:
        """The keys that a batch stored."""
        part = f"batch-{batch_id}"
        return self.read_parts([p for p in self.parts() if p == part]).select(*self.by).distinct()

    def read(self, before_batch: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table's rows, or those of ``keys``.

        ``before_batch`` leaves out that batch and later ones, which a batch that runs again
        has already stored.
        """
        return self.reduced(self.read_parts(self.parts(before_batch), keys))

    # maintenance ---------------------------------------------------------------
    def rewrite(self, change: Callable[[DataFrame], DataFrame] = lambda rows: rows, keep_newest: bool = False) -> None:
        """Replace the stored rows by ``change`` of them, as a new base.

        Parts stored while this runs are kept. Replaced parts that this object wrote are
        removed at the next rewrite, so that reads under way can end.
        """
        covered = self.parts()
        if keep_newest and covered[-1].startswith("batch-"):
            covered = covered[:-1]
        number, batch, extra = map(int, covered[0][len("base-") :].split("."))
        for part in covered[1:]:
            kind, _, at = part.partition("-")
            batch, extra = (int(at), extra) if kind == "batch" else (batch, int(at))
        self._write(change(self.reduced(self.read_parts(covered))), f"base-{number + 1}.{batch}.{extra}")
        for part in self._replaced & self._own:
            delete_own_path(self.spark, self._path(part))
        self._own -= self._replaced
        self._replaced = set(covered)

    def compact(self, keep_newest: bool = False) -> None:
        """Store the table as one row per key."""
        self.rewrite(keep_newest=keep_newest)
