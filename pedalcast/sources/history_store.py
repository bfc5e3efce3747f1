"""A table of hourly rows in Parquet, partitioned by calendar month, whose months are replaced in one step.

Layout: ``<path>/year_month=<yyyyMM>/slot=<0|1>/part-*.parquet``.  The small file ``_current.json``
names each month's current slot.  New rows of a month go to its idle slot, and the file is then
replaced by renaming: a job that stops at any point leaves the old months or the new ones, never a
part of either.  Replaced rows stay in the idle slot until the month is written again or
``clear_retired`` runs, so queries that began earlier can finish.  One job writes at a time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.functions import timeutil as tu
from pedalcast.schemas import DEMAND_SCHEMA

PARTITION_COLUMN = "year_month"
STATE_FILE = "_current.json"

#: Size that compaction aims at for each file.
TARGET_FILE_BYTES = 128 << 20


def is_scattered(sizes: list[int], target_bytes: int) -> bool:
    """Whether files of these sizes should be merged: several that fit into one, or over twice as many as needed."""
    total = sum(sizes)
    return len(sizes) > 1 and (total <= target_bytes or len(sizes) > 2 * math.ceil(total / target_bytes))


class HistoryStore:
    """Rows with an ``hour_timestamp`` at ``path``, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = DEMAND_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    # ------------------------------------------------------------ state

    def _hadoop(self, path: str):
        """The Hadoop file system of the store, and ``path`` as it takes it."""
        sc = self.spark.sparkContext
        jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath

    def exists(self) -> bool:
        """Whether a first write was completed."""
        fs, state = self._hadoop(f"{self.path}/{STATE_FILE}")
        return bool(fs.exists(state))

    def _state(self) -> dict:
        fs, state = self._hadoop(f"{self.path}/{STATE_FILE}")
        if not fs.exists(state):
            return {"slots": {}, "progress": {}}
        stream = fs.open(state)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _publish(self, slots: dict[str, int], progress: dict) -> None:
        """Make these slots current, and record ``progress``, in one rename."""
        fs, draft = self._hadoop(f"{self.path}/{STATE_FILE}.draft")
        out = fs.create(draft, True)
        out.write(json.dumps({"slots": slots, "progress": progress}).encode())
        out.close()
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        kind = getattr(hadoop, "Options$Rename")
        overwrite = sc._gateway.new_array(kind, 1)
        overwrite[0] = kind.OVERWRITE
        files = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
        files.rename(fs.makeQualified(draft), fs.makeQualified(hadoop.Path(f"{self.path}/{STATE_FILE}")), overwrite)

    def progress(self, job: str):
        """What ``job`` recorded with the last months it wrote, or None."""
        return self._state()["progress"].get(job)

    def record(self, job: str, progress) -> None:
        """Replace a job's record, a JSON value, without changing any month; None removes it."""
        state = self._state()
        self._publish(state["slots"], _recorded(state["progress"], {job: progress}))

    # ------------------------------------------------------------ reading

    def months(self) -> list[int]:
        """Months with rows, as ``yyyyMM``."""
        return sorted(map(int, self._state()["slots"]))

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """The stored columns of all months, or of those given; an absent store reads as an empty frame."""
        slots = self._state()["slots"]
        wanted = slots if months is None else [str(m) for m in months if str(m) in slots]
        return self._read({m: slots[m] for m in wanted})

    def _read(self, slots: dict[str, int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(PARTITION_COLUMN, T.IntegerType()), T.StructField("slot", T.IntegerType())])
        folders = [self._folder(m, s) for m, s in sorted(slots.items())]
        return self.spark.read.schema(stored).option("basePath", self.path).parquet(*folders).select(*self.schema.names)

    def _folder(self, month: str | int, slot: int) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={month}/slot={slot}"

    def _file_sizes(self, month: str | int, slot: int) -> list[int]:
        fs, folder = self._hadoop(self._folder(month, slot))
        files = fs.listStatus(folder) if fs.exists(folder) else []
        return [f.getLen() for f in files if not f.getPath().getName().startswith(("_", "."))]

    def file_sizes(self) -> dict[int, list[int]]:
        """Bytes of each data file of each month: a listing, no data scan."""
        return {int(m): self._file_sizes(m, slot) for m, slot in sorted(self._state()["slots"].items())}

    # ------------------------------------------------------------ writing

    def write_months(self, rows: DataFrame, months: Iterable[int] | None = None, expired: Iterable[int] = (),
                     progress: dict | None = None, even_files: bool = True) -> None:
        """Replace the months of ``rows``, drop the ``expired`` ones and record ``progress`` by job, all in one step.

        ``months`` are those that have rows in ``rows``; without them they are looked up first.  Rows without
        an hour belong to no month and are left out.  ``rows`` may come from this store.  With ``even_files``, Spark merges the small parts of a month and splits
        large ones; without, each task writes its own file, which saves a shuffle.
        """
        if months is None:
            key = tu.year_month_key(F.col("hour_timestamp")).alias("month")
            months = [r.month for r in rows.select(key).distinct().dropna().collect()]  # one row per month
        state = self._state()
        filled = {str(m): 1 - state["slots"].get(str(m), 1) for m in months}
        keyed = self._with_slot(rows, filled)
        self._fill(keyed.hint("rebalance", PARTITION_COLUMN) if even_files else keyed)
        slots = {m: s for m, s in (state["slots"] | filled).items() if int(m) not in set(expired) - set(map(int, filled))}
        self._publish(slots, _recorded(state["progress"], progress or {}))

    def expire_month(self, year: int, month: int) -> None:
        """Drop one month; one that is absent is a no-op."""
        state, key = self._state(), str(year * 100 + month)
        if key in state["slots"]:
            self._publish({m: s for m, s in state["slots"].items() if m != key}, state["progress"])

    def _with_slot(self, rows: DataFrame, slots: dict[str, int]) -> DataFrame:
        """rows of these months with their partition columns."""
        second = [int(m) for m, slot in slots.items() if slot == 1]
        keyed = rows.select(*self.schema.names, tu.year_month_key(F.col("hour_timestamp")).alias(PARTITION_COLUMN))
        return keyed.where(F.col(PARTITION_COLUMN).isin([int(m) for m in slots])).withColumn(
            "slot", F.col(PARTITION_COLUMN).isin(second).cast("int"))

    def _fill(self, keyed: DataFrame) -> None:
        """Write rows to the slots they name, each replacing what it held; newest hours first in each file."""
        newest_first = keyed.sortWithinPartitions(PARTITION_COLUMN, "slot", F.col("hour_timestamp").desc(), "start_station_name")
        (newest_first.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN, "slot").parquet(self.path))

    # ------------------------------------------------------------ upkeep

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[int]:
        """Merge the files of months that have too many, and return these months.

        A month that fits ``target_bytes`` becomes one file; a larger one gets as many as its size needs.
        Months whose files are few enough are not read, so a second run rewrites nothing.
        """
        state = self._state()
        sizes = {m: self._file_sizes(m, slot) for m, slot in state["slots"].items()}
        scattered = {m: s for m, s in sizes.items() if is_scattered(s, target_bytes)}
        self.clear_retired(but=scattered)
        idle = {m: 1 - state["slots"][m] for m in scattered}
        while scattered:  # again only for months that shrank below what their files were planned for
            parts = {int(m): math.ceil(sum(s) / target_bytes) for m, s in scattered.items()}
            keyed = self._with_slot(self._read({m: state["slots"][m] for m in scattered}), {m: idle[m] for m in scattered})
            per_month = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
            part = F.pmod(F.xxhash64(*self.schema.names), F.element_at(per_month, F.col(PARTITION_COLUMN)))
            self._fill(keyed.repartition(sum(parts.values()), PARTITION_COLUMN, part))
            written = {m: self._file_sizes(m, idle[m]) for m in scattered}
            scattered = {m: s for m, s in written.items() if is_scattered(s, target_bytes)}
        if idle:
            self._publish(state["slots"] | idle, state["progress"])
        return sorted(map(int, idle))

    def clear_retired(self, but: Iterable[str] = ()) -> None:
        """Free the space of replaced and expired rows, by writing empty tables over their slots.

        Months in ``but`` are left out, as a caller that rewrites them replaces these rows anyway.
        """
        current = self._state()["slots"]
        for month in partition_keys(self.spark, self.path, PARTITION_COLUMN):
            for slot in (0, 1) if str(month) not in but else ():
                fs, emptied = self._hadoop(f"{self._folder(month, slot)}/_SUCCESS")
                if current.get(str(month)) != slot and self._file_sizes(month, slot) and not fs.exists(emptied):
                    self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self._folder(month, slot))


def _recorded(progress: dict, changes: dict) -> dict:
    return {job: value for job, value in (progress | changes).items() if value is not None}


def partition_keys(spark: SparkSession, path: str, column: str) -> list[int]:
    """Integer values of the non-empty ``column=<value>`` folders under ``path``."""
    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    keys = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            files = [f.getPath().getName() for f in fs.listStatus(status.getPath())]
            if any(not f.startswith(("_", ".")) for f in files):
                keys.append(int(name.split("=", 1)[1]))
    return sorted(keys)
