"""Expand landed trip archives (zip files) into CSV lines on the executors.

The archive listing comes from Spark's ``binaryFile`` source with only the path
and length selected, so no archive content passes through Spark rows.  Each
task opens its archives through ``pyarrow.fs`` (local, HDFS or S3 URIs), reads
the members that the refresh uses, and yields their lines in bounded batches,
so memory stays flat however large a member is.  Members are listed first and then
spread over the tasks, so a yearly archive is read by as many tasks as it has months.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.shipping import ship_package_by_value

LINES_SCHEMA = "archive string, member string, line_no bigint, line string"

# Lines handed to Spark per Arrow batch.
BATCH_LINES = 50_000


def is_trip_member_name(member: str) -> bool:
    """Members read as trip CSV files: ending in '.csv' (case matters), outside any __MACOSX folder."""
    return member.endswith(".csv") and "__MACOSX" not in member


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _members(path: str, all_members: bool) -> list[str]:
    with _open(path) as raw, zipfile.ZipFile(raw) as zf:
        return [i.filename for i in zf.infolist() if not i.is_dir() and (all_members or is_trip_member_name(i.filename))]


def _lines(path: str, name: str, member: str, batch_lines: int) -> Iterator[pd.DataFrame]:
    with _open(path) as raw, zipfile.ZipFile(raw) as zf, zf.open(member) as data:
        lines = enumerate(io.TextIOWrapper(data, encoding="utf-8", newline=""), start=1)
        try:
            while batch := list(islice(lines, batch_lines)):
                yield pd.DataFrame({"archive": name, "member": member, "line_no": [n for n, _ in batch],
                                    "line": [line.rstrip("\r\n") for _, line in batch]})
        except UnicodeDecodeError as err:
            raise ValueError(f"{member} in {path} is not UTF-8 text: {err}") from err


def expand_archives(spark: SparkSession, folder: str, pattern: str = "*.zip", batch_lines: int = BATCH_LINES,
                    all_members: bool = False) -> DataFrame:
    """Lines of the trip CSV members of every archive under ``folder`` (sub-folders included).

    Returns ``archive, member, line_no, line`` with ``archive`` the archive's path
    below the folder, the same shape as landed CSV lines, ready for ``trip_csv``.  A
    member that is not UTF-8 text fails the job, naming it.
    """
    ship_package_by_value()
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                inner = path.split(root + "/", 1)[-1]
                yield pd.DataFrame([(path, inner, m) for m in _members(path, all_members)], columns=["path", "archive", "member"])

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, name, member in pdf.itertuples(index=False):
                yield from _lines(path, name, member, batch_lines)

    members = listing.repartition(max(1, listing.count())).mapInPandas(names, "path string, archive string, member string")
    return members.repartition(2 * spark.sparkContext.defaultParallelism, "path", "member").mapInPandas(expand, LINES_SCHEMA)
