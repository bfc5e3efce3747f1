"""Where jobs write: folders under the session's checkpoint directory
(see ``pedalcast.session.checkpoint_root``)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from pedalcast.session import checkpoint_root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/pedalcast/{job}-{uuid.uuid4().hex[:12]}"


def keyed_dir(spark: SparkSession, job: str, *parts: object) -> str:
    """A folder shared by runs with the same inputs, e.g. a model trained on one table."""
    key = hashlib.sha256("|".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/pedalcast/{job}-{key}"


def path_signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file or folder, to key cached results on their input."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return f"{path}:absent"
    summary = fs.getContentSummary(p)
    return f"{fs.makeQualified(p).toString()}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}"


def stored_size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (a namenode listing, no data scan)."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0
