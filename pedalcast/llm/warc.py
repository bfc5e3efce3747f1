"""WARC archives: a deterministic sharded writer and a streaming reader.

Records are sorted by a key and cut into shards at key boundaries that depend only on the rows. Each shard is
written by one task as gzip members, one per record, and rolls to a new file when the compressed size reaches a
limit, so equal input gives equal files however the cluster deals out the work. Headers, lengths and digests are
made anew from the payload. A payload that occurs several times is stored once; its other records revisit it.

A task writes under a temporary name of its own attempt, so a lost executor leaves at most a stray temporary file.
When all shards are written, the driver renames the files of the attempts that succeeded and writes the manifest
last. An archive without a manifest is not complete, and the reader refuses it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.shared_files import open_folder

#: Payload bytes from which equal payloads are stored once.
REVISIT_FROM = 1000
#: Payload bytes of a shard, about, and compressed bytes at which a file is closed.
SHARD_BYTES = 64 << 20
ROLL_BYTES = 256 << 20
#: Keys per shard in the sample that places the boundaries.
SAMPLED = 30

MANIFEST = "manifest.json"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "name string, attempt string, records long, bytes long, sha1 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def record(page_id: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One uncompressed WARC record; `payload` is the full payload, left out of a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    base32 = base64.b32encode(bytes.fromhex(digest)).decode()
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "about:blank")
    name = lambda i: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{i}:{digest}')}>"
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{base32}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if page_id is not None:
        head["X-Page-Id"] = page_id
    if revisit:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name(refers_to), "X-Refers-To-Page-Id": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


class ShardFile:
    """A file of one attempt at one shard, written record by record."""

    def __init__(self, files, folder: str, name: str):
        self.name, self.attempt = name, f"{name}.{uuid.uuid4().hex}.tmp"
        self.out = files.open_output_stream(f"{folder}/{self.attempt}", compression=None)
        self.records = self.bytes = 0
        self.sha1 = hashlib.sha1()

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.sha1.update(member)
        self.records += 1
        self.bytes += len(member)

    def close(self) -> dict:
        self.out.close()
        return {"name": self.name, "attempt": self.attempt, "records": self.records, "bytes": self.bytes,
                "sha1": self.sha1.hexdigest()}


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES,
                  roll_bytes: int = ROLL_BYTES, revisit_from: int = REVISIT_FROM) -> list[dict]:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new folder; returns the manifest's files.

    A null html is an empty payload and a null url the target about:blank. Of equal payloads of at least
    `revisit_from` bytes the one with the largest page_id is the response; rows repeated under that page_id are
    responses too. Rows without a page_id are always responses. Other columns are ignored. An empty table gives a
    manifest without files.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    keyed = rows.withColumn("digest", F.sha1("payload")).withColumn(
        "key", F.concat(F.coalesce(F.lpad(F.hex("page_id"), 16, "0"), F.lit("")), "digest"))
    thin = keyed.select("page_id", "key", "digest", F.length("payload").alias("n"))

    # Shard boundaries: quantiles of the keys with the smallest hashes, a sample that only the rows determine.
    total = thin.agg(F.sum("n")).first()[0] or 0
    shards = 1 + total // shard_bytes
    sample = thin.select("key").orderBy(F.xxhash64("key"), "key").limit(shards * SAMPLED)
    keys = sorted(r.key for r in sample.collect())
    bounds = np.array([keys[i * len(keys) // shards] for i in range(1, shards)], dtype=object) if keys else np.array([])

    @F.pandas_udf("int")
    def shard_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(dtype=object), side="right").astype("int32"))

    # What a revisit refers to is found on digests alone and meets its page at the writer, so payloads move once.
    large = thin.where((F.col("n") >= revisit_from) & F.col("page_id").isNotNull())
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    notes = (large.join(first.where("copies > 1"), "digest").where("page_id < refers_to")
             .select("key", "refers_to").distinct())
    both = keyed.select("key", "page_id", "url", "digest", "payload", F.lit(None).cast("long").alias("refers_to")).unionByName(
        notes, allowMissingColumns=True)
    placed = both.withColumn("shard", shard_of("key")).repartitionById(int(shards), "shard").sortWithinPartitions(
        "shard", "key", F.col("refers_to").isNull(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        done, out, roll, noted = [], None, 0, (None, None)
        for batch in batches:
            for r in batch.to_pylist():
                if r["payload"] is None:
                    noted = (r["key"], r["refers_to"])
                    continue
                name = f"shard-{r['shard']:07d}"
                if out and (out.bytes >= roll_bytes or not out.name.startswith(name)):
                    roll = roll + 1 if out.name.startswith(name) else 0
                    done.append(out.close())
                    out = None
                out = out or ShardFile(files, path, f"{name}-{roll:04d}.warc.gz")
                to = noted[1] if noted[0] == r["key"] else None
                out.add(record(r["page_id"], r["url"], r["digest"], r["payload"], to, to is not None, date))
        if out:
            done.append(out.close())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    written = sorted((r.asDict() for r in placed.mapInArrow(write, FILES).collect()), key=lambda r: r["name"])
    for w in written:
        files.move(f"{path}/{w.pop('attempt')}", f"{path}/{w['name']}")
    with files.open_output_stream(f"{path}/{MANIFEST}.tmp", compression=None) as out:
        out.write(json.dumps({"files": written}, indent=1).encode())
    files.move(f"{path}/{MANIFEST}.tmp", f"{path}/{MANIFEST}")
    return written


def records_of(stream) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, one in memory at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            k, _, v = line.decode("utf-8", "surrogatepass").partition(":")
            head[k.lower()] = v.strip()
        http, _, payload = stream.read(int(head["content-length"])).partition(b"\r\n\r\n")
        declared = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        number = lambda k: int(head[k]) if k in head else None
        yield {"page_id": number("x-page-id"), "url": head["warc-target-uri"], "record_type": head["warc-type"],
               "refers_to": number("x-refers-to-page-id"), "payload_bytes": declared,
               "payload_digest": base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex(),
               "payload": payload if head["warc-type"] == "response" else None}


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every file that the folder's manifest lists, one file to a task, streamed.

    `payload_digest` and `payload_bytes` are what the headers say of the full payload; a revisit has no `payload`.
    A folder without a manifest was never completed and raises FileNotFoundError.
    """
    files, path = open_folder(folder)
    with files.open_input_stream(f"{path}/{MANIFEST}", compression=None) as f:
        names = [(w["name"],) for w in json.loads(f.read())["files"]]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip
        import io

        files, path = open_folder(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            with files.open_input_stream(f"{path}/{name}", compression=None) as raw:
                rows, size = [], 0
                for r in records_of(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                    rows.append(r)
                    size += len(r["payload"] or b"")
                    if size >= 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    listed = spark.createDataFrame(names, "name string").repartition(max(1, len(names)))
    return listed.mapInArrow(read, RECORDS)
