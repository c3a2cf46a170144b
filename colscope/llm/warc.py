"""Deterministic WARC archives of web pages, and their reader.

Pages are sorted by id and cut into shards at fixed ids; each shard is written
as a run of gzip-compressed WARC 1.1 files that are closed once they reach a
compressed size.  A payload seen before becomes a revisit record.  Headers,
digests, record ids and file names follow from the pages alone, so a repeated
run, or a task that starts again, makes the same files.

A file is written under a temporary name and renamed when whole; the manifest
that lists the files is written last and makes the archive valid.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.llm.tables import written
from colscope.session import ship_package

#: Ids looked at per shard to place the cuts.
CUT_SAMPLE = 200
#: Most shards, which bounds the ids looked at; shards of larger archives hold more bytes, in more files.
MOST_SHARDS = 10_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, record: str, content_type: str, block: bytes, date: str,
            **fields: object) -> bytes:
    """One WARC record as a gzip member of its own."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:record:{record}>", "WARC-Date": date,
            **{k.replace("_", "-"): v for k, v in fields.items() if v is not None},
            "WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Type": content_type,
            "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None,
                date: str) -> bytes:
    """A response record, or a revisit of record ``refers_to`` without the payload."""
    payload = (html or "").encode("utf-8", "replace")
    name = "" if page_id is None else str(page_id)
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or f"urn:record:{name}"
    common = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{_digest(payload)}",
              "Payload_Length": len(payload)}
    http = "application/http; msgtype=response"
    if refers_to is None:
        return _record("response", name, http, _HTTP + payload, date, **common)
    return _record("revisit", name, http, _HTTP, date, WARC_Profile=_REVISIT,
                   WARC_Refers_To=f"<urn:record:{refers_to}>", **common)


def _shard_files(folder: str, file_bytes: int, date: str):
    """Writes sorted rows to files; a row without ``page`` tells what the next page refers to."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        attempt = TaskContext.get().taskAttemptId()
        stream, made, shard, part, earlier = None, None, None, 0, {}

        def closed() -> pd.DataFrame:
            stream.close()
            store.move(f"{base}/{made['file']}.{attempt}.tmp", f"{base}/{made['file']}")
            return pd.DataFrame([made])

        for rows in batches:
            for row in rows.itertuples(index=False):
                if not row.page:
                    earlier[row.page_id, row.sha1] = int(row.refers_to)
                    continue
                if stream and (row.shard != shard or made["compressed_bytes"] >= file_bytes):
                    yield closed()
                    stream = None
                if not stream:
                    part = part + 1 if row.shard == shard else 0
                    shard = row.shard
                    made = {"file": f"pages-{shard:06d}-{part:05d}.warc.gz", "records": 0,
                            "compressed_bytes": 0}
                    stream = store.open_output_stream(f"{base}/{made['file']}.{attempt}.tmp", compression=None)
                    stream.write(_record("warcinfo", made["file"], "application/warc-fields",
                                         b"format: WARC File Format 1.1\r\n", date))
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                record = page_record(page_id, row.url, row.html, earlier.pop((row.page_id, row.sha1), None), date)
                stream.write(record)
                made["records"] += 1
                made["compressed_bytes"] += len(record)
        if stream:
            yield closed()

    return write


def write_archive(pages: DataFrame, folder: str, least_revisit_bytes: int = 0,
                  shard_bytes: int = 64 << 20, file_bytes: int = 16 << 20,
                  date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder``; returns the manifest.

    Of pages with the same payload of at least ``least_revisit_bytes``, the one
    with the smallest ``page_id`` is stored and the others refer to it.  A null
    ``html`` is an empty payload, a null ``url`` is named after the record.  A
    shard holds about ``shard_bytes`` of payload, more above ``MOST_SHARDS``.  ``folder`` is any address
    that ``pyarrow.fs`` can write to and all executors share.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sha1"))
    size, n = pages.select(F.sum(F.octet_length(html)), F.count("*")).first()
    shards = min(MOST_SHARDS, max(1, math.ceil((size or 0) / shard_bytes)))
    # the ids with the smallest hashes: a sample that does not depend on partitions
    sample = (pages.select("page_id").dropna().orderBy(F.xxhash64("page_id"), "page_id")
              .limit(CUT_SAMPLE * shards).toPandas()["page_id"].sort_values().to_numpy())
    cuts = np.unique(sample[np.arange(1, shards) * len(sample) // shards]) if len(sample) else sample

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-2**63).astype("int64"), "right"), dtype="int32")

    # written, so that Spark can split the join where one payload has most of the pages
    first = written(pages.filter(F.octet_length(html) >= least_revisit_bytes).groupBy("sha1")
                    .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"),
                    "repeated-payloads")
    repeats = (pages.select("page_id", "sha1").distinct().join(first, "sha1").filter("page_id != refers_to")
               .select("page_id", F.lit(None).cast("string").alias("url"),
                       F.lit(None).cast("string").alias("html"), "sha1", "refers_to", F.lit(False).alias("page")))
    rows = (pages.withColumns({"refers_to": F.lit(None).cast("long"), "page": F.lit(True)})
            .unionByName(repeats).withColumn("shard", shard("page_id"))
            .repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "page", "sha1"))
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    manifest = rows.mapInPandas(_shard_files(folder, file_bytes, date),
                                "file string, records long, compressed_bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an open, decompressed WARC file."""
    while version := stream.readline():
        if version.strip():
            head = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(": ")
                head[name] = value
            yield head, stream.read(int(head["Content-Length"]))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record that the archive's manifest lists, one file at a time.

    Digests are checked: a payload that does not match its header stops the
    job.  The payload of a revisit is null; its length and digest are those of
    the page it refers to.
    """
    ship_package(spark)
    number = re.compile(r"<urn:record:(-?\d+)>")

    def key(value: str | None) -> int | None:
        found = number.fullmatch(value or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (f for rows in batches for f in rows.file):
            found, held = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for head, block in records(stream):
                    if head["WARC-Type"] == "warcinfo":
                        continue
                    response = head["WARC-Type"] == "response"
                    payload = block.partition(b"\r\n\r\n")[2] if response else None
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if response and _digest(payload) != digest:
                        raise ValueError(f"{name}: payload of {head['WARC-Record-ID']} is damaged")
                    found.append((key(head["WARC-Record-ID"]), head["WARC-Target-URI"],
                                  int(head["Payload-Length"]), digest, head["WARC-Type"],
                                  key(head.get("WARC-Refers-To")), payload))
                    held += len(block)
                    if held > 16 << 20:
                        yield frame(found)
                        found, held = [], 0
            yield frame(found)

    def frame(found: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(found, columns=["page_id", "url", "payload_bytes", "payload_digest",
                                            "record_type", "refers_to", "payload"])
        return made.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # by number, as Spark would put a short list of names into one task
    return files.repartition(min(MOST_SHARDS, max(1, files.count()))).mapInPandas(
        read, "page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")
