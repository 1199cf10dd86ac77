"""WARC archives as seekable Zstandard bundles.

A bundle is a file of independent compressed frames, each holding some records
one after another, and a seek table in a frame of its own at the end. The index
gives, for each record, its bundle, the start and length of its frame, and where
in the unpacked frame it begins, so one record is read by unpacking one frame.
Pages whose payload was stored before become revisit records without payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.session import fresh_output, stage
from civicmatch.sources.tables import read_table

INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; with `refers_to` a revisit that leaves the payload out."""
    body = _HTTP if refers_to is not None else _HTTP + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", "".join((url or "").splitlines())), ("WARC-Payload-Digest", "sha1:" + digest(payload)),
              ("X-Payload-Length", str(len(payload))), ("Content-Type", "application/http;msgtype=response")]
    fields += [] if refers_to is None else [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", _PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(body)))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse(data: bytes, start: int) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of the record that begins at `start`."""
    end = data.index(b"\r\n\r\n", start)
    fields = dict(line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:])
    body = data[end + 4:end + 4 + int(fields["Content-Length"])]
    return fields, body[body.index(b"\r\n\r\n") + 4:]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: packed and unpacked size of each frame, in Zstandard's seekable format."""
    rows = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", 0x184D2A5E, len(rows) + 9) + rows + struct.pack("<IBI", len(frames), 0, 0x8F92EAB1)


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = 1 << 18, bundle_bytes: int = 1 << 28, smallest: int = 0) -> DataFrame:
    """Archive (page_id, url, html) rows in bundles under `folder` and return their index.

    Of pages with equal payloads of at least `smallest` bytes the one with the
    largest id is stored and the others revisit it. NULL counts as an empty
    page. A bundle gets a new name for each attempt of its task, and only those
    of finished attempts are in the index. `folder` must be one that all executors share.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        packer, out, written, held, starts, frames, path = zstandard.ZstdCompressor(), None, 0, bytearray(), [], [], ""

        def flush() -> pd.DataFrame:
            nonlocal written, held, starts
            packed = packer.compress(bytes(held))
            out.write(packed)
            rows = pd.DataFrame([(i, path, written, len(packed), s) for i, s in starts], columns=[c.split()[0] for c in INDEX.split(", ")])
            frames.append((len(packed), len(held)))
            written, held, starts = written + len(packed), bytearray(), []
            return rows.astype({"page_id": "Int64"})

        for batch in batches:
            for page_id, url, html, first in zip(*(batch[c].astype(object) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    path = f"{base}/{uuid.uuid4().hex}.warc.zst"
                    out, written, frames = store.open_output_stream(path, compression=None), 0, []
                starts.append((None if pd.isna(page_id) else int(page_id), len(held)))
                held += record(starts[-1][0], url, (html or "").encode(), None if pd.isna(first) else int(first), date)
                if len(held) >= frame_bytes:
                    yield flush()
                if written >= bundle_bytes:
                    out.write(seek_table(frames))
                    out.close()
                    out = None
        if out is not None:
            if starts:
                yield flush()
            out.write(seek_table(frames))
            out.close()

    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    last = rows.groupBy("sha1").agg(F.max("page_id").alias("last"))
    again = (F.col("page_id") != F.col("last")) | F.col("page_id").isNull()
    size = F.octet_length(F.coalesce("html", F.lit("")))
    marked = rows.join(last, "sha1").withColumn("refers_to", F.when(again & (size >= smallest), F.col("last")))
    return stage(marked.select("page_id", "url", "html", "refers_to").mapInPandas(write, INDEX), "warc", "index")


def read_records(index: DataFrame, folder: str, task_bytes: int = 1 << 25) -> DataFrame:
    """The records that an index names, read from their frames; each frame is unpacked once.

    The index is tiny beside the frames, so the number of tasks follows from the
    bytes of these: about `task_bytes` for each, and no fewer tasks than cores.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        unpacker, last, data = zstandard.ZstdDecompressor(), None, b""
        for batch in batches:
            rows = []
            for bundle, start, size, at in zip(batch.bundle, batch.frame_start, batch.frame_bytes, batch.record_start):
                if (bundle, start) != last:
                    with store.open_input_file(bundle) as file:
                        file.seek(start)
                        data, last = unpacker.decompress(file.read(size)), (bundle, start)
                fields, payload = parse(data, at)
                kept, known = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if kept == "response" and digest(payload) != known:
                    raise ValueError(f"damaged record at {bundle}:{start}:{at}")
                name = lambda key: int(found) if (found := fields.get(key, "")[len("<urn:page:"):-1]) else None
                rows.append((name("WARC-Record-ID"), int(fields["X-Payload-Length"]), known, kept, name("WARC-Refers-To"),
                             payload.decode() if kept == "response" else None))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})

    sizes = index.groupBy("bundle", "frame_start").agg(F.first("frame_bytes").alias("size"))
    tasks = max((sizes.agg(F.sum("size")).first()[0] or 0) // task_bytes, index.sparkSession.sparkContext.defaultParallelism)
    frames = index.repartition(tasks, "bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "record_start")
    return frames.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in bundles and read every record back."""
    path = spark._jvm.org.apache.hadoop.fs.Path(fresh_output(spark, "warc", "bundles"))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())  # a path without a scheme is in the cluster's own file system
    folder = store.makeQualified(path).toUri().toString()
    return read_records(write_bundles(read_table(spark, data_dir, "pages"), folder), folder).drop("html")
