"""Web archives whose every record can be read alone.

Crawlers often deliver WARC files as one gzip stream, which can only be read
from the start.  The normaliser inflates such a file once, writes every record
as a gzip member of its own and an index of their offsets beside it, and turns
responses that repeat another's payload into revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.session import run_dir

#: Payload bytes after which a new archive is begun.
ARCHIVE_BYTES = 32 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
LISTING = "archive string, place int, key long, record_id string, digest string, length long"
RECORDS = "archive string, offset long, record_id string, key long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = (f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)
    return ("\r\n".join([first, *lines]) + "\r\n\r\n").encode()


def _fields(stream: BinaryIO) -> dict[str, str]:
    """The header fields up to the next empty line, by lower-case name."""
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record's header fields and block, or None at the end."""
    while (line := stream.readline()) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record at {line[:40]!r}")
    fields = _fields(stream)
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise ValueError("the archive ends within a record")
    return fields, block


def record(fields: dict[str, object], block: bytes) -> bytes:
    return _head("WARC/1.0", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def _response(record_id: str, uri: str | None, digest: bytes, payload: bytes) -> bytes:
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri}
    return record(fields | {"WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(), "Content-Type": "application/http; msgtype=response"}, http + payload)


def _key(record_id: str) -> int | None:
    """The key that is the third part of a record id made here."""
    part = record_id.strip("<>").split(":")
    return int(part[2]) if len(part) == 4 and part[2] else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows (key, uri, payload text) as archives of one gzip stream each; lists their records.

    A task that is run again writes new files; only those listed count.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, name, size, place = None, "", 0, 0
        store, root = _open(folder)
        store.create_dir(root)
        for batch in batches:
            rows = []
            for key, uri, text in zip(batch["key"], batch["uri"], batch["payload"]):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, size, place = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = gzip.GzipFile(fileobj=store.open_output_stream(f"{root}/{name}", compression=None), mode="wb", compresslevel=1)
                    sink = out.fileobj
                payload = (text or "").encode("utf-8", "replace")
                digest = hashlib.sha1(payload).digest()
                record_id = f"urn:page:{'' if pd.isna(key) else int(key)}:{name[:32]}-{place}"
                out.write(_response(record_id, uri, digest, payload))
                rows.append((name, place, None if pd.isna(key) else int(key), record_id, digest.hex(), len(payload)))
                size, place = size + len(payload), place + 1
                if size > ARCHIVE_BYTES:
                    out.close()
                    sink.close()
                    out = None
            yield pd.DataFrame(rows, columns=["archive", "place", "key", "record_id", "digest", "length"]).astype({"key": "Int64"})
        if out:
            out.close()
            sink.close()

    return pages.select("key", "uri", "payload").mapInPandas(write, LISTING)


def rewrite(source: BinaryIO, target: BinaryIO, index: BinaryIO, revisits: dict[int, str]) -> int:
    """Rewrite a WARC stream, one gzip member for each record; returns their number.

    ``index`` gets a line with offset, length and record id for each.  Records
    at the places in ``revisits`` become revisits of the given record id: they
    keep their HTTP header, not the payload.  One record is in memory at a time.
    """
    place = offset = 0
    while found := read_record(source):
        fields, block = found
        if place in revisits:
            block = block[: block.index(b"\r\n\r\n") + 4]
            fields |= {"warc-type": "revisit", "warc-profile": SAME_PAYLOAD, "warc-refers-to": f"<{revisits[place]}>"}
        member = gzip.compress(record({k: v for k, v in fields.items() if k != "content-length"}, block), 6, mtime=0)
        target.write(member)
        index.write(f"{offset} {len(member)} {fields.get('warc-record-id', '')}\n".encode())
        offset, place = offset + len(member), place + 1
    return place


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite the archives (archive, revisits: place and record id) from one folder into another."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (store, old), (_, new) = _open(source), _open(target)
        store.create_dir(new)
        for batch in batches:
            for name, revisits in zip(batch["archive"], batch["revisits"]):
                own = f"{uuid.uuid4().hex}.warc.gz"
                known = {int(r["place"]): r["record_id"] for r in (revisits if revisits is not None else ())}
                with (
                    store.open_input_stream(f"{old}/{name}", compression=None) as packed,
                    io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 20) as stream,
                    store.open_output_stream(f"{new}/{own}", compression=None) as out,
                    store.open_output_stream(f"{new}/{own}.index", compression=None) as index,
                ):
                    n = rewrite(stream, out, index, known)
                yield pd.DataFrame({"archive": [own], "records": [n]})

    return archives.mapInPandas(run, "archive string, records long")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of normalised archives, each inflated alone at its indexed offset.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload for
    revisits too; ``payload`` is null for them, and for all without ``payloads``.
    """

    def row(name: str, offset: int, member: bytes) -> tuple:
        fields, block = read_record(io.BytesIO(gzip.decompress(member)))
        stream = io.BytesIO(block)
        stream.readline()
        length = int(_fields(stream)["content-length"])
        kind, digest = fields["warc-type"], base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        payload = stream.read() if kind == "response" else None
        if payload is not None and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
            raise ValueError(f"record at {offset} of {name} is damaged")
        refers = _key(fields["warc-refers-to"]) if kind == "revisit" else None
        return name, offset, fields["warc-record-id"].strip("<>"), _key(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers, length, digest.hex(), payload if payloads else None

    columns = [part.split()[0] for part in RECORDS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        frame = lambda rows: pd.DataFrame(rows, columns=columns).astype({"key": "Int64", "refers_to": "Int64"})
        for batch in batches:
            for name in batch["archive"]:
                with store.open_input_stream(f"{root}/{name}.index", compression=None) as lines:
                    index = [line.split(b" ")[:2] for line in lines.read().splitlines()]
                rows, held = [], 0
                with store.open_input_file(f"{root}/{name}") as file:
                    for offset, length in index:
                        rows.append(row(name, int(offset), file.read_at(int(length), int(offset))))
                        held += len(rows[-1][-1] or b"") + 200
                        if held > 8 << 20:
                            yield frame(rows)
                            rows, held = [], 0
                if rows:
                    yield frame(rows)

    return archives.select("archive").mapInPandas(run, RECORDS)


def archive_pages(spark: SparkSession, pages: DataFrame, smallest: int = 1000) -> tuple[DataFrame, str]:
    """Archive rows (key, uri, payload) with each payload stored once; returns the archives and their folder.

    Of equal payloads of at least ``smallest`` bytes, the record with the
    largest key is the response and the others revisit it; among rows that
    repeat that key, one is.  A null payload is empty; a null key is the
    smallest.  Payloads are never shuffled: which records are revisits follows
    from the narrow listing, whose equal digests are counted before the shuffle.
    """
    folder = run_dir(spark, "warc")
    write_archives(pages, f"{folder}/streams").write.parquet(f"{folder}/listing")
    listing = spark.read.parquet(f"{folder}/listing")
    first = (
        listing.where(F.col("length") >= smallest)
        .groupBy("digest")
        .agg(F.max(F.struct("key", "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Written first, so that a digest with very many records can be split when it is joined.
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    revisits = (
        listing.join(first, "digest")
        .where(F.col("record_id") != F.col("first.record_id"))
        .groupBy("archive")
        .agg(F.collect_list(F.struct("place", F.col("first.record_id").alias("record_id"))).alias("revisits"))
    )
    names = listing.select("archive").distinct()
    # The table is tiny but stands for all payloads, so its rows are spread over as many tasks.
    # By another hash than the join's: Spark leaves out a shuffle that seems to repeat one.
    archives = names.join(revisits, "archive", "left").repartition(max(1, names.count()), F.xxhash64("archive"))
    normalise(archives, f"{folder}/streams", f"{folder}/records").write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives"), f"{folder}/records"


def page_records(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive every page's html and read the records back."""
    rows = pages.select(F.col("page_id").cast("long").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    archives, folder = archive_pages(spark, rows)
    spread = archives.repartition(max(1, archives.count()), "archive")
    return read_archives(spread, folder, payloads=False).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
