"""Web archives: write pages as WARC records, make archives seekable, read them.

Many archives arrive as one gzip stream over all records, which can only be read
from the start.  The normaliser inflates such a stream once, writes every record
as a gzip member of its own, and puts an index of offsets beside the archive.
Then any record can be read alone.

Archives lie in a folder that all executors share, given as a path or URI that
pyarrow can open.  Every attempt of a task writes files of new names, and only the
files that finished tasks report are read on.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.session import materialize

# Bytes of payload after which a task begins another archive.
ARCHIVE_BYTES = 256 << 20

_READ_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to``
    names the record that has it.  A line break in ``uri`` is percent-encoded."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{record_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    if uri is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", uri)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    block = http + payload if refers_to is None else http
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's or a reply's head, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated archive that comes in chunks."""
    held = bytearray()
    need, searched = 0, 0
    for chunk in chunks:
        held += chunk
        while True:
            if not need:
                end = held.find(b"\r\n\r\n", searched)
                if end < 0:
                    searched = max(0, len(held) - 3)
                    break
                need = end + 4 + int(parse_fields(bytes(held[:end]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need, searched = 0, 0
    if held:
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after its start")


def inflate(stream) -> Iterator[bytes]:
    """Inflated chunks of a gzip file of one or more members."""
    member = zlib.decompressobj(31)
    while data := stream.read(_READ_BYTES):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``records`` (``id``, ``uri``, ``payload``, ``refers_to``) as archives of one
    gzip stream each.  Returns the paths, as ``archive``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        paths, out, deflate, size = [], None, None, 0
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store.create_dir(root)
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                    deflate, size = zlib.compressobj(6, wbits=31), 0
                out.write(deflate.compress(format_record(record_id or "", uri, payload or b"", refers_to, date)))
                size += len(payload or b"")
                if size >= ARCHIVE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(deflate.flush())
            out.close()
        if paths:
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["archive"])

    return materialize(records.select("id", "uri", "payload", "refers_to").mapInArrow(write, "archive string"), "archives")


def _one_per_task(archives: DataFrame) -> DataFrame:
    return archives.repartitionByRange(max(1, archives.count()), "archive")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite the ``archives`` in ``source`` with a gzip member per record.

    Beside each new archive lies an index, a JSON line per record with its offset,
    length, id, type and URI.  Returns the new names and record counts.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, old_root = fs.FileSystem.from_uri(source)
        new, new_root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                new.create_dir(new_root)
                name, offset, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                with (old.open_input_stream(f"{old_root}/{path}", compression=None) as stream,
                      new.open_output_stream(f"{new_root}/{name}", compression=None) as out,
                      new.open_output_stream(f"{new_root}/{name}.index", compression=None) as index):
                    for record in split_records(inflate(stream)):
                        deflate = zlib.compressobj(6, wbits=31)
                        member = deflate.compress(record) + deflate.flush()
                        fields = parse_fields(record[:record.index(b"\r\n\r\n")])
                        out.write(member)
                        index.write(json.dumps({
                            "offset": offset, "length": len(member), "id": fields["warc-record-id"],
                            "type": fields["warc-type"], "uri": fields.get("warc-target-uri")}).encode() + b"\n")
                        offset, count = offset + len(member), count + 1
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())],
                                                 names=["archive", "records"])

    return materialize(_one_per_task(archives).select("archive").mapInArrow(rewrite, "archive string, records long"),
                       "seekable-archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record of seekable archives through their indexes.

    Returns ``id``, ``uri``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload.
    """
    names = ["id", "uri", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string()]

    def page(urn: str | None) -> str | None:
        return urn and (urn.removeprefix("<urn:page:").removesuffix(">") or None)

    def read_record(member: bytes) -> tuple:
        record = zlib.decompress(member, 31)
        head, _, block = record.partition(b"\r\n\r\n")
        fields = parse_fields(head)
        http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "revisit":
            payload, size = None, int(parse_fields(http)["content-length"])
        else:
            size = len(payload)
            if payload_digest(payload) != digest:
                raise ValueError(f"{fields['warc-record-id']} doesn't match its digest")
        return (page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                page(fields.get("warc-refers-to")), payload, size, digest)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}.index", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                with store.open_input_file(f"{root}/{name}") as archive:
                    rows = []
                    for entry in entries:
                        archive.seek(entry["offset"])
                        rows.append(read_record(archive.read(entry["length"])))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    return _one_per_task(archives).select("archive").mapInArrow(
        read, "id string, uri string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string")


def mark_revisits(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` as ``id``, ``uri``, ``payload`` and ``refers_to``.

    Of equal payloads of at least ``least_bytes``, the page with the smallest id holds
    the payload and the others refer to it.  Null text is an empty payload.  Null ids
    come last; a payload that only null ids hold is stored with each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
                        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"))
    digests = materialize(rows.select("id", F.sha1("payload").alias("digest"), F.length("payload").alias("bytes")),
                          "payload-digests")
    first = materialize(digests.where(F.col("bytes") >= least_bytes).groupBy("digest")
                               .agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1"),
                        "repeated-payloads")
    revisits = (digests.join(first, "digest").where("not (id <=> refers_to)")
                       .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct())
    return (rows.join(revisits, rows["id"].eqNullSafe(revisits["_id"]) & (F.sha1("payload") == revisits["_digest"]), "left")
                .select(F.col("id").cast("string").alias("id"), "uri", "payload",
                        F.col("refers_to").cast("string").alias("refers_to")))
