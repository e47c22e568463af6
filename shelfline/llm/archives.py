"""Converting web archives in the legacy ARC format to WARC, and reading WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfline.llm.common import stored

# Fields of an ARC record's header line, by version of the archive.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Number, header fields and content of each record of an ARC file, gzipped or not.

    The version block at the start says which header fields follow.  Surplus spaces in a
    header line belong to the URL.  A file that ends within a record raises an error.
    """
    file, version, number = opened(content), 1, 0
    while line := file.readline():
        if not line.strip():
            continue
        first = line.startswith(b"filedesc:")
        names = ARC_FIELDS[1 if first and line.count(b" ") < len(ARC_FIELDS[2]) - 1 else 2 if first else version]
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if len(values) < len(names):
            raise ValueError(f"not an ARC header line of version {version}: {line[:200]!r}")
        fields = dict(zip(names, values))
        block = file.read(int(fields["length"]))
        if len(block) < int(fields["length"]):
            raise ValueError(f"ARC record {number} is shorter than its declared length")
        if first:
            version = int(block.split(None, 1)[0])
            continue
        yield number, fields, block
        number += 1


def http_payload(block: bytes) -> tuple[bool, bytes]:
    """Whether a record holds an HTTP response, and its payload: the body, or all of it."""
    if not block.startswith(b"HTTP/"):
        return False, block
    return True, block.partition(b"\r\n\r\n")[2]


def warc_date(digits: str) -> str:
    """An ARC date of up to 14 digits as a WARC timestamp; missing digits mean the start."""
    full = digits[:14] + "00000101000000"[len(digits[:14]) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def read_arc(spark: SparkSession, folder: str, with_blocks: bool = True) -> DataFrame:
    """All records of the ARC files of a folder, with the identifiers that WARC asks for.

    A record's id is made from its file's name and its number in it, so reading again
    gives the same ids.  An empty folder gives no rows.
    """
    shape = "record_id string, url string, ip string, date string, content_type string, is_http boolean, payload_digest string, payload_bytes long, block binary"
    columns = [field.split()[0] for field in shape.split(", ")]
    types = [*[pa.string()] * 5, pa.bool_(), pa.string(), pa.int64(), pa.binary()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for number, fields, block in arc_records(content.as_py()):
                    is_http, payload = http_payload(block)
                    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    name = f"{path.rsplit('/', 1)[-1]}#{number}"
                    rows.append((f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", fields["url"], fields["ip"], warc_date(fields["date"]), fields["content_type"], is_http, digest, len(payload), block if with_blocks else None))
                    size += len(block)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(each, shape)


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, prefer: Column | None = None, least_bytes: int = 1000) -> None:
    """Write the records of all ARC files of a folder as gzipped WARC files.

    Of records with equal payloads of at least ``least_bytes``, the one with the greatest
    ``prefer`` (a column over read_arc's; the latest capture if not given) keeps its
    content.  The others become revisit records that name it.  Records that don't hold an
    HTTP response become resource records, which never refer to others.
    """
    prefer = F.struct("date", "url", "record_id") if prefer is None else prefer
    may_refer = F.col("is_http") & (F.col("payload_bytes") >= least_bytes)
    originals = stored(
        read_arc(spark, arc_folder, with_blocks=False)
        .where(may_refer)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max_by(F.struct("record_id", "url", "date"), prefer).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    records = read_arc(spark, arc_folder).join(originals, may_refer & (F.col("payload_digest") == F.col("digest")), "left")
    revisit = F.coalesce(F.col("original.record_id") != F.col("record_id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    kind = F.when(revisit, "revisit").when(F.col("is_http"), "response").otherwise("resource")
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.col("payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit(IDENTICAL)),
                line("WARC-Refers-To", F.col("original.record_id")),
                line("WARC-Refers-To-Target-URI", F.col("original.url")),
                line("WARC-Refers-To-Date", F.col("original.date")),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(F.col("is_http"), "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.when(revisit, 0).otherwise(F.length("block")).cast("string")),
        F.lit("\r\n"),
    )
    text = F.concat(header, F.when(revisit, "").otherwise(F.col("block").cast("string")))
    records.select(text.alias("value")).write.options(**{"compression": "gzip", "lineSep": RECORD_END, "zlib.compress.level": "BEST_SPEED"}).text(warc_folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    file = opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """What the records of the WARC files of a folder hold, without the payloads themselves.

    Returns ``record_type``, ``record_id``, ``url``, ``date``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 as hex digits), ``refers_to`` (a record id) and
    ``refers_to_url``.  Size and digest are measured on the payload where the record has
    one, and taken from the header of a revisit.
    """
    shape = "record_type string, record_id string, url string, date string, payload_bytes long, payload_digest string, refers_to string, refers_to_url string"
    columns = [field.split()[0] for field in shape.split(", ")]
    types = [*[pa.string()] * 4, pa.int64(), *[pa.string()] * 3]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    if fields["warc-type"] == "revisit":
                        size = int(fields["warc-payload-length"])
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    else:
                        payload = http_payload(block)[1]
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((fields["warc-type"], fields["warc-record-id"], fields.get("warc-target-uri"), fields["warc-date"], size, digest, fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri")))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], columns)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(each, shape)
