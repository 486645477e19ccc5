"""Web archives (WARC 1.1) written and read as tables of chunks.

A payload is stored in segments of bounded size, each one a WARC record: the first
holds the start, and ``continuation`` records, numbered and pointing back to it,
hold the rest. Reading gives a row per segment, never a whole payload, and the
digest of a long payload is carried from one segment to the next.

Archives are written and read by Spark's text source, with the blank line that ends
every WARC record as separator, so they lie wherever Spark can write, and one
large archive is read by many tasks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.joins import bounded_broadcast
from taxilens.storage import fresh_dir

SEGMENT_BYTES = 1 << 20
#: What stands between two records: the end of one and the start of the next.
FIRST_LINE = b"WARC/1.1\r\n"
SEPARATOR = b"\r\n\r\n" + FIRST_LINE
BATCH_BYTES = 8 << 20
#: The archives' date is fixed, so that writing the same pages again gives the same records.
WRITTEN = "1970-01-01T00:00:00Z"
#: The standard's name for revisits whose payload is the same as before.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC digests have it."""
    digest = F.sha1(payload)
    groups = (F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """What is to be archived for each page: ``page``, ``url``, ``payload``, ``digest``, ``type``,
    ``refers_to`` and ``refers_to_url``.

    Of pages with equal payloads, those with the smallest id are ``response``
    records and the others ``revisit`` records that refer to it. A null payload is
    an empty one. A null id counts as larger than all others.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", base32_sha1(F.col("payload"))
    )
    copied = (
        rows.groupBy("digest")
        .agg(F.min("page").alias("original"), F.min_by("url", "page").alias("original_url"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = ~F.col("page").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    # Payloads stay where they are unless a great many of them repeat.
    return rows.join(bounded_broadcast(copied), "digest", "left").select(
        "page",
        "url",
        "payload",
        "digest",
        F.when(revisit, "revisit").otherwise("response").alias("type"),
        F.when(revisit, F.col("original")).alias("refers_to"),
        F.when(revisit, F.col("original_url")).alias("refers_to_url"),
    )


def _cuts(payload: bytes, segment_bytes: int) -> list[int]:
    """Where the segments of a payload start, and its end.

    Wherever a payload has the first line of a record, that line is cut in two, so
    that it can't be taken for one.
    """
    cuts = set(range(0, max(len(payload), 1), segment_bytes))
    at = payload.find(FIRST_LINE)
    while at >= 0:
        cuts.add(at + 2)
        at = payload.find(FIRST_LINE, at + 2)
    return [*sorted(cuts), len(payload)]


def _uri(url: str | None) -> str | None:
    return re.sub(r"\s", "", url) if url else None


def _records(segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                stored = row["payload"] if row["type"] == "response" else b""
                cuts = _cuts(stored, segment_bytes)
                record = uuid.uuid4()
                for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                    fields = {
                        "WARC-Type": "continuation" if k else row["type"],
                        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4() if k else record}>",
                        "WARC-Date": WRITTEN,
                        "WARC-Target-URI": _uri(row["url"]),
                        "WARC-Payload-Digest": "sha1:" + row["digest"],
                        "WARC-Segment-Number": k + 1 if len(cuts) > 2 else None,
                        "WARC-Segment-Origin-ID": f"<urn:uuid:{record}>" if k else None,
                        "WARC-Segment-Total-Length": len(stored) if k and end == len(stored) else None,
                        "WARC-Profile": SAME_PAYLOAD if row["type"] == "revisit" else None,
                        "WARC-Refers-To-Target-URI": _uri(row["refers_to_url"]),
                        "WARC-Refers-To-Date": WRITTEN if row["type"] == "revisit" else None,
                        "X-Page": row["page"],
                        "X-Refers-To-Page": row["refers_to"],
                        "X-Payload-Length": len(row["payload"]),
                        "Content-Length": end - start,
                    }
                    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
                    out.append(FIRST_LINE + head.encode() + b"\r\n" + stored[start:end])
                    held += end - start
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                        out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    return run


def write_archives(records: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write the rows of ``archive_records`` to WARC files under ``path``, one record or more for each."""
    lines = records.mapInArrow(_records(segment_bytes), "record binary")
    lines.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments in the archives under ``path``: ``record_id`` (of the first), ``segment`` (from 1),
    ``segments_follow``, ``page``, ``url``, ``type``, ``refers_to``, the stated ``payload_bytes`` and
    ``payload_digest``, and the ``content``.
    """
    value = F.col("value")
    head = F.substring_index(value, "\r\n\r\n", 1)
    lines = F.filter(F.split(head, "\r\n"), lambda x: F.instr(x, ": ") > 0)
    fields = F.map_from_arrays(
        F.transform(lines, lambda x: F.substring_index(x, ": ", 1)),
        F.transform(lines, lambda x: F.substring(x, F.instr(x, ": ") + 2, F.length(x))),
    )
    own = F.col("fields")
    return (
        spark.read.option("lineSep", SEPARATOR.decode())
        .text(path)
        .select(value.cast("binary").alias("record"), fields.alias("fields"), (F.octet_length(head) + 5).alias("at"))
        .select(
            F.coalesce(own["WARC-Segment-Origin-ID"], own["WARC-Record-ID"]).alias("record_id"),
            F.coalesce(own["WARC-Segment-Number"].cast("int"), F.lit(1)).alias("segment"),
            own["WARC-Segment-Number"].isNotNull().alias("in_segments"),
            own["X-Page"].alias("page"),
            own["WARC-Target-URI"].alias("url"),
            own["WARC-Type"].alias("type"),
            own["X-Refers-To-Page"].alias("refers_to"),
            own["X-Payload-Length"].cast("long").alias("payload_bytes"),
            F.substring_index(own["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
            F.substring("record", F.col("at"), own["Content-Length"].cast("int")).alias("content"),
        )
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of payloads whose segments come in order, carried from one segment to the next."""
    record, size, digest = None, 0, hashlib.sha1()

    def done() -> pa.RecordBatch:
        code = b32encode(digest.digest()).decode()
        return pa.RecordBatch.from_arrays(
            [pa.array([record]), pa.array([size], pa.int64()), pa.array([code])], ["record_id", "bytes", "digest"]
        )

    for batch in batches:
        for key, content in zip(batch.column("record_id"), batch.column("content")):
            if key.as_py() != record:
                if record is not None:
                    yield done()
                record, size, digest = key.as_py(), 0, hashlib.sha1()
            digest.update(content.as_buffer())
            size += len(content.as_buffer())
    if record is not None:
        yield done()


def read_payload_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``page``, ``payload_bytes``, ``payload_digest``, ``type`` and ``refers_to``.

    Length and digest of responses are taken from the stored bytes, and those of
    revisits, which store none, from their header.
    """
    segments = read_segments(spark, path)
    columns = ["page", "payload_bytes", "payload_digest", "type", "refers_to"]
    stored = F.col("type") == "response"
    whole = segments.where(~F.col("in_segments")).select(
        "page",
        F.when(stored, F.octet_length("content").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("content"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "type",
        "refers_to",
    )
    parts = segments.where("in_segments")
    measured = (
        parts.select("record_id", "segment", "content")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "segment")
        .mapInArrow(_digests, "record_id string, bytes long, digest string")
    )
    joined = (
        parts.where("segment = 1")
        .join(measured, "record_id")
        .withColumns({"payload_bytes": F.col("bytes"), "payload_digest": F.col("digest")})
    )
    return whole.unionByName(joined.select(*columns))


def archived_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Archive ``pages`` in a new folder and return the index that reading the archives back gives."""
    path = fresh_dir(pages.sparkSession, "warc")
    write_archives(archive_records(pages, id_col, url_col, html_col), path)
    kind = pages.schema[id_col].dataType
    return read_payload_index(pages.sparkSession, path).select(
        F.col("page").cast(kind).alias(id_col),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
