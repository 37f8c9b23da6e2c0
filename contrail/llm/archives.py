"""Write web pages to WARC archives in bounded segments and read them back, digests checked.

An archive is written and read by Spark's own text source, so it can lie in any store that
Spark reaches. A payload longer than a segment becomes several WARC records (the format's
``continuation`` records): rows of record id, segment number and text. No task needs a
whole oversized payload when reading; its digest is carried on from segment to segment.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "WARC/1.1"
VERSION = MARK + "\r\n"
"""Every record starts with this line. No segment or URL holds its mark, which a following line break would complete."""
END = "\r\n\r\n"
SEGMENT_CHARS = 1 << 16

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
"""The format's name for revisits of a page with the same payload."""

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers carry it."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _segments(payload: Column, chars: int) -> Column:
    """The payload in parts of at most ``chars`` characters, none of which holds the version mark."""
    parts = F.when(F.contains(payload, F.lit(MARK)), F.split(payload, r"(?<=WARC/)(?=1\.1)")).otherwise(F.array(payload))
    last = lambda part: F.greatest(F.ceil(F.length(part) / chars) - 1, F.lit(0)).cast("int")
    cut = lambda part: F.transform(F.sequence(F.lit(0), last(part)), lambda i: F.substring(part, i * chars + 1, F.lit(chars)))
    return F.when(F.length(payload) <= F.lit(chars), parts).otherwise(F.flatten(F.transform(parts, cut)))


def _field(name: str, value: Column) -> Column:
    """A header line; none where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment_chars: int = SEGMENT_CHARS) -> None:
    """Write one record per page to WARC files under ``path``, equal payloads only once.

    Of the pages with the same payload of at least ``least_bytes`` bytes, the one with the
    smallest ``page_id`` is stored as ``response``; the others become ``revisit`` records that
    refer to it. Rows that share this smallest id are all stored. A NULL payload counts as
    empty; a NULL ``page_id`` comes after all others. Control characters in a URL are
    percent-encoded as spaces, and so is the dot of a version mark. Repeated rows are stored as often as they occur,
    and an empty table gives an archive without records. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.replace(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit(MARK), F.lit("WARC/1%2E1")).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "size": F.octet_length("payload").cast("long")})
    first = rows.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first.drop("n"), ["digest", "size"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.withColumns({"revisit": revisit, "record": F.expr("uuid()")})
    body = F.when(F.col("revisit"), F.array(F.lit(""))).otherwise(_segments(F.col("payload"), segment_chars))
    rows = rows.withColumn("parts", body).select("*", F.size("parts").alias("n_parts"), F.posexplode("parts").alias("part", "content")).drop("parts", "payload")
    head, many = F.col("part") == 0, F.col("n_parts") > 1
    block = F.when(head, F.concat(F.lit(HTTP_HEAD), F.col("content"))).otherwise(F.col("content"))
    last = ~head & (F.col("part") == F.col("n_parts") - 1)
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    kind = F.when(~head, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    record = F.concat(
        F.lit(VERSION),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(head, F.col("record")).otherwise(F.expr("uuid()")), F.lit(">"))),
        _field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.when(head, F.concat(F.lit("sha1:"), F.col("digest")))),
        _field("WARC-Segment-Number", F.when(many, F.col("part") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~head, F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">")))),
        _field("WARC-Segment-Total-Length", F.when(last, F.col("size") + len(HTTP_HEAD))),
        _field("WARC-Profile", F.when(F.col("revisit"), F.lit(PROFILE))),
        _field("X-Payload-Length", F.when(head, F.col("size"))),
        _field("X-Page-ID", F.when(head, F.col("page_id"))),
        _field("X-Refers-To-Page-ID", F.when(head & F.col("revisit"), F.col("first"))),
        _field("Content-Type", F.when(head, F.lit("application/http; msgtype=response"))),
        _field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    rows.select(record.alias("record")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives as a table of segments: header fields, segment number and payload text."""
    lines = spark.read.option("lineSep", VERSION).text(path).where("value != ''")
    head = F.substring_index("value", END, 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))
    rows = lines.select(head.alias("head"), "value")
    rows = rows.withColumn("block", F.expr(f"substring(value, length(head) + 5, length(value) - length(head) - {len(END) * 2})")).drop("value")
    rows = rows.select(
        field("WARC-Type").alias("type"),
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record_id"),
        field("WARC-Segment-Number").cast("int").alias("segment"),
        field("X-Page-ID").cast("long").alias("page_id"),
        field("X-Refers-To-Page-ID").cast("long").alias("refers_to"),
        field("X-Payload-Length").cast("long").alias("size"),
        F.substring(field("WARC-Payload-Digest"), 6, 32).alias("digest"),
        "block",
    )
    content = F.when(F.col("type") == "continuation", F.col("block")).otherwise(F.expr(f"substring(block, {len(HTTP_HEAD) + 1})"))
    return rows.withColumn("content", content).drop("block")


PAGE_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"


def _joined_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each record over its segments, which arrive in order; only one segment is held at a time."""
    current, head, sha, size = None, None, None, 0

    def row() -> pa.RecordBatch:
        digest = base64.b32encode(sha.digest()).decode()
        values = [head["page_id"], size, digest, head["type"], head["refers_to"], digest == head["digest"] and size == head["size"]]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    for batch in batches:
        for i in range(batch.num_rows):
            part = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            if part["record_id"] != current:
                if current is not None:
                    yield row()
                current, head, sha, size = part["record_id"], part, hashlib.sha1(), 0
            content = part["content"].encode()
            sha.update(content)
            size += len(content)
    if current is not None:
        yield row()


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page with size and digest of its full payload.

    Sizes and digests of stored payloads are taken anew from what was read; ``intact`` says
    whether they agree with the record's header. Revisits carry those of the page they refer to.
    """
    rows = read_segments(spark, path)
    whole = rows.where("segment is null").select(
        "page_id",
        F.when(F.col("type") == "revisit", F.col("size")).otherwise(F.octet_length("content")).cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("digest")).otherwise(base32_sha1(F.col("content"))).alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to",
        F.when(F.col("type") == "revisit", F.lit(True)).otherwise((F.octet_length("content") == F.col("size")) & (base32_sha1(F.col("content")) == F.col("digest"))).alias("intact"),
    )
    cut = rows.where("segment is not null").repartition("record_id").sortWithinPartitions("record_id", "segment")
    return whole.unionByName(cut.mapInArrow(_joined_digests, PAGE_SCHEMA))
