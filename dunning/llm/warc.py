"""Writes web pages as WARC archives and reads such archives back.

A record longer than the segment size goes on in continuation records, which
reading puts together again by the first record's identifier. Payloads are
stored in HTTP's chunked transfer framing, as a crawler receives them. A page
with the same payload as an earlier one is a ``revisit`` record without it.

Archives are written by Spark's text writer and read by its text reader, so
any store that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.lineage import cut_lineage

_END = "\r\n"
_MARK = "WARC/1."
_HTTP = f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"


def _slices(data: Column, size: int) -> Column:
    """A binary column in pieces of ``size`` bytes; none for empty data."""
    last = F.floor((F.octet_length(data) - 1) / size).cast("int")
    places = F.when(F.octet_length(data) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(payload: Column, size: int) -> Column:
    chunk = lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(_END), c.cast("string"), F.lit(_END))
    return F.concat(F.array_join(F.transform(_slices(payload, size), chunk), ""), F.lit(f"0{_END}{_END}"))


def write_archives(
    pages: DataFrame, path: str, captured: str, min_revisit: int = 100, segment: int = 1 << 15, chunk: int = 1 << 13,
    page_id: str = "page_id", url: str = "url", html: str = "html",
) -> None:
    """Write one record per row of ``pages`` to gzip-compressed archives in the new folder ``path``.

    The payload is the html in UTF-8 (NULL: empty). Of the pages with equal
    payloads of at least ``min_revisit`` bytes, the one with the smallest id
    is written whole, and so is any other row with that id; the rest are
    revisits. ``captured`` is the time of capture, such as
    ``2025-06-01T00:00:00Z``; ``segment`` and ``chunk`` are sizes in bytes.
    """
    body = F.coalesce(pages[html], F.lit("")).cast("binary")
    rows = pages.select(pages[page_id].cast("bigint").alias("id"), pages[url].alias("url"), body.alias("payload"), F.sha2(body, 256).alias("digest"))
    # Saved, so that a payload with very many copies can be spread over several tasks of the join.
    first = cut_lineage(
        rows.where(F.octet_length("payload") >= min_revisit).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(~F.col("id").eqNullSafe(F.col("first")), F.lit(False)) & F.col("first").isNotNull())
    block = F.when(F.col("revisit"), F.lit(_HTTP + _END)).otherwise(
        F.concat(F.lit(f"{_HTTP}Transfer-Encoding: chunked{_END}{_END}"), _chunked(F.col("payload"), chunk))
    )
    rows = rows.select("id", "url", "digest", "revisit", block.cast("binary").alias("block"), F.expr("uuid()").alias("uuid"))
    rows = rows.select("*", F.posexplode(_slices(F.col("block"), segment)).alias("at", "part"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END))  # NULL, so left out, without a value

    total = F.octet_length("block")
    segmented, later = total > segment, F.col("at") > 0
    fields = [
        field("WARC-Type", F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(later, F.expr("uuid()")).otherwise(F.col("uuid")), F.lit(">"))),
        field("WARC-Date", F.lit(captured)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Segment-Number", F.when(segmented, F.col("at") + 1)),
        field("WARC-Segment-Origin-ID", F.when(later, F.concat(F.lit("<urn:uuid:"), F.col("uuid"), F.lit(">")))),
        field("WARC-Segment-Total-Length", F.when(later & ((F.col("at") + 1) * segment >= total), total)),
        field("Page-ID", F.col("id")),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length("part")),
    ]
    record = F.concat(F.lit(f"{_MARK}1{_END}"), F.concat_ws("", *fields), F.lit(_END), F.col("part").cast("string"))
    rows.select(record.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(path)


def _parsed(rows: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of every record, from what stands between the marks ``WARC/1.`` of each file.

    A mark inside a header or block only looks like the start of a record: the
    header then has no empty line yet, or the block is shorter than its header
    says, and goes on with what follows.
    """
    file, fields, held, size = None, None, None, 0
    for path, value in rows:
        if held is not None and path == file:
            held += _MARK.encode() + value
        elif held is not None:
            raise ValueError(f"{file} ends within a record")
        elif value:
            file, held = path, bytearray(value)
        if held is not None and fields is None and b"\r\n\r\n" in value:  # no mark can stand across the empty line
            head, _, held = held.partition(b"\r\n\r\n")
            lines = (x.partition(b":") for x in head.split(b"\r\n")[1:])
            fields = {k.strip().lower().decode(): v.strip().decode(errors="replace") for k, _, v in lines}
            size = int(fields["content-length"])
        if fields is not None and len(held) >= size:
            yield fields, bytes(held[:size])
            fields = held = None
    if held is not None:
        raise ValueError(f"{file} ends within a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives, segments still apart."""
    names = {"type": "warc-type", "record": "warc-record-id", "origin": "warc-segment-origin-id", "number": "warc-segment-number",
             "total": "warc-segment-total-length", "url": "warc-target-uri", "digest": "warc-payload-digest", "page_id": "page-id"}
    numbers = {"number", "total", "page_id"}
    schema = pa.schema([(n, pa.int64() if n in numbers else pa.string()) for n in names] + [("block", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        held, size = [], 0
        for fields, block in _parsed(rows):
            values = {n: fields.get(f) for n, f in names.items()}
            held.append(values | {n: int(values[n]) for n in numbers if values[n] is not None} | {"block": block})
            size += len(block)
            if size > 1 << 23:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    text = spark.read.option("lineSep", _MARK).text(path)
    rows = text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    columns = ", ".join(f"{n} {'bigint' if n in numbers else 'string'}" for n in names)
    return rows.mapInArrow(parse, f"{columns}, block binary")


def unchunk(block: bytes) -> bytes:
    """The payload of an HTTP response, out of its chunked framing if it has one."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < end + 4 + size:
            raise ValueError("a chunk is cut off")
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


@F.arrow_udf(T.BinaryType())
def _payload(blocks: pa.Array) -> pa.Array:
    return pa.array([None if b is None else unchunk(b) for b in blocks.to_pylist()], pa.binary())


def reassemble(records: DataFrame) -> DataFrame:
    """Whole captures: ``type``, ``page_id``, ``url``, ``digest`` (as the archive states it) and ``payload``.

    Continuations are grouped by the first record's identifier and ordered by
    number. ``payload`` is NULL where segments are missing or their lengths
    do not add up to the stated total. Records that are whole stay where they are.
    """
    part = F.struct("number", "block", "type", "page_id", "url", "digest", "total")
    groups = records.where("number IS NOT NULL").groupBy(F.coalesce("origin", "record").alias("_first")).agg(F.sort_array(F.collect_list(part)).alias("parts"))
    parts = F.col("parts")
    joined = F.array_join(F.transform(parts, lambda p: p["block"].cast("string")), "").cast("binary")
    first, last = parts[0], F.element_at(parts, -1)
    groups = groups.select(first["type"].alias("type"), first["page_id"].alias("page_id"), first["url"].alias("url"), first["digest"].alias("digest"),
                           (first["number"] == 1).alias("starts"), (last["number"] == F.size(parts)).alias("gapless"), last["total"].alias("total"), joined.alias("joined"))
    whole = F.col("starts") & F.col("gapless") & (F.octet_length("joined") == F.col("total"))
    columns = ["type", "page_id", "url", "digest"]
    blocks = records.where("number IS NULL").select(*columns, "block").unionByName(groups.select(*columns, F.when(whole, F.col("joined")).alias("block")))
    return blocks.select(*columns, _payload("block").alias("payload"))


def capture_index(captures: DataFrame) -> DataFrame:
    """One row per capture with the size and SHA-256 of its full payload, revisits resolved by the stated digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. A revisit of a payload that the
    archives lack has no size and refers to nothing.
    """
    own = F.col("type") != "revisit"
    thin = cut_lineage(captures.select(
        "page_id", F.col("type").alias("record_type"), F.when(own, F.octet_length("payload")).cast("bigint").alias("size"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.regexp_replace("digest", "^sha256:", "")).alias("payload_digest"),
    ))
    revisits = thin.where("record_type = 'revisit'")
    held = thin.where("record_type = 'response'").join(revisits.select("payload_digest").distinct(), "payload_digest", "left_semi")
    held = cut_lineage(held.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("size").alias("held")))
    resolved = revisits.join(held, "payload_digest", "left").select("page_id", F.col("held").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    return thin.where("record_type <> 'revisit'").select(
        "page_id", F.col("size").alias("payload_bytes"), "payload_digest", "record_type", F.lit(None).cast("bigint").alias("refers_to")
    ).unionByName(resolved)
