"""Write web pages as WARC archives and read such archives back.

Writing: a payload that occurs before is a revisit record without body. Others
are response records whose HTTP body is framed in chunks; one that is longer
than a segment goes on in continuation records. Records are text, so Spark's
text writer lays them out, compressed, in the shared folder.

Reading: each task parses whole archive files record by record. Continuation
records are grouped by the identifier of their origin, within a file and then
across files, ordered by segment number and checked against the stated total
length before the HTTP head and the chunk framing are taken off.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir

SEGMENT_CHARS = 2_048
CHUNK_CHARS = 512
MIN_REVISIT_BYTES = 100
FILE_RECORDS = 2_000  # bounds the size of an archive file, which one task reads whole

_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORDS = """uri string, record_id string, page_id string, record_type string, refers_to string, payload_digest string,
 segment int, total_length long, block binary"""


def _roles(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with digest, size, and the page whose equal payload is stored instead.

    Digests are compared in a narrow table. The html is shuffled once, by its own
    page and digest, which serves the join and the numbering of repeated rows.
    """
    digest, size = F.sha2("html", 256), F.octet_length("html")
    pages = pages.withColumns({"digest": digest, "size": size}) \
        .withColumn("own", F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(":"), F.col("digest")))
    narrow = pages.where(F.col("size") >= min_bytes).select("own", "digest", "page_id").distinct()
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("origin"))
    owners = narrow.join(first, "digest").select("own", "origin")
    copy = Window.partitionBy("own").orderBy("url")
    return pages.join(owners, "own", "left").withColumn("copy", F.row_number().over(copy)).drop("own") \
        .withColumn("is_revisit", F.expr("origin IS NOT NULL AND (NOT page_id <=> origin OR copy > 1)"))


def _cut(text: str | F.Column, chars: int) -> F.Column:
    """``text`` in pieces of ``chars`` characters, in one pass over it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))


def _record(record_type: str, fields: dict[str, F.Column], block: F.Column) -> F.Column:
    """One record as text, without its last line end. Null header values leave their line out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")
             for name, value in fields.items()]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {record_type}\r\n"), *lines,
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, *, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   segment_chars: int = SEGMENT_CHARS, chunk_chars: int = CHUNK_CHARS) -> None:
    """Write ``pages[page_id, url, html]`` as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest page_id is stored and the others refer to it; among rows that
    repeat that id, one is stored. A null html is an empty payload; a null url
    leaves out the target line; a null page_id is kept as such and never referred to
    unless it is the only owner. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = _roles(pages, min_revisit_bytes)

    def identifier(page: str, copy: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(":"),
                        F.substring("digest", 1, 16), F.lit(":"), F.expr(f"CAST({copy} AS STRING)"), F.lit(">"))

    common = {
        "WARC-Record-ID": identifier("page_id", "copy"), "WARC-Date": F.lit("2026-07-01T00:00:00Z"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", ""), "X-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
    }
    revisit = _record("revisit", common | {
        "WARC-Refers-To": identifier("origin", "1"), "X-Refers-To-Page": F.col("origin"),
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }, F.concat(F.lit(_HEAD + "Content-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n")))

    chunks = F.array_join(F.transform(_cut("html", chunk_chars), lambda chunk: F.concat(
        F.lower(F.hex(F.octet_length(chunk))), F.lit("\r\n"), chunk, F.lit("\r\n"))), "")
    body = F.when(F.length("html") > 0, F.concat(chunks, F.lit("0\r\n\r\n"))).otherwise("0\r\n\r\n")
    whole = F.concat(F.lit(_HEAD + "Transfer-Encoding: chunked\r\n\r\n"), body)
    # Revisits stay in the same pass over the shuffled pages, as one part without a body.
    segments = pages.withColumn("whole", F.when(~F.col("is_revisit"), whole).otherwise("")) \
        .withColumn("total", F.octet_length("whole")) \
        .withColumn("blocks", F.when(F.col("is_revisit"), F.array(F.lit(""))).otherwise(_cut("whole", segment_chars))) \
        .withColumn("parts", F.size("blocks")) \
        .select("page_id", "url", "digest", "size", "origin", "copy", "is_revisit", "total", "parts",
                F.posexplode("blocks").alias("place", "block")) \
        .withColumn("part", F.col("place") + 1)
    split = F.col("parts") > 1
    response = _record("response", common | {
        "Content-Type": F.lit("application/http;msgtype=response"), "WARC-Segment-Number": F.when(split, F.col("part")),
    }, F.col("block"))
    continuation = _record("continuation", {
        "WARC-Record-ID": F.concat(F.regexp_replace(identifier("page_id", "copy"), ">", ":"), F.col("part").cast("string"), F.lit(">")),
        "WARC-Date": F.lit("2026-07-01T00:00:00Z"), "WARC-Segment-Origin-ID": identifier("page_id", "copy"),
        "WARC-Segment-Number": F.col("part"),
        "WARC-Segment-Total-Length": F.when(F.col("part") == F.col("parts"), F.col("total")),
    }, F.col("block"))
    value = F.when(F.col("is_revisit"), revisit).when(F.col("part") == 1, response).otherwise(continuation)
    records = segments.select(value.alias("value"))
    records.write.option("lineSep", "\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", FILE_RECORDS).option("zlib.compress.level", "BEST_SPEED").text(path)


def _inflated(data: bytes) -> bytes:
    """The content of a file of one or more gzip members, or the data itself."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts += [member.decompress(data), member.flush()]
        data = member.unused_data
    return b"".join(parts)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, block) of every record, located by Content-Length."""
    place = 0
    while (place := data.find(b"WARC/", place)) >= 0:
        end = data.index(b"\r\n\r\n", place)
        lines = data[place:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        yield headers, data[end + 4:end + 4 + size]
        place = end + 4 + size


def assemble(segments: list[tuple[int, bytes]], total: int) -> bytes | None:
    """The blocks in order of their segment numbers; None unless all are there and have ``total`` bytes together."""
    segments = sorted(segments, key=lambda s: s[0])
    block = b"".join(block for _, block in segments)
    return block if [n for n, _ in segments] == list(range(1, len(segments) + 1)) and len(block) == total else None


def _unframed(block: bytes) -> bytes | None:
    """The HTTP payload of a response block; None if its framing is damaged."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"\r\ntransfer-encoding:\s*chunked", head, re.IGNORECASE):
        return body
    parts, place = [], 0
    while True:
        end = body.find(b"\r\n", place)
        try:
            size = int(body[place:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        if end < 0 or body[end + 2 + size:end + 4 + size] != b"\r\n":
            return None
        parts.append(body[end + 2:end + 2 + size])
        place = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, page_id, uri, record_type, refers_to, payload_bytes, payload_digest, payload)
    of every response and revisit under ``path``.

    ``payload`` is null for a revisit, whose size and digest are those its record
    states, and for a response whose segments are missing, disagree with the
    total length, or are badly framed. The digest of a response is computed from
    its payload. Segments that lie in one file are joined there; only those of
    records that go on in another file are shuffled.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["warc-target-uri", "warc-record-id", "x-page-id", "warc-type", "x-refers-to-page", "warc-payload-digest"]
        columns = ["uri", "record_id", "page_id", "record_type", "refers_to", "payload_digest", "segment", "total_length", "block"]
        types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], columns)

        for batch in batches:
            for file in batch["content"]:
                rows, held, open_ = [], 0, {}
                for headers, block in parse_records(_inflated(file.as_py())):
                    kind = headers.get("warc-type")
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    segment, total = int(headers.get("warc-segment-number", 0)), int(headers.get("warc-segment-total-length", -1))
                    row = [headers.get(n) for n in names] + [segment, total, block]
                    if segment:
                        row[1] = headers.get("warc-segment-origin-id", row[1])
                        parts = open_.setdefault(row[1], [])
                        parts.append(row)
                        block = assemble([(r[6], r[8]) for r in parts], total) if total >= 0 else None
                        if block is None:
                            continue
                        row = [*open_.pop(row[1])[0][:6], 0, -1, block]
                    rows.append(row)
                    held += len(block)
                    if held > 16_000_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                # What other files continue is shuffled, so it travels compressed.
                rows += [[*r[:8], zlib.compress(r[8], 1)] for parts in open_.values() for r in parts]
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(parse, _RECORDS)

    @F.arrow_udf("binary")
    def join_segments(parts: pa.Array, totals: pa.Array) -> pa.Array:
        found = []
        for segments, total in zip(parts.to_pylist(), totals.to_pylist()):
            found.append(assemble([(s["segment"], zlib.decompress(s["block"])) for s in segments], total))
        return pa.array(found, pa.binary())

    @F.arrow_udf("struct<payload_bytes:long,payload_digest:string,payload:binary>")
    def payload(blocks: pa.Array, types: pa.Array, digests: pa.Array) -> pa.Array:
        found = []
        for block, kind, digest in zip(blocks.to_pylist(), types.to_pylist(), digests.to_pylist()):
            if kind == "revisit":
                size = re.search(rb"\r\ncontent-length:\s*(\d+)", block, re.IGNORECASE)
                found.append((int(size[1]) if size else None, (digest or "").rpartition(":")[2] or None, None))
            else:
                body = _unframed(block) if block is not None else None
                found.append((None, None, None) if body is None else (len(body), hashlib.sha256(body).hexdigest(), body))
        sizes, digests, bodies = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(bodies, pa.binary())],
            ["payload_bytes", "payload_digest", "payload"])

    single = records.where("segment = 0").drop("segment", "total_length")
    parts = F.collect_list(F.struct("segment", "block"))
    joined = records.where("segment > 0").groupBy("record_id").agg(
        *[F.max(c).alias(c) for c in ("uri", "page_id", "payload_digest", "total_length")], parts.alias("parts")) \
        .withColumn("block", join_segments("parts", "total_length")) \
        .select("uri", "record_id", "page_id", F.lit("response").alias("record_type"),
                F.lit(None).cast("string").alias("refers_to"), "payload_digest", "block")
    whole = single.unionByName(joined).withColumn("read", payload("block", "record_type", "payload_digest"))
    return whole.select("record_id", F.col("page_id").cast("long").alias("page_id"), "uri", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"), "read.*")


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record."""
    path = scratch_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
