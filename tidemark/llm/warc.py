"""Web archives (WARC) from page tables, and chunk tables from archives.

A payload travels as rows of record id, chunk number and chunk text. A chunk becomes one
WARC record: a payload of one chunk is a plain record, and a longer one is a segmented
record, whose later chunks are ``continuation`` records as the WARC format provides. A page
table holds each payload in one piece; from there on, writers and readers copy no more than
a few chunks at a time, and the SHA-1 is carried from chunk to chunk. Of pages with equal
payloads the one with the smallest id is stored as ``response``; the others are ``revisit``
records that refer to it and store no payload. Every record has an id of its own. The page ids
stand in the additional fields ``Page-ID`` and ``Refers-To-Page-ID``.

Archives are written and read by Spark's text source with the format's own record boundary
as the line separator, so they can lie in any store that Spark reads. A chunk ends early
where its text would hold that boundary, alone or with the blank lines around it, so
splitting there is exact.

A null payload is empty. A null URL is an empty target. Rows that repeat an id are all
archived. A page without an id is a response that nothing refers to.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.llm.corpus import slices, texts
from tidemark.session import checkpoint_dir, scratch_path, table

VERSION, RECORD_END = "WARC/1.1\r\n", "\r\n\r\n"
#: What stands between two records of an archive: the end of one and the first line of the next.
BOUNDARY = RECORD_END + VERSION
CHUNK_BYTES = 1 << 20
#: What a revisit record says of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payloads(column: pa.Array) -> Iterator[memoryview]:
    """The UTF-8 bytes of each text where they lie in the column, without a copy; a null text is empty."""
    return (memoryview(x.as_buffer() or b"") for x in column.cast(pa.binary()))


def cut_points(payload: bytes | memoryview, size: int) -> Iterator[tuple[int, int]]:
    """Chunks of at most ``size`` bytes that end at a character and never form the record boundary.

    In an archive, the end of the header stands before a chunk, and the end of the record after it.
    """
    boundary, around, at = BOUNDARY.encode(), RECORD_END.encode(), 0
    while True:
        end = min(at + size, len(payload))
        while end < len(payload) and end > at + 4 and payload[end] & 0xC0 == 0x80:
            end -= 1
        if (found := b"".join((around, payload[at:end], around)).find(boundary)) >= 0:
            end = at + found + len("WARC")
        yield at, end
        if end >= len(payload):
            return
        at = end


def sha1_text(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def payload_sha1(payload: bytes | memoryview) -> str:
    digest = hashlib.sha1()
    for at in range(0, len(payload), CHUNK_BYTES):
        digest.update(payload[at : at + CHUNK_BYTES])
    return sha1_text(digest)


def record_batches(records: Iterator[str], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Records in batches that end as soon as they have ``limit`` characters."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])


def payload_digests(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Size and SHA-1 of every payload."""
    schema = StructType([StructField("id", pages.schema[id_col].dataType), StructField("n", LongType()), StructField("sha1", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, digests = zip(*((len(x), payload_sha1(x)) for x in payloads(part.column(1))), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                names=schema.names,
            )

    return pages.select(id_col, payload_col).mapInArrow(run, schema)


def originals(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int) -> DataFrame:
    """Per page id: its payload's size and digest, and the smallest id with an equal payload if that is another page."""
    digests = payload_digests(pages, id_col, payload_col).distinct().checkpoint()
    first = digests.where(F.col("n") >= min_bytes).groupBy("n", "sha1").agg(F.min("id").alias("first"), F.count("id").alias("times"))
    joined = digests.join(first.where("times > 1"), ["n", "sha1"], "left")
    return joined.select("id", "n", "sha1", F.when(F.col("first") != F.col("id"), F.col("first")).alias("first"))


def archive_records(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_bytes: int, chunk_bytes: int) -> DataFrame:
    """The text of every archive record, each with one chunk of payload."""
    found, written = originals(pages, id_col, payload_col, min_bytes), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = found.groupBy("id").agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(" ", "n", "sha1"), F.col("first").cast("string")))).alias("seen"))
    rows = pages.select(F.col(id_col).alias("page"), F.col(payload_col).alias("payload"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    rows = rows.join(found, F.col("page").eqNullSafe(F.col("id"))).select("page", "payload", "url", F.map_entries("seen").alias("seen"))

    def records(page: object, payload: memoryview, url: str, seen: list[dict]) -> Iterator[str]:
        size = len(payload)
        if len(seen) == 1:
            (stated, first), *_ = (tuple(x.values()) for x in seen)
        else:  # the id stands for several payloads
            stated = f"{size} {payload_sha1(payload)}"
            first = dict(tuple(x.values()) for x in seen)[stated]
        head = {"WARC-Date": written, "WARC-Target-URI": " ".join(url.split()), "Page-ID": "" if page is None else page}
        head |= {"WARC-Payload-Digest": "sha1:" + stated.split()[1], "WARC-Payload-Length": size}
        if first is not None:
            head |= {"WARC-Profile": SAME_PAYLOAD, "Refers-To-Page-ID": first}
            payload = memoryview(b"")
        cuts = list(cut_points(payload, chunk_bytes))
        names = [f"<urn:uuid:{uuid.uuid4()}>" for _ in cuts]
        for k, (a, b) in enumerate(cuts):
            own = {"WARC-Type": "continuation" if k else "response" if first is None else "revisit", "WARC-Record-ID": names[k], **head}
            if len(cuts) > 1:
                own["WARC-Segment-Number"] = k + 1
            if k:
                own["WARC-Segment-Origin-ID"] = names[0]
            if k and k == len(cuts) - 1:
                own["WARC-Segment-Total-Length"] = size
            own["Content-Length"] = b - a
            yield VERSION + "".join(f"{n}: {v}\r\n" for n, v in own.items()) + "\r\n" + str(payload[a:b], "utf-8", "replace")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = part.column(0).to_pylist(), payloads(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist()
            yield from record_batches(record for row in zip(*columns, strict=True) for record in records(*row))

    return rows.mapInArrow(run, "value string")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write gzipped WARC files to ``path``. Payloads under ``min_bytes`` are stored each time they occur."""
    checkpoint_dir(pages.sparkSession)
    records = archive_records(pages, id_col, url_col, payload_col, min_bytes, chunk_bytes)
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives at ``path``: a row for each chunk, with its record's header fields.

    ``parts`` names the record that a chunk of several belongs to, and is null for a record of one chunk.
    """
    header = F.substring_index("value", RECORD_END, 1)
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?m)^{name}: ([^\r]*)", 1), F.lit(""))
    several = F.when(field("WARC-Segment-Number").isNotNull(), F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")))
    body = F.col("value").substr(F.length("header") + 5, F.length("value"))
    # The last record of a file keeps the record end that the boundary takes from the others.
    ended = F.octet_length("body") > field("Content-Length").cast("long")
    return (
        spark.read.option("lineSep", BOUNDARY).text(path)
        .select("value", header.alias("header")).select("header", body.alias("body"))
        .select(
            field("Page-ID").alias("page"), several.alias("parts"),
            F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
            F.when(ended, F.expr("left(body, length(body) - 4)")).otherwise(F.col("body")).alias("text"),
            field("WARC-Type").alias("type"), field("WARC-Target-URI").alias("url"), field("Refers-To-Page-ID").alias("refers_to"),
            field("WARC-Payload-Length").cast("long").alias("stated_bytes"),
            F.regexp_extract("header", r"(?m)^WARC-Payload-Digest: sha1:([^\r]*)", 1).alias("stated_digest"),
        )
    )


def carry_digests(chunks: DataFrame) -> DataFrame:
    """Size and SHA-1 of each record's payload from its chunks in order, one chunk in memory at a time."""
    kept = ["page", "type", "refers_to", "stated_bytes", "stated_digest"]
    out = StructType([*(chunks.schema[k] for k in kept), StructField("payload_bytes", LongType()), StructField("payload_digest", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, first, size, digest = None, None, 0, None
        for batch in slices(batches):
            done = []
            heads = batch.select(["parts", *kept]).to_pylist()
            for head, text in zip(heads, texts(batch.column(1)), strict=True):
                own = head.pop("parts")
                if own is None or own != parts:
                    if first:
                        done.append(first | {"payload_bytes": size, "payload_digest": sha1_text(digest)})
                    parts, first, size, digest = own, head, 0, hashlib.sha1()
                size += len(text)
                digest.update(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if first:
            yield pa.RecordBatch.from_pylist([first | {"payload_bytes": size, "payload_digest": sha1_text(digest)}], schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(out)
    columns = ["parts", "text", *kept]
    single = chunks.where("parts is null").select(columns)
    several = chunks.where("parts is not null").repartition("parts").sortWithinPartitions("parts", "chunk").select(columns)
    return single.mapInArrow(run, out).unionByName(several.mapInArrow(run, out))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page: payload size and digest, record type and, for a revisit, the page it refers to.

    The digest of a response is computed from its stored chunks; a revisit states that of the payload it leaves out.
    """
    found = carry_digests(read_chunks(spark, path))
    response = F.col("type") == "response"
    return found.select(
        "page", F.when(response, F.col("payload_bytes")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(response, F.col("payload_digest")).otherwise(F.col("stated_digest")).alias("payload_digest"), F.col("type").alias("record_type"), "refers_to",
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    pages, path = table(spark, data_dir, "pages"), scratch_path(spark, "warc")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_payloads(spark, path).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
