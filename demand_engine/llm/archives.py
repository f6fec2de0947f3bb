"""Write pages as WARC archives in which repeated payloads are stored once, and read them back.

Digests and lengths of all payloads are grouped first; only these headers are shuffled by
digest. Of equal payloads the page with the smallest id keeps its response record; the
others become revisit records that refer to it. Spark's text writer stores the records, so
archives can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm.scratch import Scratch
from demand_engine.session import table_path

#: Shorter payloads are always stored, as a revisit record would save nothing.
LEAST_BYTES = 100
LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_owners(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(page_id, digest, original) of every page whose payload an earlier page id already has."""
    html = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size")).where(F.col("size") >= least_bytes)
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
    copies = headers.join(firsts.where("pages > 1").drop("pages"), "digest").where("page_id <> original")
    return copies.select("page_id", "digest", "original").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzipped WARC files in ``path``.

    A null html is an empty payload; a null url is left out. Line ends in a url are percent-coded.
    Rows that repeat a page_id get a record each. Rows without one are stored in full under a
    record id made for them, as no revisit could name them.
    """
    owners = payload_owners(pages, least_bytes).select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "original")
    html = F.coalesce(F.col("html"), F.lit(""))
    revisit = F.col("original").isNotNull()
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(LINE))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(LINE + LINE),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(html))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1" + LINE),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.coalesce(page("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", now),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.sha2(html, 256)),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("original")), F.lit(f"WARC-Profile: {_PROFILE}{LINE}"))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE),
        block,
    )
    rows = pages.select("page_id", "url", "html")
    same = (F.col("page_id") == F.col("_page")) & (F.sha2(html, 256) == F.col("_digest"))
    rows.join(owners, same, "left").select(record.alias("value")).write.option(
        "lineSep", LINE + LINE
    ).option("compression", "gzip").text(path)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive, one record at a time."""
    while first := stream.readline():
        if not first.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, payload) of all records in ``path``.

    Revisit records take payload_bytes from the response they refer to; their payload is null.
    Records of pages without an id have a null page_id.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        number = lambda urn: int(urn.rstrip(">").rpartition(":")[2]) if urn.startswith("<urn:page:") else None
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, block in records(gzip.open(io.BytesIO(content.as_buffer()))):
                    page, kind = number(headers["warc-record-id"]), headers["warc-type"]
                    if kind == "revisit":
                        digest = headers["warc-payload-digest"].removeprefix("sha256:")
                        rows.append((page, None, digest, kind, number(headers["warc-refers-to"]), None))
                    else:
                        payload = block[block.index(b"\r\n\r\n") + 4 :]
                        rows.append((page, len(payload), hashlib.sha256(payload).hexdigest(), kind, None, payload))
                        held += len(payload)
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )


def resolve_revisits(found: DataFrame) -> DataFrame:
    """Records with the payload length of the response that a revisit refers to."""
    originals = found.where("record_type = 'response'").select(
        F.col("page_id").alias("_original"), F.col("payload_digest").alias("_digest"), F.col("payload_bytes").alias("_bytes")
    )
    same = (F.col("refers_to") == F.col("_original")) & (F.col("payload_digest") == F.col("_digest"))
    joined = found.join(originals.distinct(), same, "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_original", "_digest", "_bytes")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` as deduplicated archives and list the records read back from them."""
    scratch = Scratch(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), scratch.path("warc"))
    found = scratch.keep(read_archives(spark, scratch.path("warc")).drop("payload"), "records")
    return resolve_revisits(found)
