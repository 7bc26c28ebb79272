"""Web archives (WARC 1.1) that hold each payload once.

Headers are grouped by payload digest. In each group one record stays a response with its payload;
the others become revisit records that refer to it. Spark's text writer puts two line breaks after
each record, just as the format asks for, so archives are written like any other table: whole files
or none, also when tasks are repeated.
"""

from __future__ import annotations

import gzip
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 1000  # shorter payloads are not worth a reference
FILE_BYTES = 32 << 20  # of records in one archive file, about
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    """A name-based UUID."""
    return F.regexp_replace(F.md5(F.concat(F.lit("page:"), page_id.cast("string"))),
                            "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-a$4-$5>")


def _lines(start: str, fields: dict[str, Column]) -> Column:
    """Header lines; a field without a value is left out, and none can break its line."""
    return F.concat(F.concat_ws(END, F.lit(start), *[
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))
        for name, value in fields.items()]), F.lit(2 * END))


def with_originals(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Add payload (null html: empty), payload_bytes, payload_digest and refers_to.

    ``refers_to`` is the greatest page_id with an equal payload of at least ``least_bytes``, or null
    if that is the row's own or there is none. Rows that share that page_id all keep their payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn(
        "payload_digest", F.sha1("payload"))
    originals = (pages.where(F.col("payload_bytes") >= least_bytes)
                 .groupBy("payload_digest", "payload_bytes")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    own = F.col("page_id").eqNullSafe(F.col("original"))
    return pages.join(originals, ["payload_digest", "payload_bytes"], "left").withColumn(
        "refers_to", F.when(~own, F.col("original"))).drop("original")


def write_archives(pages: DataFrame, path: str, written: datetime | None = None) -> None:
    """Write a record for each of pages (page_id, url, html) to gzipped archive files in ``path``."""
    usual = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    pages = with_originals(pages)
    revisit = F.col("refers_to").isNotNull()
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": F.lit("text/html; charset=utf-8"),
                                      "Content-Length": F.col("payload_bytes")})
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = _lines("WARC/1.1", {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(_record_id(F.col("page_id")),
                                     F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": _record_id(F.col("refers_to")),
        "WARC-Profile": F.when(revisit, PROFILE),
        "X-Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block")})
    (pages.withColumn("block", block).select(F.concat(header, "block").alias("value"))
     .write.option("lineSep", 2 * END).option("compression", "gzip")
     .option("maxRecordsPerFile", int(FILE_BYTES / (usual + 1000)) + 1).text(path))


def _records(batches):
    """Contents of archive files to (fields, payload), by the lengths that the records state."""
    def parsed(data: bytes):
        at = 0
        while at < len(data):
            head = data.index(b"\r\n\r\n", at)
            lines = data[at:head].decode().split(END)[1:]
            fields = [tuple(line.split(": ", 1)) for line in lines]
            start = head + 4
            at = start + int(dict(fields)["Content-Length"])
            yield fields, data[data.index(b"\r\n\r\n", start, at) + 4:at]
            at += 4

    kinds = pa.map_(pa.string(), pa.string()), pa.binary()

    def packed(rows):
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)),
                                          ["fields", "payload"])

    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for row in parsed(gzip.decompress(content.as_py())):
                rows.append(row)
                size += len(row[1]) + 1000
                if size > 4 << 20:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record's header fields and payload; revisit records have an empty payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_records, "fields map<string,string>, payload binary")


def resolved(records: DataFrame) -> DataFrame:
    """Describe each record's full payload: a revisit record's is that of the response it names."""
    f = F.col("fields")
    own_id = f["WARC-Record-ID"]
    rows = records.select(
        f["X-Page-ID"].cast("long").alias("page_id"), f["WARC-Type"].alias("record_type"),
        own_id.alias("own_id"), F.coalesce(f["WARC-Refers-To"], own_id).alias("id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    responses = rows.where("record_type = 'response'").select(
        "id", "payload_bytes", "payload_digest", F.col("page_id").alias("original")).distinct()
    return rows.drop("payload_bytes", "payload_digest").join(responses, "id").select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("id") != F.col("own_id"), F.col("original")).alias("refers_to"))
