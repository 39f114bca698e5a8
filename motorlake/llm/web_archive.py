"""Content-addressed archive of web pages as WARC records.

The archive is two Parquet tables in one folder. ``payloads`` holds each distinct payload
once, under its SHA-256. ``headers`` holds every record's exact header block with the address
of its payload. Joining them gives the original records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.session import new_run_id, scratch_path

#: Payloads below this size are always stored in a record of their own type ``response``.
REVISIT_MIN_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%s>"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(number: Column) -> Column:
    return F.when(number.isNotNull(), F.format_string(RECORD_ID, number))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = REVISIT_MIN_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest page_id
    becomes a response and the others revisit it; rows that repeat this page_id are responses
    too. A null html is an empty payload; a null url or page_id leaves its header line out.
    Line breaks in a url are percent-encoded. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    records = records.withColumns({"address": F.sha2("payload", 256), "sha1": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")})

    # Copies collapse before the shuffle. A second digest vouches for the first.
    stored = records.groupBy("address").agg(F.first("payload").alias("payload"), F.min("sha1").alias("sha1"), F.max("sha1").alias("other"))
    checked = F.when(F.col("sha1") == F.col("other"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("payloads differ under "), "address")).cast("binary"))
    stored.select("address", checked.alias("payload")).write.parquet(f"{path}/payloads")

    latest = records.filter(F.col("bytes") >= min_bytes).groupBy("address").agg(F.max("page_id").alias("latest"))
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("latest")))),
        _line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
    )
    records.join(latest, "address", "left").select(header.alias("header"), "address").write.parquet(f"{path}/headers")


def _payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads, each checked against its address."""
    intact = F.sha2("payload", 256) == F.col("address")
    payload = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary"))
    return spark.read.schema("address string, payload binary").parquet(f"{path}/payloads").select("address", payload.alias("payload"))


def _headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("header string, address string").parquet(f"{path}/headers")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(header, payload, record) of every record.

    ``record`` is the whole WARC record, which for a revisit has no content; ``payload`` is the
    page's full payload in either case.
    """
    header = F.col("header").cast("binary")
    content = F.when(F.col("header").startswith("WARC/1.1\r\nWARC-Type: revisit"), F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(header, content, F.lit(b"\r\n\r\n"))
    return _headers(spark, path).join(_payloads(spark, path), "address").select("header", "payload", record.alias("record"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    Each record is rebuilt and read as any WARC reader would: its header up to the first blank line, and
    as much content as the header states. A record of another length, or whose payload has not the stated
    digest, stops the job.
    """
    records = read_records(spark, path).select("record", "payload", F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1).alias("head"))
    field = lambda name, form: F.nullif(F.regexp_extract("head", rf"\r\n{name}: {form}(?:\r\n|$)", 1), F.lit(""))
    parsed = records.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([0-9a-f]+)").alias("stated"),
        (F.octet_length("record") - F.octet_length("head") - 8 == field("Content-Length", r"(\d+)").cast("long")).alias("complete"),
    )
    sound = F.col("complete") & (F.col("stated") == F.col("payload_digest"))
    digest = F.when(sound, F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged record of page "), F.coalesce(F.col("page_id").cast("string"), F.lit("null")))).cast("string"))
    return parsed.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared scratch folder and return the archive's index."""
    path = scratch_path(spark, "archives", new_run_id())
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_index(spark, path)
