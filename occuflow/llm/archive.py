"""Content-addressed web archive: each payload stored once, record headers apart.

An archive is a folder with two Parquet tables:

* ``payloads``: one row per distinct payload, keyed by its SHA-256;
* ``headers``: one row per captured page with the exact WARC header block and
  the SHA-256 of its payload.

Joining the two gives back every original record. A payload that several
pages share is written as a ``response`` for the page with the largest id and
as ``revisit`` records for the others, unless it is shorter than
``min_revisit_bytes``: then every page keeps its own response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"


def _line(name: str, value: Column) -> Column:
    """One header line; null (so skipped by ``concat_ws``) where there is no value."""
    return F.concat(F.lit(f"{name}: "), value)


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_URN}"), page_id.cast("string"), F.lit(">"))


def _header(captured_at: str) -> Column:
    """The WARC/1.1 header block of a page, without the blank line that ends it."""
    revisit = F.col("response_id").isNotNull()
    only_revisit = lambda value: F.when(revisit, value)
    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _urn(F.col("page_id"))),
        _line("WARC-Date", F.lit(captured_at)),
        # A line break inside an address would start a new header line.
        _line("WARC-Target-URI", F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Profile", only_revisit(F.lit(REVISIT_PROFILE))),
        _line("WARC-Refers-To", only_revisit(_urn(F.col("response_id")))),
        _line("Content-Type", F.lit("text/html")),
        _line("Content-Length", F.when(revisit, "0").otherwise(F.col("n_bytes").cast("string"))),
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Archive ``pages`` (page_id, url, html; other columns are ignored) in the new ``folder``.

    The payload is the page's html in UTF-8; a null html is an empty payload
    and a null url leaves the address line out. ``page_id`` must be unique and
    not null. No pages give an archive without records.
    """
    captured = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha256", F.sha2("payload", 256))

    # Each task first reduces the copies it holds to one, so a payload shared
    # by a large part of the pages is shuffled once per task.
    captured.groupBy("sha256").agg(
        F.max("page_id").alias("latest_id"), F.any_value("payload").alias("payload")
    ).write.parquet(f"{folder}/payloads")

    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("sha256", "latest_id")
    repeated = (F.col("n_bytes") >= min_revisit_bytes) & (F.col("latest_id") != F.col("page_id"))
    (
        captured.select("page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n_bytes"))
        .join(stored, "sha256")
        .withColumn("response_id", F.when(repeated, F.col("latest_id")))
        .select("page_id", "sha256", _header(captured_at).alias("header"))
        .write.parquet(f"{folder}/headers")
    )


def _field(name: str) -> Column:
    """The value of a header line; null where the record has no such line.

    Only line feeds end a line here, not the other separators that Unicode knows.
    """
    found = F.regexp_extract("header", rf"(?md)^{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def _page_of(urn: Column) -> Column:
    return F.regexp_extract(urn, rf"^<{RECORD_URN}(-?\d+)>$", 1).cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its full payload, whether it was stored as response or revisit.

    Columns: page_id, record_type, refers_to, url, header, payload,
    payload_bytes, payload_sha1 and ``verified``: whether the stored bytes
    still have the SHA-256 that addresses them and the SHA-1 in the header.
    The facts about a payload are computed before the join, so a reader that
    leaves ``payload`` out moves no payload bytes.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "sha256",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_sha1"),
        (F.sha2("payload", 256) == F.col("sha256")).alias("intact"),
    )
    headers = spark.read.parquet(f"{folder}/headers").select(
        _page_of(_field("WARC-Record-ID")).alias("page_id"),
        _field("WARC-Type").alias("record_type"),
        F.when(_field("WARC-Refers-To").isNotNull(), _page_of(_field("WARC-Refers-To"))).alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Payload-Digest").alias("header_digest"),
        "header",
        "sha256",
    )
    same = F.col("header_digest") == F.concat(F.lit("sha1:"), F.col("payload_sha1"))
    return headers.join(payloads, "sha256").select(
        "page_id", "record_type", "refers_to", "url", "header", "payload", "payload_bytes", "payload_sha1",
        (F.col("intact") & same).alias("verified"),
    )


def record_bytes() -> Column:
    """The bytes of a record of ``read_archive`` as a WARC file holds them: a revisit has an empty block."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return F.concat(F.encode(F.concat("header", F.lit("\r\n\r\n")), "UTF-8"), block, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
