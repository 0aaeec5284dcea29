"""A web archive that stores each payload once and keeps every record's own header.

``store`` turns pages into WARC 1.1 records in two Parquet tables: ``payloads``, one row
for each distinct payload under its SHA-256 digest, and ``headers``, one row for each
record with its exact header text.  ``restore`` joins the two, recomputes every
payload's digest, and gives the records back: as values parsed from the headers, and
as the bytes of a WARC file's record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.store import fresh_root
from panelspark.sources.tables import read_table

REVISIT_BYTES = 100  # equal payloads of at least this size are revisits of the first
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"


def store(pages: DataFrame, archive: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write a record for every row to new tables under ``archive``.

    Of the records with equal payloads of at least 100 bytes, the one with the least id
    is the response and the others are revisits of it.  Null pages have empty payloads,
    null addresses an empty target.  Rows that share the least id are all responses, as
    are rows of a payload that has no id at all.
    """
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    records = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    once = records.groupBy("digest").agg(F.min("id").alias("first_id"), F.first("payload").alias("payload"))
    once.write.parquet(f"{archive}/payloads")

    firsts = pages.sparkSession.read.parquet(f"{archive}/payloads").select("digest", "first_id", F.length("payload").alias("size"))
    rows = records.select("id", "url", "digest").join(firsts, "digest")
    revisit = (F.col("size") >= REVISIT_BYTES) & F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    http = F.concat_ws(
        _LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=UTF-8"), F.concat(F.lit("Content-Length: "), F.col("size")), F.lit(_LINE)
    )
    rows = rows.select("*", revisit.alias("revisit"), http.alias("http"))

    def field(name, value):
        return F.concat(F.lit(f"{name}: "), value)

    def urn(column):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    header = F.concat_ws(
        _LINE,
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", urn("id")),
        field("WARC-Target-URI", target),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(F.col("revisit"), field("WARC-Refers-To", urn("first_id"))),
        F.when(F.col("revisit"), field("WARC-Profile", F.lit(_PROFILE))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("size"))),
        F.lit(_LINE),
    )
    rows.select("id", "digest", F.concat(header, "http").alias("header")).write.parquet(f"{archive}/headers")


def restore(spark: SparkSession, archive: str) -> DataFrame:
    """The records of an archive, rebuilt from its two tables.

    ``id``, ``url``, ``record_type``, ``refers_to`` (the response's id, for revisits) come
    from the headers; ``payload`` is the full page also for revisits, ``payload_bytes`` and
    ``payload_digest`` are measured on it; ``record`` is the record as in a WARC file, where
    revisits have no payload.  A payload that doesn't match its digest stops the job.
    """
    payloads = spark.read.parquet(f"{archive}/payloads").select("digest", "payload")
    headers = spark.read.parquet(f"{archive}/headers")
    id_type = headers.schema["id"].dataType

    def value(name):
        return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)

    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:([^\r\n]*)>\r\n", 1)
    records = headers.select(
        "id",
        "header",
        value("WARC-Target-URI").alias("url"),
        value("WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast(id_type).alias("refers_to"),
        F.regexp_extract("header", r"\r\nWARC-Payload-Digest: sha256:([0-9a-f]+)\r\n", 1).alias("digest"),
    )
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
    fault = F.raise_error(F.concat(F.lit("payload doesn't match its digest "), F.col("digest")))
    rebuilt = records.join(payloads, "digest").withColumn("_measured", F.sha2("payload", 256))
    return rebuilt.select(
        "id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("_measured") == F.col("digest"), F.col("_measured")).otherwise(fault).alias("payload_digest"),
        record.alias("record"),
    )


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and read them back: page_id, payload_bytes, payload_digest, record_type, refers_to, record_bytes.

    All sizes and digests are measured on the rebuilt records.
    """
    archive = f"{fresh_root(spark, source_dir, 'page_archive')}/archive"
    store(read_table(spark, source_dir, "pages"), archive)
    return restore(spark, archive).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", F.length("record").cast("bigint").alias("record_bytes")
    )
