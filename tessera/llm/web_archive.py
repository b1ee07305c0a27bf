"""A web archive that keeps each payload once, under its SHA-256 digest.

``headers`` holds the exact header of every WARC record, ``payloads`` the bytes of each
distinct payload.  A join puts the original records together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are always archived as responses of their own.
REVISIT_BYTES = 1000
_END = "\r\n"


def _header(captured_at: str) -> Column:
    """Header of a WARC 1.1 record from ``page_id``, ``url``, ``sha1``, ``n_bytes``, ``type`` and ``refers_to``."""
    revisit = F.col("type") == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit("0")).otherwise(F.col("n_bytes").cast("string"))),
    ]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2))  # concat_ws leaves NULL lines out


def write_archive(pages: DataFrame, path: str, *, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    The payload is the html in UTF-8; NULL counts as empty.  Of records with equal
    payloads of at least ``REVISIT_BYTES`` bytes the one with the largest ``page_id`` is
    the response and the others revisit it (rows that share this id are all responses).
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("n_bytes"))
    holders = known.groupBy("digest").agg(F.max("page_id").alias("holder")).checkpoint()
    revisit = (F.col("n_bytes") >= REVISIT_BYTES) & (F.col("page_id") < F.col("holder"))
    (
        known.join(holders, "digest")
        .withColumn("type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("holder")))
        .select("page_id", "digest", _header(captured_at).alias("header"))
        .write.option("compression", "zstd").parquet(f"{path}/headers")
    )
    (
        pages.select("page_id", "html").join(holders, F.col("page_id").eqNullSafe(F.col("holder")))
        .select("digest", payload.alias("payload")).filter(F.sha2("payload", 256) == F.col("digest"))
        .write.option("compression", "zstd").parquet(f"{path}/payloads")
    )


def _field(name: str, pattern: str) -> Column:
    return F.regexp_extract("header", f"(?m)^{name}: {pattern}\\r?$", 1)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, from its header and its payload's stored bytes.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and
    ``refers_to``.  Stored bytes that no longer have their digest raise an error.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    sums = stored.select("digest", intact.alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")).distinct()
    return spark.read.parquet(f"{path}/headers").join(sums, "digest").select(
        "page_id", "payload_bytes", "payload_digest", _field("WARC-Type", "(\\w+)").alias("record_type"),
        F.expr("try_cast(regexp_extract(header, '(?m)^WARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) as bigint)").alias("refers_to"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id`` and ``record``: the exact bytes of every WARC record; a revisit has no payload."""
    stored = spark.read.parquet(f"{path}/payloads").dropDuplicates(["digest"])
    block = F.when(_field("WARC-Type", "(\\w+)") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    end = F.lit((_END * 2).encode())
    return spark.read.parquet(f"{path}/headers").join(stored, "digest").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), block, end).alias("record")
    )
