"""Read and write WARC 1.1 archives, using revisit records for duplicate payloads.

Each record is a separate gzip member, so it can be indexed by offset. All I/O goes through Spark's
file writer and reader, so any storage that Spark supports works, and an executor failure leaves no
partial or duplicate archives.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    struct,
    timestamp_add,
    try_to_timestamp,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seasonlake.folders import Folder
from seasonlake.llm.frames import IdBloomFilter, null_safe_join
from seasonlake.llm.workers import map_batches, text_or_empty
from seasonlake.session import truncate_lineage

RECORDS_PER_BATCH = 256

_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10
_BLANK_LINE = b"\r\n\r\n"
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "original_id": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_FIELDS, pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 1000
) -> None:
    """Write ``page_id``, ``url``, ``html`` and ``fetched_at`` to a new ``folder``, one file per task.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id is
    written as the response and the rest as revisits. Null html defaults to an empty string, null
    URLs to ``about:blank`` and null timestamps to the epoch; null ids sort first. Line breaks in
    URLs are percent-encoded. Duplicate rows produce duplicate records, empty input produces no
    records, and extra columns are ignored.
    """
    captures = pages.select(
        col("page_id").cast("long").alias("doc_id"),
        _escape_newlines(coalesce("url", lit("about:blank"))).alias("url"),
        _format_warc_date(col("fetched_at")).alias("date"),
        text_or_empty("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    revisits = _find_revisits(
        captures.where(octet_length("payload") >= min_revisit_bytes)
    )
    candidates, unaffected = IdBloomFilter(revisits).split(captures)
    with_originals = null_safe_join(candidates, revisits, ["doc_id", "content"], "left")
    records = with_originals.unionByName(unaffected, allowMissingColumns=True).select(
        _format_record().alias("record")
    )

    # Spark's text writer requires a line separator, so use it as each gzip member's final zero byte.
    members = map_batches(records, _compress, "member binary").select(
        col("member").cast("string")
    )
    members.write.text(folder, compression="none", lineSep="\0")
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the ``.warc.gz`` files in ``folder``.

    Returns ``page_id``, ``url``, ``fetched_at``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1), the ``archive``, ``offset`` and ``length`` of the gzip member, and
    optionally the ``payload``. A revisit reports the size and digest of the original payload. A
    corrupt record fails the read. Each task holds one compressed archive in memory at a time.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _parse_archive(
                    path, memoryview(content.as_buffer()), with_payloads
                )
                while chunk := list(islice(records, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    records = map_batches(
        files.select("path", "content"),
        parse_batches,
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.select(
        _parse_page_id("record_id").alias("page_id"),
        "url",
        try_to_timestamp("date").alias("fetched_at"),
        "record_type",
        _parse_page_id("original_id").alias("refers_to"),
        *("payload_bytes", "payload_digest", "archive", "offset", "length"),
        *(["payload"] if with_payloads else []),
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return each duplicate's ``doc_id`` and ``content``, with the largest id as ``original``."""
    digests = truncate_lineage(captures.drop("payload"))
    original = F.max(struct("doc_id", "url", "date")).alias("original")
    duplicate_groups = (
        digests.groupBy("content").agg(original, count("*").alias("n")).where("n > 1")
    )
    duplicates = null_safe_join(
        digests.select("doc_id", "content").distinct(),
        duplicate_groups.drop("n"),
        ["content"],
    )
    return truncate_lineage(duplicates.where("NOT doc_id <=> original.doc_id"))


def _format_record() -> Column:
    is_revisit = isnotnull("original")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    block = concat(http_header, when(is_revisit, "").otherwise(col("payload")))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _format_record_id("doc_id"),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
            "WARC-Profile": when(is_revisit, profile),
            "WARC-Refers-To": when(is_revisit, _format_record_id("original.doc_id")),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": col("original.date"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(block),
        },
    )
    return concat(warc_header, block, lit(_BLANK_LINE.decode())).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including the terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _format_record_id(page_id: str) -> Column:
    return concat_ws("", lit("<urn:x-page:id:"), col(page_id), lit(">"))


def _parse_page_id(record_id: str) -> Column:
    return regexp_extract(record_id, r"^<urn:x-page:id:(-?\d+)>$", 1).try_cast("long")


def _escape_newlines(url: Column) -> Column:
    return replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _format_warc_date(timestamp: Column) -> Column:
    """Format ``timestamp`` in UTC with second precision, regardless of the session time zone."""
    seconds = coalesce(unix_seconds(timestamp.cast("timestamp")), lit(0))
    utc_time = timestamp_add(
        "SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z"))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [
            _gzip_without_trailing_zero(record.as_buffer()) for record in batch[0]
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _gzip_without_trailing_zero(record: pa.Buffer) -> bytes:
    """Gzip ``record`` and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended first.
    """
    member = zlib.compress(record, 3, _GZIP)
    return (member + zlib.compress(b"", 1, _GZIP) if member[-1] else member)[:-1]


def _parse_archive(
    path: str, content: memoryview, with_payloads: bool
) -> Iterator[dict]:
    offset = 0
    while offset < len(content):
        try:
            data, length = _inflate_member(content[offset:])
            for record in _parse_records(data, with_payloads):
                yield record | {"archive": path, "offset": offset, "length": length}
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(
                f"damaged record at byte {offset} of {path}: {error}"
            ) from error
        offset += length


def _inflate_member(content: memoryview) -> tuple[bytes, int]:
    """Decompress the first gzip member in ``content`` and return its data and compressed size."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    for start in range(0, len(content), _READ_BYTES):
        chunk = content[start : start + _READ_BYTES]
        parts.append(decompressor.decompress(chunk))
        if decompressor.eof:
            return b"".join(parts), start + len(chunk) - len(decompressor.unused_data)
    raise ValueError("the archive breaks off")


def _parse_records(data: bytes, with_payloads: bool) -> Iterator[dict]:
    start = 0
    while start < len(data):
        fields, start = _parse_header(data, start)
        end = start + int(fields["content-length"])
        if end < start or not data.startswith(_BLANK_LINE, end):
            raise ValueError("the record does not end where it says")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_capture(fields, data[start:end], with_payloads)
        start = end + len(_BLANK_LINE)


def _parse_capture(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    http_fields, start = (
        _parse_header(block, 0) if block.startswith(b"HTTP/") else ({}, 0)
    )
    record = {column: fields.get(name) for column, name in _FIELDS.items()}
    declared_digest = _sha1_to_hex(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        size = (
            int(http_fields["content-length"])
            if "content-length" in http_fields
            else None
        )
        return record | {"payload_bytes": size, "payload_digest": declared_digest}
    payload = block[start:]
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise ValueError("the payload does not match its digest")
    output_payload = payload if with_payload else None
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": output_payload,
    }


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start``, returning fields by lowercase name and the content offset."""
    end = data.index(_BLANK_LINE, start)
    pairs = (
        line.partition(":")
        for line in data[start:end].decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, end + len(
        _BLANK_LINE
    )


def _sha1_to_hex(digest: str) -> str | None:
    """Convert a base16 or base32 ``sha1:`` digest to hex. Return None for other algorithms."""
    algorithm, _, value = digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
