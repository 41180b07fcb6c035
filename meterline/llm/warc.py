"""Serialize columns to WARC records (ISO 28500, version 1.1) and parse records from WARC files."""

import re
import string
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    trim,
    upper,
    when,
)

from meterline.functions.times import from_iso_8601
from meterline.llm.archive_files import ArchiveCursor, Header, split_records
from meterline.llm.frames import let
from meterline.operators.skew import salted_lookup_join

WARC_SUFFIX = ".warc.gz"
REVISIT = "revisit"
# Standard profile URI for a revisit record whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CRLF = "\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def record_id(url: Column) -> Column:
    """Return the UUIDv5 of a URL as a URN, so that ids are deterministic across reruns and task retries."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), url.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def sha1_base32(data: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, converting each group of five hex digits to four Base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *[
                lpad(conv(substring(digest, pos, 5), 16, 32), 4, "0")
                for pos in range(1, 41, 5)
            ]
        )

    digits = (string.digits + string.ascii_uppercase)[:32]
    return translate(
        let(sha1(data), hex_to_base32), digits, f"{string.ascii_uppercase}234567"
    )


def format_warc_date(timestamp: Column) -> Column:
    """Format a timestamp as a WARC date in UTC, regardless of the session time zone."""
    as_json = to_json(
        array(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"},
    )
    return btrim(as_json, lit('["]'))


def format_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null header fields and adding the block's `Content-Length`."""
    fields = {**fields, "Content-Length": octet_length(block).cast("string")}
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    blank_line = lit(2 * _CRLF.encode())
    return concat(
        concat_ws(_CRLF, lit("WARC/1.1"), *header_lines).cast("binary"),
        blank_line,
        block,
        blank_line,
    )


def read_warc(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Parse WARC files with `split_records`, adding the raw `header` and its main fields (null if missing).

    If a block does not match its declared SHA-1, the record's `problem` is `wrong_digest`. The payload columns describe
    the stored payload, and revisit records have none; use `with_originals` to resolve them.
    """
    declared_digest = upper(
        regexp_extract(
            header_field("WARC-Block-Digest"), "(?i)^sha1:([A-Z2-7]{32})$", 1
        )
    )
    has_digest_mismatch = (declared_digest != "") & (
        declared_digest != col("block_digest")
    )
    return split_records(
        files, lambda: _read_header, "header string", with_payloads
    ).withColumns(
        {
            "record_type": header_field("WARC-Type"),
            "record_id": header_field("WARC-Record-ID"),
            "url": header_field("WARC-Target-URI"),
            "captured_at": from_iso_8601(header_field("WARC-Date")),
            "content_type": header_field("Content-Type"),
            "refers_to": header_field("WARC-Refers-To"),
            "problem": coalesce("problem", when(has_digest_mismatch, "wrong_digest")),
        }
    )


def with_originals(records: DataFrame) -> DataFrame:
    """Add an `original` struct with the record that holds each row's payload, or null if that record is missing.

    `records` should be materialized `read_warc` output.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    row_struct = struct("*").alias("original")
    non_revisits = records.filter(~is_revisit).select("*", row_struct)
    originals = non_revisits.select(col("record_id").alias("refers_to"), "original")
    return non_revisits.unionByName(
        salted_lookup_join(records.filter(is_revisit), originals, ["refers_to"])
    )


def header_field(name: str) -> Column:
    """Extract a field from the `header` column of `read_warc` output, or null if it is missing or empty."""
    return nullif(trim(regexp_extract("header", rf"(?i)\n{name}:([^\r]*)", 1)), lit(""))


def _read_header(cursor: ArchiveCursor) -> Header | None:
    if cursor.peek(0, 5) != b"WARC/":
        return None
    header = cursor.through(2 * _CRLF.encode())
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    return length_match and Header(
        len(header), int(length_match[1]), {"header": header.decode(errors="replace")}
    )
