"""Convert legacy ARC crawls to WARC with payload deduplication.

Files are read twice so that payloads are never shuffled or staged. The first pass keeps only headers and digests
to identify duplicates. The second writes the remaining records directly from their ARC files.
"""

from collections.abc import Iterator, Mapping
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    octet_length,
    sha1,
    struct,
    unix_seconds,
    when,
)

from meterline.llm import warc
from meterline.llm.arc import DESCRIPTION_SCHEME, read_arc
from meterline.llm.archive_files import write_archives
from meterline.operators.numbering import running_total
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize

# Size limit for the duplicate lists broadcast by each second-pass job. It may be exceeded by one file's list.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

HTTP_RESPONSE = "application/http;msgtype=response"

# SHA-1 collisions have been published, so size and checksum must match as well.
_PAYLOAD = ["payload_digest", "payload_bytes", "payload_crc32"]


def convert_arc(
    files: DataFrame,
    output_dir: str,
    min_revisit_bytes: int | None = 0,
    preference: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Convert ARC files from `read_archive_files` to `.warc.gz` files in the new directory `output_dir`.

    A `filedesc` becomes a `warcinfo`, an HTTP or DNS response a `response`, and anything else a `resource`. Blocks are
    preserved byte for byte, and header lines are stored in `ARC-Header-Line`. Ids are derived from file and offset.

    HTTP responses with identical payloads of at least `min_revisit_bytes`, including empty ones, are deduplicated: one
    remains a response and the rest become `revisit` records. None disables this. The response kept has the highest
    `preference`, an expression over the `read_arc` columns, or by default the earliest capture time. Nulls rank last,
    and ties are broken by id.

    A large crawl can be converted incrementally, with one directory per batch. Pass the results of previous batches as
    `earlier` to avoid storing their payloads again: all matching captures become revisits of the existing response.

    Returns the `read_arc` rows without payloads, plus `record_id`, `record_type` and `refers_to`. These are null for
    unreadable rows, which have a `problem`. Empty input produces a directory with no records.
    """
    files = files.select("file", "content")
    index = materialize(
        _with_record_id_and_type(read_arc(files, with_payloads=False)).drop("payload")
    )
    revisits = materialize(
        _find_revisits(index, min_revisit_bytes, preference, earlier)
    )
    full_batches = (
        _full_records(_with_record_id_and_type(read_arc(batch)))
        for batch in _batch_files_with_revisits(files, revisits)
    )
    write_archives(
        chain(full_batches, [_revisit_records(revisits)]), output_dir, warc.WARC_SUFFIX
    )

    references = revisits.select(
        "file", "number", col("original.record_id").alias("refers_to")
    )
    record_type = when(col("refers_to").isNotNull(), warc.REVISIT).otherwise(
        col("record_type")
    )
    return index.join(references, ["file", "number"], "left").withColumn(
        "record_type", record_type
    )


def verify_conversion(arc_files: DataFrame, warc_files: DataFrame) -> DataFrame:
    """Return `file`, `offset`, `url` and `finding` for any ARC data not correctly preserved in the WARC files.

    Findings are `missing` (absent from the WARC files), `doubled` (duplicated in them), `altered` (header line, HTTP
    headers or payload differ), `dangling` (a revisit whose response is missing or corrupt) and `unreadable` (an ARC
    byte range that could not be converted). Extra WARC records are ignored, so one batch can be checked against the
    output of all batches. The ARC files must be at the paths they were converted from. Each file is read once, and
    payloads are not shuffled.
    """
    written = warc.read_warc(
        warc_files.select("file", "content"), with_payloads=False
    ).dropna(subset="record_id")
    head_digest = _head_digest(warc.header_field("ARC-Header-Line"))
    payload_key = struct(*_PAYLOAD)
    is_valid = col("problem").isNull()
    summaries = materialize(
        written.groupBy("record_id").agg(
            count("*").alias("copies"),
            F.max("refers_to").alias("refers_to"),
            F.max(when(is_valid, head_digest)).alias("written_head"),
            F.max(when(is_valid & col("refers_to").isNull(), payload_key)).alias(
                "written_payload"
            ),
        )
    )
    full_records, revisits = (
        summaries.filter(col("refers_to").isNull() == is_full)
        for is_full in (True, False)
    )
    originals = full_records.select(
        col("record_id").alias("refers_to"), "written_payload"
    )
    resolved = full_records.unionByName(
        salted_lookup_join(revisits.drop("written_payload"), originals, ["refers_to"])
    )

    records = _with_record_id_and_type(
        read_arc(arc_files.select("file", "content"), with_payloads=False)
    )
    digest_columns = [
        _head_digest(col("header_line")).alias("head"),
        payload_key.alias("payload"),
    ]
    expected = records.select(
        "file",
        "offset",
        "url",
        "problem",
        _id_at("offset").alias("record_id"),
        *digest_columns
    )
    is_match = col("head").eqNullSafe(col("written_head")) & col("payload").eqNullSafe(
        col("written_payload")
    )
    finding = (
        when(~is_valid, "unreadable")
        .when(col("copies").isNull(), "missing")
        .when(col("copies") > 1, "doubled")
        .when(
            col("refers_to").isNotNull() & col("written_payload").isNull(), "dangling"
        )
        .when(~is_match, "altered")
    )
    joined = expected.join(resolved, "record_id", "left")
    return joined.select("file", "offset", "url", finding.alias("finding")).dropna(
        subset="finding"
    )


def _head_digest(header_line: Column) -> Column:
    return sha1(concat(header_line.cast("binary"), lit(b"\n"), "http_head"))


def _with_record_id_and_type(records: DataFrame) -> DataFrame:
    url = col("url")
    record_type = (
        when(url.startswith(DESCRIPTION_SCHEME), "warcinfo")
        .when(_is_http() | url.startswith("dns:"), "response")
        .when(url.isNotNull(), "resource")
    )
    return records.withColumns(
        {
            "record_id": when(url.isNotNull(), _id_at("offset")),
            "record_type": record_type,
        }
    )


def _find_revisits(
    index: DataFrame,
    min_bytes: int | None,
    preference: Column | None,
    earlier: DataFrame | None,
) -> DataFrame:
    """Return duplicate responses with their `original`. Map-side aggregation and a salted join handle skew."""
    is_eligible = (
        _is_http()
        & (col("record_type") == "response")
        & (col("payload_bytes") >= min_bytes)
    )
    rank = -unix_seconds("captured_at") if preference is None else preference

    def get_candidates(records: DataFrame, is_written: bool) -> DataFrame:
        ranked = struct(
            lit(is_written).alias("is_written"),
            rank.alias("rank"),
            "record_id",
            "url",
            "captured_at",
        )
        return records.filter(is_eligible).select(*_PAYLOAD, ranked.alias("original"))

    candidates = (
        get_candidates(index, False)
        if earlier is None
        else get_candidates(index, False).union(get_candidates(earlier, True))
    )
    best = F.max("original").alias("original")
    originals = (
        candidates.groupBy(*_PAYLOAD)
        .agg(best, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    matches = salted_lookup_join(
        index.filter(is_eligible),
        materialize(originals.drop("copies")),
        _PAYLOAD,
        "inner",
    )
    return matches.filter(col("record_id") != col("original.record_id"))


def _batch_files_with_revisits(
    files: DataFrame, revisits: DataFrame
) -> Iterator[DataFrame]:
    """Yield all files with their revisit record numbers, batched by file name range to limit broadcast size."""
    size = 4 * count("*") + octet_length("file")
    skipped = revisits.groupBy("file").agg(
        collect_list("number").alias("skipped"), size.alias("size")
    )
    skipped = materialize(running_total(skipped, ["file"], weight="size"))
    batches = skipped.groupBy(floor(col("running_total") / MAX_BROADCAST_BYTES)).agg(
        F.min("file").alias("first")
    )
    boundaries = sorted(row.first for row in batches.collect())[1:]
    for start, end in pairwise(["", *boundaries, None]):
        in_range = (col("file") >= start) & (
            lit(True) if end is None else col("file") < end
        )
        yield files.filter(in_range).join(
            broadcast(skipped.filter(in_range).select("file", "skipped")),
            "file",
            "left",
        )


def _full_records(records: DataFrame) -> DataFrame:
    declared_type = when(col("content_type").contains("/"), col("content_type"))
    content_type = coalesce(
        when(_is_http(), HTTP_RESPONSE), declared_type, lit("application/octet-stream")
    )
    fields = {"WARC-Type": col("record_type"), "Content-Type": content_type}
    valid_records = records.filter(col("problem").isNull())
    return valid_records.select(
        _record(fields, concat("http_head", "payload"), col("block_digest"))
    )


def _revisit_records(revisits: DataFrame) -> DataFrame:
    """Serialize WARC revisit records, each with its own HTTP headers as the block."""
    fields = {
        "WARC-Type": lit(warc.REVISIT),
        "Content-Type": lit(HTTP_RESPONSE),
        "WARC-Profile": lit(warc.IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": warc.format_warc_date(col("original.captured_at")),
    }
    return revisits.select(
        _record(fields, col("http_head"), warc.sha1_base32(col("http_head")))
    )


def _record(
    fields: Mapping[str, Column], block: Column, block_digest: Column
) -> Column:
    capture_fields = {
        "WARC-Target-URI": col("url"),
        "WARC-IP-Address": when(~col("address").isin("0", "0.0.0.0"), col("address")),
        "WARC-Warcinfo-ID": _id_at("description_offset"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
    }
    all_fields = {
        **fields,
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc.format_warc_date(col("captured_at")),
        **{
            name: when(col("record_type") != "warcinfo", value)
            for name, value in capture_fields.items()
        },
        "WARC-Block-Digest": concat(lit("sha1:"), block_digest),
        "ARC-Header-Line": col("header_line"),
    }
    return warc.format_record(all_fields, block).alias("record")


def _id_at(offset: str) -> Column:
    return warc.record_id(concat("file", lit("#"), col(offset).cast("string")))


def _is_http() -> Column:
    return octet_length("http_head") > 0
