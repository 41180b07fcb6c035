"""Read and write web archives: length-prefixed records, either uncompressed or one gzip member each.

All I/O goes through Spark, so any storage it supports works and a failed task leaves no partial file. A task loads
one whole file as stored, which Spark limits to 2 GB, but decompresses only one record at a time.
"""

import base64
import copy
import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.filesystem import StoragePath
from meterline.llm.batches import CHUNK_BYTES

RECORDS_PER_FILE = 10_000
GZIP_LEVEL = 4
READ_BYTES = 16 * 1024
# Larger blocks are buffered only after verifying that the record ends where its header says.
MAX_UNCHECKED_BYTES = 4 * 1024 * 1024

# Columns common to all records. An HTTP response block is split into `http_head` and `payload`; any other block is
# all payload. Digests are base32-encoded SHA-1. `offset` is measured in decompressed bytes.
RECORD_SCHEMA = """
    file string, number int, offset bigint, problem string, http_head binary, payload binary, payload_bytes bigint,
    payload_digest string, payload_crc32 bigint, block_digest string"""

_GZIP_START, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n|\Z")


class Header(NamedTuple):
    """A parsed record header: its size in bytes, the declared block size, and its field values by column name."""

    size: int
    block_size: int
    fields: dict


class _Chunks(Iterator[bytes]):
    """Iterates over a file's decompressed chunks, starting at `position` in the stored bytes.

    Iteration stops early at a corrupt or truncated gzip member, leaving its position in `unfinished`.
    """

    def __init__(self, content: bytes, position: int = 0):
        self.unfinished: int | None = None
        self._content = content
        self._position = position
        self._member = None

    def __next__(self) -> bytes:
        if not (raw := self._content[self._position : self._position + READ_BYTES]):
            raise StopIteration
        if not self._content.startswith(_GZIP_START):
            self._position += len(raw)
            return raw
        if self._member is None:
            self._member, self.unfinished = (
                zlib.decompressobj(_GZIP_WINDOW),
                self._position,
            )
        try:
            chunk = self._member.decompress(raw)
        except zlib.error:
            self._member, self._position = None, len(self._content)
            raise StopIteration from None
        self._position += len(raw) - len(self._member.unused_data)
        if self._member.eof:
            self._member = self.unfinished = None
        return chunk

    def fork(self) -> "_Chunks":
        """Return an independent copy of this iterator at its current position."""
        clone = copy.copy(self)
        clone._member = self._member and self._member.copy()
        return clone


class ArchiveCursor:
    """A cursor over a file's decompressed bytes, with arbitrary lookahead.

    A corrupt gzip member is treated as EOF until `resume` advances to the next member.
    """

    def __init__(self, content: bytes):
        self.offset = 0
        self._content = content
        self._ahead = bytearray()
        self._chunks = _Chunks(content)
        # The EOF offset, cached once `glance` reaches it.
        self._end = math.inf

    def peek(self, start: int, size: int) -> bytes:
        while len(self._ahead) < start + size and self._read():
            continue
        return bytes(self._ahead[start : start + size])

    def glance(self, start: int, size: int) -> bytes:
        """Like `peek`, but avoid buffering the intervening bytes when `start` is far ahead."""
        if start <= len(self._ahead) + MAX_UNCHECKED_BYTES:
            return self.peek(start, size)
        if self.offset + start >= self._end:
            return b""
        result, bytes_scanned = b"", len(self._ahead)
        for chunk in self._chunks.fork():
            result += chunk[
                max(0, start - bytes_scanned) : start + size - bytes_scanned
            ]
            bytes_scanned += len(chunk)
            if len(result) == size:
                return result
        self._end = self.offset + bytes_scanned
        return result

    def through(self, delimiter: bytes) -> bytes:
        """Peek up to and including the next `delimiter`, or to EOF if there is none."""
        search_start = 0
        while (index := self._ahead.find(delimiter, search_start)) < 0:
            search_start = max(0, len(self._ahead) - len(delimiter))
            if not self._read():
                return bytes(self._ahead)
        return self.peek(0, index + len(delimiter))

    def skip(self, size: int) -> None:
        del self._ahead[:size]
        self.offset += size

    def resume(self) -> bool:
        """Resume reading after a corrupt gzip member. Return False if reading stopped at the actual end of file."""
        if (corrupt_position := self._chunks.unfinished) is None:
            return False
        start = self._content.find(_GZIP_START, corrupt_position + 1)
        self._chunks, self._end = (
            _Chunks(self._content, start if start >= 0 else len(self._content)),
            math.inf,
        )
        return True

    def _read(self) -> bool:
        chunk = next(self._chunks, None)
        self._ahead += chunk or b""
        return chunk is not None


HeaderReader = Callable[[ArchiveCursor], Header | None]


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read `path` into rows of `file` (the URI) and `content`. Filters on `file` prune the files opened."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(col("_metadata.file_path").alias("file"), "content")


def split_records(
    files: DataFrame,
    reader_factory: Callable[[], HeaderReader],
    field_schema: str,
    with_payloads: bool,
) -> DataFrame:
    """Split `read_archive_files` output into one row per record, with `RECORD_SCHEMA` and the parsed header fields.

    Corruption affects only the records it overlaps. It produces a row whose `problem` is `no_header`, `cut_off`,
    `wrong_length` or `bad_gzip`, and parsing resumes at the next header. If `files` has a `skipped` array column,
    records with those numbers are omitted.
    """
    schema = StructType.fromDDL(f"{RECORD_SCHEMA}, {field_schema}")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(
        file: str, content: bytes, skipped: list[int] | None = None
    ) -> Iterator[dict]:
        skipped_numbers = set(skipped or ())
        for number, (fields, block) in enumerate(
            _iter_records(ArchiveCursor(content), reader_factory())
        ):
            if number not in skipped_numbers:
                block_fields = (
                    {} if block is None else _parse_block(block, with_payloads)
                )
                yield {"file": file, "number": number, **fields, **block_fields}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        buffer, buffered_bytes = [], 0
        for row in (row for file_row in file_rows for row in parse_file(**file_row)):
            buffer.append(row)
            buffered_bytes += (
                len(row["file"])
                + len(row.get("http_head", b""))
                + len(row.get("payload") or b"")
            )
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.mapInArrow(parse_partition, schema)


def write_archives(
    batches: Iterable[DataFrame], output_dir: str, suffix: str, level: int = GZIP_LEVEL
) -> None:
    """Write the binary `record` column of one or more DataFrames to a new `output_dir` as multi-member gzip files.

    Nothing is shuffled. Files are written to a staging directory, which is renamed only once it is complete.
    """

    # The text writer appends a separator to each row. A gzip member ends with the high byte of its size, so a NUL
    # separator completes it. A member of 16 MB or more is followed by an empty member, which does end in NUL.
    @arrow_udf("binary")
    def gzip_without_trailing_nul(records: pa.Array) -> pa.Array:
        members = (
            zlib.compress(record.as_buffer(), level, _GZIP_WINDOW) for record in records
        )
        empty_member = gzip.compress(b"", mtime=0)
        return pa.array(
            [
                (member + empty_member if member[-1] else member)[:-1]
                for member in members
            ],
            pa.binary(),
        )

    staging_dir = f"{output_dir.rstrip('/')}.{uuid.uuid4().hex}.unfinished"
    for records in batches:
        spark = records.sparkSession
        if StoragePath(spark, output_dir).exists():
            raise FileExistsError(output_dir)
        writer = records.select(
            gzip_without_trailing_nul("record").cast("string")
        ).write.mode("append")
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
            staging_dir, compression="none", lineSep="\0"
        )
    for number, name in enumerate(sorted(StoragePath(spark, staging_dir).children())):
        StoragePath(spark, f"{staging_dir}/{name}").move_to(
            StoragePath(spark, f"{staging_dir}/{number:06}{suffix}")
        )
    StoragePath(spark, staging_dir).move_to(StoragePath(spark, output_dir))


def _iter_records(
    cursor: ArchiveCursor, read_header: HeaderReader
) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each record's fields and block, and the first error in each corrupt region between records."""
    is_resyncing = False
    while (first_byte := cursor.peek(0, 1)) or cursor.resume():
        if first_byte in (b"\r", b"\n"):
            cursor.skip(1)
            continue
        problem = "no_header" if first_byte else "bad_gzip"
        if first_byte and (header := read_header(cursor)):
            end = header.size + header.block_size
            boundary_bytes = cursor.glance(end - 2, 3)
            includes_separator = header.block_size >= 2 and boundary_bytes.startswith(
                b"\n\n"
            )
            if len(boundary_bytes) < 2:
                problem = "cut_off"
            elif (
                boundary_bytes[2:] not in (b"", b"\r", b"\n") and not includes_separator
            ):
                problem = "wrong_length"
            else:
                yield {"offset": cursor.offset, **header.fields}, cursor.peek(
                    header.size, header.block_size
                )
                cursor.skip(end)
                is_resyncing = False
                continue
        if not is_resyncing:
            yield {"offset": cursor.offset, "problem": problem}, None
        cursor.skip(len(cursor.through(b"\n")) if first_byte else 0)
        is_resyncing = True


def _parse_block(block: bytes, with_payload: bool) -> dict:
    head_size = (
        _END_OF_HTTP_HEAD.search(block).end() if block.startswith(b"HTTP/") else 0
    )
    payload = block[head_size:]
    return {
        "http_head": block[:head_size],
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": _digest(payload),
        "payload_crc32": zlib.crc32(payload),
        "block_digest": _digest(block),
    }


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()
