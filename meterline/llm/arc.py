"""Reader for ARC, the web crawl format that preceded WARC (Burner and Kahle, "ARC file format", 1996).

A record is a header line followed by a block, whose length is the header's last field. The first record, `filedesc`,
describes the file. Its block starts with the format version, 1 or 2, which determines the header fields.
"""

import re
import string
from urllib.parse import quote_from_bytes

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    replace,
    rpad,
    timestamp_seconds,
)

from meterline.functions.times import from_iso_8601
from meterline.llm.archive_files import ArchiveCursor, Header, split_records

DESCRIPTION_SCHEME = "filedesc:"

FIELD_SCHEMA = """
    version int, header_line string, url string, address string, date string, content_type string, status string,
    checksum string, location string, description_offset bigint, description_date string"""

# Fields are space-delimited, but crawlers also left spaces in URLs and content types. Address and date disambiguate.
_START = r"(?P<url>\S.*?) (?P<address>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,16}) (?P<content_type>.*?) "
_VERSION_2_FIELDS = (
    r"(?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ "
)
_LENGTH = r"(?P<length>\d{1,18})"
HEADER_LINES = {
    2: re.compile(_START + _VERSION_2_FIELDS + _LENGTH),
    1: re.compile(_START + _LENGTH),
}


class _ArcHeaderReader:
    """Parses one file's header lines using the version of the latest `filedesc`, since files may be concatenated.

    If that record is missing, each line is parsed with the highest version that matches.
    """

    def __init__(self) -> None:
        self._versions = list(HEADER_LINES)
        self._description = {}

    def __call__(self, cursor: ArchiveCursor) -> Header | None:
        raw_line = cursor.through(b"\n")
        line = quote_from_bytes(raw_line.rstrip(), safe=f"{string.punctuation} ")
        versions = self._versions
        is_description = line.startswith(DESCRIPTION_SCHEME)
        if is_description:
            versions = [
                version
                for version in HEADER_LINES
                if cursor.peek(len(raw_line), 2) == b"%d " % version
            ]
        for version in versions:
            if match := HEADER_LINES[version].fullmatch(line):
                if is_description:
                    self._versions = versions
                    self._description = {
                        "description_offset": cursor.offset,
                        "description_date": match["date"],
                    }
                fields = {
                    "version": version,
                    "header_line": line,
                    **match.groupdict(),
                    **self._description,
                }
                return Header(len(raw_line), int(fields.pop("length")), fields)
        return None


def read_arc(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Parse ARC files with `split_records`, adding the `FIELD_SCHEMA` columns and a `captured_at` timestamp.

    Header bytes outside printable ASCII are percent-encoded, as are spaces in `url`. Fields that are `-` or absent
    from the format version are null. Short dates are zero-padded; invalid dates fall back to the `filedesc` date,
    then to the Unix epoch.
    """
    nullable_columns = {
        name: nullif(name, lit("-")) for name in ("address", "checksum", "location")
    }
    return split_records(
        files, _ArcHeaderReader, FIELD_SCHEMA, with_payloads
    ).withColumns(
        {
            **nullable_columns,
            "url": replace("url", lit(" "), lit("%20")),
            "status": col("status").try_cast("int"),
            "captured_at": coalesce(
                _parse_arc_timestamp("date"),
                _parse_arc_timestamp("description_date"),
                timestamp_seconds(lit(0)),
            ),
        }
    )


def _parse_arc_timestamp(column: str) -> Column:
    return from_iso_8601(
        regexp_replace(
            rpad(column, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
        )
    )
