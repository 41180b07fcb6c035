"""Tests for reading ARC files and converting them to WARC, using synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import uuid
import zlib
from collections.abc import Iterator
from email.message import Message
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from meterline.llm import arc, arc_to_warc
from meterline.llm import archive_files as reading
from meterline.llm.arc import read_arc
from meterline.llm.arc_to_warc import convert_arc, verify_conversion
from meterline.llm.archive_files import read_archive_files
from meterline.llm.warc import read_warc, with_originals
from meterline.scratch import materialize
from tests.support.compare import collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        "302 fac069150613fe55599cc7fa88aa089d http://moved.example/ 209 x.arc "
        if version == 2
        else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind} {v2_fields}{len(block)}\n".encode("latin-1")
        + block
        + b"\n"
    )


def make_arc_header(version: int) -> bytes:
    return make_arc_record(
        "filedesc://x.arc",
        b"%d 0 Example\nURL IP-address\n" % version,
        version,
        "19960923142103",
    )


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_warc_records(directory: Path) -> Iterator[tuple[Message, bytes]]:
    """Parse WARC records independently of the reader under test, asserting one complete record per gzip member."""
    for file in sorted(directory.glob("[!._]*")):
        assert file.name.endswith(".warc.gz")
        compressed = file.read_bytes()
        while compressed:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(compressed)
            compressed = decompressor.unused_data
            assert decompressor.eof
            if record:
                raw_header, _, rest = record.removeprefix(b"WARC/1.1\r\n").partition(
                    b"\r\n\r\n"
                )
                header = BytesHeaderParser().parsebytes(raw_header)
                block = rest[:-4]
                assert (
                    record.startswith(b"WARC/1.1\r\n")
                    and rest[int(header["Content-Length"]) :] == b"\r\n\r\n"
                )
                assert header["WARC-Block-Digest"] == sha1_digest(block)
                yield header, block


@pytest.fixture
def files_of(spark, tmp_path):
    def make_files_df(**contents: bytes):
        (tmp_path / "arc").mkdir()
        for name, content in contents.items():
            (tmp_path / "arc" / name).write_bytes(content)
        return read_archive_files(spark, str(tmp_path / "arc"))

    return make_files_df


def test_parses_v1_and_v2_headers_regardless_of_compression(files_of):
    record_like_block = HTTP_HEADER + make_arc_record("http://inner.example/", b"x")
    records = [
        make_arc_header(1),
        make_arc_record(
            "http://a.example/two words/\xe9",
            record_like_block,
            kind="text/html; charset=x 200 a b 1 c",
        ),
        b"filedesc://y.arc 0 19970101000000 text/plain 200 - - 0 y.arc 13\n2 0 Example\n\n",
        make_arc_record("http://b.example/", b"", version=2, date="199702030405"),
        make_arc_record(
            "http://c.example/",
            b"HTTP/1.0 404\n\ngone",
            version=2,
            date="19971399000000",
            kind="text/x y",
        ),
    ]
    content = b"".join(records)
    files_df = files_of(
        plain=content,
        members=b"".join(map(gzip.compress, records)),
        one_member=gzip.compress(content),
    )
    records_df = read_arc(files_df).drop("file")
    assert records_df.count() == 15
    _, first, v2_filedesc, second, third = collect_rows(
        records_df.distinct().orderBy("number")
    )

    assert (first["version"], first["url"]) == (1, "http://a.example/two%20words/%E9")
    assert (first["content_type"], first["status"]) == (
        "text/html; charset=x 200 a b 1 c",
        None,
    )
    assert (
        first["http_head"] == HTTP_HEADER
        and first["http_head"] + first["payload"] == record_like_block
    )
    assert (first["offset"], str(first["captured_at"])) == (
        len(records[0]),
        "1996-11-04 14:21:03",
    )
    assert (second["version"], second["status"], second["location"]) == (
        2,
        302,
        "http://moved.example/",
    )
    assert (second["description_offset"], second["payload"]) == (
        v2_filedesc["offset"],
        b"",
    )
    assert [str(row["captured_at"]) for row in (second, third)] == [
        "1997-02-03 04:05:00",
        "1997-01-01 00:00:00",
    ]
    assert (third["content_type"], third["payload"], v2_filedesc["checksum"]) == (
        "text/x y",
        b"gone",
        None,
    )


def test_corrupt_records_do_not_affect_other_records(files_of):
    a, b, c = (
        make_arc_record(f"http://{name}/", HTTP_HEADER + name.encode() * 50)
        for name in "abc"
    )
    large = gzip.compress(
        make_arc_record("http://b/", random.Random(0).randbytes(100_000))
    )
    files_df = files_of(
        too_short=make_arc_header(1) + a + b.replace(b" 86\n", b" 80\n") + c,
        too_long=make_arc_header(1) + a + b.replace(b" 86\n", b" 999999999999\n") + c,
        garbage=make_arc_header(1) + a + b"\x00\xff garbage\nmore\n" + c,
        flipped=gzip.compress(a) + gzip.compress(b)[:-8] + bytes(8) + gzip.compress(c),
        flipped_large=gzip.compress(a)
        + large[:50_000]
        + bytes(8)
        + large[50_008:]
        + gzip.compress(c),
        cut=gzip.compress(a) + large[:50_000],
        other_version=make_arc_header(2)
        + a
        + make_arc_record("http://c/", b"", version=2),
        empty=b"",
    )
    results_by_file = {}
    for row in (
        read_arc(files_df)
        .filter("url IS DISTINCT FROM 'filedesc://x.arc'")
        .orderBy("number")
        .collect()
    ):
        results_by_file.setdefault(row.file.rpartition("/")[2], []).append(
            row.problem or row.url[7]
        )
    assert results_by_file == {
        "too_short": ["a", "wrong_length", "c"],
        "too_long": ["a", "cut_off", "c"],
        "garbage": ["a", "no_header", "c"],
        "flipped": ["a", "bad_gzip", "c"],
        "flipped_large": ["a", "cut_off", "c"],
        "cut": ["a", "cut_off"],
        "other_version": ["no_header", "c"],
    }


def test_conversion_generates_warc_types_ids_dates_and_digests(files_of, tmp_path):
    binary_payload = bytes(range(256)) * 70_000
    records = [
        make_arc_header(1),
        make_arc_record("http://a.example/", HTTP_HEADER + binary_payload),
        make_arc_record(
            "dns:a.example", b"a.example. 60 IN A 192.0.2.7", kind="text/dns"
        ),
        make_arc_record("ftp://a.example/file", b"\xff\x00", kind="no-type"),
    ]
    files_df = files_of(crawl=b"".join(records) + b"garbage").withColumn(
        "skipped", lit("a clashing name")
    )
    report = convert_arc(files_df, str(tmp_path / "warc")).orderBy("number").collect()
    headers, blocks = zip(*read_warc_records(tmp_path / "warc"))

    def get_header_values(name: str) -> list:
        return [header[name] for header in headers]

    assert [*get_header_values("WARC-Type"), None] == [
        row.record_type for row in report
    ]
    assert (
        get_header_values("WARC-Type")
        == ["warcinfo", "response", "response", "resource"]
        and report[4].problem == "no_header"
    )
    assert get_header_values("Content-Type")[1:] == [
        "application/http;msgtype=response",
        "text/dns",
        "application/octet-stream",
    ]
    assert get_header_values("WARC-Date") == ["1996-09-23T14:21:03Z"] + 3 * [
        "1996-11-04T14:21:03Z"
    ]
    ids = [
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{row.file}#{row.offset}').urn}>"
        for row in report[:4]
    ]
    assert get_header_values("WARC-Record-ID") == ids and get_header_values(
        "WARC-Warcinfo-ID"
    ) == [None, *3 * ids[:1]]
    assert get_header_values("WARC-Payload-Digest") == [
        None,
        sha1_digest(binary_payload),
        *map(sha1_digest, blocks[2:]),
    ]
    assert [
        b"%s\n%s\n" % (line.encode(), block)
        for line, block in zip(get_header_values("ARC-Header-Line"), blocks)
    ] == records
    with pytest.raises(FileExistsError):
        convert_arc(files_df.limit(0), str(tmp_path / "warc"))


@pytest.mark.parametrize("min_bytes", [0, 5, None])
def test_duplicate_payloads_become_revisits_of_earliest_capture_and_round_trip(
    spark, files_of, tmp_path, tiny_tasks, monkeypatch, min_bytes
):
    monkeypatch.setattr(arc_to_warc, "MAX_BROADCAST_BYTES", 250)
    rng = random.Random(1)
    choices = [b"", b"tiny", b"a very common page", b"a very common page"]
    payloads = {
        year: rng.choice([*choices, b"only %d" % year]) for year in range(1950, 2010)
    }
    records = [
        make_arc_record(f"http://{year}/", HTTP_HEADER + payload, date=f"{year}0101")
        for year, payload in payloads.items()
    ]
    rng.shuffle(records)
    files_df = files_of(**{f"crawl{i}": b"".join(records[i::4]) for i in range(4)})
    convert_arc(files_df, str(tmp_path / "warc"), min_bytes)

    def get_original_year(year: int) -> int:
        skip_dedup = min_bytes is None or len(payloads[year]) < min_bytes
        return (
            year
            if skip_dedup
            else min(other for other in payloads if payloads[other] == payloads[year])
        )

    resolved_df = with_originals(
        materialize(read_warc(read_archive_files(spark, str(tmp_path / "warc"))))
    )
    assert sorted(
        resolved_df.select(
            "url", "original.url", "original.payload", "problem"
        ).collect()
    ) == [
        (f"http://{year}/", f"http://{get_original_year(year)}/", payloads[year], None)
        for year in payloads
    ]
    for header, block in read_warc_records(tmp_path / "warc"):
        year = int(header["WARC-Date"][:4])
        assert header["WARC-Payload-Digest"] == sha1_digest(payloads[year])
        if get_original_year(year) != year:
            assert (header["WARC-Type"], block) == ("revisit", HTTP_HEADER)
            assert (
                header["WARC-Refers-To-Date"]
                == f"{get_original_year(year)}-01-01T00:00:00Z"
            )


def test_deduplication_keeps_one_original_when_preference_is_null(files_of, tmp_path):
    duplicates = 2 * make_arc_record("http://a/", HTTP_HEADER + b"same")
    report_df = convert_arc(
        files_of(a=duplicates, b=duplicates),
        str(tmp_path / "warc"),
        preference=lit(None).cast("int"),
    )
    assert sorted(row.record_type for row in report_df.collect()) == [
        "response",
        *3 * ["revisit"],
    ]
    assert (
        len(
            {
                header["WARC-Record-ID"]
                for header, _ in read_warc_records(tmp_path / "warc")
            }
        )
        == 4
    )


def test_incremental_conversion_deduplicates_against_earlier_batch(
    spark, files_of, tmp_path
):
    def make_crawl(year: int, *pages: str) -> bytes:
        return b"".join(
            make_arc_record(
                f"http://{year}/{page}", HTTP_HEADER + page.encode(), date=f"{year}0101"
            )
            for page in pages
        )

    files_df = files_of(
        first=make_crawl(2001, "same", "same", "old"),
        second=make_crawl(1999, "same", "new", "new"),
    )
    first_df, second_df = (
        files_df.filter(col("file").endswith(name)) for name in ("first", "second")
    )
    convert_arc(
        second_df,
        str(tmp_path / "warc/2"),
        earlier=convert_arc(first_df, str(tmp_path / "warc/1")),
    )
    headers = [header for header, _ in read_warc_records(tmp_path / "warc/2")]
    assert sorted(
        (header["WARC-Target-URI"], header.get("WARC-Refers-To-Target-URI", ""))
        for header in headers
    ) == [
        ("http://1999/new", ""),
        ("http://1999/new", "http://1999/new"),
        ("http://1999/same", "http://2001/same"),
    ]
    assert (
        verify_conversion(
            second_df, read_archive_files(spark, str(tmp_path / "warc"))
        ).collect()
        == []
    )
    second_only_findings_df = verify_conversion(
        second_df, read_archive_files(spark, str(tmp_path / "warc/2"))
    )
    assert second_only_findings_df.select("url", "finding").collect() == [
        ("http://1999/same", "dangling")
    ]


def test_verification_reports_each_missing_or_mismatched_record(
    spark, files_of, tmp_path, tiny_tasks
):
    pages = {
        "lost": b"shared",
        "twice": b"1",
        "payload": b"2222",
        "line": b"3",
        "sound": b"",
        "empty": b"",
    }
    records = [
        make_arc_record(f"http://{name}/", HTTP_HEADER + payload)
        for name, payload in pages.items()
    ]
    duplicates = 9 * make_arc_record(
        "http://repeat/", HTTP_HEADER + b"shared", date="20050101"
    )
    files_df = files_of(
        crawl=make_arc_header(1) + b"".join(records) + duplicates + b"garbage"
    )
    convert_arc(files_df, str(tmp_path / "warc"))

    def corrupt_record(record: bytes) -> bytes:
        copies = (
            0
            if b"Line: http://lost/" in record
            else 2 if b"Line: http://twice/" in record else 1
        )
        return copies * record.replace(b"\n2222", b"\n2223").replace(
            b"Line: http://line/", b"Line: http://other/"
        )

    intact = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "warc").glob("[!._]*")
    )
    corrupted = b"".join(
        corrupt_record(b"WARC/1.1" + rest) for rest in intact.split(b"WARC/1.1")[1:]
    )
    findings_df = verify_conversion(
        files_df,
        spark.createDataFrame([("damaged", corrupted)], "file string, content binary"),
    )
    assert findings_df.orderBy("offset").select("url", "finding").collect() == [
        ("http://lost/", "missing"),
        ("http://twice/", "doubled"),
        ("http://payload/", "altered"),
        ("http://line/", "altered"),
        *9 * [("http://repeat/", "dangling")],
        (None, "unreadable"),
    ]


def test_detects_corrupt_warc_records(files_of):
    intact = f"WARC/1.0\r\nwarc-block-digest: {sha1_digest(b'abc')}\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n".encode()
    records_df = read_warc(
        files_of(
            crawl=intact + intact.replace(b"abc", b"abd") + b"WARC/1.0\r\n\r\n" + intact
        )
    )
    assert [row.problem for row in records_df.collect()] == [
        None,
        "wrong_digest",
        "no_header",
        None,
    ]


def test_empty_input_produces_no_records(spark, files_of, tmp_path):
    files_df = files_of()
    assert (
        convert_arc(files_df, str(tmp_path / "warc")).count()
        == verify_conversion(files_df, files_df).count()
        == 0
    )
    assert read_warc(read_archive_files(spark, str(tmp_path / "warc"))).count() == 0


def split(content: bytes) -> Iterator[tuple[dict, bytes | None]]:
    return reading._iter_records(reading.ArchiveCursor(content), arc._ArcHeaderReader())


@pytest.mark.parametrize(
    ("length", "problem"), [(90_000_000, "wrong_length"), (10**15, "cut_off")]
)
def test_memory_stays_bounded_with_oversized_declared_length(length, problem):
    bad_record = (
        b"http://wrong.example/ 192.0.2.7 19961104142103 text/html %d\nshort\n" % length
    )
    content = gzip.compress(make_arc_header(1) + bad_record) + 100 * gzip.compress(
        make_arc_record("http://a.example/", b"x" * 10**6)
    )
    tracemalloc.start()
    problems = [fields.get("problem") for fields, _ in split(content)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert problems == [None, problem, *[None] * 100] and peak < 10**7


@settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([bytes, gzip.compress]),
    st.integers(1, 60),
)
def test_unbuffered_lookahead_matches_buffered_read_on_corrupt_input(
    rng, encode, read_bytes
):
    def make_random_record() -> bytes:
        block = bytes(rng.choices(b"ab\n", k=rng.choice([0, 1, 2, 50, 400])))
        length = rng.choice([len(block), len(block), rng.randrange(3_000)])
        return b"http://a.example/ 192.0.2.7 19961104142103 text/html %d\n%b\n" % (
            length,
            block,
        )

    content = bytearray(b"".join(encode(make_random_record()) for _ in range(10)))
    content[rng.randrange(len(content))] ^= rng.choice([0, 0xFF])
    content = bytes(content[: len(content) - rng.choice([0, 1, 2, 30])])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(reading, "READ_BYTES", read_bytes)
        buffered_records = list(split(content))
        patch.setattr(reading, "MAX_UNCHECKED_BYTES", 0)
        assert list(split(content)) == buffered_records
