"""Tests for ARC parsing and ARC-to-WARC conversion, using hand-written archives of fictional sites."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import length

from gableflow.llm import warc
from gableflow.llm.arc import ArcRecord, read_arc
from gableflow.llm.arc_conversion import convert_archives

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload contains byte sequences that look like ARC and WARC record boundaries.
PAGE = "é\r\n\r\nWARC/1.1\n\nhttp://x.example/ 0.0.0.0 19990101000000 text/html 5\n".encode().ljust(
    100, b"."
)


def make_arc_record(fields, content):
    return f"{fields} {len(content)}\n".encode("latin-1") + content + b"\n"


ARC_V1 = b"".join(
    [
        make_arc_record(
            "filedesc://old.arc 0.0.0.0 19960923142103 text/plain",
            b"1 0 Test\nURL IP-address\n",
        ),
        make_arc_record(
            "http://a.example/café menu 192.0.2.1 19961104142103 text/html; charset=x",
            HTTP_HEADERS + PAGE,
        ),
        make_arc_record(
            "dns:a.example 192.0.2.53 199611041421 text/dns",
            b"a.example. 60 IN A 192.0.2.1",
        ),
        make_arc_record(
            "ftp://a.example/big - 19961104142105 no-type", bytes(5_000_000)
        ),
        *[
            make_arc_record(
                "http://a.example/small 192.0.2.1 19961104142106 text/html",
                HTTP_HEADERS + PAGE[:99],
            )
        ]
        * 2,
        make_arc_record(
            "http://a.example/empty 192.0.2.1 19961104142107 text/html", HTTP_HEADERS
        ),
    ]
)
ARC_V2 = b"".join(
    [
        make_arc_record(
            "filedesc://new.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 new.arc",
            b"2 0 Test\nURL\n",
        ),
        *[
            make_arc_record(
                "http://b.example/ 192.0.2.2 20010203040506 text/html 302 abc /next 99 new.arc",
                HTTP_HEADERS + PAGE,
            )
        ]
        * 2,
    ]
)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "old crawl" / "deeper").mkdir(parents=True)
    (tmp_path / "old crawl" / "same.arc").write_bytes(ARC_V1)
    (tmp_path / "old crawl" / "deeper" / "same.arc.gz").write_bytes(
        gzip.compress(ARC_V2)
    )
    return str(tmp_path / "old crawl")


def test_parses_headers_using_declared_arc_version():
    records = list(read_arc(io.BytesIO(ARC_V1 + ARC_V2)))
    assert len(records) == 10
    date = datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)
    assert records[1] == ArcRecord(
        "http://a.example/café menu",
        "192.0.2.1",
        date,
        "text/html; charset=x",
        HTTP_HEADERS + PAGE,
    )
    assert (records[3].ip, records[3].content_type) == (None, None)
    assert (records[-1].content_type, records[-1].status, records[-1].location) == (
        "text/html",
        "302",
        "/next",
    )


@pytest.mark.parametrize(
    "damaged", [ARC_V2[:-9], ARC_V2 + b"junk\n", ARC_V2.replace(b"\n2 0", b"\n3 0")]
)
def test_rejects_corrupt_arc(damaged):
    with pytest.raises(ValueError):
        list(read_arc(io.BytesIO(damaged)))


def test_warc_records_round_trip():
    data = warc.serialize(
        {"WARC-Type": "resource", "Note": "folded\r\n line", "Absent": None}, PAGE
    )
    (headers, block), _ = warc.parse(io.BytesIO(data * 2))
    assert (block, headers["note"], "absent" in headers) == (PAGE, "folded line", False)
    with pytest.raises(ValueError, match="shorter"):
        list(warc.parse(io.BytesIO(data[:-9])))


def test_conversion_writes_record_types_dates_digests_and_revisits(
    spark, source, output
):
    summary_df = convert_archives(spark, source, output)
    assert sorted(summary_df.select("n_records", "n_revisits").collect()) == [
        (3, 2),
        (7, 0),
    ]
    rows = warc.read_warc(spark, output).collect()
    assert len({row.record_id for row in rows}) == 10
    assert sorted(
        (row.url, row.record_type, len(row.payload))
        for row in rows
        if row.record_type != "warcinfo"
    ) == [
        ("dns:a.example", "response", 28),
        ("ftp://a.example/big", "resource", 5_000_000),
        ("http://a.example/café%20menu", "response", 100),
        ("http://a.example/empty", "response", 0),
        *[("http://a.example/small", "response", 99)] * 2,
        *[("http://b.example/", "revisit", 0)] * 2,
    ]
    (original,) = (row for row in rows if row.payload == PAGE)
    assert original.headers["warc-date"] == "1996-11-04T14:21:03Z"
    expected = (
        original.record_id,
        f"sha256:{hashlib.sha256(PAGE).hexdigest()}",
        HTTP_HEADERS.decode(),
    )
    assert {
        (row.refers_to, row.payload_digest, row.http_head)
        for row in rows
        if row.refers_to
    } == {expected}


def test_precedence_selects_original_and_conversion_is_deterministic(
    spark, source, tmp_path
):
    for name in ("first", "second"):
        convert_archives(spark, source, str(tmp_path / name), precedence=length("url"))
    first, second = (
        {f.name: f.read_bytes() for f in (tmp_path / name).iterdir()}
        for name in ("first", "second")
    )
    assert first == second
    revisits_df = warc.read_warc(spark, str(tmp_path / "first")).filter(
        "record_type = 'revisit'"
    )
    assert sorted(row.url for row in revisits_df.collect()) == [
        "http://a.example/café%20menu",
        "http://b.example/",
    ]
    with pytest.raises(FileExistsError):
        convert_archives(spark, source, str(tmp_path / "first"))


def test_conversion_accepts_empty_directory_and_rejects_truncated_file(
    spark, tmp_path, output
):
    (tmp_path / "crawl").mkdir()
    assert convert_archives(spark, str(tmp_path / "crawl"), output).collect() == []
    assert warc.read_warc(spark, output).collect() == []
    (tmp_path / "crawl" / "cut.arc").write_bytes(ARC_V2[:-9])
    with pytest.raises(PythonException, match="cut.arc"):
        convert_archives(spark, str(tmp_path / "crawl"), f"{output}-2")
