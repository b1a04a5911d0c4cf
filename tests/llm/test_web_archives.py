"""All archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.comparison import create_df
from tests.llm.corpora import with_conflicting_columns
from wardlens.llm import web_archives
from wardlens.llm.archive_formats import (
    CorruptArchiveError,
    read_arc_records,
    warc_records,
)

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics a record boundary in both the ARC and WARC formats.
HEADER_LIKE_PAYLOAD = (
    b"\n\nhttp://x/ 1.1.1.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"
)


def arc(version, *captures):
    """Build the bytes of an ARC file from (URL, date, block) captures."""
    v2_fields = b" 200 - - 0 test.arc" if version == 2 else b""
    file_header = (
        b"filedesc://test.arc",
        b"19961104142103",
        b"%d 0 Test\nURL IP-address Archive-date\n" % version,
    )
    record_template = b"%b 192.0.2.1 %b text/html%b %d\n%b\n"
    return b"".join(
        record_template % (url, date, v2_fields, len(block), block)
        for url, date, block in (file_header, *captures)
    )


def stored(directory, name, content):
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes(content)
    return str(directory / name)


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_arc_headers_map_to_warc_fields(tmp_path, version, pack):
    captures = [
        (b"http://a/b c", b"20011231235958", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        (b"dns:a", b"200201010000", b"a. IN A"),
    ]
    path = stored(tmp_path, "test.arc", pack(arc(version, *captures)))
    warcinfo, response, dns_record = records = list(read_arc_records(path))
    assert response == (
        {
            "WARC-Type": "response",
            "WARC-Record-ID": response.fields["WARC-Record-ID"],
            "WARC-Date": "2001-12-31T23:59:58Z",
            "WARC-Target-URI": "http://a/b%20c",
            "WARC-IP-Address": "192.0.2.1",
            "WARC-Payload-Digest": "sha1:"
            + base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest()).decode(),
            "Content-Type": "application/http; msgtype=response",
        },
        HTTP_HEADER,
        HEADER_LIKE_PAYLOAD,
    )
    assert (warcinfo.fields["WARC-Type"], dns_record.fields["WARC-Type"]) == (
        "warcinfo",
        "resource",
    )
    assert (
        len({record.fields["WARC-Record-ID"] for record in records}) == 3
        and list(read_arc_records(path)) == records
    )

    warc_path = stored(
        tmp_path, "test.warc", b"".join(pack(record.to_bytes()) for record in records)
    )
    assert [record[1:] for record in warc_records(warc_path)] == [
        record[1:] for record in records
    ]


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize(
    "kind, stated",
    [(b"text/plain; a=b", "text/plain; a=b"), (b"", "application/octet-stream")],
)
def test_content_type_may_contain_spaces_or_be_empty(tmp_path, version, kind, stated):
    content = arc(version, (b"ftp://a/b c", b"20010101000000", b"notes")).replace(
        b"text/html", kind
    )
    _, (fields, _, payload) = read_arc_records(stored(tmp_path, "test.arc", content))
    assert (fields["WARC-Target-URI"], fields["Content-Type"], payload) == (
        "ftp://a/b%20c",
        stated,
        b"notes",
    )


def test_warc_fields_are_case_insensitive_and_support_line_folding(tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-TARGET-URI:\r\n\thttp://a/\r\nX-Note: a\r\n b\r\ncontent-length: 2"
    (record,) = warc_records(
        stored(tmp_path, "test.warc", header + b"\r\n\r\nhi\r\n\r\n")
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Target-URI": "http://a/",
        "X-Note": "a b",
        "Content-Length": "2",
    }
    assert record == (fields, b"", b"hi")


def test_modified_warc_block_fails_digest_check(tmp_path):
    _, response = read_arc_records(
        stored(
            tmp_path,
            "test.arc",
            arc(1, (b"http://a/", b"20010101000000", HTTP_HEADER + b"true")),
        )
    )
    with pytest.raises(CorruptArchiveError, match="digest"):
        list(
            warc_records(
                stored(
                    tmp_path, "test.warc", response.to_bytes().replace(b"true", b"fake")
                )
            )
        )


def test_payloads_are_deduplicated_and_restored_from_revisits(
    spark, tmp_path, as_if_large
):
    payloads = [
        b"",
        b"",
        HEADER_LIKE_PAYLOAD,
        b"x" * 3_000_000,
        *[b"same"] * 40,
        *(b"%d" % i for i in range(16)),
    ]
    captures = [
        (b"http://a/%d" % n, b"%d0101000000" % (2090 - n), HTTP_HEADER + body)
        for n, body in enumerate(payloads)
    ]
    paths = [
        stored(
            tmp_path / f"in {v}",
            "test.arc.gz",
            gzip.compress(arc(v, *captures[v - 1 :: 2])),
        )
        for v in (1, 2)
    ]
    archives_df = with_conflicting_columns(
        create_df(spark, "path string", [(path,) for path in (*paths, paths[0], None)])
    )

    manifest_df = web_archives.convert_arc_to_warc(archives_df, str(tmp_path / "out"))
    assert manifest_df.agg(
        F.sum("records"), F.sum("revisits"), count("fault")
    ).first() == (62, 40, 0)
    records = web_archives.resolve_revisits(
        web_archives.read_warc(manifest_df), "uri", "payload"
    ).collect()
    restored_payloads = {
        row.uri: (row.original or row).payload for row in records if row.uri
    }
    assert restored_payloads == {
        f"http://a/{i}": payload for i, payload in enumerate(payloads)
    }
    assert {row.original.uri for row in records if row.original} == {
        "http://a/1",
        "http://a/43",
    }

    rerun_manifest_df = web_archives.convert_arc_to_warc(
        archives_df.repartition(3), str(tmp_path / "again")
    )
    first_output, rerun_output = (
        {Path(row.path).read_bytes() for row in df.collect()}
        for df in (manifest_df, rerun_manifest_df)
    )
    assert first_output == rerun_output


def test_deduplication_breaks_ties_by_position_and_skips_small_payloads(
    spark, tmp_path
):
    bodies = [b"long", b"long", b"ab", b"ab"]
    stored(
        tmp_path / "in",
        "test.arc",
        arc(
            1,
            *((b"http://a/", b"20010101000000", HTTP_HEADER + body) for body in bodies),
        ),
    )
    archives_df = web_archives.list_archives(spark, str(tmp_path / "in"))
    manifest_df = web_archives.convert_arc_to_warc(
        archives_df, str(tmp_path / "out"), min_payload_bytes=3
    )
    record_types = [
        row.record_type
        for row in web_archives.read_warc(manifest_df).orderBy("number").collect()
    ]
    assert record_types == ["warcinfo", "response", "revisit", "response", "response"]
    with pytest.raises(FileExistsError):
        web_archives.convert_arc_to_warc(archives_df, str(tmp_path / "out"))


def test_corrupt_files_are_converted_up_to_the_error(spark, tmp_path):
    valid_arc = arc(1, (b"http://a/", b"20010101000000", HTTP_HEADER + b"page"))
    cases = {
        "empty": (b"", 0, None),
        "short": (
            valid_arc + b"http://b/ - 20010101000000 text/html 99999999999999\nab",
            2,
            "lacks",
        ),
        "garbled": (valid_arc + b"no header here\n", 2, "no ARC header"),
        "undated": (
            valid_arc + b"http://b/ - 20011301000000 text/html 0\n\n",
            2,
            "no date",
        ),
        "endless": (
            valid_arc + b"http://b/ - 20010101000000 text/html " + b"9" * 5000 + b"\n",
            2,
            "no ARC header",
        ),
        "unknown": (arc(3), 0, "known ARC version"),
        "zipped": (
            gzip.compress(valid_arc) + gzip.compress(valid_arc)[:15],
            2,
            "compression",
        ),
    }
    paths = [
        (stored(tmp_path / "in", name, content),)
        for name, (content, *_) in cases.items()
    ]
    manifest_df = web_archives.convert_arc_to_warc(
        create_df(spark, "path string", paths), str(tmp_path / "out")
    )
    assert manifest_df.count() == len(cases)
    for row in manifest_df.collect():
        _, expected_count, expected_error = cases[Path(row.source).name]
        assert row.records == expected_count == len(list(warc_records(row.path)))
        assert expected_error in row.fault if expected_error else row.fault is None


def test_conversion_continues_after_malformed_header(spark, tmp_path):
    dates = [b"20010101000000", b"20011301000000", b"unknown", b"20020101000000"]
    captures = [
        (b"http://a/%d" % i, date, HTTP_HEADER + HEADER_LIKE_PAYLOAD)
        for i, date in enumerate(dates)
    ]
    path = stored(tmp_path / "in", "test.arc", arc(2, *captures))
    manifest_df = web_archives.convert_arc_to_warc(
        create_df(spark, "path string", [(path,)]), str(tmp_path / "out")
    )
    assert (
        manifest_df.first().fault == "record 2: 20011301000000 is no date (2 skipped)"
    )
    records = (
        web_archives.read_warc(manifest_df)
        .orderBy("number")
        .select("record_type", "uri")
        .collect()
    )
    assert records == [
        ("warcinfo", None),
        ("response", "http://a/0"),
        ("revisit", "http://a/3"),
    ]


def test_read_warc_distributes_files_across_partitions(spark, tmp_path):
    (warcinfo,) = read_arc_records(stored(tmp_path, "test.arc", arc(1)))
    paths = [(stored(tmp_path, f"{i}.warc", warcinfo.to_bytes()),) for i in range(40)]
    records_df = web_archives.read_warc(create_df(spark, "path string", paths))
    assert (
        len(
            {
                partition_id
                for (partition_id,) in records_df.select(spark_partition_id()).collect()
            }
        )
        > 4
    )


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    manifest_df = web_archives.convert_arc_to_warc(
        create_df(spark, "path string", []), str(tmp_path / "out")
    )
    assert manifest_df.isEmpty() and web_archives.read_warc(manifest_df).isEmpty()
