"""Tests that convert ARC files, hand-built from the format spec, to WARC and read them back."""

import gzip
import io
import zlib

import pytest

from plumbline.llm.arc import ArcReader
from plumbline.llm.archives import convert_archives, http_header, read_warc
from plumbline.llm.warc import from_arc, read_warc_records
from tests.support import assert_rows_equal

# All captures are synthetic, and some are intentionally corrupted.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 0123abcd - 0 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(content)}\n"
    return header.encode("latin-1") + content + b"\n"


def make_version_block(version):
    description = b"%d 0 Test\nURL\n" % version
    return make_arc_record(
        version, "filedesc://old.arc", description, content_type="text/plain"
    )


def convert_arc_to_warc(data):
    reader = ArcReader(io.BytesIO(data))
    warc_bytes = b"".join(from_arc(record, "old.arc").serialized() for record in reader)
    return list(read_warc_records(io.BytesIO(warc_bytes))), reader.skipped_bytes


@pytest.mark.parametrize("version", [1, 2])
def test_maps_arc_headers_to_warc_fields(version):
    record_like_payload = (
        b"\n"
        + make_arc_record(version, "http://inner/", b"x")
        + b"\r\n\r\nWARC/1.1\r\n\xff"
    )
    data = make_version_block(version) + make_arc_record(
        version, "http://a/b c\xe9", HTTP_HEADER + b"abc"
    )
    data += make_arc_record(
        version,
        "ftp://a/f",
        record_like_payload,
        "199912312359",
        "text/plain; charset=x",
    )
    data += make_arc_record(version, "dns:a", b"", content_type="text/dns")
    (info, page, ftp_file, dns_lookup), skipped_bytes = convert_arc_to_warc(data)
    assert [
        record.fields["WARC-Type"] for record in (info, page, ftp_file, dns_lookup)
    ] == [
        "warcinfo",
        "response",
        "resource",
        "response",
    ]
    expected = {
        "WARC-Target-URI": "http://a/b%20c%E9",
        "WARC-Date": "1996-11-04T14:21:03Z",
        "WARC-IP-Address": "192.0.2.7",
        "WARC-Payload-Digest": "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "Content-Length": str(len(HTTP_HEADER) + 3),
    }
    assert expected.items() <= page.fields.items() and (page.head, page.payload) == (
        HTTP_HEADER,
        b"abc",
    )
    assert page.fields.get("ARC-Checksum") == {1: None, 2: "0123abcd"}[version]
    assert (ftp_file.payload, ftp_file.fields["Content-Type"]) == (
        record_like_payload,
        "text/plain; charset=x",
    )
    assert (ftp_file.fields["WARC-Date"], skipped_bytes) == ("1999-12-31T23:59:00Z", 0)


def test_corrupt_records_do_not_affect_other_records():
    invalid_date_record = make_arc_record(1, "http://a/", b"x", date="19961399000000")
    data = (
        make_version_block(1)
        + invalid_date_record
        + make_arc_record(1, "http://b/", HTTP_HEADER + b"whole")
    )
    (_, intact, truncated), skipped_bytes = convert_arc_to_warc(
        data + make_arc_record(1, "http://c/", HTTP_HEADER + b"cut short")[:-7]
    )
    assert (intact.payload, truncated.payload, skipped_bytes) == (
        b"whole",
        b"cut",
        len(invalid_date_record),
    )
    assert (
        "WARC-Truncated" in truncated.fields and "WARC-Truncated" not in intact.fields
    )


def test_corrupt_warc_block_raises():
    (record,) = ArcReader(
        io.BytesIO(make_arc_record(1, "http://a/", HTTP_HEADER + b"right"))
    )
    with pytest.raises(ValueError, match="damaged"):
        corrupted = from_arc(record, "a").serialized().replace(b"right", b"wrong")
        list(read_warc_records(io.BytesIO(corrupted)))


@pytest.mark.usefixtures("either_size")
def test_deduplicates_payloads_across_files_as_revisits_of_earliest_capture(
    spark, tmp_path
):
    large = b"L" * 1000
    small = b"s" * 999
    huge = bytes(range(256)) * 80_000
    source = tmp_path / "old archives"
    target = tmp_path / "new"
    (source / "deep").mkdir(parents=True)
    v1_captures = [
        ("a", large, "2001"),
        ("b", small, "2001"),
        ("c", b"", "2001"),
        ("a", large, "2001"),
    ]
    v2_captures = [("d", large, "1999"), ("e", small, "1999"), ("f", huge, "1999")]

    def generate_records(version, captures):
        yield make_version_block(version)
        for name, payload, year in captures:
            yield make_arc_record(
                version, f"http://{name}", HTTP_HEADER + payload, f"{year}0101000000"
            )

    (source / "_one.arc").write_bytes(b"".join(generate_records(1, v1_captures)))
    (source / "deep" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, generate_records(2, v2_captures)))
    )
    manifest_df = convert_archives(spark, str(source), str(target)).drop("converted_to")
    assert_rows_equal(
        manifest_df, [("_one.arc", 5, 2, 0, 0), ("deep/two.arc.gz", 4, 0, 0, 0)]
    )

    rows = (
        read_warc(spark, str(target)).filter(http_header("server") == "test").collect()
    )
    urls_by_id = {row.record_id: row.url for row in rows}
    assert len(urls_by_id) == 7
    assert sorted(
        (row.url[7:], bytes(row.payload), urls_by_id.get(row.refers_to)) for row in rows
    ) == [
        *[("a", b"", "http://d")] * 2,
        *[(name, payload, None) for name, payload, _ in v1_captures[1:3] + v2_captures],
    ]

    output_files = {
        path: path.read_bytes() for path in target.rglob("*") if path.is_file()
    }
    first_member = zlib.decompressobj(31).decompress(
        output_files[target / "_one.arc.warc.gz"]
    )
    assert len(list(read_warc_records(io.BytesIO(first_member)))) == 1
    convert_archives(spark, str(source), str(target))
    assert {
        path: path.read_bytes() for path in target.rglob("*") if path.is_file()
    } == output_files


def test_empty_source_directory_produces_empty_output(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
