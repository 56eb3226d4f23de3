"""Tests for WARC round trips and corrupt archive handling. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from datetime import datetime
from http.client import parse_headers
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from keyloom.llm.warc import index_pages, rename_archives, read_archives, write_archives
from keyloom.llm.warc_format import format_record, labelled_digest, read_records
from tests.llm.corpora import generate_text
from tests.support import assert_rows, create_df, roundtrip_parquet, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block, **headers):
    return format_record(
        {name.replace("_", "-"): value for name, value in headers.items()}, block
    )


def read(*members, max_bytes=10**6):
    return list(read_records(io.BytesIO(b"".join(members)), max_bytes))


def test_records_are_framed_by_length_and_located_by_offset():
    blocks = [
        b"",
        b"a\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(0).randbytes(100_000),
        b"last",
    ]
    members = [gzip.compress(record(block)) for block in blocks]
    records = read(*members)
    assert [(rec.payload, rec.error) for rec in records] == [
        (block, None) for block in blocks
    ]
    assert [rec.offset for rec in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


def test_parses_folded_headers_and_hex_digests():
    digest = "SHA-256:" + hashlib.sha256(b"abc").hexdigest()
    content = record(b"abc", Note="two\r\n  lines", WARC_Payload_Digest=digest)
    (parsed,) = read(gzip.compress(content))
    assert (parsed.headers["note"], parsed.error) == ("two lines", None)


@pytest.mark.parametrize(
    ("member", "error"),
    [
        (
            gzip.compress(record(b"abc").replace(b"abc", b"abd")),
            "block digest not verified",
        ),
        (
            gzip.compress(
                record(b"abc", WARC_Payload_Digest=labelled_digest(b"other"))
            ),
            "payload digest not verified",
        ),
        (
            gzip.compress(record(b"abc").replace(b"Length: 3", b"Length: 2")),
            "wrong content length",
        ),
        (
            gzip.compress(record(b"abc").replace(b"Length: 3", b"Length: x")),
            "wrong content length",
        ),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (gzip.compress(record(bytes(2 * 10**6))), "record too large"),
        (gzip.compress(record(b"abc"))[:-20], "damaged gzip member"),
        (b"stray bytes" * 5000, "damaged gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_records_and_continues_reading(member, error):
    valid_member = gzip.compress(record(b"good"))
    assert [rec.error for rec in read(valid_member, member, valid_member, member)] == [
        None,
        error,
        None,
        error,
    ]


def test_revisit_records_refer_to_largest_page_id(spark, tmp_path):
    threshold_html = "é" * 500
    small_html = "s" * 999
    other_html = generate_text(1, 300)
    pages = [(n, f"http://a.example/{n}", threshold_html) for n in range(1, 40)]
    pages += [
        (50, None, small_html),
        (51, "http://a.example/ é\r\nWARC-Type: revisit", small_html),
    ]
    pages += [(52, "", None), (53, "", ""), pages[0], pages[38]]
    pages += [(60, "u", other_html), (None, "u", other_html)]
    colliding_columns = {
        name: F.lit("x") for name in ("digest", "record_id", "original", "payload")
    }
    archive_dir = str(tmp_path / "web archives")
    write_archives(
        create_df(spark, PAGES_SCHEMA, pages)
        .withColumns(colliding_columns)
        .repartition(3),
        archive_dir,
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id == 60 or html == threshold_html and page_id != 39
        type_and_ref = (
            ("revisit", 39 if html == threshold_html else None)
            if is_revisit
            else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
            None,
        )

    records_df = read_archives(spark, archive_dir)
    assert_rows(
        index_pages(records_df).drop("url"),
        [build_expected_row(n, html) for n, _, html in pages],
    )
    revisits_df = records_df.where("headers['warc-type'] = 'revisit'")
    assert collect_sorted_rows(revisits_df.select("payload").distinct()) == [(b"",)]
    assert collect_sorted_rows(
        read_archives(spark, archive_dir, streamed=True)
    ) == collect_sorted_rows(records_df)


def test_very_large_page_is_written_as_standard_gzip(spark, tmp_path):
    html = "<p>long</p>" * 1_600_000
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(1, "u", html), (2, "u", "next")]
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "archives"))
    rename_archives(spark, str(tmp_path / "archives"))
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*/*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 2 and html.encode() in content
    index_df = index_pages(read_archives(spark, str(tmp_path / "archives")))
    assert_rows(
        index_df.select("payload_bytes", "error"), [(len(html), None), (4, None)]
    )


def test_single_partition_is_split_into_size_limited_archives_on_hadoop_filesystem(
    spark, tmp_path
):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.pages.link./mounted", tmp_path.as_uri())
    archive_dir = "viewfs://pages/mounted/archives"
    noise_expr = "concat_ws('', transform(sequence(1, 2000), n -> sha2(concat(id, '-', n), 512)))"
    pages_df = spark.range(0, 520, numPartitions=1).selectExpr("id", "'u'", noise_expr)
    pages_df = pages_df.toDF("page_id", "url", "html")
    write_archives(
        roundtrip_parquet(pages_df, tmp_path / "pages").coalesce(1),
        archive_dir,
        level=1,
    )
    files = sorted(tmp_path.glob("archives/part-*"))
    sizes = [file.stat().st_size for file in files]
    assert sum(sizes) > 64 << 20 and max(sizes) < 36 << 20

    # Simulate an interrupted rename_archives call: only one file has its final name.
    files[0].rename(files[0].with_suffix(".warc.gz"))
    index_df = index_pages(read_archives(spark, archive_dir)).select(
        "page_id", "payload_digest"
    )
    assert_rows(
        index_df, collect_sorted_rows(pages_df.select("page_id", F.sha1("html")))
    )


def test_written_records_are_readable_by_independent_parser(spark, tmp_path):
    def sha1(data):
        return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    bodies = {
        1: generate_text(1, 300),
        2: generate_text(1, 300),
        3: "a\r\n\r\nb",
        4: "",
    }
    pages = [(n, f"http://a.example/{n}", html) for n, html in bodies.items()]
    write_archives(create_df(spark, PAGES_SCHEMA, pages), str(tmp_path / "archives"))
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("archives/part-*"))
    headers_by_id = {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        stream = io.BytesIO(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof and stream.readline() == b"WARC/1.1\r\n"
        headers = parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        page_id = int(headers["WARC-Page-ID"])
        assert stream.read() == b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(
            block
        )
        assert headers["WARC-Payload-Digest"] == sha1(bodies[page_id].encode())
        assert block.partition(b"\r\n\r\n")[2].decode() == (
            "" if page_id == 1 else bodies[page_id]
        )
        assert headers["WARC-Target-URI"] == f"http://a.example/{page_id}"
        assert datetime.fromisoformat(headers["WARC-Date"])
        assert UUID(headers["WARC-Record-ID"][1:-1])
        headers_by_id[page_id] = headers
    assert [headers_by_id[n]["WARC-Type"] for n in bodies] == ["revisit"] + [
        "response"
    ] * 3
    assert headers_by_id[1]["WARC-Refers-To"] == headers_by_id[2]["WARC-Record-ID"]


def test_index_reports_corrupt_records_and_missing_responses(spark, tmp_path):
    revisit = record(b"", WARC_Type="revisit", WARC_Refers_To="<urn:uuid:0>")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(revisit) + b"cut off")
    index_df = index_pages(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(index_df.select("error")) == [
        ("damaged gzip member",),
        ("response not found",),
    ]


def test_handles_empty_input(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "archives"))
    assert index_pages(read_archives(spark, str(tmp_path / "archives"))).collect() == []
