"""Test WARC round trips and corruption detection on synthetic pages and corrupt records."""

import base64
import gzip
import hashlib
import random
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from orderloom.llm import queries, warc
from orderloom.llm.warc_format import GZIP_MAGIC, read_records
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_docs_df, write_corpus

pytestmark = pytest.mark.side_by_side

SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b\x08\x00 é🪑"
)
PAGES = [
    *((n, f"http://example.org/{n}", "<p>copy</p>") for n in range(300, 100, -1)),
    *(
        (5, None, None),
        (4, "", ""),
        (6, "http://example.org/a b\r\nX: y", RECORD_LIKE_PAYLOAD),
    ),
    *((7, "http://example.org/é", random.Random(0).randbytes(200_000).hex()),) * 2,
    *(
        (None, "http://example.org/", "<p>copy</p>"),
        (None, "http://example.org/", "no id"),
    ),
]


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(block, **overrides):
    """Build a gzip-compressed WARC record, applying `overrides` to its header fields."""
    fields = {"WARC-Type": "resource", "WARC-Block-Digest": f"sha1:{sha1(block)}"}
    fields |= {"content-length": len(block)} | {
        k.replace("_", "-"): v for k, v in overrides.items()
    }
    header = "WARC/1.0\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in fields.items()
    )
    return gzip.compress(header.encode() + b"\r\n" + block + b"\r\n\r\n")


@pytest.mark.parametrize(
    ("member", "error"),
    [
        (make_warc_record(b"abc", content_length=2), "Content-Length"),
        (make_warc_record(b"abc", content_length=99), "Content-Length"),
        (make_warc_record(b"abc", content_length="many"), "Content-Length"),
        (make_warc_record(b"abc", content_length=2**40), "too large"),
        (
            make_warc_record(b"abc", WARC_Block_Digest=f"sha1:{sha1(b'abd')}"),
            "block-digest does not",
        ),
        (
            make_warc_record(b"abc", WARC_Payload_Digest="sha256:00"),
            "payload-digest does not",
        ),
        (make_warc_record(b"abc")[:-8] + bytes(8), "check"),
        (gzip.compress(b"no record\r\n\r\n"), "version"),
        (gzip.compress(bytes(2**22)), "header"),
        (b"plain bytes", "header check"),
    ],
    ids=range(10),
)
def test_reports_corrupt_member_and_reads_adjacent_records(member, error):
    first, corrupt, last = read_records(
        make_warc_record(b"first") + member + make_warc_record(b"")
    )
    assert (first.payload, last.payload, first.error, last.error) == (
        b"first",
        b"",
        None,
        None,
    )
    assert error in corrupt.error and corrupt.offset == len(make_warc_record(b"first"))


def test_accepts_header_variants_and_reports_truncated_archive():
    hex_digest = f"SHA-256:{hashlib.sha256(b'abc').hexdigest()}"
    valid_member = make_warc_record(
        b"abc", WARC_Payload_Digest=hex_digest, Note="one\r\n two"
    )
    complete, truncated = read_records(
        valid_member + gzip.compress(b"") + valid_member[:-9]
    )
    assert (complete.error, complete.fields["note"]) == (
        None,
        "one two",
    ) and "ends inside" in truncated.error


@pytest.mark.parametrize("step", [1, 7, 20_000])
def test_records_are_independent_of_chunk_boundaries(step):
    # The junk lengths put the start of the next member on either side of a search window boundary.
    padded_members = (
        b"j" * size + make_warc_record(b"after") for size in range(2**14 - 4, 2**14 + 3)
    )
    archive = (
        make_warc_record(random.Random(1).randbytes(50_000))
        + b"".join(padded_members)
        + make_warc_record(b"cut")[:-9]
    )
    records = list(
        read_records(
            archive[offset : offset + step] for offset in range(0, len(archive), step)
        )
    )
    assert records == list(read_records(archive))
    assert [record.payload for record in records[1:]] == [None, b"after"] * 7 + [None]


def test_chunks_are_consumed_lazily():
    chunks = iter([make_warc_record(random.Random(2).randbytes(100_000))] * 1000)
    assert next(read_records(chunks)).error is None and len(list(chunks)) >= 998


def test_members_containing_gzip_magic_are_read_intact_across_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.maxPartitionNum", "1")
    payloads = [
        GZIP_MAGIC * n + b"\x1f" + make_warc_record(b"nested") for n in range(5)
    ]
    # At compression level 0, the gzip magic bytes in the payloads appear verbatim in the archive.
    valid_archive = b"".join(
        gzip.compress(gzip.decompress(make_warc_record(payload)), 0)
        for payload in payloads
    )
    archives = {
        "sound": valid_archive,
        "cut": valid_archive + GZIP_MAGIC,
        "late": b"junk" + valid_archive,
    }
    for name, archive in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(archive)
    expected = [
        (f"{name}.warc.gz", record.offset, record.payload, record.error)
        for name, archive in archives.items()
        for record in read_records(archive)
    ]
    assert [row[2] for row in expected] == [*payloads, *payloads, None, None, *payloads]
    records_df = warc.read_warc(session, str(tmp_path), strict=False)
    name = F.substring_index("archive", "/", -1)
    assert_same_rows(
        collect_rows(records_df.select(name, "offset", "payload", "error")), expected
    )


def test_pages_round_trip_and_revisits_reference_their_response(strained, tmp_path):
    pages = [*PAGES, (8, "http://example.org/large", "x" * 2**24)]
    path = f"{tmp_path}/archives"
    warc.write_warc(
        make_docs_df(strained, pages, SCHEMA), path, datetime(2025, 1, 2), 1, 30
    )
    archives = list((tmp_path / "archives").glob("*.warc.gz"))
    decompressed = b"".join(
        gzip.decompress(archive.read_bytes()) for archive in archives
    )
    assert len(archives) > 6 and decompressed.count(b"WARC/1.1\r\nWARC-Type") == len(
        pages
    )

    records_df = warc.read_warc(strained, path).select("fields", "payload")
    records = [(dict(fields), body) for fields, body in collect_rows(records_df)]
    responses = {
        fields["warc-record-id"]: body
        for fields, body in records
        if fields["warc-type"] != "revisit"
    }
    restored = [
        (
            fields.get("page-id"),
            responses[fields.get("warc-refers-to", fields["warc-record-id"])].decode(),
        )
        for fields, _ in records
    ]
    assert_same_rows(
        restored, [(page_id and str(page_id), html or "") for page_id, _, html in pages]
    )
    assert [body for fields, body in records if fields["warc-type"] == "revisit"] == [
        b""
    ] * 200
    uris = {fields["warc-target-uri"] for fields, _ in records}
    assert {
        "about:blank",
        "http://example.org/a%20b%0D%0AX:%20y",
        "http://example.org/é",
    } <= uris


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_warc_record(b"abc") + make_warc_record(b"abc", content_length=1)
    )
    (tmp_path / "empty.warc.gz").touch()
    permissive_df = warc.read_warc(spark, str(tmp_path), strict=False)
    assert collect_rows(permissive_df.select("payload", F.isnull("error"))) == [
        (b"abc", True),
        (None, False),
    ]
    with pytest.raises(PythonException, match="a.warc.gz at byte"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_archived_pages_query_on_edge_case_pages(spark, tmp_path):
    expected = []
    for page_id, _, html in PAGES:
        matching_ids = [
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), sha1(payload), *type_and_ref))
    archived_df = queries.archived_pages(spark, write_corpus(tmp_path, pages=PAGES))
    assert_same_rows(collect_rows(archived_df), expected)
