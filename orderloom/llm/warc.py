"""Write web pages as WARC archives and read archives into a DataFrame.

All I/O uses Spark's built-in reader and writer, so any storage that Spark supports works, and
failed or retried tasks leave no partial or duplicate archives.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom import files
from orderloom.llm.tasks import CHUNK_BYTES
from orderloom.llm.warc_format import (
    GZIP_MAGIC,
    digest,
    encode_record,
    gzip_member,
    read_records,
)
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup

# WARC extension fields for the page id and for the id of the page that a revisit refers to.
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_ID_FIELD = "Refers-To-Page-ID"

# Make Spark's text reader stream an archive without decompressing it, about one gzip member per row.
_STREAM_OPTIONS = {
    "pathGlobFilter": "*.warc.gz",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting under the key used by Spark's shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "lineSep": GZIP_MAGIC.decode("latin-1"),
    "encoding": "ISO-8859-1",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": _FIELDS_TYPE,
        "http_fields": _FIELDS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `*.warc.gz` files at `path`, one row per record. Return no rows if no files match.

    The columns are `archive`, the gzip member's `offset`, the WARC `fields` and `http_fields` keyed
    by lowercase name, `payload` and `error`. A record with invalid framing or a digest mismatch
    fails the job if `strict`, and otherwise yields a row with `error` set. Each archive, regardless
    of size, streams through one task, which buffers a batch of members and decompresses them one
    at a time.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (file_path, file_size), archive_rows in groupby(rows, itemgetter(0, 1)):
            archive = _reassemble_archive(map(itemgetter(2), archive_rows), file_size)
            yield from _iter_record_batches(file_path, archive, strict)

    text = spark.read.options(**_STREAM_OPTIONS).text(path)
    chunks = text.select(
        "_metadata.file_path", "_metadata.file_size", text.value.cast("binary")
    )
    return chunks.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def _reassemble_archive(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Yield the original `size` bytes of a file that was split into `chunks` on `GZIP_MAGIC`."""
    for chunk in chunks:
        restored = (chunk + GZIP_MAGIC)[:size]
        size -= len(restored)
        yield restored


def _iter_record_batches(
    path: str, archive: Iterable[bytes], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in read_records(archive):
        if record.error and strict:
            raise ValueError(f"{path} at byte {record.offset}: {record.error}")
        rows.append({"archive": path, **vars(record)})
        buffered_bytes += len(record.payload or b"") + 1000
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 20_000,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as
    a response and the others as revisits of it. Null ids sort last, and rows that tie for the
    smallest id are all responses. A null `html` is treated as empty, a null or empty `url` becomes
    `about:blank`, and whitespace and control characters in URLs are percent-encoded. Other columns
    are ignored. `captured_at` is in UTC.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("key", F.sha2("payload", 256))
    candidates = materialize(
        rows.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    first_page = F.min(F.struct(F.isnull("page_id").alias("missing"), "page_id", "url"))
    originals = candidates.groupBy("key").agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(originals.where("copies > 1").drop("copies"))
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                records = (
                    _build_record(date, **row)
                    for row in batch.slice(start, 256).to_pylist()
                )
                yield pa.record_batch(
                    {
                        "value": [
                            _strip_trailing_zero_byte(gzip_member(record))
                            for record in records
                        ]
                    }
                )

    joined = join_lookup(rows, originals, "key", "left", candidates)
    writer = (
        joined.mapInArrow(encode_batches, "value binary")
        .select(F.col("value").cast("string"))
        .write
    )
    writer.option("maxRecordsPerFile", records_per_archive).text(
        path, "none", lineSep="\0"
    )
    files.change_file_extensions(pages.sparkSession, path, ".txt", ".warc.gz")


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer adds back as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. Larger members are first padded with an empty member, which gzip readers skip.
    """
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    key: str,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(date, page_id, url, key),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(
                date, original["page_id"], original["url"], key
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            ORIGINAL_ID_FIELD: original["page_id"],
        }
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _build_record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")
