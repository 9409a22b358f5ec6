"""Write pages to WARC archives with deduplicated payloads."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2

from leafledger.llm.batches import map_wide_rows, split_batches
from leafledger.llm.texts import text_or_empty
from leafledger.llm.warc_format import serialize_record
from leafledger.llm.warc_reader import resolve_file_system
from leafledger.operators.joins import broadcast_if_small
from leafledger.sources.filesystem import FileSystem

# WARC header field that stores the page id.
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = False,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response, and the rest as revisits that reference it and omit the payload.
    All records are dated ``captured_at``, which defaults to now. Each task writes one hidden
    temporary file and renames it on completion, so failed or repeated task attempts neither lose
    nor duplicate records.

    Null html becomes an empty payload, and payloads have no size limit. A missing url becomes
    ``about:blank``, and whitespace in urls is escaped. Null ids sort last. Duplicate rows produce
    identical records. Other columns are ignored, and empty input produces an empty directory.
    """
    fs = FileSystem(pages.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    payload = text_or_empty("html").cast("binary")
    digest = sha2(payload, 256)
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("digest")
    )
    duplicate_digests = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    records = pages.join(broadcast_if_small(duplicate_digests), "digest", "left")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=fs.absolute(folder), compress=compress, date=date
    )
    fs.make_folder(folder)
    map_wide_rows(records, write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, compress: bool, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    fs, path = resolve_file_system(folder)
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    target_path = f"{path}/part-{task.partitionId():05d}.warc" + (
        ".gz" if compress else ""
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in chain([first_page], pages):
            file.write(_serialize_page(page, date, compress))
    fs.move(temp_path, target_path)
    yield pa.record_batch({"file": [target_path]})


def _serialize_page(page: dict, date: str, compress: bool) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/' + page['digest']).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": "sha256:" + page["digest"],
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if page["original"] in (None, page["page_id"]):
        return serialize_record(fields, http_header + page["payload"], compress)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return serialize_record(fields | revisit_fields, http_header, compress)
