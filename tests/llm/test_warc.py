import gzip
import random

import pytest

from leafledger.llm.warc_format import serialize_record
from leafledger.llm.warc_reader import read_archives, resolve_revisits
from leafledger.llm.warc_writer import write_archives
from tests.llm.corpus import pages, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_warc_record(payload, compress=False):
    return serialize_record({"WARC-Type": "resource"}, payload, compress)


def make_record_like_payloads():
    """Return synthetic payloads that mimic WARC records, including one that chains to a real record."""
    embedded_record = make_warc_record(b"quoted")
    return [
        b"",
        embedded_record * 30,
        b"\r\n\r\n" + embedded_record[:-4],
        b"WARC/1.0\r\nContent-Length: 99999999\r\n\r\n",
        b"WARC/1.1\r\nUnfinished: header",
        random.Random(1).randbytes(3000)
        + make_warc_record(b"zipped", compress=True) * 3,
        b"WARC/" * 200,
        b"last",
    ]


@pytest.mark.parametrize("range_bytes", [61, 1000, 1 << 20])
def test_reads_only_top_level_records_regardless_of_split_size(
    spark, tmp_path, range_bytes
):
    payloads = make_record_like_payloads()
    folder = tmp_path / "with space"
    folder.mkdir()
    expected = []
    # At compression level 0, gzip members nested in a payload appear verbatim in the outer member.
    for name, encode in (
        ("plain.warc", bytes),
        ("stored.warc.gz", lambda b: gzip.compress(b, 0)),
    ):
        content = b""
        for payload in payloads:
            expected.append((name, len(content), "resource", payload))
            content += encode(make_warc_record(payload))
        (folder / name).write_bytes(content)
    records_df = read_archives(spark, str(folder), range_bytes).selectExpr(
        "substring_index(file, '/', -1)", "offset", "record_type", "payload"
    )
    assert collect_sorted_rows(records_df) == expected


def test_reports_offsets_of_corrupt_records(spark, tmp_path):
    # The files are corrupted on purpose.
    valid_record = make_warc_record(b"good")
    gzip_record = make_warc_record(b"good", compress=True)
    (tmp_path / "a.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "b.warc").write_bytes(
        valid_record + valid_record.replace(b"Length: 4", b"Length: 3") + valid_record
    )
    (tmp_path / "c.warc").write_bytes(b"no archive" + valid_record)
    (tmp_path / "d.warc.gz").write_bytes(gzip_record + gzip_record[:-5])
    (tmp_path / "e.warc").write_bytes(b"")
    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "file", "offset", "record_type"
    )
    assert [row[1:] for row in actual] == [
        *[(0, "resource"), (len(valid_record), "damaged")],
        *[
            (0, "resource"),
            (len(valid_record), "damaged"),
            (2 * len(valid_record) - 1, "damaged"),
        ],
        (0, "damaged"),
        *[(0, "resource"), (len(gzip_record), "damaged")],
    ]


def test_parses_headers_from_other_writers(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: one\r\n\ttwo\r\ncontent-length:  2 \r\n\r\n"
    (tmp_path / "a.warc").write_bytes(header + b"hi\r\n\r\n")
    [row] = read_archives(spark, str(tmp_path / "a.warc")).collect()
    assert (row.record_type, row.fields["note"], row.payload) == (
        "warcinfo",
        "one two",
        b"hi",
    )


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    url = "http://example.org/"
    large_html = "é" * 50
    small_html = "x" * 99
    rows = [
        (None, url, large_html),
        (1, None, None),
        (2, url + "a b\r\nWARC-Type: forged", ""),
        *[(page_id, url, large_html) for page_id in (3, 3, 4)],
        *[(page_id, url, small_html) for page_id in (5, 6)],
        (7, url, "\0" + make_warc_record(b"inner").decode() + random_text(300_000, 1)),
    ]
    folder = str(tmp_path / "archives")
    write_archives(
        with_conflicting_columns(pages(spark, rows), "digest", "payload"),
        folder,
        compress,
    )
    records_df = read_archives(spark, folder, range_bytes=600_000)
    records_df = records_df.selectExpr("bigint(fields['page-id']) AS page_id", "*")

    assert collect_sorted_rows(resolve_revisits(records_df), "page_id", "payload") == [
        (page_id, (html or "").encode()) for page_id, _, html in rows
    ]
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits_df, "page_id", "payload") == [
        (None, b""),
        (4, b""),
    ]
    assert collect_sorted_rows(records_df.filter("page_id < 3"), "url") == [
        ("about:blank",),
        (url + "a%20b%0D%0AWARC-Type:%20forged",),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), folder)


def test_empty_input_writes_no_records_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    folder = tmp_path / "archives"
    write_archives(pages(spark, []), str(folder))
    (folder / "_attempt-1").write_bytes(make_warc_record(b"from a lost task"))
    assert read_archives(spark, str(folder)).collect() == []
