"""Web archives: every page comes back, equal payloads are stored once, and damage is noticed."""

import gzip
import io
import zlib

import pytest

from mentionkit.llm import warc

# Pages made up for the tests, with copies, an empty page, and texts that look like parts of a record.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (2, "http://a.example/é b\r\nWARC-Type: x", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (3, "http://b.example/", None),
    (4, "http://b.example/?q=1%20", ""),
    (5, "", "WARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, "u", "\r\n\r\n"),
    (7, "u", "ü漢😀" * 400_000),
    (None, "u", "<p>same</p>"),
    (8, "u", "twice"),
    (8, "u", "twice"),
]


def _back(spark, folder, least_bytes=0, pages=PAGES):
    table = spark.createDataFrame([(*page, 5, "x") for page in pages], "page_id long, url string, html string, digest int, path string")
    return warc.read_archives(warc.write_archives(table.repartition(3), folder, least_bytes)).collect()


def test_pages_come_back_and_copies_refer_to_the_last(spark, scratch):
    rows = {(row["page_id"], row["refers_to"]): row for row in _back(spark, scratch)}
    assert set(rows) == {(1, 9), (2, 9), (9, None), (3, 4), (4, None), (5, None), (6, None), (7, None), (None, None), (8, None)}
    for page_id, _, html in PAGES:
        row = next(row for key, row in rows.items() if key[0] == page_id)
        payload = (html or "").encode()
        assert (row["payload_digest"], row["payload_bytes"]) == (warc.sha1_base32(payload), len(payload))
        assert row["payload"] == (payload if row["record_type"] == "response" else None)
    assert rows[1, 9]["url"] == "http://a.example/" and rows[9, None]["url"] is None
    assert rows[2, 9]["url"] == "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x"


def test_small_payloads_are_not_shared(spark, scratch):
    assert {row["record_type"] for row in _back(spark, scratch, least_bytes=12)} == {"response"}


def test_no_pages_give_no_records(spark, scratch):
    assert _back(spark, scratch, pages=[]) == []


def test_a_large_table_takes_several_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    table = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert warc.write_archives(table, scratch).count() == len(PAGES)


def _archive():
    return [warc.record(i, "u", f"page {i}".encode() * 50, None, "2024-01-01T00:00:00Z") for i in range(3)]


def test_every_record_is_a_gzip_member_of_its_own():
    assert [gzip.decompress(member)[:8] for member in _archive()] == [b"WARC/1.1"] * 3
    assert [row["page_id"] for row in warc.read_records(io.BytesIO(b"".join(_archive())))] == [0, 1, 2]


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_pieces_may_end_anywhere(monkeypatch, piece):
    monkeypatch.setattr(warc, "PIECE", piece)
    assert [row["payload"] for row in warc.read_records(io.BytesIO(b"".join(_archive())))] == [f"page {i}".encode() * 50 for i in range(3)]


@pytest.mark.parametrize("old, new", [(b"page 1page", b"page 2page"), (b"Length: ", b"Length: 1"), (b"WARC/", b"HTTP/")])
def test_a_record_changed_after_writing_is_noticed(old, new):
    first, second, _ = _archive()
    changed = gzip.compress(gzip.decompress(second).replace(old, new))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(first + changed)))


def test_a_damaged_or_cut_archive_is_noticed():
    whole = b"".join(_archive())
    with pytest.raises((ValueError, zlib.error)):
        list(warc.read_records(io.BytesIO(whole[:-9])))
    with pytest.raises((ValueError, zlib.error)):
        list(warc.read_records(io.BytesIO(whole[:-6] + b"\0" + whole[-5:])))
