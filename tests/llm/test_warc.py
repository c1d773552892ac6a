import gzip
import pathlib

import pytest

from touchline.llm import warc

PAGES = "page_id long, url string, html string, key string, file string, keeper long"
DATE = "2027-01-01T00:00:00Z"


def archived(spark, folder, rows):
    # Made-up pages; the last three columns share their names with the archive's own.
    pages = spark.createDataFrame([(*r, "k", "f", 1) for r in rows], PAGES)
    captures = warc.write_archives(pages.repartition(3), folder, DATE)
    warc.write_index(captures, folder)
    return pages, captures


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4_000)


def test_every_page_is_read_back_whole(spark, scratch, small_blocks):
    rows = [(i, f"https://www.site{i % 9}.example/p/{i}?q=1", f"<p>{i}</p>\r\n\r\nWARC/1.1\r\n" * (i % 5)) for i in range(200)]
    rows += [(300, None, None), (301, "", ""), (302, "http://[bad", "é 한국어 🙂"), (303, "mailto:a b\r\nc", "x" * 300_000), (None, "http://h.example", "only one"), (-5, "http://h.example", "x" * 300_000)]
    pages, _ = archived(spark, scratch, rows)
    found = warc.read_records(warc.find_captures(warc.capture_keys(pages), spark, scratch), scratch).collect()
    assert len(found) == len(rows)
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -99), -99 if page_id is None else page_id)
    texts = {r.page_id: bytes(r.payload).decode() for r in found if r.record_type == "response"}
    by_id = {r.page_id: r for r in found}
    for page_id, _, html in rows:
        row, keeper = by_id[page_id], largest[html or ""]
        assert row.payload_bytes == len((html or "").encode())
        if page_id is None or page_id == keeper:
            assert (row.record_type, row.refers_to, texts[page_id]) == ("response", None, html or "")
        else:
            assert (row.record_type, row.refers_to, texts[keeper]) == ("revisit", keeper, html or "")


def test_the_index_finds_single_keys_and_no_others(spark, scratch, small_blocks):
    rows = [(i, f"http://a.example/{i:03}", str(i)) for i in range(100)] + [(1, "http://b.example/", "twice")] * 20
    _, captures = archived(spark, scratch, rows)
    assert warc.reversed_host_key("http://www.News.Example:8080/x?y", None) == "example,news:8080)/x?y -"
    wanted = [warc.reversed_host_key(f"http://a.example/{i:03}", i) for i in (0, 55, 99)]
    twice = warc.reversed_host_key("http://b.example/", 1)
    keys = spark.createDataFrame([(k,) for k in [*wanted, wanted[0], twice, "aaa", "com,none)/ 1", "zzz", None]], "key string")
    found = warc.find_captures(keys, spark, scratch)
    assert sorted(r.key for r in found.collect()) == sorted([*wanted, *[twice] * 20])
    assert sorted(map(tuple, found.where(~found.key.startswith("example,b")).collect())) == sorted(map(tuple, captures.where(captures.key.isin(wanted)).collect()))


def test_records_follow_the_format(spark, scratch):
    archived(spark, scratch, [(1, "http://a.example/", "same"), (2, "http://b.example/", "same")])
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in pathlib.Path(scratch, "archives").glob("*.warc.gz"))
    records = [r for r in stored.split(b"WARC/1.1\r\n") if r]
    assert len(records) == 2 and all(r.endswith(b"\r\n\r\n") for r in records)
    [revisit] = [r for r in records if b"WARC-Type: revisit" in r]
    assert b"WARC-Refers-To: <urn:page:2>" in revisit and b"same" not in revisit


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    pages, captures = archived(spark, scratch, [])
    assert captures.count() == 0
    assert warc.find_captures(warc.capture_keys(pages), spark, scratch).count() == 0
