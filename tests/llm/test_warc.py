"""Archives give back every page, as streams and record by record."""

import glob
import hashlib
import io

import zstandard
from pyspark.sql import functions as F

from mergewatch.llm import warc


def pages(spark):
    long = "<p>" + "é" * 100
    rows = [(i, f"http://a.example/{i}", f"<html>{i} " + "text " * (i * 50)) for i in range(40)]
    rows += [(50, "http://b/", long), (51, None, long), (52, "http://b/\r\nX: 1", long), (60, "http://c/", "short"), (61, "http://c/", "short")]
    rows += [(70, "http://d/", None), (71, "http://d/", ""), (None, "http://e/", long), (80, "http://f/", "x" * 3_000_000)]
    rows += [(90, "http://g/", "y" * 100), (90, "http://g/", "y" * 100)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3), rows


def test_archive_round_trip(spark, scratch):
    table, rows = pages(spark)
    warc.write_archive(table, f"{scratch}/archive")
    index = warc.read_index(spark, f"{scratch}/archive")
    found = warc.read_records(index).collect()
    key = lambda page_id, digest: (page_id is None, page_id or 0, digest)
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    assert sorted(key(r.page_id, r.payload_digest) for r in found) == sorted(key(r[0], digest(r[2])) for r in rows)
    by_id = {r.page_id: r for r in found}
    for page_id, _, html in rows:
        row = by_id[page_id]
        assert row.payload_bytes == len((html or "").encode())
        if row.record_type == "response":
            assert bytes(row.payload) == (html or "").encode() and row.refers_to is None
    assert {i: r.refers_to for i, r in by_id.items() if r.record_type == "revisit"} == {51: 50, 52: 50, None: 50}
    assert by_id[52].url == "http://b/%0D%0AX:%201"

    one = warc.read_records(index.filter(F.col("page_id") == 7)).collect()
    assert [r.page_id for r in one] == [7] and bytes(one[0].payload).decode() == rows[7][2]


def test_bundles_are_zstandard_streams_with_a_seek_table(spark, scratch):
    table, rows = pages(spark)
    warc.write_archive(table, f"{scratch}/archive")
    n = 0
    for path in glob.glob(f"{scratch}/archive/bundles/*.warc.zst"):
        with open(path, "rb") as file:
            data = file.read()
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        table = warc.read_seek_table(path)
        assert sum(full for _, full in table) == len(plain)
        at = 0
        for packed, full in table:
            assert len(zstandard.ZstdDecompressor().decompress(data[at : at + packed])) == full
            at += packed
        n += plain.count(b"WARC/1.1\r\n")
    assert n == len(rows)


def test_archive_of_no_pages(spark, scratch):
    warc.write_archive(pages(spark)[0].limit(0), f"{scratch}/none")
    assert warc.read_records(warc.read_index(spark, f"{scratch}/none")).count() == 0
