"""Archives: round trip and salvage of damaged files."""

import gzip
import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest

from placeweave.llm.queries import page_archive
from placeweave.llm.warc import Source, archived_pages, read_archives, record_bytes, salvage, write_archives

SCHEMA = "page_id long, url string, html string"


def expected(pages):
    first = {}
    for page_id, html in pages:
        html = html or ""
        if len(html.encode()) >= 100 and page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    for page_id, html in pages:
        html = html or ""
        refers = first.get(html)
        refers = None if refers == page_id else refers
        yield page_id, len(html.encode()), hashlib.sha256(html.encode()).hexdigest(), "response" if refers is None else "revisit", refers


def test_round_trip(spark, data_root, sf_small):
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    for folder in (sf_small, os.path.join(data_root, "odd")):
        pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        assert Counter(map(tuple, page_archive(spark, folder).select(*columns).collect())) == Counter(expected(pages))
    long, short = "é" * 60, "short"
    pages = [(5, long), (2, long), (2, long), (None, long), (7, None), (8, ""), (9, short), (10, short), (11, "x\r\n\r\nWARC/1.1\r\n" * 9)]
    rows = spark.createDataFrame([(i, "http://a/\r\nb c", h, 1) for i, h in pages], SCHEMA + ", digest int")
    assert Counter(map(tuple, archived_pages(rows).select(*columns).collect())) == Counter(expected(pages))
    assert archived_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_address(spark):
    address = "data:image/png;base64," + "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(4000))
    rows = spark.createDataFrame([(1, address, "x" * 200), (2, "http://a/", "x" * 200)], SCHEMA)
    assert sorted((r.page_id, r.record_type) for r in archived_pages(rows).collect()) == [(1, "response"), (2, "revisit")]


def test_files(spark, scratch):
    rows = spark.createDataFrame([(i, f"http://a/{i}", f"page {i} " * 50) for i in range(300)], SCHEMA).coalesce(1)
    paths = write_archives(rows, scratch, file_bytes=5000)
    names = sorted(r.path for r in paths.collect())
    assert len(names) > 3 and sorted(os.path.join(scratch, x) for x in os.listdir(scratch) if x.endswith(".gz") and x[0] != ".") == names
    assert gzip.open(names[0]).read(8) == b"WARC/1.1"
    got = read_archives(paths)
    assert got.where("problem is null").count() == 300 and got.where("problem is not null").count() == 0


def records(n, packed):
    """Records made up for the test."""
    out = []
    for i in range(n):
        payload = (f"text {i} " * (200 if i % 3 else 30_000)).encode()
        record = record_bytes(i, "http://a/", payload, hashlib.sha256(payload).hexdigest(), None, "2020-01-01T00:00:00Z")
        out.append(gzip.compress(record) if packed else record)
    return out


@pytest.mark.parametrize("packed", [True, False])
def test_salvage(packed, tmp_path):
    parts = records(9, packed)
    middle = len(parts[3]) // 2
    changed = parts[3][:middle] + b"\xff\x00" + parts[3][middle + 2 :]  # deliberately corrupted
    broken = [b"junk", *parts[:3], changed, parts[4], parts[5][: len(parts[5]) // 2], parts[6], b"\x1f\x8b\x08junk", parts[7], parts[8][:-3]]
    path = tmp_path / "damaged.warc"
    path.write_bytes(b"".join(broken))
    rows = list(salvage(Source(pa.OSFile(str(path)))))
    good = [int(r["record_id"].removeprefix("urn:page:")) for r in rows if "problem" not in r]
    gaps = [(r["offset"], r["length"]) for r in rows if "problem" in r]
    at = [sum(map(len, broken[:i])) for i in range(len(broken) + 1)]
    assert good == [0, 1, 2, 4, 6, 7]
    assert gaps == [(at[i], len(broken[i])) for i in (0, 4, 6, 8, 10)]
    assert sum(r["length"] for r in rows) == path.stat().st_size


def test_several_records_in_one_member(tmp_path):
    path = tmp_path / "whole.warc.gz"
    path.write_bytes(gzip.compress(b"".join(records(4, False))))
    assert [r["record_id"] for r in salvage(Source(pa.OSFile(str(path))))] == [f"urn:page:{i}" for i in range(4)]
    (tmp_path / "empty.warc").write_bytes(b"")
    assert list(salvage(Source(pa.OSFile(str(tmp_path / "empty.warc"))))) == []
