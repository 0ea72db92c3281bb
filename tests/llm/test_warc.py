"""WARC archives: exact round trips, and recovery from bytes damaged on purpose."""

import glob
import gzip
import hashlib
import random

from ledgerloom.llm.tables import scratch_path
from ledgerloom.llm.warc import _compressed, _record, read_archives, records, write_archives


def test_pages_come_back(spark):
    shared, long = "<p>é</p>" * 40, "".join(random.Random(1).choices("abcdef <>", k=9_000_000)) + "é"
    pages = [(1, "http://a b", "<html>1</html>"), (9, None, shared), (4, "http://x", shared), (7, "http://y", shared), (5, "u", None), (6, "u", ""),
             (10, "u", "short"), (11, "u", "short"), (12, "u", "WARC/1.1\r\n\r\n\x1f\r\n\r\n"), (None, "u", shared), (13, "u", long * 2)]
    df = spark.createDataFrame([(*x, "c") for x in pages], "page_id long, url string, html string, digest string")
    path = scratch_path(spark, "warc-test")
    write_archives(df, path)
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(found) == len(pages) and all(r.problem is None for r in found.values())
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (7, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 4) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
    # Any gzip reader unpacks the files to plain WARC text.
    files = glob.glob(path.removeprefix("file:") + "/part-*")
    assert sum(gzip.decompress(open(f, "rb").read()).count(b"WARC-Record-ID") for f in files if open(f, "rb").read(1)) == len(pages)


def test_files_are_bounded_by_the_bytes_of_their_pages(spark):
    df = spark.createDataFrame([(i, "u", "ab" * (40_000 if i % 4 else 10)) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    path = scratch_path(spark, "warc-test")
    write_archives(df, path, min_revisit_bytes=10**6, file_bytes=8 << 20)
    sizes = {}
    for r in read_archives(spark, path).collect():
        sizes.setdefault(r.path, []).append(r.payload_bytes)
    # Thirty large pages of up to 4 MB count as that much each; ten small ones share a file.
    assert sorted(map(len, sizes.values())) == [2] * 15 + [10]


def test_no_pages(spark):
    path = scratch_path(spark, "warc-test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def sample(n, packed):
    rng = random.Random(n)
    out = []
    for i in range(n):
        html = "".join(rng.choices("abcdef \n", k=rng.randint(50, 400)))
        record = _record({"id": i, "url": "u", "html": html, "digest": hashlib.sha256(html.encode()).hexdigest(), "refers_to": None}, "2024-01-01T00:00:00Z")
        out.append(_compressed(record) if packed else record)
    return out


def test_later_records_survive_damage():
    for packed in (True, False):
        parts = sample(12, packed)
        for broken in range(12):
            # Damaged for the test: one byte of the payload is changed.
            hurt = bytearray(parts[broken])
            hurt[-20] ^= 0x55
            data = b"".join([*parts[:broken], bytes(hurt), *parts[broken + 1:]])
            found = list(records(data))
            assert [f.fields["warc-record-id"] for _, f in found if not f.problem] == [f"<urn:page:{i}>" for i in range(12) if i != broken]
            gaps = [(at, f.end) for at, f in found if f.problem]
            begin = sum(map(len, parts[:broken]))
            assert gaps == [(begin, begin + len(hurt))]


def test_truncated_and_foreign_bytes_are_gaps():
    parts = sample(3, True)
    assert [bool(f.problem) for _, f in records(b"junk" + parts[0] + parts[1][:60])] == [True, False, True]
    assert list(records(b"")) == []
