import gzip
import hashlib

from crease.llm.warc import read_records, write_archives
from crease.sources.scratch import Scratch


def test_archives_read_back_by_range(spark):
    big = b"x" * 150
    pages = [(i, f"http://e.example/{i}", bytes([65 + i]) * (50 * i)) for i in range(20)]
    pages += [(100, "http://e.example/a b\r\nc", big), (99, None, big), (101, "u", big), (50, "u", b"small"), (51, "u", b"small"),
              (60, "ü", "\r\n\r\né".encode()), (61, "u", None), (62, "u", None), (101, "u", big)]
    df = spark.createDataFrame(pages, "record_id long, url string, payload binary").repartition(3)
    index = write_archives(df, Scratch(spark).folder("test"))
    rows = index.collect()
    assert len(rows) == len(pages)
    for r in rows[:3]:
        with open(r.file.removeprefix("file:"), "rb") as f:
            f.seek(r.offset)
            assert gzip.decompress(f.read(r.length)).startswith(b"WARC/1.1\r\nWARC-Type: re")
    got = sorted(((r.record_id, r.record_type, r.refers_to, bytes(r.payload)) for r in read_records(index).collect()), key=repr)
    want = sorted(((i, "revisit", 99, b"") if p == big and i > 99 else (i, "response", None, p or b"") for i, _, p in pages), key=repr)
    assert got == want
    assert {r.record_id: r.payload_digest for r in rows}[101] == hashlib.sha256(big).hexdigest()
    chosen = read_records(index.where("record_id in (3, 60, 100)"), gap=0, most=1).collect()
    assert {r.record_id: r.url for r in chosen} == {3: "http://e.example/3", 60: "ü", 100: "http://e.example/a%20b%0D%0Ac"}


def test_no_pages(spark):
    none = spark.createDataFrame([], "record_id long, url string, payload binary")
    assert read_records(write_archives(none, Scratch(spark).folder("test"))).count() == 0
