"""Pages written to web archives and read back. All pages are made up."""

import gzip
import hashlib

from cinetally.llm import archives as A
from cinetally.session import scratch_dir


def archived(spark, rows):
    path = f"{scratch_dir(spark, 'warc-test')}/warc"
    A.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, id int"),
                     path)
    return path, sorted(map(tuple, A.resolved(A.read_archives(spark, path)).collect()), key=repr)


def test_pages_come_back_and_copies_refer_to_the_last(spark):
    long, edge = "<p>é\r\n\r\nWARC/1.1\r\n" * 100, "x" * 1000
    rows = [(1, "http://a", long, 0), (2, "http://b", long, 0), (3, None, long, 0),
            (4, "bad\r\nWARC-Type: revisit", edge, 0), (5, "u", edge, 0), (6, "u", edge[1:], 0),
            (7, "u", edge[1:], 0), (8, "u", None, 0), (9, "u", "", 0), (10, "u", "\r\n\r\n", 0),
            (None, "u", "alone" * 500, 0), (None, "v", long, 0), (11, "u", "again" * 500, 0),
            (11, "u", "again" * 500, 0)]
    _, got = archived(spark, rows)
    refers = {1: 3, 2: 3, 4: 5}
    want = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        to = 3 if page_id is None and html == long else refers.get(page_id)
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(),
                     "response" if to is None else "revisit", to))
    assert got == sorted(want, key=repr)


def test_payloads_are_stored_once(spark):
    path, _ = archived(spark, [(i, "http://a", "once" * 1000, 0) for i in range(20)])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    data = b"".join(gzip.decompress(f.content) for f in files.collect())
    assert data.count(b"once" * 1000) == 1
    assert data.count(b"WARC-Type: revisit") == 19
    for record in data.split(b"WARC/1.1\r\n")[1:]:
        head, block = record.split(b"\r\n\r\n", 1)
        length = int(head.split(b"Content-Length: ")[1])
        assert block[length:] == b"\r\n\r\n"


def test_no_pages(spark):
    assert archived(spark, [])[1] == []
