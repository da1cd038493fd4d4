"""Archives written and read back, with payloads that look like archives themselves."""

import base64
import hashlib
import random

from hackney.llm.warc import merge_runs, read_captures, url_key, write_archives
from hackney.session import scratch_path


def test_round_trip(spark):
    record = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://www.b.org/x?q=1#top", record), (2, "http://a.org/", "é" * 5000), (3, "http://a.org/", None), (4, None, ""), (5, "no url\r\nX: y", record),
             (6, "http://[bad", record), (6, "http://[bad", record), (None, "http://a.org/z", record), (8, "https://A.org:443", "own")]
    folder = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    got = read_captures(spark, folder).collect()
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        last = max(p for p, _, h in pages if (h or "") == (html or "") and p is not None)
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(("response", None) if page == last else ("revisit", last))))
    order = lambda rows: sorted(rows, key=lambda r: (r[0] or 0, r[2]))
    assert order(tuple(r)[:5] for r in got) == order(want)
    keys = [(r.url_key, r.captured_at) for r in got]
    assert keys == sorted(keys)


def test_no_pages(spark):
    folder = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_captures(spark, folder).collect() == []


def test_merge_of_sorted_runs():
    r = random.Random(1)
    for k in range(12):
        runs = [sorted(r.randrange(50) for _ in range(r.randrange(9))) for _ in range(k)]
        assert list(merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("https://www.News.example.com:8080/a?b=c#d") == "com,example,news)/a?b=c"
    assert url_key("http://example.com") == "com,example)/"
    assert url_key("not a url") == "not a url"
