import random
import tempfile
from base64 import b32encode
from hashlib import sha1

from pyspark.sql import functions as F

from ticketlens.llm import web_archive
from ticketlens.llm.web_archive import archive_round_trip, look_up, url_key, write_archives, write_index

SCHEMA = "page_id long, url string, html string, key string, digest int"


def expected(rows):
    last = {}
    for page_id, _, html, *_ in rows:
        last[html or ""] = max(page_id, last.get(html or "", page_id))
    out = []
    for page_id, _, html, *_ in rows:
        raw, response = (html or "").encode(), last[html or ""]
        out.append((page_id, len(raw), b32encode(sha1(raw).digest()).decode(),
                    *(("response", None) if response == page_id else ("revisit", response))))
    return out


def pages(rng):
    rows = []
    for i in range(700):
        url = rng.choice([None, "", "no scheme", f"http://www.h{i % 5}.Example.com/p/{i % 40}?q=a b\r\nx", "https://é.org/ü"])
        html = rng.choice([None, "", "<html>same</html>", "\r\n\r\nWARC/1.0\r\n", f"<p>{i} é 日本</p>" * rng.randrange(1, 90)])
        rows.append((3 * i - 50, url, html, "k", 1))
    return [*rows, rows[5], rows[5]]


def test_round_trip_of_every_page(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_ENTRIES", 7)
    monkeypatch.setattr(web_archive, "FILE_BYTES", 5000)
    rows = pages(random.Random(1))
    out = archive_round_trip(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, out), key=str) == sorted(expected(rows), key=str)


def test_null_ids_and_empty_tables(spark):
    out = archive_round_trip(spark.createDataFrame([(None, None, "a", "k", 1), (4, "http://a/", "a", "k", 1)], SCHEMA)).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in out} == {(None, "revisit", 4, 1), (4, "response", None, 1)}
    assert archive_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []


def test_look_up_returns_payloads_of_single_pages(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(i, f"http://a.b/{i}", f"text {i}", "k", 1) for i in range(50)], SCHEMA)
    shards = write_index(write_archives(df, folder), folder)
    wanted = df.where("page_id in (7, 30)").select(url_key(F.col("url")).alias("key"), "page_id")
    missing = spark.createDataFrame([("b,a)/7", 8), ("zz", 1), ("", 1)], "key string, page_id long")
    found = look_up(wanted.unionAll(missing), shards, folder).collect()
    assert {(r.page_id, bytes(r.payload)) for r in found} == {(7, b"text 7"), (30, b"text 30")}
