import hashlib

from pyspark.sql import functions as F

from occuflow.llm import archive
from occuflow.session import run_folder

PAGES = "page_id long, url string, html string, extra string"


def stored(spark, rows):
    folder = run_folder(spark, "test")
    archive.write_archive(spark.createDataFrame(rows, PAGES), folder)
    return {r.page_id: r for r in archive.read_archive(spark, folder).withColumn("record", archive.record_bytes()).collect()}


def test_every_page_comes_back(spark):
    long, short = "é" * 600, "<p>short</p>"
    pages = {1: long, 2: long, 3: long, 4: short, 5: short, 6: None, 7: ""}
    found = stored(spark, [(i, f"http://a.example/{i}", html, "x") for i, html in pages.items()])
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        assert bytes(found[i].payload) == payload
        assert (found[i].payload_bytes, found[i].payload_sha1) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[i].verified
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {1: ("revisit", 3), 2: ("revisit", 3)}


def test_payloads_are_stored_once(spark):
    folder = run_folder(spark, "test")
    archive.write_archive(spark.createDataFrame([(i, None, "same", "") for i in range(50)], PAGES), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 1


def test_record_has_exact_header_and_no_smuggled_lines(spark):
    found = stored(spark, [(8, "http://a.example/\r\nWARC-Type: revisit", "<b>", None)])[8]
    digest = hashlib.sha1(b"<b>").hexdigest()
    assert bytes(found.record) == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:8>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: http://a.example/%0D%0AWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        "Content-Type: text/html\r\nContent-Length: 3\r\n\r\n<b>\r\n\r\n"
    ).encode()


def test_other_line_separators_in_an_address_start_no_header(spark):
    url = "http://a.example/\u2028WARC-Refers-To: <urn:page:99>\u0085WARC-Type: revisit"
    found = stored(spark, [(8, url, "<b>", None)])[8]
    assert (found.record_type, found.refers_to, found.url) == ("response", None, url)


def test_no_pages(spark):
    assert stored(spark, []) == {}
