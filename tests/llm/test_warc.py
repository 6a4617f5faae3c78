import gzip
import os

from productgraph.llm import warc


def test_pages_come_back(spark, tmp_path):
    # Pages made up for the test.
    rows = [(1, "http://a/1", "<p>same</p>", 0), (2, "http://a/2", "<p>same</p>", 0), (3, None, None, 0), (4, "http://a/ 4\n", "", 0),
            (5, "http://a/5", "é\r\n\r\nWARC/1.1\r\n" * 3, 0), (6, "http://a/6", "x" * 300_000, 0), (7, "http://a/7", "<p>same</p>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, offset int").repartition(2)
    folder = f"file://{tmp_path}/all"
    index = warc.write_archives(pages, folder)
    found = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    same, empty = {1: 7, 2: 7}, {3: 4}
    for page_id, url, html, _ in rows:
        r, payload = found[page_id], (html or "").encode()
        assert r.refers_to == (same | empty).get(page_id)
        assert r.record_type == ("revisit" if r.refers_to else "response")
        assert (r.payload is None) if r.refers_to else (bytes(r.payload) == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.base32_sha1(payload))
    assert found[4].url == "http://a/%204%0A" and found[3].url is None

    some = warc.read_records(index.where("page_id IN (5, 7)"), folder).collect()
    assert sorted(r.page_id for r in some) == [5, 7]
    for name in os.listdir(f"{tmp_path}/all"):
        if name.endswith(".warc.gz"):                            # readable without the index, too
            with gzip.open(f"{tmp_path}/all/{name}") as file:
                assert file.read().startswith(b"WARC/1.1\r\n")

    longer = warc.write_archives(pages, f"file://{tmp_path}/longer", least_bytes=12)
    assert {r.record_type for r in warc.read_records(longer, f"file://{tmp_path}/longer").collect()} == {"response"}
    none = warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")
    assert warc.read_records(none, f"file://{tmp_path}/none").count() == 0


def test_near_records_share_a_read():
    gap = warc.GAP_BYTES
    places = [("a", 0, 10), ("a", 10, 5), ("a", 20 + gap, 5), ("b", 0, 7), ("b", 7, warc.READ_BYTES), ("b", 9 + warc.READ_BYTES, 3)]
    assert [(f, begin, end, len(records)) for f, begin, end, records in warc.ranges(places)] == [
        ("a", 0, 15, 2), ("a", 20 + gap, 25 + gap, 1), ("b", 0, 7, 1), ("b", 7, 7 + warc.READ_BYTES, 1),
        ("b", 9 + warc.READ_BYTES, 12 + warc.READ_BYTES, 1)]
