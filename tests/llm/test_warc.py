import base64
import gzip
import hashlib
import io

import pytest

from shelfmart.llm import warc


def pages(spark):
    """Made-up pages with equal, empty, missing and long payloads."""
    rows = [(i, f"http://site.example/{i}", h) for i, h in enumerate(
        ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "x\r\n\r\ny", "é" * 5, "long " * 400_000, "<p>a</p>", "WARC/1.1\r\n\r\n"])]
    rows += [(20, None, "no address"), (21, "http://site.example/\r\nX: y", "line break"), (None, "http://site.example/", "no id")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def write_and_read(spark, table, folder, least_bytes=0):
    marked = warc.mark_revisits(table, "page_id", "url", "html", least_bytes)
    archives = warc.write_archives(marked, f"{folder}/received", "2024-01-01T00:00:00Z")
    seekable = warc.normalise_archives(archives, f"{folder}/received", f"{folder}/seekable")
    return warc.read_archives(seekable, f"{folder}/seekable"), archives, seekable


@pytest.mark.parametrize("least_bytes", [0, 9])
def test_round_trip(spark, tmp_path, least_bytes):
    table = pages(spark)
    rows = write_and_read(spark, table, str(tmp_path), least_bytes)[0].collect()
    wanted = {None if r.page_id is None else str(r.page_id): (r.url, (r.html or "").encode()) for r in table.collect()}
    assert len(rows) == len(wanted)
    first = {}
    for key in sorted(wanted, key=lambda x: (x is None, int(x or 0))):
        first.setdefault(wanted[key][1], key)
    for r in rows:
        uri, payload = wanted[r.id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.uri == (uri and uri.replace("\r\n", "%0D%0A"))
        original = first[payload] if len(payload) >= least_bytes else r.id
        if original == r.id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", original, None)


def test_every_record_is_a_gzip_member(spark, tmp_path):
    _, archives, seekable = write_and_read(spark, pages(spark), str(tmp_path))
    assert seekable.agg({"records": "sum"}).first()[0] == 13
    old = b"".join(gzip.decompress((tmp_path / "received" / r.archive).read_bytes()) for r in archives.collect())
    new = b"".join(gzip.decompress((tmp_path / "seekable" / r.archive).read_bytes()) for r in seekable.collect())
    assert len(old) == len(new)


def test_records_split_at_any_chunk_size():
    records = [warc.format_record(str(i), None, b"a\r\n\r\n" * i, None, "2024-01-01T00:00:00Z") for i in range(5)]
    data = b"".join(records)
    for size in (1, 7, 1000, len(data)):
        assert list(warc.split_records(data[i:i + size] for i in range(0, len(data), size))) == records
    assert b"".join(warc.inflate(io.BytesIO(gzip.compress(data) + gzip.compress(data)))) == data + data
    with pytest.raises(ValueError):
        list(warc.split_records(iter([data[:-1]])))


def test_no_pages(spark, tmp_path):
    assert write_and_read(spark, pages(spark).where("false"), str(tmp_path))[0].count() == 0
