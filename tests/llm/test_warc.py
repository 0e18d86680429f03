import base64
import gzip
import hashlib

from ridelake.llm import warc
from ridelake.session import new_work_dir


def test_written_pages_read_back(spark, odd_texts):
    rows = [(i, None if i % 7 == 0 else f"http://x/{i}\n", t) for i, t in enumerate(odd_texts + ["big " * 5_000_000])]
    rows.append((1000, "http://x/" + "u" * 100_000, "a page with a very long url"))
    path = new_work_dir(spark, "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {int(r.record_id.rsplit(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows) and found[1000].url == rows[-1][1]
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        holder = max(i for i, _, t in rows if (t or "") == (html or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest(payload))
        assert r.record_type == ("response" if holder == page_id else "revisit")
        assert r.refers_to == (None if holder == page_id else f"urn:page:{holder}")
        assert r.payload is None or bytes(r.payload) == payload


def test_salvage_of_damaged_archives():
    # Deliberately corrupted archives.
    records = [warc.record(f"r{i}", "u", b"text WARC/1.1 inside %d" % i) for i in range(5)]
    for members in (records, [gzip.compress(r) for r in records]):
        damaged = bytearray(members[1])
        damaged[len(damaged) // 2] ^= 0xFF
        content = members[0] + bytes(damaged) + members[2] + b"junk" + members[3] + members[4][:-9]
        entries = list(warc.salvage(content))
        assert [e.record_id for e in entries if e.record_type == "response"] == ["r0", "r2", "r3"]
        gaps = [(e.offset, e.bytes) for e in entries if e.record_type == "gap"]
        assert sum(e.bytes for e in entries) == len(content)
        assert gaps == [(len(members[0]), len(members[1])), (sum(map(len, members[:3])), 4),
                        (sum(map(len, members[:4])) + 4, len(members[4]) - 9)]
        assert [e.record_type for e in warc.salvage(b"".join(members) + b"\x00")] == ["response"] * 5


def test_empty_table(spark):
    path = new_work_dir(spark, "warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_records_that_share_a_gzip_member():
    records = [warc.record(f"r{i}", "u", b"payload %d" % i) for i in range(4)]
    entries = list(warc.salvage(gzip.compress(b"".join(records))))
    assert [e.record_id for e in entries] == ["r0", "r1", "r2", "r3"]
    damaged = records[1].replace(b"payload 1", b"payload ?")  # deliberately corrupted
    entries = list(warc.salvage(gzip.compress(records[0] + damaged + b"".join(records[2:]))))
    assert [(e.record_type, e.record_id) for e in entries] == [
        ("response", "r0"), ("gap", None), ("response", "r2"), ("response", "r3")]


def test_digests_of_other_algorithms():
    payload, own = b"some payload", warc.record("r", "u", b"some payload")
    stated = f"sha1:{warc.digest(payload)}".encode()
    good = [f"sha1:{hashlib.sha1(payload).hexdigest()}", f"sha256:{hashlib.sha256(payload).hexdigest()}",
            f"SHA-256:{base64.b32encode(hashlib.sha256(payload).digest()).decode()}", "blake9:whatever"]
    for text in good:
        assert [e.record_type for e in warc.salvage(own.replace(stated, text.encode()))] == ["response"], text
    wrong = f"sha256:{hashlib.sha256(b'other').hexdigest()}"
    assert [e.record_type for e in warc.salvage(own.replace(stated, wrong.encode()))] == ["gap"]


def test_page_archives_against_plain_grouping(spark, tmp_path):
    pages = [(-5, "u", "a"), (7, "u", "a"), (8, None, None), (9, "u", ""), (10, "u", "b"), (-11, "u", "ü")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in warc.page_archives(spark, str(tmp_path)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        holder = max(i for i, _, h in pages if (h or "") == (html or ""))
        kind = ("response", None) if holder == page_id else ("revisit", holder)
        assert found.pop(page_id) == (len(payload), warc.digest(payload), *kind)
    assert not found
