"""Archives: exact round trip, revisits, and salvage of damaged files."""

import gzip
import hashlib
import random

from statemint.llm import warc


def test_round_trip_and_revisits(spark, tmp_path):
    same = "<p>é repeated</p>" * 10
    rows = [(7, "http://a", same), (3, "http://b\r\nX: y", same), (9, None, same), (4, "u", None), (5, "u", ""),
            (6, "u", "short"), (8, "u", "short"), (1, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n tail"),
            (None, "u", "no id"), (11, "u", "\r\n" * 200), (12, "u", "汉" * 100_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{tmp_path}/out", records_per_file=2)
    read = warc.read_archives(spark, f"{tmp_path}/out").collect()
    assert all(r.problem is None for r in read)
    got = {r.record_id: r for r in read}
    assert len(read) == len(got) == len(rows)
    for page_id, _, html in rows:
        r = got[f"<urn:page:{'none' if page_id is None else page_id}>"]
        data = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = html == same and page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:3>") if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else data)


def record(i, payload):
    digest = hashlib.sha256(payload).hexdigest()
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nWARC-Payload-Digest: sha256:{digest}"
            f"\r\nContent-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


def check_gaps(data, found):
    at = 0
    for row in found:
        assert row["at"] == at
        at += row["length"]
    assert at == len(data)


def test_salvage_of_damaged_files():
    # Records and damage are made up for this test.
    parts = [record(i, bytes([65 + i]) * (50 + i)) for i in range(6)]
    damaged = list(parts)
    damaged[1] = damaged[1].replace(b"BBB", b"BxB", 1)
    damaged[3] = damaged[3][:-30]
    data = b"junk" + b"".join(damaged) + b"WARC/1.1\r\ncut"
    found = list(warc.salvage(data))
    check_gaps(data, found)
    assert [r["record_id"] for r in found if not r.get("problem")] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
    assert [r["problem"] for r in found if r.get("problem")] == [
        "no version line", "wrong digest", "wrong length", "header without end"]


def test_salvage_of_compressed_members():
    members = [gzip.compress(record(i, random.Random(i).randbytes(300))) for i in range(5)]
    broken = members[2][:150] + b"\0\0\0" + members[2][153:]
    data = b"".join([*members[:2], broken, members[3], members[4][:-20]])
    found = list(warc.salvage(data))
    check_gaps(data, found)
    assert [r["record_id"] for r in found if not r.get("problem")] == [f"<urn:page:{i}>" for i in (0, 1, 3)]
    assert list(warc.salvage(b"")) == []


def test_all_records_of_a_member():
    # Three members, made up for this test: ten records, the third damaged before compression; none; one.
    ten = [record(i, b"%d" % i * 20) for i in range(10)]
    ten[2] = ten[2].replace(b"222", b"2x2", 1)
    members = [gzip.compress(b"".join(ten)), gzip.compress(b""), gzip.compress(record(10, b""))]
    found = list(warc.salvage(b"".join(members)))
    assert [r["record_id"] for r in found if not r.get("problem")] == [f"<urn:page:{i}>" for i in range(11) if i != 2]
    places = [sum(map(len, ten[:i])) for i in range(10)]
    assert [(r["at"], r["length"], r["inner"]) for r in found[:10]] == [(0, len(members[0]), p) for p in places]
    assert [(r["problem"], r.get("inner")) for r in found if r.get("problem")] == [("wrong digest", places[2]), ("empty member", None)]


def test_long_and_many_members():
    long = gzip.compress(record(0, random.Random(0).randbytes(3 * warc.PIECE)))
    assert [r["record_id"] for r in warc.salvage(long + long)] == ["<urn:page:0>"] * 2
    # With time in proportion to their number, this takes well under a second.
    assert sum(1 for r in warc.salvage(gzip.compress(record(1, b"x" * 500)) * 20_000) if r["record_id"]) == 20_000


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
