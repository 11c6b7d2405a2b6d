"""Archives against the pages written into them, whole and damaged on purpose."""

import gzip
import random
from pathlib import Path

import pytest

from jamcast.llm import warc

PAGES = [
    (1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/2\r\nX: y", "<p>één ☃</p>"), (3, None, None), (4, "", ""),
    (5, "http://b.example/", "<p>one</p>"), (9, "http://b.example/x", "<p>one</p>"), (7, "http://c.example/", "WARC/1.1\r\n\r\n\x1f\u008b\x08 \r\n\r\n"),
    (8, "u", "x" * (1 << 24)), (6, "u", "y" * 300000), (6, "u", "y" * 300000), (None, "u", "no number"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archives")
    frame = spark.createDataFrame([(*p, "x", 5) for p in PAGES], "page_id long, url string, html string, digest string, n int")
    warc.write_archives(frame.repartition(3), path, "2024-01-01T00:00:00Z")
    return path


def test_round_trip(spark, folder):
    rows = warc.read_archives(spark, folder).collect()
    assert not [r for r in rows if r["problem"]] and len(rows) == len(PAGES)
    html = {page_id: text or "" for page_id, _, text in PAGES}
    last = {}
    for page_id, text in html.items():
        last[text] = max(last.get(text, -1), -1 if page_id is None else page_id)
    for r in rows:
        number = r["record_id"].removeprefix("urn:page:")
        page_id = int(number) if number else None
        text = html[page_id].encode()
        response = page_id is None or last[html[page_id]] == page_id
        assert (r["payload_bytes"], r["payload_digest"]) == (len(text), warc.payload_digest(text))
        assert (r["record_type"], bytes(r["payload"])) == (("response", text) if response else ("revisit", b""))
        assert r["refers_to"] == (None if response else f"urn:page:{last[html[page_id]]}")


def test_files_are_plain_members(folder):
    for file in Path(folder).glob("part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def archive(compressed: bool) -> list[bytes]:
    rng = random.Random(5)
    records = [warc.record(f"urn:page:{i}", f"http://a.example/{i}", "2024-01-01T00:00:00Z", rng.randbytes(rng.randint(0, 900)), None) for i in range(12)]
    return [warc.member(r) for r in records] if compressed else records


@pytest.mark.parametrize("compressed", [True, False])
def test_later_records_survive_damage(compressed):
    parts, rng = archive(compressed), random.Random(6)
    ends = [0]
    for part in parts:
        ends.append(ends[-1] + len(part))
    whole = b"".join(parts)
    assert [(r.start, r.end) for r in warc.salvage(whole)] == list(zip(ends[:-1], ends[1:], strict=True))
    for _ in range(60):
        # Made-up damage: bytes of one record are overwritten, cut out or cut off.
        i, kind = rng.randrange(len(parts)), rng.choice(["overwritten", "shorter", "cut off"])
        at = rng.randrange(len(parts[i]) * 3 // 4, len(parts[i]) - 8)
        broken = {"overwritten": parts[i][:at] + bytes(b ^ 0x55 for b in parts[i][at:at + 6]) + parts[i][at + 6:],
                  "shorter": parts[i][:at] + parts[i][at + 5:], "cut off": parts[i][:at]}[kind]
        found = list(warc.salvage(b"".join([*parts[:i], broken, *parts[i + 1:]])))
        kept = [r.headers["warc-record-id"] for r in found if r.problem is None]
        assert kept == [f"<urn:page:{n}>" for n in range(12) if n != i]
        (gap,) = [r for r in found if r.problem]
        assert (gap.start, gap.end) == (ends[i], ends[i] + len(broken))


def test_foreign_bytes_are_one_gap():
    parts = archive(True)
    found = list(warc.salvage(b"no archive" + parts[0] + b"\x1f\x8b\x08junk" + parts[1] + b"WARC/1.0\r\nend"))
    assert [(r.problem is None, r.end - r.start) for r in found] == [(False, 10), (True, len(parts[0])), (False, 7), (True, len(parts[1])), (False, 13)]


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, path).collect() == []
