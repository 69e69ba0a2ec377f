"""Archives of made-up pages, some of them damaged on purpose."""

import base64
import hashlib
import io

from ordermart.llm import archives


class Counted(io.BytesIO):
    """A file that counts the bytes read from it."""

    total = 0

    def read(self, size=-1):
        data = super().read(size)
        self.total += len(data)
        return data


def plain(body: bytes, length: int | None = None) -> bytes:
    return b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % (len(body) if length is None else length) + body + b"\r\n\r\n"


def test_damaged_length_costs_one_record_and_no_memory():
    bodies = [b"%d" % i * 20_000 for i in range(400)]
    records = [plain(b) for b in bodies]
    records[3] = plain(bodies[3], 10**12)
    records[5] = plain(bodies[5], 11_000_000)
    data = b"".join(records)
    file, most, found = Counted(data), 0, []
    for row in archives.salvage(file):
        found.append(row)
        # Only one block is held beyond what has been handed out.
        most = max(most, file.tell() - row[0])
    assert [p for *_, p, fault in found if not fault] == [b for i, b in enumerate(bodies) if i not in (3, 5)]
    assert [(offset, length, fault) for offset, length, _, _, fault in found if fault] == [
        (sum(map(len, records[:i])), len(records[i]), "wrong length") for i in (3, 5)]
    assert file.total < len(data) + 100 and most < 2 * archives.BLOCK + 100_000


def test_long_record_spans_many_blocks():
    body = bytes(range(256)) * 30_000
    assert [(p, fault) for *_, p, fault in archives.salvage(io.BytesIO(plain(body) + plain(b"")))] == [(body, None), (b"", None)]


def test_page_records_match_plain_python(spark, tmp_path):
    html = {1: "<p>one</p>", 2: None, 3: "", 4: "<p>one</p>", 5: "é\r\n\r\nWARC/1.1 " * 5, 6: "long " * 300_000, -7: "<p>one</p>"}
    spark.createDataFrame([(i, f"http://example.com/ {i}", h, "extra") for i, h in html.items()], "page_id long, url string, html string, headers string").write.parquet(f"{tmp_path}/pages.parquet")
    want = set()
    for i, text in html.items():
        payload = (text or "").encode()
        first = min(j for j, other in html.items() if (other or "") == (text or ""))
        want.add((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if i == first else "revisit", None if i == first else first))
    got = archives.page_records(spark, str(tmp_path)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_gaps_are_kept_with_place_and_reason(spark, tmp_path):
    parts = [archives.record(i, None, b"page %d" % i, None) for i in range(4)]
    (tmp_path / "a.warc.gz").write_bytes(parts[0] + b"broken" + parts[1])
    (tmp_path / "b.warc.gz").write_bytes(parts[2][:-5] + parts[3])
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    paths = spark.createDataFrame([(str(tmp_path / f"{n}.warc.gz"),) for n in ("a", "b", "empty")], "path string")
    found, gaps = archives.records_and_gaps(paths)
    assert {r["headers"]["warc-record-id"] for r in found.collect()} == {f"<urn:page:{i}>" for i in (0, 1, 3)}
    rows = {(r["path"][-9:-8], r["offset"], r["length"]) for r in gaps.collect() if r["fault"]}
    assert rows == {("a", len(parts[0]), 6), ("b", 0, len(parts[2]) - 5)}
    assert [t.count() for t in archives.records_and_gaps(paths.limit(0))] == [0, 0]
