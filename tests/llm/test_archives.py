"""Packages against the standard ZIP reader, and round trips of pages."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from ticketlake.llm import archives
from ticketlake.llm.archives import member_start, package_members, read_archives, write_archives


class Source:
    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, n, at):
        return self.data[at : at + n]


@pytest.mark.parametrize("limit, members", [(None, 3), (10, 5), (None, 66000)])
def test_central_directory_with_and_without_zip64(monkeypatch, limit, members):
    if limit:  # small files then get the 64-bit fields of large ones
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        for i in range(members):
            z.writestr(f"é/{i}", b"data %d, long enough" % i)
        z.comment = b"PK note"
    source = Source(out.getvalue())
    found = package_members(source)
    assert [m.name for m in found] == [f"é/{i}" for i in range(members)]
    for m in found[:5] + found[-2:]:
        assert source.read_at(m.size, member_start(source, m)) == b"data %s, long enough" % m.name[2:].encode()


def test_not_a_package():
    with pytest.raises(ValueError):
        package_members(Source(b"no archive"))


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 2000)
    long, other = "<p>é long page</p>" * 80, "x\r\n\r\ny" * 300
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (9, "u", long), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
            (6, "u", other), (6, "u", other), (None, "u", other), (None, "u", long + "!"), (None, "u", long + "!"), (7, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string")
    packages = write_archives(pages, str(tmp_path))
    got = read_archives(packages).collect()
    full = {long: 9, other: 6}
    want = []
    for page_id, _, html in rows:
        refers = full.get(html)
        refers = None if refers == page_id else refers
        body = (html or "").encode()
        want.append((page_id, "revisit" if refers else "response", refers, None if refers else body, len(body), hashlib.sha1(body).hexdigest()))
    def key(r):
        return repr([str(v)[:50] for v in r])

    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is None else bytes(r.payload), r.payload_length, r.payload_sha1) for r in got), key=key) == sorted(want, key=key)
    assert read_archives(write_archives(pages.limit(0), str(tmp_path))).count() == 0
