"""Archives read back record by record, and their seek tables."""

import base64
import hashlib
import struct

from civicmatch.llm import warc


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://x.example/{i}", f"<p>{'é' * (i % 7)}") for i in range(60)] + [(70, None, None), (71, "u\r\nv: w", ""), (None, "u", "only"), (72, "u", "\r\n\r\n" * 9000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, refers_to int")
    index = warc.write_bundles(pages, f"file://{tmp_path}", frame_bytes=500, bundle_bytes=400)
    got = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}").collect()}
    payloads = {i: (h or "").encode() for i, _, h in rows}
    assert got.keys() == payloads.keys()
    for i, row in got.items():
        last = max((j for j, p in payloads.items() if p == payloads[i] and j is not None), default=None)
        assert (row.payload_bytes, row.payload_digest) == (len(payloads[i]), base64.b32encode(hashlib.sha1(payloads[i]).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if last == i else ("revisit", last))
        assert row.html == (payloads[i].decode() if last == i else None)
    for file in {r.bundle for r in index.collect()}:
        data = open(file, "rb").read()
        count, _, magic = struct.unpack("<IBI", data[-9:])
        table = [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - i)) for i in range(count)]
        assert magic == 0x8F92EAB1 and sum(packed for packed, _ in table) + 8 * count + 17 == len(data)
    assert warc.write_bundles(pages.limit(0), f"file://{tmp_path}").count() == 0
