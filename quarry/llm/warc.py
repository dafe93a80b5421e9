"""Web pages as WARC archives: writing with segments and revisits, and reading back.

Writing stores each page as an HTTP response with chunked transfer framing.  Payloads
of at least 100 bytes that equal another page's are stored once, with the smallest
page id; the others become revisit records.  A record longer than a segment goes on in
continuation records, which may lie in other files.  Reading groups those by their
origin, orders them by number, verifies the total length and removes the framing.

Null html is an empty payload.  Repeated rows of the page that is stored are stored
each; rows without a page id are revisits where any page with an id has that payload.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.frames import staged
from quarry.session import new_run_folder, ship_package

SEGMENT_BYTES = 65_536
CHUNK_BYTES = 16_384
LEAST_SHARED = 100
# With the segment length, this bounds an archive file, which is read as a whole.
RECORDS_PER_FILE = 1000
_END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PARSED = ("record string, kind string, page_id bigint, refers_to bigint, digest string, "
           "segment int, total bigint, block binary")


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None] + [f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(lines)).encode() + _END + block


def chunked(payload: bytes) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0" + _END


def unchunked(body: bytes) -> bytes:
    """Payload of a chunked body; raises ValueError where the framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size
        if len(out[-1]) != size or body[at:at + 2] != b"\r\n":
            raise ValueError("chunk does not end where its size says")
        at += 2


def _records(page: int | None, copy: int, first: int | None, digest: str, payload: bytes) -> list[bytes]:
    name = f"<urn:page:{page}#{copy}>"
    fields = {"WARC-Record-ID": name, "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page}
    if first is not None and first != page:
        return [_record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": f"<urn:page:{first}>"}, b"")]
    block = _HTTP + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record({"WARC-Type": "response", **fields}, block)]
    cuts = range(0, len(block), SEGMENT_BYTES)
    out = [_record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])]
    for k, at in enumerate(cuts[1:], 2):
        total = len(block) if k == len(cuts) else None
        out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{k}>", "WARC-Segment-Number": k,
                            "WARC-Segment-Origin-ID": name, "WARC-Segment-Total-Length": total},
                           block[at:at + SEGMENT_BYTES]))
    return out


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``html``) as gzipped archives under ``path``."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    first = (pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first_id")))
    marked = pages.join(first, "digest", "left").select(
        "page_id", F.monotonically_increasing_id().alias("copy"), "first_id", "digest", "html")
    ship_package(pages.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4)),
                           batch.column(4).cast(pa.binary()).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(_records(*row), pa.binary())], ["record"])

    # Every record ends in two line breaks, which the text writer puts behind each row.
    (marked.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", _END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(data: bytes) -> Iterator[dict]:
    """Records of one archive file, by their declared lengths."""
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data:  # an archive may consist of several gzip members
            member = zlib.decompressobj(31)
            parts.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(parts)
    at = 0
    while at < len(data):
        head = data.index(_END, at)
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        begin = head + len(_END)
        at = begin + int(fields["Content-Length"])
        number = lambda x: int(x) if x is not None else None
        refers = fields.get("WARC-Refers-To")
        yield {"record": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "kind": fields["WARC-Type"],
               "page_id": number(fields.get("Page-ID")), "refers_to": number(refers and refers[10:-1]),
               "digest": fields.get("WARC-Payload-Digest", "")[7:] or None,
               "segment": number(fields.get("WARC-Segment-Number")),
               "total": number(fields.get("WARC-Segment-Total-Length")), "block": data[begin:at]}
        at += len(_END)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record", pa.string()), ("kind", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                        ("digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for data in batch.column(0):
            rows: list[dict] = []
            for row in parse_archive(data.as_py()):
                rows.append(row)
                if len(rows) == 100:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payload of each reassembled record; a broken one raises ValueError."""
    for batch in batches:
        out = []
        for total, blocks in zip(*(batch.column(i).to_pylist() for i in (3, 4)), strict=True):
            block = b"".join(x["block"] for x in blocks)
            if [x["segment"] for x in blocks] != list(range(1, len(blocks) + 1)) or total not in (None, len(block)) \
                    or (len(blocks) > 1 and total is None):
                raise ValueError("segments are missing or do not add up to the total length")
            head, body = block.split(_END, 1)
            out.append(unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.binary())],
                                         ["record", "page_id", "digest", "payload"])


def read_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Responses (``record``, ``page_id``, ``digest``, ``payload``) and revisits under ``path``."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_parse, _PARSED)
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block")
    single = (records.where("kind = 'response' and segment is null")
              .select("record", "page_id", "digest", "total", F.array(part).alias("blocks")))
    joined = (records.where("kind in ('response', 'continuation') and segment is not null").groupBy("record")
              .agg(F.max("page_id").alias("page_id"), F.max("digest").alias("digest"), F.max("total").alias("total"),
                   F.sort_array(F.collect_list(part)).alias("blocks")))
    responses = single.unionByName(joined).mapInArrow(
        _payloads, "record string, page_id bigint, digest string, payload binary")
    return responses, records.where("kind = 'revisit'").select("record", "page_id", "digest", "refers_to")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back, and report each page's record."""
    path = new_run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    responses, revisits = read_archives(spark, path)
    stored = staged(responses.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                     F.sha2("payload", 256).alias("payload_digest")), "responses")
    lengths = stored.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    again = revisits.withColumnRenamed("digest", "payload_digest").join(lengths, "payload_digest")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (stored.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("bigint")}).select(columns)
            .unionByName(again.withColumn("record_type", F.lit("revisit")).select(columns)))
