"""Web archives (WARC): pages written as records, and read back whole.

Payloads are sent as HTTP responses in chunked transfer framing. A long block is cut into
segments: a first record, and continuation records that name it as their origin. Reading groups
the records by origin, orders them by segment number, checks the total length and removes the
framing. A payload that another page already stored is written as a revisit of that page.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize, new_run_dir, ship_package, table_path

#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 8 << 10
SEGMENT_BYTES = 64 << 10
#: Records in a file at most; readers take a file at a time.
FILE_RECORDS = 500

END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for i in range(0, len(payload), size) if (part := payload[i : i + size])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = body[line + 2 : line + 2 + size]
        if len(part) != size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is not as long as its header says")
        parts.append(part)
        at = line + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(name: str, url: str | None, payload: bytes, refers_to: str | None) -> Iterator[bytes]:
    """Records of one page, without the end mark that follows each."""
    own = {"WARC-Record-ID": f"<{name}>", "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Target-URI": " ".join((url or "about:blank").split()),
           "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}"}
    if refers_to:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", **own, "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _PROFILE}, block)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record({"WARC-Type": "response", **own, "WARC-Segment-Number": 1 if len(segments) > 1 else None}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record({
            "WARC-Type": "continuation", **own, "WARC-Record-ID": f"<{name}:{number}>", "WARC-Segment-Origin-ID": f"<{name}>",
            "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if number == len(segments) else None}, segment)


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), 100):
            rows = frame.iloc[start : start + 100]
            yield pd.DataFrame({"value": [x for name, url, payload, to in rows[["name", "url", "payload", "refers_to"]].itertuples(index=False)
                                          for x in page_records(name, url, payload, to)]})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files in the new folder ``path``.

    Null pages have an empty payload. Of pages with equal payloads of MIN_REVISIT_BYTES or
    more, the one with the largest ``page_id`` is stored and the others refer to it; rows that
    repeat that id are stored as well. A null ``page_id`` is never referred to.
    """
    ship_package(pages.sparkSession)
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = page.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    stored = materialize(stored.where("n > 1").select("digest", "stored"), "payloads")
    name = lambda page_id: F.concat_ws(":", F.lit("urn:page"), F.coalesce(page_id.cast("string"), F.lit("none")), "digest")
    named = page.join(stored, "digest", "left").select(
        name(F.col("page_id")).alias("name"), "url", "payload",
        F.when(~F.col("stored").eqNullSafe(F.col("page_id")) & F.col("stored").isNotNull(), name(F.col("stored"))).alias("refers_to"))
    # Every record ends with an empty line after its block, which is what the text writer puts after a row.
    (named.mapInPandas(_records, "value binary").select(F.col("value").cast("string"))
     .write.option("compression", "gzip").option("lineSep", END.decode()).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record in a file."""
    at = 0
    while at < len(data):
        end = data.index(END, at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
        at = end + len(END)
        size = int(headers["content-length"])
        if at + size + len(END) > len(data):
            raise ValueError("the last record is cut off")
        yield headers, data[at : at + size]
        at += size + len(END)


_FIELDS = "origin string, segment int, total long, type string, url string, refers_to string, digest string, block binary"


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in _FIELDS.split(", ")]
    for frame in frames:
        for data in frame["content"]:
            rows = []
            for headers, block in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                get = headers.get
                total = get("warc-segment-total-length")
                rows.append(((get("warc-segment-origin-id") or headers["warc-record-id"]).strip("<>"), int(get("warc-segment-number", 1)),
                             int(total) if total else None, headers["warc-type"], get("warc-target-uri"), (get("warc-refers-to") or "").strip("<>") or None,
                             get("warc-payload-digest"), block))
                if len(rows) == 200:
                    yield pd.DataFrame(rows, columns=names).astype({"total": "Int64"})
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names).astype({"total": "Int64"})


def _payload(records: pd.Series) -> pd.DataFrame:
    """The payload of a record's segments, and its length also where only the headers were kept."""
    rows = []
    for segments in records:
        block, total = b"".join(x["block"] for x in segments), segments[-1]["total"]
        if [x["segment"] for x in segments] != list(range(1, len(segments) + 1)) or len(segments) > 1 and total != len(block):
            raise ValueError("a record lacks a segment")
        head, _, body = block.partition(END)
        fields = {key.strip().lower(): value.strip() for key, _, value in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
        if fields.get(b"transfer-encoding") == b"chunked":
            body = unchunked(body)
        rows.append((body, len(body) or int(fields.get(b"content-length", 0))))
    return pd.DataFrame(rows, columns=["payload", "payload_bytes"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files, plain or gzipped, their segments put together again.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (as stored),
    ``payload`` (empty for revisits) and ``payload_bytes``. Records that are repeated whole come
    as often as they are there. The job fails on a missing segment and on broken framing.
    """
    ship_package(spark)
    records = spark.read.format("binaryFile").load(path).select("content").mapInPandas(_read, _FIELDS)
    whole = (records.groupBy("origin", "url").agg(
        F.sort_array(F.collect_set(F.struct("segment", "block", "total"))).alias("segments"), F.count_if(F.col("segment") == 1).alias("copies"),
        F.max(F.when(F.col("segment") == 1, F.struct("type", "refers_to", "digest"))).alias("first"))
        .withColumn("http", F.pandas_udf(_payload, "payload binary, payload_bytes long")("segments")))
    return (whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
            .select(F.col("origin").alias("record_id"), "url", F.col("first.type").alias("record_type"), "first.refers_to",
                    F.col("first.digest").alias("payload_digest"), "http.payload", "http.payload_bytes"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages table to web archives, read them back and list what each record holds."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    page = lambda name: F.try_element_at(F.split(name, ":"), F.lit(3)).try_cast("long")
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1))
    return read_archives(spark, path).select(page(F.col("record_id")).alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                                             "record_type", page(F.col("refers_to")).alias("refers_to"))
