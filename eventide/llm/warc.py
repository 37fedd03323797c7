"""Web archives with a two-level capture index.

Pages become WARC records, one gzip member each, so any record can be read by
its byte range. The index is a list of captures sorted by reversed-host URL key
and cut into compressed blocks; a sparse directory holds the key range of every
block. A lookup searches the directory by bisection, reads the blocks that can
hold its key, and then the byte ranges of the records themselves.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table, open_folder, stored
from eventide.session import scratch_path, ship_package

#: Captures in a compressed index block.
BLOCK_LINES = 1024
#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 0
CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"
PLACE = "first_key string, last_key string, file string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query``: the lower-cased host reversed, so one site's pages are neighbours.

    A URL without ``://`` is its own key; null gives an empty one.
    """
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.when(url.contains("://"), F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(url)


def _record(page_id: int | None, url: str, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit names the record that holds its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = first_id is not None and page_id is not None and page_id != first_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", "WARC-Target-URI: " + re.sub(r"[\r\n]", "", url), f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{first_id}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + pack.flush()


def _page(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of a stored record, its payload checked."""
    head, _, block = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
    ids = [re.search(r"\d+|-\d+", fields.get(name, "").removeprefix("<urn:page:")) for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(i[0]) if i else None for i in ids)
    if fields["WARC-Type"] == "response" and (size != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the record of page {page_id} is damaged")
    return page_id, size, digest, fields["WARC-Type"], refers_to


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files and their index below ``folder``; returns the block directory.

    Of pages with equal payloads the one with the smallest page_id is stored in
    full, the others as revisits of it. A null html is an empty payload, rows
    with a null page_id are stored in full, repeated rows each give a record,
    and other columns are ignored. Files are named at random by each task, and
    only what finished tasks report is indexed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select(F.col("page_id").cast("bigint"), url_key(F.col("url")).alias("key"), F.coalesce("url", F.lit("")).alias("url"),
                         F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    repeated = (digests.where(F.col("size") >= min_revisit_bytes).groupBy("sha1")
                .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id"))
    revisits = digests.where(F.col("size") >= min_revisit_bytes).join(repeated, "sha1").where("page_id <> first_id")
    revisits = stored(revisits.select("page_id", "sha1", "first_id").distinct(), "revisits")
    joined = pages.withColumn("sha1", F.sha1("payload")).join(revisits, ["page_id", "sha1"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                captures = []
                for page_id, key, url, payload, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                    record = _record(page_id, url, payload, first_id, date)
                    out.write(record)
                    captures.append((key, page_id, name, at, len(record)))
                    at += len(record)
                yield _batch(captures, capture_schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, at, lines = f"captures-{uuid.uuid4().hex}.idx", 0, []
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            def block() -> pa.RecordBatch:
                nonlocal at, lines
                own, lines = lines[:BLOCK_LINES], lines[BLOCK_LINES:]
                packed = zlib.compress(_stream(_batch(own, capture_schema)), 1)
                out.write(packed)
                at += len(packed)
                return _batch([(own[0][0], own[-1][0], name, at - len(packed), len(packed))], place_schema)

            for batch in batches:
                lines += zip(*(c.to_pylist() for c in batch.columns))
                while len(lines) >= BLOCK_LINES:
                    yield block()
            if lines:
                yield block()

    captures = stored(joined.select("page_id", "key", "url", "payload", "first_id").mapInArrow(write, CAPTURE), "captures")
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(index, PLACE).write.parquet(f"{folder}/directory")
    return spark.read.schema(PLACE).parquet(f"{folder}/directory")


capture_schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
place_schema = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _stream(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _ranges(folder: str, rows: list[tuple]) -> Iterator[tuple[tuple, bytes]]:
    """Each (file, offset, length, ...) with the bytes it names; a file is opened once per run of rows."""
    system, root = open_folder(folder)
    for name, own in groupby(rows, key=lambda r: r[0]):
        with system.open_input_file(f"{root}/{name}") as file:
            for r in own:
                file.seek(r[1])
                yield r, file.read(r[2])


def look_up(urls: DataFrame, folder: str) -> DataFrame:
    """Every capture of the distinct URLs in ``urls(url)``, read from the archive below ``folder``.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type
    and refers_to. A URL that was never captured gives no row.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = sorted({k for batch in batches for k in batch.column(0).to_pylist()})
        if not keys:
            return
        system, root = open_folder(folder)
        # Only the part of the directory between the task's first and last key.
        between = (ds.field("last_key") >= keys[0]) & (ds.field("first_key") <= keys[-1])
        blocks = ds.dataset(f"{root}/directory", filesystem=system, format="parquet", schema=place_schema).to_table(filter=between)
        blocks = sorted(blocks.to_pylist(), key=lambda b: (b["last_key"], b["first_key"]))
        lasts, found = [b["last_key"] for b in blocks], []
        for key in keys:
            at = bisect_left(lasts, key)
            while at < len(blocks) and blocks[at]["first_key"] <= key:
                found.append((blocks[at]["file"], blocks[at]["offset"], blocks[at]["length"], key))
                at += 1
        yield _batch(found, wanted_schema)

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for place, own in groupby(rows, key=lambda r: r[:3]):
            wanted = pa.array([r[3] for r in own])
            for _, packed in _ranges(folder, [place]):
                table = pa.ipc.open_stream(zlib.decompress(packed)).read_all()
                table = table.filter(pa.compute.is_in(table["key"], wanted))
                yield from table.select(["file", "offset", "length"]).to_batches()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            yield _batch([_page(record) for _, record in _ranges(folder, rows)], page_schema)

    wanted_schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("key", pa.string())])
    page_schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                             ("record_type", pa.string()), ("refers_to", pa.int64())])
    ship_package(urls.sparkSession)
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct().repartitionByRange("key")
    places = keys.mapInArrow(search, "file string, offset bigint, length bigint, key string")
    places = places.repartition("file", "offset").sortWithinPartitions("file", "offset")
    found = places.mapInArrow(captures, "file string, offset bigint, length bigint")
    found = found.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return found.mapInArrow(records, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look every URL up again and read its records back."""
    pages, archive = corpus_table(spark, folder, "pages"), scratch_path(spark, "archive")
    write_archive(pages, archive)
    return look_up(pages, archive)
