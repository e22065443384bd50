"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own so that it can be read alone.
Pages that share a payload store it once; the others become revisit records. The index sorts all
captures by reversed-host URL key. Each shard of it is a file of compressed blocks of entries,
followed by a sparse directory with the first entry of every block. A lookup finds the shard,
searches the directory, reads one block and then exactly the bytes of one record.
"""

from __future__ import annotations

import json
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored, table
from ticketlens.session import run_dir

#: Payloads of at least this many bytes are stored once and revisited by their copies.
REVISIT_BYTES = 0
#: Index entries per block, and bytes after which a task starts another archive file.
BLOCK_ENTRIES = 1000
FILE_BYTES = 1 << 30
#: Date written into the records; the pages carry none.
CAPTURED_AT = "2024-01-01T00:00:00Z"

_NO_ID = -(2**63)
_LEVEL = 3


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels reversed, then the rest, so that a domain stays together."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, response_id: int | None) -> bytes:
    """One compressed WARC record; a revisit names the response and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if response_id is not None else http + payload
    head = ["WARC/1.0", f"WARC-Type: {'response' if response_id is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CAPTURED_AT}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{_payload_digest(payload)}"]
    if response_id is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{response_id}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(_LEVEL, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed record."""
    content = zlib.decompress(raw, wbits=31)
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def _create(folder: str, name: str) -> tuple[pa.NativeFile, str]:
    """A new file under a name that no other attempt of the task uses."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid4().hex}{name}"
    return system.open_output_stream(f"{path}/{name}", compression=None), name


@lru_cache(maxsize=64)
def _opened(folder: str, name: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")


def _read(folder: str, name: str, offset: int, length: int) -> bytes:
    file = _opened(folder, name)
    file.seek(offset)
    return file.read(length)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a WARC record below ``folder`` and return where each one lies.

    Every task writes files of its own. Files of failed attempts may remain, but no capture
    points to them. Returns ``key``, ``page_id``, ``file``, ``offset`` and ``length``.
    """
    digest = F.sha1(F.col("html").cast("binary"))
    pages = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(_NO_ID)).alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    shared = (pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy(digest.alias("digest"))
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies")).where("copies > 1"))
    shared = stored(shared.drop("copies"), "web_archive")
    rows = (pages.withColumn("digest", digest).join(shared, "digest", "left")
            .select("page_id", "url", "html", F.when(F.col("response_id") != F.col("page_id"), F.col("response_id")).alias("refers_to"),
                    url_key(F.col("url")).alias("key")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, name, size = None, "", 0
        for batch in batches:
            places = []
            for page_id, url, html, response_id, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None or size > FILE_BYTES:
                    if file is not None:
                        file.close()
                    (file, name), size = _create(folder, ".warc.gz"), 0
                record = _record(page_id, url, html.encode("utf-8", "replace"), response_id)
                file.write(record)
                places.append((name, size, len(record)))
                size += len(record)
            names, offsets, lengths = zip(*places, strict=True) if places else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(4), batch.column(0), pa.array(names, pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], ["key", "page_id", "file", "offset", "length"])
        if file is not None:
            file.close()

    return stored(rows.mapInArrow(written, "key string, page_id long, file string, offset long, length long"), "web_archive")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted capture index below ``folder`` and return its shards.

    Returns a row per shard, so one per shuffle partition at most: ``key`` and ``page_id`` of
    its first entry, ``file``, and where the directory at the end of the file starts and ends.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, name, size, directory, waiting = None, "", 0, [], []

        def flush() -> None:
            nonlocal size, waiting
            block = zlib.compress(json.dumps(waiting[:BLOCK_ENTRIES]).encode())
            file.write(block)
            directory.append([waiting[0][:2], size, len(block)])
            size, waiting = size + len(block), waiting[BLOCK_ENTRIES:]

        for batch in batches:
            if file is None and len(batch):
                file, name = _create(folder, ".index")
            waiting += map(list, zip(*(c.to_pylist() for c in batch.columns), strict=True))
            while len(waiting) >= BLOCK_ENTRIES:
                flush()
        if file is None:
            return
        if waiting:
            flush()
        end = zlib.compress(json.dumps(directory).encode())
        file.write(end)
        file.close()
        (key, page_id), _, _ = directory[0]
        yield pa.RecordBatch.from_pylist([{"key": key, "page_id": page_id, "file": name, "offset": size, "length": len(end)}])

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(written, "key string, page_id long, file string, offset long, length long"), "web_archive")


def look_up(wanted: DataFrame, shards: DataFrame, folder: str, keep_payload: bool = True) -> DataFrame:
    """Read the records of the captures named by ``key`` and ``page_id``.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    and, if asked for, ``payload``; the payload of a revisit is that of the page it refers to and
    is not repeated. Captures that are not in the index are left out.
    """
    top = sorted(((row.key, row.page_id), row.file, row.offset, row.length) for row in shards.collect())
    top = wanted.sparkSession.sparkContext.broadcast(top)
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * keep_payload

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [entry[0] for entry in top.value]
        for batch in batches:
            shard = [max(0, bisect_right(firsts, found) - 1) for found in
                     zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *batch.columns], ["shard", "key", "page_id"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = block_at = None
        for batch in batches:
            rows = []
            for number, key, page_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != shard:
                    _, name, offset, length = top.value[number]
                    directory = json.loads(zlib.decompress(_read(folder, name, offset, length)))
                    firsts, shard, block_at = [entry[0] for entry in directory], number, None
                # equal captures may begin in the block before
                at = max(0, bisect_left(firsts, [key, page_id]) - 1)
                while at < len(firsts) and firsts[at] <= [key, page_id]:
                    if at != block_at:
                        entries = json.loads(zlib.decompress(_read(folder, name, *directory[at][1:])))
                        keys, block_at = [entry[:2] for entry in entries], at
                    place = bisect_left(keys, [key, page_id])
                    if place < len(keys) and keys[place] == [key, page_id]:
                        rows.append(_found(page_id, *parse_record(_read(folder, *entries[place][2:])), keep_payload))
                        break
                    at += 1
                if len(rows) == 200:
                    yield _batch(rows, names)
                    rows = []
            yield _batch(rows, names)

    if not top.value:
        wanted = wanted.limit(0)
    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
    parts = max(1, len(top.value))
    return (wanted.select("key", "page_id").mapInArrow(located, "shard int, key string, page_id long")
            .repartitionById(parts, "shard").sortWithinPartitions("shard", "key", "page_id")
            .mapInArrow(read, schema + ", payload binary" * keep_payload))


def _found(page_id: int, headers: dict[str, str], payload: bytes, keep_payload: bool) -> tuple:
    if headers["WARC-Type"] == "revisit":
        refers_to = int(headers["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">"))
        return page_id, "revisit", refers_to, None, headers["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return page_id, "response", None, len(payload), _payload_digest(payload), payload if keep_payload else None


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)][: len(names)], names)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives, index them, and read every page back through the index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Of pages with
    equal payloads that with the largest ``page_id`` is the response and the others revisit it.
    Returns a row per input row: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. A null html is an empty payload, a null URL an empty key.
    Repeated rows are responses alike; rows without an id share one capture. An empty table
    gives an empty result.
    """
    folder = run_dir(pages.sparkSession, "web_archive")
    folder = folder if "://" in folder else folder.replace("file:", "", 1)
    shards = write_index(write_archives(pages, folder), folder)
    wanted = pages.select(url_key(F.col("url")).alias("key"),
                          F.coalesce(F.col("page_id").cast("long"), F.lit(_NO_ID)).alias("page_id"))
    records = stored(look_up(wanted, shards, folder, keep_payload=False), "web_archive")
    revisited = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("response_id")).distinct()
    sizes = (records.where("record_type = 'response'").join(revisited, F.col("page_id") == F.col("response_id"))
             .groupBy("response_id").agg(F.max("payload_bytes").alias("response_bytes")))
    return (records.join(stored(sizes, "web_archive"), F.col("refers_to") == F.col("response_id"), "left")
            .select(F.nullif("page_id", F.lit(_NO_ID)).alias("page_id"),
                    F.coalesce("payload_bytes", "response_bytes").alias("payload_bytes"), "payload_digest", "record_type",
                    "refers_to"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and read it back."""
    return archive_round_trip(table(spark, data_dir, "pages"))
