"""Web archives (WARC) with a two-level capture index.

Records are written one compressed member each, so that any of them can be
read alone. Where several captures have the same payload, one record keeps it
and the others refer to that record.

The index sorts captures by the URL with its host reversed (``org,example)/a``),
which keeps a site's pages together. Sorted lines are compressed in blocks, and
every index file ends with a sparse directory: the first key of each block and
where it lies. A lookup finds the index file by the files' key ranges, the block
by a binary search in the directory, reads and unpacks that one block, and then
reads just the bytes of the records it names.

Writers never touch existing files. A repeated task writes files of its own,
and only files named by rows that reached the result are ever read.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_batches, stored

# Equal payloads of at least this many bytes are kept once.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
BLOCK_LINES = 512
_ID = "urn:page:"
_CAPTURE = "key string, page_id long, archive string, offset long, length long"
_FIELDS = ["key", "page_id", "archive", "offset", "length"]


def url_key(url: str | None) -> str:
    """A URL with its host reversed, lower-cased and without scheme; null gives an empty key."""
    m = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)(.*)", url or "", re.S)
    if not m:
        return " ".join((url or "").split())
    host, _, port = m[1].rpartition("@")[2].lower().partition(":")
    return f"{','.join(reversed(host.split('.')))}{':' + port if port else ''}){re.sub(r'\s', '%20', m[2]) or '/'}"


def _packed(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           captured: str) -> bytes:
    """One archive record: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {captured}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {re.sub(r'\s', '%20', url)}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The page id, type, reference, payload, payload size and digest of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = {k: fields.get(k, "").removeprefix(f"<{_ID}").removesuffix(">")
              for k in ("WARC-Record-ID", "WARC-Refers-To")}
    response = fields["WARC-Type"] == "response"
    return {"page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
            "record_type": fields["WARC-Type"],
            "refers_to": int(number["WARC-Refers-To"]) if number["WARC-Refers-To"] else None,
            "url": fields.get("WARC-Target-URI"), "captured": fields["WARC-Date"], "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if response
            else fields["WARC-Payload-Digest"].removeprefix("sha1:")}


def _table(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, schema)], names=[n for n, _ in schema])


def _tasks(df: DataFrame) -> int:
    """A stated number of tasks: the rows are small, but what they make a task read is not."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


_CAPTURE_TYPES = list(zip(_FIELDS, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", captured: str | None = None) -> DataFrame:
    """Write a record per row to compressed archives under ``folder``; returns where each lies.

    ``folder`` must be one that all executors reach. Of records with equal
    payloads of at least ``REVISIT_BYTES``, that with the largest key keeps the
    payload. A null payload is empty, a null URL is left out; rows that repeat
    a key get a record each. ``captured`` names a column with the time of capture;
    where there is none, records carry the time at which writing began. An empty
    table writes nothing.
    """
    bounded_batches(pages.sparkSession)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    began = F.lit(datetime.now(timezone.utc))
    time = F.to_utc_timestamp(F.coalesce(F.col(captured), began) if captured else began, F.current_timezone())
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("digest"),
                        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    kept = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
            .agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(kept, "digest", "left").select(
        "id", "url", "payload", "digest", "captured", F.when(F.col("id") != F.col("keeper"), F.col("keeper")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            placed = []
            for row in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    files.create_dir(top, recursive=True)
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{top}/{name}", compression=None)
                data = _packed(record(row["id"], row["url"], row["payload"], row["digest"], row["refers_to"],
                                      row["captured"]))
                out.write(data)
                placed.append((url_key(row["url"]), row["id"], name, offset, len(data)))
                offset += len(data)
            yield _table(placed, _CAPTURE_TYPES)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, _CAPTURE), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the capture index under ``folder``; returns one row per index file with its key range.

    Captures are sorted over all files, also within one URL, so that a URL with
    very many captures is spread over several files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(folder)
        out, name, offset, directory, lines = None, f"captures-{uuid.uuid4().hex}.idx", 0, [], []

        def flush() -> None:
            nonlocal offset
            data = _packed("\n".join(json.dumps(x) for x in lines).encode())
            directory.append((lines[0][0], offset, len(data)))
            out.write(data)
            offset += len(data)

        last = ""
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    files.create_dir(top, recursive=True)
                    out = files.open_output_stream(f"{top}/{name}", compression=None)
                lines.append(row)
                last = row[0]
                if len(lines) == BLOCK_LINES:
                    flush()
                    lines = []
        if out is not None:
            if lines:
                flush()
            data = _packed(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "big"))
            out.close()
            yield _table([(name, directory[0][0], last)], [(n, pa.string()) for n in ("file", "first", "last")])

    ordered = captures.select(*_FIELDS).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(write, "file string, first string, last string"), "index-files")


def lookup(urls: DataFrame, index: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """The captures of every distinct URL of ``urls``; a null URL finds the captures without one."""
    # one row per index file: as many as the sort had partitions
    ranges = sorted((r.first, r.last, r.file) for r in index.collect())
    firsts, lasts, names = ([r[i] for r in ranges] for i in range(3))

    def route(values: pa.Array) -> pa.Array:
        keys = [url_key(u) for u in values.to_pylist()]
        return pa.array([{"key": k, "files": names[bisect.bisect_left(lasts, k):bisect.bisect_right(firsts, k)]}
                         for k in keys], pa.struct([("key", pa.string()), ("files", pa.list_(pa.string()))]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(folder)
        name, handle, directory, block, lines, starts = None, None, [], None, [], []
        for batch in batches:
            found = []
            for file, key in zip(batch["file"].to_pylist(), batch["key"].to_pylist()):
                if file != name:
                    name, handle, block = file, files.open_input_file(f"{top}/{file}"), None
                    end = handle.size() - 8
                    size = int.from_bytes(handle.read_at(8, end), "big")
                    directory = json.loads(zlib.decompress(handle.read_at(size, end - size), wbits=31))
                    starts = [d[0] for d in directory]
                # the key may begin in the block before the first that starts with it
                for at in range(max(0, bisect.bisect_left(starts, key) - 1), bisect.bisect_right(starts, key)):
                    if at != block:
                        _, offset, size = directory[at]
                        packed = handle.read_at(size, offset)
                        block, lines = at, [json.loads(x) for x in zlib.decompress(packed, wbits=31).splitlines()]
                    low = bisect.bisect_left(lines, key, key=lambda x: x[0])
                    found += lines[low:bisect.bisect_right(lines, key, lo=low, key=lambda x: x[0])]
            yield _table(found, _CAPTURE_TYPES)

    routed = F.arrow_udf(route, "key string, files array<string>").asNondeterministic()
    wanted = (urls.select(F.col(url).alias("url")).distinct().select(routed("url").alias("r"))
              .select("r.key", F.explode("r.files").alias("file")).distinct())
    return (wanted.repartition(_tasks(urls), "file").sortWithinPartitions("file", "key").select("file", "key")
            .mapInArrow(search, _CAPTURE))


_RECORD = {"page_id": "long", "url": "string", "captured": "string", "record_type": "string", "refers_to": "long",
           "payload_bytes": "long", "payload_digest": "string", "payload": "binary"}


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read and check just the bytes of each capture: its record's fields and, if wanted, its payload."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(n, kinds[t]) for n, t in _RECORD.items() if payloads or n != "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(folder)
        name, handle = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    name, handle = archive, files.open_input_file(f"{top}/{archive}")
                got = parse_record(zlib.decompress(handle.read_at(length, offset), wbits=31))
                rows.append(tuple(got[n] for n, _ in fields))
            yield _table(rows, fields)

    return (captures.repartition(_tasks(captures), "archive").sortWithinPartitions("archive", "offset")
            .mapInArrow(read, ", ".join(f"{n} {_RECORD[n]}" for n, _ in fields)))
