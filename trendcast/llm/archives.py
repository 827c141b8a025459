"""Web pages in WARC archives, with one index of all captures in global order.

Every writing task keeps a sorted index of each archive that it writes. These runs
are merged by URL key and time, so that all captures of a page stand together.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.session import ship_package

# An archive ends after this many compressed bytes or captures.
ARCHIVE_BYTES = 1 << 28
ARCHIVE_CAPTURES = 100_000
# Captures that one task merges.
MERGED_CAPTURES = 100_000
# Neighbouring records up to this size are read at once.
READ_BYTES = 1 << 23
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:x-page:%s>"
_URL = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?([^#]*)"

_CAPTURE = pa.schema(
    [("archive", pa.string()), ("place", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]
    + [(name, pa.string()) for name in ("url_key", "captured_at", "record")]
)
_CAPTURE_DDL = "archive string, place int, offset bigint, length bigint, url_key string, captured_at string, record string"
_RECORD = pa.schema(
    [("record", pa.string()), ("capture_order", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)
_RECORD_DDL = "record string, capture_order bigint, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """A URL with its host reversed (``org,example)/path``), so that pages of a site sort together.

    The scheme, a leading ``www.``, the default ports and the fragment don't count.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"^www[0-9]*\.", "")
    port = F.regexp_replace(F.regexp_extract(url, _URL, 2), "^:(80|443)$", "")
    path = F.regexp_extract(url, _URL, 3)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")"), F.when(path == "", "/").otherwise(path))


def merge_sorted(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order, by a tree that keeps the loser of every match.

    A run that gives up its head only plays the matches between its leaf and the root.
    """
    rests = [iter(run) for run in runs]
    take = lambda run: next(((False, item) for item in rests[run]), (True,))
    heads = [take(run) for run in range(len(runs))]
    losers: list[int | None] = [None] * max(1, len(runs))  # the first is the overall winner

    def play(run: int) -> None:
        node = (run + len(runs)) // 2
        while node:
            other = losers[node]
            if other is None:  # the other side has not played yet
                losers[node] = run
                return
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        losers[0] = run

    for run in range(len(runs)):
        play(run)
    while runs and not heads[losers[0]][0]:
        winner = losers[0]
        yield heads[winner][1]
        heads[winner] = take(winner)
        play(winner)


def _record(row: dict) -> bytes:
    """One WARC record; a revisit has the HTTP header alone."""
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = row["refers_to"] is not None
    body = http if again else http + payload
    header = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": _RECORD_ID % quote(row["record"], safe=""),
        "WARC-Date": row["captured_at"],
        "WARC-Target-URI": quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if again:
        header |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _RECORD_ID % quote(row["refers_to"], safe="")}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _parse(record: bytes, capture_order: int, with_payload: bool) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(header["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: unquote(header[name].removeprefix("<urn:x-page:").removesuffix(">")) if name in header else None
    found = {"record": page("WARC-Record-ID"), "capture_order": capture_order, "url": unquote(header["WARC-Target-URI"])}
    found |= {"record_type": header["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if found["record_type"] == "revisit":
        size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
        return found | {"payload_bytes": size, "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha1:")}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload if with_payload else None}


def _write(folder: str):
    """Write rows to archives below ``folder``, and return each archive's sorted index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path)
        rows = (row for batch in batches for start in range(0, len(batch), 256) for row in batch.slice(start, 256).to_pylist())
        row = next(rows, None)
        while row is not None:
            archive, captures, offset = f"{uuid.uuid4().hex}.warc.gz", [], 0
            with store.open_output_stream(f"{path}/{archive}", compression=None) as out:
                while row is not None and offset < ARCHIVE_BYTES and len(captures) < ARCHIVE_CAPTURES:
                    member = zlib.compressobj(wbits=31)
                    data = member.compress(_record(row)) + member.flush()
                    out.write(data)
                    captures.append((row["url_key"], row["captured_at"], row["record"], offset, len(data)))
                    offset += len(data)
                    row = next(rows, None)
            captures.sort()
            keys, times, records, offsets, lengths = map(list, zip(*captures))
            n = len(captures)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([[archive] * n, range(n), offsets, lengths, keys, times, records], _CAPTURE)], schema=_CAPTURE)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of all runs that fall into one range of keys."""
    table = pa.Table.from_batches(batches, _CAPTURE)
    archive = table["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort([table["place"].to_numpy(), archive])
    table = table.take(order)
    keys = list(zip(*(table[name].to_pylist() for name in ("url_key", "captured_at", "record")), range(len(order))))
    starts = np.flatnonzero(np.diff(archive[order], prepend=-1)).tolist()
    merged = [key[-1] for key in merge_sorted([keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])])]
    places = (TaskContext.get().partitionId() << 33) + np.arange(len(merged))
    yield from table.take(pa.array(merged, pa.int64())).drop_columns("place").append_column("capture_order", pa.array(places)).to_batches(10_000)


def archive_pages(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html", captured_at: str | None = None, min_bytes: int = 0
) -> DataFrame:
    """Write each page as a record of a WARC archive below ``folder``; return the index of all captures.

    Of pages with the same payload of ``min_bytes`` or more, the one with the
    smallest id is stored whole, and the others are revisits that refer to it.
    The index has a row per capture: its URL key, time and page id (``record``),
    where its record stands (``archive``, ``offset``, ``length``), and
    ``capture_order``, which rises by URL key, time and id over all archives.

    Archives are gzip files with one member per record. A task that is repeated
    writes new ones, and the index names only those of the tasks that counted.
    Index runs are shuffled by ranges of their keys, and each range is merged by
    itself. Ranges are cut by URL, time and id together, so the captures of one
    page may fill many. A payload that many pages share is known by one row.

    ``captured_at`` names a timestamp column in the session's time zone, which
    should be UTC; without it, or where it is null, pages count as captured now.
    A null payload or URL is empty. Pages without an id are written too, but
    none refers to them. Repeated rows are stored whole if their id is the
    smallest. Without pages there are no archives and the index is empty.
    """
    spark = pages.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    now = F.lit(spark.sql("select current_timestamp()").first()[0])
    time = now if captured_at is None else F.coalesce(F.col(f"`{captured_at}`").cast("timestamp"), now)
    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    known = pages.select(F.col(f"`{page_id}`").alias("id"), text.alias("payload"), F.sha1(text).alias("digest"), address.alias("url"), time.alias("time"))
    repeated = known.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeated.where("n > 1 and first is not null").select("digest", "first").write.parquet(f"{folder}/repeated")
    first = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    records = known.join(spark.read.parquet(f"{folder}/repeated"), "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record"),
        "url",
        url_key(F.col("url")).alias("url_key"),
        F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
        "payload",
        "digest",
        first.alias("refers_to"),
    )
    records.mapInArrow(_write(f"{folder}/archives"), _CAPTURE_DDL).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    ranges = runs.repartitionByRange(1 + runs.count() // MERGED_CAPTURES, "url_key", "captured_at", "record")
    ranges.mapInArrow(_merge, _CAPTURE_DDL.replace("place int, ", "") + ", capture_order bigint").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_captures(spark: SparkSession, folder: str, captures: DataFrame | None = None, with_payload: bool = True) -> DataFrame:
    """The records behind ``captures``, rows of the index of ``folder`` (all by default).

    Returns ``record`` (the page id), ``capture_order``, ``url``, ``record_type``,
    ``refers_to``, the payload's size and SHA-1 in base 32, and the ``payload``
    itself, which is null for a revisit. Each part of an archive is read by one
    task from front to back.
    """
    ship_package(spark)
    captures = spark.read.parquet(f"{folder}/index") if captures is None else captures
    part = F.floor(F.col("offset") / ARCHIVE_BYTES * 16)
    order = captures.select("archive", "offset", "length", "capture_order").repartition("archive", part).sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(f"{folder}/archives")
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            while rows:
                archive, first, size, _ = rows[0]
                n = 1
                while n < len(rows) and rows[n][0] == archive and rows[n][1] == first + size and size < READ_BYTES:
                    size += rows[n][2]
                    n += 1
                with store.open_input_file(f"{path}/{archive}") as file:
                    data = memoryview(file.read_at(size, first))
                members = ((data[offset - first : offset - first + length], order) for _, offset, length, order in rows[:n])
                yield pa.RecordBatch.from_pylist([_parse(zlib.decompress(member, 31), order, with_payload) for member, order in members], _RECORD)
                rows = rows[n:]

    return order.mapInArrow(read, _RECORD_DDL)
