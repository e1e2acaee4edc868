"""Web pages as WARC archives, with an index in global order.

Archives are written by Spark's text writer: a record is one row, and the blank lines that
end a record are the line separator. Archives are compressed with gzip. They are read back
whole and cut by the lengths that the records state, so payloads may hold anything; a
record's position counts the bytes of the plain archive.

Every archive yields one run of index entries in local order. The runs are merged like
sorted files on disk: Spark deals ranges of the key space to tasks, and each task merges
its part of all runs with a loser tree, one comparison per level and entry.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import scratch, settle

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
# Archives are read as a whole, so they stay small.
ARCHIVE_BYTES = 16 << 20
RANGE_ROWS = 100_000
# Captures are dated within about eight years of the first.
FIRST_CAPTURE = "2024-01-01 00:00:00"
CAPTURE_SECONDS = 1 << 28

ENTRY = ("url_key string, captured_at string, page_id long, archive string, position long, record_type string, "
         "payload_bytes long, payload_digest string, refers_to long")


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: 32 digits of five bits, read off the hex form in
    eight groups of 20 bits."""
    digits = []
    for group in range(8):
        bits = F.conv(F.substring("sha1", 5 * group + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            place = F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1
            digits.append(F.substring(F.lit(BASE32), place, F.lit(1)))
    return F.concat(*digits)


def _with_digest(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    when = F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE)) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(CAPTURE_SECONDS)))
    chosen = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                          payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"),
                          F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"))
    return chosen.withColumn("digest", sha1_base32(F.col("sha1"))).withColumn("size", F.octet_length("payload")).drop("sha1")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """One record per page. Of pages with equal payloads of at least ``least_bytes``, that
    with the smallest ``page_id`` is a response; the others are revisits, which keep the
    page's HTTP head but not its payload. Pages have no capture time of their own, so they
    are dated by ``page_id``, one second apart. White space in a url is escaped."""
    described = _with_digest(pages)
    first = described.filter(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    first = settle(first.filter("n > 1").drop("n"), "repeated-payloads")
    rows = described.join(first, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))
    lines = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page("page_id"), F.lit("\r\nWARC-Date: "), F.col("captured_at"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), page("first_id"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    total = pages.select(F.sum(F.octet_length(F.col("html").cast("string")))).first()[0] or 0
    spread = rows.select(lines.alias("value")).repartition(max(1, -(-total // ARCHIVE_BYTES)))
    spread.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """Host with its parts reversed, then path and query, lower-case: captures of a site
    stand together."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # a malformed address sorts by its text
        return url.lower()
    return f"{host}){parts.path}{'?' + parts.query if parts.query else ''}"


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each record."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:body].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines if line)
        end = body + int(fields["Content-Length"])
        yield at, fields, archive[body:end]
        at = end + len(RECORD_END)


def _page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives; those of one archive are a run in local order. The
    digest of a response is computed from the payload that was read."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                run = []
                for position, fields, block in read_records(gzip.decompress(content.as_py())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(head.rsplit(b" ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    run.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], _page_number(fields["WARC-Record-ID"]),
                                name.rsplit("/", 1)[-1], position, fields["WARC-Type"], size, digest,
                                _page_number(fields.get("WARC-Refers-To"))))
                run.sort(key=lambda e: (e[0], e[1], e[4]))
                schema = schema or pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64()}[c.split()[1]])
                                              for c in ENTRY.split(", ")])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*run) if run else [[]] * len(schema), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(work, ENTRY)


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists with a loser tree: each inner node keeps the loser of its last
    match, so the next winner is found by replaying one path to the root."""
    k = len(runs)
    if not k:
        return
    places = [0] * k
    heads = [(False, run[0], i) if run else (True, None, i) for i, run in enumerate(runs)]

    def beats(a: int, b: int) -> bool:
        x, y = heads[a], heads[b]
        return x < y if x[0] == y[0] is False else y[0] and not x[0]

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while not heads[winner][0]:
        yield heads[winner][1]
        places[winner] += 1
        run, at = runs[winner], places[winner]
        heads[winner] = (False, run[at], winner) if at < len(run) else (True, None, winner)
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_index(entries: DataFrame) -> DataFrame:
    """All captures in order of url key, time and place, as one sequence of partitions."""
    entries = settle(entries, "index-runs")
    names = entries.columns
    order = ["url_key", "captured_at", "archive", "position"]
    n_ranges = max(1, -(-entries.count() // RANGE_ROWS), entries.sparkSession.sparkContext.defaultParallelism)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        keys = list(zip(*(table.column(c).to_pylist() for c in order)))
        runs: dict[str, list] = {}
        for i, key in enumerate(keys):
            runs.setdefault(key[2], []).append((key, i))
        merged = table.take([i for _, i in merge_runs(list(runs.values()))])
        yield from merged.combine_chunks().to_batches()

    ranges = entries.repartitionByRange(n_ranges, *order).sortWithinPartitions("archive", "url_key", "captured_at", "position")
    return ranges.select(names).mapInArrow(work, entries.schema)


def archive_pages(pages: DataFrame, least_bytes: int = 0, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, read them back and return their merged index: one row
    per page. A null html is an empty payload; an empty table gives no row."""
    path = path or scratch(pages.sparkSession, "archives")
    write_archives(pages, path, least_bytes)
    return merge_index(index_archives(pages.sparkSession, path))
