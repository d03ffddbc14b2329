"""Web archives (WARC 1.1) of pages, and a globally ordered index of them.

Archives are written by Spark's text writer, one record a row and each file
compressed as a whole, so they can lie in any store and a lost task is written
again.  Each archive read back
gives a run of captures sorted by URL key and time.  The runs are dealt by
key range; in each range a loser tree merges them, so reading the index's
files in order gives the history of every URL in turn.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import stored
from wattline.session import work_dir

# Payload bytes of one archive file, about: a reader holds one in memory.
FILE_BYTES = 32 << 20
# Captures of one key range, which a task holds while it merges them.
RANGE_CAPTURES = 50_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(hex_digest: Column) -> Column:
    """A hexadecimal digest, 20 bits at a time, in base 32."""
    parts = [F.conv(F.substring(hex_digest, 5 * i + 1, 5), 16, 10).cast("long") for i in range(8)]
    digits = F.concat(*[F.lpad(F.conv(p.cast("string"), 10, 32), 4, "0") for p in parts])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def utc_text(at: Column) -> Column:
    """An instant as WARC-Date has it, whatever the session's time zone."""
    seconds = F.unix_seconds(at)
    of_day = F.pmod(seconds, F.lit(86400))
    parts = [F.lpad(F.floor(of_day / unit % base).cast("string"), 2, "0") for unit, base in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string"), F.lit("T"), F.concat_ws(":", *parts), F.lit("Z"))


def write_archives(pages: DataFrame, captured_at: Column, smallest_revisit: int = 0) -> str:
    """Write a record for every row of `pages` (page_id, url, html); returns the folder.

    Rows with equal payloads of at least `smallest_revisit` bytes are stored
    once, by the row with the largest id; the others become revisits of it.
    Rows that repeat that id are stored too.  A null html is an empty
    payload.  A row without id is a response only if all its equals are
    without one.  Line breaks and control characters of a URL are dropped.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.octet_length(payload).alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    keyed = stored(keyed, "payloads")
    latest = keyed.where(F.col("bytes") >= smallest_revisit).groupBy("digest").agg(F.max("page_id").alias("stored_by"), F.count("*").alias("n"))
    average = keyed.agg(F.avg("bytes")).first()[0] or 0

    rows = pages.select("page_id", "url", payload.alias("payload"), captured_at.alias("at")).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    rows = rows.join(latest.where("n > 1").drop("n"), "digest", "left")
    revisit = F.coalesce(F.col("stored_by").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_by")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    rows = rows.withColumn("revisit", revisit).withColumn("block", F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload")))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", utc_text(F.col("at"))),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1F\x7F]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        F.when(F.col("revisit"), F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", page("stored_by")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        "block",
    )
    folder = work_dir(pages.sparkSession, "archives")
    writer = rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
    writer.option("maxRecordsPerFile", int(max(1, FILE_BYTES / (average + 600)))).text(folder, compression="gzip")
    return folder


def url_key(url: str | None) -> str:
    """Host from the top domain down, then path and query: `com,example)/a?b`.

    Scheme, user, default port, a leading `www.` and the fragment don't
    count, nor does case.  What isn't a URL is its own key.
    """
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.strip().lower()
    host = re.sub(r"^www\d*\.", "", host)
    port = "" if port in (None, 80, 443) else f":{port}"
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


CAPTURE = pa.schema([
    ("run", pa.string()), ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("offset", pa.int64()), ("length", pa.int64()),
])
CAPTURE_DDL = ("run string, url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
               "payload_bytes long, payload_digest string, offset long, length long")


def records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """Offset, length, header fields and block of every record."""
    at, view = 0, memoryview(content)
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        fields = dict(x.split(": ", 1) for x in content[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        yield at, end - at, fields, view[body:end]
        at = end + 4


def page_number(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def sort_key(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["page_id"] is not None, capture["page_id"] or 0


def capture_run(path: str, content: bytes) -> list[dict]:
    """All captures of one archive, sorted."""
    run = []
    for offset, length, fields, block in records(content):
        head = bytes(block).index(b"\r\n\r\n") + 4
        payload = block[head:]
        if fields["WARC-Type"] == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        else:  # a revisit keeps the headers of its response only
            size = int(re.search(rb"Content-Length: (\d+)", block[:head])[1])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        url = fields.get("WARC-Target-URI")
        run.append({
            "run": path, "url_key": url_key(url), "captured_at": fields["WARC-Date"], "page_id": page_number(fields["WARC-Record-ID"]), "url": url,
            "record_type": fields["WARC-Type"], "refers_to": page_number(fields.get("WARC-Refers-To")), "payload_bytes": size,
            "payload_digest": digest, "offset": offset, "length": length,
        })
    return sorted(run, key=sort_key)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of keys: yields (run, place) of every key in order.

    A loser tree: each inner node keeps the run that lost there, so after the
    winner moves on only its path to the root is played again.
    """
    k = len(runs)
    places = [0] * k

    def beats(a: int, b: int) -> bool:
        if a < 0 or b < 0:
            return a < 0  # no run yet: passes upwards while the tree is filled
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[b] == len(runs[b]) and places[a] < len(runs[a])
        x, y = runs[a][places[a]], runs[b][places[b]]
        return x < y or (x == y and a < b)

    losers = [-1] * k

    def play(run: int) -> None:
        node = (run + k) // 2
        while node:
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(k):
        play(run)
    while k and places[losers[0]] < len(runs[losers[0]]):
        run = losers[0]
        yield run, places[run]
        places[run] += 1
        play(run)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives below `folder`, globally ordered.

    Columns: url_key, captured_at, page_id, url, record_type, refers_to,
    payload_bytes and payload_digest (of the full payload, read back),
    archive, offset, length (both in the decompressed archive).  An empty
    folder gives no row.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield from pa.Table.from_pylist(capture_run(path.as_py(), gzip.decompress(content.as_py())), CAPTURE).to_batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, CAPTURE)
        keys = list(map(sort_key, rows.select(["url_key", "captured_at", "page_id"]).to_pylist()))
        by_run: dict[str, list[int]] = {}
        for i, run in enumerate(rows.column("run").to_pylist()):
            by_run.setdefault(run, []).append(i)
        runs = [by_run[r] for r in sorted(by_run)]
        for run in runs:  # pieces of a run may have arrived in another order
            run.sort(key=keys.__getitem__)
        order = np.fromiter((runs[r][i] for r, i in merge_runs([[keys[i] for i in run] for run in runs])), np.int64)
        yield from rows.take(pa.array(order, pa.int64())).combine_chunks().to_batches()

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = stored(files.mapInArrow(parse, CAPTURE_DDL), "runs")
    ranges = runs.repartitionByRange(runs.count() // RANGE_CAPTURES + 1, "url_key", "captured_at", "page_id")
    merged = ranges.mapInArrow(merge, CAPTURE_DDL)
    return merged.select(*[c for c in merged.columns if c not in ("run", "offset", "length")], F.col("run").alias("archive"), "offset", "length")
