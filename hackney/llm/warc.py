"""Web archives: write pages as WARC records, read them back, and index every capture.

Pages are written as WARC/1.1 ``response`` records.  Of several pages with one payload only
the one with the largest id is stored in full; the others become ``revisit`` records that
refer to it.  Archives go through Spark's text writer with the record separator as line
ending, so any file system works and a task that is run again leaves no half-written file.

Reading parses each archive by its lengths, never by searching for separators, and sorts
its captures by URL key and time: a sorted run.  The index is an external merge of those
runs.  Spark deals their entries out by key range, and each task merges the pieces of all
runs in its range with a loser tree, which gives every URL's capture history in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import table
from hackney.operators.joins import checked_broadcast
from hackney.session import scratch_path

ARCHIVE_BYTES = 16 << 20
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, url_key string, captured_at string, archive string, record_offset long")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(data)
    parts = []
    for k in range(8):
        bits = F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int")
        parts += [F.substring(F.lit(_ALPHABET), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*parts)


def _urn(id_col: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(id_col.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to archives in ``folder``, which must not exist.

    ``date`` is the capture time that every record carries.  Payloads under
    ``min_revisit_bytes`` are always stored in full.  Null payloads are empty, null URLs
    are empty, line breaks in URLs are percent-encoded.  A row without an id refers to
    others but is never referred to; rows that repeat the largest id are all stored in full.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.encode("payload", "UTF-8"))).withColumn("size", F.octet_length("payload"))
    keepers = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
               .agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n"))
               .where("n > 1 AND keeper IS NOT NULL").select(F.col("digest").alias("shared"), "keeper"))
    of = rows.join(checked_broadcast(keepers), (F.col("digest") == F.col("shared")) & (F.col("size") >= min_revisit_bytes), "left")
    revisit = F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _urn(F.col("id")),
        F.lit("\r\nWARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), _urn(F.col("keeper")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size")), F.lit(_END),
        http, F.when(revisit, "").otherwise(F.col("payload")))
    mean = rows.agg(F.avg("size")).first()[0] or 0
    (of.select(record.alias("value")).write.option("lineSep", _END).option("compression", "none")
     .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 600)))).text(folder))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """``(offset, WARC fields, HTTP fields, payload)`` of each record; a damaged archive is an error."""
    at, end = 0, _END.encode()
    while at < len(data):
        head = data.index(end, at)
        fields = _fields(data[at:head])
        block = data[head + 4 : head + 4 + int(fields["content-length"])]
        if data[at : at + 5] != b"WARC/" or data[head + 4 + len(block) : head + 8 + len(block)] != end:
            raise ValueError(f"no whole WARC record at offset {at}")
        http, _, payload = block.partition(end)
        yield at, fields, _fields(http), payload
        at = head + 8 + len(block)


def url_key(url: str) -> str:
    """A key that sorts a host's pages together: reversed host, then path and query, without
    scheme, ``www``, port or fragment.  What is no URL is its own key."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    if not host:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _order(capture: Sequence) -> tuple:
    page = capture[0]
    return capture[6], capture[7], page is not None, page or 0


def _captures(name: str, data: bytes) -> list[tuple]:
    """The sorted run of one archive."""
    found = []
    for at, fields, http, payload in parse_records(data):
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{name}: payload at offset {at} doesn't match its digest")
        found.append((_page(fields["warc-record-id"]), int(http["content-length"]), digest, fields["warc-type"],
                      _page(fields.get("warc-refers-to")), fields["warc-target-uri"], url_key(fields["warc-target-uri"]),
                      fields["warc-date"], name, at))
    return sorted(found, key=_order)


def merge_runs(runs: list[list[tuple]], key=_order) -> Iterator[tuple]:
    """The items of sorted runs in one order, by a tree that keeps the loser of every match."""
    heads = [(0, key(run[0]), i) if run else (1,) for i, run in enumerate(runs)]
    losers, at, k = [0] * len(runs), [0] * len(runs), len(runs)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
        return winner

    winner = play(1) if k else 0
    while k and len(heads[winner]) > 1:
        run = runs[winner]
        yield run[at[winner]]
        at[winner] += 1
        heads[winner] = (0, key(run[at[winner]]), winner) if at[winner] < len(run) else (1,)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the archives of ``folder``, in order of URL key and time over all partitions."""
    names = [c.split()[0] for c in CAPTURE.split(", ")]
    schema = spark.createDataFrame([], CAPTURE).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), arrow)], names=names)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, data in zip(files.column(0), files.column(1)):
                if found := _captures(name.as_py(), data.as_py()):
                    yield batch(found)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, list[tuple]] = {}
        for part in batches:
            for row in zip(*(c.to_pylist() for c in part.columns)):
                pieces.setdefault(row[8], []).append(row)
        out = []
        # a piece arrives in its run's order; sorting it costs one pass then, and mends it if not
        for row in merge_runs([sorted(piece, key=_order) for piece in pieces.values()]):
            out.append(row)
            if len(out) == 10_000:
                yield batch(out)
                out = []
        if out:
            yield batch(out)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    entries = files.mapInArrow(runs, CAPTURE)
    return entries.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merged, CAPTURE)


def warc_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to archives and return the index of what they hold."""
    folder = scratch_path(spark, "archives")
    write_archives(table(tables, "pages", spark), folder)
    return read_captures(spark, folder)
