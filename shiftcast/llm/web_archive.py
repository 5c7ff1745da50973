"""Web archives (WARC): writing and reading captures, and one ordered index of many archives."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.session import prepare
from shiftcast.session import scratch_path

#: Payloads of at least so many bytes are stored once; equal ones refer to that record.
LEAST_SHARED = 1000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Header fields of our own, for the numbers of a record's page and of the page that a revisit refers to.
PAGE, REFERS_TO_PAGE = "Page-Number", "Refers-To-Page-Number"
INDEX = (
    "url_key string, captured_at timestamp, page_id long, record_id string, url string, record_type string,"
    " refers_to long, payload_digest string, payload_bytes long, archive string, offset long"
)
SORT_KEY = ["url_key", "captured_at", "page_id", "record_id"]
#: Index entries that one task merges.
MERGED_AT_ONCE = 100_000
CHUNK = 1 << 16
#: A gzip member without content. Its last byte is zero, as that of any member of less than 16 MB.
NOTHING = gzip.compress(b"", mtime=0)


def header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a null value leaves its line out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(x) if isinstance(x, str) else x.cast("string"), F.lit("\r\n")) for name, x in fields]
    return F.concat(*(F.coalesce(line, F.lit("")) for line in lines))


def packed(record: Column) -> Column:
    """Each record as a gzip member of its own, without the zero byte at its end."""

    @F.pandas_udf("binary")
    def pack(records: pd.Series) -> pd.Series:
        members = (gzip.compress(r.encode("utf-8", "replace"), 6, mtime=0) for r in records)
        return pd.Series([(m if m[-1] == 0 else m + NOTHING)[:-1] for m in members], dtype=object)

    return pack(record)


def write_archives(captures: DataFrame, path: str, records_per_archive: int = 5000) -> None:
    """Write a WARC record for each capture (page_id, url, captured_at, html), each gzipped by itself.

    Every row is a capture with a record id of its own, also if rows or page_ids repeat or page_ids
    are null. Among equal payloads of at least ``LEAST_SHARED`` bytes a capture with the largest
    page_id holds the payload and the others are revisits of it. A null page has an empty payload; a
    null URL or time is left out; line breaks in a URL are removed. Spark's text writer adds the zero
    byte that ends each member, so this works on any storage that Spark can write to.
    """
    spark = captures.sparkSession
    payload = F.coalesce("html", F.lit(""))
    stored = scratch_path(spark, "captures")
    captures.select(
        F.expr("uuid()").alias("record_id"), "page_id", "url", "captured_at", payload.alias("html"),
        F.sha1(F.encode(payload, "UTF-8")).alias("digest"), F.octet_length(payload).alias("bytes"),
    ).write.parquet(stored, compression="zstd")
    measured = spark.read.parquet(stored)
    ids = measured.filter(F.col("bytes") >= LEAST_SHARED).select("record_id", "page_id", "digest")
    holder = F.max(F.struct("page_id", "record_id")).alias("kept")
    shared = ids.groupBy("digest").agg(F.count("*").alias("n"), holder).filter(F.col("n") > 1).select("digest", "kept")
    revisits = ids.join(shared, "digest").filter(F.col("record_id") != F.col("kept.record_id")).select("record_id", "kept")
    # Stored, so that Spark knows their size and shuffles whole pages only if there are too many revisits to broadcast.
    known = scratch_path(spark, "revisits")
    revisits.write.parquet(known)
    revisits = spark.read.parquet(known)
    revisit = F.col("kept").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), header(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes"))), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    captured_at = F.to_utc_timestamp("captured_at", F.current_timezone())
    warc = header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.format_string("<urn:uuid:%s>", "record_id")),
        (PAGE, F.col("page_id")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        ("WARC-Date", F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, F.format_string("<urn:uuid:%s>", "kept.record_id"))),
        (REFERS_TO_PAGE, F.col("kept.page_id")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(block)),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), warc, F.lit("\r\n"), block, F.lit(RECORD_END))
    (
        measured.join(revisits, "record_id", "left").select(packed(record).cast("string").alias("value"))
        .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_archive).text(path)
    )


def unpack_records(archive: bytes, at: int = 0) -> Iterator[tuple[int, bytes]]:
    """The offset of each record from offset ``at`` on, and the record itself. One record is unpacked at a time."""
    data = memoryview(archive)
    while at < len(data):
        start, member, parts = at, zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(data):
                raise EOFError(f"the record at {start} is cut off")
            parts.append(member.decompress(data[at : at + CHUNK]))
            at = min(at + CHUNK, len(data))
        at -= len(member.unused_data)
        if record := b"".join(parts):
            yield start, record


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's header, its HTTP header and its payload."""
    end = record.index(b"\r\n\r\n")
    fields = header_fields(record[:end])
    http, _, payload = record[end + 4 : end + 4 + int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, header_fields(http), payload


def header_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name: value for name, _, value in pairs}


def url_key(url: str) -> str:
    """A URL with its host's labels from the top level down, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def number(value: str | None) -> int | None:
    return None if value is None else int(value)


def read_archives(archives: DataFrame) -> DataFrame:
    """Index entries of all records, each archive's in the order of ``SORT_KEY``.

    ``archives`` comes from Spark's binaryFile reader. A record's ``offset`` is where its gzip member
    starts, so that it can be fetched without the rest of its archive.
    """
    kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "offset": pa.int64()}
    names = [c.split()[0] for c in INDEX.split(", ")]
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def run(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                entries = []
                for offset, record in unpack_records(content.as_buffer()):
                    fields, http, _ = parse_record(record)
                    url = fields.get("WARC-Target-URI")
                    entries.append((
                        url_key(url or ""), fields.get("WARC-Date"), number(fields.get(PAGE)), fields["WARC-Record-ID"], url,
                        fields["WARC-Type"], number(fields.get(REFERS_TO_PAGE)),
                        fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"]), path.as_py(), offset,
                    ))
                entries.sort(key=lambda e: sort_key(e[:4]))
                columns = zip(*entries, strict=True) if entries else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    found = archives.select("path", "content").mapInArrow(run, INDEX.replace("timestamp", "string"))
    return found.withColumn("captured_at", F.to_timestamp("captured_at"))


def sort_key(values: tuple) -> tuple:
    """Makes tuples comparable that have nulls; these come first, as in Spark."""
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Each inner node keeps the run that lost there, so the next smallest entry takes one
    comparison at each level on the way up from the run that won.
    """
    ends = [iter(run) for run in runs]
    heads = [next(end, None) for end in ends]
    losers = [-1] * len(runs)

    def before(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    def play(run: int) -> int:
        node = (run + len(runs)) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if before(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(len(runs)):
        winner = max(winner, play(run))
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(ends[winner], None)
        winner = play(winner)


def merge_index(entries: DataFrame) -> DataFrame:
    """One index of all archives in global order: by partition, and within each by ``SORT_KEY``.

    Spark deals the entries into ranges of about ``MERGED_AT_ONCE``, however many there are, and
    hands each archive's part of a range over in order; a task merges these runs. Ranges end within a
    URL's captures where it has many. ``entries`` is read several times and should be a stored table.
    """

    def run(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows:
            runs: dict[str, list] = {}
            keys = zip(*(rows[c].to_pylist() for c in SORT_KEY), strict=True)
            for k, (archive, key) in enumerate(zip(rows["archive"].to_pylist(), keys, strict=True)):
                runs.setdefault(archive, []).append((sort_key(key), k))
            yield from rows.take([k for _, k in merge_runs(list(runs.values()))]).to_batches()

    ranges = -(-entries.count() // MERGED_AT_ONCE) or 1
    runs = entries.repartitionByRange(ranges, *SORT_KEY).sortWithinPartitions("archive", *SORT_KEY)
    return runs.mapInArrow(run, INDEX)


def archive_captures(captures: DataFrame) -> DataFrame:
    """Write captures to archives in the session's shared folder, read them back and merge their indexes."""
    spark = captures.sparkSession
    prepare(spark)
    path = scratch_path(spark, "archives")
    write_archives(captures, path)
    return merge_index(read_archives(spark.read.format("binaryFile").load(path)).checkpoint())
