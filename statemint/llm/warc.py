"""WARC archives of web pages: a writer and a reader that salvages damaged files.

Records are joined by the blank lines that end them, so plain text files hold
valid archives.  The reader checks every record (version line, header, length,
end mark and payload digest).  After a failed check it searches for the next
version line, or the next compressed member, from which a record reads well,
and reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.support import saved, table
from statemint.session import work_dir

END = "\r\n\r\n"
LEAST_REVISIT = 100  # payload bytes from which a repeated payload is stored once
PIECE = 1 << 14  # compressed bytes read at a time, so that a short member costs little

RECORDS = ("file string, at long, length long, inner long, problem string, record_type string, record_id string, uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = re.compile(rb"\x1f\x8b\x08")
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_HEADER = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)\r\n")


def with_originals(pages: DataFrame) -> DataFrame:
    """Adds ``digest`` and ``original``: the page whose equal payload is archived, null for a page archived itself."""
    digests = saved(pages.select("page_id", F.sha2("html", 256).alias("digest"))
                    .where(F.octet_length("html") >= LEAST_REVISIT))
    firsts = saved(digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
                   .where("original < last").drop("last"))
    revisits = digests.join(firsts, "digest").where("page_id > original").select("page_id", "digest", "original")
    revisits = saved(revisits.distinct())
    return pages.withColumn("digest", F.sha2("html", 256)).join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 5000) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` below ``folder``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response, and the others are revisits that name it; rows
    that repeat that id are responses too.  A null html is an empty payload, a
    null url an empty one, and a null id is written as ``none``.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]+", " ")
    pages = with_originals(pages.select(F.col("page_id").cast("long"), url.alias("url"), html.alias("html")))
    revisit = F.col("original").isNotNull()
    stored = F.when(revisit, "").otherwise(F.col("html"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Refers-To", F.when(revisit, name("original"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("Payload-Length", F.octet_length("html").cast("string")),
        ("Content-Length", F.octet_length(stored).cast("string")),
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields])
    (pages.select(F.concat(header, F.lit(END), stored).alias("value")).write
     .option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(folder))


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The end and the fields of the record at ``at``, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    begin = data.find(b"\r\n\r\n", version.end() - 2)
    if begin < 0:
        return "header without end"
    found = {k.strip().lower(): v.strip().decode("utf-8", "replace")
             for k, v in _HEADER.findall(data, version.end(), begin + 2)}
    if not found.get(b"content-length", "").isascii() or not found.get(b"content-length", "").isdigit():
        return "no length"
    begin, end = begin + 4, begin + 4 + int(found[b"content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong length"
    payload = data[begin:end]
    digest = found.get(b"warc-payload-digest", "").rpartition(":")[2]
    if found.get(b"warc-type") != "revisit" and digest and hashlib.sha256(payload).hexdigest() != digest:
        return "wrong digest"
    size = found.get(b"payload-length", "")
    return end + 4, {"record_type": found.get(b"warc-type"), "record_id": found.get(b"warc-record-id"),
                     "uri": found.get(b"warc-target-uri"), "refers_to": found.get(b"warc-refers-to"),
                     "payload_digest": digest or None, "payload_bytes": int(size) if size.isdigit() else len(payload),
                     "payload": payload}


def _member(data: bytes, at: int) -> tuple[int, bytes] | str:
    """The end and the plain content of the compressed member at ``at``, or what is wrong with it."""
    unzip, parts, view = zlib.decompressobj(31), [], memoryview(data)
    while not unzip.eof:
        if at >= len(data):
            return "cut member"
        try:
            parts.append(unzip.decompress(view[at:at + PIECE]))
        except zlib.error:
            return "damaged member"
        at = min(at + PIECE, len(data))
    return at - len(unzip.unused_data), b"".join(parts)


def _rows(data: bytes, at: int, members: bool) -> tuple[int, list[dict]] | str:
    """The end and the rows of what begins at ``at``: a record, or a compressed member of any number of them."""
    if not members or not _MEMBER.match(data, at):
        found = _record(data, at)
        return found if isinstance(found, str) else (found[0], [found[1]])
    found = _member(data, at)
    if isinstance(found, str):
        return found
    rows = [{**row, "inner": row["at"]} for row in salvage(found[1], members=False)]
    if all(row.get("problem") for row in rows):
        return rows[0]["problem"] if rows else "empty member"
    return found[0], rows


def salvage(data: bytes, members: bool = True) -> Iterator[dict]:
    """Every record that reads well, and every gap with its first problem, in file order.

    Rows from a compressed member all have its place and length; ``inner`` is
    their own place in what it holds.  A member without any good record is a gap.
    """
    start = _START if members else _VERSION
    at, gap, problem = 0, 0, None
    while at < len(data):
        found = _rows(data, at, members)
        if isinstance(found, str):
            problem = problem or found
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if problem:
            yield {"at": gap, "length": at - gap, "problem": problem}
        end, rows = found
        for row in rows:
            yield {**row, "at": at, "length": end - at}
        at = gap = end
        problem = None
    if problem:
        yield {"at": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``; gaps have a ``problem``.

    Each file is read by one task, so files should stay well below a task's
    memory.  An empty file has neither records nor gaps.
    """
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [field.split()[0] for field in schema.split(", ")]
    arrow = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                       for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"file": file.as_py(), **{k: row.get(k) for k in names[1:]}})
                    held += len(row.get("payload") or b"") + 200 if payloads else 200
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold."""
    path = f"{work_dir(spark)}/statemint/archives/{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), path)
    number = lambda column: F.expr(f"try_cast(regexp_extract({column}, '<urn:page:(-?[0-9]+)>', 1) as bigint)")
    return read_archives(spark, path, payloads=False).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "uri")
