"""Web pages as WARC archives: writing them, making every record readable by itself, reading back.

Spark writes an archive as one gzip stream, which can only be read from its beginning.  The
normaliser inflates such a stream once and writes every record as a gzip member of its own, with a
sidecar index of where each begins.  A reader then needs the bytes of the records it wants only.

The normaliser copies in small pieces, so neither an archive nor a record has to fit in its memory.
What a task writes depends on its archive alone, and a file gets its name once it is complete: a
task that runs twice leaves the same files.
"""

from __future__ import annotations

import gzip
import io
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.session import intermediate_path, intermediates
from gridtally.sources.landed import table_path

INDEX = "offset long, length long, record_type string, record_id string"
INDEX_SUFFIX = ".index"
RECORD = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
CHUNK = 1 << 20


def storage(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark names it, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)


def sha1_base32(data: Column) -> Column:
    """The SHA-1 hash in upper-case base 32, as archives name payloads by it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _with_originals(pages: DataFrame, smallest: int, salts: int) -> DataFrame:
    """``pages`` with ``original``: the largest id among equal payloads, null where there is no other.

    A payload that very many pages share is joined in ``salts`` places.
    """
    alike = pages.groupBy("digest", "bytes").agg(F.max("id").alias("original"), F.count("*").alias("n")).where((F.col("n") > 1) & (F.col("bytes") >= smallest))
    everywhere = alike.select("digest", "bytes", "original", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    return pages.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int")).join(everywhere, ["digest", "bytes", "salt"], "left")


def page_records(pages: DataFrame, date: str, id: str = "page_id", url: str = "url", html: str = "html", smallest: int = 0, salts: int = 32) -> DataFrame:
    """One WARC record for each page, as text in ``record``.

    Of pages with the same payload of ``smallest`` bytes or more, the one with the largest id is a
    ``response`` with the payload, and the others are ``revisit`` records that refer to it.  A null
    html is an empty payload.  Repeated rows are recorded each.  A null id becomes an empty one.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("html"), sha1_base32(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    urn = lambda id: F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(id.cast("string")), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    first = F.col("original").isNull() | F.col("id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes")), F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(first, "response").otherwise("revisit")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(first, "").otherwise(F.concat(line("WARC-Refers-To", urn(F.col("original"))), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
    )
    block = F.concat("http", F.when(first, F.col("html")).otherwise(""))
    laid_out = _with_originals(rows, smallest, salts).withColumns({"head": head, "http": http}).withColumn("block", block)
    return laid_out.select(F.concat("head", line("Content-Length", F.octet_length("block")), F.lit("\r\n"), "block", F.lit("\r\n")).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as archives, each one gzip stream."""
    records.write.option("compression", "gzip").option("lineSep", "\r\n").text(folder)


def _fields(stream: BinaryIO) -> dict[str, str] | None:
    """The named fields of the record that begins here, or None at the end."""
    version = stream.readline()
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no record begins with {version[:40]!r}")
    fields = {"": version.decode()}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
        fields[""] += line.decode()
    return fields


def _copy_members(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str, str]]:
    """Copy records, each as its own gzip member; yields offset, length, type and id of each."""
    offset = 0
    while (fields := _fields(source)) is not None:
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        length = target.write(member.compress(f"{fields['']}\r\n".encode()))
        left = int(fields["content-length"]) + 4
        while left:
            piece = source.read(min(left, CHUNK))
            if not piece:
                raise EOFError(f"the record {fields['warc-record-id']} ends early")
            left -= len(piece)
            length += target.write(member.compress(piece))
        length += target.write(member.flush())
        yield offset, length, fields["warc-type"], fields["warc-record-id"]
        offset += length


def _normalise(source: str, folder: str) -> int:
    files, path = storage(source)
    there, into = storage(folder)
    name = f"{into}/{os.path.basename(path).split('.')[0]}.warc.gz"
    made = {end: f"{name}.{uuid.uuid4().hex}{end}" for end in ("", INDEX_SUFFIX)}
    count = 0
    with files.open_input_stream(path, compression=None) as packed, there.open_output_stream(made[""], compression=None) as target, there.open_output_stream(made[INDEX_SUFFIX]) as index:
        for entry in _copy_members(io.BufferedReader(gzip.GzipFile(fileobj=packed), CHUNK), target):
            index.write(("\t".join(map(str, entry)) + "\n").encode())
            count += 1
    for end, own in made.items():
        if there.get_file_info(name + end).type == FileType.NotFound:
            there.move(own, name + end)
        else:
            there.delete_file(own)
    return count


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite all archives in ``source`` to ``target`` with one gzip member for each record, and an
    index beside each.  Returns the number of records."""
    there, into = storage(target)
    there.create_dir(into, recursive=True)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"records": [_normalise(path, target) for path in batch["path"]]})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return archives.mapInPandas(rewrite, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of normalised archives begins, from their indexes."""
    listed = spark.read.schema(INDEX).option("sep", "\t").option("quote", "").option("pathGlobFilter", f"*.gz{INDEX_SUFFIX}").csv(folder)
    return listed.select(F.regexp_replace("_metadata.file_path", rf"\{INDEX_SUFFIX}$", "").alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, with their payload; of a revisit the payload is null."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, own in batch.groupby("archive"):
                files, path = storage(archive)
                with files.open_input_file(path) as archive_file:
                    for at in range(0, len(own), 256):
                        some = own.iloc[at : at + 256]
                        rows = [_record(archive_file.read_at(length, offset)) for offset, length in zip(some["offset"], some["length"], strict=True)]
                        yield pd.DataFrame(rows, columns=[field.split()[0] for field in RECORD.split(", ")])

    return index.select("archive", "offset", "length").mapInPandas(read, RECORD)


def _record(member: bytes) -> tuple:
    stream = io.BytesIO(gzip.decompress(member))
    fields = _fields(stream)
    http, _, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    return fields["warc-record-id"], kind, fields.get("warc-target-uri"), digest, size, fields.get("warc-refers-to"), payload if kind == "response" else None


def pages_archived(spark: SparkSession, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Every page of a folder as its archive record gives it back."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    archives = intermediate_path(spark, "page-archives")
    with intermediates(spark):
        streams = intermediate_path(spark, "page-streams")
        write_archives(page_records(pages, date), streams)
        normalise_archives(spark, streams, archives)
    records = read_records(archive_index(spark, archives))
    kind = pages.schema["page_id"].dataType
    page = lambda urn: F.nullif(F.url_decode(F.regexp_extract(urn, "<urn:page:(.*)>", 1)), F.lit("")).cast(kind)
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
