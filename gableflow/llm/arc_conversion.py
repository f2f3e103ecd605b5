"""Convert legacy ARC files to WARC, deduplicating payloads across the collection.

The archives are streamed twice: first to index payload digests, then to write one WARC file per archive. Only digests
and revisit metadata are shuffled, never payloads.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct, substr

from gableflow import storage
from gableflow.llm import files, warc
from gableflow.llm.arc import ArcRecord, read_arc
from gableflow.llm.batches import Batches, map_batches

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_BATCH_SIZE = 4096


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    compress_level: int = 4,
) -> DataFrame:
    """Convert the `.arc` and `.arc.gz` files under `source` to WARC files in the new directory `target`.

    File descriptions become `warcinfo` records, HTTP and DNS responses become `response` records, and everything
    else becomes a `resource`. Among HTTP responses with identical payloads of at least `min_revisit_bytes`, the first
    is kept and the rest become `revisit` records that reference it. Duplicates are ordered by `precedence`, an
    expression over `url`, `date` and `http_head` (default: `date`), with nulls last and the record id as tiebreaker.

    Record ids are derived from the file path relative to `source` and the record's index in the file, so reruns
    produce byte-identical output. Empty payloads and duplicate records are preserved. An empty source directory
    produces an empty target directory, and a corrupt file fails the job with an error naming the file.

    Returns one row per `file` with its `warc_file`, `n_records` and `n_revisits`.
    """
    root = storage.qualify_path(spark, source)
    root = posixpath.dirname(root) if storage.is_file(spark, root) else root
    archives = files.list_files(spark, source, "*.{arc,arc.gz}")
    archives = archives.withColumn("name", substr("file", lit(len(root) + 2)))
    output_dir = files.create_output_dir(spark, target)

    def convert_files(batches: Batches) -> Batches:
        for task in (task for batch in batches for task in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [
                    _convert_file(
                        **task, folder=output_dir, compress_level=compress_level
                    )
                ]
            )

    revisits = _find_revisits(
        archives, min_revisit_bytes, col("date") if precedence is None else precedence
    )
    tasks = archives.join(revisits, "name", "left").repartition(
        max(1, archives.count())
    )
    summary_schema = "file string, warc_file string, n_records long, n_revisits long"
    return storage.materialize(map_batches(tasks, convert_files, summary_schema))


def _find_revisits(
    archives: DataFrame, min_bytes: int, precedence: Column
) -> DataFrame:
    """Return `revisits` per archive `name`: each duplicate's record `number` and the original's id, URL and date."""

    def index_archive(file: str, name: str) -> Iterator[dict]:
        with warc.open_archive(file) as stream:
            for record_index, record in enumerate(read_arc(stream)):
                http_head, payload = _split_http_content(record)
                if http_head and len(payload) >= min_bytes:
                    http_fields = {
                        "http_head": http_head.decode("latin-1"),
                        "digest": hashlib.sha256(payload).digest(),
                    }
                    yield {
                        "name": name,
                        "number": record_index,
                        **_record_identity(record, name, record_index),
                        **http_fields,
                    }

    def index_files(batches: Batches) -> Batches:
        rows = (
            entry
            for batch in batches
            for archive in batch.to_pylist()
            for entry in index_archive(**archive)
        )
        while chunk := list(itertools.islice(rows, _INDEX_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk)

    schema = "name string, number long, record_id string, url string, date string, http_head string, digest binary"
    sort_key = struct(
        precedence.isNull().alias("last"),
        precedence.alias("rank"),
        "record_id",
        "url",
        "date",
    )
    digest_index = map_batches(archives, index_files, schema).select(
        "name", "number", "digest", sort_key.alias("claim")
    )
    digest_index = storage.materialize(digest_index)
    digest_groups = digest_index.groupBy("digest").agg(
        F.min("claim").alias("first"), count("*").alias("copies")
    )
    return (
        digest_index.join(
            storage.materialize(digest_groups.filter("copies > 1")), "digest"
        )
        .filter("claim.record_id != first.record_id")
        .groupBy("name")
        .agg(
            collect_list(
                struct("number", "first.record_id", "first.url", "first.date")
            ).alias("revisits")
        )
    )


def _convert_file(
    file: str, name: str, revisits: list[dict] | None, folder: str, compress_level: int
) -> dict:
    originals = {revisit["number"]: revisit for revisit in revisits or []}
    n_records = 0
    stem = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(name))
    warc_name = f"{stem}-{hashlib.sha256(name.encode()).hexdigest()[:16]}.warc.gz"
    with warc.open_archive(file) as stream, files.create_file(
        f"{folder}/{warc_name}"
    ) as out:
        for record in read_arc(stream):
            headers, block = _to_warc_record(
                record,
                _record_identity(record, name, n_records),
                originals.get(n_records),
            )
            if headers["WARC-Type"] == "warcinfo":
                headers["WARC-Filename"] = warc_name
            else:
                headers["WARC-Warcinfo-ID"] = _record_id(name, 0)
            # Write one gzip member per record so other tools can seek to individual records.
            out.write(
                gzip.compress(warc.serialize(headers, block), compress_level, mtime=0)
            )
            n_records += 1
    return {
        "file": file,
        "warc_file": f"{folder}/{warc_name}",
        "n_records": n_records,
        "n_revisits": len(originals),
    }


def _to_warc_record(
    record: ArcRecord, identity: dict[str, str], original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC headers and a content block."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": identity["record_id"],
        "WARC-Date": identity["date"],
    }
    http_head, payload = _split_http_content(record)
    if record.url.startswith("filedesc:") and not http_head:
        return headers | {"Content-Type": record.content_type}, record.content
    headers |= {
        "WARC-Type": (
            "response" if http_head or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": identity["url"],
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": (
            warc.HTTP_RESPONSE
            if http_head
            else record.content_type or "application/octet-stream"
        ),
        "ARC-Result-Code": record.status,
        "ARC-Checksum": record.checksum,
        "ARC-Location": record.location,
    }
    if original is None:
        return headers, record.content
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return headers, http_head


def _split_http_content(record: ArcRecord) -> tuple[bytes, bytes]:
    return (
        warc.split_http(record.content)
        if record.content.startswith(b"HTTP/")
        else (b"", record.content)
    )


def _record_identity(record: ArcRecord, name: str, record_index: int) -> dict[str, str]:
    url = re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), record.url)
    return {
        "record_id": _record_id(name, record_index),
        "url": url,
        "date": record.date.isoformat().replace("+00:00", "Z"),
    }


def _record_id(name: str, record_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{name}#{record_index}').urn}>"
