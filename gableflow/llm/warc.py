"""Serialize WARC 1.1 records (ISO 28500) and read a directory of archives as a DataFrame."""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gableflow.llm import files
from gableflow.llm.batches import BATCH_BYTES, Batches, map_batches

HTTP_RESPONSE = "application/http; msgtype=response"


@contextmanager
def open_archive(address: str) -> Iterator[BinaryIO]:
    """Stream a file, decompressing it if its name ends in `.gz`. Read and parse errors are annotated with its path."""
    with files.open_file(address) as file:
        stream = (
            pa.CompressedInputStream(file, "gzip") if address.endswith(".gz") else file
        )
        try:
            yield io.BufferedReader(stream, 2**18)
        except (ValueError, OSError) as error:
            error.add_note(f"while reading {address}")
            raise


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the terminating blank line, and its payload."""
    blank_line = re.search(rb"\n\r?\n", message)
    head_end = blank_line.end() if blank_line else len(message)
    return message[:head_end], message[head_end:]


def serialize(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def parse(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record, with lowercase header names. Raises ValueError on a corrupt stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        headers, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", ""))
        if len(block := stream.read(length)) != length:
            raise ValueError(
                f"WARC record {headers.get('warc-record-id')} is shorter than declared"
            )
        yield headers, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path` as one row per record, streaming one file per task.

    The columns are `file`, `record_id`, `record_type`, `url`, `date`, `payload_digest`, `refers_to`, `headers`
    (keyed by lowercase name), `http_head` (null unless the record contains an HTTP message) and `payload`.
    """

    def read_files(batches: Batches) -> Batches:
        string_type = pa.string()
        map_type = pa.map_(pa.string(), pa.string())
        schema = pa.schema(
            {
                "file": string_type,
                "headers": map_type,
                "http_head": string_type,
                "payload": pa.binary(),
            }
        )
        rows, buffered_bytes = [], 0
        for file_path in (
            file_path for batch in batches for file_path in batch["file"].to_pylist()
        ):
            with open_archive(file_path) as stream:
                for headers, block in parse(stream):
                    is_http = headers.get("content-type", "").startswith(
                        "application/http"
                    )
                    head, payload = split_http(block) if is_http else (b"", block)
                    rows.append(
                        dict(
                            zip(
                                schema.names,
                                (
                                    file_path,
                                    headers,
                                    head.decode("latin-1") or None,
                                    payload,
                                ),
                            )
                        )
                    )
                    buffered_bytes += len(block) + sum(map(len, headers.values()))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = files.list_files(spark, path, "*.{warc,warc.gz}")
    headers_col = col("headers")
    output_schema = (
        "file string, headers map<string, string>, http_head string, payload binary"
    )
    return map_batches(archives, read_files, output_schema).withColumns(
        {
            "record_id": headers_col["warc-record-id"],
            "record_type": headers_col["warc-type"],
            "url": headers_col["warc-target-uri"],
            "date": headers_col["warc-date"].try_cast("timestamp"),
            "payload_digest": headers_col["warc-payload-digest"],
            "refers_to": headers_col["warc-refers-to"],
        }
    )
