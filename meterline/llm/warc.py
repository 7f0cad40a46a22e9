"""WARC archives: a writer that deduplicates payloads, and a splittable reader.

The writer makes one gzip member per record, the usual layout of web archives.
Of records with equal payloads, one is the *response* and the others *revisit*
it, so a page copied a million times is stored once.

Gzip files count as unsplittable, but members are independent. The reader gives
each task a byte range of a file. The task looks for the gzip magic number,
accepts a candidate only if it decodes to a WARC header and is followed by
another member or the end of the file, and then reads every record that starts
inside its range, the last one possibly past the range's end.

Archives are written and read through ``pyarrow.fs``, which reaches local,
object store and HDFS addresses. Each attempt at a task writes a file of its own
and only the attempt that Spark accepts is listed, so lost executors leave no
half-written archive in the result.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import stored

MAGIC = b"\x1f\x8b\x08"
HEADER_END = b"\r\n\r\n"
# Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
# Bytes of an archive that one task reads.
RANGE_BYTES = 32 << 20
BLOCK_BYTES = 1 << 18
WRITTEN = "path string, archive_bytes long, records long"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def with_record_types(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` (SHA-256 of the payload), ``record_type`` and ``refers_to`` to pages.

    ``pages`` has ``page_id``, ``url`` and a binary ``payload``. Only digests pass
    through the aggregation. Rows that repeat the smallest id of their payload
    are responses too, since a revisit could only refer to its own id.
    """
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    copied = (
        hashed.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    typed = hashed.join(copied, "digest", "left")
    revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return typed.select(
        "page_id",
        "url",
        F.when(~revisit, F.col("payload")).alias("payload"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
    )


def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record: its header, then the HTTP answer with or without the payload."""
    payload = page["payload"] or b""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    answer = answer.encode() + HEADER_END
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", " ", page["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(answer) + len(payload),
    }
    if page["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())])
    return head.encode() + HEADER_END + answer + payload + HEADER_END


def write_archives(typed: DataFrame, folder: str, date: str) -> DataFrame:
    """Write typed pages below ``folder``, one archive per task; return the list of archives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        size = count = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    page = {name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    member = packer.compress(record_bytes(page, date)) + packer.flush()
                    out.write(member)
                    size, count = size + len(member), count + 1
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder.rstrip('/')}/{name}"], "archive_bytes": [size], "records": [count]}
        )

    return typed.mapInArrow(run, WRITTEN)


class Members:
    """Gzip members of a file from a position on, read block by block."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.buffer = file, start, b""
        file.seek(start)

    def _more(self) -> bool:
        block = self.file.read(BLOCK_BYTES)
        self.buffer += block
        return bool(block)

    def find(self, stop: int) -> bool:
        """Move to the first record that starts before ``stop``, if there is one."""
        while self.start < stop:
            at = self.buffer.find(MAGIC)
            if at < 0:
                kept = self.buffer[-2:]
                self.start += len(self.buffer) - len(kept)
                self.buffer = kept
                if not self._more():
                    return False
                continue
            self.buffer, self.start = self.buffer[at:], self.start + at
            if self.start < stop and self._is_record():
                return True
            if self.start < stop:
                self.buffer, self.start = self.buffer[1:], self.start + 1
        return False

    def _is_record(self) -> bool:
        try:
            data, end = self._decode()
        except (zlib.error, EOFError):
            return False
        while len(self.buffer) < end + len(MAGIC) and self._more():
            pass
        return data.startswith(b"WARC/") and self.buffer[end : end + len(MAGIC)] in (b"", MAGIC)

    def _decode(self) -> tuple[bytes, int]:
        """The first member of the buffer and its compressed length."""
        unpacker, parts, at = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if at == len(self.buffer) and not self._more():
                raise EOFError("the archive ends within a record")
            parts.append(unpacker.decompress(self.buffer[at:]))
            at = len(self.buffer)
        return b"".join(parts), at - len(unpacker.unused_data)

    def next(self) -> bytes | None:
        """The record at the current position; moves behind it. None at the end of the file."""
        if not self.buffer and not self._more():
            return None
        data, end = self._decode()
        self.buffer, self.start = self.buffer[end:], self.start + end
        return data


def parse_record(record: bytes) -> dict:
    """Fields of one record; a revisit has no payload of its own."""
    head, _, block = record.partition(HEADER_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = block[: int(fields["Content-Length"])].partition(HEADER_END)
    named = re.compile(r"<urn:page:(.*)>")
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response":
        size, found = len(payload), hashlib.sha256(payload).hexdigest()
        if found != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    else:
        size, payload = int(re.search(rb"Content-Length: (\d+)", answer)[1]), None
    return {
        "page_id": named.match(fields["WARC-Record-ID"])[1] or None,
        "url": fields["WARC-Target-URI"],
        "record_type": kind,
        "refers_to": named.match(fields["WARC-Refers-To"])[1] if kind == "revisit" else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def read_range(path: str, start: int, stop: int) -> Iterator[dict]:
    """Records of the archive at ``path`` that start from byte ``start`` to before ``stop``."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        members = Members(file, start)
        if members.find(stop):
            while members.start < stop and (record := members.next()) is not None:
                yield parse_record(record)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, columns: list[str] | None = None) -> DataFrame:
    """Records of the listed ``archives`` (``path``, ``archive_bytes``), read in byte ranges.

    ``columns`` names the fields to return, all by default.
    """
    ranges = archives.filter("archive_bytes > 0").select(
        "path", F.explode(F.expr(f"sequence(0L, archive_bytes - 1, {range_bytes}L)")).alias("start")
    )
    whole = archives.sparkSession.createDataFrame([], RECORD).schema
    schema = whole if columns is None else type(whole)([whole[name] for name in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                rows, held = [], 0
                for record in read_range(task["path"], task["start"], task["start"] + range_bytes):
                    rows.append({name: record[name] for name in schema.names})
                    held += record["payload_bytes"]
                    if held > RANGE_BYTES or len(rows) >= 1000:
                        yield _batch(rows, schema.names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema.names)

    # A fixed number of tasks, since the ranges themselves look too small to spread.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row[name] for row in rows], kinds.get(name, pa.string())) for name in names], names
    )


def round_trip(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z", columns: list[str] | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, binary ``payload``) as archives below ``folder`` and read them back."""
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    archives = stored(write_archives(with_record_types(pages), f"{folder}/warc", date), folder, "archives")
    return read_archives(archives, columns=columns)
