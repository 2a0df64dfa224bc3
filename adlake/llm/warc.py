"""Web pages as WARC archives, written and read as a stream of chunks.

Payloads travel as rows of a record id, a chunk number and at most ``CHUNK`` bytes, so neither writing nor
reading holds a whole record. Every chunk read carries the length and the SHA-256 digest of the payload up to
its end; the last chunk of a record has those of the whole, which are checked against the record's header.

Payloads that occur more than once are stored once: the record with the smallest id is the ``response``,
others with the same digest are ``revisit`` records that refer to it. Records are gzip members of their own,
as readers of WARC files expect.

Defined cases: a null payload is empty; payloads under ``least_revisit`` bytes are always stored; a null url
is left out of the header; rows repeated with one id are separate records, none of which revisits another
of the same id; an empty table gives no archives and an empty result; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.llm.storage import attempt_file, new_folder, open_input, open_output, small_side, stored

CHUNK = 1 << 18
READ = "page_id long, chunk long, data binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_head(page_id: int | None, url: str | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """WARC and HTTP headers of a record; the payload of a response follows."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": record_uri(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else size),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http


def plan_records(pages: DataFrame, least_revisit: int = 100) -> DataFrame:
    """``pages`` (page_id, url, payload) with payload_bytes, payload_digest and refers_to, the id of the record
    that already holds the payload."""
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    sized = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")
    )
    first = (
        sized.where(F.col("payload_bytes") >= least_revisit)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("records"))
        .where("records > 1")
        .drop("records")
    )
    repeated = small_side(first, f"{new_folder(pages.sparkSession, 'warc')}/repeated")
    return sized.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest", F.expr("nullif(first, page_id)").alias("refers_to")
    )


def chunk_rows(records: DataFrame) -> DataFrame:
    """Records as rows of at most ``CHUNK`` bytes, in order; a record without a stored payload is one row."""
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("payload_bytes") / CHUNK) - 1, F.lit(0))).otherwise(0)
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)))
    return records.withColumn("chunk", F.explode(F.sequence(F.lit(0), last.cast("int")))).select(
        "page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk", data.alias("data")
    )


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write rows of :func:`chunk_rows` to archives under ``folder``, one per task; return the stored list of
    files with their number of records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, member, records = attempt_file(folder, ".warc.gz"), None, None, 0
        for batch in batches:
            for row in zip(*(batch[c] for c in batch.schema.names), strict=True):
                page_id, url, size, digest, refers_to, chunk, data = (value.as_py() for value in row)
                if chunk == 0:
                    if member:
                        member.write(b"\r\n\r\n")
                        member.close()
                    out = out or open_output(uri)
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0)
                    member.write(record_head(page_id, url, size, digest, refers_to))
                    records += 1
                member.write(data or b"")
        if out:
            member.write(b"\r\n\r\n")
            member.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([records], pa.int64())], names=["file", "records"])

    return stored(chunks.mapInArrow(write, "file string, records long"), f"{folder}/manifest")


def read_head(stream) -> dict[str, str]:
    """Fields of the header that starts at the next line of ``stream``, up to the empty line."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(uri: str) -> Iterator[tuple]:
    """Chunks of all records of an archive, as rows of ``READ``."""
    with open_input(uri) as file, gzip.GzipFile(fileobj=file) as stream:
        while start := stream.readline():
            if start != b"WARC/1.1\r\n":
                raise ValueError(f"{uri} is not a WARC archive")
            warc = read_head(stream)
            stream.readline()
            size = int(read_head(stream)["content-length"])
            page_id, kind = page_of(warc["warc-record-id"]), warc["warc-type"]
            digest = warc["warc-payload-digest"].removeprefix("sha256:")
            if kind == "revisit":
                yield page_id, 0, None, size, digest, kind, page_of(warc["warc-refers-to"])
            else:
                so_far, done, chunk = hashlib.sha256(), 0, 0
                while done < size or not chunk:
                    data = stream.read(min(CHUNK, size - done))
                    if len(data) < min(CHUNK, size - done):
                        raise ValueError(f"{uri} ends within the record of page {page_id}")
                    so_far.update(data)
                    done, chunk = done + len(data), chunk + 1
                    yield page_id, chunk - 1, data, done, so_far.hexdigest(), kind, None
                if so_far.hexdigest() != digest:
                    raise ValueError(f"{uri} has a damaged payload of page {page_id}")
            stream.read(4)


def read_archives(files: DataFrame, with_data: bool = True) -> DataFrame:
    """Rows of ``READ`` of all listed archives; without data, only the last chunk of each record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in READ.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for uri in batch["file"].to_pylist():
                rows: list[tuple] = []
                for row in read_records(uri):
                    if not with_data:
                        row = (*row[:2], None, *row[3:])
                        if row[1]:
                            rows.pop()  # a later chunk of the same record
                    elif len(rows) >= 32:
                        yield batch_of(rows)
                        rows = []
                    rows.append(row)
                if rows:
                    yield batch_of(rows)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, READ)


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, payload) as archives and describe each record as read back."""
    files = write_archives(chunk_rows(plan_records(pages)), new_folder(pages.sparkSession, "warc"))
    return read_archives(files, with_data=False).drop("chunk", "data")


ship_by_value(__name__)
