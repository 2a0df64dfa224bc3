"""Token ids of a corpus as compact binary files.

Documents are sorted by id across the cluster; each task encodes its range and writes one file. A file
holds the ids of all its documents end to end, cut into blocks of a fixed number of ids. Each block is
transposed into byte planes (all lowest bytes, then all second bytes, ...), since the planes of one byte
position are far more alike than whole ids, and every plane is compressed with zstandard by itself.

File layout::

    planes of block 0, planes of block 1, ...    zstandard frames, WIDTH per block
    documents                                    Arrow stream: doc_id, n_tokens
    chunks                                       Arrow stream: offset, n_ids and the length of each plane
    offset of documents, offset of chunks        two little-endian unsigned 64-bit integers
    MAGIC

Readers find the chunk index from the end of the file and can start at any block.

Defined cases: a null or empty text has the end id only; repeated ``doc_id`` values each keep their own
row; null ids come first; an empty table gives an empty data set; other columns are ignored.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlake.functions.shipping import ship_by_value
from adlake.llm.storage import attempt_file, new_folder, open_input, open_output, stored
from adlake.llm.words import word_windows

MAGIC = b"TOKPLANE"
WIDTH = 4
BLOCK_IDS = 1 << 16
MARKS = ".,;:!?"
PRINTABLE = bytes(range(33, 127)).decode()
MEMO_BYTES = 96 << 20
WORD_OVERHEAD = 180
BATCH_BYTES = 8 << 20

MANIFEST = "shard int, file string, n_docs long, n_tokens long"
TOKENS = "doc_id long, start long, ids binary"


class WordEncoder(dict):
    """Ids of a word as little-endian 32-bit integers, remembered per word.

    The tokenizer drops white space and never joins text across it, so the ids of a text are the ids of its words end
    to end. Most tokenizers also part letters from the punctuation after them and change capitals first; then
    ``Word.`` needs no more than the ids of ``word`` and ``.``. Words are forgotten when they take ``MEMO_BYTES``.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.held = 0
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalized = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [(text, (0, len(text)))]
        self.folds = self.normalized(PRINTABLE) == PRINTABLE.lower()
        self.parts = [piece for piece, _ in self.pieces("ab.")] == ["ab", "."]

    def _ids(self, word: str) -> bytes:
        letters = word[:-1] if word[-1] in MARKS else word
        if not self.parts or not letters.isalpha():
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if self.folds and word.isascii():
            plain = steady = word.lower()
        else:
            plain = self.normalized(word)
            steady = plain if plain == word else self.normalized(plain)
        if plain != steady:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if plain != word:
            return self[plain.encode()]
        if letters != word:
            return self[letters.encode()] + self[word[-1].encode()]
        pieces = [word] if word.isascii() else [piece for piece, _ in self.pieces(word)]
        return array("I", [token.id for piece in pieces for token in self.tokenizer.model.tokenize(piece)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        packed = self._ids(word.decode())
        self.held += len(word) + len(packed) + WORD_OVERHEAD
        if self.held > MEMO_BYTES:
            self.clear()
            self.held = 0
        self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, words)) for words in word_windows((text or "").encode()))


class PlaneWriter:
    """Writes one token file; holds at most one block of ids and the lengths of its documents."""

    def __init__(self, uri: str):
        self.out = open_output(uri)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.rest, self.docs, self.chunks = bytearray(), ([], []), []
        self.offset = self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs[0].append(doc_id)
        self.docs[1].append(len(ids) // WIDTH)
        self.n_tokens += len(ids) // WIDTH
        self.rest += ids
        full = len(self.rest) - len(self.rest) % (BLOCK_IDS * WIDTH)
        for at in range(0, full, BLOCK_IDS * WIDTH):
            self._block(bytes(self.rest[at : at + BLOCK_IDS * WIDTH]))
        del self.rest[:full]

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.offset += len(data)

    def _block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, "u1").reshape(-1, WIDTH).T
        packed = [self.pack.compress(np.ascontiguousarray(plane)) for plane in planes]
        self.chunks.append([self.offset, len(ids) // WIDTH, *map(len, packed)])
        self._write(b"".join(packed))

    def close(self) -> None:
        if self.rest:
            self._block(bytes(self.rest))
        tables = [
            pa.table({"doc_id": pa.array(self.docs[0], pa.int64()), "n_tokens": pa.array(self.docs[1], pa.int64())}),
            pa.table(
                {
                    name: pa.array([c[k] for c in self.chunks], pa.int64())
                    for k, name in enumerate(["offset", "n_ids", *(f"plane{p}" for p in range(WIDTH))])
                }
            ),
        ]
        starts = []
        for table in tables:
            starts.append(self.offset)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table)
            self._write(sink.getvalue().to_pybytes())
        self._write(struct.pack("<QQ", *starts) + MAGIC)
        self.out.close()


def read_file(uri: str) -> Iterator[tuple[int | None, bytes]]:
    """Documents of one token file in order, as (doc_id, ids as little-endian 32-bit integers)."""
    with open_input(uri) as file:
        tail = 16 + len(MAGIC)
        size = file.size()
        file.seek(size - tail)
        end = file.read(tail)
        if end[16:] != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        docs_at, chunks_at = struct.unpack("<QQ", end[:16])
        file.seek(docs_at)
        docs = pa.ipc.open_stream(file.read(chunks_at - docs_at)).read_all()
        chunks = pa.ipc.open_stream(file.read(size - tail - chunks_at)).read_all().to_pydict()
        unpack, ids, block = zstandard.ZstdDecompressor(), bytearray(), 0
        for doc_id, n in zip(docs["doc_id"].to_pylist(), docs["n_tokens"].to_pylist(), strict=True):
            while len(ids) < n * WIDTH:
                file.seek(chunks["offset"][block])
                planes = [
                    np.frombuffer(unpack.decompress(file.read(chunks[f"plane{p}"][block])), "u1") for p in range(WIDTH)
                ]
                ids += np.stack(planes, axis=1).tobytes()
                block += 1
            yield doc_id, bytes(ids[: n * WIDTH])
            del ids[: n * WIDTH]


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder``; return the stored list of files.

    Documents are ordered by ``doc_id`` over all files, repeated ids by their text's hash. ``end_id`` is
    appended to each document.
    """
    # A few MB, whatever the corpus. A Python worker keeps the value, and with it the words that it has encoded, for its
    # next tasks.
    vocabulary = docs.sparkSession.sparkContext.broadcast({"json": tokenizer_json})
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, writer, uri = vocabulary.value, None, attempt_file(folder, ".tokens")
        encoder = kept.setdefault("encoder", None) or WordEncoder(kept["json"])
        kept["encoder"] = encoder
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                writer = writer or PlaneWriter(uri)
                writer.add(doc_id.as_py(), encoder.encode(text.as_py()) + end)
        if writer:
            writer.close()
            row = [TaskContext.get().partitionId(), uri, len(writer.docs[0]), writer.n_tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, [pa.int32(), pa.string(), pa.int64(), pa.int64()], strict=True)],
                names=["shard", "file", "n_docs", "n_tokens"],
            )

    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(encode, MANIFEST), f"{folder}/manifest")


def read_tokens(files: DataFrame) -> DataFrame:
    """Documents of the listed token files: doc_id, start (number of ids before it in the whole data set)
    and ids (little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows: list[tuple] = []
                held = 0
                for doc_id, ids in read_file(uri):
                    rows.append((doc_id, start, ids))
                    start += len(ids) // WIDTH
                    held += len(ids)
                    if held >= BATCH_BYTES:
                        yield _token_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _token_batch(rows)

    # One row per file: its running total is the only thing computed in a single place.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return starts.repartition(max(1, files.count())).mapInArrow(decode, TOKENS)


def _token_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
        names=["doc_id", "start", "ids"],
    )


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files, read them back and describe each document: doc_id, start, n_tokens
    and the CRC-32 of its ids."""
    files = write_tokens(docs, new_folder(spark, "token-files"), tokenizer_json, end_id)
    return read_tokens(files).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / F.lit(WIDTH)).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


ship_by_value(__name__)
