"""Token ids in compact binary files, one per range of documents.

A file holds the ids of its documents one after another, in blocks of
``BLOCK`` ids. Each block is patched frame-of-reference coded: the smallest id
is subtracted, the differences are packed at the bit width that a percentile of
them needs, and the few wider ones follow as a list of exceptions. The index at
the end of the file has the start of every block and every document, so a
reader can fetch any run of ids without decoding the rest.

    b"PFR1"  blocks  block starts (u64)  doc ids (i64)  doc starts (u64)  trailer
    block:   smallest id (u32), width (u8), exceptions (u16), packed differences,
             exception places (u16), exception differences (u32)
    trailer: number of blocks, documents and ids (u64 each), b"PFR1"

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.encoding import text_encoder
from clickmart.llm.storage import open_filesystem, stored
from clickmart.sources.sinks import fresh_output_dir

MAGIC = b"PFR1"
BLOCK = 4096
_HEADER = struct.Struct("<IBH")
_TRAILER = struct.Struct("<QQQ4s")
_NO_DOC_ID = np.iinfo(np.int64).min
_READ_IDS = 1 << 20


def pack_block(ids: np.ndarray, percentile: float = 95.0) -> bytes:
    """Code up to ``BLOCK`` ids; ``percentile`` of the differences fit the packed width."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.percentile(rest, percentile, method="higher")).bit_length()
    places = np.flatnonzero(rest >> width) if width < 32 else np.zeros(0, np.int64)
    shifts = np.arange(width, dtype=np.uint32)
    bits = ((rest[:, None] >> shifts) & 1).astype(np.uint8)
    return b"".join(
        (
            _HEADER.pack(low, width, len(places)),
            np.packbits(bits, bitorder="little").tobytes(),
            places.astype("<u2").tobytes(),
            rest[places].astype("<u4").tobytes(),
        )
    )


def unpack_block(data: bytes, count: int) -> np.ndarray:
    low, width, exceptions = _HEADER.unpack_from(data)
    size = (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, size, _HEADER.size)
    bits = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    rest = np.zeros(count, np.uint32)
    for place in range(width):
        rest |= bits[:, place].astype(np.uint32) << np.uint32(place)
    start = _HEADER.size + size
    places = np.frombuffer(data, "<u2", exceptions, start)
    rest[places] = np.frombuffer(data, "<u4", exceptions, start + 2 * exceptions)
    return rest + np.uint32(low)


class TokenFileWriter:
    """Writes one file as ids arrive; holds less than a block of ids and the index."""

    def __init__(self, out):
        self._out = out
        self._at = out.write(MAGIC)
        self._blocks: list[int] = []
        self._doc_ids: list[np.ndarray] = []
        self._doc_starts: list[np.ndarray] = []
        self._waiting = np.zeros(0, np.uint32)
        self.docs = self.tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> None:
        """Append documents; ``starts`` has the place in ``ids`` where each begins."""
        self._doc_ids.append(doc_ids)
        self._doc_starts.append(starts + self.tokens)
        self.docs += len(doc_ids)
        self.tokens += len(ids)
        waiting = np.concatenate([self._waiting, ids])
        full = len(waiting) // BLOCK * BLOCK
        for i in range(0, full, BLOCK):
            self._write_block(waiting[i : i + BLOCK])
        self._waiting = waiting[full:]

    def _write_block(self, ids: np.ndarray) -> None:
        self._blocks.append(self._at)
        self._at += self._out.write(pack_block(ids))

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        for kind, parts in (("<u8", [np.array([*self._blocks, self._at])]), ("<i8", self._doc_ids), ("<u8", self._doc_starts)):
            for part in parts:
                self._out.write(part.astype(kind).tobytes())
        self._out.write(_TRAILER.pack(len(self._blocks), self.docs, self.tokens, MAGIC))


class TokenFileReader:
    """Reads documents or any run of ids of one file."""

    def __init__(self, source):
        self._source = source
        end = source.size()
        blocks, docs, self.tokens, magic = _TRAILER.unpack(source.read_at(_TRAILER.size, end - _TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        size = 8 * (blocks + 1 + 2 * docs)
        index = source.read_at(size, end - _TRAILER.size - size)
        self._blocks = np.frombuffer(index, "<u8", blocks + 1).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 8 * (blocks + 1))
        starts = np.frombuffer(index, "<u8", docs, 8 * (blocks + 1 + docs)).astype(np.int64)
        self.doc_bounds = np.append(starts, self.tokens)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, decoding only the blocks they lie in."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        data = self._source.read_at(int(self._blocks[last + 1] - self._blocks[first]), int(self._blocks[first]))
        parts = [
            unpack_block(
                data[self._blocks[b] - self._blocks[first] : self._blocks[b + 1] - self._blocks[first]],
                min(BLOCK, self.tokens - b * BLOCK),
            )
            for b in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids in ascending doc_id order; returns the list of files.

    ``end_id`` closes each document. NULL texts count as empty; a NULL doc_id
    sorts first and reads back as NULL; repeated doc_ids keep all their rows.
    Columns other than doc_id and text are ignored; an empty table writes no
    documents. A task that is run again writes a file of a new name, and the
    list, stored beside the files, has only the finished ones. Columns: file,
    first_doc_id, docs, tokens, start (ids in all files before it).
    """
    spark = docs.sparkSession
    folder = folder or fresh_output_dir(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        encoder, writer, first = text_encoder(tokenizer_file), None, None
        system, root = open_filesystem(folder)
        path = f"{root}/{uuid.uuid4().hex}.pfr"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                system.create_dir(root, recursive=True)
                writer = TokenFileWriter(system.open_output_stream(path))
                first = batch.column(0)[0].as_py()
            ids, bounds = encoder.encode(batch.column(1))
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            doc_ids = batch.column(0).fill_null(_NO_DOC_ID).to_numpy(zero_copy_only=False)
            writer.add(doc_ids, ids, bounds[:-1] + np.arange(len(doc_ids)))
        if writer is not None:
            writer.finish()
            writer._out.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [path], "first_doc_id": pa.array([first], pa.int64()), "docs": [writer.docs], "tokens": [writer.tokens]}
            )

    ordered = (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = stored(
        ordered.mapInArrow(write, "file string, first_doc_id long, docs long, tokens long"), "token-files-list"
    )
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so this window stays small however many documents there are.
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)).cast("long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document's place among all ids, read back: doc_id, start, n_tokens, ids_crc32."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, base in zip(frame["file"], frame["start"]):
                system, _ = open_filesystem(path)
                with system.open_input_file(path) as source:
                    reader = TokenFileReader(source)
                    bounds, first = reader.doc_bounds, 0
                    while first < len(reader.doc_ids):
                        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _READ_IDS, "right")) - 1)
                        ids = reader.ids(int(bounds[first]), int(bounds[last])).astype("<u4")
                        cuts = bounds[first : last + 1] - bounds[first]
                        doc_ids = pd.Series(reader.doc_ids[first:last]).astype("Int64")
                        yield pd.DataFrame(
                            {
                                "doc_id": doc_ids.mask(doc_ids == _NO_DOC_ID),
                                "start": bounds[first:last] + base,
                                "n_tokens": np.diff(cuts),
                                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])],
                            }
                        )
                        first = last

    spread = files.repartitionByRange(max(1, files.count()), "start")
    return spread.select("file", "start").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
