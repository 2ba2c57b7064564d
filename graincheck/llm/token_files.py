"""Token files: compressed token ids that can be read one document at a time.

A file holds, in ascending document order:

- one zstandard frame per document with its ids as little-endian unsigned 32-bit integers;
- a directory frame: the document ids (64-bit), then one byte each that is 1 for a NULL id;
- the seek table of the public zstandard seekable format: a skippable frame with each
  frame's compressed size, plain size and the low half of the XXH64 of its plain bytes.

Every frame decompresses alone, so a reader fetches the table from the file's end and then
only the frames it was asked for. Standard zstandard tools can unpack the file as well.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graincheck.llm._shared import pinned, slices, word_chunks
from graincheck.llm.bpe import PRETOKEN, byte_alphabet

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80
#: The character that stands for each byte in a byte-level vocabulary.
_LETTERS = byte_alphabet()


class Words(dict):
    """Packed ids of words, asked of the library's model when they first come up."""

    #: Words are forgotten beyond this number, which bounds a worker's memory.
    MOST = 300_000

    def __init__(self, tokenize: Callable):
        self.tokenize = tokenize

    def __missing__(self, word: str) -> bytes:
        # Letters alone, with or without a space before them, are never cut.
        parts = [word] if (word[1:] if word[:1] == " " else word).isalpha() else PRETOKEN.findall(word)
        if len(parts) == 1:
            tokens = self.tokenize(word.encode().decode("latin-1").translate(_LETTERS))
            found = array("i", [token.id for token in tokens]).tobytes()
        else:
            found = b"".join([self[part] for part in parts])
        self[word] = found
        return found


class LibraryEncoder:
    """The ``tokenizers`` library behind a memory of the words it has already encoded.

    Where the tokenizer cuts texts in the usual byte-level way, texts are cut here and only new words
    are given to the library's model. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        cutter = self.tokenizer.pre_tokenizer
        self.by_words = (
            self.tokenizer.normalizer is None and isinstance(cutter, pre_tokenizers.ByteLevel)
            and cutter.use_regex and not cutter.add_prefix_space
        )
        #: Texts of added tokens, which are looked for before a text is cut.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = Words(self.tokenizer.model.tokenize)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        if len(self.words) > Words.MOST:
            self.words.clear()
        known = self.words.__getitem__
        return [
            b"".join(map(known, word_chunks(text))) if self.by_words and not any(mark in text for mark in self.added)
            else self._whole(text)
            for text in texts
        ]


@lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """One encoder per worker and vocabulary."""
    return LibraryEncoder(tokenizer_json)


def tokenize(texts: list[str], tokenizer_json: str) -> list[bytes]:
    """Packed 32-bit token ids of whole texts by the ``tokenizers`` library."""
    return library_encoder(tokenizer_json).encode(texts)


class TokenFileWriter:
    """Writes one token file to a stream, frame by frame."""

    def __init__(self, stream):
        self.stream, self.pack = stream, zstandard.ZstdCompressor(level=1).compress
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []
        self.tokens = 0

    def _frame(self, plain: bytes) -> None:
        packed = self.pack(plain)
        self.stream.write(packed)
        self.entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        self._frame(tokens)
        self.ids.append(doc_id)
        self.tokens += len(tokens) // 4

    def finish(self) -> None:
        ids = np.array([i or 0 for i in self.ids], dtype="<i8")
        self._frame(ids.tobytes() + bytes(i is None for i in self.ids))
        table = np.array(self.entries, dtype=_ENTRY).tobytes()
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table) + _FOOTER.size) + table)
        self.stream.write(_FOOTER.pack(len(self.entries), _HAS_CHECKSUMS, _SEEKABLE))


class TokenFileReader:
    """Reads single documents of a token file; decompresses only what is asked for."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        stream.seek(size - _FOOTER.size)
        frames, _, magic = _FOOTER.unpack(stream.read(_FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("not a token file: it has no seek table")
        stream.seek(size - _FOOTER.size - frames * _ENTRY.itemsize)
        self.table = np.frombuffer(stream.read(frames * _ENTRY.itemsize), dtype=_ENTRY)
        self.starts = np.cumsum(np.append(0, self.table["packed"].astype(np.int64)))
        directory, n = self._plain(frames - 1), frames - 1
        self.ids = [
            None if missing else i
            for i, missing in zip(np.frombuffer(directory[: 8 * n], dtype="<i8").tolist(), directory[8 * n :])
        ]
        #: Each document's place in the file, counted in tokens.
        self.offsets = np.cumsum(np.append(0, self.table["plain"][:-1].astype(np.int64) // 4))

    def _plain(self, k: int) -> bytes:
        self.stream.seek(int(self.starts[k]))
        packed = self.stream.read(int(self.table["packed"][k]))
        plain = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.table["plain"][k]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.table["check"][k]:
            raise ValueError(f"frame {k} is damaged: its checksum differs")
        return plain

    def tokens(self, k: int) -> bytes:
        """Packed ids of the file's k-th document."""
        return self._plain(k)


def write_token_files(
    docs: DataFrame, folder: str, encode: Callable[[list[str]], list[bytes]], id_col: str = "doc_id",
    text_col: str = "text", end_id: int = 0,
) -> DataFrame:
    """Write the token ids of every text to files under ``folder``, in ascending id order.

    ``encode`` turns texts into packed 32-bit ids; ``end_id`` closes each document.
    A NULL text counts as empty, a NULL id sorts first, and repeated ids keep a
    frame each. Returns one row per file: ``path``, ``part`` (its place in the order),
    ``n_docs``, ``n_tokens`` and ``start``, the tokens in all files before it. A task that
    is run again writes a new file; only files named in the result belong to the data set.
    ``folder`` must be reachable by every executor, on a store that pyarrow can open.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )

    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        writer, name = None, f"{root}/{uuid.uuid4().hex}.tokens"
        for batch in batches:
            if writer is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(name))
            ids = iter(batch.column("id").to_pylist())
            for run in slices((text.as_py() for text in batch.column("text")), 1_500_000):
                for tokens in encode(run):
                    writer.add(next(ids), tokens + end)
        if writer is not None:
            writer.finish()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [name], "part": [TaskContext.get().partitionId()], "n_docs": [len(writer.ids)],
                 "n_tokens": [writer.tokens]},
                schema=pa.schema([("path", "string"), ("part", "int32"), ("n_docs", "int64"), ("n_tokens", "int64")]),
            )

    files = pinned(ordered.mapInArrow(write, "path string, part int, n_docs long, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, only: list[int] | None = None) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (tokens before it in all files) and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. With ``only``,
    just the frames of those documents are read and unpacked.
    """
    wanted = None if only is None else frozenset(only)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as stream:
                    reader = TokenFileReader(stream)
                    places = [k for k, i in enumerate(reader.ids) if wanted is None or i in wanted]
                    for at in range(0, len(places), 2000):
                        some = places[at : at + 2000]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([reader.ids[k] for k in some], pa.int64()),
                             pa.array(row["start"] + reader.offsets[some]),
                             pa.array([reader.tokens(k) for k in some], pa.binary())],
                            names=["doc_id", "start", "tokens"],
                        )

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, tokens binary")
