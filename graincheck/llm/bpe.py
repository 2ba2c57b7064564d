"""Byte-pair encoding and decoding in batched merge rounds.

The words of many texts are laid out as one flat array of symbols. In every round
each word merges all occurrences of its lowest-ranked pair; the pairs are looked up
by binary search over the sorted pair keys of the vocabulary. Distinct words are
encoded once and remembered by the Python worker.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from graincheck.llm._shared import WordMemory, slices, word_chunks

#: Where byte-level vocabularies cut a text before encoding.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Words of more bytes than this are merged one by one with a heap, so that a
#: text without any space takes time in proportion to its length.
LONG_WORD = 256
_NO_PAIR = np.iinfo(np.int64).max


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(shifted)}


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary of a ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        letters = byte_alphabet()
        byte_of = {c: b for b, c in letters.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.pieces = [b""] * self.size
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode("utf-8")
        self.symbol_of_byte = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)[order]
        self.by_pair = {int(k): (int(r), int(m)) for k, r, m in zip(self.keys, self.ranks, self.merged)}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.memory = WordMemory(self._encode_chunks)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        return self.memory.join([self._parts(text) for text in texts])

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", errors="replace")

    def _parts(self, text: str) -> list[str]:
        """Chunks to encode apart; special tokens stand alone."""
        if self.cut is None or not any(token in text for token in self.special):
            return word_chunks(text)
        return [
            chunk
            for piece in self.cut.split(text)
            for chunk in ([piece] if piece in self.special else word_chunks(piece))
        ]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # Letters alone, with or without a space before them, are one word already.
        cut = {
            c: [] if c in self.special else PRETOKEN.findall(c)
            for c in chunks if not (c[1:] if c[:1] == " " else c).isalpha()
        }
        words = list({c for c in chunks if c not in cut}.union(*cut.values()))
        ids = dict(zip(words, self._encode_words([w.encode("utf-8") for w in words])))
        for chunk, part in cut.items():
            special = self.special.get(chunk)
            ids[chunk] = b"".join([ids[w] for w in part]) if special is None else np.int32(special).tobytes()
        return [ids[chunk] for chunk in chunks]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        found: list[bytes] = [b""] * len(words)
        short = []
        for n, word in enumerate(words):
            if len(word) > LONG_WORD:
                found[n] = np.array(self.merge_long(word), dtype="<i4").tobytes()
            elif word:
                short.append(n)
        if short:
            lengths = np.array([len(words[n]) for n in short])
            flat = np.frombuffer(b"".join([words[n] for n in short]), dtype=np.uint8)
            symbols, owners = self.merge_rounds(
                self.symbol_of_byte[flat], np.repeat(np.arange(len(short)), lengths)
            )
            ends = np.cumsum(np.bincount(owners, minlength=len(short))) * 4
            data, start = symbols.astype("<i4").tobytes(), 0
            for n, end in zip(short, ends.tolist()):
                found[n] = data[start:end]
                start = end
        return found

    def merge_rounds(self, symbols: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words until no pair of the vocabulary is left.

        ``owners`` holds each symbol's word, ascending. Returns both arrays as
        they stand after the last round, in the order of the words.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), _NO_PAIR)
        merged = np.zeros(len(symbols), dtype=np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            # Only pairs beside a merge are new; all others keep what was found before.
            changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            pairs = symbols[changed] * self.size + symbols[changed + 1]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (owners[changed] == owners[changed + 1])
            rank[changed] = np.where(known, self.ranks[at], _NO_PAIR)
            merged[changed] = self.merged[at]
            rank[-1] = _NO_PAIR

            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            lengths = np.diff(np.append(starts, len(owners)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            kept = lowest != _NO_PAIR
            if not kept.all():
                done.append((symbols[~kept], owners[~kept]))
            left = np.flatnonzero((rank == lowest) & kept)
            # In a run like "aaaa" the pairs overlap: take every other one from the left.
            run = np.flatnonzero(np.append(True, np.diff(left) != 1)[: len(left)])
            left = left[(left - np.repeat(left[run], np.diff(np.append(run, len(left))))) % 2 == 0]
            symbols[left] = merged[left]
            kept[left + 1] = False
            moved = (np.cumsum(kept) - 1)[left]
            symbols, owners, rank, merged = symbols[kept], owners[kept], rank[kept], merged[kept]
            changed = np.concatenate([moved - 1, moved])
        if not done:
            return symbols, owners
        symbols, owners = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(owners, kind="stable")
        return symbols[order], owners[order]

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for one word, lowest rank and leftmost first, from a heap."""
        symbols: list[int] = self.symbol_of_byte[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(symbols)
            if j < len(symbols) and (pair := self.by_pair.get(key := symbols[i] * self.size + symbols[j])):
                heapq.heappush(heap, (pair[0], i, key))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, key = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= len(symbols) or symbols[i] * self.size + symbols[j] != key:
                continue
            symbols[i], symbols[j] = self.by_pair[key][1], -1
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec per worker and vocabulary."""
    return BytePairCodec(tokenizer_json)


def encode_text(text: Column | str, tokenizer_json: str) -> Column:
    """Token ids (``array<int>``) of a text column; NULL stays NULL, an empty text has none.

    ``tokenizer_json`` is the content of a byte-level BPE vocabulary file. Texts
    are encoded whole. Special tokens written out in a text get their own ids.
    """

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(tokenizer_json)
        for column in columns:
            found: list[bytes] = []
            for run in slices((value.as_py() or "" for value in column), 1_000_000):
                found += coder.encode(run)
            yield int_lists(found, column)
        coder.memory.forget()

    return encode(text)


def encode_and_decode(text: Column | str, tokenizer_json: str) -> Column:
    """A struct of each text's token ``ids`` and of the text ``decoded`` from them; NULL stays NULL in both.

    Equals ``encode_text`` and then ``decode_ids``, in one pass with one copy of the vocabulary.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(tokenizer_json)
        for column in columns:
            at = 0
            # Results leave in parts, so a worker never holds those of a whole batch.
            for some in slices((value.as_py() or "" for value in column), 1_000_000):
                found = coder.encode(some)
                given = column.slice(at, len(found))
                at += len(found)
                decoded = [
                    coder.decode(np.frombuffer(ids, dtype="<i4").tolist()) if value.is_valid else None
                    for ids, value in zip(found, given)
                ]
                yield pa.StructArray.from_arrays([int_lists(found, given), pa.array(decoded, pa.string())], ["ids", "decoded"])
        coder.memory.forget()

    return run(text)


def decode_ids(ids: Column | str, tokenizer_json: str) -> Column:
    """The text that token ids stand for; NULL stays NULL. Special tokens are written out."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        coder = codec(tokenizer_json)
        return pa.array(
            [None if value is None else coder.decode(value.values.to_numpy(zero_copy_only=False).tolist())
             for value in (v if v.is_valid else None for v in column)],
            type=pa.string(),
        )

    return decode(ids)


def int_lists(found: list[bytes], like: pa.Array) -> pa.Array:
    """An Arrow list array of packed 32-bit integers, NULL where ``like`` is."""
    ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
    missing = pa.array(np.append(like.is_null().to_numpy(zero_copy_only=False), False))
    return pa.ListArray.from_arrays(pa.array(ends, mask=missing.to_numpy(zero_copy_only=False)), values)
