"""SentencePiece encoding and decoding with a table of prefixes.

In a merge-type (BPE) vocabulary every prefix of a text has exactly one encoding, so one
token ends it. An automaton finds all tokens that end at a place; the one that may follow
the last token of the prefix before it is that token. Two tokens may stand side by side
if merging their joined text gives the same two again. The table is filled from left
to right, and the ids are read off from the end backwards.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for a space in normalised texts and in the vocabulary.
SPACE = "▁"
#: White space and the word after it; no token of a usual vocabulary reaches over its end.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Parts of a word that usual vocabularies never join.
_PART = regex.compile(rf"{SPACE}*(?:\p{{L}}+|\p{{Nd}}|[^\p{{L}}\p{{Nd}}{SPACE}]+)|{SPACE}+")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """A replacement character for every byte that is no UTF-8."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


class PieceCodec:
    """Encodes and decodes texts with a merge-type SentencePiece model."""

    #: Words, and pairs of tokens, are forgotten beyond these numbers, which bounds a worker's memory.
    MOST_WORDS, MOST_PAIRS = 300_000, 1_000_000

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = library.normalize
        self.begin, self.end, unknown = library.bos_id(), library.eos_id(), library.unk_id()
        names = [library.id_to_piece(i) for i in range(library.vocab_size())]
        bytes_at = {int(names[i][3:-1], 16): i for i in range(len(names)) if library.is_byte(i)}
        normal = [
            i for i in range(len(names))
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
        ]
        self.scores = {names[i]: library.get_score(i) for i in normal}
        self.ids = {names[i]: np.int32(i).tobytes() for i in normal}
        #: What each id stands for in a decoded text.
        self.plain = [b""] * len(names)
        for i in normal:
            self.plain[i] = names[i].replace(SPACE, " ").encode()
        for byte, i in bytes_at.items():
            self.plain[i] = bytes([byte])
        self.plain[unknown] = " ⁇ ".encode()
        self.control = np.array([library.is_control(i) for i in range(len(names))])
        self.opens_with_space = {i for i in normal if names[i].startswith(SPACE)}
        self.byte_ids = [np.int32(bytes_at.get(b, unknown)).tobytes() for b in range(256)] if bytes_at else None
        self.unknown = np.int32(unknown).tobytes()

        self._learn_merges()
        self.automaton = ahocorasick.Automaton()
        self.tokens = ["", *self.made]
        for n, token in enumerate(self.tokens[1:], 1):
            self.automaton.add_word(token, (len(token), n))
        self.automaton.make_automaton()
        self.by_words = all(_WORD.fullmatch(SPACE + name.removeprefix(SPACE)) for name in self.scores)
        self.by_parts = all(_PART.fullmatch(name) for name in self.scores)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merge(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Tokens of a short text by the merges themselves, best score and then leftmost first; the last merge."""
        symbols, score, last = list(text), self.scores.get, ("", "")
        while len(symbols) > 1:
            found = [score(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(found)
            if best == -np.inf:
                break
            at = found.index(best)
            last = (symbols[at], symbols[at + 1])
            symbols[at : at + 2] = ["".join(last)]
        return symbols, last

    def _learn_merges(self) -> None:
        """For every token that merges can make: the score, left and right part of its last merge."""
        self.made = {c: (np.inf, "", "") for c in set(chain.from_iterable(self.scores))}
        #: Tokens whose parts do not all score better than the token; their merges may come in any order.
        self.unordered = set()
        for token in sorted(self.scores, key=len):
            symbols, (left, right) = self.merge(token)
            if len(token) > 1 and symbols == [token]:
                score = self.scores[token]
                self.made[token] = (score, left, right)
                if min(self.made[left][0], self.made[right][0]) <= score or {left, right} & self.unordered:
                    self.unordered.add(token)

    def _compatible(self, before: str, token: str) -> bool:
        """Whether the joined text of two tokens merges into the same two.

        Takes back their merges, the latest first: no merge across the border may have been
        due before the merge that was made instead.
        """
        if before in self.unordered or token in self.unordered:
            return self.merge(before + token)[0] == [before, token]
        scores, made, due = self.scores, self.made, -np.inf
        left_first = True  # of equal scores the leftmost merge comes first
        while True:
            across = scores.get(before + token)
            if across is not None and (across > due or across == due and left_first):
                return False
            a, b = made[before], made[token]
            if a[0] < b[0]:
                before, due, left_first = a[2], a[0], False
            elif b[0] < np.inf:
                token, due, left_first = b[1], b[0], True
            else:
                return True

    def encode_part(self, text: str) -> bytes:
        """Packed ids of a text, from the table of each prefix's last token."""
        last, pairs = [0] * (len(text) + 1), self.pairs
        for end, (length, token) in self.automaton.iter(text):
            end += 1
            if last[end]:
                continue
            before = last[end - length]
            if before:
                pair = before << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._compatible(self.tokens[before], self.tokens[token])
                if not fits:
                    continue
            # With nothing before it, the text begins here, or after a character without a token.
            last[end] = token
        ids, at = [], len(text)
        while at:
            token = self.tokens[last[at]] or text[at - 1]
            at -= len(token)
            ids.append(self.ids.get(token) or self._spelled(token))
        ids.reverse()
        return b"".join(ids)

    def _spelled(self, character: str) -> bytes:
        if self.byte_ids is None:
            return self.unknown
        return b"".join(self.byte_ids[b] for b in character.encode())

    def _cut(self, word: str) -> list[str]:
        """Parts of a word that no token joins; most are letters with one other character at the end."""
        if not self.by_parts or word[1:].isalpha():
            return [word]
        if word[1:-1].isalpha() and not word[-1].isnumeric():
            return [word[:-1], word[-1]]
        return _PART.findall(word)

    def _encode_word(self, word: str) -> bytes:
        found = []
        for part in self._cut(word):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self.encode_part(part)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers, begin and end ids included."""
        text = self.normalize(text)
        words = _WORD.findall(text) if self.by_words and text.startswith(SPACE) else [text]
        known = self.words
        for word in words:
            if word not in known:
                known[word] = self._encode_word(word)
        body = b"".join(map(known.__getitem__, words))
        if len(self.words) > self.MOST_WORDS:
            self.forget()
        return np.int32(self.begin).tobytes() + body + np.int32(self.end).tobytes()

    def decode(self, tokens: bytes) -> str:
        """The text of packed ids. Control ids give nothing, bytes that are no UTF-8 a replacement character."""
        ids = np.frombuffer(tokens, dtype="<i4")
        cuts = np.flatnonzero(self.control[ids]).tolist()
        runs = [ids[a:b].tolist() for a, b in zip([0, *(cut + 1 for cut in cuts)], [*cuts, len(ids)]) if a < b]
        text = "".join(b"".join(map(self.plain.__getitem__, run)).decode("utf-8", errors="each_byte") for run in runs)
        return text[1:] if runs and runs[0][0] in self.opens_with_space else text

    def forget(self) -> None:
        """Drop remembered words, and the pairs if they are many."""
        self.words.clear()
        self.parts.clear()
        if len(self.pairs) > self.MOST_PAIRS:
            self.pairs.clear()


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker and model."""
    return PieceCodec(model)


def encode_and_decode(text: Column | str, model: bytes) -> Column:
    """A struct of each text's ``tokens`` and of the text ``decoded`` from them.

    ``tokens`` holds the ids, begin and end included, as little-endian unsigned 32-bit integers.
    ``model`` is the content of a merge-type SentencePiece model file. NULL stays NULL in both; an
    empty text has the begin and end ids only. Texts of any length are encoded whole.
    """

    @F.arrow_udf("struct<tokens: binary, decoded: string>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(model)
        for column in columns:
            tokens = [None if text is None else coder.encode(text) for text in (value.as_py() for value in column)]
            decoded = [None if ids is None else coder.decode(ids) for ids in tokens]
            yield pa.StructArray.from_arrays(
                [pa.array(tokens, pa.binary()), pa.array(decoded, pa.string())], ["tokens", "decoded"]
            )
        coder.forget()

    return run(text)
