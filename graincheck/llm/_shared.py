"""Helpers that several corpus operators use."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincheck.sources.store import shared_root

#: A space that is followed by white space or ends the text.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: The place before a space that a word follows.
_WORD_START = re.compile(r"(?= \S)")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the stored rows, so losing an executor never repeats or
    changes what came before. Spark removes the files once the frame is gone.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def whole_text(name: str) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def slices(texts: Iterable[str], most: int) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``most`` characters; a longer text stays whole."""
    run: list[str] = []
    held = 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run


def word_chunks(text: str) -> list[str]:
    """The text cut before every space that a word follows.

    No token of a byte-level tokenizer reaches across such a place, so the
    chunks can be encoded apart, and equal chunks need encoding only once.
    """
    if "\0" in text or _LOOSE_SPACE.search(text):
        return _WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


class WordMemory:
    """Encodes texts word by word and remembers the words, since most of them come again.

    ``forget`` at a task's end: idle workers live on and would hold the memory.

    A comma or full stop right after a letter is encoded apart: byte-level tokenizers never
    join the two, and without it far fewer words are new.
    """

    #: Words are forgotten beyond this number, which bounds a worker's memory.
    MOST = 500_000

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.stops = dict(zip(".,", encode([".", ","])))
        self.words: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """Encoded texts from the chunks they consist of."""
        chunks = list(set(chain.from_iterable(texts)))
        stopped = [chunk[-1:] in self.stops and chunk[-2:-1].isalpha() for chunk in chunks]
        words = [chunk[:-1] if stop else chunk for chunk, stop in zip(chunks, stopped)]
        if len(self.words) > self.MOST:
            self.words.clear()
        new = list(set(words) - self.words.keys())
        self.words.update(zip(new, self.encode(new)))
        found = {
            chunk: self.words[word] + self.stops[chunk[-1]] if stop else self.words[word]
            for chunk, word, stop in zip(chunks, words, stopped)
        }.__getitem__
        return [b"".join(map(found, text)) for text in texts]

    def forget(self) -> None:
        self.words.clear()
