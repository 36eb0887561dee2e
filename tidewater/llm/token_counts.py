"""Count a text's byte-pair tokens without producing them.

A word starts as one symbol per byte.  A heap holds its adjacent pairs by merge rank and a linked
list its remaining symbols; the lowest rank is merged first, the leftmost of equals.  The count is
the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import Remembered, per_text
from tidewater.sources.tables import read_table

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What Unicode calls white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words never cross from a visible character to white space, so these pieces are counted apart.
PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def byte_letters() -> list[str]:
    """The letter that a byte-level vocabulary file writes for each byte.

    Printable Latin-1 characters stand for themselves, the others are numbered from U+0100.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary file's own tokenizer does, without added special tokens.

    The strings of special tokens inside a text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        letters = {letter: b for b, letter in enumerate(byte_letters())}
        numbers = dict(letters)  # of symbols; bytes stand for themselves
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stated["model"]["merges"]]
        self.made = [numbers.setdefault(left + right, len(numbers)) for left, right in pairs]
        self.base = len(numbers)
        self.ranks = {numbers[left] * self.base + numbers[right]: rank
                      for rank, (left, right) in enumerate(pairs)}
        self.words = regex.compile(WORDS).findall
        special = [t["content"] for t in stated.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known = Remembered(self._piece)

    def count(self, text: str) -> int:
        if self.special is None:
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        return sum(map(self.known.__getitem__, PIECES.findall(text)))

    def _piece(self, piece: str) -> int:
        words = self.words(piece)
        if len(words) == 1:
            return self.merged(piece.encode())
        return sum(map(self.known.__getitem__, words))

    def merged(self, word: bytes) -> int:
        """Symbols left of one word after all merges."""
        base, rank_of, symbols, size = self.base, self.ranks.get, list(word), len(word)
        heap = [rank * size + i for i in range(size - 1)
                if (rank := rank_of(symbols[i] * base + symbols[i + 1])) is not None]
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        merges = 0
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = after[left]
            if right >= size or rank_of(symbols[left] * base + symbols[right]) != rank:
                continue  # one of the two was merged meanwhile
            symbols[left] = symbol = self.made[rank]
            symbols[right] = -1
            after[left] = following = after[right]
            merges += 1
            if following < size:
                before[following] = left
                if (rank := rank_of(symbol * base + symbols[following])) is not None:
                    heappush(heap, rank * size + left)
            if (previous := before[left]) >= 0:
                if (rank := rank_of(symbols[previous] * base + symbol)) is not None:
                    heappush(heap, rank * size + previous)
        return size - merges


@lru_cache(2)
def counter_for(path: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, with the words it has met."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, context: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``context`` tokens.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can read.  A null
    text counts as empty and has no bytes and no tokens; repeated rows are counted each.
    """
    def make():
        counter = counter_for(vocabulary)
        return lambda texts: {"n_bytes": [len(t.encode()) for t in texts],
                              "n_tokens": [counter.count(t) for t in texts]}

    counted = per_text(docs, make, "n_bytes long, n_tokens long", id_column, text_column)
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of the documents, to budget training runs and find texts over the context."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables, "documents"), vocabulary)
