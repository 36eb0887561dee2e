"""Encode texts as SentencePiece ids and decode them again.

An Aho-Corasick automaton over the pieces names, at every position of a word, all pieces that end
there.  One pass from left to right keeps the best way to reach each position, so a word costs its
length times the few pieces that match.

Two kinds of model are served.  In a unigram model the best way has the highest sum of scores.  In
a byte-pair model it is the one that merging by rank would leave: exactly one piece at each
position forms, with the last piece before it, a pair that merging keeps apart.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import Recent, per_text
from tidewater.sources.tables import read_table

SPACE = "▁"
#: Score of a character that no piece covers, below any piece's.
UNCOVERED = -1e6


class PieceCoder:
    """Pieces with scores; ``byte_ids`` are the ids of the 256 single-byte pieces."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool):
        self.pieces, self.byte_ids, self.merges = pieces, byte_ids, merges
        self.ranks = {piece: -score for piece, (_, score) in pieces.items()}
        #: The two parts that merging joins last in each piece; pieces that merging can't make have none.
        self.parts = {piece: parts for piece in pieces if len(parts := self.merged(piece)) == 2} if merges else {}
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in pieces.items():
            if not merges or len(piece) == 1 or piece in self.parts:
                self.automaton.add_word(piece, (len(piece), piece, number, score))
        self.automaton.make_automaton()
        self.raw = {number: piece.encode() for piece, (number, _) in pieces.items()}
        self.raw |= {number: bytes([b]) for b, number in enumerate(byte_ids)}
        # Words can be encoded apart as long as no piece goes on after its first word.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"[\s\S]+").findall
        self.known = Recent(self._merged_word if merges else self._scored_word, 150_000)
        #: Whether two pieces, by their numbers, stay apart when merged; met again far more often than found out.
        self.borders: dict[int, bool] = {}

    @classmethod
    def from_file(cls, path: str, merges: bool = True) -> PieceCoder:
        """The pieces of a SentencePiece model file; ``merges`` says that it is a byte-pair one."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        plain = {model.id_to_piece(i): (i, model.get_score(i)) for i in numbers
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        return cls(plain, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], merges)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; a space is put before it, as the models expect."""
        return self.numbers(text).tolist()

    def numbers(self, text: str) -> np.ndarray:
        words = self.words(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids.  Only U+2581 itself comes back as a space."""
        joined = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", errors="replace")
        return joined.replace(SPACE, " ")[1:]

    def _scored_word(self, word: str) -> bytes:
        """The ids with the highest sum of scores."""
        size = len(word)
        score = [0.0] + [float("-inf")] * size
        back: list[tuple | None] = [None] * (size + 1)
        done = 0
        for last, match in chain(self.automaton.iter(word), [(size, None)]):
            while done < last:  # all pieces that end before this one are known
                done += 1
                if back[done] is None:
                    score[done] = score[done - 1] + UNCOVERED
            if match and score[last + 1 - match[0]] + match[3] > score[last + 1]:
                score[last + 1], back[last + 1] = score[last + 1 - match[0]] + match[3], match
        return self._ids(word, back)

    def _merged_word(self, word: str) -> bytes:
        """The ids that merging by rank leaves."""
        back: list[tuple | None] = [None] * (len(word) + 1)
        borders = self.borders
        if len(borders) > 200_000:
            borders.clear()
        for last, match in self.automaton.iter(word):
            end = last + 1
            if back[end] is None:
                before = back[end - match[0]]
                if before:
                    border = before[2] << 32 | match[2]
                    apart = borders.get(border)
                    if apart is None:
                        apart = borders[border] = self.kept_apart(before[1], match[1])
                    if not apart:
                        continue
                back[end] = match
        return self._ids(word, back)

    def _ids(self, word: str, back: list[tuple | None]) -> bytes:
        """Follow the last piece of every position from the end; a character without one gives its bytes."""
        ids, end = array("i"), len(word)
        while end:
            match = back[end]
            if match:
                ids.append(match[2])
                end -= match[0]
            else:
                end -= 1
                ids.extend(self.byte_ids[b] for b in reversed(word[end].encode()))
        ids.reverse()
        return ids.tobytes()

    def merged(self, piece: str) -> list[str]:
        """What merging a piece's own characters arrives at before the whole piece."""
        symbols = list(piece)
        while len(symbols) > 2:
            found = [(self.ranks[pair], i) for i in range(len(symbols) - 1)
                     if (pair := symbols[i] + symbols[i + 1]) in self.ranks]
            if not found:
                break
            _, i = min(found)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def kept_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces never joins any across their border.

        Merges are undone, the latest first, so that every two symbols that once stood at the border
        are met.  They would have been joined if their rank came before the merges that took them.
        """
        ranks, parts = self.ranks, self.parts
        left_taken = right_taken = float("inf")
        while True:
            rank = ranks.get(left + right)
            if rank is not None and rank < left_taken and rank <= right_taken:
                return False
            if left in parts and (right not in parts or ranks[left] > ranks[right]):
                left_taken, left = ranks[left], parts[left][1]
            elif right in parts:
                right_taken, right = ranks[right], parts[right][0]
            else:
                return True


@lru_cache(2)
def coder_for(path: str, merges: bool = True) -> PieceCoder:
    """One coder for all tasks of a Python worker, with the words it has met."""
    return PieceCoder.from_file(path, merges)


def encode_texts(docs: DataFrame, model: str, merges: bool = True,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The piece ids of every whole text, their number, and whether decoding gives the text back.

    ``model`` is the path of a SentencePiece file that every executor can read.  A null text
    counts as empty and has no ids.  Texts that hold U+2581 do not come back exactly.
    """
    def make():
        coder = coder_for(model, merges)

        def code(texts):
            ids = [coder.numbers(t) for t in texts]
            return {"ids": ids, "n_pieces": [len(x) for x in ids],
                    "restored": [coder.decode(x.tolist()) == t for x, t in zip(ids, texts, strict=True)]}

        return code

    return per_text(docs, make, "ids array<int>, n_pieces long, restored boolean",
                    id_column, text_column)


def decode_texts(encoded: DataFrame, model: str, id_column: str = "doc_id",
                 ids_column: str = "ids") -> DataFrame:
    """The text of each row's ids; null ids count as empty."""
    from tidewater.session import ship_package

    ship_package(encoded.sparkSession)

    @F.pandas_udf("string")
    def text_of(ids):
        coder = coder_for(model)
        return ids.map(lambda x: "" if x is None else coder.decode(x.tolist()))

    return encoded.select(id_column, text_of(ids_column).alias("text"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, ready to be packed into training sequences."""
    return encode_texts(read_table(spark, tables, "documents"), default_model())
