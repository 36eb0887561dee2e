"""Token counts, piece ids and languages against the libraries, an exact round trip and held-out rows."""

import os
import random
from itertools import product

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import languages, pieces, token_counts

ODD_TEXTS = ["", " ", "a  b", "a \n b\t\tc  ", "x\x1cy! \x1c!", "don't we'll", "é" * 50, "a" * 30000,
             "<|endoftext|>a<|endoftext|><|endoftext|>", "日本語 テキスト　です", "1234 56 ٣٤", "🎉🎉 ok",
             "\x00\x01", " a\u0085b", "\n\n x"]


def random_texts(n=3000):
    draw = random.Random(7)
    letters = "abth' \n\t1é.,! 　\x1c\x85日"
    return ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(n)]


def rows(spark, texts):
    """Documents with columns that clash with the operators' own."""
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, id string")


def test_counts_equal_the_library(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    counter, library = token_counts.TokenCounter(path), Tokenizer.from_file(path)
    for text in ODD_TEXTS + random_texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_counts_of_null_repeated_and_no_rows(spark, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    found = token_counts.count_tokens(rows(spark, [None, "the cat", "the cat", ""]), path, context=1)
    assert sorted(map(tuple, found.collect())) == [
        (0, 0, 0, False), (1, 7, 2, True), (2, 7, 2, True), (3, 0, 0, False)]
    assert token_counts.count_tokens(rows(spark, []), path).count() == 0


def test_pieces_equal_the_library_and_come_back(vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    coder, library = pieces.PieceCoder.from_file(path), sentencepiece.SentencePieceProcessor(path)
    for text in ODD_TEXTS + random_texts():
        ids = coder.encode(text)
        assert ids == library.encode(text), text
        assert coder.decode(ids) == text


def test_unigram_way_has_the_best_score():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "c": -4.0, "ab": -3.1, "abc": -7.0, "▁a": -2.2,
              "bc": -3.4, "ca": -3.3, "▁ab": -5.0}
    table = {piece: (i, score) for i, (piece, score) in enumerate(scores.items())}
    coder = pieces.PieceCoder(table, [100 + b for b in range(256)], merges=False)
    names = dict(enumerate(scores))

    def best(text):
        if not text:
            return 0.0
        return max(scores[p] + best(text[len(p):]) for p in scores if text.startswith(p))

    for length in range(1, 6):
        for letters in product("abc", repeat=length):
            ids = coder.encode("".join(letters))
            assert sum(scores[names[i]] for i in ids) == pytest.approx(best("▁" + "".join(letters)))
    assert coder.decode(coder.encode("aé")) == "aé"


def test_pieces_of_frames(spark, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    texts = [None, "", "the cat", "the cat", "é 日"]
    encoded = pieces.encode_texts(rows(spark, texts), path)
    assert encoded.where("restored and size(ids) = n_pieces").count() == 5
    back = pieces.decode_texts(encoded, path)
    assert sorted(map(tuple, back.collect())) == [(i, t or "") for i, t in enumerate(texts)]
    assert pieces.encode_texts(rows(spark, []), path).count() == 0


def test_languages_of_rows_never_learned_from(spark, root):
    found = languages.document_languages(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    judged = found.join(docs, "doc_id").where("held_out and lang_pred <> 'und'")
    right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_languages_without_letters_or_labels(spark):
    # invented labelled rows
    labelled = spark.createDataFrame(
        [(1, "the house and the tree", "en"), (2, "das Haus und der Baum", "de"), (3, "x", None),
         (4, None, "fr")], "doc_id long, text string, lang string")
    langs, table = languages.learn_languages(labelled)
    assert langs == ["de", "en"]
    texts = [None, "", " 12 !", "the tree", "der Baum", "the tree" * 50000]
    found = languages.identify_languages(rows(spark, texts), langs, table).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en", "de", "en"]
    assert [r["score"] for r in found[:3]] == [0, 0, 0]
    langs, table = languages.learn_languages(labelled.limit(0))
    found = languages.identify_languages(rows(spark, ["the tree"]), langs, table)
    assert found.first()["lang_pred"] == "und"
