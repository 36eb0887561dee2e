import math
import re

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tidewater.functions.text import (ENGLISH_STOP_WORDS, porter_stem, remove_stopwords,
                                      score_sentiment, stem_tokens, terms, tokenize)
from tidewater.plans import reviews as R

EXAMPLE = "This isn't a real text, this is an example text...Notice this contains punctuation!!"


def test_stop_word_list():
    assert len(ENGLISH_STOP_WORDS) == 179 and len(set(ENGLISH_STOP_WORDS)) == 179


def test_text_goldens(spark):
    df = spark.createDataFrame([(EXAMPLE,), ("",), (None,), ("the a an",)], "text string")
    out = df.select(tokenize(F.col("text")).alias("t")).withColumn("s", remove_stopwords(F.col("t"))) \
        .withColumn("p", stem_tokens(F.col("s"))).collect()
    assert out[0].t == ("This isn't a real text this is an example text Notice this contains punctuation").split()
    assert out[0].s == "real text example text notice contains punctuation".split()
    assert out[0].p == "real text exampl text notic contain punctuat".split()
    assert out[1].t == [] and out[2].t == [] and out[3].s == []


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"), ("feed", "feed"), ("agreed", "agre"),
    ("plastered", "plaster"), ("motoring", "motor"), ("sing", "sing"), ("conflated", "conflat"),
    ("hopping", "hop"), ("falling", "fall"), ("filing", "file"), ("happy", "happi"), ("sky", "sky"),
    ("relational", "relat"), ("conditional", "condit"), ("rational", "ration"), ("valenci", "valenc"),
    ("digitizer", "digit"), ("conformabli", "conform"), ("radicalli", "radic"), ("differentli", "differ"),
    ("vileli", "vile"), ("analogousli", "analog"), ("vietnamization", "vietnam"), ("predication", "predic"),
    ("operator", "oper"), ("feudalism", "feudal"), ("decisiveness", "decis"), ("hopefulness", "hope"),
    ("callousness", "callous"), ("formaliti", "formal"), ("sensitiviti", "sensit"), ("sensibiliti", "sensibl"),
    ("triplicate", "triplic"), ("formative", "form"), ("formalize", "formal"), ("electriciti", "electr"),
    ("electrical", "electr"), ("hopeful", "hope"), ("goodness", "good"), ("revival", "reviv"),
    ("allowance", "allow"), ("inference", "infer"), ("airliner", "airlin"), ("gyroscopic", "gyroscop"),
    ("adjustable", "adjust"), ("defensible", "defens"), ("irritant", "irrit"), ("replacement", "replac"),
    ("adjustment", "adjust"), ("dependent", "depend"), ("adoption", "adopt"), ("homologou", "homolog"),
    ("communism", "commun"), ("activate", "activ"), ("angulariti", "angular"), ("homologous", "homolog"),
    ("effective", "effect"), ("bowdlerize", "bowdler"), ("probate", "probat"), ("rate", "rate"),
    ("cease", "ceas"), ("controll", "control"), ("roll", "roll"), ("us", "u"), ("go", "go"), ("x", "x")])
def test_porter_paper_examples(word, stem):
    assert porter_stem(word) == stem


def test_sentiment_goldens(spark):
    df = spark.createDataFrame([("This move is great!",), ("This move is not great.",), ("",)], "t string")
    a, b, c = score_sentiment(df, "t", {"great": 3.1}).collect()
    assert (a.neg, a.neu, a.pos, a.compound) == (0.0, 0.406, 0.594, 0.6588)
    assert (b.neg, b.neu, b.pos, b.compound) == (0.452, 0.548, 0.0, -0.5096)
    assert c.compound == 0.0


def test_sentiment_rules(spark):
    df = spark.createDataFrame([("good",), ("very good",), ("GOOD food",), ("good but bad",)], "t string")
    c = [r.compound for r in score_sentiment(df, "t").collect()]
    assert c[1] > c[0] > 0 and c[2] > c[0]
    assert c[3] < 0


def test_review_queries(spark, root):
    con = duck(root)
    assert_same(R.review_rating_summary(spark, root), con, R.REVIEW_RATING_SUMMARY_SQL)
    assert_same(R.not_recommended_rate(spark, root), con, R.NOT_RECOMMENDED_RATE_SQL)
    rates = R.negative_review_rate(spark, root).collect()
    assert sum(r.n_reviews for r in rates) == con.execute("SELECT count(*) FROM reviews").fetchone()[0]
    split = R.split_reviews_by_sentiment(spark, root).collect()
    assert all((r.sentiment == "positive") == (r.compound > 0) for r in split)


def test_terms_expression(spark):
    df = spark.createDataFrame([(["isn't", "a", "bb", "c_d"],)], "t array<string>")
    assert df.select(terms(F.col("t")).alias("x")).first().x == ["isn", "bb", "c_d"]


def test_aspects_by_hand(spark, root):
    con = duck(root)
    lexicon = dict(con.execute("SELECT lower(word), avg(valence) FROM sentiment_lexicon GROUP BY 1 HAVING avg(valence) IS NOT NULL").fetchall())
    want = {}
    for i, body, *ratings in con.execute("SELECT review_id, review_body, seat_comfort, cabin_staff_service, food_beverages, "
                                         "wifi_connectivity FROM reviews").fetchall():
        words = [w.lower() for w in re.findall("[a-zA-Z0-9']+", body or "")]
        values = {p: lexicon[w] * (-0.74 if {"not", "no", "never"} & set(words[max(0, p - 3):p]) else 1)
                  for p, w in enumerate(words) if w in lexicon}
        for aspect, rating in zip(["seat", "staff", "food", "wifi"], ratings):
            spots = [p for p, w in enumerate(words) if w == aspect or (aspect, w) == ("seat", "seats")]
            near = [v for p, v in values.items() if any(abs(p - s) <= 5 for s in spots)]
            if spots:
                want[i, aspect] = (len(spots), len(near), sum(near) / len(near) if near else None, rating)
    got = {(r.review_id, r.aspect): tuple(r)[2:] for r in R.review_aspect_sentiment(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row == pytest.approx(want[key])


def test_sentiment_with_a_lexicon_table(spark):
    # made-up reviews and ratings; "Good" is entered twice
    df = spark.createDataFrame([(1, "This is good food"), (2, "plain"), (3, None)], "review_id int, review_body string")
    lexicon = spark.createDataFrame([("Good", 1.0), ("good", 2.8), ("bad", None)], "word string, valence double")
    rows = score_sentiment(R.with_valences(df, lexicon), "review_body", F.col("valences")).orderBy("review_id").collect()
    by_map = score_sentiment(df, "review_body", {"good": 1.9}).orderBy("review_id").collect()
    assert [r.compound for r in rows] == [r.compound for r in by_map] and rows[0].compound > 0


def test_complaint_terms_by_hand(spark):
    # made-up reviews
    rows = [(1, "no", "Delayed, delayed flight"), (2, "no", "delayed bags"), (3, "yes", "Lovely flight"), (4, "yes", ""),
            (5, "maybe", "delayed"), (6, None, "delayed")]
    reviews = spark.createDataFrame(rows, "review_id long, recommended string, review_body string")
    found = {r.term: (r.n_yes, r.n_no, r.log_ratio) for r in R.complaint_terms(reviews).collect()}
    assert found["delai"] == (0, 2, pytest.approx(math.log(3 / 4) - math.log(1 / 4)))
    assert found["flight"] == (1, 1, pytest.approx(0)) and found["love"][:2] == (1, 0)
