"""Airline passenger reviews: sentiment scores and rating summaries.

The lexicon is a table: its valences are joined to the words that reviews use.
The rules then run per review as array arithmetic inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import score_sentiment, tokenize
from tidewater.operators.stats import describe
from tidewater.plans.messages import preprocess
from tidewater.sources.tables import read_table

RATING_COLUMNS = ["overall_rating", "seat_comfort", "cabin_staff_service", "ground_service", "value_for_money",
                  "food_beverages", "inflight_entertainment", "wifi_connectivity"]


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def word_valences(lexicon: DataFrame) -> DataFrame:
    """One valence for each lower-case ``word``: the mean of its rated entries."""
    return (lexicon.filter(F.col("word").isNotNull()).groupBy(F.lower("word").alias("word"))
            .agg(F.avg("valence").alias("valence")).filter(F.col("valence").isNotNull()))


def with_valences(df: DataFrame, lexicon: DataFrame, text: str = "review_body") -> DataFrame:
    """Add the map ``valences``: each review's own words that the lexicon rates."""
    words = df.select("review_id", F.explode(F.transform(tokenize(F.col(text)), F.lower)).alias("word")).distinct()
    rated = words.join(word_valences(lexicon), "word").groupBy("review_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "valence"))).alias("valences"))
    return df.join(rated, "review_id", "left")


def scored_reviews(spark: SparkSession, root: str) -> DataFrame:
    rated = with_valences(reviews(spark, root), read_table(spark, root, "sentiment_lexicon"))
    return score_sentiment(rated, "review_body", F.col("valences")).drop("valences")


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return scored_reviews(spark, root).select("review_id", "neg", "neu", "pos", "compound")


# Aspects, other words for them, and the rating that belongs to each.
ASPECTS = {"seat": (["seat", "seats"], "seat_comfort"), "staff": (["staff"], "cabin_staff_service"),
           "food": (["food"], "food_beverages"), "wifi": (["wifi"], "wifi_connectivity")}
ASPECT_REACH = 5


def aspect_sentiment(rated: DataFrame, text: str = "review_body") -> DataFrame:
    """Mean valence of the words around each aspect that a review mentions.

    A word counts once however many mentions are near; a negation among the
    three words before it turns its valence round.
    """
    words = rated.withColumn("words", F.transform(tokenize(F.col(text)), F.lower))

    def valence(word, i):
        before = F.slice("words", F.greatest(i - 3, F.lit(0)) + 1, F.least(i, F.lit(3)))
        turned = F.exists(before, lambda w: w.isin("not", "no", "never"))
        return F.try_element_at("valences", word) * F.when(turned, F.lit(-0.74)).otherwise(F.lit(1.0))

    values = words.withColumn("scored", F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("i"), valence(w, i).alias("v"))), lambda x: x["v"].isNotNull()))

    def spots(names: list[str]):
        return F.filter(F.transform("words", lambda w, i: F.when(w.isin(names), i)), lambda i: i.isNotNull())

    aspects = F.explode(F.array(*[F.struct(
        F.lit(name).alias("aspect"), F.col(rating).cast("double").alias("rating"), spots(names).alias("spots"))
        for name, (names, rating) in ASPECTS.items()])).alias("a")
    near = F.filter("scored", lambda x: F.exists("spots", lambda s: F.abs(s - x["i"]) <= ASPECT_REACH))
    total = F.aggregate("near", F.lit(0.0), lambda a, x: a + x["v"])
    return (values.select("review_id", "scored", aspects).select("review_id", "scored", "a.*")
            .filter(F.size("spots") > 0).withColumn("near", near)
            .select("review_id", "aspect", F.size("spots").cast("bigint").alias("n_mentions"),
                    F.size("near").cast("bigint").alias("n_scored"),
                    F.when(F.size("near") > 0, total / F.size("near")).alias("sentiment"), "rating"))


def review_aspect_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """What reviews say about seats, staff, food and wifi, beside their ratings."""
    return aspect_sentiment(with_valences(reviews(spark, root), read_table(spark, root, "sentiment_lexicon")))


def negative_review_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: reviews, reviews with compound at most zero, and their percent."""
    scored = scored_reviews(spark, root)
    g = scored.groupBy("reviewer_name").agg(F.count(F.lit(1)).alias("n_reviews"),
                                            F.count_if(F.col("compound") <= 0).alias("n_negative"))
    return g.withColumn("percent", F.round(F.col("n_negative") / F.col("n_reviews") * 100, 2)).orderBy(
        F.col("percent").desc(), F.col("reviewer_name"))


def split_reviews_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with a non-empty header, marked positive (compound > 0) or negative."""
    scored = scored_reviews(spark, root).filter(
        F.col("review_header").isNotNull() & (F.trim(F.col("review_header")) != ""))
    return scored.select("review_id", "review_header", "compound",
                         F.when(F.col("compound") > 0, F.lit("positive")).otherwise(F.lit("negative"))
                         .alias("sentiment"))


def review_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return describe(reviews(spark, root), RATING_COLUMNS).select(
        "column_name", "n", "mean", "std", "min", "q1", "median", "q3", "max")


def not_recommended_rate(spark: SparkSession, root: str) -> DataFrame:
    g = reviews(spark, root).groupBy("type_of_traveller").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("recommended") == "no").alias("n_not"))
    return g.withColumn("percent", F.round(F.col("n_not") / F.col("n_reviews") * 100, 2)).orderBy(
        F.col("percent").desc(), F.col("type_of_traveller").asc_nulls_last())


# --- SQL that states each result (DuckDB dialect) ---

REVIEW_RATING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"max({c}) AS max FROM reviews" for c in RATING_COLUMNS)

NOT_RECOMMENDED_RATE_SQL = """
SELECT type_of_traveller, count(*) AS n_reviews, count(*) FILTER (WHERE recommended = 'no') AS n_not,
       round(count(*) FILTER (WHERE recommended = 'no') / count(*) * 100, 2) AS percent
FROM reviews GROUP BY type_of_traveller
"""


def complaint_terms(rated: DataFrame) -> DataFrame:
    """How much likelier each term is in reviews that advise against the airline than in the others.

    Two reviews more of each kind, one with the term, keep rare terms near zero.
    """
    rated = rated.filter(F.col("recommended").isin("yes", "no"))
    totals = {r.recommended: r["count"] for r in rated.groupBy("recommended").count().collect()}
    held = preprocess(rated, "review_body").select("recommended", F.explode(F.array_distinct("tokens")).alias("term"))
    counts = held.groupBy("term").agg(F.count_if(F.col("recommended") == "yes").alias("n_yes"),
                                      F.count_if(F.col("recommended") == "no").alias("n_no"))

    def log_share(kind: str) -> Column:
        return F.log((F.col(f"n_{kind}") + 1) / F.lit(totals.get(kind, 0) + 2))

    return counts.withColumn("log_ratio", log_share("no") - log_share("yes"))


def review_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """The words of passengers who advise against the airline, and of those who recommend it."""
    return complaint_terms(reviews(spark, root))
