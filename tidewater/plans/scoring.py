"""Evaluation reports over a rule-scored table built from orders.

The scored table has a binary label (order status F), a score in [0, 1) from
the order price and a thresholded prediction.  Because the score is a fixed
rule, every metric can be checked exactly against SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import evaluate as E
from tidewater.sources.tables import read_table


def scored_orders(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders").filter(
        F.col("o_orderstatus").isNotNull() & F.col("o_totalprice").isNotNull())
    scaled = F.col("o_totalprice") / 1000
    score = scaled - F.floor(scaled)
    return orders.select(
        (F.col("o_orderstatus") == "F").cast("int").alias("label"), score.alias("score")).withColumn(
        "prediction", (F.col("score") >= 0.5).cast("int"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return E.confusion_matrix(scored_orders(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.classification_metrics(scored_orders(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return E.classification_report(scored_orders(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return E.roc_curve(scored_orders(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return E.roc_auc(scored_orders(spark, root))


def rmse(spark: SparkSession, root: str) -> DataFrame:
    return E.rmse(scored_orders(spark, root), "label", "score")


# --- SQL that states each result (DuckDB dialect) ---

SCORED_ORDERS_SQL = """
SELECT CAST(o_orderstatus = 'F' AS INTEGER) AS label,
       o_totalprice / 1000 - floor(o_totalprice / 1000) AS score,
       CAST(o_totalprice / 1000 - floor(o_totalprice / 1000) >= 0.5 AS INTEGER) AS prediction
FROM orders WHERE o_orderstatus IS NOT NULL AND o_totalprice IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL}), l AS (SELECT unnest([0, 1]) AS label)
SELECT l.label, count(s.label) FILTER (WHERE s.prediction = 0) AS pred_0,
       count(s.label) FILTER (WHERE s.prediction = 1) AS pred_1
FROM l LEFT JOIN s ON s.label = l.label GROUP BY l.label
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL}),
c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
        count(*) FILTER (WHERE prediction = 1) AS pp1, count(*) FILTER (WHERE label = 1) AS s1,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0,
        count(*) FILTER (WHERE prediction = 0) AS pp0, count(*) FILTER (WHERE label = 0) AS s0 FROM s),
m AS (SELECT *, CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0 END AS p1, CASE WHEN s1 > 0 THEN tp1 / s1 ELSE 0 END AS r1,
             CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0 END AS p0, CASE WHEN s0 > 0 THEN tp0 / s0 ELSE 0 END AS r0 FROM c)
SELECT (tp0 + tp1) / n AS accuracy,
       ((CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END) * s0
        + (CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) * s1) / n AS f1,
       p1 AS precision, r1 AS recall
FROM m
"""

ROC_CURVE_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL}),
t AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM t)
SELECT threshold,
       CASE WHEN n > 0 THEN sum(neg) OVER (ORDER BY threshold DESC) / n END AS fpr,
       CASE WHEN p > 0 THEN sum(pos) OVER (ORDER BY threshold DESC) / p END AS tpr
FROM t, tot
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL}),
r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM s),
a AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n,
             sum(rk) FILTER (WHERE label = 1) AS sr FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (sr - p * (p + 1) / 2.0) / (p * n) END AS auc FROM a
"""

RMSE_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL})
SELECT count(*) AS n, sqrt(avg(power(score - label, 2))) AS rmse FROM s
"""
