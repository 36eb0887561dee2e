import pytest
from oracle import assert_same, duck
from tidewater.plans import scoring as S

CASES = [
    (S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (S.classification_metrics, S.CLASSIFICATION_METRICS_SQL),
    (S.roc_curve, S.ROC_CURVE_SQL),
    (S.rmse, S.RMSE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), duck(root), sql)


def test_roc_auc_matches_rank_sum(spark, root):
    assert_same(S.roc_auc(spark, root), duck(root), S.ROC_AUC_SQL)
