import pytest

from riskdesk.plans import credit_book as cb
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("attach_scores", cb.attach_scores, cb.ATTACH_SCORES_SQL, ["customer_id", "model"]),
    ("expected_loss_per_loan", cb.expected_loss_per_loan, cb.EXPECTED_LOSS_PER_LOAN_SQL,
     ["customer_id"]),
    ("rank_expected_loss", cb.rank_expected_loss, cb.RANK_EXPECTED_LOSS_SQL, ["customer_id"]),
    ("top_loss_drivers", cb.top_loss_drivers, cb.TOP_LOSS_DRIVERS_SQL, ["loss_rank"]),
    ("portfolio_expected_loss", cb.portfolio_expected_loss, cb.PORTFOLIO_EXPECTED_LOSS_SQL,
     ["portfolio"]),
    ("expected_loss_by_rating", cb.expected_loss_by_rating, cb.EXPECTED_LOSS_BY_RATING_SQL,
     ["rating"]),
    ("model_auc_by_portfolio", cb.model_auc_by_portfolio, cb.MODEL_AUC_BY_PORTFOLIO_SQL,
     ["model", "portfolio"]),
    ("rating_calibration", cb.rating_calibration, cb.RATING_CALIBRATION_SQL, ["rating"]),
    ("pd_classes", cb.pd_classes, cb.PD_CLASSES_SQL, ["customer_id"]),
    ("predicted_class_counts", cb.predicted_class_counts, cb.PREDICTED_CLASS_COUNTS_SQL,
     ["model", "predicted"]),
    ("pd_distribution", cb.pd_distribution, cb.PD_DISTRIBUTION_SQL, ["pd_rounded"]),
    ("confusion_matrix", cb.confusion_matrix, cb.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    ("classification_report", cb.classification_report, cb.CLASSIFICATION_REPORT_SQL, ["label"]),
    ("score_accuracy", cb.score_accuracy, cb.SCORE_ACCURACY_SQL, None),
    ("roc_curve", cb.roc_curve, cb.ROC_CURVE_SQL, ["threshold"]),
    ("roc_auc", cb.roc_auc, cb.ROC_AUC_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, key):
    assert assert_same(job(spark, tables), sql, tables, key) > 0


def test_binned_auc_close_to_exact(spark, sf001):
    approx = cb.roc_auc_approx(spark, sf001).first()
    exact = duckdb_frame(cb.ROC_AUC_SQL, sf001).iloc[0]
    assert approx["positives"] == exact["positives"]
    assert approx["negatives"] == exact["negatives"]
    assert abs(approx["auc"] - exact["auc"]) <= 0.005
