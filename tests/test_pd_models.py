import numpy as np
import pytest
from riskdesk.plans import model_reviews
from riskdesk.plans import pd_models as pm
from tests import newton
from tests.oracle import duckdb_frame

_ELIGIBLE_SQL = """
WITH r AS (
  SELECT *, CASE WHEN total_debt_outstanding <> 0 THEN income / total_debt_outstanding END
              AS ratio_income_totdebt,
            CASE WHEN loan_amt_outstanding <> 0 THEN income / loan_amt_outstanding END
              AS ratio_income_loan_amt,
            CAST(CASE WHEN fico_score BETWEEN 800 AND 850 THEN 1
                 WHEN fico_score BETWEEN 750 AND 799 THEN 2 WHEN fico_score BETWEEN 700 AND 749 THEN 3
                 WHEN fico_score BETWEEN 650 AND 699 THEN 4 WHEN fico_score BETWEEN 600 AND 649 THEN 5
                 WHEN fico_score BETWEEN 300 AND 599 THEN 6 ELSE 0 END AS INTEGER) AS rating,
            CAST(('0x' || substr(md5('123:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT)
              AS u
  FROM loan_book
)
SELECT * FROM r WHERE "default" IN (0, 1)
"""


def _newton_pds(data_dir, features, fraction):
    frame = duckdb_frame(_ELIGIBLE_SQL, data_dir).dropna(subset=features)
    frame["is_test"] = frame["u"] < fraction * 4294967296
    train = frame[~frame["is_test"]]
    b0, coef = newton.fit(train[features].to_numpy(float), train["default"].to_numpy(float))
    frame["pd_ref"] = newton.predict(b0, coef, frame[features].to_numpy(float))
    return frame.set_index("customer_id")


def test_rating_only_matches_newton(spark, sf001):
    ref = _newton_pds(sf001, ["rating"], 0.7)
    train = ref[~ref["is_test"]]
    got = pm.rating_only_pd_run(spark, sf001).toPandas().set_index("rating").sort_index()
    assert list(got.index) == sorted(ref["rating"].unique())
    for rating, row in got.iterrows():
        assert row["train_loans"] == (train["rating"] == rating).sum()
        assert row["pd"] == pytest.approx(ref.loc[ref["rating"] == rating, "pd_ref"].iloc[0],
                                          abs=1e-7)
    by_rating = got["pd"].to_numpy()
    diffs = np.diff(by_rating)
    assert (diffs >= 0).all() or (diffs <= 0).all()


def test_boosted_model_ranks_defaults(spark, sf0001):
    book = pm.boosted_pd_run(spark, sf0001)
    frame = book.toPandas()
    assert frame["pd"].between(0, 1).all()
    assert (frame["expected_loss"] <= frame["lgd"] + 1e-9).all()
    labels = duckdb_frame('SELECT customer_id, "default" FROM loan_book', sf0001)
    test = frame[frame["is_test"]].merge(labels, on="customer_id")
    pos = test.loc[test["default"] == 1, "pd"].to_numpy()
    neg = test.loc[test["default"] == 0, "pd"].to_numpy()
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
        len(pos) * len(neg))
    assert auc > 0.8
    correct = ((test["pd"] > 0.5).astype(int) == test["default"]).mean()
    majority = max(test["default"].mean(), 1 - test["default"].mean())
    assert correct > majority


def test_rating_prior_calibration(spark, sf001):
    ref = _newton_pds(sf001, ["rating"], 0.7)
    test = ref[ref["is_test"]]
    got = pm.rating_prior_calibration(spark, sf001).toPandas().set_index("rating")
    assert sorted(got.index) == sorted(test["rating"].unique())
    for rating, row in got.iterrows():
        rows = test[test["rating"] == rating]
        assert row["loans"] == len(rows)
        assert row["mean_pd"] == pytest.approx(rows["pd_ref"].iloc[0], abs=1e-7)
        assert row["default_rate"] == pytest.approx(rows["default"].mean(), abs=1e-12)
        assert row["gap"] == pytest.approx(row["mean_pd"] - row["default_rate"], abs=1e-12)


def _auc(rows):
    pos, neg = (rows.loc[rows["default"] == y, "pd_ref"].to_numpy() for y in (1, 0))
    wins = (pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()
    return wins / (len(pos) * len(neg)) if len(pos) and len(neg) else None


def test_refit_and_loss_report_agree_with_the_book(spark, sf0001):
    current, refit = sorted(model_reviews.refit_pd_model(spark, sf0001).collect())
    assert (current["model"], refit["model"]) == ("current", "refit")
    assert (current["loans"], current["default_rate"]) == (refit["loans"], refit["default_rate"])
    report = model_reviews.book_loss_report(spark, sf0001).toPandas()
    whole, parts = report[report["portfolio"].isna()].iloc[0], report[report["portfolio"].notna()]
    for column in ("opening_loans", "closing_loans", "opening_loss", "closing_loss", "new_loss"):
        assert whole[column] == pytest.approx(parts[column].sum())
    assert whole["closing_loss"] == pytest.approx(pm.score_refreshed_book(spark, sf0001).toPandas()["expected_loss"].sum())
