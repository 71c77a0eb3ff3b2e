"""Every named job of the library, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskdesk.plans import credit_book, loan_book, model_reviews, pd_models, price_series, storage_book, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # storage book
    "ingest_price_marks": storage_book.ingest_price_marks,
    "priced_legs": storage_book.priced_legs,
    "storage_leg_cash_flows": storage_book.storage_leg_cash_flows,
    "storage_inventory_check": storage_book.storage_inventory_check,
    "legs_without_price": storage_book.legs_without_price,
    "value_storage_book": storage_book.value_storage_book,
    "storage_value_by_series": storage_book.storage_value_by_series,
    "storage_contract_seasonal_value": storage_book.storage_contract_seasonal_value,
    "best_storage_schedule": storage_book.best_storage_schedule,
    "storage_lot_margin": storage_book.storage_lot_margin,
    # price series
    "price_trend": price_series.price_trend,
    "price_seasonality": price_series.price_seasonality,
    "price_forecast": price_series.price_forecast,
    "price_forecast_backtest": price_series.price_forecast_backtest,
    "price_change_points": price_series.price_change_points,
    "price_series_coverage": price_series.price_series_coverage,
    "first_price_rows": price_series.first_price_rows,
    # loan book
    "ingest_loan_book": loan_book.ingest_loan_book,
    "refresh_loan_book": loan_book.refresh_loan_book,
    "loan_column_profile": loan_book.loan_column_profile,
    "loan_summary_stats": loan_book.loan_summary_stats,
    "loan_summary_stats_approx": loan_book.loan_summary_stats_approx,
    "mergeable_loan_stats": loan_book.mergeable_loan_stats,
    "default_label_counts": loan_book.default_label_counts,
    "loans_by_years_employed": loan_book.loans_by_years_employed,
    "loans_by_credit_lines": loan_book.loans_by_credit_lines,
    "means_by_credit_lines": loan_book.means_by_credit_lines,
    "default_crosstab_by_years_employed": loan_book.default_crosstab_by_years_employed,
    "default_crosstab_by_credit_lines": loan_book.default_crosstab_by_credit_lines,
    "first_loans": loan_book.first_loans,
    "last_loans": loan_book.last_loans,
    "fico_histogram": loan_book.fico_histogram,
    "cohort_histograms": loan_book.cohort_histograms,
    "fico_income_joint_distribution": loan_book.fico_income_joint_distribution,
    "loan_correlation_matrix": loan_book.loan_correlation_matrix,
    "loan_income_ratios": loan_book.loan_income_ratios,
    "fico_rating": loan_book.fico_rating_job,
    "rating_label_counts": loan_book.rating_label_counts,
    "rating_default_rates": loan_book.rating_default_rates,
    "rating_default_rates_by_portfolio": loan_book.rating_default_rates_by_portfolio,
    "fico_quantiles_by_portfolio": loan_book.fico_quantiles_by_portfolio,
    "optimal_fico_bands": loan_book.optimal_fico_bands,
    "holdout_split": loan_book.holdout_split,
    "loss_given_default": loan_book.loss_given_default,
    # external scores and losses
    "attach_scores": credit_book.attach_scores,
    "expected_loss_per_loan": credit_book.expected_loss_per_loan,
    "rank_expected_loss": credit_book.rank_expected_loss,
    "top_loss_drivers": credit_book.top_loss_drivers,
    "portfolio_expected_loss": credit_book.portfolio_expected_loss,
    "expected_loss_by_rating": credit_book.expected_loss_by_rating,
    "model_auc_by_portfolio": credit_book.model_auc_by_portfolio,
    "rating_calibration": credit_book.rating_calibration,
    "pd_classes": credit_book.pd_classes,
    "predicted_class_counts": credit_book.predicted_class_counts,
    "pd_distribution": credit_book.pd_distribution,
    "confusion_matrix": credit_book.confusion_matrix,
    "classification_report": credit_book.classification_report,
    "score_accuracy": credit_book.score_accuracy,
    "roc_curve": credit_book.roc_curve,
    "roc_auc": credit_book.roc_auc,
    "roc_auc_approx": credit_book.roc_auc_approx,
    "loss_distribution": credit_book.loss_distribution,
    "loan_state_at_score": credit_book.loan_state_at_score,
    "rating_migration": credit_book.rating_migration,
    "monotone_pd_calibration": credit_book.monotone_pd_calibration,
    "auc_difference": credit_book.auc_difference,
    # models
    "logistic_pd_run": pd_models.logistic_pd_run,
    "rated_pd_run": pd_models.rated_pd_run,
    "rating_only_pd_run": pd_models.rating_only_pd_run,
    "rating_prior_calibration": pd_models.rating_prior_calibration,
    "score_refreshed_book": pd_models.score_refreshed_book,
    "boosted_pd_run": pd_models.boosted_pd_run,
    "rating_model_comparison": model_reviews.rating_model_comparison,
    "refit_pd_model": model_reviews.refit_pd_model,
    "book_loss_report": model_reviews.book_loss_report,
    # streams
    "stream_price_marks": streams.stream_price_marks,
    "late_quote_alerts": streams.late_quote_alerts,
    "stream_loan_updates": streams.stream_loan_updates,
    "stream_portfolio_expected_loss": streams.stream_portfolio_expected_loss,
}
