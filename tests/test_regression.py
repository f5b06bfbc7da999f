"""Revenue regression against a direct least-squares solve of the same training rows."""

import numpy as np

from webtally.plans.regression import (
    FEATURES,
    TARGET,
    fit_revenue_model,
    session_features,
    session_revenue_regression,
    split_sessions,
)
from webtally.plans.session_jobs import cleaned_sessions


def test_coefficients_match_least_squares(spark, sf001):
    train, test = split_sessions(session_features(cleaned_sessions(spark, sf001)))
    rows = train.select(*FEATURES, TARGET).collect()
    x = np.array([[r[c] for c in FEATURES] for r in rows])
    y = np.array([r[TARGET] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    design = np.column_stack([np.ones(len(z)), z])
    solution, *_ = np.linalg.lstsq(design, y, rcond=None)
    lr = fit_revenue_model(train).stages[-1]
    assert np.allclose([lr.intercept, *lr.coefficients], solution, rtol=1e-6, atol=1e-3)
    assert train.count() + test.count() == session_features(cleaned_sessions(spark, sf001)).count()


def test_report_has_both_splits(spark, sf0001):
    got = {r.split: r for r in session_revenue_regression(spark, sf0001).collect()}
    assert set(got) == {"train", "test"}
    assert got["train"].sessions > got["test"].sessions > 0
