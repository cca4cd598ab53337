"""What jobs over the stored evening rows fit. Reports are made up for the test."""

from contextlib import suppress

import pytest

from brume import schemas as S
from brume.ml import train as TR
from brume.plans import modelling

JOBS = [
    ("split_training_rows", []),
    ("top_logistic_coefficients", ["all rows"]),
    ("feature_label_correlation", []),
    ("logistic_coefficients", ["all rows"]),
    ("feature_scaler_stats", []),
    ("train_logistic_model", [TR.LOGISTIC]),
]


@pytest.mark.parametrize("job,models", JOBS)
def test_jobs_fit_no_model_that_they_do_not_use(spark, scratch, monkeypatch, job, models):
    report = tuple({"station": "A", "valid": "2024-01-01 10:00"}.get(c, "M") for c in S.RAW_COLUMNS)
    spark.createDataFrame([report], ", ".join(f"{c} string" for c in S.RAW_COLUMNS)).write.parquet(f"{scratch}/raw_reports.parquet")
    fitted = []

    def fit(rows, kinds=("all rows",)):
        fitted.extend(kinds)
        raise InterruptedError

    monkeypatch.setattr(TR, "fit_models", fit)
    monkeypatch.setattr(TR, "fit_logistic", fit)
    with suppress(InterruptedError):
        getattr(modelling, job)(spark, scratch)
    assert fitted == models
