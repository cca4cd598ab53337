"""Request-scoring jobs: the scoring service and the what-if form as batch plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brume.ml.train import LOGISTIC
from brume.operators import requests as R
from brume.plans.modelling import fitted_model, fitted_models, training_rows
from brume.session import shared_dir, use_utc
from brume.sources import tables


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.fog_requests(spark, data_dir)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests with their 24 features in fixed order and routed model."""
    return R.parse_requests(_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests with the error message and status 400."""
    return R.validate_requests(_requests(spark, data_dir))


def score_fog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored by its routed model, or rejected with its error.

    The models are the ones fitted on this folder's reports, loaded once per run.
    """
    models = fitted_models(spark, data_dir)
    return R.score_requests(_requests(spark, data_dir), models)


def expand_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submissions expanded to the 24-feature request."""
    use_utc(spark)
    return R.expand_what_if(tables.form_inputs(spark, data_dir))


def what_if_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submissions scored by the logistic model, with the form's message."""
    use_utc(spark)
    logistic = fitted_model(spark, data_dir, LOGISTIC)
    return R.what_if_forecast(tables.form_inputs(spark, data_dir), logistic)


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per UTC day and error message."""
    return R.request_error_summary(R.validate_requests(_requests(spark, data_dir)))


def complete_form_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submissions with the inputs left empty set to the form's starting values."""
    return R.complete_form_inputs(tables.form_inputs(spark, data_dir))


def request_latency_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between sending and receiving requests, per client and UTC day."""
    shared_dir(spark)
    return R.request_latency(_requests(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests' feature values against those the models learned from, per UTC day."""
    shared_dir(spark)
    return R.feature_drift(parse_requests(spark, data_dir), training_rows(spark, data_dir).checkpoint())
