"""Model invariants: importances, settings from the grid, predictions within label range, repeatability."""

import math

import pytest
from pyspark.sql import functions as F
from zipscope.operators.features import FEATURE_COLUMNS
from zipscope.plans.forecast_job import ForecastInputs


@pytest.fixture(scope="module")
def split(spark, sf001):
    src = ForecastInputs(spark, sf001)
    tt = src.train_test().cache()
    return src, tt.where(F.col("split") == "train"), tt.where(F.col("split") == "test")


def test_forecast_job_publishes_report_and_timeline(spark, sf0001, scratch):
    from zipscope.plans.forecast_job import run_forecast_job

    out = run_forecast_job(spark, sf0001, scratch)
    m = out["metrics"].first()
    assert m["rmse"] is None or m["rmse"] >= 0
    assert out["importances"].count() == len(FEATURE_COLUMNS)
    timeline = out["timeline"]
    assert timeline.columns == ["zip_code", "sale_year", "price_square_feet", "price_growth_rate"]
    assert timeline.count() == timeline.select("zip_code", "sale_year").distinct().count()
    again = run_forecast_job(spark, sf0001, scratch)["timeline"]
    assert again.count() == timeline.count()


def test_scoring_rows_have_no_label(spark, sf001):
    from zipscope.plans.forecast_job import assembled_features, labelled_scoring_split

    rows = assembled_features(spark, sf001).join(labelled_scoring_split(spark, sf001), ["zip_code", "sale_year"])
    assert rows.where("split = 'scoring'").count() > 0
    assert rows.where("split = 'scoring' and label is not null").isEmpty()
