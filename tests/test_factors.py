"""Tests for latent factor predictions on held-out ratings."""

import numpy as np
import pytest
from halfstar.operators.skew import find_hot_keys
from halfstar.operators.splits import nested_split
from halfstar.queries import evaluation

BEYOND_32_BITS = 2**40


def error_ratio(predictions) -> float:
    rmse_ratio_expr = (
        "sqrt(avg(pow(rating - pred, 2)) / avg(pow(rating - baseline, 2)))"
    )
    return predictions.selectExpr(rmse_ratio_expr).first()[0]


def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir):
    predictions = evaluation.latent_factor_predictions(spark, awkward_dir).toPandas()
    assert len(predictions) > 0
    assert np.isfinite(predictions.pred).all()
