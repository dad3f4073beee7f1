"""Prediction error metrics and a reproducible sort key for floating-point results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName

COMPARED_DECIMALS = 9


def rounded_sort_key(value: ColumnOrName) -> Column:
    """Return a sort key rounded to ignore floating-point error caused by summation order."""
    return F.round(value, COMPARED_DECIMALS)


def rmse(error: str) -> str:
    """Build a SQL aggregate for the RMSE over non-null errors, which is null if there are none."""
    return f"sqrt(avg(({error}) * ({error})))"


def error_summary(error: str) -> str:
    """Build comma-separated SQL aggregates named `n`, `n_missing`, `rmse` and `rmse_scored`.

    A null error indicates a missing prediction. `rmse_scored` excludes those rows, while `rmse` is
    null if any prediction is missing, so that a model cannot look better by skipping hard rows.
    """
    n_missing = f"count(*) - count({error})"
    return (
        f"count(*) AS n, {n_missing} AS n_missing, "
        f"if({n_missing} = 0, {rmse(error)}, NULL) AS rmse, {rmse(error)} AS rmse_scored"
    )
