"""Fit the study's effects on a persisted split and evaluate each estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import exprs
from halfstar.functions.metrics import rmse
from halfstar.models.bias import TERMS, BiasModel
from halfstar.models.fitting import (
    UNREGULARIZED,
    REGULARIZED,
    Penalties,
    fit_four_effects,
)
from halfstar.plans.splits import load_nested_split
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Table

# Maps each effect to its key and the prediction expression of the first model that includes it.
_STEPS = {
    "mu": ("'all'", "mu"),
    "item": ("item_id", "mu + b_i.plain"),
    "user": ("user_id", "mu + b_i.plain + b_u.plain"),
    "week": ("week", "mu + b_i.plain + b_u.plain + b_t"),
    "genres": ("genres", "mu + b_i.plain + b_u.plain + b_t + b_g"),
    "item_shrunk": ("item_id", "mu + b_i.shrunk"),
    "user_shrunk": ("user_id", "mu + b_i.shrunk + b_u.shrunk"),
}


def fit_effects(
    splits: str, movies: DataFrame, output: str, penalties: Penalties = REGULARIZED
) -> None:
    """Fit on the persisted `train` set and save `plain_model` and `shrunk_model` under `output`."""
    train = load_nested_split(movies.sparkSession, splits).train
    fit, context_effects = fit_four_effects(train, movies, penalties)
    fit.model(UNREGULARIZED).with_effects(**context_effects).save(
        f"{output}/plain_model"
    )
    fit.model(penalties).save(f"{output}/shrunk_model")


def score_estimates(splits: str, movies: DataFrame, models_dir: str) -> DataFrame:
    """Return each estimate `fit_effects` saved in `models_dir`, with the RMSE on its test rows."""
    spark = movies.sparkSession
    paths = f"{models_dir}/plain_model", f"{models_dir}/shrunk_model"
    unregularized, regularized = (BiasModel.load(spark, path) for path in paths)
    combined_model = unregularized.with_effects(
        **{
            name: _combine_effects(unregularized, regularized, name)
            for name in ("item", "user")
        }
    )
    stack_args = [
        f"'{name}', string({key}), rating - ({pred})"
        for name, (key, pred) in _STEPS.items()
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (effect, effect_key, error)"
    errors = combined_model.with_terms(
        load_nested_split(spark, splits).test, movies
    ).selectExpr(stack_expr)

    unregularized_df, regularized_df = (Table(spark, path).read() for path in paths)
    regularized_df = regularized_df.filter("effect <> 'mu'").withColumn(
        "effect", F.expr("effect || '_shrunk'")
    )
    agg_exprs = (
        "max(estimate) AS estimate",
        "max(n) AS n_train",
        "count(error) AS n_test",
    )
    return (
        unregularized_df.unionByName(regularized_df)
        .unionByName(errors, allowMissingColumns=True)
        .groupBy("effect", "effect_key")
        .agg(*exprs(*agg_exprs, f"{rmse('error')} AS rmse"))
        .filter("n_train > 0")
    )


def _combine_effects(
    unregularized: BiasModel, regularized: BiasModel, name: str
) -> DataFrame:
    """Combine an effect's `plain` and `shrunk` estimates in a struct so one join retrieves both."""
    join_key = TERMS[name].key
    unregularized_df = unregularized.effects[name].selectExpr(
        join_key, "estimate AS plain", "n"
    )
    regularized_df = regularized.effects[name].selectExpr(
        join_key, "estimate AS shrunk"
    )
    joined_df = unregularized_df.join(regularized_df.hint("merge"), join_key)
    return materialize(
        joined_df.selectExpr(join_key, "struct(plain, shrunk) AS estimate", "n")
    )
