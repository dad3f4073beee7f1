"""End-to-end study pipeline, from two raw files to the leaderboard and validation score."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from functools import cache
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.facts import rating_facts
from halfstar.functions.ratings import on_scale, unusable
from halfstar.models.bias import BiasModel
from halfstar.models.fitting import REGULARIZED, Penalties
from halfstar.models.ladder import fit_ladder, refit_on_dev, score
from halfstar.operators.concurrency import concurrently
from halfstar.operators.splits import nested_split
from halfstar.plans.ingest import read_numbered_lines
from halfstar.sources import raw, schemas
from halfstar.sources.files import Location
from halfstar.sources.tables import Table

logger = logging.getLogger(__name__)

FINAL_STEP = 11


class _StageCheckpoints:
    """Checkpoints stage outputs in one directory, skipping stages completed by the same run."""

    def __init__(self, spark: SparkSession, output: str, run: str):
        self._spark = spark
        self._output = output
        self.notes = {"run": run}

    def path(self, name: str) -> str:
        return f"{self._output}/{name}"

    def is_done(self, name: str) -> bool:
        done = (
            Table(self._spark, self.path(name)).notes().get("run") == self.notes["run"]
        )
        logger.info("stage %s %s", name, "is already done" if done else "starts")
        return done

    def result(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        table = Table(self._spark, self.path(name))
        if self.is_done(name):
            return table.read()
        return table.replace(compute(), partition_by, self.notes)


def run_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    file_format: Literal["text", "parquet"] = "text",
    penalties: Penalties = REGULARIZED,
) -> DataFrame:
    """Parse, split, fit and score; return the ten test errors and the final validation error.

    Inputs are raw text files or Parquet tables of numbered lines. The stages write `quarantine`,
    `ratings`, `catalogue`, `facts` (partitioned by split), `leaderboard`, `model` and
    `validation` under `output`. A rerun skips stages already completed for the same input files
    and penalties, and recomputes the rest.
    """
    fingerprints = [
        Location(spark, path).fingerprint() for path in (ratings_path, movies_path)
    ]
    run_id = hashlib.sha256(json.dumps([fingerprints, penalties]).encode()).hexdigest()
    stages = _StageCheckpoints(spark, output, run_id)

    @cache
    def load_lines(path: str) -> DataFrame:
        if file_format == "parquet":
            return spark.read.schema(schemas.NUMBERED_LINES_SCHEMA).parquet(path)
        return read_numbered_lines(spark, path)

    def load_ratings() -> DataFrame:
        stages.result(
            "quarantine", lambda: raw.get_malformed_ratings(load_lines(ratings_path))
        )
        return stages.result(
            "ratings", lambda: raw.parse_ratings_with_ids(load_lines(ratings_path))
        )

    def load_catalogue() -> DataFrame:
        return stages.result(
            "catalogue", lambda: raw.parse_latest_catalogue(load_lines(movies_path))
        )

    ratings, movies = concurrently(spark, load_ratings, load_catalogue)
    facts = stages.result(
        "facts", lambda: rating_facts(_with_split(ratings), movies), ["split"]
    )

    def select_splits(*splits: str) -> DataFrame:
        return facts.filter(F.col("split").isin(*splits)).select(*ratings.columns)

    def evaluate_final_model() -> DataFrame:
        saved_model = BiasModel.load(spark, stages.path("model"))
        return score(saved_model.predict(select_splits("validation"), movies))

    get_fitted_models = cache(
        lambda: fit_ladder(select_splits("train"), movies, penalties)
    )
    leaderboard = stages.result(
        "leaderboard", lambda: get_fitted_models().leaderboard(select_splits("test"))
    )
    if not stages.is_done("model"):
        refitted_model = refit_on_dev(
            select_splits("train", "test", "dropped"),
            get_fitted_models().fit,
            penalties,
        )
        final_model = refitted_model.with_effects(**get_fitted_models().context)
        final_model.save(stages.path("model"), penalties=penalties, **stages.notes)
    validation = stages.result("validation", evaluate_final_model)

    return leaderboard.selectExpr(
        "step", "'test' AS scored_on", *validation.columns
    ).unionByName(
        validation.selectExpr(f"{FINAL_STEP} AS step", "'validation' AS scored_on", "*")
    )


def _with_split(ratings: DataFrame) -> DataFrame:
    """Add a `split` label to each rating. Ratings not on the rating scale are labelled `unused`."""
    invalid_df = ratings.filter(unusable()).withColumn("split", F.lit("unused"))
    return nested_split(ratings.filter(on_scale())).labelled().unionByName(invalid_df)
