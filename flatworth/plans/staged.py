"""A four-stage training pipeline. Stages share only persisted outputs, so an interrupted run can be resumed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.listings.terms import APARTMENT_PRICE
from flatworth.ml.learners import fit_model
from flatworth.ml.preprocessing import learn_preprocessing, predict
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG, Recipe
from flatworth.operators.splitting import get_train_test
from flatworth.plans.cleaning import CLEAN_TABLE, CLEANING_LOG, publish_clean_table
from flatworth.plans.evaluation import (
    TEST_METRICS,
    TEST_PREDICTIONS,
    publish_test_results,
)
from flatworth.plans.preparation import SPLIT_TABLE, publish_split, read_stored_split
from flatworth.plans.training import MODEL
from flatworth.runtime import create_local_table
from flatworth.sources.store import MissingOutputError, Store
from flatworth.sources.tables import read_table


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that reads the persisted inputs in `needs` and writes the outputs in `makes`."""

    name: str
    needs: tuple[str, ...]
    makes: tuple[str, ...]
    work: Callable[[Store], object]

    def run(self, store: Store) -> None:
        """Run the stage, raising `MissingOutputError` if an input is missing or incomplete."""
        if missing_inputs := [name for name in self.needs if not store.has(name)]:
            raise MissingOutputError(
                f"stage {self.name!r} needs a complete {' and '.join(missing_inputs)} in {store.root}"
            )
        self.work(store)

    def is_finished(self, store: Store) -> bool:
        """Return whether all outputs are complete and newer than the inputs."""
        return all(store.is_up_to_date(name, self.needs) for name in self.makes)


def build_training_stages(
    data_dir: str, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> list[Stage]:
    """Build the 'clean', 'split', 'train' and 'evaluate' stages."""

    def clean(store: Store) -> None:
        publish_clean_table(store, read_table(store.spark, data_dir, "raw_listings"))

    def split(store: Store) -> None:
        publish_split(store, store.read(CLEAN_TABLE))

    def train(store: Store) -> None:
        train_df, _ = get_train_test(read_stored_split(store))
        store.save_model(MODEL, fit_model(train_df, APARTMENT_PRICE, recipe.tuned))

    def evaluate(store: Store) -> None:
        _, test_df = get_train_test(read_stored_split(store))
        publish_test_results(store, predict(store.load_model(MODEL), test_df, "y_pred"))

    return [
        Stage("clean", (), (CLEAN_TABLE, CLEANING_LOG), clean),
        Stage("split", (CLEAN_TABLE,), (SPLIT_TABLE,), split),
        Stage("train", (SPLIT_TABLE,), (MODEL,), train),
        Stage(
            "evaluate", (SPLIT_TABLE, MODEL), (TEST_PREDICTIONS, TEST_METRICS), evaluate
        ),
    ]


def run_pending_stages(store: Store, stages: Sequence[Stage]) -> Iterator[str]:
    """Run unfinished stages in order, yielding each stage's name as it completes."""
    for stage in stages:
        if not stage.is_finished(store):
            stage.run(store)
            yield stage.name


def run_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str | None = None,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Run the named stage, or by default all stages pending in `out_dir`, and return the status of every stage."""
    store = Store(spark, out_dir)
    stages = {step.name: step for step in build_training_stages(data_dir, recipe)}
    if stage is None:
        executed_stages = list(run_pending_stages(store, list(stages.values())))
    elif stage in stages:
        stages[stage].run(store)
        executed_stages = [stage]
    else:
        raise ValueError(f"unknown stage {stage!r}; choose from {', '.join(stages)}")
    status_rows = [
        (name, name in executed_stages, step.is_finished(store))
        for name, step in stages.items()
    ]
    return create_local_table(
        spark, status_rows, "stage string, ran boolean, finished boolean"
    )


def resume_staged_run(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Simulate a failure during training, resume the pipeline and report totals for reconciliation.

    Runs in a new scratch directory. Returns the row count and price sum for each stage,
    and which of the two runs completed it.
    """
    store = Store(spark)
    stages = build_training_stages(data_dir, recipe)
    stages_with_failure = [
        (
            replace(stage, work=_simulate_training_failure)
            if stage.name == "train"
            else stage
        )
        for stage in stages
    ]
    finished_in_run = {}
    for attempt, attempt_stages in enumerate([stages_with_failure, stages], start=1):
        with suppress(_SimulatedFailure):
            for name in run_pending_stages(store, attempt_stages):
                finished_in_run[name] = attempt

    stage_dfs = {
        "clean": store.read(CLEAN_TABLE),
        "split": read_stored_split(store),
        "train": get_train_test(read_stored_split(store))[0],
        "evaluate": store.read(TEST_PREDICTIONS).withColumnRenamed("y_true", "price"),
    }
    stage_totals = [
        df.agg(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum"),
            F.lit(finished_in_run[name]).alias("finished_in_run"),
        )
        for stage_no, (name, df) in enumerate(stage_dfs.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, stage_totals)


class _SimulatedFailure(Exception):
    """Raised deliberately to test failure recovery."""


def _simulate_training_failure(store: Store) -> None:
    """Write a worst-case partial model, which is loadable but has only preprocessing stages, then fail."""
    train_df, _ = get_train_test(read_stored_split(store))
    with store.publishing(MODEL) as path:
        PipelineModel(
            learn_preprocessing(train_df, APARTMENT_PRICE).stages(store.spark)
        ).save(path)
        raise _SimulatedFailure
