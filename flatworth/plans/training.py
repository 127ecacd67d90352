"""Jobs that fit, compare and tune price models on the training split of the clean table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatworth.listings.cleaning import POLICY, CleaningPolicy, clean_listings
from flatworth.listings.terms import APARTMENT_PRICE, FEATURES, NUMERIC_FEATURES
from flatworth.ml.boosting.fitting import boost
from flatworth.ml.learners import Learner, fit_model
from flatworth.ml.linear import fit_linear
from flatworth.ml.preprocessing import learn_preprocessing, predict
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG, Recipe
from flatworth.ml.ridge import fit_ridge
from flatworth.ml.search import rank_candidates
from flatworth.ml.validation import (
    SCORE_SCHEMA,
    Folds,
    leaderboard,
    score_ridge,
    with_folds,
)
from flatworth.operators.splitting import SEED, assign_fold, get_train_test, with_split
from flatworth.plans.preparation import (
    load_train_test,
    load_apartments_with_split,
    publish_split,
)
from flatworth.runtime import checkpoint, create_local_table, run_concurrently
from flatworth.sources.store import Store
from flatworth.sources.tables import read_table

MODEL = "model"
CUSTOM_MODEL = "custom_model"


def predict_with_actuals(
    model: Transformer, apartments: DataFrame, *carry: str
) -> DataFrame:
    """Return `row_id`, any `carry` columns, the actual price as `y_true` and the prediction as `y_pred`."""
    return predict(model, apartments, "y_pred").select(
        "row_id", *carry, F.col("price").alias("y_true"), "y_pred"
    )


def publish_leaderboard(
    store: Store, train: DataFrame, seed: int, recipe: Recipe
) -> DataFrame:
    """Cross-validate the four models on the same folds and write their ranking with run times."""
    folds = Folds(train, APARTMENT_PRICE, recipe.comparison_folds, seed)
    learners = {
        "ridge": recipe.ridge,
        "tree": recipe.tree,
        "forest": recipe.forest,
        "boosting": recipe.boosting,
    }
    return store.write("leaderboard", leaderboard(folds, learners))


def publish_candidates(
    store: Store, train: DataFrame, seed: int, recipe: Recipe
) -> DataFrame:
    """Cross-validate hyperparameter candidates and write them in rank order with per-fold scores and run times."""
    folds = Folds(train, APARTMENT_PRICE, recipe.search_folds, seed)
    return store.write(
        "search_results", rank_candidates(folds, recipe.search.draw(seed))
    )


def publish_search(
    store: Store, train: DataFrame, seed: int, recipe: Recipe
) -> tuple[DataFrame, PipelineModel]:
    """Write the ranked hyperparameter search results and return them with the best model refitted on all of `train`."""
    results_df = publish_candidates(store, train, seed, recipe)
    best_result = results_df.orderBy("rank", "candidate").first()
    return results_df, fit_model(
        train, APARTMENT_PRICE, recipe.search.draw(seed)[best_result.candidate], seed
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Cross-validate ridge, tree, forest and boosting on the same five folds and rank them.

    Writes `split` and `leaderboard`, which also includes each model's run time.
    """
    store = Store(spark, out_dir)
    train_df, _ = get_train_test(
        publish_split(store, read_table(spark, data_dir, "apartments"))
    )
    return publish_leaderboard(store, train_df, seed, recipe).drop("n_folds", "seconds")


def heavy_model_comparison(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Cross-validate a full-depth random forest and support vector regression, both too expensive for a single node.

    Uses the same folds and columns as `compare_models`, so the two leaderboards are comparable.
    """
    train_df, _ = load_train_test(spark, data_dir)
    folds = Folds(train_df, APARTMENT_PRICE, recipe.comparison_folds, seed)
    learners = {"full_forest": recipe.full_forest, "svr": recipe.support_vectors}
    settings_df = create_local_table(
        spark,
        zip(learners, map(repr, learners.values())),
        "model string, settings string",
    )
    return (
        leaderboard(folds, learners)
        .drop("n_folds", "seconds")
        .join(settings_df, "model")
    )


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Tune boosting hyperparameters by random search and refit the best model. Writes `search_results` and `model`."""
    store = Store(spark, out_dir)
    train_df, _ = load_train_test(spark, data_dir)
    results_df, model = publish_search(store, train_df, seed, recipe)
    store.save_model(MODEL, model)
    return results_df.drop("rmse_std", "folds")


def search_fold_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Return per-fold scores of the `tune_boosting` search to distinguish gains from noise. Writes `search_results`.

    `gap` is a candidate's RMSE minus the best candidate's on the same fold. A candidate is `within_noise` if its
    mean RMSE is at most the mean plus one standard deviation of the best candidate's RMSE.
    """
    results_df = publish_candidates(
        Store(spark, out_dir), load_train_test(spark, data_dir)[0], seed, recipe
    )
    best_result = results_df.orderBy("rank", "candidate").first()
    best_rmse_by_fold = F.create_map(
        *(
            F.lit(value)
            for score in best_result.folds
            for value in (score.fold, score.rmse)
        )
    )
    fold_scores_df = results_df.select(
        "candidate", F.inline("folds"), "cv_rmse", "rmse_std", "rank"
    ).drop("seconds")
    within_noise = F.col("cv_rmse") <= best_result.cv_rmse + best_result.rmse_std
    return fold_scores_df.withColumns(
        {
            "gap": F.col("rmse") - best_rmse_by_fold[F.col("fold")],
            "within_noise": within_noise,
        }
    )


def custom_feature_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = ("district", "shop_name", "owner_title"),
    policy: CleaningPolicy = POLICY,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train the linear price model on the given clean or raw feature columns and predict on the test set.

    Writes `custom_model`, including its preprocessing stages.
    """
    passthrough_cols = dict.fromkeys(
        name
        for name in ("row_id", *numeric, *categorical)
        if name not in (*FEATURES, "price")
    )
    clean_df = checkpoint(
        clean_listings(
            read_table(spark, data_dir, "raw_listings"), [*passthrough_cols], policy
        )
    )
    train_df, test_df = get_train_test(with_split(clean_df, "row_id"))
    model = fit_linear(train_df, "price", numeric, categorical, recipe.ridge.penalty)
    Store(spark, out_dir).save_model(CUSTOM_MODEL, model)
    output_exprs = (
        "row_id",
        "price AS y_true",
        "prediction AS y_pred",
        "n_unseen",
        "n_weights",
    )
    return model.transform(test_df).selectExpr(*output_exprs)


def tuning_effect(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Compare the cross-validated RMSE of tuned boosting and the random forest against untuned boosting."""
    train_df, _ = load_train_test(spark, data_dir)

    def cross_validate(n_folds: int, **learners: Learner) -> DataFrame:
        return leaderboard(Folds(train_df, APARTMENT_PRICE, n_folds, seed), learners)

    untuned_df, tuned_df = run_concurrently(
        spark,
        lambda: cross_validate(
            recipe.comparison_folds, boosting=recipe.boosting, forest=recipe.forest
        ),
        lambda: cross_validate(recipe.search_folds, tuned=recipe.tuned),
    )
    leaderboard_df = untuned_df.unionByName(tuned_df).withColumnRenamed(
        "rmse_mean", "cv_rmse"
    )
    baseline_rmse = F.max(F.when(F.col("model") == "boosting", F.col("cv_rmse"))).over(
        Window.partitionBy()
    )
    change_pct = 100 * (F.try_divide("cv_rmse", baseline_rmse) - 1)
    return leaderboard_df.select(
        "model", "n_folds", "n_train", "cv_rmse", change_pct.alias("change_pct")
    )


def ridge_coefficients(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Return the ridge baseline's coefficients in AZN: per standard deviation for numeric features, and per district."""
    train_df, _ = load_train_test(spark, data_dir)
    return fit_ridge(train_df, APARTMENT_PRICE, recipe.ridge).terms()


def ridge_predictions(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Train the ridge baseline and predict on the test set."""
    train_df, test_df = load_train_test(spark, data_dir)
    return predict_with_actuals(
        fit_ridge(train_df, APARTMENT_PRICE, recipe.ridge), test_df
    )


def ridge_cross_validation(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Run five-fold cross-validation of the ridge baseline, refitting preprocessing in each fold."""
    train_df, _ = load_train_test(spark, data_dir)
    folds_df = with_folds(train_df, APARTMENT_PRICE, recipe.comparison_folds, seed)
    return create_local_table(
        spark,
        score_ridge(folds_df, APARTMENT_PRICE, recipe.comparison_folds, recipe.ridge),
        SCORE_SCHEMA,
    )


def decision_tree_predictions(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train the depth-limited decision tree and predict on both the training and test sets to assess overfitting."""
    apartments_df = load_apartments_with_split(spark, data_dir)
    model = fit_model(
        get_train_test(apartments_df)[0], APARTMENT_PRICE, recipe.tree, seed
    )
    return predict_with_actuals(model, apartments_df, "split")


def random_forest_predictions(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train the lightweight random forest and predict on the test set."""
    train_df, test_df = load_train_test(spark, data_dir)
    return predict_with_actuals(
        fit_model(train_df, APARTMENT_PRICE, recipe.forest, seed), test_df
    )


def boosted_predictions(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Train boosted trees with untuned hyperparameters and predict on the test set."""
    train_df, test_df = load_train_test(spark, data_dir)
    return predict_with_actuals(
        fit_model(train_df, APARTMENT_PRICE, recipe.boosting), test_df
    )


def boosting_early_stopping(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Return the per-tree boosting learning curve, stopping after ten trees without improvement on a 10% validation set."""
    train_df, _ = load_train_test(spark, data_dir)
    is_validation = assign_fold("row_id", 10, seed) == 0
    params = replace(recipe.boosting, patience=recipe.patience, overlap=1)
    preprocessing = learn_preprocessing(
        train_df.filter(~is_validation), APARTMENT_PRICE
    )
    return boost(train_df, preprocessing, [params], is_validation).learning_curve()
