"""Jobs that fit rating models on the train split and predict ratings for both splits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from itertools import accumulate, count, repeat

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, row_number

from tastegrid.axes import USER_MOVIE_KEY
from tastegrid.models import stacking
from tastegrid.models.base import Estimator
from tastegrid.models.baseline import BaselineModel, BiasBaseline
from tastegrid.models.boosting import BoostedTrees
from tastegrid.models.ensemble import Ensemble, EnsembleModel
from tastegrid.models.factorization import BIASED_MF, SVDPP, Factorization
from tastegrid.models.fold_in import fold_in
from tastegrid.models.neighbourhood import NearestNeighbours
from tastegrid.models.slope_one import SlopeOne
from tastegrid.models.truncated_svd import TruncatedSVD
from tastegrid.operators.cleaning import distinct_event_pairs
from tastegrid.operators.features import regression_table
from tastegrid.operators.joins import union_all
from tastegrid.operators.matrix import to_cells
from tastegrid.operators.metrics import errors_by_model, with_split_errors
from tastegrid.operators.split import TEST, TRAIN, filter_split, split_by_user
from tastegrid.plans import stages
from tastegrid.plans.inputs import (
    load_clean_ratings,
    split_cells,
    load_stored_model,
    train_cells,
)
from tastegrid.session import intermediates, materialize
from tastegrid.sources.tables import RATING_FEED, RATINGS
from tastegrid.sources.workspace import Workspace

_CELL = ("split", *USER_MOVIE_KEY, "rating")
_USER_SPLIT_SEED = 42


@intermediates()
def bias_baseline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the baseline, and return the regularised user and movie biases."""
    workspace = Workspace(spark, work_dir)
    BiasBaseline().fit(train_cells(spark, data_dir)).save(workspace, "baseline")
    return BaselineModel.load(workspace, "baseline").parameters()


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every cell with the bias baseline and attach the error metrics for its split."""
    return with_split_errors(
        materialize(
            _fit_and_predict(spark, data_dir, BiasBaseline()).select(
                *_CELL, "prediction"
            )
        )
    )


def knn_user_predictions(
    spark: SparkSession, data_dir: str, k: int = 40, shrinkage: float = 80
) -> DataFrame:
    """Predict every cell from the baseline and the residuals of the ``k`` most similar users who rated the movie."""
    return _fit_and_predict(spark, data_dir, NearestNeighbours(True, k, shrinkage))


def knn_movie_predictions(
    spark: SparkSession, data_dir: str, k: int = 40, shrinkage: float = 80
) -> DataFrame:
    """Predict every cell from the baseline and the user's residuals on the ``k`` most similar movies they rated."""
    return _fit_and_predict(spark, data_dir, NearestNeighbours(False, k, shrinkage))


def slope_one_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every cell as the user's mean plus the movie's average deviation from the movies they rated."""
    return _fit_and_predict(spark, data_dir, SlopeOne())


def slope_one_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Slope One deviations for external serving: each movie pair's mean rating difference among co-raters."""
    return SlopeOne().fit(train_cells(spark, data_dir)).deviations()


@intermediates()
def biased_mf_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_factors: int = BIASED_MF.n_factors,
) -> DataFrame:
    """Predict every cell with biased matrix factorisation and report error metrics for both splits."""
    workspace = Workspace(spark, work_dir)
    predictions = workspace.store(
        "biased_mf_predictions",
        _fit_and_predict(spark, data_dir, Factorization(n_factors)),
    )
    return _report_predictions(predictions, "biased_mf", workspace)


@intermediates()
def train_production_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_factors: int = SVDPP.n_factors,
    learning_rate: float = SVDPP.learning_rate,
) -> DataFrame:
    """Fit SVD++, save it with its held-out cells, and store the reloaded model's predictions for all cells."""
    cells = split_cells(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    model = stages.train(
        filter_split(cells, TRAIN),
        filter_split(cells, TEST),
        Factorization(n_factors, learning_rate),
        workspace,
    )
    return workspace.store("model_predictions", model.transform(cells))


def fold_in_new_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit biases and factors for users missing from the stored factor model, and save the extended model."""
    model = load_stored_model(spark, data_dir)
    new_users = materialize(fold_in(model, RATINGS.read(spark, data_dir)))
    users = model.users.unionByName(new_users.select(*model.users.columns))
    replace(model, users=users).save(Workspace(spark, work_dir))
    return new_users.drop("taste")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacking features without label leakage by predicting each train cell with its fold held out."""
    estimators = {
        name: stacking.RATING_MODELS[name]
        for name in ("baseline", "knn_movie", "slope_one")
    }
    predictions = stacking.predict_out_of_fold(split_cells(spark, data_dir), estimators)
    return predictions.select("split", *USER_MOVIE_KEY, "fold", "rating", *estimators)


@intermediates()
def boosted_trees_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Predict ratings with boosted trees on the thirteen mean and neighbour features, and report error metrics."""
    features_df = materialize(regression_table(split_cells(spark, data_dir)))
    predictions = materialize(
        trees.fit(filter_split(features_df, TRAIN))
        .transform(features_df)
        .select(*_CELL, "prediction")
    )
    return _report_predictions(predictions, "boosted_trees", Workspace(spark, work_dir))


@intermediates()
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Return the boosted trees' split count and gain for each of the thirteen features, ranked by split count."""
    features_df = materialize(
        regression_table(train_cells(spark, data_dir).withColumn("split", lit(TRAIN)))
    )
    importance = trees.fit(filter_split(features_df, TRAIN)).importance(
        Workspace(spark, work_dir), "boosted_trees"
    )
    return importance.withColumn(
        "rank", row_number().over(Window.orderBy(desc("split_count"), "feature"))
    )


@intermediates()
def stacked_ensembles(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Stack boosted trees on the six rating models using four feature sets, and report error metrics."""
    stacked = stacking.stack(split_cells(spark, data_dir), stacking.STACKS, trees=trees)
    predictions = materialize(stacked.select(*_CELL, *stacking.STACKS))
    stages.report_errors(predictions, list(stacking.STACKS), Workspace(spark, work_dir))
    return predictions


@intermediates()
def out_of_fold_stack(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Stack boosted trees on the six rating models' out-of-fold predictions, and compare with SVD++."""
    feature_cols = tuple(stacking.RATING_MODELS)
    features_df = materialize(
        stacking.predict_out_of_fold(
            split_cells(spark, data_dir), stacking.RATING_MODELS
        )
    )
    # A fold that contains all train cells gets no predictions, so its features are null.
    features_df = features_df.dropna(subset=list(feature_cols))
    stacked = (
        replace(trees, features=feature_cols)
        .fit(filter_split(features_df, TRAIN))
        .transform(features_df)
    )
    stacked = materialize(
        stacked.select(
            "split", *USER_MOVIE_KEY, "fold", "rating", *feature_cols, "prediction"
        )
    )
    predictions = stacked.withColumnRenamed("prediction", "stack")
    stages.report_errors(predictions, ["stack", "svdpp"], Workspace(spark, work_dir))
    errors = (
        errors_by_model(predictions, ["stack", "svdpp"])
        .groupBy("split")
        .pivot("model", ["stack", "svdpp"])
        .max("rmse")
    )
    return stacked.join(
        broadcast(errors.toDF("split", "stack_rmse", "svdpp_rmse")), "split"
    )


@intermediates()
def serve_saved_stack(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train: bool = True,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Fit and save the full ensemble (trees and six rating models), then reload it to score every pair in the feed.

    With ``train=False``, only run inference, using the ensemble previously saved in ``work_dir``. No ratings are read.
    """
    workspace = Workspace(spark, work_dir)
    pairs = distinct_event_pairs(RATING_FEED.read(spark, data_dir))
    if train:
        model = Ensemble(trees=trees).fit(train_cells(spark, data_dir))
        if model.trees.ensemble is None:
            return workspace.store("stack_predictions", model.transform(pairs.limit(0)))
        model.save(workspace, "stack")
    return workspace.store(
        "stack_predictions", EnsembleModel.load(workspace, "stack").transform(pairs)
    )


@intermediates()
def stack_feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Return the split count and gain per feature for each of the four stacked ensembles, ranked by split count."""
    workspace = Workspace(spark, work_dir)
    cells = train_cells(spark, data_dir).withColumn("split", lit(TRAIN))
    _, models = stacking.fit_stacks(cells, stacking.STACKS, trees=trees)
    importances = (
        model.importance(workspace, name).select(lit(name).alias("model"), "*")
        for name, model in models.items()
    )
    rank_window = Window.partitionBy("model").orderBy(desc("split_count"), "feature")
    return union_all(importances).withColumn("rank", row_number().over(rank_window))


@intermediates()
def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Fit all eleven models on the same split, store their predictions, and rank them by test error."""
    return compare_models(
        split_cells(spark, data_dir),
        stacking.RATING_MODELS,
        trees,
        Workspace(spark, work_dir),
    )


def compare_models(
    cells: DataFrame,
    estimators: Mapping[str, Estimator],
    trees: BoostedTrees,
    workspace: Workspace,
) -> DataFrame:
    """Store the ``predictions`` and the ``leaderboard`` of the six rating models and the five tree models."""
    model_names = [*estimators, *stacking.TREE_MODELS]
    stacked = stacking.stack(cells, stacking.TREE_MODELS, estimators, trees)
    predictions = workspace.store("predictions", stacked.select(*_CELL, *model_names))
    return workspace.store(
        "leaderboard", stacking.leaderboard(predictions, model_names)
    )


def truncated_svd_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a truncated SVD on 80% of users and return the top 50 singular values with their cumulative energy share."""
    train = filter_split(_user_split_cells(spark, data_dir), TRAIN)
    singular_values = TruncatedSVD().fit(train).singular_values
    total_energy = train.agg(F.sum(col("rating") ** 2)).first()[0]
    cumulative_shares = accumulate(value**2 / total_energy for value in singular_values)
    rows = zip(count(1), singular_values, repeat(total_energy), cumulative_shares)
    schema = "component int, singular_value double, total_energy double, captured_share double"
    return spark.createDataFrame(list(rows), schema)


def truncated_svd_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every rating from a rank-50 SVD, for both the training users and the held-out 20%."""
    cells = _user_split_cells(spark, data_dir)
    return TruncatedSVD().fit(filter_split(cells, TRAIN)).transform(cells)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, estimator: Estimator
) -> DataFrame:
    cells = split_cells(spark, data_dir)
    return estimator.fit(filter_split(cells, TRAIN)).transform(cells)


def _report_predictions(
    predictions: DataFrame, model: str, workspace: Workspace
) -> DataFrame:
    stages.report_errors(
        predictions.withColumnRenamed("prediction", model), [model], workspace
    )
    return predictions


def _user_split_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = materialize(to_cells(load_clean_ratings(spark, data_dir), repeats="mean"))
    return split_by_user(cells, _USER_SPLIT_SEED).select(
        *USER_MOVIE_KEY, "split", "rating"
    )
