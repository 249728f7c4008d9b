"""Input loaders shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.axes import USER_MOVIE_KEY, USERS
from tastegrid.models.factorization import FactorModel
from tastegrid.operators.cleaning import filter_valid_ratings
from tastegrid.operators.joins import repartition_by_row_count
from tastegrid.operators.matrix import restrict_to, to_cells
from tastegrid.operators.split import TRAIN, TimeSplit
from tastegrid.session import materialize_as_table
from tastegrid.sources.tables import MODEL_MOVIES, MODEL_USERS, RATINGS
from tastegrid.sources.workspace import Workspace

# Global mean of the model in ``model_users`` and ``model_movies``; those tables do not store it.
STORED_MODEL_MEAN = 3.5


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings and drop invalid rows."""
    return filter_valid_ratings(RATINGS.read(spark, data_dir))


def load_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ratings, labelled with their chronological ``split``."""
    return TimeSplit(RATINGS.read(spark, data_dir)).labelled()


def load_train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings in the train split."""
    return TimeSplit(RATINGS.read(spark, data_dir)).rows(TRAIN)


def split_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the rating matrix cells for both splits."""
    return _stored_cells(load_split_ratings(spark, data_dir), data_dir)


def train_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the rating matrix cells for the train split."""
    return _stored_cells(load_train_ratings(spark, data_dir), data_dir)


def load_history_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the rating matrix cells for the full, unsplit history."""
    return _stored_cells(load_clean_ratings(spark, data_dir), data_dir)


def load_rated_pairs(spark: SparkSession, data_dir: str, users: DataFrame) -> DataFrame:
    """Load and materialize the user-movie pairs rated by ``users``, including those with invalid ratings."""
    return materialize_as_table(
        restrict_to(
            RATINGS.read(spark, data_dir).select(*USER_MOVIE_KEY),
            users,
            USERS,
            users.count(),
        )
    )


def load_stored_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    history: DataFrame | None = None,
) -> FactorModel:
    """Load the factor model saved in ``model_dir`` if given, otherwise build it from the input tables.

    When scoring a subset of users, their rating ``history`` is enough to compute their taste vectors.
    """
    if model_dir:
        return FactorModel.load(Workspace(spark, model_dir))
    users, movies, ratings = (
        table.read(spark, data_dir) for table in (MODEL_USERS, MODEL_MOVIES, RATINGS)
    )
    return FactorModel.from_tables(
        users, movies, ratings if history is None else history, STORED_MODEL_MEAN
    )


def _stored_cells(ratings: DataFrame, data_dir: str) -> DataFrame:
    """Aggregate ratings into matrix cells and materialize the result.

    Repartition first: duplicate pairs are rare, so map-side aggregation would only build a hash table
    of an entire input file.
    """
    max_rows = RATINGS.read(ratings.sparkSession, data_dir).count()
    return materialize_as_table(
        to_cells(repartition_by_row_count(ratings, max_rows, *USER_MOVIE_KEY))
    )
