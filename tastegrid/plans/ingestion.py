"""CSV ingestion and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.functions.scores import nan_to_null
from tastegrid.operators.catalog import with_id_record_count, with_movie_details
from tastegrid.plans import stages
from tastegrid.session import intermediates
from tastegrid.sources.delivery import MOVIES_FILES, RATINGS_FILES
from tastegrid.sources.line_archive import restore_delivery
from tastegrid.sources.tables import CATALOG, CSV_LINES, RATINGS
from tastegrid.sources.workspace import Workspace


@intermediates()
def ingest_ratings_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the archived delivery's ratings files into a typed table and quarantine invalid records."""
    workspace = Workspace.for_reruns(spark, work_dir, "ingest_ratings_files", data_dir)
    return stages.ingest(
        restore_delivery(CSV_LINES.read(spark, data_dir), workspace),
        RATINGS_FILES,
        workspace,
    )


@intermediates()
def ingest_movies_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the archived delivery's movies files into a typed table and count records per id to flag duplicates."""
    workspace = Workspace.for_reruns(spark, work_dir, "ingest_movies_files", data_dir)
    delivery = restore_delivery(CSV_LINES.read(spark, data_dir), workspace)
    return with_id_record_count(stages.ingest(delivery, MOVIES_FILES, workspace))


@intermediates()
def validate_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report row, column and error counts for each CSV file in the archived delivery, and record an overall status."""
    workspace = Workspace(spark, work_dir)
    return stages.validate(
        restore_delivery(CSV_LINES.read(spark, data_dir), workspace), workspace
    )


@intermediates()
def run_files_to_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: stages.RunSettings = stages.RunSettings(),
) -> DataFrame:
    """Run the full pipeline on the archived delivery, from validation to model evaluation on the test split."""
    workspace = Workspace(spark, work_dir)
    return stages.run_all(
        restore_delivery(CSV_LINES.read(spark, data_dir), workspace),
        workspace,
        settings,
    )


def export_interactions_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all ratings with their titles and genres as CSV, and return the data read back from the files."""
    ratings = RATINGS.read(spark, data_dir).withColumn(
        "rating", nan_to_null(col("rating"))
    )
    interactions = with_movie_details(ratings, CATALOG.read(spark, data_dir))
    workspace = Workspace.for_reruns(
        spark, work_dir, "export_interactions_csv", data_dir
    )
    return workspace.store("exported_interactions", interactions, "csv")
