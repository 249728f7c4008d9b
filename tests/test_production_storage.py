"""Production predictions are stored as a compressed table alongside the model."""

from tastegrid.plans.training import train_production_model
from tastegrid.sources.workspace import Workspace


def test_predictions_are_read_from_workspace(spark, awkward_dir, tmp_path):
    predictions = train_production_model(spark, awkward_dir, str(tmp_path))
    stored = Workspace(spark, str(tmp_path)).load("model_predictions")
    assert (
        sorted(predictions.inputFiles()) == sorted(stored.inputFiles())
        and predictions.count() > 0
    )
