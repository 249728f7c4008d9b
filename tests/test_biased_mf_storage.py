"""Biased matrix factorisation predictions are stored as compressed Parquet."""

from tastegrid.models.factorization import Factorization
from tastegrid.plans import training
from tests.checks import expected_cells, physical_plan


def test_predictions_are_read_from_parquet(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        training, "Factorization", lambda size: Factorization(size, sweeps=1)
    )
    predictions = training.biased_mf_predictions(spark, small_dir)
    assert "FileScan parquet" in physical_plan(
        predictions
    ) and "ExistingRDD" not in physical_plan(predictions)
    assert predictions.count() == len(expected_cells(small_dir))
