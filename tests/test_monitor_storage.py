"""Model monitoring stores only the user columns required for scoring."""

from tastegrid.plans import streams
from tests.checks import physical_plan


def test_monitoring_materializes_only_user_biases_and_taste_vectors(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(
        streams.jobs, "monitor_errors", lambda _feed, model, _workspace: model.users
    )
    users = streams.stream_model_errors(spark, small_dir)
    assert users.columns == ["user_id", "bias", "taste"]
    assert "FileScan parquet" in physical_plan(users) and "Join" not in physical_plan(
        users
    )
