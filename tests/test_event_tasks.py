"""Per-task memory for event deduplication stays bounded as the feed grows."""

from pyspark.sql.functions import spark_partition_id

from tastegrid.operators import joins
from tastegrid.operators.cleaning import clean_events


def test_events_are_deduplicated_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100, raising=False)
    columns = (
        "id DIV 2 AS event_id",
        "1L AS user_id",
        "7L AS movie_id",
        "4D AS rating",
        "0L AS rated_at",
    )
    events = clean_events(spark.range(4000).selectExpr(*columns))
    partition_sizes = [
        row["count"] for row in events.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100
