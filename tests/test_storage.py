"""Stored outputs are replaced atomically and reused only when complete."""

from pathlib import Path

import pytest
from tastegrid.plans.inputs import train_cells
from tastegrid.session import shared_folder
from tastegrid.sources.workspace import MANIFEST, Workspace
from tests.checks import assert_same_rows
from tests.tables import TITLES


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work"))


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_default_workspace_is_under_shared_folder(spark):
    assert Workspace(spark).root.path.startswith(shared_folder(spark))


def test_rerun_replaces_table_and_preserves_existing_files(spark, workspace):
    workspace.store("numbers", spark.range(3))
    mtimes_before = get_file_mtimes(workspace.root.path)
    workspace.store("numbers", spark.range(5))
    assert workspace.load("numbers").count() == 5
    assert mtimes_before.items() <= get_file_mtimes(workspace.root.path).items()


def test_failed_write_keeps_previous_version_current(spark, workspace):
    workspace.store("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken on purpose"):
        workspace.store(
            "numbers",
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('broken on purpose')) AS id"
            ),
        )
    assert workspace.load("numbers").count() == 3
    assert workspace.store("numbers", spark.range(4)).count() == 4


@pytest.mark.parametrize("damage", ["cut_manifest", "cut_part"])
def test_corrupted_version_is_rebuilt(spark, workspace, damage):
    workspace.reuse_or_store("numbers", "recipe", lambda: spark.range(3))
    location = workspace.require("numbers").location
    part_file = next(name for name in location.children() if name.startswith("part-"))
    (location / (MANIFEST if damage == "cut_manifest" else part_file)).write_text("{")
    assert (
        workspace.reuse_or_store("numbers", "recipe", lambda: spark.range(7)).count()
        == 7
    )


def test_loading_missing_table_raises(workspace):
    with pytest.raises(FileNotFoundError, match="numbers"):
        workspace.load("numbers")


def test_csv_round_trip_preserves_special_characters(spark, workspace):
    # Synthetic strings that tend to break CSV writers and readers.
    edge_cases = [
        '"',
        '""',
        '\\"',
        "\r",
        "\n",
        "\t",
        " ",
        ",",
        "null",
        "\\N",
        'a\0"b',
        "\ufeffx",
        "x\r",
    ]
    texts = [*filter(None, TITLES), *edge_cases, None]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], "a string, n int, b string"
    )
    assert_same_rows(workspace.store("texts", df, "csv"), df)
