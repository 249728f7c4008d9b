"""What all rating predictors have in common."""

from __future__ import annotations

import dataclasses
import typing
from abc import ABC, abstractmethod
from functools import partial
from typing import Protocol, Self

from pyspark.sql import DataFrame

from tastegrid.session import run_concurrently
from tastegrid.sources.workspace import Workspace


def settings_from_json(kind: type, values: dict):
    """Rebuild a dataclass of settings, whose tuples JSON has turned into lists."""
    return kind(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


class Estimator(Protocol):
    """The settings of a predictor."""

    def fit(self, cells: DataFrame) -> Model:
        """Learn from one ``rating`` per ``user_id`` and ``movie_id``."""


class Model(ABC):
    """A fitted predictor: a dataclass of settings, plain values, parameter tables and other models."""

    @abstractmethod
    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to every row of ``pairs``."""

    @property
    def tag(self) -> str:
        """The name of the model's kind."""
        return type(self).__name__

    def save(self, workspace: Workspace, name: str = "model") -> None:
        """Store the tables as Parquet and the rest as JSON. Readers see either the whole model or the last one."""
        parts = {
            field.name: getattr(self, field.name) for field in dataclasses.fields(self)
        }
        stored = {
            part: value
            for part, value in parts.items()
            if isinstance(value, (DataFrame, Model))
        }
        plain = {
            part: (
                dataclasses.asdict(value) if dataclasses.is_dataclass(value) else value
            )
            for part, value in parts.items()
            if part not in stored
        }

        def write(path: str) -> None:
            folder = Workspace(workspace.spark, path)
            writes = [
                (
                    partial(value.save, folder, part)
                    if isinstance(value, Model)
                    else partial(folder.store, part, value)
                )
                for part, value in stored.items()
            ]
            run_concurrently(workspace.spark, *writes)

        workspace.commit(
            name, write, model=type(self).__name__, tag=self.tag, values=plain
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str = "model") -> Self:
        """Open a model that :meth:`save` stored."""
        version = workspace.require(name)
        if version.details.get("model") != cls.__name__:
            raise TypeError(f"{version.location.path} does not hold a {cls.__name__}")
        folder = Workspace(workspace.spark, version.location.path)
        plain = version.details["values"]

        def restore(part: str, kind: type):
            if part not in plain:
                return (
                    folder.load(part) if kind is DataFrame else kind.load(folder, part)
                )
            if dataclasses.is_dataclass(kind):
                return settings_from_json(kind, plain[part])
            return plain[part]

        return cls(
            **{
                part: restore(part, kind)
                for part, kind in typing.get_type_hints(cls).items()
            }
        )
