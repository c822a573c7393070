"""Save and load fitted models.

A saved model is a folder with ``model.json`` (kind, parameters and table schemas), the rating matrix and each piece
of fitted state as a Parquet table, each member's state in a subfolder named after it, and ``metrics.json`` if it was
evaluated. Nothing is pickled, so saved models are portable across versions of Python and of this library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.arguments import require_choice
from matinee.models.base import Recommender
from matinee.models.combined import CombinedModel, EnsembleModel, HybridModel
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.neighbors import NeighborModel
from matinee.operators.matrix import RatingMatrix
from matinee.runtime import PARTITION_COLUMN, run_in_parallel, write_table
from matinee.sources import files
from matinee.sources.versions import VersionedFolder

MODEL_FILE = "model.json"
METRICS_FILE = "metrics.json"
MODEL_KINDS = {
    model.kind: model
    for model in (NeighborModel, FactorModel, ContentModel, HybridModel, EnsembleModel)
}


def save_model(
    model: Recommender, path: str, metrics: dict[str, Any] | None = None
) -> None:
    """Publish a fitted ``model`` and optional ``metrics`` as the current version at ``path``."""
    spark = model.matrix.cells.sparkSession
    with VersionedFolder(spark, path).publish() as folder:
        write_model(model, folder)
        if metrics:
            write_metrics(spark, metrics, folder)


def load_model(spark: SparkSession, path: str) -> Recommender:
    """Load the current model at ``path``, ready to use without refitting."""
    folder = VersionedFolder(spark, path).latest()
    metadata = files.read_json(spark, f"{folder}/{MODEL_FILE}")
    tables = {
        name: spark.read.schema(StructType.fromDDL(schema)).parquet(f"{folder}/{name}")
        for name, schema in metadata["schemas"].items()
    }
    matrix = RatingMatrix(tables["cells"], tables["margins"], metadata["totals"])

    def restore_model(spec: dict[str, Any], prefix: str = "") -> Recommender:
        require_choice("model kind", spec["kind"], MODEL_KINDS)
        members = {
            name: restore_model(member, f"{prefix}{name}/")
            for name, member in spec["members"].items()
        }
        parameters = spec["parameters"] | ({"members": members} if members else {})
        state = spec["values"] | {
            name: tables[prefix + name] for name in spec["tables"]
        }
        return MODEL_KINDS[spec["kind"]](**parameters).restore(matrix, **state)

    return restore_model(metadata)


def load_metrics(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the metrics saved with the current model at ``path``."""
    return files.read_json(
        spark, f"{VersionedFolder(spark, path).latest()}/{METRICS_FILE}"
    )


def write_model(model: Recommender, folder: str) -> None:
    """Write a fitted model's files into a new ``folder``, which the caller publishes."""
    matrix = model.matrix
    spark = matrix.cells.sparkSession
    tables = {"cells": matrix.cells, "margins": matrix.margins} | dict(
        _iter_tables(model)
    )

    def write(name: str, df: DataFrame) -> None:
        write_table(df, f"{folder}/{name}", sharded=PARTITION_COLUMN in df.columns)

    run_in_parallel(spark, [partial(write, *args) for args in tables.items()])
    schemas = {name: df.schema.simpleString() for name, df in tables.items()}
    files.write_json(
        spark,
        f"{folder}/{MODEL_FILE}",
        _build_metadata(model) | {"totals": matrix.totals, "schemas": schemas},
    )


def write_metrics(spark: SparkSession, metrics: dict[str, Any], folder: str) -> None:
    files.write_json(spark, f"{folder}/{METRICS_FILE}", metrics)


def _get_members(model: Recommender) -> dict[str, Recommender]:
    return model.members if isinstance(model, CombinedModel) else {}


def _iter_tables(
    model: Recommender, prefix: str = ""
) -> Iterator[tuple[str, DataFrame]]:
    yield from (
        (prefix + name, value)
        for name, value in model.state().items()
        if isinstance(value, DataFrame)
    )
    for name, member in _get_members(model).items():
        yield from _iter_tables(member, f"{prefix}{name}/")


def _build_metadata(model: Recommender) -> dict[str, Any]:
    require_choice("model kind", model.kind, MODEL_KINDS)
    state = model.state()
    return {
        "kind": model.kind,
        "parameters": {
            field.name: getattr(model, field.name)
            for field in fields(model)
            if field.name != "members"
        },
        "values": {
            name: value
            for name, value in state.items()
            if not isinstance(value, DataFrame)
        },
        "tables": [
            name for name, value in state.items() if isinstance(value, DataFrame)
        ],
        "members": {
            name: _build_metadata(member)
            for name, member in _get_members(model).items()
        },
    }
