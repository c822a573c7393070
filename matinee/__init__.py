"""Matinee: large-scale movie recommendations on Spark."""

import sys

from pyspark import cloudpickle

from matinee.models import (
    ContentModel,
    EnsembleModel,
    FactorModel,
    HybridModel,
    NeighborModel,
    load_model,
    save_model,
)
from matinee.operators.matrix import RatingMatrix
from matinee.operators.text import TextIndex
from matinee.runtime import create_session, local_session

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ContentModel",
    "EnsembleModel",
    "FactorModel",
    "HybridModel",
    "NeighborModel",
    "RatingMatrix",
    "TextIndex",
    "create_session",
    "load_model",
    "local_session",
    "save_model",
]
