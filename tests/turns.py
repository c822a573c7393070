"""Test stubs for measuring how many steps of a job run concurrently."""

import time
from typing import Any

from matinee import RatingMatrix
from tests import samples


class ConcurrencyTracker:
    """Record in ``at_once`` how many steps are running as each step finishes, including that step."""

    def __init__(self):
        self.running, self.at_once = [], []

    def returning(self, result: Any):
        def run_step(*_):
            self.running.append(result)
            time.sleep(0.3)
            self.at_once.append(len(self.running))
            self.running.pop()
            return result

        return run_step


def create_large_matrix(spark, task_sizes) -> RatingMatrix:
    """Build the sample rating matrix, lowering the tile size so that it is treated as large."""
    task_sizes(tile_entries=100)
    return RatingMatrix.of(spark.createDataFrame(samples.ratings()))
