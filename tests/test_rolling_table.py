"""Test that iteration checkpoints are stored compactly."""

from pathlib import Path

import numpy as np

from matinee.sources import files


def test_checkpoint_compresses_scattered_zeros(spark, monkeypatch, tmp_path: Path):
    monkeypatch.setattr(files, "scratch_folder", lambda *_: str(tmp_path / "state"))
    payload = (
        np.maximum(np.random.default_rng(0).normal(size=100_000), 0)
        .astype(np.float32)
        .tobytes()
    )
    stored = files.IterationCheckpoint(spark).replace(
        spark.createDataFrame([(payload,)], "part binary").coalesce(1)
    )
    assert stored.first().part == payload
    assert sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    ) < 0.62 * len(payload)
