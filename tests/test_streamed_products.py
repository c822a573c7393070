"""Test that streamed matrix products give the same factors as blocked ones, without shuffling vectors to blocks."""

import numpy as np
import pyarrow as pa
import pytest

from matinee import FactorModel, RatingMatrix
from matinee.operators import grid, products, streamed_products
from matinee.sources import files
from tests import samples
from tests.samples import create_ratings_df
from tests.test_factors import collect_factor_matrices


@pytest.mark.parametrize("method", ["svd", "nmf"])
def test_streamed_factors_match_blocked_factors(spark, task_sizes, monkeypatch, method):
    matrix = RatingMatrix.of(spark.createDataFrame(samples.ratings()))
    expected = collect_factor_matrices(
        FactorModel(method, n_factors=4, max_iterations=3).fit(matrix)
    )
    task_sizes(routed_products=0, tile_entries=700)
    monkeypatch.delattr(products, "map_tiles")
    for streamed, blocked in zip(
        collect_factor_matrices(
            FactorModel(method, n_factors=4, max_iterations=3).fit(matrix)
        ),
        expected,
    ):
        np.testing.assert_allclose(streamed, blocked, atol=1e-5)


def test_all_zero_rows_get_zero_vectors(spark, task_sizes):
    task_sizes(routed_products=0)
    model = FactorModel("svd").fit(
        create_ratings_df(spark, [(1, 1, 4.0), (1, 2, 4.0), (2, 3, 2.0)])
    )
    assert [factors.tolist() for factors in collect_factor_matrices(model)] == [
        [[0, 0]] * 2,
        [[0, 0]] * 3,
    ]


def test_fit_deletes_only_its_own_stale_checkpoints(
    spark, task_sizes, monkeypatch, tmp_path
):
    task_sizes(routed_products=0)
    dir_names = map(str, range(7))
    monkeypatch.setattr(
        files, "scratch_folder", lambda *_: str(tmp_path / next(dir_names))
    )
    (tmp_path / "other").mkdir()
    matrix = RatingMatrix.of(spark.createDataFrame(samples.ratings()))
    user_factors, _ = collect_factor_matrices(
        FactorModel("svd", n_factors=4, max_iterations=2).fit(matrix)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["2", "3", "other"]
    assert len(user_factors) == matrix.count("user")


def test_partial_product_sum_is_order_independent():
    rng, ids = np.random.default_rng(0), np.arange(40)
    values = rng.normal(size=(30, 40))
    factors = rng.normal(size=(40, 5)).astype(np.float32)
    rows, columns = np.nonzero(values)
    entries = {
        "tile": 0 * rows,
        "id": rows,
        "other_tile": columns % 4,
        "other_id": columns,
        "value": values.ravel(),
    }
    factor_blocks = {
        tile: grid.to_bytes(
            grid.to_single_row_table(id=ids[tile::4], factors=factors[tile::4])
        )
        for tile in range(4)
    }
    sub_blocks = streamed_products._split_into_sub_blocks(pa.table(entries))
    pairs = [
        (pa.scalar(grid.to_bytes(block)), pa.scalar(factor_blocks.get(block_id)))
        for block_id, block in sub_blocks
    ]
    norms = np.linalg.norm(factors, axis=0)
    forward, reverse = (
        streamed_products._sum_partial_products(iter(inputs), 5, norms)[1].product
        for inputs in (pairs, pairs[::-1])
    )
    np.testing.assert_array_equal(forward, reverse)
    np.testing.assert_allclose(forward, values @ factors, atol=1e-12)
