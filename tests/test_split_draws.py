"""Test that the long hashes used as random sort keys for a split are never shuffled."""

import pytest

from matinee.operators.splits import kfold_split, train_test_split
from tests import samples


@pytest.mark.parametrize("split", [train_test_split, kfold_split])
def test_sort_hashes_are_computed_after_shuffle(spark, capsys, split):
    split(spark.createDataFrame(samples.ratings())).explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange"
    )
    assert "md5" in post_shuffle_plan and "md5" not in pre_shuffle_plan
