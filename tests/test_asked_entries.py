"""Tests that filtering vector entries by ID does not shuffle the entries."""

from matinee import RatingMatrix
from matinee.operators.inverted_index import RatingVectors
from tests import samples


def test_filtering_entries_by_small_id_set_avoids_shuffle(spark, settings, capsys):
    vectors = RatingVectors.of(
        RatingMatrix.of(spark.createDataFrame(samples.ratings())), "item"
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = vectors.entries_of(
        vectors.entries.select("id").where("id % 2 = 0").distinct()
    )
    actual.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected = vectors.entries.where("id % 2 = 0").select(*actual.columns)
    assert sorted(actual.collect()) == sorted(expected.collect())
