"""Tests that the content model shuffles each rating once per step, not once per movie term or shard."""

import re

from matinee import ContentModel
from matinee.models import content
from matinee.operators import retrieval
from tests import samples


def fit_content_model(spark) -> ContentModel:
    ratings = spark.createDataFrame(samples.ratings())
    movies = spark.createDataFrame(samples.movies())
    return ContentModel(stop_words=samples.STOP_WORDS).fit(ratings, movies)


def test_building_profiles_does_not_shuffle_per_term_rows(spark, monkeypatch, capsys):
    original_materialize = content.materialize
    monkeypatch.setattr(
        content, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    fit_content_model(spark)
    user_exchanges = re.findall(
        r"Exchange hashpartitioning\(user_id.*", capsys.readouterr().out
    )
    assert len(user_exchanges) == 1 and "term" not in user_exchanges[0]


def test_seen_movies_are_sent_only_to_each_users_initial_shard(
    spark, task_sizes, monkeypatch
):
    task_sizes(tile_entries=1000)
    model = fit_content_model(spark)
    exclusion_dfs = []
    original_search = retrieval._search
    monkeypatch.setattr(
        retrieval,
        "_search",
        lambda *args: exclusion_dfs.append(args[6]) or original_search(*args),
    )
    model.recommend(model.matrix.users, 3)
    excluded_pairs = exclusion_dfs[0].select("query_id", "item_id").collect()
    assert 0 < len(excluded_pairs) == len(set(excluded_pairs))
