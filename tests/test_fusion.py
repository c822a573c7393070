"""Tests for recommendation list fusion, both standalone and within hybrid and ensemble models."""

import pytest

from matinee import ContentModel, EnsembleModel, FactorModel, HybridModel, NeighborModel
from matinee.models import NotFittedError, build_model
from matinee.operators import fusion
from tests import samples
from tests.comparing import assert_rows_equal, collect_rows
from tests.samples import create_df, create_ratings_df

CANDIDATES = [
    ("a", 1, 10, 5.0),
    ("a", 1, 10, 5.0),
    ("a", 1, 11, 4.0),
    ("a", 1, 12, 4.0),
    ("a", 1, 13, float("nan")),
]
CANDIDATES += [
    ("b", 1, 10, 3.0),
    ("c", 1, 14, 4.0),
    ("c", 1, 15, float("inf")),
    ("c", 2, 10, 1.0),
]


@pytest.fixture(scope="module")
def lists(spark):
    return fusion.rank_candidates(
        create_df(spark, "model_name user_id item_id score", CANDIDATES), 30
    )


@pytest.fixture(scope="module")
def hybrid(spark):
    model = build_model(
        "hybrid", n_factors=3, k_neighbors=5, stop_words=samples.STOP_WORDS
    )
    return model.fit(
        spark.createDataFrame(samples.ratings()),
        spark.createDataFrame(samples.movies()),
    )


def test_weighted_fusion_treats_missing_scores_as_zero(lists):
    fused_df = fusion.fuse_weighted(lists, {"a": 0.5, "b": 1.0}, 2)
    assert_rows_equal(fused_df, [(1, 1, 10, 5.5, 5.0, 3.0), (1, 2, 11, 2.0, 4.0, None)])


def test_mixed_fusion_does_not_backfill_short_lists(lists):
    expected = [
        (1, 1, 10, 5.0, "a"),
        (1, 2, 11, 4.0, "a"),
        (1, 3, 14, 4.0, "c"),
        (2, 1, 10, 1.0, "c"),
    ]
    assert_rows_equal(fusion.fuse_mixed(lists, ["a", "b", "c"], 4), expected)


@pytest.mark.parametrize(("n_rated", "item", "source"), [(9, 14, "c"), (10, 10, "b")])
def test_switching_threshold_is_ten_rated_movies(spark, lists, n_rated, item, source):
    counts_df = spark.range(1, 2).selectExpr("id AS user_id", f"{n_rated} AS n_rated")
    fused_df = fusion.fuse_switching(lists, counts_df, "b", "c").select(
        "user_id", "item_id", "source", "n_rated"
    )
    assert_rows_equal(fused_df, [(1, item, source, n_rated), (2, 10, "c", 0)])


def test_rank_vote_awards_fewer_points_for_short_lists(lists):
    assert_rows_equal(
        fusion.rank_vote(lists, 3),
        [(1, 1, 10, 4), (1, 2, 11, 2), (1, 3, 12, 1), (2, 1, 10, 1)],
    )


def test_score_vote_breaks_ties_by_vote_count(lists):
    assert_rows_equal(
        fusion.score_vote(lists, 2),
        [(1, 1, 10, 4.0, 2), (1, 2, 11, 4.0, 1), (2, 1, 10, 1.0, 1)],
    )


def test_switching_hybrid_routes_users_by_rating_count(spark, hybrid):
    active_user_df, cold_start_user_df = (
        create_df(spark, "user_id", [(user,)])
        for user in (samples.USERS[0], samples.STEADY_USER)
    )
    expected = collect_rows(
        hybrid.members["mf_svd"].recommend(active_user_df, 3)
    ) + collect_rows(hybrid.members["content"].recommend(cold_start_user_df, 3))
    recs_df = hybrid.with_method("switching").recommend(
        active_user_df.union(cold_start_user_df), 3
    )
    assert_rows_equal(recs_df.drop("source", "n_rated"), [row[:4] for row in expected])


def test_single_member_score_ensemble_matches_its_member(spark, hybrid):
    users_df = create_df(spark, "user_id", [(0,), (samples.NEWCOMER,)])
    member = hybrid.members["cf_user"]
    recs_df = EnsembleModel("score", {"only": member}).recommend(users_df, 4)
    assert_rows_equal(
        recs_df.drop("vote_count"), member.recommend(users_df, 4).drop("source")
    )


def test_explanation_text_matches_structured_columns(spark, hybrid):
    pairs_df = create_df(
        spark,
        "user_id item_id",
        [(user, item) for user in (0, samples.NEWCOMER) for item in samples.ITEMS],
    )
    rows = hybrid.explain(pairs_df).collect()
    assert {len(row.reasons) for row in rows} == {0, 1, 2}
    for row in rows:
        assert row.cf_reason == (row.cf_score > 3.5)
        assert len(row.reasons) == row.cf_reason + (row.liked_item_id is not None)
        assert not row.cf_reason or f"{row.cf_score:.2f}" in row.reasons[0]
        assert (
            row.liked_item_id is None
            or f"movie {row.liked_item_id}," in row.reasons[-1]
        )


@pytest.mark.parametrize(
    "model", [NeighborModel, FactorModel, ContentModel, HybridModel, EnsembleModel]
)
def test_models_raise_on_unknown_method_or_use_before_fit(spark, model):
    with pytest.raises(ValueError, match="Unknown"):
        model(method="guess")
    with pytest.raises(NotFittedError):
        model().recommend(create_df(spark, "user_id", [(1,)]))


def test_hybrid_predict_is_not_implemented(spark, hybrid):
    with pytest.raises(NotImplementedError):
        hybrid.predict(create_df(spark, "user_id item_id", [(1, 1)]))


@pytest.mark.parametrize(
    "fuse",
    [
        lambda df: fusion.fuse_weighted(df, {"a": 1.0}),
        fusion.rank_vote,
        fusion.score_vote,
    ],
)
def test_ranking_and_fusing_candidates_takes_one_shuffle(spark, capsys, fuse):
    fuse(
        fusion.rank_candidates(
            create_df(spark, "model_name user_id item_id score", CANDIDATES), 30
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_switching_hybrid_fits_neighbor_model_lazily(spark):
    ratings_df = create_ratings_df(spark, [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0)])
    model = HybridModel("switching").fit(
        ratings_df, create_df(spark, "item_id title", [(1, "Alpha"), (2, "Beta")])
    )
    neighbor_model = model.members["cf_user"]
    assert_rows_equal(
        model.recommend(ratings_df).select("user_id", "item_id"), [(2, 2)]
    )
    assert model.is_fitted and "_vectors" not in vars(neighbor_model)
    assert_rows_equal(
        neighbor_model.predict(create_df(spark, "user_id item_id", [(2, 2)])),
        [(2, 2, 3.0)],
    )
