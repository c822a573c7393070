"""Dense, single-process reference implementations of the models, used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# Maps each user to (item_id, score) pairs in descending score order.
RankedLists = dict[int, list[tuple[int, float]]]


def valid(ratings: pa.Table) -> pd.DataFrame:
    rows = ratings.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get).dropna(
        subset=["user_id", "item_id"]
    )
    return rows[rows.rating.between(1, 5)].astype(
        {"user_id": "int64", "item_id": "int64"}
    )


def filter_by_min_count(rows: pd.DataFrame, min_count: int) -> pd.DataFrame:
    for key in ("user_id", "item_id"):
        rows = rows[rows.groupby(key).rating.transform("size") >= min_count]
    return rows


def shuffle_rows(rows: pd.DataFrame) -> pd.DataFrame:
    timestamps = rows.rated_at.astype("string").fillna("")
    hash_inputs = (
        f"42|{user}|{item}|{ts}"
        for user, item, ts in zip(rows.user_id, rows.item_id, timestamps)
    )
    hashes = [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]
    return rows.assign(draw=hashes).sort_values(["draw", "rating"]).drop(columns="draw")


def split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split into train and test sets, holding out 20% of each user's ratings."""
    rows = shuffle_rows(rows)
    user_counts = rows.groupby("user_id").rating.transform("size")
    is_test = (rows.groupby("user_id").cumcount() * 5 < user_counts) & (user_counts > 1)
    return rows[~is_test], rows[is_test]


def folds(
    rows: pd.DataFrame, n_folds: int = 5
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    rows = shuffle_rows(rows)
    fold_ids = np.minimum(np.arange(len(rows)) // (len(rows) // n_folds), n_folds - 1)
    return [
        (rows[fold_ids != fold_id], rows[fold_ids == fold_id])
        for fold_id in range(n_folds)
    ]


def select_top_n(
    ids: Sequence[int], scores: Sequence[float], n: int
) -> list[tuple[int, float]]:
    ids, scores = np.asarray(ids), np.asarray(scores, dtype=float)
    return [
        (int(ids[i]), float(scores[i])) for i in np.lexsort((ids, -scores.round(9)))[:n]
    ]


def to_ranked_rows(rankings: RankedLists) -> list[tuple]:
    return [
        (key, rank, *entry)
        for key, entries in rankings.items()
        for rank, entry in enumerate(entries, start=1)
    ]


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


class DenseCatalogue:
    """Dense TF-IDF movie ``vectors``, with rows aligned to ``ids``."""

    def __init__(
        self, movies: pa.Table, stop_words: Iterable[str], max_terms: int = 1000
    ):
        stop_words, bags = set(stop_words), []
        for movie in movies.to_pylist():
            year = (
                None
                if movie["release_year"] is None
                else f"year_{movie['release_year']}"
            )
            text = " ".join(
                filter(None, (movie["genres"], movie["title"], year))
            ).lower()
            words = [
                word for word in re.findall(r"\w\w+", text) if word not in stop_words
            ]
            bags.append(
                Counter(words + [" ".join(bigram) for bigram in pairwise(words)])
            )
        corpus_counts = Counter(term for bag in bags for term in bag.elements())
        terms = sorted(corpus_counts, key=lambda term: (-corpus_counts[term], term))[
            :max_terms
        ]
        term_freqs = np.array([[bag.get(term, 0) for term in terms] for bag in bags])
        self.ids = pd.Index(movies["item_id"].to_numpy())
        self.vectors = unit_rows(
            term_freqs
            * (np.log((1 + len(bags)) / (1 + (term_freqs > 0).sum(axis=0))) + 1)
        )

    def similar(self, n: int) -> RankedLists:
        similarities = self.vectors @ self.vectors.T
        ids = self.ids
        return {
            item: select_top_n(ids[ids != item], row[ids != item], n)
            for item, row in zip(ids, similarities)
        }

    def vectors_of(self, item_ids: Iterable[int]) -> np.ndarray:
        indices = self.ids.get_indexer(list(item_ids))
        return self.vectors[indices[indices >= 0]]


class DenseRatingMatrix:
    """Dense user-item matrix built from valid rating ``rows``, with methods that score every user-movie pair."""

    def __init__(self, rows: pd.DataFrame):
        pivot = (
            rows.groupby(["user_id", "item_id"]).rating.mean().unstack(fill_value=0.0)
        )
        self.rows = rows
        self.users = pivot.index
        self.items = pivot.columns
        self.cells = pivot.to_numpy()
        self.seen = self.cells > 0
        self.user_means = rows.groupby("user_id").rating.mean().to_numpy()[:, None]
        self.item_means = rows.groupby("item_id").rating.mean().to_numpy()[:, None]
        self.centered = (self.cells - self.user_means) * self.seen

    def similarity(
        self, side: str, min_common: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cosine similarities (0 on the diagonal and for overlaps below ``min_common``) and overlap counts."""
        normalized = unit_rows(self.cells if side == "user" else self.cells.T)
        n_common = np.sign(normalized) @ np.sign(normalized).T
        np.fill_diagonal(n_common, 0)
        return normalized @ normalized.T * (n_common >= min_common), n_common.astype(
            int
        )

    def nearest(self, side: str, k: int) -> RankedLists:
        ids = self.users if side == "user" else self.items
        return {
            key: select_top_n(ids[row > 0], row[row > 0], k)
            for key, row in zip(ids, self.similarity(side)[0])
        }

    def neighbor_scores(
        self, side: str, k: int = 50, min_common: int = 1
    ) -> np.ndarray:
        user_based = side == "user"
        similarities, _ = self.similarity(side, min_common)
        ratings, seen = (
            (self.centered, self.seen) if user_based else (self.cells.T, self.seen.T)
        )
        scores = np.repeat(
            self.user_means if user_based else self.item_means, ratings.shape[1], axis=1
        )
        for column, has_rating in enumerate(seen.T):
            weights = similarities[has_rating].T
            np.put_along_axis(
                weights,
                np.argsort(-weights.round(9), axis=1, kind="stable")[:, k:],
                0,
                axis=1,
            )
            has_neighbors = weights.any(axis=1)
            weighted_mean = (
                weights[has_neighbors]
                @ ratings[has_rating, column]
                / weights[has_neighbors].sum(axis=1)
            )
            scores[has_neighbors, column] = (
                weighted_mean + user_based * scores[has_neighbors, column]
            )
        return (scores if user_based else scores.T).clip(1, 5)

    @cached_property
    def right_vectors(self) -> np.ndarray:
        return np.linalg.eigh(self.centered.T @ self.centered)[1][:, ::-1]

    def svd_scores(self, n_factors: int = 50) -> np.ndarray:
        components = np.ascontiguousarray(self.right_vectors[:, :n_factors])
        return self.user_means + self.centered @ components @ components.T

    def nmf_scores(self, n_factors: int = 50, iterations: int = 200) -> np.ndarray:
        """Compute NMF scores by coordinate descent with NNDSVD init, using far more iterations than the library."""
        target = np.maximum(self.centered, 0)
        right = np.linalg.eigh(target.T @ target)[1][:, ::-1][
            :, : min(n_factors, *target.shape)
        ].copy()
        left = target @ right
        pos_norms, neg_norms = (
            np.linalg.norm((sign * left).clip(0), axis=0)
            * np.linalg.norm((sign * right).clip(0), axis=0)
            for sign in (1, -1)
        )
        user_factors, item_factors = (
            (np.where(pos_norms >= neg_norms, 1, -1) * x).clip(0) for x in (left, right)
        )
        for _ in range(iterations):
            for updated, fixed, rows in (
                (user_factors, item_factors, target),
                (item_factors, user_factors, target.T),
            ):
                gram, product = fixed.T @ fixed, rows @ fixed
                for factor in np.flatnonzero(np.diag(gram) > 1e-20):
                    step = (product[:, factor] - updated @ gram[factor]) / gram[
                        factor, factor
                    ]
                    updated[:, factor] = (updated[:, factor] + step).clip(0)
        return self.user_means + user_factors @ item_factors.T

    def predict(
        self, scores: np.ndarray, users: Sequence[int], items: Sequence[int]
    ) -> np.ndarray:
        user_idx = self.users.get_indexer(users)
        item_idx = self.items.get_indexer(items)
        known_user_scores = np.where(
            item_idx < 0,
            self.user_means[user_idx, 0],
            scores[user_idx, item_idx].clip(1, 5),
        )
        return np.where(user_idx < 0, self.rows.rating.mean(), known_user_scores)

    def errors(self, scores: np.ndarray, test: pd.DataFrame) -> dict[str, float]:
        error = (
            self.predict(scores, test.user_id, test.item_id) - test.rating.to_numpy()
        )
        return {"rmse": np.sqrt(np.mean(error**2)), "mae": np.abs(error).mean()}

    def lists(
        self,
        scores: np.ndarray,
        users: Iterable[int],
        n: int,
        exclude_seen: bool = True,
    ) -> RankedLists:
        rankings = dict.fromkeys(
            users, select_top_n(self.items, self.cells.mean(axis=0), n)
        )
        for user in self.users.intersection(list(rankings)):
            user_idx = self.users.get_loc(user)
            is_candidate = ~(self.seen[user_idx] & exclude_seen)
            rankings[user] = select_top_n(
                self.items[is_candidate], scores[user_idx, is_candidate], n
            )
        return rankings

    def content_lists(
        self,
        catalogue: DenseCatalogue,
        users: Iterable[int],
        n: int,
        exclude_seen: bool = True,
    ) -> RankedLists:
        ratings_by_item = self.rows.groupby("item_id").rating
        fallback_scores = ratings_by_item.mean()[ratings_by_item.size() >= 5]
        rankings = {}
        for user in users:
            history = self.rows[self.rows.user_id == user]
            liked_vectors = catalogue.vectors_of(history.item_id[history.rating >= 4])
            scores = fallback_scores
            if len(liked_vectors):
                (profile,) = unit_rows(liked_vectors.sum(axis=0, keepdims=True))
                scores = pd.Series(5 * (catalogue.vectors @ profile), catalogue.ids)
            scores = scores[~(scores.index.isin(history.item_id) & exclude_seen)]
            rankings[user] = select_top_n(scores.index, scores, n)
        return rankings


def fuse_weighted(
    rankings: Sequence[RankedLists],
    n: int,
    weights: Sequence[float] = (0.35, 0.35, 0.3),
) -> RankedLists:
    def get_weighted_scores(user: int) -> list[tuple[int, float]]:
        candidates = [lists[user][: 3 * n] for lists in rankings]
        return [
            (item, weight * score)
            for weight, entries in zip(weights, candidates)
            for item, score in entries
        ]

    return {
        user: _rank_by_total_score(get_weighted_scores(user), n) for user in rankings[0]
    }


def fuse_borda(rankings: Sequence[RankedLists], n: int) -> RankedLists:
    def assign_points(entries: list[tuple[int, float]]) -> list[tuple[int, int]]:
        return [
            (item, points)
            for points, (item, _) in enumerate(reversed(entries[: 2 * n]), start=1)
        ]

    return {
        user: _rank_by_total_score(
            [entry for lists in rankings for entry in assign_points(lists[user])], n
        )
        for user in rankings[0]
    }


def compute_list_metrics(
    long_recs: RankedLists,
    short_recs: RankedLists,
    train: pd.DataFrame,
    test: pd.DataFrame,
    catalogue: DenseCatalogue,
) -> dict[str, float]:
    """Compute counts, ranking metrics for ``long_recs``, and top-10 coverage and diversity for ``short_recs``."""
    metrics = {"n_train": len(train), "n_test": len(test)}
    relevant = test[test.rating >= 4].groupby("user_id").item_id.agg(set)
    ground_truth = {user: liked for user, liked in relevant.items() if long_recs[user]}
    n_relevant = np.array([len(liked) for liked in ground_truth.values()])
    for k in (5, 10, 20):
        hits = np.array(
            [
                sum(item in liked for item, _ in long_recs[user][:k])
                for user, liked in ground_truth.items()
            ]
        )
        user_metrics = {
            "precision": hits / k,
            "recall": hits / n_relevant,
            "f1": 2 * hits / (k + n_relevant),
        }
        metrics |= {
            f"{name}_at_{k}": values.mean() for name, values in user_metrics.items()
        }

    top_10_lists = [
        [item for item, _ in entries[:10]] for entries in short_recs.values()
    ]
    recommended = pd.Series([item for items in top_10_lists for item in items])
    counts = train.item_id.value_counts()
    list_vectors = [
        vectors
        for vectors in map(catalogue.vectors_of, top_10_lists)
        if len(vectors) > 1
    ]
    mean_similarities = [
        (rows @ rows.T)[np.triu_indices(len(rows), 1)].mean() for rows in list_vectors
    ]
    return metrics | {
        "unique_items": recommended.nunique(),
        "coverage": recommended.nunique() / len(counts),
        "avg_novelty": np.log2(counts.max() / recommended.map(counts))
        .fillna(10)
        .mean(),
        "n_evaluated": len(recommended),
        "intra_list_diversity": 1 - np.mean(mean_similarities),
    }


def _rank_by_total_score(
    entries: list[tuple[int, float]], n: int
) -> list[tuple[int, float]]:
    items, item_idx = np.unique([item for item, _ in entries], return_inverse=True)
    return select_top_n(
        items, np.bincount(item_idx, [score for _, score in entries]), n
    )
