"""Hybrid recommender built from two neighbour tables and a popularity ranking."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.feedback.interactions import PAIR_KEYS
from nextreel.operators.partitioning import union_by_name
from nextreel.operators.ranking import collect_ordered_list
from nextreel.recommend.lists import (
    LIST_LENGTH,
    recommend_popular,
    popular_titles,
    recommend,
)
from nextreel.recommend.neighbors import (
    compute_audience_neighbors,
    content_neighbors,
    get_recent_interactions,
)
from nextreel.recommend.reasons import explain
from nextreel.recommend.scoring import ALPHA, SIDES, compute_blended_scores
from nextreel.session import run_concurrently
from nextreel.sources.scratch import materialize
from nextreel.sources.store import Commit, Snapshot

MODELS = ("hybrid", "popular")

# At or above this fraction of all users, scoring everyone is cheaper than filtering with a join.
FULL_SCAN_USER_RATIO = 0.9

_MODEL_TABLES = ("collaborative_neighbors", "content_neighbors", "popular_titles")


@dataclass(frozen=True)
class HybridModel:
    """A trained model that can score any history, including interactions added after training."""

    collaborative: DataFrame
    content: DataFrame
    popular: DataFrame
    # Set by ``fit`` so that scoring the training data can skip recounting history lengths.
    trained_on: DataFrame | None = None
    longest_history: float = math.inf

    @classmethod
    def fit(
        cls, interactions: DataFrame, titles: DataFrame, commit: Commit | None = None
    ) -> "HybridModel":
        """Train on materialized ``interactions``, saving to ``commit`` or else to scratch space."""

        def save_table(name: str, df: DataFrame) -> DataFrame:
            return materialize(df) if commit is None else commit.write(name, df)

        def fit_collaborative() -> tuple[DataFrame, int]:
            recent, longest_history = get_recent_interactions(interactions)
            return (
                save_table(
                    "collaborative_neighbors", compute_audience_neighbors(recent)
                ),
                longest_history,
            )

        (collaborative, longest_history), content, popular = run_concurrently(
            interactions.sparkSession,
            fit_collaborative,
            lambda: save_table("content_neighbors", content_neighbors(titles)),
            lambda: save_table("popular_titles", popular_titles(interactions)),
        )
        return cls(collaborative, content, popular, interactions, longest_history)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "HybridModel":
        """Load a model saved by ``fit``."""
        return cls(*[snapshot.read(name) for name in _MODEL_TABLES])

    def best_scores(
        self,
        users: DataFrame,
        interactions: DataFrame,
        k: int,
        alpha: float = ALPHA,
        other_alphas: Sequence[float] = (),
    ) -> DataFrame:
        """Return blended scores for ``users``, pruned to those that can affect a top-``k`` list."""
        histories = _get_interactions_for_users(users, interactions)
        longest_history = self._longest_in(interactions)
        neighbor_tables = self.collaborative, self.content
        return compute_blended_scores(
            histories, *neighbor_tables, alpha, k, other_alphas, longest_history, users
        )

    def recommend(
        self,
        users: DataFrame,
        interactions: DataFrame,
        k: int = LIST_LENGTH,
        alpha: float = ALPHA,
    ) -> DataFrame:
        """Return recommendations for ``users`` as ``(user_id, rank, item_id, score, source)``."""
        scores = self.best_scores(users, interactions, k, alpha).select(
            *PAIR_KEYS, "score"
        )
        return recommend(users.select("user_id"), scores, self.popular, interactions, k)

    def with_baseline(
        self, users: DataFrame, interactions: DataFrame, k: int = LIST_LENGTH
    ) -> DataFrame:
        """Return ``hybrid`` and baseline ``popular`` recommendations, labelled by ``model``."""
        recommendations_by_model = {
            "hybrid": self.recommend(users, interactions, k),
            "popular": recommend_popular(
                users.select("user_id"), self.popular, interactions, k
            ),
        }
        return union_by_name(
            recommendations_by_model[model].select(
                F.lit(model).alias("model"), "user_id", "rank", "item_id"
            )
            for model in MODELS
        )

    def reasons(self, recommendations: DataFrame, interactions: DataFrame) -> DataFrame:
        """For each hybrid row, return the top contributing watched title per neighbour table."""
        items_by_user = materialize(
            recommendations.filter("source = 'hybrid'")
            .groupBy("user_id")
            .agg(collect_ordered_list("item_id", "rank").alias("listed"))
        )
        neighbor_tables = dict(zip(SIDES, (self.collaborative, self.content)))
        histories = _get_interactions_for_users(items_by_user, interactions)
        longest_history = self._longest_in(interactions)
        return explain(items_by_user, histories, neighbor_tables, longest_history)

    def _longest_in(self, interactions: DataFrame) -> float:
        return self.longest_history if interactions is self.trained_on else math.inf


def _get_interactions_for_users(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Materialize the pairs for ``users``, or return ``interactions`` if that is nearly everyone."""
    [n_total_users] = interactions.agg(F.approx_count_distinct("user_id", 0.02)).first()
    if users.count() >= FULL_SCAN_USER_RATIO * n_total_users:
        return interactions
    return materialize(interactions.select(*PAIR_KEYS).join(users, "user_id", "semi"))
