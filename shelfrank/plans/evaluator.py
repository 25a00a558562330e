"""Strategy evaluation on a single holdout. Ground truth, pools and encoded ratings are built once and reused."""

from collections.abc import Sequence
from dataclasses import asdict
from time import monotonic
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit, size

from shelfrank.concurrency import locked_cached_property
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.holdout import BlendBasis, GroundTruth, Holdout
from shelfrank.operators.metrics import (
    with_average_precision,
    precision_summary,
    compute_prediction_error,
)
from shelfrank.scratch import materialize
from shelfrank.settings import AlsParams
from shelfrank.sources.models import ModelStore, StoredModel, model_name
from shelfrank.sources.results import ResultLog, load_or_build_ground_truth
from shelfrank.sources.tables import Workspace

MAP, RMSE = "map", "rmse"
METRICS = (MAP, RMSE)
# Scores within this tolerance are treated as tied.
SCORE_TOLERANCE = 1e-9


class EvaluationResult(NamedTuple):
    """Evaluation metrics for one strategy. Metrics that were not computed are ``None``.

    Attributes:
        lists: The recommendation lists that were evaluated.
        cohort_map: Mean average precision over the ``n_users`` returning users.
        n_dormant: Number of dormant users included in ``map_at_5``. They get lists too but buy nothing, so score 0.
        rmse: RMSE of the clipped predictions on the ``n_pairs`` purchased pairs that the model can score.
        n_hits: Number of recommendation slots whose product was purchased in the test period.
        n_modelled: Number of users with at least one model recommendation.
    """

    model_name: str
    lists: DataFrame | None = None
    n_users: int | None = None
    cohort_map: float | None = None
    n_dormant: int | None = None
    n_pairs: int | None = None
    rmse: float | None = None
    n_hits: int | None = None
    n_modelled: int | None = None

    @property
    def map_at_5(self) -> float | None:
        """The mean average precision over returning and dormant users combined."""
        return (
            self.cohort_map * self.n_users / (self.n_users + self.n_dormant)
            if self.n_users
            else None
        )


def evaluate_lists(name: str, recs: DataFrame, actual: DataFrame) -> EvaluationResult:
    """Evaluate one list per user against distinct (user_id, product_id) pairs, with no dormant-user adjustment."""
    is_modelled = size("picks") > 0 if "picks" in recs.columns else lit(False)
    user_scores = with_average_precision(
        recs.select("user_id", is_modelled.alias("is_modelled"), "products"), actual
    )
    summary = user_scores.agg(
        *precision_summary(), count_if("is_modelled").alias("n_modelled")
    ).first()
    return EvaluationResult(name, recs, n_dormant=0, **summary.asDict())


class Evaluator:
    """Evaluates strategies on a holdout's full cohort and records each result in the workspace."""

    def __init__(self, holdout: Holdout, workspace: Workspace):
        self.holdout = holdout
        self.workspace = workspace

    @locked_cached_property
    def truth(self) -> GroundTruth:
        """The ground truth, reused from the workspace where possible."""
        return load_or_build_ground_truth(self.workspace, self.holdout)

    def train(self, params: AlsParams) -> StoredModel:
        """Train a model on the core training set, or load it from the workspace if available."""
        name = model_name(params, self.holdout.log.rules, self.holdout.split)
        return ModelStore(self.workspace).load_or_train(
            name, self.holdout.training_set, params
        )

    def precision(self, recs: DataFrame, *extra_cols: str) -> DataFrame:
        """Compute each list's average precision. ``extra_cols`` are additional key or pass-through columns."""
        return with_average_precision(
            recs.select("user_id", *extra_cols, "products"), self.truth.actual
        )

    def score_lists(self, name: str, recs: DataFrame) -> EvaluationResult:
        """Evaluate one list per user for any subset of the cohort, without recording the result."""
        result = evaluate_lists(name, recs, self.truth.actual)
        dormant_percent = (
            self.holdout.log.rules.dormant_percent if self._has_dormant_users else 0
        )
        return result._replace(n_dormant=result.n_users * dormant_percent // 100)

    def score_best_sellers(self, strategy: str) -> EvaluationResult:
        """Evaluate the ``baseline`` or ``only_custom_BS`` strategy."""
        start_time = monotonic()
        recs = self.holdout.best_seller_lists(self.truth.cohort, strategy)
        return self.record(self.score_lists(strategy, recs), start_time)

    def score_model(
        self, name: str, model: FactorModel, metrics: Sequence[str] = (MAP,)
    ) -> EvaluationResult:
        """Compute the MAP of a model's blended lists, the RMSE of its predictions, or both."""
        start_time = monotonic()
        result = EvaluationResult(name)
        if MAP in metrics:
            recs = self.holdout.blended_lists(
                self.truth.cohort, model, self._blend_basis
            )
            result = self.score_lists(name, materialize(recs))
        if RMSE in metrics:
            error_stats = compute_prediction_error(
                model.predict(self._test_pairs)
            ).first()
            result = result._replace(n_pairs=error_stats.n_pairs, rmse=error_stats.rmse)
        return self.record(result, start_time)

    def score_trained(
        self, params: AlsParams, metrics: Sequence[str] = (MAP,)
    ) -> EvaluationResult:
        """Train or load the model with the given parameters, then evaluate it."""
        stored_model = self.train(params)
        return self.score_model(stored_model.name, stored_model.model, metrics)

    def record(self, result: EvaluationResult, start_time: float) -> EvaluationResult:
        """Append a result to the results table, along with the split and rules used."""
        config = {"split": self.holdout.split.name, **asdict(self.holdout.log.rules)}
        config_str = " ".join(f"{name}={value}" for name, value in config.items())
        ResultLog(self.workspace).record(
            result.model_name, config_str, start_time, result.map_at_5, result.rmse
        )
        return result

    @locked_cached_property
    def _blend_basis(self) -> BlendBasis:
        basis = self.holdout.blend_basis(self.truth.cohort)
        return basis._replace(lists=materialize(basis.lists))

    @locked_cached_property
    def _test_pairs(self) -> DataFrame:
        return materialize(self.holdout.test_pairs())

    @locked_cached_property
    def _has_dormant_users(self) -> bool:
        return not self.holdout.log.dormant_users.isEmpty()
