"""Persistence for factor models, with reuse to avoid retraining."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.factorization import FactorModel, TrainingSet
from shelfrank.settings import AlsParams, Rules, Split
from shelfrank.sources.inputs import read_input
from shelfrank.sources.tables import FULL, Workspace


class StoredModel(NamedTuple):
    """A model read from the store, and whether it was reused rather than newly trained."""

    name: str
    model: FactorModel
    was_loaded: bool


def read_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Read the pretrained model from the user and product factor input tables."""
    return FactorModel(
        read_input(spark, data_dir, "saved_user_factors"),
        read_input(spark, data_dir, "saved_product_factors"),
    )


def model_name(params: AlsParams, rules: Rules, split: Split | None = None) -> str:
    """Build a name from the parameters, split and filters, such as ``ALS_r25_i30_l1.0e-02_a6.0e+01_eval_out_1yr``."""
    return rules.tag(f"{params.name}_{split.name}" if split else params.name)


class ModelStore:
    """Versioned models under ``models/<name>``, each with user and product factors, id mappings and parameters."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def load_or_train(
        self, name: str, training_set: TrainingSet, params: AlsParams
    ) -> StoredModel:
        """Load the committed model for this training set and these parameters, or train and save one if none exists.

        The name is a human-readable label. The cache key is the exact parameters plus a training data fingerprint.
        """
        cache_key = {"params": asdict(params), "ratings": training_set.fingerprint}
        versions = self.workspace.folder(f"models/{name}")
        model_dir, was_loaded = versions.reuse_or_write(
            cache_key, lambda path: self._write(training_set.fit(params), path)
        )
        return StoredModel(name, self._read(model_dir), was_loaded)

    def save(self, name: str, model: FactorModel, metadata: dict) -> FactorModel:
        """Save a new version of a model and return it reloaded from storage. Earlier versions are retained."""
        with self.workspace.folder(f"models/{name}").commit(
            FULL, None, metadata
        ) as model_dir:
            self._write(model, model_dir)
        return self._read(model_dir)

    def load(self, name: str) -> FactorModel:
        """Load the latest committed version of the named model."""
        commits = self.workspace.folder(f"models/{name}").commits()
        if not commits:
            raise FileNotFoundError(f"no model named {name} in {self.workspace.root}")
        return self._read(commits[-1].folder)

    def _write(self, model: FactorModel, model_dir: str) -> None:
        factors = model._asdict()
        map_concurrently(
            self.workspace.spark,
            lambda field: factors[field].write.parquet(f"{model_dir}/{field}"),
            factors,
        )

    def _read(self, model_dir: str) -> FactorModel:
        return FactorModel(
            *(
                self.workspace.spark.read.parquet(f"{model_dir}/{field}")
                for field in FactorModel._fields
            )
        )
