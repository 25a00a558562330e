"""Storage for evaluation ground truth and the shared results table."""

from datetime import UTC, datetime
from time import monotonic

from pyspark.sql import DataFrame

from shelfrank.operators.holdout import GroundTruth, Holdout
from shelfrank.scratch import create_summary_df, write_parquet
from shelfrank.sources.tables import Workspace

RESULTS_TABLE = "evaluation_results"
RESULTS_SCHEMA = "recorded_at timestamp_ntz, model_name string, setting string, minutes double, map_at_5 double, rmse double"


def load_or_build_ground_truth(workspace: Workspace, holdout: Holdout) -> GroundTruth:
    """Load the ground truth for the holdout's split, filters and data, building and saving it if missing."""

    def write_ground_truth(path: str) -> None:
        cohort_df = write_parquet(
            holdout.cohort().select("user_id", "is_outlier"), f"{path}/cohort"
        )
        holdout.actual_pairs(cohort_df).write.parquet(f"{path}/actual")

    commit_dir, _ = workspace.folder(f"ground_truth/{holdout.name}").reuse_or_write(
        holdout.identity, write_ground_truth
    )
    return GroundTruth(
        workspace.spark.read.schema("user_id bigint, is_outlier boolean").parquet(
            f"{commit_dir}/cohort"
        ),
        workspace.spark.read.schema("user_id bigint, product_id string").parquet(
            f"{commit_dir}/actual"
        ),
    )


class ResultLog:
    """The workspace's append-only results table, with one row per evaluation."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.table(RESULTS_TABLE)

    def record(
        self,
        model_name: str,
        setting: str,
        start_time: float,
        map_at_5: float | None = None,
        rmse: float | None = None,
    ) -> None:
        """Append a result. ``start_time`` is the ``time.monotonic`` value at the start of the evaluation."""
        recorded_at = datetime.now(UTC).replace(tzinfo=None)
        elapsed_minutes = (monotonic() - start_time) / 60
        row = (recorded_at, model_name, setting, elapsed_minutes, map_at_5, rmse)
        self.table.append(create_summary_df(self.table.spark, [row], RESULTS_SCHEMA))

    def read(self) -> DataFrame:
        """Return all recorded results."""
        return self.table.read()
