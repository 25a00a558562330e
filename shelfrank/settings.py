"""Business rules and model parameters shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

SEED = 1313

# A recommendation list has five slots. By default, a model fills at most the first two.
LIST_LENGTH = 5
MODEL_SLOTS = 2

# By default, a user with three distinct purchases within three months is active.
ACTIVE_MIN_PURCHASES = 3
ACTIVE_WINDOW_MONTHS = 3

# An evaluation sample contains 1,000 returning users; dormant users are added at 15% of the scored user count.
SAMPLE_SIZE = 1000
DORMANT_PERCENT = 15

# Activity segments.
OUTLIER = "outlier"
NEW_USER = "new_user"
ACTIVE = "active"
INACTIVE = "inactive"

# Strategies: all-time best-sellers, best-sellers by segment, and segment best-sellers blended with recommendations
# from a model that is either trained on the log or supplied as input.
BASELINE = "baseline"
BY_SEGMENT = "only_custom_BS"
HYBRID = "hybrid"
SAVED_MODEL = "saved_model"
STRATEGIES = (BASELINE, BY_SEGMENT, HYBRID, SAVED_MODEL)

# ALS trainer implementations; see AlsParams.
BLOCKED = "blocked"
MLLIB = "mllib"
SPLIT = "split"


def validate_choice(option_name: str, value: str, allowed: Sequence[str]) -> None:
    """Fail fast with ``ValueError`` if ``value`` is not an allowed choice."""
    if value not in allowed:
        raise ValueError(
            f"unknown {option_name} {value!r}; choose from {', '.join(allowed)}"
        )


@dataclass(frozen=True)
class Rules:
    """Settings for filtering the purchase log and selecting best-sellers.

    Attributes:
        only_last_year: Keep only the calendar year ending at the log's latest purchase.
        remove_outliers: Exclude outliers (heavy buyers) from best-seller counts and training.
        sigma: Users more than this many standard deviations above the mean purchase count are outliers.
        as_of: Reference date whose midnight anchors the lookback windows of the three-month and one-week pools.
            ``None`` uses the log's last day.
        pool_size: Number of products in each best-seller pool.
        quartile_width: If set, the outlier threshold is instead this many IQRs above the upper quartile.
        active_purchases: Minimum number of distinct purchases for a user to be active.
        active_months: Length of the activity window in calendar months.
        model_slots: Number of leading slots in a list that a model may fill.
        outliers_as_new: Treat outliers as new users with no history when evaluating strategies that use no model.
        dormant_percent: Dormant users included in an evaluation, as a percentage of the scored users.
    """

    only_last_year: bool = True
    remove_outliers: bool = True
    sigma: float = 7
    as_of: date | None = None
    pool_size: int = 25
    quartile_width: float | None = None
    active_purchases: int = ACTIVE_MIN_PURCHASES
    active_months: int = ACTIVE_WINDOW_MONTHS
    model_slots: int = MODEL_SLOTS
    outliers_as_new: bool = True
    dormant_percent: int = DORMANT_PERCENT

    def __post_init__(self):
        if min(self.pool_size, self.active_purchases, self.active_months) < 1:
            raise ValueError(
                "pool_size, active_purchases and active_months must be at least 1"
            )
        if not 0 <= self.model_slots <= LIST_LENGTH:
            raise ValueError(f"model_slots must be from 0 to {LIST_LENGTH}")

    @property
    def filters(self) -> dict:
        """The row filter settings, which determine whether a stored artifact can be reused."""
        method, multiplier = (
            ("sigma", self.sigma)
            if self.quartile_width is None
            else ("quartile", self.quartile_width)
        )
        return {
            "only_last_year": self.only_last_year,
            method: float(multiplier) if self.remove_outliers else None,
        }

    def tag(self, name: str) -> str:
        """Suffix an artifact name with the enabled filters. The outlier threshold is included only if non-default."""
        if self.remove_outliers and self.quartile_width is not None:
            name += f"_iqr{self.quartile_width:g}"
        elif self.remove_outliers:
            name += "_out" if self.sigma == Rules.sigma else f"_out{self.sigma:g}"
        return name + "_1yr" if self.only_last_year else name


# Recurring reports on the closed log pin their pools to its cutoff date, regardless of late-arriving data.
CLOSED_LOG = Rules(as_of=date(2014, 6, 25))


@dataclass(frozen=True)
class Split:
    """A time-based train/test split. Bounds are UTC midnights: start inclusive, end exclusive, ``None`` unbounded."""

    name: str
    train_end: date
    test_start: date
    train_start: date | None = None
    test_end: date | None = None


MAIN_SPLIT = Split("eval", train_end=date(2014, 5, 15), test_start=date(2014, 5, 15))
# Fast but optimistic: it ignores earlier years, and the train and test periods overlap by four days.
SHORT_SPLIT = Split(
    "shorteval",
    train_start=date(2014, 1, 1),
    train_end=date(2014, 6, 5),
    test_start=date(2014, 6, 1),
)
SPLITS = {split.name: split for split in (MAIN_SPLIT, SHORT_SPLIT)}


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008).

    Attributes:
        rank: Number of latent factors per user and product.
        iterations: Number of ALS iterations; each updates both user and product factors.
        reg: L2 regularisation weight, per rating.
        alpha: Confidence added per unit of rating.
        seed: Random seed for factor initialisation.
        blocks: Number of MLlib user and product blocks; use about one per two million ratings. It affects factor
            initialisation, so it is never derived from the data or the cluster.
        trainer: ``blocked`` keeps user factors in place and shuffles per-product sums. ``mllib`` shuffles all factors
            in every iteration and processes all ratings for an id in one task. The slower ``split`` shuffles a vector
            per pair, but distributes even one user's ratings across many tasks. Each initialises factors differently.
    """

    rank: int = 25
    iterations: int = 30
    reg: float = 0.01
    alpha: float = 60.0
    seed: int = SEED
    blocks: int = 8
    trainer: str = BLOCKED

    def __post_init__(self):
        validate_choice("trainer", self.trainer, (BLOCKED, MLLIB, SPLIT))

    @property
    def name(self) -> str:
        """A short label for these parameters, such as ``ALS_r25_i30_l1.0e-02_a6.0e+01``."""
        return f"ALS_r{self.rank}_i{self.iterations}_l{self.reg:.1e}_a{self.alpha:.1e}"


def build_param_grid(
    ranks: Sequence[int],
    iterations: Sequence[int],
    regs: Sequence[float],
    alphas: Sequence[float],
    base: AlsParams,
) -> list[AlsParams]:
    """Return all distinct parameter combinations in ascending order, with the seed, blocks and trainer of ``base``."""
    combinations = sorted(set(product(ranks, iterations, regs, map(float, alphas))))
    return [
        AlsParams(*values, base.seed, base.blocks, base.trainer)
        for values in combinations
    ]
