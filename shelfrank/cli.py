"""Command-line interface: ``python -m shelfrank COMMAND --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from shelfrank.plans import (
    activity,
    campaigns,
    comparisons,
    estimates,
    evaluation,
    exploration,
    families,
    habits,
    holdout,
    incremental,
    ingestion,
    list_rules,
    modelling,
    predictions,
    preparation,
    recommendation,
    releases,
    tuning,
)
from shelfrank.plans.evaluator import METRICS
from shelfrank.session import build_session
from shelfrank.settings import SPLITS, STRATEGIES, AlsParams, Rules, Split
from shelfrank.sources.tables import Workspace
from shelfrank.streaming import log_files, sales, serving, users
from shelfrank.streaming.runner import Pace

Job = Callable[..., DataFrame]

JOB_MODULES = (
    activity,
    campaigns,
    comparisons,
    estimates,
    evaluation,
    exploration,
    families,
    habits,
    holdout,
    incremental,
    ingestion,
    list_rules,
    modelling,
    predictions,
    preparation,
    recommendation,
    releases,
    tuning,
    log_files,
    sales,
    serving,
    users,
)
# Options that match a field of one of these dataclasses are collected into the corresponding job argument.
SETTING_CLASSES = {"rules": Rules, "params": AlsParams, "pace": Pace}
# Maps (default job, option) to the job that runs instead when the option is set.
VARIANTS = {
    (recommendation.answer_requests, "user_id"): recommendation.answer_user,
    (evaluation.evaluate, "sample_size"): evaluation.evaluate_on_sample,
}
MAX_DISPLAY_ROWS = 20


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(func)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("name", None)
    job = discover_jobs()[name] if name else options.pop("job")
    job = next(
        (VARIANTS[job, option] for option in options if (job, option) in VARIANTS), job
    )
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    try:
        job_kwargs = _build_job_kwargs(job, options, output_dir)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session()
    result_df = job(spark, input_dir, **job_kwargs)
    if name:
        result_df = (
            Workspace(spark, output_dir).table(f"results/{name}").replace(result_df)
        )
    result_df.show(MAX_DISPLAY_ROWS, truncate=60)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_job_kwargs(job: Job, options: dict, output_dir: str) -> dict:
    """Build the job's keyword arguments from CLI options. Raise ``ValueError`` for options it does not support."""
    job_params = inspect.signature(job).parameters
    kwargs = dict(options)
    for param_name, settings_cls in SETTING_CLASSES.items():
        fields = [
            field
            for field in settings_cls.__dataclass_fields__
            if field in kwargs and field not in job_params
        ]
        if param_name in job_params:
            overrides = {field: kwargs.pop(field) for field in fields}
            # Without --as-of, the pools use the log's latest date, even in jobs that default to a fixed date.
            defaults = (
                Rules() if settings_cls is Rules else job_params[param_name].default
            )
            kwargs[param_name] = replace(defaults, **overrides)
    if unsupported := sorted(set(kwargs) - set(job_params)):
        raise ValueError(f"{job.__name__} has no setting for: {', '.join(unsupported)}")
    return kwargs | ({"output_dir": output_dir} if "output_dir" in job_params else {})


def _parse_date(text: str, *keywords: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not {', '.join(keywords)} or YYYY-MM-DD"
        ) from None


def _as_of(text: str) -> date | None:
    return None if text == "latest" else _parse_date(text, "latest")


def _split(text: str) -> Split:
    if text in SPLITS:
        return SPLITS[text]
    split_date = _parse_date(text, *SPLITS)
    return Split(text, train_end=split_date, test_start=split_date)


def _build_parser() -> argparse.ArgumentParser:
    # Omit unset options from the namespace so that each default is defined only once, by the job.
    def create_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(
            add_help=False, argument_default=argparse.SUPPRESS
        )

    rules = create_parent_parser()
    rules.add_argument(
        "--all-years",
        dest="only_last_year",
        action="store_false",
        help="keep purchases of any age",
    )
    rules.add_argument(
        "--keep-outliers",
        dest="remove_outliers",
        action="store_false",
        help="keep heavy buyers",
    )
    rules.add_argument(
        "--sigma",
        type=float,
        help="standard deviations above the mean that make a heavy buyer",
    )
    rules.add_argument(
        "--as-of",
        type=_as_of,
        help="YYYY-MM-DD or 'latest': the day the best-seller periods end",
    )
    rules.add_argument("--pool-size", type=int, help="products per best-seller pool")
    rules.add_argument(
        "--quartile-width",
        type=float,
        help="find heavy buyers by interquartile ranges instead",
    )
    rules.add_argument(
        "--active-purchases",
        type=int,
        help="distinct purchases that make a user active",
    )
    rules.add_argument(
        "--active-months", type=int, help="months in which those purchases must lie"
    )
    rules.add_argument(
        "--model-slots", type=int, help="slots of a list that the model may fill"
    )
    rules.add_argument(
        "--dormant-percent", type=int, help="dormant users per 100 users scored"
    )
    model = create_parent_parser()
    for field, arg_type in AlsParams.__annotations__.items():
        model.add_argument(f"--{field}", type=arg_type, help=f"the model's {field}")
    split = create_parent_parser()
    split.add_argument(
        "--split",
        type=_split,
        help="the holdout: eval, shorteval, or its first test day as YYYY-MM-DD",
    )

    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Purchase analytics and product recommendations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser, **defaults: Job
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, parents=parents, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required=True, help="the folder for tables, models and results"
        )
        subparser.set_defaults(**defaults)
        return subparser

    add_command(
        "ingest",
        "turn a folder of log files into the purchase table",
        job=ingestion.ingest_log_files,
    )
    add_command(
        "explore",
        "write the exploration report",
        rules,
        job=exploration.exploration_report,
    )

    recommend = add_command(
        "recommend",
        "recommend for everybody or one user",
        rules,
        model,
        job=recommendation.recommend,
    )
    recommend.add_argument("--strategy", choices=STRATEGIES)
    recommend.add_argument(
        "--user",
        dest="user_id",
        type=int,
        help="show this user's list instead of writing all",
    )

    answer = add_command(
        "answer",
        "answer the table of requests, or one user's",
        rules,
        job=recommendation.answer_requests,
    )
    answer.add_argument(
        "--user", dest="user_id", type=int, help="answer this user instead of the table"
    )
    answer.add_argument(
        "--strategy",
        help="with --user: baseline or only_custom_BS; by default the blend",
    )

    evaluate = add_command(
        "evaluate",
        "score strategies on a holdout",
        rules,
        model,
        split,
        job=evaluation.evaluate,
    )
    evaluate.add_argument(
        "--strategy", dest="strategies", nargs="+", choices=STRATEGIES
    )
    evaluate.add_argument("--metrics", nargs="+", choices=METRICS)
    evaluate.add_argument(
        "--sample",
        dest="sample_size",
        type=int,
        help="score this many returning users, not all",
    )

    grid = add_command(
        "grid",
        "score a model per combination of parameters",
        rules,
        split,
        job=tuning.grid_search_models,
    )
    for option, arg_type in (
        ("ranks", int),
        ("iterations", int),
        ("regs", float),
        ("alphas", float),
    ):
        grid.add_argument(f"--{option}", nargs="+", type=arg_type)
    grid.add_argument("--blocks", type=int, help="every model's blocks")
    grid.add_argument("--trainer", help="every model's trainer")

    run = add_command(
        "run",
        "run any job by name and store what it returns as results/JOB",
        rules,
        model,
        split,
    )
    run.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="one of: %(choices)s",
    )
    run.add_argument(
        "--interval",
        help="keep a stream running, looking for new files this often, e.g. '1 minute'",
    )
    run.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch of a stream"
    )
    return parser
