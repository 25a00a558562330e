"""Test that the CLI forwards its options and rejects invalid arguments."""

import pytest

from shelfrank.cli import discover_jobs, main
from shelfrank.sources.results import ResultLog
from shelfrank.sources.tables import Workspace
from tests.helpers import collect_user_lists, collect_sorted_rows
from tests.shops import BOUNDARY_PURCHASES
from tests.sql_cases import SQL_BY_JOB


def test_ingest_and_recommend_end_to_end(spark, tmp_path, capsys):
    log_file = tmp_path / "june.csv"
    output_dir = str(tmp_path / "output")
    log_file.write_text(
        "".join(
            f"{time};{user};{product}\n" for time, user, product in BOUNDARY_PURCHASES
        )
    )
    main(["ingest", "--input", str(log_file), "--output", output_dir])

    common_args = ["--input", output_dir, "--output", output_dir]
    main(
        [
            "recommend",
            *common_args,
            "--strategy",
            "only_custom_BS",
            "--pool-size",
            "2",
            "--as-of",
            "latest",
        ]
    )
    assert collect_user_lists(
        Workspace(spark, output_dir).table("lists/only_custom_BS").read()
    )[0] == [None, None, "p4", None, None]

    capsys.readouterr()
    main(["recommend", *common_args, "--user", "0", "--rank", "2", "--iterations", "1"])
    assert "model|        p7|" in capsys.readouterr().out


def test_evaluate_and_grid_search_log_matching_results(spark, taste_shop, tmp_path):
    common_args = [
        "--input",
        taste_shop,
        "--output",
        str(tmp_path),
        "--split",
        "shorteval",
        "--keep-outliers",
    ]
    main(
        [
            "evaluate",
            *common_args,
            "--metrics",
            "rmse",
            "--rank",
            "2",
            "--iterations",
            "1",
        ]
    )
    main(["grid", *common_args, "--ranks", "2", "--iterations", "1", "--alphas", "60"])
    eval_result, grid_result = (
        ResultLog(Workspace(spark, tmp_path)).read().orderBy("recorded_at").collect()
    )
    assert (
        eval_result.model_name
        == grid_result.model_name
        == "ALS_r2_i1_l1.0e-02_a6.0e+01_shorteval_1yr"
    )
    assert eval_result.map_at_5 is None and eval_result.rmse == grid_result.rmse


@pytest.mark.parametrize(
    ("strategy", "status", "products"),
    [
        ("baseline", "ok", ["p4", "p5", "p6", "p7", "p8"]),
        ("", "unknown_strategy", [None]),
    ],
)
def test_answer_shows_single_user_response_without_modifying_table(
    spark, boundary_shop, tmp_path, monkeypatch, strategy, status, products
):
    shown_dfs = []
    answers_table = Workspace(spark, tmp_path).table("answers")
    answers_table.replace(spark.range(3))
    monkeypatch.setattr(
        type(spark.range(0)), "show", lambda df, *_, **__: shown_dfs.append(df)
    )
    main(
        [
            "answer",
            "--input",
            boundary_shop,
            "--output",
            str(tmp_path),
            "--user",
            "0",
            "--strategy",
            strategy,
        ]
    )
    assert (
        collect_user_lists(shown_dfs[0]) == {0: products}
        and shown_dfs[0].first().status == status
    )
    assert collect_sorted_rows(answers_table.read()) == [(0,), (1,), (2,)]


def test_discovers_and_runs_jobs_by_name(spark, boundary_shop, tmp_path):
    assert set(SQL_BY_JOB) <= set(discover_jobs().values())
    main(
        [
            "run",
            "cold_products",
            "--input",
            boundary_shop,
            "--output",
            str(tmp_path),
            "--split",
            "2014-06-20",
        ]
    )
    assert collect_sorted_rows(
        Workspace(spark, tmp_path).table("results/cold_products").read()
    ) == [("p3", 1), ("p4", 1)]


@pytest.mark.parametrize(
    "arguments",
    [
        ["recommend", "--strategy", "best"],
        ["recommend", "--user", "anon"],
        ["evaluate", "--split", "all"],
        ["run", "open_log"],
        ["run", "active_users", "--rank", "3"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--input", "unused", "--output", "unused"])
