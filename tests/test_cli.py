import pytest

from feedpulse import workflows
from feedpulse.cli import COMMANDS, build_parser, main
from tests.awkward import ACCOUNTS
from tests.support import Crash, assert_same_rows, crash_on_publish, post, write_tables


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in COMMANDS)], ids=" ".join
)
def test_every_command_prints_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: feedpulse" in capsys.readouterr().out


def test_option_types_match_parameter_types():
    options = build_parser().parse_args(
        "consume --topics t --snapshot s --files-per-batch 3".split()
    )
    assert (options.files_per_batch, options.window_seconds, options.every) == (
        3,
        15,
        None,
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "compare --snapshot s --archive a --bounds open".split()
        )


def test_replay_to_metrics_export_end_to_end(spark, tmp_path, capsys):
    data = write_tables(
        tmp_path / "data", accounts=ACCOUNTS, original_posts=[post(1), post(15)]
    )
    inputs = [
        "--source",
        f"{data}/original_posts.parquet",
        "--accounts",
        f"{data}/accounts.parquet",
    ]
    topics, archive, snapshot = (
        [f"--{name}", str(tmp_path / name)]
        for name in ("topics", "archive", "snapshot")
    )

    main(["replay", *inputs, *topics, *archive])
    main(["consume", *topics, *snapshot])
    main(["series", *snapshot, "--team", "A"])
    assert "2024-03-01 00:00:15|2024-03-01 00:00:30|1.0" in capsys.readouterr().out

    main(
        [
            "metrics",
            *snapshot,
            *archive,
            "--export",
            str(tmp_path / "report"),
            "--format",
            "csv",
        ]
    )
    (report,) = (tmp_path / "report").glob("*.csv")
    assert report.read_text().splitlines()[1].startswith("A,2,0.5,")


def test_invalid_argument_exits_with_error_message(spark, empty_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["posts_in_range", "--data-dir", empty_dir, "--start", "yesterday"])
    assert (
        exc_info.value.code == 2
        and "'yesterday' is not a time" in capsys.readouterr().err
    )


def test_incremental_loads_update_existing_stores_and_dashboard(
    spark, tmp_path, capsys
):
    request = (7, "C", "2024-03-01 00:00:00", "2024-03-01 00:00:59")
    data = write_tables(
        tmp_path / "data",
        accounts=ACCOUNTS,
        posts=[post(1, team="C")],
        report_ranges=[request],
    )
    tables = {"source": "posts", "accounts": "accounts", "requests": "report_ranges"}
    source, accounts, requests = (
        [f"--{option}", f"{data}/{table}.parquet"] for option, table in tables.items()
    )
    archive, snapshot = (
        [f"--{name}", str(tmp_path / name)] for name in ("archive", "snapshot")
    )

    def run_cli(*arguments: str) -> str:
        main(arguments)
        return capsys.readouterr().out.replace(" ", "")

    main(["append", *source, "--load-number", "1", *archive])
    main(["merge", *source, "--load-number", "1", *snapshot])
    with crash_on_publish(survive=1), pytest.raises(Crash):
        main(["apply_load", *source, "--load-number", "2", *archive, *snapshot])
    for load_number in "232":
        output = run_cli(
            "apply_load", *source, "--load-number", load_number, *archive, *snapshot
        )
    assert (
        "|2|2024-03-01|1|0|1|2|2.0|" in output
        and "|3|2024-03-01|1|0|1|3|3.0|" in output
    )

    stores = [*accounts, *archive, *snapshot]
    assert "|7|C|Ceres|3.0|1|0.0|0.0|0.0|" in run_cli("dashboard", *requests, *stores)
    assert "|C|Ceres|0.00|0.00|0.00%|3.00%|" in run_cli(
        "report", *stores, "--team", "C"
    )
    assert (
        run_cli("posts_of", *accounts, *archive, "--name", "Ceres").count("|Ceres|")
        == 3
    )
    assert "|7|C|true|3|30|1000.0|3.0|" in run_cli("period_rates", *requests, *archive)


def test_replaying_one_account_preserves_other_accounts(spark, tmp_path):
    source_posts = [post(1), post(2, team="B"), post(3, team="B"), post(4, team="C")]
    data = write_tables(
        tmp_path / "data", accounts=ACCOUNTS, original_posts=source_posts
    )
    topics, archive, snapshot = (
        [f"--{name}", str(tmp_path / name)]
        for name in ("topics", "archive", "snapshot")
    )
    replay = [
        "replay_only",
        "--accounts",
        f"{data}/accounts.parquet",
        *topics,
        *archive,
    ]
    for teams in ("A,C", "B", "B"):
        main([*replay, "--source", f"{data}/original_posts.parquet", "--teams", teams])
    main([*replay, "--source", f"{data}/posts.parquet", "--teams", "C"])
    main(["consume", *topics, *snapshot])
    assert_same_rows(
        workflows.show(spark, archive[1]).drop("load_number"), source_posts[:3]
    )
    windows = workflows.show(spark, snapshot[1]).select("team", "post_count")
    assert_same_rows(windows, [("A", 1), ("B", 2)])
    with pytest.raises(SystemExit):
        main([*replay, "--source", f"{data}/posts.parquet", "--teams", "ghost"])
