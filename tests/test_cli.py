"""Tests for the command-line interface."""

import pytest

from tests.support import courier, delivery, values, write_feeds
from tiffin.catalog import JOBS
from tiffin.cli import main


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 4 for line in lines)


def test_load_settlement_and_compaction_end_to_end(spark, root, tmp_path, capsys):
    source_dir = tmp_path / "feeds"
    output_dir = str(tmp_path / "payouts")
    path_args = ["--sources", str(source_dir), "--root", root]
    write_feeds(source_dir, courier_feed=[courier()], delivery_feed=[delivery("o1")])
    main(["run", "fact_deliveries", *path_args])
    write_feeds(source_dir, delivery_feed=[delivery("late", "2024-01-15 00:00:00")])
    main(
        [
            "run",
            "run_month_end",
            *path_args,
            "--as-of",
            "2024-02-10 08:30",
            "--lookback",
            "1",
            "--output",
            output_dir,
        ]
    )
    assert values(
        spark.read.parquet(output_dir), "payee_key", "orders_count", "payout"
    ) == [("c1", 2, 380)]

    capsys.readouterr()
    main(["compact", "--root", root])
    assert "fact_deliveries/batch=000000001/outcome=loaded" in capsys.readouterr().out
    main(["status", "--root", root])
    assert "|fact_deliveries|2|0|0|3|" in capsys.readouterr().out.replace(" ", "")
    main(
        [
            "sql",
            "SELECT courier_name, orders_count FROM mart_courier_ledger",
            "--root",
            root,
        ]
    )
    assert "|Kim|2|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [(["top_k_newest", "--lookback", "1"], "lookback"), (["run_month_end"], "as-of")],
)
def test_run_rejects_unsupported_or_missing_options(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *arguments, "--sources", "anywhere"])
