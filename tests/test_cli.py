from __future__ import annotations

import pytest

from pointsmith.cli import main
from pointsmith.clock import utc_now
from pointsmith.jobs import JOBS
from pointsmith.sources.store import Store
from tests.builders import collect_sorted_rows, make_transaction, write_tables


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pointsmith.cli.build_session", lambda name: spark)
    return write_tables(
        tmp_path / "source", transactions=[make_transaction(1), make_transaction(2)]
    )


def test_list_command_shows_every_job(capsys):
    main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", name, "--help"])
    assert "--source" in capsys.readouterr().out


def test_profile_is_published_as_of_now_by_default(spark, source, tmp_path):
    start_date = utc_now().date()
    main(["run", "customer_profile", "--source", source, "--output-dir", str(tmp_path)])
    (snapshot,) = Store(spark, tmp_path / "customer_profile").partitions(
        "customer_profile"
    )
    assert str(start_date) <= snapshot <= str(utc_now().date())


def test_query_result_is_published_under_job_name(spark, source, tmp_path):
    path_args = ["--source", source, "--output-dir", str(tmp_path)]
    main(["run", "customer_summary", *path_args, "--as-of", "2025-07-01T09:00-03:00"])
    stored_df = Store(spark, tmp_path / "customer_summary").read("customer_summary")
    assert collect_sorted_rows(stored_df, "tx_life", "days_since_last") == [(2, 1.5)]


def test_result_is_printed_without_output_dir(source, capsys):
    main(["run", "source_share", "--source", source])
    assert "twitch" in capsys.readouterr().out


def test_inspect_prints_store_metadata(source, tmp_path, capsys):
    for _ in range(2):
        main(["run", "source_share", "--source", source, "--output-dir", str(tmp_path)])
    main(["inspect", str(tmp_path / "source_share")])
    assert capsys.readouterr().out == "version: 2\ntables: source_share\n"
    main(["inspect", str(tmp_path / "source_share"), "--superseded"])
    assert len(capsys.readouterr().out.splitlines()) == 1
