from datetime import date, datetime, timedelta

import pytest

from millrace import cli
from millrace.jobs.catalog import discover_jobs
from millrace.plans.replication import Route
from millrace.sources.table import Table
from millrace.sources.topics import Subscription
from tests.support import data_dir

JOBS = discover_jobs()


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(JOBS)


def test_describe_prints_job_settings(capsys):
    cli.main(["describe", "velocity_alerts"])
    assert "limit = 1000" in capsys.readouterr().out


def test_settings_are_parsed_as_declared_types():
    def parse_setting(job_name, assignment):
        (value,) = cli.parse_job_settings(JOBS[job_name], [assignment]).values()
        return value

    assert parse_setting("velocity_alerts", "limit=5") == 5
    assert parse_setting("velocity_alerts", "span=90s") == timedelta(seconds=90)
    assert parse_setting("cdc_warehouse_load", "as_of=2026-01-02") == date(2026, 1, 2)
    assert parse_setting(
        "cdc_warehouse_load", 'routes=[{"source": "a.*", "sink": "b"}]'
    ) == [Route("a.*", "b")]
    subscription = parse_setting(
        "exactly_once_relay",
        'subscription={"start": "2026-03-04", "end": {"a": {"0": 5}}}',
    )
    assert subscription == Subscription(start=datetime(2026, 3, 4), end={"a": {"0": 5}})


@pytest.mark.parametrize(
    "arguments",
    [
        ["nonesuch"],
        ["velocity_alerts", "--set", "speed=1"],
        ["velocity_alerts", "--set", "span=5"],
    ],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--input", "anywhere"])


def test_run_writes_and_prints_report(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "run",
            "sample_matching_rows",
            "--input",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path),
            "--set",
            "size=3",
        ]
    )
    assert Table.open(spark, str(tmp_path / "sample_matching_rows")).read().count() == 3
    assert "matched_count" in capsys.readouterr().out
