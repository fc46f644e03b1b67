import shutil

import pytest

from tablecraft import cli
from tablecraft.plans.housing.sql import FLAG_VALUE_COUNTS
from tablecraft.sources.inputs import CLINIC_MONTHS, CLINIC_YEARS, REVISIONS
from tablecraft.sources.outputs import OutputFolder
from tablecraft.streaming.sql import LATEST_STATUS
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "command", [[], ["query"], ["follow"], *([name] for name in cli.JOBS)], ids=str
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: tablecraft")


def test_job_accepts_parameters_as_cli_options(spark, awkward_dir, tmp_path, capsys):
    paths = (
        CLINIC_MONTHS.path_in(awkward_dir),
        CLINIC_YEARS.path_in(awkward_dir),
        str(tmp_path),
    )
    cli.main(["clinics-study", *paths, "--cutoff", "1900-01-01", "--replicates", "10"])
    assert "mean_diff" in capsys.readouterr().out
    assert OutputFolder(spark, str(tmp_path)).read("effect").first()["n_after"] == 0


def test_query_writes_result_to_output_folder(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "housing.flag_spellings", awkward_dir, "--output", str(tmp_path)]
    )
    assert_matches_sql(
        OutputFolder(spark, str(tmp_path)).read("result"),
        FLAG_VALUE_COUNTS,
        awkward_dir,
    )


def test_profile_accepts_arbitrary_csv(spark, tmp_path, capsys):
    (tmp_path / "stock.csv").write_text("Item,No. Left\nlamp,3\nplug,NA\n")
    cli.main(["profile", str(tmp_path)])
    assert "|no_left|2|bigint|2|1|0.5|" in capsys.readouterr().out.replace(" ", "")


def test_follow_ingests_folder_into_live_table(spark, awkward_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(REVISIONS.path_in(awkward_dir), tmp_path / "feed")
    cli.main(["follow", "latest-status", f"{tmp_path}/feed", f"{tmp_path}/status"])
    assert_matches_sql(
        cli.LatestStatus(spark, f"{tmp_path}/status").read(), LATEST_STATUS, awkward_dir
    )
