import shlex
import shutil

import pytest

from tramline.cli import main
from tramline.sources.tables import Table


@pytest.fixture(scope="module")
def warehouse(spark, small_data, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    source_args = [
        f"--{name}={small_data}/{name}_raw.parquet" for name in ("matches", "players")
    ]
    assert main(["build", warehouse_dir, *source_args]) == 0
    return warehouse_dir


@pytest.fixture
def run(capsys):
    def run_command(command, status=0):
        capsys.readouterr()
        assert main(shlex.split(command)) == status
        return "".join(capsys.readouterr())

    return run_command


def test_metrics_accepts_synonyms_conditions_and_role(run, warehouse):
    output = run(
        f"metrics {warehouse} 'upset rate' --by winner.nationality --by date:year "
        "--filter 'hard court' --where duration '>' 90.5 --role USA_PLAYERS_VIEWERS --top 40"
    )
    countries = {
        line.split("|")[1].strip() for line in output.splitlines() if "%" in line
    }
    assert countries == {"USA", "NULL"}


def test_fields_are_listed_with_their_synonyms(spark, run):
    assert "metric total_matches (match count, number of matches)" in run("fields")


def test_sql_filters_players_by_role(run, warehouse):
    statement = "SELECT count(DISTINCT country) = 1 FROM players_clean"
    assert "true" in run(f"sql {warehouse} '{statement}' --role USA_PLAYERS_VIEWERS")
    assert "false" in run(f"sql {warehouse} '{statement}'")


def test_search_and_quality(run, warehouse):
    assert "The final" in run(
        f"search {warehouse} 'a comeback on clay' --match-round F"
    )
    assert "valid_winner_hand" in run(f"quality {warehouse}")


def test_refresh_and_compact(run, warehouse, small_data):
    assert "rows_added" in run(
        f"refresh {warehouse} --changes {small_data}/match_changes.parquet"
    )
    assert "matches_clean/rows-000001" in run(f"compact {warehouse}")


def test_stream_processes_backlog_in_multiple_micro_batches(
    spark, run, small_data, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for name in ("first", "second"):
        shutil.copyfile(
            f"{small_data}/matches_raw.parquet", tmp_path / "inbox" / f"{name}.parquet"
        )
    run(f"stream {tmp_path}/tables quality --inbox {tmp_path}/inbox --max-bytes 1")
    history = Table(spark, f"{tmp_path}/tables/quality_history").read()
    assert {row.rows_measured for row in history.collect()} == {1500, 3000}


def test_predefined_query_result_can_be_saved(spark, run, small_data, tmp_path):
    run(f"query named_filter_metrics {small_data} --save {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_user_errors_exit_with_message(spark, run, warehouse, tmp_path):
    assert "needs a side" in run(f"metrics {warehouse} upsets --by country", status=1)
    assert "no table has been written" in run(f"quality {tmp_path}", status=1)
    assert "no complete build" in run(f"refresh {tmp_path}", status=1)
