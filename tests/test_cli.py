"""Test the CLI commands end to end, in the order a scheduler would run them."""

import shlex
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hailmark.cli import main
from hailmark.commands import COMMANDS
from tests.support import (
    collect_sorted_rows,
    make_trip,
    write_parquet_file,
    write_tables,
)

MONTHS = ["2021-12", "2022-01", "2022-02"]


@pytest.fixture
def cli(spark, tmp_path):
    """Return a CLI runner that expands @ to a directory with published files and a catalog."""
    for month in MONTHS:
        trips = pa.Table.from_pylist(
            [make_trip(f"{month}-01", airport_fee=2.5)] * 2
        ).drop("file_name")
        (tmp_path / "published").mkdir(exist_ok=True)
        pq.write_table(trips, tmp_path / "published" / f"rides_{month}.parquet")
    urls = [f"https://files.example.org/rides_{month}.parquet" for month in MONTHS]
    write_tables(
        tmp_path,
        dataset_meta=[{"id": n, "dataset_link": url} for n, url in enumerate(urls, 1)],
        fetch_reports=[{"url": urls[2], "http_ok": False}],
        zones=[{"locationid": 1}],
    )
    return lambda command_line: main(
        shlex.split(command_line.replace("@", str(tmp_path)))
    )


@pytest.fixture
def read(spark, tmp_path):
    def read_columns(relative_path, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{relative_path}").select(*columns)
        )

    return read_columns


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert COMMANDS[command].__doc__ in capsys.readouterr().out


def test_pipeline_builds_yearly_metrics_from_published_files(cli, read, tmp_path):
    lake_args = "--lake @/lake --catalog @/dataset_meta.parquet"
    cli(f"daily {lake_args} --published @/published --logical-date 2024-01-01")
    cli(f"append-log {lake_args} --src @/fetch_reports.parquet")
    cli(f"stream-status {lake_args} --output @/status --checkpoint @/progress")
    assert read("status", "dataset_id", "state") == [
        (1, "loaded"),
        (2, "loaded"),
        (3, "failed"),
    ]
    cli(f"ingest {lake_args} --published @/published --batch-size 1")
    cli(f"catch-up {lake_args} --published @/published")
    cli("backfill --lake @/lake --name all")
    cli("verify --lake @/lake")
    assert read("lake/source/2022/rides_2022-02.parquet", "airport_fee") == [
        (2.5,),
        (2.5,),
    ]
    assert len(list(tmp_path.glob("lake/output/analyze/*/*/_SUCCESS"))) == 8
    cli("combine-years --lake @/lake --output @/history")
    (ranking_file,) = tmp_path.glob("history/popular_location/*.csv")
    assert (
        ranking_file.read_text().splitlines()[2] == "202201,1,2,100.0,1,100.0,1,0.0,0"
    )


def test_standalone_job_and_model_commands(cli, read, tmp_path):
    cli("land --src @/published --lake @/lake")
    cli("analyze --lake @/lake")
    cli("preprocess --src @/lake/source --output @/base --only-named-months")
    for job in (
        "average-wait",
        "market-share",
        "popular-location",
        "eta-rows --files 2",
    ):
        cli(f"{job} --src @/base --output @/metrics")
    assert len(list(tmp_path.glob("metrics/*/_SUCCESS"))) == 4
    cli("train-eta --src @/metrics --model @/model")
    cli("score-eta --src @/lake/output/analyze/2022 --model @/model --output @/scores")
    assert read("scores", "predicted_wait_min") == [(pytest.approx(2),)] * 2
    cli("store-means --base @/base --means @/means")
    cli(
        "stream-quotes --src @/published --means @/means --output @/quotes --checkpoint @/progress"
    )
    assert read("quotes", "eta_sec", "basis") == [(120, "zone")] * 6


def test_updates_tables_incrementally(cli, read, tmp_path):
    table_args = "--base @/base --history @/history --ranking @/ranking"
    cli("stream --table base --src @/published --output @/base --checkpoint @/progress")
    cli(f"store-metrics {table_args}")
    write_parquet_file(
        tmp_path / "corrected.parquet", "trips", [make_trip("2022-01-05")] * 3
    )
    cli(
        f"apply-deliveries {table_args} --src @/corrected.parquet --delivered-at 2024-01-01T06:00"
    )
    cli("compact --base @/base")
    expected = [(202112, 2), (202201, 3), (202202, 2)]
    assert read("history", "year_month", "trips") == expected
    assert read("ranking", "year_month", "trips") == expected


def test_incremental_outputs_match_full_recompute(cli, tmp_path):
    null_timestamp_trips = [
        make_trip("2022-04-01", wait=None),
        make_trip(None, hvfhs_license_num=None),
    ]
    write_parquet_file(
        tmp_path / "published" / "untimed.parquet", "trips", null_timestamp_trips
    )
    cli("preprocess --src @/published --output @/base")
    for job in ("average-wait", "market-share", "popular-location", "eta-rows"):
        cli(f"{job} --src @/base --output @/whole")
    cli("store-metrics --base @/base --history @/history --ranking @/ranking")
    cli("publish-stored --history @/history --ranking @/ranking --output @/incremental")
    cli(
        "stream-eta-rows --src @/published --output @/incremental --checkpoint @/progress"
    )

    def read_csv_rows_with_headers(output_dir):
        files = [
            file.read_text().splitlines()
            for file in tmp_path.glob(f"{output_dir}/*/*.csv")
        ]
        return sorted((header, row) for header, *rows in files for row in rows)

    assert (
        read_csv_rows_with_headers("incremental")
        == read_csv_rows_with_headers("whole")
        != []
    )


@pytest.mark.parametrize(
    "accepted", ["@/published/", "file://@/published", "@", "@/bad/good"]
)
def test_rejects_output_path_overlapping_another_table(cli, tmp_path, accepted):
    table_args = "--src @/published --zones @/zones.parquet --rejected @/bad"
    with pytest.raises(ValueError, match="overlaps"):
        cli(f"quarantine {table_args} --accepted {accepted}")
    assert len(list(tmp_path.glob("published/*"))) == len(MONTHS)
