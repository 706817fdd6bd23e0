"""The command line runs the jobs and prints one JSON summary per command."""

from __future__ import annotations

import json

from meterlake.__main__ import main


def test_clean_then_build_then_verify(spark, sf_tiny, tmp_path, capsys):
    processed, marts = str(tmp_path / "processed"), str(tmp_path / "marts")
    assert main(["clean-tables", "--tables", sf_tiny, "--output", processed, "--as-of-year", "2024"]) == 0
    funnel = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert funnel["written"] == funnel["after_quality"] > 0 and funnel["skipped_files"]
    assert main(["build-marts", "--processed", processed, "--marts", marts]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(counts) == {"daily_trip_summary", "hourly_trip_patterns", "monthly_summary"}
    assert main(["verify", "--processed", processed]) == 0
    verified = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert verified["row_count"] == funnel["written"] and verified["file_count"] >= 1
    assert main(["export-csv", "--marts", marts, "--exports", str(tmp_path / "exports")]) == 0
    exported = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert exported == counts


def test_folder_commands(spark, tmp_path, capsys):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    incoming = tmp_path / "source" / "incoming"
    incoming.mkdir(parents=True)
    start = dt.datetime(2023, 5, 2, 9, 0)
    pickups = [start + dt.timedelta(hours=i) for i in range(5)]
    table = pa.table(
        {
            "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=15) for p in pickups], pa.timestamp("us")),
            "trip_distance": pa.array([1.5, 2.0, 0.0, 3.25, 4.0]),
            "passenger_count": pa.array([1, 2, 1, 9, 1], pa.int64()),
        }
    )
    pq.write_table(table, str(incoming / "t_2023-05.parquet"))
    source, lake = str(tmp_path / "source"), str(tmp_path / "lake")
    assert main(["clean-folder", "--source", source, "--output", str(tmp_path / "out"), "--as-of-year", "2024"]) == 0
    funnel = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (funnel["initial_rows"], funnel["after_required"], funnel["written"]) == (5, 4, 3)
    assert main(["ingest-folder", "--source", source, "--lake", lake]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"succeeded": 1, "failed": 0, "skipped": 0, "rows_landed": 5}
    assert main(["ingest-folder", "--source", source, "--lake", lake]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"succeeded": 0, "failed": 0, "skipped": 1, "rows_landed": 0}
