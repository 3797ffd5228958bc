"""The command line lists the jobs and runs one over a table folder."""

from __future__ import annotations

import os

from kestrel.__main__ import jobs, main


def test_every_plan_job_is_listed():
    names = set(jobs())
    for expected in ("top_tracks_by_streams", "consumer_group_lag", "stream_leaderboard", "udf_typed",
                     "parse_scaled_number", "strip_number_noise"):
        assert expected in names
    assert "load_catalog" not in names and "records" not in names


def test_run_writes_the_result(spark, small_dir, capsys):
    from kestrel.storage import job_folder

    out = job_folder(spark, "cli_test")
    main(["danceable_tracks", small_dir, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["track_id", "track_name", "danceability", "bpm"]
    assert written.count() > 0
    main(["--list"])
    assert "danceable_tracks" in capsys.readouterr().out
    assert os.path.isdir(out)
