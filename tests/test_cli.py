"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

import pyarrow.parquet as pq

from reelcat.__main__ import job_names, main

from oracle_check import data_dir


def test_every_table_job_is_listed():
    names = job_names()
    assert {"board_composite", "clean_movies", "stream_film_upsert", "limit_movies"} <= set(names)
    assert "upsert_movies_into" not in names


def test_runs_a_job_into_a_new_folder(spark, tmp_path):
    out = str(tmp_path / "board")
    assert main(["top_rated", data_dir("sf0.001"), out, "--conf", f"spark.checkpoint.dir={tmp_path / 'work'}"]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["position", "movie_id", "title_cn", "score", "votes"]
    assert table.num_rows == 10


def test_an_unknown_job_is_refused(tmp_path, capsys):
    import pytest

    with pytest.raises(SystemExit) as stop:
        main(["no_such_job", "/nowhere", str(tmp_path / "out")])
    assert stop.value.code == 2
    assert "unknown job" in capsys.readouterr().err
