"""The command-line runner."""

from __future__ import annotations

from reelscope.__main__ import main


def test_cli_prints_and_writes(spark, data_root, tmp_dir, capsys):
    d = f"{data_root}/sf0.001"
    main(["issues.top_countries", d, "--rows", "3"])
    assert "country" in capsys.readouterr().out
    main(["genres.genre_title_count_job", d, "--output", f"{tmp_dir}/out"])
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 4
