import pyarrow.parquet as pq
import pytest

from nthwise.cli import discover_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_passes_cli_options_as_job_arguments(spark, data_root, tmp_path):
    options = [
        "--ranks",
        "3",
        "1",
        "--num-partitions",
        "2",
        "--result",
        str(tmp_path / "result"),
    ]
    main(["column_rank_statistics", str(data_root / "sf0.001"), *options])
    assert (
        sorted(pq.read_table(tmp_path / "result")["rank"].to_pylist())
        == [1] * 8 + [3] * 8
    )
