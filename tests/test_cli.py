"""The command line loads inputs and runs batch and streaming jobs."""

import pytest

from citylens.__main__ import main


def test_list_load_and_run(spark, tmp_folder, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "population_class_stats" in listed and "top_k_cities" in listed
    data = tmp_folder + "/data"
    assert main(["load", data, "--points", "2", "250", "5", "--words", "2", "0"]) == 0
    assert main(["pi_estimate", data, "--show", "1"]) == 0
    assert "total" in capsys.readouterr().out
    assert main(["disc_counts_per_split", data, "--out", tmp_folder + "/report", "--format", "json"]) == 0
    assert len(spark.read.json(tmp_folder + "/report").collect()) == 2
    assert main(["stream", "random_words", data + "/word_requests.parquet", tmp_folder + "/words",
                 tmp_folder + "/ck", "--once"]) == 0
    assert spark.read.parquet(tmp_folder + "/words").count() == 2


def test_unknown_job_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "/tmp"])
