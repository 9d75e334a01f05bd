"""The command-line runner lists jobs and runs one over a data drop."""

from conftest import data_dir
from ledgerlens.__main__ import main
from ledgerlens.jobs import JOBS


def test_list_and_run(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert sorted(listed) == sorted(JOBS)
    out = str(tmp_path / "report")
    assert main(["run", "territory_quartile_ranking", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 40
    assert main(["run", "no_such_job", data_dir("sf0.001")]) == 2
