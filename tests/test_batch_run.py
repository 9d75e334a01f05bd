"""The restartable batch of six reports: a run stopped after some reports
resumes with the rest, and no report is written twice."""

import os
import shutil

from conftest import data_dir
from ledgerlens.plans import batch_run
from ledgerlens.sources.schemas import TABLES
from ledgerlens.sources.writers import code_version


def test_resume_writes_each_report_once(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.001")
    target = str(tmp_path / "run")
    everything = dict(batch_run.REPORTS)
    first_two = dict(list(everything.items())[:2])
    # a run that stops after the first two reports
    monkeypatch.setattr(batch_run, "REPORTS", first_two)
    partial = {r.report: r.row_count for r in batch_run.run_reports(spark, root, target).collect()}
    assert set(partial) == set(first_two)
    monkeypatch.setattr(batch_run, "REPORTS", everything)
    full = {r.report: r.row_count for r in batch_run.run_reports(spark, root, target).collect()}
    assert set(full) == set(everything)
    assert all(full[name] == partial[name] for name in partial)
    for name in everything:
        attempts = os.listdir(os.path.join(target, "reports", name))
        assert len([a for a in attempts if a.startswith("attempt=")]) == 1, name
        written = batch_run.report_table(spark, target, name).count()
        assert written == full[name]


def test_changed_input_starts_a_new_run(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    for file in os.listdir(data_dir("sf0.001")):  # without the modes of the source, which may be read-only
        if file in {f"{name}.parquet" for name in TABLES}:
            shutil.copyfile(os.path.join(data_dir("sf0.001"), file), drop / file)
    root, path = str(drop), str(drop / "territory.parquet")
    before = {r.report: r.row_count for r in batch_run.sales_analytics_batch_run(spark, root).collect()}
    spark.read.parquet(path).limit(7).coalesce(1).write.parquet(str(tmp_path / "fewer"))
    os.replace(next((tmp_path / "fewer").glob("part-*.parquet")), path)
    after = {r.report: r.row_count for r in batch_run.sales_analytics_batch_run(spark, root).collect()}
    assert before["territory_quartile_ranking"] == 40
    assert after["territory_quartile_ranking"] == 7


def test_changed_definition_changes_the_version(tmp_path):
    for folder in ("plans", "sources"):
        (tmp_path / folder).mkdir()
    rule = tmp_path / "plans" / "report.py"
    rule.write_text("CUT = 0.75")
    before = code_version(tmp_path)
    assert code_version(tmp_path) == before
    rule.write_text("CUT = 0.8")
    assert code_version(tmp_path) != before
