from riskdesk.__main__ import main
from riskdesk.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert printed == list(JOBS)


def test_runs_a_job_to_csv(spark, sf0001, tmp_path):
    out = str(tmp_path / "labels")
    assert main(["default_label_counts", sf0001, out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out)
    expected = JOBS["default_label_counts"](spark, sf0001)
    assert sorted(map(tuple, written.collect())) == sorted(
        (str(r[0]), str(r[1])) for r in expected.collect())
