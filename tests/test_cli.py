"""The command-line runner finds jobs by name and writes their results."""

from tabulary.__main__ import job_names, main


def test_cli_runs_a_job_and_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_restaurants_by_avg_check", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["restaurant_name", "restaurant_type", "avg_check"]


def test_cli_rejects_unknown_jobs_and_missing_parameters(capsys):
    assert main(["no_such_job", "/nowhere"]) == 2
    assert "unknown job" in capsys.readouterr().err
    assert main(["close_projects", "/nowhere"]) == 2
    assert "requests" in capsys.readouterr().err
    assert main(["order_info", "/nowhere", "--param", "colour=red"]) == 2
    assert "order_info" in job_names() and "stream_log_work" in job_names()


def test_cli_passes_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "cities")
    assert main(["cities_by_sales", sf001, "--param", "from_ts=2021-07-01 00:00:00",
                 "--param", "to_ts=2021-07-02 00:00:00", "--out", out]) == 0
    from tabulary.plans import delivery
    want = delivery.cities_by_sales_job(spark, sf001, "2021-07-01 00:00:00", "2021-07-02 00:00:00").collect()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, want))
    assert main(["unpaid_orders", sf001, "--param", "city_id=2", "--out", str(tmp_path / "u")]) == 0
    assert spark.read.parquet(str(tmp_path / "u")).first().n == delivery.unpaid_orders_job(spark, sf001, 2).first().n
