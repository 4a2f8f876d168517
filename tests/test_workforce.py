"""Hand-computed cases for the workforce rules."""

import datetime as dt

from tabulary.plans import workforce as wf

EMP_SCHEMA = "id string, name string, rate int"
LOG_SCHEMA = ("employee_id string, project_id string, work_date date, work_hours int, "
              "required_review boolean, is_paid boolean")
PROJ_SCHEMA = "id string, name string, estimated_time int, is_active boolean"


def rates(df):
    return {r["id"]: r["rate"] for r in df.collect()}


def test_rate_changes_compound_with_floor(spark):
    emp = spark.createDataFrame([("a", "A", 520), ("b", "B", 1000), ("c", "C", None), ("d", "D", 700)], EMP_SCHEMA)
    changes = spark.createDataFrame(
        [(0, "a", -10), (1, "a", 10), (2, "b", 5), (3, "zz", 50), (4, "c", 10), (5, "d", None), (6, "d", 10),
         (7, "b", -50)],
        "seq bigint, employee_id string, rate_change int")
    new, folded = wf.apply_rate_changes(emp, changes)
    # 520 -10% = 468 -> floor 500, then +10% = 550; 1000 +5% = 1050, -50% = 525
    assert rates(new) == {"a": 550, "b": 525, "c": None, "d": None}
    hist = {(r["seq"], r["rate"]) for r in wf.rate_history_rows(folded, "2024-01-15").collect()}
    assert hist == {(0, 500), (1, 550), (2, 1050), (7, 525), (5, None)}


def test_rate_change_list_parsing(spark):
    changes, bad = wf.parse_change_list(
        spark, '[{"employee_id": "a", "rate_change": -10}, {"rate_change": 3}, {"employee_id": "a", "rate_change": 10}]')
    assert [(r.seq, r.employee_id, r.rate_change) for r in changes.orderBy("seq").collect()] == [(0, "a", -10), (2, "a", 10)]
    assert bad.count() == 1


def test_index_salaries_raises_twice(spark):
    emp = spark.createDataFrame([("x", "X", 990), ("y", "Y", 1010), ("z", "Z", None)], EMP_SCHEMA)
    two = wf.index_salaries(emp, 5)
    assert rates(two.select("id", "rate")) == {"x": 1112, "y": 1061, "z": None}
    one = wf.index_salaries(emp, 5, single_pass=True)
    assert rates(one.select("id", "rate")) == {"x": 1059, "y": 1061, "z": None}
    hist = sorted((r.employee_id, r.rate) for r in wf.capture_rate_history(two, "2024-01-15").collect())
    assert hist == [("x", 1059), ("x", 1112), ("y", 1061)]


def test_seed_history_skips_null_rates(spark):
    emp = spark.createDataFrame([("x", "X", 990), ("z", "Z", None)], EMP_SCHEMA)
    rows, skipped = wf.seed_rate_history(emp, "2020-12-26")
    assert [(r.employee_id, r.rate, r.from_date) for r in rows.collect()] == [("x", 990, dt.date(2020, 12, 26))]
    assert [r.id for r in skipped.collect()] == ["z"]


def _logs(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_close_projects_and_bonus(spark):
    proj = spark.createDataFrame([("p1", "P1", 100, True), ("p2", "P2", 100, True), ("p3", "P3", None, True),
                                  ("p4", "P4", 10, False)], PROJ_SCHEMA)
    d = dt.date(2023, 5, 1)
    logs = _logs(spark, [("e1", "p1", d, 20, True, True), ("e2", "p1", d, 20, False, False),
                         ("e3", "p1", d, 10, False, False), ("e4", "p1", d, 10, False, False),
                         ("e1", "p2", d, 60, False, False), ("e1", "p3", d, 5, False, False)])
    requests = spark.createDataFrame([(0, "p1"), (1, "p2"), (2, "p1"), (3, "p3"), (4, "p4"), (5, "nope")],
                                     "pos bigint, project_id string")
    outcomes, new = wf.close_projects(proj, requests)
    assert [r.outcome for r in outcomes.orderBy("pos").collect()] == [
        "closed", "closed", "already_closed", "closed", "already_closed", "unknown"]
    assert {r.id: r.is_active for r in new.collect()} == {"p1": False, "p2": False, "p3": False, "p4": False}
    bonus = {(r.employee_id, r.project_id): r.work_hours
             for r in wf.project_bonus(proj, logs, outcomes, "2024-01-15").collect()}
    # p1: unused 40, team 4 -> floor(7.5) = 7; p2: unused 40, team 1 -> capped at 16; p3: no estimate
    assert bonus == {("e1", "p1"): 7, ("e2", "p1"): 7, ("e3", "p1"): 7, ("e4", "p1"): 7, ("e1", "p2"): 16}


def test_log_work_checks_in_order(spark):
    proj = spark.createDataFrame([("open", "O", 10, True), ("shut", "S", 10, False)], PROJ_SCHEMA)
    today = dt.date(2023, 12, 20)
    subs = _logs(spark, [
        ("e", "open", today, 0, None, None), ("e", "open", today, 16, None, None),
        ("e", "open", today, 17, None, None), ("e", "open", today, 25, None, None),
        ("e", "shut", today, 0, None, None), ("e", "ghost", today, 8, None, None),
        ("e", "open", today - dt.timedelta(days=7), 8, None, None),
        ("e", "open", today - dt.timedelta(days=8), 8, None, None),
        ("e", "open", today + dt.timedelta(days=1), None, None, None),
        ("e", "open", today, None, None, None)])
    got = [(r.work_hours, r.work_date, r.outcome, r.required_review)
           for r in wf.log_work(proj, subs, today).collect()]
    assert got == [
        (0, today, "rejected_hours", None), (16, today, "accepted", False), (17, today, "accepted", True),
        (25, today, "rejected_hours", None), (0, today, "rejected_closed", None), (8, today, "accepted", False),
        (8, today - dt.timedelta(days=7), "accepted", False), (8, today - dt.timedelta(days=8), "accepted", True),
        (None, today + dt.timedelta(days=1), "accepted", True), (None, today, "accepted", False)]


def test_month_salary_overtime(spark):
    emp = spark.createDataFrame([("e", "E", 1000), ("f", "F", None)], EMP_SCHEMA)
    d = dt.date(2023, 10, 2)
    rows = [("e", "p", d, 10, False, False)] * 17 + [("e", "p", d, 8, True, False), ("e", "p", d, 8, None, False),
                                                      ("f", "p", d, 8, False, False), ("x", "p", d, 8, False, False)]
    pay = {r.employee_id: (r.worked_hours, r.salary) for r in
           wf.month_salary(_logs(spark, rows), emp, "2023-10-01", "2023-10-31").collect()}
    assert pay["e"][0] == 170 and float(pay["e"][1]) == 172500.0
    assert pay["f"] == (8, None) and "x" not in pay


def test_best_workers_merge_namesakes(spark):
    emp = spark.createDataFrame([("a", "Same", 1), ("b", "Same", 1), ("c", "Other", 1), ("d", "Zed", 1),
                                 ("e", "Alpha", 1)], EMP_SCHEMA)
    d = dt.date(2023, 1, 1)
    logs = _logs(spark, [("a", "p", d, 5, False, False), ("b", "p", d, 5, False, False),
                         ("c", "p", d, 9, False, False), ("d", "p", d, 1, False, False),
                         ("e", "p", d, None, False, False)])
    got = [(r.employee_name, r.total_work_hours) for r in wf.best_project_workers(logs, emp).collect()]
    assert got == [("Alpha", None), ("Same", 10), ("Other", 9)]


def test_snapshot_diff_history(spark):
    old = spark.createDataFrame([("a", "A", 600), ("b", "B", 600), ("c", "C", None), ("gone", "G", 1)], EMP_SCHEMA)
    new = spark.createDataFrame([("a", "A", 600), ("b", "B", 700), ("c", "C", 800), ("n", "N", 900)], EMP_SCHEMA)
    got = sorted((r.employee_id, r.rate) for r in wf.diff_rate_history(old, new, "2024-01-15").collect())
    assert got == [("b", 700), ("c", 800), ("n", 900)]


def test_change_list_from_json_lines(spark, tmp_path):
    path = tmp_path / "changes"
    path.mkdir()
    (path / "part-0.json").write_text('{"seq": 0, "employee_id": "a", "rate_change": -10}\n'
                                      '{"seq": 1, "employee_id": "a", "rate_change": 10}\n'
                                      '{"employee_id": "b", "rate_change": 1}\n', encoding="utf-8")
    changes, bad = wf.read_change_list(spark, str(path))
    emp = spark.createDataFrame([("a", "A", 520)], EMP_SCHEMA)
    new, _ = wf.apply_rate_changes(emp, changes)
    assert rates(new) == {"a": 550} and bad.count() == 1


def test_index_salaries_without_known_rates(spark):
    emp = spark.createDataFrame([("x", "X", None), ("y", "Y", None)], EMP_SCHEMA)
    assert rates(wf.index_salaries(emp, 5).select("id", "rate")) == {"x": None, "y": None}


def test_exactly_160_hours_has_no_overtime(spark):
    emp = spark.createDataFrame([("e", "E", 1000)], EMP_SCHEMA)
    d = dt.date(2023, 10, 2)
    pay = wf.month_salary(_logs(spark, [("e", "p", d, 16, False, False)] * 10), emp, "2023-10-01", "2023-10-31").first()
    assert pay.worked_hours == 160 and float(pay.salary) == 160000.0
