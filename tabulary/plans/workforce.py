"""Workforce: hourly rates and their history, project closing with bonus hours,
timesheet validation, payroll and timesheet quality reports.

Procedures that handled one call at a time are expressed as batch jobs over
a DataFrame of requests; each returns the new table state (and the rows it
set aside) instead of mutating rows in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.columns import stable_uuid
from tabulary.operators.folds import fold_rate_changes
from tabulary.operators.ranking import top_k_per_group
from tabulary.operators.tables import update_from
from tabulary.sources.sinks import Batch, batch_name, chain, job_dir, read_committed, write_snapshot
from tabulary.sources.tables import load_typed, read_table

RATE_FLOOR = 500
BONUS_CAP_HOURS = 16
OVERTIME_THRESHOLD_HOURS = 160
OVERTIME_FACTOR = "1.25"
MAX_DAILY_HOURS = 24
REVIEW_ABOVE_HOURS = 16
STALE_AFTER_DAYS = 7


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


# ---------------------------------------------------------------- rates

def parse_change_list(spark: SparkSession, changes_json: str) -> tuple[DataFrame, DataFrame]:
    """Parse a JSON array of {employee_id, rate_change} into (changes, rejected).

    ``changes`` has (seq, employee_id, rate_change) with seq the position in
    the array; entries without an employee id are rejected with a reason.
    """
    doc = spark.createDataFrame([(changes_json,)], "doc string")
    parsed = doc.select(F.posexplode(F.from_json(
        "doc", "array<struct<employee_id:string,rate_change:int>>")).alias("seq", "c"))
    rows = parsed.select(F.col("seq").cast("bigint"), "c.employee_id", "c.rate_change")
    bad = rows.filter(F.col("employee_id").isNull()).withColumn("reason", F.lit("missing_employee_id"))
    return rows.filter(F.col("employee_id").isNotNull()), bad


CHANGE_SCHEMA = "seq bigint, employee_id string, rate_change int"


def read_change_list(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load a large change list stored as JSON lines {seq, employee_id,
    rate_change}; Spark reads the files in parallel.  Returns (changes,
    rejected): entries without a sequence number or employee id."""
    rows = load_typed(spark, path, CHANGE_SCHEMA, "json")
    ok = F.col("seq").isNotNull() & F.col("employee_id").isNotNull()
    return rows.filter(ok), rows.filter(~ok).withColumn("reason", F.lit("missing_seq_or_employee_id"))


def change_list(spark: SparkSession, changes: DataFrame | str) -> tuple[DataFrame, DataFrame]:
    """(changes, rejected entries) from a DataFrame, a JSON array, or the path of JSON lines files."""
    if isinstance(changes, str):
        return (parse_change_list if changes.lstrip().startswith("[") else read_change_list)(spark, changes)
    return changes, changes.limit(0).withColumn("reason", F.lit(None).cast("string"))


def apply_rate_changes(employees: DataFrame, changes: DataFrame,
                       floor: int = RATE_FLOOR) -> tuple[DataFrame, DataFrame]:
    """Apply percent changes (seq, employee_id, rate_change) in seq order.

    Returns (new employees, per-change results).  Each step multiplies the
    stored rate exactly, lifts it to ``floor`` and rounds half away from
    zero; repeated ids compound; a NULL rate or change gives NULL; unknown
    ids change nothing.
    """
    folded = fold_rate_changes(employees.select(F.col("id").alias("employee_id"), "rate"), changes, floor)
    finals = folded.filter("is_last").select(F.col("employee_id").alias("id"), "rate")
    new = update_from(employees, finals, ["id"], {"rate": "rate"})
    return new.select("id", "name", F.col("rate").cast("int")), folded


def rate_history_rows(folded: DataFrame, as_of: dt.date | str) -> DataFrame:
    """History rows for the changes that altered a stored rate (NULL-safe)."""
    return folded.filter("changed").select("seq", "employee_id", "rate", _date(as_of).alias("from_date"))


def _raise_pct(rate: Column, pct: int) -> Column:
    return F.round(rate.cast("decimal(20,0)") * (100 + pct) / 100, 0).cast("int")


def index_salaries(employees: DataFrame, p: int = 5, single_pass: bool = False) -> DataFrame:
    """Rates below the mean rise by p+2 percent, the others by p percent.

    By default two updates run in sequence: the second compares the
    already-raised rates with the old mean, so a rate lifted to or past it
    is raised twice (the established payroll behaviour).  ``single_pass``
    decides both raises from the rate before indexing.  The result has id,
    name and rate, plus rate_0 (before) and rate_1 (after the first update)
    for history capture.
    """
    stats = employees.agg(F.sum("rate").alias("_s"), F.count("rate").alias("_n"))
    e = employees.crossJoin(F.broadcast(stats))
    below = F.col("rate").cast("decimal(38,0)") * F.col("_n") < F.col("_s")
    rate_1 = F.when(below, _raise_pct(F.col("rate"), p + 2)).otherwise(F.col("rate"))
    e = e.withColumn("rate_1", rate_1)
    basis = F.col("rate") if single_pass else F.col("rate_1")
    at_or_above = basis.cast("decimal(38,0)") * F.col("_n") >= F.col("_s")
    e = e.withColumn("rate_2", F.when(at_or_above, _raise_pct(F.col("rate_1"), p)).otherwise(F.col("rate_1")))
    return e.select("id", "name", F.col("rate_2").alias("rate"), "rate", "rate_1") \
            .toDF("id", "name", "rate", "rate_0", "rate_1")


def capture_rate_history(indexed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One history row per update that changed a row's rate (NULL-safe):
    first update, then second; an employee raised twice gets two rows."""
    steps = F.array(
        F.when(~F.col("rate_1").eqNullSafe(F.col("rate_0")), F.struct(F.lit(1).alias("step"), F.col("rate_1").alias("rate"))),
        F.when(~F.col("rate").eqNullSafe(F.col("rate_1")), F.struct(F.lit(2).alias("step"), F.col("rate").alias("rate"))))
    rows = indexed.select(F.col("id").alias("employee_id"), F.explode(F.filter(steps, lambda x: x.isNotNull())).alias("h"))
    return rows.select("employee_id", F.col("h.rate").alias("rate"), _date(as_of).alias("from_date"))


def diff_rate_history(old: DataFrame, new: DataFrame, as_of: dt.date | str) -> DataFrame:
    """History rows from two employee snapshots, as a row trigger records them:
    one per inserted employee and per employee whose rate changed
    (NULL-safe); deleted employees record nothing."""
    before = old.select("id", F.col("rate").alias("_old"), F.lit(True).alias("_existed"))
    j = new.select("id", "rate").join(before, "id", "left")
    changed = F.col("_existed").isNull() | ~F.col("rate").eqNullSafe(F.col("_old"))
    return j.filter(changed).select(F.col("id").alias("employee_id"), "rate", _date(as_of).alias("from_date"))


def seed_rate_history(employees: DataFrame, from_date: dt.date | str = "2020-12-26") -> tuple[DataFrame, DataFrame]:
    """Initial history (id, employee_id, rate, from_date) for employees with a
    rate, and the employees skipped for a NULL rate."""
    d = _date(from_date)
    rows = employees.filter(F.col("rate").isNotNull()).select(
        stable_uuid(F.col("id"), d.cast("string")).alias("id"), F.col("id").alias("employee_id"),
        "rate", d.alias("from_date"))
    skipped = employees.filter(F.col("rate").isNull()).withColumn("reason", F.lit("null_rate"))
    return rows, skipped


def indexed_rate_history(employees: DataFrame, run_dates: Sequence[str], out: str, p: int = 5) -> DataFrame:
    """Rates over time when salaries are indexed on each of ``run_dates``:
    (employee_id, rate, from_date), kept as a table under ``out``.

    The rates before the first run have no start date.  Each run starts from
    the stored rates that the run before left.
    """
    history = employees.select(F.col("id").alias("employee_id"), "rate", F.lit(None).cast("date").alias("from_date"))
    for day in sorted(run_dates):
        indexed = write_snapshot(index_salaries(employees, p), f"{out}/employees_{day}")
        changed = indexed.filter(~F.col("rate").eqNullSafe(F.col("rate_0")))
        history = history.unionByName(changed.select(F.col("id").alias("employee_id"), "rate", _date(day).alias("from_date")))
        employees = indexed.select("id", "name", "rate")
    return write_snapshot(history, f"{out}/employee_rate_history")


# ---------------------------------------------------------------- projects

def project_labour_cost(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Hours and cost per project and month, each entry at the rate in force on its day.

    An employee's rates are one short list, so every entry meets one row."""
    rates = history.groupBy("employee_id").agg(F.sort_array(F.collect_list(F.struct("from_date", "rate"))).alias("rates"))
    begun = F.filter("rates", lambda r: r.from_date.isNull() | (r.from_date <= F.col("work_date")))
    rate = F.try_element_at(begun, F.lit(-1)).getField("rate")
    hours = F.coalesce(F.col("work_hours"), F.lit(0)).cast("bigint")
    entries = logs.join(rates, "employee_id", "left").select(
        "project_id", F.trunc("work_date", "month").alias("month"), hours.alias("hours"), rate.alias("rate"))
    return entries.groupBy("project_id", "month").agg(
        F.sum("hours").alias("hours"), F.coalesce(F.sum(F.col("hours") * F.col("rate")), F.lit(0)).alias("cost"),
        F.sum(F.when(F.col("rate").isNull(), F.col("hours")).otherwise(0)).alias("unpriced_hours"))


def close_projects(projects: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Close requested projects (requests: pos, project_id).

    Returns (outcomes, new projects).  The first request for an active
    project closes it; later requests for it and requests for inactive
    projects are 'already_closed'; unknown ids are 'unknown' and do nothing.
    """
    first = requests.groupBy("project_id").agg(F.min("pos").alias("_first"))
    known = projects.select(F.col("id").alias("project_id"), F.col("is_active").alias("_active"),
                            F.lit(True).alias("_known"))
    r = requests.join(first, "project_id").join(known, "project_id", "left")
    outcome = (F.when(F.col("_known").isNull(), "unknown")
                .when(F.col("_active") & (F.col("pos") == F.col("_first")), "closed")
                .otherwise("already_closed"))
    outcomes = r.select("pos", "project_id", outcome.alias("outcome"))
    closed = outcomes.filter(F.col("outcome") == "closed").select(F.col("project_id").alias("id"))
    return outcomes, update_from(projects, closed, ["id"], {"is_active": F.lit(False)})


def project_bonus(projects: DataFrame, logs: DataFrame, outcomes: DataFrame,
                  as_of: dt.date | str) -> DataFrame:
    """Bonus hours for every contributor of each project closed with unused hours:
    floor(min(0.75 * unused / team, 16)) each, when positive."""
    closed = outcomes.filter(F.col("outcome") == "closed").select("project_id").distinct()
    proj_logs = logs.join(closed, "project_id", "left_semi")
    stats = proj_logs.groupBy("project_id").agg(F.coalesce(F.sum("work_hours"), F.lit(0)).alias("logged"),
                                                F.count_distinct("employee_id").alias("team"))
    est = projects.select(F.col("id").alias("project_id"), "estimated_time")
    unused = F.col("estimated_time") - F.col("logged")
    bonus = F.least(F.floor(unused * 3 / (F.col("team") * 4)), F.lit(BONUS_CAP_HOURS))
    grants = (closed.join(est, "project_id").join(stats, "project_id")
                    .filter(F.col("estimated_time").isNotNull() & (unused > 0) & (F.col("team") > 0))
                    .select("project_id", bonus.cast("int").alias("work_hours"))
                    .filter(F.col("work_hours") > 0))
    members = proj_logs.select("project_id", "employee_id").distinct()
    return members.join(grants, "project_id").select(
        "employee_id", "project_id", "work_hours", _date(as_of).alias("work_date"),
        F.lit(False).alias("required_review"), F.lit(False).alias("is_paid"))


# ---------------------------------------------------------------- timesheets

def log_work(projects: DataFrame, submissions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Validate submissions: closed project, then impossible hours; accepted
    rows are flagged for review when long, in the future or stale."""
    d = _date(as_of)
    active = projects.select(F.col("id").alias("project_id"), F.col("is_active").alias("_active"))
    j = submissions.select("employee_id", "project_id", "work_date", "work_hours") \
                   .join(active, "project_id", "left")
    hours = F.col("work_hours")
    outcome = (F.when(F.col("_active") == F.lit(False), "rejected_closed")
                .when((hours < 1) | (hours > MAX_DAILY_HOURS), "rejected_hours")
                .otherwise("accepted"))
    review = (F.coalesce(hours > REVIEW_ABOVE_HOURS, F.lit(False))
              | (F.col("work_date") > d) | (F.col("work_date") < F.date_sub(d, STALE_AFTER_DAYS)))
    return j.withColumn("outcome", outcome).select(
        "employee_id", "project_id", "work_date", "work_hours", "outcome",
        F.when(F.col("outcome") == "accepted", review).alias("required_review"))


def best_project_workers(logs: DataFrame, employees: DataFrame, k: int = 3) -> DataFrame:
    """Per project, the ``k`` employee names with the most hours (namesakes merge)."""
    per_emp = logs.groupBy("project_id", "employee_id").agg(F.sum("work_hours").alias("h"),
                                                            F.count(F.lit(1)).alias("_rows"))
    named = per_emp.join(employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name")),
                         "employee_id")
    totals = named.groupBy("project_id", "employee_name").agg(F.sum("h").alias("total_work_hours"))
    return top_k_per_group(totals, ["project_id"],
                           [F.col("total_work_hours").desc_nulls_first(), F.col("employee_name")], k) \
        .select("project_id", "employee_name", F.col("total_work_hours").cast("bigint"))


def _salary(hours: Column, rate: Column) -> Column:
    # Each branch is cast on its own: a CASE over decimal(38,0) and decimal(38,2)
    # would widen to a type without the fraction.
    h = hours.cast("decimal(18,0)")
    r = rate.cast("decimal(18,0)")
    regular = (h * r).cast("decimal(38,2)")
    overtime = (OVERTIME_THRESHOLD_HOURS * r
                + (h - OVERTIME_THRESHOLD_HOURS) * r * F.lit(OVERTIME_FACTOR).cast("decimal(3,2)")).cast("decimal(38,2)")
    return F.when(h <= OVERTIME_THRESHOLD_HOURS, regular).otherwise(overtime)


def _payable(logs: DataFrame) -> DataFrame:
    return logs.filter((F.col("required_review") == F.lit(False)) & (F.col("is_paid") == F.lit(False)))


def month_salary(logs: DataFrame, employees: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Pay for unpaid, unflagged hours dated in [start, end]; overtime past
    160 hours at 1.25x the current rate."""
    rows = _payable(logs).filter(F.col("work_date").between(_date(start), _date(end)))
    hours = rows.groupBy("employee_id").agg(F.sum("work_hours").alias("worked_hours"))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"), "rate")
    return hours.join(emp, "employee_id").select(
        "employee_id", "employee_name", F.col("worked_hours").cast("bigint"),
        _salary(F.col("worked_hours"), F.col("rate")).alias("salary"))


def monthly_salary_by_month(logs: DataFrame, employees: DataFrame, year: int = 2023) -> DataFrame:
    """The month_salary rule applied to each calendar month of ``year``."""
    rows = _payable(logs).filter((F.col("work_date") >= dt.date(year, 1, 1)) & (F.col("work_date") < dt.date(year + 1, 1, 1)))
    hours = rows.groupBy(F.trunc("work_date", "month").alias("month"), "employee_id") \
                .agg(F.sum("work_hours").alias("worked_hours"))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"), "rate")
    return hours.join(emp, "employee_id").select(
        "month", "employee_id", "employee_name", F.col("worked_hours").cast("bigint"),
        _salary(F.col("worked_hours"), F.col("rate")).alias("salary"))


def work_log_violations(logs: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """(rule, key, n): unknown employees or projects, impossible or missing
    hours, repeated rows.  All rules read one aggregation of the log into
    distinct rows with their multiplicity."""
    rows = logs.groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("m"))
    emp = employees.select(F.col("id").alias("employee_id"))
    proj = projects.select(F.col("id").alias("project_id"))
    unknown_emp = (rows.join(emp, "employee_id", "left_anti").groupBy(F.col("employee_id").alias("key"))
                       .agg(F.sum("m").alias("n")).withColumn("rule", F.lit("unknown_employee")))
    unknown_proj = (rows.join(proj, "project_id", "left_anti").groupBy(F.col("project_id").alias("key"))
                        .agg(F.sum("m").alias("n")).withColumn("rule", F.lit("unknown_project")))
    hours = F.col("work_hours")
    out_of_range = (rows.filter(hours.isNotNull() & ((hours < 1) | (hours > MAX_DAILY_HOURS)))
                        .groupBy(hours.cast("string").alias("key")).agg(F.sum("m").alias("n"))
                        .withColumn("rule", F.lit("hours_out_of_range")))
    null_hours = (rows.filter(hours.isNull()).groupBy(F.lit("").alias("key")).agg(F.sum("m").alias("n"))
                      .withColumn("rule", F.lit("null_hours")))
    repeated = (rows.filter(F.col("m") > 1).groupBy(F.col("employee_id").alias("key"))
                    .agg(F.sum(F.col("m") - 1).alias("n")).withColumn("rule", F.lit("repeated_row")))
    out = unknown_emp
    for part in (unknown_proj, out_of_range, null_hours, repeated):
        out = out.unionByName(part)
    return out.select("rule", "key", F.col("n").cast("bigint")).filter(F.col("n") > 0)


# ---------------------------------------------------------------- jobs

def apply_rate_changes_job(spark: SparkSession, root: str, changes: DataFrame | str,
                           as_of: dt.date | str = "2024-01-15", out_dir: str | None = None,
                           employees: DataFrame | None = None) -> DataFrame:
    """Apply a change list (a DataFrame, a JSON array, or the path of JSON lines
    files; text is validated); publish the new employees snapshot, the history
    rows and the rejected entries together.

    ``employees`` is the snapshot to start from, such as an earlier call's
    result; by default the raw table.  The same list on the same snapshot
    replaces its earlier batch; any other call adds one."""
    out = out_dir or job_dir(spark, "rate_changes", root)
    changes, rejected = change_list(spark, changes)
    employees = employees or read_table(spark, root, "employees")
    batch = Batch(spark, out, batch_name(f"rates-{as_of}", employees, changes))
    new, folded = apply_rate_changes(employees, changes)
    new = batch.write("employees", new)
    batch.write("employee_rate_history", rate_history_rows(folded, as_of))
    batch.write("rejected_changes", rejected)
    batch.publish()
    return new.select("id", "name", "rate")


def index_salaries_job(spark: SparkSession, root: str, p: int = 5, as_of: dt.date | str = "2024-01-15",
                       single_pass: bool = False, out_dir: str | None = None,
                       employees: DataFrame | None = None) -> DataFrame:
    """Index rates; publish the new employees snapshot and its history rows together.

    ``employees`` is the snapshot to start from; by default the raw table.
    Repeating a call replaces its batch; a call from another snapshot adds one."""
    out = out_dir or job_dir(spark, "index_salaries", root)
    employees = employees or read_table(spark, root, "employees")
    batch = Batch(spark, out, batch_name(f"index-{as_of}", employees, p, single_pass))
    indexed = batch.write("employees", index_salaries(employees, p, single_pass))
    batch.write("employee_rate_history", capture_rate_history(indexed, as_of))
    batch.publish()
    return indexed.select("id", "name", "rate")


def capture_rate_history_job(spark: SparkSession, root: str, p: int = 5,
                             as_of: dt.date | str = "2024-01-15") -> DataFrame:
    return capture_rate_history(index_salaries(read_table(spark, root, "employees"), p), as_of)


def seed_rate_history_job(spark: SparkSession, root: str, from_date: dt.date | str = "2020-12-26",
                          out_dir: str | None = None) -> DataFrame:
    """Seed the history table; employees skipped for a NULL rate are written beside it."""
    out = out_dir or job_dir(spark, "seed_rate_history", root)
    rows, skipped = seed_rate_history(read_table(spark, root, "employees"), from_date)
    write_snapshot(skipped, f"{out}/skipped_employees")
    return write_snapshot(rows, f"{out}/employee_rate_history")


def close_projects_job(spark: SparkSession, root: str, requests: DataFrame,
                       as_of: dt.date | str = "2024-01-15", out_dir: str | None = None,
                       projects: DataFrame | None = None) -> DataFrame:
    """Close projects: publish the new projects snapshot, the bonus log rows and
    the outcome of each request as one batch.  Returns (project_id, outcome).

    ``projects`` is the snapshot to start from; by default the raw table.
    The same requests on the same snapshot replace their earlier batch."""
    out = out_dir or job_dir(spark, "close_projects", root)
    projects = projects or read_table(spark, root, "projects")
    batch = Batch(spark, out, batch_name(f"close-{as_of}", projects, requests))
    outcomes, new = close_projects(projects, requests)
    outcomes = batch.write("close_outcomes", outcomes)
    batch.write("projects", new)
    batch.write("work_logs_bonus", project_bonus(projects, read_table(spark, root, "work_logs"), outcomes, as_of))
    batch.write("rejected_requests", outcomes.filter(F.col("outcome") != "closed"))
    batch.publish()
    return outcomes.orderBy("pos").select("project_id", "outcome")


def month_end_close_job(spark: SparkSession, root: str, changes: DataFrame | str, requests: DataFrame, p: int = 5,
                        as_of: dt.date | str = "2023-10-31", start: dt.date | str = "2023-10-01",
                        end: dt.date | str = "2023-10-31", out_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Close a month: change rates, index salaries, close projects, pay everyone.

    The first run starts from the raw tables, a later one from the state that
    the last one published; employees and projects that are new in the raw
    tables join in.  Every table of a run becomes visible together.  ``run_id``
    names the run; the last run can be repeated under its name, from where it
    started.  Returns the payroll: bonus hours are those of the range."""
    out = out_dir or job_dir(spark, "month_end_close", root)
    runs = chain(spark, out)
    if run_id in [r.batch_id for r in runs]:
        if runs[-1].batch_id != run_id:
            raise ValueError(f"later runs started from {run_id}; only {runs[-1].batch_id} can be repeated")
        runs = runs[:-1]
    batch = Batch(spark, out, run_id or f"run-{len(runs) + 1:04d}", runs[-1].batch_id if runs else None)

    def state(name: str) -> DataFrame:
        raw = read_table(spark, root, name)
        if not runs:
            return raw
        stored = read_committed(spark, out, name, batch.base)
        return stored.unionByName(raw.join(stored.select("id"), "id", "left_anti"))

    logs, earlier = read_table(spark, root, "work_logs"), None
    if runs:
        earlier = read_committed(spark, out, "work_logs_bonus", [r.batch_id for r in runs])
        logs = logs.unionByName(earlier)

    changes, rejected = change_list(spark, changes)
    changed, folded = apply_rate_changes(state("employees"), changes)
    changed = batch.write("employees_before_indexing", changed)
    indexed = batch.write("indexed_rates", index_salaries(changed, p))
    employees = batch.write("employees", indexed.select("id", "name", "rate"))
    batch.write("employee_rate_history", rate_history_rows(folded, as_of).drop("seq").unionByName(
        capture_rate_history(indexed, as_of)))
    batch.write("rejected_changes", rejected)

    projects = state("projects")
    outcomes, closed = close_projects(projects, requests)
    outcomes = batch.write("close_outcomes", outcomes)
    batch.write("projects", closed)
    batch.write("rejected_requests", outcomes.filter(F.col("outcome") != "closed"))
    bonus = batch.write("work_logs_bonus", project_bonus(projects, logs, outcomes, as_of))

    granted = (bonus.unionByName(earlier) if runs else bonus).filter(F.col("work_date").between(_date(start), _date(end))) \
        .groupBy("employee_id").agg(F.sum("work_hours").alias("bonus_hours"))
    pay = month_salary(logs.unionByName(bonus), employees, start, end)
    pay = (pay.join(granted, "employee_id", "left").join(employees.select(F.col("id").alias("employee_id"), "rate"), "employee_id")
              .select("employee_id", "employee_name", "rate", F.coalesce("bonus_hours", F.lit(0)).alias("bonus_hours"),
                      "worked_hours", "salary"))
    pay = batch.write("payroll", pay)
    batch.publish()
    return pay


def project_labour_cost_job(spark: SparkSession, root: str, run_dates: Sequence[str],
                            out_dir: str | None = None) -> DataFrame:
    """Monthly cost of every project when salaries are indexed on ``run_dates``."""
    out = out_dir or job_dir(spark, "project_labour_cost", root)
    history = indexed_rate_history(read_table(spark, root, "employees"), run_dates, out)
    return project_labour_cost(read_table(spark, root, "work_logs"), history)


def project_bonus_job(spark: SparkSession, root: str, requests: DataFrame,
                      as_of: dt.date | str = "2024-01-15") -> DataFrame:
    projects = read_table(spark, root, "projects")
    outcomes, _ = close_projects(projects, requests)
    return project_bonus(projects, read_table(spark, root, "work_logs"), outcomes, as_of)


def log_work_job(spark: SparkSession, root: str, as_of: dt.date | str = "2023-12-20",
                 out_dir: str | None = None) -> DataFrame:
    """Validate every submitted entry; accepted ones go to the logs sink (not
    paid), rejected ones with their reason to the reject sink."""
    batch = Batch(spark, out_dir or job_dir(spark, "log_work", root), f"log-{as_of}")
    checked = batch.write("checked_entries", log_work(read_table(spark, root, "projects"),
                                                      read_table(spark, root, "work_logs"), as_of))
    batch.write("logs", checked.filter(F.col("outcome") == "accepted").select(
        "employee_id", "project_id", "work_date", "work_hours", "required_review", F.lit(False).alias("is_paid")))
    batch.write("rejected_entries", checked.filter(F.col("outcome") != "accepted").select(
        "employee_id", "project_id", "work_date", "work_hours", F.col("outcome").alias("reason")))
    batch.publish()
    return checked


def best_project_workers_job(spark: SparkSession, root: str, k: int = 3, project_id: str | None = None) -> DataFrame:
    """The hardest workers of every project, or of ``project_id`` only."""
    logs = read_table(spark, root, "work_logs")
    if project_id is not None:
        logs = logs.filter(F.col("project_id") == project_id)
    return best_project_workers(logs, read_table(spark, root, "employees"), k)


def month_salary_job(spark: SparkSession, root: str, start: dt.date | str = "2023-10-01",
                     end: dt.date | str = "2023-10-31", out_dir: str | None = None) -> DataFrame:
    """Payroll for the range, written as its own table."""
    out = out_dir or job_dir(spark, "payroll", root)
    pay = month_salary(read_table(spark, root, "work_logs"), read_table(spark, root, "employees"), start, end)
    return write_snapshot(pay, f"{out}/range={start}_{end}")


def monthly_salary_by_month_job(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    return monthly_salary_by_month(read_table(spark, root, "work_logs"), read_table(spark, root, "employees"), year)


def work_log_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return work_log_violations(read_table(spark, root, "work_logs"), read_table(spark, root, "employees"),
                               read_table(spark, root, "projects"))
