"""Overdue deliveries and user sessions: files in any order, with a stop in between, give the batch result."""

import datetime as dt
import time

import pytest

from frames import diff, duck, rows_of_duck, rows_of_spark
from panelspark.plans import reference_sql
from panelspark.sources import store
from panelspark.streaming import jobs, overdue, user_activity


def deal(spark, data_dir, scratch_dir, names, dealt, parts=3):
    """A source folder whose table ``dealt`` arrives as several files with mixed rows; returns a step that adds the next."""
    source, target = f"{data_dir}/odd", f"{scratch_dir}/source"
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    rows = spark.read.parquet(f"{source}/{dealt}.parquet").randomSplit([1.0] * parts, seed=5)

    def add(i):
        rows[i].coalesce(1).write.mode("append").parquet(f"{target}/{dealt}.parquet")
        time.sleep(1.1)  # distinct modification times keep file order

    return source, target, add


@pytest.mark.parametrize("job", ["overdue", "sessions"])
def test_files_in_any_order_and_a_restart_give_the_batch_result(spark, data_dir, scratch_dir, job):
    names, dealt = (["instruments"], "factor_panel") if job == "overdue" else ([], "events")
    start = overdue.start_overdue_reports if job == "overdue" else user_activity.start_user_sessions
    sql = reference_sql.OVERDUE_DELIVERIES_SQL if job == "overdue" else reference_sql.USER_SESSIONS_SQL
    source, target, add = deal(spark, data_dir, scratch_dir, names, dealt)
    root = f"{scratch_dir}/out"
    for i in range(3):
        add(i)
        jobs.run_to_end(start(spark, target, root))
    if job == "overdue":
        got = spark.read.schema(overdue.REPORTS).parquet(f"{root}/reports").where("instrument IS NOT NULL").select("instrument", "month", "due_at")
    else:
        got = user_activity.read_sessions(spark, root)
    assert diff(rows_of_spark(got), rows_of_duck(duck(source), sql)[1]) == []


def test_a_record_loaded_in_time_but_read_late_withdraws_the_report(spark, scratch_dir):
    target, root = f"{scratch_dir}/source", f"{scratch_dir}/out"
    day = dt.date(2020, 1, 31)
    spark.createDataFrame([("1.SH", day, None), ("2.SH", day, dt.date(2020, 2, 3)), ("3.SH", dt.date(2020, 2, 1), None)], "instrument string, list_date date, delist_date date").write.parquet(f"{target}/instruments.parquet")
    from panelspark.schema import PANEL_SCHEMA

    def deliver(*rows):
        columns = PANEL_SCHEMA.fieldNames()
        full = [tuple({"datetime": d, "instrument": k, "loaded_at": t}.get(c) for c in columns) for d, k, t in rows]
        spark.createDataFrame(full, PANEL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/factor_panel.parquet")
        jobs.run_to_end(overdue.start_overdue_reports(spark, target, root))
        reports = jobs.stored_or_empty(spark, f"{root}/reports", overdue.REPORTS).where("instrument IS NOT NULL").collect()
        time.sleep(1.1)
        return {(r["instrument"], r["month"].month) for r in reports}

    assert deliver((day, "2.sh", dt.datetime(2020, 2, 1))) == set()  # nothing is due yet
    assert deliver((dt.date(2020, 2, 28), "3.SH", dt.datetime(2020, 3, 1))) == {("1.SH", 1)}
    assert deliver((day, " 1.SH", dt.datetime(2020, 2, 8)), (day, "9.SH", dt.datetime(2030, 1, 1))) == {("1.SH", 1)}  # late, and an unknown stock
    assert deliver((day, "1.SH", dt.datetime(2020, 2, 7, 23))) == set()


def test_empty_event_table(spark, scratch_dir):
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/events.parquet")
    assert user_activity.user_sessions(spark, scratch_dir).count() == 0
    assert store.path_exists(spark, scratch_dir)
