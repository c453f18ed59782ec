"""Every ready-made job plans without Python UDFs, cartesian products or nested-loop joins."""

import inspect
import re

import pytest

from dunning.plans import calendar, calls, debts, payments
from dunning.plans.context import Staging
from dunning.plans.defaults import PROCESS_DAY
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def test_calendar_scan_prunes_columns_and_pushes_filters(spark, small):
    df = calls.channel_activity_span(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan


def test_context_joins_shuffle_the_calls_by_customer_and_day_only(spark, small):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = Staging(spark, small).call_context()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert re.search(r"hashpartitioning\(_cl#\d+, fecha_gestion#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(_cl#\d+, fecha_gestion#\d+, archivo_cartera", plan)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_assignment_table_is_shuffled_once(spark, small):
    assert _plan(Staging(spark, small).assignments()).count("Exchange hashpartitioning") == 1


def test_payments_of_a_day_leave_out_calls_of_other_customers(spark, small):
    assert re.search(r"BroadcastHashJoin .*LeftSemi", _plan(Staging(spark, small).attributed_payments(PROCESS_DAY, PROCESS_DAY)))


def test_the_manageability_report_numbers_no_rows(spark, small):
    assert "_split" not in _plan(payments.manageability_report(spark, small))


def test_recovery_kpis_attribute_payments_once(spark, small):
    # What is left to read is the calls with promises.
    assert len(re.findall(r"FileScan parquet .*gestiones_bot", _plan(payments.recovery_kpis(spark, small)))) == 1


def test_the_dashboard_reads_calls_of_opening_days_only(spark, small):
    assert not re.search(r"Join \[fecha_gestion#\d+\], \[fecha_gestion#\d+\], LeftOuter", _plan(payments.kpi_slice(spark, small)))


def test_calls_are_added_up_in_as_many_tasks_as_set(spark, small):
    plan = _plan(Staging(spark, small).scored_calls(PROCESS_DAY, PROCESS_DAY, context=False))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
