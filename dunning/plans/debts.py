"""Ready-made assignment and debt jobs over a folder of feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dunning.operators import assignments as A
from dunning.operators import debts as D
from dunning.operators import reports as R
from dunning.plans.context import Staging
from dunning.plans.defaults import AS_OF, PERIOD_END, PERIOD_START, PROCESS_DAY

ASSIGNMENT_OUTPUT = [
    "cod_luna", "cod_cuenta", "archivo", "cliente", "telefono", "servicio", "segmento_gestion", "zona_geografica",
    "fecha_vencimiento", "fecha_asignacion", "fecha_cierre", "fecha_trandeuda", "categoria_vencimiento",
    "tipo_cartera", "objetivo_recupero", "tipo_fraccionamiento", "flag_cliente_unico",
]

DEBT_OUTPUT = [
    "cod_cuenta", "nro_documento", "archivo", "fecha_deuda", "monto_exigible", "fecha_trandeuda", "fecha_asignacion",
    "cod_luna", "segmento_gestion", "tipo_cartera", "tiene_asignacion", "es_gestionable", "es_medible",
    "monto_gestionable", "monto_medible", "es_dia_apertura", "tipo_activacion", "secuencia_activacion",
]

# Days a weekly report looks back.
WEEK = 7


def stage_assignments(
    spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY, as_of: dt.date | None = None
) -> DataFrame:
    """The assignment rows a daily load of ``d`` merges into the assignment table."""
    return Staging(spark, folder).assignment_batch(d, as_of).select(*ASSIGNMENT_OUTPUT)


def assignment_summary(
    spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, by_day: bool = True
) -> DataFrame:
    return R.assignment_summary(Staging(spark, folder).assignment_batches(start, end), by_day)


def pending_assignment_files(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    st = Staging(spark, folder)
    return R.pending_assignment_files(st.calendar, st.assignment_batch(d), d)


def stage_debts(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """The debt rows a daily load of ``d`` merges into the debt table."""
    return Staging(spark, folder).debt_batch(d).select(*DEBT_OUTPUT)


def detect_debt_files(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return D.detect_debt_files(Staging(spark, folder).feeds.debts, d)


def debt_summary(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    st = Staging(spark, folder)
    return R.debt_summary(st.debt_batch(d), st.calendar, d)


def debt_date_matches(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.debt_date_matches(Staging(spark, folder).debt_batch(d))


def debt_rule_comparison(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.debt_rule_comparison(Staging(spark, folder).debt_batch(d))


def debt_coverage_trend(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.debt_coverage_trend(Staging(spark, folder).debt_batches(as_of - dt.timedelta(days=WEEK), as_of))


def debt_executive_summary(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.debt_executive_summary(Staging(spark, folder).debt_batch(d))


def debts_without_calendar(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.debts_without_calendar(Staging(spark, folder).debt_batch(d))


def calendar_without_debts(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    st = Staging(spark, folder)
    return R.calendar_without_debts(st.calendar, st.debt_batch(d), d)


def missing_calendar_dates(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.missing_calendar_dates(Staging(spark, folder).debt_batches(as_of - dt.timedelta(days=WEEK), as_of))


def debt_measurability_by_campaign(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """The campaign-wide manageability rule applied to the debt batch of ``d``."""
    st = Staging(spark, folder)
    out = D.campaign_measurability(st.debt_batch(d), st.assignments(d))
    return out.select(
        "cod_cuenta", "nro_documento", "archivo", "fecha_deuda", "es_gestionable", "es_medible", "monto_gestionable",
        "monto_medible",
    )


def manageable_not_measurable(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY, n: int = 10) -> DataFrame:
    st = Staging(spark, folder)
    batch = st.debt_batch(d)
    by_campaign = D.campaign_measurability(batch, st.assignments(d))
    return R.manageable_not_measurable(by_campaign, n)


def malformed_debt_files(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.malformed_debt_files(Staging(spark, folder).debt_batch(d))



def debt_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Every debt document from snapshot to snapshot, with its payments and the change they do not explain."""
    st = Staging(spark, folder)
    return D.debt_movements(st.dated_debts(), st.feeds.payments)
