"""Ready-made calendar jobs over a folder of feeds: ``job(spark, folder, **params) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dunning.operators import assignments as A
from dunning.operators import campaigns as C
from dunning.plans.context import Staging, date_range
from dunning.plans.defaults import AS_OF, LOAD_TS, PERIOD_END, PERIOD_START, PROCESS_DAY, SINCE
from dunning.sources.feeds import Feeds


def refresh_campaign_calendar(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, archivo: str | None = None, load_ts: dt.datetime = LOAD_TS
) -> DataFrame:
    """Every campaign's working days, days to close, date attributes, range, type and state as of a date."""
    cal = C.refresh_calendar(Feeds(spark, folder).calendar, as_of, load_ts, archivo)
    return cal.select(
        "ARCHIVO", "FECHA_ASIGNACION", "DIAS_GESTION", "DIAS_PARA_CIERRE", "DURACION_CAMPANA_DIAS_HABILES",
        "MES_ASIGNACION", "ANNO_ASIGNACION", "SEMANA_ASIGNACION", "DIA_SEMANA_ASIGNACION", "ES_DIA_HABIL",
        "PERIODO_ASIGNACION", "DENSIDAD_CLIENTES", "RANGO_VENCIMIENTO", "TIPO_CARTERA", "ESTADO_CARTERA",
        "ES_CARTERA_ABIERTA",
    )


def bulk_load_calendar(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
) -> DataFrame:
    """Bulk-load the registered campaign rows with the bulk-load rule set."""
    rows = C.bulk_load_calendar(Feeds(spark, folder).calendar.select(*C.INPUT_COLUMNS), as_of, load_ts)
    return rows.select(
        "ARCHIVO", "FECHA_ASIGNACION", "MES_ASIGNACION", "ANNO_ASIGNACION", "SEMANA_ASIGNACION",
        "DIA_SEMANA_ASIGNACION", "ES_DIA_HABIL", "PERIODO_ASIGNACION", "DENSIDAD_CLIENTES", "RANGO_VENCIMIENTO",
        "TIPO_CARTERA", "ESTADO_CARTERA", "ES_CARTERA_ABIERTA", "DURACION_CAMPANA_DIAS_HABILES",
    )


def close_campaigns(
    spark: SparkSession,
    folder: str,
    pattern: str = "Lote_Recaudo_CF_ANN_%",
    close_date: dt.date = dt.date(2025, 6, 20),
    as_of: dt.date = AS_OF,
    load_ts: dt.datetime = LOAD_TS,
) -> DataFrame:
    """Close the campaigns whose name matches ``pattern`` and refresh every row."""
    out = C.close_campaigns(Feeds(spark, folder).calendar, pattern, close_date, as_of, load_ts)
    return out.select("ARCHIVO", "FECHA_CIERRE", "DIAS_GESTION", "DIAS_PARA_CIERRE", "ESTADO_CARTERA", "ES_CARTERA_ABIERTA", "changed")


def business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Working days from opening to real and planned close for every calendar row."""
    return C.with_business_days(Feeds(spark, folder).calendar)


def calendar_overview(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, since: dt.date | None = None) -> DataFrame:
    return C.calendar_overview(Feeds(spark, folder).calendar, as_of, since)


def calendar_refresh_stats(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, archivo: str | None = None) -> DataFrame:
    return C.calendar_refresh_stats(Feeds(spark, folder).calendar, as_of, archivo)


def calendar_by_type(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, since: dt.date = SINCE) -> DataFrame:
    return C.calendar_by_type(Feeds(spark, folder).calendar, as_of, since)


def calendar_by_cycle_range(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, since: dt.date = SINCE) -> DataFrame:
    return C.calendar_by_cycle_range(Feeds(spark, folder).calendar, as_of, since)


def calendar_by_state(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, since: dt.date = SINCE) -> DataFrame:
    return C.calendar_by_state(Feeds(spark, folder).calendar, as_of, since)


def calendar_summary(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, since: dt.date = SINCE) -> DataFrame:
    return C.calendar_summary(Feeds(spark, folder).calendar, as_of, since)


def files_by_opening_date(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return C.files_by_opening_date(Feeds(spark, folder).calendar, as_of)


def campaigns_on_date(
    spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Campaigns that open, snapshot or run on each day from ``start`` to ``end``."""
    return C.campaigns_on_date(Feeds(spark, folder).calendar, date_range(spark, start, end))


def detect_assignment_files(
    spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY, file_filter: str | None = None
) -> DataFrame:
    return A.detect_assignment_files(Staging(spark, folder).calendar, d, file_filter)
