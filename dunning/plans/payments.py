"""Ready-made payment and KPI jobs over a folder of feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.columns import count_if, money_sum
from dunning.functions.lineage import cut_lineage
from dunning.operators import kpis as K
from dunning.operators import payments as P
from dunning.operators import reports as R
from dunning.plans.context import Staging
from dunning.plans.defaults import AS_OF, PERIOD_END, PERIOD_START, PROCESS_DAY, REPORT_MONTH, REPORT_YEAR

STAGED_PAYMENT_COLUMNS = [
    "nro_documento", "fecha_pago", "monto_pagado", "cod_luna", "cod_cuenta", "cartera", "id_archivo_asignacion",
    "fecha_gestion_atribuida", "canal_atribuido", "operador_atribuido", "fecha_compromiso", "es_pago_con_pdp",
    "pdp_estaba_vigente", "pago_es_puntual", "tiene_gestion_previa", "dias_entre_gestion_y_pago",
    "efectividad_atribucion", "tipo_pago", "categoria_efectividad",
]


def attribute_payments(
    spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Every payment of [start, end] attributed to the customer's last prior call, scored and classified."""
    return Staging(spark, folder).attributed_payments(start, end)


def stage_payments(
    spark: SparkSession, folder: str, start: dt.date = PROCESS_DAY, end: dt.date = PROCESS_DAY, run_day: dt.date | None = None
) -> DataFrame:
    """The payment rows a load of [start, end] merges into the payment table.

    A load on ``run_day`` sees the debts and assignments loaded by then; by default everything is loaded.
    """
    return Staging(spark, folder).attributed_payments(start, end, run_day).select(*STAGED_PAYMENT_COLUMNS)


def payment_summary(spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    return R.payment_summary(Staging(spark, folder).attributed_payments(start, end))


def payments_by_portfolio(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.payments_by_portfolio(Staging(spark, folder).attributed_payments(d, d))


def payment_lag_histogram(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.payment_lag_histogram(Staging(spark, folder).attributed_payments(d, d))


def payment_reconciliation(
    spark: SparkSession, folder: str, start: dt.date | None = None, end: dt.date | None = None, run_day: dt.date | None = None
) -> DataFrame:
    """Payments of [start, end] that the load leaves out, per day and cause.

    By default all payments, undated ones too, against everything loaded;
    ``run_day`` takes the debts and assignments loaded by that day.
    """
    st = Staging(spark, folder)
    raw = st.feeds.payments
    if start is not None:
        raw = raw.where(F.col("fecha_pago") >= F.lit(start))
    if end is not None:
        raw = raw.where(F.col("fecha_pago") <= F.lit(end))
    return P.unloaded_payments(raw, st.dated_rows(run_day), st.assignments(run_day))


def promise_followup(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """Promises to pay that are still open on ``d``, for the agents who follow them up."""
    st = Staging(spark, folder)
    paid = P.payment_context(P.select_payments(st.feeds.payments, None, d), st.dated_rows(), st.assignments())
    return P.open_promises(st.calls(None, d), paid, st.assignments(d), d)


def promise_settlement(spark: SparkSession, folder: str, d: dt.date = AS_OF) -> DataFrame:
    """Every promise made by ``d``, with what was paid for it and whether it was kept."""
    st = Staging(spark, folder)
    paid = P.payment_context(P.select_payments(st.feeds.payments, None, d), st.dated_rows(), st.assignments())
    return P.settled_promises(st.calls(None, d), paid, d)


def recovery_cohorts(spark: SparkSession, folder: str, d: dt.date = AS_OF) -> DataFrame:
    """Weekly recovery curve of every campaign opening up to ``d``, against the recovery target."""
    st = Staging(spark, folder)
    return P.recovery_cohorts(st.debt_batches(None, d, numbered=False), st.feeds.payments, d)


def recovery_kpis(spark: SparkSession, folder: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Recovery, promise fulfilment and punctuality per portfolio type; all days by default.

    recuperacion = paid / manageable debt amount; cumplimiento = promises
    with a payment while they were in force / promises made; puntualidad =
    promises with a payment on the promised day / promises made.
    """
    st = Staging(spark, folder)
    return P.recovery_ratios(_saved_payments(st, start, end), st.debt_batches(start, end, numbered=False), st.calls(start, end), st.assignments())


def _saved_payments(st: Staging, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Attributed payments, saved, because what asks for them twice would attribute them twice."""
    columns = ["cod_luna", "id_archivo_asignacion", "cartera", "monto_pagado", "fecha_compromiso", "pdp_estaba_vigente", "pago_es_puntual"]
    return cut_lineage(st.attributed_payments(start, end).select(*columns))


MANAGEABILITY_DIMS = ("tipo_cartera", "categoria_vencimiento", "tipo_medibilidad")


def manageability_report(
    spark: SparkSession, folder: str, start: dt.date | None = None, end: dt.date | None = None, dim: str = "tipo_cartera"
) -> DataFrame:
    """Assigned customers, customers with debt, measurable calls and measurable amount by one dimension.

    ``dim`` is tipo_cartera, categoria_vencimiento or tipo_medibilidad. Each
    source is aggregated by the dimension first; the small results are
    full-outer joined. A source without the dimension reports under NULL.
    """
    st = Staging(spark, folder)
    asg = st.assignment_batches(start, end, numbered=False)
    debts = st.debt_batches(start, end, numbered=False)
    calls = st.call_context(start, end)

    def key(df: DataFrame) -> F.Column:
        return F.col(dim) if dim in df.columns else F.lit(None).cast("string")

    a = asg.groupBy(key(asg).alias("dimension")).agg(F.countDistinct("cod_luna").cast("bigint").alias("clientes_asignados"))
    d = debts.where(F.col("es_medible")).groupBy(key(debts).alias("dimension")).agg(
        F.countDistinct("cod_luna").cast("bigint").alias("clientes_con_deuda"),
        F.round(money_sum("monto_medible"), 2).alias("monto_medible"),
    )
    c = calls.groupBy(key(calls).alias("dimension")).agg(count_if(F.col("es_gestion_medible")).alias("gestiones_medibles"))
    out = a.join(d, "dimension", "full_outer").join(c, "dimension", "full_outer")
    return out.select(
        F.lit(dim).alias("dimension_nombre"), "dimension",
        F.coalesce("clientes_asignados", F.lit(0)).cast("bigint").alias("clientes_asignados"),
        F.coalesce("clientes_con_deuda", F.lit(0)).cast("bigint").alias("clientes_con_deuda"),
        F.coalesce("gestiones_medibles", F.lit(0)).cast("bigint").alias("gestiones_medibles"),
        "monto_medible",
    ).orderBy("dimension")


def recovery_forecast(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Expected recovery per campaign: paid so far plus open promises weighted by past fulfilment."""
    st = Staging(spark, folder)
    return P.recovery_forecast(_saved_payments(st, None, as_of), st.calls(None, as_of), st.assignments(), as_of)


def _kpis(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    st = Staging(spark, folder)
    start = as_of - dt.timedelta(days=K.KPI_WINDOW_DAYS)
    calls = st.opening_day_calls(st.calls(start, None), start)
    return K.kpis_by_due_bucket(calls, st.attributed_payments(None, as_of), as_of)


def kpis_by_due_bucket(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The dashboard KPI table, registered as a temporary view for reuse."""
    return K.register_kpi_view(spark, _kpis(spark, folder, as_of))


def kpi_slice(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, year: int = REPORT_YEAR, months=(5, 6),
    buckets=K.DEFAULT_SLICE_BUCKETS,
) -> DataFrame:
    return K.kpi_slice(_kpis(spark, folder, as_of), year, months, buckets)


def kpi_pivot(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    return K.kpi_pivot(_kpis(spark, folder, as_of), year, month)


def kpi_executive_summary(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    return K.kpi_executive_summary(_kpis(spark, folder, as_of), year, month)


def kpi_monthly_summary(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, year: int = REPORT_YEAR) -> DataFrame:
    return K.kpi_monthly_summary(_kpis(spark, folder, as_of), year)
