"""Ready-made interaction jobs over a folder of feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.columns import count_if, money_sum
from dunning.operators import calls as G
from dunning.operators import reports as R
from dunning.plans.context import Staging
from dunning.plans.defaults import AS_OF, PROCESS_DAY, REPORT_MONTH, REPORT_YEAR

CONTEXT_OUTPUT = [
    "cod_luna", "archivo_cartera", "fecha_gestion", "canal_origen", "secuencia_gestion", "timestamp_gestion",
    "tipo_cartera", "fecha_vencimiento_cliente", "categoria_vencimiento", "segmento_gestion", "zona_geografica",
    "ciclica_vencimiento", "tiene_asignacion", "tiene_deuda", "es_gestion_medible", "tipo_medibilidad",
]

METRIC_COLUMNS = [
    "gestiones_mes_canal", "weight_acumulado_mes_canal", "compromisos_mes_canal", "contactos_efectivos_mes_canal",
    "monto_compromisos_mes_canal", "tasa_efectividad_canal_mes", "ranking_cliente_canal_mes",
    "dias_gestionado_canal_mes",
]

# The interaction table's columns, in order (audit stamps are added by the load).
INTERACTION_COLUMNS = [
    "cod_luna", "archivo_cartera", "fecha_gestion", "canal_origen", "secuencia_gestion", "timestamp_gestion",
    "nombre_agente_original", "operador_final", "management_original", "sub_management_original",
    "compromiso_original", "grupo_respuesta", "nivel_1", "nivel_2", "es_compromiso", "monto_compromiso",
    "fecha_compromiso", "es_contacto_efectivo", "weight_original", "tipo_cartera", "fecha_vencimiento_cliente",
    "categoria_vencimiento", "ciclica_vencimiento", "segmento_gestion", "zona_geografica", "tiene_asignacion",
    "tiene_deuda", "es_gestion_medible", "tipo_medibilidad", "es_primera_gestion_dia", "es_mejor_gestion_bot_dia",
    "es_mejor_gestion_humano_dia", *METRIC_COLUMNS, "dia_semana", "semana_mes", "es_fin_semana",
]


def normalize_calls(spark: SparkSession, folder: str, d: dt.date | None = None, channel: str | None = None) -> DataFrame:
    """Both call logs as one typed call list (all days unless ``d`` is given)."""
    return Staging(spark, folder).calls(d, d, channel).select(*G.NORMALIZED_COLUMNS)


def normalize_legacy_calls(spark: SparkSession, folder: str, channel: str = "HUMANO", d: dt.date | None = None) -> DataFrame:
    return G.normalize_legacy_calls(Staging(spark, folder).feeds.legacy, channel, d)


def channel_volumes(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return G.channel_volumes(Staging(spark, folder).calls(d, d))


def homologate_responses(spark: SparkSession, folder: str, d: dt.date | None = None) -> DataFrame:
    st = Staging(spark, folder)
    out = G.homologate_responses(st.calls(d, d), st.feeds.bot_map, st.feeds.human_map)
    return out.select(
        "cod_luna", "timestamp_gestion", "canal_origen", "management_original", "sub_management_original",
        "compromiso_original", "grupo_respuesta", "es_compromiso",
    )


def homologate_operators(spark: SparkSession, folder: str, d: dt.date | None = None) -> DataFrame:
    st = Staging(spark, folder)
    out = G.homologate_operators(st.calls(d, d), st.feeds.users)
    return out.select("cod_luna", "timestamp_gestion", "canal_origen", "nombre_agente_original", "operador_final", "agente_conocido")


def effective_contact(spark: SparkSession, folder: str, d: dt.date | None = None) -> DataFrame:
    out = G.effective_contact(Staging(spark, folder).calls(d, d))
    return out.select("cod_luna", "timestamp_gestion", "canal_origen", "management_original", "es_contacto_efectivo")


def call_campaign_context(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return Staging(spark, folder).scored_calls(d, d).select(*CONTEXT_OUTPUT)


def best_call_of_day(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY, ties: str = "all") -> DataFrame:
    out = Staging(spark, folder).scored_calls(d, d, ties, context=False)
    return out.select(*G.KEY, "es_primera_gestion_dia", "es_mejor_gestion_bot_dia", "es_mejor_gestion_humano_dia")


def best_call_across_channels(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    """Each customer's best call of every day of a month, over both channels."""
    return G.best_call_across_channels(Staging(spark, folder).calls(*_month(year, month)))


def _month(year: int, month: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, month, 1), dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)


def monthly_channel_metrics(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    """Per customer, campaign, channel and month metrics over every staged call of the month."""
    rows = G.rank_in_channel(Staging(spark, folder).scored_calls(*_month(year, month), context=False))
    return rows.select(
        *G.KEY, "gestiones_mes_canal", "compromisos_mes_canal", "contactos_efectivos_mes_canal",
        "monto_compromisos_mes_canal", "dias_gestionado_canal_mes", "tasa_efectividad_canal_mes",
        "weight_acumulado_mes_canal", "ranking_cliente_canal_mes",
    )


def call_time_attributes(spark: SparkSession, folder: str, d: dt.date | None = None) -> DataFrame:
    out = G.call_time_attributes(Staging(spark, folder).calls(d, d))
    return out.select("cod_luna", "timestamp_gestion", "canal_origen", "fecha_gestion", "dia_semana", "semana_mes", "es_fin_semana")


def staged_interactions(st: Staging, d: dt.date) -> DataFrame:
    """The rows a daily load of ``d`` writes to the interaction table (NULL weights set aside)."""
    return st.staged_calls(d).where(F.col("weight_original").isNotNull()).select(*INTERACTION_COLUMNS)


def stage_interactions(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return staged_interactions(Staging(spark, folder), d)


def rejected_interactions(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """Calls of ``d`` that a load sets aside because their weight is NULL."""
    return Staging(spark, folder).staged_calls(d).where(F.col("weight_original").isNull()).select(*INTERACTION_COLUMNS)


def placeholder_context(calls: DataFrame, d: dt.date) -> DataFrame:
    """Constant context used by the standalone reloads instead of assignment and debt joins."""
    return calls.withColumns(
        {
            "tipo_cartera": F.lit("GENERAL"),
            "segmento_gestion": F.lit("GENERAL"),
            "fecha_vencimiento_cliente": F.lit(d),
            "categoria_vencimiento": F.lit("POR_DETERMINAR"),
            "ciclica_vencimiento": F.lit("CICLICA_01"),
            "zona_geografica": F.lit("LIMA"),
            "tiene_asignacion": F.lit(False),
            "tiene_deuda": F.lit(False),
            "es_gestion_medible": F.lit(True),
            "tipo_medibilidad": F.lit("SOLO_GESTION"),
        }
    )


def reload_rows(st: Staging, d: dt.date) -> DataFrame:
    """All rows of a standalone reload of ``d``, those with a NULL weight too."""
    day = F.col("fecha_gestion")
    rows = placeholder_context(st.scored_calls(d, d, period=day, context=False), d)
    return G.call_time_attributes(G.rank_in_channel(rows, day))


def reload_interactions_day(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """A standalone reload of ``d``: campaign copies and sequence, placeholder context, flags and metrics."""
    return reload_rows(Staging(spark, folder), d).where(F.col("weight_original").isNotNull()).select(*INTERACTION_COLUMNS)


def reload_interactions_totals(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """A light reload of ``d``: one total row per customer, campaign and channel.

    The weight is the sum over all the group's calls; rate 100, rank, days
    and week of month 1, as the light layout defines.
    """
    st = Staging(spark, folder)
    calls = G.with_campaigns(st.calls(d, d), st.calendar)
    g = calls.groupBy("cod_luna", "archivo_cartera", "fecha_gestion", "canal_origen").agg(
        F.min("timestamp_gestion").alias("timestamp_gestion"),
        F.count(F.lit(1)).cast("bigint").alias("gestiones_mes_canal"),
        count_if(F.col("es_compromiso")).alias("compromisos_mes_canal"),
        count_if(F.col("es_contacto_efectivo")).alias("contactos_efectivos_mes_canal"),
        money_sum(F.coalesce(F.col("monto_compromiso"), F.lit(0.0))).alias("monto_compromisos_mes_canal"),
        F.sum("weight_original").alias("weight_original"),
        F.max(F.col("es_compromiso")).alias("es_compromiso"),
        F.max(F.col("es_contacto_efectivo")).alias("es_contacto_efectivo"),
    )
    return g.select(
        "cod_luna", "archivo_cartera", "fecha_gestion", "canal_origen",
        F.lit(1).cast("bigint").alias("secuencia_gestion"), "timestamp_gestion",
        F.lit("GENERICA").alias("tipo_cartera"),
        F.col("weight_original").cast("bigint").alias("weight_original"),
        F.col("weight_original").cast("double").alias("weight_acumulado_mes_canal"),
        "gestiones_mes_canal", "compromisos_mes_canal", "contactos_efectivos_mes_canal", "monto_compromisos_mes_canal",
        "es_compromiso", "es_contacto_efectivo",
        F.lit(100.0).alias("tasa_efectividad_canal_mes"),
        F.lit(1).cast("bigint").alias("ranking_cliente_canal_mes"),
        F.lit(1).cast("bigint").alias("dias_gestionado_canal_mes"),
        F.lit(1).cast("bigint").alias("semana_mes"),
    )


def channel_summary(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.channel_summary(Staging(spark, folder).scored_calls(d, d))


def interaction_summary(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.interaction_summary(Staging(spark, folder).scored_calls(d, d), d)


def channel_effectiveness(
    spark: SparkSession, folder: str, start: dt.date | None = None, end: dt.date | None = None, dims: tuple[str, ...] = ()
) -> DataFrame:
    return R.channel_effectiveness(Staging(spark, folder).calls(start, end), dims)


def effectiveness_trend(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily calls and contact rate per channel from ``as_of - 7`` on (campaign copies counted)."""
    st = Staging(spark, folder)
    calls = G.with_campaigns(st.calls(as_of - dt.timedelta(days=7), None), st.calendar)
    return R.effectiveness_trend(calls)


def homologation_coverage(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    st = Staging(spark, folder)
    return R.homologation_coverage(G.homologate_responses(st.calls(d, d), st.feeds.bot_map, st.feeds.human_map))


def operator_ranking(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.operator_ranking(Staging(spark, folder).calls(d, d, "HUMANO"))


def promises_by_hour(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.promises_by_hour(Staging(spark, folder).calls(d, d))


def feed_profile(spark: SparkSession, folder: str, d: dt.date | None = None) -> DataFrame:
    f = Staging(spark, folder).feeds
    return R.feed_profile(f.bot, f.human, d)


def feed_daily_volume(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 6, 1), end: dt.date = dt.date(2025, 6, 30), n: int = 20
) -> DataFrame:
    f = Staging(spark, folder).feeds
    return R.feed_daily_volume(f.bot, f.human, start, end, n)


def channel_activity_span(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    return R.channel_activity_span(Staging(spark, folder).calls(d, d))


def calendar_join_coverage(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    st = Staging(spark, folder)
    return R.calendar_join_coverage(st.calls(d, d), st.calendar)


def approx_daily_reach(spark: SparkSession, folder: str, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct customers per channel and day, and per channel over the whole period.

    Each (channel, day) keeps a mergeable HyperLogLog sketch (``hll_sketch_agg``,
    exact while a day has few customers, about 0.4% relative error at
    ``lg_config_k=16`` beyond); the period figure merges the day sketches with
    ``hll_union_agg``, so the whole log is read once and the test line with a
    tenth of all calls costs no more than any customer. Calls without a date
    count only in the period figure, which keeps (day, channel) unique.
    """
    calls = Staging(spark, folder).calls()
    daily = calls.groupBy("canal_origen", "fecha_gestion").agg(
        F.count(F.lit(1)).cast("bigint").alias("gestiones"),
        F.hll_sketch_agg("cod_luna", lg_config_k).alias("_sk"),
    )
    period = daily.groupBy("canal_origen").agg(
        F.sum("gestiones").cast("bigint").alias("gestiones"), F.hll_union_agg("_sk").alias("_sk")
    )
    days = daily.where(F.col("fecha_gestion").isNotNull())
    out = days.unionByName(period.withColumn("fecha_gestion", F.lit(None).cast("date")))
    return out.select(
        "fecha_gestion", "canal_origen", "gestiones", F.hll_sketch_estimate("_sk").cast("double").alias("clientes_aprox")
    )
