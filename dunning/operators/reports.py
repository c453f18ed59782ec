"""Operational reports over staged assignments, debts, calls and payments.

Each report is a grouped aggregate over a staged batch; none collects rows
to the driver. Ratios use ``pct`` (NULL when the base is zero).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.columns import (
    rounded_mean,
    money_sum,
    count_if,
    customer_id,
    day_range,
    ddmm,
    english_weekday,
    join_sorted,
    lit_date,
    pct,
)
from dunning.functions.joins import single_rows
from dunning.operators.calls import with_campaigns
from dunning.operators.debts import SNAPSHOT_FILE

# --------------------------------------------------------------------------- assignments


def assignment_summary(batches: DataFrame, by_day: bool) -> DataFrame:
    """Rows, distinct customers, files and types, and mean recovery target, per process date or overall."""
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("total_registros"),
        F.countDistinct("cod_luna").cast("bigint").alias("clientes_unicos"),
        F.countDistinct("archivo").cast("bigint").alias("archivos_procesados"),
        F.countDistinct("tipo_cartera").cast("bigint").alias("tipos_cartera"),
        rounded_mean("objetivo_recupero", 3).alias("objetivo_promedio"),
    ]
    if by_day:
        return batches.groupBy("fecha_proceso").agg(*aggs).orderBy("fecha_proceso")
    return batches.agg(*aggs).select(F.lit(None).cast("date").alias("fecha_proceso"), "*")


def pending_assignment_files(cal: DataFrame, batch: DataFrame, d: dt.date) -> DataFrame:
    """Each campaign file opening on ``d`` as PROCESADO when its batch has rows, else PENDIENTE."""
    loaded = batch.select(F.col("archivo").alias("_a")).distinct().withColumn("_hit", F.lit(True))
    due = cal.where(F.col("FECHA_ASIGNACION") == lit_date(d)).select(F.col("ARCHIVO").alias("archivo_calendario"))
    out = due.join(loaded, F.col("archivo_calendario") == F.col("_a"), "left")
    return out.select(
        "archivo_calendario", F.when(F.col("_hit"), "PROCESADO").otherwise("PENDIENTE").alias("estado")
    )


# --------------------------------------------------------------------------- debts


def debt_summary(batch: DataFrame, cal: DataFrame, d: dt.date) -> DataFrame:
    """Counts and amounts overall, manageable and measurable, coverage, distinct accounts and dates."""
    opening = cal.where(F.col("FECHA_ASIGNACION") == lit_date(d)).agg(
        (F.count(F.lit(1)) > 0).alias("es_dia_apertura"),
        join_sorted(F.collect_set(F.date_format("FECHA_TRANDEUDA", "yyyy-MM-dd"))).alias("fechas_trandeuda_calendario"),
    )
    g, m = F.col("es_gestionable"), F.col("es_medible")
    has_cal = F.col("fecha_trandeuda").isNotNull()
    stats = batch.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_deudas"),
        money_sum("monto_exigible").alias("monto_total"),
        count_if(g).alias("deudas_gestionables"),
        money_sum(F.when(g, F.col("monto_gestionable"))).alias("monto_gestionable_total"),
        count_if(m).alias("deudas_medibles"),
        money_sum(F.when(m, F.col("monto_medible"))).alias("monto_medible_total"),
        count_if(has_cal).alias("_cal"),
        F.countDistinct("cod_cuenta").cast("bigint").alias("cuentas_unicas"),
        F.countDistinct("fecha_deuda").cast("bigint").alias("fechas_archivo"),
        F.countDistinct(F.when(has_cal, F.col("fecha_deuda"))).cast("bigint").alias("fechas_con_calendario"),
    )
    out = single_rows(opening, stats)
    return out.select(
        "es_dia_apertura", "fechas_trandeuda_calendario", "total_deudas", "monto_total", "deudas_gestionables",
        "monto_gestionable_total", "deudas_medibles", "monto_medible_total",
        pct("deudas_gestionables", "total_deudas").alias("pct_gestionables"),
        pct("deudas_medibles", "total_deudas").alias("pct_medibles"),
        pct("_cal", "total_deudas").alias("pct_cobertura"),
        "cuentas_unicas", "fechas_archivo", "fechas_con_calendario",
    )


def debt_date_matches(batch: DataFrame) -> DataFrame:
    """Counts, amounts and shares per (file date, calendar date) pair, with the match status."""
    total = Window.partitionBy()
    g = batch.groupBy(F.col("fecha_deuda").alias("fecha_archivo"), F.col("fecha_trandeuda").alias("fecha_calendario")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_deudas"),
        F.round(money_sum("monto_exigible"), 2).alias("monto_total"),
        count_if(F.col("es_gestionable")).alias("gestionables"),
        count_if(F.col("es_medible")).alias("medibles"),
        F.round(money_sum("monto_medible"), 2).alias("monto_medible"),
    )
    cal_d = F.col("fecha_calendario")
    # A handful of date pairs per day: the share's denominator is a window over no partition.
    return g.select(
        "fecha_archivo", "fecha_calendario", "total_deudas", "monto_total", "gestionables", "medibles",
        "monto_medible",
        pct(F.col("total_deudas"), F.sum("total_deudas").over(total)).alias("pct_del_total"),
        F.when(cal_d.isNull(), "SIN_CALENDARIO")
        .when(cal_d == F.col("fecha_archivo"), "COINCIDE")
        .otherwise("NO_COINCIDE")
        .alias("estado_coincidencia"),
    ).orderBy("fecha_archivo", "fecha_calendario")


def _old_rule(batch: DataFrame) -> Column:
    return F.coalesce(F.col("es_gestionable") & F.col("es_dia_apertura"), F.lit(False))


def debt_rule_comparison(batch: DataFrame) -> DataFrame:
    """Old rule (manageable on an opening day) against the measurable flag, per calendar match status."""
    status = (
        F.when(F.col("fecha_trandeuda").isNull(), "SIN_CALENDARIO")
        .when(F.col("fecha_deuda") == F.col("fecha_trandeuda"), "COINCIDE_TRANDEUDA")
        .otherwise("NO_COINCIDE")
    )
    old = _old_rule(batch)
    amount = F.coalesce(F.col("monto_exigible"), F.lit(0.0))
    g = batch.groupBy(status.alias("estado_calendario")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_registros"),
        count_if(old).alias("medibles_logica_anterior"),
        count_if(F.col("es_medible")).alias("medibles_logica_actual"),
        money_sum(F.when(old, amount).otherwise(0.0)).alias("_ant"),
        money_sum(F.when(F.col("es_medible"), amount).otherwise(0.0)).alias("_act"),
    )
    return g.select(
        "estado_calendario", "total_registros", "medibles_logica_anterior", "medibles_logica_actual",
        F.round("_ant", 2).alias("monto_anterior"), F.round("_act", 2).alias("monto_actual"),
        F.round(F.col("_ant") - F.col("_act"), 2).alias("diferencia_monto"),
        F.when(F.col("medibles_logica_actual") > F.col("medibles_logica_anterior"), "REVISAR")
        .otherwise("OK")
        .alias("alerta"),
    ).orderBy("estado_calendario")


def debt_coverage_trend(batches: DataFrame) -> DataFrame:
    """Per process date: calendar coverage and measurable debts, counts, shares and amounts."""
    g = batches.groupBy("fecha_proceso").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_deudas"),
        count_if(F.col("fecha_trandeuda").isNotNull()).alias("con_calendario"),
        count_if(F.col("es_medible")).alias("medibles"),
        F.round(money_sum("monto_medible"), 2).alias("monto_medible_total"),
    )
    return g.select(
        "fecha_proceso", "total_deudas", "con_calendario", pct("con_calendario", "total_deudas").alias("pct_cobertura"),
        "medibles", pct("medibles", "total_deudas").alias("pct_medible"), "monto_medible_total",
    ).orderBy(F.desc("fecha_proceso"))


# Coverage share at which the calendar's snapshot dates are considered good.
GOOD_CALENDAR_COVERAGE = 0.8


def debt_executive_summary(batch: DataFrame) -> DataFrame:
    """Before/after measurable counts, measurable-to-manageable precision and a coverage verdict."""
    a = batch.agg(
        count_if(_old_rule(batch)).alias("_old"),
        count_if(F.col("es_medible")).alias("_new"),
        count_if(F.col("es_gestionable")).alias("_g"),
        count_if(F.col("fecha_trandeuda").isNotNull()).alias("_cal"),
        F.count(F.lit(1)).alias("_n"),
    )
    good = (F.col("_n") > 0) & (F.col("_cal") >= F.col("_n") * GOOD_CALENDAR_COVERAGE)
    return a.select(
        F.concat(F.lit("Antes: "), F.col("_old").cast("string"), F.lit(" | Ahora: "), F.col("_new").cast("string")).alias(
            "comparacion_cantidad_medibles"
        ),
        pct("_new", "_g").alias("precision_medibilidad"),
        F.when(good, "✅ Buena cobertura calendario")
        .otherwise("⚠️ Revisar configuración FECHA_TRANDEUDA en calendario")
        .alias("recomendacion"),
    )


def debts_without_calendar(batch: DataFrame) -> DataFrame:
    """Per debt date without a campaign snapshot: debts, amount and their snapshot files."""
    g = batch.where(F.col("fecha_trandeuda").isNull()).groupBy(F.col("fecha_deuda").alias("fecha_deuda_construida")).agg(
        F.count(F.lit(1)).cast("bigint").alias("deudas_afectadas"),
        F.round(money_sum("monto_exigible"), 2).alias("monto_perdido"),
        join_sorted(F.collect_set("archivo")).alias("archivos"),
    )
    return g.orderBy(F.desc("deudas_afectadas"), "fecha_deuda_construida")


def calendar_without_debts(cal: DataFrame, batch: DataFrame, d: dt.date) -> DataFrame:
    """Campaigns opening on ``d`` whose snapshot did not arrive, with the expected file name."""
    arrived = batch.where(F.col("fecha_trandeuda").isNotNull()).select(F.col("fecha_trandeuda").alias("FECHA_TRANDEUDA")).distinct()
    due = cal.where(F.col("FECHA_ASIGNACION") == lit_date(d))
    missing = due.join(arrived, "FECHA_TRANDEUDA", "left_anti")
    return missing.select(
        "FECHA_TRANDEUDA", F.col("ARCHIVO").alias("cartera"),
        F.concat(F.lit("Posible archivo esperado: TRAN_DEUDA_"), ddmm("FECHA_TRANDEUDA")).alias("archivo_esperado"),
    )


def missing_calendar_dates(batches: DataFrame) -> DataFrame:
    """Debt dates no campaign covers, with the snapshot file expected for them."""
    dates = batches.where(F.col("fecha_trandeuda").isNull()).select(F.col("fecha_deuda").alias("fecha_faltante")).distinct()
    return dates.select(
        "fecha_faltante",
        F.concat(F.lit("TRAN_DEUDA_"), ddmm("fecha_faltante")).alias("archivo_esperado"),
        F.lit("Considerar agregar FECHA_TRANDEUDA al calendario").alias("recomendacion"),
    ).orderBy(F.desc("fecha_faltante"))


def manageable_not_measurable(by_campaign: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` debts (by key) manageable but not measurable under the campaign-wide rule."""
    d = by_campaign.where(F.col("es_gestionable") & ~F.col("es_medible"))
    return (
        d.select(
            "cod_cuenta", "nro_documento", "monto_exigible", F.col("fecha_deuda").alias("fecha_deuda_construida"),
            "fecha_trandeuda", "es_gestionable", "es_medible",
            F.lit("Gestionable pero sin coincidencia FECHA_TRANDEUDA").alias("motivo"), "archivo",
        )
        .orderBy("cod_cuenta", "nro_documento", "archivo", "fecha_deuda_construida")
        .limit(n)
        .drop("archivo")
    )


def malformed_debt_files(batch: DataFrame) -> DataFrame:
    """Rows per staged file name without the TRAN_DEUDA_ddMM pattern."""
    bad = batch.where(~F.coalesce(F.col("archivo").rlike(SNAPSHOT_FILE), F.lit(False)))
    return bad.groupBy("archivo").agg(F.count(F.lit(1)).cast("bigint").alias("registros_afectados")).select(
        "archivo", "registros_afectados", F.lit("No cumple patrón TRAN_DEUDA_DDMM").alias("descripcion")
    ).orderBy(F.desc("registros_afectados"), "archivo")


# --------------------------------------------------------------------------- calls


def channel_summary(staged: DataFrame) -> DataFrame:
    """Per channel: calls, customers, best calls, mean weight, promises, contacts, promised amount."""
    best = F.col("es_mejor_gestion_bot_dia") | F.col("es_mejor_gestion_humano_dia")
    return staged.groupBy("canal_origen").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_gestiones"),
        F.countDistinct("cod_luna").cast("bigint").alias("clientes_unicos"),
        count_if(best).alias("mejores_gestiones"),
        F.avg("weight_original").alias("weight_promedio"),
        count_if(F.col("es_compromiso")).alias("total_compromisos"),
        count_if(F.col("es_contacto_efectivo")).alias("total_contactos_efectivos"),
        F.round(money_sum(F.coalesce(F.col("monto_compromiso"), F.lit(0.0))), 2).alias("monto_total_compromisos"),
    ).orderBy("canal_origen")


def interaction_summary(staged: DataFrame, d: dt.date) -> DataFrame:
    """One-row business summary of a day's staged calls (no row when there are none)."""
    a = staged.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_gestiones"),
        F.countDistinct("cod_luna").cast("bigint").alias("clientes_gestionados"),
        F.countDistinct(F.when(F.col("canal_origen") == "BOT", F.col("cod_luna"))).cast("bigint").alias("clientes_bot"),
        F.countDistinct(F.when(F.col("canal_origen") == "HUMANO", F.col("cod_luna"))).cast("bigint").alias("clientes_humano"),
        count_if(F.col("es_contacto_efectivo")).alias("contactos_efectivos"),
        count_if(F.col("es_compromiso")).alias("compromisos"),
        F.round(money_sum("monto_compromiso"), 2).alias("monto_compromisos"),
        count_if(F.col("es_gestion_medible")).alias("gestiones_medibles"),
        count_if(F.col("es_primera_gestion_dia")).alias("primeras_gestiones"),
    ).where(F.col("total_gestiones") > 0)
    return a.select(
        lit_date(d).alias("fecha_proceso"), "*",
    ).select(
        "fecha_proceso", "total_gestiones", "clientes_gestionados", "clientes_bot", "clientes_humano",
        "contactos_efectivos", "compromisos", "monto_compromisos", "gestiones_medibles", "primeras_gestiones",
        pct("contactos_efectivos", "total_gestiones").alias("pct_efectividad"),
        pct("compromisos", "contactos_efectivos").alias("pct_compromiso_sobre_efectivos"),
    )


EFFECTIVENESS_DIMS = ("operador_final", "grupo_respuesta", "dia_semana")


def channel_effectiveness(calls: DataFrame, dims: tuple[str, ...] = ()) -> DataFrame:
    """Contact and promise effectiveness by channel and any of operator, response group, weekday."""
    d = calls.withColumn("dia_semana", english_weekday("fecha_gestion"))
    keys = ["canal_origen"] + [c for c in EFFECTIVENESS_DIMS if c in dims]
    g = d.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_gestiones"),
        F.countDistinct("cod_luna").cast("bigint").alias("clientes_unicos"),
        count_if(F.col("es_contacto_efectivo")).alias("contactos_efectivos"),
        count_if(F.col("es_compromiso")).alias("compromisos"),
        rounded_mean(F.when(F.col("es_compromiso"), F.col("monto_compromiso")), 2).alias("monto_promedio_compromiso"),
    )
    for c in EFFECTIVENESS_DIMS:
        if c not in keys:
            g = g.withColumn(c, F.lit(None).cast("string"))
    return g.select(
        "canal_origen", *EFFECTIVENESS_DIMS, "total_gestiones", "clientes_unicos", "contactos_efectivos",
        "compromisos", "monto_promedio_compromiso",
        pct("contactos_efectivos", "total_gestiones").alias("pct_efectividad"),
        pct("compromisos", "contactos_efectivos").alias("pct_conversion_compromiso"),
    )


def effectiveness_trend(ctx: DataFrame) -> DataFrame:
    """Calls and contact rate per day and channel."""
    g = ctx.groupBy("fecha_gestion", "canal_origen").agg(
        F.count(F.lit(1)).cast("bigint").alias("gestiones"),
        count_if(F.col("es_contacto_efectivo")).alias("_c"),
    )
    return g.select("fecha_gestion", "canal_origen", "gestiones", pct("_c", "gestiones").alias("efectividad")).orderBy(
        F.desc("fecha_gestion"), "canal_origen"
    )


def homologation_coverage(mapped: DataFrame) -> DataFrame:
    """Per channel: share of outcomes the mapping changed, level coverage, distinct values and a verdict."""
    changed = ~F.coalesce(F.col("grupo_respuesta") == F.col("management_original"), F.lit(False))
    g = mapped.groupBy("canal_origen").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_gestiones"),
        count_if(changed).alias("_h"),
        count_if(F.col("nivel_1") != "SIN_MANAGEMENT").alias("_n1"),
        count_if(F.col("nivel_2") != "SIN_SUB_MANAGEMENT").alias("_n2"),
        F.countDistinct("management_original").cast("bigint").alias("management_originales_distintos"),
        F.countDistinct("grupo_respuesta").cast("bigint").alias("grupos_respuesta_distintos"),
    )
    share = F.col("_h") / F.col("total_gestiones")
    return g.select(
        "canal_origen", "total_gestiones", pct("_h", "total_gestiones").alias("pct_homologacion"),
        pct("_n1", "total_gestiones").alias("pct_con_nivel_1"), pct("_n2", "total_gestiones").alias("pct_con_nivel_2"),
        "management_originales_distintos", "grupos_respuesta_distintos",
        F.when(share >= 0.8, "✅ Buena homologación")
        .when(share >= 0.5, "⚠️ Homologación parcial")
        .otherwise("❌ Revisar homologación")
        .alias("evaluacion"),
    ).orderBy("canal_origen")


def operator_ranking(calls: DataFrame) -> DataFrame:
    """Human agents by contact rate, with calls and promised amount."""
    h = calls.where(F.col("canal_origen") == "HUMANO")
    g = h.groupBy("operador_final", "canal_origen").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_gestiones"),
        count_if(F.col("es_contacto_efectivo")).alias("_c"),
        money_sum("monto_compromiso").alias("monto_compromisos"),
    )
    return g.select(
        "operador_final", "canal_origen", "total_gestiones", pct("_c", "total_gestiones").alias("efectividad"),
        "monto_compromisos",
    ).orderBy(F.desc("efectividad"), "operador_final")


def promises_by_hour(calls: DataFrame) -> DataFrame:
    """Promises and their mean amount per hour of the call."""
    p = calls.where(F.col("es_compromiso"))
    return p.groupBy(F.hour("timestamp_gestion").cast("bigint").alias("hora")).agg(
        F.count(F.lit(1)).cast("bigint").alias("compromisos"),
        rounded_mean("monto_compromiso", 2).alias("monto_promedio"),
    ).orderBy("hora")


def _raw_logs(bot: DataFrame, human: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    cols = [F.col("document"), F.col("date")]
    b = bot.where(day_range("date", start, end)).select(F.lit("BOT").alias("canal"), *cols)
    h = human.where(day_range("date", start, end)).select(F.lit("HUMANO").alias("canal"), *cols)
    return b.unionByName(h).withColumn("_valid", customer_id(F.col("document")).isNotNull())


def feed_profile(bot: DataFrame, human: DataFrame, d: dt.date | None = None) -> DataFrame:
    """Per raw call log: rows, valid documents, first and last day, distinct days (both logs always)."""
    raw = _raw_logs(bot, human, d, d).withColumn("_day", F.to_date("date"))
    g = raw.groupBy(F.col("canal").alias("fuente")).agg(
        F.count(F.lit(1)).alias("total_registros"),
        count_if(F.col("_valid")).alias("documentos_validos"),
        F.min("_day").alias("fecha_min"),
        F.max("_day").alias("fecha_max"),
        F.countDistinct("_day").alias("dias_distintos"),
    )
    logs = raw.sparkSession.createDataFrame([("BOT",), ("HUMANO",)], "fuente string")
    out = logs.join(F.broadcast(g), "fuente", "left")
    return out.select(
        "fuente",
        F.coalesce("total_registros", F.lit(0)).cast("bigint").alias("total_registros"),
        F.coalesce("documentos_validos", F.lit(0)).cast("bigint").alias("documentos_validos"),
        "fecha_min", "fecha_max",
        F.coalesce("dias_distintos", F.lit(0)).cast("bigint").alias("dias_distintos"),
    ).orderBy("fuente")


def feed_daily_volume(bot: DataFrame, human: DataFrame, start: dt.date, end: dt.date, n: int = 20) -> DataFrame:
    """Raw and valid-document rows per channel and day in [start, end]; the latest ``n``."""
    raw = _raw_logs(bot, human, start, end).withColumn("fecha", F.to_date("date"))
    g = raw.groupBy("canal", "fecha").agg(
        F.count(F.lit(1)).cast("bigint").alias("registros"), count_if(F.col("_valid")).alias("documentos_validos")
    )
    return g.orderBy(F.desc("fecha"), "canal").limit(n)


def channel_activity_span(calls: DataFrame) -> DataFrame:
    """Per channel: valid calls, distinct customers, first and last call time."""
    return calls.groupBy("canal_origen").agg(
        F.count(F.lit(1)).cast("bigint").alias("gestiones_validas"),
        F.countDistinct("cod_luna").cast("bigint").alias("clientes_unicos"),
        F.min("timestamp_gestion").alias("primera_gestion"),
        F.max("timestamp_gestion").alias("ultima_gestion"),
    ).orderBy("canal_origen")


def calendar_join_coverage(calls: DataFrame, cal: DataFrame) -> DataFrame:
    """Calls after the calendar join, those with a campaign, campaigns reached and calls before the join."""
    joined = with_campaigns(calls, cal)
    has = F.col("archivo_cartera") != "SIN_CARTERA"
    before = calls.groupBy("canal_origen").agg(F.count(F.lit(1)).cast("bigint").alias("gestiones_origen"))
    after = joined.groupBy("canal_origen").agg(
        F.count(F.lit(1)).cast("bigint").alias("filas_tras_join"),
        count_if(has).alias("filas_con_cartera"),
        F.countDistinct(F.when(has, F.col("archivo_cartera"))).cast("bigint").alias("carteras_distintas"),
    )
    return after.join(before, "canal_origen").select(
        "canal_origen", "filas_tras_join", "filas_con_cartera", "carteras_distintas", "gestiones_origen"
    ).orderBy("canal_origen")


# --------------------------------------------------------------------------- payments

LAG_BINS = [
    ("SIN_GESTION", None, None),
    ("MISMO_DIA", 0, 0),
    ("1_A_3_DIAS", None, 3),
    ("4_A_7_DIAS", None, 7),
    ("8_A_15_DIAS", None, 15),
    ("16_A_30_DIAS", None, 30),
    ("MAS_30_DIAS", None, None),
]


def payment_summary(ap: DataFrame) -> DataFrame:
    """Count, amount, counts per type and category, mean score and lag, and coverage shares."""
    t, c = F.col("tipo_pago"), F.col("categoria_efectividad")
    a = ap.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_pagos"),
        F.round(money_sum("monto_pagado"), 2).alias("monto_total_pagado"),
        count_if(t == "PUNTUAL").alias("pagos_puntuales"),
        count_if(t == "TARDIO_PDP").alias("pagos_tardios_pdp"),
        count_if(t == "POST_GESTION").alias("pagos_post_gestion"),
        count_if(t == "ESPONTANEO").alias("pagos_espontaneos"),
        count_if(c == "ALTA").alias("efectividad_alta"),
        count_if(c == "MEDIA").alias("efectividad_media"),
        count_if(c == "BAJA").alias("efectividad_baja"),
        count_if(c == "SIN_ATRIBUCION").alias("sin_atribucion"),
        rounded_mean("efectividad_atribucion", 3).alias("score_efectividad_promedio"),
        rounded_mean("dias_entre_gestion_y_pago", 1).alias("dias_promedio_gestion_pago"),
        count_if(F.col("tiene_gestion_previa")).alias("_g"),
        count_if(F.col("es_pago_con_pdp")).alias("_p"),
        count_if(F.col("vencimiento").isNotNull()).alias("_v"),
    )
    return a.select(
        *[c for c in a.columns if not c.startswith("_")],
        pct("_g", "total_pagos").alias("pct_con_gestion_previa"),
        pct("_p", "total_pagos").alias("pct_con_pdp"),
        pct("_v", "total_pagos").alias("pct_con_vencimiento"),
    )


def payments_by_portfolio(ap: DataFrame) -> DataFrame:
    """Per portfolio type and due category: payments, amount, mean score, high-score count, share with a call."""
    g = ap.where(F.col("cartera").isNotNull()).groupBy("cartera", "categoria_vencimiento").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_pagos"),
        F.round(money_sum("monto_pagado"), 2).alias("monto_total"),
        rounded_mean("efectividad_atribucion", 3).alias("score_promedio"),
        count_if(F.col("categoria_efectividad") == "ALTA").alias("alta_efectividad"),
        count_if(F.col("tiene_gestion_previa")).alias("_g"),
    )
    return g.select(
        "cartera", "categoria_vencimiento", "total_pagos", "monto_total", "score_promedio", "alta_efectividad",
        pct("_g", "total_pagos").alias("pct_con_gestion"),
    ).orderBy("cartera", F.col("categoria_vencimiento").asc_nulls_first())


def lag_bin(lag: Column) -> tuple[Column, Column]:
    label = (
        F.when(lag.isNull(), "SIN_GESTION")
        .when(lag == 0, "MISMO_DIA")
        .when(lag <= 3, "1_A_3_DIAS")
        .when(lag <= 7, "4_A_7_DIAS")
        .when(lag <= 15, "8_A_15_DIAS")
        .when(lag <= 30, "16_A_30_DIAS")
        .otherwise("MAS_30_DIAS")
    )
    order = F.lit(None).cast("int")
    for i, (name, _, _) in reversed(list(enumerate(LAG_BINS))):
        order = F.when(label == name, F.lit(i)).otherwise(order)
    return label, order


def payment_lag_histogram(ap: DataFrame) -> DataFrame:
    """Payments by days since the attributed call: count, amount, mean score and share per bin."""
    label, order = lag_bin(F.col("dias_entre_gestion_y_pago"))
    g = ap.groupBy(label.alias("rango_dias"), order.alias("_o")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cantidad_pagos"),
        F.round(money_sum("monto_pagado"), 2).alias("monto_total"),
        rounded_mean("efectividad_atribucion", 3).alias("score_promedio"),
    )
    # Seven bins at most: the share's denominator is a window over no partition.
    return g.select(
        "rango_dias", "cantidad_pagos", "monto_total", "score_promedio",
        pct(F.col("cantidad_pagos"), F.sum("cantidad_pagos").over(Window.partitionBy())).alias("porcentaje_del_total"),
        "_o",
    ).orderBy("_o").drop("_o")
