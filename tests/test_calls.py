"""Call normalisation, sequencing and best-call flags on built rows."""

import datetime as dt

from pyspark.sql import functions as F

from dunning.operators import calls as G

BOT = "document string, date timestamp_ntz, management string, sub_management string, compromiso string, fecha_compromiso timestamp_ntz, weight bigint"
HUM = ("document string, date timestamp_ntz, nombre_agente string, management string, sub_management string, n3 string, "
       "monto_compromiso double, fecha_compromiso date, weight bigint")
TS = dt.datetime


def test_normalisation_rules(spark):
    bot = spark.createDataFrame(
        [("ABC", TS(2025, 6, 7, 9), "X", None, None, None, 1),  # not a customer id: dropped
         ("0042", TS(2025, 6, 7, 9), "", None, "", None, 1),
         ("42", TS(2025, 6, 7, 10), "CONTACTO_DIRECTO", "S", "162.6", TS(2025, 6, 9), 5),
         ("42", TS(2025, 6, 7, 11), None, None, "1,250.00", TS(2025, 6, 9), None)],
        BOT,
    )
    hum = spark.createDataFrame(
        [("7", TS(2025, 6, 7, 9), None, "TERCERO", None, "si ", 0.0, None, 3),
         ("7", TS(2025, 6, 7, 9), "ASESOR_001", None, None, None, 20.0, dt.date(2025, 6, 8), 4)],
        HUM,
    )
    rows = G.normalize_calls(bot, hum).orderBy("cod_luna", "timestamp_gestion", "operador_final").collect()
    assert len(rows) == 5
    a, b, c, h1, h2 = rows[2], rows[3], rows[4], rows[0], rows[1]
    assert (a.cod_luna, a.es_contacto_efectivo, a.es_compromiso, a.grupo_respuesta, a.nivel_1) == (42, False, False, "GESTION", "")
    assert (b.es_compromiso, b.monto_compromiso, b.grupo_respuesta, b.fecha_compromiso) == (True, 162.6, "COMPROMISO", dt.date(2025, 6, 9))
    assert (c.es_compromiso, c.monto_compromiso, c.nivel_1, c.nivel_2) == (True, None, "SIN_MANAGEMENT", "SIN_SUB_MANAGEMENT")
    assert (h1.operador_final, h1.es_compromiso, h1.grupo_respuesta) == ("AGENTE_HUMANO", False, "CONTACTO")
    assert (h2.operador_final, h2.es_compromiso, h2.grupo_respuesta) == ("ASESOR_001", True, "COMPROMISO")


def test_best_call_ties_and_channel_figures(spark):
    d, e = dt.date(2025, 6, 7), dt.date(2025, 6, 8)
    rows = [
        (1, "C", d, "BOT", TS(2025, 6, 7, 9), -50, None), (1, "C", d, "BOT", TS(2025, 6, 7, 10), -50, 5.0),
        (1, "C", d, "BOT", TS(2025, 6, 7, 11), -60, 1.0), (1, "C", e, "BOT", TS(2025, 6, 8, 8), 7, None),
        (1, "C", d, "HUMANO", TS(2025, 6, 7, 9), 15, None), (1, "C", d, "HUMANO", TS(2025, 6, 7, 11), None, None),
    ]
    df = spark.createDataFrame(
        rows, "cod_luna bigint, archivo_cartera string, fecha_gestion date, canal_origen string, timestamp_gestion timestamp_ntz, weight_original bigint, monto_compromiso double"
    ).withColumn("es_compromiso", F.col("monto_compromiso").isNotNull()).withColumn("es_contacto_efectivo", F.lit(True))
    key = lambda r: (r.fecha_gestion.day, r.canal_origen, r.secuencia_gestion)
    every = {key(r): r for r in G.score_calls(df).collect()}
    flagged = lambda out, c: sorted(k for k, r in out.items() if r[c])
    assert flagged(every, "es_mejor_gestion_bot_dia") == [(7, "BOT", 1), (7, "BOT", 2), (8, "BOT", 1)]
    assert flagged(every, "es_mejor_gestion_humano_dia") == [(7, "HUMANO", 1)]
    assert flagged(every, "es_primera_gestion_dia") == [(7, "BOT", 1), (7, "HUMANO", 1), (8, "BOT", 1)]
    assert [every[7, "BOT", i].weight_acumulado_mes_canal for i in (1, 2, 3)] + [every[8, "BOT", 1].weight_acumulado_mes_canal] == [-50, -100, -100, -93]
    assert {
        (r.gestiones_mes_canal, r.compromisos_mes_canal, r.contactos_efectivos_mes_canal, r.monto_compromisos_mes_canal, r.dias_gestionado_canal_mes, r.tasa_efectividad_canal_mes)
        for r in every.values() if r.canal_origen == "BOT"
    } == {(4, 2, 4, 6.0, 2, 150.0)}

    first = {key(r): r for r in G.score_calls(df, ties="first").collect()}
    assert flagged(first, "es_mejor_gestion_bot_dia") == [(7, "BOT", 2), (8, "BOT", 1)]  # the larger promise wins the tie
    assert flagged(first, "es_primera_gestion_dia") == [(7, "BOT", 1), (8, "BOT", 1)]
    assert [first[7, "BOT", i].weight_acumulado_mes_canal for i in (1, 2, 3)] == [0, -50, -50]


def test_scoring_reads_the_call_log_twice_and_spreads_a_hot_customer(spark):
    log = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 99999999, id % 500) AS cod_luna", "'C' AS archivo_cartera", "DATE'2025-06-07' AS fecha_gestion", "'BOT' AS canal_origen",
        "TIMESTAMP_NTZ'2025-06-07 08:00:00' + make_dt_interval(0, 0, 0, id) AS timestamp_gestion", "id % 40 AS weight_original",
        "CAST(NULL AS DOUBLE) AS monto_compromiso", "false AS es_compromiso", "true AS es_contacto_efectivo",
    )
    scored = G.score_calls(log)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 30000") == 2
    # Whatever takes all calls of a customer takes their sums by the minute instead.
    slots = G._slots(log.withColumn("_minute", F.date_format("timestamp_gestion", "yyyy-MM-dd HH:mm")), F.struct(F.col("weight_original").alias("w")))
    assert slots.where("cod_luna = 99999999").count() == 500
    hot = scored.where("cod_luna = 99999999").agg(F.max("secuencia_gestion"), F.count_distinct("secuencia_gestion"), F.max("gestiones_mes_canal")).first()
    assert tuple(hot) == (10_000, 10_000, 10_000)


def test_sequence_is_unique_per_customer_day_channel(spark, small):
    from dunning.plans.context import Staging

    st = Staging(spark, small)
    ctx = st.scored_calls(dt.date(2025, 6, 7), dt.date(2025, 6, 7))
    dup = ctx.groupBy("cod_luna", "fecha_gestion", "canal_origen", "secuencia_gestion").count().where("count > 1")
    assert dup.count() == 0
    gaps = ctx.groupBy("cod_luna", "fecha_gestion", "canal_origen").agg(
        (F.max("secuencia_gestion") == F.count(F.lit(1))).alias("dense")
    )
    assert gaps.where(~F.col("dense")).count() == 0


def test_legacy_layout_counts_empty_promise(spark):
    schema = "document string, date timestamp_ntz, agent string, management string, sub_management string, compromise string, weight bigint"
    rows = [("1", TS(2025, 6, 7, 9), None, "", None, "", 1), ("2", TS(2025, 6, 7, 9), "IVR_01", None, None, "2025-06-09", 1),
            ("3", TS(2025, 6, 7, 9), None, None, None, "15.5", 1)]
    out = {r.cod_luna: r for r in G.normalize_legacy_calls(spark.createDataFrame(rows, schema), "BOT").collect()}
    assert (out[1].es_compromiso, out[1].es_contacto_efectivo, out[1].operador_final) == (True, True, "BOT_AUTOMATICO")
    assert (out[2].fecha_compromiso, out[2].monto_compromiso, out[2].es_contacto_efectivo) == (dt.date(2025, 6, 9), None, False)
    assert (out[3].fecha_compromiso, out[3].monto_compromiso) == (None, 15.5)


def test_best_call_across_channels_by_place_in_the_channel(spark):
    at = [dt.datetime(2025, 6, 2, h) for h in range(4)]
    rows = [
        (1, "BOT", at[1], 10, None), (1, "HUMANO", at[0], 900, 5.0),  # places 1/4 and 1/4: the promise decides
        (2, "BOT", at[2], 20, None), (2, "BOT", at[1], 20, None), (2, "HUMANO", at[0], None, 9.0),
        (3, "HUMANO", at[3], 901, None), (3, "BOT", at[3], 10, None),
    ]
    calls = spark.createDataFrame(
        [(c, at_.date(), ch, at_, w, m) for c, ch, at_, w, m in rows],
        "cod_luna long, fecha_gestion date, canal_origen string, timestamp_gestion timestamp_ntz, weight_original long, monto_compromiso double",
    )
    out = {r.cod_luna: tuple(r)[2:] for r in G.best_call_across_channels(calls).collect()}
    assert out == {
        1: ("HUMANO", at[0], 900, 5.0, 0.25, 1, 1), 2: ("BOT", at[1], 20, None, 0.75, 2, 0), 3: ("HUMANO", at[3], 901, None, 0.75, 1, 1),
    }
