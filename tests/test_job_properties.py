"""Jobs without a fixed SQL result, checked against brute-force versions of what they promise."""

import datetime as dt

from pyspark.sql import functions as F

from dunning.operators import calls as G
from dunning.plans import calls, payments
from dunning.plans.context import Staging

D = dt.date(2025, 6, 7)


def test_approx_reach_within_five_percent(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        got = calls.approx_daily_reach(spark, folder)
        c = Staging(spark, folder).calls()
        days = c.where(F.col("fecha_gestion").isNotNull()).groupBy("canal_origen", "fecha_gestion").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("cod_luna").alias("k"))
        period = c.groupBy("canal_origen").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("cod_luna").alias("k"))
        exact = days.unionByName(period.withColumn("fecha_gestion", F.lit(None).cast("date")))
        cond = (got.canal_origen == exact.canal_origen) & got.fecha_gestion.eqNullSafe(exact.fecha_gestion)
        rows = got.join(exact, cond, "full_outer").collect()
        assert rows and all(r.gestiones == r.n for r in rows)
        assert all(abs(r.clientes_aprox - r.k) <= 0.05 * r.k for r in rows)
        assert got.groupBy("fecha_gestion", "canal_origen").count().where("count > 1").count() == 0


def test_reload_day_matches_the_staged_sequence_flags_and_metrics(spark, small):
    cols = [*G.KEY, "es_primera_gestion_dia", "es_mejor_gestion_bot_dia", "gestiones_mes_canal", "weight_acumulado_mes_canal",
            "ranking_cliente_canal_mes"]
    reload = calls.reload_interactions_day(spark, small, D)
    staged = calls.stage_interactions(spark, small, D)
    assert reload.select(*cols).exceptAll(staged.select(*cols)).count() == 0
    assert reload.where("tipo_medibilidad <> 'SOLO_GESTION' OR tipo_cartera <> 'GENERAL'").count() == 0


def test_reload_totals_are_group_sums(spark, small):
    got = calls.reload_interactions_totals(spark, small, D)
    st = Staging(spark, small)
    rows = G.with_campaigns(st.calls(D, D), st.calendar)
    want = rows.groupBy("cod_luna", "archivo_cartera", "canal_origen").agg(
        F.count(F.lit(1)).alias("gestiones_mes_canal"), F.sum("weight_original").alias("weight_original")
    )
    a = got.select("cod_luna", "archivo_cartera", "canal_origen", "gestiones_mes_canal", "weight_original")
    assert a.exceptAll(want.select(*a.columns)).count() == 0 and want.select(*a.columns).exceptAll(a).count() == 0


def test_rejected_and_staged_calls_partition_the_day(spark, small):
    rejected = calls.rejected_interactions(spark, small, D)
    staged = calls.stage_interactions(spark, small, D)
    everything = Staging(spark, small).call_context(D, D)
    assert rejected.where(F.col("weight_original").isNotNull()).count() == 0
    assert rejected.count() + staged.count() == everything.count()


def test_recovery_kpis_add_up(spark, small):
    got = {r.cartera: r for r in payments.recovery_kpis(spark, small).collect()}
    st = Staging(spark, small)
    ap = st.attributed_payments(dt.date(2025, 1, 1), dt.date(2025, 6, 30))
    for r in ap.groupBy("cartera").agg(F.count(F.lit(1)).alias("n"), F.sum("monto_pagado").alias("m")).collect():
        assert got[r.cartera].pagos == r.n
        assert abs(got[r.cartera].monto_pagado - round(r.m or 0.0, 2)) < 0.011
    # Every promise counts once, however often it was made and whatever number of campaigns opened that day.
    assert sum(k.compromisos for k in got.values()) == st.calls().where("es_compromiso").select("cod_luna", "fecha_compromiso").distinct().count()
    assert all(k.compromisos == 0 or 0 <= k.pct_puntualidad <= k.pct_cumplimiento_pdp <= 100 for k in got.values())


def test_manageability_counts_assigned_customers(spark, small):
    got = {r.dimension: r for r in payments.manageability_report(spark, small).collect()}
    asg = Staging(spark, small).assignment_batches(dt.date(2025, 1, 1), dt.date(2025, 6, 30))
    for r in asg.groupBy("tipo_cartera").agg(F.countDistinct("cod_luna").alias("k")).collect():
        assert got[r.tipo_cartera].clientes_asignados == r.k
