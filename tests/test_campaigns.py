"""Calendar rule sets on built campaign rows."""

import datetime as dt

from pyspark.sql import functions as F

from dunning.operators import campaigns as C

TS = dt.datetime(2025, 1, 1)
SCHEMA = (
    "ARCHIVO string, CANT_COD_LUNA_UNIQUE bigint, CANTCUENTA bigint, FECHA_ASIGNACION date, FECHA_TRANDEUDA date, "
    "VENCIMIENTO bigint, FECHA_CIERRE date, FECHA_CIERRE_PLANIFICADA date, FECHA_CREACION timestamp_ntz, "
    "FECHA_ACTUALIZACION timestamp_ntz"
)
D = dt.date
AS_OF = D(2025, 6, 10)


def _cal(spark):
    rows = [
        ("Lote_Recaudo_Temprana_1", 99, 100, D(2025, 5, 14), D(2025, 5, 14), 3, D(2025, 6, 1), None, TS, TS),  # closed
        ("Lote_Recaudo_cf_ann_2", 5, 0, D(2025, 6, 2), D(2025, 6, 2), 0, None, None, TS, TS),  # pending, no accounts
        ("Lote_Recaudo_Cobranding_3", 1, 2, D(2025, 5, 20), D(2025, 5, 21), 32, None, D(2025, 6, 5), TS, TS),  # overdue plan
        ("Lote_Recaudo_Castigo_4", 1, 1, D(2025, 6, 9), D(2025, 6, 9), 26, D(2025, 6, 13), None, TS, TS),  # closing soon
        ("Lote_Recaudo_AN_5", 1, 1, D(2025, 6, 9), D(2025, 6, 9), 16, D(2025, 7, 30), None, TS, TS),  # active
        ("Lote_Recaudo_AN_5", 1, 1, D(2025, 6, 9), D(2025, 6, 9), 16, D(2025, 7, 30), None, TS, TS),  # repeated row
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_refresh_rules(spark):
    out = C.refresh_calendar(_cal(spark), AS_OF, dt.datetime(2025, 6, 10, 5)).collect()
    assert len(out) == 6
    by = {r.ARCHIVO: r for r in out}
    t = by["Lote_Recaudo_Temprana_1"]
    assert (t.ESTADO_CARTERA, t.DIAS_PARA_CIERRE, t.ES_CARTERA_ABIERTA, t.RANGO_VENCIMIENTO, t.TIPO_CARTERA) == (
        "CERRADA", 0, False, "INICIO_MES", "TEMPRANA")
    assert t.DIAS_GESTION == 13 and t.DENSIDAD_CLIENTES == 0.99 and t.FECHA_ACTUALIZACION == dt.datetime(2025, 6, 10, 5)
    f = by["Lote_Recaudo_cf_ann_2"]
    assert (f.ESTADO_CARTERA, f.DIAS_PARA_CIERRE, f.DENSIDAD_CLIENTES, f.RANGO_VENCIMIENTO, f.TIPO_CARTERA) == (
        "PENDIENTE_FECHA_CIERRE", -1, None, "INVALIDO", "CUOTA_FRACCION")
    assert f.DIAS_GESTION == 31  # opening + 42 days, in working days
    c = by["Lote_Recaudo_Cobranding_3"]
    assert (c.ESTADO_CARTERA, c.TIPO_CARTERA, c.RANGO_VENCIMIENTO) == ("VENCIDA", "ALTAS", "INVALIDO")
    assert c.DIAS_PARA_CIERRE == 4  # an overdue planned close still counts working days between the dates
    assert by["Lote_Recaudo_Castigo_4"].ESTADO_CARTERA == "PROXIMA_A_CERRAR"
    assert by["Lote_Recaudo_Castigo_4"].TIPO_CARTERA == "OTRAS"
    assert by["Lote_Recaudo_AN_5"].ESTADO_CARTERA == "ACTIVA"


def test_refresh_one_campaign_keeps_others(spark):
    out = C.refresh_calendar(_cal(spark), AS_OF, dt.datetime(2025, 6, 10, 5), archivo="Lote_Recaudo_AN_5")
    assert out.where(F.col("DIAS_GESTION").isNotNull()).count() == 2


def test_bulk_load_rules(spark):
    out = {r.ARCHIVO: r for r in C.bulk_load_calendar(_cal(spark), AS_OF).collect()}
    assert out["Lote_Recaudo_cf_ann_2"].RANGO_VENCIMIENTO == "INICIO_MES"  # cycle 0 counts as the start of the month
    assert out["Lote_Recaudo_Cobranding_3"].RANGO_VENCIMIENTO == "FUERA_RANGO"
    assert out["Lote_Recaudo_Castigo_4"].RANGO_VENCIMIENTO == "FUERA_RANGO"
    assert out["Lote_Recaudo_AN_5"].RANGO_VENCIMIENTO == "FIN_MES"
    assert out["Lote_Recaudo_AN_5"].ESTADO_CARTERA == "PROGRAMADA"
    assert out["Lote_Recaudo_Temprana_1"].ESTADO_CARTERA == "CERRADA"
    assert out["Lote_Recaudo_cf_ann_2"].ESTADO_CARTERA == "ACTIVA"
    assert out["Lote_Recaudo_cf_ann_2"].DURACION_CAMPANA_DIAS_HABILES is None


def test_close_campaigns_marks_only_changed_rows(spark):
    out = C.close_campaigns(_cal(spark), "Lote\\_Recaudo\\_AN%", D(2025, 7, 30), AS_OF).collect()
    assert [r.changed for r in out].count(True) == 0  # already closed on that date
    out = C.close_campaigns(_cal(spark), "%Recaudo_C%", D(2025, 6, 10), AS_OF, dt.datetime(2025, 6, 10, 6)).collect()
    changed = {r.ARCHIVO for r in out if r.changed}
    assert changed == {"Lote_Recaudo_Cobranding_3", "Lote_Recaudo_Castigo_4"}
    assert all(r.ESTADO_CARTERA == "CERRADA" for r in out if r.changed)


def test_campaigns_on_date_without_cross_join(spark):
    dates = spark.createDataFrame([(D(2025, 6, 9),), (D(2025, 6, 12),)], "fecha date")
    out = C.campaigns_on_date(_cal(spark), dates)
    rows = out.collect()
    assert sum(1 for r in rows if r.fecha == D(2025, 6, 9) and r.ARCHIVO == "Lote_Recaudo_AN_5") == 2
    assert all(r.abre or r.es_snapshot or r.en_curso for r in rows)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
