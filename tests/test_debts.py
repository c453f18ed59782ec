"""Debt dating from the file name and the campaign / assignment decision table."""

import datetime as dt

from dunning.operators import debts as D

TS = dt.datetime
RAW = "cod_cuenta string, nro_documento string, monto_exigible double, archivo string, creado_el timestamp_ntz"
CAL = (
    "ARCHIVO string, CANT_COD_LUNA_UNIQUE bigint, CANTCUENTA bigint, FECHA_ASIGNACION date, FECHA_TRANDEUDA date, "
    "VENCIMIENTO bigint, FECHA_CIERRE date, FECHA_CIERRE_PLANIFICADA date, FECHA_CREACION timestamp_ntz, "
    "FECHA_ACTUALIZACION timestamp_ntz"
)
ASG = "cod_cuenta string, fecha_asignacion date, cod_luna string, archivo string, segmento_gestion string, tipo_cartera string"


def test_debt_date_rules(spark):
    rows = [
        ("1", "a", 1.0, "TRAN_DEUDA_1906", TS(2025, 6, 20, 8)),
        ("1", "b", 1.0, "TRAN_DEUDA_3102", TS(2025, 6, 20, 8)),  # impossible day: dropped
        ("1", "c", 1.0, "MANUAL", TS(2025, 6, 20, 8)),
        ("1", "d", 1.0, "tran_deuda_0105", TS(2025, 6, 20, 8)),  # lower case does not match
        ("1", "e", 1.0, "TRAN_DEUDA_0706_reproceso", TS(2025, 6, 8, 1)),
        ("1", "f", 1.0, None, TS(2025, 6, 20, 8)),  # no file name: not loaded
    ]
    got = {r.nro_documento: r.fecha_deuda for r in D.dated_debts(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {"a": dt.date(2025, 6, 19), "c": dt.date(2025, 6, 20), "d": dt.date(2025, 6, 20), "e": dt.date(2025, 6, 7)}


def test_latest_load_of_a_key_wins(spark):
    rows = [("1", "a", 5.0, "TRAN_DEUDA_0706", TS(2025, 6, 7, 8)), ("1", "a", 7.0, "TRAN_DEUDA_0706", TS(2025, 6, 7, 9)),
            ("1", "a", 7.0, "TRAN_DEUDA_0706", TS(2025, 6, 7, 9))]
    got = D.dated_debts(spark.createDataFrame(rows, RAW)).collect()
    assert len(got) == 1 and got[0].monto_exigible == 7.0


def _cal_row(name, open_, snap):
    return (name, 1, 1, open_, snap, 5, None, None, TS(2025, 1, 1), TS(2025, 1, 1))


def test_decision_table_and_one_row_per_key(spark):
    d = dt.date(2025, 6, 7)
    cal = spark.createDataFrame(
        [_cal_row("C1", d, d), _cal_row("C2", d, d), _cal_row("C3", dt.date(2025, 6, 6), d), _cal_row("C4", d, d)], CAL
    )
    asg = spark.createDataFrame(
        [("100", d, "9", "C2", "AL VCTO", "OTRAS"), ("100", d, "8", "C4", "SEG", "OTRAS"),
         ("300", dt.date(2025, 6, 8), "7", "C9", "X", "OTRAS")],
        ASG,
    )
    raw = spark.createDataFrame(
        [
            ("100", "A", 50.0, "TRAN_DEUDA_0706", TS(2025, 6, 7, 8)),  # assigned, snapshot day matches four campaigns
            ("200", "B", 60.0, "TRAN_DEUDA_0706", TS(2025, 6, 7, 8)),  # not assigned, snapshot day matches
            ("100", "C", 70.0, "TRAN_DEUDA_0106", TS(2025, 6, 7, 8)),  # assigned account, no campaign that day
            ("300", "E", 80.0, "TRAN_DEUDA_0706", TS(2025, 6, 7, 8)),  # assignment opens after the load day
        ],
        RAW,
    )
    out = {r.nro_documento: r for r in D.debt_batches(raw, cal, asg, d, d).collect()}
    assert len(out) == 4
    a = out["A"]
    assert (a.es_gestionable, a.es_medible, a.monto_medible, a.cod_luna) == (True, True, 50.0, "8")
    assert a.fecha_trandeuda == d and a.tipo_activacion == "APERTURA" and a.es_dia_apertura
    b = out["B"]
    assert (b.es_gestionable, b.es_medible, b.monto_medible, b.fecha_trandeuda) == (False, False, 0.0, d)
    c = out["C"]
    assert (c.es_gestionable, c.fecha_trandeuda, c.monto_gestionable) == (False, None, 0.0)
    assert out["E"].tiene_asignacion is False
    assert sorted(r.secuencia_activacion for r in out.values() if r.cod_cuenta == "100") == [1, 2]


def test_campaign_rule_keeps_measurable_within_manageable(spark, small):
    from dunning.plans.context import Staging

    st = Staging(spark, small)
    d = dt.date(2025, 6, 7)
    out = D.campaign_measurability(st.debt_batch(d), st.assignments(d))
    assert out.where("es_medible AND NOT es_gestionable").count() == 0
    assert out.where("tiene_asignacion AND NOT es_gestionable").count() == 0


def test_debt_movements_take_every_payment_once(spark):
    shots = [
        ("P", 1, "b", 100.0, 8), ("P", 1, "a", 100.0, 8), ("P", 1, "a", 999.0, 7), ("P", 5, "a", 70.0, 8), ("P", 9, "a", None, 8),  # latest load, then account
        ("Q", 2, "c", 5.0, 8), (None, 2, "c", 5.0, 8),
    ]
    rows = [(n, dt.date(2025, 6, day), account, m, dt.datetime(2025, 6, day, hour)) for n, day, account, m, hour in shots]
    debts = spark.createDataFrame(rows, "nro_documento string, fecha_deuda date, cod_cuenta string, monto_exigible double, creado_el timestamp_ntz")
    paid = [("P", 1, 10.0), ("P", 4, 10.0), ("P", 4, 10.0), ("P", 5, None), ("P", 30, 2.0), ("Q", 1, 3.0), ("R", 1, 3.0)]  # one of Q comes before its first snapshot
    payments = spark.createDataFrame([(n, dt.date(2025, 6, day), m) for n, day, m in paid], "nro_documento string, fecha_pago date, monto_cancelado double")
    assert sorted(map(tuple, D.debt_movements(debts, payments).collect())) == [
        ("P", dt.date(2025, 6, 1), "a", 100.0, 30.0, dt.date(2025, 6, 5), 70.0, 0.0), ("P", dt.date(2025, 6, 5), "a", 70.0, 0.0, dt.date(2025, 6, 9), None, None),
        ("P", dt.date(2025, 6, 9), "a", None, 2.0, None, None, None), ("Q", dt.date(2025, 6, 2), "c", 5.0, 0.0, None, None, None),
    ]
