"""Payment attribution: documented scenarios and the as-of join against a brute-force join."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dunning.operators import payments as P

D = dt.date
CALL_SCHEMA = (
    "cod_luna bigint, fecha_gestion date, timestamp_gestion timestamp_ntz, canal_origen string, operador_final string, "
    "fecha_compromiso date, monto_compromiso double, es_compromiso boolean"
)
PAY_SCHEMA = "nro_documento string, fecha_pago date, monto_pagado double, cod_luna string"


def _call(cl, day, hour=10, canal="BOT", promise_day=None, amount=None):
    ts = dt.datetime.combine(day, dt.time(hour))
    return (cl, day, ts, canal, "VOICEBOT" if canal == "BOT" else "ASESOR_001", promise_day, amount, promise_day is not None)


def _attribute(spark, pays, calls):
    p = spark.createDataFrame(pays, PAY_SCHEMA)
    c = spark.createDataFrame(calls, CALL_SCHEMA)
    return {r.nro_documento: r for r in P.score_payments(P.attribute_to_calls(p, c)).collect()}


def test_documented_scenarios(spark):
    calls = [
        _call(1, D(2025, 6, 15), promise_day=D(2025, 6, 19), amount=100.0),
        _call(2, D(2025, 6, 10)),
    ]
    pays = [
        ("A", D(2025, 6, 19), 100.0, "1"),  # paid on the promised day
        ("B", D(2025, 6, 17), 50.0, "2"),  # no promise, call 7 days earlier
        ("C", D(2025, 6, 19), 10.0, "3"),  # no call at all
        ("E", D(2025, 6, 18), 1.0, "1"),  # early: 0.8 and late-promise type
        ("F", D(2025, 6, 22), 1.0, "1"),
        ("G", D(2025, 6, 26), 1.0, "1"),
        ("H", D(2025, 6, 27), 1.0, "1"),  # past the grace period: any call
    ]
    r = _attribute(spark, pays, calls)
    assert (r["A"].efectividad_atribucion, r["A"].tipo_pago, r["A"].categoria_efectividad) == (1.0, "PUNTUAL", "ALTA")
    assert (r["B"].efectividad_atribucion, r["B"].tipo_pago, r["B"].categoria_efectividad) == (0.4, "POST_GESTION", "MEDIA")
    assert (r["C"].efectividad_atribucion, r["C"].tipo_pago, r["C"].categoria_efectividad) == (0.0, "ESPONTANEO", "SIN_ATRIBUCION")
    assert r["C"].canal_atribuido == "SIN_GESTION_PREVIA" and r["C"].tiene_gestion_previa is False
    assert [r[k].efectividad_atribucion for k in "EFGH"] == [0.8, 0.8, 0.6, 0.2]
    assert r["E"].tipo_pago == "TARDIO_PDP" and r["E"].pdp_estaba_vigente is False
    assert r["A"].pdp_estaba_vigente and r["A"].pago_es_puntual and r["A"].dias_entre_gestion_y_pago == 4


def test_newer_call_without_promise_replaces_older_promise(spark):
    calls = [_call(1, D(2025, 6, 1), promise_day=D(2025, 6, 5), amount=9.0), _call(1, D(2025, 6, 3))]
    r = _attribute(spark, [("A", D(2025, 6, 5), 1.0, "1")], calls)
    assert r["A"].fecha_gestion_atribuida == D(2025, 6, 3) and r["A"].fecha_compromiso is None
    assert r["A"].es_pago_con_pdp is False


def test_asof_equals_brute_force(spark):
    rng = random.Random(11)
    calls, pays = [], []
    for i in range(600):
        cl = 0 if i % 3 == 0 else rng.randint(1, 30)  # one hot customer
        day = D(2025, 6, 1) + dt.timedelta(days=rng.randint(0, 20))
        prom = day + dt.timedelta(days=rng.randint(0, 5)) if rng.random() < 0.4 else None
        calls.append(_call(cl, day, hour=rng.randint(8, 9), canal=rng.choice(["BOT", "HUMANO"]), promise_day=prom,
                           amount=rng.choice([None, 5.0, 10.0]) if prom else None))
    calls.append((5, None, None, "BOT", "VOICEBOT", None, None, False))  # a call without a date never counts
    for i in range(300):
        pays.append((f"D{i}", D(2025, 6, 1) + dt.timedelta(days=rng.randint(0, 25)), 1.0, str(rng.randint(0, 32))))
    got = _attribute(spark, pays, calls)
    dated = [c for c in calls if c[1] is not None]
    for doc, day, _, cl in pays:
        cands = [c for c in dated if str(c[0]) == cl and c[1] <= day]
        if not cands:
            assert got[doc].tiene_gestion_previa is False
            continue
        best = max(cands, key=lambda c: (c[2], c[3] == "BOT", -1e18 if c[6] is None else c[6], c[7],
                                         c[5] or D(1, 1, 1), c[4]))
        r = got[doc]
        assert (r.fecha_gestion_atribuida, r.canal_atribuido, r.fecha_compromiso, r.monto_compromiso) == (best[1], best[3], best[5], best[6])


def test_select_payments_sums_same_day_rows(spark):
    raw = spark.createDataFrame(
        [("X", D(2025, 6, 1), 10.0), ("X", D(2025, 6, 1), 10.0), ("X", D(2025, 6, 2), -1.0), (None, D(2025, 6, 1), 5.0),
         ("Y", None, 3.0), ("Y", D(2025, 6, 1), None)],
        "nro_documento string, fecha_pago date, monto_cancelado double",
    )
    got = {(r.nro_documento, r.fecha_pago): r.monto_pagado for r in P.select_payments(raw, None, None).collect()}
    assert got == {("X", D(2025, 6, 1)): 20.0, ("X", D(2025, 6, 2)): -1.0, ("Y", D(2025, 6, 1)): None}


def test_no_pairs_materialised(spark):
    p = spark.createDataFrame([("A", D(2025, 6, 1), 1.0, "1")], PAY_SCHEMA)
    c = spark.createDataFrame([_call(1, D(2025, 5, 1))], CALL_SCHEMA)
    plan = P.attribute_to_calls(p, c)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert F is not None


def test_unloaded_payments_have_one_cause_each(spark):
    day = D(2025, 6, 1)
    raw = spark.createDataFrame(
        [(None, None, 1.0), (None, day, 2.0), ("A", None, 3.0), ("B", day, 4.0), ("B", day, None), ("C", day, 5.0), ("E", day, 5.5), ("F", day, 6.0)],
        "nro_documento string, fecha_pago date, monto_cancelado double",
    )
    debts = spark.createDataFrame([("A", "1"), ("C", "2"), ("E", None), ("F", "2"), ("F", "1")], "nro_documento string, cod_cuenta string")
    out = P.unloaded_payments(raw, debts, spark.createDataFrame([("1",), ("1",)], "cod_cuenta string"))
    assert {tuple(r) for r in out.collect()} == {
        (None, "SIN_DOCUMENTO", 1, 0, 1.0), (day, "SIN_DOCUMENTO", 1, 0, 2.0), (None, "SIN_FECHA", 1, 1, 3.0),
        (day, "SIN_DEUDA", 2, 1, 4.0), (day, "SIN_ASIGNACION", 2, 2, 10.5),
    }


def test_reconciled_and_loaded_payments_are_all_payments(spark, small):
    from dunning.plans import payments as jobs

    raw = spark.read.parquet(f"{small}/pagos.parquet")
    left_out = jobs.payment_reconciliation(spark, small).agg(F.sum("pagos")).first()[0]
    loaded = jobs.stage_payments(spark, small, None, None).select(*P.KEY)
    assert left_out + raw.join(loaded, P.KEY, "left_semi").count() == raw.count()


def test_open_promises(spark):
    d = D(2025, 6, 10)
    calls = [
        _call(1, D(2025, 6, 1), promise_day=D(2025, 6, 5), amount=50.0),
        _call(1, D(2025, 6, 2), promise_day=D(2025, 6, 5), amount=40.0),  # the same promise again: this one counts
        _call(2, D(2025, 6, 4), promise_day=D(2025, 6, 6), amount=10.0),  # paid on the day of the call
        _call(3, D(2025, 6, 4), promise_day=D(2025, 6, 3)),  # last day of grace, no amount, paid before the call
        _call(4, D(2025, 6, 1), promise_day=D(2025, 6, 2), amount=9.0),  # grace is over
        _call(5, D(2025, 6, 11), promise_day=D(2025, 6, 12), amount=9.0),  # made later
    ]
    paid = [("X", D(2025, 6, 4), 1.0, "2"), ("Y", D(2025, 6, 3), 1.0, "3"), ("Z", D(2025, 6, 5), 0.0, "1"), ("V", D(2025, 6, 11), 5.0, "1")]
    own = [("1", "b", "1", "TEMPRANA", D(2025, 6, 7), D(2025, 6, 1)), ("1", "a", "1", "OTRAS", D(2025, 6, 1), D(2025, 5, 1)),
           ("1", "a", "1", "LATER", D(2025, 6, 1), D(2025, 6, 11))]
    asg = spark.createDataFrame(own, "cod_luna string, archivo string, cod_cuenta string, tipo_cartera string, fecha_vencimiento date, fecha_asignacion date")
    out = P.open_promises(spark.createDataFrame(calls, CALL_SCHEMA), spark.createDataFrame(paid, PAY_SCHEMA), asg, d)
    assert {tuple(r) for r in out.collect()} == {("TEMPRANA", "VCTO_05", 2, 1, 40.0), ("OTRAS", "MAS_25D", 0, 1, 0.0)}


def test_recovery_cohorts(spark):
    a, b = D(2025, 6, 1), D(2025, 6, 8)
    debts = [
        (a, "TEMPRANA", "X", True, 100.0, "AL VCTO"), (a, "TEMPRANA", "X", True, 80.0, "OTHER"), (a, "TEMPRANA", "Y", True, None, "OTHER"),
        (b, "OTRAS", "X", True, 50.0, "OTHER"), (b, "OTRAS", "Z", False, 50.0, "OTHER"), (b, "OTRAS", None, True, 50.0, "OTHER"),
    ]
    paid = [("X", D(2025, 6, 7), 10.0), ("X", D(2025, 6, 7), 10.0), ("X", b, 5.0), ("Y", b, 1.0), ("X", D(2025, 5, 31), 7.0), ("Z", b, 9.0), ("X", D(2025, 6, 16), 9.0)]
    out = P.recovery_cohorts(
        spark.createDataFrame(debts, "fecha_asignacion date, tipo_cartera string, nro_documento string, es_medible boolean, monto_medible double, segmento_gestion string"),
        spark.createDataFrame(paid, "nro_documento string, fecha_pago date, monto_cancelado double"), D(2025, 6, 15),
    )
    assert sorted(tuple(r) for r in out.collect()) == [
        (a, "TEMPRANA", 0, 100.0, 15.0, 20.0, 20.0, 20.0, 2000 / 15), (a, "TEMPRANA", 1, 100.0, 15.0, 1.0, 21.0, 21.0, 140.0),
        (a, "TEMPRANA", 2, 100.0, 15.0, 0.0, 21.0, 21.0, 140.0),
        (b, "OTRAS", 0, 50.0, 10.0, 5.0, 5.0, 10.0, 50.0), (b, "OTRAS", 1, 50.0, 10.0, 0.0, 5.0, 10.0, 50.0),
    ]


def test_promises_count_once_in_ratios_and_forecast(spark):
    day, d = D(2025, 6, 5), D(2025, 6, 20)
    calls = [
        _call(1, D(2025, 6, 1), promise_day=day, amount=40.0), _call(1, D(2025, 6, 2), promise_day=day, amount=50.0),  # one promise, paid in two documents
        _call(2, D(2025, 6, 1), promise_day=day, amount=10.0),  # paid late, still in force
        _call(3, D(2025, 6, 1), promise_day=day, amount=10.0),  # never paid
        _call(4, D(2025, 6, 18), promise_day=D(2025, 6, 19), amount=60.0), _call(4, D(2025, 6, 19), promise_day=D(2025, 6, 19), amount=30.0),  # open
        (5, D(2025, 6, 1), dt.datetime(2025, 6, 1), "BOT", "VOICEBOT", None, 99.0, True),  # names no day
        _call(6, D(2025, 6, 1), promise_day=day, amount=10.0),  # without a campaign
    ]
    paid = [("A", 1, day, True, True, 20.0), ("B", 1, day, True, True, 30.0), ("C", 2, day, True, False, 5.0), ("E", 3, None, False, False, 1.0)]
    paid = spark.createDataFrame(
        [(doc, str(c), f, kept, on_day, m, "TEMPRANA", "X") for doc, c, f, kept, on_day, m in paid],
        "nro_documento string, cod_luna string, fecha_compromiso date, pdp_estaba_vigente boolean, pago_es_puntual boolean, monto_pagado double, cartera string, id_archivo_asignacion string",
    )
    own = spark.createDataFrame([(str(c), "X", "TEMPRANA", D(2025, 6, 1)) for c in range(1, 6)], "cod_luna string, archivo string, tipo_cartera string, fecha_asignacion date")
    debts = spark.createDataFrame([(True, "TEMPRANA", 112.0), (False, "TEMPRANA", 9.0)], "es_gestionable boolean, tipo_cartera string, monto_gestionable double")
    calls = spark.createDataFrame(calls, CALL_SCHEMA)
    assert [tuple(r) for r in P.recovery_ratios(paid, debts, calls, own).collect()] == [
        ("SIN_CARTERA", 0.0, 0.0, 0, 1, None, 0.0, 0.0), ("TEMPRANA", 56.0, 112.0, 4, 5, 50.0, 40.0, 20.0),
    ]
    # Two of the three settled promises were kept.
    assert [tuple(r) for r in P.recovery_forecast(paid, calls, own, d).collect()] == [
        ("SIN_CARTERA", "SIN_CARTERA", 0.0, 0, 0, 0.0, 0.0, 0.0), ("X", "TEMPRANA", 56.0, 1, 1, 30.0, 0.6667, 76.0),
    ]


def test_promises_are_settled_once_by_the_payments_in_force(spark):
    d = D(2025, 6, 20)
    calls = [
        _call(1, D(2025, 6, 1), promise_day=D(2025, 6, 5), amount=90.0), _call(1, D(2025, 6, 2), canal="HUMANO", promise_day=D(2025, 6, 5), amount=30.1),
        _call(1, D(2025, 6, 3), promise_day=D(2025, 6, 8), amount=10.0),  # later day: takes only what the first cannot
        _call(2, D(2025, 6, 1), promise_day=D(2025, 6, 3)), _call(3, D(2025, 6, 1), promise_day=D(2025, 6, 3), amount=50.0),
        _call(4, D(2025, 6, 1), promise_day=D(2025, 6, 13), amount=5.0), _call(5, D(2025, 6, 1), promise_day=D(2025, 6, 12), amount=5.0),
        _call(6, D(2025, 6, 21), promise_day=D(2025, 6, 22)), _call(8, D(2025, 6, 1)),
        (7, D(2025, 6, 1), dt.datetime(2025, 6, 1), "BOT", "VOICEBOT", None, 5.0, True),
    ]
    pays = [("A", 4, 10.0, "1"), ("B", 5, 20.1, "1"), ("C", 13, 4.0, "1"), ("D", 10, 0.01, "2"), ("E", 10, 49.0, "3"), ("E", 11, 49.0, "3"), ("F", 2, 5.0, "7"), ("G", 1, 0.0, "5")]
    payments = spark.createDataFrame([(n, D(2025, 6, day), m, c) for n, day, m, c in pays], PAY_SCHEMA)
    out = P.settled_promises(spark.createDataFrame(calls, CALL_SCHEMA), payments, d).collect()
    assert sorted((r.cod_luna, r.fecha_compromiso and r.fecha_compromiso.day, r.canal_origen, r.monto_pagado, r.estado) for r in out) == [
        (1, 5, "HUMANO", 30.1, "CUMPLIDO"), (1, 8, "BOT", 4.0, "PARCIAL"), (2, 3, "BOT", 0.01, "CUMPLIDO_TARDE"), (3, 3, "BOT", 49.0, "PARCIAL"),
        (4, 13, "BOT", 0.0, "ABIERTO"), (5, 12, "BOT", 0.0, "INCUMPLIDO"), (7, None, "BOT", 0.0, "SIN_FECHA"),
    ]
