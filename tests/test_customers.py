"""Customers in their campaigns, on rows written by hand."""

import datetime as dt

from dunning.functions.windows import range_sums
from dunning.operators.customers import attempts_to_promise, customer_campaign_status, dialler_list

D = dt.date


def test_campaign_status(spark):
    d = D(2025, 6, 20)
    assignments = spark.createDataFrame(
        [
            ("1", "a", "X", D(2025, 6, 1), D(2025, 6, 10)), ("1", "b", "X", D(2025, 6, 1), D(2025, 6, 10)), ("1", "b", "Y", D(2025, 6, 5), None),
            ("1", "b", "Y", D(2025, 6, 15), D(2025, 6, 16)),  # the name again: the first opening counts
            ("2", "c", "X", D(2025, 6, 1), D(2025, 6, 10)), ("3", "e", "Z", D(2025, 6, 9), D(2025, 6, 8)),  # closed before it opened
            ("4", "f", "W", D(2025, 6, 21), None),  # opens later
        ],
        "cod_luna string, cod_cuenta string, archivo string, fecha_asignacion date, fecha_cierre date",
    )
    debts = spark.createDataFrame(
        [
            ("a", "P", D(2025, 6, 1), 100.0), ("a", "P", D(2025, 6, 9), 80.0), ("a", "P", D(2025, 6, 9), 70.0), ("a", "P", D(2025, 6, 21), 5.0),
            ("b", "P", D(2025, 6, 2), 10.1), ("b", "Q", D(2025, 6, 2), None), ("b", None, D(2025, 6, 2), 9.0), ("e", "R", D(2025, 6, 2), 1.0),
        ],
        "cod_cuenta string, nro_documento string, fecha_deuda date, monto_exigible double",
    )
    calls = [(1, D(2025, 6, 1), "BOT", True, False)] * 3 + [(1, D(2025, 6, 11), "HUMANO", True, True), (1, D(2025, 5, 31), "BOT", True, True), (3, D(2025, 6, 9), "BOT", True, True)]
    calls = spark.createDataFrame(calls, "cod_luna long, fecha_gestion date, canal_origen string, es_contacto_efectivo boolean, es_compromiso boolean")
    paid = [("P", D(2025, 6, 10), 1.1), ("P", D(2025, 6, 10), 1.1), ("P", D(2025, 6, 11), 3.0), ("Q", D(2025, 5, 31), 7.0), ("Q", D(2025, 6, 5), None), ("P", D(2025, 6, 21), 9.0), (None, D(2025, 6, 5), 9.0)]
    payments = spark.createDataFrame(paid, "nro_documento string, fecha_pago date, monto_cancelado double")
    out = customer_campaign_status(assignments, debts, calls, payments, d)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("1", "X", D(2025, 6, 1), 2, 90.1, 3, 0, 3, 0, D(2025, 6, 1), 2.2, "GESTIONADO"),
        ("1", "Y", D(2025, 6, 5), 1, 10.1, 0, 1, 1, 1, D(2025, 6, 11), 5.2, "CON_COMPROMISO"),
        ("2", "X", D(2025, 6, 1), 1, 0.0, 0, 0, 0, 0, None, 0.0, "ASIGNADO"),
        ("3", "Z", D(2025, 6, 9), 1, 1.0, 0, 0, 0, 0, None, 0.0, "CON_DEUDA"),
    ]


def test_ranges_look_up_totals_instead_of_pairing_events(spark):
    events = spark.range(20_000).selectExpr("IF(id % 10 = 0, 0, id % 97) AS k", "date_add(DATE'2025-01-01', CAST(id % 60 AS INT)) AS day", "id AS v")
    ranges = spark.range(500).selectExpr("id % 97 AS k", "id", "date_add(DATE'2025-01-01', CAST(id % 50 AS INT)) AS a", "date_add(DATE'2025-01-01', CAST(id % 70 AS INT)) AS b")
    got = range_sums(events, ranges, ["k"], "day", "a", "b", ["v"])
    pairs = ranges.join(events, "k").where("day BETWEEN a AND b").groupBy("id").agg({"v": "sum", "day": "max"}).toDF("id", "v", "last_day")
    expected = ranges.join(pairs, "id", "left").selectExpr("id", "coalesce(v, 0) AS v", "last_day")
    assert sorted(map(str, got.select("id", "v", "last_day").collect())) == sorted(map(str, expected.collect()))


def test_attempts_count_until_the_first_promise(spark):
    def assigned(customer, close=None):
        return customer, "a", "X", "TEMPRANA", D(2025, 6, 2), close

    def call(customer, day, hour, promise=False, channel="BOT"):
        return customer, D(2025, 6, day), dt.datetime(2025, 6, day, hour), channel, promise

    assignments = spark.createDataFrame(
        [assigned("1", D(2025, 6, 5)), assigned("2", D(2025, 6, 5)), assigned("3", D(2025, 6, 5)), assigned("4", D(2025, 6, 5))],
        "cod_luna string, cod_cuenta string, archivo string, tipo_cartera string, fecha_asignacion date, fecha_cierre date",
    )
    calls = [
        call(1, 1, 9, True), call(1, 2, 9), call(1, 2, 9), call(1, 3, 9, True), call(1, 4, 9, True),  # the first is before the opening
        call(2, 2, 9), call(2, 2, 9, True, "HUMANO"), call(2, 2, 8), call(2, 3, 8),  # third attempt: BOT comes before HUMANO
        call(3, 2, 9), call(3, 6, 9, True),  # promises after the close
    ]
    calls = spark.createDataFrame(calls, "cod_luna long, fecha_gestion date, timestamp_gestion timestamp_ntz, canal_origen string, es_compromiso boolean")
    out = attempts_to_promise(assignments, calls, D(2025, 6, 30)).orderBy("intento").collect()
    assert [tuple(r)[:5] for r in out] == [("TEMPRANA", 1, 3, 0, 0.0), ("TEMPRANA", 2, 2, 1, 0.5), ("TEMPRANA", 3, 1, 1, 1.0)]
    assert [round(r.acumulado, 12) for r in out] == [0.0, 0.5, 1.0]


def test_dialler_list(spark):
    d = D(2025, 6, 10)
    # Made-up phone numbers.
    accounts = [("1", "a", "+51 900-000-001"), ("1", "b", "900000002"), ("2", "c", "12345"), ("3", "e", "900000003"), ("4", "f", "900000004"), ("5", "g", None)]
    rows = [(*a, "X", D(2025, 6, 1), None) for a in accounts] + [("6", "h", "900000006", "Y", D(2025, 6, 1), D(2025, 6, 9))]  # Y has closed
    assignments = spark.createDataFrame(rows, "cod_luna string, cod_cuenta string, telefono string, archivo string, fecha_asignacion date, fecha_cierre date")
    owed = [("a", "P", 2, 100.0), ("a", "P", 5, 80.0), ("b", "Q", 5, 1.0), ("c", "R", 5, 10.0), ("e", "S", 5, 10.0), ("f", "T", 5, 10.0), ("g", "U", 5, None), ("h", "V", 5, 9.0)]
    debts = spark.createDataFrame([(a, n, D(2025, 6, day), m) for a, n, day, m in owed], "cod_cuenta string, nro_documento string, fecha_deuda date, monto_exigible double")
    paid = [("P", 4, 9.0), ("P", 5, 30.0), ("P", 10, 9.0), ("Q", 6, 5.0), ("S", 6, 10.0)]  # Q is overpaid, S is paid off
    payments = spark.createDataFrame([(n, D(2025, 6, day), m) for n, day, m in paid], "nro_documento string, fecha_pago date, monto_cancelado double")
    calls = [(1, 1, None), (1, 9, None), (1, 10, None), (4, 9, 12)]  # 4 has promised
    calls = spark.createDataFrame(
        [(c, D(2025, 6, day), dt.datetime(2025, 6, day, 9), p is not None, p and D(2025, 6, p), None) for c, day, p in calls],
        "cod_luna long, fecha_gestion date, timestamp_gestion timestamp_ntz, es_compromiso boolean, fecha_compromiso date, monto_compromiso double",
    )
    of_customers = spark.createDataFrame([("1", D(2025, 6, 5), 30.0)], "cod_luna string, fecha_pago date, monto_pagado double")
    out = dialler_list(assignments, debts, calls, payments, of_customers, d).collect()
    assert sorted(map(tuple, out), key=str) == [("1", "900000001", 50.0, 2), ("1", "900000002", 50.0, 2), ("2", None, 10.0, 0)]
