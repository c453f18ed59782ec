"""Customers and the campaigns they are in: what they owe, how they were called and what they paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.columns import count_if, lit_date, money_parts, money_sum, money_total
from dunning.functions.windows import positions_split, range_sums
from dunning.operators.payments import unpaid_promises


def campaign_windows(assignments: DataFrame, d: dt.date) -> DataFrame:
    """``archivo``, ``fecha_asignacion`` and ``fin`` of every campaign open by ``d``: its first opening, and its close or ``d``.

    ``assignments`` have a row per opening day. Of several closes of the first
    opening the latest counts; a campaign without one is still open.
    """
    opened = assignments.where(F.col("fecha_asignacion") <= lit_date(d))
    closes = opened.groupBy("archivo", "fecha_asignacion").agg(F.max(F.coalesce("fecha_cierre", F.lit(dt.date(9999, 12, 31)))).alias("fin"))
    first = closes.groupBy("archivo").agg(F.min(F.struct("fecha_asignacion", "fin")).alias("w"))
    return first.select("archivo", "w.fecha_asignacion", F.least("w.fin", lit_date(d)).alias("fin"))


def current_debts(debts: DataFrame, d: dt.date) -> DataFrame:
    """The balance of every account and document at ``d``: the latest snapshot by then, and of several the largest amount."""
    dated = debts.where(F.col("nro_documento").isNotNull() & (F.col("fecha_deuda") <= lit_date(d)))
    return dated.groupBy("cod_cuenta", "nro_documento").agg(F.max(F.struct("fecha_deuda", "monto_exigible")).alias("r")).select(
        "cod_cuenta", "nro_documento", "r.fecha_deuda", "r.monto_exigible"
    )


def paid_in_ranges(payments: DataFrame, documents: DataFrame, start: str, end: str) -> DataFrame:
    """``documents`` with what was paid for each from day ``start`` to day ``end``, as the two ``money_parts`` exact and large."""
    exact, large = money_parts("monto_cancelado")
    paid = payments.where(F.col("nro_documento").isNotNull()).select("nro_documento", "fecha_pago", exact.alias("exact"), large.cast("decimal(38,0)").alias("large"))
    return range_sums(paid, documents, ["nro_documento"], "fecha_pago", start, end, ["exact", "large"])


def _any(large: Column) -> Column:
    """A sum of large amounts as ``money_total`` takes it: NULL where there are none."""
    return F.nullif(large, F.lit(0)).cast("double")


def customer_campaign_status(assignments: DataFrame, debts: DataFrame, calls: DataFrame, payments: DataFrame, d: dt.date) -> DataFrame:
    """How far the collection has come at ``d``, per customer and campaign.

    Calls and payments count while the campaign runs. They are never paired
    with campaigns: each campaign looks up running totals at its start and end.
    """
    pair = ["cod_luna", "archivo"]
    accounts = assignments.where(F.col("fecha_asignacion") <= lit_date(d)).select(*pair, "cod_cuenta").distinct()
    windows = campaign_windows(assignments, d)
    pairs = accounts.groupBy(*pair).agg(F.count(F.lit(1)).alias("cuentas")).join(windows, "archivo")

    owed = accounts.join(current_debts(debts, d), "cod_cuenta")
    balance = owed.groupBy(*pair).agg(money_sum("monto_exigible").alias("deuda_vigente"))

    bot = F.col("canal_origen") == "BOT"
    counts = {"gestiones_bot": bot, "gestiones_humano": ~bot, "contactos": F.col("es_contacto_efectivo"), "compromisos": F.col("es_compromiso")}
    # Added up per day before anything moves, so the dialler test line is a row per day.
    daily = calls.where(F.col("fecha_gestion") <= lit_date(d)).groupBy(F.col("cod_luna").cast("string").alias("cod_luna"), "fecha_gestion").agg(
        *[count_if(c).alias(k) for k, c in counts.items()]
    )
    called = range_sums(daily, pairs, ["cod_luna"], "fecha_gestion", "fecha_asignacion", "fin", list(counts))

    documents = owed.select(*pair, "nro_documento").distinct().join(windows, "archivo")
    paid = paid_in_ranges(payments, documents, "fecha_asignacion", "fin").groupBy(*pair).agg(money_total(F.sum("exact"), _any(F.sum("large"))).alias("monto_pagado"))

    state = (
        F.when(F.col("compromisos") > 0, "CON_COMPROMISO").when(F.col("last_day").isNotNull(), "GESTIONADO")
        .when(F.col("deuda_vigente") > 0, "CON_DEUDA").otherwise("ASIGNADO")
    )
    rows = called.join(balance, pair, "left").join(paid, pair, "left").withColumns(
        {c: F.coalesce(c, F.lit(0.0)) for c in ("deuda_vigente", "monto_pagado")}
    )
    return rows.select(
        *pair, "fecha_asignacion", "cuentas", "deuda_vigente", *counts, F.col("last_day").alias("ultima_gestion"), "monto_pagado", state.alias("estado")
    )


# A national phone number has nine digits; with the country code before it, eleven.
PHONE_DIGITS = 9
COUNTRY_CODE = "51"


def phone_number(text: Column) -> Column:
    """The nine digits of a phone number, without the country code; NULL for anything else."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    full = (F.length(digits) == PHONE_DIGITS + len(COUNTRY_CODE)) & digits.startswith(COUNTRY_CODE)
    national = F.when(full, F.substring(digits, len(COUNTRY_CODE) + 1, PHONE_DIGITS)).otherwise(digits)
    return F.when(F.length(national) == PHONE_DIGITS, national)


def dialler_list(
    assignments: DataFrame, debts: DataFrame, calls: DataFrame, payments: DataFrame, customer_payments: DataFrame, d: dt.date
) -> DataFrame:
    """Whom to call on ``d``: customers of running campaigns who owe money and have no open promise, a row per phone number.

    What a customer owes is each document's latest snapshot less what was paid
    for it since, up to the day before. ``intentos`` are the calls since the
    first of the campaigns opened. ``customer_payments`` has the customer of
    each payment, as ``payment_context`` finds it. A customer without a usable
    number has one row without it.
    """
    yesterday = d - dt.timedelta(days=1)
    windows = campaign_windows(assignments, d)
    running = windows.where(F.col("fin") == lit_date(d)).select("archivo", F.col("fecha_asignacion").alias("desde"))
    accounts = assignments.where(F.col("fecha_asignacion") <= lit_date(d)).select("cod_luna", "archivo", "cod_cuenta", "telefono").join(running, "archivo")

    owed = accounts.select("cod_luna", "cod_cuenta").distinct().join(current_debts(debts, d), "cod_cuenta")
    owed = owed.groupBy("cod_luna", "nro_documento").agg(F.max(F.struct("fecha_deuda", "monto_exigible")).alias("r"))
    owed = owed.select("cod_luna", "nro_documento", "r.*", lit_date(yesterday).alias("ayer"))
    paid = paid_in_ranges(payments, owed, "fecha_deuda", "ayer")
    left = F.coalesce("monto_exigible", F.lit(0.0)) - F.coalesce(money_total(F.col("exact"), _any(F.col("large"))), F.lit(0.0))
    balance = paid.groupBy("cod_luna").agg(money_sum(F.greatest(left, F.lit(0.0))).alias("saldo")).where(F.col("saldo") >= 0.005)
    promised = unpaid_promises(calls, customer_payments, yesterday).select("cod_luna")
    balance = balance.join(promised, "cod_luna", "left_anti")

    since = accounts.groupBy("cod_luna").agg(F.min("desde").alias("desde"))
    daily = calls.where(F.col("fecha_gestion") <= lit_date(yesterday)).groupBy(F.col("cod_luna").cast("string").alias("cod_luna"), "fecha_gestion").agg(
        F.count(F.lit(1)).alias("n")
    )
    tried = daily.join(since, "cod_luna").where(F.col("fecha_gestion") >= F.col("desde")).groupBy("cod_luna").agg(F.sum("n").alias("intentos"))
    phones = accounts.select("cod_luna", phone_number(F.col("telefono")).alias("telefono")).where(F.col("telefono").isNotNull()).distinct()
    return balance.join(phones, "cod_luna", "left").join(tried, "cod_luna", "left").select(
        "cod_luna", "telefono", "saldo", F.coalesce("intentos", F.lit(0)).cast("bigint").alias("intentos")
    )


def attempts_to_promise(assignments: DataFrame, calls: DataFrame, d: dt.date) -> DataFrame:
    """At which attempt the customers of a campaign first promise to pay, per portfolio type.

    Attempts are a customer's calls while the campaign runs, in order of time;
    calls of the same moment and channel are one. ``en_riesgo`` counts the
    customers who had an nth attempt and had not promised before, ``tasa`` the
    share who then do, and ``acumulado`` the share expected to have promised by
    the nth attempt.
    """
    made = calls.where(F.col("fecha_gestion") <= lit_date(d)).groupBy("cod_luna", "fecha_gestion", "timestamp_gestion", "canal_origen").agg(
        F.max("es_compromiso").alias("promesa")
    )
    made = positions_split(made, ["cod_luna"], [F.col("timestamp_gestion"), F.col("canal_origen")], F.col("fecha_gestion"), "n")
    # A row per customer and day meets the campaigns, however often the customer was called.
    daily = made.groupBy(F.col("cod_luna").cast("string").alias("cod_luna"), "fecha_gestion").agg(
        F.min("n").alias("desde"), F.max("n").alias("hasta"), F.min(F.when(F.col("promesa"), F.col("n"))).alias("promesa")
    )
    opened = assignments.where(F.col("fecha_asignacion") <= lit_date(d))
    pairs = opened.select("cod_luna", "archivo", "tipo_cartera").distinct().join(campaign_windows(assignments, d), "archivo")
    tries = pairs.join(daily, "cod_luna").where(F.col("fecha_gestion").between(F.col("fecha_asignacion"), F.col("fin")))
    tries = tries.groupBy("cod_luna", "archivo", "tipo_cartera").agg(
        (F.coalesce(F.min("promesa"), F.max("hasta")) - F.min("desde") + 1).alias("intento"), F.min("promesa").isNotNull().alias("promete")
    )
    ends = tries.groupBy("tipo_cartera", "intento").agg(F.count(F.lit(1)).alias("acaban"), count_if(F.col("promete")).alias("compromisos"))
    # From here on there is a row per portfolio type and attempt number.
    later = Window.partitionBy("tipo_cartera").orderBy("intento").rowsBetween(0, Window.unboundedFollowing)
    before = Window.partitionBy("tipo_cartera").orderBy("intento")
    so_far = before.rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.select("*", F.sum("acaban").over(later).alias("en_riesgo"), (F.coalesce(F.lag("intento").over(before), F.lit(0)) + 1).alias("primero"))
    # Numbers at which nobody stops have the same customers at risk as the next one.
    every = ends.withColumn("n", F.explode(F.sequence("primero", "intento")))
    every = every.withColumn("compromisos", F.when(F.col("n") == F.col("intento"), F.col("compromisos")).otherwise(F.lit(0)))
    rate = F.col("compromisos") / F.col("en_riesgo")
    missed = F.when(rate < 1, F.log1p(-rate))  # nobody is left after a rate of 1
    rows = every.select("tipo_cartera", F.col("n").cast("bigint").alias("intento"), "en_riesgo", F.col("compromisos").cast("bigint").alias("compromisos"), rate.alias("tasa"), missed.alias("_log"))
    return rows.withColumn("acumulado", F.when(F.col("tasa") == 1, 1.0).otherwise(-F.expm1(F.sum("_log").over(so_far)))).drop("_log")
