"""Payments: debt and assignment context, as-of attribution to the last prior call, score and type.

The attribution is a backward as-of join: each payment takes the customer's
latest call on a day up to the payment day, with unlimited look-back. Calls
are first reduced to one per customer and day (a partial aggregate, which
also flattens the dialler test line), then unioned with the payments and a
single running ``last(struct)`` carries the latest call forward per
customer. No pair of call x payment rows is ever materialised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.columns import count_if, lit_date, money_sum, pct, ratio
from dunning.operators.assignments import recovery_target
from dunning.operators.kpis import due_bucket

KEY = ["nro_documento", "fecha_pago"]
NO_CALL = "SIN_GESTION_PREVIA"
PAYMENT_TYPES = ["PUNTUAL", "TARDIO_PDP", "POST_GESTION", "ESPONTANEO"]
SCORE_CATEGORIES = ["ALTA", "MEDIA", "BAJA", "SIN_ATRIBUCION"]

# Days after the promised day a payment still honours the promise.
PROMISE_GRACE_DAYS = 7

ATTRIBUTED_COLUMNS = [
    "nro_documento", "fecha_pago", "monto_pagado", "cod_luna", "cod_cuenta", "cartera", "servicio", "vencimiento",
    "categoria_vencimiento", "id_archivo_asignacion", "fecha_ultima_asignacion", "fecha_gestion_atribuida",
    "canal_atribuido", "operador_atribuido", "fecha_compromiso", "monto_compromiso", "es_pago_con_pdp",
    "pdp_estaba_vigente", "pago_es_puntual", "tiene_gestion_previa", "dias_entre_gestion_y_pago",
    "efectividad_atribucion", "tipo_pago", "categoria_efectividad",
]


def select_payments(raw: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Payments dated in [start, end] with a document, one row per document and day (amounts summed)."""
    p = raw.where(F.col("nro_documento").isNotNull() & F.col("fecha_pago").isNotNull())
    if start is not None:
        p = p.where(F.col("fecha_pago") >= lit_date(start))
    if end is not None:
        p = p.where(F.col("fecha_pago") <= lit_date(end))
    return p.groupBy(*KEY).agg(money_sum("monto_cancelado").alias("monto_pagado"))


def payment_context(
    payments: DataFrame, debts: DataFrame, assignments: DataFrame, bounded: bool = False
) -> DataFrame:
    """Account and latest assignment of each payment's document; payments with none are dropped.

    Unbounded, the latest assignment (then smallest file, then account) is
    chosen per account first, so the join fans out at most by accounts per
    document. ``bounded`` restricts each payment to what a daily load of its
    payment day could see: debt rows first loaded (``creado_el``) and
    assignments first loaded (``fecha_asignacion``) by then.
    """
    payload = [
        "cod_luna", "tipo_cartera", "servicio", "fecha_vencimiento", "categoria_vencimiento", "archivo",
        "fecha_asignacion",
    ]
    rank = [(-F.unix_date("fecha_asignacion")).alias("o1"), F.col("archivo").alias("o2")]
    if not bounded:
        accounts = debts.select("nro_documento", "cod_cuenta").where(F.col("cod_cuenta").isNotNull()).distinct()
        latest = assignments.groupBy("cod_cuenta").agg(F.min(F.struct(*rank, *payload)).alias("a"))
        linked = payments.join(accounts, "nro_documento").join(latest, "cod_cuenta")
    else:
        accounts = (
            debts.where(F.col("cod_cuenta").isNotNull())
            .groupBy("nro_documento", "cod_cuenta")
            .agg(F.min(F.to_date("creado_el")).alias("_loaded"))
        )
        asg = assignments.select("cod_cuenta", F.struct(*rank, *payload).alias("a"))
        linked = (
            payments.join(accounts, "nro_documento")
            .where(F.col("_loaded") <= F.col("fecha_pago"))
            .join(asg, "cod_cuenta")
            .where(F.col("a.fecha_asignacion") <= F.col("fecha_pago"))
        )
    pick = linked.groupBy(*KEY, "monto_pagado").agg(
        F.min(F.struct(F.col("a.o1"), F.col("a.o2"), F.col("cod_cuenta").alias("o3"), F.col("a"))).alias("p")
    )
    return pick.select(
        *KEY, "monto_pagado",
        F.col("p.a.cod_luna").alias("cod_luna"),
        F.col("p.o3").alias("cod_cuenta"),
        F.col("p.a.tipo_cartera").alias("cartera"),
        F.col("p.a.servicio").alias("servicio"),
        F.col("p.a.fecha_vencimiento").alias("vencimiento"),
        F.col("p.a.categoria_vencimiento").alias("categoria_vencimiento"),
        F.col("p.a.archivo").alias("id_archivo_asignacion"),
        F.col("p.a.fecha_asignacion").alias("fecha_ultima_asignacion"),
    )


LAST_CALL_COLUMNS = [
    "cod_luna", "fecha_gestion", "timestamp_gestion", "canal_origen", "operador_final", "es_compromiso", "fecha_compromiso", "monto_compromiso",
]


def last_calls(calls: DataFrame, *by: str) -> DataFrame:
    """The last call of every group: latest time, then BOT before HUMANO, then larger promise.

    Remaining ties go to the promise, the later promised day and the smaller
    operator name, so the pick never depends on row order, copies change
    nothing, and the last of several last calls is the last of them all.
    """
    earlier = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("timestamp_gestion")
    rank = F.struct(
        earlier.alias("earlier"), "canal_origen", F.col("monto_compromiso").isNull().alias("none"), (-F.col("monto_compromiso")).alias("amount"),
        (~F.col("es_compromiso")).alias("promise"), F.col("fecha_compromiso").isNull().alias("undated"),
        (-F.unix_date("fecha_compromiso")).alias("day"), "operador_final", *[c for c in ("cod_luna", "fecha_gestion") if c not in by],
    )
    dated = calls.where(F.col("fecha_gestion").isNotNull())
    # The rank tells all of the call, so nothing is shuffled twice.
    told = {
        "timestamp_gestion": F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("r.earlier"), "es_compromiso": ~F.col("r.promise"),
        "fecha_compromiso": F.date_from_unix_date(-F.col("r.day")), "monto_compromiso": -F.col("r.amount"),
    }
    found = dated.groupBy(*by).agg(F.min(rank).alias("r"))
    return found.select(*[(F.col(c) if c in by else told[c] if c in told else F.col(f"r.{c}")).alias(c) for c in LAST_CALL_COLUMNS])


def daily_last_calls(calls: DataFrame) -> DataFrame:
    """Each customer's last call of each day, as the struct ``_call``."""
    call = F.struct(
        F.col("fecha_gestion").alias("fecha"), F.col("canal_origen").alias("canal"), F.col("operador_final").alias("operador"),
        "fecha_compromiso", "monto_compromiso", "es_compromiso",
    )
    return last_calls(calls, "cod_luna", "fecha_gestion").select("cod_luna", F.col("fecha_gestion").alias("_day"), call.alias("_call"))


def attribute_to_calls(payments: DataFrame, calls: DataFrame) -> DataFrame:
    """Backward as-of join: each payment's customer's latest call on a day up to the payment day."""
    last = daily_last_calls(calls)
    pay = payments.withColumn("_cl", F.col("cod_luna").cast("bigint"))
    pay_rows = pay.select(
        F.col("_cl").alias("cod_luna"), F.col("fecha_pago").alias("_day"), F.lit(1).alias("_is_pay"),
        F.lit(None).cast(last.schema["_call"].dataType).alias("_call"),
        F.struct(*[F.col(c) for c in pay.columns if c != "_cl"]).alias("_pay"),
    )
    call_rows = last.select(
        "cod_luna", "_day", F.lit(0).alias("_is_pay"), "_call",
        F.lit(None).cast(pay_rows.schema["_pay"].dataType).alias("_pay"),
    )
    w = Window.partitionBy("cod_luna").orderBy("_day", "_is_pay").rowsBetween(Window.unboundedPreceding, 0)
    both = call_rows.unionByName(pay_rows).withColumn("_prev", F.last("_call", ignorenulls=True).over(w))
    out = both.where(F.col("_is_pay") == 1)
    return out.select("_pay.*", F.col("_prev").alias("_call"))


def score_payments(df: DataFrame) -> DataFrame:
    """Promise flags, attribution score, score category and payment type."""
    call = F.col("_call")
    has_call = call.isNotNull()
    pay = F.col("fecha_pago")
    fc = F.col("_call.fecha_compromiso")
    promise = F.coalesce(F.col("_call.es_compromiso"), F.lit(False))
    lag = F.datediff(pay, F.col("_call.fecha")).cast("bigint")
    d = df.select(
        *[c for c in df.columns if c != "_call"],
        F.col("_call.fecha").alias("fecha_gestion_atribuida"),
        F.coalesce(F.col("_call.canal"), F.lit(NO_CALL)).alias("canal_atribuido"),
        F.coalesce(F.col("_call.operador"), F.lit(NO_CALL)).alias("operador_atribuido"),
        fc.alias("fecha_compromiso"),
        F.col("_call.monto_compromiso").alias("monto_compromiso"),
        promise.alias("es_pago_con_pdp"),
        F.coalesce(promise & pay.between(fc, F.date_add(fc, PROMISE_GRACE_DAYS)), F.lit(False)).alias("pdp_estaba_vigente"),
        F.coalesce(promise & (pay == fc), F.lit(False)).alias("pago_es_puntual"),
        has_call.alias("tiene_gestion_previa"),
        lag.alias("dias_entre_gestion_y_pago"),
    )
    p, on_day = F.col("es_pago_con_pdp"), F.col("fecha_pago") == F.col("fecha_compromiso")
    fcc = F.col("fecha_compromiso")
    lagc = F.col("dias_entre_gestion_y_pago")
    score = (
        F.when(p & on_day, 1.0)
        .when(p & (F.col("fecha_pago") <= F.date_add(fcc, 3)), 0.8)
        .when(p & (F.col("fecha_pago") <= F.date_add(fcc, PROMISE_GRACE_DAYS)), 0.6)
        .when(lagc <= 7, 0.4)
        .when(F.col("tiene_gestion_previa"), 0.2)
        .otherwise(0.0)
    )
    d = d.withColumn("efectividad_atribucion", score)
    s = F.col("efectividad_atribucion")
    d = d.withColumn(
        "categoria_efectividad",
        F.when(s >= 0.8, "ALTA").when(s >= 0.4, "MEDIA").when(s > 0, "BAJA").otherwise("SIN_ATRIBUCION"),
    )
    return d.withColumn(
        "tipo_pago",
        F.when(p & on_day, "PUNTUAL")
        .when(p & (F.col("fecha_pago") <= F.date_add(fcc, PROMISE_GRACE_DAYS)), "TARDIO_PDP")
        .when(F.col("tiene_gestion_previa"), "POST_GESTION")
        .otherwise("ESPONTANEO"),
    )


def attribute_payments(
    raw: DataFrame,
    debts: DataFrame,
    assignments: DataFrame,
    calls: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    bounded: bool = False,
) -> DataFrame:
    """Payments of [start, end] with context, attributed call, promise flags, score, category and type.

    ``bounded`` gives each payment only the debts and assignments loaded by
    its payment day, as a daily load sees them (see ``payment_context``).
    """
    pay = payment_context(select_payments(raw, start, end), debts, assignments, bounded)
    return score_payments(attribute_to_calls(pay, calls)).select(*ATTRIBUTED_COLUMNS)


def unloaded_payments(raw: DataFrame, debts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Raw payments that a load leaves out, per day and first cause: no document, no date, no debt, no assignment."""
    assigned = assignments.select("cod_cuenta").distinct().withColumn("_assigned", F.lit(True))
    accounts = debts.where(F.col("nro_documento").isNotNull()).select("nro_documento", "cod_cuenta").distinct()
    known = accounts.join(assigned, "cod_cuenta", "left").groupBy("nro_documento").agg(
        F.max(F.coalesce("_assigned", F.lit(False))).alias("_assigned")
    )
    # Summed per document and day first, so that a very common document or a missing one is a few rows in the join.
    paid = raw.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), money_sum("monto_cancelado").alias("m"))
    cause = (
        F.when(F.col("nro_documento").isNull(), "SIN_DOCUMENTO")
        .when(F.col("fecha_pago").isNull(), "SIN_FECHA")
        .when(F.col("_assigned").isNull(), "SIN_DEUDA")
        .when(~F.col("_assigned"), "SIN_ASIGNACION")
    )
    out = paid.join(known, "nro_documento", "left").withColumn("causa", cause).where(F.col("causa").isNotNull())
    return out.groupBy("fecha_pago", "causa").agg(
        F.sum("n").cast("bigint").alias("pagos"), F.count_distinct("nro_documento").cast("bigint").alias("documentos"),
        F.coalesce(money_sum("m"), F.lit(0.0)).alias("monto"),
    )


def unpaid_promises(calls: DataFrame, payments: DataFrame, d: dt.date) -> DataFrame:
    """The promises open on ``d`` as ``open_promises`` has them: one row per customer and promised day, with the latest call ``c``."""
    day = lit_date(d)
    grace_end = F.date_add("fecha_compromiso", PROMISE_GRACE_DAYS)
    made = calls.where(F.col("es_compromiso") & (F.col("fecha_gestion") <= day) & (grace_end >= day))
    made = made.groupBy(F.col("cod_luna").cast("string").alias("cod_luna"), "fecha_compromiso").agg(
        F.max(F.struct("timestamp_gestion", "monto_compromiso", "fecha_gestion")).alias("c")
    )
    paid = payments.where((F.col("monto_pagado") > 0) & (F.col("fecha_pago") <= day)).groupBy("cod_luna").agg(F.max("fecha_pago").alias("_paid"))
    return made.join(paid, "cod_luna", "left").where(F.col("_paid").isNull() | (F.col("_paid") < F.col("c.fecha_gestion")))


def open_promises(calls: DataFrame, payments: DataFrame, assignments: DataFrame, d: dt.date) -> DataFrame:
    """Promises still open on ``d``, per portfolio, due bucket and days left in the grace period.

    A customer's calls that promise the same day are one promise, as the
    latest call has it. It is open until its grace period ends or the customer
    pays anything on or after the day of the call. ``payments`` has the
    customer of each payment, as ``payment_context`` finds it.
    """
    day = lit_date(d)
    grace_end = F.date_add("fecha_compromiso", PROMISE_GRACE_DAYS)
    still = unpaid_promises(calls, payments, d)
    newest = F.struct((-F.unix_date("fecha_asignacion")).alias("o"), "archivo", "cod_cuenta", "tipo_cartera", "fecha_vencimiento")
    own = assignments.where(F.col("fecha_asignacion") <= day).groupBy("cod_luna").agg(F.min(newest).alias("a"))
    days = F.datediff("a.fecha_vencimiento", "c.fecha_gestion")
    bucket = F.when(days <= 0, "VENCIDO").otherwise(F.coalesce(due_bucket(days)[0], F.lit("MAS_25D")))
    return still.join(own, "cod_luna", "left").groupBy(
        F.coalesce("a.tipo_cartera", F.lit("OTRAS")).alias("cartera"), bucket.alias("vencimiento"),
        F.datediff(grace_end, day).cast("bigint").alias("dias_gracia"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("compromisos"),
        money_sum(F.coalesce("c.monto_compromiso", F.lit(0.0))).alias("monto_comprometido"),
    )


def recovery_cohorts(debts: DataFrame, raw: DataFrame, d: dt.date) -> DataFrame:
    """Measurable debt recovered week by week after each campaign opening, against its segments' target.

    A cohort is an opening day and portfolio type; a document counts once in
    it, with its largest measurable amount. A payment goes to the latest
    cohort opened by its day that holds the document. Every week up to ``d``
    has a row, also without payments.
    """
    cohort = ["fecha_asignacion", "tipo_cartera"]
    amount = F.col("monto_medible")
    largest = F.min(F.struct(amount.isNull().alias("none"), (-amount).alias("less"), "segmento_gestion", "monto_medible"))
    held = debts.where(F.col("es_medible") & F.col("nro_documento").isNotNull()).groupBy(*cohort, "nro_documento").agg(largest.alias("r"))
    owed = F.coalesce("r.monto_medible", F.lit(0.0))
    base = held.groupBy(*cohort).agg(
        money_sum(owed).alias("monto_medible"), money_sum(owed * recovery_target(F.col("r.segmento_gestion"))).alias("monto_objetivo")
    )
    paid = select_payments(raw, None, d).join(held.select(*cohort, "nro_documento"), "nro_documento").where(F.col("fecha_asignacion") <= F.col("fecha_pago"))
    newest = F.min(F.struct((-F.unix_date("fecha_asignacion")).alias("o"), "tipo_cartera", "fecha_asignacion")).alias("p")
    paid = paid.groupBy(*KEY, "monto_pagado").agg(newest)

    def week(day: Column, opened: str) -> Column:
        return F.floor(F.datediff(day, opened) / 7).cast("bigint")

    weekly = paid.groupBy("p.fecha_asignacion", "p.tipo_cartera", week(F.col("fecha_pago"), "p.fecha_asignacion").alias("semana")).agg(
        money_sum("monto_pagado").alias("monto_recuperado")
    )
    weeks = base.withColumn("semana", F.explode(F.sequence(F.lit(0).cast("bigint"), week(lit_date(d), "fecha_asignacion"))))
    rows = weeks.join(weekly, [*cohort, "semana"], "left").withColumn("monto_recuperado", F.coalesce("monto_recuperado", F.lit(0.0)))
    # A cohort has one row per week here, however many payments it has.
    so_far = Window.partitionBy(*cohort).orderBy("semana").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("monto_acumulado", F.sum("monto_recuperado").over(so_far))
    share = F.col("monto_acumulado") * 100
    return rows.select(
        *cohort, "semana", "monto_medible", "monto_objetivo", "monto_recuperado", "monto_acumulado",
        F.try_divide(share, F.col("monto_medible")).alias("pct_recupero"), F.try_divide(share, F.col("monto_objetivo")).alias("pct_objetivo"),
    )


def settled_promises(calls: DataFrame, payments: DataFrame, d: dt.date) -> DataFrame:
    """Every promise made by ``d``: who took it, what was promised and paid, and whether it was kept.

    A customer's calls that promise the same day are one promise, as the
    latest call has it; so are those that name no day. A payment counts for the
    promise with the earliest day among those in force when it was made.
    ``payments`` has the customer of each payment, as ``payment_context``
    finds it. ``estado`` is SIN_FECHA, CUMPLIDO, CUMPLIDO_TARDE, ABIERTO,
    PARCIAL or INCUMPLIDO.
    """
    day, due = lit_date(d), F.col("fecha_compromiso")
    earlier = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("timestamp_gestion")).alias("earlier")
    amount = F.col("monto_compromiso")
    latest = F.min(F.struct(
        earlier, amount.isNull().alias("none"), (-amount).alias("less"), "canal_origen", F.col("operador_final").isNull().alias("nobody"), "operador_final",
        "fecha_gestion", "monto_compromiso",
    ))
    made = calls.where(F.col("es_compromiso") & (F.col("fecha_gestion") <= day)).groupBy("cod_luna", "fecha_compromiso").agg(latest.alias("c"))
    made = made.select("cod_luna", "fecha_compromiso", "c.fecha_gestion", "c.canal_origen", "c.operador_final", "c.monto_compromiso")

    # Both sides have at most a row per customer and day, however many calls and payments there are.
    daily = payments.where((F.col("monto_pagado") > 0) & (F.col("fecha_pago") <= day)).groupBy(F.col("cod_luna").alias("_cl"), "fecha_pago").agg(
        money_sum("monto_pagado").alias("m")
    )
    dated = made.where(due.isNotNull()).select("cod_luna", F.col("cod_luna").cast("string").alias("_cl"), "fecha_compromiso", "fecha_gestion")
    counted = daily.join(dated, "_cl").where(F.col("fecha_pago").between(F.col("fecha_gestion"), F.date_add(due, PROMISE_GRACE_DAYS)))
    counted = counted.groupBy("cod_luna", "fecha_pago", "m").agg(F.min("fecha_compromiso").alias("fecha_compromiso"))
    paid = counted.groupBy("cod_luna", "fecha_compromiso").agg(
        money_sum("m").alias("monto_pagado"), money_sum(F.when(F.col("fecha_pago") <= due, F.col("m"))).alias("en_plazo")
    )

    def met(total: str) -> Column:
        return F.col(total).isNotNull() & (amount.isNull() | (F.round(total, 2) >= F.round(amount, 2)))

    state = (
        F.when(due.isNull(), "SIN_FECHA").when(met("en_plazo"), "CUMPLIDO").when(met("monto_pagado"), "CUMPLIDO_TARDE")
        .when(F.date_add(due, PROMISE_GRACE_DAYS) >= day, "ABIERTO").when(F.col("monto_pagado").isNotNull(), "PARCIAL").otherwise("INCUMPLIDO")
    )
    return made.join(paid, ["cod_luna", "fecha_compromiso"], "left").select(
        "cod_luna", "fecha_compromiso", "fecha_gestion", "canal_origen", "operador_final", "monto_compromiso",
        F.coalesce("monto_pagado", F.lit(0.0)).alias("monto_pagado"), state.alias("estado"),
    )


def customer_promises(calls: DataFrame, payments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every promise once, with its amount, whether it was kept and on the day, and the customer's latest campaign.

    A customer's calls that promise the same day are one promise, as the
    latest call has it; so are those that name no day. It is kept by a
    payment that attribution finds in force. Customers without an assignment
    come under ``SIN_CARTERA``.
    """
    customer = F.col("cod_luna").cast("string").alias("cod_luna")
    made = calls.where(F.col("es_compromiso")).groupBy(customer, "fecha_compromiso").agg(
        F.max(F.struct("timestamp_gestion", "monto_compromiso")).alias("c")
    )
    kept = payments.where(F.col("pdp_estaba_vigente")).groupBy(customer, "fecha_compromiso").agg(F.max("pago_es_puntual").alias("puntual"))
    newest = F.struct((-F.unix_date("fecha_asignacion")).alias("o"), "archivo", "tipo_cartera")
    own = assignments.groupBy(customer).agg(F.min(newest).alias("a"))
    return made.join(kept, ["cod_luna", "fecha_compromiso"], "left").join(own, "cod_luna", "left").select(
        "fecha_compromiso", "c.monto_compromiso", F.col("puntual").isNotNull().alias("cumplido"), F.coalesce("puntual", F.lit(False)).alias("puntual"),
        F.coalesce("a.archivo", F.lit("SIN_CARTERA")).alias("archivo_cartera"), F.coalesce("a.tipo_cartera", F.lit("SIN_CARTERA")).alias("tipo_cartera"),
    )


def recovery_ratios(payments: DataFrame, debts: DataFrame, calls: DataFrame, assignments: DataFrame) -> DataFrame:
    """Shares of debt recovered, of promises kept and of those kept on the day, per portfolio type.

    Each side is aggregated per portfolio before the join, so only a few rows meet.
    """
    paid = payments.groupBy(F.col("cartera")).agg(money_sum("monto_pagado").alias("monto_pagado"), F.count(F.lit(1)).alias("pagos"))
    owed = debts.where(F.col("es_gestionable")).groupBy(F.col("tipo_cartera").alias("cartera")).agg(money_sum("monto_gestionable").alias("monto_gestionable"))
    promises = customer_promises(calls, payments, assignments).groupBy(F.col("tipo_cartera").alias("cartera")).agg(
        F.count(F.lit(1)).alias("compromisos"), count_if(F.col("cumplido")).alias("cumplidos"), count_if(F.col("puntual")).alias("puntuales")
    )
    out = paid.join(owed, "cartera", "full_outer").join(promises, "cartera", "full_outer").fillna(0)
    return out.select(
        "cartera", F.round("monto_pagado", 2).alias("monto_pagado"), F.round("monto_gestionable", 2).alias("monto_gestionable"), "pagos", "compromisos",
        pct("monto_pagado", "monto_gestionable").alias("pct_recuperacion"), pct("cumplidos", "compromisos").alias("pct_cumplimiento_pdp"),
        pct("puntuales", "compromisos").alias("pct_puntualidad"),
    ).orderBy("cartera")


def recovery_forecast(payments: DataFrame, calls: DataFrame, assignments: DataFrame, as_of: dt.date) -> DataFrame:
    """Paid so far per campaign plus its open promises weighted by how many promises of its portfolio type were kept.

    A promise is settled when its grace period ends; until then it is open,
    unless it is kept. One without a promised day can be neither: it is counted
    in ``promesas_sin_fecha`` and left out of the forecast.
    """
    promises = customer_promises(calls, payments, assignments)
    settled = F.date_add("fecha_compromiso", PROMISE_GRACE_DAYS) <= lit_date(as_of)
    rates = promises.where(settled).groupBy("tipo_cartera").agg(ratio(count_if(F.col("cumplido")), F.count(F.lit(1))).alias("tasa_cumplimiento"))
    still = ~settled & ~F.col("cumplido")
    open_ = promises.groupBy("archivo_cartera", "tipo_cartera").agg(
        count_if(still).alias("promesas_abiertas"), count_if(F.col("fecha_compromiso").isNull()).alias("promesas_sin_fecha"),
        money_sum(F.when(still, F.col("monto_compromiso"))).alias("monto_promesas_abiertas"),
    )
    paid = payments.groupBy(F.col("id_archivo_asignacion").alias("archivo_cartera"), F.col("cartera").alias("tipo_cartera")).agg(
        money_sum("monto_pagado").alias("monto_recuperado")
    )
    amounts = ["monto_recuperado", "monto_promesas_abiertas"]
    out = paid.join(open_, ["archivo_cartera", "tipo_cartera"], "full_outer").fillna(0).join(rates, "tipo_cartera", "left")
    forecast = F.col(amounts[0]) + F.col(amounts[1]) * F.coalesce("tasa_cumplimiento", F.lit(0.0))
    return out.select(
        "archivo_cartera", "tipo_cartera", F.round(amounts[0], 2).alias(amounts[0]), "promesas_abiertas", "promesas_sin_fecha",
        F.round(amounts[1], 2).alias(amounts[1]), F.round("tasa_cumplimiento", 4).alias("tasa_cumplimiento"), F.round(forecast, 2).alias("monto_pronosticado"),
    ).orderBy("archivo_cartera")
