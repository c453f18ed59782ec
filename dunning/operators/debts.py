"""Debt snapshots: date from the file name, match campaign and assignment, flag measurable amounts.

The batch of process date ``p`` is the raw rows created on ``p``. Like the
assignments, the batches of a whole range are built in one pass with
``fecha_proceso`` as a column; a batch only sees assignments loaded up to
its own process date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.columns import day_range, lit_date, minute_of, money_parts, money_total
from dunning.functions.joins import null_safe_join
from dunning.functions.windows import positions_split

KEY = ["cod_cuenta", "nro_documento", "archivo", "fecha_deuda"]

# A snapshot file name carries its day and month: TRAN_DEUDA_<ddMM>.
SNAPSHOT_FILE = r"TRAN_DEUDA_([0-9]{4})"

ACTIVATION_TYPES = ["APERTURA", "SUBSIGUIENTE", "REACTIVACION"]

STAGED_COLUMNS = [
    "cod_cuenta", "nro_documento", "archivo", "fecha_deuda", "monto_exigible", "estado_deuda",
    "fecha_deuda_construida", "fecha_asignacion", "fecha_cierre", "fecha_trandeuda", "dias_gestion",
    "es_dia_apertura", "es_gestionable", "es_medible", "tipo_activacion", "cod_luna", "tiene_asignacion",
    "segmento_gestion", "tipo_cartera", "monto_gestionable", "monto_medible", "secuencia_activacion", "creado_el",
    "fecha_proceso",
]


def debt_date(archivo, creado_el):
    """The snapshot day: ddMM from the file name in the year of loading, else the loading day.

    An impossible day-month (``TRAN_DEUDA_3102``) gives NULL and the row is dropped.
    """
    digits = F.regexp_extract(archivo, SNAPSHOT_FILE, 1)
    built = F.try_to_date(
        F.concat_ws("-", F.year(creado_el).cast("string"), F.substring(digits, 3, 2), F.substring(digits, 1, 2)),
        "yyyy-MM-dd",
    )
    return F.when(archivo.rlike(SNAPSHOT_FILE), built).otherwise(F.to_date(creado_el))


def dated_rows(raw: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Raw rows created in [start, end] with a file name, dated; copies stay."""
    d = raw.where(F.col("archivo").isNotNull() & day_range("creado_el", start, end)).where(
        F.col("creado_el").isNotNull()
    )
    d = d.withColumn("fecha_proceso", F.to_date("creado_el")).withColumn(
        "fecha_deuda", debt_date(F.col("archivo"), F.col("creado_el"))
    ).where(F.col("fecha_deuda").isNotNull())
    return d.select("fecha_proceso", *KEY, "creado_el", "monto_exigible")


def dated_debts(raw: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The ``dated_rows`` of [start, end], one row per key and process date."""
    # The latest load of a key wins; ties go to the larger amount so the pick is deterministic.
    latest = dated_rows(raw, start, end).groupBy("fecha_proceso", *KEY).agg(F.max(F.struct("creado_el", "monto_exigible")).alias("r"))
    return latest.select("fecha_proceso", *KEY, "r.creado_el", "r.monto_exigible")


def opening_days(cal: DataFrame) -> DataFrame:
    """Distinct campaign opening days, for the opening-day flag of a batch."""
    return cal.select(F.col("FECHA_ASIGNACION").alias("fecha_proceso")).distinct().withColumn(
        "es_dia_apertura", F.lit(True)
    )


def debt_batches(
    raw: DataFrame,
    cal: DataFrame,
    assignments: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    all_openings: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """The debt batches of every process date in [start, end].

    ``assignments`` is the staged assignment table (first-load values); a
    batch only matches assignments whose campaign opened by its process date,
    unless ``all_openings`` is set.
    Each debt considers the campaigns whose snapshot day is its debt date,
    each with an assignment of the same account on that campaign's opening
    day, and keeps one: assigned first, then latest opening, campaign name,
    customer. Without ``numbered``, ``secuencia_activacion`` is missing, which
    saves what the numbering shuffles.
    """
    debts = dated_debts(raw, start, end)
    cands = (
        cal.select(
            F.col("ARCHIVO").alias("c_archivo"),
            F.col("FECHA_ASIGNACION").alias("c_open"),
            F.col("FECHA_TRANDEUDA").alias("fecha_deuda"),
            F.col("FECHA_CIERRE").alias("c_cierre"),
        )
    )
    # One assignment per account and opening day: the smallest customer, then file.
    asg = assignments.groupBy("cod_cuenta", "fecha_asignacion").agg(
        F.min(F.struct("cod_luna", "archivo", "segmento_gestion", "tipo_cartera")).alias("a")
    )
    with_cands = debts.join(cands, "fecha_deuda", "left")
    matched = with_cands.join(
        asg,
        (with_cands["cod_cuenta"] == asg["cod_cuenta"])
        & (with_cands["c_open"] == asg["fecha_asignacion"])
        & (F.lit(all_openings) | (asg["fecha_asignacion"] <= with_cands["fecha_proceso"])),
        "left",
    ).drop(asg["cod_cuenta"])
    has = F.col("a").isNotNull()
    order = F.struct(
        F.when(has, 0).otherwise(1).alias("o1"),
        (-F.unix_date("c_open")).alias("o2"),
        F.col("c_archivo").alias("o3"),
        F.col("a.cod_luna").alias("o4"),
        F.col("a.archivo").alias("o5"),
        F.col("c_open"), F.col("c_cierre"), F.col("c_archivo"),
        F.col("fecha_asignacion"), F.col("a"),
    )
    picked = matched.groupBy("fecha_proceso", *KEY, "creado_el", "monto_exigible").agg(F.min(order).alias("p"))
    found = F.col("p.a").isNotNull()
    amount = F.col("monto_exigible")
    out = picked.select(
        "fecha_proceso", *KEY, "monto_exigible", "creado_el",
        F.lit("ACTIVA").alias("estado_deuda"),
        F.col("fecha_deuda").alias("fecha_deuda_construida"),
        F.col("p.fecha_asignacion").alias("fecha_asignacion"),
        F.col("p.c_cierre").alias("fecha_cierre"),
        F.when(F.col("p.c_archivo").isNotNull(), F.col("fecha_deuda")).alias("fecha_trandeuda"),
        F.lit(None).cast("bigint").alias("dias_gestion"),
        F.col("p.a.cod_luna").alias("cod_luna"),
        F.col("p.a.segmento_gestion").alias("segmento_gestion"),
        F.col("p.a.tipo_cartera").alias("tipo_cartera"),
        found.alias("tiene_asignacion"),
        found.alias("es_gestionable"),
        found.alias("es_medible"),
        F.when(found, amount).otherwise(F.lit(0.0)).alias("monto_gestionable"),
        F.when(found, amount).otherwise(F.lit(0.0)).alias("monto_medible"),
    )
    out = out.join(opening_days(cal), "fecha_proceso", "left").withColumn(
        "es_dia_apertura", F.coalesce(F.col("es_dia_apertura"), F.lit(False))
    )
    out = out.withColumn("tipo_activacion", F.when(F.col("es_dia_apertura"), "APERTURA").otherwise("SUBSIGUIENTE"))
    if not numbered:
        return out.select(*[c for c in STAGED_COLUMNS if c != "secuencia_activacion"])
    # Rows without an account form one group; numbering per snapshot day and minute of
    # loading (plus earlier splits' counts) keeps that group from landing in one task.
    order = [F.col(c).asc_nulls_first() for c in ("fecha_deuda", "creado_el", "nro_documento", "archivo")]
    split = F.struct(F.col("fecha_deuda"), minute_of("creado_el"))
    out = positions_split(out, ["fecha_proceso", "cod_cuenta"], order, split, "secuencia_activacion")
    return out.select(*STAGED_COLUMNS)


def staged_debts(batches: DataFrame, until: dt.date | None = None) -> DataFrame:
    """The debt table after loading every batch up to ``until``.

    A key keeps the flags of its first load; later loads refresh the amounts.
    """
    b = batches if until is None else batches.where(F.col("fecha_proceso") <= lit_date(until))
    keep = [c for c in b.columns if c not in KEY]
    latest_amounts = ["monto_exigible", "monto_gestionable", "monto_medible", "estado_deuda", "fecha_proceso"]
    first_vals = [c for c in keep if c not in latest_amounts]
    g = b.groupBy(*KEY).agg(
        F.min_by(F.struct(*first_vals), F.col("fecha_proceso")).alias("f"),
        F.max_by(F.struct(*latest_amounts), F.col("fecha_proceso")).alias("l"),
    )
    return g.select(*KEY, *[F.col(f"f.{c}").alias(c) for c in first_vals], *[F.col(f"l.{c}").alias(c) for c in latest_amounts])


def campaign_measurability(batch: DataFrame, assignments: DataFrame) -> DataFrame:
    """The campaign-wide manageability rule for a debt batch.

    Manageable: some loaded assignment of the account belongs to a campaign
    running on the debt date (opened by then, not closed before). Measurable:
    manageable and matched to its campaign snapshot (``tiene_asignacion``).
    """
    running = assignments.select(
        F.col("cod_cuenta").alias("a_cuenta"), F.col("fecha_asignacion").alias("a_open"),
        F.col("fecha_cierre").alias("a_close"),
    )
    keys = ["fecha_proceso", *KEY]
    cond = (
        (F.col("cod_cuenta") == F.col("a_cuenta"))
        & (F.col("a_open") <= F.col("fecha_deuda"))
        & (F.col("a_open") <= F.col("fecha_proceso"))
        & (F.col("a_close").isNull() | (F.col("fecha_deuda") <= F.col("a_close")))
    )
    hits = batch.select(*keys).join(running, cond, "left_semi").withColumn("_g", F.lit(True))
    out = null_safe_join(batch, hits, keys, "left")
    g = F.coalesce(F.col("_g"), F.lit(False))
    m = g & F.coalesce(F.col("tiene_asignacion"), F.lit(False))
    amount = F.col("monto_exigible")
    return out.select(
        *[c for c in batch.columns if c not in ("es_gestionable", "es_medible", "monto_gestionable", "monto_medible")],
        g.alias("es_gestionable"), m.alias("es_medible"),
        F.when(g, amount).otherwise(F.lit(0.0)).alias("monto_gestionable"),
        F.when(m, amount).otherwise(F.lit(0.0)).alias("monto_medible"),
    )


def detect_debt_files(raw: DataFrame, d: dt.date) -> DataFrame:
    """Distinct snapshot files created on ``d`` whose name carries ``d`` as ddMM, for the run log."""
    tag = f"TRAN_DEUDA_{d.strftime('%d%m')}"
    day = raw.where(day_range("creado_el", d, d) & F.col("archivo").contains(tag))
    agg = day.agg(F.array_sort(F.collect_set("archivo")).alias("files"))
    empty = F.lit(f"No se encontraron archivos TRAN_DEUDA para {d.strftime('%d/%m')}")
    return agg.select(
        lit_date(d).alias("fecha_proceso"),
        F.when(F.size("files") > 0, F.array_join("files", ", ")).otherwise(empty).alias("archivos_detectados"),
        F.size("files").cast("bigint").alias("n_archivos"),
    )


def debt_movements(debts: DataFrame, payments: DataFrame) -> DataFrame:
    """Every snapshot of a debt document, what was paid until the next one, and the change that payments do not explain.

    Of several snapshots of a document and day the latest loaded counts, then
    the larger amount, then the smaller account. ``debts`` are dated as
    ``dated_debts`` does it. Payments before a document's first snapshot
    belong to none.
    """
    amount = F.col("monto_exigible")
    latest = F.min(F.struct(
        (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("creado_el")).alias("earlier"), amount.isNull().alias("none"), (-amount).alias("less"),
        F.col("cod_cuenta").isNull().alias("nobody"), "cod_cuenta", "monto_exigible",
    ))
    shots = debts.where(F.col("nro_documento").isNotNull()).groupBy("nro_documento", "fecha_deuda").agg(latest.alias("s"))
    exact, large = money_parts("monto_cancelado")
    paid = payments.where(F.col("nro_documento").isNotNull() & F.col("fecha_pago").isNotNull()).groupBy("nro_documento", F.col("fecha_pago").alias("_day")).agg(
        F.sum(exact).alias("exact"), F.sum(large).alias("large")
    )
    # A document has at most two rows per day here; a payment stands after the snapshot of its day.
    both = shots.select("nro_documento", F.col("fecha_deuda").alias("_day"), "fecha_deuda", "s").unionByName(paid, allowMissingColumns=True)
    so_far = Window.partitionBy("nro_documento").orderBy("_day", F.col("fecha_deuda").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("fecha_deuda", F.last("fecha_deuda", ignorenulls=True).over(so_far)).where(F.col("fecha_deuda").isNotNull())
    rows = both.groupBy("nro_documento", "fecha_deuda").agg(F.max("s").alias("s"), money_total(F.sum("exact"), F.sum("large")).alias("p"))
    following = F.lead(F.struct("fecha_deuda", "s.monto_exigible")).over(Window.partitionBy("nro_documento").orderBy("fecha_deuda"))
    rows = rows.select("nro_documento", "fecha_deuda", "s.cod_cuenta", "s.monto_exigible", F.coalesce("p", F.lit(0.0)).alias("monto_pagado"), following.alias("n"))
    return rows.select(
        "nro_documento", "fecha_deuda", "cod_cuenta", "monto_exigible", "monto_pagado", F.col("n.fecha_deuda").alias("fecha_siguiente"),
        F.col("n.monto_exigible").alias("monto_siguiente"), (F.col("n.monto_exigible") - (amount - F.col("monto_pagado"))).alias("ajuste"),
    )
