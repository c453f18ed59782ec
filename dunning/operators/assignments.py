"""Account-to-campaign assignments: select by calendar, normalise, age, type, target and number.

A daily load of process date ``d`` takes the raw rows of the campaign files
opening on ``d``. Because a file belongs to its campaign's opening day, the
batches of many process dates are one join with ``fecha_proceso`` as a
column, which is how backfills and history-wide reports run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.functions.columns import join_sorted, lit_date, minute_of
from dunning.functions.windows import positions_split

KEY = ["cod_luna", "cod_cuenta", "archivo"]

# Recovery target per management segment; other segments get the default.
RECOVERY_TARGETS = {"AL VCTO": 0.15, "ENTRE 4 Y 15D": 0.25}
DEFAULT_RECOVERY_TARGET = 0.20

MISSING_DUE_DATE = dt.date(1900, 1, 1)

DUE_CATEGORIES = [
    "SIN_VENCIMIENTO", "VENCIDO", "POR_VENCER_30D", "POR_VENCER_60D", "POR_VENCER_90D", "VIGENTE_MAS_90D",
]

STAGED_COLUMNS = [
    "cod_luna", "cod_cuenta", "archivo", "cliente", "telefono", "servicio", "segmento_gestion", "zona_geografica",
    "fecha_vencimiento", "fecha_asignacion", "fecha_cierre", "fecha_trandeuda", "dias_gestion",
    "categoria_vencimiento", "tipo_cartera", "objetivo_recupero", "tipo_fraccionamiento", "flag_cliente_unico",
    "saldo_dia", "estado_cartera", "fecha_proceso",
]


def portfolio_type(archivo: Column) -> Column:
    """Assignment portfolio type, first match on the upper-cased file name."""
    u = F.upper(archivo)
    return (
        F.when(u.contains("TEMPRANA"), "TEMPRANA")
        .when(u.contains("CF_ANN"), "CUOTA_FRACCIONAMIENTO")
        .when(u.contains("AN"), "ALTAS_NUEVAS")
        .otherwise("OTRAS")
    )


def due_category(due: Column, as_of: Column) -> Column:
    """Ageing of a due date against ``as_of``."""
    return (
        F.when(due.isNull(), "SIN_VENCIMIENTO")
        .when(due <= as_of, "VENCIDO")
        .when(due <= F.date_add(as_of, 30), "POR_VENCER_30D")
        .when(due <= F.date_add(as_of, 60), "POR_VENCER_60D")
        .when(due <= F.date_add(as_of, 90), "POR_VENCER_90D")
        .otherwise("VIGENTE_MAS_90D")
    )


def recovery_target(segment: Column) -> Column:
    out = F.lit(DEFAULT_RECOVERY_TARGET)
    for seg, target in reversed(list(RECOVERY_TARGETS.items())):
        out = F.when(segment == F.lit(seg), F.lit(target)).otherwise(out)
    return out


def campaign_files(cal: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Calendar campaigns opening in [start, end], keyed by their assignment file name."""
    c = cal
    if start is not None:
        c = c.where(F.col("FECHA_ASIGNACION") >= lit_date(start))
    if end is not None:
        c = c.where(F.col("FECHA_ASIGNACION") <= lit_date(end))
    return c.select(
        F.concat(F.col("ARCHIVO"), F.lit(".txt")).alias("archivo_raw"),
        F.col("ARCHIVO").alias("campana"),
        F.col("FECHA_ASIGNACION").alias("fecha_proceso"),
        F.col("FECHA_CIERRE").alias("cal_cierre"),
        F.col("FECHA_TRANDEUDA").alias("cal_trandeuda"),
    )


def assignment_batches(
    raw: DataFrame,
    cal: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.date | None = None,
    numbered: bool = True,
) -> DataFrame:
    """The assignment batches of every process date in [start, end], tagged ``fecha_proceso``.

    A batch holds the raw rows whose file is ``ARCHIVO + '.txt'`` of a campaign
    opening that day; rows without customer or account are dropped and each
    (customer, account, file) keeps its latest ``creado_el`` (ties broken by
    the remaining columns, so exact copies collapse). ``as_of`` ages the due
    dates; by default each batch is aged at its own process date. Without
    ``numbered`` the accounts are not numbered and ``flag_cliente_unico`` is
    missing, which saves what the numbering shuffles.
    """
    # Latest creation wins; a struct max is a partial aggregate, so a hot key never lands whole in one task.
    latest = _campaign_rows(raw, cal, start, end).groupBy("fecha_proceso", "cod_luna", "cuenta", "campana").agg(
        F.max(F.struct(*_PAYLOAD)).alias("r")
    )
    out = _normalized(latest, F.col("fecha_proceso") if as_of is None else lit_date(as_of))
    if not numbered:
        return out.select(*[c for c in STAGED_COLUMNS if c != "flag_cliente_unico"], "creado_el")
    # Numbered per minute of loading plus earlier minutes' counts, so a customer with
    # a huge number of accounts in one file is still spread over many tasks.
    out = positions_split(
        out, ["fecha_proceso", "cod_luna", "archivo"], [F.col("creado_el").asc_nulls_first(), F.col("cod_cuenta")],
        minute_of("creado_el"), "flag_cliente_unico",
    )
    return out.select(*STAGED_COLUMNS, "creado_el")


_PAYLOAD = [
    "creado_el", "cliente", "telefono", "negocio", "tramo_gestion", "zona", "min_vto", "fraccionamiento",
    "cal_cierre", "cal_trandeuda",
]


def _campaign_rows(raw: DataFrame, cal: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Raw rows with a customer and an account, once for every opening of their campaign in [start, end]."""
    files = campaign_files(cal, start, end)
    return raw.where(F.col("cod_luna").isNotNull() & F.col("cuenta").isNotNull()).join(files, F.col("archivo") == F.col("archivo_raw"))


def _normalized(latest: DataFrame, a: Column) -> DataFrame:
    """Assignment rows from the raw values ``r`` of each key, aged at ``a``."""
    seg = F.col("r.tramo_gestion")
    return latest.select(
        F.col("cod_luna").cast("string").alias("cod_luna"),
        F.col("cuenta").cast("string").alias("cod_cuenta"),
        F.col("campana").alias("archivo"),
        F.col("r.cliente").alias("cliente"),
        F.col("r.telefono").alias("telefono"),
        F.coalesce(F.col("r.negocio"), F.lit("SIN_SERVICIO")).alias("servicio"),
        F.coalesce(seg, F.lit("SIN_SEGMENTO")).alias("segmento_gestion"),
        F.coalesce(F.col("r.zona"), F.lit("SIN_ZONA")).alias("zona_geografica"),
        F.coalesce(F.col("r.min_vto"), F.lit(MISSING_DUE_DATE)).alias("fecha_vencimiento"),
        F.col("fecha_proceso").alias("fecha_asignacion"),
        F.col("r.cal_cierre").alias("fecha_cierre"),
        F.col("r.cal_trandeuda").alias("fecha_trandeuda"),
        F.lit(None).cast("bigint").alias("dias_gestion"),
        due_category(F.col("r.min_vto"), a).alias("categoria_vencimiento"),
        portfolio_type(F.col("campana")).alias("tipo_cartera"),
        recovery_target(seg).alias("objetivo_recupero"),
        F.when(F.col("r.fraccionamiento") == "SI", "FRACCIONADO").otherwise("NORMAL").alias("tipo_fraccionamiento"),
        F.lit(None).cast("double").alias("saldo_dia"),
        F.lit("ACTIVO").alias("estado_cartera"),
        "fecha_proceso",
        F.col("r.creado_el").alias("creado_el"),
    )


def first_assignments(raw: DataFrame, cal: DataFrame, until: dt.date | None = None) -> DataFrame:
    """``staged_assignments`` of the unnumbered batches up to ``until``, found with one shuffle of the raw rows."""
    earlier = (-F.unix_date("fecha_proceso")).alias("earlier")
    first = _campaign_rows(raw, cal, None, until).groupBy("cod_luna", "cuenta", "campana").agg(F.max(F.struct(earlier, *_PAYLOAD)).alias("r"))
    out = _normalized(first.withColumn("fecha_proceso", F.date_from_unix_date(-F.col("r.earlier"))), F.col("fecha_proceso"))
    return out.select(*KEY, *[c for c in STAGED_COLUMNS if c not in (*KEY, "flag_cliente_unico")], "creado_el")


def staged_assignments(batches: DataFrame, until: dt.date | None = None) -> DataFrame:
    """The assignment table after loading every batch up to ``until``.

    A key keeps the values of its first load: later loads of the same key
    only touch the audit fields.
    """
    b = batches if until is None else batches.where(F.col("fecha_proceso") <= lit_date(until))
    cols = [c for c in b.columns if c not in KEY]
    first = b.groupBy(*KEY).agg(F.min_by(F.struct(*cols), F.col("fecha_proceso")).alias("r"))
    return first.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in cols])


def detect_assignment_files(cal: DataFrame, d: dt.date, file_filter: str | None = None) -> DataFrame:
    """Campaign files opening on ``d`` for the run log, or a not-found message."""
    day = cal.where(F.col("FECHA_ASIGNACION") == lit_date(d))
    agg = day.agg(
        join_sorted(F.collect_list("ARCHIVO")).alias("names"),
        F.count(F.lit(1)).cast("bigint").alias("n_archivos"),
    )
    if file_filter is not None:
        text = F.lit(f"Filtro manual: {file_filter}")
    else:
        text = F.coalesce(F.col("names"), F.lit("No se encontraron archivos para la fecha especificada"))
    return agg.select(lit_date(d).alias("fecha_proceso"), text.alias("archivos_detectados"), "n_archivos")
