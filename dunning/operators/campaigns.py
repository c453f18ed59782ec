"""Campaign calendar: derived attributes, refresh, bulk load, registration, closing and reports.

The calendar is small (one row per campaign file), but nothing here assumes
it: every operator is a column expression or a grouped aggregate, and the
calendar is only broadcast after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.columns import (
    business_days,
    count_if,
    join_sorted,
    lit_date,
    ratio,
    sunday_week,
)

# The calendar table's declared columns, in order.
CALENDAR_COLUMNS = [
    "ARCHIVO", "CANT_COD_LUNA_UNIQUE", "CANTCUENTA", "FECHA_ASIGNACION", "FECHA_TRANDEUDA", "VENCIMIENTO",
    "FECHA_CIERRE", "FECHA_CIERRE_PLANIFICADA", "DIAS_GESTION", "DIAS_PARA_CIERRE", "MES_ASIGNACION",
    "ANNO_ASIGNACION", "SEMANA_ASIGNACION", "DIA_SEMANA_ASIGNACION", "ES_DIA_HABIL", "PERIODO_ASIGNACION",
    "DENSIDAD_CLIENTES", "DURACION_CAMPANA_DIAS_HABILES", "ES_CARTERA_ABIERTA", "RANGO_VENCIMIENTO",
    "TIPO_CARTERA", "ESTADO_CARTERA", "FECHA_CREACION", "FECHA_ACTUALIZACION",
]

# The eight fields a campaign is registered with.
INPUT_COLUMNS = [
    "ARCHIVO", "CANT_COD_LUNA_UNIQUE", "CANTCUENTA", "FECHA_ASIGNACION", "FECHA_TRANDEUDA", "VENCIMIENTO",
    "FECHA_CIERRE", "FECHA_CIERRE_PLANIFICADA",
]

# Working days a campaign without any close date is given.
DEFAULT_CAMPAIGN_DAYS = 42
# Days ahead within which an open campaign counts as closing soon.
CLOSING_SOON_DAYS = 5

_TYPES = {
    "DATE": ["FECHA_ASIGNACION", "FECHA_TRANDEUDA", "FECHA_CIERRE", "FECHA_CIERRE_PLANIFICADA"],
    "BIGINT": ["CANT_COD_LUNA_UNIQUE", "CANTCUENTA", "VENCIMIENTO", "DIAS_GESTION", "DIAS_PARA_CIERRE",
               "MES_ASIGNACION", "ANNO_ASIGNACION", "SEMANA_ASIGNACION", "DIA_SEMANA_ASIGNACION",
               "DURACION_CAMPANA_DIAS_HABILES"],
}


def campaign_type(archivo: Column) -> Column:
    """Calendar portfolio type, first match on the upper-cased file name.

    'AN' is tested before 'COBRANDING' and is a substring of it, so the
    calendar never labels a campaign COBRANDING; the rule is kept as defined.
    """
    u = F.upper(archivo)
    return (
        F.when(u.contains("TEMPRANA"), "TEMPRANA")
        .when(u.contains("CF_ANN"), "CUOTA_FRACCION")
        .when(u.contains("AN"), "ALTAS")
        .when(u.contains("COBRANDING"), "COBRANDING")
        .otherwise("OTRAS")
    )


def date_attributes(open_col: Column) -> dict[str, Column]:
    """Month, year, Sunday-based week, weekday (1 = Sunday), working-day flag and period of a date."""
    return {
        "MES_ASIGNACION": F.month(open_col).cast("bigint"),
        "ANNO_ASIGNACION": F.year(open_col).cast("bigint"),
        "SEMANA_ASIGNACION": sunday_week(open_col),
        "DIA_SEMANA_ASIGNACION": F.dayofweek(open_col).cast("bigint"),
        "ES_DIA_HABIL": F.dayofweek(open_col).between(2, 6),
        "PERIODO_ASIGNACION": F.date_format(open_col, "yyyy-MM"),
    }


def density(cal: DataFrame | None = None) -> Column:
    """Customers per account; NULL when there are no accounts."""
    return ratio(F.col("CANT_COD_LUNA_UNIQUE"), F.col("CANTCUENTA"))


def refresh_columns(as_of: dt.date) -> dict[str, Column]:
    """The refresh rule set: working days, days to close, date attributes, cycle range, type and state."""
    a = lit_date(as_of)
    open_, close, plan = F.col("FECHA_ASIGNACION"), F.col("FECHA_CIERRE"), F.col("FECHA_CIERRE_PLANIFICADA")
    cycle = F.col("VENCIMIENTO")
    cols = {
        "DIAS_GESTION": F.coalesce(
            business_days(open_, close),
            business_days(open_, plan),
            business_days(open_, F.date_add(open_, DEFAULT_CAMPAIGN_DAYS)),
        ),
        "DIAS_PARA_CIERRE": F.when(close <= a, F.lit(0).cast("bigint"))
        .when(close.isNotNull(), business_days(a, close))
        .when(plan.isNotNull(), business_days(a, plan))
        .otherwise(F.lit(-1).cast("bigint")),
        "DURACION_CAMPANA_DIAS_HABILES": business_days(open_, close),
        **date_attributes(open_),
        "DENSIDAD_CLIENTES": density(),
        "RANGO_VENCIMIENTO": F.when(cycle.between(1, 5), "INICIO_MES")
        .when(cycle.between(6, 15), "MEDIO_MES")
        .when(cycle.between(16, 25), "FINAL_MES")
        .when(cycle.between(26, 31), "CIERRE_MES")
        .otherwise("INVALIDO"),
        "TIPO_CARTERA": campaign_type(F.col("ARCHIVO")),
        "ESTADO_CARTERA": F.when(close <= a, "CERRADA")
        .when(close.isNull() & plan.isNull(), "PENDIENTE_FECHA_CIERRE")
        .when(close.isNull() & (plan <= a), "VENCIDA")
        .when(F.coalesce(close, plan) <= F.date_add(a, CLOSING_SOON_DAYS), "PROXIMA_A_CERRAR")
        .otherwise("ACTIVA"),
        "ES_CARTERA_ABIERTA": close.isNull() | (close > a),
    }
    return cols


def bulk_load_columns(as_of: dt.date) -> dict[str, Column]:
    """The bulk-load rule set, which differs from the refresh rules in ranges, states and duration."""
    a = lit_date(as_of)
    open_, close, cycle = F.col("FECHA_ASIGNACION"), F.col("FECHA_CIERRE"), F.col("VENCIMIENTO")
    return {
        **date_attributes(open_),
        "DENSIDAD_CLIENTES": density(),
        "RANGO_VENCIMIENTO": F.when(cycle <= 5, "INICIO_MES")
        .when(cycle <= 15, "MEDIO_MES")
        .when(cycle <= 25, "FIN_MES")
        .otherwise("FUERA_RANGO"),
        "TIPO_CARTERA": campaign_type(F.col("ARCHIVO")),
        "ESTADO_CARTERA": F.when(close.isNull(), "ACTIVA")
        .when(close > a, "PROGRAMADA")
        .when(close == a, "CERRANDO_HOY")
        .otherwise("CERRADA"),
        "ES_CARTERA_ABIERTA": close.isNull() | (close > a),
        "DURACION_CAMPANA_DIAS_HABILES": F.when(close < open_, F.lit(0).cast("bigint")).otherwise(
            business_days(open_, close)
        ),
    }


def as_calendar_table(df: DataFrame) -> DataFrame:
    """Project onto the 24 declared calendar columns, adding missing ones as typed NULLs."""
    out = []
    for c in CALENDAR_COLUMNS:
        t = next((k for k, v in _TYPES.items() if c in v), None)
        if c in df.columns:
            out.append(F.col(c))
        else:
            dtype = {
                "ES_DIA_HABIL": "boolean", "ES_CARTERA_ABIERTA": "boolean", "DENSIDAD_CLIENTES": "double",
                "FECHA_CREACION": "timestamp_ntz", "FECHA_ACTUALIZACION": "timestamp_ntz",
            }.get(c, (t or "STRING").lower())
            out.append(F.lit(None).cast(dtype).alias(c))
    return df.select(*out)


def refresh_calendar(
    cal: DataFrame, as_of: dt.date, load_ts: dt.datetime | None = None, archivo: str | None = None
) -> DataFrame:
    """Recompute the refresh rule set for every campaign, or only for ``archivo``.

    Rows that are refreshed get ``FECHA_ACTUALIZACION = load_ts``; others keep
    their stored values. Repeated calendar rows stay repeated.
    """
    base = as_calendar_table(cal)
    target = F.lit(True) if archivo is None else F.col("ARCHIVO") == F.lit(archivo)
    target = F.coalesce(target, F.lit(False))
    new = refresh_columns(as_of)
    if load_ts is not None:
        new["FECHA_ACTUALIZACION"] = F.lit(load_ts).cast("timestamp_ntz")
    return base.withColumns({c: F.when(target, e).otherwise(F.col(c)) for c, e in new.items()}).select(
        *CALENDAR_COLUMNS
    )


def bulk_load_calendar(rows: DataFrame, as_of: dt.date, load_ts: dt.datetime | None = None) -> DataFrame:
    """Derive the bulk-load attributes of appended campaign rows; columns not supplied stay NULL.

    No duplicate check: every input row becomes one calendar row.
    """
    base = as_calendar_table(rows.select(*[c for c in rows.columns if c in CALENDAR_COLUMNS]))
    derived = base.withColumns(bulk_load_columns(as_of))
    if load_ts is not None:
        ts = F.lit(load_ts).cast("timestamp_ntz")
        derived = derived.withColumns(
            {"FECHA_CREACION": F.coalesce("FECHA_CREACION", ts), "FECHA_ACTUALIZACION": ts}
        )
    return derived.select(*CALENDAR_COLUMNS)


def register_campaigns(
    cal: DataFrame, rows: DataFrame, as_of: dt.date, load_ts: dt.datetime
) -> DataFrame:
    """Append campaigns given by their eight input fields and refresh every row.

    Creation and update stamps of new rows are ``load_ts``; no duplicate check,
    so a name already present is stored twice. ``nuevo`` marks the new rows.
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    new = as_calendar_table(rows.select(*INPUT_COLUMNS)).withColumns(
        {"FECHA_CREACION": ts, "FECHA_ACTUALIZACION": ts}
    )
    both = as_calendar_table(cal).withColumn("nuevo", F.lit(False)).unionByName(new.withColumn("nuevo", F.lit(True)))
    return both.withColumns(refresh_columns(as_of)).select(*CALENDAR_COLUMNS, "nuevo")


def close_campaigns(
    cal: DataFrame, pattern: str, close_date: dt.date, as_of: dt.date, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Set ``FECHA_CIERRE`` on campaigns whose name is LIKE ``pattern`` and refresh every row.

    Only rows whose close date differs (NULL counts as different) change;
    ``changed`` marks them and only they get a new update stamp.
    """
    base = as_calendar_table(cal)
    close = lit_date(close_date)
    changed = F.coalesce(F.col("ARCHIVO").like(pattern) & ~F.col("FECHA_CIERRE").eqNullSafe(close), F.lit(False))
    out = base.withColumn("changed", changed).withColumn(
        "FECHA_CIERRE", F.when(F.col("changed"), close).otherwise(F.col("FECHA_CIERRE"))
    )
    out = out.withColumns(refresh_columns(as_of))
    if load_ts is not None:
        out = out.withColumn(
            "FECHA_ACTUALIZACION",
            F.when(F.col("changed"), F.lit(load_ts).cast("timestamp_ntz")).otherwise(F.col("FECHA_ACTUALIZACION")),
        )
    return out.select(*CALENDAR_COLUMNS, "changed")


def with_business_days(cal: DataFrame) -> DataFrame:
    """Working days from opening to real close and to planned close, as columns over the calendar."""
    return cal.select(
        "ARCHIVO", "FECHA_ASIGNACION", "FECHA_CIERRE",
        business_days(F.col("FECHA_ASIGNACION"), F.col("FECHA_CIERRE")).alias("dias_habiles"),
        business_days(F.col("FECHA_ASIGNACION"), F.col("FECHA_CIERRE_PLANIFICADA")).alias("dias_habiles_plan"),
    )


def _since(cal: DataFrame, since: dt.date | None) -> DataFrame:
    return cal if since is None else cal.where(F.col("FECHA_ASIGNACION") >= lit_date(since))


def calendar_overview(cal: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Campaign listing with derived days, a visual status label and density as a percentage."""
    d = _since(cal, since).withColumns(refresh_columns(as_of))
    days = F.col("DIAS_PARA_CIERRE")
    # Status labels shown on the listing, in rule order.
    visual = (
        F.when(days == -1, "🔸 PENDIENTE_FECHA_CIERRE")
        .when(days <= 0, "🔴 VENCIDA/CERRADA")
        .when(days <= 5, "🟡 PROXIMA_A_CERRAR")
        .otherwise("🟢 ACTIVA")
    )
    dens = F.col("DENSIDAD_CLIENTES")
    return d.select(
        "ARCHIVO", "CANT_COD_LUNA_UNIQUE", "CANTCUENTA", "FECHA_ASIGNACION", "FECHA_TRANDEUDA", "VENCIMIENTO",
        "FECHA_CIERRE_PLANIFICADA", "FECHA_CIERRE", "DIAS_GESTION", "DIAS_PARA_CIERRE", "TIPO_CARTERA",
        "ESTADO_CARTERA", visual.alias("ESTADO_VISUAL"),
        F.when(dens.isNotNull(), F.format_string("%.1f%%", dens * 100)).alias("DENSIDAD_CLIENTES_PCT"),
    )


def calendar_refresh_stats(cal: DataFrame, as_of: dt.date, archivo: str | None = None) -> DataFrame:
    """Rows, mean working days and campaigns with days to close positive, zero or pending."""
    d = cal if archivo is None else cal.where(F.col("ARCHIVO") == archivo)
    d = d.withColumns(refresh_columns(as_of))
    days = F.col("DIAS_PARA_CIERRE")
    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_registros"),
        F.avg("DIAS_GESTION").alias("promedio_dias_gestion_habiles"),
        count_if(days > 0).alias("carteras_activas"),
        count_if(days == 0).alias("carteras_cerradas"),
        count_if(days == -1).alias("carteras_pendientes_fecha"),
    )


def calendar_by_type(cal: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Per portfolio type: files, customers, accounts, mean density and days, open and closed."""
    d = _since(cal, since).withColumns(refresh_columns(as_of))
    return (
        d.groupBy("TIPO_CARTERA")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("cantidad_archivos"),
            F.sum("CANT_COD_LUNA_UNIQUE").cast("bigint").alias("total_clientes"),
            F.sum("CANTCUENTA").cast("bigint").alias("total_cuentas"),
            F.avg("DENSIDAD_CLIENTES").alias("densidad_promedio"),
            F.avg("DIAS_GESTION").alias("dias_gestion_promedio"),
            count_if(F.col("ES_CARTERA_ABIERTA")).alias("carteras_abiertas"),
            count_if(~F.col("ES_CARTERA_ABIERTA")).alias("carteras_cerradas"),
        )
        .orderBy(F.desc("total_clientes"), "TIPO_CARTERA")
    )


def calendar_by_cycle_range(cal: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Campaigns per billing-cycle range with their share of the total, mean cycle day and customers."""
    d = _since(cal, since).withColumns(refresh_columns(as_of))
    g = d.groupBy("RANGO_VENCIMIENTO").agg(
        F.count(F.lit(1)).cast("bigint").alias("cantidad"),
        F.avg("VENCIMIENTO").alias("vencimiento_promedio"),
        F.sum("CANT_COD_LUNA_UNIQUE").cast("bigint").alias("total_clientes"),
    )
    # The grand total is one number over a handful of ranges: a window over no partition is fine here.
    total = F.sum("cantidad").over(Window.partitionBy())
    return g.select(
        "RANGO_VENCIMIENTO", "cantidad",
        F.format_string("%.1f%%", F.col("cantidad") * 100.0 / total).alias("porcentaje"),
        "vencimiento_promedio", "total_clientes",
    ).orderBy("vencimiento_promedio", "RANGO_VENCIMIENTO")


def calendar_by_state(cal: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Campaigns and affected customers per state, with the mean days left to close."""
    d = _since(cal, since).withColumns(refresh_columns(as_of))
    return (
        d.groupBy("ESTADO_CARTERA")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("cantidad"),
            F.sum("CANT_COD_LUNA_UNIQUE").cast("bigint").alias("clientes_afectados"),
            F.avg("DIAS_PARA_CIERRE").alias("dias_promedio_para_cierre"),
        )
        .orderBy(F.desc("cantidad"), "ESTADO_CARTERA")
    )


def calendar_summary(cal: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """One-row summary since a date: totals, distinct types and months, first and last opening."""
    d = _since(cal, since).withColumns(refresh_columns(as_of))
    dens = F.avg("DENSIDAD_CLIENTES")
    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_registros"),
        F.sum("CANT_COD_LUNA_UNIQUE").cast("bigint").alias("total_clientes_unicos"),
        F.sum("CANTCUENTA").cast("bigint").alias("total_cuentas"),
        F.countDistinct("TIPO_CARTERA").cast("bigint").alias("tipos_cartera_diferentes"),
        F.min("FECHA_ASIGNACION").alias("primera_asignacion"),
        F.max("FECHA_ASIGNACION").alias("ultima_asignacion"),
        F.countDistinct(F.trunc("FECHA_ASIGNACION", "MM")).cast("bigint").alias("meses_cubiertos"),
        F.when(dens.isNotNull(), F.format_string("%.2f", dens)).alias("densidad_promedio_clientes"),
        count_if(F.col("ES_CARTERA_ABIERTA")).alias("carteras_activas"),
        count_if(~F.col("ES_CARTERA_ABIERTA")).alias("carteras_cerradas"),
    )


def files_by_opening_date(cal: DataFrame, as_of: dt.date, days_back: int = 7) -> DataFrame:
    """Campaign files per opening date from ``as_of - days_back`` on, names joined in order."""
    d = cal.where(F.col("FECHA_ASIGNACION") >= F.date_sub(lit_date(as_of), days_back))
    return (
        d.groupBy("FECHA_ASIGNACION")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_archivos"),
            join_sorted(F.collect_list("ARCHIVO")).alias("archivos_disponibles"),
        )
        .orderBy(F.desc("FECHA_ASIGNACION"))
    )


def campaigns_on_date(cal: DataFrame, dates: DataFrame) -> DataFrame:
    """Campaigns that open, take their snapshot, or run on each date of ``dates`` (column ``fecha``).

    Each calendar row lists the days it touches (its run, opening and
    snapshot days, without duplicates), and those are equi-joined with the
    dates, so no range or cross join is needed.
    """
    open_, snap, close = F.col("FECHA_ASIGNACION"), F.col("FECHA_TRANDEUDA"), F.col("FECHA_CIERRE")
    running = F.when(close >= open_, F.sequence(open_, close)).otherwise(F.array().cast("array<date>"))
    touched = F.array_distinct(F.concat(running, F.array(open_, snap)))
    exploded = cal.select(
        "ARCHIVO", "FECHA_ASIGNACION", "FECHA_TRANDEUDA", "FECHA_CIERRE", F.explode(touched).alias("fecha")
    ).where(F.col("fecha").isNotNull())
    out = exploded.join(dates.select("fecha").distinct(), "fecha")
    f = F.col("fecha")
    return out.select(
        "fecha", "ARCHIVO", "FECHA_ASIGNACION", "FECHA_TRANDEUDA", "FECHA_CIERRE",
        F.coalesce(open_ == f, F.lit(False)).alias("abre"),
        F.coalesce(snap == f, F.lit(False)).alias("es_snapshot"),
        F.coalesce((open_ <= f) & (f <= close), F.lit(False)).alias("en_curso"),
    )
