"""Interactions: normalise the call logs, attach campaign context, flag best calls, monthly metrics.

The bot log is the largest feed, and one dialler test line holds a tenth of
its rows, so no window takes all calls of a customer: those of every minute
are added up first, and what concerns a customer's day or month is derived
from these sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.columns import (
    count_if,
    customer_id,
    day_range,
    english_weekday,
    is_weekend,
    minute_of,
    money_parts,
    money_total,
    pct,
    text_or_null,
    week_of_month,
)
from dunning.functions.windows import positions_ranged, running_sum_split

CHANNELS = ["BOT", "HUMANO"]
KEY = ["cod_luna", "archivo_cartera", "fecha_gestion", "canal_origen", "secuencia_gestion"]
NO_CAMPAIGN = "SIN_CARTERA"
# Weights per block when running sums over them are split.
WEIGHT_BLOCK = 65536
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

NORMALIZED_COLUMNS = [
    "cod_luna", "fecha_gestion", "timestamp_gestion", "canal_origen", "nombre_agente_original", "operador_final",
    "management_original", "sub_management_original", "compromiso_original", "grupo_respuesta", "nivel_1",
    "nivel_2", "es_compromiso", "monto_compromiso", "fecha_compromiso", "es_contacto_efectivo", "weight_original",
]


def _levels(promise: Column, contact: Column) -> dict[str, Column]:
    return {
        "grupo_respuesta": F.when(promise, "COMPROMISO").when(contact, "CONTACTO").otherwise("GESTION"),
        "nivel_1": F.coalesce(F.col("management"), F.lit("SIN_MANAGEMENT")),
        "nivel_2": F.coalesce(F.col("sub_management"), F.lit("SIN_SUB_MANAGEMENT")),
    }


def _valid(feed: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    return (
        feed.where(day_range("date", start, end))
        .withColumn("cod_luna", customer_id(F.col("document")))
        .where(F.col("cod_luna").isNotNull())
    )


def normalize_bot_calls(bot: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Bot calls with a valid customer id as typed call rows.

    A promise is a non-empty ``compromiso``; its amount is the text read as a
    number when it is one ('SI', '1,250.00' give NULL).
    """
    d = _valid(bot, start, end)
    promise = text_or_null(F.col("compromiso"))
    contact = text_or_null(F.col("management"))
    return d.select(
        "cod_luna",
        F.to_date("date").alias("fecha_gestion"),
        F.col("date").alias("timestamp_gestion"),
        F.lit("BOT").alias("canal_origen"),
        F.lit("VOICEBOT").alias("nombre_agente_original"),
        F.lit("VOICEBOT").alias("operador_final"),
        F.col("management").alias("management_original"),
        F.col("sub_management").alias("sub_management_original"),
        F.col("compromiso").alias("compromiso_original"),
        *[e.alias(k) for k, e in _levels(promise, contact).items()],
        promise.alias("es_compromiso"),
        F.col("compromiso").try_cast("double").alias("monto_compromiso"),
        F.to_date("fecha_compromiso").alias("fecha_compromiso"),
        contact.alias("es_contacto_efectivo"),
        F.col("weight").alias("weight_original"),
    )


def normalize_human_calls(human: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Agent calls with a valid customer id as typed call rows; a promise is a positive amount."""
    d = _valid(human, start, end)
    promise = F.coalesce(F.col("monto_compromiso") > 0, F.lit(False))
    contact = text_or_null(F.col("management"))
    return d.select(
        "cod_luna",
        F.to_date("date").alias("fecha_gestion"),
        F.col("date").alias("timestamp_gestion"),
        F.lit("HUMANO").alias("canal_origen"),
        F.col("nombre_agente").alias("nombre_agente_original"),
        F.coalesce(F.col("nombre_agente"), F.lit("AGENTE_HUMANO")).alias("operador_final"),
        F.col("management").alias("management_original"),
        F.col("sub_management").alias("sub_management_original"),
        F.col("n3").alias("compromiso_original"),
        *[e.alias(k) for k, e in _levels(promise, contact).items()],
        promise.alias("es_compromiso"),
        F.col("monto_compromiso"),
        F.col("fecha_compromiso"),
        contact.alias("es_contacto_efectivo"),
        F.col("weight").alias("weight_original"),
    )


def normalize_calls(
    bot: DataFrame,
    human: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Both call logs as one typed call list; ``channel`` 'BOT' or 'HUMANO' keeps one ('' or None: both)."""
    parts = []
    if channel in (None, "", "BOT"):
        parts.append(normalize_bot_calls(bot, start, end))
    if channel in (None, "", "HUMANO"):
        parts.append(normalize_human_calls(human, start, end))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_legacy_calls(feed: DataFrame, channel: str, d: dt.date | None = None) -> DataFrame:
    """Calls in the older unified layout, where any non-NULL promise text counts ('' included).

    The same promise text is read both as an amount and as a 'yyyy-MM-dd' date.
    """
    v = _valid(feed, d, d)
    promise = F.col("compromise").isNotNull()
    contact = F.col("management").isNotNull()
    default_operator = "BOT_AUTOMATICO" if channel == "BOT" else "AGENTE_HUMANO"
    return v.select(
        "cod_luna",
        F.to_date("date").alias("fecha_gestion"),
        F.col("date").alias("timestamp_gestion"),
        F.lit(channel).alias("canal_origen"),
        F.col("agent").alias("nombre_agente_original"),
        F.coalesce(F.col("agent"), F.lit(default_operator)).alias("operador_final"),
        F.col("compromise").alias("compromiso_original"),
        *[e.alias(k) for k, e in _levels(promise, contact).items()],
        promise.alias("es_compromiso"),
        F.col("compromise").try_cast("double").alias("monto_compromiso"),
        F.try_to_date(F.col("compromise"), "yyyy-MM-dd").alias("fecha_compromiso"),
        contact.alias("es_contacto_efectivo"),
        F.col("weight").alias("weight_original"),
    )


def channel_volumes(calls: DataFrame) -> DataFrame:
    """Loadable calls per channel, both channels always present."""
    counts = calls.groupBy("canal_origen").agg(F.count(F.lit(1)).alias("n"))
    channels = calls.sparkSession.createDataFrame([(c,) for c in CHANNELS], "canal string")
    out = channels.join(F.broadcast(counts), channels["canal"] == counts["canal_origen"], "left")
    return out.select("canal", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_gestiones"))


def with_campaigns(calls: DataFrame, cal: DataFrame, opening_days_only: bool = False) -> DataFrame:
    """Copy each call to every campaign opening on its day, or keep it once as SIN_CARTERA.

    With ``opening_days_only``, calls of days without an opening are left out;
    they have no assignment of their day, so no due date either.
    """
    opens = (
        cal.select(F.col("FECHA_ASIGNACION").alias("fecha_gestion"), F.col("ARCHIVO").alias("_archivo"))
    )
    out = calls.join(opens, "fecha_gestion", "inner" if opening_days_only else "left")
    return out.withColumn("archivo_cartera", F.coalesce(F.col("_archivo"), F.lit(NO_CAMPAIGN))).drop("_archivo")


def portfolio_context(calls: DataFrame, assignments: DataFrame) -> DataFrame:
    """Attach the customer's assignment of the call day.

    Preference: the call's own campaign, then the smallest file, then account.
    ``calls`` are calls, or any rows with a customer, day and campaign. The
    assignments are reduced to one row per customer and day, with one
    assignment of each campaign, before they meet the calls.
    """
    return _portfolio(_with_customer(calls), assignments).drop("_cl")


def _with_customer(calls: DataFrame) -> DataFrame:
    """``_cl``, the customer as assignments and debts name it. Joins by it and the day shuffle the calls only once."""
    return calls.withColumn("_cl", F.col("cod_luna").cast("string"))


def _portfolio(calls: DataFrame, assignments: DataFrame) -> DataFrame:
    customer = F.col("cod_luna").cast("string").alias("_cl")
    a = F.min(F.struct("archivo", "cod_cuenta", "tipo_cartera", "fecha_vencimiento", "categoria_vencimiento", "segmento_gestion", "zona_geografica"))
    each = assignments.groupBy(customer, F.col("fecha_asignacion").alias("fecha_gestion"), "archivo").agg(a.alias("a"))
    # No more than the campaigns that open on a day.
    day = each.groupBy("_cl", "fecha_gestion").agg(F.collect_list("a").alias("_all"))
    own = F.get(F.filter("_all", lambda x: x["archivo"] == F.col("archivo_cartera")), F.lit(0))
    out = calls.join(day, ["_cl", "fecha_gestion"], "left").withColumn("a", F.coalesce(own, F.array_min("_all")))
    due = F.col("a.fecha_vencimiento")
    return out.withColumns(
        {
            "tiene_asignacion": F.col("a").isNotNull(),
            "tipo_cartera": F.coalesce(F.col("a.tipo_cartera"), F.lit("OTRAS")),
            "fecha_vencimiento_cliente": due,
            "categoria_vencimiento": F.coalesce(F.col("a.categoria_vencimiento"), F.lit("SIN_VENCIMIENTO")),
            "segmento_gestion": F.coalesce(F.col("a.segmento_gestion"), F.lit("SIN_SEGMENTO")),
            "zona_geografica": F.coalesce(F.col("a.zona_geografica"), F.lit("SIN_ZONA")),
            "ciclica_vencimiento": F.coalesce(
                F.concat(F.lit("CICLICA_"), F.lpad(F.dayofmonth(due).cast("string"), 2, "0")), F.lit("SIN_CICLICA")
            ),
        }
    ).drop("_all", "a")


def call_measurability(calls: DataFrame, debts: DataFrame) -> DataFrame:
    """``tiene_deuda``: a debt loaded by the call day whose account id equals the customer id, dated that day.

    A debt row's first load is the day of its ``creado_el``, which later
    reloads of the same key do not change.
    """
    return _measurability(_with_customer(calls), debts).drop("_cl")


def _measurability(calls: DataFrame, debts: DataFrame) -> DataFrame:
    owing = (
        debts.where(F.to_date("creado_el") <= F.col("fecha_deuda"))
        .select(F.col("cod_cuenta").alias("_cl"), F.col("fecha_deuda").alias("fecha_gestion"))
        .distinct()
        .withColumn("tiene_deuda", F.lit(True))
    )
    out = calls.join(owing, ["_cl", "fecha_gestion"], "left")
    a, d = F.col("tiene_asignacion"), F.coalesce(F.col("tiene_deuda"), F.lit(False))
    return out.withColumns(
        {
            "tiene_deuda": d,
            "es_gestion_medible": a | d,
            "tipo_medibilidad": F.when(a & d, "ASIGNACION_Y_DEUDA")
            .when(a, "SOLO_ASIGNACION")
            .when(d, "SOLO_DEUDA")
            .otherwise("NO_MEDIBLE"),
        }
    )


def call_context(calls: DataFrame, assignments: DataFrame, debts: DataFrame) -> DataFrame:
    """Portfolio context and measurability of calls, or of any rows with a customer, day and campaign.

    ``assignments`` and ``debts`` are the staged tables; every call day reads
    them as they were after that day's loads.
    """
    return _measurability(_portfolio(_with_customer(calls), assignments), debts).drop("_cl")


# What the calls of one minute are added up by, before anything coarser is derived.
SLOT = ["cod_luna", "fecha_gestion", "canal_origen", "archivo_cartera", "_minute"]


def _slots(calls: DataFrame, rank: Column) -> DataFrame:
    """One row per customer, day, channel, campaign and minute with all that its calls add up to.

    A period has a bounded number of minutes, so also the dialler test line,
    with a tenth of all calls, is a bounded number of rows.
    """
    exact, large = money_parts(F.coalesce("monto_compromiso", F.lit(0.0)))
    sums = {"_exact": exact, "_large": large}
    counts = {"_promises": F.col("es_compromiso"), "_contacts": F.col("es_contacto_efectivo")}
    tasks = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = calls.groupBy(*SLOT, rank.alias("_rank")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp_gestion").alias("_start"),
        *[count_if(c).alias(k) for k, c in counts.items()], *[F.sum(c).alias(k) for k, c in sums.items()],
    )
    # Everything that follows stays with its customer. The number of tasks is given, because Spark would
    # merge them by the size of their input, and the many sums over it take far more memory.
    return ranked.repartition(tasks, "cod_luna").groupBy(*SLOT).agg(
        F.max("_rank").alias("_rank"), F.max_by("_n", "_rank").alias("_tied"), F.min("_start").alias("_start"),
        *[F.sum(k).alias(k) for k in ("_n", *counts, *sums)],
    )


def score_calls(
    calls: DataFrame, context: Callable[[DataFrame], DataFrame] | None = None, period: Column | None = None, ties: str = "all"
) -> DataFrame:
    """Number the calls of every customer, flag first and best ones, and give each its channel's figures of the period.

    * ``secuencia_gestion``: position per customer, day and channel by time, campaign, weight, then the rest.
    * ``es_primera_gestion_dia``, ``es_mejor_gestion_bot_dia``, ``es_mejor_gestion_humano_dia``: the first call of the
      customer's day, and each channel's best-weighted one per customer, campaign and day. ``ties='all'`` flags every
      tied row; ``'first'`` exactly one per group (first call: lowest channel then sequence; best call: larger
      promise, earlier time, then sequence).
    * per customer, campaign, channel and period (by default the month): calls, promises, contacts, promised
      amount, days, rate, and the weight of best calls up to and including the row.

    ``calls`` have a campaign and a day. They are read twice: once to add up
    those of every minute, from which all coarser figures are derived, and once to
    take these over. ``context`` adds columns by customer, day and campaign to the sums instead of the calls.
    """
    ts, w = F.col("timestamp_gestion"), F.col("weight_original")
    earlier = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - ts
    parts = [w.alias("w")] if ties == "all" else [w.alias("w"), F.col("monto_compromiso").alias("m"), earlier.alias("t")]
    rank = F.when(w.isNotNull(), F.struct(*parts))
    calls = calls.withColumn("_minute", minute_of(ts))
    group = Window.partitionBy("cod_luna", "archivo_cartera", "canal_origen", period if period is not None else F.trunc("fecha_gestion", "MM"))

    once = (lambda n: n) if ties == "all" else (lambda n: F.least(n, F.lit(1)))
    slots = _slots(calls, rank)
    slots = slots.withColumns({
        "_best": F.max("_rank").over(Window.partitionBy("cod_luna", "fecha_gestion", "canal_origen", "archivo_cartera")),
        "_first": F.min(F.struct("_start", "canal_origen")).over(Window.partitionBy("cod_luna", "fecha_gestion")),
        "_before": F.sum("_n").over(Window.partitionBy("cod_luna", "fecha_gestion", "canal_origen").orderBy("_minute").rangeBetween(Window.unboundedPreceding, 0))
        - F.sum("_n").over(Window.partitionBy("cod_luna", "fecha_gestion", "canal_origen", "_minute")),
    })
    won = F.when(F.col("_rank") == F.col("_best"), F.col("_best.w") * once(F.col("_tied"))).otherwise(0)
    slots = slots.withColumns({
        "_weight": F.coalesce(F.sum(won).over(group.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "gestiones_mes_canal": F.sum("_n").over(group),
        "compromisos_mes_canal": F.sum("_promises").over(group),
        "contactos_efectivos_mes_canal": F.sum("_contacts").over(group),
        "monto_compromisos_mes_canal": money_total(F.sum("_exact").over(group), F.sum("_large").over(group)),
        # A bit for every day of the month.
        "dias_gestionado_canal_mes": F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth("fecha_gestion"))).over(group)).cast("bigint"),
    }).drop("_rank", "_tied", "_start", "_n", "_promises", "_contacts", "_exact", "_large")
    if context is not None:
        slots = context(slots)

    order = [
        F.col(c).asc_nulls_first()
        for c in [
            "timestamp_gestion", "archivo_cartera", "weight_original", "management_original",
            "sub_management_original", "compromiso_original", "nombre_agente_original", "monto_compromiso",
            "fecha_compromiso",
        ] if c in calls.columns
    ]
    place = F.row_number().over(Window.partitionBy("cod_luna", "fecha_gestion", "canal_origen", "_minute").orderBy(*order))
    rows = calls.withColumn("_place", place).join(slots, SLOT).withColumn("_hit", F.coalesce(rank == F.col("_best"), F.lit(False)))
    rows = rows.withColumn("secuencia_gestion", (F.col("_before") + F.col("_place")).cast("bigint"))
    hits = F.sum(F.col("_hit").cast("bigint")).over(Window.partitionBy(*SLOT).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_hits", hits)
    channel = F.col("canal_origen")
    if ties == "all":
        first, best = ts == F.col("_first._start"), F.col("_hit")
    else:
        first, best = (channel == F.col("_first.canal_origen")) & (F.col("secuencia_gestion") == 1), F.col("_hit") & (F.col("_hits") == 1)
    return rows.withColumns({
        "es_primera_gestion_dia": F.coalesce(first, F.lit(False)),
        "es_mejor_gestion_bot_dia": best & (channel == "BOT"),
        "es_mejor_gestion_humano_dia": best & (channel == "HUMANO"),
        "tasa_efectividad_canal_mes": pct(F.col("contactos_efectivos_mes_canal") + F.col("compromisos_mes_canal"), F.col("gestiones_mes_canal")),
        "weight_acumulado_mes_canal": (F.col("_weight") + F.coalesce(F.col("_best.w") * once(F.col("_hits")), F.lit(0))).cast("double"),
    }).drop("_minute", "_place", "_hit", "_hits", "_best", "_first", "_before", "_weight")


def rank_in_channel(rows: DataFrame, period: Column | None = None) -> DataFrame:
    """``ranking_cliente_canal_mes`` of scored calls: position per channel, campaign and period by weight so far, then days worked."""
    d = rows.withColumn("_period", period if period is not None else F.trunc("fecha_gestion", "MM"))
    order = [
        F.col("weight_acumulado_mes_canal").desc_nulls_last(), F.col("dias_gestionado_canal_mes").desc(),
        *[F.col(c).asc() for c in KEY],
    ]
    return positions_ranged(d, ["canal_origen", "archivo_cartera", "_period"], order, "ranking_cliente_canal_mes").drop("_period")


def call_time_attributes(calls: DataFrame) -> DataFrame:
    """English weekday name, Sunday-based week of the month and weekend flag of the call day."""
    f = F.col("fecha_gestion")
    return calls.withColumns(
        {"dia_semana": english_weekday(f), "semana_mes": week_of_month(f), "es_fin_semana": is_weekend(f)}
    )


def homologate_responses(calls: DataFrame, bot_map: DataFrame, human_map: DataFrame) -> DataFrame:
    """Map raw outcomes to the standard vocabulary and take the promise flag from the mapping.

    Bot rows match on (management, sub-management, promise text), agent rows
    on management, exactly. A repeated lookup key uses its smallest group
    (and, for the bot, its largest promise flag).
    """
    m = F.coalesce(F.col("management_original"), F.lit("SIN_MANAGEMENT"))
    c = F.coalesce(F.col("compromiso_original"), F.lit(""))
    bmap = (
        bot_map.groupBy(
            F.col("bot_management").alias("_m"), F.col("bot_sub_management").alias("_s"),
            F.col("bot_compromiso").alias("_c"),
        ).agg(F.min("contactabilidad_homologada").alias("_bg"), F.max("es_pdp_homologado").alias("_bp"))
    )
    hmap = (
        human_map.groupBy(F.col("management").alias("_hm")).agg(
            F.min("contactabilidad").alias("_hg"),
            F.max(F.upper(F.col("pdp")) == "SI").alias("_hp"),
        )
    )
    d = calls.withColumn("_mk", m).withColumn("_ck", c)
    is_bot, is_human = F.col("canal_origen") == "BOT", F.col("canal_origen") == "HUMANO"
    d = d.join(
        bmap,
        is_bot & (F.col("_mk") == F.col("_m")) & (F.col("sub_management_original") == F.col("_s"))
        & (F.col("_ck") == F.col("_c")),
        "left",
    )
    d = d.join(hmap, is_human & (F.col("_mk") == F.col("_hm")), "left")
    group = F.when(is_bot, F.col("_bg")).when(is_human, F.col("_hg"))
    promise = F.when(is_bot, F.col("_bp") == 1).when(is_human, F.col("_hp"))
    return d.withColumns(
        {"grupo_respuesta": F.coalesce(group, F.col("_mk")), "es_compromiso": F.coalesce(promise, F.lit(False))}
    ).drop("_mk", "_ck", "_m", "_s", "_c", "_bg", "_bp", "_hm", "_hg", "_hp")


def homologate_operators(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Final operator: the bot system, a known agent, the raw agent name, or a placeholder."""
    known = users.select(F.col("usuario").alias("_u")).distinct()
    d = calls.join(known, (F.col("canal_origen") == "HUMANO") & (F.col("nombre_agente_original") == F.col("_u")), "left")
    ch = F.col("canal_origen")
    op = (
        F.when(ch == "BOT", "SISTEMA_BOT")
        .when(ch == "HUMANO", F.coalesce(F.col("_u"), F.col("nombre_agente_original"), F.lit("SIN_AGENTE")))
        .otherwise("NO_IDENTIFICADO")
    )
    return d.withColumn("operador_final", op).withColumn("agente_conocido", F.col("_u").isNotNull()).drop("_u")


# Configured substrings of an effective-contact outcome.
EFFECTIVE_CONTACT_PATTERNS = ("CONTACTO_EFECTIVO", "EFECTIVO")


def effective_contact(calls: DataFrame, patterns=EFFECTIVE_CONTACT_PATTERNS) -> DataFrame:
    """Contact = upper-cased management contains any configured pattern ('NO_EFECTIVO' included)."""
    u = F.upper(F.col("management_original"))
    hit = F.lit(False)
    for p in patterns:
        hit = hit | u.contains(p)
    return calls.withColumn("es_contacto_efectivo", F.coalesce(hit, F.lit(False)))


def best_call_across_channels(calls: DataFrame) -> DataFrame:
    """Each customer's best call of the day over both channels, with weights put on one scale.

    A weight's place on the scale is the share of its channel's calls with a
    smaller weight plus half of those with the same one, so neither channel
    wins by the size of its numbers. Ties go to the larger promise, then the
    earlier call, then the bot. Calls without a weight are left out.
    """
    rated = calls.where(F.col("weight_original").isNotNull() & F.col("fecha_gestion").isNotNull())
    # A larger weight has a higher place, so one call per customer, day and channel can win.
    earlier = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("timestamp_gestion")
    best = F.max(F.struct("weight_original", "monto_compromiso", earlier.alias("earlier"), "timestamp_gestion"))
    own = rated.groupBy("cod_luna", "fecha_gestion", "canal_origen").agg(best.alias("c"), F.count(F.lit(1)).alias("n"))

    weights = rated.groupBy("canal_origen", "weight_original").agg(F.count(F.lit(1)).alias("same"))
    totals = weights.groupBy("canal_origen").agg(F.sum("same").alias("total"))
    block = F.floor(F.col("weight_original") / WEIGHT_BLOCK)
    places = running_sum_split(weights, ["canal_origen"], [F.col("weight_original")], block, F.col("same"), "up_to").join(totals, "canal_origen")
    place = (F.col("up_to") - F.col("same") / 2) / F.col("total")
    places = places.select("canal_origen", "weight_original", place.alias("place"))

    own = own.withColumn("weight_original", F.col("c.weight_original")).join(places, ["canal_origen", "weight_original"])
    is_bot = F.col("canal_origen") == "BOT"
    rank = F.struct("place", F.col("c.monto_compromiso").alias("amount"), F.col("c.earlier").alias("earlier"), is_bot.alias("bot"), "canal_origen", "c")
    day = own.groupBy("cod_luna", "fecha_gestion").agg(
        F.max(rank).alias("r"), F.sum(F.when(is_bot, F.col("n")).otherwise(0)).cast("bigint").alias("gestiones_bot"),
        F.sum(F.when(is_bot, 0).otherwise(F.col("n"))).cast("bigint").alias("gestiones_humano"),
    )
    return day.select(
        "cod_luna", "fecha_gestion", "r.canal_origen", "r.c.timestamp_gestion", "r.c.weight_original", "r.c.monto_compromiso",
        F.col("r.place").alias("peso_normalizado"), "gestiones_bot", "gestiones_humano",
    )
