"""Load jobs: the daily load, a one-job backfill of a date range, and resuming a stopped day.

A daily load of process date ``d`` runs four stages in order, each reading
the tables the previous ones wrote: assignments, debts, interactions,
payments. Each stage logs INICIADO and COMPLETADO (or ERROR) rows with its
counts to the run log. Every stage is an idempotent merge, so re-running a
day, or resuming it from the stage that failed, leaves the same tables with
only audit stamps changed.

The backfill computes the batches of every day of a range in one job, with
``fecha_proceso`` as a column: per-batch windows are partitioned by it and
each batch only sees the rows loaded by its own date. Merging all batches at
once gives the same tables as loading the days one by one.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.columns import lit_date
from dunning.functions.lineage import checkpoint_dir
from dunning.operators import assignments as A
from dunning.operators import campaigns as C
from dunning.operators import calls as G
from dunning.operators import debts as D
from dunning.operators import payments as P
from dunning.plans.calls import placeholder_context, reload_interactions_totals, reload_rows
from dunning.plans.context import Staging
from dunning.plans.defaults import LOAD_TS, PROCESS_DAY
from dunning.plans.last_calls import LastCalls
from dunning.sources.feeds import Feeds
from dunning.sources.tables import ASSIGNMENTS, CALENDAR, DEBTS, INTERACTIONS, PAYMENTS, RUN_LOG, TableSpec, Warehouse

STAGES = ("asignacion", "deudas", "gestiones", "pagos")


def _now() -> dt.datetime:
    """Event time of a run-log row."""
    return dt.datetime.now()


def _params(d: dt.date, mode: str, file_filter: str | None) -> str:
    return json.dumps({"fecha_proceso": d.isoformat(), "modo_ejecucion": mode, "filtro_archivo": file_filter})


def _interaction_rows(
    calls: DataFrame, cal: DataFrame, assignments: DataFrame, debts: DataFrame, scope: str = "day", ties: str = "all"
) -> DataFrame:
    """Interaction rows of the calls' days with best-call flags and channel metrics.

    ``scope='day'``: each load day's metrics count only that day. ``'month'``:
    metrics over the calendar month of the calls given.
    """
    period = F.col("fecha_gestion") if scope == "day" else F.trunc("fecha_gestion", "MM")
    rows = G.score_calls(G.with_campaigns(calls, cal), lambda x: G.call_context(x, assignments, debts), period, ties)
    return G.call_time_attributes(G.rank_in_channel(rows, period))


def name_fits(column: str, text: str) -> Column:
    """The file name holds ``text``, in which ``%`` is any text and ``_`` any character."""
    return F.col(column).like("%" + text.replace("\\", "\\\\") + "%")


def loaded_in_order(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key of batches of several days, as loading them one by one leaves it: the first one's values, the last one's updates."""
    update = [c for c in spec.update if c in batches.columns and c != "fecha_proceso"]
    first = [c for c in batches.columns if c not in (*spec.keys, *update, "fecha_proceso")]
    g = batches.groupBy(*spec.keys).agg(
        F.min_by(F.struct(*first), F.col("fecha_proceso")).alias("f"),
        F.max_by(F.struct(*update, "fecha_proceso"), F.col("fecha_proceso")).alias("l"),
    )
    return g.select(*spec.keys, "f.*", "l.*")


class DailyLoad:
    """The four staging stages of one process date against a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        load_ts: dt.datetime | None = None,
        scope: str = "day",
        ties: str = "all",
        manageable: str = "snapshot",
        channel: str | None = None,
    ):
        """Options: ``scope="month"`` recomputes the month so far on each interaction load (every row of the
        month gets month-wide metrics); ``ties='first'`` flags one best call per group;
        ``manageable='campaign'`` applies the campaign-wide manageability rule to debts;
        ``channel`` limits the interaction load to one channel."""
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        self.wh = warehouse
        self.load_ts = load_ts
        self.scope = scope
        self.ties = ties
        self.manageable = manageable
        self.channel = channel or None
        self.last_calls = LastCalls(warehouse, lambda start, end: G.normalize_calls(self.feeds.bot, self.feeds.human, start, end))

    def _ts(self) -> dt.datetime:
        return self.load_ts or dt.datetime.now().replace(microsecond=0)

    def stage(self, name: str, d: dt.date, mode: str = "INCREMENTAL", file_filter: str | None = None) -> dict[str, int]:
        """Load one stage of ``d``.

        With ``file_filter``, assignments and debts come from the files whose
        name contains it (``%`` fits any text, ``_`` any character): those of
        ``d`` and later, or of all days with mode ``FULL``. The other stages
        have no files. Rows that earlier loads set aside stay, but for those
        of the files, days and channel loaded.
        """
        f, wh, ts = self.feeds, self.wh, self._ts()
        first, last = (d, d) if file_filter is None else (None if mode == "FULL" else d, None)
        day = F.col("fecha_proceso") == lit_date(d)
        again = day if file_filter is None else name_fits("archivo", file_filter) & (F.lit(mode == "FULL") | (F.col("fecha_proceso") >= lit_date(d)))
        if name == "asignacion":
            raw = f.assignments if file_filter is None else f.assignments.where(name_fits("archivo", file_filter))
            batch = A.assignment_batches(raw, f.calendar, first, last, None if file_filter is None else d)
            if file_filter is not None:
                batch = loaded_in_order(batch, ASSIGNMENTS)
            return wh.upsert(ASSIGNMENTS, batch, ts, d, again, "archivo")
        if name == "deudas":
            raw = f.debts if file_filter is None else f.debts.where(name_fits("archivo", file_filter))
            # A corrected file can name campaigns whose assignments this warehouse has not loaded.
            known = wh.read(ASSIGNMENTS) if file_filter is None else A.staged_assignments(A.assignment_batches(f.assignments, f.calendar))
            batch = D.debt_batches(raw, f.calendar, known, first, last, file_filter is not None)
            if self.manageable == "campaign":
                batch = D.campaign_measurability(batch, known)
            if file_filter is not None:
                batch = loaded_in_order(batch, DEBTS)
            return wh.upsert(DEBTS, batch, ts, d, again, "archivo")
        if name == "gestiones":
            start = d.replace(day=1) if self.scope == "month" else d
            calls = G.normalize_calls(f.bot, f.human, start, d)
            rows = _interaction_rows(calls, f.calendar, wh.read(ASSIGNMENTS), wh.read(DEBTS), self.scope, self.ties)
            if self.channel:  # chosen last, since the first call of a day is the first over both channels
                rows = rows.where(F.col("canal_origen") == self.channel)
            stats = wh.upsert(INTERACTIONS, rows, ts, d, day & (F.col("canal_origen") == self.channel) if self.channel else day, "canal_origen")
            self.last_calls.refresh(d)
            return stats
        if name == "pagos":
            stored = self.last_calls.last_day()
            if stored is None or stored < d:  # the interactions of the day have not been loaded
                self.last_calls.refresh(d)
            rows = P.attribute_payments(f.payments, wh.read(DEBTS), wh.read(ASSIGNMENTS), self.last_calls.between(d, d), d, d, bounded=True)
            return wh.upsert(PAYMENTS, rows, ts, d)
        raise ValueError(f"unknown stage {name}")

    def detected_files(self, name: str, d: dt.date) -> str | None:
        """The files a stage found for ``d``, for its log message (a one-row aggregate)."""
        if name == "asignacion":
            row = A.detect_assignment_files(self.feeds.calendar, d).first()
        elif name == "deudas":
            row = D.detect_debt_files(self.feeds.debts, d).first()
        else:
            return None
        return f"Archivos: {row['archivos_detectados']}"

    def run(
        self, d: dt.date, stages: Sequence[str] = STAGES, mode: str = "INCREMENTAL", file_filter: str | None = None
    ) -> list[dict]:
        """Run ``stages`` for ``d`` in order; the first failure is logged as ERROR and stops the day."""
        params = _params(d, mode, file_filter)
        results = []
        for name in stages:
            start = time.time()
            self.wh.append_log([(_now(), name, d, "INICIADO", None, None, f"Inicio carga {name}", params)])
            try:
                stats = self.stage(name, d, mode, file_filter)
            except Exception as e:
                secs = round(time.time() - start, 3)
                self.wh.append_log([(_now(), name, d, "ERROR", None, secs, str(e), params)])
                raise
            secs = round(time.time() - start, 3)
            msg = f"Carga {name} completada: {stats['new']} nuevos, {stats['updated']} actualizados"
            if file_filter is not None and "receipt" in stats:
                names = sorted(r.origen for r in stats["receipt"].collect())  # a row per file
                detected = f"Filtro manual: {file_filter}. Archivos: {', '.join(names) or 'ninguno'}"
            else:
                detected = self.detected_files(name, d)
            if detected:
                msg = f"{msg}. {detected}"
            self.wh.append_log([(_now(), name, d, "COMPLETADO", stats["processed"], secs, msg, params)])
            results.append({"stage": name, **stats, "seconds": secs})
        return results


def run_day(
    spark: SparkSession, folder: str, warehouse: Warehouse, d: dt.date, load_ts: dt.datetime | None = None,
    stages: Sequence[str] = STAGES,
) -> list[dict]:
    """Load one process date: assignments, debts, interactions and payments, in order."""
    return DailyLoad(spark, folder, warehouse, load_ts).run(d, stages)


def reload_interactions(
    spark: SparkSession, folder: str, warehouse: Warehouse, d: dt.date, channel: str | None = None, light: bool = False,
    load_ts: dt.datetime | None = None,
) -> dict[str, int]:
    """Replace the interactions of ``d``, or only those of one channel, without the other stages.

    ``light`` writes one total row per customer, campaign and channel. Running
    it again gives the same table.
    """
    if light:
        rows = placeholder_context(reload_interactions_totals(spark, folder, d), d).withColumns(
            {"tipo_cartera": F.lit("GENERICA"), **{c: F.lit("TOTAL") for c in ("grupo_respuesta", "nivel_1", "nivel_2")}}
        )
    else:
        rows = reload_rows(Staging(spark, folder), d)
    keep = None
    if channel is not None:
        rows, keep = rows.where(F.col("canal_origen") == channel), F.col("canal_origen") != channel
    return warehouse.replace_slice(INTERACTIONS, rows, d, keep, load_ts or dt.datetime.now().replace(microsecond=0))


def reload_chosen(
    spark: SparkSession, folder: str, warehouse: Warehouse, d: dt.date, assignment_files: str | None = None, debt_files: str | None = None,
    channel: str | None = None, mode: str = "INCREMENTAL", load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Reload assignment files, debt files and one call channel after a corrected delivery; return a receipt.

    Files are chosen as in ``DailyLoad.stage``; without a filter those of ``d``
    are loaded. ``channel`` is BOT, HUMANO or both (None or ''). All other files
    and the other channel stay as stored. The receipt has one row per stage and
    file or channel with the rows and customers merged, counted in the saved
    batch. Running it again gives the same tables and receipt.
    """
    receipts = []
    for stage, text in (("asignacion", assignment_files), ("deudas", debt_files), ("gestiones", None)):
        load = DailyLoad(spark, folder, warehouse, load_ts, channel=channel)
        result = load.run(d, [stage], mode, text)[0]
        receipts.append(result["receipt"].select(F.lit(stage).alias("etapa"), "origen", "registros", "clientes"))
    return receipts[0].unionByName(receipts[1]).unionByName(receipts[2])


def manual_reload(
    spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY, assignment_files: str | None = None, debt_files: str | None = None,
    channel: str | None = None, mode: str = "INCREMENTAL", load_ts: dt.datetime = LOAD_TS,
) -> DataFrame:
    """Load the assignments and debts of ``d`` into a warehouse, then what was chosen (see ``reload_chosen``)."""
    wh = scratch_warehouse(spark)
    run_day(spark, folder, wh, d, load_ts, STAGES[:2])
    return reload_chosen(spark, folder, wh, d, assignment_files, debt_files, channel, mode, load_ts)


def refresh_last_calls(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """The stored last call of every customer up to ``d``: the table of the day before, brought up to date."""
    store = DailyLoad(spark, folder, scratch_warehouse(spark)).last_calls
    store.refresh(d - dt.timedelta(days=1))
    store.refresh(d)
    return store.as_of(d)


def pending_stages(warehouse: Warehouse, d: dt.date) -> list[str]:
    """Stages of ``d`` still to run: from the first stage whose latest log row is not COMPLETADO."""
    log = warehouse.read(RUN_LOG).where(F.col("fecha_proceso") == lit_date(d))
    # The latest event wins; a start logged in the same instant as its end comes first.
    order = F.struct("timestamp", (F.col("status") != "INICIADO").alias("ended"))
    last = log.groupBy("stage_name").agg(F.max_by("status", order).alias("status"))
    done = {r["stage_name"] for r in last.where(F.col("status") == "COMPLETADO").collect()}
    for i, name in enumerate(STAGES):
        if name not in done:
            return list(STAGES[i:])
    return []


def resume_day(
    spark: SparkSession, folder: str, warehouse: Warehouse, d: dt.date, load_ts: dt.datetime | None = None
) -> list[dict]:
    """Restart a stopped daily load from its first unfinished stage."""
    return DailyLoad(spark, folder, warehouse, load_ts).run(d, pending_stages(warehouse, d))


def backfill(
    spark: SparkSession, folder: str, warehouse: Warehouse, start: dt.date, end: dt.date,
    load_ts: dt.datetime | None = None,
) -> list[dict]:
    """Load every process date of [start, end] in one job per table.

    Equal to running the daily load for each date in order (audit stamps
    aside): each key keeps the values of its first batch and the update
    columns of its last, and every batch is matched only against rows
    loaded by its own date.
    """
    f = Feeds(spark, folder)
    ts = load_ts or dt.datetime.now().replace(microsecond=0)
    days = F.col("fecha_proceso").between(lit_date(start), lit_date(end))
    out = []

    asg = A.assignment_batches(f.assignments, f.calendar, start, end)
    out.append({"stage": "asignacion", **warehouse.upsert(ASSIGNMENTS, loaded_in_order(asg, ASSIGNMENTS), ts, F.col("fecha_proceso"), days)})

    debts = D.debt_batches(f.debts, f.calendar, warehouse.read(ASSIGNMENTS), start, end)
    out.append({"stage": "deudas", **warehouse.upsert(DEBTS, loaded_in_order(debts, DEBTS), ts, F.col("fecha_proceso"), days)})

    calls = G.normalize_calls(f.bot, f.human, start, end)
    rows = _interaction_rows(calls, f.calendar, warehouse.read(ASSIGNMENTS), warehouse.read(DEBTS))
    out.append({"stage": "gestiones", **warehouse.upsert(INTERACTIONS, rows, ts, F.col("fecha_gestion"), days)})

    last_calls = LastCalls(warehouse, lambda first, last: G.normalize_calls(f.bot, f.human, first, last))
    last_calls.refresh(end, since=start)
    pays = P.attribute_payments(
        f.payments, warehouse.read(DEBTS), warehouse.read(ASSIGNMENTS), last_calls.between(start, end), start, end, bounded=True
    )
    out.append({"stage": "pagos", **warehouse.upsert(PAYMENTS, pays, ts, F.col("fecha_pago"), days)})
    return out


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Rows, distinct process dates and first/last partition day of each staging table."""
    parts = []
    for spec in (ASSIGNMENTS, DEBTS, INTERACTIONS, PAYMENTS):
        parts.append(
            warehouse.read(spec).agg(
                F.lit(spec.name).alias("tabla"),
                F.count(F.lit(1)).cast("bigint").alias("registros"),
                F.countDistinct("fecha_proceso").cast("bigint").alias("fechas_proceso"),
                F.min(spec.partition).alias("primera_fecha"),
                F.max(spec.partition).alias("ultima_fecha"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse under the session's shared checkpoint folder, with its own catalog database."""
    root = scratch_folder(spark, "warehouse")
    return Warehouse(spark, root, "dunning_" + os.path.basename(root).split("-")[-1])


def run_daily_load(
    spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY, warehouse_root: str | None = None,
    load_ts: dt.datetime = LOAD_TS,
) -> DataFrame:
    """Run the daily load of ``d`` into a warehouse and return the summary of its tables."""
    wh = Warehouse(spark, warehouse_root) if warehouse_root else scratch_warehouse(spark)
    run_day(spark, folder, wh, d, load_ts)
    return table_summary(wh)


def backfill_range(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 6, 1), end: dt.date = dt.date(2025, 6, 7),
    warehouse_root: str | None = None, load_ts: dt.datetime = LOAD_TS,
) -> DataFrame:
    """Backfill [start, end] in one job into a warehouse and return the summary of its tables."""
    wh = Warehouse(spark, warehouse_root) if warehouse_root else scratch_warehouse(spark)
    backfill(spark, folder, wh, start, end, load_ts)
    return table_summary(wh)


class CalendarTable:
    """The calendar kept as a table in a warehouse: bulk load, registration, closing and refresh."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def read(self) -> DataFrame:
        return self.wh.read(CALENDAR)

    def bulk_load(self, rows: DataFrame, as_of: dt.date, load_ts: dt.datetime) -> dict[str, int]:
        """Append campaigns with the bulk-load rule set; no duplicate check."""
        return self.wh.append(CALENDAR, C.bulk_load_calendar(rows, as_of, load_ts))

    def refresh(self, as_of: dt.date, load_ts: dt.datetime, archivo: str | None = None) -> dict[str, int]:
        """Recompute every campaign (or one) as of ``as_of`` and rewrite the table."""
        return self.wh.rewrite(CALENDAR, C.refresh_calendar(self.read(), as_of, load_ts, archivo))

    def register(self, rows: DataFrame, as_of: dt.date, load_ts: dt.datetime) -> dict[str, int]:
        """Append campaigns from their eight input fields and refresh every row."""
        return self.wh.rewrite(CALENDAR, C.register_campaigns(self.read(), rows, as_of, load_ts).drop("nuevo"))

    def close(self, pattern: str, close_date: dt.date, as_of: dt.date, load_ts: dt.datetime) -> dict[str, int]:
        """Close the campaigns matching ``pattern`` and refresh every row."""
        return self.wh.rewrite(CALENDAR, C.close_campaigns(self.read(), pattern, close_date, as_of, load_ts).drop("changed"))
