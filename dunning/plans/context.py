"""Staged views of one folder of feeds, built lazily the way the daily loads build them.

``Staging`` answers "what would the staging tables hold" for any process
date or range without writing them: each method is a lazy DataFrame over
the raw feeds. Reports compose these; the load jobs in ``dunning.plans.loads``
write the same DataFrames to tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.columns import lit_date
from dunning.functions.joins import narrowed
from dunning.functions.lineage import cut_lineage
from dunning.operators import assignments as A
from dunning.operators import calls as G
from dunning.operators import debts as D
from dunning.operators import payments as P
from dunning.sources.feeds import Feeds


class Staging:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.feeds = Feeds(spark, folder)

    # calendar --------------------------------------------------------------
    @property
    def calendar(self) -> DataFrame:
        return self.feeds.calendar

    # assignments -----------------------------------------------------------
    def assignment_batches(self, start: dt.date | None = None, end: dt.date | None = None, numbered: bool = True) -> DataFrame:
        """Assignment batches of process dates in [start, end], each aged at its own date."""
        return A.assignment_batches(self.feeds.assignments, self.calendar, start, end, numbered=numbered)

    def assignment_batch(self, d: dt.date, as_of: dt.date | None = None) -> DataFrame:
        return A.assignment_batches(self.feeds.assignments, self.calendar, d, d, as_of)

    def assignments(self, until: dt.date | None = None, since: dt.date | None = None, accounts: DataFrame | None = None) -> DataFrame:
        """The assignment table after the loads up to ``until`` (all loads by default), without the account numbers.

        ``since`` leaves out campaigns without an opening on that day or later, and
        ``accounts``, one saved column, other accounts than these if they are few.
        """
        cal, raw = self.calendar, self.feeds.assignments
        if since is not None:
            # A campaign that opens again keeps its earlier openings, because the first one counts.
            opened = cal.where(F.col("FECHA_ASIGNACION") >= lit_date(since)).select("ARCHIVO").distinct()
            cal = cal.join(opened, "ARCHIVO", "left_semi")
        if accounts is not None:
            raw = narrowed(raw, F.col("cuenta").cast("string"), accounts)
        return A.first_assignments(raw, cal, until)

    # debts -----------------------------------------------------------------
    def dated_debts(self, until: dt.date | None = None) -> DataFrame:
        """Every debt key loaded up to ``until`` with its process and debt dates (no matching)."""
        return D.dated_debts(self.feeds.debts, None, until)

    def dated_rows(self, until: dt.date | None = None) -> DataFrame:
        """``dated_debts`` with its copies, for what only asks which accounts, documents and days there are."""
        return D.dated_rows(self.feeds.debts, None, until)

    def debt_batches(self, start: dt.date | None = None, end: dt.date | None = None, numbered: bool = True) -> DataFrame:
        """Debt batches of process dates in [start, end], each matched to the assignments loaded by then."""
        return D.debt_batches(self.feeds.debts, self.calendar, self.assignments(end), start, end, numbered=numbered)

    def debt_batch(self, d: dt.date) -> DataFrame:
        accounts = cut_lineage(D.dated_rows(self.feeds.debts, d, d).select("cod_cuenta").distinct())
        return D.debt_batches(self.feeds.debts, self.calendar, self.assignments(d, accounts=accounts), d, d)

    # calls -----------------------------------------------------------------
    def calls(self, start: dt.date | None = None, end: dt.date | None = None, channel: str | None = None) -> DataFrame:
        return G.normalize_calls(self.feeds.bot, self.feeds.human, start, end, channel)

    def call_context(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Calls of [start, end], copied to their campaigns, with portfolio context and measurability."""
        return self._context(start, end)(G.with_campaigns(self.calls(start, end), self.calendar))

    def opening_day_calls(self, calls: DataFrame, start: dt.date | None = None) -> DataFrame:
        """Those of ``calls``, which begin on ``start``, that can have an assignment of their day, with portfolio context."""
        return G.portfolio_context(G.with_campaigns(calls, self.calendar, opening_days_only=True), self.assignments(since=start))

    def _context(self, start: dt.date | None, end: dt.date | None) -> Callable[[DataFrame], DataFrame]:
        debts = self.dated_rows(end)
        if start is not None:
            debts = debts.where(F.col("fecha_deuda") >= lit_date(start))
        return lambda rows: G.call_context(rows, self.assignments(end, start), debts)

    def scored_calls(
        self, start: dt.date, end: dt.date, ties: str = "all", period: Column | None = None, context: bool = True
    ) -> DataFrame:
        """``call_context`` plus sequence, first-call and best-call flags and the channel's figures of the period."""
        calls = G.with_campaigns(self.calls(start, end), self.calendar)
        return G.score_calls(calls, self._context(start, end) if context else None, period, ties)

    def staged_calls(self, d: dt.date) -> DataFrame:
        """The interaction rows a daily load of ``d`` writes, before setting aside NULL weights."""
        day = F.col("fecha_gestion")
        return G.call_time_attributes(G.rank_in_channel(self.scored_calls(d, d, period=day), day))

    # payments --------------------------------------------------------------
    def attributed_payments(self, start: dt.date | None, end: dt.date | None, run_day: dt.date | None = None) -> DataFrame:
        """Payments of [start, end] attributed against the debts and assignments staged by ``run_day`` (all by default) and every call."""
        if start is not None and start == end:
            return self._payments_of_day(start, run_day)
        return P.attribute_payments(
            self.feeds.payments, self.dated_rows(run_day), self.assignments(run_day), self.calls(None, end), start, end
        )

    def _payments_of_day(self, d: dt.date, run_day: dt.date | None) -> DataFrame:
        """A day has few payments, so only the history of those who paid is shuffled."""
        paid = cut_lineage(P.select_payments(self.feeds.payments, d, d))
        debts = cut_lineage(narrowed(self.dated_rows(run_day).select("nro_documento", "cod_cuenta"), F.col("nro_documento"), paid.select("nro_documento")).distinct())
        pay = cut_lineage(P.payment_context(paid, debts, self.assignments(run_day, accounts=debts.select("cod_cuenta"))))
        calls = narrowed(self.calls(None, d), F.col("cod_luna"), pay.select(F.col("cod_luna").cast("bigint")))
        return P.score_payments(P.attribute_to_calls(pay, calls)).select(*P.ATTRIBUTED_COLUMNS)


def date_range(spark: SparkSession, start: dt.date, end: dt.date, name: str = "fecha") -> DataFrame:
    """One row per day from ``start`` to ``end``."""
    return spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias(name))
