"""Ready-made jobs about customers over a folder of feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dunning.operators import customers as U
from dunning.operators import payments as P
from dunning.plans.context import Staging
from dunning.plans.defaults import AS_OF, PROCESS_DAY


def customer_campaign_status(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """Accounts, debt, calls, promises and payments of every customer in every campaign opened by ``d``."""
    st = Staging(spark, folder)
    return U.customer_campaign_status(st.assignment_batches(None, d), st.dated_debts(d), st.calls(None, d), st.feeds.payments, d)


def dialler_list(spark: SparkSession, folder: str, d: dt.date = PROCESS_DAY) -> DataFrame:
    """Phone numbers to call on ``d``, with what their owners still owe."""
    st = Staging(spark, folder)
    paid = P.payment_context(P.select_payments(st.feeds.payments, None, d), st.dated_rows(), st.assignments())
    return U.dialler_list(st.assignment_batches(None, d), st.dated_debts(d), st.calls(None, d), st.feeds.payments, paid, d)


def attempts_to_promise(spark: SparkSession, folder: str, d: dt.date = AS_OF) -> DataFrame:
    """At which call attempt customers first promise to pay, over the campaigns opened by ``d``."""
    st = Staging(spark, folder)
    return U.attempts_to_promise(st.assignment_batches(None, d), st.calls(None, d), d)
