"""The stored last calls equal the last calls of the whole log, however they were brought there."""

import datetime as dt
import random

from dunning.operators.payments import last_calls
from dunning.plans.loads import scratch_warehouse

SCHEMA = (
    "cod_luna bigint, fecha_gestion date, timestamp_gestion timestamp_ntz, canal_origen string, operador_final string, "
    "es_compromiso boolean, fecha_compromiso date, monto_compromiso double"
)
D = dt.date


def _call(customer, at, channel="BOT", operator="A", promised=None, amount=None):
    return customer, at.date(), at, channel, operator, promised is not None, promised, amount


def test_ties_take_all_columns_from_one_call(spark):
    at, day = dt.datetime(2025, 3, 1, 9), D(2025, 3, 4)
    groups = [
        [_call(1, at, "HUMANO", promised=day, amount=9.0), _call(1, at), _call(1, at - dt.timedelta(1), promised=day)],
        [_call(2, at), _call(2, at, promised=day, amount=1.0), _call(2, at, promised=day, amount=2.0)],
        [_call(3, at, operator="B", promised=day), _call(3, at, operator="A", promised=day), _call(3, at, promised=D(2025, 3, 3))],
    ]
    out = last_calls(spark.createDataFrame([c for g in groups for c in g + g], SCHEMA), "cod_luna").orderBy("cod_luna").collect()
    assert [tuple(r) for r in out] == [groups[0][1], groups[1][2], groups[2][1]]
