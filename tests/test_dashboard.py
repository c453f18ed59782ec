"""The dashboard refreshed step by step equals the one computed as a whole."""

import datetime as dt

from dunning.operators.assignments import staged_assignments
from dunning.plans.context import Staging
from dunning.plans.loads import scratch_warehouse

D = dt.date


def test_assignments_since_a_day_keep_the_first_opening_of_a_campaign(spark, tmp_path):
    # Made up for the test: campaign A opens twice, B once.
    first, again = dt.date(2025, 3, 3), dt.date(2025, 6, 2)
    calendar = [("A", first), ("A", again), ("B", again), ("C", first)]
    spark.createDataFrame(calendar, "ARCHIVO string, FECHA_ASIGNACION date").write.parquet(f"{tmp_path}/calendario.parquet")
    rows = [(i, 10 + i, f"{a}.txt", dt.datetime(2025, 3, 1)) for i, a in enumerate("ABC")]
    spark.createDataFrame(rows, "cod_luna long, cuenta long, archivo string, creado_el timestamp_ntz").write.parquet(f"{tmp_path}/asignaciones.parquet")
    st = Staging(spark, str(tmp_path))
    want = staged_assignments(st.assignment_batches(numbered=False))
    assert sorted(map(str, st.assignments().collect())) == sorted(map(str, want.collect()))
    since = {r.archivo: r.fecha_asignacion for r in st.assignments(since=again).collect()}
    assert since == {"A": first, "B": again}
