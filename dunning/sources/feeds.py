"""Typed scans of the raw feeds, the campaign calendar, lookups and the run log.

Each feed is read with its declared schema, so a file that drifts from the
declared schema fails at the scan instead of deep inside a job, and Parquet can
prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, TS, DT, B = StringType(), LongType(), DoubleType(), TimestampNTZType(), DateType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "calendario": _schema(
        ("ARCHIVO", S), ("CANT_COD_LUNA_UNIQUE", L), ("CANTCUENTA", L), ("FECHA_ASIGNACION", DT),
        ("FECHA_TRANDEUDA", DT), ("VENCIMIENTO", L), ("FECHA_CIERRE", DT), ("FECHA_CIERRE_PLANIFICADA", DT),
        ("FECHA_CREACION", TS), ("FECHA_ACTUALIZACION", TS),
    ),
    "asignaciones": _schema(
        ("cod_luna", L), ("cuenta", L), ("archivo", S), ("cliente", S), ("telefono", S), ("negocio", S),
        ("tramo_gestion", S), ("zona", S), ("min_vto", DT), ("fraccionamiento", S), ("creado_el", TS),
    ),
    "deudas": _schema(
        ("cod_cuenta", S), ("nro_documento", S), ("monto_exigible", D), ("archivo", S), ("creado_el", TS),
    ),
    "gestiones_bot": _schema(
        ("document", S), ("date", TS), ("management", S), ("sub_management", S), ("compromiso", S),
        ("fecha_compromiso", TS), ("weight", L),
    ),
    "gestiones_humanas": _schema(
        ("document", S), ("date", TS), ("nombre_agente", S), ("management", S), ("sub_management", S),
        ("n3", S), ("monto_compromiso", D), ("fecha_compromiso", DT), ("weight", L),
    ),
    "gestiones_legado": _schema(
        ("document", S), ("date", TS), ("agent", S), ("management", S), ("sub_management", S),
        ("compromise", S), ("weight", L),
    ),
    "pagos": _schema(("nro_documento", S), ("fecha_pago", DT), ("monto_cancelado", D)),
    "homologacion_bot": _schema(
        ("bot_management", S), ("bot_sub_management", S), ("bot_compromiso", S),
        ("contactabilidad_homologada", S), ("es_pdp_homologado", L),
    ),
    "homologacion_humana": _schema(("management", S), ("contactabilidad", S), ("pdp", S)),
    "homologacion_usuarios": _schema(("usuario", S)),
    "registro_ejecuciones": _schema(
        ("timestamp", TS), ("stage_name", S), ("fecha_proceso", DT), ("status", S), ("records_processed", L),
        ("duration_seconds", D), ("message", S), ("execution_parameters", S),
    ),
}


def read_feed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Scan one feed at ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Feeds:
    """The feeds of one folder, ``<folder>/<name>.parquet``, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, name, self.path(name))

    @property
    def calendar(self) -> DataFrame:
        return self.read("calendario")

    @property
    def assignments(self) -> DataFrame:
        return self.read("asignaciones")

    @property
    def debts(self) -> DataFrame:
        return self.read("deudas")

    @property
    def bot(self) -> DataFrame:
        return self.read("gestiones_bot")

    @property
    def human(self) -> DataFrame:
        return self.read("gestiones_humanas")

    @property
    def legacy(self) -> DataFrame:
        return self.read("gestiones_legado")

    @property
    def payments(self) -> DataFrame:
        return self.read("pagos")

    @property
    def bot_map(self) -> DataFrame:
        return self.read("homologacion_bot")

    @property
    def human_map(self) -> DataFrame:
        return self.read("homologacion_humana")

    @property
    def users(self) -> DataFrame:
        return self.read("homologacion_usuarios")

    @property
    def run_log(self) -> DataFrame:
        return self.read("registro_ejecuciones")
