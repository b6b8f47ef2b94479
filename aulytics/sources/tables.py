"""Declared schemas of the platform's source tables and how to read them.

Every job reads its inputs through :func:`read_table`, which reads Parquet
(column pruning and predicate push-down reach the scan) and keeps only the
declared columns.  :func:`check_schema` rejects drift without coercion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared column names and types of each source table.
SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", _L), ("name", _S), ("apellido", _S), ("email", _S), ("role", _S),
        ("tipo_usuario", _S), ("created_at", _TS), ("updated_at", _TS),
        ("desempeno_promedio", _D), ("asistencia_porcentaje", _D),
        ("participacion_porcentaje", _D), ("tareas_completadas", _I),
        ("tareas_pendientes", _I), ("actividad_hoy", _I)),
    "roles": _schema(("id", _L), ("name", _S), ("guard_name", _S), ("created_at", _TS)),
    "user_roles": _schema(("role_id", _L), ("model_type", _S), ("model_id", _L)),
    "assignments": _schema(
        ("id", _L), ("estudiante_id", _L), ("intentos", _I), ("fecha_inicio", _TS),
        ("fecha_entrega", _TS), ("consultas_material", _I), ("estado", _S)),
    "grades": _schema(
        ("id", _L), ("trabajo_id", _L), ("puntaje", _D), ("fecha_calificacion", _TS),
        ("created_at", _TS)),
    "attendance": _schema(
        ("id", _L), ("estudiante_id", _L), ("estado", _S), ("fecha_asistencia", _TS)),
    "activity": _schema(
        ("id", _L), ("estudiante_id", _L), ("tipo_actividad", _S),
        ("duracion_minutos", _D), ("fecha_hora", _TS), ("detalles", _S)),
    "performance": _schema(
        ("id", _L), ("estudiante_id", _L), ("promedio", _D), ("tendencia_temporal", _S),
        ("created_at", _TS)),
    "questions": _schema(
        ("id", _L), ("curso_id", _L), ("enunciado", _S), ("tipo", _S), ("nivel_bloom", _S),
        ("longitud_opciones", _I), ("created_at", _TS)),
    "risk_predictions": _schema(
        ("id", _L), ("estudiante_id", _L), ("score_riesgo", _D), ("confianza", _D),
        ("modelo", _S), ("fecha_prediccion", _TS)),
}

SOURCE_TABLES = list(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table, keeping its declared columns in declared order."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in SCHEMAS:
        df = df.select(*[f.name for f in SCHEMAS[name].fields])
    return df


def schema_problems(name: str, actual: T.StructType) -> list[str]:
    """Differences between a stored schema and the declared one (empty = ok)."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for col, typ in declared.items():
        if col not in found:
            problems.append(f"{name}: missing column {col}")
        elif found[col] != typ:
            problems.append(f"{name}: column {col} is {found[col].simpleString()}, "
                            f"declared {typ.simpleString()}")
    for col in found:
        if col not in declared:
            problems.append(f"{name}: extra column {col}")
    return problems


def check_schema(name: str, actual: T.StructType) -> None:
    problems = schema_problems(name, actual)
    if problems:
        raise ValueError("schema drift in table " + name + ": " + "; ".join(problems))


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table and fail when its stored schema drifted."""
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, df.schema)
    return df.select(*[f.name for f in SCHEMAS[name].fields])
