"""Cleaning operators: outlier filters, imputation, scaling, encoding, fills.

Statistics are scalars computed by one aggregate (or the exact-quantile
operator) and applied as literals, so each step is a narrow filter or
projection over the input.  Sequential filters work on a checkpointed input
so every pass re-reads stored rows, not the lineage that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aulytics.operators.quantiles import exact_quantiles
from aulytics.session import cut_lineage


def iqr_filter(df: DataFrame, columns: list[str], k: float = 1.5,
               materialize: bool = True) -> tuple[DataFrame, list[dict]]:
    """Keep rows within [q1 - k*iqr, q3 + k*iqr] column by column, bounds recomputed each time.

    A null value drops its row.  Returns the survivors and per-column bounds.
    """
    cur = cut_lineage(df) if materialize else df
    report = []
    for c in columns:
        q1, q3 = exact_quantiles(cur.select(c), [c], [0.25, 0.75])[c]
        if q1 is None:
            cur = cur.filter(F.lit(False))
            report.append({"column": c, "q1": None, "q3": None, "low": None, "high": None})
            continue
        iqr = q3 - q1
        low, high = q1 - k * iqr, q3 + k * iqr
        cur = cur.filter((F.col(c) >= F.lit(low)) & (F.col(c) <= F.lit(high)))
        report.append({"column": c, "q1": q1, "q3": q3, "low": low, "high": high})
    return cur, report


def zscore_filter(df: DataFrame, columns: list[str], threshold: float = 3.0,
                  materialize: bool = True) -> tuple[DataFrame, list[dict]]:
    """Keep rows with |x - mean| / sample std < threshold, column by column.

    A column whose std is 0 or undefined removes no rows.
    """
    cur = cut_lineage(df) if materialize else df
    report = []
    for c in columns:
        st = cur.agg(F.avg(F.col(c).cast("double")).alias("m"),
                     F.stddev_samp(F.col(c).cast("double")).alias("s")).collect()[0]
        m, s = st["m"], st["s"]
        report.append({"column": c, "mean": m, "std": s})
        if s is None or s == 0 or s != s:
            continue
        cur = cur.filter(F.abs((F.col(c) - F.lit(m)) / F.lit(s)) < threshold)
    return cur, report


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_features(df: DataFrame, features: list[str]) -> tuple[DataFrame, list[str]]:
    """Keep the requested columns that exist (in request order); report the missing ones."""
    present = [c for c in features if c in df.columns]
    return df.select(*present), [c for c in features if c not in df.columns]


def impute(df: DataFrame, numeric: list[str], text: list[str], strategy: str = "mean",
           fill_text: str = "unknown") -> tuple[DataFrame, dict]:
    """Fill numeric nulls with the column mean or exact median; text nulls with 'unknown'.

    Strategy 'drop' instead removes rows with a null in any of the columns.
    """
    if strategy == "drop":
        return df.na.drop(subset=numeric + text), {}
    if strategy == "mean":
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).collect()[0]
        values = {c: row[c] for c in numeric}
    elif strategy == "median":
        q = exact_quantiles(df.select(*numeric), numeric, [0.5])
        values = {c: q[c][0] for c in numeric}
    else:
        raise ValueError(f"unknown imputation strategy {strategy!r}")
    out = df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(values[c]).cast("double")).alias(c) if c in numeric
        else F.coalesce(F.col(c), F.lit(fill_text)).alias(c) if c in text
        else F.col(c) for c in df.columns])
    return out, values


def scaling_params(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: mean, population std, min, max (one aggregate pass)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stack = "stack({n}, {rows}) as (column_name, mean, std, min, max)".format(
        n=len(columns), rows=", ".join(
            f"'{c}', `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__max`" for c in columns))
    return wide.selectExpr(stack)


def _params_dict(params: DataFrame) -> dict[str, dict]:
    return {r["column_name"]: r.asDict() for r in params.collect()}


def standardize_expr(col: str, p: dict) -> F.Column:
    """(x - mean) / population std; a constant (or empty) column gives 0."""
    std = p["std"]
    if std is None or std == 0:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col).cast("double") - F.lit(p["mean"])) / F.lit(std)


def minmax_expr(col: str, p: dict) -> F.Column:
    """(x - min) / (max - min); a constant column gives 0."""
    lo, hi = p["min"], p["max"]
    if lo is None or hi is None or hi == lo:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col).cast("double") - F.lit(lo)) / F.lit(hi - lo)


def apply_standard(df: DataFrame, params: DataFrame | dict, columns: list[str]) -> DataFrame:
    p = params if isinstance(params, dict) else _params_dict(params)
    return df.select(*[standardize_expr(c, p[c]).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def fit_codes(df: DataFrame, column: str, null_text: str = "nan") -> dict[str, int]:
    """Code of each distinct value = its rank in code-point order (null read as 'nan').

    The distinct values of a categorical column are few; they are sorted on
    the driver, as any label encoder keeps its vocabulary.
    """
    vals = [r[0] for r in df.select(F.coalesce(F.col(column), F.lit(null_text)).alias("v"))
            .distinct().collect()]
    return {v: i for i, v in enumerate(sorted(vals))}


def apply_codes(df: DataFrame, column: str, codes: dict[str, int], out: str,
                null_text: str = "nan") -> DataFrame:
    """Replace values by their fitted code; a value never seen fails the job."""
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    v = F.coalesce(F.col(column), F.lit(null_text))
    code = F.when(m[v].isNull(), F.raise_error(F.concat(F.lit(f"unseen value in {column}: "), v))) \
            .otherwise(m[v])
    return df.withColumn(out, code.cast("int"))


def forward_fill(df: DataFrame, key: str, order: list[str], column: str, out: str) -> DataFrame:
    """Last non-null value of ``column`` so far within ``key`` (leading nulls stay null)."""
    w = (Window.partitionBy(key).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.last(column, ignorenulls=True).over(w))


def dedup_keep_first(df: DataFrame, subset: list[str], keep_by: str) -> DataFrame:
    """One row per distinct ``subset`` values, keeping the smallest ``keep_by``.

    A ``min`` aggregate (map-side partial), not a window: duplicates of one
    value never gather in one task.
    """
    return df.groupBy(*subset).agg(F.min(keep_by).alias(keep_by)).select(*df.columns)


def sparse_columns(df: DataFrame, columns: list[str], threshold: float = 0.5) -> list[str]:
    """Columns whose null share is strictly above the threshold."""
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count(F.col(c)).alias(c) for c in columns]).collect()[0]
    n = row["_n"]
    if not n:
        return []
    return [c for c in columns if (n - row[c]) / n > threshold]
