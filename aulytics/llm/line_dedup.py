"""Removing runs of lines that repeat elsewhere in the corpus.

Every line gets an id (its hash), and prefix doubling names the runs of 2, 4,
8 ... lines that start at each line from the names of their halves.  Two such
names that overlap name a run of any length, as in a suffix array built by
doubling.  Positions with equal names share at least that many lines: they are
one longest-common-prefix interval.  They are grouped, not sorted, since only
equality counts.  Overlapping intervals of later copies join to maximal
repeated runs, which are removed; the earliest copy stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulytics.session import cut_lineage

#: A repeated run is removed when it has at least this many characters.
MIN_RUN_CHARS = 100

_DOC = ["_doc", "_body"]
_NEWLINE = "\n"


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.withColumns({"_doc": F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))), "_body": F.xxhash64(text)})


def _lines(keyed: DataFrame, text_column: str) -> DataFrame:
    """One row per line; repeated rows of a document count once."""
    return (keyed.select(*_DOC, F.posexplode(F.split(F.coalesce(F.col(text_column), F.lit("")), _NEWLINE)).alias("pos", "line"))
            .select(*_DOC, "pos", F.xxhash64("line").alias("line_id"), (F.length("line") + 1).alias("size"))
            .repartition(*_DOC).dropDuplicates([*_DOC, "pos"]))


def _least_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """The shortest runs with ``min_chars`` characters from each line on and up to each line: first line, length, name.

    Which lines they take depends only on their contents, so all copies of a
    text agree on them, and together they cover every repeated run that is
    long enough.
    """
    by_document = Window.partitionBy(*_DOC)
    order = by_document.orderBy("pos")
    levels = range(min_chars.bit_length())  # every line has a character at least, its line break
    named = lines.withColumn("upto", F.sum("size").over(order)).withColumn("begin", F.col("upto") - F.col("size"))
    named = named.withColumn("from0", F.col("line_id"))
    for k in levels[1:]:
        half = F.col(f"from{k - 1}")
        named = named.withColumn(f"from{k}", F.xxhash64(half, F.lead(half, 1 << (k - 1)).over(order)))
    heads = F.array(*[F.col(f"from{k}") for k in levels])
    tails = F.array(*[F.lag(f"from{k}", (1 << k) - 1).over(order) for k in levels])
    named = named.select(*_DOC, "pos", "begin", "upto", heads.alias("heads"), tails.alias("tails"))
    ahead = by_document.orderBy("begin").rangeBetween(0, min_chars - 1)
    back = by_document.orderBy("upto").rangeBetween(1 - min_chars, 0)

    def run(first: Column, length: Column, chars: Column, heads: Column, tails: Column) -> Column:
        level = F.floor(F.log2(length)).cast("int")
        name = F.xxhash64(length, F.get(heads, level), F.get(tails, level))
        return F.when(chars >= min_chars, F.struct(first.alias("pos"), length.alias("length"), name.alias("name")))

    onward = named.withColumns({"n_ahead": F.count(F.lit(1)).over(ahead).cast("int"),
                                "last": F.last(F.struct("upto", "tails")).over(ahead)})
    both = onward.withColumns({"n_back": F.count(F.lit(1)).over(back).cast("int"),
                               "first": F.first(F.struct("begin", "heads")).over(back)})
    runs = F.array(run(F.col("pos"), F.col("n_ahead"), F.col("last.upto") - F.col("begin"), F.col("heads"), F.col("last.tails")),
                   run(F.col("pos") - F.col("n_back") + 1, F.col("n_back"), F.col("upto") - F.col("first.begin"),
                       F.col("first.heads"), F.col("tails")))
    return both.select(*_DOC, F.explode(F.array_distinct(F.array_compact(runs))).alias("run")).select(*_DOC, "run.*")


def repeated_runs(lines: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Runs of lines that also start earlier in the corpus: document, first line, number of lines.

    Every run of at least ``min_chars`` characters (line breaks included) is
    covered.  Earlier means a smaller document id, or an earlier line.
    """
    runs = cut_lineage(_least_runs(lines, min_chars))
    place = F.struct(*_DOC, "pos")
    intervals = (runs.groupBy("name", "length").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                 .where("first != last").select("name", "length", "first"))
    return runs.join(intervals, ["name", "length"]).where(place > F.col("first")).select(*_DOC, "pos", "length")


def _without(lines: Column, gone: Column) -> Column:
    """The lines between the removed positions (sorted), each slice taken once."""
    def between(parts: Column) -> Column:
        def piece(k: Column) -> Column:
            start = F.when(k == 0, 0).otherwise(F.get(gone, k - 1) + 1)
            end = F.coalesce(F.get(gone, k), F.size(parts))
            return F.slice(parts, start + 1, end - start)
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), piece))
    return F.get(F.transform(F.array(lines), between), 0)  # the outer transform binds the split lines to a name


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Documents without the lines that repeat an earlier run of lines.

    Keeps all columns and adds ``n_lines`` and ``n_removed``.  A document of
    which nothing is left has a null text; a null text counts as one empty
    line, which never repeats enough characters.  Rows that repeat an id with
    the same text are treated alike; a null id comes before all others.
    """
    keyed = _keyed(docs, id_column, text_column)
    lines = _lines(keyed, text_column)
    gone = (repeated_runs(lines, min_chars)
            .select(*_DOC, F.explode(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("pos")).distinct())
    flags = (gone.groupBy(*_DOC).agg(F.sort_array(F.collect_list("pos")).alias("_gone")))
    marked = keyed.join(flags, _DOC, "left")
    kept = _without(F.split(F.col(text_column), _NEWLINE), F.col("_gone"))
    n_lines, n_gone = F.size(F.split(F.coalesce(F.col(text_column), F.lit("")), _NEWLINE)), F.coalesce(F.size("_gone"), F.lit(0))
    new_text = (F.when(F.col("_gone").isNull(), F.col(text_column))
                .when(n_gone < n_lines, F.array_join(kept, _NEWLINE)))
    return (marked.withColumns({"n_lines": n_lines, "n_removed": n_gone, text_column: new_text})
            .drop(*_DOC, "_gone"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line removal over the whole ``documents`` table: what went and what is left of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
