"""Finding benchmark questions in documents, also with changed numbers, names and units."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulytics.llm.joins import broadcast_if_small
from aulytics.session import cut_lineage

#: Words of one template window; a shorter item is one window of its own length.
WINDOW = 8
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.5

_UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
          "meters metres kilometers miles feet inches grams kilograms pounds liters litres dollars euros cents percent").split()
_SPACE = r"[\x20\x09-\x0D]+"
#: Punctuation around words, which depends on where a passage is quoted.
_EDGES = ".,;:!?\"'()[]“”‘’«»¿¡"


def template_text(text: Column) -> Column:
    """Lower-cased text with placeholders for names, numbers and the units after them; words stay aligned."""
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;][\x20\x09-\x0D])\p{Lu}\p{Ll}+", "<name>")
    text = F.regexp_replace(F.lower(text), r"\p{N}(?:[\p{N}.,:/]*\p{N})?", "<num>")
    return F.regexp_replace(text, rf"(?<=<num>[\x20\x09-\x0D]?)(?:{'|'.join(sorted(_UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])", "<unit>")


def _words(text: Column) -> Column:
    """Words without the punctuation around them; a word of nothing else stays."""
    bare = F.transform(F.split(text, _SPACE), lambda w: F.coalesce(F.nullif(F.btrim(w, F.lit(_EDGES)), F.lit("")), w))
    return F.filter(bare, lambda w: w != "")


def _at_every_word(make: Callable[[Column, int], Column], lengths: list[int]) -> Column:
    """What ``make`` returns for the place and length of every window of ``_template``."""
    def of_length(n: int) -> Column:
        last = F.size("_template") - n
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: make(i, n))

    return F.concat(*map(of_length, lengths))


def _windows(words: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per window at every word: position, length, template hash, hash to match and the words behind placeholders.

    Windows match by their template.  Those of placeholders only, and short
    ones with more placeholders than words, say too little for that and match
    word for word; they are not ``telling``.
    """
    def window(i: Column, n: int) -> Column:
        template, raw = F.slice("_template", i + 1, n), F.slice("_raw", i + 1, n)
        slots = F.filter(F.transform(template, lambda w, k: F.when(w.startswith("<"), F.get("_raw", i + k))), lambda v: v.isNotNull())
        return F.struct(i.alias("pos"), F.lit(n).alias("n"), F.xxhash64(template).alias("probe"), F.xxhash64(raw).alias("exact"), slots.alias("slots"))

    others = [c for c in words.columns if c not in ("_raw", "_template")]
    filled = F.size("slots")
    return (words.select(*others, F.explode(_at_every_word(window, lengths)).alias("w")).select(*others, "w.*")
            .withColumn("telling", (filled < F.col("n")) & ((F.col("n") == WINDOW) | (2 * filled <= F.col("n"))))
            .withColumn("window", F.when(F.col("telling"), F.col("probe")).otherwise(F.col("exact"))).drop("exact"))


def _item_windows(items: DataFrame) -> DataFrame:
    """The windows of every item; those that are not telling only count for items without others.

    Whether a first word is a name or a unit depends on the word before it, so
    the first window is also made as it looks after a word and after a number.
    There (``quoted``) the first word has to be the item's own.
    """
    bare = F.ltrim(F.col("_text"), F.lit(" \t\n\v\f\r"))
    after = items.select("_item", bare.alias("_text"), F.explode(F.array(F.lit(""), F.lit("a "), F.lit("1 "))).alias("_before"))
    text, quoted = F.concat("_before", "_text"), F.col("_before") != ""

    def own(words: Column) -> Column:
        return F.when(quoted, F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))).otherwise(words)

    words = after.select("_item", quoted.alias("quoted"), own(_words(text)).alias("_raw"), own(_words(template_text(text))).alias("_template"))
    rows = (_windows(words.withColumn("_size", F.least(F.size("_template"), F.lit(WINDOW))), list(range(1, WINDOW + 1)))
            .where((F.col("n") == F.col("_size")) & (~F.col("quoted") | (F.col("pos") == 0))))
    one = (rows.groupBy("_item", "window", F.col("pos").alias("item_pos")).agg(F.min(F.struct("quoted", "telling", "n", "probe", F.col("slots").alias("item_slots"))).alias("w"))
           .select("_item", "window", "item_pos", "w.*"))
    any_telling = F.max(F.col("telling") & ~F.col("quoted")).over(Window.partitionBy("_item"))
    return one.withColumn("_any", any_telling).where(F.col("telling") | ~F.col("_any")).drop("_any", "telling")


def _probes(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Template hashes at every word, without the words themselves."""
    words = docs.select("_doc", _words(template_text(F.col("_text"))).alias("_template"))
    return words.select("_doc", F.explode(_at_every_word(lambda i, n: F.xxhash64(F.slice("_template", i + 1, n)), lengths)).alias("probe"))


def _consistent_windows(found: DataFrame) -> DataFrame:
    """Windows in which every value stays or becomes what most often replaces it at that place."""
    changed = found.select("_place", F.explode(F.filter("_pairs", lambda p: p["item_slots"] != p["slots"])).alias("p"))
    usual = (changed.groupBy("_place", F.col("p.item_slots").alias("old"), F.col("p.slots").alias("new")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("_place", "old").agg(F.max(F.struct("n", "new"))["new"].alias("new"))
             .groupBy("_place").agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("_usual")))
    return (found.join(usual, "_place", "left")
            .where(F.forall("_pairs", lambda p: (p["item_slots"] == p["slots"]) | (F.element_at("_usual", p["item_slots"]) == p["slots"]))))


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, possibly with other numbers, names or units.

    Both sides are reduced to templates and joined on hashes of eight template
    words.  Along one alignment of document and item, each value of the item
    either stays or becomes the value that most often replaces it; windows with
    another value don't count.  A pair is reported when the rest covers half of
    the item's windows.

    Items of fewer than eight words are found wherever those words stand, and
    items of placeholders only where they stand unchanged.

    Returns document id, item id, the item's windows, those found and their
    share.  Null or empty texts match nothing.  Items with the same template
    are reported as the smallest id; rows that repeat a document id count as
    one document.
    """
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    template = _words(template_text(F.col("_text")))
    same = F.when(F.exists(template, lambda w: ~w.startswith("<")), template).otherwise(_words(F.col("_text")))
    # of items with the same template, the one with most different values also matches copies of the others
    items = (benchmark.select(F.col(item_column).cast("long").alias("_item"), text(item_text_column).alias("_text"))
             .groupBy(same.alias("_t")).agg(F.max_by("_text", F.struct(F.size(F.array_distinct(_words(F.col("_text")))), "_text")).alias("_text"),
                                          F.min("_item").alias("_item")).drop("_t"))
    item_windows = cut_lineage(_item_windows(items))
    sizes = item_windows.groupBy("_item").agg(F.countDistinct("item_pos").alias("item_windows"))
    lengths = sorted(r["n"] for r in item_windows.select("n").distinct().collect()) or [WINDOW]
    rows = docs.select(F.col(id_column).cast("long").alias("_doc"), text(text_column).alias("_text"))

    known = broadcast_if_small(item_windows.select("probe").distinct())
    hits = cut_lineage(_probes(rows, lengths).join(known, "probe", "left_semi").select("_doc").distinct())
    suspects = rows.join(broadcast_if_small(hits.withColumnRenamed("_doc", "_hit")), F.col("_doc").eqNullSafe(F.col("_hit")), "left_semi")

    words = suspects.select("_doc", _words(F.col("_text")).alias("_raw"), _words(template_text(F.col("_text"))).alias("_template"))
    found = (_windows(words, lengths).select("_doc", "pos", "window", "slots").join(broadcast_if_small(item_windows.drop("n", "probe")), "window")
             .where(~F.col("quoted") | (F.get("slots", F.lit(0)) == F.get("item_slots", F.lit(0)))))
    place = F.struct("_doc", "_item", (F.col("pos") - F.col("item_pos")).alias("shift")).alias("_place")
    found = cut_lineage(found.select(place, "item_pos", F.arrays_zip("item_slots", "slots").alias("_pairs")))
    consistent = _consistent_windows(found).select("_place._doc", "_place._item", "item_pos")
    return (consistent.groupBy("_doc", "_item").agg(F.countDistinct("item_pos").alias("found_windows"))
            .join(sizes, "_item").withColumn("share", F.col("found_windows") / F.col("item_windows"))
            .where(F.col("share") >= MIN_SHARE)
            .select(F.col("_doc").alias(id_column), F.col("_item").alias(item_column), "item_windows", "found_windows", "share"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of ``documents`` and ``benchmark`` items that the documents hold."""
    return contaminated_pairs(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
