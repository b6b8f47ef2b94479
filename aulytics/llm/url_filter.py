"""Judging page URLs by host and path rules and by a list of unwanted URLs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulytics.session import cut_lineage

#: Bits set for each listed URL, all in one 64-bit block of the filter.
PROBES = 6
#: Listed URLs per block; about one URL in 600 passes by chance.
URLS_PER_BLOCK = 4
#: Blocks that are sent to every task (16 bytes each); larger filters are joined by shuffle.
BROADCAST_BLOCKS = 4_000_000

_TRACKING = r"(?i)(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Without scheme, ``www.``, fragment, tracking parameters and closing slash.
    """
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"\A{_TRACKING}\z"))), "&")
    return F.concat(F.regexp_replace(host, r"\Awww\.", ""), F.regexp_replace(path, r"/+\z", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def rule_for(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules (``host/path`` to verdict) that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))


def _place(url: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a URL and its bits there."""
    block = F.pmod(F.xxhash64(url), F.lit(blocks))
    bits = F.xxhash64(url, F.lit(1))
    ones = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(PROBES)]
    return block, reduce(Column.bitwiseOR, ones)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Mapping[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every page by its URL.

    The longest fitting rule decides.  Without one, a page is blocked if its
    canonical URL is that of a listed one (column ``url`` of ``listed``).  A
    blocked Bloom filter of the list lets few other pages through to the exact
    join, so most pages are never shuffled.  A null URL or one without ``://``
    has an empty host and path and is allowed.  Returns one row per input row.
    """
    wanted = cut_lineage(listed.select(canonical_url(F.col("url")).alias("listed_url")).where("listed_url != ''").distinct())
    blocks = wanted.count() // URLS_PER_BLOCK + 1
    block, bits = _place(F.col("listed_url"), blocks)
    table = wanted.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("filter"))
    if blocks <= BROADCAST_BLOCKS:
        table = F.broadcast(table)

    judged = (pages.select(F.col(id_column), F.col(url_column).alias("_url")).withColumns(dict(zip(("host", "path"), url_parts(F.col("_url")), strict=True)))
              .withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
              .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)))
    block, bits = _place(F.col("_canonical"), blocks)
    sifted = (judged.withColumn("_canonical", F.when(F.col("rule").isNull(), canonical_url(F.col("_url"))))
              .withColumns({"block": block, "_bits": bits}).join(table, "block", "left")
              .withColumn("_maybe", F.coalesce(F.col("_canonical").isNotNull() & (F.col("filter").bitwiseAND(F.col("_bits")) == F.col("_bits")), F.lit(False))))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None).cast("map<string,string>")
    columns = [id_column, "host", "path", "rule"]
    clear = sifted.where(~F.col("_maybe")).select(*columns, F.coalesce(F.try_element_at(verdicts, F.col("rule")), F.lit("allow")).alias("verdict"))
    hits = (sifted.where("_maybe").join(wanted, F.col("_canonical") == F.col("listed_url"), "left")
            .select(*columns, F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow").alias("verdict")))
    return clear.union(hits)
