"""Allow or block web pages by host rules and a large list of known URLs.

The list may be too large to send to every task, so it is first reduced to a
blocked Bloom filter: a table of 512-bit blocks in which each listed URL
sets eight bits of one block.  Pages whose bits are not all set cannot be listed;
only the others meet the list itself, in a join that removes the false positives.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm.work import broadcast_if_small, read_table, staged

BITS_PER_URL = 16
WORDS = 8
MAX_BROADCAST_BLOCKS = 500_000
#: Hosts whose pages are all listed.
SPAM_HOSTS = ("spam-farm", "cheap-pills")
# (host, path, verdict): a rule holds for its host and all subdomains where the path starts with the rule's.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.`` or ``m.``, and path without ``.html`` and closing slashes; null if there is no host.

    Scheme, query and fragment are left out, so links to one page agree.
    """
    name = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    return F.when(name != "", F.concat(name, F.regexp_replace(path_of(url), r"(\.html)?/*$", "")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct ``n, rule, verdict`` of the longest rule that holds, or null."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("n"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in rules
    ]
    none = F.lit(None).cast("struct<n:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> list[Column]:
    """One set bit for each of the block's eight 64-bit words."""
    h = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the column ``listed``: one row ``block, w0 .. w7`` per block in use."""
    words = [b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("listed")))]
    rows = listed.select(_block(F.col("listed"), blocks).alias("block"), *words)
    return rows.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))


def judge_urls(pages: DataFrame, listed_urls: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every page.

    ``pages`` needs ``page_id`` and ``url``, ``listed_urls`` a column ``url`` of blocked ones.
    Returns ``page_id, host, path, rule, listed, verdict``.  The longest fitting rule decides;
    without one, a page is blocked if its canonical URL is listed.  Null and odd URLs have an
    empty host and path and are allowed; repeated rows and repeated list entries do not matter.
    """
    listed = staged(listed_urls.select(canonical(F.col("url")).alias("listed")).where("listed IS NOT NULL").distinct(), "listed")
    blocks = max(1, ceil(listed.count() * BITS_PER_URL / (64 * WORDS)))
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("canonical"))
    blocked = broadcast_if_small(staged(bloom_blocks(listed, blocks), "bloom-blocks"), MAX_BROADCAST_BLOCKS)
    possible = reduce(and_, (F.col(f"w{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(_bits(F.col("canonical")))))
    # a null would gather all pages without a canonical URL in one task
    block = F.coalesce(_block(F.col("canonical"), blocks), -F.pmod(F.xxhash64("page_id"), F.lit(blocks)) - 1)
    judged = judged.withColumn("block", block).join(blocked, "block", "left").withColumn("possible", F.coalesce(possible, F.lit(False)))
    # only possible hits meet the list
    hits = judged.where("possible").join(listed, F.col("canonical") == F.col("listed"), "left")
    judged = hits.unionByName(judged.where("NOT possible").withColumn("listed", F.lit(None).cast("string")))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("listed").isNotNull().alias("listed"),
        F.coalesce("found.verdict", F.when(F.col("listed").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str, spam_hosts: tuple[str, ...] = SPAM_HOSTS) -> DataFrame:
    """Judge all pages; the list holds the URLs of all pages on hosts known for spam."""
    pages = read_table(spark, data_dir, "pages")
    listed = pages.where(F.col("url").rlike(f"({'|'.join(spam_hosts)})[.]")).select("url")
    return judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict", "listed")
