"""Judge URLs by listed sites and paths, behind a blocked Bloom filter.

A listed rule, a host and a path prefix, fits the host and its subdomains.  For
each distinct host and path the rules that could fit are its host suffixes
joined with its path prefixes.  A Bloom filter of the listed rules, in
which every key sets its bits within one 64-bit block, turns most of them away
with one lookup; what passes meets the rules in an exact join, which removes
false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.sources.tables import read_table

MAX_BLOCKS = 1 << 20  # 64-bit blocks, so the filter takes 8 MB at most
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]

URL_RULES_SQL = """
WITH rules(host, path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*')
                ELSE '' END AS raw_host,
           CASE WHEN contains(url, '://')
                THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*([^?#]*)', 1)
                ELSE '' END AS path
    FROM pages),
hosts AS (
    SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path
    FROM parts)
SELECT h.page_id, h.host, h.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM hosts h LEFT JOIN rules r
  ON (h.host = r.host OR ends_with(h.host, '.' || r.host)) AND starts_with(h.path, r.path)
GROUP BY h.page_id, h.host, h.path
"""


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#``
    or the end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bits_of(key: Column) -> Column:
    """The bits that ``key`` sets in its block."""
    draw = F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(BITS_PER_KEY)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits when the host is the rule's or a subdomain of it and the path starts
    with the rule's; the longest fitting rule wins, the longer host first
    among equals, and block wins over allow for one rule listed twice.  Pages
    without a fitting rule get ``default`` and a NULL rule, as does a NULL
    url.  Rules with a NULL are ignored.  Columns of these names are replaced;
    all rows stay.
    """
    listed = (rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna()
                   .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("rule_verdict"))
                   .withColumn("key", F.concat_ws("\n", "rule_host", "rule_path")))
    shape = listed.agg(F.count("*").alias("n"), F.collect_set(F.length("rule_path")).alias("lengths")).first()
    # As many lengths as a path can have, whatever the number of rules.
    lengths = F.array(*[F.lit(n) for n in sorted(shape.lengths)]).cast("array<int>")
    blocks = min(MAX_BLOCKS, shape.n // KEYS_PER_BLOCK + 1)
    bloom = listed.groupBy(block_of(F.col("key"), blocks).alias("block")).agg(F.bit_or(bits_of(F.col("key"))).alias("word"))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*[f"`{c}`" for c in kept], url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    possible = (judged.select("host", "path").distinct()
                      .select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
                      .select("host", "path", "suffix", F.explode("starts").alias("start"))
                      .select("host", "path", F.concat_ws("\n", "suffix", "start").alias("key")))
    passed = (possible.withColumn("block", block_of(F.col("key"), blocks)).join(F.broadcast(bloom), "block")
                      .withColumn("bits", bits_of(F.col("key")))
                      .filter(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits")))
    best = (passed.join(listed, "key").groupBy("host", "path")
                  .agg(F.max(F.struct((F.length("key") - 1).alias("size"), F.length("rule_host").alias("host_size"),
                                      F.concat("rule_host", "rule_path").alias("rule"),
                                      F.col("rule_verdict").alias("verdict"))).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
                  .select(*[F.col(f"`{c}`") for c in kept], "host", "path", F.col("best.rule").alias("rule"),
                          F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
