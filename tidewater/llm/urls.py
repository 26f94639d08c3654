"""Block or allow URLs by a list of hosts and folders.

A listed URL is a host and a folder, such as ``example.com/de/``, and stands for all that
lies below: subdomains and deeper paths. The list may be long and most URLs are on no
list, so each URL's possible entries are first held against a Bloom filter, in which an
entry sets a few bits of one 64-bit block. A miss is certain and ends there; a hit may be
wrong, so hits are joined with the list itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import saved

#: Bits that an entry sets in its block, and entries for each block.
_BITS, _PER_BLOCK = 4, 4
#: Blocks in the filter at most, 16 bytes each when broadcast.
MAX_BLOCKS = 1 << 20


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _bits(entry: str) -> Column:
    """The bits of an entry within its block."""
    return F.expr(" | ".join(f"shiftleft(1L, cast(pmod(xxhash64({entry}, {i}), 64) as int))" for i in range(_BITS)))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` has ``rule`` (host and folder, ending in ``/``) and ``verdict``. The longest
    rule that fits decides; a URL without one has a null rule and the ``default``. URLs
    that are null or lack ``://`` have an empty host and path and fit no rule. Rows with
    one URL get one verdict. Input columns of these four names are replaced.
    """
    url = F.col(url_col)
    rules = saved(rules.select("rule", "verdict").filter("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict")), "url-rules")
    if wrong := rules.filter("rule not like '_%/'").first():
        raise ValueError(f"a rule must name a host and end in a slash: {wrong['rule']}")
    entries = rules.count()
    blocks = min(MAX_BLOCKS, entries // _PER_BLOCK + 1)
    filter_ = rules.select(F.pmod(F.xxhash64("rule"), F.lit(blocks)).alias("block"), _bits("rule").alias("bits")).groupBy("block").agg(F.expr("bit_or(bits)").alias("set"))
    # an entry has so many host labels and folders; only combinations that the list has are tried
    shapes = rules.select(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"), (F.size(F.split("rule", "/")) - 1).alias("folders")).distinct().collect()
    split = urls.select(url.alias("url")).distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).filter("host <> '' and path like '/%'")
    tried = F.array(*(
        F.when((F.size(F.split("host", r"\.")) >= s["labels"]) & (F.size(F.split("path", "/")) > s["folders"]),
               F.concat(F.substring_index("host", ".", -s["labels"]), F.substring_index("path", "/", s["folders"]), F.lit("/")))
        for s in shapes
    )) if shapes else F.expr("cast(array() as array<string>)")
    possible = split.select("url", F.explode(tried).alias("rule")).filter("rule is not null")
    possible = (
        possible.withColumn("block", F.pmod(F.xxhash64("rule"), F.lit(blocks))).join(F.broadcast(filter_), "block")
        .withColumn("bits", _bits("rule")).filter("(bits & set) = bits").select("url", "rule")
    )
    ruled = possible.join(rules, "rule").groupBy("url").agg(F.expr("max_by(struct(rule, verdict), length(rule))").alias("_ruled"))
    joined = urls.join(ruled.withColumnRenamed("url", "_url"), url == F.col("_url"), "left")
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return joined.select(*kept, host_of(url).alias("host"), path_of(url).alias("path"), F.col("_ruled.rule").alias("rule"), F.coalesce("_ruled.verdict", F.lit(default)).alias("verdict"))
