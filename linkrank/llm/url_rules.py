"""Judge urls by a list of host and path rules.

A blocked Bloom filter over the listed rules looks at every host suffix and path
prefix a url could match; one 64-bit word per lookup decides. Only possible hits
go on to an exact hash join with the list, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import lower_ascii, read_table, saved, text_of
from linkrank.operators.skew import join_facts

#: 64-bit blocks of the filter: half a megabyte, whatever the length of the list. A
#: longer list lets more urls through to the exact join and changes no result.
BLOCKS = 1 << 16
BITS_PER_KEY = 4

#: ``(host and path, verdict)``; a rule without a host can't match.
DEFAULT_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
NOT_LISTED = "allow"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.regexp_extract(text_of(url), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(text_of(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rules_frame(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules given as ``host/path`` text: ``rule_host, rule_path, verdict``."""
    rule = F.col("rule")
    return spark.createDataFrame(list(rules), "rule string, verdict string").select(
        lower_ascii(F.regexp_extract(rule, "(?s)^[^/]*", 0)).alias("rule_host"),
        F.regexp_extract(rule, "(?s)^[^/]*(.*)$", 1).alias("rule_path"),
        "verdict",
    )


def _key_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block number and bit mask of each 64-bit key."""
    keys = keys.astype(np.uint64)
    mask = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_KEY):
        mask |= np.uint64(1) << ((keys >> np.uint64(20 + 6 * i)) & np.uint64(63))
    return (keys & np.uint64(BLOCKS - 1)).astype(np.int64), mask


def _block_masks(keys: pd.Series) -> pd.DataFrame:
    block, mask = _key_bits(keys.to_numpy())
    return pd.DataFrame({"block": block, "mask": mask.view(np.int64)})


def blocked_bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter over a column ``key`` of hashes: one 64-bit word per block.

    Words are combined on the executors; at most ``BLOCKS`` of them reach the driver.
    """
    masks = F.pandas_udf(_block_masks, "block bigint, mask bigint")
    words = (
        keys.select(masks("key").alias("m"))
        .groupBy("m.block")
        .agg(F.bit_or("m.mask").alias("word"))
        .toPandas()
    )
    blocks = np.zeros(BLOCKS, np.uint64)
    blocks[words["block"].to_numpy(np.int64)] = words["word"].to_numpy(np.int64).view(np.uint64)
    return blocks


def _possible_rules(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Each host suffix with each path prefix that could be a rule."""
    parts = F.split(host, r"\.", -1)
    hosts = F.transform(
        F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    paths = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.char_length(path)),
        lambda n: F.substring(path, 1, n),
    )
    return F.flatten(
        F.transform(
            hosts,
            lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p.alias("path"))),
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", id_col: str = "page_id"
) -> DataFrame:
    """Every page with its verdict: ``page, host, path, rule, verdict``.

    ``page`` is the whole input row. ``rules`` has ``rule_host, rule_path, verdict``; a
    rule fits its host and all subdomains if the path starts with the rule's path.
    The longest rule wins, then the one with the longer host; of equal rules with
    different verdicts, ``block`` wins. Urls without a rule get ``allow`` and a null
    rule, as do null urls and urls without ``://``, whose host and path are empty.
    Repeated rows are judged each on their own; an empty table gives an empty result.
    Each address is judged once. An address or a rule that very many pages share is
    spread over all tasks.
    """
    rules = (
        rules.filter("rule_host <> ''")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("verdict"))
    )
    # Both lists are bounded by the longest rule, not by the number of rules.
    shapes = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\.", -1))).alias("labels"),
        F.collect_set(F.char_length("rule_path")).alias("lengths"),
    ).first()
    url = F.col("page").getField(url_col)
    judged = pages.select(F.struct("*").alias("page")).select(
        "page", url_host(url).alias("host"), url_path(url).alias("path")
    )
    if not shapes.labels:
        return judged.select(
            "page", "host", "path", F.lit(None).cast("string").alias("rule"),
            F.lit(NOT_LISTED).alias("verdict"),
        )
    blocks = pages.sparkSession.sparkContext.broadcast(
        blocked_bloom_filter(rules.select(F.xxhash64("rule_host", "rule_path").alias("key")))
    )

    def is_listed(keys: pd.Series) -> pd.Series:
        block, mask = _key_bits(keys.to_numpy())
        return pd.Series((blocks.value[block] & mask) == mask)

    possible = _possible_rules(F.col("host"), F.col("path"), sorted(shapes.labels), sorted(shapes.lengths))
    address, rule_key = ["host", "path"], ["rule_host", "rule_path"]
    addresses = saved(judged.groupBy(*address).agg(F.count(F.lit(1)).alias("pages")), "addresses")
    hits = saved(
        addresses.select(*address, F.explode(possible).alias("r"))
        .filter(F.pandas_udf(is_listed, "boolean")(F.xxhash64("r.host", "r.path")))
        .select(*address, F.col("r.host").alias("rule_host"), F.col("r.path").alias("rule_path")),
        "possible-rules",
    )
    used = hits.groupBy(*rule_key).agg(F.count(F.lit(1)).alias("uses")).join(rules, rule_key)
    rule = F.concat("rule_host", "rule_path")
    fits = F.struct(
        F.char_length(rule), F.char_length("rule_host"), rule.alias("rule"), F.col("fact.verdict").alias("verdict")
    )
    best = (
        join_facts(hits, used, rule_key, "uses", address)
        .filter("fact IS NOT NULL")
        .groupBy(*address)
        .agg(F.max(fits).alias("best"))
    )
    decided = saved(addresses.join(best, address, "left"), "judged-addresses")
    return join_facts(judged, decided, address, "pages", [f"page.{id_col}"]).select(
        "page",
        *address,
        F.col("fact.best.rule").alias("rule"),
        F.coalesce("fact.best.verdict", F.lit(NOT_LISTED)).alias("verdict"),
    )


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its url's host and path, the rule that decides, and the verdict."""
    return judge_urls(
        read_table(spark, tables_dir, "pages"), rules_frame(spark, DEFAULT_RULES)
    ).select("page.page_id", "host", "path", "rule", "verdict")
