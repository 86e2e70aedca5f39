"""Assigning pages to wiki namespaces by the prefix before the first colon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A namespace list is wiki configuration: a few dozen rows. It is broadcast only
# below this many prefixes, a bound checked before every use.
BROADCAST_PREFIX_LIMIT = 10_000


def namespace_prefixes(namespaces: DataFrame) -> DataFrame:
    """``prefix, ns_id, name``: each namespace under its name and every alias.

    Should two namespaces claim the same prefix, the lower ``ns_id`` keeps it.
    """
    claims = namespaces.select(
        "ns_id",
        "name",
        F.explode(F.array_union(F.array(F.col("name")), F.col("aliases"))).alias("prefix"),
    )
    return claims.groupBy("prefix").agg(
        F.min_by(F.struct("ns_id", "name"), F.col("ns_id")).alias("_ns")
    ).select("prefix", F.col("_ns.ns_id").alias("ns_id"), F.col("_ns.name").alias("name"))


def assign_namespaces(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add ``ns_id`` and ``namespace`` (its name) to rows with a ``title``.

    A title is in a namespace when its text before the first ':' equals the
    namespace's name or an alias, case-sensitively; otherwise (or without a
    colon) it is in the namespace whose name is empty.
    """
    prefixes = namespace_prefixes(namespaces).filter(~F.contains("prefix", F.lit(":")))
    small = prefixes.count() <= BROADCAST_PREFIX_LIMIT
    lookup = prefixes.select(
        F.col("prefix").alias("_prefix"),
        F.col("ns_id").alias("_ns"),
        F.col("name").alias("_ns_name"),
    )
    if small:
        lookup = F.broadcast(lookup)
    main = namespaces.filter(F.col("name") == "").orderBy("ns_id").limit(1)
    # Titles without a colon get keys of their own that no prefix equals, so that they
    # don't meet in one task if the list is too long to broadcast.
    title_prefix = F.when(
        F.instr("title", ":") > 0, F.substring_index("title", ":", 1)
    ).otherwise(F.concat(F.lit(":"), "title"))
    matched = pages.withColumn("_prefix", title_prefix).join(lookup, "_prefix", "left")
    return matched.select(
        *pages.columns,
        F.coalesce(F.col("_ns"), main.select("ns_id").scalar()).alias("ns_id"),
        F.coalesce(F.col("_ns_name"), main.select("name").scalar()).alias("namespace"),
    )
