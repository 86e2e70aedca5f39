"""Find the page each link means, and rebuild the link graph with those pages.

Links carry labels, sections, padding and spellings that no title has; taken verbatim
they lead nowhere, and the rank they carry is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.titles import link_form, title_form
from linkrank.operators.skew import join_facts


def page_forms(titles: DataFrame) -> DataFrame:
    """One page per form of a title: ``form, page``.

    Of several titles with one form, the one spelled like the form is taken, else the
    first by UTF-8 bytes. Titles with an empty form can't be linked.
    """
    spelled = titles.select("title").distinct().select("title", title_form(F.col("title")).alias("form"))
    best = F.min(F.struct(F.col("title") != F.col("form"), "title"))
    return spelled.filter("form <> ''").groupBy("form").agg(best.alias("best")).select("form", "best.title")


def resolve_links(links: DataFrame, titles: DataFrame) -> DataFrame:
    """``links`` with ``page``, the title each link means, or null if it means none.

    ``links`` has ``line_id, title, pos, link`` and is read twice, so store it first.
    Rows that link to one very popular page are spread over all tasks.
    """
    formed = links.withColumn("form", link_form(F.col("link")))
    uses = formed.groupBy("form").agg(F.count(F.lit(1)).alias("uses"))
    pages = page_forms(titles).withColumnRenamed("title", "page").join(uses, "form")
    return join_facts(formed, pages, ["form"], "uses", ["line_id", "pos"]).select(
        *links.columns, F.col("fact.page").alias("page")
    )


def resolved_graph(graph: DataFrame, resolved: DataFrame) -> DataFrame:
    """Graph records ``line_id, title, links`` with every resolved link replaced by its page.

    Links that mean no page stay as they are, so positions and out-degrees do not change.
    """
    lists = resolved.groupBy("line_id", "title").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("page", "link").alias("link")))).alias("found")
    )
    without = graph.filter(F.size("links") == 0).select("line_id", "title", "links")
    return lists.select("line_id", "title", F.col("found.link").alias("links")).unionByName(without)
