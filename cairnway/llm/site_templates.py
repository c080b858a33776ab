"""Extract the main text of web pages by removing site template boilerplate.

DOM subtrees are hashed and counted per host. If a subtree repeats, so do all its descendants, so
only the innermost subtree around each text block needs counting. Boilerplate that repetition cannot
reveal, such as user comments or the menu of a single-page host, is detected from its markup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm import html_blocks
from cairnway.llm.arrays import make_text_udf
from cairnway.llm.columns import once
from cairnway.llm.html_blocks import IN_ARTICLE, IN_BODY, IN_MAIN, IN_WRAPPED_ARTICLE
from cairnway.llm.url_filter import extract_host
from cairnway.operators.joins import LookupTable, lookup_join
from cairnway.sources.scratch import ScratchTable


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for treating a subtree as part of a host's template. Duplicate pages count once.

    A subtree must appear on at least ``min_pages`` pages and a ``share`` fraction of the host's
    pages. Inside an element marked as the article or main content, ``content_pages`` and
    ``content_share`` apply instead.

    Ads and teasers rotate, so each one is rare. At layout positions where recurring subtrees make
    up at least ``content_share`` of all occurrences, a lower threshold applies: ``rotating_share``
    of the host's pages, or ``rotating_pages`` pages regardless of host size.
    """

    min_pages: int = 3
    share: float = 0.4
    content_pages: int = 8
    content_share: float = 0.8
    rotating_share: float = 0.01
    rotating_pages: int = 8


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` for each row of ``pages``.

    ``text`` holds the remaining blocks of the full ``html``, one per line, with character
    references decoded and whitespace collapsed. It is empty if the HTML is null or no blocks
    remain. Pages without a host have no template, null IDs pass through, and other columns are
    ignored. Each page is parsed once, and only hashes are shuffled for counting.
    """
    parse = make_text_udf(
        html_blocks.page_blocks, f"array<struct<{html_blocks.BLOCK_FIELDS}>>"
    )
    parsed_df = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        parse("html").alias("blocks"),
    )
    parsed_df = ScratchTable(parsed_df, compression="zstd").keep()
    hashed_df = parsed_df.withColumn("outline", F.xxhash64("blocks.subtree"))
    templates_df = _templates_by_outline(hashed_df, _find_templates(parsed_df, rule))
    template = F.coalesce("template", F.array())
    content_blocks = F.filter(
        "blocks", lambda block: ~F.array_contains(template, block["subtree"])
    )
    return (
        lookup_join(hashed_df, templates_df, ["host", "outline"], "left")
        .withColumn("own", content_blocks)
        .select(
            "page_id",
            "url",
            F.array_join(_select_main_blocks(F.col("own"))["text"], "\n").alias("text"),
            (F.size("blocks") - F.size("own")).cast("long").alias("n_template_blocks"),
        )
    )


def _templates_by_outline(hashed_df: DataFrame, templates: LookupTable) -> DataFrame:
    """Collect ``template`` subtrees per host and outline, so array size is bounded by page size."""
    subtree = F.explode(F.array_distinct("blocks.subtree")).alias("subtree")
    return (
        templates.join(
            hashed_df.select("page_id", "host", "outline", subtree), "left_semi"
        )
        .groupBy("host", "outline")
        .agg(F.collect_set("subtree").alias("template"))
    )


def _find_templates(parsed_df: DataFrame, rule: TemplateRule) -> LookupTable:
    """Build a lookup table of template subtrees, keyed by ``host`` and ``subtree``."""
    outlines_df = parsed_df.where(F.col("host") != "").select(
        "host", "blocks.subtree", "blocks.place", "blocks.zone"
    )
    outlines_df = outlines_df.where(F.size("subtree") > 0).distinct()
    hosts_df = outlines_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    page = F.xxhash64("subtree", "place", "zone").alias("page")
    subtrees_df = (
        outlines_df.select(
            "host", page, F.arrays_zip("subtree", "place", "zone").alias("blocks")
        )
        .select("host", "page", F.inline("blocks"))
        .groupBy("host", "subtree")
        .agg(
            F.count_distinct("page").alias("pages"),
            F.min("place").alias("place"),
            (F.max("zone") >= IN_MAIN).alias("in_content"),
        )
    )
    n_pages = F.col("pages")
    page_share = F.col("pages") / F.col("host_pages")
    is_frequent = (page_share >= rule.rotating_share) | (n_pages >= rule.rotating_pages)
    is_recurring = ~F.col("in_content") & (n_pages >= rule.min_pages) & is_frequent
    is_sitewide = (n_pages >= rule.content_pages) & (page_share >= rule.content_share)
    is_static = is_sitewide | (is_recurring & (page_share >= rule.share))
    with ScratchTable(
        lookup_join(subtrees_df, hosts_df, ["host"]), compression="zstd"
    ) as stats_df:
        positions_df = (
            stats_df.groupBy("host", "place")
            .agg(
                (F.sum(F.when(is_recurring, n_pages)) / F.sum(n_pages)).alias(
                    "recurring_share"
                )
            )
            .where(F.col("recurring_share") >= rule.content_share)
        )
        candidates_df = stats_df.where(is_recurring & ~is_static)
        rotating_df = lookup_join(
            candidates_df, positions_df, ["host", "place"], "left_semi"
        )
        templates_df = stats_df.where(is_static).unionByName(rotating_df)
        return LookupTable.pinned(
            templates_df.select("host", "subtree"), ["host", "subtree"]
        )


def _select_main_blocks(blocks: Column) -> Column:
    """Select the article's blocks, falling back to the main element and then the body.

    Body blocks that are mostly links are dropped as navigation. If articles nested in boilerplate
    elements have far more text than the remaining body, those elements are treated as wrappers and
    the nested articles are selected instead.
    """

    def in_zone(zone: int) -> Column:
        return F.filter(blocks, lambda block: block["zone"] == zone)

    def count_chars(zone_blocks: Column) -> Column:
        return F.aggregate(
            zone_blocks, F.lit(0), lambda acc, block: acc + F.length(block["text"])
        )

    def select_blocks(zone: Column) -> Column:
        body = F.filter(
            in_zone(IN_BODY), lambda b: 2 * b["link_chars"] <= F.length(b["text"])
        )
        wrapped_articles = in_zone(IN_WRAPPED_ARTICLE)
        return (
            F.when(zone == IN_ARTICLE, in_zone(IN_ARTICLE))
            .when(zone == IN_MAIN, in_zone(IN_MAIN))
            .when(
                count_chars(wrapped_articles) > 4 * count_chars(body), wrapped_articles
            )
            .otherwise(body)
        )

    return once(F.array_max(blocks["zone"]), select_blocks)
