"""Extract the main text of web pages by removing their site's template.

Content repeated across a site's pages is treated as its template, regardless of markup. Every element subtree is
hashed, the hashes are counted per host, and subtrees that recur on many of the host's pages are removed. Counting
cannot detect page-specific boilerplate, such as comments, or boilerplate on hosts with few pages. Those cases rely on
the page's own markup.

Pages are read twice and never stored in parsed form. If the templates are small enough for Spark to broadcast, only
hashes are shuffled. Otherwise pages are joined to them by host, and skewed hosts are split.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from rollbook.llm.columns import flatten_row_result
from rollbook.llm.html_outline import Subtree, outline
from rollbook.llm.tasks import repartition_if_small, make_text_udf
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize, release

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)

# Sentinel emitted once per page alongside its subtree keys, which are never negative.
_PAGE_ROOT_KEY = -1
_PAGE_SUMMARY_SCHEMA = (
    "struct<content: bigint, subtrees: array<struct<subtree: bigint, parent: bigint>>>"
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MENU_LINK_DENSITY = 0.8


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum number (``pages``) and fraction (``share``) of a host's pages for a subtree to count as recurring."""

    pages: int
    share: float

    def reached(self, pages: Column, host_pages: Column) -> Column:
        return (pages >= self.pages) & (pages / host_pages >= self.share)


def find_templates(
    pages: DataFrame,
    outside_article: RecurrenceThreshold = RecurrenceThreshold(3, 0.002),
    in_article: RecurrenceThreshold = RecurrenceThreshold(5, 0.8),
) -> DataFrame:
    """Return each ``host`` that has recurring subtrees, with their sorted keys as ``template``.

    The threshold is low outside the article, where sites rotate menus and ads, and high inside it, where a repeated
    paragraph is usually real content. Pages are deduplicated by main text so that copies of an article are not
    mistaken for a template. Pages with no host in their ``url`` are ignored. Each key must appear on a minimum
    ``share`` of the pages, so template size does not grow with the host's page count.
    """
    summarize_udf = make_text_udf(
        pages.sparkSession, _summarize_pages, _PAGE_SUMMARY_SCHEMA
    )
    # A subtree that always has the same parent is removed with that parent, so it needs no entry of its own.
    has_one_parent = (F.min("parent") == F.max("parent")) & (
        F.min("parent") != _PAGE_ROOT_KEY
    )
    counts = materialize(
        repartition_if_small(pages.select(_extract_host(), "html"))
        .filter("host IS NOT NULL")
        .select("host", summarize_udf("html").alias("page"))
        .select("host", "page.content", inline("page.subtrees"))
        .groupBy("host", "subtree")
        .agg(count_distinct("content").alias("pages"), has_one_parent.alias("implied"))
        .filter(
            (col("pages") >= min(outside_article.pages, in_article.pages))
            & ~col("implied")
        )
    )
    host_counts = counts.filter(col("subtree") == _PAGE_ROOT_KEY).select(
        "host", col("pages").alias("host_pages")
    )
    recurs_inside, recurs_outside = (
        threshold.reached(col("pages"), col("host_pages"))
        for threshold in (in_article, outside_article)
    )
    templates = materialize(
        lookup_join(
            counts.filter(col("subtree") != _PAGE_ROOT_KEY),
            host_counts,
            "host",
            "inner",
        )
        .filter(when(col("subtree") % 2 == 1, recurs_inside).otherwise(recurs_outside))
        .groupBy("host")
        .agg(sort_array(collect_list("subtree")).alias("template"))
    )
    release(counts)
    return templates


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's main ``text`` and ``n_template_subtrees``, the number of subtrees matching its host's template.

    ``pages`` must have ``url`` and ``html`` columns. By default, ``templates`` are computed from ``pages``. The text
    contains the page's blocks in document order, with character references decoded and whitespace collapsed. It is
    empty if the HTML is null or has no main text. Malformed markup is parsed on a best-effort basis, and duplicate
    pages each produce an output row.
    """
    templates = find_templates(pages) if templates is None else templates
    extract_udf = make_text_udf(
        pages.sparkSession,
        _extract_pages,
        "struct<text: string, n_template_subtrees: int>",
    )
    joined = lookup_join(
        repartition_if_small(pages).select(_extract_host(), struct("*").alias("row")),
        templates,
        "host",
    )
    return flatten_row_result(
        joined.select("row", extract_udf("row.html", "template").alias("result"))
    )


def main_text(
    runs: list[str], subtrees: list[Subtree], recurring: Collection[Subtree] = ()
) -> str:
    """Return the text without ``recurring`` subtrees or labelled boilerplate, limited to the article if present."""
    n_chars = max((node.n_chars for node in subtrees), default=0)

    def count_enclosing(nodes: Iterable[Subtree]) -> list[int]:
        deltas = [0] * (len(runs) + 1)
        for node in nodes:
            deltas[node.first] += 1
            deltas[node.stop] -= 1
        return list(accumulate(deltas))

    def is_boilerplate(each: Subtree) -> bool:
        wraps_page = (
            each.holds_content
            and 2 * each.n_chars > n_chars
            and each.tag not in ("header", "nav")
        )
        return each.role == "furniture" and not wraps_page

    # An article's header is also boilerplate, except for its title.
    titles = count_enclosing(
        node for node in subtrees if node.tag == "h1" and node.in_article
    )
    boilerplate = count_enclosing(filter(is_boilerplate, subtrees))
    template = count_enclosing(recurring)
    headers = count_enclosing(
        node
        for node in subtrees
        if is_boilerplate(node) and node.in_article and node.holds_content
    )
    content_indices = [
        i
        for i in range(len(runs))
        if not template[i] and boilerplate[i] <= bool(titles[i]) * headers[i]
    ]
    for role in ("article", "main"):
        region = count_enclosing(node for node in subtrees if node.role == role)
        if words := "".join(
            runs[i] if region[i] else " " for i in content_indices
        ).split():
            return " ".join(words)
    menus = count_enclosing(filter(_is_link_list, subtrees))
    return " ".join("".join(runs[i] for i in content_indices if not menus[i]).split())


def _is_link_list(each: Subtree) -> bool:
    may_be_content = (
        each.tag in _HEADING_TAGS or each.tag == "body" or each.holds_content
    )
    return each.n_link_chars > _MENU_LINK_DENSITY * each.n_chars and not may_be_content


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host")


def _subtree_key(subtree: Subtree) -> int:
    """Return a non-negative key derived from the digest, with the low bit set if the subtree is inside an article."""
    return subtree.digest >> 2 << 1 | subtree.in_article


def _parent_key(subtree: Subtree) -> int:
    parent = subtree.parent
    return (
        _subtree_key(parent)
        if parent.is_listed and parent.in_article == subtree.in_article
        else _PAGE_ROOT_KEY
    )


def _summarize_pages(pages: pa.Array) -> list[tuple[int, list[tuple[int, int]]]]:
    summaries = []
    for runs, subtrees in map(outline, pages.to_pylist()):
        content_hash = xxh3_64_intdigest(main_text(runs, subtrees).encode()) >> 1
        keys = {
            (_PAGE_ROOT_KEY, _PAGE_ROOT_KEY),
            *((_subtree_key(node), _parent_key(node)) for node in subtrees),
        }
        summaries.append((content_hash, list(keys)))
    return summaries


def _extract_pages(pages: pa.Array, templates: pa.Array) -> list[tuple[str, int]]:
    extracted = []
    for (runs, subtrees), template in zip(map(outline, pages.to_pylist()), templates):
        recurring = []
        if template.is_valid:
            template_keys = template.values.to_numpy()
            keys = np.array([_subtree_key(node) for node in subtrees], np.int64)
            recurring = list(
                compress(
                    subtrees,
                    template_keys.take(
                        np.searchsorted(template_keys, keys), mode="clip"
                    )
                    == keys,
                )
            )
        extracted.append((main_text(runs, subtrees, recurring), len(recurring)))
    return extracted
