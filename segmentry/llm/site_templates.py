"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, and Spark counts the pages per host that contain each hash. Frequent subtrees form the
site's template and are removed regardless of their markup. Two kinds of repeated content are preserved: a whole article
served on several pages, and a paragraph shared by some of the site's articles.

Frequency cannot detect boilerplate on sites with few pages, or boilerplate that varies from page to page. Remaining
elements are therefore also removed if their markup identifies them as menus, adverts, comments or similar.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from segmentry.llm.page_tree import PROSE_TAGS, TABLE_TAGS, Element, Page, parse_page
from segmentry.llm.texts import sanitize_text
from segmentry.operators.skew import skew_join
from segmentry.workspace import checkpoint_to_parquet

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree must occur on at least ``min_pages`` pages and a ``min_share`` fraction of its host's pages. Article
    prose must reach ``prose_pages`` and ``prose_share``. ``min_share`` also limits a host's template size to the mean
    number of subtrees per page divided by ``min_share``. Disable ``use_markup`` to filter by frequency alone.
    """

    min_pages: int = 3
    min_share: float = 0.01
    prose_pages: int = 6
    prose_share: float = 0.9
    use_markup: bool = True


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))


def detect_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return one row per ``host`` that has a template.

    ``host_pages`` is the host's page count, and ``template`` pairs each subtree hash with its page count. Pages with
    the same tree and text are deduplicated before counting.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = (parse_page(html.as_py()).elements for html in batch["html"])
            hashes = [
                sorted({element.subtree for element in tree if element.size})
                for tree in trees
            ]
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "subtrees": pa.array(hashes, pa.list_(pa.int64())),
                }
            )

    with_host = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html")
    ).dropna()
    hashed = with_host.mapInArrow(hash_subtrees, "host string, subtrees array<bigint>")
    unique_pages = checkpoint_to_parquet(hashed.filter("size(subtrees) > 0").distinct())
    counts = (
        unique_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    host_counts = checkpoint_to_parquet(
        unique_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    return checkpoint_to_parquet(
        skew_join(
            counts.filter(col("count") >= rule.min_pages), host_counts, "host", "inner"
        )
        .filter(col("count") >= rule.min_share * col("host_pages"))
        .groupBy("host", "host_pages")
        .agg(collect_list(struct("subtree", "count")).alias("template"))
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``template_chars``, the number of template characters removed. Text
    blocks are separated by a blank line. Pages with null HTML or no main text yield an empty string. Pages without a
    host have no template. Pages are only shuffled if the templates are too large to broadcast.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for html, host_pages, template in zip(
                batch["html"], batch["host_pages"].to_pylist(), batch["template"]
            ):
                columns = (
                    [column.to_numpy().tolist() for column in template.values.flatten()]
                    if host_pages
                    else []
                )
                results.append(
                    extract_page_text(
                        parse_page(html.as_py()),
                        dict(zip(*columns)),
                        host_pages or 0,
                        rule,
                    )
                )
            texts = pa.array([text for text, _ in results], pa.string())
            n_removed = pa.array([count for _, count in results], pa.int64())
            yield batch.select(["page_id", "url"]).append_column(
                "text", texts
            ).append_column("template_chars", n_removed)

    with_host = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        sanitize_text("html").alias("html"),
    )
    schema = f"page_id {dict(with_host.dtypes)['page_id']}, url string, text string, template_chars bigint"
    return skew_join(with_host, detect_site_templates(pages, rule), "host").mapInArrow(
        extract_batches, schema
    )


def extract_page_text(
    page: Page, template: Mapping[int, int], host_pages: int, rule: TemplateRule
) -> tuple[str, int]:
    """Return a page's main text and the number of template characters removed from it."""

    def page_count(element: Element) -> int:
        return template.get(element.subtree, 1)

    boilerplate = _select_subtrees(
        page, lambda element: rule.use_markup and _is_boilerplate(element, page)
    )
    body = _find_article_body(page, boilerplate, page_count)
    body_path, ancestor = set(), body
    while ancestor is not None:
        body_path.add(ancestor)
        ancestor = ancestor.parent
    article_elements = _select_subtrees(
        page, lambda element: element is (body.article or body)
    )

    def is_prose(element: Element) -> bool:
        return element in article_elements and (
            element.tag in PROSE_TAGS or element.tag in TABLE_TAGS
        )

    def is_template(element: Element) -> bool:
        if element in body_path or page_count(element) in (1, page_count(body)):
            return False
        if is_prose(element) or element.tag == "h1" or "h1" in element.holds:
            return page_count(element) >= max(
                rule.prose_pages, rule.prose_share * host_pages
            )
        return True

    def is_link_list(element: Element) -> bool:
        return element.linked > 0.7 * element.size and not (
            element in body_path or is_prose(element)
        )

    template_elements = _select_subtrees(page, is_template)
    main_blocks = [
        block for block in page.blocks if block.element not in template_elements
    ]
    if rule.use_markup:
        excluded = boilerplate | _select_subtrees(page, is_link_list)
        main_blocks = [block for block in main_blocks if block.element not in excluded]
        main_blocks = [
            block
            for block in main_blocks
            if body.article is None or block.element in article_elements
        ]
    template_chars = sum(
        len(block.text) for block in page.blocks if block.element in template_elements
    )
    return "\n\n".join(block.text for block in main_blocks), template_chars


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _is_boilerplate(element: Element, page: Page) -> bool:
    """Check for boilerplate markup, exempting article wrappers such as ``<div class="with-sidebar">``."""
    if not element.is_furniture or "main" in element.holds:
        return False
    is_wrapper_tag = element.tag in ("div", "form", "section", "article")
    return not (
        is_wrapper_tag
        and {"h1", "p"} <= element.holds
        and 2 * element.size > page.elements[0].size
    )


def _find_article_body(
    page: Page, boilerplate: set[Element], page_count: Callable[[Element], int]
) -> Element:
    """Return the container with the most page-specific prose.

    Containers within ``<article>`` or ``<main>`` take priority. Ties go to the first container.
    """
    containers = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in PROSE_TAGS else element
        )
    scores = Counter({page.elements[0]: 0.0})
    for element, text, link_chars in page.blocks:
        if element not in boilerplate:
            scores[containers[element]] += (len(text) - link_chars) / page_count(
                element
            )
    return max(
        scores, key=lambda container: (container.article is not None, scores[container])
    )
