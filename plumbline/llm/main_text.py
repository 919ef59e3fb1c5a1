"""Main text extraction by removing boilerplate shared with neighbouring pages on the same site.

Pages that are adjacent in URL order usually share a template. Their lines are aligned by longest
common subsequence, and the aligned lines are removed. Diffing alone gives both false negatives (a
rotating advert is never shared) and false positives (two articles may quote the same line), so
markup takes precedence wherever it identifies an article or its surrounding boilerplate.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh32_intdigest

from plumbline.llm.alignment import longest_common_subsequence
from plumbline.llm.html_lines import FURNITURE, MAIN, Line, extract_text_lines
from plumbline.llm.rows import text_or_empty, join_findings
from plumbline.operators.joins import lookup_join
from plumbline.operators.ranking import running_totals
from plumbline.runtime import checkpoint

RESULT_SCHEMA = "text string, shared_lines int, marked_lines int"
# Query parameters that identify the session or referrer rather than the page.
_TRACKING_PARAMS = (
    r"(?i)&(?:utm_\w+|fbclid|gclid|msclkid|phpsessid|j?session_?id)=[^&]*"
)


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (one line per block) and counts of the lines removed by diffing and by markup.

    Pages are paired as lists of line hashes. Each host's distinct lists are ranked by path and
    query in balanced ranges, so skewed hosts are handled and duplicates never displace a
    neighbour. Pages whose URLs differ only in scheme, tracking parameters or fragment are not
    compared with each other.

    A page with no neighbours, such as one with a null or hostless URL, is filtered by markup
    alone. Null or empty HTML yields empty text. All rows are preserved, including duplicates.
    Other columns pass through, except that those with the same name as an output are replaced.
    """
    result_type = to_arrow_type(StructType.fromDDL(RESULT_SCHEMA))

    @F.arrow_udf(RESULT_SCHEMA)
    def remove_boilerplate(
        htmls: pa.Array, nearest: pa.Array, second_nearest: pa.Array
    ) -> pa.Array:
        results = (
            extract_page_text(
                html.as_py(),
                [
                    array("I", hashes.as_py())
                    for hashes in neighbours
                    if hashes.is_valid
                ],
            )
            for html, *neighbours in zip(htmls, nearest, second_nearest)
        )
        return pa.array(
            ((text.encode(), *counts) for text, *counts in results), result_type
        )

    normalized_url = _normalize_url(text_or_empty(url_column))
    html = text_or_empty(html_column)
    result = remove_boilerplate("html", "nearest", "second")
    columns = {field.name: result[field.name] for field in result_type}
    neighbours = _find_nearest_pages(
        pages.select(normalized_url.alias("address"), html.alias("html"))
    )
    return join_findings(
        pages, F.xxhash64(normalized_url), neighbours, columns, html=html
    )


def _normalize_url(url: Column) -> Column:
    """Parse a URL into ``host``, ``path`` and ``query``, keeping only what identifies the page."""
    url_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)\??([^#]*)"
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, url_pattern, 1)), r"^www\.", ""
    )
    path = F.btrim(F.regexp_extract(url, url_pattern, 2), F.lit("/"))
    query_params = F.concat(F.lit("&"), F.regexp_extract(url, url_pattern, 3))
    query = F.btrim(F.regexp_replace(query_params, _TRACKING_PARAMS, ""), F.lit("&"))
    return F.struct(host.alias("host"), path.alias("path"), query.alias("query"))


def _find_nearest_pages(pages: DataFrame) -> DataFrame:
    """Return the line hashes of the ``nearest`` and ``second`` neighbour for each URL ``key``.

    Duplicate pages are ranked by their first URL and share its neighbours. The candidates are the
    two distinct pages on either side, ordered by same directory first and then by distance.
    """

    @F.arrow_udf("binary")
    def hash_page_lines(htmls: pa.Array) -> pa.Array:
        hashes = (
            hash_lines(extract_text_lines(html.as_py())).tobytes() for html in htmls
        )
        return pa.array(hashes, pa.binary())

    pages_with_host = pages.select("address.*", "html").where("host != ''")
    hashed = pages_with_host.select(
        "host", "path", "query", hash_page_lines("html").alias("lines")
    )
    distinct_urls = checkpoint(
        hashed.groupBy("host", "path", "query")
        .agg(F.expr("max(lines) AS lines"))
        .withColumn("content", F.xxhash64("host", "lines"))
    )
    distinct_pages = (
        distinct_urls.groupBy("host", "content", "lines")
        .agg(F.expr("min(struct(path, query)) AS first"))
        .selectExpr("host", "content", "lines", "first.*", "1 AS page")
    )
    ranked = running_totals(distinct_pages, ["host"], ["path", "query"], ["page"])
    block_assignments = ranked.selectExpr(
        "xxhash64(host) AS site",
        "content",
        "hash(regexp_extract(path, '^(.*)/', 1)) AS folder",
        "lines",
        "page_through AS place",
        "explode(sequence((page_through - 2) DIV 64, (page_through + 2) DIV 64)) AS block",
    )
    # Each block has 64 consecutive pages, plus two on either side used only as neighbours.
    blocks = block_assignments.groupBy("site", "block").agg(
        F.expr(
            "sort_array(collect_list(struct(place, content, folder, lines))) AS pages"
        )
    )
    candidates_sql = "filter(slice(pages, greatest(at - 1, 1), 5), p -> abs(p.place - page.place) IN (1, 2))"
    sort_key_sql = "struct(p.folder != page.folder, abs(p.place - page.place), p.place, p.lines AS lines)"
    neighbours_sql = (
        f"sort_array(transform({candidates_sql}, p -> {sort_key_sql})).lines"
    )
    page_neighbours_sql = f"transform(pages, (page, at) -> struct(page.place, page.content, {neighbours_sql}))"
    neighbours_by_content = (
        blocks.selectExpr(
            "block", f"inline({page_neighbours_sql}) AS (place, content, partners)"
        )
        .where("place DIV 64 = block")
        .selectExpr(
            "content", "get(partners, 0) AS nearest", "get(partners, 1) AS second"
        )
    )
    url_keys = distinct_urls.selectExpr(
        "xxhash64(struct(host, path, query)) AS key", "content"
    )
    return lookup_join(url_keys, neighbours_by_content, ["content"]).drop("content")


def hash_lines(lines: Sequence[Line]) -> array:
    return array("I", [xxh32_intdigest(line.text.encode()) for line in lines])


def extract_page_text(
    html: str, neighbour_hashes: Sequence[array]
) -> tuple[str, int, int]:
    """Return a page's main text and the counts of lines removed as shared and then by markup."""
    lines = extract_text_lines(html)
    hashes = hash_lines(lines)
    alignments = [
        set(longest_common_subsequence(hashes, other))
        for other in neighbour_hashes
        if other != hashes
    ]
    candidates = _filter_by_markup(lines)
    template_indices = _find_template_lines(lines, candidates, alignments)
    main_lines = [lines[i].text for i in candidates if i not in template_indices]
    return (
        "\n".join(main_lines),
        len(template_indices),
        len(lines) - len(template_indices) - len(main_lines),
    )


def _filter_by_markup(lines: Sequence[Line]) -> list[int]:
    """Return content line indices from titled articles, else any article, the main zone, or all."""
    content = {i: line for i, line in enumerate(lines) if line.zone != FURNITURE}
    articles = {line.article for line in content.values()} - {0}
    if titled_articles := articles & {
        line.article for line in content.values() if line.tag == "h1"
    }:
        return [i for i, line in content.items() if line.article in titled_articles]
    if articles:
        return [i for i, line in content.items() if line.article or line.tag == "h1"]
    non_link_indices = [
        i for i, line in content.items() if not line.mostly_links or line.tag == "h1"
    ]
    if any(lines[i].zone == MAIN for i in non_link_indices):
        return [
            i for i in non_link_indices if lines[i].zone == MAIN or lines[i].tag == "h1"
        ]
    return non_link_indices


def _find_template_lines(
    lines: Sequence[Line], candidates: list[int], alignments: list[set[int]]
) -> set[int]:
    """Return the indices of shared lines, excluding those that belong to the page's own article.

    Prose in a declared article is protected. So are lines in the element with the most
    page-specific text, if they are interleaved with that text or missing from some neighbour.
    """
    if not alignments:
        return set()
    shared_with_any = set.union(*alignments)
    shared_with_all = set.intersection(*alignments)
    protected = {i for i in candidates if lines[i].article and lines[i].is_prose}
    chars_by_container: Counter[int] = Counter()
    for i in candidates:
        if i not in shared_with_all:
            chars_by_container[lines[i].container] += len(lines[i].text)
    for container, _ in chars_by_container.most_common(1):
        body = [i for i in candidates if lines[i].container == container]
        page_specific = [i for i in body if i not in shared_with_all]
        tags = {lines[i].tag for i in page_specific}
        protected.update(
            i
            for i in body
            if page_specific[0] <= i <= page_specific[-1] and lines[i].tag in tags
        )
    return shared_with_any - protected
