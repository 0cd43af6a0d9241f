"""Extract the main text of web pages using wrapper induction.

Each host's pages are hash-partitioned into cohorts of bounded size. A cohort's DOM trees are aligned one at a time,
using simple tree matching (Yang, 1991), into a wrapper: a merged tree whose nodes hold the texts of all pages. Text
that is constant at a node is boilerplate, as are elements marked up as menus, ads and the like. Text that varies is
content, and the subtree holding most of it is the article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.llm.dom import PROSE_TAGS, TextBlock, Element, parse_html
from stormlane.llm.expressions import null_to_empty
from stormlane.llm.url_filter import extract_host
from stormlane.operators.joins import lookup
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Upper bounds on the average cohort size, in pages and bytes.
COHORT_PAGES = 48
COHORT_BYTES = 8 * 1024 * 1024

# A text is boilerplate if this fraction of pages have it at the same node. Articles can share sentences by chance,
# so prose elements require more pages as evidence than layout elements do.
_TEMPLATE_TEXT_RATIO = 0.9
_MIN_PAGES, _MIN_PAGES_FOR_PROSE = 2, 5
# Above this count, siblings with the same label are treated as a list of records whose positions are irrelevant.
_MAX_LAYOUT_SIBLINGS = 8
_MAX_BRANCHES = 64
_BARE_LAYOUT_TAGS = ("div", "tr", "td")
_ARTICLE_NAMES = ("article", "content", "entry", "post", "story")


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text`` (its article's text blocks joined by newlines).

    Every page contributes to its cohort's wrapper. Null or empty ``html``, or a page without an article, produces an
    empty text. A page without a host, or the only page on its host, is extracted using its own structure alone.
    Duplicate rows are preserved in the output but count as one page during induction. Other columns are dropped.
    """
    pages_df = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        extract_host("url").alias("host"),
    )
    cohort_count = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / COHORT_BYTES
    )
    large_hosts_df = (
        pages_df.groupBy("host")
        .agg(F.ceil(cohort_count).alias("cohorts"))
        .where(F.col("cohorts") > 1)
    )
    cohort = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("cohorts", F.lit(1))
    )
    salted_df = lookup(pages_df, large_hosts_df, ["host"]).select(
        *pages_df.columns, cohort.alias("cohort")
    )
    schema = (
        f"{pages.select('page_id', 'url').schema.toDDL()}, text string, copies long"
    )
    extracted_df = salted_df.groupBy("host", "cohort").applyInArrow(
        _extract_cohort, schema
    )
    return extracted_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


def _extract_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_counts = Counter()
    for batch in batches:
        row_counts.update(
            zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html")))
        )
    page_ids, urls, html_docs = zip(*row_counts)
    unique_docs = sorted(set(html_docs))
    texts = (
        extract_cohort_texts(unique_docs)
        if batch["host"][0].as_py()
        else [extract_cohort_texts([html])[0] for html in unique_docs]
    )
    text_by_html = dict(zip(unique_docs, texts))
    yield pa.record_batch(
        {
            "page_id": pa.array(page_ids, batch["page_id"].type),
            "url": pa.array(urls, batch["url"].type),
            "text": pa.array(
                [text_by_html[html] for html in html_docs], batch["html"].type
            ),
            "copies": list(row_counts.values()),
        }
    )


def extract_cohort_texts(html_docs: Sequence[str]) -> list[str]:
    """Return the main text of each page in a group of pages generated from the same templates."""
    wrapper = Element("", "")
    for page, html in enumerate(html_docs):
        tree = _collapse_repeated_siblings(parse_html(html, page))
        _merge_into_wrapper(wrapper, tree, match_trees(wrapper, tree)[1])
    root = _TemplateNode(wrapper)
    if len(html_docs) > 1 and root.constant_prose > root.size:
        # The pages are mostly duplicates of one article, so their shared text is not boilerplate. Extract each alone.
        return [extract_cohort_texts([html])[0] for html in html_docs]
    articles = (
        sorted(root.article(page).blocks_of(page)) for page in range(len(html_docs))
    )
    return ["\n".join(block.text for block in blocks) for blocks in articles]


def match_trees(a: Element, b: Element) -> tuple[int, list[tuple]]:
    """Align two trees by simple tree matching: the maximum top-down matching that preserves labels and sibling order.

    Returns the score (the number of matched pairs, with equal-text pairs counting twice) and the matched children as
    ``(index in a, index in b, their matched children)``.
    """
    root_score = 1 + bool(
        a.blocks and b.blocks and a.blocks[0].text == b.blocks[0].text
    )
    dp = [(0, [])] * (len(b.children) + 1)
    for i, left in enumerate(a.children):
        row = [dp[0]]
        for j, right in enumerate(b.children):
            best = row[j] if row[j][0] > dp[j + 1][0] else dp[j + 1]
            if left.label == right.label:
                score, child_pairs = match_trees(left, right)
                if dp[j][0] + score > best[0]:
                    best = dp[j][0] + score, [*dp[j][1], (i, j, child_pairs)]
            row.append(best)
        dp = row
    return root_score + dp[-1][0], dp[-1][1]


def _collapse_repeated_siblings(element: Element) -> Element:
    """Merge repeated siblings, such as paragraphs, into one node so that their count does not affect alignment."""
    if len(element.children) > 1:
        label_counts = Counter(child.label for child in element.children)
        first_by_key = {}
        children = []
        for child in element.children:
            if len(label_counts) > _MAX_BRANCHES:
                first = first_by_key.setdefault((child.tag, child.is_furniture), child)
            elif (
                child.tag in PROSE_TAGS
                or label_counts[child.label] > _MAX_LAYOUT_SIBLINGS
            ):
                first = first_by_key.setdefault(child.label, child)
            else:
                first = child
            if first is child:
                children.append(child)
            else:
                first.blocks += child.blocks
                first.children += child.children
        element.children = children
    for child in element.children:
        _collapse_repeated_siblings(child)
    return element


def _merge_into_wrapper(wrapper: Element, tree: Element, pairs: list[tuple]) -> None:
    """Append a page's text blocks to the matched wrapper nodes, and insert its unmatched nodes between them."""
    wrapper.blocks += tree.blocks
    children, wrapper_start, tree_start = [], 0, 0
    for wrapper_idx, tree_idx, child_pairs in pairs:
        _merge_into_wrapper(
            wrapper.children[wrapper_idx], tree.children[tree_idx], child_pairs
        )
        children += [
            *wrapper.children[wrapper_start:wrapper_idx],
            *tree.children[tree_start:tree_idx],
            wrapper.children[wrapper_idx],
        ]
        wrapper_start = wrapper_idx + 1
        tree_start = tree_idx + 1
    wrapper.children = [
        *children,
        *wrapper.children[wrapper_start:],
        *tree.children[tree_start:],
    ]


class _TemplateNode:
    """A wrapper node with boilerplate removed. ``size`` is the subtree's remaining text length across all ``pages``."""

    def __init__(self, node: Element):
        self.tag, self.label = node.tag, node.label
        self.children = [
            _TemplateNode(child)
            for child in node.children
            if not child.is_furniture or _wraps_main_content(child)
        ]
        self.constant_prose = sum(child.constant_prose for child in self.children)
        self.children = [
            child for child in self.children if child.pages and not child.is_menu()
        ]
        self.blocks: dict[int, list[TextBlock]] = defaultdict(list)
        boilerplate_texts = _find_boilerplate_texts(node)
        self.size = self.linked = 0
        for block in node.blocks:
            if block.text not in boilerplate_texts:
                self.blocks[block.page].append(block)
                self.size += len(block.text)
                self.linked += block.linked
            elif node.tag in PROSE_TAGS or node.tag == "article":
                self.constant_prose += len(block.text) - block.linked
        self.pages = set(self.blocks).union(*(child.pages for child in self.children))
        self.size += sum(child.size for child in self.children)
        self.linked += sum(child.linked for child in self.children)
        self.has_title = self.tag == "h1" or any(
            child.has_title for child in self.children
        )
        self.has_article = self.tag in ("article", "main") or any(
            child.has_article for child in self.children
        )

    def is_menu(self) -> bool:
        return (
            self.tag in ("ul", "ol", "div", "td", "section")
            and self.linked > 0.7 * self.size
        )

    def article(self, page: int) -> _TemplateNode:
        """Find the article root by descending while one child holds the article, or most per-page content and any title."""
        candidates = [child for child in self.children if page in child.pages]
        if self.tag == "article" or not candidates:
            return self
        with_article = [child for child in candidates if child.has_article]
        best = max(
            with_article or candidates,
            key=lambda child: (child.has_title and bool(with_article), child.weight()),
        )
        siblings = [child for child in candidates if child is not best]
        if any(child.has_title for child in siblings) and not (
            with_article and best.has_title
        ):
            return self
        if with_article:
            return (
                self
                if any(child.label == best.label for child in siblings)
                else best.article(page)
            )
        remaining_weight = sum(child.weight() for child in siblings) + sum(
            len(block.text) for block in self.blocks.get(page, ())
        )
        # Paragraphs, and sections with the same label, belong to one article and must not be split up.
        shares_label = best.label not in _BARE_LAYOUT_TAGS and any(
            child.label == best.label for child in siblings
        )
        can_descend = not shares_label and not any(
            child.tag in PROSE_TAGS for child in candidates
        )
        return (
            best.article(page)
            if can_descend and best.weight() > remaining_weight
            else self
        )

    def weight(self) -> float:
        return (self.size - self.linked) / len(self.pages)

    def blocks_of(self, page: int) -> Iterator[TextBlock]:
        yield from self.blocks.get(page, ())
        for child in self.children:
            if page in child.pages:
                yield from child.blocks_of(page)


def _wraps_main_content(node: Element) -> bool:
    """Return whether an element that looks like boilerplate actually contains the page's main content or title."""

    def contains_main(element: Element, in_article: bool) -> bool:
        in_article = in_article or element.tag == "article"
        is_main = element.tag == "main" or (element.tag == "h1" and in_article)
        return is_main or any(
            contains_main(child, in_article) for child in element.children
        )

    may_be_article = node.tag == "form" or any(
        keyword in node.label for keyword in _ARTICLE_NAMES
    )
    return node.tag not in ("nav", "aside", "footer") and contains_main(
        node, may_be_article
    )


def _find_boilerplate_texts(node: Element) -> set[str]:
    """Return the texts that nearly all pages have at a node, or the few recurring values of a layout element."""
    text_page_pairs = {(block.text, block.page) for block in node.blocks}
    page_count = len({page for _, page in text_page_pairs})
    page_count_by_text = Counter(text for text, _ in text_page_pairs)
    if node.tag in PROSE_TAGS:
        min_pages = max(_MIN_PAGES_FOR_PROSE, _TEMPLATE_TEXT_RATIO * page_count)
    else:
        is_low_cardinality = 3 * len(page_count_by_text) <= page_count
        min_pages = (
            _MIN_PAGES
            if is_low_cardinality
            else max(_MIN_PAGES, _TEMPLATE_TEXT_RATIO * page_count)
        )
    return {text for text, count in page_count_by_text.items() if count >= min_pages}
