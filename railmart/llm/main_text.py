"""Main text of web pages by wrapper induction over the pages of a host.

1. Every page becomes an outline of its block elements; one page of each host is its reference.
2. Simple tree matching aligns each page with the reference. An element whose text is the same on
   most pages of the host belongs to the template; elements whose text varies are content slots.
3. Each page is read again: the own text of template elements is left out, and so are elements that by
   their name hold menus, adverts, notices, forms or comments, unless the article is in them. If the
   page marks its article, only that is kept.

The pages of a host are only ever counted, never gathered, so a host may hold any share of them.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmart.llm.html_tree import Node, checksum, match, numbered, outline, parse
from railmart.llm.staging import staged

# A text is template if it stands at its place on so many pages of a host, and on this share of them.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.6

_ARTICLE = re.compile(r"^(article|main)\b|\b(main-content|article-body|post-content|entry-content|articlebody)\b")
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog head fieldset".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|newsletter|subscribe"
    r"|popup|modal|overlay|sidebar|side|menu|nav\w*|breadcrumbs?|footer|header|masthead|comments?|respond|replies|disqus"
    r"|related|recommend\w*|share|sharing|social|widget|login|signup|search|pagination|pager|copyright|legal)(?=$|[\s_-])")


def _holds_article(node: Node) -> bool:
    """Whether a headline or an element marked as the article is in the element."""
    return any(part.tag == "h1" or _ARTICLE.search(part.label) or _holds_article(part) for part in node.parts if isinstance(part, Node))


def _length(node: Node) -> int:
    return sum(len(part) if isinstance(part, str) else _length(part) for part in node.parts)


def _is_aside(node: Node, in_article: bool, most: float) -> bool:
    """``most``: an element with more text than that is no aside, whatever its name."""
    if node.tag in _ASIDE_TAGS or node.tag == "header" and not in_article:
        return True
    return bool(node.names and node.tag not in ("body", "html", "article", "main") and _ASIDE_NAMES.search(node.names)
                and not _holds_article(node) and _length(node) <= most)


def _template_nodes(page: Node, wrapper: list, fixed: dict[int, list[int]]) -> set[int]:
    """Identities of the page's elements that hold the template's text at the template's place."""
    places, members = numbered(wrapper), {}
    tree = outline(page, members)
    return {id(node) for own, other in match(tree, wrapper)[1] for texts in [fixed.get(places[id(other)])] if texts
            for node in members[id(own)] if checksum(node) in texts}


def _collect(node: Node, template: set[int], in_article: bool, most: float, out: list[tuple[bool, str]]) -> None:
    # A headline of the article stays, even if many pages have the same.
    constant = id(node) in template and not (in_article and node.tag in ("h1", "h2"))
    for part in node.parts:
        if isinstance(part, str):
            if not constant:
                out.append((in_article, part))
        elif not _is_aside(part, in_article, most):
            _collect(part, template, in_article or bool(_ARTICLE.search(part.label)), most, out)


def main_text(page: str, wrapper: list | None = None, fixed: dict[int, list[int]] | None = None) -> str:
    """Blocks of the page's article joined by line ends; ``wrapper`` and ``fixed`` describe the host's template."""
    tree = parse(page)
    template = _template_nodes(tree, wrapper, fixed) if wrapper and fixed else set()
    blocks: list[tuple[bool, str]] = []
    _collect(tree, template, False, _length(tree) / 2, blocks)
    marked = any(inside for inside, _ in blocks)
    return "\n".join(text for inside, text in blocks if inside or not marked)


def _outlines(batches):
    for batch in batches:
        trees = [json.dumps(outline(parse(page or "")), ensure_ascii=False, separators=(",", ":")) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(trees)], ["host", "page_id", "tree"])


def _aligned(batches):
    """(host, tree, wrapper) -> how many pages have which text at which place of the wrapper."""
    for batch in batches:
        seen: Counter = Counter()
        for host, tree, wrapper in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            reference = json.loads(wrapper)
            places = numbered(reference)
            seen.update((host, places[id(other)], text) for own, other in match(json.loads(tree), reference)[1] for text in set(own[1]))
        keys = list(seen)
        yield pa.RecordBatch.from_pydict({
            "host": pa.array([k[0] for k in keys], pa.string()), "place": pa.array([k[1] for k in keys], pa.int32()),
            "text": pa.array([k[2] for k in keys], pa.int64()), "n": pa.array([seen[k] for k in keys], pa.int64())})


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host with a template: host, wrapper (outline of its reference page), fixed (place -> text checksums)."""
    trees = staged(pages.select("host", "page_id", "html").where("host is not null").mapInArrow(
        _outlines, "host string, page_id long, tree string"), "outlines")
    order = F.struct(F.xxhash64("page_id"), "page_id", "tree")
    references = staged(trees.groupBy("host").agg(F.min(order).alias("first"), F.count("*").alias("pages"))
                        .where(F.col("pages") >= TEMPLATE_PAGES).select("host", F.col("first.tree").alias("wrapper"), "pages"), "references")
    counted = (trees.join(references, "host").select("host", "tree", "wrapper")
               .mapInArrow(_aligned, "host string, place int, text long, n long")
               .groupBy("host", "place", "text").agg(F.sum("n").alias("n")))
    fixed = (counted.join(references.select("host", "pages"), "host")
             .where((F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= F.col("pages") * TEMPLATE_SHARE))
             .groupBy("host", "place").agg(F.collect_list("text").alias("texts"))
             .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("place", "texts"))).alias("fixed")))
    return references.join(fixed, "host").select("host", "wrapper", "fixed")


def _extract(batches):
    for batch in batches:
        texts, known = [], {}
        for page, wrapper, fixed in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True):
            if wrapper is not None and wrapper not in known:
                known[wrapper] = json.loads(wrapper)
            texts.append(main_text(page or "", known.get(wrapper), dict(fixed or ())))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A null or empty page, or one without an article, gives an empty text. A page whose address has no
    host is read without a template.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.lower(F.expr("try_parse_url(url, 'HOST')")).alias("host"))
    wrappers = staged(induce_wrappers(rows), "wrappers")
    texts = (rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper", "fixed")
             .mapInArrow(_extract, "page_id long, url string, text string"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
