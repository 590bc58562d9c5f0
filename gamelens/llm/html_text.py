"""Main text of web pages, with the help of templates deduced per host."""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

#: Tokens of a template occur in this share of a host's pages, and a host needs this many pages to have one.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 5

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*)>
    |<[!?][^>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_MAIN = frozenset(["article", "main"])
_HEADING = re.compile(r"/h[1-6](?:\.[^/]*)?\Z")
_ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
_ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|breadcrumbs?|"
                          r"header|masthead|footer|contentinfo|complementary|notice|cookies?|consent|popup|modal|alert|"
                          r"comments?|replies|disqus|share|social|related|newsletter|subscribe|login|search|widget)"
                          r"(?:$|[\s_-])", re.I)


def _blocks(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """``(path, text, in main, aside)`` of each block of text in page order."""
    open_tags: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    words: list[str] = []
    last, at = open_tags[0], 0

    def block():
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            yield last[1], text, last[2], last[3]

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            words.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                words.append(" ")
            continue
        yield from block()
        if tag[2]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name not in _VOID:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_tags[-1][0] == name \
                    or open_tags[-1][0] == "p":
                open_tags.pop()
            _, path, main, aside = open_tags[-1]
            names = " ".join(x.strip("\"'") for x in _NAMES.findall(tag[4]))
            aside = aside or name in _ASIDE or name == "header" and not main or bool(
                names and name not in ("html", "body") and _ASIDE_NAMES.search(names))
            open_tags.append((name, f"{path}/{name}.{names}" if names else f"{path}/{name}",
                              main or name in _MAIN and not aside, aside))
        last = open_tags[-1]
    words.append(re.split(r"<[a-zA-Z/!?]", page[at:])[0])  # without a tag that is cut off
    yield from block()


def _token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\0{text}") - (1 << 63)


def _template_tokens(batches):
    """The places of each text that may stay, per page."""
    for batch in batches:
        out: list[tuple] = []
        for host, page_key, page in zip(*(c.to_pylist() for c in batch.columns)):
            places = defaultdict(list)
            for at, (path, text, _, aside) in enumerate(_blocks(page or "")):
                if not aside:
                    places[_token(path, text)].append(at)
            out += [(host, page_key, token, at) for token, at in places.items()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32())))], ["host", "page", "token", "at"])


def _nested(inner: list[int], outer: list[int], members: int) -> bool:
    """Whether all places of one class lie between the same two members of the other, or outside it."""
    return len({bisect(outer, x) % members for x in inner}) == 1


def _class_places(batches):
    """Each token's place among its class on a page, and whether the class is nested with the page's larger ones."""
    for batch in batches:
        out: list[tuple] = []
        for host, texts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            classes = defaultdict(list)
            for x in texts:
                classes[x["vector"]] += [(at, x["token"]) for at in x["at"]]
            valid: list[tuple[list[int], int]] = []
            for _, found in sorted(classes.items(), key=lambda x: (-len(x[1]), x[0])):
                ranks = defaultdict(list)
                for rank, (_, token) in enumerate(sorted(found)):
                    ranks[token].append(rank)
                places, members = sorted(at for at, _ in found), len(ranks)
                nested = all(_nested(places, x, n) or _nested(x, places, members) for x, n in valid)
                if nested:
                    valid.append((places, members))
                out += [(host, token, str(rank), nested) for token, rank in ranks.items()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.string(), pa.int64(), pa.string(), pa.bool_()))], ["host", "token", "place", "nested"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The fixed texts of each host's pages: ``(host, template)``.

    Tokens are texts with their element path.  Tokens that occur equally often
    on every page have the same occurrence vector and form an equivalence
    class; a sum of hashes stands for the vector, so no page list is gathered.
    A class counts if it covers nearly all pages of its host.  It must be
    ordered: a token whose place in the class changes between pages is data.
    And it must be nested: a class that crosses a larger one on any page is data.
    """
    # Both uses read the same columns, so the pages are parsed and their tokens shuffled once.
    tokens = pages.select("host", "page", "html").mapInArrow(
        _template_tokens, "host string, page long, token long, at array<int>").repartition("host", "token")
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    vectors = tokens.groupBy("host", "token").agg(
        F.count("*").alias("on"), F.sum(F.xxhash64("page", F.size("at")).cast("decimal(20,0)")).alias("sum")).where(
            F.col("on") >= TEMPLATE_SHARE * TEMPLATE_PAGES)
    frequent = (vectors.join(sizes, "host")
                .where((F.col("pages") >= TEMPLATE_PAGES) & (F.col("on") >= TEMPLATE_SHARE * F.col("pages")))
                .select("host", "token", F.xxhash64("sum").alias("vector")))
    found = (tokens.join(frequent, ["host", "token"]).groupBy("host", "page")
             .agg(F.collect_set(F.struct("vector", "token", "at")).alias("texts")).select("host", "texts")
             .mapInArrow(_class_places, "host string, token long, place string, nested boolean"))
    return (found.groupBy("host", "token")
            .agg((F.min("nested") & (F.min("place") == F.max("place"))).alias("valid")).where("valid")
            .groupBy("host").agg(F.collect_list("token").alias("template")))


def main_text(page: str | None, template: frozenset = frozenset()) -> str:
    """The page's slots that hold its article, as blocks parted by blank lines.

    Template texts and blocks of menus, notices, forms, comments and the like
    are left out.  If the page marks an article, only that counts.  Its headings
    stay, also where every page has them.  So does all of an article that the
    template covers by half or more: the pages are then versions of one article.
    """
    blocks = [(path, text, main) for path, text, main, aside in _blocks(page or "") if not aside]
    marked = any(main for _, _, main in blocks)
    blocks = [(path, text) for path, text, main in blocks if main or not marked]
    own = [text for path, text in blocks if not template or marked and _HEADING.search(path)
           or _token(path, text) not in template]
    if marked and 2 * sum(map(len, own)) <= sum(len(text) for _, text in blocks):
        own = [text for _, text in blocks]
    return "\n\n".join(own)


def _extract(batches):
    for batch in batches:
        template = [frozenset(x or ()) for x in batch.column(3).to_pylist()]
        texts = [main_text(page, t) for page, t in zip(batch.column(2).to_pylist(), template)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(list(map(len, texts)), pa.int64())], ["id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns ``id_col``, ``url_col``, ``text`` and ``n_chars``.  A null or empty
    page has an empty text.  Pages without a readable host share one template.
    """
    id_type = pages.select(id_col).schema[0].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^/]*//([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host.alias("host"))
    templates = host_templates(rows.select("host", F.xxhash64("id", "url", "html").alias("page"), "html"))
    return (rows.join(templates, "host", "left").select("id", "url", "html", "template")
            .mapInArrow(_extract, f"id {id_type}, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
