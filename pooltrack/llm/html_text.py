"""Main text of web pages, by templates deduced from each host's pages.

Pages of one host come from few templates. A tag's occurrence vector says how
often it occurs on each page of the host. Tags with equal vectors form an
equivalence class: they were written by the same part of a template. A class
is valid if it holds the closing tag of each of its elements. Valid classes
nest, as each element has a usual one around it, and their innermost slots
hold the text. Of these the host's main one is extracted, without menus,
adverts and other page furniture inside it.

Vectors are as long as a host has pages. They are therefore compared by sums
of one hash per page, which tasks add up for their own pages. A host with a
third of all pages costs one row per element and task. On a page that was cut
off, open elements count as closed, so it changes nothing for the others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.llm.urls import url_host
from pooltrack.sources.tables import read_table

#: Comments, declarations, tags (with quoted attributes) and text. A tag with an unclosed quote ends at the next ``>``.
PIECE = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+(?=>|\Z)|[^>]*+)>?|([^<]+|<)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not markup; it ends at their closing tag only.
RAW = {"script", "style", "textarea", "template", "noscript", "iframe", "svg", "title", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}

#: Page furniture, by element name and by words in class, id or role.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "head"} | RAW
FURNITURE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation",
                   "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor",
                   "sponsored", "subscribe"}
COMMENT_WORDS = {"comment", "comments", "disqus"}
#: Words that make an article furniture; others describe the layout around it.
ARTICLE_WORDS = COMMENT_WORDS | {"ad", "ads", "advert", "advertisement", "promo", "related", "sponsor", "sponsored"}
#: A class that says whether a part exists, such as has-sidebar, does not make its element that part.
STATE = re.compile(r"(?<!\S)(?:has|no|with|without|hide|show)[-_]\S*")
MAIN = ("article", "main")

#: Open elements that a following tag ends, by the name of that tag.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}
ENDED_BY |= {name: ENDED_BY.get(name, set()) | {"p"} for name in (
    "address", "article", "aside", "blockquote", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "section", "table", "ul")}
#: Elements whose outside no tag within them ends.
BARRIERS = {"ul", "ol", "menu", "dl", "table", "td", "th", "button", "object"}

#: Elements within which or beside which a block goes on.
FLOWING = INLINE | RAW | {"button"}

#: Elements that are content rather than template.
NO_SLOT = INLINE | VOID | {"p"}
#: Share of a page's text that its main slot holds, at least, where no element is named as the main one.
HOLDER_SHARE = 0.8

#: From this many pages on, a host's template tells its furniture from content with a similar name: furniture is on
#: this share of the pages at least.
KNOWN_PAGES, LAYOUT_SHARE = 20, 0.05

#: Templates joined by broadcast, at most; each is a few hundred bytes.
BROADCAST_HOSTS = 20_000


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, element, text)`` in page order; kind is open, close, end, cut or text.

    An element is its name plus class, id and role words. A closing tag is
    named after the nearest open element that it closes; one that closes
    nothing is skipped. Elements without a closing tag get an ``end`` where
    their parent closes or a sibling starts, or a ``cut`` where the page stops.
    """
    stack: list[tuple[str, str]] = []
    held: Counter = Counter()  # open elements by name, so that only tags that end something search the stack

    def pop() -> str:
        name, element = stack.pop()
        held[name] -= 1
        return element

    at, size = 0, len(page)
    while at < size:
        m = PIECE.match(page, at)
        at = m.end()
        if m[4]:
            yield "text", "", m[4]
        elif m[2]:
            name = m[2].lower()
            if m[1]:
                if held[name]:
                    while stack[-1][0] != name:
                        yield "end", pop(), ""
                    yield "close", pop(), ""
                continue
            if any(held[other] for other in ENDED_BY.get(name, ())):
                ended, depth = ENDED_BY[name], len(stack)
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ended:
                        depth = i
                    elif stack[i][0] in BARRIERS:
                        break
                while len(stack) > depth:
                    yield "end", pop(), ""
            words = " ".join(a or b or c for a, b, c in NAMED.findall(m[3])).lower() if m[3] else ""
            element = f"{name} {re.sub(r'[0-9]+', '0', words)}".strip()
            yield "open", element, ""
            if name == "svg" and m[3].endswith("/"):
                yield "close", element, ""
            elif name in RAW:
                end = re.compile(rf"</{name}[^>]*>", re.I).search(page, at)
                at = end.end() if end else size
                yield "close", element, ""
            elif name not in VOID:
                stack.append((name, element))
                held[name] += 1
    while stack:
        yield "cut", pop(), ""


@lru_cache(100_000)
def furniture_words(element: str) -> frozenset[str]:
    """The words in an element's class, id and role that name page furniture."""
    name, _, words = element.partition(" ")
    marks = ARTICLE_WORDS if name == "article" else FURNITURE_WORDS
    return frozenset(marks.intersection(re.split(r"[^a-z]+", STATE.sub("", words))))


def furniture(parts: list[tuple[str, str, str]], layout: set[str] | None = None) -> set[int]:
    """Places in ``parts`` where page furniture opens.

    With ``layout``, the host's furniture by class, id or role, no other
    element is furniture because of such words.

    Some pages name a part of the layout in the class of what encloses the
    whole text. An element is therefore kept if it holds most of the text and
    every article and main element of the page. Comments can be longer than
    the text, so they are only kept if they hold such an element.
    """
    found, doubtful, stack = set(), [], []
    chars = slots = sure = 0
    for at, (kind, element, text) in enumerate(parts):
        name = element.partition(" ")[0]
        if kind == "text":
            if not sure:
                chars += len(text.strip())
        elif name in VOID:
            continue
        elif kind == "open":
            certain = name in FURNITURE and name != "form"
            words = furniture_words(element) if name not in ("html", "body", "main") else ()
            if layout is not None and element not in layout:
                words = ()
            slot = name in MAIN and not sure
            stack.append((at, chars, slots, certain, words or name == "form"))
            slots += slot
            sure += certain
            if certain:
                found.add(at)
        else:
            start, chars_before, slots_before, certain, marked = stack.pop()
            sure -= certain
            if marked and not certain:
                doubtful.append((start, chars - chars_before, slots - slots_before))
    for start, held, held_slots in doubtful:
        comments = not slots and not COMMENT_WORDS.isdisjoint(furniture_words(parts[start][1]))
        if 2 * held <= chars or held_slots < slots or comments:
            found.add(start)
    return found


def shown_pieces(page: str, layout: set[str] | None = None) -> Iterator[tuple[str, str, str, bool]]:
    """The pieces of a page and whether they are shown, that is, outside furniture; text only where it is."""
    parts = list(pieces(page))
    left_out, hidden = furniture(parts, layout), 0
    for at, (kind, element, text) in enumerate(parts):
        if kind == "text":
            if not hidden:
                yield kind, element, text, True
        elif hidden or at in left_out:
            if element.partition(" ")[0] not in VOID:
                hidden += 1 if kind == "open" else -1
            yield kind, element, "", False
        else:
            yield kind, element, "", True


@dataclass
class PageTags:
    """One page's tags of an element: how many, the element around it, and whether it holds nearly all text."""

    opened: int = 0
    closed: int = 0
    around: str = ""
    holds: bool = False


def page_tags(page: str) -> dict[str, PageTags]:
    """The tags of each element that can belong to a template."""
    found: dict[str, PageTags] = {}
    inside: list[tuple[str, int]] = []
    spans: list[tuple[int, str, str]] = []
    chars = 0
    for kind, element, text, shown in shown_pieces(page):
        if kind == "text":
            chars += len(text.strip())
            continue
        name = element.partition(" ")[0]
        if name in VOID or name in NO_SLOT and not furniture_words(element):
            continue
        if kind == "open":
            around = inside[-1][0] if inside else ""
            found.setdefault(element, PageTags(around=around)).opened += 1
            inside.append((element, chars))
        else:
            found[element].closed += kind != "end"
            start = inside.pop()[1]
            if shown and name not in NO_SLOT:
                spans.append((chars - start, element, inside[-1][0] if inside else ""))
    for held, element, around in reversed(spans):  # inner elements come last
        if held >= HOLDER_SHARE * chars > 0:
            found[element].holds, found[element].around = True, around
    return found


def vector_part(page: int, count: int) -> tuple[int, int]:
    """What a page adds to the two sums that stand for an occurrence vector; ``page`` is its hash."""
    return divmod(xxhash.xxh3_64_intdigest(str(count), seed=page), 1 << 32)


SUMS = ("on_pages", "held", "open_high", "open_low", "close_high", "close_low")
TAGS = f"host string, element string, around string, marked boolean, {', '.join(f'{c} bigint' for c in SUMS)}"


def _tag_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per host, element and element around it; those of element '' count the host's pages."""
    for batch in batches:
        found: dict[tuple[str, str, str], list[int]] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = page.as_py() or ""
            key = xxhash.xxh3_64_intdigest(page)
            for element, tags in {"": PageTags(), **page_tags(page)}.items():
                new = (1, tags.holds, *vector_part(key, tags.opened), *vector_part(key, tags.closed))
                at = host, element, tags.around
                found[at] = [a + b for a, b in zip(found.get(at, [0] * len(SUMS)), new)]
        rows = [{"host": h, "element": e, "around": a, "marked": bool(furniture_words(e)), **dict(zip(SUMS, sums))}
                for (h, e, a), sums in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("host", pa.string()), ("element", pa.string()), ("around", pa.string()), ("marked", pa.bool_()),
             *((c, pa.int64()) for c in SUMS)]))


def template_classes(pages: DataFrame) -> DataFrame:
    """One row per element of each host's pages (host, html), with the equivalence classes of its tags.

    ``opening`` and ``closing`` are equal for two tags of a host if their
    occurrence vectors are; ``around`` is the usual element around this one.
    """
    sums = pages.mapInArrow(_tag_vectors, TAGS).groupBy("host", "element", "marked", "around").agg(
        *(F.sum(c).alias(c) for c in SUMS))
    return (sums.groupBy("host", "element", "marked")
            .agg(F.max_by("around", F.struct("held", "on_pages", "around")).alias("around"), *(F.sum(c).alias(c) for c in SUMS))
            .select("host", "element", "marked", "around", "on_pages", "held",
                    F.struct("open_high", "open_low").alias("opening"), F.struct("close_high", "close_low").alias("closing")))


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, main, layout)``: the slots of each host's main text, and its furniture by class, id or role.

    ``pages`` has host and html. An ``<article>`` or ``<main>`` of a valid class is the main slot. Without one, it is
    the innermost element of the nested valid classes that holds nearly all text on most of its pages. ``layout`` is
    null for hosts with few pages.
    """
    tags = template_classes(pages).checkpoint()
    valid = F.col("opening") == F.col("closing")
    holders = tags.where(valid & (F.col("element") != "") & (2 * F.col("held") > F.col("on_pages")))
    outer = holders.where("around != element").select("host", F.col("around").alias("element"), F.lit(True).alias("outer")).distinct()
    slots = holders.join(outer, [holders.host.eqNullSafe(outer.host), holders.element == outer.element], "left_anti").select(
        "host", "element", F.lit(True).alias("slot"))
    named = tags.where(valid & F.substring_index("element", " ", 1).isin(*MAIN)).select("host", "element", F.lit(False).alias("slot"))
    main = named.union(slots).groupBy("host").agg(
        F.collect_set(F.when(~F.col("slot"), F.col("element"))).alias("named"),
        F.collect_set(F.when(F.col("slot"), F.col("element"))).alias("slots")).select(
        "host", F.array_sort(F.when(F.size("named") > 0, F.col("named")).otherwise(F.col("slots"))).alias("main"))
    sizes = tags.where("element = ''").select(F.col("host").alias("of"), F.col("on_pages").alias("pages"))
    marked = tags.where("marked").join(sizes, F.col("host").eqNullSafe(F.col("of"))).where(
        F.col("on_pages") >= LAYOUT_SHARE * F.col("pages")).groupBy("host").agg(F.collect_set("element").alias("layout"))
    same = lambda other: F.col("of").eqNullSafe(other.host)
    return (sizes.join(main, same(main), "left").drop("host").join(marked, same(marked), "left").select(
        F.col("of").alias("host"), "main",
        F.when(F.col("pages") >= KNOWN_PAGES, F.coalesce("layout", F.array().cast("array<string>"))).alias("layout")))


def main_text(page: str | None, main: list[str] | None, layout: list[str] | None = None) -> str:
    """Text of the main elements, one line per block; of the whole page where it has none of them."""
    found, whole = _blocks(page or "", set(main or ()), None if layout is None else set(layout))
    return "\n".join(found if found is not None else whole)


def _blocks(page: str, main: set[str], layout: set[str] | None) -> tuple[list[str] | None, list[str]]:
    whole: list[str] = []
    inner: list[str] = []
    seen, open_main, block, block_main = False, 0, [], False

    def end() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            whole.append(text)
            if block_main:
                inner.append(text)
        block.clear()

    for kind, element, text, shown in shown_pieces(page, layout):
        name = element.partition(" ")[0]
        if kind == "text":
            block_main = open_main > 0
            block.append(text)
            continue
        if name == "br":
            block.append(" ")
        elif name not in FLOWING:
            end()
        if shown and element in main:
            seen |= kind == "open"
            open_main += 1 if kind == "open" else -1
    end()
    return (inner if seen else None), whole


def extract_text(pages: DataFrame, url: str = "url", page: str = "html",
                 text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page.

    Character references are decoded and white space inside a block is one
    space. Blocks are joined by a line feed. Null and empty pages give an
    empty text. Pages without a host share one template.
    """
    host = url_host(F.col(url))
    templates = host_templates(pages.select(
        host.alias("host"), F.col(page).alias("html"))).checkpoint()
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)

    @F.arrow_udf("string")
    def extract(html_pages: pa.Array, main: pa.Array, layout: pa.Array) -> pa.Array:
        return pa.array([main_text(*(v.as_py() for v in row)) for row in zip(html_pages, main, layout)], pa.string())

    keep = [F.col(f"`{c}`") for c in pages.columns if c != text]
    templates = templates.select(*(F.col(c).alias(f"__{c}") for c in ("host", "main", "layout")))
    return (pages.withColumn("__host", host).join(templates, "__host", "left")
            .select(*keep, extract.asNondeterministic()(F.col(page), F.col("__main"), F.col("__layout")).alias(text)))


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every landed page."""
    return extract_text(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
