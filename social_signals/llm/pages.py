"""Main text of web pages by wrapper induction.

Pages of one host share a template. The tree of every page is aligned with that
of a reference page of its host and layout by simple tree matching: of two
matched elements the children are matched in order, so that as much as possible
fits. A slot of the reference that holds the same text on nearly all pages
aligned with it belongs to the template; one whose text varies is content. All
pages count, those with the same article once. The template's texts form the
host's wrapper. It is applied to every page, together with what markup says about
itself: menus, headers, footers, sidebars, notices, adverts, forms and comments
are named as such.

Pages have the same layout if their articles hold the same kinds of boxes. Pages
of a layout that few share are aligned with the reference of the host's most
common one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from social_signals.llm.common import free_name, read_table, written
from social_signals.operators.keys import small_side

# The share of the pages aligned with a slot that repeat a template text there, and how many such pages it takes.
CONSTANT = 0.9
LEAST_PAGES = 5
# A reference page has at most this many elements and texts, if its layout has such a page.
REFERENCE_ITEMS = 200
# Elements nested deeper than this are aligned as if they stood at this depth.
ALIGNED_DEPTH = 60
# Two equal texts count more than any number of elements that merely have the same name.
EQUAL_TEXT = 1 << 20

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements that never hold the article, and those that do so only where they wrap the page.
HIDDEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
SKIPPED = frozenset("aside dialog footer form header menu nav".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
# A class or id of these words names something other than the article, also together with words that only say where or how.
_OTHER = (r"(?:ad|ads|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notices?|newsletter|subscribe|signup|sidebar|side|menu|nav"
          r"|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|replies|respond|share|sharing|social|related|popup|modal|overlay|login"
          r"|search|widget)")
_WHERE = (r"(?:area|bar|block|bottom|box|buttons?|container|form|icons?|inner|left|links?|list|main|posts?|primary|right|secondary|section|site"
          r"|slot|text|top|unit|wrap|wrapper)")
SKIPPED_NAMES = re.compile(rf"(?:^|\s)(?:{_WHERE}?[^a-z\s]++)*{_OTHER}(?:[^a-z\s]++(?:{_OTHER}|{_WHERE})?)*(?:$|\s)")
# Text in such elements is not the article's, however much it is.
DISCUSSION = re.compile(r"(?:^|[^a-z])(?:comments?|replies|respond|related)(?:$|[^a-z])")
# An article's own header holds its title, and its text elements may be named by where they stand.
OWN_HEADER = re.compile(r"(?:article|content|entry|post|story)[^a-z\s]*header")
ANY_HEADER = re.compile(r"header")
STANDING = re.compile(r"(?<![a-z])(?:side|widget)(?![a-z])")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXTS = HEADINGS | frozenset("blockquote figcaption figure li ol p pre table ul".split())
# Articles that hold less than this share of the page's paragraphs are teasers.
LEAST_SHARE = 0.25
# An element that opens ends these open ones, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_FRAMES = frozenset("article body html main".split())
_NUMBER = re.compile(r"[0-9]{3,}")
_BOXES = frozenset("article aside div footer header main section".split())
_CONTAINERS = frozenset("article aside blockquote body div footer form header main nav ol section table td th ul dl".split())


class Node:
    """An element: its tag, numbers for its name and its path from the root, whether it is no content, and its children.

    ``wraps`` tells that it may hold the article although it names itself as
    something else, and ``amount`` counts the characters of its paragraphs and
    of its other text outside links. ``plain`` counts those of its paragraphs
    outside skipped elements. ``depth`` counts the blocks around it in its region.
    """

    __slots__ = ("tag", "name", "path", "skipped", "children", "wraps", "amount", "plain", "depth")

    def __init__(self, tag: str, name: int, path: int, skipped: bool):
        self.tag, self.name, self.path, self.skipped, self.children = tag, name, path, skipped, []
        self.wraps, self.amount, self.plain, self.depth = False, [0, 0], 0, 0


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", 0, 0, False)
        self.open = [self.root]
        self.tags: Counter[str] = Counter()
        self.nodes: list[tuple[Node, Node]] = []

    def _close(self, n: int) -> None:
        """End the n-th open element and all within it."""
        self.tags.subtract(node.tag for node in self.open[n:])
        del self.open[n:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.open[-1].children.append(" ")
            return
        ended = _ENDS.get(tag, ()) if tag not in BLOCKS else {"p", *_ENDS.get(tag, ())}
        for n in range(len(self.open) - 1 if any(self.tags[t] for t in ended) else 0, 0, -1):
            if self.open[n].tag in ended:
                self._close(n)
                break
            if self.open[n].tag in _CONTAINERS:
                break
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}".lower()
        inside = self.tags["article"] > 0
        kind = (ANY_HEADER if inside else OWN_HEADER).sub("", names)
        kind = STANDING.sub("", kind) if inside and tag in TEXTS else kind
        skipped = tag in HIDDEN or tag in SKIPPED and not (inside and tag == "header") or (named.get("role") or "").lower() in SKIPPED_ROLES or bool(
            tag not in ("html", "body") and names != " " and SKIPPED_NAMES.search(kind))
        parent = self.open[-1]
        # Long numbers in names, and all names of what frames a page, differ from page to page.
        name = tag if tag in _FRAMES or names == " " else f"{tag}.{_NUMBER.sub('', names).strip()}"
        node = Node(tag, xxh3_64_intdigest(name) >> 1, xxh3_64_intdigest(f"{parent.path}/{name}"), skipped)
        node.wraps = skipped and tag not in HIDDEN and not DISCUSSION.search(names)
        parent.children.append(node)
        self.nodes.append((parent, node))
        self.open.append(node)
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for n in range(len(self.open) - 1 if self.tags[tag] else 0, 0, -1):
            if self.open[n].tag == tag:
                self._close(n)
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)
        if self.tags["p"] or not self.tags["a"]:
            self.open[-1].amount[not self.tags["p"]] += len(data.strip())
            self.open[-1].plain += len(data.strip()) if self.tags["p"] else 0

    def keep_wrappers(self) -> None:
        """Open the elements around the article: those that hold the only
        article or main element, or most of the text of the region they are in."""
        for parent, node in reversed(self.nodes):
            if not node.skipped or node.wraps:
                parent.amount = [x + y for x, y in zip(parent.amount, node.amount)]
            if not node.skipped:
                parent.plain += node.plain
        regions = _regions(self.root)
        if regions == [self.root]:
            inner = _regions(self.root, wrapped=True)
            regions = inner if any(n.amount != [0, 0] for n in inner) else regions
        inside = {id(n): n for n in regions}
        around = set(inside)
        for parent, node in reversed(self.nodes):
            if id(node) in around:
                node.skipped = False
                around.add(id(parent))
        for parent, node in self.nodes:
            region = inside.get(id(parent))
            if region is not None and id(node) not in inside:
                inside[id(node)] = region
                kind = 0 if region.amount[0] else 1
                # Without paragraphs only a form or a plain box can be the page's frame.
                if node.wraps and 2 * node.amount[kind] > region.amount[kind] and (kind == 0 or node.tag not in SKIPPED or node.tag == "form"):
                    node.skipped = False


def parse(html: str) -> Node:
    """The page's tree; unclosed, unopened and cut-off markup is tolerated."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.keep_wrappers()
    return builder.root


def _regions(root: Node, wrapped: bool = False) -> list[Node]:
    """The outermost articles; without any the outermost main elements; else the whole page.

    Articles or main elements count only if they hold a fair share of the page's paragraphs.
    They are looked for outside skipped elements, or (``wrapped``) also in those that may hold the article.
    """
    for tag in ("article", "main"):
        found, waiting = [], [root]
        while waiting:
            node = waiting.pop()
            if node.tag == tag:
                found.append(node)
            else:
                waiting += [c for c in reversed(node.children) if isinstance(c, Node) and (not c.skipped or c.wraps and (wrapped or c.tag == "form"))]
        if found and sum(n.plain for n in found) >= LEAST_SHARE * root.plain:
            return found
    return [root]


def blocks(region: Node, opened: list[Node] | None = None) -> Iterator[tuple[Node, str]]:
    """The region's text block by block, each with the element it stands in.

    Block elements are added to ``opened`` as they begin.
    """
    parts: list[str] = []

    def flush(node: Node) -> Iterator[tuple[Node, str]]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield node, text

    waiting: list[tuple[Node, Node | str | None]] = [(region, c) for c in reversed(region.children)]
    while waiting:
        owner, item = waiting.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is None:
            yield from flush(owner)
        elif not item.skipped:
            block = item.tag in BLOCKS
            if block:
                yield from flush(owner)
                item.depth = owner.depth + 1
                if opened is not None:
                    opened.append(item)
                waiting.append((item, None))
            waiting += [(item if block else owner, c) for c in reversed(item.children)]
    yield from flush(region)


def slot(node: Node, text: str) -> int:
    """A number for a text in its place of the template."""
    return xxh3_64_intdigest(f"{node.path}\n{text}") >> 1


def outline(html: str | None) -> tuple[int, int, list[int]]:
    """Numbers for the page's article and for its layout, and its tree for ``aligned``.

    The tree lists depth, name and slot of every element and text in page order.
    An element has slot 0, a text has name 0.
    """
    tree: list[int] = []
    texts, boxes = [], set()
    for region in _regions(parse(html or "")):
        tree += (0, region.name, 0)
        boxes.add(region.path)
        opened: list[Node] = []
        for node, text in blocks(region, opened):
            for item in opened:
                tree += (min(item.depth, ALIGNED_DEPTH), item.name, 0)
                if item.tag in _BOXES:
                    boxes.add(item.path)
            opened.clear()
            tree += (min(node.depth, ALIGNED_DEPTH) + 1, 0, slot(node, text))
            texts.append(text)
    return xxh3_64_intdigest("\n".join(texts)) >> 1, xxh3_64_intdigest(repr(sorted(boxes))) >> 1, tree


class Item:
    """An element or text of an outline; an element with nothing but one text holds its slot itself."""

    __slots__ = ("name", "slot", "children")

    def __init__(self, name: int, slot: int):
        self.name, self.slot, self.children = name, slot, []


def tree_of(numbers: Iterable[int]) -> Item:
    """The tree that an outline lists."""
    root = Item(0, 0)
    numbers = [int(n) for n in numbers]
    above, items = [root], []
    for depth, name, number in zip(numbers[::3], numbers[1::3], numbers[2::3]):
        item = Item(name, number)
        del above[depth + 1:]
        above[-1].children.append(item)
        above.append(item)
        items.append(item)
    for item in items:
        if len(item.children) == 1 and item.children[0].slot:
            item.slot, item.children = item.children[0].slot, []
    return root


def aligned(reference: Item, page: Item) -> dict[int, bool]:
    """Simple tree matching: the reference's slots that have a counterpart on the page, and whether its text is the same."""
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def score(a: Item, b: Item) -> int:
        if not a.children or not b.children:
            return 1 + EQUAL_TEXT * (a.slot == b.slot != 0)
        rows = [[0] * (len(b.children) + 1)]
        for x in a.children:
            above, row, best = rows[-1], [0], 0
            for n, y in enumerate(b.children):
                best = max(best, above[n + 1])
                if x.name == y.name:
                    best = max(best, above[n] + score(x, y))
                row.append(best)
            rows.append(row)
        tables[id(a), id(b)] = rows
        return 1 + rows[-1][-1]

    score(reference, page)
    found: dict[int, bool] = {}
    waiting = [(reference, page)]
    while waiting:
        a, b = waiting.pop()
        if a.slot and b.slot:
            found[a.slot] = found.get(a.slot, False) or a.slot == b.slot
        rows = tables.get((id(a), id(b)))
        i, j = len(a.children), len(b.children)
        while rows and i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((a.children[i], b.children[j]))
    return found


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The page's article, its blocks joined by empty lines; '' for an empty page.

    A heading that all pages share stays where the text below it is the page's own.
    """
    kept, own = [], False
    for region in reversed(_regions(parse(html or ""))):
        for node, text in reversed(list(blocks(region))):
            constant = bool(template) and slot(node, text) in template
            if not constant or own and node.tag in HEADINGS:
                kept.append(text)
            own = not constant or own and node.tag in HEADINGS
        own = False
    return "\n\n".join(reversed(kept))


def host(url: str = "url") -> Column:
    """The lower-cased host of a URL; '' if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


_OUTLINE = T.StructType().add("article", T.LongType()).add("layout", T.LongType()).add("tree", T.ArrayType(T.LongType()))
_SLOT = T.StructType().add("slot", T.LongType()).add("same", T.IntegerType())


@F.pandas_udf(_OUTLINE)
def _outlines(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([outline(html) for html in batch], columns=_OUTLINE.names)


@F.pandas_udf(T.ArrayType(_SLOT))
def _aligned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for references, trees in batches:
        known: dict[bytes, Item] = {}
        found = []
        for reference, tree in zip(references, trees):
            key = reference.tobytes()
            known[key] = known.get(key) or tree_of(reference)
            found.append([{"slot": s, "same": int(same)} for s, same in aligned(known[key], tree_of(tree)).items()])
        yield pd.Series(found, dtype="object")


def wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Per host with a template: _host, _template (its slots), counted over all pages with different articles."""
    found = pages.select(host(url).alias("_host"), _outlines(html).alias("page"))
    outlines = written(found.groupBy("_host", "page.article").agg(F.min(F.struct("page.layout", "page.tree")).alias("page"))
                       .select("_host", "page.*"), "outlines")
    large = F.size("tree") > 3 * REFERENCE_ITEMS
    layouts = outlines.groupBy("_host", "layout").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(large.alias("large"), F.xxhash64("tree").alias("order"), "tree"))["tree"].alias("reference"))
    layouts = written(layouts, "layouts")
    hosts = layouts.groupBy("_host").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "reference"))["reference"].alias("common"))
    references = layouts.join(hosts.where(F.col("pages") >= LEAST_PAGES), "_host").select(
        "_host", "layout", F.when(F.col("n") >= LEAST_PAGES, F.col("reference")).otherwise(F.col("common")).alias("reference"))
    pairs = outlines.join(small_side(references), ["_host", "layout"])
    slots = pairs.select("_host", F.xxhash64("reference").alias("reference"), F.inline(_aligned("reference", "tree")))
    counts = slots.groupBy("_host", "reference", "slot").agg(F.count(F.lit(1)).alias("pages"), F.sum("same").alias("same"))
    constant = counts.where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= CONSTANT * F.col("pages")))
    return constant.groupBy("_host").agg(F.collect_set("slot").alias("_template"))


@F.pandas_udf(T.StringType())
def _extracted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, templates in batches:
        yield pd.Series([main_text(h, frozenset(() if t is None else t)) for h, t in zip(pages, templates)], dtype="object")


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in column ``to``; '' for a null or empty page.

    Pages without a host share one template. A column already named ``to`` is
    replaced; all others stay, whatever their names.
    """
    own, template = free_name(pages, "host"), free_name(pages, "template")
    known = small_side(wrappers(pages, url, html).select(F.col("_host").alias(own), F.col("_template").alias(template)))
    joined = pages.withColumn(free_name(pages, "page_host"), host(url)).join(known, F.col(free_name(pages, "page_host")) == F.col(own), "left")
    return joined.select(*[F.col(f"`{c}`") for c in pages.columns if c != to], _extracted(html, template).alias(to))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    found = with_main_text(read_table(spark, base, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
