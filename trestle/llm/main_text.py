"""The main text of web pages, found by scoring the tree of elements.

Every paragraph gives points for its length and commas to the elements around
it, fewer the further away; an element's points are discounted by the share of
its text that stands in links.  The best element is the article's container.
Siblings that score well themselves are kept with it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trestle.sources.tables import table_path

#: Elements whose whole content is never text of the article.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer frame frameset head header iframe input map menu "
    "nav noscript object script select style svg template textarea title video".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol "
    "form p pre section summary table tbody td tfoot th thead tr ul".split()
) | DROPPED
#: Elements without content.
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Open elements that a start tag ends: the tag, those it ends, and where to stop looking.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
NONE: tuple[set[str], set[str]] = (set(), set())
#: Words that say what an element is, if its name ends with them.
ASIDE = frozenset(
    "ad ads advert advertisement advertisements advertising adverts banner banners breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "notification notifications popup promo promos promotion promotions replies sidebar sponsor sponsored sponsors subscribe toolbar "
    "widget widgets".split()
)
#: Words that do so only if nothing but words of a page's layout stands beside them.
ASIDE_ALONE = frozenset("recommended related share sharing social".split())
#: Words of a page's layout, which say nothing about the content.
LAYOUT = frozenset(
    "area article articles bar block body bottom box button buttons column container content count cta embed entry float form global "
    "group holder icons inner item items left link links list main mobile module news now outer page panel post posts primary rail "
    "region right row secondary section signup site slot sticky stories story thread title top unit wrap wrapper".split()
)
#: Words with which a name tells how a page is laid out, not what an element holds.
ARRANGED = frozenset("fixed has no with".split())
#: What a header may belong to without being the page's.
PARTS = frozenset("article chapter content entry post section story".split())
#: Elements of an article's own text: only their class is judged, not the id that links lead to.
TEXT = frozenset("blockquote dd dt figure h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
WHOLE = frozenset("article body html main".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
WORDS = re.compile("[A-Z]?[a-z]+(?<=..)|[A-Z]{2,}")
#: A quote opens a value only after an equals sign.
ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL
)


class Node:
    """An element with its points and the text blocks directly below it."""

    __slots__ = ("tag", "parent", "dropped", "link", "points", "chars", "linked", "children", "never", "named", "paragraph", "block")

    def __init__(self, tag: str, parent: Node | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.link = tag == "a" or (parent is not None and parent.link)
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.children: list[Node | str] = []
        self.never, self.paragraph = False, False
        self.named: Named | None = None
        #: The innermost block that holds the element's text.
        self.block: Node = self if tag in BLOCKS or parent is None else parent.block

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    def blocks(self) -> Iterator[str]:
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, str):
                yield child
            else:
                waiting.extend(reversed(child.children))


@lru_cache(maxsize=10_000)
def _asides(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether the element is none of the article's in any case, and whether it is not unless it holds the article."""
    if tag in DROPPED:
        return True, False
    given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    style = "".join(given.get("style", "").lower().split())
    if "hidden" in given or "display:none" in style or given.get("aria-hidden", "").lower() == "true":
        return True, False
    if tag in WHOLE:
        return False, False
    if given.get("role", "").lower() in ROLES - {"form"}:
        return True, False
    names = [*given.get("class", "").split(), *([] if tag in TEXT else given.get("id", "").split())]
    return False, tag == "form" or given.get("role") == "form" or any(map(_names_aside, names))


def _names_aside(name: str) -> bool:
    words = [word.lower() for word in WORDS.findall(name)]
    if not ARRANGED.isdisjoint(words):
        return False
    while words and words[-1] in LAYOUT:
        words.pop()
    if words and words[-1] in ASIDE:
        return words[-1] != "header" or PARTS.isdisjoint(words)
    return any(word in ASIDE_ALONE for word in words) and all(word in ASIDE_ALONE or word in LAYOUT for word in words)


class Named:
    """An element with the name of an aside: where it starts, the next one around it, and characters of paragraphs in it."""

    __slots__ = ("at", "outer", "depth", "chars")

    def __init__(self, at: int, outer: Named | None) -> None:
        self.at, self.outer, self.chars = at, outer, 0
        self.depth: int = outer.depth + 1 if outer else 1


def _wrappers(named: list[Named], marked: dict[str, tuple[int, list[Named | None]]], chars: int) -> frozenset[int]:
    """Starts of named elements that hold the article.

    These are the ones around the outermost article, main or h1 elements, or
    around more than half of the ``chars`` of all paragraphs.
    """
    found = set()
    for _, inner in marked.values():
        for element in inner:
            while element is not None and element.at not in found:
                found.add(element.at)
                element = element.outer
    for element in reversed(named):
        if element.outer is not None:
            element.outer.chars += element.chars
        if 2 * element.chars > chars:
            found.add(element.at)
    return frozenset(found)


def parse(page: str, wrappers: frozenset[int] | None = None) -> Node:
    """The page's tree; text of blocks that belong to the article's candidates is cleaned and counted on the way.

    Elements named like an aside are dropped, but for the ``wrappers`` of the
    article, which a first pass finds.
    """
    named: list[Named] = []
    marked: dict[str, tuple[int, list[Named | None]]] = {}
    chars = 0
    root = node = Node("html", None, False)
    every, opened = [root], {"html": [root]}
    pending: list[tuple[str, bool]] = []
    at = 0

    def flush() -> None:
        """End the running block and pass its points on."""
        if pending:
            text = " ".join(html.unescape("".join(p[0] for p in pending)).split())
            links = " ".join(html.unescape("".join(p[0] for p in pending if p[1])).split())
            pending.clear()
            if text:
                holder = node.block
                holder.children.append(text)
                holder.chars += len(text)
                holder.linked += len(links)
                above = holder if holder.tag not in ("p", "pre") else holder.parent or holder
                above.points += 1 + text.count(",") + min(len(text) / 100, 3)

    def end(last: Node) -> Node:
        """Close ``last`` and all that is open in it."""
        inner = node
        while inner is not last.parent and inner.parent is not None:
            opened[inner.tag].pop()
            inner = inner.parent
        return inner

    while at < len(page):
        found = MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece and not node.dropped:
            pending.append((piece, node.link))
        if wrappers is None and node.paragraph and not node.never:
            chars += len(piece)
            if node.named is not None:
                node.named.chars += len(piece)
        if found is None:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag in BLOCKS and not node.dropped:
                flush()
            # The end tag of an inline element doesn't reach out of the block it stands in.
            if opened.get(tag) and (tag in BLOCKS or opened[tag][-1].block is node.block):
                node = end(opened[tag][-1])
            continue
        if tag in BLOCKS:
            flush()
            ended = ENDED_BY.get(tag, NONE)[0] | {"p"}
            last = _implied_end(node, tag) if any(opened.get(t) for t in ended) else None
            node = end(last) if last is not None else node
        elif tag == "br" and not node.dropped:
            pending.append((" ", False))
        if tag in VOID or tag in ("html", "body"):
            continue
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        never, aside = (True, False) if node.never else _asides(tag, found[3])
        child = Node(tag, node, node.dropped or never or (aside and found.start() not in (wrappers or ())))
        child.never, child.named, child.paragraph = never, node.named, node.paragraph or tag == "p"
        if aside and wrappers is None:
            child.named = Named(found.start(), node.named)
            named.append(child.named)
        if tag in ("article", "main", "h1") and not never and wrappers is None:
            kind, depth = "h1" if tag == "h1" else "article", node.named.depth if node.named else 0
            if kind not in marked or depth < marked[kind][0]:
                marked[kind] = (depth, [])
            if depth == marked[kind][0]:
                marked[kind][1].append(node.named)
        if child.dropped and not node.dropped:
            flush()
        node.children.append(child)
        every.append(child)
        opened.setdefault(tag, []).append(child)
        node = child
    flush()
    # Elements pass on what they hold, and half of their points.
    for inner in reversed(every[1:]):
        inner.parent.chars += inner.chars
        inner.parent.linked += inner.linked
        inner.parent.points += inner.points / 2
    found_wrappers = _wrappers(named, marked, chars) if named else None
    return parse(page, found_wrappers) if found_wrappers else root


def _line(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _implied_end(node: Node, tag: str) -> Node | None:
    """The outermost element whose end tag was left out before ``tag``."""
    ended, stop = ENDED_BY.get(tag, NONE)
    last, block = None, node.block
    while block.parent is not None:
        if block.tag in ended or block.tag == "p":
            last = block
        elif block.tag in stop or not ended:
            break
        block = block.parent.block
    return last


def extract(page: str | None) -> str:
    """Blocks of the main text, joined by an empty line; empty when there is none."""
    if not page:
        return ""
    root = parse(page)
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.dropped and c.chars)
    best = max(nodes, key=Node.score)
    best = next((n for n in _line(best) if n.tag in ("article", "main")), best)
    kept = list(best.blocks())
    if not any(n.tag in ("article", "main") for n in _line(best)):
        while best.parent is not None and _unlinked(best.parent):
            before, after = _beside(best)
            kept = [*(t for c in before for t in _open_blocks(c)), *kept, *(t for c in after for t in _open_blocks(c))]
            best = best.parent
    if best.parent is None:
        return "\n\n".join(kept)
    least = max(3.0, 0.2 * best.score())

    def belongs(sibling: Node | str) -> bool:
        if isinstance(sibling, str) or not _unlinked(sibling):
            return False
        return sibling.score() >= least or sibling.tag in ("h1", "h2") or (sibling.tag == "p" and sibling.chars > 80)

    before, after = _beside(best)
    first = next((i for i, c in enumerate(before) if belongs(c)), len(before))
    last = next((i for i in range(len(after), 0, -1) if belongs(after[i - 1])), 0)
    return "\n\n".join([*(t for c in before[first:] for t in _open_blocks(c)), *kept, *(t for c in after[:last] for t in _open_blocks(c))])


def _unlinked(node: Node) -> bool:
    return node.linked < 0.25 * node.chars


def _beside(node: Node) -> tuple[list[Node | str], list[Node | str]]:
    """What stands before and after the element in its parent."""
    every = node.parent.children if node.parent is not None else [node]
    at = next(i for i, c in enumerate(every) if c is node)
    return every[:at], every[at + 1 :]


def _open_blocks(child: Node | str) -> Iterator[str]:
    """Loose text, or the blocks of an element whose text is mostly no links."""
    if isinstance(child, str):
        yield child
    elif _unlinked(child):
        yield from child.blocks()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page has an empty text, repeated rows stay repeated, and
    other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py()) for page in batch.column("html")]
            columns = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("page_id", "url")} | columns)

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(spark.read.parquet(table_path(source_dir, "pages")))
