"""Main text of web pages by tree scoring.

Every block of text scores points for its length and commas and passes them to its parent and, halved at
each step, to all elements further up; the points count the less, the more of a container's text is links.
The best container is kept with what stands beside it and beside the elements around it, as far up as
that is text and not links.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import schema_with, small

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
UNFINISHED = re.compile(r"<[!?]")
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"\s+")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style template textarea title noscript iframe svg math".split())
BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section "
             "select summary table tbody td tfoot th thead tr ul".split())
ASIDE = set("aside button dialog fieldset footer form head menu nav option select".split())
# Words in class, id and role that name what surrounds an article.
AROUND = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
             "cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo "
             "promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget "
             "consent masthead replies reply".split())
# Names that start with one of these are discussions, which may well be longer than the article.
THREADS = re.compile(r"(comments?|disqus|repl(y|ies)|respond)(?![a-z])")
WRAPPERS = {"form", "fieldset"}  # of what surrounds an article, those that some sites put around whole pages
PARAGRAPHS = {"p", "pre", "blockquote"}
PARTS = PARAGRAPHS | set("h1 h2 h3 h4 h5 h6 li dt dd td th figcaption".split())
MOST_LINKS = 0.3  # the share of links in text that belongs to an article
LONG = 80  # characters; other texts of this length read like a paragraph
# An opening tag that ends open elements of these names, up to a container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("ul ol dl table select article section div body main".split())
ENDED = CONTAINERS.union({"p"}, *CLOSES.values())  # elements that an opening tag ends or stays within


@dataclass(eq=False)
class Node:
    name: str
    parent: Node | None = None
    around: bool = False
    link: bool = False
    names: list[str] | None = None  # class, id and role, if those or a wrapper's tag are why it is around
    children: list[Node | str] = field(default_factory=list)
    points: float = 0.0
    size: int = 0
    linked: int = 0
    reads: bool = False  # is or has a paragraph, heading, list or table, and not just a short label
    depth: int = field(init=False)
    block: Node = field(init=False)  # the nearest block, from the element itself upwards
    ended: Node = field(init=False)  # the nearest element of ENDED, likewise

    def __post_init__(self):
        above = self.parent
        self.depth = above.depth + 1 if above else 0
        self.block = self if not above or self.name in BLOCKS else above.block
        self.ended = self if not above or self.name in ENDED else above.ended

    def density(self) -> float:
        """The share of text in links."""
        return self.linked / self.size if self.size else 0.0


def _surrounds(name: str, attributes: str, parent: Node) -> bool:
    if name in ASIDE or name == "header" and parent.name in ("body", "html"):
        return True
    if name in ("html", "body", "article", "main"):
        return False
    values = (unescape(v).lower() for v in NAMES.findall(attributes)) if attributes else ()
    return any(word in AROUND for value in values for word in re.split(r"[^a-z]+", value))


def _thread(node: Node) -> bool:
    """Whether the element's names say that it is a discussion."""
    return any(THREADS.match(name) for value in node.names or () for name in value.strip("\"' ").lower().split())


def keep_wrappers(root: Node, threads: bool = True) -> None:
    """Take elements that hold the article itself for part of the page, whatever their names say.

    Those are the ones around the longest article or main element, unless more text stands outside all such
    elements; on pages without article and main, the ones with most of the paragraph text. Discussions do not
    count, unless the whole page is in one (``threads`` is false then).
    """
    nodes, sizes, plain = [(root, False, False)], {}, 0
    for node, paragraph, hidden in nodes:  # grows on the way
        sizes[node] = 0
        for child in node.children:
            if isinstance(child, str):
                size = len(child.strip())
                if not node.link and (paragraph or size >= LONG):
                    sizes[node] += size
                    plain += 0 if hidden else size
            elif not child.around or child.names is not None and not (threads and _thread(child)):
                nodes.append((child, paragraph or child.name in PARAGRAPHS, hidden or child.around))
    for node, *_ in reversed(nodes[1:]):
        sizes[node.parent] += sizes[node]
    if not sizes[root]:
        return keep_wrappers(root, False) if threads else None
    article = max((node for node, *_ in nodes if node.name in ("article", "main")), key=sizes.get, default=None)
    if article and sizes[article]:
        above = article if sizes[article] >= plain else None
        while above:
            above.around = False
            above = above.parent
        return
    for node, *_ in nodes:
        if 2 * sizes[node] > sizes[root]:
            node.around = False


def parse(html: str) -> Node:
    """A tree of elements and texts; forgiving, so every input has one. Takes time in proportion to the page."""
    root = node = Node("html")
    opened: dict[str, list[Node]] = {}  # open elements by name, the innermost last
    endless: set[str] = set()  # names of raw elements without an end tag in the rest of the page
    at, last = 0, html.rfind(">") + 1

    def leave(element: Node) -> Node:
        """End ``element`` and all within it."""
        inner = node
        while inner is not element.parent:
            opened[inner.name].pop()
            inner = inner.parent
        return inner

    while found := MARKUP.search(html, at, last):
        if found.start() > at:
            node.children.append(html[at : found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            if html.startswith("<!--", found.start()) and (at < found.start() + 7 or not html.endswith("-->", 0, at)):
                at = len(html)  # a comment without an end
            continue
        name = name.lower()
        if closing:
            same = opened.get(name)
            # A closing inline tag ends nothing beyond its block.
            if same and (name in BLOCKS or same[-1].depth > node.block.depth):
                node = leave(same[-1])
            continue
        if name in RAW:
            end = None if name in endless else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            if not end:
                endless.add(name)
            at = end.end() if end else len(html) if name in ("script", "style") else at
            continue
        if name in BLOCKS:
            ends, above = CLOSES.get(name, {"p"}) | {"p"}, node.ended
            while above is not root and above.name not in CONTAINERS and above.name not in ends:
                above = above.parent.ended
            if above.name in ends:
                node = leave(above)
        new = Node(name, node, _surrounds(name, attributes, node), node.link or name == "a")
        if new.around and (name in WRAPPERS or name not in ASIDE and name != "header"):
            new.names = NAMES.findall(attributes)
        node.children.append(new)
        if name not in EMPTY and not attributes.endswith("/"):
            node = new
            opened.setdefault(name, []).append(new)
    unfinished = UNFINISHED.search(html, max(at, last))
    node.children.append(html[at : unfinished.start() if unfinished else len(html)])
    return root


def _walk(root: Node):
    """(node, text) in page order, with None for the start and end of each block outside menus etc."""
    stack: list = [(root, iter(root.children))]
    while stack:
        node, rest = stack[-1]
        child = next(rest, stack)
        if child is stack:
            stack.pop()
            if node.name in BLOCKS:
                yield node, None
        elif isinstance(child, str):
            yield node, child
        elif child.name == "br" or child.name == "wbr":
            yield node, " " if child.name == "br" else ""
        elif not child.around:
            if child.name in BLOCKS:
                yield node, None
            stack.append((child, iter(child.children)))


def blocks(root: Node) -> list[tuple[Node, str, int]]:
    """Each block's nearest block element, its text, and how much of that is in links."""
    found, parts, owner, blank = [], [], root, True
    for node, text in _walk(root):
        if text is not None:
            if blank:
                owner, blank = node, not text.strip()
            parts.append((text, node.link))
            continue
        whole = SPACE.sub(" ", unescape("".join(p for p, _ in parts))).strip()
        if whole:
            linked = sum(len(unescape(p).strip()) for p, link in parts if link)
            found.append((owner.block, whole, min(linked, len(whole))))
        parts, blank = [], True
    return found


def _elements(root: Node) -> list[Node]:
    """All elements, each after its parent."""
    nodes = [root]
    for node in nodes:  # grows on the way
        nodes += [child for child in node.children if isinstance(child, Node)]
    return nodes


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one a line; empty if there is none."""
    root = parse(html or "")
    keep_wrappers(root)
    root.children.append(Node("p", root))  # ends the last block
    found = blocks(root)
    scored: dict[Node, None] = {}
    for node, text, linked in found:
        node.size += len(text)
        node.linked += linked
        above = node.parent or node
        above.points += 1 + text.count(",") + min(len(text) / 100, 3)
        while above and above not in scored:
            scored[above] = None
            above = above.parent
    nodes = _elements(root)
    for node in reversed(nodes):
        node.reads |= node.name in PARTS
        if above := node.parent:
            above.size += node.size
            above.linked += node.linked
            above.points += node.points / 2
            above.reads |= node.reads and not node.around
    if not scored:
        return ""
    value = {node: node.points * (1 - node.density()) for node in scored}
    best = max(scored, key=value.get)
    # An article or main element around the best container is the container meant.
    above = best
    while above:
        if above.name in ("article", "main"):
            best = above
            break
        above = above.parent
    kept, beside = {best}, set()
    node = best
    while node.parent and best.name not in ("article", "main"):
        above = node.parent
        more = above.size - node.size
        if node is not best and above.linked - node.linked > MOST_LINKS * more:
            break
        beside.add(above)
        kept.update(other for other in above.children if isinstance(other, Node) and not other.around
                    and other.size and other.density() < MOST_LINKS and (other.size >= LONG or other.reads))
        node = above

    for node in nodes:
        if node.parent in kept:
            kept.add(node)
    return "\n".join(text for node, text, linked in found
                     if node in kept or node in beside and len(text) >= LONG and linked < MOST_LINKS * len(text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages``, from its whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out, but not an
    element around the article that is named after them or is a form.
    White space inside a block is one space; blocks are joined by line ends. A null or empty page, or
    one without an article, has an empty text. Rows may repeat and ids may be null.
    """
    def run(batches):
        for batch in small(batches):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    source = pages.select("page_id", "url", "html")
    return source.mapInArrow(run, schema_with(source.drop("html"), "text string")).withColumn(
        "n_chars", F.length("text").cast("long"))
