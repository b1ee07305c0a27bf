"""Main text of web pages, from the container that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.schemas import map_batches, with_columns

#: Paths kept per host, best first; a page uses the one that holds most of its text.
PATHS_PER_HOST = 3
#: A page's own best container is used instead if it holds so many times the text.
CLEARLY_MORE = 1.5
#: Hosts whose paths are sent to every executor at once (about 200 bytes each).
BROADCAST_HOSTS = 200_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.DOTALL
)
#: Elements whose content is never text of the page, and where each ends.
_HIDDEN_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in "iframe noscript script style svg template textarea title".split()}
#: Of these, the ones that go on to the end of the page if nothing closes them.
_RAW = frozenset("script style".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CONTAINERS = frozenset("article body div main section td".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
#: Elements that the same element, opened again, closes.
_REPEATS = frozenset("dd dt li option td th tr".split())
#: An article without an element of its own ends at these.
_SITE_PARTS = frozenset("footer menu nav".split())
#: Elements that hold a whole article or page.
_BOUNDS = frozenset("article body html main".split())
#: Clutter by tag, and the share of the page's running text from which an element is taken for the page itself,
#: if it isn't closed or holds a title or article.
#: Many older sites put a whole page into a form, and an element that isn't closed holds all that follows.
_CLUTTER = dict.fromkeys("aside dialog footer head header menu nav select".split(), 0.9) | {"button": 0.5, "form": 0.5}
_ARTICLE_SIGNS = frozenset("article h1 main".split())
#: A button with more text than this wasn't closed.
LONGEST_CAPTION = 100
_LISTS = ("dl", "ol", "table", "ul")
_SITE_PART_NAMES = "footer|menu|nav|navbar|navigation|sidebar"
_COMMENT_NAMES = "comments?|replies"
_CLUTTER_NAMES = (
    f"{_SITE_PART_NAMES}|{_COMMENT_NAMES}|ads?|advert|adverts|advertisements?|advertising|banner|breadcrumbs?|consent|cookies?|disclaimer|"
    "header|masthead|modal|newsletter|notices?|popup|promos?|promotions?|related|share|sharing|social|sponsors?|sponsored|subscribe"
)


def _names(kinds: str) -> re.Pattern[str]:
    """Whole class, id and role names of these kinds, also as in ``site-footer``, ``cookie-notice`` and ``related-posts``.

    Names such as ``no-sidebar``, ``has-header`` and ``comments-open`` describe an element around the article.
    """
    more = "area|articles|bar|block|box|buttons|container|form|icons|links|list|posts|section|signup|slot|stories|unit|widgets?|wrapper"
    return re.compile(
        rf"(?<!\S)(?:(?:bottom|global|main|mobile|primary|secondary|site|top)[_-])?(?:{kinds})(?:[_-](?:{_CLUTTER_NAMES}|{more}))*(?!\S)",
        re.IGNORECASE,
    )


_CLUTTER_NAME, _SITE_PART_NAME, _COMMENT_NAME = map(_names, (_CLUTTER_NAMES, _SITE_PART_NAMES, _COMMENT_NAMES))


class Block(NamedTuple):
    container: int
    text: str
    stretch: int  # number of menus, sidebars and footers before it
    links: bool  # mostly links, and no heading


@dataclass
class Page:
    """Text blocks in page order; containers by tag, number of their path, and parent.

    A path is the labels of the containers around and its own.  Equal paths have the same
    number, found under that of the path around and the label.
    """

    tags: list[str] = field(default_factory=lambda: [""])
    labels: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[int] = field(default_factory=lambda: [0])
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)
    blocks: list[Block] = field(default_factory=list)

    def open_container(self, tag: str, label: str, parent: int) -> int:
        self.tags.append(tag)
        self.labels.append(label)
        self.parents.append(parent)
        self.paths.append(self.numbers.setdefault((self.paths[parent], label), len(self.numbers) + 1))
        return len(self.tags) - 1

    def path(self, container: int) -> str:
        """A container's path in writing, such as ``>body>div.post``."""
        labels = []
        while container >= 0:
            labels.append(self.labels[container])
            container = self.parents[container]
        return ">".join(reversed(labels))

    def at_path(self, path: str) -> set[int]:
        number: int | None = 0
        for label in path.split(">")[1:]:
            number = self.numbers.get((number, label))
            if number is None:
                return set()
        return {i for i, own in enumerate(self.paths) if own == number}

    def best_container(self) -> int:
        """Each block counts for its container, and half as much for each next one around it."""
        scores = [0.0] * len(self.tags)
        for own, text, *_ in self.blocks:
            share = float(len(text))
            while own >= 0 and share >= 1:
                scores[own] += share
                own, share = self.parents[own], share / 2
        return max(range(len(scores)), key=scores.__getitem__)

    def _inside(self, wanted: set[int]) -> list[bool]:
        inside = [False] * len(self.tags)
        for i, parent in enumerate(self.parents):
            inside[i] = i in wanted or parent >= 0 and inside[parent]
        return inside

    def _around(self, containers: set[int], tag: str) -> set[int]:
        """The outermost elements ``tag`` that are or enclose the containers."""
        found = set()
        for i in containers:
            outer = None
            while i >= 0:
                outer = i if self.tags[i] == tag else outer
                i = self.parents[i]
            if outer is not None:
                found.add(outer)
        return found

    def article_text(self, wanted: set[int]) -> str:
        """Text of the whole article that the containers, all of one path, are parts of.

        The article is the ``article`` element around them, with the heading or lead before
        it if it is the only one in ``main``; or else ``main``.  Without these elements it
        goes on beside the containers up to the next menu, sidebar or footer, but for
        lists of links.
        """
        articles, mains = self._around(wanted, "article"), self._around(wanted, "main")
        core = self._inside(articles or mains or wanted)
        own = [i for i, b in enumerate(self.blocks) if core[b.container]]
        if not own:
            return ""
        others = {i for i, tag in enumerate(self.tags) if tag in ("article", "main") and not core[i]} - mains
        if articles:
            beside = self._inside(mains)
            more = [] if any(beside[i] for i in others) else [i for i, b in enumerate(self.blocks[: own[0]]) if beside[b.container]]
        elif mains:
            more = []
        else:
            apart, stretches = self._inside(others), {self.blocks[i].stretch for i in own}
            more = [i for i, b in enumerate(self.blocks) if b.stretch in stretches and not apart[b.container]]
        return "\n".join(self.blocks[i].text for i in sorted({*own, *(i for i in more if not self.blocks[i].links)}))

    def main_text(self, ranked: list[str]) -> str:
        """Text at the path of ``ranked`` that holds most, or in the page's own best container if that holds clearly more.

        A path around a better ranked one always holds as much, so it doesn't replace that.
        """
        chosen, text = None, ""
        for path in ranked:
            wanted = self.at_path(path)
            if wanted and not (text and chosen.startswith(f"{path}>")):
                found = self.article_text(wanted)
                if len(found) > len(text):
                    chosen, text = path, found
        own = self.article_text({self.best_container()})
        return own if len(own) > CLEARLY_MORE * len(text) else text


def _label(tag: str, attributes: str) -> str:
    """Tag and classes without numbers, which often differ from page to page."""
    found = _CLASS.search(attributes) if attributes else None
    classes = sorted({re.sub(r"\d+", "", c).lower() for c in (found[1] or found[2] or found[3] or "").split()}) if found else []
    return ".".join([tag, *filter(None, classes)])


@dataclass
class Mark:
    """An element that looks like clutter: number of the one around, and why."""

    outer: int
    tag: str  # empty if it is clutter by its name
    comments: bool = False
    article: bool = False  # isn't closed, or holds a title, ``article`` or ``main``


def _kept(marks: list[Mark], sizes: list[int]) -> list[bool]:
    """Which elements that look like clutter hold the page's text after all.

    Those named like clutter hold more than half of the running text outside of clutter by
    tag.  Comments often do beside a short article, so they count only if there is
    nothing else.
    """

    def within(own: list[int]) -> list[int]:
        total = list(own)
        for i in range(len(marks) - 1, 0, -1):
            total[marks[i].outer] += total[i]
        return total

    for mark in reversed(marks):
        marks[mark.outer].article |= mark.article
    kept, held = [True] * len(marks), within(sizes)
    for i, mark in enumerate(marks[1:], 1):
        own = mark.tag and (mark.article or mark.tag == "form") and held[i] > _CLUTTER[mark.tag] * held[0]
        kept[i] = bool(kept[mark.outer] and (not mark.tag or own or mark.tag == "button" and held[i] > LONGEST_CAPTION))
    held = within([size if keep else 0 for size, keep in zip(sizes, kept, strict=True)])
    for i, mark in enumerate(marks[1:], 1):
        named = mark.tag or (held[i] == held[0] if mark.comments else 2 * held[i] > held[0])
        kept[i] = bool(kept[i] and kept[mark.outer] and named)
    return kept


def parse(html: str) -> Page:
    """Blocks outside menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Elements are told by tag or by name; ``article`` and ``main`` are never clutter by
    name, nor is what holds most of the page's running text.  Time and memory are in
    proportion to the page, however deep its elements are nested.
    """
    page = Page()
    words: list[tuple[int, bool, str]] = []  # mark, in a link, text
    found: list[tuple[int, int, bool, list[tuple[int, bool, str]]]] = []  # container, stretch, heading, words
    marks, sizes = [Mark(0, "")], [0]  # elements like clutter, and the running text directly in each
    stretch = 0
    stack: list[tuple[str, int, bool, str, int]] = [("", 0, False, "", 0)]  # tag, container, in clutter but a form, "a" in a link or "h" in a heading, mark
    places: dict[str, list[int]] = defaultdict(list)  # where each tag is open in the stack
    open_marks: set[int] = set()  # elements that are clutter by tag and that no tag of theirs has closed
    unclosed: set[str] = set()  # hidden elements that nothing closes from here on

    def add(text: str) -> None:
        _, _, _, kind, mark = stack[-1]
        words.append((mark, kind == "a", text))
        if kind != "a":
            sizes[mark] += len(text.strip())

    def end_block() -> None:
        nonlocal words
        if words:
            found.append((stack[-1][1], stretch, stack[-1][3] == "h", words))
            words = []

    def close(tag: str) -> None:
        if places[tag]:
            for name, *_ in stack[(depth := places[tag][-1]) :]:
                places[name].pop()
            del stack[depth:]

    def last(tag: str) -> int:
        return places[tag][-1] if places[tag] else 0

    at = 0
    while m := _MARKUP.search(html, at):
        if m.start() > at:
            add(unescape(html[at : m.start()]))
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in _HIDDEN_ENDS and not m[1] and tag not in unclosed:
            if tag == "svg" and m[3].endswith("/"):
                continue
            end = _HIDDEN_ENDS[tag].search(html, at)
            if end:
                at = end.end()
                continue
            if tag in _RAW:
                at = len(html)
                break
            unclosed.add(tag)
        if tag in _BLOCKS:
            end_block()
        elif tag == "br":
            add(" ")
        if not tag or tag in _EMPTY or tag in _HIDDEN_ENDS:
            continue
        if m[1]:
            if tag in _CLUTTER and places[tag]:
                open_marks.discard(stack[last(tag)][4])
            close(tag)
            continue
        if tag in _BLOCKS:
            if places["p"]:
                close("p")
            elif tag in _REPEATS and places[tag] and last(tag) > max(map(last, _LISTS)):
                close(tag)
        if tag == "body":
            close("head")
        elif tag == "button":
            close(tag)
        _, container, clutter, kind, mark = stack[-1]
        named = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3])) if m[3] and tag not in _BOUNDS else ""
        if not clutter and (tag in _SITE_PARTS or tag in _BLOCKS and named and _SITE_PART_NAME.search(named)):
            stretch += 1
        by_name = named and tag not in _CLUTTER and _CLUTTER_NAME.search(named)
        if tag in _CLUTTER or by_name:
            marks.append(Mark(mark, "" if by_name else tag, bool(by_name and _COMMENT_NAME.search(named))))
            sizes.append(0)
            mark = len(marks) - 1
            clutter = clutter or tag != "form"
            if not by_name:
                open_marks.add(mark)
        elif tag in _ARTICLE_SIGNS:
            marks[mark].article = True
        if tag in _CONTAINERS:
            container = page.open_container(tag, _label(tag, m[3]), container)
        if kind != "h":
            kind = "h" if tag in ("h1", "h2") else "a" if tag == "a" else "" if tag in _BLOCKS else kind
        places[tag].append(len(stack))
        stack.append((tag, container, clutter, kind, mark))
    add(unescape(html[at:]))
    end_block()
    for mark in open_marks:
        marks[mark].article = True
    kept = _kept(marks, sizes)
    for container, before, heading, parts in found:
        text = " ".join("".join(t for mark, _, t in parts if kept[mark]).split())
        if text:
            linked = sum(len(t.strip()) for mark, link, t in parts if link and kept[mark])
            page.blocks.append(Block(container, text, before, not heading and 2 * linked > len(text)))
    return page


def host_of(url: Column) -> Column:
    """Host name in small letters; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``paths``: the container paths that most pages of the host rank first."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse(h or "") for h in batch.column("html").to_pylist()]
            paths = [p.path(p.best_container()) if p.blocks else None for p in found]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = map_batches(pages.select(host_of(F.col("url")).alias("host"), "html"), vote, "host string, path string")
    ranked = votes.filter(F.col("path").isNotNull()).groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("n"), "path"))
    best = ranked.withColumn("place", place).filter(F.col("place") <= PATHS_PER_HOST)
    return best.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias("paths"))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to every row of ``pages`` (``url``, ``html``).

    Every page votes for the path of its best container; the page is then read again
    with the paths that win on its host, and uses the one that holds most of its text.
    If its own best container holds clearly more, it uses that.  The text is that of the
    whole article around the container.  Character references are decoded, white space in a block becomes one
    space, and blocks are joined by line ends.  NULL, empty and textless pages give an
    empty string; pages without a URL vote together.  A ``text`` column of the input is replaced,
    and its columns ``host`` and ``paths`` are left out.
    """
    paths = host_paths(pages)
    kept = [c for c in pages.columns if c.lower() not in ("text", "host", "paths")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist(), strict=True)
            texts = [parse(html or "").main_text(ranked or []) for html, ranked in sides]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    paths = paths.checkpoint()
    joined = pages.select(*kept, host_of(F.col("url")).alias("host")).join(
        F.broadcast(paths) if paths.count() <= BROADCAST_HOSTS else paths, "host", "left"
    )
    return map_batches(joined.select(*kept, "paths"), extract, with_columns(pages.select(*kept), "text string"))
