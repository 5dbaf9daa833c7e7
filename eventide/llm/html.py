"""Main text of web pages by tag-path ratios.

Every piece of text hangs from a path of elements that starts at the root. Content paths carry much
text and punctuation per node, while menus and notices carry little. This ratio is fused with what
classes and ids say, and smoothed over shared ancestors, so that a short list or heading counts with
the paragraphs beside it. Paths that reach a share of the best one are content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.sources.tables import read_table

BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead title tr ul""".split())
HIDDEN = set("applet audio button canvas datalist embed head iframe input label noscript object script select style svg template textarea title video".split())
FRAME = set("aside footer menu nav".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ARTICLE = ("article", "main")
# Words in a class or id that mark what stands beside the article.
BESIDE = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies reply respond share sharing sidebar skip social sponsor
    sponsored subscribe toolbar widget""".split())
# With one of these, a name tells what the page has or lacks ("no-sidebar"), not what the element is.
ABOUT = set("closed disabled enabled has no open with without".split())
# With one of these, a header is the article's own ("entry-header").
OWN = set("article content entry post story".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind closes an open one of the same row, unless an element of the second kind lies between.
CLOSES = {"p": ({"p"}, {"button", "table"}), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
PUNCTUATION = re.compile(r"[.,;:!?。，、؟¿¡]")
THRESHOLD = 0.02
LABELLED = 1e-9
NEAR = 0.25


def names_beside(tag: str, label: str, article: bool) -> bool:
    """Whether an element's name, class, id or role marks it as standing beside the article."""
    if tag in ("html", "body", *ARTICLE):
        return tag == "article" and any(name in ("comment", "comments", "reply") for name in label.split())
    if tag in ("dialog", "form") or tag == "header" and not (article or OWN & set(re.split(r"[^a-z]+", label))):
        return True
    for name in label.split():
        words = set(re.split(r"[^a-z]+", name))
        if words & BESIDE and not words & ABOUT and not (words & BESIDE == {"header"} and (article or words & OWN)):
            return True
    return False


class Element:
    """An open or closed element; `begin` and `end` count the page's characters outside links."""

    def __init__(self, tag: str, path: int, above: Element | None, out: bool, beside: bool, begin: int):
        self.tag, self.path, self.above, self.beside, self.begin, self.end = tag, path, above, beside, begin, begin
        self.out: bool = out or above is not None and above.out
        self.comment = beside and tag == "article"
        self.article: int | None = path if tag in ARTICLE else above.article if above else None
        self.weight = 1.0


class Blocks(HTMLParser):
    """Text blocks of a page in order, each with its element and its characters outside links.

    Paths are numbered, the root being 0; `paths` has the number of each by that of the path above and a name.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, None, False, False, 0)]
        self.seen = list(self.open)
        self.names: Counter[str] = Counter()  # of open elements
        self.paths: dict[tuple[int, str], int] = {}
        self.found: list[tuple[Element, str, int]] = []
        self.text: list[str] = []
        self.link = False
        self.free = self.size = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.found.append((self.open[-1], text, self.free))
            self.size += self.free
        self.free = 0

    def leave(self, at: int) -> None:
        self.end_block()
        for element in self.open[at:]:
            element.end = self.size
            self.names[element.tag] -= 1
        del self.open[at:]

    def close(self) -> None:
        super().close()
        self.leave(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            closed, limits = CLOSES.get(tag, ({"p"} if tag not in HIDDEN else set(), {"button", "table"}))
            for at in range(len(self.open) - 1, 0, -1) if any(self.names[name] > 0 for name in closed) else ():
                name = self.open[at].tag
                if name in closed:
                    self.leave(at)
                if name in closed or name in limits:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.link = self.link or tag == "a"
        label = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        out = tag in HIDDEN or tag in FRAME or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        beside = names_beside(tag, label, self.open[-1].article is not None)
        if tag in BLOCKS or out or beside:
            if out or beside:
                self.end_block()
            path = self.paths.setdefault((self.open[-1].path, f"{tag}.{label}" if label else tag), len(self.paths) + 1)
            self.open.append(Element(tag, path, self.open[-1], out, beside, self.size))
            self.seen.append(self.open[-1])
            self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        for at in range(len(self.open) - 1, 0, -1) if self.names[tag] > 0 else ():
            if self.open[at].tag == tag:
                self.leave(at)
                return
        if tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.text.append(data)
            if not self.link:
                self.free += len(data.strip())


def weigh(parser: Blocks) -> None:
    """Lower the weight of what labels mark, unless that element holds the article or most of the page's text.

    Beside an article element, comments and sidebars may be longer than the article.
    """
    holder = max((e for e in parser.seen if e.tag in ARTICLE and not e.beside), key=lambda e: e.end - e.begin, default=None)
    article, holders = holder if holder and holder.end > holder.begin else None, set()
    while holder:
        holders.add(holder)
        holder = holder.above
    for element in parser.seen[1:]:
        notice = 2 * (element.end - element.begin) < parser.size or article is not None
        marked = element.beside and (element.comment or element not in holders and notice)
        element.weight = LABELLED if marked else element.above.weight


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line; white space inside a block is one space."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    weigh(parser)
    amount: dict[tuple[int, float], list[int]] = defaultdict(lambda: [0, 0, 0])
    for element, text, _ in parser.found:
        sums = amount[element.path, element.weight]
        sums[0] += 1
        sums[1] += len(text)
        sums[2] += len(PUNCTUATION.findall(text))
    ratios = {key: key[1] * chars / nodes * (1 + marks / nodes) for key, (nodes, chars, marks) in amount.items()}
    least = THRESHOLD * max(ratios.values(), default=0.0)
    scores = smoothed(parser, [ratios[e.path, e.weight] for e, _, _ in parser.found], least)
    return "\n".join(text for (_, text, _), score in zip(parser.found, scores) if score >= least)


def smoothed(parser: Blocks, ratios: list[float], least: float) -> list[float]:
    """The score of every block: its path's ratio, or a share of the best one around it.

    A block counts with the paragraphs that stand directly in an element around it, and with all text of
    the article element around it. One that is nothing but links must have such text before and after it.
    A heading counts with the block it stands before.
    """
    above = [0, *(path for path, _ in parser.paths)]
    around: dict[int, tuple[float, int, int]] = {}
    for i, ((element, _, free), ratio) in enumerate(zip(parser.found, ratios)):
        if free and ratio >= least and element.tag not in HEADINGS:
            for path in {above[element.path], element.article} - {None}:
                best, first, _ = around.get(path, (0.0, i, i))
                around[path] = max(best, ratio), first, i
    nearest = [around.get(0, (0.0, 0, 0))]
    for path in range(1, len(above)):
        nearest.append(max(around.get(path, nearest[0]), nearest[above[path]]))
    scores, following = [], 0.0
    for i in range(len(ratios) - 1, -1, -1):
        element, _, free = parser.found[i]
        best, first, last = nearest[element.path]
        score = max(ratios[i], element.weight * NEAR * best if free or first < i < last else 0.0)
        following = max(score, element.weight * following) if element.tag in HEADINGS else score
        scores.append(following)
    return scores[::-1]


def extracted(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of every page as column `to`, replacing a column of that name. Null pages give an empty text."""
    kept = [f for f in pages.schema.fields if f.name != to]
    shown = [f for f in kept if f.name != html]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in shown), texts], [*(f.name for f in shown), to])

    return pages.select(*(f.name for f in kept)).mapInArrow(run, T.StructType([*shown, T.StructField(to, T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its address, its main text and the number of characters in it."""
    return extracted(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).selectExpr("*", "cast(length(text) as long) as n_chars")
