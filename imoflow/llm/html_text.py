"""Main text of web pages, by wrappers learnt from the pages of each host.

Pages of one host share a template. Some of them are aligned by simple tree matching: two trees match in
the most nodes that keep parents, order and names. Aligned nodes whose text is the same everywhere are
template, those whose text varies are slots. The wrapper is the path to the smallest node that holds the
host's varying text, menus, adverts and the like aside: an article or main element that holds nearly all of it, or else the
innermost node beside which nothing but template stands. It is then read from every page of the host.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imoflow.llm.common import saved
from imoflow.llm.url_filter import url_host

# Pages of a host that are aligned at most, and how finely: nodes in page order, and levels. What lies beyond counts as
# text of the node above it.
PAGES, NODES, LEVELS = 6, 400, 40
# Share of the varying text that an article or main element must hold.
HELD = 0.9

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements and words in class, id or role that never hold the article.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "nav", "noscript", "script", "select", "style", "svg", "template", "textarea", "title"}
ASIDE_NAMES = re.compile(r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe)(?![a-z])")
# Elements that an opening tag of the key ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element with its child nodes and texts in order. aside: it never holds the article."""

    __slots__ = ("name", "aside", "children")

    def __init__(self, name: str, aside: bool = False):
        self.name, self.aside, self.children = name, aside, []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        self.open = [self.root]
        self.count: dict[str, int] = {}

    def close_to(self, names: set[str], within: frozenset[str] = frozenset()) -> None:
        """End the nearest open element of these names, unless one of ``within`` comes first."""
        if any(self.count.get(n) for n in names):
            for i in range(len(self.open) - 1, 0, -1):
                tag = self.open[i].name.partition(".")[0]
                if tag in within:
                    return
                if tag in names:
                    for node in self.open[i:]:
                        self.count[node.name.partition(".")[0]] -= 1
                    del self.open[i:]
                    return

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.open[-1].children.append(" ")
            return
        if tag not in INLINE:
            self.close_to({"p"}, frozenset({"td", "th", "li", "button"}))
        if tag in ENDS:
            self.close_to(ENDS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        names = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        inside = any(self.count.get(n) for n in ("article", "main"))
        node = Node(f"{tag}.{names}" if names else tag, tag in ASIDE or tag == "header" and not inside or bool(names and tag not in ("html", "body", "article", "main") and ASIDE_NAMES.search(names)))
        self.open[-1].children.append(node)
        self.open.append(node)
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.close_to({tag})

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    """The page's tree; open elements of a page that breaks off end there."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def blocks(root: Node) -> list[str]:
    """Texts of the blocks below a node in page order, white space inside each made single spaces."""
    found, text = [], []

    def end() -> None:
        if line := " ".join("".join(text).split()):
            found.append(line)
        text.clear()

    todo: list = [root]
    while todo:
        x = todo.pop()
        if x is None:
            end()
        elif isinstance(x, str):
            text.append(x)
        elif not x.aside or x is root:
            if x.name.partition(".")[0] not in INLINE:
                end()
                todo.append(None)
            todo.extend(reversed(x.children))
    end()
    return found


def _flat(root: Node) -> tuple[list[tuple[int, str, int, str]], list[list[int]]]:
    """The first NODES nodes in page order as (parent, name, place among its like, own text), and children.

    Nodes beyond these, or deeper than LEVELS, add their text to the node they hang from, so no text is left out.
    """
    nodes, below, todo = [], [], [(root, -1, 0, 0)]
    while todo and len(nodes) < NODES:
        node, parent, place, level = todo.pop()
        if parent >= 0:
            below[parent].append(len(nodes))
        at, seen, later = len(nodes), {}, []
        own = "".join(c for c in node.children if isinstance(c, str)) if level < LEVELS else " ".join(blocks(node))
        nodes.append((parent, node.name, place, " ".join(own.split())))
        below.append([])
        for child in node.children if level < LEVELS else ():
            if not isinstance(child, str) and not child.aside:
                later.append((child, at, seen.get(child.name, 0), level + 1))
                seen[child.name] = seen.get(child.name, 0) + 1
        todo.extend(reversed(later))
    for node, parent, _, _ in reversed(todo):
        above, name, place, own = nodes[parent]
        nodes[parent] = (above, name, place, " ".join([own, *blocks(node)]).strip())
    return nodes, below


def align(a: Node, b: Node) -> list[tuple[int, int]]:
    """Simple tree matching: pairs of aligned nodes, as their numbers in the flattened trees."""
    (nodes_a, below_a), (nodes_b, below_b) = _flat(a), _flat(b)
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def match(i: int, j: int) -> int:
        if nodes_a[i][1] != nodes_b[j][1]:
            return 0
        x, y = below_a[i], below_b[j]
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for p, u in enumerate(x, 1):
            for q, v in enumerate(y, 1):
                best[p][q] = max(best[p - 1][q], best[p][q - 1], best[p - 1][q - 1] + match(u, v))
        tables[i, j] = best
        return best[-1][-1] + 1

    match(0, 0)
    pairs, todo = [], [(0, 0)]
    while todo:
        i, j = todo.pop()
        pairs.append((i, j))
        x, y, best = below_a[i], below_b[j], tables[i, j]
        p, q = len(x), len(y)
        while p and q:
            if best[p][q] == best[p - 1][q]:
                p -= 1
            elif best[p][q] == best[p][q - 1]:
                q -= 1
            else:
                p, q = p - 1, q - 1
                todo.append((x[p], y[q]))
    return pairs


def induce(pages: list[str]) -> list[tuple[str, int]]:
    """The wrapper of some pages of one host: names and places on the way to their varying text."""
    trees = [parse(html) for html in pages]
    nodes, _ = _flat(trees[0])
    varying = [0] * len(nodes)
    for tree in trees[1:]:
        other, _ = _flat(tree)
        for i, j in align(trees[0], tree):
            if nodes[i][3] != other[j][3]:
                varying[i] += len(nodes[i][3])
    if not any(varying):  # a single page, or copies: its own text stands for what varies
        varying = [len(n[3]) for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        varying[nodes[i][0]] += varying[i]
    tag = lambda i: nodes[i][1].partition(".")[0]

    def lead(share: float) -> list[int]:
        """The way down through nodes that hold this share of the varying text."""
        way = [0]
        while tag(way[-1]) not in ("article", "main"):
            inner = [i for i, n in enumerate(nodes) if n[0] == way[-1] and varying[i] >= share * varying[0] > 0]
            if not inner or tag(inner[0]) in ("p", *INLINE):
                break
            way.append(inner[0])
        return way

    way = lead(HELD)
    if tag(way[-1]) not in ("article", "main"):
        way = lead(1)
    return [(nodes[i][1], nodes[i][2]) for i in way[1:]]


def read(html: str | None, wrapper: list[tuple[str, int]]) -> str:
    """A page's main text: what its host's wrapper leads to, as far as the page follows it."""
    node = parse(html)
    for name, place in wrapper:
        same = [c for c in node.children if not isinstance(c, str) and not c.aside and c.name == name]
        if len(same) <= place:
            break
        node = same[place]
    return "\n".join(blocks(node))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page from its whole HTML.

    Returns one row per input row: the id, url, text (blocks joined by line ends) and n_chars, its
    characters. NULL or empty HTML gives an empty text. Pages without a URL share one wrapper. Pages that
    leave their host's template are read from where they leave it, without menus, adverts and the like.
    Repeated rows are kept and other columns ignored. Wrappers are fitted on a few pages of each host,
    those with the smallest hashes.
    """
    id_type = pages.schema[id_col].dataType.simpleString()
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_host(F.coalesce(url_col, F.lit(""))).alias("host"), F.col(html_col).alias("html"))
    first = Window.partitionBy("host").orderBy("draw", "id")
    chosen = named.where("html is not null").select("id", "host", F.xxhash64("id").alias("draw")).distinct()
    chosen = chosen.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= PAGES).select("id", "host")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(["id", "html"]).head(PAGES)
        return pd.DataFrame({"host": group["host"].head(1), "wrapper": json.dumps(induce(ordered["html"].tolist()))})

    fitted = named.join(saved(chosen, "wrapper-pages"), ["id", "host"], "left_semi").select("id", "host", "html")
    wrappers = saved(fitted.groupBy("host").applyInPandas(fit, "host string, wrapper string"), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, list] = {None: []}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch["html"], batch["wrapper"].to_pylist()):
                if wrapper not in known:
                    known[wrapper] = json.loads(wrapper)
                texts.append(read(html.as_py(), known[wrapper]))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    texts = named.join(wrappers, "host", "left").select("id", "url", "html", "wrapper").mapInArrow(run, f"id {id_type}, url string, text string, n_chars bigint")
    return texts.withColumnRenamed("id", id_col)
