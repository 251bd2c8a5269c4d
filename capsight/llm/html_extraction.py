"""Extract the main text of web pages by wrapper induction.

Pages of one host are aligned with each other by simple tree matching. Nodes whose text is the same on both
pages speak for template, others for content. The votes are summed by host and place in the tree; they give the
element that holds the host's varying text and the constant nodes to leave out of it.
"""


import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from capsight.llm.tables import corpus_table, stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|<[!?][^>]*>|([^<]+|<)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time u var wbr".split())
ARTICLE = frozenset(("article", "main"))
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HOLDERS = frozenset("html body article main section div td".split())
BLOCKS = HOLDERS | frozenset("ul ol dl table figure".split())
LEFT_OUT = frozenset("head nav header footer aside form button select iframe dialog title".split())
LEFT_OUT_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsored subscribe".split())
STATES = frozenset("has is no with".split())  # "has-sidebar" tells about an element, it doesn't name it
CONSTANT_PAGES = 5  # comparisons of different pages that must agree on a place before it can count as template
TOGETHER = 100  # pages of a large host that are aligned in one group
NEIGHBOURS = 16  # how far apart, in proportion, two elements may stand among their neighbours to be aligned
DEPTH = 200  # levels that are aligned; what lies deeper is compared as a whole


class Node:
    __slots__ = ("tag", "depth", "place", "out", "parts")

    def __init__(self, tag: str, depth: int, place: str, out: bool):
        self.tag, self.depth, self.place, self.out, self.parts = tag, depth, place, out, []

    def text(self, skip: frozenset[str] = frozenset()) -> str:
        """Text of the node without what is left out; blocks are set apart, white space is left as it is."""
        found, todo = [], [self]
        while todo:
            part = todo.pop()
            if isinstance(part, str):
                found.append(part)
            elif not part.out and (part.place not in skip or part.tag in INLINE):
                edge = [] if part.tag in INLINE else [" "]
                todo += [*edge, *reversed(part.parts), *edge]
        return "".join(found)


def named_out(tag: str, labels: list[str], inside: bool) -> bool:
    """Whether an element's class, id or role says that it is no part of the article.

    A label may be a listed name or, for blocks outside an article, contain one ("site-footer"). Within an article, alignment decides.
    """
    if tag in ARTICLE or tag in ("html", "body"):
        return False
    if not LEFT_OUT_NAMES.isdisjoint(labels):
        return True
    words = [re.split(r"[_-]+", label) for label in labels]
    return not inside and tag in BLOCKS and any(w[0] not in STATES and not LEFT_OUT_NAMES.isdisjoint(w) for w in words)


def parse(page: str | None) -> Node:
    """Tree of a page; unclosed elements end with the one around them, and paragraphs at the next block."""
    root = Node("", 0, "", False)
    open_, articles = [root], 0
    for m in TOKEN.finditer(page or ""):
        _, closing, tag, attributes, text = m.groups()
        if text:
            open_[-1].parts.append(html.unescape(text))
        elif tag:
            tag = tag.lower()
            at = 0
            if closing:
                at = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            elif tag not in INLINE and tag not in EMPTY:
                ends = ("p", tag) if tag in ("p", "li", "td", "tr", "dt", "dd", "option") else ("p",)
                at = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag not in INLINE), 0)
                at = at if open_[at].tag in ends else 0
            if at:
                articles -= sum(n.tag in ARTICLE for n in open_[at:])
                del open_[at:]
            if closing:
                continue
            labels = sorted({w for a in NAMES.findall(attributes) for w in "".join(a).lower().split()}) if attributes else []
            out = tag in LEFT_OUT and not (tag == "header" and articles) or named_out(tag, labels, articles > 0)
            parent = open_[-1]
            place = hashlib.blake2b(f"{parent.place}/{tag} {' '.join(labels)}".encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()
            node = Node(tag, parent.depth + 1, place, out)
            parent.parts.append(node if tag != "br" else " ")
            if tag in ARTICLE:
                articles += 1
                for around in open_:  # whatever it is called, it holds the article
                    around.out = around.out and around.tag in LEFT_OUT
            if tag not in EMPTY:
                open_.append(node)
    return root


def matched(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest set of node pairs that keeps labels, parents and order.

    Among very many neighbours only those at about the same relative position are tried.
    """
    left, right = ([p for p in n.parts if not isinstance(p, str) and not p.out] for n in (a, b))
    if a.depth >= DEPTH or not left or not right:
        return 1, [(a, b)]
    swapped = len(left) < len(right)
    if swapped:
        left, right = right, left
    best: list[dict[int, tuple]] = [dict.fromkeys(range(len(right) + 1), (0, 1))]
    for i, x in enumerate(left, 1):
        middle, above = i * len(right) // len(left), best[-1]
        row = {}
        for j in range(max(0, middle - NEIGHBOURS), min(len(right), middle + NEIGHBOURS) + 1):
            choices = [(above[j][0], 0)] if j in above else []
            if j - 1 in row:
                choices.append((row[j - 1][0], 1))
            if j and j - 1 in above and x.place == right[j - 1].place:
                size, pairs = matched(x, right[j - 1])
                choices.append((above[j - 1][0] + size, pairs))
            row[j] = max(choices, key=lambda t: t[0], default=(0, 0))
        best.append(row)
    pairs, i, j = [(a, b)], len(left), len(right)
    while i and j:
        step = best[i][j][1]
        if step == 0:
            i -= 1
        elif step == 1:
            j -= 1
        else:
            pairs += [(y, x) for x, y in step] if swapped else step
            i, j = i - 1, j - 1
    return best[-1][len(right)][0] + 1, pairs


def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each page with the one before it of the same group; sum the votes of a batch by host and place.

    The rows of a group follow each other. Its first page has nothing before it: it only tells where text varies.
    Pages whose text the group already had are left out: all of a copy is equal, which says nothing about template.
    """
    seen: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0, 0, 0])

    def count(host: str, tree: Node, same: set[int], compared: bool) -> None:
        todo, places = [tree], set()
        while todo:
            node = todo.pop()
            vote = seen[host, node.place]
            vote[0] += compared
            vote[1] += compared and id(node) in same
            vote[2] += 0 if id(node) in same else len("".join(node.text().split()))
            vote[3] = 2 if node.tag in ARTICLE else int(node.tag in HOLDERS or not node.tag)
            vote[5] = node.depth
            if compared and id(node) in same:
                places.add(node.place)
            todo += [p for p in node.parts if not isinstance(p, str) and not p.out]
        for place in places:
            seen[host, place][4] += 1

    def summed() -> Iterator[pa.RecordBatch]:
        rows = [(h, p, *v) for (h, p), v in seen.items()]
        seen.clear()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["host", "place", "compared", "same", "varying", "holder", "pages", "depth"])

    group, last, first, texts = None, None, None, set()
    for batch in batches:
        for host, part, page in zip(batch.column("host").to_pylist(), batch.column("part").to_pylist(), batch.column("html")):
            tree = parse(page.as_py())
            text = hashlib.blake2b(" ".join(tree.text().split()).encode("utf-8", "surrogatepass"), digest_size=16).digest()
            if group != (host, part):
                if first:
                    count(group[0], first, set(), False)
                group, last, first, texts = (host, part), tree, tree, {text}
                continue
            if text in texts:
                continue
            texts.add(text)
            pairs = [(id(x), id(y)) for x, y in matched(tree, last)[1] if x.text().split() == y.text().split()]
            if first:
                count(host, first, {y for _, y in pairs}, False)
                first = None
            count(host, tree, {x for x, _ in pairs}, True)
            last = tree
        yield from summed()
    if first:
        count(group[0], first, set(), False)
    yield from summed()


def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on each page of a host once a task, so that a page stored very often doesn't fill one group."""
    met: set[tuple[str, int]] = set()
    for batch in batches:
        keys = list(zip(batch.column("host").to_pylist(), batch.column("digest").to_pylist()))
        new = []
        for key in keys:
            new.append(key not in met)
            met.add(key)
        yield batch.filter(pa.array(new, pa.bool_()))


def grouped(pages: DataFrame) -> DataFrame:
    """Bring the pages (host, html) of a host together, those of a large host in groups of about TOGETHER different pages.

    Groups and their order depend on the pages alone, not on how the rows are spread over files.
    """
    marked = pages.withColumn("digest", F.xxhash64("html"))
    large = marked.groupBy("host").agg(F.count_distinct("digest").alias("n")).where(F.col("n") >= 2 * TOGETHER).select("host", F.floor(F.col("n") / TOGETHER).alias("parts"))
    large = stored(large, "large-hosts")  # its size decides how it is joined
    part = F.coalesce(F.pmod(F.xxhash64("digest"), F.col("parts")), F.lit(0))
    once = marked.select("host", "digest", "html").mapInArrow(without_copies, "host string, digest long, html string")
    return once.join(large, "host", "left").select("host", part.alias("part"), "digest", "html").repartition("host", "part").sortWithinPartitions("host", "part", "digest")


def wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: the place of its main element and the places of constant text.

    The main element is the outermost article or main with at least half of the host's varying text; without one, the smallest
    element that holds all of it.
    """
    votes_of = "host string, place string, compared long, same long, varying long, holder long, pages long, depth long"
    all_ = grouped(pages).mapInArrow(votes, votes_of)
    sums, ends = ("compared", "same", "varying", "pages"), ("holder", "depth")
    places = all_.groupBy("host", "place").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in ends])
    whole = F.max("varying").over(Window.partitionBy("host"))
    marked = places.select("*", whole.alias("whole"))
    article = F.when((F.col("holder") == 2) & (2 * F.col("varying") >= F.col("whole")), F.struct("depth", -F.col("varying"), "place"))
    smallest = F.when((F.col("holder") > 0) & (F.col("varying") == F.col("whole")), F.struct("depth", "place"))
    constant = F.when((F.col("pages") >= CONSTANT_PAGES) & (F.col("same") >= 0.9 * F.col("compared")), F.col("place"))
    return marked.groupBy(F.col("host").alias("of")).agg(
        F.coalesce(F.min(article)["place"], F.max(smallest)["place"]).alias("main"), F.collect_list(constant).alias("constant")
    )


@F.pandas_udf(StringType())
def extracted(pages: pd.Series, mains: pd.Series, constants: pd.Series) -> pd.Series:
    out = []
    for page, main, constant in zip(pages, mains, constants):
        found, todo = [], [parse(page)]
        root = todo[0]
        while todo:
            node = todo.pop()
            if node.place == main:
                found.append(node)
            else:
                todo += [p for p in reversed(node.parts) if not isinstance(p, str) and not p.out]
        skip = frozenset(constant if constant is not None else ()) - {main}
        out.append(" ".join(" ".join(n.text(skip) for n in found or [root]).split()))
    return pd.Series(out)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (page_id, url, html).

    References are decoded, white space becomes one space, blocks are joined by one. A null or empty page has an empty text. A page without its host's main
    element gives all text but menus, notices and the like. Pages without a host are aligned with each other; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    model = stored(wrappers(named.select("host", "html")), "page-wrappers")
    return named.join(model, F.col("host") == F.col("of"), "left").select("page_id", "url", extracted("html", "main", "constant").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return main_text(corpus_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
