"""Main text of web pages, from patterns that the pages of one host share.

A page is a stream of block elements and texts. The streams of a host are laid over one another:
what some pages lack becomes optional, what follows itself becomes repeated, and texts that differ
become slots. The result is a regular expression without alternatives, the host's wrapper. The
article is found once, in the wrapper, where the text of all pages is summed up, and every page
gives the texts that stand there.

Wrappers are sums: each task makes those of its own pages, and Spark merges them host by host.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.sizes import small_side
from casetrail.session import stored

# Hosts whose wrappers a task holds before it hands them on.
HOSTS_AT_ONCE = 2000
# Partial wrappers of a host are merged in this many groups first.
MERGE_SLOTS = 32
# Hosts whose rules are sent to every task, each a few kilobytes at most.
BROADCAST_HOSTS = 20_000
# Elements nested deeper than this count as their ancestor at that depth.
DEPTH = 60
# A text that this many pages of a host share word for word belongs to the host, if others differ.
SHARED_PAGES = 3

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup.
RAW = set("iframe noembed noframes noscript script style template textarea title xmp".split())
CONTAINERS = set("html body div section center table tbody tr td main".split())
# A start tag ends an open element of these kinds, unless the one it stands in comes first.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
ENDED_BY |= {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set())}

# Elements and words in class, id or role that mark what is not the article.
ASIDES = set("aside button canvas dialog footer form head menu nav object select svg".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies"
    " disqus footer menu nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored"
    " subscribe widget".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)[^>]*>?|<[!?/][^>]*>?""", re.S
)
_RAW_ENDS = {tag: re.compile(f"</{tag}", re.I) for tag in RAW}
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@lru_cache(maxsize=10_000)
def label_of(tag: str, attributes: str) -> str:
    """How wrappers name an element: ``!`` first if its kind is no article, ``?`` if only its names say so."""
    names = " ".join(name.strip("\"'") for name in _NAMES.findall(attributes))
    words = sorted({word.lower() for name in names.split() if not re.search(r"\d", name) for word in _WORDS.findall(name)})
    mark = "!" if tag in ASIDES else "?" if tag not in ("html", "body", "article", "main") and not ASIDE_WORDS.isdisjoint(words) else ""
    return ".".join([mark + tag, *words])


class Node:
    """One element of a wrapper, summed over all places and pages where it occurs."""

    __slots__ = ("times", "homes", "plain", "text", "loops", "kids")

    def __init__(self, times=0, homes=0, plain=0, text=None, loops=False, kids=None):
        self.times, self.homes = times, homes  # occurrences, and parents that have any
        self.plain = plain  # characters outside of links
        self.text = text  # digest while all texts are equal, -1 for a slot
        self.loops = loops  # the sequence of kids starts over
        self.kids: dict[str, Node] = kids or {}

    def align(self, other: Node) -> None:
        """Take in the pattern of ``other``, which stands at the same place."""
        order, at = list(self.kids), 0
        for label, kid in other.kids.items():
            if label in self.kids:
                place = order.index(label)
                self.loops |= place < at
                at = max(at, place + 1)
                self.kids[label].align(kid)
            else:
                order.insert(at, label)
                at += 1
                self.kids[label] = kid
        self.kids = {label: self.kids[label] for label in order}
        self.times += other.times
        self.homes += other.homes
        self.plain += other.plain
        self.loops |= other.loops
        self.text = self.text if self.text == other.text else -1

    def pattern(self) -> str:
        """The regular expression of the streams seen here: elements are ``<label>...</>``, texts ``#``."""
        parts = []
        for label, kid in self.kids.items():
            part = "#" if label == "#" else f"(?:<{re.escape(label)}>{kid.pattern()}</>)"
            part += "+" if kid.times > kid.homes else ""
            parts.append(f"(?:{part})?" if self.loops or kid.homes < self.times else part)
        return f"(?:{''.join(parts)})*" if self.loops else "".join(parts)

    def pack(self) -> list:
        return [self.times, self.homes, self.plain, self.text, self.loops, {label: kid.pack() for label, kid in self.kids.items()}]

    @staticmethod
    def unpack(packed: list) -> Node:
        return Node(*packed[:5], {label: Node.unpack(kid) for label, kid in packed[5].items()})


class Element:
    """An open element of the page being read."""

    __slots__ = ("tag", "node", "path", "seen", "last", "hidden")

    def __init__(self, tag: str, node: Node, path: str, hidden: bool = False):
        self.tag, self.node, self.path, self.hidden = tag, node, path, hidden
        self.seen: set[str] = set()
        self.last = -1

    def kid(self, label: str) -> Node:
        """The node of a kid, which starts here."""
        kids = self.node.kids
        node = kids.get(label)
        if node is None:
            node = kids[label] = Node()
        place = list(kids).index(label)
        self.node.loops |= place < self.last
        self.last = place
        node.times += 1
        node.homes += label not in self.seen
        self.seen.add(label)
        return node


def read_page(page: str) -> tuple[Node, list[tuple[str, str]]]:
    """The page's own wrapper, and its blocks of text in order, each with its place in the wrapper."""
    root = Node(times=1, homes=1)
    stack = [Element("", root, "")]
    blocks: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        if not parts:
            return
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            home = next(e for e in reversed(stack) if e.tag in BLOCKS or not e.tag)
            node, digest = home.kid("#"), zlib.crc32(text.encode("utf-8", "replace"))
            node.plain += max(len(text) - linked, 0)
            node.text = digest if node.text in (None, digest) else -1
            blocks.append((home.path, text))
        parts.clear()
        linked = 0

    def close(kinds: set[str], barriers: set[str]) -> None:
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in kinds:
                del stack[at:]
                return
            if stack[at].tag in barriers:
                return

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else None]
        if text and not stack[-1].hidden:
            parts.append(text)
            linked += len(text) if links else 0
        if token is None:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in BLOCKS:
            end_block()
            links = 0
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if token[1] else 1
        if token[1]:
            close({tag}, set() if tag in BLOCKS else BLOCKS)
            continue
        if tag in RAW:
            end = _RAW_ENDS[tag].search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in BLOCKS:
            close({"p"}, {"td", "th", "caption", "button", "object"})
            close(*ENDED_BY.get(tag, ({"head"} if tag not in ("html", "head") else set(), {"body"})))
        if tag in VOID:
            continue
        above, label = stack[-1], label_of(tag, token[3])
        if tag in BLOCKS:
            deep = len(stack) > DEPTH
            stack.append(Element(tag, above.node if deep else above.kid(label), above.path if deep else f"{above.path}/{label}", above.hidden))
            if deep:
                stack[-1].seen, stack[-1].last = above.seen, above.last
        else:  # an inline element belongs to the text around it, unless it is none of it
            stack.append(Element(tag, above.node, above.path, above.hidden or label[0] in "!?"))
    end_block()
    return root, blocks


def article_places(root: Node) -> set[str]:
    """The places in a wrapper whose texts make up the article."""
    sums: dict[int, int] = {}
    slots = any(node.text == -1 for _, node in _texts(root, ""))

    def fixed(node: Node) -> bool:
        return slots and node.text != -1 and node.times >= SHARED_PAGES

    def total(node: Node) -> int:
        kids = (total(kid) for label, kid in node.kids.items() if label[0] != "!")
        sums[id(node)] = sum(kids) + (0 if fixed(node) else node.plain)
        return sums[id(node)]

    whole = total(root)
    # A name alone does not make the greater part of a site an aside.
    aside = lambda label, node: label[0] == "!" or label[0] == "?" and 2 * sums[id(node)] <= whole

    def named(node: Node, path: str, tag: str) -> Iterator[tuple[Node, str]]:
        for label, kid in node.kids.items():
            if label.split(".")[0] == tag:
                yield kid, f"{path}/{label}"
            elif not aside(label, kid):
                yield from named(kid, f"{path}/{label}", tag)

    def kept(node: Node, path: str, drop_fixed: bool) -> Iterator[str]:
        for label, kid in node.kids.items():
            if label == "#":
                if not (drop_fixed and fixed(kid)):
                    yield path
            elif not aside(label, kid):
                yield from kept(kid, f"{path}/{label}", drop_fixed)

    for tag in ("article", "main"):
        found = list(named(root, "", tag))
        if found:
            return {place for node, path in found for place in kept(node, path, False)}
    node, path = root, ""
    while True:  # into the container that holds most of the text
        inner = [
            (kid, f"{path}/{label}")
            for label, kid in node.kids.items()
            if label.lstrip("?").split(".")[0] in CONTAINERS and not aside(label, kid) and 3 * sums[id(kid)] > 2 * sums[id(node)]
        ]
        if not inner:
            return {place for place in kept(node, path, True) if not re.search(r"/header\b", place)}
        node, path = inner[0]


def _texts(node: Node, path: str) -> Iterator[tuple[str, Node]]:
    for label, kid in node.kids.items():
        if label == "#":
            yield path, kid
        else:
            yield from _texts(kid, f"{path}/{label}")


def article_text(page: str | None, places: set[str] | None) -> str:
    """The page's blocks at the host's article places, or at its own where these hold nothing."""
    root, blocks = read_page(page or "")
    for found in (places, None):
        if found is None:
            found = article_places(root)
        text = "\n".join(text for place, text in blocks if place in found)
        if text:
            return text
    return ""


def wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (packed) of the pages' hosts; pages without a host have none."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Node] = {}

        def packed() -> pa.RecordBatch:
            made = [json.dumps(node.pack()) for node in held.values()]
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(made, pa.string())], ["host", "wrapper"])

        for batch in batches:
            for host, page in zip(batch.column("host"), batch.column("html")):
                root, name = read_page(page.as_py() or "")[0], host.as_py()
                if name in held:
                    held[name].align(root)
                else:
                    held[name] = root
                if len(held) >= HOSTS_AT_ONCE:
                    yield packed()
                    held.clear()
        yield packed()

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        first, *rest = (Node.unpack(json.loads(wrapper)) for wrapper in frame["wrapper"])
        for node in rest:
            first.align(node)
        return pd.DataFrame({"host": frame["host"].iloc[:1], "wrapper": json.dumps(first.pack())})

    learnt = pages.where("host != ''").select("host", "html").mapInArrow(learn, "host string, wrapper string")
    slot = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_SLOTS)).alias("slot")
    some = learnt.groupBy("host", slot).applyInPandas(merge, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(merge, "host string, wrapper string")


def extract_articles(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id``, ``url``, ``text`` and ``n_chars`` of every page's article.

    Blocks are joined by a line break, white space within them is one space, and character
    references are decoded. A page that is NULL, empty or without an article has an empty text.
    Pages without a host, and pages without text where their host's articles stand, are judged
    by themselves. Repeated rows each get a row; other columns are left out.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"://([^/?#]*)", 1))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), F.coalesce(host, F.lit("")).alias("host"))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [sorted(article_places(Node.unpack(json.loads(wrapper)))) for wrapper in frame["wrapper"]]
            yield pd.DataFrame({"host": frame["host"], "places": found})

    places = stored(wrappers(rows).mapInPandas(find, "host string, places array<string>"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                article_text(page.as_py(), None if held.as_py() is None else set(held.as_py()))
                for page, held in zip(batch.column("html"), batch.column("places"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    joined = rows.join(small_side(places, BROADCAST_HOSTS), "host", "left").select("id", "url", "html", "places")
    found = joined.mapInArrow(extract, f"id {types['id']}, url {types['url']}, text string")
    return found.select(F.col("id").alias(id), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
