"""Main text of web pages.

What repeats on the neighbouring pages of the same host is the site's frame: every
page is paired with the nearest other URLs before and after its own, and their
lines are aligned by a longest common subsequence. Lines that are not shared are the
page's own. They tell which of the articles that a page marks is the page's own,
and this article stays whole; of a page that marks none, its own lines stay.
Menus, adverts, forms and the like go by their elements in both cases.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecount.llm.segments import text_slices
from ridecount.session import new_output_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAME = frozenset("nav footer aside form button select menu dialog".split())
# Words in classes, ids and roles that name parts which are never a page's own text, wherever they are.
NEVER_TEXT = frozenset(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies modal newsletter popup promo "
    "share sharing sponsored subscribe".split())
# Words that name frame parts outside an article; inside one they may be what it is about.
FRAME_LABELS = NEVER_TEXT | frozenset(
    "banner complementary contentinfo footer menu nav navbar navigation notice related sidebar social widget".split())
# Elements whose end tag may be left out, with the start tags that end them.
CELL_ENDS = frozenset("td th tr tbody thead tfoot".split())
ENDED_BY = {
    "p": BLOCKS - frozenset("body caption html legend optgroup option tbody td tfoot th thead tr".split()) | {"main"},
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": CELL_ENDS, "th": CELL_ENDS, "tr": CELL_ENDS - {"td", "th"},
    **dict.fromkeys(("tbody", "thead", "tfoot", "caption"), CELL_ENDS - {"td", "th", "tr"}),
    "option": frozenset(["option", "optgroup"]), "optgroup": frozenset(["optgroup"]),
}
# An end tag inside one of these does not end elements around it.
CLOSED = frozenset("table td th caption button".split())
TABLE_PARTS = CELL_ENDS | {"table", "caption"}
TRACKED = BLOCKS | FRAME | {"main"}
# Host, and path with query string.
ADDRESS = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^#]*)"
BLANK = re.compile(r"\s+")


def is_frame(name: str, attributes: str, inside: bool, in_article: bool) -> bool:
    """Whether an element is no part of the page's text. An article inside another is a reader's comment."""
    if name in FRAME or (name == "header" and not inside) or (name == "article" and in_article):
        return True
    labels = {word for found in LABEL.findall(attributes) for word in re.split(r"[\s_-]+", "".join(found).lower())}
    if name == "article":
        return not labels.isdisjoint(("comment", "comments"))
    return name not in ("html", "body", "main") and not labels.isdisjoint(NEVER_TEXT if inside else FRAME_LABELS)


def end_implied(opened: list[str], name: str) -> None:
    """Take from the open elements those that the start tag ``name`` ends."""
    for at in range(len(opened) - 1, -1, -1):
        if name in ENDED_BY.get(opened[at], ()):
            del opened[at:]
        elif opened[at] in TRACKED and opened[at] not in ("address", "div", "p"):
            break


def end_element(opened: list[str], name: str) -> None:
    """Take the innermost open element ``name`` and all inside it from the open elements, if the end tag reaches it."""
    bounds = {"table"} if name in TABLE_PARTS else CLOSED | {"ul", "ol"} if name == "li" else CLOSED
    for at in range(len(opened) - 1, -1, -1):
        if opened[at] == name:
            del opened[at:]
            break
        if opened[at] in bounds:
            break


def text_blocks(page: str) -> tuple[list[str], list[str], list[list[int]]]:
    """The text blocks of a page in order, without its frame: those in its longest article, all, and each article's places.

    Without an article that has text, what the page marks as its main part takes its place.
    """
    articles: list[list[int]] = []
    main: list[int] = []
    every: list[str] = []
    current: list[str] = []
    in_article = in_main = False
    opened: list[str] = []
    skipped, outside = "", 0  # the element that began a frame part, and how many are open around it

    def close() -> None:
        block = BLANK.sub(" ", html.unescape("".join(current))).strip()
        current.clear()
        if block:
            if in_article:
                articles[-1].append(len(every))
            if in_main:
                main.append(len(every))
            every.append(block)

    at = 0
    for markup in MARKUP.finditer(page):
        if not skipped:
            current.append(page[at : markup.start()])
        at = markup.end()
        name = (markup["name"] or "").lower()
        if not name:
            continue
        if name in TRACKED or name == skipped:
            if markup["end"]:
                end_element(opened, name)
            else:
                end_implied(opened, name)
        if skipped:
            if len(opened) > outside:
                if not markup["end"] and name not in VOID and (name in TRACKED or name == skipped):
                    opened.append(name)
                continue
            own_end = markup["end"] and name == skipped and len(opened) == outside
            skipped = ""
            if own_end:
                continue
        if not markup["end"] and name in TRACKED and name not in VOID:
            opened.append(name)
        if name == "br":
            current.append(" ")
        if name not in BLOCKS and name != "main":
            if markup["end"] or name in VOID or not is_frame(name, markup["more"], in_article or in_main, in_article):
                continue
        close()
        if markup["end"]:
            in_article &= name != "article"
            in_main &= name != "main"
        elif name == "main":
            in_main = True
        elif name not in VOID and is_frame(name, markup["more"], in_article or in_main, in_article):
            if name not in TRACKED:
                opened.append(name)
            skipped, outside = name, len(opened) - 1
        elif name == "article":
            in_article = True
            articles.append([])
    if not skipped:
        current.append(page[at:])
    close()
    marked = [places for places in articles if places] or [main] * bool(main)
    longest = max(marked, key=lambda places: sum(len(every[at]) for at in places), default=[])
    return [every[at] for at in longest], every, marked


def common_lines(lines: list[str], others: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``."""
    places = defaultdict(list)
    for at, line in enumerate(others):
        places[line].append(at)
    ends: list[int] = []
    chains: list[tuple] = []
    for at, line in enumerate(lines):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            chain = (at, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                chains.append(chain)
            else:
                ends[length], chains[length] = place, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def own_lines(lines: list[str], neighbours: list[list], marked: list[list[int]] = (), keys: list | None = None) -> list[str]:
    """``lines`` without those shared with a neighbour, or the whole of the page's own article if it has ``marked`` any.

    Of the longer articles, the one with the most text that no neighbour shares is the page's own; shorter ones lead to other
    pages. A neighbour that shares most of a page without articles is a copy and does not count. ``keys`` stand for
    the lines where neighbours are given by theirs.
    """
    sizes = list(map(len, lines))
    text = lambda places: sum(sizes[at] for at in places)
    common = [common_lines(keys or lines, others) for others in neighbours]
    if marked:
        shared, longest = set().union(*common), max(map(text, marked))
        own = max((places for places in marked if 2 * text(places) >= longest), key=lambda places: (text(set(places) - shared), text(places)))
    else:
        shared = set().union(*(found for found in common if 2 * text(found) <= sum(sizes)))
        own = [at for at in range(len(lines)) if at not in shared]
    return [lines[at] for at in own]


def with_neighbours(pages: DataFrame, folder: str) -> DataFrame:
    """Add to ``pages`` (page_id, host, address, keys) the keys ``before`` and ``after``: those of the nearest other URLs.

    Of several pages of one URL the first by page_id stands for it. URLs are sorted over all tasks, into parts
    under ``folder``; at the end of a part, the neighbour is at the edge of the host's next one. So no host's
    pages need to meet in one task.
    """
    urls = pages.groupBy("host", "address").agg(F.min(F.struct("page_id", "keys"))["keys"].alias("keys"))
    in_order = urls.repartitionByRange("host", "address").withColumn("part", F.spark_partition_id())
    in_order.write.parquet(f"{folder}/urls")
    urls = pages.sparkSession.read.parquet(f"{folder}/urls")
    parts = Window.partitionBy("host").orderBy("part")
    edges = urls.groupBy("host", "part").agg(F.min_by("keys", "address").alias("first"), F.max_by("keys", "address").alias("last"))
    edges = edges.select("host", "part", F.lag("last").over(parts).alias("part_before"), F.lead("first").over(parts).alias("part_after"))
    inside = Window.partitionBy("host", "part").orderBy("address")
    near = urls.select("host", "part", "address", F.lag("keys").over(inside).alias("before"), F.lead("keys").over(inside).alias("after"))
    near = near.join(edges, ["host", "part"]).select(
        "host", "address", F.coalesce("before", "part_before").alias("before"), F.coalesce("after", "part_after").alias("after"))
    return pages.join(near, ["host", "address"], "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): page_id, url, text.

    White space inside a block becomes one space and blocks are joined by a line break. A null or empty page
    has an empty text. Repeated rows all stay. Every page is compared with those of the nearest other URLs of its
    host, in the order of path and query string. Neighbours are found and compared by hashes of their lines, so that
    only a page's own text is shuffled.
    """
    kinds = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("html")):
                _, lines, marked = zip(*map(text_blocks, texts))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in ("page_id", "url")),
                     pa.array(lines, pa.list_(pa.string())), pa.array(marked, pa.list_(pa.list_(pa.int32())))],
                    ["page_id", "url", "lines", "marked"])
                at += len(texts)

    def unframed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("lines", "marked", "keys", "before", "after"))
            texts = ["\n".join(own_lines(lines, [n for n in near if n], marked, keys)) for lines, marked, keys, *near in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    own = pages.select("page_id", F.col("url").cast("string").alias("url"), "html")
    parsed = own.mapInArrow(read, f"{kinds}, lines array<string>, marked array<array<int>>").withColumns({
        "host": F.regexp_extract("url", ADDRESS, 1), "address": F.regexp_extract("url", ADDRESS, 2),
        "keys": F.transform("lines", lambda line: F.xxhash64(line))})
    compared = with_neighbours(parsed, new_output_dir(pages.sparkSession, "page-lines"))
    return compared.select("page_id", "url", "lines", "marked", "keys", "before", "after").mapInArrow(unframed, f"{kinds}, text string")
