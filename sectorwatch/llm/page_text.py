"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text blocks, each named by the elements around it. Streams of one
host are aligned one after another into a wrapper, a regular expression without alternatives:
neighbouring groups that repeat become one repeated group, groups that only some pages have
become optional, and texts become slots. Pages already accepted by the wrapper leave
it as it is. Wrappers of parts of a host are merged by the same alignment, so every page
takes part and no host has to meet in one task.

Each page is then matched against its host's wrapper. A slot that most distinct pages fill with the same text is
template. Elements tell the rest: menus, forms, adverts and comments are left out, and in an article only
such slots as lie in promotions or the like.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.tables import stored

#: A tag ends at the next < at the latest, so broken ones are passed over in linear time.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+)>|<[!?/a-zA-Z][^<>]*+>?", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
TEMPLATE_TAGS = set("nav footer aside form button select dialog menu head".split())
#: Words in a class, id or role that mark parts around the article.
TEMPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login masthead menu nav navbar navigation newsletter notice popup promo promoted related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Those that authors also use inside an article, around paragraphs that belong to it.
SOFT_WORDS = set("banner popup promo promoted respond share sharing social widget".split())
#: Whole class, id or role names of adverts and readers' comments, which can hold more text than the article.
FIRM_NAMES = re.compile(
    r"(?:ads?|advert\w*|sponsor(?:ed)?|(?!(?:no|has|with|show|hide|allow|enable)[_-])(?:[a-z]+[_-])*"
    r"(?:comments?|reply|replies|respond|disqus)(?![_-](?:open|closed|on|off|enabled|disabled)\b)(?:[_-].*)?)", re.IGNORECASE)
ARTICLE = {"article", "main"}
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt figcaption td".split())
LONGEST_GROUP = 4
DEEPEST = 512
MOST_STREAMS, MOST_HOSTS = 1000, 1000


def blocks_of(page: str) -> Iterator[tuple[str, str]]:
    """(path, text) of each text block in page order; a path ends at the block's own element.

    Elements within a line belong to the block around them, but for those that a class name marks as template: they are
    blocks of their own. Elements nested deeper than DEEPEST count as part of those around them, as in browsers.
    """
    open_tags: list[tuple[str, str]] = []  # name and path
    opened: Counter[str] = Counter()
    flat: Counter[str] = Counter()
    text: list[tuple[str, str]] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        parts: dict[str, list[str]] = {}
        for path, part in text:
            parts.setdefault(path, []).append(part)
        text.clear()
        for path, own in parts.items():
            if words := " ".join(html.unescape("".join(own)).split()):
                yield path, words

    def close(n: int) -> None:
        for tag, _ in open_tags[n:]:
            opened[tag] -= 1
        del open_tags[n:]

    for token in TOKEN.finditer(page):
        here = open_tags[-1][1] if open_tags else ""
        if token.start() > at:
            text.append((here, page[at:token.start()]))
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append((here, " "))
        if tag not in INLINE:
            yield from block()
        if token[2]:
            if flat[tag]:
                flat[tag] -= 1
            elif opened[tag]:
                close(next(n for n in range(len(open_tags) - 1, -1, -1) if open_tags[n][0] == tag))
        elif tag not in VOID:
            if tag in ENDS_PARAGRAPH or tag in ("li", "dd", "dt", "tr", "td", "th"):
                same = "p" if tag in ENDS_PARAGRAPH else tag
                for n in range(len(open_tags) - 1, -1, -1) if opened[same] else ():
                    if open_tags[n][0] == same:
                        close(n)
                        break
                    if open_tags[n][0] not in INLINE:
                        break
            if len(open_tags) == DEEPEST:
                flat[tag] += 1
                continue
            path, name = open_tags[-1][1] if open_tags else "", _name(tag, token[4])
            if tag not in INLINE or name.startswith("!"):
                path = f"{path}/{name}" if path else name
            opened[tag] += 1
            open_tags.append((tag, path))
    text.append((open_tags[-1][1] if open_tags else "", page[at:]))
    yield from block()


def _name(tag: str, attributes: str) -> str:
    """The element's name, with its class, id and role words.

    A leading ! marks template parts, and !! those that stay template even around most of a page's text.
    """
    mark = "" if tag not in TEMPLATE_TAGS else "!" if tag == "form" else "!!"
    if not attributes.strip():
        return mark + tag
    names = " ".join("".join(m) for m in NAMES.findall(attributes))
    words = re.findall(r"[a-z]+", names.lower())
    if mark != "!!" and tag not in ARTICLE | {"body", "html"}:
        if HIDDEN.search(attributes) or TEMPLATE_WORDS.intersection(words) and any(map(FIRM_NAMES.fullmatch, names.split())):
            mark = "!!"
        elif TEMPLATE_WORDS.intersection(words):
            mark = "!"
    return mark + ".".join([tag, *sorted(set(words))])


def grouped(paths: list[str]) -> list[tuple[tuple[str, ...], bool]]:
    """(group, repeated) in order: neighbouring repeats of up to LONGEST_GROUP paths become one group."""
    out: list[tuple[tuple[str, ...], bool]] = []
    n = 0
    while n < len(paths):
        for size in range(1, LONGEST_GROUP + 1):
            end = n + size
            while paths[end:end + size] == paths[n:n + size] and end + size <= len(paths):
                end += size
            if end > n + size:
                out.append((tuple(paths[n:n + size]), True))
                n = end
                break
        else:
            out.append(((paths[n],), False))
            n += 1
    return out


def next_equal(old: list, new: list) -> Iterator[tuple[int, int]]:
    """Places in both of groups that follow one another in both, by the next equal one each."""
    where: dict[tuple, list[int]] = {}
    for k, group in enumerate(old):
        where.setdefault(group, []).append(k)
    start = 0
    for n, group in enumerate(new):
        places = where.get(group, ())
        if (at := bisect_left(places, start)) < len(places):
            yield places[at], n
            start = places[at] + 1


def common(old: list, new: list) -> list[tuple[int, int]]:
    """Places in both of the groups that an alignment of the two puts side by side: as many as possible, in order.

    Bit k of a row is 0 where old[:k + 1] shares one group more with the start of new than old[:k] does, so a few
    operations on whole numbers lead from row to row. Some rows are kept; the way back makes those between anew.
    """
    found = list(next_equal(old, new))
    if len(found) == min(len(old), len(new)):
        return found
    where: dict[tuple, list[int]] = {}
    for k, group in enumerate(old):
        where.setdefault(group, []).append(k)
    size, ones = len(old) // 8 + 1, (1 << len(old)) - 1

    @lru_cache(256)
    def places(group: tuple) -> int:
        bits = bytearray(size)
        for k in where[group]:
            bits[k >> 3] |= 1 << (k & 7)
        return int.from_bytes(bits, "little")

    def following(row: int, group: tuple) -> int:
        if group not in where:
            return row
        hit = row & places(group)
        return ((row + hit) | (row - hit)) & ones

    step, row, kept = isqrt(len(new)) + 1, ones, []
    for n, group in enumerate(new):
        if n % step == 0:
            kept.append(row)
        row = following(row, group)
    pairs, k = [], len(old)
    for start in range((len(kept) - 1) * step, -1, -step):
        rows = [row.to_bytes(size, "little") for row in accumulate(new[start:start + step], following, initial=kept.pop())]
        n = len(rows) - 1
        while n and k:
            at, bit = (k - 1) >> 3, 1 << ((k - 1) & 7)
            if rows[n][at] & bit:
                k -= 1
            else:
                n -= 1
                if rows[n][at] & bit:
                    k -= 1
                    pairs.append((k, start + n))
    return pairs[::-1]


class Wrapper:
    """groups: [paths, repeated, optional] in order. template: places of the groups that most pages fill with the same text."""

    def __init__(self, data: str | None = None, template: Collection[int] = ()) -> None:
        self.groups, self.template = json.loads(data) if data else [], frozenset(template)
        self.streams: dict[tuple[str, ...], list[int]] = {}

    def dumps(self) -> str:
        return json.dumps(self.groups)

    def align(self, groups: list) -> None:
        """Makes the wrapper accept another stream, or all that another wrapper accepts."""
        if not self.groups:
            self.groups = [list(g) for g in groups]
            return
        merged, a, b = [], 0, 0
        for x, y in [*common([tuple(g[0]) for g in self.groups], [tuple(g[0]) for g in groups]), (len(self.groups), len(groups))]:
            merged += [[g[0], g[1], True] for g in [*self.groups[a:x], *groups[b:y]]]
            if x < len(self.groups):
                own, other = self.groups[x], groups[y]
                merged.append([own[0], own[1] or other[1], own[2] or other[2]])
            a, b = x + 1, y + 1
        self.groups = merged

    def learn(self, page: str) -> None:
        """Takes in one page."""
        stream = tuple(path for path, _ in blocks_of(page))
        if stream not in self.streams:
            if len(self.streams) < MOST_STREAMS:
                self.streams[stream] = []
            self.align([[list(g), repeated, False] for g, repeated in grouped(list(stream))])

    def merge(self, other: Wrapper) -> None:
        self.align(other.groups)

    def slots(self, blocks: list[tuple[str, str]]) -> list[int]:
        """The place of the group that each block of a page fills when the page is matched; -1 for none."""
        stream = tuple(path for path, _ in blocks)
        if stream not in self.streams:
            groups = grouped(list(stream))
            matched = {n: k for k, n in common([tuple(g[0]) for g in self.groups], [g for g, _ in groups])}
            found, at = [], 0
            for n, (group, repeated) in enumerate(groups):
                size = len(group)
                end = at + size
                while repeated and stream[end:end + size] == group:
                    end += size
                found += [matched.get(n, -1)] * (end - at)
                at = end
            if len(self.streams) >= MOST_STREAMS:
                self.streams.clear()
            self.streams[stream] = found
        return self.streams[stream]

    def expression(self) -> str:
        """The wrapper as a regular expression over block paths."""
        return " ".join(f"({' '.join(paths)}){'*' if repeated and optional else '+' if repeated else '?' if optional else ''}"
                        for paths, repeated, optional in self.groups)


def _marked(path: str) -> list[str]:
    """The paths of the marked elements around a block, from the outside in."""
    parts = path.split("/")
    return ["/".join(parts[:n + 1]) for n, part in enumerate(parts) if part.startswith("!")]


def layout_elements(blocks: list[tuple[str, str]]) -> set[str]:
    """Paths of marked elements that are no template, since they hold the page's article or most of its text.

    The page's article is its main element, or else the article with the fewest marked elements around it.
    """
    sizes: Counter[str] = Counter()
    for path, text in blocks:
        sizes[path] += len(text)
    articles: Counter[tuple[bool, str]] = Counter()
    held: Counter[str] = Counter()
    for path, size in sizes.items():
        parts = path.split("/")
        tags = [part.split(".")[0] for part in parts]
        first = next((tags.index(tag) for tag in ("main", "article") if tag in tags), None)
        if first is not None and "!!" not in "/".join(parts[first:]):
            around = "/".join(parts[:first])
            if tags[first] == "main" or "!!" not in around:
                articles[tags[first] != "main", around] += size
        if "!!" not in path:
            held.update(dict.fromkeys(_marked(path), size))
    total = sum(size for path, size in sizes.items() if "!!" not in path)
    out = {element for element, size in held.items() if 2 * size > total}
    if articles:
        out.update(_marked(min(articles, key=lambda a: (a[0], a[1].replace("!!", "!").count("!"), -articles[a]))[1]))
    return out


def _may_be_prose(path: str, marked: list[str]) -> bool:
    """Whether a block of an article is a paragraph, marked only by words that authors also use around their text."""
    tags = [part.lstrip("!").split(".")[0] for part in path.split("/")]
    article = next(n for n, tag in enumerate(tags) if tag in ARTICLE)
    return tags[-1] in PROSE and all(
        element.count("/") > article and not (part := element.rsplit("/", 1)[-1]).startswith("!!") and TEMPLATE_WORDS.intersection(part.split(".")[1:]) <= SOFT_WORDS
        for element in marked)


def own_texts(blocks: list[tuple[str, str]], slots: list[int]) -> tuple[list[tuple[int, str, bool]], list[tuple[int, str, bool]]]:
    """(slot, text, doubtful) of the blocks in a page's article, and of those outside that are not template by their elements.

    What is doubtful only stays if its slot is no template.
    """
    layout = layout_elements(blocks)
    inside, outside = [], []
    for (path, text), slot in zip(blocks, slots):
        marked = [element for element in _marked(path) if element not in layout]
        tags = {part.lstrip("!").split(".")[0] for part in path.split("/")}
        if tags & ARTICLE:
            if not marked or _may_be_prose(path, marked):
                inside.append((slot, text, bool(marked)))
        elif not marked and "header" not in tags:
            outside.append((slot, text, True))
    return inside, outside


def main_text(page: str, wrapper: Wrapper) -> str:
    """The texts of a page's article if it has one, or else of its other slots, without those that the wrapper knows as template.

    Outside of an article, template that makes up most of the text stays: the page has no other.
    """
    blocks = list(blocks_of(page))
    inside, outside = own_texts(blocks, wrapper.slots(blocks))
    own = [text for slot, text, doubtful in inside or outside if not (doubtful and slot in wrapper.template)]
    if not inside and 2 * sum(map(len, own)) < sum(len(text) for _, text, _ in outside):
        own = [text for _, text, _ in outside]
    return "\n".join(own)


def _hash(value: object) -> int:
    return int.from_bytes(blake2b(repr(value).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A wrapper for the pages of each host that this task sees; hosts may come up more than once."""
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        for host, page in zip(batch["host"].to_pylist(), batch["html"]):
            wrappers.setdefault(host, Wrapper()).learn(page.as_py())
        if len(wrappers) > MOST_HOSTS:
            yield _wrapper_rows(wrappers)
            wrappers = {}
    yield _wrapper_rows(wrappers)


def _wrapper_rows(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(wrappers, pa.string()), pa.array([w.dumps() for w in wrappers.values()], pa.string())], ["host", "wrapper"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        for host, data in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()):
            wrappers.setdefault(host, Wrapper()).merge(Wrapper(data))
    yield _wrapper_rows(wrappers)


def _known(known: dict[str, Wrapper], host: str, data: str, template: Collection[int] | None = None) -> Wrapper:
    if host not in known:
        if len(known) > MOST_HOSTS:
            known.clear()
        known[host] = Wrapper(data, template or ())
    return known[host]


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, slot, text) of the slots of each page that may be template, page and text as hashes."""
    known: dict[str, Wrapper] = {}
    for batch in batches:
        rows = []
        for host, data, page in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist(), batch["html"]):
            blocks = list(blocks_of(page.as_py()))
            inside, outside = own_texts(blocks, _known(known, host, data).slots(blocks))
            texts: dict[int, list[str]] = {}
            for slot, text, doubtful in inside or outside:
                if doubtful and slot >= 0:
                    texts.setdefault(slot, []).append(text)
            if texts:
                own = _hash((inside, outside))
                rows += [(host, own, slot, _hash(text)) for slot, text in texts.items()]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                              ["host", "page", "slot", "text"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, Wrapper] = {}
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("host", "wrapper", "template"))
        texts = [main_text(page.as_py(), _known(known, host, data, template)) for host, data, template, page in zip(*columns, batch["html"])]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _template_slots(filled: DataFrame) -> DataFrame:
    """(host, template): the slots that more than half of at least two distinct pages fill with the same text."""
    texts = filled.distinct().groupBy("host", "slot", "text").agg(F.count("*").alias("same"))
    slots = texts.groupBy("host", "slot").agg(F.sum("same").alias("pages"), F.max("same").alias("same"))
    return slots.where((F.col("same") > 1) & (2 * F.col("same") > F.col("pages"))).groupBy("host").agg(F.collect_list("slot").alias("template"))


def extracted(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by line feeds, empty if there are none) and n_chars.

    A null html counts as empty; pages with a null url or one without a host form a host of their own. Copies of a page
    count once as evidence for template, so a host with a single distinct page has none. Repeated rows
    each get a row; further columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[^/?#]*//([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    partial = stored(rows.select("host", "html").mapInArrow(_infer, "host string, wrapper string"), "partial-wrappers")
    wrappers = stored(partial.repartition("host").mapInArrow(_merge, "host string, wrapper string"), "wrappers")
    filled = rows.join(wrappers, "host").select("host", "wrapper", "html").mapInArrow(_fill, "host string, page long, slot long, text long")
    wrappers = wrappers.join(stored(_template_slots(filled), "template-slots"), "host", "left")
    schema = rows.select("page_id", "url", F.lit("").alias("text")).schema
    return (rows.join(wrappers, "host").select("page_id", "url", "host", "html", "wrapper", "template").mapInArrow(_extract, schema)
            .withColumn("n_chars", F.length("text").cast("long")))
