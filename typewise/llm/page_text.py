"""The main text of web pages, found with wrappers inferred for each host.

A wrapper is a regular expression without alternatives over the elements and text slots of a host's
pages. It is inferred by aligning the pages' token streams one after another: equal neighbouring runs
become repeated groups, and what only some pages have becomes an optional group. Wrappers of parts of
a host align in the same way, so every task infers its own first and only these meet.

The wrapper tells which slots hold content: those outside of elements made for menus, notices and the
like, and not in a repeated group of nothing but links. A block of text that is the same on all pages of
a host belongs to its template and is left out. Text in an article or main element is never taken for a
template, nor are links there for a menu.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.host_reputation import host_and_path
from typewise.llm.rows import packed, row_schema
from typewise.llm.staging import Stage

# Hosts whose slots are sent to every task at once; beyond that the slots are joined by a shuffle.
BROADCAST_HOSTS = 5_000
# Groups in which the wrappers of a host's parts are joined first, so that no task gets those of all parts.
WRAPPER_GROUPS = 1_000
# Pages with different texts that a host needs before what they share counts as its template; two may be copies.
DIFFERENT_PAGES = 3
BREAK = (None, " ")

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|xmp|noembed|noframes)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
# Elements that are left out whole.
SKIPPED = frozenset("noscript template iframe svg select textarea button".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table select".split())
BOILERPLATE = frozenset("head title nav header footer aside form menu dialog noscript template iframe svg select textarea button".split())
# Words in class, id and role names of elements that aren't part of an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header login menu modal nav navbar navigation newsletter notice popup promo promoted related reply replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those that also rule out articles: readers' comments, and teasers of other pages.
OTHER_ARTICLES = frozenset("comment comments promo promoted related reply replies sponsored".split())
MAIN = frozenset(("article", "main"))
# Elements whose class says how a page is laid out, not what they are.
WHOLE_PAGE = frozenset(("html", "body", "main"))


def _mark(name: str, attributes: str) -> str:
    """What the names of an element say: `!!` if it holds other articles, `!` if it's no part of an article."""
    if not attributes or name in WHOLE_PAGE:
        return ""
    words = {word for found in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())}
    if not words.isdisjoint(OTHER_ARTICLES):
        return "!!"
    return "" if name == "article" or words.isdisjoint(BOILERPLATE_NAMES) else "!"


def _in_article(path: str) -> bool:
    return not MAIN.isdisjoint(path.split("/"))


def _is_boilerplate(path: str) -> bool:
    """Whether a slot lies in a part that isn't content.

    What holds the main element doesn't count. Nor does a form that holds an article, or an element with a name
    like `has-sidebar` that does.
    """
    parts = path.split("/")
    if "main" in parts:
        parts = parts[len(parts) - parts[::-1].index("main") :]
    inner = len(parts) - parts[::-1].index("article") if "article" in parts else 0
    around = any(x.endswith("!!") or (x.rstrip("!") in BOILERPLATE and x.rstrip("!") != "form") for x in parts[:inner])
    return around or any(x.endswith("!") or x in BOILERPLATE for x in parts[inner:])


def _skipped_ends(tags: list[re.Match[str]]) -> dict[int, int]:
    """The places of the start tags of skipped elements, each with that of its end tag, or -1 without one."""
    ends: dict[int, int] = {}
    waiting: dict[str, list[int]] = {}
    for at, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if name not in SKIPPED:
            continue
        if not tag[2]:
            ends[at] = at if tag[4].endswith("/") else -1
            if ends[at] < 0:
                waiting.setdefault(name, []).append(at)
        elif waiting.get(name):
            ends[waiting[name].pop()] = at
    return ends


def page_slots(page: str) -> tuple[list[str], list[tuple[str | None, str]]]:
    """The page's token stream, and its texts each with the path of its slot, with a BREAK between blocks.

    A skipped element without an end tag ends where the next block begins, so that it can't hide an article.
    """
    tokens, pieces = [], []
    names, paths = [], [""]
    end, skip_to = 0, -1
    tags = list(TOKEN.finditer(page))
    skipped = _skipped_ends(tags)
    unclosed = None  # The depth of a skipped element without an end tag.
    for at_tag, match in enumerate(tags):
        if at_tag <= skip_to:
            end = match.end()
            continue
        if match.start() > end:
            text = page[end : match.start()]
            pieces.append((paths[-1], text))
            if text.strip() and (not tokens or tokens[-1] != "#" + paths[-1]):
                tokens.append("#" + paths[-1])
        end = match.end()
        name = match[3]
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            continue
        if skipped.get(at_tag, -1) >= 0:
            skip_to = skipped[at_tag]
            continue
        if name != "a":
            pieces.append(BREAK)
        if match[2]:
            if name in names:
                while names.pop() != name:
                    paths.pop()
                paths.pop()
            continue
        if name in VOID:
            continue
        if name in CLOSES_PARAGRAPH or name == "body":
            if unclosed is not None and unclosed < len(names) and names[unclosed] in SKIPPED:
                del names[unclosed:], paths[unclosed + 1 :]
            unclosed = None
            if "head" in names:
                at = names.index("head")
                del names[at:], paths[at + 1 :]
        if at_tag in skipped and (unclosed is None or unclosed >= len(names)):
            unclosed = len(names)
        if name in CLOSES_PARAGRAPH and "p" in names:
            at = len(names) - 1 - names[::-1].index("p")
            del names[at:], paths[at + 1 :]
        if name in SIBLINGS:
            for at in range(len(names) - 1, -1, -1):
                if names[at] in HOLDERS:
                    break
                if names[at] in SIBLINGS[name]:
                    del names[at:], paths[at + 1 :]
                    break
        names.append(name)
        paths.append(f"{paths[-1]}/{name}{_mark(name, match[4])}")
        tokens.append("<" + paths[-1])
    if end < len(page):
        pieces.append((paths[-1], page[end:]))
        if page[end:].strip():
            tokens.append("#" + paths[-1])
    return tokens, pieces


def folded(tokens: list[str], longest: int = 12) -> tuple[str, ...]:
    """The stream with runs that repeat at once written as one group, like `(<li <a #a)+`."""
    out, at = [], 0
    while at < len(tokens):
        for size in range(1, longest + 1):
            unit = tokens[at : at + size]
            if tokens[at + size : at + 2 * size] == unit:
                while tokens[at : at + size] == unit:
                    at += size
                out.append(f"({' '.join(unit)})+")
                break
        else:
            out.append(tokens[at])
            at += 1
    return tuple(out)


def _core(item: str) -> str:
    return item.rstrip("+?").strip("()")


def aligned(one: tuple[str, ...], other: tuple[str, ...]) -> tuple[str, ...]:
    """The wrapper that covers both: mismatches become repeated or optional groups."""
    if one == other:
        return one

    def marked(items: tuple[str, ...], mark: str) -> list[str]:
        out, plain = [], []
        for item in [*items, ""]:
            if item and item[0] != "(":
                plain.append(item)
                continue
            if plain:
                out.append(f"({' '.join(plain)}){mark}")
                plain = []
            if item:
                out.append(item if mark in item[item.rindex(")") :] else item + mark)
        return out

    out: list[str] = []
    cores = [_core(x) for x in one], [_core(x) for x in other]
    for kind, a, b, c, d in SequenceMatcher(None, *cores, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [max(x, y, key=len) for x, y in zip(one[a:b], other[c:d], strict=True)]
        elif " ".join(cores[0][a:b]) == " ".join(cores[1][c:d]):
            out += marked((f"({' '.join(cores[0][a:b])})",), "+")
        else:
            out += marked(one[a:b], "?") + marked(other[c:d], "?")
    return tuple(out)


def content_slots(wrapper: tuple[str, ...]) -> list[str]:
    """The paths of the wrapper's text slots that hold content."""
    slots = {}
    for item in wrapper:
        paths = [x[1:] for x in _core(item).split(" ") if x.startswith("#")]
        links = ")+" in item and all("/a/" in f"{x}/" for x in paths)
        for path in paths:
            menu = links and not _in_article(path)
            slots[path] = slots.get(path, False) or not (menu or _is_boilerplate(path))
    return sorted(path for path, good in slots.items() if good)


def text_blocks(pieces: list[tuple[str | None, str]]) -> list[tuple[int, list[tuple[str | None, str]]]]:
    """The pieces of each block that has text, with a hash of its slot and text."""
    found, block = [], []
    for piece in [*pieces, BREAK]:
        if piece is not BREAK:
            block.append(piece)
            continue
        if text := " ".join("".join([x for _, x in block]).split()):
            path = next(path for path, x in block if x.strip())
            key = blake2b(f"{path} {text}".encode(errors="replace"), digest_size=8).digest()
            found.append((int.from_bytes(key, signed=True), [*block, BREAK]))
        block = []
    return found


def shared_blocks(pages: Iterable[tuple[Iterable[int], Iterable[int]]]) -> tuple[list[int], list[int]]:
    """Marks of up to DIFFERENT_PAGES different pages, and the blocks that all have, from such pairs of parts."""
    marks: set[int] = set()
    shared: set[int] = set()
    for more, blocks in pages:
        if more:
            shared = shared.intersection(blocks) if marks else set(blocks)
            marks.update(more)
    return sorted(marks)[:DIFFERENT_PAGES], sorted(shared)


def main_text(pieces: list[tuple[str | None, str]], slots: frozenset[str], template: frozenset[int] = frozenset()) -> str:
    """The texts in the given slots without the blocks of the template; if some lie in an article or main element, only those."""
    if template:
        pieces = [piece for key, block in text_blocks(pieces) if key not in template for piece in block]
    kept = [(path, text) for path, text in pieces if text == " " or path in slots]
    inside = [(path, text) for path, text in kept if text == " " or _in_article(path)]
    if any(text.strip() for _, text in inside):
        kept = inside
    return " ".join(unescape("".join([text for _, text in kept])).split())


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, tuple[str, ...]] = {}
    shared: dict[str, tuple[list[int], list[int]]] = {}
    seen: set[tuple[str, int]] = set()
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            tokens, pieces = page_slots(page or "")
            stream = folded(tokens)
            if (key := (host, hash(stream))) not in seen:
                seen.add(key)
                wrappers[host] = aligned(wrappers[host], stream) if host in wrappers else stream
            blocks = text_blocks(pieces)
            mark = [hash(frozenset(key for key, _ in blocks))] if blocks else []
            outside = {key for key, block in blocks if not any(path and _in_article(path) for path, _ in block)}
            shared[host] = shared_blocks([shared.get(host, ([], [])), (mark, outside)])
    yield _wrapper_rows(list(wrappers), list(wrappers.values()), [shared[host] for host in wrappers])


def _wrapper_rows(hosts: list[str], wrappers: list[tuple[str, ...]], shared: list[tuple[list[int], list[int]]]) -> pa.RecordBatch:
    texts, numbers = pa.list_(pa.string()), pa.list_(pa.int64())
    columns = [
        pa.array(hosts, pa.string()),
        pa.array([list(x) for x in wrappers], texts),
        pa.array([marks for marks, _ in shared], numbers),
        pa.array([blocks for _, blocks in shared], numbers),
    ]
    return pa.record_batch(columns, ["host", "wrapper", "marks", "shared"])


def _join_wrappers(found: pa.Table) -> pa.Table:
    first, *rest = (tuple(x) for x in found.column("wrapper").to_pylist())
    for other in rest:
        first = aligned(first, other)
    shared = shared_blocks(zip(found.column("marks").to_pylist(), found.column("shared").to_pylist(), strict=True))
    joined = pa.Table.from_batches([_wrapper_rows(found.column("host").slice(0, 1).to_pylist(), [first], [shared])])
    return joined.append_column("slots", pa.array([content_slots(first)], pa.list_(pa.string())))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """host, wrapper, slots (paths of content) and template (blocks on all pages) for every host of `pages` (url, html)."""
    host = host_and_path(F.col("url"))[0].alias("host")
    inferred = "host string, wrapper array<string>, marks array<long>, shared array<long>"
    found = pages.select(host, "html").mapInArrow(_infer, inferred)
    joined = f"{inferred}, slots array<string>"
    part = F.expr(f"pmod(xxhash64(wrapper), {WRAPPER_GROUPS})")
    found = found.groupBy("host", part.alias("part")).applyInArrow(_join_wrappers, joined)
    found = found.groupBy("host").applyInArrow(_join_wrappers, joined)
    template = F.when(F.size("marks") >= DIFFERENT_PAGES, F.col("shared")).otherwise(F.array().cast("array<long>"))
    return found.select("host", "wrapper", "slots", template.alias("template"))


def with_main_text(pages: DataFrame, stage: Stage) -> DataFrame:
    """Each row of `pages` (url, html and any other columns) as `row`, with the page's main text as `text`.

    Character references are decoded, white space is one space, blocks follow each other with one space
    between. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments of
    readers are left out, and so is text outside of articles that all pages of a host have in the same place. A null or empty page has the text ''. Pages without a host share one wrapper.
    """
    slots = stage(host_wrappers(pages).select("host", "slots", "template"))
    if slots.count() <= BROADCAST_HOSTS:
        slots = F.broadcast(slots)
    rows = packed(pages)
    joined = rows.join(slots, host_and_path(F.col("row.url"))[0] == slots.host, "left").select("row", "slots", "template")
    place = pages.columns.index("html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, tuple[frozenset[str], frozenset[int]]] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = []
                for page, *found in zip(part.column(0).field(place).to_pylist(), *(part.column(k).to_pylist() for k in (1, 2)), strict=True):
                    key = tuple(tuple(x or ()) for x in found)
                    if key not in known:
                        known[key] = frozenset(key[0]), frozenset(key[1])
                    texts.append(main_text(page_slots(page or "")[1], *known[key]))
                yield pa.record_batch([part.column(0), pa.array(texts, pa.string())], ["row", "text"])

    return joined.mapInArrow(extract, row_schema(pages, "text string"))
