"""Main text of web pages by wrappers: union-free regular expressions over a host's page structure.

A page is read as the sequence of its text blocks, each named by the elements
around it.  Repeated runs fold into groups, and pages of a host are aligned one
after another: what only some of them have becomes optional.  Texts are aligned too: where pages
of a host differ, the wrapper has a text slot; an element that says the same on all of
them is template and no part of an article.  The wrapper also holds how much text each slot carries, which tells
the article from what surrounds it.  Wrappers are made within each task and merged in
steps, so all pages count and no task sees a whole host's pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr br".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BESIDE = set("nav header footer aside form button dialog menu head title".split())
_BESIDE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                    "disclaimer footer header menu modal nav navbar navigation newsletter notice pagination popup promo "
                    "gdpr related share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
#: Words that say where or how such an element is, as in "sidebar-left".
_PLACE_NAMES = set("area bar block bottom box button buttons container content dialog form group inner item items left links list main "
                   "outer page panel posts primary reader readers right section secondary site slot thread top unit user wrap "
                   "wrapper".split())
_HIDDEN = re.compile(r"(?:\"[^\"]*\"|'[^']*'|[^\"'])*?\shidden(?![\w-])|.*\bstyle\s*=\s*[\"']?[^\"'>]*display\s*:\s*none", re.S | re.I)
_ARTICLE = {"article", "main"}
_NEVER_BESIDE = {"html", "body", "main"}
#: Elements that hold text of an article rather than an article.
_TEXT = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption "
            "address details summary".split())
#: An opening tag ends open elements of these kinds, back to an element that may hold it.
_ENDS = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_END_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
             "section table ul".split())


def blocks(page: str | None) -> list[tuple[str, str]]:
    """The page's non-empty text blocks in order: the names of the elements around each, and its text.

    Character references are decoded and white space becomes single spaces.  Elements
    that surround an article rather than belong to it are marked by a leading "-".
    """
    page, found, parts, around, at = page or "", [], [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(("/".join(name for _, name in around), text))

    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in _INLINE and not _is_beside(tag, token[4]) and all(tag != t for t, _ in around):
            continue  # inline elements split no text, but for those beside the article and what they hold
        end_block()
        if token[2]:
            tags = [t for t, _ in around]
            if tag in tags:
                del around[len(tags) - 1 - tags[::-1].index(tag):]
            continue
        ended = _ENDS.get(tag, set()) | ({"p"} if tag in _END_P else set())
        while around and around[-1][0] in ended:
            around.pop()
        if tag not in _VOID:
            around.append((tag, ("-" if _is_beside(tag, token[4]) else "") + ".".join([tag, *_names(token[4])[:1]])))
    parts.append(page[at:])
    end_block()
    return found


def _names(attributes: str | None) -> list[str]:
    """Words of the element's classes, id and role; numbers differ from page to page and are left out."""
    return [w for m in _NAMED.finditer(attributes or "") for w in re.findall(r"[^\W\d_]+", (m[1] or m[2] or m[3] or "").lower())]


def _is_beside(tag: str, attributes: str | None) -> bool:
    """Whether the element is beside the article: by its kind, or by a name that says nothing else."""
    if tag in _BESIDE or tag in _NEVER_BESIDE:
        return tag in _BESIDE
    if not attributes:
        return False
    if ("hidden" in attributes.lower() or "none" in attributes.lower()) and _HIDDEN.match(attributes):
        return True
    names = [set(re.findall(r"[^\W\d_]+", name)) for m in _NAMED.finditer(attributes)
             for name in (m[1] or m[2] or m[3] or "").lower().split()]
    beside = [bool(words & _BESIDE_NAMES) and words <= _BESIDE_NAMES | _PLACE_NAMES for words in names]
    return bool(beside) and all(beside) if tag == "article" else any(beside)  # a comment may be an article, too


Wrapper = list[list]  # of groups [slots, repeated, optional]; slots are names of surrounding elements


def fold(slots: list[str]) -> Wrapper:
    """The page's own expression: runs of one to three slots that repeat become one repeated group."""
    groups, at = [], 0
    while at < len(slots):
        for width in (1, 2, 3):
            unit, end = slots[at:at + width], at + width
            while slots[end:end + width] == unit:
                end += width
            if end > at + width:
                break
        else:
            unit, end = slots[at:at + 1], at + 1
        groups.append([unit, end > at + len(unit), False])
        at = end
    return groups


def align(one: Wrapper, other: Wrapper) -> Wrapper:
    """The expression that covers both: groups that only one of them has become optional."""
    merged: Wrapper = []
    keys = [["\n".join(g[0]) for g in w] for w in (one, other)]
    for tag, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if tag == "equal":
            merged += [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(one[a:b], other[c:d])]
        else:
            merged += [[g[0], g[1], True] for g in one[a:b] + other[c:d]]
    return [[g[0], g[1] or len(same) > 1, all(x[2] for x in same)]
            for _, run in groupby(merged, key=lambda g: g[0]) for same in [list(run)] for g in same[:1]]


def expression(wrapper: Wrapper) -> str:
    """The wrapper written as a regular expression over slots."""
    return " ".join(f"({' '.join(slots)}){'*' if more and maybe else '+' if more else '?' if maybe else ''}"
                    for slots, more, maybe in wrapper)


#: A text that this many different pages of a host share, always in the same place, is template.
TEMPLATE_PAGES = 5
Slots = dict[str, list]  # per slot: its characters, up to TEMPLATE_PAGES different texts, as many different pages


def _add(slots: Slots, name: str, size: int, texts: list[int], pages: list[int]) -> None:
    known = slots.setdefault(name, [0, [], []])
    known[0] += size
    for i, more in ((1, texts), (2, pages)):
        if len(known[i]) < TEMPLATE_PAGES:
            known[i] = sorted({*known[i], *more})[:TEMPLATE_PAGES]


def _merge(wrappers: Iterable[str]) -> str:
    """Merges wrappers given as JSON ``[groups, slots]``."""
    merged, slots = None, {}
    for text in sorted(wrappers):
        groups, more = json.loads(text)
        if groups != merged:
            merged = groups if merged is None else align(merged, groups)
        for name, known in more.items():
            _add(slots, name, *known)
    return json.dumps([merged or [], dict(sorted(slots.items()))])


def _element(slot: str) -> str:
    """The innermost element around a slot that holds paragraphs, headings or lists rather than being one."""
    names = slot.split("/")
    while names and names[-1].partition(".")[0] in _TEXT:
        names.pop()
    return "/".join(names)


def text_sizes(slots: Slots) -> dict[str, int]:
    """The characters of each slot, without those of elements that say the same on all pages: these are template.

    A heading that all pages repeat above their own text belongs to that text.
    """
    own = {_element(name) for name, (_, texts, pages) in slots.items() if len(texts) > 1 or len(pages) < TEMPLATE_PAGES}
    return {name: known[0] for name, known in slots.items() if _element(name) in own}


#: Share of a layout's text that an element must hold to be taken for the article.
MOST_TEXT = 0.8


def article_slots(layout: frozenset[str], mass: dict[str, int]) -> set[str]:
    """The slots of a page layout that carry the article; ``mass`` is the text per text slot on all pages of the host.

    Template, and slots inside menus, notices and the like, never do.  Of the others, those inside an
    article element do if the layout has one; else those of the innermost element that
    holds most of the text.
    """
    free = {s for s in layout if s in mass and "-" not in {n[:1] for n in s.split("/")}}
    tag = lambda name: name.partition(".")[0]
    inside = {s for s in free if _ARTICLE & {tag(n) for n in s.split("/")}}
    if inside:
        return inside
    depth = 0
    while True:
        sizes = Counter()
        for s in free:
            names = s.split("/")
            if len(names) > depth and tag(names[depth]) not in _TEXT:
                sizes[names[depth]] += mass.get(s, 0)
        name, most = max(sorted(sizes.items()), key=lambda x: x[1], default=("", 0))
        if not most or most < MOST_TEXT * sum(mass.get(s, 0) for s in free):
            return free
        free = {s for s in free if s.split("/")[depth:depth + 1] == [name]}
        depth += 1


def host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


#: Wrappers up to this many characters in all go to every task; beyond it they are joined by host.
MAX_SENT_CHARS = 64_000_000


#: Wrappers of a host are merged in this many parts first.
MERGED_PARTS = 64


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, wrapper)`` of all pages; pages without a host share the empty one."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, group in batch.groupby("host"):
                layouts, slots = set(), {}
                for page in group["html"]:
                    found, sizes, texts = blocks(page), Counter(), Counter()
                    for slot, text in found:
                        sizes[slot] += len(text)
                        texts[slot] = zlib.crc32(text.encode("utf-8", "replace"), texts[slot])
                    layouts.add(tuple(slot for slot, _ in found))
                    whole = zlib.crc32(repr(sorted(texts.items())).encode("utf-8", "replace"))
                    for slot, size in sizes.items():
                        _add(slots, slot, size, [texts[slot]], [whole])
                rows.append((name, _merge([json.dumps([fold(list(one)), {}]) for one in layouts] + [json.dumps([[], slots])])))
            yield pd.DataFrame(rows, columns=["host", "wrapper"])

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"][:1], "wrapper": [_merge(group["wrapper"])]})

    schema = "host string, wrapper string"
    made = (pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).mapInPandas(per_task, schema)
            .withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(MERGED_PARTS))))
    return made.groupBy("host", "part").applyInPandas(merged, schema).groupBy("host").applyInPandas(merged, schema)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """For each page its id, url, main ``text`` and length ``n_chars``.

    The blocks in the article slots of the page's own layout are joined by line feeds
    in page order.  A null or empty page, or one without an article, has an
    empty text.  Repeated rows are extracted each.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    wrappers = infer_wrappers(pages, url_col, html_col).checkpoint()
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0

    @F.pandas_udf("string")
    def main_text(page: pd.Series, wrapper: pd.Series) -> pd.Series:
        masses, chosen, texts = {w: text_sizes(json.loads(w)[1]) for w in wrapper.unique()}, {}, []
        for p, w in zip(page, wrapper):
            found = blocks(p)
            layout = frozenset(slot for slot, _ in found)
            if (w, layout) not in chosen:
                chosen[w, layout] = article_slots(layout, masses[w])
            texts.append("\n".join(text for slot, text in found if slot in chosen[w, layout]))
        return pd.Series(texts, index=page.index, dtype=object)

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host(F.col(url_col)).alias("host"))
    rows = rows.join(F.broadcast(wrappers) if size <= MAX_SENT_CHARS else wrappers, "host")
    return (rows.select(F.col("id").alias(id_col), F.col("url").alias(url_col), main_text("html", "wrapper").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
