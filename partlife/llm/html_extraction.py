"""Main text of web pages, through templates deduced from pages of one host.

Pages of one host come from a template, so its parts occur equally often on the
same pages.  Tokens (elements by their whole path, and texts outside articles)
with the same vector of occurrences form an equivalence class.  Classes of two
or more tokens that stand on most pages make up the template.  A path names all
elements around it, so the classes nest.  The texts they fix are dropped; of the
slots that are left, the main one is the innermost that holds the headings and
most of the host's text, and its blocks are the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.storage import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|object|math)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+>", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody "
                   "td tfoot th thead title tr ul".split())
#: Elements that never hold article text.  A form does if most of the page is in it.
LEFT_OUT = frozenset("aside audio button canvas datalist dialog footer head input label menu meter nav option progress select textarea "
                     "title video".split())
#: Elements that are parts of a text and never its whole.
PARTS = frozenset("address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li p pre summary td th tr".split())
ARTICLES = frozenset(("article", "main"))
#: Words in a class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads advert advertisement advertising adverts alert anuncio anzeige banner breadcrumb breadcrumbs comentario "
                      "comentarios comment commentaire commentaires comments complementary consent contentinfo cookie cookies disclaimer "
                      "discussion footer gdpr kommentar kommentare menu modal nav navbar navigation newsletter notice notification "
                      "notifications pagination popup promo promoted promotion publicidad publicite reactions recommended related replies "
                      "respond search share sharing sidebar skip social sponsor sponsored sponsors subscribe toolbar werbung widget "
                      "widgets".split())
#: Words that say nothing about the purpose; with any other word a name is no furniture ("share-price").
NEUTRAL = frozenset("area bar block body bottom box btn buttons container content form group head inner item items left link links list main "
                    "outer page panel post posts right row section site text title top wrap wrapper".split())
#: Words that mark an article element as something else than the article.
OTHER_ARTICLES = frozenset("ad comment comments promo related replies reply sponsored".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An element of a page: its place in the tree, its path as a hash, and what its names say."""

    parent: int
    path: int
    depth: int
    tag: str
    furniture: bool
    header: bool


class Slot(NamedTuple):
    """What a page holds below one path, or how often it has a text."""

    count: int
    n_chars: int
    headings: int
    parent: int
    depth: int
    kind: int


PART, CONTAINER, ARTICLE, TEXT = range(4)


@lru_cache(1 << 16)
def _token(parent: int, name: str) -> int:
    return int.from_bytes(blake2b(f"{parent}\n{name}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _named(attributes: str, marks: frozenset[str], tag: str) -> tuple[bool, bool, str]:
    """Whether names mark an element as furniture or as a header, and its classes."""
    names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)] if attributes else []
    furniture = header = False
    for name in (name for _, value in names for name in value.split()):
        words = {w.lower() for w in _NAME.findall(name)}
        furniture |= not (words & marks).isdisjoint(OTHER_ARTICLES if tag == "article" else marks) and words <= marks | NEUTRAL
        header |= bool(marks) and "header" in words and words <= NEUTRAL | {"header"}
    return furniture, header, "".join(f".{value}" for key, value in names if key == "class")


def page_blocks(page: str, marks: frozenset[str] = FURNITURE) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page in order, and its text blocks as ``(element, text)``.

    White space is one space, and character references are decoded.
    """
    elements = [Element(-1, 0, 0, "", False, False)]
    found: list[tuple[int, str]] = []
    stack = [0]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    last = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((stack[-1], text))
        pieces.clear()

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        if not opened[tag]:
            return
        for at in range(len(stack) - 1, 0, -1):
            if elements[stack[at]].tag == tag:
                opened.subtract(elements[e].tag for e in stack[at:])
                del stack[at:]
                return
            if elements[stack[at]].tag in within:
                return

    for m in _TOKEN.finditer(page):
        pieces.append(page[last : m.start()])
        last = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag in BLOCKS:
            flush()
        if not tag or tag in VOID:
            continue
        if m["end"]:
            close(tag, ("table",) if tag != "table" else ())
        elif not m["attributes"].endswith("/"):
            if tag in BLOCKS:
                close("p", ("td", "th", "table", "button"))
                if tag in ("li", "dt", "dd", "option", "td", "th", "tr"):
                    close(tag, ("ul", "ol", "dl", "select", "table", "menu"))
            around = elements[stack[-1]]
            furniture, header, classes = _named(m["attributes"], marks, tag)
            exempt = tag in ("html", "body", "main")
            path, depth = (_token(around.path, tag + classes), around.depth + 1) if tag in BLOCKS else (around.path, around.depth)
            elements.append(Element(stack[-1], path, depth, tag, tag in LEFT_OUT or furniture and not exempt, tag == "header" or header and not exempt))
            stack.append(len(elements) - 1)
            opened[tag] += 1
    pieces.append(page[last:])
    flush()
    return elements, found


def _below(elements: list[Element], values: list[int]) -> list[int]:
    """Sums of ``values`` over each element and all that it holds."""
    sums = values.copy()
    for at in range(len(elements) - 1, 0, -1):
        sums[elements[at].parent] += sums[at]
    return sums


def _free_blocks(page: str, marks: frozenset[str], main: int | None = None) -> tuple[list[Element], list[tuple[int, str]], list[bool], list[int]]:
    """Elements, the blocks outside page furniture, and which elements lie in an article and in the main slot.

    The place in the main slot is 2, or 1 where the slot is the whole body and so holds the site's header too.
    """
    elements, found = page_blocks(page, marks)
    sizes = [0] * len(elements)
    for at, text in found:
        sizes[at] += len(text)
    sizes = _below(elements, sizes)
    out, article, chosen = [False], [False], [0]
    for at, e in enumerate(elements[1:], 1):
        within = chosen[e.parent] or (e.path == main) * (1 if e.tag in ("html", "body") else 2)
        out.append(out[e.parent] or e.furniture or e.tag == "form" and 2 * sizes[at] <= sizes[0]
                   or e.header and not article[e.parent] and within < 2)
        article.append(not out[at] and (article[e.parent] or e.tag in ARTICLES))
        chosen.append(within)
    return elements, [b for b in found if not out[b[0]]], article, chosen


def _slots(page: str, marks: frozenset[str]) -> dict[int, Slot]:
    """The tokens of a page: elements by path, and texts outside articles."""
    elements, free, article, _ = _free_blocks(page, marks)
    sizes, headings = [0] * len(elements), [int(e.tag == "h1") for e in elements]
    for at, text in free:
        sizes[at] += len(text)
    headings = [h if size else 0 for h, size in zip(headings, _below(elements, sizes), strict=True)]
    tokens: dict[int, Slot] = {}
    for at, (e, size, titles) in enumerate(zip(elements, _below(elements, sizes), _below(elements, headings), strict=True)):
        if at == 0 or e.tag in BLOCKS:
            kind = PART if e.tag in PARTS else ARTICLE if e.tag in ARTICLES else CONTAINER
            count, n_chars, n_headings = tokens[e.path][:3] if e.path in tokens else (0, 0, 0)
            tokens[e.path] = Slot(count + 1, n_chars + size, n_headings + titles, elements[max(e.parent, 0)].path, e.depth, kind)
    for (at, text), n in Counter((elements[at], text) for at, text in free if not article[at]).items():
        token = _token(at.path, "\n" + text)
        before = tokens[token].count if token in tokens else 0
        tokens[token] = Slot(before + n, (before + n) * len(text), 0, at.path, at.depth + 1, TEXT)
    return tokens


def _tokens(batches: Iterator[pd.DataFrame], marks: frozenset[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, page, source in zip(batch["host"], batch["page"], batch["html"], strict=True):
            tokens = sorted((token, *slot) for token, slot in _slots(source, marks).items())
            texts = [str(t[0]) for t in tokens if t[-1] == TEXT]
            rows.append((host, _token(0, " ".join(texts)) if texts else page, [list(t) for t in tokens]))
        yield pd.DataFrame(rows, columns=["host", "page", "tokens"])


def _main_slot(tokens: list[dict]) -> tuple[str | None, list[int]]:
    """The main slot of a template, and its fixed texts.

    ``tokens`` are those on most pages of a host.  Those of one vector are a class.
    """
    classes = Counter(tuple(t["vector"].values()) for t in tokens)
    valid = [t for t in tokens if classes[tuple(t["vector"].values())] > 1]
    in_class = {t["token"] for t in valid}
    fixed: Counter[int] = Counter()
    for t in sorted(tokens, key=lambda t: -t["depth"]):
        if t["kind"] == TEXT:
            fixed[t["parent"]] += t["n_chars"] if t["token"] in in_class else 0
        elif t["depth"]:
            fixed[t["parent"]] += fixed[t["token"]]
    root = next(t for t in tokens if t["depth"] == 0)
    best = None
    for t in valid:
        titled = t["headings"] == root["headings"]
        most = 2 * (t["n_chars"] - fixed[t["token"]]) > root["n_chars"] - fixed[root["token"]]
        if most and (t["kind"] == ARTICLE or t["kind"] == CONTAINER and titled):
            order = (t["kind"], titled, t["depth"] if titled else -t["depth"], t["token"])
            best = max(best or order, order)
    return best and str(best[-1]), [t["token"] for t in valid if t["kind"] == TEXT]


def _templates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        slots = [_main_slot(list(tokens)) for tokens in batch["tokens"]]
        yield pd.DataFrame({"host": batch["host"].array, "main": [s[0] for s in slots], "fixed": [s[1] for s in slots]})


def _extracted(batches: Iterator[pd.DataFrame], marks: frozenset[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for source, main, fixed in zip(batch["html"], batch["main"], batch["fixed"], strict=True):
            slot = int(main) if isinstance(main, str) else None
            elements, free, article, chosen = _free_blocks(source if isinstance(source, str) else "", marks, slot)
            drop = set(fixed) if fixed is not None else ()
            if slot and any(chosen):
                free = [b for b in free if chosen[b[0]]]
            elif any(article[at] for at, _ in free):
                free = [b for b in free if article[b[0]]]
            texts.append(" ".join(text for at, text in free if article[at] or not drop or _token(elements[at].path, "\n" + text) not in drop))
        yield pd.DataFrame({"page_id": batch["page_id"].array, "url": batch["url"].array, "text": texts, "n_chars": [len(t) for t in texts]})


def host_templates(pages: DataFrame, least_pages: int = 3, share: float = 0.5, marks: frozenset[str] = FURNITURE) -> DataFrame:
    """Each host's template: ``host, main, fixed``, the path of the main slot and the fixed texts, as hashes.

    A class is valid with at least two tokens, on at least ``least_pages`` pages and
    ``share`` of the host's pages, so a template has at most 1 / ``share`` times the
    tokens of a mean page.  Pages with the same texts outside articles count as one, so
    copies of an article do not make it part of the template.  Occurrence vectors are
    compared by their hash, summed over pages, so no vector is gathered anywhere.

    The main slot holds more than half of the text that is not fixed, and all main headings.
    An article element needs the text only, and comes first.
    """
    different = (pages.mapInPandas(partial(_tokens, marks=marks), "host string, page long, tokens array<array<long>>")
                 .groupBy("host", "page").agg(F.min("tokens").alias("tokens")))
    fields = ("token", *Slot._fields)
    tokens = (different.select("host", "page", F.explode("tokens").alias("t"))
              .select("host", "page", *(F.col("t")[k].alias(name) for k, name in enumerate(fields))))
    mark = F.xxhash64("page", "count")
    seen = stored(tokens.groupBy("host", "token", "parent", "depth", "kind").agg(
        F.count("*").alias("n_pages"), F.sum("n_chars").alias("n_chars"), F.sum("headings").alias("headings"),
        F.sum(mark.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(mark, 32)).alias("high")))
    whole = seen.where("token = 0").select("host", F.col("n_pages").alias("all_pages"))
    common = seen.join(whole, "host").where((F.col("n_pages") >= least_pages) & (F.col("n_pages") >= share * F.col("all_pages")))
    token = F.struct("depth", "token", "parent", "kind", "n_chars", "headings", F.struct("low", "high", "n_pages").alias("vector"))
    return (common.groupBy("host").agg(F.collect_list(token).alias("tokens"))
            .mapInPandas(_templates, "host string, main string, fixed array<long>"))


def main_texts(pages: DataFrame, marks: frozenset[str] = FURNITURE) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id, url, html``; other columns are ignored.  The host's template
    says which slot holds the article and which texts are on all pages.  Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and comments inside the slot are
    left out by their elements and by ``marks``, words in class names; with no marks the
    template and the elements decide alone.  A page without the slot, without url or of a
    host with few pages is cut down to its article elements, if it has any.  White space
    inside a block becomes one space, and so does each border between blocks.  A null or
    empty page has an empty text.
    """
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    templates = stored(host_templates(pages.where("host is not null and html is not null")
                                      .select("host", F.xxhash64("page_id", "url").alias("page"), "html"), marks=marks))
    schema = "page_id " + dict(pages.dtypes)["page_id"] + ", url string, text string, n_chars long"
    return pages.join(templates, "host", "left").mapInPandas(partial(_extracted, marks=marks), schema)
