"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each with its path of tags and classes from the root. Blocks with the same
path belong together: an article's paragraphs share one, so do a sidebar's links. For each path
the text per block and the punctuation per block are added up over the page, spread to the neighbouring
blocks, and multiplied. Paths near the best one are content. Headings and short lines of the same article are
kept with them: everything inside the element that holds the content blocks belongs to the text,
except parts whose tag or class names them as something else. Class names and forms only raise a doubt: an element
like that stays if the leading path lies in it, as in a page that is one form.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+(?<=/)>"
    r"|<(script|style|textarea|noscript|template|svg|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，]")

#: Tags that have no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags inside a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
             "samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose end may be left out: each ends an open one of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Tags that never hold the main text.
OUTSIDE = set("head nav footer aside button select menu dialog object audio video canvas".split())
#: Words in class names and ids of parts that mostly aren't the main text.
NOT_TEXT = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
               "cookie cookies copyright disqus footer form gdpr login menu modal nav navbar navigation newsletter notice "
               "notification overlay pagination popup promo promotion recommended related replies search share "
               "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
ARTICLE = {"article", "main"}
#: Part of the best path's value that a content path reaches.
LEAST_OF_BEST = 0.2
#: What a doubt leaves of a path's value, and the characters up to which such a path's length counts, so that many comments
#: don't outweigh a short article.
DOUBTED, DOUBTED_LENGTH = 0.1, 2000


class Block:
    """A run of text in one element: the elements it lies in, outermost first, its path, and the doubtful elements."""

    __slots__ = ("within", "path", "text", "linked", "doubtful")

    def __init__(self, within: tuple[int, ...], path: tuple[str, ...], text: str, linked: int, doubtful: frozenset[int]):
        self.within, self.path, self.text, self.linked, self.doubtful = within, path, text, linked, doubtful


def is_hidden(attributes: str) -> bool:
    """Whether an element's own attributes hide it; class names that only speak of hiding don't."""
    lower = attributes.lower()
    if "hidden" not in lower and "none" not in lower:
        return False
    values = {name: value.strip("\"'") for name, value in ATTRIBUTE.findall(lower)}
    return (values.get("hidden", "until-found") != "until-found" or values.get("aria-hidden") == "true"
            or bool(UNSEEN.search(values.get("style", ""))))


def read_blocks(page: str) -> list[Block]:
    """The page's visible blocks of text outside menus and the like, in order."""
    # Tag, number, step of the path, left out, doubtful elements.
    stack: list[tuple[str, int, str, bool, frozenset[int]]] = [("", 0, "", False, frozenset())]
    blocks, parts, linked, number = [], [], 0, 0

    def close_block() -> None:
        nonlocal parts, linked
        if parts:
            if text := " ".join("".join(parts).split()):
                outer = [x for x in stack if x[0] not in INLINE]
                blocks.append(Block(tuple(x[1] for x in outer), tuple(x[2] for x in outer), text, linked, stack[-1][4]))
            parts, linked = [], 0

    def close_to(depth: int) -> None:
        if any(x[0] not in INLINE for x in stack[depth:]) or stack[-1][4] != stack[depth - 1][4]:
            close_block()
        del stack[depth:]

    for found in TOKEN.finditer(page):
        _, slash, tag, attributes, text = found.groups()
        if text:
            if not stack[-1][3]:
                text = html.unescape(text)
                parts.append(text)
                if any(x[0] == "a" for x in stack):
                    linked += len(text.strip())
            continue
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            # An end tag of inline text doesn't reach out of its block.
            if depth and not (tag in INLINE and any(x[0] not in INLINE for x in stack[depth:])):
                close_to(depth)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
            ended = ENDS.get(tag, ())
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == "p" or stack[k][0] in ended:
                    close_to(k)
                elif stack[k][0] not in INLINE and stack[k][0] not in ("tbody", "td", "th"):
                    break
        names = " ".join("".join(x) for x in NAMES.findall(attributes)) if "=" in attributes else ""
        left_out = stack[-1][3] or tag in OUTSIDE or is_hidden(attributes)
        left_out = left_out or tag == "header" and not any(x[0] in ARTICLE for x in stack)
        doubt = tag == "form"
        if not left_out and names:
            known = {x.lower() for x in NAME.findall(names)}
            inside = any(x[0] in ARTICLE for x in stack)
            doubt = doubt or bool(known & NOT_TEXT) and tag not in ("html", "body", *ARTICLE) \
                or not inside and "header" in known
        if (left_out or doubt) and not stack[-1][3]:
            close_block()
        number += 1
        stack.append((tag, number, f"{tag}.{names}" if names else tag, left_out,
                      stack[-1][4] | {number} if doubt else stack[-1][4]))
        if attributes.endswith("/") and tag not in INLINE and tag not in ("p", "div"):
            close_to(len(stack) - 1)
    close_block()
    return blocks


def path_values(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """For each path the product of text and punctuation per block, each spread to its neighbours."""
    sums = defaultdict(lambda: np.zeros(3))
    for block in blocks:
        own = max(0, len(block.text) - 2 * block.linked)
        sums[block.path] += (own, len(PUNCTUATION.findall(block.text)) if own else 0, 1)
    by_block = np.array([sums[b.path][:2] / sums[b.path][2] for b in blocks])
    around = np.pad(by_block, ((1, 1), (0, 0)), mode="edge")
    smooth = (around[:-2] + 2 * by_block + around[2:]) / 4
    fused = smooth[:, 0] * (0.5 + smooth[:, 1])
    mean = defaultdict(float)
    for block, value in zip(blocks, fused):
        more = 5 if any(step.split(".")[0] in ARTICLE for step in block.path) else 1
        mean[block.path] += more * value / sums[block.path][2]
    return mean


def without_doubtful(blocks: list[Block]) -> list[Block]:
    """The blocks outside doubtful elements, but for those elements that hold the leading path."""
    if not any(b.doubtful for b in blocks):
        return blocks
    values, clear, doubted = path_values(blocks), defaultdict(int), defaultdict(int)
    for block in blocks:
        (doubted if block.doubtful else clear)[block.path] += len(block.text)
    weights = {(p, False): values[p] * n for p, n in clear.items()} \
        | {(p, True): DOUBTED * values[p] * min(n, DOUBTED_LENGTH) for p, n in doubted.items()}
    path, doubt = max(weights, key=lambda x: (weights[x], x))
    holders = frozenset().union(*(b.doubtful for b in blocks if b.path == path)) if doubt else frozenset()
    return [b for b in blocks if b.doubtful <= holders]


def main_text(page: str) -> str:
    """The main text of a page: its blocks in order, white space in and between them as one space."""
    blocks = without_doubtful(read_blocks(page))
    if not blocks:
        return ""
    values = path_values(blocks)
    # A path's weight also counts how much of the page it holds, so one long notice doesn't lead.
    amount = defaultdict(int)
    for block in blocks:
        amount[block.path] += len(block.text)
    lead = max(values, key=lambda p: (values[p] * amount[p], p))
    content = [b.within for b in blocks if values[b.path] >= LEAST_OF_BEST * values[lead]] \
        or [b.within for b in blocks]
    shared = 0
    while all(len(w) > shared for w in content) and len({w[shared] for w in content}) == 1:
        shared += 1
    holder = content[0][:shared]
    if len(holder) == max(len(w) for w in content):
        # All content lies in one element: its parent also holds the heading.
        holder = holder[:-1] or holder
    return " ".join(b.text for b in blocks if b.within[:len(holder)] == holder)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, from its whole ``html``.

    A null or empty page, or one without main text, gives an empty text. Repeated rows each give a
    row; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kinds = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
