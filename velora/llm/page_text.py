"""The main text of web pages, chosen by their tag paths.

Every stretch of text belongs to the path of tags from the root to it. Text length
and punctuation are averaged for each path, smoothed with the paths beside it in
page order, and fused into one ratio for each path. The paths above a threshold
name the part of the page that holds the article. It grows to the whole article,
with its heading and the text around it, and its blocks are then kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from velora.llm.batches import append, other_fields, slices, strings, texts

# A quote opens a value only behind an equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Up to its closing tag, the content of these is text without tags.
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in "script style textarea title noscript iframe".split()}
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Parts of a page that never belong to its article, by tag and by word in a class, id or role.
OTHER_TAGS = frozenset("head nav footer aside button dialog menu template svg select".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# An element with one of these as a whole name holds what readers wrote, even if it is an article element.
READERS = frozenset("comment comments replies".split())
# Any other element ends the head of the page, whose closing tag may be missing.
HEAD_TAGS = frozenset("html head base link meta noscript script style template title".split())
# A name that begins with one of these, such as has-sidebar, tells what is around or missing.
ABOUT_OTHERS = frozenset("has no with without".split())
# A block of these is closed by the start of another one of its group.
CLOSES = {name: frozenset(group) for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("li dt dd td th pre".split())
SENTENCE_END = re.compile(r"""[.!?:…。！？]["'”’»)\]]*$""")
# Share of the highest ratio that makes a path one of the article's.
LEAST_RATIO = 0.25


def blocks(html: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """Path and text of each block in page order and whether it has a link, without parts that are never an article's."""
    found: list[tuple[tuple[str, ...], str, bool]] = []
    places: list[tuple[int, bool]] = []  # for each block: innermost doubtful element, is it in an article or main?
    doubtful = [(0, "")]  # for each element that may be no part of the article: the one around it, and its step; 0 is the page
    stack: list[tuple[str, str, bool, int, bool]] = []  # tag, its step in paths, is it left out?, then as in places
    parts: list[str] = []
    at, linked = 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((tuple(x[1] for x in stack if x[0] not in INLINE), text, linked))
            places.append(stack[-1][3:] if stack else (0, False))
        linked = False

    while match := TAG.search(html, at):
        closing, tag = match[1], (match[2] or "").lower()
        if not (stack and stack[-1][2]):
            parts.append(html[at:match.start()])
        at = match.end()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        elif tag == "a" and not closing:
            linked = True
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None and (tag not in INLINE or all(x[0] in INLINE for x in stack[depth:])):
                del stack[depth:]
            continue
        if tag in RAW_ENDS:
            end = RAW_ENDS[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID or tag == "svg" and match[3].endswith("/"):
            continue
        if tag not in HEAD_TAGS and any(x[0] == "head" for x in stack[:2]):
            del stack[next(k for k, x in enumerate(stack) if x[0] == "head"):]
        group = CLOSES.get(tag, frozenset()) | ({"p"} if tag in ENDS_PARAGRAPH else frozenset())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in group:
                del stack[k:]
                break
            if stack[k][0] not in INLINE and stack[k][0] != "p":
                break
        names, others, readers = set(), False, False
        for m in NAMES.finditer(match[3]):
            for name in (m[1] or m[2] or m[3] or "").lower().split():
                own = re.split(r"[_-]+", name)
                readers = readers or name in READERS
                names.update(own)
                others = others or own[0] not in ABOUT_OTHERS and not OTHER_NAMES.isdisjoint(own)
        step = ".".join([tag, *sorted(names - {""})])
        _, _, out, part, article = stack[-1] if stack else ("", "", False, 0, False)
        if tag == "form" or tag not in ("html", "body", "article", "main") and others or tag == "header" and not article:
            doubtful.append((part, step))
            part = len(doubtful) - 1
        stack.append((tag, step, out or tag in OTHER_TAGS or readers and tag not in ("html", "body"), part, article or tag in ("article", "main")))
    if not (stack and stack[-1][2]):
        parts.append(html[at:])
    end_block()
    left_out = other_parts(doubtful, [(*place, text) for place, (_, text, _) in zip(places, found)])
    return [block for block, (part, _) in zip(found, places) if not left_out[part]]


def other_parts(doubtful: list[tuple[int, str]], texts: list[tuple[int, bool, str]]) -> list[bool]:
    """Which doubtful elements are left out: all but those around the article itself.

    ``texts`` has for each block its innermost doubtful element, whether it is in an
    article or main element, and the text. The article is where sentences of such an
    element are, or any text of one, or sentences elsewhere, or else any text. Elements around
    it are entered one by one, the one with most of its text first, until some of it is kept;
    so are elements beside it with the same tag and names, as in a list of articles.
    """
    def is_sentence(text: str) -> bool:
        return bool(SENTENCE_END.search(text[-9:])) and text.count(" ") > 2

    choices = (lambda article, text: article and is_sentence(text), lambda article, text: article, lambda article, text: is_sentence(text), lambda article, text: True)
    wanted = next((own for choice in choices if (own := [(part, len(text)) for part, article, text in texts if choice(article, text)])), [])
    size, entered = [0] * len(doubtful), {0}
    for part, length in wanted:
        size[part] += length
    for k in range(len(doubtful) - 1, 0, -1):  # an element comes after the one around it
        size[doubtful[k][0]] += size[k]
    while wanted and entered.isdisjoint(part for part, _ in wanted):
        best = max((k for k in range(1, len(doubtful)) if k not in entered and doubtful[k][0] in entered), key=size.__getitem__)
        entered.update(k for k in range(1, len(doubtful)) if doubtful[k] == doubtful[best])
    return [k not in entered for k in range(len(doubtful))]


def kind(path: tuple[str, ...]) -> str:
    """The tag that a path ends in."""
    return path[-1].split(".")[0] if path else ""


def shared_steps(path: tuple[str, ...], other: tuple[str, ...]) -> int:
    """Number of steps from the root that two paths have in common."""
    return next((k for k, (a, b) in enumerate(zip(path, other)) if a != b), min(len(path), len(other)))


def whole_article(container: tuple[str, ...], own: list[tuple[tuple[str, ...], str, bool]]) -> tuple[str, ...]:
    """The container, or the one around it that holds the rest of the article.

    An article or main element is taken whole. Elsewhere the container grows while
    at least half of what it gains is headings, sentences, and lists without links.
    If it does not start with a heading, it grows to the main one above it.
    """
    near = {path: shared_steps(path, container) for path, _, _ in own}
    tags, depth = [step.split(".")[0] for step in container], len(container)
    around = next((x for x in ("article", "main") if x in tags), None)
    if around:
        depth = tags.index(around) + 1
    else:
        gains = defaultdict(int)
        for path, text, linked in own:
            tag = kind(path)
            prose = tag in HEADINGS or SENTENCE_END.search(text[-9:]) or tag in LISTS and not linked
            gains[near[path]] += len(text) if prose else -len(text)
        gained = 0
        for k in sorted((k for k in gains if k < depth), reverse=True):
            gained += gains[k]
            if gained >= 0:
                depth, gained = k, 0
    first = next(k for k, (path, _, _) in enumerate(own) if near[path] >= depth)
    if kind(own[first][0]) not in HEADINGS:
        main = min((kind(path) for path in near if kind(path) in HEADINGS), default="")
        if not any(kind(path) == main and near[path] >= depth for path in near):
            depth = next((near[path] for path, _, _ in reversed(own[:first]) if kind(path) == main), depth)
    return container[:depth]


def main_text(html: str) -> str:
    """The article's blocks, joined by empty lines; the empty text if there are none."""
    own = blocks(html)
    if not own:
        return ""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, _ in own:
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        count[path] += 1
    order = list(length)
    fused = {path: length[path] / count[path] * (1 + marks[path] / count[path]) for path in order}
    smooth = {path: sum(fused[x] for x in order[max(0, k - 1):k + 2]) / len(order[max(0, k - 1):k + 2]) for k, path in enumerate(order)}
    ratio = {path: (fused[path] + smooth[path]) / 2 for path in order}
    least = LEAST_RATIO * max(ratio.values())
    chosen = [path for path in order if ratio[path] >= least]
    common = chosen[0]
    for path in chosen[1:]:
        common = common[:shared_steps(common, path)]
    # A block's own tag is no container of others.
    while common and kind(common) in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "blockquote", "pre", "td", "tr", "table"):
        common = common[:-1]
    common = whole_article(common, own)
    return "\n\n".join(text for path, text, _ in own if path[:len(common)] == common)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The rows with text and n_chars (its code points) in place of the html.

    Character references are decoded, white space within a block becomes one
    space. A null or empty page has the empty text. Existing columns of these
    names are replaced.
    """
    kept = other_fields(pages, "text", "n_chars", html_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html_column):
            found = [main_text(x) for x in strings(texts(part, html_column))]
            yield append(part.drop_columns([html_column]), text=pa.array(found, pa.string()), n_chars=pa.array(map(len, found), pa.int64()))

    return pages.select(*(f.name for f in kept), html_column).mapInArrow(run, StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())]))
