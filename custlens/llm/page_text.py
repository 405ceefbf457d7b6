"""The main text of web pages: the best-scoring stretch of words between tags.

Every word and tag of a page gets a weight. Words count in favour of a stretch,
tags and the words of menus, adverts and the like against it. One scan finds the
contiguous stretch with the highest sum. The weights come from labelled pages:
those whose authors marked the article with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, MapType, StringType, StructField, StructType)

from custlens.llm.rows import map_texts

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    # An element that its own tag closes holds nothing.
    r"""|<(?:script|style|noscript|template|textarea|select|svg|iframe)(?=[\s/])(?:"[^"]*"|'[^']*'|[^'"<>])*+(?<=/)>"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'"<>])*+)>"""
    r"""|(?P<text>[^<]+|<)""", re.I | re.S)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

LABELS = {"article", "main"}
LABELLED = re.compile(r"<(?:article|main)\b", re.I)
# Elements that hold one line of a text, or lines of their own.
BLOCKS = set("""address article aside blockquote body caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag is often left out; they never contain a section.
LOOSE = set("a b br dd dt em i li option p small span strong td th tr u".split())
SECTIONS = set("head nav header footer aside form menu dialog button".split()) | LABELS
# Words in classes, ids and roles that tell what a section is for.
CUES = """ad ads advert advertisement banner breadcrumb comment comments consent cookie footer header
    login menu nav navbar newsletter notice popup promo related share sidebar social sponsored
    subscribe toolbar widget""".split()
# Noise outweighs no text on either side of it, and one word outweighs its tags.
NOISE_WEIGHT, TAG_WEIGHT = -0.05, -0.02


def _section(name: str, rest: str) -> str:
    """What kind of section an element opens; '' if it is none of its own."""
    if rest and name not in LABELS and (role := ROLE.findall(rest)):
        words = set(re.split(r"[^a-z]+", " ".join(map("".join, role)).lower()))
        for cue in CUES:
            if cue in words:
                return "." + cue
    return name if name in SECTIONS else ""


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """The page's texts and tags in order: (text or '', section or tag, labelled).

    A text comes with the kind of section around it and with whether a labelled
    element holds it; a tag comes with its name.
    """
    parsed, elements, words = _parse(page)
    around = _around_article(elements, words)
    # The kind of section and the label of every element, outer ones first.
    known = [("body", False)]
    for number, (name, section, parent) in enumerate(elements[1:], 1):
        if number in around and (section == "form" or section.startswith(".")):
            section = ""
        outer, labelled = known[parent]
        # Whatever stands inside noise is noise too.
        inherits = outer != "body" and outer not in LABELS or not section
        # A section inside an article is not the article's text.
        known.append((outer if inherits else section, name in LABELS or labelled and not section))
    for text, name, element in parsed:
        yield (text, *known[element]) if text else ("", name, False)


def _parse(page: str) -> tuple[list[tuple[str, str, int]], list[tuple[str, str, int]], list[int]]:
    """Texts and tags (text, tag, element), elements (name, section, parent), and words in each."""
    parsed, elements, words, open_elements = [], [("", "body", 0)], [0], [0]
    for found in TOKEN.finditer(page):
        text = found["text"]
        if text:
            parsed.append((text, "", open_elements[-1]))
            words[open_elements[-1]] += len(text.split())
        elif found["name"]:
            name = found["name"].lower()
            parsed.append(("", name, 0))
            if name in VOID or found["rest"].endswith("/"):
                continue
            if not found["close"]:
                section = _section(name, found["rest"])
                if section or name not in LOOSE:
                    elements.append((name, section, open_elements[-1]))
                    words.append(0)
                    open_elements.append(len(elements) - 1)
            else:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if elements[open_elements[depth]][0] == name:
                        del open_elements[depth:]
                        break
    for number in range(len(elements) - 1, 0, -1):
        words[elements[number][2]] += words[number]
    return parsed, elements, words


def _around_article(elements: list[tuple[str, str, int]], words: list[int]) -> set[int]:
    """Elements that enclose the page's article; their cues and forms do not make it noise.

    The article is the longest labelled element, and any in it with most of its words.
    """
    labelled = [i for i, (name, _, _) in enumerate(elements) if name in LABELS]
    around: set[int] = set()
    if labelled:
        longest = max(labelled, key=words.__getitem__)
        for number in labelled:
            if number == longest or 2 * words[number] > words[longest]:
                outer, at = set(), number
                while at:
                    at = elements[at][2]
                    outer.add(at)
                if number == longest or longest in outer:
                    around |= outer
    return around


def count_labels(page: str) -> dict[str, int]:
    """Words by kind of section and by whether they are labelled as main text.

    A page without labelled elements counts for nothing.
    """
    counts: Counter[str] = Counter()
    for text, section, labelled in tokens(page):
        if text:
            counts[f"{section} {'in' if labelled else 'out'}"] += len(text.split())
    return dict(counts) if any(key.endswith(" in") for key in counts) else {}


def learn_weights(pages: DataFrame, text_column: str = "html") -> dict[str, float]:
    """Weight of a word by the kind of section around it, from labelled pages.

    The kinds are fixed lists of element names and cues, so the result is small
    however many pages there are.
    """
    schema = StructType([StructField("counts", MapType(StringType(), LongType(), False))])
    counts = map_texts(pages, [], text_column, schema,
                       lambda: lambda texts: [[list(count_labels(t).items()) for t in texts]])
    totals = {row["key"]: row["n"] for row in
              counts.select(F.explode("counts").alias("key", "n")).groupBy("key")
              .agg(F.sum("n").alias("n")).collect()}
    kinds = {key.split(" ")[0] for key in totals}
    odds = {kind: math.log((totals.get(f"{kind} in", 0) + 1) / (totals.get(f"{kind} out", 0) + 1))
            for kind in kinds}
    return {kind: 1.0 if value > 0 else NOISE_WEIGHT for kind, value in odds.items()}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The main text of one page: its blocks in order, one line each."""
    # Text outside all sections belongs to the article unless the page marks one.
    loose = NOISE_WEIGHT if LABELLED.search(page) else 1.0
    known = {**weights, **dict.fromkeys(LABELS, 1.0), "body": loose}
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    parts: list[tuple[str, bool]] = []
    for text, kind, _ in tokens(page):
        if text:
            weight = known.get(kind, NOISE_WEIGHT)
            # Adverts inside an article do not end it, and are left out of it.
            parts.append((text if weight > 0 else "", False))
            total += weight * len(html.unescape(text).split())
        else:
            parts.append((" " if kind == "br" else "", kind in BLOCKS))
            total += TAG_WEIGHT
        if total <= 0:
            total, start = 0.0, len(parts)
        elif total > best:
            best, best_range = total, (start, len(parts))
    blocks: list[list[str]] = [[]]
    for text, ends_block in parts[slice(*best_range)]:
        if ends_block:
            blocks.append([])
        else:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_texts(pages: DataFrame, ids: list[str], text_column: str = "html",
                  weights: dict[str, float] | None = None) -> DataFrame:
    """The main text of every page behind its id columns: (ids, text).

    ``weights`` default to those learned from the pages themselves. Repeated
    rows and null ids give a row each, a null or empty page has an empty text,
    and other columns are ignored.
    """
    weights = learn_weights(pages, text_column) if weights is None else weights
    return map_texts(pages, ids, text_column, StructType([StructField("text", StringType())]),
                     lambda: lambda texts: [[main_text(t, weights) for t in texts]])
