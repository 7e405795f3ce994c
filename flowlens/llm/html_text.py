"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks that speak for themselves: those inside menus, footers, adverts and the
like are dropped, blocks of many links are dropped unless the page marks them as part of its article, and
long blocks with the usual share of stop words are text. In the second pass each undecided block, mostly a short one, takes the label of the nearest
decided block of its own section. Where no block speaks for itself, as in languages without stop words
here, the undecided ones are the text.

Names such as "sidebar" or "comments" mark furniture, but wrappers of whole pages have them too ("has-sidebar").
An element that holds most of the text is therefore no furniture by its name alone. Within an article such
a name counts only if the rest of it says nothing else: "related-links" does, "related-work" does not.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources import read_table

LONG_WORDS = 12
STOP_SHARE = 0.15
LINK_SHARE = 0.5
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it its not of on or that the this to was were which with you
    auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
    au aux avec dans de des du elle en est et il la le les par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y""".split()
)
SECTIONS = frozenset(("article", "main"))
DROPPED = frozenset("nav header footer aside form menu dialog head title button select option svg iframe object canvas audio video".split())
RAW = frozenset("script style noscript template textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Names of page furniture in class, id and role attributes.
FURNITURE = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|menu|modal|nav\w*"
    r"|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|search|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])",
    re.IGNORECASE,
)
# Words that say nothing about what is in an element.
PLAIN = frozenset(
    """area articles bar block body bottom box buttons center column container content entry extra footer global group icons id inner item items js left link
    links list main module outer page panel post posts primary right row secondary section signup site slot tags thread top unit user wrap wrapper""".split()
)
# Readers' comments can be longer than the article they follow.
COMMENTARY = re.compile(r"(?<![a-z])(comments?|disqus|replies|reply)(?![a-z])", re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")


def _only_furniture(names: str) -> bool:
    """Whether one of the names is made of furniture words, numbers and ``PLAIN`` words alone."""
    for name in names.replace('"', " ").replace("'", " ").split():
        words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        marks = [bool(FURNITURE.fullmatch(word)) for word in words]
        if any(marks) and all(mark or not word or word in PLAIN for word, mark in zip(words, marks)):
            return True
    return False


def _furniture(blocks: list[tuple[str, int, int, bool, int]], named: list[tuple[int, bool]]) -> list[bool]:
    """For each element with a furniture name whether it, or one around it, is furniture; the first entry stands for the page."""
    marked = any(section and not dropped for _, _, section, dropped, _ in blocks)
    own = [0] * len(named)
    for text, linked, section, dropped, inside in blocks:
        if not dropped and (section or not marked):
            own[inside] += max(0, len(text.split()) - linked)
    within, before = list(own), [0] * len(named)
    for i in range(len(named) - 1, 0, -1):
        within[named[i][0]] += within[i]
    furniture = [False] * len(named)
    for i in range(1, len(named)):
        parent, commentary = named[i]
        before[i] = before[parent] + own[parent]  # words around the element that no other name claims
        wrapper = 2 * within[i] > within[0] and not (commentary and before[i] >= LONG_WORDS)
        furniture[i] = furniture[parent] or not wrapper
    return furniture


def _blocks(page: str):
    """Text blocks in page order: the text, its words inside links, its section, and whether it lies in page furniture."""
    opened: Counter[str] = Counter()  # how often each name is in the stack
    stack: list[tuple[str, bool, int, int]] = []  # name, furniture by its tag, section, innermost element with a furniture name
    named: list[tuple[int, bool]] = [(0, False)]  # the one around it, and whether it is named after comments
    parts: list[str] = []
    blocks, linked, in_link, sections, at = [], 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            blocks.append((text, linked, stack[-1][2] if stack else 0, bool(stack) and stack[-1][1], stack[-1][3] if stack else 0))
        parts.clear()
        linked = 0

    while at < len(page):
        start = page.find("<", at)
        text = html.unescape(page[at : start if start >= 0 else len(page)])
        parts.append(text)
        linked += len(text.split()) if in_link else 0
        if start < 0:
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = TAG.match(page, start)
        if not tag:
            if page[start + 1 : start + 2].isalpha() or page[start + 1 : start + 2] in ("/", "!", "?"):
                end = page.find(">", start)
                at = end + 1 if end >= 0 else len(page)
            else:
                parts.append("<")
                at = start + 1
            continue
        at, closing, name = tag.end(), bool(tag[1]), tag[2].lower()
        if name == "a":
            in_link = not closing
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close()
        if name in RAW and not closing:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif closing:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name not in VOID and name not in INLINE and name != "p":
            _, dropped, section, inside = stack[-1] if stack else ("", False, 0, 0)
            if name in SECTIONS and not section:
                sections += 1
                section = sections
            names = " ".join(NAMED.findall(tag[3]))
            suspect = _only_furniture if section and name not in SECTIONS else FURNITURE.search
            if name not in ("html", "body") and suspect(names):
                named.append((inside, bool(COMMENTARY.search(names))))
                inside = len(named) - 1
            own_header = name == "header" and section  # an article's own header has its headline
            stack.append((name, dropped or (name in DROPPED and not own_header), section, inside))
            opened[name] += 1
    close()
    furniture = _furniture(blocks, named)
    return [(text, linked, section, dropped or furniture[inside]) for text, linked, section, dropped, inside in blocks]


def main_text(page: str | None) -> str:
    """The article of an HTML page, a line per block; empty for a null, empty or text-free page.

    White space within a block, line breaks included, becomes one space. If the page marks an article
    or a main part, text outside it is dropped. Broken and cut-off markup is read as far as it goes.
    """
    blocks = _blocks(page or "")
    marked = any(section and not furniture for _, _, section, furniture in blocks)
    labels: list[bool | None] = []
    for text, linked, section, furniture in blocks:
        words = [w.strip(".,;:!?()\"'&$%#*").lower() for w in text.split()]
        stops = sum(w in STOP_WORDS for w in words)
        if furniture or (marked and not section) or (not section and linked > LINK_SHARE * len(words)):
            labels.append(False)
        elif len(words) >= LONG_WORDS and stops >= STOP_SHARE * len(words):
            labels.append(True)
        else:
            labels.append(None)
    # The nearest decided neighbour on each side, found in one sweep forward and one back.
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in order:
            section, furniture = blocks[i][2:]
            if labels[i] is None and section in last:
                near[i].append((abs(i - last[section]), not labels[last[section]]))
            elif labels[i] is not None and not furniture:
                last[section] = i
    spoken = {section for (_, _, section, _), label in zip(blocks, labels) if label}
    kept = []
    for i, (text, _, section, _) in enumerate(blocks):
        label = labels[i]
        if label is None:
            label = section not in spoken or not min(near[i])[1]
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and ``n_chars``, its length in characters."""
    keep = [c for c in keep if c not in ("text", "n_chars")]

    def extract(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                texts = [main_text(page) for page in some.column(0).to_pylist()]
                columns = [*some.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "text", "n_chars"])

    schema = pages.select(*keep).schema.add("text", "string").add("n_chars", "long")
    return pages.select(F.col(html_col).alias("_html"), *keep).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, base_dir, "pages"), "html", ["page_id", "url"])
