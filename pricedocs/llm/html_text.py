"""Main text of web pages by site wrappers: union-free regular expressions of their markup.

Pages of one host come from one template. Reading a page as a sequence of block tags and texts
and folding neighbouring repeats gives a first wrapper, such as ``article h1 #main (p #main)+ /article``.
Aligning it with the host's next page resolves each mismatch: what one side lacks becomes
optional, and a group met again becomes repeated. Texts that are the same on every page belong to
the template; the others are slots. Tasks infer wrappers for the pages they read, and the
wrappers of a host are then aligned with each other in the same way.

A host may have several templates, so each text is labelled with the part of its own page that it
stands in. The main text is the text within the page's article. On a page without one, it is what
fills the slots outside menus, headers, footers, sidebars, notices, adverts and forms.
Null html is an empty page, and an empty page has no text. A null URL is a host of its own.
"""

from __future__ import annotations

import functools
import html
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.llm.batches import prepare_session
from pricedocs.llm.urls import host_of

# Up to this many hosts, some kilobytes each at most, wrappers are sent to every executor.
SMALL_HOST_COUNT = 5_000
LONGEST_GROUP = 6
# Pages that must have the same text in a place before it belongs to the template.
TEMPLATE_PAGES = 3
# Rows of an alignment that are kept at once; the others are computed again when needed.
ALIGNED_ROWS = 256

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

# Elements that are part of a line of text; all others end it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose end matters, because they hold other blocks.
CONTAINERS = frozenset("article aside body button div dl fieldset footer form head header html main nav ol "
                       "section select table title ul".split())
BESIDE = frozenset("aside button footer form head nav select title".split())
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer "
    "header login menu nav navbar navigation newsletter notice popup promo related respond search share "
    "sidebar social sponsored subscribe toolbar widget".split())
MAIN_NAMES = frozenset("article main".split())

Unit = tuple[str, int, int]


@functools.lru_cache(maxsize=4096)
def _label(name: str, attributes: str) -> str:
    """A tag's name, with the part of the page that its names say it is."""
    words = {w for found in NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())}
    if words & BESIDE_NAMES:
        return name + ".beside"
    return name + ".main" if words & MAIN_NAMES and name in CONTAINERS else name


def _text_label(open_tags: list[str]) -> str:
    """The label of a text within these tags: in the page's article, beside it, or neither."""
    names = [tag.split(".")[0] for tag in open_tags]
    inside = [i for i, tag in enumerate(open_tags) if names[i] in MAIN_NAMES or tag.endswith(".main")]
    if any(name in BESIDE and not (name == "header" and inside and i > inside[0]) or tag.endswith(".beside")
           for i, (name, tag) in enumerate(zip(names, open_tags, strict=True))):
        return "#beside"
    return "#main" if inside else "#"


def read_page(page: str) -> tuple[tuple[str, ...], list[str]]:
    """Labels of the block tags and texts in order, and the texts, one for each label with ``#``."""
    labels, texts, line, open_tags = [], [], [], []

    def end_line() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            labels.append(_text_label(open_tags))
            texts.append(text)

    for match in TOKEN.finditer(page):
        closing, name, attributes, text = match.group(2, 3, 4, 5)
        if text:
            line.append(text)
        elif name:
            name = name.lower()
            if name == "br":
                line.append(" ")
            elif name not in INLINE:
                end_line()
                if not closing:
                    labels.append(_label(name, attributes) if attributes else name)
                    if name in CONTAINERS:
                        open_tags.append(labels[-1])
                elif name in CONTAINERS:
                    labels.append("/" + name)
                    last = next((i for i in range(len(open_tags) - 1, -1, -1)
                                 if open_tags[i].split(".")[0] == name), len(open_tags))
                    del open_tags[last:]
    end_line()
    return tuple(labels), texts


def _fold(labels: tuple[str, ...], groups: frozenset[str]) -> list[Unit]:
    """Units (label, first, end): single labels, or repeated or known groups of them as one."""
    units = [(label, i, i + 1) for i, label in enumerate(labels)]
    for width in range(1, LONGEST_GROUP + 1):
        folded, i = [], 0
        while i < len(units):
            group = [u[0] for u in units[i:i + width]]
            end = i + width
            while len(group) == width and [u[0] for u in units[end:end + width]] == group:
                end += width
            name = group[0] if width == 1 and group[0].endswith(")+") else f"({' '.join(group)})+"
            if len(group) == width and (end > i + width or name in groups):
                folded.append((name, units[i][1], units[end - 1][2]))
                i = end
            else:
                folded.append(units[i])
                i += 1
        units = folded
    return units


def aligned_places(first: list[str], second: list[str]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in both lists.

    A row is one number, whose bit i is unset where one more label of ``first`` makes the common
    subsequence longer.
    """
    start, ends = 0, min(len(first), len(second))
    while start < ends and first[start] == second[start]:
        start += 1
    same_end = 0
    while same_end < ends - start and first[-1 - same_end] == second[-1 - same_end]:
        same_end += 1
    i, j = len(first) - same_end, len(second) - same_end
    tail = [(i + k, j + k) for k in range(same_end)]
    bits: dict[str, int] = {}
    for k, label in enumerate(first[start:i]):
        bits[label] = bits.get(label, 0) | 1 << k
    every = (1 << (i - start)) - 1

    def rows_from(row: int, begin: int, end: int) -> list[int]:
        rows = [row]
        for label in second[begin:end]:
            hit = row & bits.get(label, 0)
            row = ((row + hit) | (row - hit)) & every
            rows.append(row)
        return rows

    blocks = range(start, j, ALIGNED_ROWS)
    firsts = [every]
    for begin in blocks:
        firsts.append(rows_from(firsts[-1], begin, min(begin + ALIGNED_ROWS, j))[-1])
    found = []
    for begin, row in reversed(list(zip(blocks, firsts))):
        rows = rows_from(row, begin, j)
        while j > begin and i > start:
            bit = i - start - 1
            if rows[j - begin] >> bit & 1:
                i -= 1
            else:
                j -= 1
                if rows[j - begin] >> bit & 1:
                    i -= 1
                    found.append((i, j))
        j = begin
    return [(k, k) for k in range(start)] + found[::-1] + tail


class Wrapper:
    """Items [label, optional, text, pages]: the text is set while it is the same on every page that
    fills the item, and these pages are counted up to TEMPLATE_PAGES."""

    def __init__(self, items: list[list]):
        self.items = items
        self.groups = frozenset(item[0] for item in items if item[0].endswith(")+"))
        self._chosen: dict[tuple[str, ...], list[bool]] = {}

    @classmethod
    def of_page(cls, labels: tuple[str, ...], texts: list[str], groups: frozenset[str]) -> Wrapper:
        slots = iter(texts)
        filled = [next(slots) if label[0] == "#" else None for label in labels]
        return cls([[label, False, filled[first] if end == first + 1 else None, 1]
                    for label, first, end in _fold(labels, groups)])

    def dump(self) -> str:
        return json.dumps(self.items, ensure_ascii=False)

    def repeated(self, times: int) -> Wrapper:
        """The wrapper of so many equal ones."""
        return Wrapper([[*item[:3], min(TEMPLATE_PAGES, item[3] * times)] for item in self.items])

    def aligned(self, other: Wrapper) -> Wrapper:
        """The wrapper that fits whatever either of the two fits."""
        items, a, b = [], 0, 0
        places = aligned_places([i[0] for i in self.items], [i[0] for i in other.items])
        for a_next, b_next in [*places, (len(self.items), len(other.items))]:
            items += [[x[0], True, *x[2:]] for x in self.items[a:a_next] + other.items[b:b_next]]
            if a_next < len(self.items):
                x, y = self.items[a_next], other.items[b_next]
                items.append([x[0], x[1] or y[1], x[2] if x[2] == y[2] else None, min(TEMPLATE_PAGES, x[3] + y[3])])
            a, b = a_next + 1, b_next + 1
        return Wrapper(items)

    def main_text(self, labels: tuple[str, ...], texts: list[str]) -> str:
        chosen = self._chosen.get(labels)
        if chosen is None:
            units = _fold(labels, self.groups)
            wanted = "#main" if "#main" in labels else "#"
            chosen = []
            # Within an article, all text is main text, also what every page has.
            place = {} if wanted == "#main" else {
                b: a for a, b in aligned_places([i[0] for i in self.items], [u[0] for u in units])}
            for number, (unit, first, end) in enumerate(units):
                # A text without a place in the wrapper is none of the template's.
                _, _, text, pages = self.items[place[number]] if number in place else (unit, True, None, 0)
                slot = text is None or pages < TEMPLATE_PAGES
                # One paragraph may be called a banner by chance; a row of them is beside the text.
                chosen += [slot and labels[i] == wanted
                           and not (unit[0] == "(" and labels[i - 1].endswith(".beside"))
                           for i in range(first, end) if labels[i][0] == "#"]
            if len(self._chosen) > 20_000:
                self._chosen.clear()
            self._chosen[labels] = chosen
        return "\n\n".join(text for text, kept in zip(texts, chosen, strict=True) if kept)


def _wrappers_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host among the pages that a task reads."""
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            labels, texts = read_page(page)
            known = wrappers.get(host)
            own = Wrapper.of_page(labels, texts, known.groups if known else frozenset())
            wrappers[host] = known.aligned(own) if known else own
    yield pd.DataFrame([(h, w.dump()) for h, w in wrappers.items()], columns=["host", "wrapper"])


def _wrapper_of_host(rows: pd.DataFrame) -> pd.DataFrame:
    """Align the wrappers that tasks inferred for one host; equal ones were counted together."""
    rows = rows.sort_values("wrapper")
    whole = None
    for wrapper, times in zip(rows["wrapper"], rows["times"]):
        own = Wrapper(json.loads(wrapper)).repeated(int(times))
        whole = whole.aligned(own) if whole else own
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [whole.dump()]})


def site_wrappers(pages: DataFrame) -> DataFrame:
    """Columns host and wrapper."""
    read = pages.select(host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    return (read.mapInPandas(_wrappers_of_task, "host string, wrapper string")
            .groupBy("host", "wrapper").agg(F.count("*").alias("times"))
            .groupBy("host").applyInPandas(_wrapper_of_host, "host string, wrapper string"))


@functools.lru_cache(maxsize=2048)
def _loaded(wrapper: str) -> Wrapper:
    return Wrapper(json.loads(wrapper))


def main_texts(pages: DataFrame) -> DataFrame:
    """Every page's id, URL and main text."""
    prepare_session(pages.sparkSession)
    wrappers = site_wrappers(pages).checkpoint()
    if wrappers.count() <= SMALL_HOST_COUNT:
        wrappers = F.broadcast(wrappers)

    @F.pandas_udf("string")
    def extracted(page: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([_loaded(w).main_text(*read_page(p)) for p, w in zip(page, wrapper)], dtype=object)

    return (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         host_of(F.col("url")).alias("host"))
            .join(wrappers, "host", "left")
            .select("page_id", "url", extracted("html", "wrapper").alias("text")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return (main_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))
