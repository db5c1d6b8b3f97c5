"""Extracts the main text of web pages with wrappers inferred from each host's pages.

A page is read as a stream of tokens: block-level tags and pieces of text. Repeated runs of
tokens fold into a repeated group, which gives the page's layout. A host's wrapper starts as
its commonest layout, and every other layout is aligned with it: what differs becomes an
optional group at that place, and each piece of text a slot. The result is a regular
expression without alternatives that matches all pages of the host. Each layout needs only
the commonest one to be aligned, so a host of any size is spread over all tasks.

A slot holds main text if it lies in the article, or anywhere on pages that have none, and
outside menus and the like. A text that fills the same slot on nearly all pages is a notice
of the site and goes, unless it heads text that differs from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.workspace import materialize, run_folder

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'"<>])*|[^<>]*)>""", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[^\W\d_]+")
REPEATED = re.compile(r"(.{1,6}?)\1+", re.S)

#: Tags inside a line of text; they don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose end may be left out; the next start ends them.
OPEN_ENDED = frozenset("p li dt dd tr td th option thead tbody tfoot".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
MAIN = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that hold a page's main text; names in them tell of the page, not of an aside.
HOLDERS = MAIN | {"html", "body"}
#: Tags that mark what is not main text.
ASIDE_TAGS = frozenset("head title nav header footer aside form button select menu dialog".split())
#: Words of class, id or role that mark adverts, also inside a line of text.
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts promo sponsor sponsored".split())
#: Words of class, id or role that mark other asides.
ASIDE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer header login "
    "menu modal nav navbar navigation newsletter notice notification popup related search share sharing sidebar signup social "
    "subscribe toolbar widget".split())
#: Words that say nothing of what a name means.
NEUTRAL_NAMES = frozenset("area bar block box container inner item items left links list main outer page right section site slot top unit wrap wrapper".split())

MIN_PAGES = 5
FIXED_SHARE = 0.9
SALTS = 64
MAX_BROADCAST_BYTES = 32 << 20


def is_marked(attributes: str, names: frozenset[str]) -> bool:
    """Whether a whole class, id or role consists of ``names``, such as ``ad-box`` but not ``ad-hoc``."""
    for name in (n for found in NAMES.findall(attributes.lower()) for x in found for n in x.split()):
        words = set(WORDS.findall(name)) - NEUTRAL_NAMES
        if words and words <= names:
            return True
    return False


def tokens(html: str) -> tuple[list[str], list[str]]:
    """The page's tokens and, for each, its text (empty for tags). A text token is ``#``; a
    tag with a name that marks an aside carries a ``!``. Adverts inside a line are left out."""
    kinds, texts, parts, end = [], [], [], 0
    advert, depth = "", 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            kinds.append("#")
            texts.append(text)

    for m in TOKEN.finditer(html):
        if m.start() > end and not depth:
            parts.append(html[end:m.start()])
        end = m.end()
        name = m[3]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if depth:
                depth += (-1 if m[2] else 1) * (name == advert)
            elif name == "br":
                parts.append(" ")
            elif m[4] and not m[2] and name not in ("img", "wbr") and is_marked(m[4], ADVERT_NAMES):
                advert, depth = name, 1
            continue
        depth = 0  # an advert within a line ends with its block, closed or not
        flush()
        if name in EMPTY or m[2] and name in OPEN_ENDED:
            continue
        marked = m[4] and not m[2] and is_marked(m[4], ASIDE_NAMES)
        kinds.append(f"/{name}" if m[2] else f"{name}!" if marked else name)
        texts.append("")
    if not depth:
        parts.append(html[end:])
    flush()
    return kinds, texts


def fold(kinds: list[str]) -> tuple[str, list[int]]:
    """The layout, with repeated runs of tokens written once in brackets, and for each token
    its place in the layout (counting tokens, not brackets)."""
    letters = {k: chr(i + 1) for i, k in enumerate(dict.fromkeys(kinds))}
    stream = "".join([letters[k] for k in kinds])
    layout, places, at = [], [], 0
    here = 0
    for m in REPEATED.finditer(stream):
        size = len(m[1])
        layout += kinds[at:m.start()]
        places += range(here, here + m.start() - at)
        here += m.start() - at
        layout += ["(", *kinds[m.start():m.start() + size], ")"]
        places += [here + i % size for i in range(m.end() - m.start())]
        here += size
        at = m.end()
    layout += kinds[at:]
    places += range(here, here + len(kinds) - at)
    return " ".join(layout), places


def main_slots(layout: list[str], names_count: bool = True) -> dict[int, bool]:
    """Places of the text tokens that lie where main text is expected, and whether each is a heading.

    With ``names_count``, sections marked by their names are left out.
    """
    has_main = any(k.rstrip("!") in MAIN for k in layout)
    open_tags: list[str] = []
    out, place = {}, 0
    for kind in layout:
        if kind in "()":
            continue
        names = [t.rstrip("!") for t in open_tags]
        if kind == "#":
            main = next((i for i, t in enumerate(names) if t in MAIN), None)
            # A header within the article belongs to it.
            aside = any(names_count and t != n and n not in HOLDERS or n in ASIDE_TAGS and not (n == "header" and main is not None and main < i)
                        for i, (t, n) in enumerate(zip(open_tags, names, strict=True)))
            if not aside and (main is not None or not has_main):
                out[place] = not HEADINGS.isdisjoint(names)
        elif kind[0] == "/":
            if kind[1:] in names:
                del open_tags[len(names) - 1 - names[::-1].index(kind[1:]):]
        else:
            # What a tag with an optional end holds is over when its like begins.
            if kind.rstrip("!") in OPEN_ENDED and names and names[-1] in OPEN_ENDED:
                open_tags.pop()
            open_tags.append(kind)
        place += 1
    return out


def align(wrapper: list[str], layout: list[str]) -> list[str]:
    """The node of the wrapper that each token of a layout stands for.

    A token that both have is named by its place in the wrapper. Others form an optional
    group, named by the place it comes before and the tokens in it so far.
    """
    nodes = []
    for step, a, b, c, d in SequenceMatcher(None, wrapper, layout, autojunk=False).get_opcodes():
        nodes += [str(i) for i in range(a, b)] if step == "equal" else [f"{a} {' '.join(layout[c:j + 1])}" for j in range(c, d)]
    return [n for n, kind in zip(nodes, layout, strict=True) if kind not in "()"]


@lru_cache(maxsize=256)
def slots_of(wrapper: str, layout: str) -> dict[int, tuple[str, bool]]:
    """For each place of a layout with main text, its node in the wrapper and whether it is a heading.

    Names alone never empty a page: if nothing else is left, marked sections count too.
    """
    kinds = layout.split()
    nodes = align(wrapper.split(), kinds)
    return {place: (nodes[place], heading) for place, heading in (main_slots(kinds) or main_slots(kinds, names_count=False)).items()}


def signed_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


def main_blocks(wrapper: str, html: str) -> list[dict]:
    """The pieces of a page that may be main text, in page order.

    Each has its ``text``, its ``slot`` in the wrapper, a ``key`` of both, and, if it is a
    heading, in ``heads`` the key of the next piece that is none.
    """
    kinds, texts = tokens(html)
    layout, places = fold(kinds)
    slots = slots_of(wrapper, layout)
    blocks: list[dict] = []
    following = None
    for place, text in zip(reversed(places), reversed(texts), strict=True):
        if text and place in slots:
            node, heading = slots[place]
            key = signed_hash(f"{node}\n{text}")
            blocks.append({"text": text, "slot": signed_hash(node), "key": key, "heads": following if heading else None})
            following = following if heading else key
    return blocks[::-1]


BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("slot", pa.int64()), ("key", pa.int64()), ("heads", pa.int64())]))


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fold(tokens(html.as_py())[0])[0] for html in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(found, pa.string())], names=["host", "layout"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_blocks(w.as_py(), html.as_py()) for w, html in zip(batch["wrapper"], batch["html"], strict=True)]
        prints = [signed_hash("\n".join(b["text"] for b in blocks)) for blocks in found]
        yield pa.RecordBatch.from_arrays(
            [batch["page"], batch["host"], pa.array(prints, pa.int64()), pa.array(found, BLOCKS)], names=["page", "host", "print", "blocks"])


def fixed_texts(read: DataFrame) -> DataFrame:
    """By ``host``, the ``fixed`` keys of texts that fill their slot on nearly all pages.

    Pages with the same main text count once, and at least ``MIN_PAGES`` must share a text.
    Counting is split by page, so that no text of a large host is counted by one task.
    """
    keys = F.expr("concat(transform(blocks, b -> struct(b.slot, b.key)), transform(blocks, b -> struct(b.slot, cast(null as long) as key)))")
    seen = read.select("host", "print", F.inline(keys)).groupBy("host", "slot", "key", F.pmod("print", F.lit(SALTS)).alias("salt")).agg(
        F.count_distinct("print").alias("pages"))
    counts = seen.groupBy("host", "slot", "key").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    slots = counts.where("key is null").select("host", "slot", F.col("pages").alias("all_pages"))
    return counts.where("key is not null").join(slots, ["host", "slot"]).where(F.col("pages") >= FIXED_SHARE * F.col("all_pages")).groupBy(
        "host").agg(F.collect_list("key").alias("fixed"))


def by_host(side: DataFrame, size: str) -> DataFrame:
    """Writes a table with a row for each host, and has it broadcast if its measured size allows,
    so that pages need not be shuffled to meet it. ``size`` gives the bytes of a row."""
    side = materialize(side)
    total = side.agg(F.sum(F.expr(size) + F.octet_length("host") + 64)).first()[0] or 0
    return F.broadcast(side) if total <= MAX_BROADCAST_BYTES else side


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every whole page.

    Returns a row for each row of ``pages`` (``page_id``, ``url``, ``html``; other columns are
    not read): ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded,
    white space within a block becomes one space, and blocks are joined by line feeds in
    page order. A page without main text, and a null or empty one, has an empty text. Pages
    without a host in their URL share one wrapper. An empty table gives an empty one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    raw = pages.select(F.struct("page_id", "url").alias("page"), host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    kind = raw.schema["page"].dataType.simpleString()
    layouts = raw.select("host", "html").mapInArrow(_layouts, "host string, layout string").groupBy("host", "layout").count()
    wrappers = layouts.groupBy("host").agg(F.max_by("layout", F.struct("count", "layout")).alias("wrapper"))
    blocks = (raw.join(by_host(wrappers, "octet_length(wrapper)"), "host").select("page", "host", "wrapper", "html").mapInArrow(
        _blocks, f"page {kind}, host string, print long, blocks array<struct<text string, slot long, key long, heads long>>"))
    path = run_folder(pages.sparkSession, "page-text")
    blocks.write.parquet(path)
    read = pages.sparkSession.read.parquet(path)
    # A shared heading stays if what it heads is not shared.
    stays = "fixed is null or not array_contains(fixed, b.key) or coalesce(not array_contains(fixed, b.heads), false)"
    text = F.expr(f"array_join(transform(filter(blocks, b -> {stays}), b -> b.text), '\n')")
    return read.join(by_host(fixed_texts(read), "8 * size(fixed)"), "host", "left").select("page.page_id", "page.url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet"))
