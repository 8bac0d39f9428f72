"""Main text of web pages, found by deducing each site's page template.

Elements that recur on enough pages of a host, equally often on each, were written by its template, not by an author.
They are found by equivalence classes: the occurrence vector of an element over the host's pages is summed up as one
number, and elements with equal vectors form a class. Each class that recurs is a part of the template; parts that only
some pages have, such as a notice, nest in those that all have. An element's name leaves out ids and classes that
few pages share, so that 'post-123' and 'post-124' are one slot.

A slot holds page content unless its role says otherwise (menu, footer, advert, ...), it is mostly links, or its text
is the same on all pages that have it while their other text changes. The text of the remaining slots is the page's
main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import checkpoint_root

#: Parts that each host's pages are dealt out to, so that a large site is not one task's work.
HOST_PARTS = 256

# Tags and comments that never end reach to the end of the page, so that no part of it is read twice. A quote counts only
# after '=' and only if it is closed.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements whose content is no text of the page. Those of the second kind are skipped only if they are closed.
RAW = frozenset("script style noscript textarea iframe".split())
RAW_IF_CLOSED = frozenset("template svg select button".split())
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in RAW | RAW_IF_CLOSED}
_CLASS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

#: Elements that hold other blocks; only these can be slots.
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table figure details dialog".split()
)
#: Elements that start and end a block of text.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre blockquote figcaption address hr title legend fieldset summary".split()
)
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("head nav footer aside dialog".split())
#: Elements that are no aside whatever their class, id or role.
STORY = frozenset("html body main article".split())
#: Words in a class, id or role that mark an element as something other than main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner promo sponsor sponsored nav navigation menu breadcrumb breadcrumbs footer sidebar"
    " aside cookie cookies consent notice popup modal newsletter subscribe share social related comment comments disqus"
    " form search login pagination".split()
)

#: The only ones that count in the id of an article's section: such ids are mostly made from the section's heading.
SECTION_WORDS = frozenset("comment comments disqus".split())

#: Containers nested deeper than this, as on pages that never close them, belong to the slot around them.
DEEPEST = 100

#: Stands for text outside all containers.
BARE = "-"
#: A class or id names a slot, and a slot is the template's, on this share of a host's pages and on this many pages.
RECURS_SHARE, RECURS_PAGES = 0.05, 3
#: What fewer than this share of a host's pages have can be one article under several addresses.
COMMON_SHARE = 0.25

SLOTS = "host string, page long, slot string, n long, chars long, link_chars long, text_hash long, page_chars long, page_hash long"


def _tokens(page: str) -> Iterator[tuple[int, re.Match, int]]:
    """Tags and comments in order, with where the text before each starts and where that after it does."""
    at, unclosed = 0, set()
    while m := _TOKEN.search(page, at):
        start, at = at, m.end()
        tag = (m["tag"] or "").lower()
        if tag in _RAW_END and not m["end"] and not (tag == "svg" and m["attrs"].endswith("/")):
            close = None if tag in unclosed else _RAW_END[tag].search(page, at)
            if close:
                at = close.end()
            elif tag in RAW:
                at = len(page)
            else:
                unclosed.add(tag)
        yield start, m, at


def _segments(page: str, marks: frozenset[str] | None = None, kept: frozenset[str] = frozenset()) -> Iterator[tuple[str, int, bool, str]]:
    """The page's texts in order: the slot around it, whether that is an aside (1 by its name, 2 by its tag), whether it is a link.

    A slot is the path of containers, one a line: tag, then classes and ids, of which only ``marks`` count if given.
    A '?' stands before containers whose name marks an aside, unless ``kept`` has them. An empty text marks the border
    of a block.
    """
    stack: list[tuple[str, str, int]] = []  # tag, slot, aside
    opened: Counter[str] = Counter()
    links, at = 0, 0
    here: tuple[str, int] = ("", 0)
    for start, m, at in _tokens(page):
        if m.start() > start:
            yield *here, links > 0, page[start : m.start()]
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "br":
            yield *here, False, " "
        if tag not in BLOCKS:
            continue
        yield *here, False, ""
        links = 0
        if tag not in CONTAINERS:
            continue
        if m["end"]:
            if not opened[tag]:
                continue
            while (inner := stack.pop()[0]) != tag:
                opened[inner] -= 1
            opened[tag] -= 1
        else:
            marked = [(name.lower(), "".join(value).lower()) for name, *value in _CLASS.findall(m["attrs"])] if m["attrs"] else []
            words = " ".join(value for _, value in marked)
            headed = tag == "section" and opened["article"] + opened["main"] > 0
            named = tag not in STORY and any(
                not (SECTION_WORDS if headed and name == "id" else ASIDE_WORDS).isdisjoint(re.split(r"[^a-z]+", value)) for name, value in [("", tag), *marked]
            )
            name = " ".join([f"?{tag}" if named else tag, *sorted(w for w in set(words.split()) if marks is None or w in marks)])
            slot = name if not stack else stack[-1][1] if len(stack) >= DEEPEST else f"{stack[-1][1]}\n{name}"
            aside = 2 if tag in ASIDE or (tag == "header" and not (opened["article"] or opened["main"])) else int(named and slot not in kept)
            opened[tag] += 1
            stack.append((tag, slot, max(aside, stack[-1][2] if stack else 0)))
        here = stack[-1][1:] if stack else ("", 0)
    if page[at:]:
        yield *here, links > 0, page[at:]


def _slot_rows(host: str, page: int, text: str) -> list[tuple]:
    """For each container of a page: how often it occurs, and the texts directly in it.

    The row '' stands for the page, and those that start with a space for the classes and ids on it.
    """
    slots: dict[str, list] = {}
    plain, named, last = [], [], ""
    for slot, aside, link, part in _segments(text):
        if slot != last and slot.count("\n") >= last.count("\n") + bool(last):
            slots.setdefault(slot, [0, 0, 0, []])[0] += 1
        last = slot
        if aside < 2 and (part := part.strip()):
            s = slots.setdefault(slot, [1, 0, 0, []])
            s[1] += len(part)
            s[2] += len(part) * link
            s[3].append(part)
            (named if aside else plain).append(part)
    texts = plain or named
    whole = sum(map(len, texts)), xxhash.xxh3_64_intdigest("\n".join(texts)) >> 1
    marks = {m for slot in slots for m in slot.rpartition("\n")[2].split(" ")[1:]}
    rows = [(host, page, k or BARE, n, c, lc, xxhash.xxh3_64_intdigest("\n".join(t)) >> 1, *whole) for k, (n, c, lc, t) in slots.items()]
    return rows + [(host, page, k, 1, 0, 0, 0, 0, 0) for k in ("", *(f" {m}" for m in marks))]


def main_text(page: str | None, fixed: frozenset[str] = frozenset(), marks: frozenset[str] | None = None, kept: frozenset[str] = frozenset()) -> str:
    """Main text of one page, one line a block, '' if there is none.

    Text directly in a slot named in ``fixed`` is left out; slots inside it count on their own. ``marks`` are the classes
    and ids that slot names have, and ``kept`` the slots that hold main text in spite of their name.
    """
    blocks, open_block = [], []
    for slot, aside, _, part in _segments(page or "", marks, kept):
        if not part:
            blocks.append("".join(open_block))
            open_block = []
        elif not aside and (slot or BARE) not in fixed:
            open_block.append(part)
    blocks.append("".join(open_block))
    lines = (_SPACE.sub(" ", html.unescape(b)).strip() for b in blocks)
    return "\n".join(x for x in lines if x)


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """What ``main_text`` needs to know of each host: (host, fixed, marks, kept)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [r for h, i, t in zip(b["host"], b["page"], b["html"], strict=True) if t for r in _slot_rows(h, i, t)]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in SLOTS.split(", ")])

    source = pages.select(_host(url).alias("host"), F.xxhash64(F.col(url), F.col(page)).alias("page"), F.col(page).alias("html"))
    sums = [F.sum(c).alias(c) for c in ("chars", "link_chars", "page_chars")]
    # sums of vectors are the vectors of joined slots
    tokens = source.mapInPandas(rows, SLOTS).groupBy("host", "slot").agg(
        F.sum(F.xxhash64("page").cast("decimal(20,0)") * F.col("n").cast("decimal(10,0)")).cast("decimal(38,0)").alias("vector"),
        F.count("*").alias("pages"),
        *sums,
        *[f(c).alias(f"{name}_{c}") for c in ("n", "text_hash", "page_hash") for name, f in (("min", F.min), ("max", F.max))],
    )
    # used several times below, and far smaller than the pages
    checkpoint_root(pages.sparkSession)
    tokens = tokens.checkpoint()
    enough = F.least("pages", F.greatest(F.lit(RECURS_PAGES), F.ceil(F.col("pages") * RECURS_SHARE)))
    hosts = tokens.where("slot = ''").select("host", F.col("pages").alias("all_pages"), enough.alias("enough"))
    marks = tokens.where("slot like ' %'").join(hosts, "host").where("pages >= enough").groupBy("host").agg(F.collect_set(F.substring("slot", 2, 1_000_000)).alias("marks"))
    hosts = hosts.join(marks, "host", "left").withColumn("marks", F.coalesce("marks", F.array().cast("array<string>")))

    def general(container: F.Column) -> F.Column:
        return F.array_join(F.filter(F.split(container, " "), lambda m, i: (i == 0) | F.array_contains("marks", m)), " ")

    slots = tokens.where("slot <> '' and slot not like ' %'").join(hosts, "host")
    slots = slots.withColumn("slot", F.array_join(F.transform(F.split("slot", "\n"), general), "\n")).groupBy("host", "slot", "all_pages", "enough").agg(
        F.sum("vector").cast("decimal(38,0)").alias("vector"),
        F.sum("pages").alias("pages"),
        *sums,
        (F.min("min_n") == F.max("max_n")).alias("even"),
        (F.min("min_text_hash") != F.max("max_text_hash")).alias("changes"),
        (F.min("min_page_hash") != F.max("max_page_hash")).alias("page_changes"),
    )
    classes = slots.groupBy("host", "vector").agg((F.sum("chars") * 2 > F.max("page_chars")).alias("most"))
    rare = F.col("pages") < F.col("all_pages") * COMMON_SHARE
    template = slots.join(classes, ["host", "vector"]).where(F.col("even") & (F.col("chars") > 0) & (F.col("pages") >= F.col("enough")) & ~(rare & F.col("most")))
    # links in an article that only some pages have are its author's
    own = (F.col("pages") < F.col("all_pages")) & F.col("slot").rlike(r"(^|\n)\??(article|main)\b")
    fixed = template.where(((F.col("link_chars") * 2 > F.col("chars")) & ~own) | (F.col("page_changes") & ~F.col("changes")))
    fixed = fixed.groupBy("host").agg(F.sort_array(F.collect_set("slot")).alias("fixed"))
    # a container that holds most of the text that changes is no aside, whatever its name
    words, parts = F.col("chars") - F.col("link_chars"), F.split("slot", "\n")
    # where nothing changes, as on a host's only page, all text counts
    counted = slots.select("host", "slot", words.alias("all_words"), F.when(F.col("changes"), words).otherwise(0).alias("words"))
    story = F.col("slot").rlike(r"(^|\n)(article|main)\b") & ~F.col("slot").contains("?")
    whole = counted.groupBy("host").agg(F.sum("words").alias("host_words"), F.sum("all_words").alias("host_all"), F.max(story & (F.col("all_words") > 0)).alias("has_story"))
    around = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda k: F.startswith(F.element_at(parts, k), F.lit("?")))
    inside = counted.where(F.col("slot").contains("?")).withColumn("slot", F.explode(F.transform(around, lambda k: F.array_join(F.slice(parts, 1, k), "\n"))))
    inside = inside.groupBy("host", "slot").agg(F.sum("words").alias("words"), F.sum("all_words").alias("all_words")).join(whole, "host")
    most = F.when(F.col("host_words") > 0, F.col("words") * 2 > F.col("host_words")).otherwise(F.col("all_words") * 2 > F.col("host_all"))
    # next to an article, a container with such a word alone as its class or id is an aside however long it is: comments
    plain = F.col("slot").rlike(rf"\n[^\n]* ({'|'.join(sorted(ASIDE_WORDS))})( [^\n]*)?$")
    kept = inside.where(most & ~(F.col("has_story") & plain)).groupBy("host").agg(F.collect_set("slot").alias("kept"))
    return hosts.select("host", "marks").join(fixed, "host", "left").join(kept, "host", "left").where("fixed is not null or kept is not null")


def extract_text(pages: DataFrame, page: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """Add the main text of each page. Null, empty or text-free pages get ''; all other columns stay."""
    known = ("fixed", "marks", "kept")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for htmls, *sites in batches:
            out = []
            for h, fixed, marks, kept in zip(htmls, *sites, strict=True):
                none = frozenset()
                out.append(main_text(h) if fixed is None and kept is None else main_text(h, frozenset(none if fixed is None else fixed), frozenset(marks), frozenset(none if kept is None else kept)))
            yield pd.Series(out, dtype=object)

    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    sites = site_templates(pages, page, url).select(F.col("host").alias("_host"), *[F.col(c).alias(f"_{c}") for c in known], parts.alias("_of"))
    placed = pages.withColumn("_at", _host(url)).withColumn("_part", F.pmod(F.xxhash64(F.col(f"`{url}`"), F.col(f"`{page}`")), F.lit(HOST_PARTS)).cast("int"))
    joined = placed.join(sites, (F.col("_at") == F.col("_host")) & (F.col("_part") == F.col("_of")), "left")
    return joined.withColumn(into, text(F.col(f"`{page}`"), *[F.col(f"_{c}") for c in known])).drop("_at", "_host", "_part", "_of", *[f"_{c}" for c in known])
