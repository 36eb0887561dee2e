"""Extract the article text of web pages by the templates that their hosts fill in.

Pages of one host come from a template.  Its tokens (containers, and texts that stand in them)
occur on the same pages equally often, so tokens with the same occurrence vector form a class.
Classes that enough pages share and whose containers lie in one another make up the host's
template.  What a template leaves open are slots; a slot's place tells whether it holds the article
or a menu, an advert and the like.  The texts of the article's slots are the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import Remembered, prepare_session
from tidewater.session import stable
from tidewater.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?:textarea|iframe)\b(?:[^>"']|"[^"]*"|'[^']*')*+>(?<=/>)
    |<(?P<raw>script|style|textarea|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?]?[a-z\[][^>]*>""", re.S | re.I | re.X)
#: What a page's end cuts off: comments and elements whose content isn't text.
CUT_OFF = re.compile(r"(?:<!--|<(?:script|style|textarea|iframe)\b).*", re.S | re.I)
CONTAINERS = frozenset("html head body header footer nav aside main article section div form ul ol dl "
                       "table figure details dialog menu title".split())
BREAKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre br hr "
                                "address figcaption summary fieldset legend".split())
#: Elements without content, and those that end where the next one of their kind begins.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REPEATED = frozenset("p li dt dd tr td th option".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements inside a line of text whose own text isn't part of it.
UNREAD = frozenset("button noscript select svg template".split())
#: Containers that never hold the article.
OUTSIDE = frozenset("head title nav aside footer form dialog menu".split())
#: Words in names of such elements, and words that may stand beside them in a name.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter "
    "notice notices popup promo related replies reply search share sharing sidebar social sponsor "
    "sponsored subscribe widget".split())
LAYOUT_NAMES = frozenset(
    "area articles bar block blocks body bottom box button buttons container content first form group header icons "
    "inner item items last left link links list main outer page panel posts right row section side signup site "
    "stories top wrap wrapper".split())


class Place(NamedTuple):
    """A container by the path of open containers that leads to it, as a ``mark`` of fixed length.

    ``above`` is the mark of the container around it; ``readable`` says if its text can belong to an
    article, and ``article`` if it lies in an article element.
    """

    mark: str
    above: str
    readable: bool
    article: bool


Block = tuple[Place, str]  # the place in the page, the text
PAGE = Place("", "", True, False)


def beside_article(more: str) -> bool:
    """Whether an element's names say that it stands beside the article, such as an advert.

    A whole name counts: ``share-buttons`` does, ``share-price`` doesn't.
    """
    for value in NAMED.findall(more):
        for name in value.strip("\"'").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | LAYOUT_NAMES:
                return True
    return False


def place_below(above: Place, name: str, more: str) -> Place:
    own = "".join("." + value.strip("\"'") for value in NAMED.findall(more))
    own = re.sub(r"[\s/]+", ".", re.sub(r"\d+", "0", own.lower()))
    mark = blake2b(f"{above.mark}/{name}{own}".encode(), digest_size=8).hexdigest()
    text = name in ("html", "body", "main", "article")
    aside = name in OUTSIDE or (name == "header" and not above.article) or (not text and beside_article(more))
    return Place(mark, above.mark, above.readable and not aside, above.article or name in ("main", "article"))


def cut_off(tag: re.Match) -> bool:
    """Whether a comment, or an element whose content isn't text, has no end."""
    if tag["raw"]:
        return not re.search(rf"</{tag['raw']}\s*>\Z", tag[0], re.I)
    return tag[0].startswith("<!--") and not tag[0].endswith("-->")


class OpenElements(list):
    """Open elements, the innermost last; closing one closes those inside it."""

    def __init__(self):
        super().__init__()
        self.names = Counter()

    def open(self, name: str, place: Place | None = None) -> None:
        self.append((name, place))
        self.names[name] += 1

    def close(self, name: str) -> bool:
        if not self.names[name]:
            return False
        closed = None
        while closed != name:
            closed = self.pop()[0]
            self.names[closed] -= 1
        return True


def page_blocks(html: str, below: Callable[[tuple[Place, str, str]], Place] | None = None) -> tuple[list[Place], list[Block]]:
    """The places of all containers and the texts between block-level tags, in page order.

    Elements that aren't read, by kind or by name, don't interrupt the text around them.  One that is
    never closed ends with the element around it.  ``below`` may remember the places met before.
    """
    below = below or (lambda step: place_below(*step))
    places, blocks, parts, at = [], [], [], 0
    stack, unread, here = OpenElements(), OpenElements(), PAGE

    def close_block() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append((here, text))
        parts.clear()

    whole = html.rfind(">") + 1  # no tag ends behind it, so none is looked for
    tag = None
    for tag in TAG.finditer(html, 0, whole):
        if tag.start() > at and not unread:
            parts.append(html[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name, more = tag["name"].lower(), tag["more"]
        if unread:
            if tag["end"]:
                if unread.close(name) or name not in BREAKS:
                    continue
            elif len(unread) > 1 or not (name == unread[0][0] in REPEATED or (unread[0][0] == "p" and name in BREAKS)):
                if name not in EMPTY and not more.endswith("/"):
                    unread.open(name)
                continue
            unread = OpenElements()
        if name in BREAKS:
            close_block()
        if name in CONTAINERS:
            if not tag["end"]:
                stack.open(name, here := below((here, name, more)))
                places.append(here)
            elif stack.close(name):
                here = stack[-1][1] if stack else PAGE
        elif not (tag["end"] or name in EMPTY or more.endswith("/")):
            if name in UNREAD or ("=" in more and beside_article(more)):
                unread.open(name)
    if not unread:
        rest = "" if tag and at == whole and cut_off(tag) else CUT_OFF.sub("", html[whole:])
        parts += [html[at:whole], rest]
    close_block()
    return places, blocks


def article_slots(places: Iterable[Place]) -> set[str]:
    """The places whose texts make up the article: those in an article element, if there is any."""
    readable = [place for place in places if place.readable]
    return {place.mark for place in readable if place.article} or {place.mark for place in readable}


def place_token(place: Place) -> str:
    return f"{place.mark} {place.above or '-'} {place.readable:d}{place.article:d}"


def text_mark(block: Block) -> str:
    return f"{block[0].mark}#{crc32(block[1].encode()):08x}"


def page_marks(pages: DataFrame) -> DataFrame:
    """Tokens by host with the number of pages that have them and two sums that stand for their
    occurrence vectors: equal vectors have equal sums, others differ but by a rare accident.

    ``chars`` sums the token's own text over these pages and ``around`` all their text that may
    belong to an article.  ``pages`` has the columns ``host``, ``page`` (a hash of the page) and
    ``html``.
    """
    sums = ["pages", "vector1", "vector2", "chars", "around"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        below = Remembered(lambda step: place_below(*step), 50_000).__getitem__
        for batch in batches:
            totals: dict[tuple[str, str], list[int]] = {}
            for host, page, html in zip(batch["host"], batch["page"], batch["html"], strict=True):
                places, blocks = page_blocks(html, below)
                marks = Counter(map(place_token, places))
                texts = {text_mark(b): len(b[1]) for b in blocks if b[0].readable}
                marks.update(texts.keys())
                around = sum(len(text) for place, text in blocks if place.readable)
                for mark, times in marks.items():
                    total = totals.setdefault((host, mark), [0] * 5)
                    total[0] += 1
                    total[1] += crc32(b"%d:%d" % (page, times))
                    total[2] += crc32(b"%d;%d" % (times, page))
                    total[3] += texts.get(mark, 0)
                    total[4] += around
            yield pd.DataFrame([(*key, *total) for key, total in totals.items()],
                               columns=["host", "mark", *sums])

    counted = pages.mapInPandas(count, "host string, mark string, " + ", ".join(f"{c} long" for c in sums))
    return counted.groupBy("host", "mark").agg(*[F.sum(c).alias(c) for c in sums])


def deduce_templates(pages: DataFrame, support: float = 0.05) -> DataFrame:
    """For each host its template: places and fixed texts, as one string with a line for each.

    A class counts if at least two pages and ``support`` of the host's pages have it.  Texts count
    if their class also has a container: a sentence that merely recurs belongs to the pages.
    Texts that make up half of their pages or more are no template: these pages are copies.
    """
    marks = page_marks(pages)
    sizes = pages.groupBy("host").agg(F.count("*").alias("total"))
    classes = (marks.where("pages > 1").join(sizes, "host").where(F.col("pages") >= support * F.col("total"))
               .groupBy("host", "vector1", "vector2")
               .agg(F.collect_list("mark").alias("marks"), (2 * F.sum("chars") >= F.max("around")).alias("copies"))
               .where(F.exists("marks", lambda m: ~m.contains("#")))
               .withColumn("marks", F.filter("marks", lambda m: ~F.col("copies") | ~m.contains("#"))))
    return classes.groupBy("host").agg(
        F.array_join(F.sort_array(F.flatten(F.collect_list("marks"))), "\n").alias("template"))


def read_template(template: str) -> tuple[set[str], set[str], set[str]]:
    """All places of a template, those of its article slots, and its fixed texts.

    A place counts if the one around it belongs to the template too.
    """
    marks = template.split("\n") if template else []
    tokens = [mark.split(" ") for mark in marks if "#" not in mark]
    known = {mark for mark, _, _ in tokens} | {"-"}
    nested = [Place(mark, above, flags[0] == "1", flags[1] == "1") for mark, above, flags in tokens if above in known]
    return {place.mark for place in nested}, article_slots([PAGE, *nested]), {m for m in marks if "#" in m}


def article_text(html: str, template: tuple[set[str], set[str], set[str]],
                 below: Callable[[tuple[Place, str, str]], Place] | None = None) -> str:
    """The texts in the article slots, one block a line.

    A page that has none of its host's article slots serves as its own template.
    """
    places, blocks = page_blocks(html, below)
    known, slots, fixed = template
    if slots.isdisjoint(place.mark for place in places):
        known = {place.mark for place in places}
        slots = article_slots([PAGE, *places])
    slot = {"": ""}  # the innermost place of the template around each place
    for place in places:
        slot[place.mark] = place.mark if place.mark in known else slot[place.above]
    return "\n".join(text for place, text in blocks if place.readable and slot[place.mark] in slots
                     and (not fixed or text_mark((place, text)) not in fixed))


def extract_articles(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                     html_column: str = "html") -> DataFrame:
    """The article text of every page from its whole markup, and its length in code points.

    A null page counts as empty and has an empty text.  Pages without a host share one template.
    Hosts may be of any size: only sums by token are gathered, and the small templates go to where
    the pages are.
    """
    prepare_session(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[A-Za-z]+://([^/?#]+)", 1))
    read = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    page = F.xxhash64("id", "url").alias("page")
    templates = stable(deduce_templates(read.select("host", page, "html")))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Remembered(read_template, 1000)
        below = Remembered(lambda step: place_below(*step), 50_000).__getitem__
        for batch in batches:
            texts = [article_text(html, templates[template or ""], below)
                     for html, template in zip(batch["html"], batch["template"], strict=True)]
            yield batch[["id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    id_type = pages.schema[id_column].dataType.simpleString()
    found = (read.join(templates, "host", "left").select("id", "url", "html", "template")
             .mapInPandas(extract, f"id {id_type}, url string, text string, n_chars long"))
    return found.withColumnsRenamed({"id": id_column, "url": url_column})


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every crawled page."""
    return extract_articles(read_table(spark, tables, "pages"))
