"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of elements, named by tag and
class. A branch matters if pages differ in it: in its layout (which children
it has) or in its content (text blocks that few pages share). Menus, notices
and footers repeat, so their entropy is low, and each page loses them. The
article is declared by its element, or it is the branch that holds most of what
a page has for itself; within it headings, paragraphs and lists may recur. Adverts
and reader comments differ from page to page as articles do; they are told by
what their elements are called, as is an article that says so. A name says
nothing about an element that holds the article: it may tell of the layout.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import saved

# Branches under this importance (0 to 1) are removed.
LEAST = 0.3
# How much of a branch's importance is its layout's; the rest is its content's.
LAYOUT = 0.2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|select|title|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that may hold a whole article.
_BOXES = frozenset("html body div section main article form table tbody tr td center fieldset".split())
# An element that an opening tag of the same kind ends.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())
_NOISE_TAGS = frozenset("head nav footer aside form button dialog menu".split())
_NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|header|cookies?|consent|notices?|popup|modal"
    r"|newsletter|subscribe|share|social|related|comments?|replies|respond|disqus)(?=$|[\s_-])", re.I)
# Noise names that also describe the layout of what is around the article.
_LAYOUT_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|header)(?=$|[\s_-])", re.I)
# Names such as no-sidebar or has-comments tell what a page has, not what the element is.
_MODIFIERS = re.compile(r"(?:^|(?<=\s))(?:no|has|with|without|hide|show)[_-]\S+", re.I)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|article-body|post-content|entry-content)(?=$|\s)", re.I)


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """(path, text) of each block of a page in order; the path names the elements around it."""
    page = page or ""
    found: list[tuple[tuple[str, ...], str]] = []
    tags: list[str] = []
    path: list[str] = []
    pieces: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((tuple(n for t, n in zip(tags, path) if t not in _INLINE), text))

    def leave(depth: int) -> None:
        close()
        del tags[depth:], path[depth:]

    at = 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            pieces.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if match[2]:
            if tag in tags:
                depth = len(tags) - 1 - tags[::-1].index(tag)
                if tag in _INLINE:
                    if all(t in _INLINE for t in tags[depth:]):
                        del tags[depth:], path[depth:]
                else:
                    leave(depth)
        elif tag in _VOID:
            if tag in ("br", "hr"):
                close()
        else:
            if tag not in _INLINE:
                close()
                blocks_open = [i for i, t in enumerate(tags) if t not in _INLINE]
                if blocks_open and tags[blocks_open[-1]] == "p" or blocks_open and tag in _SIBLINGS and tags[blocks_open[-1]] == tag:
                    leave(blocks_open[-1])
            names = sorted(_NAMES.findall(match[4]), key=lambda n: n[0].lower() == "id") if match[4] else []
            tags.append(tag)
            path.append(f"{tag}.{' '.join('# ' * (n[0].lower() == 'id') + (n[1] or n[2] or n[3]) for n in names)}" if names else tag)
    pieces.append(page[at:])
    close()
    return found


@lru_cache(1 << 14)
def _branches(path: tuple[str, ...]) -> tuple[int, ...]:
    """Numbers of the branches that a path leads through, 0 for the elements around the whole page.

    Ids and names with digits tell of one page, so pages are merged without them.
    """
    found, branch = [], ""
    for i, element in enumerate(path):
        tag, _, names = element.partition(".")
        if i < 2 and tag in ("html", "body"):
            found.append(0)
            continue
        words = [w for w in names.partition("#")[0].split() if not re.search(r"\d", w)]
        branch += f"/{tag}.{' '.join(words)}"
        found.append(xxhash.xxh3_64_intdigest(branch.encode("utf-8", "replace")) - (1 << 63))
    return tuple(found)


@lru_cache(1 << 14)
def role(element: str) -> int:
    """1 for an element that calls itself the article, -1 for one that says it's something else, else 0."""
    tag, _, names = element.partition(".")
    if tag in ("article", "main"):
        return 1
    if tag in ("html", "body"):
        return 0
    if tag in _NOISE_TAGS or names and _NOISE_NAMES.search(_MODIFIERS.sub("", names)):
        return -1
    return int(bool(names and _MAIN_NAMES.search(names)))


@lru_cache(1 << 14)
def _may_enclose(element: str, declared: bool) -> bool:
    """Whether an element that is noise by name may hold the article, which is ``declared`` in it or not."""
    tag, _, names = element.partition(".")
    if tag in _NOISE_TAGS and tag != "form":
        return False
    return declared or not _NOISE_NAMES.search(_LAYOUT_NAMES.sub(" ", _MODIFIERS.sub("", names)))


def _roles(found: list[tuple[tuple[str, ...], str]], low: dict[int, int]) -> list[list[int]]:
    """The role of each element around each block, with 0 for noise names of elements that enclose the article.

    An element encloses it if the text in it, without noise further inside,
    is longer than all text outside of noise, and no article is declared there.
    Comments and the like may hold long articles too, so where a name speaks of
    them, the headline has to be inside, or nothing outside.
    """
    roles = [[role(e) for e in path] for path, _ in found]
    while True:
        free, inside, headed = 0, {}, set()
        for (path, text), own in zip(found, roles):
            article = own.index(1) if 1 in own else len(own)
            if -1 not in own[:article]:
                if article < len(own):
                    return roles
                free += len(text) * (not any(b in low for b in _branches(path)))
            elif all(r != -1 or _may_enclose(e, i < article < len(own)) for i, (e, r) in enumerate(zip(path, own))):
                outer = path[:own.index(-1) + 1]
                if not any(b in low for b in _branches(path)[len(outer):]):
                    inside[outer] = inside.get(outer, 0) + len(text)
                    if _may_enclose(outer[-1], False) or path[-1].partition(".")[0] == "h1":
                        headed.add(outer)
        outer = max((o for o in inside if o in headed or not free), key=inside.get, default=None)
        if outer is None or inside[outer] <= free:
            return roles
        for (path, _), own in zip(found, roles):
            if path[:len(outer)] == outer:
                own[len(outer) - 1] = 0


def _main_block(found: list[tuple[tuple[str, ...], str]], roles: list[list[int]], low: dict[int, int]) -> tuple[str, ...]:
    """Path of the innermost box that holds most of the page's own text, for a page that declares no article.

    Text of a listed branch that n pages have is each page's own to an n-th.
    """
    own: dict[tuple[str, ...], float] = {}
    for (path, text), around in zip(found, roles):
        if -1 not in around and "header" not in path:
            size = len(text) / max([low[b] for b in _branches(path) if b in low], default=1)
            inner = next((i for i, e in enumerate(path) if e.partition(".")[0] not in _BOXES), len(path))
            for i in range(inner + 1):
                own[path[:i]] = own.get(path[:i], 0) + size
    return max((box for box, size in own.items() if 2 * size > own[()]), key=len, default=())


def _separate(found: list[tuple[tuple[str, ...], str]], articles: list[int | None], low: dict[int, int]) -> set[int]:
    """Listed branches of articles that are boxes of their own, not part of the article's flow.

    Headings, paragraphs, lists and tables are flow, and so is a box of
    headings only, or one without which the article has headings only.
    """
    boxes, flows = set(), False
    for (path, _), article in zip(found, articles):
        if article is None or re.match(r"h[1-6]\b", path[-1] if path else ""):
            continue
        own = {b for e, b in list(zip(path, _branches(path)))[article + 1:] if b in low and e.startswith(("div.", "section"))}
        boxes |= own
        flows |= not own
    return boxes if flows else set()


def main_text(page: str | None, low: dict[int, int]) -> str:
    """The page's text without branches that are noise by name or listed in ``low``, with the number of pages that have them.

    If an element calls itself the article, only articles are returned.
    Otherwise the article is the box with most of the page's own text, and
    text outside of it stays unless it is listed; the page's only headline stays anyway. Of an
    article's listed branches only separate boxes are removed. An article that
    is listed itself, as where a site has the same one on several pages,
    loses only what is noise by name.
    """
    found = blocks(page)
    roles = _roles(found, low)
    articles = [r.index(1) if 1 in r and -1 not in r else None for r in roles]
    declared = any(a is not None for a in articles)
    if not declared:
        kept = [-1 not in r and "header" not in path for (path, _), r in zip(found, roles)]
        box = _main_block(found, roles, low)
        articles = [len(box) - 1 if keep and path[:len(box)] == box else None for (path, _), keep in zip(found, kept)]
        headlines = [i for i, ((path, _), keep) in enumerate(zip(found, kept)) if keep and path and path[-1].partition(".")[0] == "h1"]
    boxes = _separate(found, articles, low)
    texts = []
    for i, ((path, text), article) in enumerate(zip(found, articles)):
        branches = _branches(path)
        if article is not None:
            listed = article >= 0 and branches[article] in low
            if listed or not any(b in boxes for b in branches[article + 1:]):
                texts.append(text)
        elif not declared and kept[i] and (headlines == [i] or not any(b in low for b in branches)):
            texts.append(text)
    return " ".join(texts)


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))


def style_tree(pages: DataFrame) -> DataFrame:
    """``host``, ``branch``, ``pages`` and ``importance`` of every branch in the merged pages (columns ``host``, ``html``).

    Exact copies of a page count once. A branch that only one page has is
    fully important.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                whole, layouts = zlib.crc32((page or "").encode("utf-8", "replace")), {}
                for path, text in blocks(page):
                    digest = zlib.crc32(text.encode("utf-8", "replace"))
                    branches = _branches(path)
                    for i, branch in enumerate(branches):
                        if branch:
                            rows.add((host, branch, False, digest, whole))
                            layouts.setdefault(branch, []).append(branches[i + 1] if i + 1 < len(path) else 0)
                rows |= {(host, b, True, zlib.crc32(repr(list(dict.fromkeys(c))).encode()), whole) for b, c in layouts.items()}
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "branch", "layout", "digest", "page"])

    seen = pages.select("host", "html").mapInArrow(run, "host string, branch long, layout boolean, digest long, page long").distinct()
    each = seen.groupBy("host", "branch", "layout", "digest").agg(F.count("*").alias("n"))
    # Sums of n and n log n give both entropies, so a branch with very many texts is summed up before the shuffle.
    repeats = F.col("n") * F.log("n")
    sums = [f(F.when(F.col("layout") == layout, x)).alias(name) for name, layout, f, x in (
        ("pages", True, F.sum, F.col("n")), ("layouts", True, F.sum, repeats), ("blocks", False, F.sum, F.col("n")), ("texts", False, F.sum, repeats))]
    tree = each.groupBy("host", "branch").agg(*sums)
    most = F.log("pages")
    # A block on n of the pages is spread with entropy log n: none for a block of one page, all for one that all have.
    importance = LAYOUT * (1 - F.col("layouts") / F.col("pages") / most) + (1 - LAYOUT) * (1 - F.col("texts") / F.col("blocks") / most)
    return tree.select("host", "branch", "pages", F.when(F.col("pages") == 1, 1.0).otherwise(importance).alias("importance"))


def extract(pages: DataFrame, least: float = LEAST) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page (columns ``page_id``, ``url``, ``html``).

    A NULL or empty page gives an empty text; pages without a host form a
    site of their own. Repeated rows are pages of their own, each with its
    text, but count once for their site. An empty table gives no rows; other
    columns are never read.
    """
    hosted = pages.select("page_id", "url", "html", _host().alias("host"))
    listed = style_tree(hosted).where(F.col("importance") < least)
    low = saved(listed.groupBy("host").agg(F.collect_list(F.struct("branch", "pages")).alias("low")), "low-branches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, {b["branch"]: b["pages"] for b in branches or ()}) for page, branches in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return hosted.join(low, "host", "left").select("page_id", "url", "html", "low").mapInArrow(
        run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
