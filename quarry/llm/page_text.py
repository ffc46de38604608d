"""Main text of web pages by consensus paths of their hosts.

Pages of a host share a template, so the place of the main text is settled by vote. First every
page scores its containers (by the text they hold outside menus, notices and the like) and votes for
the best ones under a generalised path: tags with their first class, digits dropped. Spark adds up
the votes by host. Then each page is read again and yields the text of the host's best-voted
container that it has; a page without any of them uses its own best.

Null and empty pages, and pages without text, give an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.workers import map_batches

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is not markup, or never text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg math object select option button canvas audio video".split())
RAW_END = {tag: re.compile(f"</{tag}", re.I | re.A) for tag in RAW}
CONTAINERS = frozenset("html body main article section div table tbody tr td th ul ol dl li dd dt figure header footer nav aside form fieldset details center".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("nav footer aside form fieldset".split())
# Words in a class, id or role that mark parts beside the main text.
BESIDE = frozenset(("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                    "dialog disclaimer disqus footer gdpr header login menu menubar modal nav navbar navigation newsletter notice "
                    "notification pager pagination popup promo promotion related replies reply respond search share sharing sidebar "
                    "signup social sponsor sponsored subscribe toolbar widget").split())
WORD = re.compile(r"[a-z]+")
VOTES, PATHS = 3, 8
# Hosts whose paths are broadcast to the pages; with more, pages and paths are joined by shuffle.
MAX_BROADCAST = 200_000


class Container:
    """A structural element: its path, the text found directly in it and its inner containers."""

    __slots__ = ("path", "parts", "beside", "tag", "inner")

    def __init__(self, path: str, tag: str, beside: bool) -> None:
        self.path, self.tag, self.beside = path, tag, beside
        self.parts: list[str | Container] = []
        self.inner: list[Container] = []

    def text(self) -> str:
        """All text inside, white space as single spaces, without the parts beside the main text."""
        found: list[str] = []
        open_parts = [iter(self.parts)]
        while open_parts:
            part = next(open_parts[-1], None)
            if part is None:
                open_parts.pop()
                found.append(" ")
            elif isinstance(part, str):
                found.append(part)
            elif not part.beside:
                found.append(" ")
                open_parts.append(iter(part.parts))
        return " ".join("".join(found).split())


def _is_beside(tag: str, names: list[str], in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main"):
        return False
    words = {word for name in names for word in WORD.findall(name)}
    return bool(words & BESIDE) and not (tag == "article" and not words & {"comment", "comments", "reply"})


def containers(page: str) -> list[Container]:
    """The containers of a page in order; the first is the page itself."""
    root = Container("", "", False)
    found, stack, at = [root], [root], 0
    while match := TAG.search(page, at):
        if match.start() > at:
            stack[-1].parts.append(html.unescape(page[at:match.start()]))
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in RAW and not match[1]:
            if end := RAW_END[tag].search(page, at):
                at = end.start()
            continue
        if tag in INLINE:
            continue
        if tag not in CONTAINERS:
            stack[-1].parts.append(" ")
        elif match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            stack[-1].parts.append(" ")
        elif not match[3].endswith("/"):
            names = [next(filter(None, groups), "").lower() for groups in NAMES.findall(match[3])] if match[3] else []
            first = re.sub(r"\d+", "", names[0].split()[0]) if names and names[0].split() else ""
            if tag in ("li", "td", "th", "tr", "dd", "dt") and stack[-1].tag == tag:
                stack.pop()
            above = stack[-1]
            box = Container(f"{above.path}/{tag}" + (f".{first}" if first else ""), tag,
                            _is_beside(tag, names, any(c.tag == "article" for c in stack)))
            above.parts.append(box)
            above.inner.append(box)
            found.append(box)
            stack.append(box)
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    return found


def scores(boxes: list[Container]) -> dict[str, float]:
    """Score by path. A container counts its own text and nine tenths of its inner containers' score,
    so one that only wraps another scores less, and one that joins several scores more."""
    by_box: dict[int, float] = {}
    by_path: dict[str, float] = {}
    for box in reversed(boxes):
        own = 0.0 if box.beside else sum(len(p.strip()) for p in box.parts if isinstance(p, str)) + 0.9 * sum(by_box[id(c)] for c in box.inner)
        by_box[id(box)] = own
        if own:
            by_path[box.path] = by_path.get(box.path, 0.0) + own
    return by_path


def _best(by_path: dict[str, float], n: int) -> list[str]:
    return sorted(by_path, key=lambda p: (-by_path[p], p))[:n]


def _votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes by host and path: the best container of a page counts 1, the next ones less."""
    for batch in batches:
        votes: dict[tuple[str | None, str], float] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            by_path = scores(containers(page or ""))
            best = _best(by_path, VOTES)
            for path in best:
                votes[host, path] = votes.get((host, path), 0.0) + (by_path[path] / by_path[best[0]]) ** 4
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                                          pa.array([round(v * 1000) for v in votes.values()], pa.int64())], names=["host", "path", "votes"])


def main_text(page: str | None, paths: list[str] | None) -> str:
    """Text of the first of ``paths`` that the page has with text in it, else of its own best container."""
    boxes = containers(page or "")
    by_path = scores(boxes)
    for path in [*(p for p in paths or () if p in by_path), *_best(by_path, 1)]:
        chosen = [b for b in boxes if b.path == path and not b.beside]
        if text := " ".join(filter(None, (b.text() for b in chosen))):
            return text
    return ""


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page, paths) for page, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         names=["page_id", "url", "text", "n_chars"])


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``paths``, its best-voted container paths in order, from pages with ``host`` and ``html``."""
    votes = map_batches(pages.select("host", "html"), _votes, "host string, path string, votes long")
    votes = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    ranked = votes.withColumn("rank", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))).where(F.col("rank") <= PATHS)
    return ranked.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("rank", "path"))).alias("ranked")).select("host", F.col("ranked.path").alias("paths"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``."""
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id"), F.col("url"), F.col("html"), host.alias("host"))
    paths = host_paths(pages).checkpoint()
    if paths.count() <= MAX_BROADCAST:
        paths = F.broadcast(paths)
    return map_batches(pages.join(paths, "host", "left").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "paths"),
                       _extract, "page_id long, url string, text string, n_chars long")
