"""Main text of web pages by comparing pages that lie next to each other on the same host.

Where menus, notices and footers come from a host's page template, they recur on the page with the
nearest URL path, while the article differs. Each page is aligned with the page before and after it in
path order by a longest common subsequence of their lines, and shared lines are deleted.

Markup settles what a comparison cannot. Lines in an element marked as the article stay, so that quotes,
licences and copies of articles are not lost. Lines in an element marked as a menu, advert, form, comment
or the like go, shared or not: many sites vary these from page to page, and then only the marks tell. On
pages without either mark the comparison alone decides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.page_text import ARTICLE, FRAME, page_lines
from linesmith.llm.words import text_chunks
from linesmith.operators.ordering import position_rows
from linesmith.session import scratch_path

#: Pages without a marked article that share more than this part of their text are copies, not neighbours.
COPY = 0.9


def shared_lines(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places in ``a`` and ``b`` of their longest common subsequence.

    The n-th occurrence of a line in one page is matched with the n-th in the other.
    """
    def labelled(lines):
        seen: dict[int, int] = {}
        for i, line in enumerate(lines):
            seen[line] = nth = seen.get(line, 0) + 1
            yield (line, nth), i

    place = dict(labelled(b))
    pairs = [(i, place[key]) for key, i in labelled(a) if key in place]
    ends: list[int] = []  # smallest place in b that ends a subsequence of each length
    last: list[int] = []  # the pair with that end
    before = []
    for n, (_, j) in enumerate(pairs):
        length = bisect_left(ends, j)
        ends[length:length + 1], last[length:length + 1] = [j], [n]
        before.append(last[length - 1] if length else -1)
    at, chain = (last[-1] if last else -1), []
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    chain.reverse()
    return [i for i, _ in chain], [j for _, j in chain]


def _comparable_lines(pages: DataFrame) -> DataFrame:
    """For each page with a host, ``key``, ``host``, ``path`` and the lines outside a marked article.

    ``lines`` holds hashes, ``places`` the lines' numbers in the page and ``sizes`` their lengths.
    ``marked`` tells whether the page has a marked article.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            texts, places, sizes, marked = [], [], [], []
            for html in chunk.column("html").to_pylist():
                lines = page_lines(html)
                outside = [i for i, line in enumerate(lines) if line.part != ARTICLE]
                texts.append([lines[i].text for i in outside])
                places.append(outside)
                sizes.append([len(lines[i].text) for i in outside])
                marked.append(len(outside) < len(lines))
            yield pa.record_batch(
                [*map(chunk.column, ("key", "host", "path")), pa.array(texts, pa.list_(pa.string())),
                 pa.array(places, pa.list_(pa.int32())), pa.array(sizes, pa.list_(pa.int32())), pa.array(marked)],
                ["key", "host", "path", "texts", "places", "sizes", "marked"])

    return pages.where("host is not null").select("key", "host", "path", "html").mapInArrow(
        run, "key long, host string, path string, texts array<string>, places array<int>, sizes array<int>,"
             " marked boolean").select(
        "key", "host", "path", F.transform("texts", lambda t: F.xxhash64(t)).alias("lines"), "places", "sizes",
        "marked")


def _neighbour_differences(pairs: DataFrame) -> DataFrame:
    """``key`` and ``places`` of the lines that a page shares with its neighbour, for both pages of a pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for pair in batch.to_pylist():
                a, b = pair["a"], pair["b"]
                sides = shared_lines(a["lines"], b["lines"])
                for page, at in zip((a, b), sides):
                    shared = sum(page["sizes"][i] for i in at)
                    if at and (page["marked"] or shared <= COPY * sum(page["sizes"])):
                        keys.append(page["key"])
                        found.append([page["places"][i] for i in at])
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                                  ["key", "places"])

    return pairs.mapInArrow(run, "key long, places array<int>")


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page: its main text, one line for each block.

    A null or empty page has an empty text. A page without a host in its URL, or alone on its host, is
    judged by its markup only. Rows that repeat a page each get its text. Other columns are ignored.
    """
    spark = pages.sparkSession
    url = F.regexp_extract(F.coalesce(pages["url"], F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]+)([^?#]*)", 0)
    parts = [F.regexp_extract(url, r"^[^:]*://([^/?#]+)([^?#]*)", i) for i in (1, 2)]
    pages = pages.select(
        pages["page_id"], pages["url"], pages["html"],
        F.xxhash64(pages["page_id"], pages["url"], pages["html"]).alias("key"),
        F.when(parts[0] != "", F.lower(parts[0])).alias("host"), parts[1].alias("path"))
    # Only hashes of lines are sorted and compared, never the pages themselves.
    path = scratch_path(spark, "page-lines")
    _comparable_lines(pages).write.parquet(path)
    ordered = position_rows(spark.read.parquet(path).dropDuplicates(["key"]), ["host", "path", "key"])
    page = F.struct("key", "lines", "places", "sizes", "marked")
    before = ordered.select(F.col("host").alias("host_a"), (F.col("position") + 1).alias("position"), page.alias("a"))
    after = ordered.select(F.col("host").alias("host_b"), "position", page.alias("b"))
    pairs = before.join(after, "position").where("host_a = host_b").select("a", "b")
    # At most two entries a page: its neighbours.
    deleted = _neighbour_differences(pairs).groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")).withColumnRenamed("key", "of")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            texts = []
            for html, places in zip(chunk.column("html").to_pylist(), chunk.column("places").to_pylist()):
                gone = set(places or ())
                texts.append("\n".join(line.text for i, line in enumerate(page_lines(html))
                                       if line.part != FRAME and i not in gone))
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            yield pa.record_batch([chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string()),
                                   pa.array(sizes)], ["page_id", "url", "text", "n_chars"])

    joined = pages.join(deleted, pages["key"] == deleted["of"], "left").select("page_id", "url", "html", "places")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
