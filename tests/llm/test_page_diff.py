"""Main text of pages by comparing neighbours. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from linesmith.llm.page_diff import main_texts, shared_lines
from linesmith.llm.page_text import page_lines

SCHEMA = "page_id long, url string, html string, text string, position int"


def texts(spark, pages) -> dict:
    df = spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA)
    return {r["page_id"]: r["text"] for r in main_texts(df).collect()}


def longest_common(a, b) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("a, b", [([1, 2, 3, 4, 5], [2, 9, 4, 3, 5]), ([1], []), ([3, 1, 2], [1, 2, 3]), ([7, 8], [7, 8])])
def test_alignment_is_a_longest_common_subsequence(a, b):
    in_a, in_b = shared_lines(a, b)
    assert [a[i] for i in in_a] == [b[j] for j in in_b]
    assert in_a == sorted(in_a) and in_b == sorted(in_b) and len(in_a) == longest_common(a, b)


def test_lines_shared_with_the_neighbour_go_without_any_marked_parts(spark):
    page = "<body><div>Site name</div><div>Story {0} begins<br>and &eacute;nds&nbsp;&amp;  here {0}</div><div>Call us</div>"
    pages = [(i, f"https://h.example/a/{i}?q=1", page.format(i)) for i in range(4)]
    pages.append((9, "https://other.example/a/1", page.format(9)))  # nothing to compare with
    found = texts(spark, pages)
    assert found[2] == "Story 2 begins\nand énds & here 2"
    assert found[9] == "Site name\nStory 9 begins\nand énds & here 9\nCall us"


def test_marked_articles_keep_shared_lines_and_copies_keep_their_text(spark):
    page = ("<html><head><title>t</title><style>p{{}}</style><script>var a='</p>'</script></head><body class='no-sidebar'>"
            "<nav><ul><li>Menu {0}</ul></nav><div class='ad'>Buy {0}</div><article><header><h1>Title</h1></header>"
            "<p><b>Same words<br><p>More<form>Mail</form></article><aside>Side {0}</aside>"
            "<section id='comments'><article>I agree {0}</article></section><footer>End</footer></body></html>")
    found = texts(spark, [(i, f"http://h.example/{i}", page.format(i)) for i in range(3)])
    assert set(found.values()) == {"Title\nSame words\nMore"}
    plain = "<p>A whole text of its own</p><p>that is stored twice</p>"
    found = texts(spark, [(i, f"http://h.example/{i}", plain) for i in range(2)])
    assert set(found.values()) == {"A whole text of its own\nthat is stored twice"}


def test_pages_are_compared_across_partitions_of_a_busy_host(spark):
    pages = [(i, f"http://busy.example/{i:04}", f"<div>Top</div><div>Text {i}</div><div>Bottom</div>") for i in range(500)]
    assert texts(spark, pages) == {i: f"Text {i}" for i in range(500)}


def test_odd_pages(spark):
    long = "<p>" + "word " * 100_000 + "</p>"
    pages = [(1, None, "<p>a</p>"), (2, "no url", None), (3, "http://h.example", ""), (3, "http://h.example", ""),
             (None, "http://h.example/x", "<p>b &am <i>c"), (5, "http://long.example/", long + "<br>" * 5000)]
    df = spark.createDataFrame([(*p, None, None) for p in pages], SCHEMA)
    rows = main_texts(df).collect()
    assert sorted((r["page_id"] or 0, r["text"][:12], r["n_chars"]) for r in rows) == [
        (0, "b &am c", 7), (1, "a", 1), (2, "", 0), (3, "", 0), (3, "", 0), (5, "word word wo", 499_999)]
    assert main_texts(df.limit(0)).count() == 0


def test_unclosed_parts_end_with_the_part_around_them():
    html = "<body><div><div class='menu'>m<div>n</div></div>one</div><div class='banner'>b<article>two</article>"
    assert [(line.text, line.part) for line in page_lines(html)] == [
        ("m", 2), ("n", 2), ("one", 0), ("b", 2), ("two", 1)]
