"""Page text: implied tags, visibility, spacing, lists and tables."""

import time

from strata.llm.html import extract_text, page_texts_job, visible_text


def test_blocks_and_inline_text():
    assert visible_text("<p>One <b>two</b>\n three<p>Four<br>five<div>six</div>seven") == \
        "One two three\n\nFour\nfive\n\nsix\nseven"
    assert visible_text("a&amp;b &lt;c&gt; &nbsp;d") == "a&b <c> \xa0d"
    assert visible_text("<h1>Title</h1>text<hr>end") == "Title\n\ntext\n\nend"
    assert visible_text("<pre>a\n  b   c</pre>d") == "a\n  b   c\n\nd"


def test_hidden_parts_are_left_out():
    page = ("<html><head><title>t</title><style>p{}</style></head><body>seen<script>var x='</p>'</script>"
            "<p hidden>no</p><div style='display: none'>no<p>no</div><span style='visibility:hidden'>no</span>"
            "<template><p>no</template><!-- no -->too</body></html>")
    assert "".join(visible_text(page).split()) == "seentoo"


def test_heads_end_by_implication():
    assert visible_text("<html><head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<head><meta charset=utf-8><style>p{}</style>\n<title>T</title>\n Hello <b>you</b>") == "Hello you"
    assert visible_text("<head><head><title>a <b>T</b></title><link href=x><noscript><p>no</noscript><div>seen</div>") == "seen"


def test_formulas_are_visible_without_their_source():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>\\x{1}</annotation></semantics></math>"
    assert visible_text(f"<p>so {formula} holds") == "so x=1 holds"


def test_lists_and_tables():
    assert visible_text("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>") == "- a\n- b\n  1. x\n  2. y\n- c"
    table = "<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>b<td>22</table>after"
    assert visible_text(table) == "Name       N\nlong name  1\nb          22\n\nafter"


def test_cells_keep_their_layout():
    assert visible_text("<table><tr><td><p>One</p><p>Two</p><ul><li>a<li>b</ul></td><td>side</table>end") == \
        "One\n\nTwo\n\n- a\n- b\n\nside\n\nend"
    inner = "<table><tr><td>a<td>bb<tr><td>ccc<td>d</table>"
    assert visible_text(f"<table><tr><td>x<td>y<tr><td>One<p>Two{inner}</table>") == "x  y\n\nOne\n\nTwo\n\na    bb\nccc  d"
    long = "word " * 30 + "end"
    assert visible_text(f"<table><tr><td>{long}<td>b<tr><td>c<td>d</table>") == f"{long}\n\nb\n\nc  d"


def test_cells_over_several_columns_and_rows():
    assert visible_text("<table><tr><th colspan=2>Both of them<th>C<tr><td>a<td>b<td>c</table>") == \
        "Both of them  C\na  b          c"
    assert visible_text("<table><tr><td rowspan=2>r<td>a<td>b<tr><td>c<td>d<tr><td>e<td>f<td>g</table>") == \
        "r  a  b\n   c  d\ne  f  g"


def test_list_numbers_visibility_drawings_and_code():
    assert visible_text("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>") == "5. a\n6. b\n9. c\n10. d"
    assert visible_text("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c</div>") == "b"
    assert visible_text("<svg><title>t</title><text>one</text><text>two</text></svg>") == "one\ntwo"
    assert visible_text("<pre>def <b>f</b>(x):\n    return  x\n\n\nend</pre>") == "def f(x):\n    return  x\n\nend"


def test_time_grows_with_length_only():
    start = time.monotonic()
    for part, pages in (("<b>x", 100_000), ("<div><b>x", 50_000), ("<ul><li>x", 20_000), ("<table><tr><td>x", 20_000),
                        ("<table><td rowspan=0 colspan=9>x<td>y<tr>", 5_000), ("<p><i>x", 50_000)):
        assert visible_text(part * pages).count("x") == pages
    table = visible_text("<table>" + "<tr><td colspan=1000 rowspan=0>x<td>y" * 20_000)
    assert table.count("x") == table.count("y") == 20_000
    assert time.monotonic() - start < 120  # a search of the whole stack at every tag takes far longer


def test_broken_and_deep_pages():
    assert visible_text(None) == visible_text("") == ""
    assert visible_text("</p></div>x</b><td>y</td><tr>") == "x y"
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    assert visible_text("x < y <b " + "a" * 1000) == "x < y"


def test_all_rows_and_columns_stay(spark, sf0001):
    rows = [(1, "<p>a", "x", None), (2, None, None, 3), (2, None, None, 3)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string, n int"))
    assert got.columns == ["page_id", "n", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, None, "a"), (2, 3, ""), (2, 3, "")]
    big = (1 << 60) + 1
    named = spark.createDataFrame([(big, "<p>a"), (None, "b")], "page_id long, html string")
    assert sorted(map(tuple, extract_text(named).collect()), key=str) == [(big, "a"), (None, "b")]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    texts = page_texts_job(spark, sf0001).collect()
    assert len(texts) == pages.count() and all(r["text"] and "track(" not in r["text"] for r in texts)
