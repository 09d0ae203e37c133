"""Main text of web pages; all pages are made up for the tests."""

from cohortlens.llm import html_blocks, page_text
from tests.llm.conftest import prose

NOTICE = "Our shop is closed on Monday."


def page(i, body):
    """A page whose menu and notice have no telling names; only the wrapper shows what they are."""
    menu = "".join(f"<li><a href='/{j}'>{prose(100 * i + j, 2)}</a></li>" for j in range(4))
    return f"<html><body><div id=x{i}><ul>{menu}</ul></div><div>{NOTICE}</div><div class='post-{i}'>{body}</div></body></html>"


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    return {r.page_id: (r.url, r.text, r.n_chars) for r in page_text.main_text(df).collect()}


def test_blocks_of_broken_markup():
    html = """<!DOCTYPE html><html><head><title>no</title><script>var t="</p>";</script></head><body><nav>no</nav><!-- no <p> -->
        <header>no</header><article><header><h1>A &amp; B</h1></header><p><b>one<br>two<p class="lead">thr<i>ee</i>&nbsp;  4 &lt;5&gt;
        <div class="ad">no</div><ul><li>x<li>y <span class="share-buttons">no</span></ul><table><tr><td>1<td>2<tr><td>3</table>
        <section id="comments"><p>no</section>tail &am<form><p>no</p></form></article><footer>no"""
    blocks, tree = html_blocks.page_blocks(html)
    assert [b[1] for b in blocks] == ["A & B", "one two", "three 4 <5>", "x", "y", "1 2", "3", "tail &am"]
    assert {b[3] for b in blocks} == {1}
    assert html_blocks.write_tree(html_blocks.read_tree(tree)) == tree


def test_matching_pairs_as_many_nodes_as_possible_in_order():
    wrapper = html_blocks.read_tree("(body(h1() p() div(p() ul())))")
    other = html_blocks.read_tree("(body(p() h1() div(ul() table())))")
    assert html_blocks.matched(wrapper, other, {})[0] == 5  # root, body, one of h1 and p, div, ul
    html_blocks.merge(wrapper, other)
    text = html_blocks.write_tree(wrapper)
    for tree in ("(body(h1() p() div(p() ul())))", "(body(p() h1() div(ul() table())))"):
        assert None not in html_blocks.places(html_blocks.read_tree(text), html_blocks.read_tree(tree))


def test_wrapper_drops_menus_and_notices_but_no_copies(spark):
    body = {i: f"<h2>{prose(i, 5)}</h2><p>{prose(i + 50, 40)}</p>" + "<p>same</p>" * (i % 2) for i in range(12)}
    near = [f"<h2>{prose(1, 5)}</h2><p>{prose(2, 60)}</p><p>{prose(i, 2)}</p>" for i in range(20)]
    rows = [(i, "HTTP://A.example/x?y", page(i, b), 0) for i, b in body.items()]
    rows += [(100 + i, "http://copies.example/", f"<body>{b}</body>", 0) for i, b in enumerate(near)]
    rows += [(200 + i, "http://copy.example", f"<body>{near[0]}</body>", 0) for i in range(9)]
    rows += [(300, None, None, None), (301, "nohost", page(1, "<p>x</p>"), 0), (302, "http://a.example", "", 0),
             (303, None, "plain < text &copy", 0), (304, "http://a.example", "<div>" * 3000 + "deep", 0), (0, *rows[0][1:])]
    found = texts(spark, rows)

    def plain(html):
        return html.replace("</h2><p>", "\n\n").replace("</p><p>", "\n\n").replace("<h2>", "").replace("</p>", "")

    for i, b in body.items():
        assert found[i] == ("HTTP://A.example/x?y", plain(b), len(plain(b)))
    for i, b in enumerate(near):
        assert found[100 + i][1] == plain(b)
    assert all(found[200 + i][1] == plain(near[0]) for i in range(9))
    assert found[300] == (None, "", 0) and found[302][1] == "" and found[303][1] == "plain < text ©"
    assert NOTICE in found[301][1] and found[304][1] == "deep"


def test_no_pages(spark):
    assert texts(spark, []) == {}
