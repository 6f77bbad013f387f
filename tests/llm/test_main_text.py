import html
import re

from voxtally.llm.main_text import extract_main_text, extract_pages
from voxtally.llm.page_tree import align, read_page, read_shape, surrounding, write_shape


def made_up_page(i, extra=""):
    """An invented page: its title and two paragraphs are the only article text."""
    return (f'<html><head><title>t{i}</title><script>x="<p>no</p>"</script></head><body><header><h1>Site</h1></header>'
            f'<div class="top"><p>Welcome to our site</p></div><div class="cookie-notice">We use cookies {i}</div>'
            f'<div id="post-{i}" class="story"><h2>Title {i}</h2><p>First &amp; <b>bold</b>\n text {i}<p>Second<br>line {i * 7}'
            f'<aside>Also read {i}</aside><form><p>Mail</p></form>{extra}</div>'
            f'<div class="comments"><p>Reader {i} says hi</p></div><footer>&copy; {i}</footer></body></html>')


def test_template_and_surroundings_go(spark):
    rows = [(i, f"http://a.example/{i}", made_up_page(i), "x") for i in range(12)]
    rows += [(20, "http://b.example/", None, "x"), (21, None, "", "x"), (22, "http://c.example", "just <i>text", "x"),
             (23, "http://a.example/9", made_up_page(3), "x"), (24, "http://d.example", "<p>" + "long " * 100000, "x"),
             (25, "http://e.example", "<div>" * 3000 + "deep", "x"), (None, "http://c.example", "a &lt; b", "x")]
    got = {r.row.id: r.text for r in extract_main_text(spark.createDataFrame(rows, "id long, url string, html string, text string")).collect()}
    for i in range(12):
        assert got[i] == f"Title {i}\n\nFirst & bold text {i}\n\nSecond line {i * 7}"
    assert (got[20], got[21], got[22], got[23], got[25], got[None]) == ("", "", "just text", got[3], "deep", "a < b")
    assert len(got[24]) == 499999


def test_text_beside_the_longest_part_stays(spark):
    """Invented pages with a headline and a note outside the part that holds most text."""
    inner = "<h1>Title {0}</h1><div class=content><p>" + "long text {0} " * 20 + "</p></div><p>Note {0}</p>"
    rows = [(i, f"http://{tag}.example/{i}", f"<body><p>Welcome</p><{tag}>{inner.format(i)}</{tag}></body>")
            for tag in ("article", "main", "div") for i in range(6)]
    for r in extract_main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect():
        assert r.text == "\n\n".join([f"Title {r.row.id}", (f"long text {r.row.id} " * 20).strip(), f"Note {r.row.id}"])


def test_copies_of_an_article_are_no_template(spark):
    """Invented pages: one article many times, alone and among others, and a page of equal lines."""
    page = "<body><p>{0}</p><footer>Visit {1}</footer></body>"
    rows = [(i, "http://a.example/", page.format("Copied article", i), "Copied article") for i in range(8)]
    rows += [(i, "http://b.example/", page.format("Copied article", i), "Copied article") for i in range(60)]
    rows += [(i, "http://b.example/", page.format(f"Article {i}", i), f"Article {i}") for i in range(3)]
    rows += [(0, "http://c.example/", page.format("<p>".join(["Again"] * 5), 0), "\n\n".join(["Again"] * 5))]
    for r in extract_main_text(spark.createDataFrame(rows, "id long, url string, html string, wanted string")).collect():
        assert r.text == r.row.wanted


def test_elements_named_like_surroundings_may_wrap_the_article(spark):
    """Invented pages whose article stands in an element with a misleading name or in a form."""
    body = ("<body><div class=top><p>Welcome</p></div>{}<h2>Title {i}</h2><p>" + "long text {i} " * 20 + "</p>"
            "<div class=related><p>Read {i}</p></div></{end}><div class=comments><p>" + "Reader {i} says " * 90 + "</p></div></body>")
    opened = {"a": ("<div class='content has-sidebar'>", "div"), "b": ("<div class=layout-sidebar-right>", "div"),
              "c": ("<form action=x>", "form"), "d": ("<form><div class='widget'>", "div")}
    rows = [(i, f"http://{host}.example/{i}", body.replace("{}", tag).format(i=i, end=end))
            for host, (tag, end) in opened.items() for i in range(8)]
    for r in extract_main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect():
        assert r.text == f"Title {r.row.id}\n\n" + (f"long text {r.row.id} " * 20).strip()


def test_each_layout_of_a_host_has_its_template(spark):
    """Invented pages of three layouts on one host, with one welcome for all."""
    top = "<html><body><div class=top><p>Welcome to our shop</p></div>"
    kinds = {"post": (20, "<div class=post><h2>Post {0}</h2><p>Text {0}</p></div>", "Post {0}\n\nText {0}"),
             "item": (15, "<section class=item><h3>Item {0}</h3><ul><li>Price {0}</ul></section>", "Item {0}\n\nPrice {0}"),
             "job": (9, "<table><tr><td>Job {0}<td>Place {0}</table>", "Job {0}\n\nPlace {0}")}
    rows = [(f"http://a.example/{kind}/{i}", top + page.format(i), text.format(i))
            for kind, (n, page, text) in kinds.items() for i in range(n)]
    got = extract_main_text(spark.createDataFrame(rows, "url string, html string, wanted string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text == r.row.wanted


def test_deep_nesting_keeps_elements_apart():
    deep = "<div>" * 150 + "inner<nav>menu<p>more</p></nav>after" + "</div>" * 150
    tree, blocks = read_page(f"<body><div class=main>{deep}<p>next</p></div><p>last</p></body>")
    outside = surrounding(tree)
    assert [t for n, t in blocks if not outside[n]] == ["inner", "after", "next", "last"]
    parents = {t: tree[tree[n][0]][1] for n, t in blocks}
    assert (parents["next"], parents["last"]) == ("div.main", "body")


def test_given_pages(spark, data_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()}
    got = extract_pages(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(pages)
    for r in got:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<br>", " ", re.sub(r"</?b>", "", b))).split())
                  for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)


def test_alignment_skips_what_one_page_lacks():
    a = read_page("<body><div class=x><p>1</div><ul><li>2</ul><section><p>3</section></body>")[0]
    b = read_page("<body><div class=x><p>1</div><section><p>3</section></body>")[0]
    kinds = [b[j][1] if j >= 0 else None for j in align(a, b)]
    assert [(k, m) for (_, k), m in zip(a, kinds) if m != k] == [("ul", None), ("li", None)]
    assert read_shape(write_shape(a)) == a


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0
