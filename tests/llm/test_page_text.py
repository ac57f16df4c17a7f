from shelfscope.llm.page_text import extract_text, main_text, read_page

SCHEMA = "page_id long, url string, html string, text string, host string"


def text_of(html):
    return main_text(read_page(html), set())


def test_articles_lose_everything_around_them():
    assert text_of("""<!DOCTYPE html><head><title>T</title><script>var t="</p>";</script></head><body><nav>Menu</nav>
        <header>Head</header><div class="cookie-notice">OK?</div><article><h1>A &amp; B</h1><!-- <p>no</p> --><p><b>c</b>d
        e<br>f<form>Search</form><section id="comments"><p>First!</p></section></article><footer>&copy;</footer>""") \
        == "A & B cd e f"
    assert text_of("<p>one<p>two<ul><li>3<li>4</ul>five &am") == "one two 3 4 five &am"
    assert text_of("") == "" and text_of("<script>x") == "" and text_of("a < b") == "a < b"


def test_names_that_only_mention_an_aside_keep_their_text():
    for name in ("elementor-widget", "post no-sidebar", "post comments-open", "menu-description"):
        assert text_of(f"<article><div class='{name}'><p>Kept</p></div></article>") == "Kept", name
        assert text_of(f"<div class='{name}'><p>Kept</p></div>") == "Kept", name
    assert text_of("<article class='widget ad'><p>Kept</p></article>") == "Kept"
    assert text_of("<p>a<svg-icon name=x></svg-icon> b<title-bar>c</title-bar><svg class=i>no</svg>") == "a b c"
    for name in ("comments", "comment-list", "ad", "ad-slot-2", "site-footer", "cookie-notice", "post sidebar"):
        assert text_of(f"<article><p>Kept</p><div class='{name}'><p>No</p></div></article>") == "Kept", name


def test_subtrees_that_recur_on_a_host_are_template(spark):
    pages = [(i, f"https://Site.example/{i}", f"<body><div><p>Same on every page</p></div><div><p>Own text {i}</p></div>",
              "x", "y") for i in range(30)]
    pages += [(30, "https://other.example/", pages[0][2], "x", "y"), (31, None, "<p>alone", "x", "y"), (32, "::", None, None, None)]
    rows = {r.page_id: r for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert all(rows[i].text == f"Own text {i}" for i in range(30))
    assert rows[30].text == "Same on every page Own text 0" and rows[31].text == "alone"
    assert rows[32].text == "" and rows[32].n_chars == 0
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_containers_that_recur_inside_articles_are_template(spark):
    advert = "<div class=x><p>Buy now</p></div>"
    pages = [(i, f"https://site.example/{i}", f"<article><h1>News</h1><div><p>Own text {i}</p>{advert}</div></article>", "x", "y")
             for i in range(20)]
    # One article at many addresses, with other text around it.
    pages += [(i, f"https://site.example/{i}", f"<p>Visit {i}</p><article><div><p>Read often</p></div></article>", "x", "y")
              for i in range(20, 40)]
    rows = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert rows == {i: f"News Own text {i}" if i < 20 else "Read often" for i in range(40)}


def test_templates_of_a_few_pages_count_on_large_hosts(spark):
    notice = "<div><p>Moved to a new hall</p></div>"
    pages = [(i, "https://site.example/", f"<p>Own text {i}</p>{notice if i < 12 else ''}", "x", "y") for i in range(1000)]
    rows = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert rows == {i: f"Own text {i}" for i in range(1000)}


def test_subtrees_count_where_they_are_set_aside_too(spark):
    notice = "<div><p>Moved to a new hall</p></div>"
    pages = [(i, "https://site.example/", f"<p>Own text {i}</p><aside>{notice}</aside>", "x", "y") for i in range(9)]
    pages += [(9, "https://site.example/", f"<p>Own text 9</p>{notice}<div class=menu>Menu</div>", "x", "y")]
    rows = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert rows == {i: f"Own text {i}" for i in range(10)}


def test_an_article_of_nothing_but_template_gives_way_to_the_text_around_it(spark):
    wall = "<article><div>Sign in to read</div></article>"
    pages = [(i, "https://site.example/", f"<p>Own text {i}</p>{wall}" + (f"<article>Part {i}</article>" if i else ""), "x", "y")
             for i in range(12)]
    rows = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert rows == {i: f"Part {i}" if i else "Own text 0" for i in range(12)}


def test_odd_and_repeated_rows_get_a_row_each(spark):
    menu = "<div><p>Same on every page</p></div>"
    pages = [(i, "https://site.example/", f"{menu}<p>Own text {i}</p>", "x", "y") for i in range(12)]
    pages += [pages[0], (12, None, pages[0][2], "x", "y"), (12, None, pages[0][2], "x", "y"), (None, None, None, None, None),
              (13, "https://site.example/", None, "x", "y"), (14, "https://site.example/", "", "x", "y")]
    found = sorted(((r.page_id, r.url, r.text, r.n_chars) for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()), key=str)
    texts = [f"Own text {i}" for i in range(12)] + ["Own text 0"] + ["Same on every page Own text 0"] * 2 + [""] * 3
    assert found == sorted(((page[0], page[1], text, len(text)) for page, text in zip(pages, texts)), key=str)


def test_pages_are_parsed_once_and_their_html_is_not_joined(spark, scratch):
    pages = [(i, "https://site.example/", f"<div>Menu</div><p>Own text {i}</p>", "x", "y") for i in range(12)]
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{scratch}/pages")
    source = spark.read.parquet(f"{scratch}/pages")
    assert set(source.inputFiles()).isdisjoint(extract_text(source).inputFiles())
