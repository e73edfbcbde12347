import re
from collections import Counter

from velora.llm.line_rules import clean_lines, keeps_line
from velora.llm.page_text import extract_text, main_text


def plain_figures(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
    inside = {i + k for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_figures_match_a_plain_count(spark, odd_documents, no_documents):
    extra = spark.createDataFrame([(1, "a b c d e f g h " * 3 + "| # x\nx\n\nx\n y", None, None), (2, "w " * 9, None, None)], odd_documents.schema)
    docs = odd_documents.union(extra)
    rows = clean_lines(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        figures = plain_figures(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures
        assert r.base_failed == (figures[0] < 20 or 100 * figures[4] > 30 * figures[0])
        assert not (r.base_failed and r.kept)
    assert clean_lines(no_documents).count() == 0


def test_lines_are_judged_one_by_one(spark):
    good = "The ferry leaves at noon and comes back before the evening tide."
    bad = ["Home | News | Sport | Weather | More", "We use cookies, see our cookie policy.", "Menu", "buy### now*** cheap$$$ deal%%%", "go go go go go go go", "WOW!! SO!! GOOD!!"]
    assert keeps_line(good)
    assert not any(map(keeps_line, bad))
    more = "On board, a cook sells soup and bread to anybody who asks."
    docs = spark.createDataFrame([(1, "\n".join([good, more, bad[0]])), (2, "\n".join([good, *bad, *bad]))], "doc_id long, text string")
    rows = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert rows[1].kept and rows[1].clean_text == f"{good}\n{more}"
    assert not rows[2].kept and rows[2].clean_text == good


PAGE = """<!DOCTYPE html><html><head><title>Tide tables</title><script>if (a < b) { "<p>no</p>" }</script></head><body class="page">
<header><h2>Harbour News</h2></header><div class="cookie-notice">We use cookies.</div><nav><a href=/>Home</a></nav>
OPEN<h1>Tides &amp; times</h1><p>The first ferry leaves  at noon,<br>and returns
before <b>evening</b>.<p>Short one.<ul><li>Bring a coat.<li>Bring tea.</ul><form><input>Sign up</form>CLOSE
<section id="comments"><p>Great article, thanks, I liked it, really!</p></section><aside>More links</aside><footer>&copy; us</footer></body>"""
ARTICLE = "Tides & times\n\nThe first ferry leaves at noon, and returns before evening.\n\nShort one.\n\nBring a coat.\n\nBring tea."


def test_the_article_is_told_from_the_rest_of_the_page():
    assert main_text(PAGE.replace("OPEN", "<article>").replace("CLOSE", "</article>")) == ARTICLE
    assert main_text(PAGE.replace("OPEN", "<div class=story>").replace("CLOSE", "</div>")) == ARTICLE


def test_headline_lead_and_short_sections_stay_with_a_long_article():
    long = "The ferry leaves at noon, and it returns before the evening tide. " * 6
    body = f"<div class=body>{f'<p>{long}</p>' * 20}</div>"
    parts = ["<h1>Tides and times of the harbour</h1>", "<div class=lead><p>Ferries run daily.</p></div>", body, "<div class=box><h2>Bring</h2><ul><li>a coat<li>tea</ul></div>"]
    expected = "\n\n".join(["Tides and times of the harbour", "Ferries run daily.", *[long.strip()] * 20, "Bring", "a coat", "tea"])
    menu = "<div class=top><ul><li><a href=/>Home</a><li><a href=/n>News from the harbour</a></ul></div>"
    for tag in ("article", "main", "div"):
        assert main_text(f"<body>{menu}<{tag}>{''.join(parts)}</{tag}></body>") == expected
    assert main_text(f"<main>{parts[0]}<article>{body}</article></main>").startswith("Tides and times of the harbour\n\nThe ferry")


def test_names_of_other_parts_do_not_hide_the_article():
    story = "<h1>Tides</h1><p>The first ferry leaves at noon, and returns before evening.</p>"
    expected = "Tides\n\nThe first ferry leaves at noon, and returns before evening."
    side = "<div class=sidebar><p>Weather, tides, and more.</p></div>"
    for start, end in (("<div class='layout has-sidebar'><article>", "</article>SIDE</div>"), ("<div class='post no-comments'>", "</div>SIDE"),
                       ("<div id=social-page><main>", "</main>SIDE</div>"), ("<form>", "SIDE</form>"), ("<div class=header-layout>", "SIDE</div>")):
        assert main_text(f"<body>{start}{story}{end.replace('SIDE', side)}</body>") == expected
    cards = "".join(f"<div class=social-card><article>{story}</article></div>" for _ in range(5))
    assert main_text(f"<body><p>All news.</p>{cards}</body>").count(expected) == 5


def test_text_after_scripts_is_kept():
    for script in ("<script>for(i=0;i<n;i++){f()}</script>", "<style>a>b{content:'<c'}</STYLE >", "<script>s='it<b'+\"</p>\"</script\n>", "<svg><svg><text>no</text></svg><text>no</text></svg>", "<svg/>"):
        assert main_text(f"<p>Before it.</p>{script}<p>After it.</p><script>g()</script><p>The end.</p>") == "Before it.\n\nAfter it.\n\nThe end."


def test_odd_pages(spark):
    html = [None, "", "plain text, no tags.", "<p>open <b>tags", "<!-- only a comment", "<script>only script", "<div>" * 3000 + "deep.", "<p>a < b &lt; c</p>"]
    pages = spark.createDataFrame([(i, h, "other") for i, h in enumerate(html)] + [(0, None, "other")], "page_id long, html string, n_chars string")
    rows = sorted(extract_text(pages).collect(), key=lambda r: r.page_id)
    assert [r.text for r in rows] == ["", "", "", "plain text, no tags.", "open tags", "", "", "deep.", "a < b < c"]
    assert all(r.n_chars == len(r.text) for r in rows)
    assert extract_text(pages.limit(0)).count() == 0


def test_other_parts_are_left_out_however_long_they_are():
    story = "<h1>Tides</h1><p>The first ferry leaves at noon and returns before evening.</p>"
    text = "Tides\n\nThe first ferry leaves at noon and returns before evening."
    comments = "<p>I took this ferry last year, and it was late again, as always.</p>" * 30
    for page in (f"<article>{story}</article><section id=comments>{comments}</section>",
                 f"<div class=story>{story}</div><div class='comments'>{comments}</div>",
                 f"<div class=story>{story}</div><div class=comments><article class=comment>{comments}</article></div>",
                 f"<main>{story}<div class=comments-area>{comments}</div></main>",
                 f"<div class=sidebar>{comments}</div><article>{story}</article>",
                 f"<div class=cookie-notice>{comments}</div><div>{story}</div>",
                 f"<form><div class=story>{story}</div><div id=comments>{comments}</div></form>",
                 f"<div class=banner-layout><main>{story}</main></div><div class=promo>{comments}</div>"):
        assert main_text(f"<html><body>{page}</body></html>") == text


def test_omitted_tags_and_stray_quotes():
    story = "<article><h1>Tides</h1><p class=\"x\"\">The ferry of <img alt=Tom's> Tom leaves at noon, isn't it?<p title='a > b'>It returns.</article>"
    text = "Tides\n\nThe ferry of Tom leaves at noon, isn't it?\n\nIt returns."
    for page in (f"<html><head><title>x</title><body>{story}", f"<head><meta charset=utf-8><title>x</title>{story}", f"<title>x</title>{story}"):
        assert main_text(page) == text


def test_columns_that_differ_only_in_case_are_replaced(spark):
    pages = spark.createDataFrame([("<p>The ferry leaves at noon.</p>", 1, 2)], "html string, Text int, N_CHARS int")
    (row,) = extract_text(pages).collect()
    assert row.asDict() == {"text": "The ferry leaves at noon.", "n_chars": 25}
    (row,) = clean_lines(spark.createDataFrame([("The ferry leaves at noon.", 1)], "text string, Kept int")).select("kept").collect()
    assert row.kept is False
