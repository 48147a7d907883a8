import random
import re

import pytest

from leadlake.llm import html, queries
from leadlake.sources.landed import read_table


@pytest.fixture(scope="module")
def trees(spark, sf01):
    return html.train(read_table(spark, sf01, "pages"))


def test_pages_give_their_article(spark, sf01):
    rows = {r.page_id: r for r in queries.page_texts(spark, sf01).collect()}
    pages = read_table(spark, sf01, "pages").collect()
    assert len(rows) == len(pages)
    for p in pages:
        inside = re.search("<article>(.*)</article>", p.html, re.S)[1]
        blocks = [" ".join(html.references.unescape(re.sub("<[^>]*>", " ", b) if "<br>" in b else re.sub("<[^>]*>", "", b)).split())
                  for b in re.split("</?(?:p|h1)>", inside)]
        assert rows[p.page_id].text == "\n\n".join(b for b in blocks if b)
        assert rows[p.page_id].n_chars == len(rows[p.page_id].text)


def test_held_out_made_up_pages(trees):
    pick, right, total = random.Random(99), 0, 0
    for _ in range(100):
        page, truth = html._made_up(pick)
        got = html.main_text(page, trees).split("\n\n")
        right += sum((text in got) == main for text, main in truth)
        total += len(truth)
    assert right / total > 0.95


def test_hidden_elements_without_end_tag_hide_no_more_than_themselves():
    article = "<article><p>One</p><p>Two</p></article>"
    for hidden in ("<datalist><option value=a><option value=b></datalist>", "<svg width='9' />", "<svg/>", "<div><svg viewBox='0 0 9 9'><path d='M0'/></div>",
                   "<select><option>x<option>y</select>", "<div><select><option>x</div>", "<button>x", "<svg><text>x", "<option>x",
                   "<svg><title>x</title><foreignObject><div>x</div></foreignObject></svg>", "<button><div>x</div></button>",
                   "<template><div><template>x</template></div></div>x</template>", "<script>'<p>x'</script>"):
        for page in (f"<body>{hidden}{article}</body>", f"<body>{hidden}{article}{hidden}"):
            assert [text for _, text in html.parse(page)[1]] == ["One", "Two"], page
    assert html.parse(f"<script>x{article}")[1] == []


def test_odd_pages(spark, trees):
    article = "<p>One &amp; two,\n  three &eacute;.</p><p><b>Four<br>five<p>six" * 3
    odd = [None, "", "plain words", "<", "<p", "<script>x", "<div a='", f"<nav><a>x</a></nav><article>{article}", "</p></div>", "<ul>" * 3000 + "deep"]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(odd)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r.text for r in html.extract(pages, trees).collect()}
    assert len(rows) == len(odd) and rows[0] == rows[1] == rows[5] == ""
    assert rows[7] == "\n\n".join(["One & two, three é.", "Four five", "six"] * 3)
    assert html.extract(pages.limit(0), trees).count() == 0


@pytest.mark.parametrize("tag", ["<p title=it's>", '<p class="a"">', "<p title='a > b'>", '<p title="it\'s > all">', "<p data-x=a=b'c>", "<p a' b=\"c\">",
                                 "<p title= \"x>y\" >", "<p =\">", "<p title=>"])
def test_quotes_in_tags_lose_no_text(trees, tag):
    parts = ["First of all, this is a sentence of the article.", "The second one isn't long, but it's here.", 'And "the third" ends it all.']
    page = f"<html><body><article>{tag}{parts[0]}</p><p>{parts[1]}</p><p>{parts[2]}</p></article></body></html>"
    assert html.main_text(page, trees) == "\n\n".join(parts)
