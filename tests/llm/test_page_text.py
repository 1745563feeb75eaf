"""Main texts of made-up pages, and wrappers against the streams they were learnt from."""

from __future__ import annotations

import random
import re

import pytest

from casetrail.llm import page_text
from casetrail.llm.page_text import article_places, article_text, read_page

HEAD = "<html><head><title>No</title><style>p{}</style><script>var t='</p>';</script></head><body>"


def text(body, places=None):
    return article_text(HEAD + body, places)


@pytest.mark.parametrize(
    "body, expected",
    [
        ("<header><h1>Site</h1></header><article><header><h1>A &amp; B</h1></header><p>one<br>two\n  three<p>four &lt;5&gt;</article>", "A & B\none two three\nfour <5>"),
        ("<article><p><b>Bold<br><p>next</b> <i>word</i>s</p></article><footer>f</footer>", "Bold\nnext words"),
        ("<main><nav>n</nav><h2>T</h2><ul><li>a<li>b</ul><form>f<p>g</form><table><tr><td>c<td>d</table></main>", "T\na\nb\nc\nd"),
        ("<article><p>Text</p><section class='comments'><article class='comment'><p>Mine</p></article></section></article>", "Text"),
        ("<article>Text <span class='ad'>Buy</span> goes <a href='>'>on</a><!-- <p>no --> here<div id=cookie-notice>We</div></article>", "Text goes on here"),
        ("<div class='cookieBanner'>We use</div><div class='c1'><h1>Long title here</h1><p>Some longer text of the page.</p></div><div class='sidebar'>s</div>",
         "Long title here\nSome longer text of the page."),
        ("<article></article><div>Only a note</div>", ""),
        ("<article><p>a < b &nbsp; &eacute;&#x41;&unknown; <textarea><p>no</textarea>end", "a < b éA&unknown; end"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article><p>cut <a hre", "cut"),
        ("plain", "plain"),
        ("", ""),
    ],
)
def test_single_pages(body, expected):
    assert text(body) == expected


def test_host_pattern_finds_the_text_that_differs():
    page = "<div class='top'>{0} visitors welcome you to this place of ours, read the rules</div><div class='mid'><h2>{1}</h2><p>{2}</p><p>Read more here</p></div>"
    page = page.replace("{0} ", "")
    bodies = [page.format(None, f"Title {i}", " ".join([f"word{i}"] * 9)) for i in range(5)]
    wrapper = read_page(HEAD + bodies[0])[0]
    for body in bodies[1:]:
        wrapper.align(read_page(HEAD + body)[0])
    assert text(bodies[3], article_places(wrapper)) == "Title 3\n" + " ".join(["word3"] * 9) + "\nRead more here"


def test_wrapper_matches_every_page_it_was_learnt_from():
    rng = random.Random(8)

    def made(depth):
        """A random element's content as HTML and as a stream."""
        html, stream = "", ""
        for _ in range(rng.randrange(4)):
            tag = rng.choice(["div", "section", "ul"])
            if depth and rng.random() < 0.7:
                inner = made(depth - 1)
                html += f"<{tag}>{inner[0]}</{tag}>"
                stream += f"<{tag}>{inner[1]}</>"
            elif not stream.endswith("#"):
                html, stream = html + rng.choice(["x", "y z"]), stream + "#"
        return html, stream

    for _ in range(40):
        pages = [made(3) for _ in range(rng.randrange(1, 7))]
        wrapper, *rest = (read_page(html)[0] for html, _ in pages)
        for other in rest:
            wrapper.align(other)
        again = page_text.Node.unpack(wrapper.pack())
        assert "|" not in again.pattern()
        for _, stream in pages:
            assert re.fullmatch(again.pattern(), stream), (again.pattern(), stream)


def test_pages_of_many_hosts(spark, monkeypatch):
    monkeypatch.setattr(page_text, "HOSTS_AT_ONCE", 2)
    body = "<article><h1>T{0}</h1><p>text {0}</p></article><footer>f</footer>"
    rows = [(i, f"http://H{i % 3}.example/{i}", HEAD + body.format(i), "x") for i in range(30)]
    odd = [(90, None, HEAD + body.format(90), "x"), (91, "http://h1.example", None, "x"), (92, "no host", "", "x"), (None, "http://h1.example", "a", "x")]
    frame = spark.createDataFrame(rows + odd + rows[:1], "page_id long, url string, html string, text string").repartition(4)
    found = page_text.extract_articles(frame)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    expected = [(i, u, f"T{i}\ntext {i}" if i is not None and i <= 90 else "a" if i is None else "") for i, u, *_ in rows + odd + rows[:1]]
    key = lambda row: (row[0] is None, row)
    assert sorted((tuple(r)[:3] for r in found.collect()), key=key) == sorted(expected, key=key)
    assert {r["n_chars"] == len(r["text"]) for r in found.collect()} == {True}
    assert page_text.extract_articles(frame.limit(0)).collect() == []
