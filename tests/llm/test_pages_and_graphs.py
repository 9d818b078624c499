import random

import numpy as np
import pytest

from forumtone.llm.components import connected_components
from forumtone.llm.gru import GatedModel, Trainer
from forumtone.llm.html_text import extract_text, visible_text
from forumtone.llm.suffix_arrays import suffix_order
from forumtone.llm.url_filters import ALLOW, BLOCK, Rule, alias_edges, judge_urls

RULES = [Rule(BLOCK, "net"), Rule(ALLOW, "good.net", "/en/"), Rule(ALLOW, "org", "/fr/")]


def test_components_of_random_graphs(spark):
    draw = random.Random(5)
    edges = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)] + [(7, None), (900, 900)]
    name = {n: n for e in edges if None not in e for n in e}
    for _ in name:
        for a, b in edges:
            if b is not None:
                name[a] = name[b] = min(name[a], name[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(name) and dict(found) == name


def test_url_rules_and_aliases(spark):
    pages = [  # made up for this test
        (1, "http://A.NET/x?q", "<link rel='canonical' href='https://q.xyz/1'>", "blocked by its own rule"),
        (2, "https://q.xyz/1#part", None, "an alias of a blocked page"),
        (3, "http://z.q/", '<META http-equiv=refresh content="0; url=b">', "redirects to a page that leads to it"),
        (4, "http://z.q/b", '<link href="//q.xyz/1" rel=canonical>', ""),
        (5, "http://p.q/1", '<link rel=canonical href="http://www.good.net/en/1">', "an alias of an allowed URL"),
        (6, "http://evil.net/", '<link rel=canonical href="http://p.q/1">', "its own rule wins"),
        (7, "http://p.q/2", '<link rel=canonical href="http://evil.net/"><link rel=canonical href="http://p.q/1">', "allow wins in a group"),
        (8, None, None, ""), (9, "no url", "", ""), (10, "http://x.org", "", ""), (11, "http://notnet/", "", ""), (12, "http://p.q/9", "", "")]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string, host string")
    found = {r["page_id"]: r for r in judge_urls(frame, RULES).collect()}
    blocked = {i for i, r in found.items() if r["verdict"] == "block"}
    assert len(found) == len(pages) and blocked == {1, 2, 3, 4, 6}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"], found[2]["rule"]) == ("a.net", "/x", "net/", None)
    assert (found[8]["host"], found[9]["path"]) == ("", "")
    assert judge_urls(frame.where("false"), RULES).count() == 0


@pytest.mark.parametrize("link, target", [
    ('<link rel=canonical href="https://a.net/x?p=1&amp;q=2">', "a.net/x?p=1&q=2"),
    ('<link rel=canonical href="/&#x61;&#98;&amp;lt;é">', "q.xyz/ab&lt;é"),
    ('<link rel="nofollow canonical" href="/b">', "q.xyz/b"), ("<link rel='canonical' data-href=/no href='/b c'>", "q.xyz/b c"),
    ('<link title="a > b" rel=canonical href="/b">', "q.xyz/b"), ('<link rel="not-canonical" href="/b">', None),
    ('<link rel=canonical href="../c">', "q.xyz/a/c"), ('<link rel=canonical href="./../../../d/./e/..">', "q.xyz/d/"),
    ('<link rel=canonical href="..">', "q.xyz/a/"), ('<link rel=canonical href="?p=2">', "q.xyz/a/b/page?p=2"),
    ('<link rel=canonical href="#top">', "q.xyz/a/b/page?p=1"), ('<link rel=canonical href="http://e.net/../x">', "e.net/x"),
    ('<meta content="0; url=\'c?x=1&amp;y=2\'" http-equiv="refresh">', "q.xyz/a/b/c?x=1&y=2"),
    ("<link rel=canonical href=/b/>", "q.xyz/b/"), ('<link rel="canonical"href="/caf&eacute;?a=1&copy=2">', "q.xyz/café?a=1&copy=2"),
    ("<link rel=canonical href=/it's>", "q.xyz/it's"), ("<link" + " x=/a/b" * 5000 + ">", None), ('<link rel=canonical href="/b"/>', "q.xyz/b"),
])
def test_targets_of_links(spark, link, target):
    page = spark.createDataFrame([("http://Q.xyz/a/b/page?p=1#here", link)], "url string, html string")
    assert [r["b"] for r in alias_edges(page).collect()] == [target] * (target is not None)


@pytest.mark.parametrize("html, text", [
    ("<p>Hello <b>big</b>\nworld<p>next<br>line", "Hello big world\n\nnext\nline"),
    ("<ul><li>one<li>two<ol start=3><li>a<li><p>b</ol></ul>", "- one\n- two\n  3. a\n\n  4. b"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td rowspan=2>r<td>2<tr><td>3</table>",
     "Name       N\nlong name  1\nr          2\n           3"),
    ("a<script>var t='</p>'</script><div hidden>no</div><i style='Display: none'>no</i><title>no</title>b", "ab"),
    ("<pre>a\n  b</pre>c &amp; d", "a\n  b\n\nc & d"), ("", ""), ("</p><td>x", "x"), ("<div>" * 3000 + "deep", "deep"),
    ("<table><thead><th>Name</th><th>N</th></thead><tbody><td>a<td>1<tr><td>b<td>2</table>", "Name  N\na     1\nb     2"),
    ("<table><td>a<td>b</table>", "a  b"),
    ("<table><caption>T<colgroup><col><col><tr><td>a<td>b</table>", "T\na  b"),
    ("<table><colgroup><col><tbody><tr><td>a</table>", "a"),
    ("<table><tbody>stray<tr><td>a</tbody><tfoot><p>more</p></tfoot></table>", "stray\nmore\na"),
    ("<div>a<svg/>b<math/>c</div>d", "abc\nd"), ("a <svg><path/><text>x</text><text>y</text><desc>no</desc></svg> b", "a x y b"),
    ("<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> then", "if x=2 then"),
    ("<p>In <select><option>one<option selected>two<option>three</select> days", "In two days"),
    ("<select><optgroup label=g><option>one<option>two</select>", "one"), ("<select multiple><option>one<option>two</select>", "one two"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_extracted_text_replaces_a_column(spark):
    pages = spark.createDataFrame([(1, "<p>x", 5), (2, None, 6), (1, "<p>x", 5)], "page_id int, html string, text int")
    assert sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect()) == [(1, "x"), (1, "x"), (2, "")]


def test_suffix_order():
    draw = np.random.default_rng(0)
    for n in [*range(30), 200]:
        for most in (1, 2, 300):
            s = draw.integers(1, most + 1, n)
            assert suffix_order(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def test_gradients_and_carried_state():
    draw = np.random.default_rng(0)
    model = GatedModel.from_counts(draw.integers(1, 50, 70), hidden=4)
    model.w = {k: v.astype(np.float64) + (0 if "bias" in k else draw.normal(0, 0.3, v.shape)) for k, v in model.w.items()}
    window, gradients = draw.integers(0, 70, (5, 3)), {k: np.zeros(v.shape) for k, v in model.w.items()}

    def loss() -> float:
        h, total = np.zeros((3, 4)), 0.0
        for symbols in window:
            total -= model.log_probabilities(h, symbols).sum() / 3
            h = model.step(h, symbols)[0]
        return total

    def note(name, gradient, rows=...):
        gradients[name][rows] += gradient

    trainer = Trainer(model)
    trainer._update = note
    trainer.learn(np.zeros((3, 4)), window)
    for name, weights in model.w.items():
        for at in np.argwhere(gradients[name])[::37]:
            at, old = tuple(at), weights[tuple(at)]
            weights[at] = old + 1e-5
            more = loss()
            weights[at] = old - 1e-5
            assert (more - loss()) / 2e-5 == pytest.approx(gradients[name][at], abs=1e-4)
            weights[at] = old
    documents = [draw.integers(0, 70, n) for n in (0, 1, 70, 33, 32)]
    for document, score in zip(documents, model.score(documents)):
        h, total = np.zeros((1, 4)), 0.0
        for symbol in document:
            total += model.log_probabilities(h, np.array([symbol]))[0]
            h = model.step(h, np.array([symbol]))[0]
        assert score == pytest.approx(total, rel=1e-4)
