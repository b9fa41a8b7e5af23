"""Trained operators on held-out rows; all texts are made up for the test."""

import random

import pytest

from orderlens.llm import html_text, quality_model, toxicity
from orderlens.llm.sampling import drawn

PLAIN = "the river runs past a quiet mill and turns north where old stone walls keep out wind from green fields".split()
RUDE = ("blorgh", "snarfik")


def test_toxic_words_are_learned_and_seen_through_disguise(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words = [rng.choice(PLAIN) + rng.choice(["", "s", "ed"]) for _ in range(rng.randrange(15, 60))]
        if i % 6 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    disguised = ["a bl0rgh walks", "so b l o r g h indeed", "what a snarfiiiik", "SN4RFIK!"]
    extra = [(1000 + i, t, None) for i, t in enumerate([*disguised, None, "", "quiet 4 mill 2nd", "word " * 40000])]
    table = spark.createDataFrame(rows + extra, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all((got[i] >= toxicity.LIMIT) == bool(label) for i, _, label in rows)
    assert [got[1000 + i] >= toxicity.LIMIT for i in range(8)] == [True] * 4 + [False] * 4
    none = table.limit(0)
    assert toxicity.toxicity(none.select("doc_id", "text"), none.select("doc_id", "toxic")).count() == 0


def test_quality_follows_from_votes_alone(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(PLAIN) + str(rng.choice(["", "s", "ly"])) for _ in range(60)).capitalize() + "." for _ in range(400)]
    bad = [" ".join(w + "$$$" for w in t.split()) for t in good[:40]] + [" ".join(w for w in t.split() for _ in range(9)) for t in good[40:80]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad + [None, ""])], "doc_id long, text string")
    got = {r.doc_id: r.quality for r in quality_model.score(docs, quality_model.train(docs)).collect()}
    assert all(got[i] > 0.5 for i in range(400)) and sum(got[i] < 0.5 for i in range(400, 480)) >= 76
    assert 0 <= got[480] == got[481] <= 1
    none = docs.limit(0)
    assert quality_model.score(none, quality_model.train(none)).count() == 0


@pytest.fixture(scope="module")
def weights():
    rng = random.Random(3)
    return html_text.train([" ".join(rng.choices(PLAIN, k=rng.randrange(2, 50))) + "." for _ in range(300)])


def test_blocks_of_unseen_layouts_are_labelled(weights):
    rng = random.Random(99)
    pages = [html_text.layout(rng, ["green fields keep", "Old walls turn north where the river runs."]) for _ in range(300)]
    found = html_text.label(weights, [html_text.vectors(html_text.blocks(page)) for page, _ in pages])
    right = sum(bool(a) == bool(b) for (_, want), got in zip(pages, found, strict=True) for a, b in zip(want, got, strict=True))
    assert right >= 0.97 * sum(len(want) for _, want in pages)


def test_block_texts():
    page = "<p>a&amp;b <b>c</b>d<br>e<script>x</p></script><li>f\n g<li>h<!-- i --><div class='x-y'>j</div></p>k"
    assert [(t, p) for t, p, _ in html_text.blocks(page)] == [
        ("a&b cd e", ("<p>",)), ("f g", ("<p>", "<li>")), ("h", ("<p>", "<li>")), ("j", ("<p>", "<li>", "<div>", "x", "y")), ("k", ()),
    ]


def test_pages_keep_their_rows(spark):
    page = "<nav><a href=x>Menu</a></nav><article><h1>Old walls</h1><p>The river runs north.</p></article><footer>end</footer>"
    pages = spark.createDataFrame([(1, page), (1, page), (2, None), (3, "")], "page_id long, html string")
    got = sorted((r.page_id, r.text) for r in html_text.main_text(pages).collect())
    assert got == [(1, "Old walls The river runs north.")] * 2 + [(2, ""), (3, "")]
    assert html_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["b l 0 r g h", "so b.l.0.r.g.h", "blloorgh", "b l l 0 r g h", "BL00RGHH!", "b*l*o*r*g*h"])
def test_combined_disguises_are_restored(text):
    assert "blorgh" in toxicity.Restorer({}).words(text)


def test_look_alikes_far_into_a_word_are_seen():
    # A made-up word with its first look-alike after 60 letters.
    assert "stone" * 12 + "blorgh" in toxicity.Restorer({}).words("so " + "stone" * 12 + "bl0rgh, yes")


def test_the_smallest_shares_still_draw_rows(spark):
    rows = spark.range(20_000_000)
    assert 2 <= rows.filter(drawn("id", 6e-7)).count() <= 40
    assert rows.limit(50).filter(drawn("id", 3.0)).count() == 50


def test_few_pages_are_sampled_from_many(spark):
    pages = spark.range(4000).selectExpr("concat('<p>', id % 3000, '</p>') as html")
    assert 50 <= len(html_text.sample_texts(pages)) <= 200


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>one <svg class=i/> two</p><p>three</p>", ["one two", "three"]),
        ("<p>one <svg><path d='x'/>icon</svg> two</p>", ["one two"]),
        ("<html><head><title>t</title><script>'<p>'</script><meta name=x><body><p>one</p>", ["one"]),
        ("<head><link href=x><style>p {}</style><h1>one</h1><p>two", ["one", "two"]),
        ("<head><title>t</title></head><header>one</header>", ["one"]),
    ],
)
def test_skipped_elements_end_where_they_should(page, texts):
    assert [t for t, _, _ in html_text.blocks(page)] == texts


def test_a_long_page_does_not_stretch_the_others(monkeypatch):
    sizes, stack = [], html_text._stack
    monkeypatch.setattr(html_text, "_stack", lambda pages: sizes.append(len(pages) * max(map(len, pages))) or stack(pages))
    pages = [html_text.vectors([("a b", ("<td>",), 0)] * n) for n in [*[5] * 60, 20_000, 0]]
    assert [len(x) for x in html_text.label(html_text.new_weights(), pages)] == [len(p) for p in pages]
    assert max(sizes) == 20_000


def test_names_far_out_on_the_path_count(weights):
    inner = '<div class="row wide grid flex">' * 4
    text = "<p>The river runs past old stone walls and a quiet mill.</p>" * 3
    page = f"<article>{inner}{text}{'</div>' * 4}</article><aside>{inner}{text}{'</div>' * 4}</aside>"
    (kept,) = html_text.label(weights, [html_text.vectors(html_text.blocks(page))])
    assert kept.tolist() == [True] * 3 + [False] * 3
