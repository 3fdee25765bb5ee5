import re
from html import unescape

import numpy as np
import pytest

from chartferry.llm import jobs
from chartferry.llm.pages.blocks import joined_text, page_blocks
from chartferry.llm.pages.extraction import (
    extract_main_text,
    fit_block_labeller,
    label_blocks,
)
from chartferry.llm.pages.lstm import BiLstm
from tests.llm.support import read_table_rows
from tests.support import make_df, get_physical_plan, rows_of

# A synthetic article and the page layouts that contain it.
STORY = [
    "River bridge reopens",
    "The old bridge over the river opened again on Monday, after two years of repairs that cost "
    "the town more than it had planned and kept the two banks a long detour apart.",
    "What comes next",
    "Buses will cross it from May, and the ferry that stood in for it will be sold to the highest "
    "bidder, said the council, which hopes to recover a part of its outlay.",
    "Few will miss it.",
]
BODY = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*STORY)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>Local news</a><li><a href=/c>Sport</a></ul>"
READER_COMMENT = "I drove over it this morning and have to say that it looks no different to me at all."
LAYOUTS = {
    "telling tags": f"""<header><h1>Town Post</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <aside><p>{READER_COMMENT}</p></aside></article><section id="comments"><h3>Comments</h3><article>
        <p>{READER_COMMENT}</p></article></section></main><form><p>Get our letter each week.</p></form>
        <footer><p>Published daily since long ago.</p></footer>""",
    "telling names": f"""<div class="cookie-bar"><p>{READER_COMMENT}</p></div>
        <div id="mainMenu">{LINKS}</div>
        <div class="post-body">{BODY}<div class="ad-slot">Shoes at half price today.</div></div>
        <div class="comment-list"><div class="comment"><p>{READER_COMMENT}</p></div></div>
        <div id="sidebar"><p>{READER_COMMENT}</p></div><div class="site-footer">Town Post Ltd.</div>""",
    "no hints": f"""<div class="q1">{LINKS}</div><div class="q2"><div class="q3">{BODY}</div>
        <div class="q4"><h3>More</h3>{LINKS}</div></div><div class="q5">© Town Post</div>""",
    "layout table": f"<table><tr><td>{LINKS}<td>{BODY}</table><div>© Town Post</div>",
    "bare": BODY,
}
PAGE_TEMPLATE = f"<nav>{LINKS}</nav>{{}}<footer>© Town Post</footer>"
COMMENT_THREAD = "".join(
    f"<div><b>{name}</b><p>{READER_COMMENT}</p></div>"
    for name in ("Sam", "Kit Lee", "Jo")
)
ADVERT = '<span class="advert">Shoes at <b>half price</b> today.</span>'
ARTICLES = {
    "a state in the class": f'<article class="post has-comments">{BODY}</article>',
    "subjects in the class": f'<article class="post category-social tag-legal">{BODY}</article>',
    "unknown kinds of class": f'<article class="comments-open section-legal">{BODY}</article>',
    "contrary names": f'<div class="entry share-enabled">{BODY}</div>',
    "an advert in a line": f"<article>{BODY.replace(' after', f' {ADVERT} after')}</article>",
    "adverts at the ends": f"<article>{BODY.replace('Few', f'{ADVERT}Few')}<p>{ADVERT}</article>",
    "a named thread": f'<article>{BODY}<div id="feedback"><p>{READER_COMMENT}</p></div></article>',
    "an unnamed thread": f'<article>{BODY}<div id="x7"><h3>Your say</h3>{COMMENT_THREAD}</div></article>',
}
LAYOUTS |= {name: PAGE_TEMPLATE.format(article) for name, article in ARTICLES.items()}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return fit_block_labeller(
        jobs.read_corpus_table(spark, data_dir / "sf0.001", "pages")
    )


def extract_main_lines(labeller, html):
    blocks = page_blocks(html)
    return joined_text(blocks, label_blocks(labeller, [blocks])[0]).splitlines()


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p> a\n\t<b>b</b>c<br>d &amp;lt; &#233;&nbsp;</p>e", ["a bc d &lt; é", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p><b>a<p>b<ul><li>c<li>d</ul></div></i>e", ["a", "b", "c", "d", "e"]),
        ("<p title='x > y'>1 < 2</p><a href=x/>y</a>", ["1 < 2", "y"]),
        ("<p hidden>a<p style='display: none'>b<p><svg><text>c</text></svg>d", ["d"]),
        ("a<script>never closed", ["a"]),
        ("a<div class='cut off", ["a"]),
        pytest.param(
            "&#" + "1" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"], id="huge reference"
        ),
    ],
)
def test_parses_blocks_from_malformed_and_unusual_html(html, texts):
    assert [block.text for block in page_blocks(html)] == texts


def test_joined_text_preserves_spacing_with_or_without_inline_ads():
    blocks = page_blocks(
        '<p>a<i class="ad">b </i>c <i class="ad">d</i></p><p><i class="ad">e</i>f'
    )
    assert joined_text(blocks, [True] * 6) == "ab c d\nef"
    assert joined_text(blocks, [block.text in "acf" for block in blocks]) == "a c\nf"


def test_batched_logits_match_per_sequence_reference():
    model = BiLstm(5, embedding=4, hidden=3, dtype=np.float64)
    lengths = [4, 1, 0, 9, 4]
    weights = model.weights
    embeddings = np.random.default_rng(1).normal(size=(18, 4))

    def compute_hidden_states(sequence, direction):
        hidden = cell = np.zeros(3)
        for embedding in sequence:
            preactivations = (
                embedding @ weights["input"][direction]
                + hidden @ weights["recurrent"][direction]
            )
            *gates, candidate = np.split(
                preactivations + weights["gate_bias"][direction, 0], 4
            )
            input_gate, forget_gate, output_gate = (
                1 / (1 + np.exp(-gate)) for gate in gates
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            yield (hidden := output_gate * np.tanh(cell))

    expected = [
        np.concatenate(features) @ weights["output"] + weights["output_bias"][0]
        for sequence in np.split(embeddings, np.cumsum(lengths)[:-1])
        for features in zip(
            compute_hidden_states(sequence, 0),
            list(compute_hidden_states(sequence[::-1], 1))[::-1],
            sequence,
        )
    ]
    assert model.logits(embeddings, lengths) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    model = BiLstm(5, embedding=4, hidden=3, dtype=np.float64)
    features = np.random.default_rng(0).normal(0, 9, (8, 5))
    lengths = [3, 1, 4]
    labels = np.array([1, 0, np.nan, 1, 0, 0, 1, 1])

    def compute_loss():
        logits = model.logits(model.embed(features), lengths)
        return np.nanmean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            model.weights[name][index] -= 1e-7


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    model = BiLstm(5, embedding=4, hidden=3, dtype=np.float64)
    embeddings = np.random.default_rng(0).random((12, 4))
    for endpoint in (0, 6):
        perturbed = embeddings.copy()
        perturbed[endpoint] += 1
        changed_mask = model.logits(perturbed, [7, 0, 5]) != model.logits(
            embeddings, [7, 0, 5]
        )
        assert changed_mask.tolist() == [True] * 7 + [False] * 5


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract_main_lines(labeller, LAYOUTS[layout]) == STORY


def test_handles_edge_case_rows_and_column_name_collisions(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{BODY}{f'<p>{STORY[1]}' * 8000}</article>"
    html_pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "<div>" * 20_000,
        BODY,
        BODY,
        long_page,
    ]
    pages_df = make_df(
        spark,
        "page_id long, html string, text int",
        [(None, html, 1) for html in html_pages],
    )
    result_df = extract_main_text(pages_df.coalesce(1), labeller).select("text")
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [[]] * 4 + [STORY] * 2 + [STORY + [STORY[1]] * 8000]
    assert [text.splitlines() for (text,) in rows_of(result_df)] == expected


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, "html string", [])
    assert (
        extract_main_text(
            pages_df, fit_block_labeller(pages_df, practice_pages=5)
        ).count()
        == 0
    )


def test_job_extracts_articles_from_unseen_pages(spark, data_dir):
    expected = {}
    for page in read_table_rows(data_dir / "sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            re.sub("<[^>]*>", " ", part) for part in re.split("</?p>|</?h1>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    actual = rows_of(jobs.page_main_texts(spark, data_dir / "sf0.1"))
    assert len(actual) == len(expected)
    assert np.mean([row[1:4] == expected[row[0]] for row in actual]) > 0.995
