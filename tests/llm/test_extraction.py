import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sitetally.llm import queries
from sitetally.llm.boosting import fit_boosted_trees
from sitetally.llm.dom import Forest
from sitetally.llm.extraction import decode_tree, extract_main_text, fit_extractor
from sitetally.llm.node_features import compute_node_features
from sitetally.llm.node_tokens import tokenize_nodes
from sitetally.llm.page_layouts import made_up_page
from tests.llm.site_layouts import ARTICLE_PARTS, SITE_LAYOUTS
from tests.llm.support import make_documents, read_sample_rows, with_conflicting_columns
from tests.llm.unseen_pages import UNSEEN_PAGES
from tests.support import sort_rows, rows_of, sample_folder

# These pages and their reader comments are synthetic test data.
PARAGRAPH_ONE = "The river rose through the night, and by morning the lower town stood under a foot of water."
PARAGRAPH_TWO = "Volunteers filled sandbags at the school while the council met to decide what came next."
MENU = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
PAGES = {
    f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "<p>no</p>"</script></head>
    <body><header><h1>The Daily</h1><nav>{MENU}</nav></header>
    <div id="cookie-banner">We use cookies to improve your stay. <button>OK</button></div>
    <main><article><header><h1>Flood</h1></header><p>{PARAGRAPH_ONE}</p><div class="ad-slot">Buy boots</div>
    <h2>Next</h2><p>{PARAGRAPH_TWO}</p><footer>Filed under weather</footer></article>
    <section class="comments"><h2>Comments</h2><article><p>{PARAGRAPH_TWO} I saw it!</p></article></section>
    </main><aside><p>{PARAGRAPH_ONE} More soon.</p></aside><form><label>Mail</label><input></form>
    <footer>&copy; The Daily</footer></body></html>""": [
        "Flood",
        PARAGRAPH_ONE,
        "Next",
        PARAGRAPH_TWO,
    ],
    f"""<body class="has-sidebar"><div class="topNav">{MENU}</div><div class="post-body">
    <p>{PARAGRAPH_ONE}<p>{PARAGRAPH_TWO}</div><div class="sidebar"><p>About us and our long history.</p></div>
    <div id="comments"><div class="comment"><p>{PARAGRAPH_ONE} So true.</p></div></div>""": [
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
    ],
    f"""<div>{MENU}</div><div><h1>Flood</h1><p>{PARAGRAPH_ONE} {PARAGRAPH_TWO}</p><p>{PARAGRAPH_TWO} {PARAGRAPH_ONE}</p></div>
    <div><a href="/legal">Imprint</a></div>""": [
        "Flood",
        f"{PARAGRAPH_ONE} {PARAGRAPH_TWO}",
        f"{PARAGRAPH_TWO} {PARAGRAPH_ONE}",
    ],
    f"""<nav>{MENU}</nav><article><p> Fish &amp;\n chips&nbsp;cost &#8364;5, <b>un</b>less<br>it
    <a href="/r">rains</a>.<!-- note --></p><ul><li>Salt<li>Vinegar</ul><p hidden>Secret</p>
    <table><tr><td>Cod<td>7</table><blockquote>{PARAGRAPH_ONE}</blockquote></article>""": [
        "Fish & chips cost €5, unless it rains.",
        "Salt",
        "Vinegar",
        "Cod",
        "7",
        PARAGRAPH_ONE,
    ],
    f"<div class='ad'>{PARAGRAPH_ONE}</div><article><p>Hi.</article><footer>{PARAGRAPH_TWO}": [
        "Hi."
    ],
    f"<nav>{MENU}</nav><footer>All rights reserved.</footer>": [],
    f"<p>{PARAGRAPH_ONE}</p></div></b><p>{PARAGRAPH_TWO}<a href='": [
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
    ],
    PARAGRAPH_ONE: [PARAGRAPH_ONE],
    "<article>" + f"<p>{PARAGRAPH_ONE}" * 5000: [PARAGRAPH_ONE] * 5000,
    "<div>" * 5000 + f"<article><p>{PARAGRAPH_ONE}": [PARAGRAPH_ONE],
    "": [],
    None: [],
}


def story(
    inner_html: str = "", after: str = "", body: str = "", article: str = ""
) -> str:
    return f"""<html><body {body}><nav>{MENU}</nav><article {article}><h1>Flood</h1><p>{PARAGRAPH_ONE}</p>
    {inner_html}<p>{PARAGRAPH_TWO}</p></article>{after}<footer>&copy; The Daily</footer></body></html>"""


def expected_story_lines(*inner_lines: str) -> list[str]:
    return ["Flood", PARAGRAPH_ONE, *inner_lines, PARAGRAPH_TWO]


PARAGRAPH_THREE = "Some people feel tired or dizzy for a day or two, and should not drive until that passes."
COMMENT_POSTS = (
    "<div><p>I was there, and it was far worse.</p></div><div><p>Same here.</p></div>"
)
COMMENT_THREAD = f"<section><h2>3 Comments</h2>{COMMENT_POSTS}</section>"
MISLEADING_PAGES = {
    story(body='class="single comments-open"'): expected_story_lines(),
    story(article='class="post has-comments"'): expected_story_lines(),
    story(
        f'<section id="side-effects"><h2>Side effects</h2><p>{PARAGRAPH_THREE}</p></section>'
    ): expected_story_lines("Side effects", PARAGRAPH_THREE),
    story('<h2 id="related-work">Related work</h2>'): expected_story_lines(
        "Related work"
    ),
    story('<h2 id="binary-search">Binary search</h2>'): expected_story_lines(
        "Binary search"
    ),
    story(
        '<p>It closed at <span class="share-price">$41</span> today.</p>'
    ): expected_story_lines("It closed at $41 today."),
    story(
        '<pre><code>x = 1 <span class="hljs-comment"># start at one</span></code></pre>'
    ): expected_story_lines("x = 1 # start at one"),
    story().replace(
        "<h1>Flood</h1>", f"<header><h1>Flood</h1><p>{PARAGRAPH_THREE}</p></header>"
    ): [
        "Flood",
        PARAGRAPH_THREE,
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
    ],
    story(
        after=f'<div id="disqus_thread">{COMMENT_POSTS}</div>'
    ): expected_story_lines(),
    story(after=COMMENT_THREAD): expected_story_lines(),
    story().replace(
        "</article>", f"{COMMENT_THREAD}</article>"
    ): expected_story_lines(),
    story().replace(
        "</article>", f'<div class="comments">{COMMENT_POSTS * 9}</div></article>'
    ): expected_story_lines(),
    story(
        f'<div class="related-posts"><h3>Related</h3>{MENU}</div>'
    ): expected_story_lines(),
    story(
        f'<div class="advertisement"><p>{PARAGRAPH_THREE}</p></div>'
    ): expected_story_lines(),
}
PAGES |= MISLEADING_PAGES
PAGES |= {
    story(part): expected_story_lines(*blocks) for part, blocks in ARTICLE_PARTS.items()
}


def make_pages(spark, rows):
    return make_documents(spark, rows).toDF("page_id", "html")


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(make_pages(spark, []))


@pytest.fixture(scope="module")
def extracted(spark, model):
    pages = with_conflicting_columns(make_pages(spark, enumerate(PAGES)))
    return dict(extract_main_text(pages, model, ["page_id"]).collect())


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_extracts_article_from_handwritten_pages(extracted, number):
    assert extracted[number] == "\n\n".join(list(PAGES.values())[number])


def test_exact_match_rate_on_held_out_layouts(spark, model):
    held_out = {seed: made_up_page(seed) for seed in range(10_000, 10_300)}
    pages = make_pages(spark, ((seed, page) for seed, (page, _) in held_out.items()))
    actual = extract_main_text(pages, model, ["page_id"]).collect()
    assert np.mean([text == held_out[seed][1] for seed, text in actual]) > 0.9


@pytest.mark.parametrize(
    "layouts", [SITE_LAYOUTS, UNSEEN_PAGES], ids=["known", "unseen"]
)
def test_block_precision_and_recall_on_handwritten_layouts(model, layouts):
    texts = model.main_texts([page.encode() for page, _ in layouts.values()])
    actual = [Counter(text.split("\n\n")) for text in texts]
    expected = [Counter(blocks) for _, blocks in layouts.values()]
    true_positives = sum((a & b).total() for a, b in zip(actual, expected))
    assert all(
        true_positives > 0.9 * sum(map(Counter.total, blocks))
        for blocks in (actual, expected)
    )


def test_learns_css_class_weights_from_training_pages(spark):
    def make_page(name: str) -> bytes:
        return f'<article><p>{PARAGRAPH_ONE}</p><div class="{name}">{PARAGRAPH_THREE}</div></article>'.encode()

    class_names = [f"{word} w{n}" for word in ("reklame", "sidebar") for n in range(30)]
    rows = [
        (
            make_page(name),
            (
                PARAGRAPH_ONE
                if "reklame" in name
                else f"{PARAGRAPH_ONE}\n\n{PARAGRAPH_THREE}"
            ),
        )
        for name in class_names
    ]
    pages = spark.createDataFrame(rows, "html binary, wanted string")
    model = fit_extractor(pages, "wanted", made_up_pages=0)
    assert model.main_texts([make_page("topReklame"), make_page("sidebar")]) == [
        PARAGRAPH_ONE,
        f"{PARAGRAPH_ONE}\n\n{PARAGRAPH_THREE}",
    ]


def compute_page_features(model, pages):
    forest = Forest(page.encode() for page in pages)
    tokens, token_set_ids = tokenize_nodes(forest)
    return forest, compute_node_features(
        forest, tokens.scores(model.token_weights)[token_set_ids]
    )


def test_tree_aggregates_match_naive_traversal(model):
    forest, features = compute_page_features(
        model, [made_up_page(seed)[0] for seed in range(8)] + [""]
    )
    paths = []
    for node, parent in enumerate(forest.parent):
        paths.append([node, *(paths[parent] if parent != node else ())])
    subtrees = [[path[0] for path in paths if node in path] for node in forest.nodes]
    values = np.random.default_rng(0).integers(-3, 4, len(paths))

    assert list(forest.in_subtree(values)) == [
        values[subtree].sum() for subtree in subtrees
    ]
    assert list(forest.along_path(values)) == [values[path].sum() for path in paths]
    assert list(forest.least_above(values)) == [
        min(path, key=values.take) for path in paths
    ]
    page_nodes = [subtrees[path[-1]][::-1] for path in paths]
    assert list(forest.greatest_in_page(values)) == [
        max(nodes, key=values.take) for nodes in page_nodes
    ]

    chars = np.array([forest.chars[subtree].sum() for subtree in subtrees])
    link_density = [
        forest.link_chars[subtree].sum() for subtree in subtrees
    ] / np.maximum(chars, 1)
    text_density = chars / [
        max(np.count_nonzero(forest.chars[subtree]), 1) for subtree in subtrees
    ]
    page_fraction = chars / [max(chars[path[-1]], 1) for path in paths]
    is_element = forest.chars == 0
    for expected in (
        chars,
        link_density,
        text_density,
        page_fraction,
        np.array(list(map(len, paths))),
    ):
        assert (
            np.isclose(features[:, is_element], expected[is_element], rtol=1e-3)
            .all(axis=1)
            .any()
        )


def test_page_features_are_independent_of_batching(model):
    pages = ["", "<div></div>", *(made_up_page(seed)[0] for seed in range(150))]
    unbatched = np.hstack([compute_page_features(model, [page])[1] for page in pages])
    assert (compute_page_features(model, pages)[1] == unbatched).all()


def test_boosted_tree_scores_match_naive_traversal(model):
    _, features = compute_page_features(model, list(MISLEADING_PAGES)[:4])
    trees, expected = model.trees, []
    for sample in features.T.tolist():
        expected.append(0.0)
        for split_features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 1
            while node < len(leaves):
                node = (
                    2 * node + 1
                    if sample[split_features[node]] > thresholds[node]
                    else 2 * node
                )
            expected[-1] += leaves[node - len(leaves)]
    assert trees.log_odds(features) == pytest.approx(expected)


def test_explicit_labels_override_markup_heuristics(spark):
    rows = [
        (n, f"<article>a{n}</article><aside>b{n}</aside>", f"b{n}") for n in range(60)
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, wanted string")
    model = fit_extractor(pages, "wanted", made_up_pages=0)
    actual = extract_main_text(pages, model, ["wanted"]).collect()
    assert all(row.text == row.wanted for row in actual)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, model):
    rows = [(None, PARAGRAPH_ONE), (1, PARAGRAPH_TWO), (1, PARAGRAPH_TWO)]
    assert (
        rows_of(extract_main_text(make_pages(spark, rows), model, ["page_id"])) == rows
    )
    assert extract_main_text(make_pages(spark, []), model, ["page_id"]).collect() == []


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_tree_finds_optimal_consistent_labeling(nodes):
    parents = [draw % (n + 1) for n, (draw, _) in enumerate(nodes)]
    log_odds = [x for _, x in nodes]
    masks = product([False, True], repeat=len(nodes))
    consistent = [
        mask
        for mask in masks
        if all(mask[p] >= selected for selected, p in zip(mask, parents))
    ]
    decoded = tuple(decode_tree(parents, log_odds))
    assert decoded in consistent
    assert np.dot(decoded, log_odds) == max(
        np.dot(mask, log_odds) for mask in consistent
    )


def test_boosting_learns_nonlinear_decision_boundary():
    samples = np.random.default_rng(0).uniform(-1, 1, (3, 4000)).astype(np.float32)
    labels = samples[0] ** 2 + samples[1] ** 2 < 0.6
    model = fit_boosted_trees(samples[:, :3000], labels[:3000])
    assert ((model.log_odds(samples[:, 3000:]) > 0) == labels[3000:]).mean() > 0.93


def test_query_extracts_article_from_every_sample_page(spark):
    expected = []
    for page_id, url, page in read_sample_rows(
        "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_texts(spark, sample_folder("sf0.1"))) == sort_rows(
        expected
    )
