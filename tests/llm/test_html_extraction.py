import html
import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowatlas.llm import html_extraction, page_layouts, queries
from flowatlas.llm.boosting import BoostedTrees
from flowatlas.llm.dom_features import NodeArrays
from tests.llm.texts import collect_row_counts, get_executed_plan

# The article and page layouts are synthetic test data.
TITLE = "Harbour reopens"
FIRST = (
    "After weeks of dredging, the harbour reopened on Monday, and ferries left at dawn. "
    * 2
    + "Crowds cheered."
)
SECOND_PARAGRAPH = "The council said that the work, which cost less than planned, should keep the channel clear for a decade."
ADVERT = "<div class=advert>Buy boats now, pay later.</div>"
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p><p>Good.</p>"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
READER_COMMENT = (
    "I have lived here for forty years, and nobody has ever asked us what we think about any of this. "
    * 3
)
LAYOUTS = {
    "semantic": f"<header><h1>The Gazette</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article></main>"
    f"<aside><h3>About</h3><p>{READER_COMMENT}</p></aside><footer>&copy; The Gazette</footer>",
    "named": f"<div id=topMenu>{MENU}</div><div class='cookie-banner'>We use cookies. <button>OK</button></div>"
    f"<div class='page has-sidebar'><div class=post>{ARTICLE}</div><div class=sidebar><p>{READER_COMMENT}</p></div></div>",
    "comments": f"<article>{ARTICLE}<section id=comments><h2>3 comments</h2>{f'<div class=comment><p>{READER_COMMENT}</div>' * 3}"
    "<form><label>Your name</label><input><textarea>Say it</textarea><button>Send</button></form></section></article>",
    "advert within": "<article>"
    + ARTICLE.replace("</p><p>", f"</p>{ADVERT}<p>")
    + "</article>",
    "unnamed": f"<div><div>{MENU}</div><div>{ARTICLE}</div><div><a href=/a>Terms</a> | <a href=/b>Help</a></div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}</table>",
    "roles": f"<div role=banner>The Gazette</div><div role=navigation>{MENU}</div><div role=main>{ARTICLE}</div>"
    f"<div role=complementary><p>{READER_COMMENT}</p></div><div role=contentinfo>All rights reserved.</div>",
    "joined names": f"<div id=topnav>{MENU}</div><div id=maincontent>{ARTICLE}</div><div class=adbox>{READER_COMMENT}</div>",
    "form around": f"<form id=aspnetForm><div class=menu>{MENU}</div><div class=content>{ARTICLE}</div></form>",
    "hidden": f"<main>{ARTICLE}<p style='display: none'>{READER_COMMENT}</p><aside>{READER_COMMENT}</aside></main>",
    "long comments": f"<div class=entry>{ARTICLE}</div><div class=comments>{f'<div><p>{READER_COMMENT}</p></div>' * 30}</div>",
    "coded names": f"<div class=x1>{MENU}</div><div class=k7><div class=q2>{ARTICLE}</div><div class=z9><h3>Replies</h3>"
    f"{f'<div class=w><div><a href=/u>Sam</a> on Monday</div><p>{READER_COMMENT}</p></div>' * 3}</div></div>",
    "deep": "<div>" * 200
    + f"<nav>{MENU}</nav><article>{ARTICLE}</article><footer>{READER_COMMENT}</footer>",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def extractor():
    return html_extraction.train(page_layouts.generate_labelled_pages())


def extract_all_text(page):
    nodes = NodeArrays([page])
    return nodes.texts(np.ones(len(nodes.forest.tags), bool))[0]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;&#233;&#x41;&lt;p&gt; &amp;amp;</p>",
            "a b &éA<p> &amp;",
        ),
        ("<p>un<b>bro</b>ken <i>a</i> <span class=x>b</span>c", "unbroken a bc"),
        (
            "<p><b>one<br><p>two</b><ul><li>three<li>four</ul>five",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<div>one<br>line<br> <br/>two<hr>three</p>four</div>",
            "one line\ntwo\nthree\nfour",
        ),
        (
            "<head><title>t</title><style>p{}</style><p>a<script>'</p>x'</script><!-- c --><svg><g>s</g></svg>b",
            "ab",
        ),
        ("<![if x]>a<![endif]><![nonsense]> 1 < 2", "a 1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["references", "inline", "unclosed", "breaks", "invisible", "stray", "deep"],
)
def test_extracts_visible_text_blocks(page, text):
    assert extract_all_text(page) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(extractor, layout):
    page = f"<!DOCTYPE html><html><head><title>Gazette</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extractor.main_texts(pa.array([page])).to_pylist() == [
        f"{TITLE}\n{FIRST}\n{SECOND_PARAGRAPH}\nGood."
    ]


def test_accuracy_on_held_out_layouts(extractor):
    pages = page_layouts.generate_labelled_pages(300, seed=1)
    nodes = NodeArrays(pages)
    unlabelled = pa.array(
        [re.sub(r' data-main-text="\w+"', "", page) for page in pages]
    )
    exact_matches = sum(
        map(
            str.__eq__,
            extractor.main_texts(unlabelled).to_pylist(),
            nodes.texts(nodes.labels()),
        )
    )
    assert exact_matches >= 0.9 * len(pages)


def test_decode_finds_highest_scoring_consistent_mask():
    nodes = NodeArrays(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    parents = nodes.forest.parents
    masks = itertools.product([False, True], repeat=len(parents))
    consistent_masks = np.array(
        [
            mask
            for mask in masks
            if all(p < 0 or mask[p] >= selected for selected, p in zip(mask, parents))
        ]
    )
    for log_odds in np.random.default_rng(0).normal(size=(50, len(parents))):
        assert (
            nodes.decode(log_odds).tolist()
            == consistent_masks[np.argmax(consistent_masks @ log_odds)].tolist()
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:3000], labels[:3000])
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_batch_extraction_matches_per_page_extraction_on_malformed_html(extractor):
    tags = [
        "p",
        "div class=ad",
        "a href=x",
        "li",
        "td",
        "h1",
        "h2",
        "b",
        "svg",
        "script",
        "br",
        "article",
        "body",
    ]
    fragments = [
        template.format(tag) for tag in tags for template in ("<{}>", "</{}>", "<{}/>")
    ]
    fragments += [*"<>&; ", "<!", "&#0", FIRST]

    @settings(deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=30).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def check(pages):
        per_page_texts = [
            extractor.main_texts(pa.array([page]))[0].as_py() for page in pages
        ]
        assert extractor.main_texts(pa.array(pages)).to_pylist() == per_page_texts

    check()


def test_extract_handles_edge_case_rows(spark, extractor):
    long_page = (
        f"<article><h1>{TITLE}</h1>{f'<p>{SECOND_PARAGRAPH}' * 20_000}</article>"
    )
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", ARTICLE)] * 2,
        (3, None, f"<nav>{MENU}</nav>"),
        (4, "u", long_page),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS text")
    expected = Counter(
        (*row[:2], extract_all_text(row[2]) if row[0] in (2, 4) else "") for row in rows
    )
    assert collect_row_counts(html_extraction.extract(pages_df, extractor)) == expected
    assert html_extraction.extract(pages_df.limit(0), extractor).count() == 0


def test_trains_on_labelled_pages_sampled_from_dataframe(spark):
    page = f"<div class=zork data-main-text=yes><p>{FIRST}</div><div class=quux><p>{FIRST}</div>"
    pages_df = spark.createDataFrame(
        [(page,)] * 40 + [(None,), (ARTICLE,)], "html string"
    )
    sample = html_extraction.sample_labelled_pages(pages_df, max_pages=30)
    assert sample == [page] * 30
    assert html_extraction.train(sample).main_texts(pa.array([page])).to_pylist() == [
        FIRST
    ]


def test_query_extracts_article_from_each_sample_page(spark, corpus_dir):
    expected = Counter()
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    result_df = queries.main_texts(spark, corpus_dir)
    assert result_df.columns == ["page_id", "url", "text", "n_chars"]
    assert collect_row_counts(result_df) == expected
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
