"""Tests for main-text extraction on synthetic pages outside the decision tree's training set."""

import numpy as np
import pytest

from lanewise.llm.decision_tree import Split, fit_tree
from lanewise.llm.extraction import (
    load_example_blocks,
    extract_main_text,
    fit_block_tree,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns

LONG = " ".join(["river"] * 45)
SHORT = " ".join(["stone"] * 15)
MENU_HTML = "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(5))

PAGES = {
    "semantic": (
        f"""<!DOCTYPE html><head><title>Tab</title><style>p{{}}</style><script>x="</p><p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><!-- ad -->
        <div id="cookieBanner">{LONG}</div><main><article><header><h1>Title</h1></header>
        <p>Fish &amp;\n <b>chi</b>ps&#33;<br>Now<p>No.<div class="ad-slot">{SHORT}</div>
        <p>{SHORT} <a href="/x">and more</a></p><ul><li>One<li>Two</ul><p hidden>{LONG}</p>
        <p>See: <a href="/y">{SHORT}</a></p><form><label>Mail</label><button>Go</button></form></article>
        <section class="comments"><article><p>{LONG}</p></article></section></main>
        <aside><p>{LONG}</p></aside><div>{LONG}</div><footer>&copy; {SHORT}</footer>""",
        ["Title", "Fish & chips! Now", "No.", f"{SHORT} and more", "One", "Two"],
    ),
    "named boxes": (
        f"""<form><div class="top-menu">{MENU_HTML}</div><div class="post-body"><h2>Head</h2><div>{LONG}</div>End.
        </div><div class="sidebar"><div class="content">{LONG}</div></div></form>""",
        ["Head", LONG, "End."],
    ),
    "unnamed boxes": (
        f"""<div><ul>{MENU_HTML}</ul></div><div><h1>Head</h1><p>{LONG}</p><p>Yes.</p><p>{SHORT}</p><p>{LONG}</p>
        </div><div><ul>{MENU_HTML}</ul></div><div>All rights reserved</div>""",
        ["Head", LONG, "Yes.", SHORT, LONG],
    ),
    "unnamed comments": (
        f"""<div class="page sidebar-right"><div>{SHORT}</div><div><h1>Head</h1><div><p>{LONG}</p></div>
        <div><p>Yes.</p></div></div><div><div>Reader</div><p>{LONG}</p></div><nav>{SHORT}</nav></div>""",
        ["Head", LONG, "Yes."],
    ),
    "flat": (
        f"{MENU_HTML}</li><div>Log in first</div>{MENU_HTML}</li><p>{LONG}<p>Yes.<p>{LONG}</p>{MENU_HTML}</li><p>No warranty",
        [LONG, "Yes.", LONG],
    ),
    "broken": (
        f"</p></div><![odd[x]]><article><p class=notice><b>Open<p>&#{'9' * 5_000};<h2 id=related-work>a < b &am",
        ["\N{REPLACEMENT CHARACTER}", "a < b &am"],
    ),
    "deep and long": ("<article>" + f"<div><p>{SHORT}" * 20_000, [SHORT] * 20_000),
    "never ends": ("<article>Text" + "<a " * 100_000, ["Text"]),
    "bare": ("Just some text", ["Just some text"]),
    "links only": (f"<ul>{MENU_HTML}</ul>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "url string, html string, text string")
    )
    return collect_sorted(extract_main_text(pages_df), "url", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_without_boilerplate(extracted, name):
    assert [text for url, text in extracted if url == name] == [
        "\n\n".join(PAGES[name][1])
    ] * 2


def test_training_labels_determine_extracted_blocks(spark):
    tree = fit_block_tree(
        load_example_blocks(spark).selectExpr(
            "* EXCEPT (keep)", "linked_words = words AS keep"
        )
    )
    pages_df = make_df(spark, [(f'<p>{LONG}</p><a href="/">Home</a>',)], "html string")
    assert collect_sorted(extract_main_text(pages_df, tree)) == [("Home",)]
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_tree_selects_split_with_largest_impurity_decrease():
    features = np.array([[0, 1], [1, 2], [0, 8], [1, 9]])
    assert fit_tree("ab", features, np.array([False, False, True, True])) == Split(
        "b", 5, False, True
    )
    assert fit_tree("ab", features[:0], np.array([], bool)) is False
