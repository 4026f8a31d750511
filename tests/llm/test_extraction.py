"""Tests for HTML parsing, inference (against brute force) and extraction from synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spindlewatch.llm import queries
from spindlewatch.llm.dom import parse
from spindlewatch.llm.extraction import (
    PRIOR,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from spindlewatch.llm.page_features import node_features
from spindlewatch.llm.tree_model import Forest, Potentials, sum_product
from tests.llm.support import random_text, read_stored_rows, make_df, with_clashes

LAYOUTS = {
    "landmarks": (
        "<header><h1>{site}</h1>{menu}</header><main><article><header><h1>{title}</h1></header>"
        "{first}<aside><p>{noise}</aside>{rest}<footer>{site}</footer></article>"
        "<section id=comments>{comments}</section></main><footer><p>{noise}</footer>"
    ),
    "names": (
        "<div class='cookie-bar'><p>{noise}</div><div class='page has-sidebar'>{menu}"
        "<div class=post><h1>{title}</h1><div class=postBody>{first}<div class=ad_slot>{noise}"
        "</div>{rest}</div></div><div class=sidebar><p>{noise}</div></div>"
    ),
    "no names": (
        "<div><div>{site}</div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div>"
        "<div>{comments}</div><div><h3>{site}</h3><p>{noise}</p>{menu}</div></div><div>{noise}"
    ),
    "table": (
        "<form><table><tr><td colspan=2>{site}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}"
        "<tr><td>&copy; {site}</table></form>"
    ),
    "sections": (
        "{menu}<article><h1><a href=/>{title}</a></h1><section>{first}</section><section>{rest}"
        "</section>{menu}<form><p>{noise}<input></form></article><div>{comments}</div>"
    ),
    "site as h1": (
        "<div class=with-sidebar><div><h1>{site}</h1>{menu}</div><div><h2>{title}</h2>"
        "<div><div>{first}</div></div><div><div>{rest}</div></div></div><div>{noise}</div></div>"
    ),
    "nested replies": (
        "<ARTICLE><H1>{title}</H1>{first}<div style='display:none'>{noise}</div>{rest}"
        "<article><p>{noise}</article></ARTICLE><div role=contentinfo><p>{noise}</div>"
    ),
    "title apart": (
        "<div class=x1>{menu}</div><div class=x2><h1>{title}</h1></div><div class=x3>{first}</div>"
        "<div class=x4>{noise}</div><div class=x3>{rest}</div><div><h3>3 Comments</h3><p>{noise}"
    ),
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    sizes = [6, 50, 4, 3, 30, 5, 5, 20 + seed % 60]
    blocks = [
        random_text(100 * seed + n, size) + "." * (size > 6)
        for n, size in enumerate(sizes)
    ]
    source = LAYOUTS[layout].format(
        title=blocks[0],
        first="<p>{}</p><p>{}</p>".format(*blocks[1:3]),
        rest="<h2>{}</h2><p>{}<ul><li>{}<li>{}</ul><blockquote>{}</blockquote>".format(
            *blocks[3:]
        ),
        site=random_text(-seed, 2),
        noise=random_text(seed - 10**6, 25) + ".",
        menu="<ul>"
        + "".join(f"<li><a href=/{n}>{random_text(n, 2)}</a>" for n in range(5))
        + "</ul>",
        comments="".join(
            f"<div><b>{random_text(n, 1)}</b><p>{random_text(n, 60)}.</div>"
            for n in range(4)
        ),
    )
    return source, "\n".join(blocks)


def extract_and_collect(spark, sources, model=PRIOR):
    pages_df = with_clashes(
        make_df(spark, "page_id long, html string, text int", enumerate(sources))
    )
    return [
        row.text
        for row in extract_main_text(pages_df, model).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>a<b>b</b> \n c&amp;&#100;&nbsp;<p>e<br>f<br> <br>g",
            ["ab c&d", "e f", "g"],
        ),
        ("a<script>'<p>x'</SCRIPT >b<!-- <p>y -->c<style>z", ["abc"]),
        ("<p title='>x'>1 < 2 &lt;i&gt;</p>3<hr>4<a href=", ["1 < 2 <i>", "3", "4"]),
        (
            "<p hidden>x<p>a<span style='display: none'>y</span><button><p>z</button>b",
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div>e<svg/>f",
            ["a", "b", "c", "d", "ef"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [node.text for node in parse(source) if node.text] == blocks


@given(
    st.lists(
        st.from_regex(
            r"</?(p|li|td|tr|h1|a|b|div|svg|html|body|head)( hidden|/)?>",
            fullmatch=True,
        )
        | st.text("x <&", max_size=3)
    )
)
def test_parses_tag_soup_into_tree_in_document_order(fragments):
    nodes = parse("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes))
    assert len(node_features(nodes)) == len(nodes)


@pytest.mark.parametrize("labels", [None, np.array([-1, -1, 1, 0, -1, -1, -1, 1])])
def test_sum_product_matches_brute_force_enumeration(labels):
    rng = np.random.default_rng(0)
    nodes = np.arange(8)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, 6])
    kinds = nodes % 2
    potentials = Potentials(rng.normal(size=8), rng.normal(size=(2, 2, 2)))
    masses = np.zeros((8, 2, 2))
    for states in map(np.array, product([0, 1], repeat=8)):
        if labels is None or ((labels < 0) | (labels == states)).all():
            parent_states = np.append(states, 0)[parents]
            score = (
                potentials.weights @ states
                + potentials.tables[kinds, parent_states, states].sum()
            )
            masses[nodes, parent_states, states] += np.exp(score)
    log_partition, joint = sum_product(
        Forest(parents, kinds, nodes, nodes), potentials, labels
    )
    assert log_partition == pytest.approx(np.log(masses[0].sum()))
    assert joint == pytest.approx(masses / masses[0].sum())


def test_model_trained_from_scratch_generalizes_to_unseen_pages(spark):
    labelled_pages = [
        make_page(layout, seed) for layout in LAYOUTS for seed in range(1, 9)
    ]
    zero_prior = Potentials(0 * PRIOR.weights, 0 * PRIOR.tables)
    train_df = make_df(
        spark,
        "html string, main_text string",
        [*labelled_pages, (None, ""), ("<p>x", None)],
    )
    model = fit_extractor(train_df, prior=zero_prior, prior_strength=0.1)
    sources, expected = zip(
        *(make_page(layout, seed) for layout in LAYOUTS for seed in range(50, 55))
    )
    assert (
        np.mean(np.array(extract_and_collect(spark, sources, model)) == expected) >= 0.9
    )


def test_model_trained_on_markup_labels_generalizes_to_other_layouts(
    spark, medium_data
):
    model = fit_extractor(
        label_by_markup(queries.read_table(spark, medium_data, "pages"))
    )
    assert not np.allclose(model.weights, PRIOR.weights)
    sources, expected = zip(*(make_page(layout, 7) for layout in LAYOUTS))
    assert dict(zip(LAYOUTS, extract_and_collect(spark, sources, model))) == dict(
        zip(LAYOUTS, expected)
    )


def test_handles_edge_case_pages(spark):
    lines = [f"{random_text(n, 12)}." for n in range(20_000)]
    expected = {
        None: "",
        "": "",
        "just some text": "just some text",
        "<nav><a href=/>Home</a></nav><footer>Made by us.</footer>": "",
        "<div>" * 5000 + "<p>Deep down.": "Deep down.",
        "<article><p>" + "<p>".join(lines): "\n".join(lines),
    }
    assert extract_and_collect(spark, [*expected, ""]) == [*expected.values(), ""]


def test_handles_empty_input(spark):
    assert (
        fit_extractor(label_by_markup(make_df(spark, "page_id long, html string", [])))
        is PRIOR
    )
    assert extract_and_collect(spark, []) == []


def test_main_texts_query_returns_only_article_text(spark, medium_data):
    expected = []
    for page_id, url, source in read_stored_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1])
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        map(tuple, queries.main_texts(spark, medium_data).collect())
    ) == sorted(expected)
