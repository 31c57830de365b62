import html
import re
from itertools import compress
from operator import eq
from statistics import fmean

import pytest
from pyspark.ml.linalg import Vectors

from rolewatch.llm.corpus import read_corpus
from rolewatch.llm.html_blocks import text_blocks
from rolewatch.llm.main_text import (
    CONTENT_MARK,
    FEATURES,
    built_in_pages,
    extract_main_text,
    labelled_blocks,
    train_block_tree,
)
from tests.llm.support import random_prose, assert_rows_equal

MENU = "".join(f'<li><a href="/{n}">{random_prose(n, 1)}</a>' for n in range(5))
ARTICLE = [
    random_prose("a", 45),
    random_prose("b", 3),
    random_prose("c", 60),
    random_prose("d", 28),
]
BODY = "".join(f"<p>{block}</p>" for block in ARTICLE)
NOISE = f"<p>{random_prose('noise', 40)}</p>"
LAYOUTS = [
    f"<header>{NOISE}</header><article>{BODY}<section id=comments><article>{NOISE}</article></section></article>",
    f"<div class='cookieBanner'>{NOISE}</div><div class='entry-content'>{BODY}</div><div>{NOISE}</div>",
    f"<body class='sidebar'><form><ul>{MENU}</ul><main>{BODY}<form>{NOISE}</form></main>{NOISE}</form>",
    f"<div class='content-sidebar-wrap'><article class='has-comments'>{BODY}</article><aside>{NOISE}</aside></div>",
    f"<ul>{MENU}</ul><div>{BODY}</div><div><a href='/t'>Terms</a> <a href='/p'>Privacy</a></div><div>&copy; Us</div>",
    f"<div><ul>{MENU}</ul></div>{BODY.replace('p>', 'div>')}<ul>{MENU}</ul>",
    BODY,
    *(
        f"<div class='{class_names}'><ul>{MENU}</ul><article>{BODY}</article></div>"
        for class_names in ("site sidebar-right", "page nav-closed", "fixed-header")
    ),
    f"<div class='page nav-closed'><ul>{MENU}</ul>{BODY}</div>",
    f"<article class='post comments-open'>{BODY}</article>",
    "<article><p>{}<section id=related-work><h2>{}</h2><p>{}</section><section id=side-effects><p>{}".format(
        *ARTICLE
    ),
    "<article><header><p>{}<h2>{}</h2></header><p>{}<p>{}</article>".format(*ARTICLE),
    f"<article><ins class=adsbygoogle>{NOISE}</ins>{BODY.replace('</p>', '<span class=ad>Buy now</span></p>')}",
    f"<article><p>{random_prose('teaser', 11)}</article><div>{BODY}</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(labelled_blocks(spark))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x41;<br>d<p>e",
            ["a bc &lt; éA d", "e"],
        ),
        (
            "<script>x = '</p><p>no'</script><style>p{}</style>a<!-- <p>no -->b<title>no</title>",
            ["ab"],
        ),
        (
            "<p>a <span hidden>no <span>no</span> no</span>b<button>no</button><div style=display:none>no",
            ["a b"],
        ),
        (
            "<p title='a > b'>1 < 2</i></div> still<svg><path/><text>no</text></svg> here",
            ["1 < 2 still here"],
        ),
        ("<![weird]><p>a<![CDATA[no]]><?php no ?><hr>b<a href='cut", ["a", "b"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
    ],
    ids=range(6),
)
def test_parses_html_into_text_blocks(page, texts):
    assert [block.text for block in text_blocks(page)] == texts


def test_link_density():
    blocks = text_blocks(
        "<p>ab <a href=x>cd <i>ef</i></a> <a name=y>gh</a><li><a href=z>open<li>closed"
    )
    assert [(block.words, block.link_density) for block in blocks] == [
        (4, 0.5),
        (1, 1),
        (1, 0),
    ]


def test_tree_uses_features_of_neighbouring_blocks(tree):
    used_features = {
        name
        for name, importance in zip(
            FEATURES, tree.featureImportances.toArray(), strict=True
        )
        if importance
    }
    assert {"words", "link_density"} <= used_features and any(
        name.startswith(("previous", "next")) for name in used_features
    )


def test_unseen_layouts_and_edge_cases(spark, tree):
    cases = [(page, "\n".join(ARTICLE)) for page in LAYOUTS + LAYOUTS[:1]]
    cases += [(None, ""), ("", ""), ("<html><img src=x>", ""), (f"<nav>{MENU}", "")]
    short_text = random_prose("brief", 20)
    cases += [
        (
            f"<article><p>{short_text}</article><div>{random_prose(size, size)}</div>",
            short_text,
        )
        for size in (20, 200, 400)
    ]
    cases.append((f"<article>{BODY * 5000}", "\n".join(ARTICLE * 5000)))
    pages = spark.createDataFrame(
        list(enumerate(page for page, _ in cases)), "page_id long, html string"
    )
    result = extract_main_text(pages.selectExpr("*", "1 AS text", "2 AS _blocks"), tree)
    assert_rows_equal(
        result.select("page_id", "text", "_blocks"),
        [(i, text, 2) for i, (_, text) in enumerate(cases)],
    )
    assert extract_main_text(pages.limit(0), tree).collect() == []


def reference_block_predictions(tree, blocks):
    """Return the model's prediction for each block, using feature vectors built in pure Python."""

    def get_feature(index, field):
        return float(getattr(blocks[index], field)) if 0 <= index < len(blocks) else 0.0

    vectors = (
        [get_feature(i + offset, field) for field, offset in FEATURES.values()]
        for i in range(len(blocks))
    )
    return [tree.predict(Vectors.dense(vector)) == 1 for vector in vectors]


def test_column_expression_matches_model_predictions(spark, tree):
    pages = built_in_pages()
    pages += [
        re.sub(r'class="[^"]*"|</?(?:article|main|nav)>', "", page) for page in pages
    ]
    content_blocks = (
        compress(blocks, reference_block_predictions(tree, blocks))
        for blocks in map(text_blocks, pages)
    )
    result = extract_main_text(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"), tree
    )
    assert_rows_equal(
        result,
        enumerate(
            "\n".join(block.text for block in blocks) for blocks in content_blocks
        ),
    )


def test_cross_validated_block_accuracy(spark):
    pages = built_in_pages()
    correct_by_variant = {"as marked": [], "without names": [], "without markup": []}
    for fold in range(3):
        tree = train_block_tree(
            labelled_blocks(
                spark, [page for i, page in enumerate(pages) if i % 3 != fold]
            )
        )
        for page in pages[fold::3]:
            without_attrs = re.sub(r'(?:class|id|role)="[^"]*"', "", page)
            without_semantic_tags = re.sub(
                r"(</?)(?:article|aside|footer|form|header|main|nav)\b",
                r"\1div",
                without_attrs,
            )
            for results, blocks in zip(
                correct_by_variant.values(),
                map(text_blocks, (page, without_attrs, without_semantic_tags)),
                strict=True,
            ):
                labels = (block.text.startswith(CONTENT_MARK) for block in blocks)
                results += map(eq, labels, reference_block_predictions(tree, blocks))
    accuracies = {
        variant: fmean(results) for variant, results in correct_by_variant.items()
    }
    print(accuracies)
    assert accuracies["as marked"] >= 0.9 and min(accuracies.values()) >= 0.75


def test_extracts_article_text_from_corpus_pages(spark, data_dir, tree):
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "html")

    def extract_article(page):
        article_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)).split()
            for part in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    assert_rows_equal(
        extract_main_text(pages, tree),
        [(page_id, extract_article(page)) for page_id, page in pages.collect()],
    )
