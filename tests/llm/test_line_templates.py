import math
import random
from collections import Counter, defaultdict

from rolewatch.llm.line_templates import TemplateRules, drop_recurring_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_prose,
    collect_python_operators,
    assert_rows_equal,
)

NAMES = ["Ada", "Bo", "Cy", "Di", "Ed", "Ed", "Ed"]


def make_page_lines(doc_id):
    """Return (line, is_recurring) pairs, flagging lines whose template recurs across pages."""
    name = NAMES[doc_id]
    return [
        ("Accept  all cookies" if doc_id % 2 else " Accept all cookies\r", True),
        (random_prose(doc_id, 12), False),
        ("", False),
        (f"{doc_id * 7} comments since 2020-01-0{doc_id}", True),
        (f"This page was written by {name} and checked by {NAMES[doc_id - 2]}", True),
        (f"It was a {random_prose(-doc_id - 1, 7)}", False),
        (f"{doc_id} {doc_id}.5", False),
        (
            "Only four documents have this" if doc_id < 4 else f"{name}{'!' * doc_id}",
            False,
        ),
    ]


def test_drops_only_lines_with_recurring_templates(spark):
    pages = {doc_id: make_page_lines(doc_id) for doc_id in range(len(NAMES))}
    rows = [
        (doc_id, "\n".join(line for line, _ in lines))
        for doc_id, lines in pages.items()
    ]
    expected = [
        (doc_id, "\n".join(line for line, is_recurring in lines if not is_recurring), 3)
        for doc_id, lines in pages.items()
    ]
    unchanged_rows = [
        *edge_case_rows(),
        (20, "echo\n" * 9),
        *[(21, "one row nine times")] * 9,
    ]
    long_text = "Accept all cookies\nkeep\n" * 30_000
    rows += [
        *unchanged_rows,
        (22, "Accept all cookies"),
        (None, "Accept all cookies\nmine"),
        (23, long_text),
    ]
    expected += [
        *((*row, 0) for row in unchanged_rows),
        (22, "", 1),
        (None, "mine", 1),
        (23, "keep\n" * 30_000, 30_000),
    ]
    docs = make_documents_df(spark, rows, clashing=True)

    def assert_expected_rows():
        assert_rows_equal(
            drop_recurring_lines(docs).select("doc_id", "text", "n_dropped_lines"),
            expected,
        )

    assert collect_python_operators(spark, assert_expected_rows) == set()


def reference_line_dedup(rows):
    """Drop lines with recurring templates using a pure-Python implementation of the same rules."""

    def tokenize(line):
        masked = tuple(
            "<*>" if any(map(str.isdigit, token)) else token for token in line.split()
        )
        return masked if any(map(str.isalpha, "".join(masked))) else tuple(line.split())

    def get_paths(tokens):
        skip_paths = [
            (i, *tokens[:i], *tokens[i + 1 : 4]) for i in range(3) if len(tokens) > 3
        ]
        return [(len(tokens), path) for path in (tokens[:3], *skip_paths)]

    def select_leaf(tokens):
        prefix_path, *skip_paths = get_paths(tokens)
        most_frequent = max(
            skip_paths, key=path_counts.__getitem__, default=prefix_path
        )
        return (
            most_frequent
            if path_counts[prefix_path] < 5 <= path_counts[most_frequent]
            else prefix_path
        )

    def build_template(tokens):
        token_supports = [
            supports[select_leaf(tokens), i, token] for i, token in enumerate(tokens)
        ]
        quantile_support = sorted(token_supports, reverse=True)[
            math.ceil(round(0.7 * len(token_supports), 9)) - 1
        ]
        keep_mask = (
            quantile_support < 5 or (support >= 5 and 2 * support > quantile_support)
            for support in token_supports
        )
        return tuple(
            token if keep else "<*>"
            for token, keep in zip(tokens, keep_mask, strict=True)
        )

    occurrences = [
        (doc_id, tokenize(line))
        for doc_id, text in rows
        for line in text.split("\n")
        if line.split()
    ]
    path_counts = Counter(get_paths(tokens)[0] for _, tokens in occurrences)
    path_counts.update(
        [
            path
            for _, tokens in occurrences
            if path_counts[get_paths(tokens)[0]] < 5
            for path in get_paths(tokens)[1:]
        ]
    )
    supports = Counter(
        (select_leaf(tokens), i, token)
        for _, tokens in set(occurrences)
        for i, token in enumerate(tokens)
    )
    doc_ids_by_template = defaultdict(set)
    for doc_id, tokens in occurrences:
        doc_ids_by_template[build_template(tokens)].add(doc_id)
    for doc_id, text in rows:
        retained_lines = (
            line
            for line in text.split("\n")
            if not line.split()
            or len(doc_ids_by_template[build_template(tokenize(line))]) < 5
        )
        yield doc_id, "\n".join(retained_lines)


def test_random_lines_match_reference(spark):
    rng = random.Random(0)
    patterns = [random_prose(seed, seed % 9, 6).split() for seed in range(70)]

    def make_line():
        fields = [random_prose(rng.random(), 1, 30), f"v{rng.randrange(99)}"]
        return " ".join(
            rng.choices([word, *fields], [10, 1, 1])[0] for word in rng.choice(patterns)
        )

    rows = [(doc_id, "\n".join(make_line() for _ in range(5))) for doc_id in range(150)]
    result = drop_recurring_lines(make_documents_df(spark, rows, clashing=True))
    assert_rows_equal(result.select("doc_id", "text"), reference_line_dedup(rows))
    assert 150 < sum(row.n_dropped_lines for row in result.collect()) < 600
    assert_conflicting_columns_preserved(result)


def test_near_duplicates_can_count_as_one_document(spark):
    shared_text = "\n".join(random_prose(-seed, 12) for seed in range(1, 11))
    notice = "Accept all cookies"
    bodies = {
        doc_id: (
            random_prose(doc_id, 30)
            if doc_id < 12
            else f"{shared_text}\n{random_prose(doc_id, 3)}"
        )
        for doc_id in range(20)
    }
    rows = [(doc_id, f"{text}\n{notice}") for doc_id, text in bodies.items()]
    result = drop_recurring_lines(
        make_documents_df(spark, rows), TemplateRules(copy_share=0.8)
    )
    assert_rows_equal(result.select("doc_id", "text"), bodies.items())


def test_keep_first_retains_first_occurrence_of_a_template(spark):
    rows = [
        (doc_id, f"Seen {doc_id} times\nSeen 0 times") for doc_id in (7, 3, 5, 9, 8)
    ]
    result = drop_recurring_lines(make_documents_df(spark, rows), keep_first=True)
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(3, "Seen 3 times"), (5, ""), (7, ""), (8, ""), (9, "")],
    )


def test_name_in_leading_tokens_becomes_a_wildcard(spark):
    def make_lines(name):
        return f"Posted by {name} in the general forum of this site\nUser {name} logged in\n{name} likes this very much"

    rows = [
        (doc_id, f"{make_lines(random_prose(doc_id, 1))}\n{random_prose(-doc_id, 9)}")
        for doc_id in range(1, 11)
    ]
    result = drop_recurring_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(doc_id, random_prose(-doc_id, 9)) for doc_id in range(1, 11)],
    )


def test_frequent_value_does_not_split_its_template(spark):
    names = ["Ada"] * 6 + ["Bo"] * 6 + ["Cy"]
    rows = [
        (doc_id, f"Send your questions to {name} today")
        for doc_id, name in enumerate(names)
    ]
    assert_rows_equal(
        drop_recurring_lines(make_documents_df(spark, rows)).select("text"),
        [("",)] * len(names),
    )


def test_empty_table(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
