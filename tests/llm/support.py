"""Small synthetic corpora and assertion helpers for the tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that conflict with those the operators create.
CONFLICTING_COLUMNS = (
    "_doc _utf8 word bits _key_hash _lines _dropped ids offsets score lang_pred fingerprint root leader "
    "_gaps _words _contaminated _blocks "
    "words n_words tokens line leaf variant place shingle first last count kept votes contaminated passages"
).split()


def random_prose(seed, n_words, vocabulary=5000):
    """Generate a string of ``n_words`` random alphabetic words."""
    rng = random.Random(str(seed))
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(chr(97 + word_id // 26**pos % 26) for pos in range(3)) + "on"
        for word_id in word_ids
    )


def edge_case_rows():
    """Return rows with null, blank, tiny, huge and duplicate texts, and null, negative and duplicate IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "x"),
        (9004, "Ünï ÇÖDÉ İK 日本語 😀 \x00 ▁\x1c end\x85"),
        (9005, random_prose("long", 60_000)),
        (9006, "y" * 200_000),
        (9007, random_prose("twice", 80)),
        (9007, random_prose("twice", 80)),
        (9008, random_prose("one text", 80)),
        (9008, random_prose("another text", 80)),
        (None, random_prose("no id", 80)),
        (None, None),
        (-9009, "12 34 !!"),
    ]


def make_documents_df(spark, rows, *, clashing=False):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, padding the other columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, 3), DOCUMENT_SCHEMA
    ).checkpoint()
    return (
        docs.selectExpr("*", *(f"'theirs' AS {name}" for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def assert_rows_equal(result, expected):
    """Assert that a DataFrame contains exactly the expected tuples, including duplicates, in any order."""
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def assert_conflicting_columns_preserved(result):
    """Assert that an operator left the underscore-prefixed conflicting columns unchanged."""
    private_cols = [name for name in CONFLICTING_COLUMNS if name.startswith("_")]
    assert {
        value for row in result.select(private_cols).collect() for value in row
    } == {"theirs"}


def collect_python_operators(spark, action):
    """Return the Python operators in the physical plans of all queries that ``action`` runs."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    prior_executions = status_store.executionsList()
    last_execution_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_ids = range(
        last_execution_id + 1, status_store.executionsList().last().executionId() + 1
    )
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    assert plans
    return set(re.findall(r"\w*(?:EvalPython|InPandas|InArrow)\w*", "\n".join(plans)))
