import random
from collections import defaultdict

import numpy as np
import pytest

from rolewatch.llm import passages as passages_module
from rolewatch.llm.compact_windows import (
    compact_windows,
    jaccard,
    find_first_indices,
    word_ids,
)
from rolewatch.llm.passages import cut_repeated_passages, repeated_passages
from rolewatch.llm.prefix_filter import PrefixFilter
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_prose,
    assert_rows_equal,
)


@pytest.mark.parametrize("values", [1, 5, 2**32])
def test_windows_cover_each_subsequence_once_with_its_min_hash(values):
    lengths = np.array([0, 9, 10, 11, 5000, 0, 37])
    span = 10
    hashes = np.random.default_rng(0).integers(
        values, size=lengths.sum(), dtype=np.uint64
    )
    doc_hashes = np.split(hashes, np.cumsum(lengths))
    windows = compact_windows(hashes, lengths, span).T
    actual = [
        (doc, start, doc_hashes[doc][min_pos])
        for doc, min_pos, first, last in windows
        for start in range(first, last + 1)
    ]
    starts = [
        (doc, start)
        for doc, length in enumerate(lengths)
        for start in range(length - span + 1)
    ]
    assert sorted(actual) == [
        (doc, start, min(doc_hashes[doc][start : start + span]))
        for doc, start in starts
    ]
    assert len(windows) < 2.2 * len(hashes) / span


def test_word_ids_are_equal_iff_words_are_equal():
    rng = random.Random(0)
    texts = [
        b"",
        *(bytes(rng.choices(b"aaaAAAaaab\x00\xc3 \r", k=size)) for size in range(300)),
    ]
    bounds, ids = word_ids(texts)
    words = b" ".join(texts).lower().split()
    assert np.diff(bounds).tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, ids, strict=True))) == len(set(words)) == len(set(ids))


@pytest.mark.parametrize("values", [20, 3000, 2**60])
def test_similarities_are_exact_with_and_without_repeated_shingles(values):
    rng, span = np.random.default_rng(0), 10
    left = rng.integers(values, size=500, dtype=np.uint64)
    right = np.where(rng.random(500) < 0.2, left + 1, left)
    left_starts = rng.integers(5, 485, size=60)
    right_starts = left_starts + rng.integers(-5, 5, size=60)
    set_pairs = [
        (set(left[a : a + span]), set(right[b : b + span]))
        for a, b in zip(left_starts, right_starts, strict=True)
    ]
    assert jaccard(left, right, left_starts, right_starts, span).tolist() == [
        len(a & b) / len(a | b) for a, b in set_pairs
    ]
    first_indices = {value: i for i, value in reversed(list(enumerate(right)))}
    assert find_first_indices(left, right).tolist() == [
        first_indices.get(value, -1) for value in left
    ]


def reference_duplicate_words(rows, min_similarity):
    """Find by brute force the (doc_id, word index) pairs in 50-word windows similar to one in an earlier document."""
    inverted_index = defaultdict(set)
    duplicate_words = set()
    for doc_id, words in sorted((doc_id, text.split()) for doc_id, text in rows):
        shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        windows = [frozenset(shingles[i : i + 46]) for i in range(len(words) - 49)]
        for i, window in enumerate(windows):
            # A set missing 10 of the 46 shingles cannot reach a Jaccard similarity of 0.8.
            candidates = set().union(
                *sorted((inverted_index[shingle] for shingle in window), key=len)[:10]
            )
            if any(
                len(window & candidate) >= min_similarity * len(window | candidate)
                for candidate in candidates
            ):
                shared_starts = [
                    start
                    for start in range(i, i + 46)
                    if inverted_index[shingles[start]]
                ]
                duplicate_words.update(
                    (doc_id, pos)
                    for pos in range(shared_starts[0], shared_starts[-1] + 5)
                )
        for window in windows:
            for shingle in window:
                inverted_index[shingle].add(window)
    return duplicate_words


def test_passages_against_brute_force(spark):
    rng, rows = random.Random(0), []
    passages = [
        random_prose(f"passage {i}", rng.randint(35, 130)).split() for i in range(25)
    ]
    for doc_id in range(100, 180):
        words = list(rng.choice(passages))
        for _ in range(rng.randint(0, 3)):
            edit_pos = rng.randrange(len(words))
            words[edit_pos : edit_pos + rng.randint(0, 1)] = [
                f"edit{doc_id}"
            ] * rng.randint(0, 1)
        rows.append(
            (
                doc_id,
                f"{random_prose(doc_id, doc_id % 30 + 8)} {' '.join(words)} {random_prose(-doc_id, 20)}",
            )
        )
    # Together, earlier documents contain every shingle of this passage, but each contains only a fragment.
    target_words = random_prose("hidden", 50).split()
    rows += [
        (
            i,
            f"{random_prose(i, 60)} {' '.join(target_words[i % 21 :][:30])} {random_prose(-i, 60)}",
        )
        for i in range(1, 43)
    ]
    rows += [
        (
            doc_id,
            f"{random_prose(doc_id, 10)} {' '.join(target_words)} {random_prose(-doc_id, 10)}",
        )
        for doc_id in (200, 201)
    ]

    result = repeated_passages(make_documents_df(spark, rows)).collect()
    detected = {
        (row.doc_id, pos)
        for row in result
        for pos in range(row.first_word, row.last_word + 1)
    }
    exact_duplicates = reference_duplicate_words(rows, 1)
    near_duplicates = reference_duplicate_words(rows, 0.8)
    assert exact_duplicates <= detected <= near_duplicates
    assert (
        len(detected - exact_duplicates)
        >= 0.95 * len(near_duplicates - exact_duplicates)
        > 300
    )
    assert (201, 10, 59, 200, 10, 1.0) in map(tuple, result)
    words_by_doc = {doc_id: text.split() for doc_id, text in rows}
    for row in result:
        assert (
            words_by_doc[row.doc_id][row.first_word :][:5]
            == words_by_doc[row.source_id][row.source_word :][:5]
        )


@pytest.mark.parametrize(
    "stages", [passages_module.HOLDERS_BY_STAGE, (1, None), (None,)]
)
def test_finds_near_duplicate_despite_many_earlier_partial_matches(
    spark, monkeypatch, stages
):
    monkeypatch.setattr(passages_module, "HOLDERS_BY_STAGE", stages)
    source = random_prose("hidden", 50).split()
    near_duplicate = [*source[:49], "edited"]
    rows = [
        (
            i,
            f"{random_prose(i, 30)} {' '.join(source[i % 21 :][:30])} {random_prose(-i, 30)}",
        )
        for i in range(1, 421)
    ]
    rows += [(1000, " ".join(source)), (1001, " ".join(near_duplicate))]
    assert_rows_equal(
        repeated_passages(make_documents_df(spark, rows)),
        [(1001, 0, 48, 1000, 0, 45 / 47)],
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_prefix_filter_has_no_false_negatives(similarity):
    rng, span = np.random.default_rng(0), 10
    shingles = np.tile(rng.integers(25, size=30), 12)
    shingles[rng.integers(len(shingles), size=50)] = rng.integers(100, 160, size=50)
    shingles = np.append(shingles, shingles[:40])
    is_start = np.arange(len(shingles)) <= len(shingles) - span
    prefix_filter = PrefixFilter(
        shingles.astype(np.uint64), np.bincount(shingles)[shingles], span, similarity
    )
    probes, (positions, min_sizes, _, _, *index_masks) = prefix_filter.probes(
        is_start
    ).T, prefix_filter.holders(is_start)
    windows = [
        set(shingles[start : start + span]) for start in np.flatnonzero(is_start)
    ]
    pairs = [
        (query, candidate)
        for query in range(len(windows))
        for candidate in range(query - span)
    ]
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(windows[a] & windows[b]) / len(windows[a] | windows[b]) >= similarity
    ]
    assert len(similar_pairs) > 30

    def probe_matches(candidate, probe_pos, size, remaining, _family, *probe_masks):
        overlap = remaining - np.bitwise_count(
            (probe_masks & ~np.array(index_masks).T).view(np.uint64)
        ).sum(axis=1, dtype=int)
        meets_threshold = (
            overlap >= similarity * np.maximum(size + min_sizes - overlap, size) - 1e-9
        )
        return (
            meets_threshold
            & (candidate <= positions)
            & (positions < candidate + span)
            & (shingles[positions] == shingles[probe_pos])
        ).any()

    for query, candidate in similar_pairs:
        assert any(
            probe_matches(candidate, probe_pos, *fields)
            for probe_pos, first, last, *fields in probes
            if first <= query <= last
        )


def make_near_duplicates(count):
    """Yield near-duplicates of one text with six random edits each. Two may occasionally share an edit."""
    rng = random.Random(1)
    original = random_prose("original", 150).split()
    for doc_id in range(count):
        edits = {rng.randrange(150): f"edit{rng.randrange(500)}" for _ in range(6)}
        yield doc_id, " ".join(edits.get(i, word) for i, word in enumerate(original))


def test_candidate_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    original_verify = passages_module._verified
    candidate_counts = defaultdict(int)
    for count in (1000, 500):

        def count_and_verify(doc_words, pairs, rules, count=count):
            candidate_counts[count] += pairs.count()
            return original_verify(doc_words, pairs, rules)

        monkeypatch.setattr(passages_module, "_verified", count_and_verify)
        result = repeated_passages(
            make_documents_df(spark, list(make_near_duplicates(count)))
        ).collect()
    assert candidate_counts[1000] < 2.3 * candidate_counts[500]
    detected = {
        (row.doc_id, pos)
        for row in result
        for pos in range(row.first_word, row.last_word + 1)
    }
    near_duplicates = reference_duplicate_words(make_near_duplicates(120), 0.8)
    assert len(detected & near_duplicates) >= 0.99 * len(near_duplicates)


def test_passage_removal_keeps_first_occurrence_and_handles_edge_cases(spark):
    shared_text = random_prose("shared", 60)
    repetitive_text = "la " * 5000
    rows = [
        (1, shared_text),
        (2, f" Own start.\n{shared_text.upper()}\n\nOwn end. "),
        (3, repetitive_text),
        (4, repetitive_text),
    ]
    rows += [(5, f"{random_prose(5, 60)} " * 3), *[(6, shared_text)] * 2]
    rows += [(doc_id, f"{doc_id} {shared_text}") for doc_id in range(10, 300)]
    expected = [
        (1, shared_text, [], 0, True),
        (2, " Own start.\nOwn end. ", [1], 60, True),
    ]
    expected += [
        (3, repetitive_text, [], 0, True),
        (4, "", [3], 5000, True),
        (*rows[4], [], 0, False),
    ]
    expected += [(6, "", [1], 60, True)] * 2
    expected += [(doc_id, f"{doc_id} ", [1], 60, True) for doc_id in range(10, 300)]
    result = cut_repeated_passages(
        make_documents_df(spark, rows + edge_case_rows(), clashing=True)
    )
    columns = ["doc_id", "text", "source_ids", "n_cut_words", "shares_passage"]
    assert_rows_equal(
        result.select(columns),
        expected + [(*row, [], 0, False) for row in edge_case_rows()],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert cut_repeated_passages(make_documents_df(spark, [])).collect() == []
