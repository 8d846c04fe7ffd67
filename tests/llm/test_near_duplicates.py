"""Test the parity-sketch similarity join against a brute-force all-pairs comparison of shingle sets."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    edited,
    sort_rows,
    make_prose,
    with_clashing_columns,
    words,
)
from tilekin.llm import near_duplicates
from tilekin.llm.parity_sketch import (
    SimilarityConfig,
    compute_bit_sketches,
    compute_block_keys,
)


def shingles(text: str, width: int) -> set[tuple]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_links(
    texts: dict[int, str], similarity: SimilarityConfig
) -> dict[tuple, Fraction]:
    sets = {
        doc_id: shingles(text, similarity.words)
        for doc_id, text in sorted(texts.items())
    }
    pairs = itertools.combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: jaccard
        for pair, jaccard in scores.items()
        if jaccard >= Fraction(str(similarity.threshold))
    }


def brute_force_groups(
    texts: dict[int, str], similarity: SimilarityConfig
) -> list[tuple]:
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_links(texts, similarity):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (i, len(shingles(texts[i], similarity.words)), min(g), len(g))
        for i, g in groups.items()
    )


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus with clusters near the threshold and band boundaries, a chain, boilerplate and short texts."""
    texts = [make_prose(60, seed) for seed in range(10)]
    for length in (9, 19, 35, 66, 131, 260):
        base = make_prose(length, length)
        texts += [
            base,
            base.upper(),
            *(edited(base, 1 + n % (length // 30 + 1), n) for n in range(12)),
        ]
        texts += [
            " ".join(base.split()[: length * percent // 100])
            for percent in (75, 80, 85, 90)
        ]
    chain_words = words(400, 3)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{make_prose(80, 99)} {make_prose(4 + seed, 100 + seed)}" for seed in range(30)
    ]
    texts += [
        "one",
        "ONE",
        "one ",
        "one two",
        "one\x0btwo",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé \n\x0c 😀", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = SimilarityConfig(width).shingle_sets(texts)
    exact = [shingles(text, width) for text in texts]
    for (hashed_a, exact_a), (hashed_b, exact_b) in itertools.product(
        zip(hashed, exact), repeat=2
    ):
        assert len(np.intersect1d(hashed_a, hashed_b)) == len(exact_a & exact_b)


@settings(deadline=None)
@given(st.integers(8, 300), st.integers(0, 8), st.integers(1, 90))
def test_hamming_distances_never_exceed_the_symmetric_difference(
    length, changes, blocks
):
    sets = SimilarityConfig().shingle_sets(
        [make_prose(length, 0), edited(make_prose(length, 0), changes, 1)]
    )
    difference = len(np.setxor1d(*sets))
    keys = compute_block_keys(sets, np.array([7, 7]), [blocks] * 2).reshape(2, -1)
    bits = compute_bit_sketches(sets, blocks)
    assert bool(difference) <= np.count_nonzero(keys[0] != keys[1]) <= difference
    assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= difference


@given(
    st.integers(1, 5000), st.integers(0, 5000), st.sampled_from([0.3, 0.8, 0.85, 1.0])
)
def test_candidate_sets_share_a_band_that_covers_their_allowed_difference(
    size, size_gap, threshold
):
    similarity = SimilarityConfig(threshold=threshold)
    if Fraction(size, size + size_gap) >= Fraction(str(threshold)):
        band = (size + size_gap).bit_length()
        max_difference = similarity.allowed_difference(size, size + size_gap)
        for set_size in (size, size + size_gap):
            assert (
                max_difference
                <= dict(similarity.bands(set_size))[band]
                < similarity.blocks(band, 1)
            )


@pytest.mark.parametrize(
    "session, similarity",
    [("spark", SimilarityConfig(4, 0.85)), ("cramped_spark", SimilarityConfig())],
)
def test_groups_match_brute_force(request, session, similarity):
    texts = make_near_duplicate_corpus()
    groups_df = near_duplicates.find_near_duplicate_groups(
        documents(request.getfixturevalue(session), texts), similarity
    )
    assert collect_sorted(groups_df) == brute_force_groups(texts, similarity)


def test_similar_pairs_and_duplicate_mapping_cover_all_links(spark):
    texts = make_near_duplicate_corpus()
    similarity = SimilarityConfig(3, 0.6)
    links_df, duplicates_df = near_duplicates.find_similar_pairs(
        documents(spark, texts), similarity
    )
    canonical_ids = {doc_id: doc_id for doc_id in texts} | dict(duplicates_df.collect())
    canonical_links = {
        (*sorted([canonical_ids[a], canonical_ids[b]]), float(j))
        for (a, b), j in brute_force_links(texts, similarity).items()
    }
    assert collect_sorted(links_df) == sort_rows(
        link for link in canonical_links if link[0] != link[1]
    )
    assert all(jaccard == 1 for a, b, jaccard in canonical_links if a == b)


@pytest.mark.parametrize(
    "changes, slice_documents", [(1, 512), (4, 32)], ids=["dense links", "sparse links"]
)
def test_large_near_duplicate_group_requires_linear_work(
    spark, monkeypatch, changes, slice_documents
):
    cell_sizes = []
    original_verify = near_duplicates._verify
    base = make_prose(300, 0)

    def verify_spy(cells, *args, **kwargs):
        cell_sizes.extend(
            row["count"] for row in cells.groupBy("hub", "cell").count().collect()
        )
        return original_verify(cells, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    monkeypatch.setattr(near_duplicates, "_SLICE_DOCUMENTS", slice_documents)
    docs = documents(spark, {n: edited(base, changes, n) for n in range(3000)})
    max_component_size = (
        near_duplicates.find_near_duplicate_groups(docs)
        .agg({"component_size": "max"})
        .first()[0]
    )
    assert max_component_size == 3000
    assert (
        sum(cell_sizes) < 4 * changes * 3000 and max(cell_sizes) < 4 * slice_documents
    )


def test_sketches_prune_templated_pages_and_each_pair_is_verified_once(
    spark, monkeypatch
):
    template = make_prose(300, 0)
    texts = {n: edited(template, 1 if n < 40 else 6, n) for n in range(500)}
    verify_inputs = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *a, **k: verify_inputs.append(a[0]) or original_verify(*a, **k),
    )
    monkeypatch.setattr(near_duplicates, "_SLICE_DOCUMENTS", 128)
    links_df, _ = near_duplicates.find_similar_pairs(
        documents(spark, texts), SimilarityConfig(4, 0.9)
    )
    assert collect_sorted(links_df.select("a", "b")) == sort_rows(
        brute_force_links(texts, SimilarityConfig(4, 0.9))
    )

    candidate_rows = verify_inputs[0].collect()
    pairs = [
        (row.doc_id, partner) for row in candidate_rows for partner in row.partners
    ]
    assert len(pairs) == len(set(pairs)) and len(candidate_rows) < len(texts)


def test_edge_case_rows(spark):
    near_duplicate_row = (7, edited(LONG_TEXT, 200, 0))
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, near_duplicate_row])
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [
        None,
        None,
        *(doc_id for doc_id in EDGE_CASE_DOCUMENTS if doc_id != 2**63 - 1),
    ]
    assert collect_sorted(deduplicated_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_table(spark):
    assert near_duplicates.find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0.0), (5, 1.1)])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
