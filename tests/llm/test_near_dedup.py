import numpy as np
import pytest

from ringtally.llm import linking, queries
from ringtally.llm.near_dedup import (
    HASH_UNIVERSE_SIZE,
    circulant_signature,
    drop_near_duplicates,
    find_near_duplicates,
    generate_permutations,
)
from ringtally.sqltext import load_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    meets_jaccard_threshold,
    documents,
    brute_force_components,
    run_corpus_sql,
    split_words,
)


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def test_signature_uses_circular_shifts_of_second_permutation():
    first_perm, second_perm = generate_permutations(seed=1, length=7)
    hashes = np.random.default_rng(0).integers(1 << 63, size=3000, dtype=np.uint64)

    expected = [
        np.roll(second_perm[:HASH_UNIVERSE_SIZE], -k)[
            first_perm[hashes % HASH_UNIVERSE_SIZE]
        ].min()
        for k in range(7)
    ]

    assert circulant_signature(hashes, first_perm, second_perm).tolist() == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    permutations = generate_permutations(seed=2, length=2000)
    hashes = np.random.default_rng(0).integers(1 << 63, size=500, dtype=np.uint64)

    matches = circulant_signature(hashes[:400], *permutations) == circulant_signature(
        hashes[100:], *permutations
    )

    assert matches.mean() == pytest.approx(0.6, abs=0.04)


def test_duplicate_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 16)
    generator = TextGenerator(1)
    base_text = generator.text(200)
    edit_chain = [generator.text(150)]
    long_text = generator.text(30_000)
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    numbers = [str(number) for number in range(24)]
    texts = [
        *(
            generator.edited(base_text, generator.random.choice([1, 2, 2, 2, 3, 5]))
            for _ in range(150)
        ),
        *[generator.text(30)] * 40,
        *edit_chain,
        *(" ".join(numbers[:length]) for length in (24, 21, 18)),
        *(long_text, generator.edited(long_text, 50)),
        *(
            None,
            None,
            "",
            "",
            " \n",
            "Two Words",
            "two\twords\n",
            "É",
            "é",
            "a\N{NO-BREAK SPACE}b",
        ),
    ]
    generator.random.shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]
    roots = brute_force_components(
        shingle_sets, lambda a, b: meets_jaccard_threshold(a, b, 85)
    )

    clusters_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), threshold=0.85
    )

    assert sorted(map(tuple, clusters_df.drop("row_key").collect())) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    generator = TextGenerator(2)
    text, second_text, third_text = (generator.text(100) for _ in range(3))
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, generator.edited(text, 1)),
        (4, second_text),
    ]
    docs_df = documents(spark, [*rows, (None, third_text), (5, None), (6, None)])

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(3, text), (4, second_text), (None, third_text), (5, None), (6, None)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(load_sql("llm/near_duplicates"), sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
