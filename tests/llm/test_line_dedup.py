import re
import string

import pytest

from ringtally.llm import line_dedup, linking
from ringtally.llm.line_dedup import dedup_lines, drop_repeated_lines
from ringtally.llm.staging import BROADCAST_BYTES
from ringtally.llm.tables import read_documents
from ringtally.session import overridden
from tests.llm.corpus import (
    TextGenerator,
    meets_jaccard_threshold,
    documents,
    brute_force_components,
    split_words,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(rows):
    """Return each document's deduplicated text, by comparing all pairs of lines."""
    lines = [
        (doc_id, *line)
        for doc_id, text in sorted(rows)
        for line in enumerate(text.split("\n"))
    ]
    non_blank_lines = [entry for entry in lines if split_words(entry[2])]
    roots = brute_force_components(
        [shingles(line) for *_, line in non_blank_lines],
        lambda a, b: meets_jaccard_threshold(a, b, 80),
    )
    duplicates = {
        entry for index, entry in enumerate(non_blank_lines) if roots[index] != index
    }
    retained_lines = [entry for entry in lines if entry not in duplicates]
    return {
        doc_id: "\n".join(
            line for line_doc_id, _, line in retained_lines if line_doc_id == doc_id
        )
        for doc_id, _ in rows
    }


def test_matches_brute_force_dedup(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 16)
    generator = TextGenerator(1)
    originals = [generator.text(generator.random.randint(15, 60)) for _ in range(30)]
    lines = [
        generator.edited(line, generator.random.randint(0, 3))
        for line in originals
        for _ in range(5)
    ]
    frequent_line = generator.text(40)
    lines += [
        generator.edited(frequent_line, generator.random.randint(1, 4))
        for _ in range(200)
    ]
    lines += ["", " \t", "ok", "ok", "é😀é😀", "é😀é😀", "é😀é😁"]
    generator.random.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]

    result = dedup_lines(documents(spark, rows), bands=20, rows=3).collect()

    assert {row.doc_id: row.text for row in result} == brute_force_line_dedup(rows)


def test_default_bands_detect_pairs_just_above_threshold(spark):
    generator, pairs = TextGenerator(2), []
    while len(pairs) < 400:
        line = generator.text(generator.random.randint(10, 80))
        near_duplicate = generator.edited(line, generator.random.randint(1, 3))
        shingle_sets = shingles(line), shingles(near_duplicate)
        if meets_jaccard_threshold(*shingle_sets, 80) and not meets_jaccard_threshold(
            *shingle_sets, 83
        ):
            pairs.append(f"{line}\n{near_duplicate}")

    result = dedup_lines(documents(spark, list(enumerate(pairs)))).collect()

    assert sum(row.n_removed for row in result) >= 0.98 * len(pairs)


@pytest.mark.parametrize("length", [15, 20, 27, 40])
def test_default_bands_detect_short_lines_just_above_threshold(spark, length):
    generator = TextGenerator(length, string.ascii_lowercase)
    lines = [generator.word(length + (length - 7) // 4) for _ in range(2000)]
    pairs = [(line[:length], line) for line in lines]
    shingle_sets = [tuple(map(shingles, pair)) for pair in pairs]
    assert all(
        meets_jaccard_threshold(*pair, 80) and not meets_jaccard_threshold(*pair, 82)
        for pair in shingle_sets
    )

    result = dedup_lines(
        documents(spark, list(enumerate(map("\n".join, pairs))))
    ).collect()

    assert sum(row.n_removed for row in result) >= 0.99 * len(pairs)


def test_detects_long_lines_of_unequal_length_just_above_threshold(spark):
    generator = TextGenerator(4)
    lines = [generator.text(generator.random.randint(150, 400)) for _ in range(300)]
    truncated_pairs = [(line, line[: len(line) * 82 // 100]) for line in lines]
    pairs = [
        "\n".join(pair)
        for pair in truncated_pairs
        if meets_jaccard_threshold(*map(shingles, pair), 80)
    ]

    result = dedup_lines(documents(spark, list(enumerate(pairs)))).collect()

    assert sum(row.n_removed for row in result) >= 0.98 * len(pairs) > 250


def test_detects_self_concatenated_line_as_duplicate(spark):
    generator = TextGenerator(5)
    lines = [generator.text(80)[:300] for _ in range(90)]
    pairs = [
        (line, " ".join([line] * repeats))
        for line, repeats in zip(lines, [5, 10, 20] * 30)
    ]
    assert all(meets_jaccard_threshold(*map(shingles, pair), 95) for pair in pairs)

    result = dedup_lines(
        documents(spark, list(enumerate(map("\n".join, pairs))))
    ).collect()

    assert sum(row.n_removed for row in result) == len(pairs)
    assert [row.text for row in sorted(result)] == lines


@pytest.fixture(scope="module")
def odd_rows():
    long_line = TextGenerator(3).text(40_000)
    return [
        (None, "shared line\nwithout an id"),
        (-5, "shared line\n\nshared line"),
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "twice over"),
        (4, "twice over"),
        (5, "one text\nshared line"),
        (5, "shared line\nanother text"),
        (6, long_line),
        (7, long_line + " more"),
    ]


def test_handles_edge_case_rows(spark, odd_rows):
    result = dedup_lines(documents(spark, odd_rows)).collect()

    assert sorted(map(tuple, result), key=repr) == sorted(
        [
            (None, "without an id", 2, 1),
            (-5, "shared line\n", 2, 1),
            (1, None, 0, 0),
            (2, "", 0, 0),
            (3, " \n\t", 0, 0),
            (4, "twice over", 1, 0),
            (4, "twice over", 1, 0),
            (5, "one text", 2, 1),
            (5, "another text", 2, 1),
            (6, odd_rows[-2][1], 1, 0),
            (7, "", 1, 1),
        ],
        key=repr,
    )


def test_drops_only_documents_emptied_by_dedup_with_broadcast_disabled(spark, odd_rows):
    docs = documents(spark, [*odd_rows[:5], (8, "shared line")])

    with overridden(
        spark, {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        deduplicated = drop_repeated_lines(docs)
        texts = {row.doc_id: row.text for row in deduplicated.collect()}

    assert deduplicated.dtypes == docs.dtypes
    assert texts == {
        None: "without an id",
        -5: "shared line\n",
        1: None,
        2: "",
        3: " \n\t",
    }


def test_lsh_plan_uses_single_shuffle_and_whole_stage_codegen(
    spark, sample_dir, capsys
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        lines = line_dedup._distinct_lines(read_documents(spark, sample_dir))
        line_dedup._compute_lsh_bands(lines, width=8, bands=10, rows=4).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert len(re.findall(r"\*\(\d+\) HashAggregate", plan)) == 2


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(documents(spark, []), threshold=80)
