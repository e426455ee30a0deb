"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterlake.llm import line_dedup, line_sketches_jvm, queries, staging
from meterlake.llm.line_dedup import remove_similar_lines
from meterlake.llm.line_sketches import sketched_in_numpy
from meterlake.llm.line_sketches_jvm import sketched_in_jvm
from meterlake.llm.staging import stored
from meterlake.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    split_words,
)

parametrize_sketchers = pytest.mark.parametrize(
    "sketched", [sketched_in_numpy, sketched_in_jvm]
)


def brute_force_line_dedup(rows, threshold):
    min_similarity = Fraction(str(threshold))
    seen_word_sets = []
    for doc_id, text in sorted(rows):
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            if words := set(split_words(line)):
                if any(
                    len(words & other) >= min_similarity * len(words | other)
                    for other in seen_word_sets
                ):
                    removed_indices.append(index)
                seen_word_sets.append(words)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), removed_indices


@parametrize_sketchers
@pytest.mark.parametrize(
    ("threshold", "counter_bits", "piece_lines"),
    [(0.8, 16, 50_000), (0.5, 3, 50_000), (0.8, 9, 4)],
)
def test_matches_brute_force(spark, threshold, counter_bits, piece_lines, sketched):
    rng = random.Random(counter_bits)
    lines = [
        make_random_text(rng, rng.randrange(1, 9), vocabulary=12) for _ in range(150)
    ]
    for length in (4, 5, 9, 10, 20, 63, 64, 70, 130, 400):
        original = make_random_text(rng, length, vocabulary=2000)
        max_edits = int(3 * length * (1 - threshold)) + 2
        lines += [
            apply_random_edits(rng, original, rng.randrange(max_edits))
            for _ in range(25)
        ]
    lines += ["", " ", *rng.sample(lines, 40)]
    lines += [
        rng.choice(lines).replace(" ", whitespace) for whitespace in "\t\v\f\r" * 3
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)),
    ]
    rows = list(zip(rng.sample(range(-20, 1000), len(texts)), texts))
    docs = make_documents_df(spark, rows)
    result = remove_similar_lines(docs, threshold, counter_bits, piece_lines, sketched)
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_line_dedup(rows, threshold)
    )


def test_uses_inclusive_threshold_and_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b c d\nx y z"),
        (1, "a b c d\nx y z"),
        (2, "d c b a e\nx y z q"),
        (None, "x y z\nmine alone"),
    ]
    result = remove_similar_lines(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert sort_rows(result.collect()) == sort_rows(
        [rows[0], rows[1], (2, "x y z q"), (None, "mine alone")]
    )


@parametrize_sketchers
def test_token_hash_collisions_do_not_cause_false_matches(spark, sketched):
    vocabulary = spark.range(400_000).selectExpr(
        "id AS doc_id", "concat('w', id) AS text"
    )
    with sketched(vocabulary, Fraction(4, 5), 8) as word_sketches:
        ids = F.collect_list("place.document.position").alias("ids")
        collision = (
            word_sketches.groupBy("sketch.prefix")
            .agg(ids)
            .where("size(ids) = 2")
            .first()
        )
    word_a, word_b = (f"w{word_id}" for word_id in collision.ids)
    lines = [
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"{word_a} x y",
        f"{word_b} x y",
    ]
    docs = make_documents_df(spark, [(1, "\n".join(lines))])
    result = remove_similar_lines(docs, counter_bits=8, sketched=sketched)
    assert result.first().removed_lines == [1]


def test_avoids_pair_explosion_when_hot_tokens_first_occur_in_unrelated_lines(
    spark, monkeypatch
):
    shared_words = [f"w{index}" for index in range(20)]
    lines = [line for word in shared_words for line in (word, f"{word} {word}")]
    lines += [" ".join([*shared_words, f"own{index}"]) for index in range(1000)]
    pair_counts = []
    original_match = line_dedup._matched

    def count_and_match(pairs, *args):
        pair_counts.append(pairs.count())
        return original_match(pairs, *args)

    monkeypatch.setattr(line_dedup, "_matched", count_and_match)
    result = remove_similar_lines(
        make_documents_df(spark, enumerate(lines)), 0.8, 16, piece_lines=100
    )
    retained_ids = sorted(
        row.doc_id for row in result.where("size(removed_lines) = 0").collect()
    )
    assert retained_ids == list(range(0, 41, 2))
    assert sum(pair_counts) < 100 * len(lines)


@parametrize_sketchers
def test_prefixes_use_rarest_words_and_shuffle_is_reused(spark, capsys, sketched):
    threshold = Fraction(4, 5)
    rows = [(doc_id, f"a b c rare{doc_id} scarce{doc_id}") for doc_id in range(500)]
    rows.append((500, "b a c rare0 scarce0"))
    with sketched(make_documents_df(spark, rows), threshold, 10) as lines:
        distinct_lines = stored(lines)
    postings = line_dedup._build_postings(distinct_lines)
    assert postings.groupBy("token").count().agg(F.max("count")).first()[0] < 10

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        hot_tokens = stored(line_dedup._find_hot_tokens(distinct_lines, 50_000))
        candidates = line_dedup._filter_candidate_postings(
            postings, hot_tokens, threshold
        )
        candidates.collect()
    candidates.explain()
    assert "ReusedExchange [token" in capsys.readouterr().out


def test_query_runs_no_python_on_executors(spark, tmp_path, monkeypatch, capsys):
    rows = [(1, "a b c d\nx y z"), (2, "mine alone\nd c b a e\nx y z")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    original_write = staging._written

    def explain_and_write(df, directory):
        df.explain()
        return original_write(df, directory)

    monkeypatch.setattr(staging, "_written", explain_and_write)
    result = queries.similar_lines(spark, str(tmp_path))
    result.explain()
    plans = capsys.readouterr().out.replace(tmp_path.name, "")
    assert plans.count("Physical Plan") > 1
    assert [name for name in ("Python", "Arrow", "Pandas") if name in plans] == []
    assert sorted(result.select("doc_id", "text").collect()) == [
        rows[0],
        (2, "mine alone"),
    ]


@pytest.mark.parametrize("counter_bits", [1, 3, 7])
def test_counters_packed_in_same_row_are_independent(spark, counter_bits):
    rng = random.Random(counter_bits)
    tokens = [
        -(2**31),
        0,
        2**31 - 1,
        *(rng.randrange(-(2**31), 2**31) for _ in range(60)),
    ] * 3
    tokenized = spark.createDataFrame(
        [(tokens[:50],), (tokens[50:],)], "tokens array<int>"
    )
    expected = Counter(token % 2**32 >> (32 - counter_bits) for token in tokens)
    counts = line_sketches_jvm._count_tokens(tokenized, counter_bits).collect()
    assert sorted(counts) == [
        (counter, expected[counter]) for counter in range(2**counter_bits)
    ]


def test_parity_includes_each_token_in_range_once(spark):
    tokens = random.Random(0).sample(range(-500, 500), 100)
    rows = [
        (tokens, start, length) for start in (0, 7) for length in (0, 1, 31, 32, 33, 93)
    ]
    ranges = spark.createDataFrame(rows, "tokens array<int>, start int, length int")
    parity = line_sketches_jvm._parity(*map(F.col, ranges.columns))
    for start, length, actual in ranges.select("start", "length", parity).collect():
        bit_flips = Counter(token % 64 for token in tokens[start : start + length])
        assert actual % 2**64 == sum(
            count % 2 << bit for bit, count in bit_flips.items()
        )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(make_documents_df(spark, []), 0)
