"""Remove near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of words. When all sets use the same global order, rarest word first,
similar sets must share a word in their prefixes (the prefix filter; Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). The join runs on line sketches:

1. Deduplicate identical lines, keeping the first occurrence.
2. Semi join on prefix tokens to keep the few lines that pass the filters with another line. Hot
   tokens, which occur in too many prefixes for one task, skip this join and are salted into chunks.
3. Compare each candidate with the first and previous line in each of its prefix tokens' chunks.
   This resolves large clusters of near-duplicates without an all-pairs comparison.
4. Compare the remaining unmatched lines with all their earlier candidates, chunk by chunk.

The filters produce no false negatives, and matches are verified against the actual words.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.columns import (
    threshold_to_fraction,
    let,
    evaluate_once,
    ceil_fraction_of,
    unique_column_name,
)
from meterlake.llm.line_sketches_jvm import sketched_in_jvm
from meterlake.llm.lines import (
    PARITY_COLUMNS,
    Sketcher,
    document_key,
    extra_matches,
    split_on_whitespace,
)
from meterlake.llm.staging import Store, stored, workspace
from meterlake.operators.bitmaps import bitmap_might_contain
from meterlake.session import temporary_settings

# Number of hash bits that index the word frequency table, which has one int per counter. Collisions
# only overestimate frequencies, which can add candidates but never drops a match.
COUNTER_BITS = 20

# Approximate number of lines one task handles for a single prefix token.
LINES_PER_CHUNK = 50_000
_SAMPLES_PER_CHUNK = 100

_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

_WORK_SETTINGS = {
    # The staging tables hold mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    # Use a shuffled hash join to skip the sort when every partition of one side fits this limit.
    _HASH_JOIN_LIMIT: "16m",
}

_PAIRING_SETTINGS = {
    # Sizes are ints multiplied as longs, so per-pair overflow checks are unnecessary.
    "spark.sql.ansi.enabled": "false",
    # Prefer a sort-merge join: a token's postings are much faster to scan when they are contiguous.
    _HASH_JOIN_LIMIT: "0",
}


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = COUNTER_BITS,
    piece_lines: int = LINES_PER_CHUNK,
    sketched: Sketcher = sketched_in_jvm,
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on ``\\n``, and words are compared without normalisation. Lines are ordered by
    ``doc_id``, then by line number. Comparisons use the original input, so a removed line still
    counts as an earlier line. Lines without words are always kept.

    Returns each row of ``docs`` with deduplicated ``text``, plus ``n_lines`` and zero-based
    ``removed_lines``. Existing columns with those names are overwritten; all others are preserved.

    Null text has no lines and stays null. Rows with a null ``doc_id`` sort last. Different texts
    with the same id are ordered by text hash, and duplicate rows all get the same result.

    The last three arguments only tune performance. By default no Python runs on executors;
    ``line_sketches.sketched_in_numpy`` uses less CPU time for the per-word steps.
    """
    spark = docs.sparkSession
    share = threshold_to_fraction(threshold)
    with temporary_settings(spark, _WORK_SETTINGS), workspace(spark) as store:
        with sketched(docs, share, counter_bits) as lines:
            distinct_lines, duplicates = _deduplicate_exact_lines(lines, store)
        removals = stored(
            duplicates.unionByName(
                _find_near_duplicates(docs, distinct_lines, share, piece_lines, store)
            )
            .groupBy("place.document")
            .agg(F.sort_array(F.collect_set("place.line")).alias("lines"))
        )

    key_col = unique_column_name(docs, "document")
    removed_col = unique_column_name(docs, "removed")
    joined = docs.join(
        removals.toDF(key_col, removed_col), document_key() == F.col(key_col), "left"
    )
    n_lines = F.array_size(F.split("text", "\n"))
    deduplicated_text = _drop_lines(F.col("text"), F.col(removed_col))
    return joined.withColumns(
        {
            "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(
                deduplicated_text
            ),
            "n_lines": F.zeroifnull(n_lines).cast("long"),
            "removed_lines": F.coalesce(removed_col, F.array().cast("array<int>")),
        }
    ).drop(key_col, removed_col)


def _deduplicate_exact_lines(
    lines: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return distinct lines (``key``, first ``place``, ``sketch``) and duplicates' positions."""
    distinct_lines = store(
        lines.withColumn("sketch", evaluate_once(F.col("sketch")))
        .groupBy("key")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.any_value("sketch").alias("sketch"),
        )
    )
    originals = distinct_lines.filter("copies > 1").select(
        "key", F.col("place").alias("first")
    )
    duplicates = lines.join(originals, "key").filter("place != first").select("place")
    return distinct_lines, store(duplicates)


def _find_near_duplicates(
    docs: DataFrame,
    distinct_lines: DataFrame,
    share: Fraction,
    piece_lines: int,
    store: Store,
) -> DataFrame:
    """Return the ``place`` of each distinct line that is a near-duplicate of an earlier line."""
    hot_tokens = store(_find_hot_tokens(distinct_lines, piece_lines))
    with temporary_settings(docs.sparkSession, _PAIRING_SETTINGS):
        candidates = store(
            _filter_candidate_postings(
                _build_postings(distinct_lines), hot_tokens, share
            )
        )
    positions = store(
        distinct_lines.select("key", "place").join(
            candidates.select("key").distinct(), "key"
        )
    )
    lines = store(_with_content(docs, positions))
    index = store(
        candidates.join(positions, "key").withColumn("piece", F.pmod("key", "pieces"))
    )

    neighbour_matches = store(_matched(_neighbour_pairs(index), lines, share))
    unmatched_postings = index.join(neighbour_matches, "key", "left_anti")
    probe_matches = _matched(_probe_pairs(unmatched_postings, index), lines, share)
    return neighbour_matches.unionByName(probe_matches).select("place")


def _build_postings(distinct_lines: DataFrame) -> DataFrame:
    """Explode prefixes to one row per ``token``, with its ``rank``, line key and sketch fields."""
    postings = distinct_lines.select("key", "sketch.*").select(
        "*", F.posexplode("prefix").alias("rank", "token")
    )
    # Values are never null. Marking the columns non-nullable avoids per-pair null checks in joins.
    names = ("token", "key", "size", *PARITY_COLUMNS)
    return postings.select(
        *(F.coalesce(name, F.lit(0)).alias(name) for name in names), "rank"
    )


def _find_hot_tokens(distinct_lines: DataFrame, piece_lines: int) -> DataFrame:
    """Return each ``token`` with too many postings for one task, and its chunk count ``pieces``.

    Chunk counts only affect task size, so a sampled estimate is enough. They are rounded up to
    powers of two so that tokens from the same cluster partition its lines consistently.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_CHUNK / piece_lines)
    n_chunks = F.pow(2, F.ceil(F.log2(F.count("*") / (sample_fraction * piece_lines))))
    return (
        _build_postings(distinct_lines.sample(sample_fraction, seed=0))
        .groupBy("token")
        .agg(n_chunks.cast("long").alias("pieces"))
        .filter("pieces > 1")
    )


def _filter_candidate_postings(
    postings: DataFrame, hot_tokens: DataFrame, share: Fraction
) -> DataFrame:
    """Return the postings that may produce a match, with their token's chunk count ``pieces``."""
    unskewed = postings.join(hot_tokens, "token", "left_anti")
    join_condition = _same("token") & _may_match(share) & ~_same("key")
    candidates = unskewed.alias("a").join(
        unskewed.alias("b"), join_condition, "left_semi"
    )
    return candidates.withColumn("pieces", F.lit(1)).unionByName(
        postings.join(hot_tokens, "token")
    )


def _neighbour_pairs(index: DataFrame) -> DataFrame:
    """Pair each posting ``a`` with the first and the previous posting ``b`` in its chunk."""
    chunk_window = Window.partitionBy("token", "piece").orderBy("place")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbours = F.array(
        F.nth_value("a", 1).over(running_window), F.lag("a").over(chunk_window)
    )
    return (
        index.withColumn("a", F.struct("key", "place", "size", "rank", *PARITY_COLUMNS))
        .withColumn("neighbours", neighbours)
        .select("a", F.explode("neighbours").alias("b"))
    )


def _probe_pairs(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join each probe ``a`` to the postings ``b`` in every chunk of its token."""
    chunk_id = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    replicated_probes = probes.withColumn("piece", chunk_id)
    return replicated_probes.alias("a").join(
        index.alias("b"), _same("token") & _same("piece")
    )


def _same(name: str) -> Column:
    return F.col(f"a.{name}") == F.col(f"b.{name}")


def _may_match(share: Fraction) -> Column:
    """Return whether postings ``a`` and ``b`` pass the parity, length and positional filters."""
    size_a = F.col("a.size").cast("long")
    size_b = F.col("b.size").cast("long")
    min_size = F.least(size_a, size_b)
    total_size = size_a + size_b
    num, denom = share.numerator, share.denominator

    length_filter = min_size * denom >= F.greatest(size_a, size_b) * num
    max_overlap = F.least(size_a - F.col("a.rank"), size_b - F.col("b.rank"))
    positional_filter = (max_overlap + extra_matches(min_size)) * (
        num + denom
    ) >= total_size * num
    # Each differing parity bit implies at least one word that occurs in only one of the lines.
    low, high = (
        F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")) for name in PARITY_COLUMNS
    )
    hamming_distance = F.bit_count(low) + F.bit_count(high)
    parity_filter = hamming_distance * (num + denom) <= total_size * (denom - num)
    return parity_filter & length_filter & positional_filter


def _with_content(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up each line's ``content`` in ``docs`` by its ``place``.

    Most documents contain none of these lines, so a bitmap filter prunes them before the shuffle.
    """
    lines_by_doc = lines.groupBy("place.document").agg(
        F.collect_list(F.struct("key", "place")).alias("wanted")
    )
    enriched = let(
        F.split("text", "\n"),
        lambda contents: F.transform(
            "wanted",
            lambda line: line.withField("content", contents[line["place"]["line"]]),
        ),
    )
    doc_hashes = lines.select(F.xxhash64("place.document.position"))
    bitmap_filter = bitmap_might_contain(
        F.xxhash64(document_key()["position"]), doc_hashes
    )
    texts = docs.filter(bitmap_filter).select(document_key().alias("document"), "text")
    return (
        texts.join(lines_by_doc, "document")
        .select(F.inline(enriched))
        .dropDuplicates(["key"])
    )


def _matched(pairs: DataFrame, lines: DataFrame, share: Fraction) -> DataFrame:
    """Return ``key`` and ``place`` for each ``a`` in ``pairs`` that matches an earlier ``b``."""
    min_size = F.least("a.size", "b.size")
    min_prefix_overlap = F.least(
        extra_matches(min_size) + 1, ceil_fraction_of(share, min_size)
    )
    candidates = (
        pairs.filter(_may_match(share) & (F.col("b.place") < F.col("a.place")))
        .select("a.key", "b.key", min_prefix_overlap, F.col("a.size") + F.col("b.size"))
        .toDF("key", "earlier_key", "needed", "sizes")
        .groupBy("key", "earlier_key", "needed", "sizes")
        .count()
        .filter("count >= needed")
    )
    earlier = lines.select(
        F.col("key").alias("earlier_key"), F.col("content").alias("earlier")
    )
    words, earlier_words = (
        split_on_whitespace(F.col(name)) for name in ("content", "earlier")
    )
    overlap = F.size(F.array_remove(F.array_intersect(words, earlier_words), ""))
    is_similar = overlap >= ceil_fraction_of(share / (1 + share), F.col("sizes"))
    candidate_texts = candidates.join(earlier, "earlier_key").selectExpr(
        "key AS of", "earlier", "sizes"
    )
    matched = lines.join(
        candidate_texts, (F.col("key") == F.col("of")) & is_similar, "left_semi"
    )
    return matched.select("key", "place")


def _drop_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining)
