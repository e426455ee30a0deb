"""Detect licence statements in documents using prioritised pattern rules.

The scan is a single expression of built-in Spark functions, so it needs no shuffle or Python UDF.
A rule is only evaluated on texts that contain its keyword, and most texts contain no keywords.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import let, evaluate_once, unique_column_name
from meterlake.llm.license_rules import RULES, Rule

# Words are sequences of digits, letters and non-ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_RULE_TYPE = (
    "struct<rule: int, label: string, priority: int, confidence: double, regex: string>"
)
_OVERLAP_WINDOW_SIZES = [4**power for power in range(16)]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score`` for each ``text``.

    ``detections`` lists every match in text order, with its zero-based ``first_word`` and
    ``last_word``, its ``rule`` index, the rule's ``label``, ``priority`` and ``confidence``, and a
    ``suppressed`` flag. A match is suppressed by an overlapping match of higher priority or an
    enclosing match of equal priority. Ties between identical spans go to the earlier rule.

    ``licenses`` holds the sorted, distinct labels of the unsuppressed matches. ``license_score`` is
    the confidence that the text states any licence, treating each rule as independent evidence.

    Rows are processed independently, and null text is treated as empty. Existing columns with the
    output names are overwritten; all other columns are preserved.
    """
    lowered = F.translate(
        F.coalesce("text", F.lit("")), _UPPER_CASE, _UPPER_CASE.lower()
    )
    scan = let(
        F.array_remove(F.split(lowered, _SEPARATORS), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            let(F.sort_array(_find_matches(words, rules)), _with_suppression).alias(
                "detections"
            ),
        ),
    )
    scan_col = unique_column_name(docs, "scan")
    detections = F.col(scan_col)["detections"]
    accepted = F.filter(
        detections, lambda match: ~match["suppressed"] & match["label"].isNotNull()
    )
    evidence = F.transform(
        accepted, lambda match: F.struct(match["rule"], match["confidence"])
    )
    no_license_prob = F.aggregate(
        F.array_distinct(evidence),
        F.lit(1.0),
        lambda acc, match: acc * (1 - match["confidence"]),
    )
    return (
        docs.withColumn(scan_col, evaluate_once(scan))
        .withColumns(
            {
                "n_words": F.col(scan_col)["n_words"],
                "detections": detections,
                "licenses": F.sort_array(F.array_distinct(accepted["label"])),
                "license_score": 1 - no_license_prob,
            }
        )
        .drop(scan_col)
    )


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the matches of every rule whose keyword appears in ``words``.

    Each word is tagged with its index before matching, as in `` mit#7 license#8``, so a match's
    position can be parsed from the matched text.
    """
    by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        by_keyword[rule.keyword].append(
            {**rule._asdict(), "rule": rule_id, "regex": _build_rule_regex(rule)}
        )
    rule_map = F.from_json(
        F.lit(json.dumps(by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )
    indexed_words = F.transform(
        words, lambda word, i: F.concat(F.lit(" "), word, F.lit("#"), i)
    )

    def match_rule(rule: Column, text: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, rule["regex"], 0),
            lambda match: F.struct(
                F.regexp_extract(match, r"#(\d+)", 1).cast("long").alias("first_word"),
                F.substring_index(match, "#", -1).cast("long").alias("last_word"),
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
            ),
        )

    def apply_rules(keywords: Column) -> Column:
        active_rules = F.flatten(
            F.transform(keywords, lambda keyword: rule_map[keyword])
        )
        return let(
            F.when(F.size(keywords) > 0, F.array_join(indexed_words, "")),
            lambda text: F.flatten(
                F.transform(active_rules, lambda rule: match_rule(rule, text))
            ),
        )

    return let(
        F.array_intersect(words, F.lit(list(by_keyword)).cast("array<string>")),
        apply_rules,
    )


def _build_rule_regex(rule: Rule) -> str:
    """Convert the rule's pattern to a regex that matches index-tagged words."""
    pattern = rule.pattern.replace(r"\w+", "[^#]+").replace(" ", r"(?:#\d+ )")
    return rf" (?:{pattern})#\d+"


def _with_suppression(matches: Column) -> Column:
    """Add a ``suppressed`` flag to each of ``matches``, which must be sorted by first word.

    Each match is only compared within a window wide enough to cover all overlaps, which avoids
    quadratic cost on texts with many licence names.
    """

    def has_no_overlap_at(distance: Column) -> Column:
        def overlaps(match: Column, index: Column) -> Column:
            return F.get(matches, index + distance)["first_word"] <= match["last_word"]

        return (distance >= F.size(matches)) | (
            F.size(F.filter(matches, overlaps)) == 0
        )

    def flag_matches(radius: Column) -> Column:
        def flag_match(match: Column, index: Column) -> Column:
            window_indices = F.sequence(
                F.greatest(index - radius, F.lit(0)),
                F.least(index + radius, F.size(matches) - 1),
            )
            is_suppressed = F.exists(
                window_indices, lambda i: _suppresses(matches[i], match)
            )
            return match.withField("suppressed", is_suppressed)

        return F.transform(matches, flag_match)

    return let(
        F.array_min(F.filter(F.lit(_OVERLAP_WINDOW_SIZES), has_no_overlap_at)),
        flag_matches,
    )


def _suppresses(other: Column, match: Column) -> Column:
    start_gap = match["first_word"] - other["first_word"]
    end_gap = other["last_word"] - match["last_word"]
    overlaps = (other["first_word"] <= match["last_word"]) & (
        match["first_word"] <= other["last_word"]
    )
    contains = (
        (start_gap >= 0)
        & (end_gap >= 0)
        & ((start_gap + end_gap > 0) | (other["rule"] < match["rule"]))
    )
    return (overlaps & (other["priority"] > match["priority"])) | (
        contains & (other["priority"] == match["priority"])
    )
