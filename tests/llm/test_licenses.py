"""Test the license scan against a brute-force search with every rule, using synthetic notices."""

import random
import re

import pytest

from meterlake.llm.license_rules import RULES
from meterlake.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\n * License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3 or GPLv2": ["agpl-3.0", "gpl-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "see https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "This file is not licensed under the MIT License.": [],
    "Please submit license plates to the general public.": [],
    "Er kam mit dem Zug. MİT LICENSE, émit license": [],
}


def generate_matching_text(pattern, rng):
    """Generate random text matching a rule's pattern, expanding the innermost groups first."""

    def expand_choice(match):
        options = match[1].split("|") if match[1] is not None else match[2] or match[3]
        bounds = (
            [0, 1]
            if match[4] == "?"
            else [int(n) for n in re.findall(r"\d", match[4] or "1")]
        )
        return "".join(rng.choice(options) for _ in range(rng.choice(bounds)))

    choice_regex = re.compile(
        r"(?:\(([^()\[?]*)\)|\[([^\]]*)\]|([^)\]])(?=\?))(\?|\{[\d,]+\})?"
    )
    text = f"({pattern})".replace(r"\w+", "any").replace("1-4", "1234")
    while choice_regex.search(text):
        text = choice_regex.sub(expand_choice, text, count=1)
    return text


def brute_force_license_matches(text):
    lowered = (text or "").encode().lower().decode()
    normalized = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))
    matches = []
    for rule_index, rule in enumerate(RULES):
        pattern = rule.pattern.replace(r"\w+", "[^ ]+")
        for match in re.finditer(f"(?<![^ ])(?:{pattern})(?![^ ])", normalized):
            first_word, last_word = (
                normalized.count(" ", 0, offset) for offset in match.span()
            )
            matches.append((first_word, last_word, rule_index))

    def suppresses(other, match):
        priority_diff = RULES[other[2]].priority - RULES[match[2]].priority
        if priority_diff:
            return priority_diff > 0 and other[0] <= match[1] and match[0] <= other[1]
        if other[:2] == match[:2]:
            return other[2] < match[2]
        return other[0] <= match[0] and match[1] <= other[1]

    return [
        (*match, any(suppresses(other, match) for other in matches))
        for match in sorted(matches)
    ]


def collect_license_matches(spark, texts):
    return sorted(scan_licenses(make_documents_df(spark, enumerate(texts))).collect())


def test_every_rule_matches_and_keyword_prefilter_has_no_false_negatives(spark):
    rng = random.Random(2)
    examples = [
        generate_matching_text(rule.pattern, rng) for rule in RULES for _ in range(3)
    ]
    combined_examples = [
        " - ".join(rng.sample(examples, 12)).title() for _ in range(60)
    ]
    rows = collect_license_matches(
        spark, [*examples, *combined_examples, *EDGE_CASE_TEXTS]
    )
    for row in rows:
        actual = [(*hit[:3], hit.suppressed) for hit in row.detections]
        assert actual == brute_force_license_matches(row.text), row.text
        assert 0 <= row.license_score <= 1
    assert {hit.rule for row in rows for hit in row.detections} == set(
        range(len(RULES))
    )


def test_reports_most_specific_license(spark):
    rows = collect_license_matches(spark, LICENSE_NOTICES)
    assert {row.text: row.licenses for row in rows} == LICENSE_NOTICES
    assert all((row.license_score > 0) == bool(row.licenses) for row in rows)


def test_handles_long_text_of_repeated_license_names(spark):
    (row,) = collect_license_matches(
        spark, ["GNU Lesser General Public License; " * 10_000]
    )
    assert (row.n_words, len(row.detections), row.licenses) == (
        50_000,
        20_000,
        ["lgpl"],
    )
    assert row.license_score == pytest.approx(0.8)
