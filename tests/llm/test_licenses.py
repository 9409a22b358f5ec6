import random
import re

import pytest
from pyspark.sql.functions import col

from leafledger.llm.alignment import prefix_edit_distances
from leafledger.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from leafledger.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, recorded_plans, collect_sorted_rows


def brute_force_license_scan(text):
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase, _ in BASE_PHRASES
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_phrase_scan_matches_brute_force(spark):
    rng = random.Random(1)
    words = (
        "CC cc by BY General public LICENSE all rights Reserved é cc by RİGHTS".split()
    )
    words += ["general_public", "all\nrights", "ccby"]
    separators = [" ", "-", ".\n", "_", " \t"]
    texts = [
        "".join(w + rng.choice(separators) for w in rng.choices(words, k=n))
        for n in range(150)
    ]
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(texts)))).drop(
        "labels", "score"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, *brute_force_license_scan(text)) for doc_id, text in enumerate(texts)
    ]


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    notice = random_words(40, seed=1)
    texts = [
        ["before", "it", *notice],
        [*notice[:10], "two", "more", *notice[10:25], *notice[26:]],
        [*notice, *notice],
        notice[:25],
        [word for start in range(0, 40, 8) for word in notice[start : start + 8][::-1]],
        [notice[i ^ 4] for i in range(40)],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    spans_df = find_license_spans(docs_df, [Template("own", " ".join(notice), 0.8)])
    assert collect_sorted_rows(
        spans_df, "doc_id", "first_word", "last_word", "similarity"
    ) == [
        (0, 2, 41, 1.0),
        (1, 0, 40, pytest.approx(38 / 41)),
        (2, 0, 39, 1.0),
        (2, 40, 79, 1.0),
    ]


def test_detects_every_standard_notice_with_one_word_changed(spark):
    rows = []
    for doc_id, template in enumerate(LICENSE_NOTICES):
        words = template.text.split()
        rows.append(
            (
                doc_id,
                " ".join([random_text(30, doc_id), *words[:9], "other", *words[10:]]),
            )
        )
    spans_df = find_license_spans(make_documents_df(spark, rows), LICENSE_NOTICES)
    assert collect_sorted_rows(spans_df, "doc_id", "template", "first_word") == [
        (doc_id, doc_id, 30) for doc_id in range(len(rows))
    ]


def test_score_includes_matching_runs_shorter_than_seed_length(spark):
    notice = next(template for template in LICENSE_NOTICES if template.label == "bsd")
    # The substitutions are synthetic.
    texts = [
        " ".join(
            "other" if i in edit_positions else word
            for i, word in enumerate(notice.text.split())
        )
        for edit_positions in [
            (2, 18),
            (2, 5, 8, 11),
            (6, 8, 10, 12, 14),
            (4, 6, 8, 10, 12, 14),
        ]
    ]
    with recorded_plans(spark) as plans:
        result_df = scan_licenses(
            make_documents_df(spark, [*[(None, texts[0])] * 2, *enumerate(texts)])
        )
    assert collect_sorted_rows(result_df, "doc_id", "labels", "score") == [
        *[(doc_id, "bsd", 19 / 21) for doc_id in (None, None, 0)],
        (1, "bsd", 17 / 21),
        (2, "bsd", 16 / 21),
        (3, "", 0.0),
    ]
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", "".join(plans))


def best_similarity(words, notice):
    best = 0
    for start in range(len(words)):
        curr_row = list(range(len(notice) + 1))
        for length, word in enumerate(words[start:], 1):
            prev_row, curr_row = curr_row, [length]
            for i, target_word in enumerate(notice):
                curr_row.append(
                    min(
                        prev_row[i] + (word != target_word),
                        prev_row[i + 1] + 1,
                        curr_row[i] + 1,
                    )
                )
            max_length = max(length, len(notice))
            best = max(best, (max_length - curr_row[-1]) / max_length)
    return best


def test_edited_notice_is_detected_once_and_matches_brute_force(spark):
    rng, rows, expected = random.Random(2), [], []
    for doc_id in range(350):
        template_idx = doc_id % len(LICENSE_NOTICES)
        notice = re.findall("[0-9a-z]+", LICENSE_NOTICES[template_idx].text.lower())
        words = list(notice)
        # The edits are synthetic.
        for _ in range(rng.randrange(12)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(3)
        words = [
            *random_words(doc_id % 5, doc_id),
            *words,
            *random_words(doc_id % 3, doc_id),
        ]
        rows.append((doc_id, " ".join(words)))
        if (similarity := best_similarity(words, notice)) >= 0.75:
            expected.append((doc_id, template_idx, similarity))
    spans_df = find_license_spans(make_documents_df(spark, rows), LICENSE_NOTICES)
    assert collect_sorted_rows(spans_df, "doc_id", "template", "similarity") == expected


def test_long_notice_span_includes_ends_without_seed_matches(spark):
    notice = [f"word{i}" for i in range(500)]
    # Synthetic edits: replace every third word at both ends.
    words = [
        "x" if i % 3 == 2 and not 90 <= i < 409 else word
        for i, word in enumerate(notice)
    ]
    docs_df = make_documents_df(
        spark, [(1, " ".join([random_text(300, 1), *words, random_text(300, 2)]))]
    )
    spans_df = find_license_spans(docs_df, [Template("own", " ".join(notice), 0.75)])
    assert collect_sorted_rows(spans_df, "first_word", "last_word", "similarity") == [
        (300, 799, 440 / 500)
    ]


def test_aligns_both_ends_of_very_long_notice(spark):
    notice = [f"word{i}" for i in range(3000)]
    # Synthetic edits: every third word is replaced in the head and deleted in the tail.
    head = ["x" if i % 3 == 2 else word for i, word in enumerate(notice[:450])]
    tail = [word for i, word in enumerate(notice[-450:]) if i % 3]
    text = " ".join(
        [random_text(900, 1), *head, *notice[450:-450], *tail, random_text(900, 2)]
    )
    template = Template("own", " ".join(notice), 0.75)
    spans_df = find_license_spans(make_documents_df(spark, [(1, text)]), [template])
    assert collect_sorted_rows(spans_df, "first_word", "last_word", "similarity") == [
        (900, 3749, 0.9)
    ]


def reference_prefix_edit_distances(words, target_words):
    curr_row = list(range(len(target_words) + 1))
    distances = [len(target_words)]
    for length, word in enumerate(words, 1):
        prev_row, curr_row = curr_row, [length]
        for i, target_word in enumerate(target_words):
            curr_row.append(
                min(
                    prev_row[i] + (word != target_word),
                    prev_row[i + 1] + 1,
                    curr_row[i] + 1,
                )
            )
        distances.append(curr_row[-1])
    return distances


def test_prefix_edit_distances_are_exact_for_wide_band_and_upper_bounds_for_narrow(
    spark,
):
    rng, rows = random.Random(3), []
    for key in range(300):
        words, target_words = (
            rng.choices("abc", k=rng.randrange(14)) for _ in range(2)
        )
        rows.append((key, words, target_words, rng.randint(0, len(words))))
    schema = "key int, words array<string>, wording array<string>, shortest int"
    columns = [col(name) for name in ("words", "wording", "shortest")]
    distance_cols = (
        prefix_edit_distances(*columns, band_margin) for band_margin in (14, 1)
    )
    *results, null_row = collect_sorted_rows(
        table(spark, schema, [*rows, (300,)]).select("key", *distance_cols)
    )
    assert null_row == (300, None, None)
    for (_, words, target_words, min_length), (_, wide, narrow) in zip(
        rows, results, strict=True
    ):
        assert wide == reference_prefix_edit_distances(words, target_words)[min_length:]
        assert all(
            banded == exact or banded > exact > 3
            for banded, exact in zip(narrow, wide, strict=True)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "CC BY-NC"),
        (1, None),
        (2, ""),
        (3, "cc by"),
        (3, "cc by"),
        (3, "The MIT License"),
        (4, "word " * 300_000 + "All rights reserved."),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows), "words", "label", "score", "hash"
        )
    )
    assert collect_sorted_rows(result_df) == [
        (None, 3, 1, 0, 0, "cc-by", "cc-by,cc-by-nc", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 2, 1, 0, 0, "cc-by", "cc-by", 1.0),
        (3, 2, 1, 0, 0, "cc-by", "cc-by", 1.0),
        (3, 3, 0, None, None, "", "mit", 1.0),
        (4, 300_003, 1, 300_000, 300_000, "reserved", "reserved", 1.0),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop", get_physical_plan(result_df)
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
