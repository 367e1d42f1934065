import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedpulse.llm import jobs
from feedpulse.llm.license_notices import STANDARD_NOTICES, Notice
from feedpulse.llm.licenses import patience_alignment, scan_licenses
from tests.llm.support import (
    collect_by_id,
    prose,
    read_parquet_rows,
    create_texts_df,
    with_conflicting_columns,
)

MIT_GRANT = STANDARD_NOTICES[0].text
MIT_LINE = "Released under the MIT License"


def scan(spark, texts, **options) -> list[list[tuple]]:
    """Return a list of (license, matched text, coverage) tuples for each input text."""
    docs_df = with_conflicting_columns(create_texts_df(spark, texts), "licenses")
    results = collect_by_id(scan_licenses(docs_df, **options).drop("text"))
    return [
        [
            (m["license"], text[m["start"] : m["end"]], m["coverage"])
            for m in results[n]["licenses"]
        ]
        for n, text in enumerate(texts)
    ]


def longest_common_length(first, second) -> int:
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row = row[:]
        for j, other in enumerate(second):
            row[j + 1] = max(prev_row[j] + (word == other), row[j], prev_row[j + 1])
    return row[-1]


@given(
    st.lists(st.integers(0, 12), max_size=20), st.lists(st.integers(0, 12), max_size=20)
)
def test_alignments_are_common_subsequences_and_longest_for_unique_words(text, notice):
    pairs = patience_alignment(text, notice)
    assert all(
        text[text_index] == notice[notice_index] for text_index, notice_index in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)
    text, notice = list(dict.fromkeys(text)), list(dict.fromkeys(notice))
    assert len(patience_alignment(text, notice)) == longest_common_length(text, notice)


def test_aligns_repeated_words_within_gaps():
    assert patience_alignment("xtyAztw", "qtrAstu") == [(1, 1), (3, 3), (5, 5)]


def test_each_standard_notice_matches_only_its_own_license(spark):
    texts = [
        f"{prose(n, 30)} {notice.text} {prose(n, 9)}"
        for n, notice in enumerate(STANDARD_NOTICES)
    ]
    for notice, matches in zip(STANDARD_NOTICES, scan(spark, texts)):
        assert [(name, coverage) for name, _, coverage in matches] == [
            (notice.license, 1.0)
        ]


def test_matches_reworded_notices_without_false_positives(spark):
    # Synthetic variants of the MIT notice.
    reworded = MIT_GRANT.replace("any person", "each and every party").replace(
        "merge, ", ""
    )
    commented = "😀é\n# " + reworded.upper().replace(", ", ",\n# ")
    shuffled = " ".join(sorted(MIT_GRANT.split()))
    negative_cases = [
        MIT_GRANT[:200],
        shuffled,
        "Released under the Acme License",
        "all rights",
    ]
    ((name, span, coverage),), *other_matches = scan(
        spark, [commented, *negative_cases, "reserved"]
    )
    assert name == "MIT" and span == commented[5:-1] and 0.9 < coverage < 1
    assert not any(other_matches)


def test_handles_edge_case_texts(spark):
    long_text = f"{prose(1, 200_000)} the license {MIT_LINE}. All rights reserved"
    full_match = ("MIT", MIT_LINE, 1.0)
    assert scan(
        spark, [None, "", "...", MIT_LINE, MIT_LINE, f"{MIT_LINE}.\n" * 50, long_text]
    ) == [
        *[[]] * 3,
        *[[full_match]] * 2,
        [full_match] * 50,
        [full_match, ("LicenseRef-All-Rights-Reserved", "All rights reserved", 1.0)],
    ]
    assert scan(spark, []) == []


def test_supports_custom_notices(spark):
    custom_notice = Notice("House", "house", "for use in this house only")
    assert scan(spark, ["For use in OUR house only."], notices=[custom_notice]) == [
        [("House", "For use in OUR house only", 5 / 6)]
    ]
    with pytest.raises(ValueError, match="too short"):
        scan(spark, [], notices=[Notice("Word", "", "free")])


def test_sample_documents_match_substring_search(spark, sample_dir):
    license_by_phrase = {
        "released under the mit license": "MIT",
        "licensed under the apache license, version 2.0": "Apache-2.0",
        "gnu general public license, version 3": "GPL-3.0",
        "cc by-nc 4.0": "CC-BY-NC-4.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    results = collect_by_id(jobs.license_scan(spark, sample_dir))
    for doc in read_parquet_rows(sample_dir, "documents"):
        text, row = doc["text"].lower(), results[doc["doc_id"]]
        assert all(
            f"{name}:" in row["spans"]
            for phrase, name in license_by_phrase.items()
            if phrase in text
        )
        assert "licens" in text or "reserved" in text or row["license"] is None
    assert {row["license"] for row in results.values()} == {
        None,
        *license_by_phrase.values(),
    }
