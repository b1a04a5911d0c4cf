import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import bag, plan_text
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from wardlens.llm import queries
from wardlens.llm.license_templates import TEMPLATES
from wardlens.llm.licenses import LicenseIndex, min_bands_required, scan_licenses


def shingles(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template):
    """Return the template's maximum containment over all sliding windows, computed exactly without hashing."""
    template_shingles = shingles(template)
    text_shingles = shingles(text)
    windows = (
        text_shingles[i : i + len(template_shingles) * 5 // 4]
        for i in range(len(text_shingles))
    )
    return max(
        (
            len(set(template_shingles) & set(window)) / len(set(template_shingles))
            for window in windows
        ),
        default=0,
    )


def test_detects_every_template_at_every_offset():
    index = LicenseIndex()
    for name, template in TEMPLATES:
        texts = [
            f"{generate_text(offset, offset)} {template.upper()}. {generate_text(99, offset % 3)}"
            for offset in range(40)
        ]
        for matches in index.scan(pa.array(texts)).to_pylist():
            assert [match["license"] for match in matches] == [name]


def test_modified_notices_match_iff_containment_meets_threshold():
    rng, outcomes = random.Random(0), Counter()
    for name, template in TEMPLATES:
        texts = []
        for seed in range(30):
            words = template.split()
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choice(
                [[], ["other"], ["two", "more"]]
            )
            texts.append(
                " ".join(
                    [
                        generate_text(seed, rng.randint(0, 70)),
                        *words,
                        generate_text(seed + 1, rng.randint(0, 70)),
                    ]
                )
            )
        for text, matches in zip(
            texts, LicenseIndex([(name, template)]).scan(pa.array(texts)).to_pylist()
        ):
            containment = best_containment(text, template)
            assert [match["containment"] for match in matches] == (
                [containment] if containment >= 0.8 else []
            )
            outcomes[containment >= 0.8] += 1
    assert min(outcomes.values()) > 100


@pytest.mark.parametrize("similarity", [0.15, 0.3, 0.5])
def test_band_count_is_minimal_for_target_miss_probability(similarity):
    bands = min_bands_required(similarity, 1e-4)
    assert (1 - similarity**2) ** bands <= 1e-4 < (1 - similarity**2) ** (bands - 1)


def test_handles_edge_cases_and_reports_match_offsets(spark):
    licensed_text = f"é😀 # All rights\n# reserved. {LONG_TEXT} Licensed under CC BY-NC 4.0; all rights reserved"
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (20, "all rights"), (21, "reserved"), (22, licensed_text)],
    )
    scanned_df = scan_licenses(docs.coalesce(1))
    rows = scanned_df.collect()
    (matched_row,) = [row for row in rows if row.matches]
    assert len(rows) == len(EDGE_CASE_ROWS) + 3 and matched_row.licenses == [
        "All-Rights-Reserved",
        "CC-BY-NC-4.0",
    ]
    snippets = [licensed_text[match.start : match.end] for match in matched_row.matches]
    assert snippets == [
        "All rights\n# reserved",
        "Licensed under CC BY-NC 4.0",
        "all rights reserved",
    ]
    assert (
        "Exchange" not in plan_text(scanned_df)
        and scan_licenses(documents(spark, [])).isEmpty()
    )


def test_handles_tied_missing_and_too_short_templates():
    texts = pa.array(["free for all", None])
    tied_index = LicenseIndex([("B", "free for all"), ("A", "Free, for all!")])
    assert [
        [match["license"] for match in matches]
        for matches in tied_index.scan(texts).to_pylist()
    ] == [["A"], []]
    assert tied_index.scan(texts[1:]).to_pylist() == [[]] and LicenseIndex([]).scan(
        texts
    ).to_pylist() == [[], []]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseIndex([("MIT", "MIT License")])


def test_license_findings_match_substring_search(spark, small_export):
    license_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "licensed under the apache license version 2",
        "CC-BY-NC-4.0": "licensed under cc by nc 4",
        "GPL-3.0": "licensed under the gnu general public license version",
        "MIT": "under the mit license",
    }

    def expected_licenses(text):
        normalized = " ".join(re.findall(r"[^\W_]+", text.lower()))
        return ",".join(
            name for name, phrase in license_phrases.items() if phrase in normalized
        )

    docs = pq.read_table(f"{small_export}/documents.parquet").to_pylist()
    expected = Counter((doc["doc_id"], expected_licenses(doc["text"])) for doc in docs)
    assert (
        bag(queries.license_findings(spark, small_export).select("doc_id", "licenses"))
        == expected
    )
