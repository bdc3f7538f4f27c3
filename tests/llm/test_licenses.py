"""Test license template matching and base phrase detection."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosscurrent.llm import queries
from crosscurrent.llm.license_markup import WordAutomaton, tokenize_words
from crosscurrent.llm.license_templates import TEMPLATES, TEXTS
from crosscurrent.llm.licenses import scan_licenses
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, column, only, collect_records

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MARKUP = """<<beginOptional>>The Tea Licence<<endOptional>> You may
    <<beginOptional>><<beginOptional>>very<<endOptional>> freely<<endOptional>>
    <<var;name="verb";original="use";match="use|make use of">> the work of
    <<var;name="owner";original="the author";match=".*">>, for tea."""


def render_template(markup):
    with_originals = re.sub(r'<<var;.*?original="(.*?)".*?>>', r" \1 ", markup)
    return re.sub("<<.*?>>", " ", with_originals)


def detect_license_labels(spark, texts):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    return [set(column(matches, "label")) for matches in column(scanned_df, "matches")]


@pytest.mark.parametrize(
    ("text", "accepted"),
    [
        ("You may use the work of Ada for tea", True),
        (
            "YOU MAY, very freely,\nmake use of the work of for the people for tea!",
            True,
        ),
        ("You may freely use the work of for tea", True),
        ("You may very use the work of Ada for tea", False),
        ("You may not use the work of Ada for tea", False),
        ("You may make the work of Ada for tea", False),
        ("You may use make use of the work of Ada for tea", False),
        ("You may the work of Ada for tea", False),
        ("You may use the work of Ada for coffee", False),
        (f"You may use the work of {'Ada ' * 17} for tea", True),
        (f"You may use the work of {'Ada ' * 17} for coffee", False),
    ],
)
def test_only_optional_and_replaceable_regions_may_differ(text, accepted):
    assert WordAutomaton.compile(MARKUP).match(tokenize_words(text)) == accepted * len(
        tokenize_words(text)
    )


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>> b <<beginOptional>>",
        "a <<if>> b",
        "...",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        WordAutomaton.compile(markup)


def test_each_template_matches_its_rendered_text(spark):
    texts = [
        f"{prose(1, 9)} {render_template(template.markup)} {prose(2, 9)}"
        for template in TEMPLATES
    ]
    assert all(
        template.label in labels
        for template, labels in zip(TEMPLATES, detect_license_labels(spark, texts))
    )


def test_matches_changed_copyright_holder_but_not_changed_terms(spark):
    texts = [render_template(template.markup) for template in TEXTS]
    edited_texts = [
        text.replace("the authors or copyright holders", "Example Ltd.")
        for text in texts
    ]
    assert detect_license_labels(spark, edited_texts) == [
        {template.label} for template in TEXTS
    ]
    assert not any(
        detect_license_labels(
            spark, [re.sub(r"In\s+no\s", "In any ", text) for text in texts]
        )
    )


@pytest.mark.parametrize("count", [17, 5000])
def test_matches_copyright_holder_of_any_length(spark, count):
    texts = [render_template(template.markup) for template in TEXTS]
    edited_texts = [
        text.replace("the authors or copyright holders", prose(1, count))
        for text in texts
    ]
    assert detect_license_labels(spark, edited_texts) == [
        {template.label} for template in TEXTS
    ]


def test_match_span_excludes_preceding_incomplete_licenses(spark):
    # Drop the final word: it is replaceable, and a match ends at the last required word.
    license_words = tokenize_words(render_template(TEXTS[0].markup))[:-1]
    prefix = [*license_words[:-5], *license_words[:30] * 3000]
    [matches] = column(
        scan_licenses(documents(spark, {1: " ".join(prefix + license_words)})),
        "matches",
    )
    assert [(match["start"], match["end"]) for match in matches] == [
        (len(prefix), len(prefix + license_words))
    ]


def test_query_finds_every_base_phrase_occurrence(spark, samples, tmp_path):
    texts = [
        *column(pq.read_table(samples / "sf0.01/documents.parquet"), "text"),
        *(
            None,
            "",
            "cc by",
            "nc",
            "CC-BY-NC cc_by_nc cc by cc by nc",
            "cc\xa0by nc",
            "écc by nc",
        ),
        "Under the\nMIT License; APACHE LICENSE, VERSION 2.0; Apache License Version 20",
        "GNU General Public License, version 3",
        f"{prose(1, 150_000)} under the mit license",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = []
    for doc_id, text in enumerate(texts):
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(tokens))
            if " ".join(tokens[start : start + phrase.count(" ") + 1]) == phrase
        ]
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(tokens),
                "n_base": len(matches),
                "first_word": min(matches, default=[None])[0],
                "last_word": max(matches, default=[None])[0],
                "base_labels": ",".join(sorted({label for _, label in matches})),
            }
        )
    actual = collect_records(
        queries.license_labels(spark, str(tmp_path)).orderBy("doc_id")
    )
    assert_same_rows(only(actual, *expected[0]), expected)
    assert (actual[-2]["labels"], actual[-2]["score"]) == ("gpl-3", 1.0)
    for row in actual:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_handles_edge_case_rows(spark):
    rows = [(None, "So: CC BY-NC 4.0"), (1, None), (1, None)]
    actual = collect_records(scan_licenses(documents(spark, rows)))
    assert [(row["doc_id"], row["n_words"], row["score"]) for row in actual] == [
        (None, 6, 5 / 6),
        *[(1, 0, 0.0)] * 2,
    ]
    assert [(match["start"], match["end"]) for match in actual[0]["matches"]] == [
        (1, 4),
        (1, 6),
    ]
    assert collect_records(scan_licenses(documents(spark, []))) == []
