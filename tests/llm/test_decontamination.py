"""Test Smith-Waterman alignment and the detection of injected benchmark items."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq

from crosscurrent.llm import decontamination, queries
from crosscurrent.llm.alignment import (
    AlignmentScoring,
    score_upper_bounds,
    smith_waterman,
)
from crosscurrent.llm.arrays import lengths_to_offsets
from crosscurrent.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import documents, prose, with_conflicting_columns, words
from tests.support import column, make_df, collect_by_key, collect_records


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def best_local_score(query, target):
    prev_row, best_score = [0] * (len(target) + 1), 0
    for query_word in query:
        row = [0]
        for j, target_word in enumerate(target):
            diagonal = prev_row[j] + (2 if query_word == target_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def test_smith_waterman_matches_reference():
    rng = random.Random(1)
    batches = [
        [rng.choices(range(6), k=rng.randint(1, 30)) for _ in range(300)] for _ in "qt"
    ]
    packed = [
        (np.concatenate(batch), lengths_to_offsets(list(map(len, batch))))
        for batch in batches
    ]
    for query, target, score, start, end in zip(
        *batches, *smith_waterman(*packed), strict=True
    ):
        assert (
            score
            == best_local_score(query, target)
            == best_local_score(query, target[start:end])
        )


def test_alignment_scores_do_not_exceed_upper_bounds():
    rng = random.Random(2)
    batches = [
        [rng.choices(range(25), k=rng.randint(1, 40)) for _ in range(500)] for _ in "qt"
    ]
    packed = [
        (np.concatenate(batch), lengths_to_offsets(list(map(len, batch))))
        for batch in batches
    ]
    for scoring in (
        AlignmentScoring(),
        AlignmentScoring(3, 4, 1),
        AlignmentScoring(3, 1, 4),
    ):
        assert (
            score_upper_bounds(*packed, scoring) >= smith_waterman(*packed, scoring)[0]
        ).all()


def test_detects_edited_copies_but_not_fragments_or_shuffled_text(spark, scattered):
    item = words("item", 40)
    long_item = words("long", 700)
    variants = {
        "verbatim": item,
        "restyled": [f"“{word.upper()}”," for word in item],
        "reworded": [word if n % 4 else "other" for n, word in enumerate(item)],
        "padded": [word if n % 5 else f"{word} well" for n, word in enumerate(item)],
        "shortened": [word for n, word in enumerate(item) if n % 6],
        "reordered": item[20:] + item[:20],
        "excerpt": long_item[330:345],
        "scrap": item[10:17],
        "shuffled": random.Random(1).sample(item, len(item)),
    }
    texts = [
        f"{prose(name, 100)} {' '.join(variant)} {prose(1, 9)}"
        for name, variant in variants.items()
    ]
    items_df = benchmark(spark, [(1, " ".join(item)), (2, " ".join(long_item))])
    leaks = collect_by_key(
        find_leaks(documents(spark, enumerate(texts)), items_df), "doc_id"
    )
    assert sorted(leaks) == list(range(7))
    assert list(leaks[0].values()) == [0, 1, 1.0, 80, 100, 140]
    assert list(leaks[6].values())[1:] == [2, 15 / 80, 30, 100, 115]


def test_candidates_exclude_common_phrases_but_include_widespread_leaks(
    spark, monkeypatch
):
    candidate_ids = []
    original_align = decontamination._aligned

    def record_candidates(candidates, scoring):
        candidate_ids.extend(column(candidates, "doc_id"))
        return original_align(candidates, scoring)

    monkeypatch.setattr(decontamination, "_aligned", record_candidates)
    leak = prose("leak", 20)
    rows = {
        n: f"one of the {prose(n, 200)} {leak if n % 3 == 0 else ''}"
        for n in range(300)
    }
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, [(1, f"{leak} one of the")])
    )
    assert (
        sorted(column(leaks_df, "doc_id"))
        == sorted(set(candidate_ids))
        == list(range(0, 300, 3))
    )


def test_detects_excerpts_regardless_of_document_frequency(spark, scattered):
    item = words("item", 50)
    other_item = words("other", 50)
    reworded = [
        word if n % 4 else "changed" for n, word in enumerate(other_item[10:30])
    ]
    excerpts = [" ".join(item[20:35]), " ".join(reworded), ""]
    rows = {
        n: f"{prose(n, 40)} {excerpts[n % 3]} {prose(-n - 1, 9)}" for n in range(300)
    }
    # Add one full copy so the n-grams broken by the rewording become the item's rarest.
    docs_df = documents(spark, rows | {300: " ".join(other_item)})
    items_df = benchmark(spark, [(0, " ".join(item)), (1, " ".join(other_item))])
    leaks = collect_by_key(find_leaks(docs_df, items_df), "doc_id", "item_id")
    assert leaks.keys() == {(n, n % 3) for n in rows if n % 3 < 2} | {(300, 1)}
    assert sorted(column(drop_contaminated(docs_df, items_df), "doc_id")) == list(
        range(2, 300, 3)
    )


def test_query_detects_every_13_gram_overlap(spark, samples):
    def read_ngrams(table, key, size):
        for row in pq.read_table(samples / f"sf0.01/{table}.parquet").to_pylist():
            tokens = re.findall(r"[^\W_]+", row["text"].lower())
            yield row[key], set(zip(*(tokens[offset:] for offset in range(size))))

    def find_overlaps(size):
        items = list(read_ngrams("benchmark", "item_id", size))
        docs = read_ngrams("documents", "doc_id", size)
        return {
            (doc, item)
            for doc, doc_ngrams in docs
            for item, item_ngrams in items
            if doc_ngrams & item_ngrams
        }

    leaks = collect_by_key(
        queries.benchmark_leaks(spark, str(samples / "sf0.01")), "doc_id", "item_id"
    )
    assert set() < find_overlaps(13) <= leaks.keys() <= find_overlaps(7)


def test_handles_edge_case_rows(spark):
    item = prose("item", 30)
    null_id_item = prose("unnamed", 30)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, null_id_item),
    ]
    items = benchmark(spark, items)
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, "far too short"),
            (None, item),
            (None, "clean"),
            (4, null_id_item),
        ),
        *((5, f"{item} {item}"), (5, f"{item} {item}"), (5, "clean")),
        (6, f"{prose('long', 150_000)} {item}"),
    ]
    docs_df = documents(spark, rows)
    leaks = collect_by_key(find_leaks(docs_df, items), "doc_id", "item_id")
    starts = {pair: row["start_word"] for pair, row in leaks.items()}
    assert starts == {(None, 1): 0, (4, None): 0, (5, 1): 0, (6, 1): 150_000}

    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert column(clean_df.orderBy("doc_id"), "doc_id") == [None, 1, 2, 3, 5]
    assert collect_records(find_leaks(docs_df, benchmark(spark, []))) == []
    assert collect_records(find_leaks(documents(spark, []), items)) == []
