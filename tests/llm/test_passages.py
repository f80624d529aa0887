"""Duplicate paragraph and passage detection matches brute force, and removal keeps other text."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tarnwatch.errors import InputError
from tarnwatch.llm import agreement, jobs, minhash, tiles
from tarnwatch.llm.minhash import Banding
from tarnwatch.llm.passages import MatchConfig, find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    connected_components,
    random_words,
    random_sentence,
    table,
)
from tests.support import collect_by_key, rows_of


def replace_words(words: list[str], positions: list[int], marker: str) -> str:
    return " ".join(
        f"{marker}{i}" if i in positions else word for i, word in enumerate(words)
    )


def find_similar_paragraphs(texts: list[str]) -> set[frozenset]:
    """Return connected components of near-duplicate paragraphs as (doc_id, byte offset) sets."""
    shingles = {}
    for doc_id, text in enumerate(texts):
        start = 0
        for line in text.encode().lower().split(b"\n"):
            if words := line.split():
                shingles[doc_id, start] = set(zip(*(words[i:] for i in range(5)))) or {
                    tuple(words)
                }
            start += len(line) + 1
    pairs = combinations(shingles.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    groups = defaultdict(set)
    for location, component_id in connected_components(shingles, edges).items():
        groups[component_id].add(location)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_lsh_banding_meets_target_recall_at_similarity_threshold():
    banding = Banding.tuned(0.8, 0.999)
    assert banding == Banding(n_bands=14, band_hashes=4)
    shingles = np.random.default_rng(0).integers(2**64, size=3000 * 50, dtype=np.uint64)
    starts = np.arange(0, len(shingles), 50)
    left, right = (
        banding.keys(shingles, starts + shift, starts + shift + 45) for shift in (0, 5)
    )
    assert (left == right).any(axis=1).mean() > 0.997
    assert (left == right).mean() == pytest.approx(0.8**4, abs=0.01)
    with pytest.raises(InputError):
        Banding.tuned(0.01, 0.999)


def test_paragraph_clusters_match_brute_force_in_small_and_skewed_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 12)
    monkeypatch.setattr(minhash, "CROWDED_ROWS", 15)
    rng = random.Random(3)
    base = random_words(70, 1)
    quote = random_sentence(60, 2)
    chain = random_words(200, 3)
    texts = [
        replace_words(base, rng.sample(range(70), n % 4), f"v{n % 3}")
        for n in range(80)
    ]
    texts += [
        f"{random_sentence(n % 30, 100 + n % 45)} {quote}".strip() for n in range(60)
    ]
    texts += [" ".join(chain[start : start + 49]) for start in (0, 5, 10, 15, 21, 100)]
    texts += [
        f"{random_sentence(30, 4)}\nshort line\n{random_sentence(30, 4).title().replace('É', 'é')}"
    ]
    texts += [f"short line\n{random_sentence(40, seed)}" for seed in range(5, 15)]

    repeats = (
        find_repeats(table(spark, enumerate(texts)))
        .filter("kind = 'paragraph'")
        .collect()
    )
    clusters = defaultdict(set)
    for row in repeats:
        clusters[row.class_id].add((row.doc_id, row.start))
    assert set(map(frozenset, clusters.values())) == find_similar_paragraphs(texts)
    assert all(
        row.is_first == (row.doc_id == min(clusters[row.class_id])[0])
        for row in repeats
    )


def test_excerpts_do_not_trigger_all_pairs_comparison_of_near_duplicates(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 50)
    words = random_words(120, 1)
    near_duplicates = [" ".join([*words, f"own{i}"]) for i in range(600)]
    excerpts = [" ".join(words[start : start + 88]) for start in range(32)]
    repeats_df = find_repeats(
        table(spark, enumerate(near_duplicates + excerpts))
    ).filter("kind = 'paragraph'")
    assert rows_of(repeats_df.groupBy("class_id").count(), "count") == [(32,), (600,)]
    assert sum(tile_rows) < 2 * len(near_duplicates) * Banding.tuned(0.8, 0.999).n_bands


def test_removes_only_later_occurrences(spark, tmp_path):
    shared = random_sentence(40, 1)
    too_short = random_sentence(25, 2)
    texts = [f"top\n{shared}\nbottom", f"first\n{shared}\nlast", shared]
    texts += [
        f"{random_sentence(20, seed)} {too_short} {random_sentence(20, seed + 1)}"
        for seed in (300, 400)
    ]
    for seed in range(10, 50):
        words = random_words(50, seed // 2)
        passage = " ".join(words[:20]) + "\n" + " ".join(words[20:])
        texts.append(
            f"{random_sentence(seed + 30, seed + 100)} {passage} {random_sentence(70, seed + 200)}"
        )
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))

    result = collect_by_key(jobs.substring_dedup(spark, str(tmp_path)), "doc_id")
    assert [result[n].text for n in range(5)] == [
        texts[0],
        "first\nlast",
        "",
        *texts[3:5],
    ]
    assert (result[1].n_removed, result[1].removed_bytes) == (1, len(shared.encode()))
    assert [
        doc_id for doc_id, row in sorted(result.items()) if not row.has_repeats
    ] == [3, 4]
    for doc_id in range(5, len(texts), 2):
        assert result[doc_id].text == texts[doc_id]
        seed, remaining = doc_id + 6, result[doc_id + 1].text
        assert len(texts[doc_id + 1].split()) - len(remaining.split()) == 50
        assert remaining.startswith(random_sentence(seed + 30, seed + 100))
        assert remaining.endswith(random_sentence(70, seed + 200))


def test_removes_full_passage_when_first_occurrence_is_partial(spark, tiny_batches):
    rng, texts, passages = random.Random(5), [], {}
    for seed in range(30):
        words = random_words(rng.randint(50, 120), seed)
        starts = [rng.randrange(len(words) - 30) for _ in range(3)]
        for excerpt in [
            *(words[s : s + rng.randint(30, 60)] for s in starts),
            words,
            words,
        ]:
            prefix, suffix = (
                random_sentence(150, 1000 * side + len(texts)) for side in (1, 2)
            )
            texts.append(" ".join([prefix, *excerpt, suffix]))
        passages[len(texts) - 1] = " ".join(words).encode()

    result = collect_by_key(remove_repeats(table(spark, enumerate(texts))), "doc_id")
    for doc_id, passage in passages.items():
        text = texts[doc_id].encode()
        assert [
            text[span["start"] : span["end"]] for span in result[doc_id].removed
        ] == [passage]


def test_short_duplicates_can_be_removed_regardless_of_line_wrapping(spark):
    def wrap_words(words: list[str], width: int) -> str:
        return "\n".join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    # Each case is (earlier text, later text, expected later text after deduplication).
    cases = [
        (wrap_words(random_words(37, 31), 9), wrap_words(random_words(37, 31), 9), ""),
        (
            wrap_words(random_words(40, 32), 7),
            wrap_words([*random_words(39, 32), "other"], 11),
            "",
        ),
        (random_sentence(30, 33), wrap_words(random_words(30, 33), 4), ""),
        (random_sentence(20, 34), f"{random_sentence(19, 34)} other", ""),
        (
            f"top\n{random_sentence(24, 35)}\nbottom",
            f"first\n{random_sentence(24, 35)}\nlast",
            "first\nlast",
        ),
        ("Thank you", "thank  YOU", ""),
        ("dog bites man", "man bites dog", "man bites dog"),
    ]
    for n_words in (1, 4, 5, 12, 25):
        a, b, c, d = (random_sentence(30, 100 * n_words + i) for i in range(4))
        line = random_sentence(n_words, n_words)
        cases.append((f"{a}\n{line}\n{b}", f"{c}\n{line}\n{d}", f"{c}\n{d}"))
    texts = [
        *(text for case in cases for text in case[:2]),
        f"title\n{random_sentence(24, 36)}",
    ]

    result = collect_by_key(
        remove_repeats(table(spark, enumerate(texts)), min_cut_words=1), "doc_id"
    )
    for i, (earlier, later, expected) in enumerate(cases):
        assert (result[2 * i].text, result[2 * i + 1].text) == (earlier, expected)
        assert result[2 * i].has_repeats == (expected != later)
    assert not result[len(texts) - 1].has_repeats


def test_keeps_short_lines_in_unrelated_texts_but_removes_short_duplicates(spark):
    code = "int {}() {{\n  if (x) {{\n    {}();\n  }}\n  return 0;\n}}"
    verse = "\n".join(random_sentence(4, seed) for seed in range(7))
    texts = [code.format("open", "lock"), code.format("close", "flush")]
    texts += [
        "Is it raining?\nYes.",
        "Are owls birds?\nYes.",
        "Thank you",
        " thank you\n",
    ]
    texts += [
        f"{random_sentence(30, 8)}\n{verse}\nlast line here",
        f"top\n{verse}\n{random_sentence(20, 9)}",
    ]
    result = collect_by_key(remove_repeats(table(spark, enumerate(texts))), "doc_id")
    assert [result[n].text for n in range(7)] == [*texts[:5], "", texts[6]]
    assert result[7].text == f"top\n{random_sentence(20, 9)}"
    retained = [texts[1][span["start"] : span["end"]] for span in result[1].spared]
    assert retained == ["if (x) {", "}", "return 0;", "}"] and result[1].has_repeats


def test_preserves_edge_case_rows_and_matches_suffix_of_long_text(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_ROWS[3][1].split()[-60:])
    suffix_df = table(spark, [(9, suffix)])
    result_df = remove_repeats(
        odd_docs.unionByName(suffix_df, allowMissingColumns=True)
    )
    *edge_case_rows, (_, remaining) = rows_of(result_df, "doc_id", "text")
    assert edge_case_rows == rows_of(odd_docs, "doc_id", "text")
    assert remaining == ""


def test_handles_empty_input_and_rejects_invalid_config(no_docs):
    assert remove_repeats(no_docs).isEmpty()
    with pytest.raises(InputError):
        MatchConfig(min_words=3)


def test_contexts_in_doc_id_order_leave_few_unresolved_rows():
    contexts = [f"common {i:05d}" for i in range(5000)]
    columns = {
        "doc_id": range(5000),
        "sort_key": [agreement.sort_key(c.encode()) for c in contexts],
    }
    columns |= dict.fromkeys(("text_hash", "node", "side", "start", "end"), [0] * 5000)
    columns |= {"is_asked": [True] * 5000, "context": pa.nulls(5000, pa.binary())}
    matches = agreement._match_sorted_contexts(pa.record_batch(columns)).to_pylist()
    assert [row["doc_id"] for row in matches if row["beginning"]] == [0, 0, 4999]
    assert [row["n_bytes"] for row in matches if not row["beginning"]] == [
        len(" common")
    ] * 4999


def find_duplicate_passages(texts: list[str], n_words: int) -> list[set[int]]:
    """Return each text's byte offsets covered by word n-grams that occur in an earlier text."""
    seen, covered = set(), []
    for text in texts:
        words = list(re.finditer(rb"\S+", text.encode().lower()))
        windows = [words[i : i + n_words] for i in range(len(words) - n_words + 1)]
        ngrams = [tuple(word[0] for word in window) for window in windows]
        repeated = (window for window, ngram in zip(windows, ngrams) if ngram in seen)
        covered.append(
            {
                pos
                for window in repeated
                for pos in range(window[0].start(), window[-1].end())
            }
        )
        seen |= set(ngrams)
    return covered


@pytest.mark.usefixtures("tiny_batches")
def test_detected_passages_are_within_brute_force_bounds(spark):
    rng = random.Random(8)
    sources = [random_words(150, seed) for seed in range(3)]

    def make_segment(seed: int) -> list[str]:
        start = rng.randrange(100)
        excerpt = rng.choice(sources)[start : start + rng.randint(20, 90)]
        return [*random_words(rng.randrange(30), seed), *excerpt]

    word_lists = (
        [*make_segment(2 * i + 10), *make_segment(2 * i + 11)] for i in range(40)
    )
    texts = [
        "".join(w + rng.choice([" ", " ", " \t ", "\n"]) for w in ws)
        for ws in word_lists
    ]
    detected = [set() for _ in texts]
    repeats_df = find_repeats(table(spark, enumerate(texts)))
    for row in repeats_df.filter("kind = 'passage' AND NOT is_first").collect():
        detected[row.doc_id] |= set(range(row.start, row.end))
    bounds = list(
        zip(
            find_duplicate_passages(texts, 50),
            detected,
            find_duplicate_passages(texts, 26),
        )
    )
    assert all(lower <= actual <= upper for lower, actual, upper in bounds)
    assert sum(bool(lower) for lower, _, _ in bounds) > 10
