"""Test line- and document-level quality filtering against reference counts and handcrafted pages."""

import re
from collections import Counter

import pytest

from matchrank.llm.quality_rules import evaluate_quality, filter_quality_documents
from matchrank.llm.queries import read_documents, read_labels
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BODY = generate_text(20, 200)

# Synthetic web page boilerplate, mapped to the rule category that each line violates.
BOILERPLATE_LINES = {
    "Home | News | Sport | Contact.": "navigation",
    "Shop > Shoes > Red shoes.": "navigation",
    "Read more...": "navigation",
    "a heading without an end": "punctuation",
    "Buy!! now!! ### $$$.": "punctuation",
    "THIS LINE IS ALL SHOUTED.": "punctuation",
    "This site uses cookies.": "boilerplate",
    BODY.split("\n")[0]: "boilerplate",
}


def reference_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark, sample_rows):
    rows = [
        *sample_rows,
        (9100, "a a a a"),
        (9101, "a b"),
        (9102, "c a b c"),
        (9103, "x\n \nx\n \nx\r\nX"),
    ]
    quality_df = evaluate_quality(table(spark, rows))
    assert_rows(
        quality_df.select(*COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_each_rule_removes_matching_line(spark):
    results = collect_rows(
        evaluate_quality(
            table(spark, enumerate(f"{BODY}\n{line}" for line in BOILERPLATE_LINES))
        ).orderBy("doc_id")
    )
    for row, category in zip(results, BOILERPLATE_LINES.values(), strict=True):
        assert (row["kept"], row["clean_text"], row[f"n_{category}_lines"]) == (
            True,
            BODY,
            1,
        )


def test_drops_documents_with_too_much_text_removed(spark):
    menu = " | ".join(generate_text(21, 100).split())
    rows = [
        (1, f"{BODY}\n\n{generate_text(22, 20)}\n"),
        (2, f"Menu\n{BODY}"),
        (3, f"{BODY}\n{menu}"),
    ]
    docs_df = table(spark, rows + EDGE_CASE_ROWS[:3])
    filtered_df = filter_quality_documents(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    texts = {1: f"{BODY}\n\n{generate_text(22, 20)}\n", 2: BODY}
    expected = [(doc_id, text, len(text), "kept") for doc_id, text in texts.items()]
    assert_rows(filtered_df.select("doc_id", "text", "n_chars", "kept"), expected)


def test_filter_decisions_match_quality_labels(spark, test_data):
    docs_df = read_documents(spark, test_data / "sf0.01")
    labels_df = read_labels(spark, test_data / "sf0.01")
    results = collect_rows(
        evaluate_quality(docs_df)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
        .select("kept", "quality")
    )
    assert sum(row["kept"] == row["quality"] for row in results) >= 0.98 * len(results)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, rows):
    assert_rows(
        evaluate_quality(table(spark, rows)).select(*COUNT_COLUMNS),
        [reference_counts(*row) for row in rows],
    )
    assert filter_quality_documents(table(spark, rows)).isEmpty()
