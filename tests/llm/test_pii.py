"""Test PII detection and redaction. All addresses, numbers and names in this module are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from matchrank.llm.pii import (
    DisclosurePolicy,
    find_pii,
    find_revealing_terms,
    sanitise_documents,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = "a@b.c|_|@|.|.|-| |+|(|é😀|1|0|25|0255|256|1.2.3|4111 1111 1111 1111|+1 (202) 555-0100|x|\n".split(
    "|"
)


def reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def make_cooccurrence_corpus():
    """Build a corpus where two rare terms co-occur with an email address, and a third with an IP only in duplicates."""
    rows = [
        (
            n,
            f"{generate_text(n, 40)} Ask Quillfeather at the zoo: qf@example.org {generate_text(n + 500, 40)}",
        )
        for n in range(8)
    ]
    rows += [
        (n, f"{generate_text(n, 200)} It is quiet at the gate, so ask.")
        for n in range(100, 300)
    ]
    rows += [(n, "Marrowby wrote from 10.0.0.7 once.") for n in range(400, 410)]
    return [*rows, (500, "QUILLFEATHER was not there.")]


def test_pii_spans_match_reference_regexes(spark, sample_rows):
    rng = random.Random(0)
    rows = [
        *sample_rows,
        *[(10_000 + n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(600)],
    ]
    rows += [
        (20_000, "1 " * 50_000 + "a@" + "b." * 20_000),
        (20_001, "é 10.0.0.1, " * 20_000),
    ]
    actual = [
        (
            row["doc_id"],
            [
                (span["kind"], span["start"], span["end"])
                for span in row["spans"]
                if span["kind"] != "term"
            ],
        )
        for row in collect_rows(find_pii(table(spark, rows)))
    ]
    assert sorted(actual, key=repr) == sorted(
        [(doc_id, reference_spans(text)) for doc_id, text in rows], key=repr
    )


def test_disclosure_scores_match_cooccurrence_counts(spark):
    rows = make_cooccurrence_corpus()
    disclosure = 1 + math.log(8 / 9) / math.log((len(rows) + 1) / 8)
    expected = [("quillfeather", disclosure, "qui…"), ("zoo", 1.0, "[REMOVED]")]
    assert_rows(find_revealing_terms(table(spark, rows)), expected)


def test_cooccurrence_is_counted_at_document_level(spark):
    body = generate_text(0, 200)
    pii_rows = [
        (n, f"Quillfeather, letter {n}. {body} qf@example.org") for n in range(50)
    ]
    docs_df = table(
        spark, pii_rows + [(n, f"Quiet letter. {body}") for n in range(50, 200)]
    )
    assert_rows(find_revealing_terms(docs_df), [("quillfeather", 1.0, "qui…")])
    assert (
        sanitise_documents(docs_df).where("doc_id = 7").first()["text"]
        == f"qui…, letter 7. {body} [EMAIL]"
    )


def test_disclosure_scores_match_python_reference(spark, as_if_large):
    rows = [
        (n, f"Marrowby {generate_text(n, 90)} room 12, card 4111 1111 1111 1111")
        for n in range(6)
    ]
    rows += [
        (
            None,
            f"{'Thistle ' * (n < 13)}{generate_text(n, 90)} thistle@example.org 10.0.0.{n % 2}",
        )
        for n in range(10, 30)
    ]
    rows += rows[:8] + [(n, generate_text(n, 90)) for n in range(100, 130)]
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    contexts = defaultdict(set)
    for _, text in rows:
        entities = {text[start:end] for _, start, end in reference_spans(text)}
        redacted_text = re.sub("|".join(map(re.escape, entities)), " ", text)
        terms, non_pii_terms = (
            set(re.findall(r"[^\W\d]+", part.lower())) for part in (text, redacted_text)
        )
        term_counts.update(terms)
        entity_counts.update(entities)
        for entity, term in ((entity, term) for entity in entities for term in terms):
            pair_counts[entity, term] += 1
            if term in non_pii_terms or term not in entity:
                contexts[entity, term].add(text)
    expected = {}
    for (entity, term), texts in contexts.items():
        disclosure = 1 + math.log(
            pair_counts[entity, term] / term_counts[term]
        ) / math.log((len(rows) + 1) / entity_counts[entity])
        if len(texts) >= 3 and disclosure >= expected.get(term, 0.9):
            expected[term] = disclosure
    assert expected["marrowby"] == expected["thistle"] == 1
    assert_rows(
        find_revealing_terms(table(spark, rows)).drop("replacement"), expected.items()
    )


def test_redacts_revealing_terms_and_preserves_clean_text(spark, as_if_large):
    extra_rows = [
        (600, "é😀 +4111 1111 1111 11 or zoo@10.0.0.1, Ada Example's."),
        *EDGE_CASE_ROWS[:3],
    ]
    docs_df = table(spark, make_cooccurrence_corpus() + extra_rows)
    sanitised_df = sanitise_documents(docs_df, DisclosurePolicy(names=("ada example",)))
    assert sanitised_df.dtypes == docs_df.dtypes
    plan = sanitised_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InPandas|InArrow", plan)
    texts = dict(sanitised_df.select("doc_id", "text").collect())
    assert (
        texts[0]
        == f"{generate_text(0, 40)} Ask qui… at the [REMOVED]: [EMAIL] {generate_text(500, 40)}"
    )
    assert (texts[400], texts[500]) == (
        "Marrowby wrote from [IP] once.",
        "qui… was not there.",
    )
    assert texts[600] == "é😀 [PHONE] or [EMAIL], [NAME]'s."
    assert all(
        texts[doc_id] == text
        for doc_id, text in [*make_cooccurrence_corpus()[8:208], *EDGE_CASE_ROWS[:3]]
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_null_input(spark, rows):
    assert_rows(find_pii(table(spark, rows)), [(None, [], None)] * len(rows))
