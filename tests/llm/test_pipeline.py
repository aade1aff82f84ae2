"""Test the pipeline end to end on crafted inputs, and each job's output schema. The email address is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from matchrank.llm import queries
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

SCORED_SCHEMA = "doc_id BIGINT, held_out BOOLEAN, score DOUBLE, predicted INT"
LEADING_COLUMNS = {
    queries.license_scan: "doc_id BIGINT, n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, "
    "base_labels STRING, labels STRING, score DOUBLE",
    queries.ngram_jaccard_join: "doc_id BIGINT, n_shingles BIGINT, component_id BIGINT",
    queries.sentencepiece_lattice: "doc_id BIGINT, n_tokens BIGINT, ids ARRAY<INT>, round_trip BOOLEAN",
    queries.quality_rules: "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN",
    queries.best_fit_packing: "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
    "sequence_id BIGINT, offset BIGINT",
    queries.toxicity: SCORED_SCHEMA,
    queries.quality_classifier: SCORED_SCHEMA,
    queries.suffix_array_dedup: "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING",
    queries.pii_sanitisation: "doc_id BIGINT, n_email BIGINT, n_ip BIGINT, n_card BIGINT, n_phone BIGINT, "
    "base_sha256 STRING, spans STRING",
}


def write_documents(spark, data_dir, rows):
    table(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = {
        "doc_id": [9004, 9004, None, -5, 9001],
        "quality": [1, 1, 0, None, 1],
        "toxic": [1, None, 1, 0, 1],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return write_documents(spark, data_dir, EDGE_CASE_ROWS[:-1])


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_and_all_edge_case_rows(spark, odd_tables, job):
    result_df = job(spark, odd_tables)
    expected_schema = StructType.fromDDL(LEADING_COLUMNS[job])
    assert result_df.dtypes[: len(expected_schema)] == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    doc_ids = [row["doc_id"] for row in collect_rows(result_df) if not row.get("piece")]
    assert sorted(doc_ids, key=repr) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS[:-1]), key=repr
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_text(60, 300)
    long_text = generate_text(61, 2500)
    passage = f"<{generate_text(62, 70)}>"
    rows = [
        (1, f"{clean_text}\n{passage}"),
        (2, f"Home | News | Sport\n{long_text}"),
        (3, f"{clean_text} And a little more.\n{passage}"),
        (4, f"{generate_text(63, 90)} {passage} {generate_text(64, 90)}"),
        (5, f"{generate_text(65, 60)} someone@example.org {generate_text(66, 60)}"),
        (6, generate_text(67, 200).upper()),
        (7, generate_text(68, 20)),
        *EDGE_CASE_ROWS[:-1],
    ]
    expected_docs = [
        rows[0],
        (2, long_text),
        (4, f"{generate_text(63, 90)}  {generate_text(64, 90)}"),
        (5, f"{generate_text(65, 60)} [EMAIL] {generate_text(66, 60)}"),
        *{row for row in EDGE_CASE_ROWS if row[0] in (None, 9004) and row[1]},
    ]
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in expected_docs:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        ]
    pieces = collect_rows(
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, rows))
    )
    actual = [
        (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()
