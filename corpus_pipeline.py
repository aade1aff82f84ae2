"""Turn raw documents into packed training sequences: filter, deduplicate documents and substrings, redact PII, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input tables directory. All but the last return the
columns of ``docs``, with ``n_chars`` recomputed from the new text. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from matchrank.llm.jaccard_join import drop_near_duplicates
from matchrank.llm.packing import pack_documents
from matchrank.llm.pii import sanitise_documents
from matchrank.llm.quality_rules import filter_quality_documents
from matchrank.llm.queries import PACKING_TOKENIZER, read_documents, tokenizer_file
from matchrank.llm.staging import stage
from matchrank.llm.substring_dedup import strip_repeats


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, short, repetitive or lose too much text."""
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a smaller id. No rows are dropped."""
    return strip_repeats(docs)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them. No rows are dropped."""
    return sanitise_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", clean),
    ("ngram_jaccard_join", deduplicate),
    ("suffix_array_dedup", cut_repeats),
    ("pii_sanitisation", sanitise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, transform in STAGES:
        staged = stage(transform(spark, docs, sf_dir))
        if previous is not None:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs
