"""Jobs that run each operator on a directory of Parquet tables with production settings.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from matchrank.filesystem import PathLike, join_path
from matchrank.llm.jaccard_join import SimilarityConfig, jaccard_components
from matchrank.llm.licenses import scan_licenses
from matchrank.llm.packing import pack_documents
from matchrank.llm.piece_lattice import encode_pieces
from matchrank.llm.piece_model import PieceModel
from matchrank.llm.pii import find_pii
from matchrank.llm.pii_patterns import IDENTIFIERS
from matchrank.llm.quality_classifier import classify_quality
from matchrank.llm.quality_rules import evaluate_quality
from matchrank.llm.substring_dedup import remove_repeats
from matchrank.llm.toxicity import score_toxicity, train_toxicity
from matchrank.llm.training_sample import get_consistent_labels, in_fold

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(join_path(tables_dir, "documents.parquet"))


def read_labels(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Read the labels table, which covers a subset of the documents."""
    return spark.read.parquet(join_path(tables_dir, "labels.parquet"))


def tokenizer_file(name: str, tokenizer_dir: PathLike | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Detect the licenses in each document."""
    return scan_licenses(read_documents(spark, tables_dir))


def ngram_jaccard_join(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Group near-duplicates into connected components at 90% Jaccard similarity over three-word shingles."""
    return jaccard_components(
        read_documents(spark, tables_dir), SimilarityConfig(shingle_words=3, percent=90)
    )


def sentencepiece_lattice(
    spark: SparkSession, tables_dir: PathLike, tokenizer_dir: PathLike | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(read_documents(spark, tables_dir), model, verify=True)
    return encoded_df.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def quality_rules(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Return each document's metrics, its removed line counts and whether it passes the quality rules."""
    return evaluate_quality(read_documents(spark, tables_dir)).drop("clean_text")


def best_fit_packing(
    spark: SparkSession, tables_dir: PathLike, tokenizer_dir: PathLike | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document chunk."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_documents(spark, tables_dir), tokenizer_path, keep_ids=False
    )


def toxicity(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Return each document's toxicity score and toxic sentences. A third of the labels is held out from training."""
    docs = read_documents(spark, tables_dir)
    held_out = in_fold(3, 1)
    model = train_toxicity(docs, read_labels(spark, tables_dir).filter(~held_out))
    return _with_prediction(score_toxicity(docs, model), held_out, 0.7)


def quality_classifier(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Score each document's quality, training on the positive labels. A fifth of the labels is held out."""
    held_out = in_fold(5, 0)
    trusted = get_consistent_labels(
        read_labels(spark, tables_dir).filter(~held_out), "quality"
    ).filter("label = 1")
    return _with_prediction(
        classify_quality(read_documents(spark, tables_dir), trusted), held_out, 0.3
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document; return removal counts and a digest of the rest."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pii_sanitisation(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all spans including sensitive terms."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [identifier.kind for identifier in IDENTIFIERS]
    return find_pii(read_documents(spark, tables_dir)).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _with_prediction(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scored_df.columns[2:]
    )
