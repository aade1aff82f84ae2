"""Information-theoretic PII sanitisation (based on Sánchez and Batet, 2016), using only SQL functions.

The protected entities are the identifiers in the corpus and any names supplied by the caller. Redacting an entity
is not enough if a co-occurring term reveals it. An entity c has information content ``-log P(c)``, of which a term
t discloses ``PMI(c; t) = log(P(c | t) / P(c))``. The disclosed fraction, the *disclosure*, is 1 if the term never
occurs without the entity. Probabilities are relative document frequencies over the whole corpus.

A term above the threshold is generalised to its prefix if that discloses less, and removed otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    lit,
    log,
    lower,
    make_valid_utf8,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from matchrank.llm.documents import (
    ROW_KEY,
    join_results,
    select_id_and_text,
    restore_columns,
    join_sparse_results,
    with_text_hash,
)
from matchrank.llm.pii_patterns import (
    IDENTIFIERS,
    Identifier,
    bind,
    find_matches,
    prefix_scan,
)
from matchrank.llm.staging import discard, stage
from matchrank.scaling.joins import lookup

# A term is a maximal sequence of letters and combining marks, in any script.
_LETTER = r"[\p{L}\p{M}]"
_TERM = f"{_LETTER}++"

REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configures which entities are protected and when a term counts as revealing.

    A term must reach ``threshold`` for some entity and co-occur with it, at any distance, in ``min_contexts``
    distinct texts, since duplicates of one text add no evidence. A word that is part of the entity itself counts
    only where it occurs outside identifiers. ``names`` are matched case-insensitively as whole words. A term is
    generalised to a prefix of length ``stem_letters``.
    """

    threshold: float = 0.9
    min_contexts: int = 3
    stem_letters: int = 3
    names: tuple[str, ...] = ()

    @property
    def identifiers(self) -> tuple[Identifier, ...]:
        """The identifier types protected by this policy."""
        names = sorted(filter(None, self.names), key=len, reverse=True)
        alternation = "|".join(
            "".join(f"\\x{{{ord(char):x}}}" for char in name) for name in names
        )
        pattern = f"(?iu)(?<!{_LETTER})(?:{alternation})(?!{_LETTER})"
        return (
            (*IDENTIFIERS, Identifier("name", pattern, pattern))
            if names
            else IDENTIFIERS
        )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each revealing ``term``, lowercased, with its maximum ``disclosure`` and its ``replacement``."""
    texts = _select_utf8_texts(docs)
    entity_values = array_distinct(
        transform(
            _find_identifiers(col("text"), policy), lambda match: lower(match["value"])
        )
    )
    doc_entities = stage(
        with_text_hash(texts).select(*ROW_KEY, entity_values.alias("entities")),
        documents="count(*)",
    )

    def compute_disclosure(joint_count_col: str, term_count_col: str) -> Column:
        information_content = log(
            (doc_entities.totals["documents"] + 1) / col("of_entity")
        )
        return 1 + log(col(joint_count_col) / col(term_count_col)) / information_content

    doc_terms = texts.select(explode(_extract_terms("text")).alias("term"))
    term_counts = stage(doc_terms.groupBy("term").agg(count("*").alias("of_term")))
    mentions = doc_entities.rows.select(*ROW_KEY, explode("entities").alias("entity"))
    entity_counts = stage(
        mentions.groupBy("entity")
        .agg(
            count("*").alias("of_entity"), count_distinct("text_hash").alias("contexts")
        )
        .filter(col("contexts") >= policy.min_contexts)
    )
    matched_docs = stage(
        lookup(mentions, entity_counts.rows, ["entity"], how="inner")
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("entity", "of_entity")).alias("entities"))
    )
    max_entity_counts = matched_docs.rows.select(
        *ROW_KEY, array_max("entities.of_entity").alias("of_entity")
    )
    context_terms = stage(
        _explode_terms(join_sparse_results(texts, max_entity_counts), policy).select(
            *ROW_KEY, "of_entity", "term", "is_outside"
        )
    )
    # A pair's document frequency is at most its entity's, which gives an upper bound on disclosure. A document's
    # most frequent entity has the highest bound, so most terms are pruned before any entity-term pairs are generated.
    can_reveal = (compute_disclosure("of_entity", "of_term") >= policy.threshold) & (
        col("of_term") >= policy.min_contexts
    )
    candidates = stage(
        lookup(context_terms.rows, term_counts.rows, ["term"], how="inner")
        .filter(can_reveal)
        .drop("of_entity")
    )
    is_cooccurrence = col("is_outside") | ~array_contains(
        _extract_terms("entity"), col("term")
    )
    pair_counts = stage(
        lookup(candidates.rows, matched_docs.rows, ROW_KEY, how="inner")
        .select("text_hash", "term", "of_term", "is_outside", inline("entities"))
        .filter(can_reveal)
        .groupBy("entity", "of_entity", "term", "of_term")
        .agg(
            count("*").alias("of_both"),
            count_distinct(when(is_cooccurrence, col("text_hash"))).alias("contexts"),
        )
        .filter(col("contexts") >= policy.min_contexts)
    )
    stem = left("term", lit(policy.stem_letters)).alias("stem")
    # A stem occurs in at least as many documents as its most frequent term, which bounds its disclosure.
    stem_counts = stage(
        term_counts.rows.groupBy(stem).agg(F.max("of_term").alias("of_stem"))
    )
    pairs_with_stems = pair_counts.rows.select("*", stem).join(stem_counts.rows, "stem")
    is_stem_safe = F.max(compute_disclosure("of_entity", "of_stem")) < policy.threshold
    can_generalise = is_stem_safe & (col("stem") != col("term"))
    revealing_terms = stage(
        pairs_with_stems.withColumn(
            "disclosure", compute_disclosure("of_both", "of_term")
        )
        .filter(col("disclosure") >= policy.threshold)
        .groupBy("term", "stem")
        .agg(
            F.max("disclosure").alias("disclosure"),
            when(can_generalise, concat("stem", lit("…")))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("replacement"),
        )
        .drop("stem")
    )
    discard(
        doc_entities,
        term_counts,
        entity_counts,
        matched_docs,
        context_terms,
        candidates,
        pair_counts,
        stem_counts,
    )
    return revealing_terms.rows


def find_pii(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the ``spans`` to redact and the ``sanitised`` text for each row of ``docs``.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` and a ``replacement``. Spans
    are sorted by start, then by kind in this order: email, ip, card, phone, name, term. If spans of different
    identifiers overlap, the first span's replacement covers them all. Null or empty text has no spans and is
    returned unchanged.
    """
    annotated = _with_spans(
        _select_utf8_texts(docs), find_revealing_terms(docs, policy), policy
    )
    spans = transform(
        "spans", lambda span: span.dropFields("rank", "first_byte", "value")
    )
    return annotated.withColumn("sanitised", _redact_spans()).select(
        "doc_id", spans.alias("spans"), "sanitised"
    )


def sanitise_documents(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all rows and columns of ``docs``, with the text sanitised as in :func:`find_pii`."""
    annotated = _with_spans(
        _select_utf8_texts(docs, carry=True), find_revealing_terms(docs, policy), policy
    )
    return restore_columns(
        annotated.withColumn("sanitised", _redact_spans()), docs, col("sanitised")
    )


def _select_utf8_texts(docs: DataFrame, carry: bool = False) -> DataFrame:
    return select_id_and_text(docs, carry).withColumn("text", make_valid_utf8("text"))


def _extract_terms(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))


def _explode_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Explode each text to one row per distinct ``term``, with ``is_outside`` set if it occurs outside identifiers."""

    def to_blank_span(match: Column) -> Column:
        return struct(
            *[match[name].alias(name) for name in ("first_byte", "value")],
            lit(" ").alias("replacement"),
        )

    def flag_terms(terms: Column, is_outside: bool) -> Column:
        return transform(
            terms,
            lambda term: struct(
                term.alias("term"), lit(is_outside).alias("is_outside")
            ),
        )

    def classify_terms(terms: Column) -> Column:
        term_sets = terms["all"], terms["outside"]
        return concat(
            flag_terms(array_intersect(*term_sets), True),
            flag_terms(array_except(*term_sets), False),
        )

    annotated = texts.withColumn(
        "spans",
        sort_array(transform(_find_identifiers(col("text"), policy), to_blank_span)),
    )
    terms = struct(
        _extract_terms("text").alias("all"),
        _extract_terms(_redact_spans()).alias("outside"),
    )
    return annotated.select(*texts.columns, inline(bind(terms, classify_terms)))


def _find_identifiers(text: Column, policy: DisclosurePolicy) -> Column:
    """Return all identifier matches, each tagged with the ``rank`` of its identifier type."""
    ranked = [
        _tag_with_rank(identifier.find(text), rank)
        for rank, identifier in enumerate(policy.identifiers)
    ]
    return concat(*ranked)


def _tag_with_rank(matches: Column, rank: int) -> Column:
    return transform(matches, lambda match: match.withField("rank", lit(rank)))


def _with_spans(
    texts: DataFrame, revealing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    doc_terms = with_text_hash(texts).select(
        *ROW_KEY, explode(_extract_terms("text")).alias("term")
    )
    replacements = map_from_entries(collect_set(struct("term", "replacement"))).alias(
        "replacements"
    )
    doc_replacements = stage(
        lookup(doc_terms, revealing_terms, ["term"], how="inner")
        .groupBy(*ROW_KEY)
        .agg(replacements)
    )
    kinds = [identifier.kind for identifier in policy.identifiers]

    def build_span(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {
            "start": match["start"],
            "rank": rank,
            "end": match["end"],
            "kind": kind,
            "replacement": replacement,
        }
        fields |= {name: match[name] for name in ("first_byte", "value")}
        return struct(*[value.alias(name) for name, value in fields.items()])

    def to_identifier_span(match: Column) -> Column:
        kind = lit(kinds)[match["rank"]]
        return build_span(
            match, match["rank"], kind, format_string("[%s]", upper(kind))
        )

    def to_term_span(match: Column) -> Column:
        return build_span(
            match,
            lit(len(kinds)),
            lit("term"),
            try_element_at("replacements", lower(match["value"])),
        )

    word_spans = transform(find_matches(col("text"), lit(_TERM)), to_term_span)
    term_spans = when(
        isnotnull("replacements"),
        F.filter(word_spans, lambda span: span["replacement"].isNotNull()),
    )
    identifier_spans = transform(
        _find_identifiers(col("text"), policy), to_identifier_span
    )
    sorted_spans = sort_array(concat(identifier_spans, term_spans.otherwise(array())))
    return join_results(texts, doc_replacements.rows).withColumn(
        "spans", bind(sorted_spans, _without_covered_terms)
    )


def _without_covered_terms(spans: Column) -> Column:
    """Filter out term spans that are contained in an identifier span."""

    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (span["kind"] != "term") | (span["end"] > coalesce(prev_max_end, lit(0)))

    return bind(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: F.filter(
            spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
        ),
    )


def _redact_spans() -> Column:
    """Return ``text`` with its ``spans`` replaced. Slices by byte offset to avoid scanning for character positions."""

    def apply_replacements(inputs: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(inputs["reach"], i - 1), lit(0))
            gap = substring(
                inputs["bytes"], prev_end + 1, span["first_byte"] - prev_end
            ).cast("string")
            return when(
                span["first_byte"] >= prev_end, concat(gap, span["replacement"])
            )

        suffix = substr(inputs["bytes"], element_at(inputs["reach"], -1) + 1).cast(
            "string"
        )
        return concat(array_join(transform("spans", build_segment), ""), suffix)

    end_offsets = transform(
        "spans", lambda span: span["first_byte"] + octet_length(span["value"])
    )
    inputs = struct(
        col("text").cast("binary").alias("bytes"),
        prefix_scan(end_offsets, greatest).alias("reach"),
    )
    return when(size("spans") > 0, bind(inputs, apply_replacements)).otherwise(
        col("text")
    )
