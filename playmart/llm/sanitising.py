"""Redact personal data, and terms that could disclose it, using only DataFrame operations.

The protected entities are identifiers matched by patterns or lists. An entity ``c`` has information
content ``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c; t) = log(p(c, t) / (p(c)
p(t)))``, where probabilities are fractions of all documents (Sánchez and Batet, 2016). In documents
that contain an entity, a term that exceeds the disclosure limit is generalised to its initial, or
removed if the initial also exceeds the limit. Documents without identifiers are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    size,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from playmart.llm.identifiers import (
    IDENTIFIER_TYPES,
    WORD_CHARACTER,
    IdentifierType,
    find_identifiers,
)
from playmart.llm.spans import let, find_match_spans, replace_spans
from playmart.llm.tables import read_documents
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"

_WORD_PATTERN = f"{WORD_CHARACTER}+"
# Columns describing an entity and a term that co-occur in a text.
_ENTITY_TERM_COLUMNS = ["text_key", "copies", "entity", "entity_count", "term"]


def _mask_identifiers(text: Column, spans: Column) -> Column:
    """Replace identifiers with spaces so that no part of them is extracted as a term."""
    return replace_spans(
        text, spans, lambda span: repeat(lit(" "), span["end"] - span["start"])
    )


def _generalise_word(word: Column) -> Column:
    return concat(substring(word, 1, 1), lit("*"))


def _extract_terms(text: Column) -> Column:
    """Return a text's distinct lower-cased words and their generalised forms."""
    words = array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    return let(
        transform(words, lambda word: lower(word)),
        lambda terms: array_union(terms, transform(terms, _generalise_word)),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per ``text_key`` and ``entity``, with the entity's normalised ``value``."""

    def normalise_value(span: Column) -> Column:
        return regexp_replace(lower(span["value"]), r"(?U)\s+", " ")

    values = array_distinct(transform("spans", normalise_value))
    mentions = texts.select("text_key", "copies", explode(values).alias("value"))
    return mentions.withColumn("entity", xxhash64("value"))


def _find_recurring_mentions(
    texts: DataFrame, recurring_entities: DataFrame
) -> DataFrame:
    """Return the mentions of ``recurring_entities``, with their ``entity_count``.

    Entities that occur in exactly the same texts have identical statistics, so only one is kept.
    This avoids a cross product of entities and words for texts such as address directories.
    """
    entity_groups = recurring_entities.groupBy("whereabouts", "entity_count")
    representatives = materialize(
        entity_groups.agg(F.min("entity").alias("entity")).drop("whereabouts"), "chosen"
    )
    return materialize(
        lookup_join(
            _extract_mentions(texts).drop("value"), representatives, ["entity"]
        ),
        "mentions",
    )


def _find_cooccurring_terms(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each ``term`` of texts with mentions, with the text's min and max ``entity_count``."""
    counts = mentions.groupBy("text_key").agg(
        F.min("entity_count").alias("rarest"), F.max("entity_count").alias("commonest")
    )
    term = explode(_extract_terms(col("blanked"))).alias("term")
    return texts.join(counts, "text_key").select(*counts.columns, "copies", term)


def _compute_worst_case_counts(context_terms: DataFrame, min_support: int) -> DataFrame:
    """Return the worst-case ``joint_count`` and ``entity_count`` per term meeting ``min_support``.

    Disclosure is highest when an entity occurs in exactly the same documents as the term, or as
    close to that as the counts of the co-occurring entities allow.
    """
    term_stats = context_terms.groupBy("term").agg(
        count("*").alias("support"),
        F.sum("copies").alias("held"),
        F.min("rarest").alias("rarest"),
        F.max("commonest").alias("commonest"),
    )
    joint_count = least("held", "commonest")
    return term_stats.filter(col("support") >= min_support).select(
        "term",
        joint_count.alias("joint_count"),
        greatest(joint_count, "rarest").alias("entity_count"),
    )


def _find_entity_value_terms(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Pair each entity with terms from its value that also occur outside the text's identifiers."""
    value_terms = _extract_mentions(texts).withColumn(
        "term", explode(_extract_terms(col("value")))
    )
    overlap = array_intersect(
        _extract_terms(col("blanked")), _extract_terms(array_join("spans.value", " "))
    )
    shared_terms = texts.select("text_key", explode(overlap).alias("term"))
    pairs = materialize(
        value_terms.drop("value").join(shared_terms, ["text_key", "term"]), "echoes"
    )
    return lookup_join(
        pairs, entities.select("entity", "entity_count"), ["entity"]
    ).select(_ENTITY_TERM_COLUMNS)


def _compute_document_frequencies(
    documents: DataFrame, kinds: Sequence[IdentifierType]
) -> DataFrame:
    """Return each ``term`` in the corpus with its document frequency as ``term_count``."""
    masked_text = _mask_identifiers(col("text"), find_identifiers(col("text"), kinds))
    corpus_terms = documents.select(explode(_extract_terms(masked_text)).alias("term"))
    return corpus_terms.groupBy("term").agg(count("*").alias("term_count"))


def _exceeds_disclosure_limit(max_disclosure: float, corpus_size: int) -> Column:
    """Check whether a pair's PMI exceeds ``max_disclosure`` of the entity's information content."""
    entity_ic = log(corpus_size / col("entity_count"))
    return (
        entity_ic + log(col("joint_count") / col("term_count"))
        > max_disclosure * entity_ic
    )


def _find_disclosing_terms(
    texts: DataFrame, term_counts: DataFrame, exceeds_limit: Column, min_support: int
) -> DataFrame:
    """Return each ``text_key`` and ``term`` where ``exceeds_limit`` holds for an entity in the text.

    Only terms that exceed the limit in the worst case are joined to a text's recurring entities.
    """
    entities = (
        _extract_mentions(texts)
        .groupBy("entity")
        .agg(
            count("*").alias("support"),
            F.sum("copies").alias("entity_count"),
            bit_xor(xxhash64("text_key")).alias("whereabouts"),
        )
    )
    entities = materialize(entities, "entities")
    mentions = _find_recurring_mentions(
        texts, entities.filter(col("support") >= min_support)
    )
    context_terms = _find_cooccurring_terms(texts, mentions)
    value_terms = _find_entity_value_terms(texts, entities)
    bounds = _compute_worst_case_counts(context_terms, min_support).join(
        value_terms.select("term").distinct(), "term", "full"
    )
    term_stats = materialize(bounds.join(term_counts, "term"), "term-counts")
    candidate_terms = materialize(
        term_stats.filter(exceeds_limit).select("term"), "suspect-terms"
    )

    occurrences = lookup_join(
        context_terms.select("text_key", "term"), candidate_terms, ["term"], "left_semi"
    )
    pairs = occurrences.join(mentions, "text_key").select(
        *_ENTITY_TERM_COLUMNS, lit(min_support).alias("needed")
    )
    pairs = materialize(pairs.union(value_terms.withColumn("needed", lit(1))), "pairs")
    pair_counts = pairs.groupBy("entity", "entity_count", "term", "needed").agg(
        count("*").alias("support"), F.sum("copies").alias("joint_count")
    )
    pair_counts = materialize(
        pair_counts.filter(col("support") >= col("needed")), "co-occurrences"
    )
    pair_stats = lookup_join(
        pair_counts, term_stats.select("term", "term_count"), ["term"]
    )
    disclosing_pairs = materialize(
        pair_stats.filter(exceeds_limit).select("entity", "term"), "risks"
    )
    disclosing_terms = lookup_join(
        pairs, disclosing_pairs, ["entity", "term"], "left_semi"
    )
    return materialize(
        disclosing_terms.select("text_key", "term").distinct(), "revealing"
    )


def _find_term_spans(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Collect the spans of disclosing terms into a ``more`` column per affected ``text_key``."""
    affected_texts = texts.join(
        disclosing_terms.select("text_key").distinct(), "text_key"
    )
    words = affected_texts.select(
        "text_key", inline(find_match_spans(col("blanked"), _WORD_PATTERN))
    )
    matches = words.withColumn("term", lower("value")).join(
        disclosing_terms, ["text_key", "term"]
    )
    disclosure_flags = disclosing_terms.toDF("text_key", "general").withColumn(
        "still_reveals", lit(True)
    )
    generalised = matches.withColumn("general", _generalise_word(col("term")))
    flagged_matches = generalised.join(
        disclosure_flags, ["text_key", "general"], "left"
    )
    replacement = when(col("still_reveals") | (length("value") == 1), REDACTION_MARKER)
    span = struct(
        "start",
        "end",
        lit(TERM_KIND).alias("kind"),
        replacement.otherwise(_generalise_word(col("value"))).alias("replacement"),
    )
    return materialize(
        flagged_matches.groupBy("text_key").agg(collect_list(span).alias("more")),
        "spans",
    )


def _with_replacement_tag(span: Column) -> Column:
    tag = concat(lit("["), upper(span["kind"]), lit("]"))
    return span.dropFields("value").withField("replacement", tag)


def sanitise(
    documents: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 3,
    kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES,
) -> DataFrame:
    """Add the ``spans`` of personal data and the ``sanitised`` text to each document.

    A span has ``start``, ``end``, ``kind`` and ``replacement`` fields. Identifiers are replaced with
    a tag for their type. A term is redacted if it discloses more than the fraction
    ``max_disclosure`` of an entity's information content and co-occurs with it in at least
    ``min_support`` distinct texts; duplicates of a text add no evidence. For a word that is part of
    the identifier, such as the surname in an email address, the association is not coincidental, so
    one text is enough. Counts cover all documents, but only those with identifiers are shuffled. To
    protect more than the standard identifiers, add a custom ``IdentifierType`` or the result of
    ``identifiers.build_named_entity_type`` to ``kinds``.

    Texts are never truncated. Null and empty texts have no spans and are returned unchanged. Spans
    with the same start follow the order of ``kinds``. Duplicate rows each count as a document and
    get the same result. Other columns are passed through, and existing ``spans`` and ``sanitised``
    columns are replaced. Empty input returns no rows.
    """
    if not 0 < max_disclosure <= 1 or min_support < 1:
        raise ValueError(
            "max_disclosure must be above 0 and at most 1, and min_support positive."
        )
    annotated_docs = documents.select(
        struct("*").alias("row"), find_identifiers(col("text"), kinds).alias("spans")
    )
    has_spans = size("spans") > 0
    text = col("row.text")
    pii_docs = materialize(
        annotated_docs.filter(has_spans).withColumn("text_key", md5(text)), "exposed"
    )
    texts = pii_docs.groupBy("text_key").agg(
        count("*").alias("copies"),
        first(text).alias("text"),
        first("spans").alias("spans"),
    )
    texts = texts.withColumn(
        "blanked", _mask_identifiers(col("text"), col("spans"))
    ).drop("text")
    texts = materialize(texts, "exposed-texts")
    exceeds_limit = _exceeds_disclosure_limit(max_disclosure, documents.count())
    disclosing_terms = _find_disclosing_terms(
        texts,
        _compute_document_frequencies(documents, kinds),
        exceeds_limit,
        min_support,
    )
    term_spans = _find_term_spans(texts, disclosing_terms)

    tagged_spans = transform("spans", _with_replacement_tag)
    merged_spans = array_sort(
        concat(tagged_spans, "more"), lambda a, b: a["start"] - b["start"]
    )
    redacted_docs = lookup_join(pii_docs, term_spans, ["text_key"], "left").select(
        "row", coalesce(merged_spans, tagged_spans).alias("spans")
    )
    redacted_docs = redacted_docs.withColumn(
        "sanitised", replace_spans(text, col("spans"), lambda s: s["replacement"])
    )
    clean_docs = annotated_docs.filter(~has_spans).select(
        "row", array().alias("spans"), text.alias("sanitised")
    )
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in ("spans", "sanitised")
    ]
    all_docs = redacted_docs.unionByName(clean_docs)
    return all_docs.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "spans",
        "sanitised",
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _count_spans_of_kind(kind: str) -> Column:
    matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
    return size(matching_spans).cast("long").alias(f"n_{kind}")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report identifier counts by type, a hash of their spans, and all redactions per document."""
    identifiers = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(_count_spans_of_kind(kind.name) for kind in IDENTIFIER_TYPES),
        sha2(_format_spans(identifiers), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
