"""Redaction of personal identifiers (PII) and of terms that reveal them through co-occurrence.

An entity that occurs in a fraction p of the texts has information content -log p. The amount a term
discloses is its pointwise mutual information (PMI) with the entity, so a term that only occurs with
the entity discloses all of it (Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization", 2016). Counts are smoothed to down-weight rare observations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm.columns import TERM_PATTERN, index_range, once, null_to_empty, terms
from cairnway.llm.findings import join_findings
from cairnway.llm.identifiers import IDENTIFIERS, Identifier, located, find_mentions
from cairnway.operators.joins import lookup_join
from cairnway.sources.scratch import ScratchTable, materialize, materialize_and_measure

REMOVED = "[REMOVED]"

Generalisation = Callable[[Column], Column]


def initials(term: Column) -> Column:
    """Mask a term as its first two characters plus an asterisk (the default generalisation)."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


def sanitise(
    docs: DataFrame,
    identifiers: tuple[Identifier, ...] = IDENTIFIERS,
    max_disclosure: float = 0.9,
    broader: Generalisation = initials,
) -> DataFrame:
    """Return ``docs`` with the redacted ``spans`` and the ``sanitised`` text.

    A span has a ``kind``, a ``start``, an exclusive ``end`` and a ``replacement``. Identifier spans
    come first, ordered by kind and start, and are replaced with a placeholder for their kind. Spans
    of kind ``term`` follow.

    A term co-occurs with an identifier if both appear anywhere in the same text. The term is
    sensitive if it discloses more than ``max_disclosure`` of the identifier's information content,
    however rare the identifier is. Sensitive terms are replaced in every document by their
    ``broader`` form, or by ``REMOVED`` if that form is null or also sensitive.

    Null text is treated as empty. Duplicate texts are counted once and get the same result; ids are
    ignored. Other columns pass through unless their name collides with an output column.
    """
    text = null_to_empty("text")
    digest = F.unhex(F.md5(text))
    texts = docs.select(digest.alias("digest"), text.alias("text"))
    contents = _extract_entities_and_terms(F.col("text"), identifiers, broader)
    with ScratchTable(texts.select("digest", contents.alias("contents"))) as extracted:
        co_occurrences = materialize(_count_co_occurrences(extracted))
        copy_counts = extracted.groupBy("digest").agg(F.count("*").alias("copies"))
        copy_counts, corpus_size = materialize_and_measure(copy_counts, F.count("*"))

    frequencies = _document_frequencies(
        texts, copy_counts, co_occurrences.select("term").distinct(), broader
    )
    sensitive_terms = materialize(
        lookup_join(co_occurrences, frequencies, ["term"])
        .where(_exceeds_max_disclosure(corpus_size or 1, max_disclosure))
        .select("term")
        .distinct()
    )
    distinct_terms = F.array_distinct(terms(F.col("text")))
    occurrences = texts.select("digest", F.explode(distinct_terms).alias("term"))
    findings = (
        lookup_join(
            occurrences, _build_replacements(sensitive_terms, broader), ["term"]
        )
        .groupBy("digest")
        .agg(F.collect_set(F.struct("term", "replacement")))
    )
    return join_findings(
        docs,
        digest,
        findings,
        lambda entries: _redaction_result(text, identifiers, entries),
    )


def _exceeds_max_disclosure(corpus_size: int, max_disclosure: float) -> Column:
    """Check whether a term discloses more than ``max_disclosure`` of an entity's information.

    To discount chance co-occurrences, each term is smoothed with one pseudo-document that contains
    the entity with its prior probability.
    """
    prior = F.col("with_entity") / corpus_size
    posterior = (F.col("together") + prior) / (F.col("with_term") + 1)
    return F.log(posterior / prior) > max_disclosure * -F.log(prior)


def _with_broader_terms(words: Column, broader: Generalisation) -> Column:
    """Return distinct terms and their generalisations, so both are scored for disclosure alike."""
    return once(
        F.array_distinct(words),
        lambda distinct: F.array_union(
            distinct, F.transform(distinct, lambda term: broader(term))
        ),
    )


def _extract_entities_and_terms(
    text: Column, identifiers: tuple[Identifier, ...], broader: Generalisation
) -> Column:
    """Return a text's distinct ``entities`` and ``terms``, or null if it has no entities."""

    def hash_entity(mention: Column) -> Column:
        # Normalise so that a number maps to the same entity regardless of digit grouping.
        return F.xxhash64(mention["kind"], F.concat_ws("", terms(mention["value"])))

    def build_contents(entities: Column) -> Column:
        all_terms = _with_broader_terms(terms(text), broader).alias("terms")
        return F.when(
            F.size(entities) > 0, F.struct(entities.alias("entities"), all_terms)
        )

    return once(
        F.array_distinct(F.transform(find_mentions(text, identifiers), hash_entity)),
        build_contents,
    )


def _count_co_occurrences(extracted: DataFrame) -> DataFrame:
    """Count distinct texts per entity-term pair (``together``) and per entity (``with_entity``).

    Entities that occur in exactly the same texts have identical counts, so only one representative
    is kept. This avoids an entity-by-term cross product for texts such as long address lists.
    """
    pii_texts = extracted.where(F.col("contents").isNotNull()).select(
        "digest", "contents.*"
    )
    mentions = pii_texts.select(
        "digest", F.explode("entities").alias("entity")
    ).distinct()
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.bit_xor(F.xxhash64("digest")).alias("texts"),
        )
        .groupBy("with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    distinct_texts = pii_texts.select("digest", "terms").dropDuplicates(["digest"])
    return (
        lookup_join(
            distinct_texts, lookup_join(mentions, entities, ["entity"]), ["digest"]
        )
        .select("entity", "with_entity", F.explode("terms").alias("term"))
        .groupBy("entity", "with_entity", "term")
        .agg(F.count("*").alias("together"))
    )


def _document_frequencies(
    texts: DataFrame,
    copy_counts: DataFrame,
    candidate_terms: DataFrame,
    broader: Generalisation,
) -> DataFrame:
    """Count the distinct texts that contain each candidate term.

    Each of a text's n copies is weighted 1/n, which allows partial aggregation before the shuffle.
    """
    weighted = lookup_join(
        texts, copy_counts.where("copies > 1"), ["digest"], "left"
    ).select(
        (1 / F.coalesce("copies", F.lit(1))).alias("weight"),
        F.explode(_with_broader_terms(terms(F.col("text")), broader)).alias("term"),
    )
    frequencies = weighted.groupBy("term").agg(
        F.rint(F.sum("weight")).alias("with_term")
    )
    # Candidates cover much of the vocabulary, so join after aggregating to one row per term.
    return frequencies.join(candidate_terms, "term", "left_semi")


def _build_replacements(
    sensitive_terms: DataFrame, broader: Generalisation
) -> DataFrame:
    unsafe = sensitive_terms.select(
        F.col("term").alias("general"), F.lit(REMOVED).alias("removed")
    )
    generalised = sensitive_terms.withColumn("general", broader(F.col("term")))
    return lookup_join(generalised, unsafe, ["general"], "left").select(
        "term", F.coalesce("removed", "general", F.lit(REMOVED)).alias("replacement")
    )


def _span(kind: Column, location: Column, replacement: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        location["start"].alias("start"),
        location["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _redaction_result(
    text: Column, identifiers: tuple[Identifier, ...], entries: Column
) -> Column:
    def mask_mention(mention: Column) -> Column:
        return _span(
            mention["kind"], mention, F.format_string("[%s]", F.upper(mention["kind"]))
        )

    def add_term_spans(pii_spans: Column) -> Column:
        def has_no_overlap(span: Column) -> Column:
            start, end = span["start"], span["end"]
            return ~F.exists(
                pii_spans, lambda pii: (pii["start"] < end) & (start < pii["end"])
            )

        def find_term_spans(replacements: Column) -> Column:
            spans = F.transform(
                located(text, TERM_PATTERN),
                lambda term: _span(
                    F.lit("term"), term, replacements[F.lower(term["value"])]
                ),
            )
            return F.filter(
                spans, lambda s: s["replacement"].isNotNull() & has_no_overlap(s)
            )

        term_spans = once(F.map_from_entries(entries), find_term_spans)
        return F.when(entries.isNull(), pii_spans).otherwise(
            F.concat(pii_spans, term_spans)
        )

    def build_result(spans: Column) -> Column:
        sanitised = F.when(F.size(spans) > 0, _replaced(text, spans)).otherwise(text)
        return F.struct(spans.alias("spans"), sanitised.alias("sanitised"))

    return once(
        once(
            F.transform(find_mentions(text, identifiers), mask_mention), add_term_spans
        ),
        build_result,
    )


def _replaced(text: Column, spans: Column) -> Column:
    """Apply each span's replacement to the text. Spans may overlap."""
    by_start = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"], s["replacement"]))
    )
    parts = F.struct(
        F.split(text, "").alias("characters"),
        by_start.cast("array<struct<start: int, replacement: string>>").alias("spans"),
        F.sort_array(F.concat(F.array(F.lit(0)), spans["end"])).alias("ends"),
    )

    def build_text(inputs: Column) -> Column:
        characters = inputs["characters"]

        # Unredacted text lies between the nth smallest end and the (n + 1)th smallest start.
        def build_segment(index: Column) -> Column:
            span = F.get(inputs["spans"], index)
            gap_start = inputs["ends"][index]
            gap_len = F.greatest(
                F.coalesce(span["start"], F.size(characters)) - gap_start, F.lit(0)
            )
            return F.concat_ws(
                "", F.slice(characters, gap_start + 1, gap_len), span["replacement"]
            )

        return F.concat_ws(
            "", F.transform(index_range(F.size(inputs["ends"])), build_segment)
        )

    return once(parts, build_text)
