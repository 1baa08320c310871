"""Redact personal data and the terms that could disclose it (based on Sánchez and Batet, 2016).

Redacting an address is not enough if the associated name remains. An entity c has information content
IC(c) = -log p(c), of which a term t reveals PMI(c; t) = log p(c | t) / p(c). The ratio PMI / IC is the term's
*disclosure*: 1 if the term only occurs with that entity, and about 0 if it is equally common elsewhere. Terms at or
above a threshold are generalized wherever they occur, or removed if their generalization also reaches it.

This module uses only built-in expressions, joins and aggregations; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expm1,
    expr,
    format_string,
    inline,
    isnotnull,
    length,
    lit,
    ln,
    lower,
    repeat,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from storymart.functions.sql import exprs
from storymart.llm.identifiers import DETECTORS, Detector, find_entity_spans
from storymart.llm.rows import MAX_LOOKUP_BYTES, ROW_KEY
from storymart.llm.spans import find_spans, let, replace_spans
from storymart.operators.joins import join_lookup, join_salted, prepare_lookup_table
from storymart.runtime import materialize

TERM = r"[\p{L}\p{M}\p{N}]+"
TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"

# Number of common, short, safe terms to filter out before the shuffle when the revealing terms cannot be broadcast.
N_COMMON_TERMS = 100_000


def first_letters(term: Column) -> Column:
    """Return the default generalization: the first three characters plus `*`, or null if the term has no more."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class Sanitizer:
    """Redacts the entities found by `detectors` and the terms that reveal them.

    Probabilities are fractions of all documents. A term co-occurs with an entity if both appear anywhere in the
    same document. A document's context is its ordered sequence of terms. Documents with the same context count
    once, so duplicates add no evidence, and flagging a term requires at least `min_contexts` distinct contexts.
    `generalize` maps a term to a broader one, or to null; its results must not themselves be valid terms.

    Null text is treated as empty. Duplicate rows get the same result, IDs may be null, and empty input returns no
    rows. Terms are compared in lower case, and `threshold` is inclusive.
    """

    detectors: Sequence[Detector] = DETECTORS
    threshold: float = 0.95
    min_contexts: int = 2
    generalize: Callable[[Column], Column] = first_letters

    def sanitize(
        self, docs: DataFrame, revealing_terms: DataFrame | None = None
    ) -> DataFrame:
        """Add or replace the `sanitized_text` and `spans` columns of `docs`, keeping all rows.

        Each span has `start`, `end`, `value`, `kind` and `replacement`. Entity spans come first, followed by spans
        of kind `term`. `revealing_terms` defaults to `self.revealing_terms(docs)`.
        """
        revealing_terms = (
            self.revealing_terms(docs) if revealing_terms is None else revealing_terms
        )
        rows = docs.select(*exprs(ROW_KEY), struct("*").alias("row"))
        replacements, _ = prepare_lookup_table(
            self._replacements(docs, revealing_terms), MAX_LOOKUP_BYTES
        )
        annotated = self._marked(
            rows.join(replacements, "row_key", "left").withColumn(
                "text", col("row.text")
            )
        )

        def lookup_term(term: Column) -> Column:
            return try_element_at("replacements", lower(term))

        entity_spans = transform(
            "entities",
            lambda span: span.withField(
                "replacement", format_string("[%S]", span["kind"])
            ),
        )
        term_spans = transform(
            find_spans(
                col("blanked"), TERM, lambda term: lookup_term(term).isNotNull()
            ),
            lambda span: span.withField("kind", lit(TERM_KIND)).withField(
                "replacement", lookup_term(span["value"])
            ),
        )
        spans = concat(
            entity_spans, when(isnotnull("replacements"), term_spans).otherwise(array())
        )
        sanitized = replace_spans(
            col("text"), col("spans"), lambda span, _: span["replacement"]
        )
        result = (
            col("row")
            .withField("spans", col("spans"))
            .withField("sanitized_text", sanitized)
        )
        return (
            annotated.withColumn("spans", spans)
            .select(result.alias("row"))
            .select("row.*")
        )

    def revealing_terms(self, docs: DataFrame) -> DataFrame:
        """Return each `term` reaching the threshold, its maximum `disclosure` and its possibly empty `replacement`."""
        risky_terms = materialize(self.disclosures(docs, at_least=self.threshold))
        terms = risky_terms.filter(col("term").rlike(f"^{TERM}$")).withColumn(
            "broader", self.generalize(col("term"))
        )
        risky_generalizations = risky_terms.selectExpr(
            "term AS broader", "true AS is_risky"
        )
        return join_salted(
            terms, risky_generalizations, ["broader"], "term", "left"
        ).selectExpr(
            "term", "disclosure", "if(is_risky, '', nvl(broader, '')) AS replacement"
        )

    def disclosures(self, docs: DataFrame, at_least: float = -math.inf) -> DataFrame:
        """Return the maximum `disclosure` of each `term` or generalization that co-occurs with an entity often enough.

        Only disclosures >= `at_least` are returned. Terms too frequent to reach that value are never paired.
        """
        annotated = self._marked(docs.select("text"))
        contexts = materialize(
            annotated.select(inline(_extract_entity_context())), as_table=True
        )
        mentions = self._mentions(contexts).withColumn(
            "information", ln(lit(docs.count() + 1) / col("n_entity"))
        )
        # Disclosure peaks when a term appears in all of the entity's documents, which bounds the number of other
        # documents that can contain it. Add 1 to allow for rounding error.
        max_other = col("n_entity") * expm1(col("information") * (1 - at_least))
        mentions = materialize(
            mentions.withColumn("too_frequent", col("n_documents") + max_other + 1),
            as_table=True,
        )

        candidates = (
            contexts.select("context", "terms")
            .dropDuplicates(["context"])
            .join(mentions, "context", "left_semi")
        )
        terms = materialize(candidates, as_table=True).select(
            "context", self._each_unit(col("terms"))
        )
        doc_frequencies = (
            annotated.select(self._each_unit(_split_terms("blanked")))
            .groupBy("term")
            .count()
        )
        max_frequency = mentions.agg(F.max("too_frequent")).first()[0] or 0
        rare_terms = doc_frequencies.filter(
            col("count").between(self.min_contexts, max_frequency)
        )
        pairs = (
            join_salted(terms, rare_terms, ["term"], "context")
            .join(mentions, "context")
            .filter("count < too_frequent")
            .groupBy("entity", "information", "term", "count")
            .agg(*exprs("sum(n_rows) AS n_together", "count(*) AS n_contexts"))
            .filter(col("n_contexts") >= self.min_contexts)
        )
        # Estimate p(c | t) from the shared contexts and the documents that contain the term but not the entity.
        disclosure = "max(1 - ln(1 + (count - n_together) / n_contexts) / information) AS disclosure"
        return (
            pairs.groupBy("term")
            .agg(expr(disclosure))
            .filter(col("disclosure") >= at_least)
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        """Add `entities`, the detected spans, and `blanked`, the text with those spans masked by spaces."""
        text = col("text")
        masked_text = replace_spans(
            text, col("entities"), lambda _, n_chars: repeat(lit(" "), n_chars)
        )
        df = df.withColumn("text", coalesce(text, lit("")))
        return df.withColumn(
            "entities", find_entity_spans(text, self.detectors)
        ).withColumn("blanked", masked_text)

    def _mentions(self, contexts: DataFrame) -> DataFrame:
        """Count `n_rows` per `entity` and `context`, plus each entity's `n_documents` and contexts (`n_entity`).

        Entities that appear in the same documents give every term the same disclosure, so only one representative
        is kept. A list of addresses therefore produces no more pairs than a single address.
        """
        mentions = contexts.select(
            "context", explode("entities").alias("entity")
        ).groupBy("context", "entity")
        mentions = mentions.agg(count("*").alias("n_rows"))
        totals = (
            "sum(n_rows) AS n_documents",
            "count(*) AS n_entity",
            "bit_xor(xxhash64(context, n_rows)) AS digest",
        )
        entities = (
            mentions.groupBy("entity")
            .agg(*exprs(*totals))
            .filter(col("n_entity") >= self.min_contexts)
        )
        entities = entities.groupBy("n_documents", "n_entity", "digest").agg(
            F.min("entity").alias("entity")
        )
        return join_lookup(mentions, entities.drop("digest"), ["entity"], "context")

    def _each_unit(self, terms: Column) -> Column:
        """Explode the distinct terms and their distinct generalizations into a `term` column."""

        def add_generalizations(distinct_terms: Column) -> Column:
            generalizations = array_distinct(
                transform(distinct_terms, lambda term: self.generalize(term))
            )
            return concat(distinct_terms, array_compact(generalizations))

        return explode(
            let(array_remove(array_distinct(terms), ""), add_generalizations)
        ).alias("term")

    def _replacements(self, docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
        """Build a `replacements` map for each `row_key` whose text contains revealing terms."""
        annotated = self._marked(docs.selectExpr(ROW_KEY, "text"))
        terms = annotated.select(
            "row_key", explode(array_distinct(_split_terms("blanked"))).alias("term")
        )
        revealing_terms, metrics = prepare_lookup_table(
            revealing_terms.select("term", "replacement"), MAX_LOOKUP_BYTES
        )
        if not metrics["is_broadcast"]:
            safe = (
                terms.filter("length(term) <= 32")
                .groupBy("term")
                .count()
                .join(revealing_terms, "term", "left_anti")
            )
            common_terms = (
                safe.orderBy(desc("count"), "term").limit(N_COMMON_TERMS).select("term")
            )
            terms = terms.join(
                broadcast(materialize(common_terms)), "term", "left_anti"
            )
        matches = terms.join(revealing_terms, "term").groupBy("row_key")
        return matches.agg(
            expr(
                "map_from_entries(collect_set(struct(term, replacement))) AS replacements"
            )
        )


def _extract_entity_context() -> Column:
    """Return one struct per annotated text with entities: its `context` hash and distinct `terms` and `entities`."""
    entities = array_distinct(
        transform("entities", lambda span: xxhash64(span["kind"], lower(span["value"])))
    )

    def build_context(terms: Column) -> Column:
        distinct_terms = array_distinct(terms)
        return struct(
            xxhash64(terms).alias("context"),
            distinct_terms.alias("terms"),
            entities.alias("entities"),
        )

    return when(
        size("entities") > 0,
        array(let(array_remove(_split_terms("blanked"), ""), build_context)),
    )


def _split_terms(text: Column | str) -> Column:
    """Split text into lowercase terms. A leading or trailing separator produces an empty first or last element."""
    return split(lower(text), TERM_SEPARATOR)
