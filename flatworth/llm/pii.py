"""PII detection and redaction for regex-matched identifiers and the terms that reveal them. No Python runs on executors.

Each identifier is a protected entity c. With p as the relative document frequency, its information content is
IC(c) = -log p(c), of which a term t reveals PMI(c, t) = log(p(c, t) / (p(c) p(t))). The term's disclosure score is
PMI / IC: 1 if it only occurs with the entity, 0 if the two are independent. A term at or above the threshold is
generalised to a prefix if that prefix is common enough to stay below the threshold, and removed otherwise.
See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.missing import quoted
from flatworth.llm.scratch import materialize, materialize_for_join
from flatworth.llm.spans import let, matches, replace_spans
from flatworth.llm.tasks import text_or_empty
from flatworth.operators.lookup import build_lookup_table

TERM_CHARACTER = r"[\p{L}\p{N}]"
# Contribution of each doubled digit to the Luhn checksum.
LUHN_DOUBLES = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for deciding whether a term reveals an entity.

    The term's disclosure score must reach `threshold`. Any rare word in a single text would pass that test, so the
    term must also co-occur with the entity in `min_texts` distinct texts at any distance, or appear at least once
    within `close_reach` characters of it, such as a surname next to an address. Generalised terms keep their first
    `stem_length` characters.
    """

    threshold: float = 0.9
    min_texts: int = 2
    close_reach: int = 24
    stem_length: int = 2


class IdentifierType(NamedTuple):
    """Detection rule: matches of `pattern` that pass `is_valid`. Texts without the substring `sign` are skipped."""

    name: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, F.lit(LUHN_DOUBLES)[digit.cast("int")]).otherwise(
            digit.cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# Possessive quantifiers and lookbehinds prevent quadratic time and stack overflows on long runs without changing matches.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    IdentifierType(
        "ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    IdentifierType("card", "", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    IdentifierType(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)


def find_identifiers(text: Column, context_chars: int = 0) -> Column:
    """Return the `matches` for emails, IP addresses, card and phone numbers, ordered by their `kind` and then start."""

    def find_by_kind(kind: IdentifierType) -> Column:
        valid = F.filter(
            matches(text, F.lit(kind.pattern), context_chars),
            lambda match: kind.is_valid(match["value"]),
        )
        tagged = F.transform(
            valid, lambda match: match.withField("kind", F.lit(kind.name))
        )
        return F.when(text.contains(kind.sign), tagged).otherwise(F.array())

    return F.when(
        text.rlike("[0-9@]"), F.concat(*map(find_by_kind, IDENTIFIER_TYPES))
    ).otherwise(F.array())


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each `term` that reveals an identifier in its text, with `disclosure` and `replacement`, per `text_hash`.

    Counts are document frequencies over all of `docs` and are partially aggregated before the shuffle.
    Terms that occur only inside a text's identifiers are omitted for that text, as they are redacted with them.
    """
    texts = docs.select(text_or_empty().alias("text"))
    n_docs = docs.count()
    pii_texts = materialize(_find_texts_with_identifiers(texts, policy.close_reach))
    mentions = pii_texts.select("text_hash", "copies", F.inline("mentions"))
    entities = mentions.drop("close").distinct()
    entity_aggs = F.sum("copies").alias("n_entity"), F.count("*").alias(
        "n_entity_texts"
    )
    entity_counts = materialize_for_join(entities.groupBy("entity").agg(*entity_aggs))

    stem = F.left(F.col("term"), F.lit(policy.stem_length))
    terms = texts.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    term_counts = materialize(terms.groupBy("term").agg(F.count("*").alias("n_term")))
    # A stem's document frequency is at least that of its most frequent term, giving an upper bound on its disclosure.
    stem_counts = term_counts.groupBy(stem.alias("stem")).agg(
        F.max("n_term").alias("n_stem")
    )

    def information_content(count_col: str) -> Column:
        return F.log(F.lit(n_docs) / F.col(count_col))

    def disclosure_score(joint_count_col: str) -> Column:
        pmi = (
            information_content("n_entity")
            + information_content("n_term")
            - information_content(joint_count_col)
        )
        return F.try_divide(pmi, information_content("n_entity"))

    text_terms = pii_texts.select("text_hash", F.inline("terms")).join(
        term_counts, "term"
    )
    context_terms = (
        mentions.withColumn("term", F.explode("close"))
        .drop("close")
        .join(entity_counts, "entity")
    )
    recurring_entities = entities.join(entity_counts, "entity").filter(
        F.col("n_entity_texts") >= min(policy.min_texts, 2)
    )
    cooccurrences = materialize(
        context_terms.join(text_terms, ["text_hash", "term"])
        .withColumn("is_close", F.lit(True))
        .unionByName(
            recurring_entities.join(text_terms, "text_hash").withColumn(
                "is_close", F.lit(False)
            )
        )
        # Prune terms too frequent to reach the threshold even if they occurred in every document with the entity.
        .filter(disclosure_score("n_entity") >= policy.threshold)
        .groupBy(
            "text_hash", "copies", "entity", "n_entity", "term", "n_term", "is_outside"
        )
        .agg(F.bool_or("is_close").alias("is_close"))
    )
    is_stem_safe = information_content(
        "n_stem"
    ) < policy.threshold * information_content("n_entity")
    revealing_terms = (
        cooccurrences.groupBy("entity", "n_entity", "term", "n_term")
        .agg(
            F.sum("copies").alias("n_both"),
            F.count("*").alias("n_texts"),
            F.bool_or("is_close").alias("was_close"),
        )
        .filter((F.col("n_texts") >= policy.min_texts) | F.col("was_close"))
        .withColumns({"disclosure": disclosure_score("n_both"), "stem": stem})
        .filter(F.col("disclosure") >= policy.threshold)
        .join(materialize(stem_counts), "stem")
        .withColumn(
            "replacement",
            F.when(is_stem_safe, F.concat("stem", F.lit("*"))).otherwise(""),
        )
    )
    return (
        cooccurrences.filter("is_outside")
        .join(revealing_terms, ["entity", "term"])
        .groupBy("text_hash", "term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.min("replacement").alias("replacement"),
        )
    )


def with_pii_spans(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add a `spans` array of (`kind`, `start`, `end`, `replacement`): identifiers first, then terms ordered by start.

    Every occurrence of a revealing term in a text containing its entity gets a span of kind "term". Texts without
    identifiers, including null and empty texts, have no spans. Identical texts get the same spans regardless of `doc_id`.
    """
    return _with_pii_result(docs, policy, "spans", lambda text, spans: spans)


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact PII spans in `text`, preserving all rows and columns. Null texts stay null."""
    return _with_pii_result(
        docs,
        policy,
        "text",
        lambda text, spans: let(
            spans, lambda pii_spans: replace_spans(text, pii_spans)
        ),
    )


def _with_pii_result(
    docs: DataFrame,
    policy: DisclosurePolicy,
    output_col: str,
    build_result: Callable[[Column, Column], Column],
) -> DataFrame:
    term_map = F.map_from_entries(F.collect_list(F.struct("term", "replacement")))
    term_lookup = build_lookup_table(
        materialize(
            find_revealing_terms(docs, policy)
            .groupBy("text_hash")
            .agg(term_map.alias("terms"))
        )
    )
    text = F.col("doc.text")
    terms = F.col("found.terms")
    joined = docs.alias("doc").join(
        term_lookup.alias("found"), F.xxhash64(text) == F.col("found.text_hash"), "left"
    )

    def build_span(match: Column, kind: Column, replacement: Column) -> Column:
        offsets = (match[field].alias(field) for field in ("start", "end"))
        return F.struct(kind.alias("kind"), *offsets, replacement.alias("replacement"))

    def build_identifier_span(match: Column) -> Column:
        return build_span(
            match, match["kind"], F.format_string("<%s>", F.upper(match["kind"]))
        )

    def build_term_span(match: Column) -> Column:
        return build_span(
            match,
            F.lit("term"),
            F.coalesce(F.try_element_at(terms, F.lower(match["value"])), F.lit("")),
        )

    whole_term_template = f"(?iu)(?<!{TERM_CHARACTER})(?:%s)(?!{TERM_CHARACTER})"
    term_pattern = F.format_string(
        whole_term_template, F.array_join(F.map_keys(terms), "|")
    )
    term_spans = F.transform(matches(text, term_pattern), build_term_span)
    spans = F.concat(
        F.transform(find_identifiers(text), build_identifier_span),
        F.when(terms.isNotNull(), term_spans).otherwise(F.array()),
    )
    columns = {column: F.col(f"doc.{quoted(column)}") for column in docs.columns} | {
        output_col: build_result(text, spans)
    }
    return joined.select(*(value.alias(column) for column, value in columns.items()))


def _find_texts_with_identifiers(texts: DataFrame, context_chars: int) -> DataFrame:
    """Return `text_hash`, `copies` (row count), `mentions` and `terms` for each distinct text with an identifier.

    Each mention holds an `entity` and, in `close`, the terms in its context window. A `term` is flagged `is_outside`
    if it occurs anywhere outside the identifiers.
    """

    def trim_context(context: Column, edge_pattern: str) -> Column:
        return F.when(
            F.length(context) > context_chars,
            F.regexp_replace(context, edge_pattern, ""),
        ).otherwise(context)

    def build_mention(match: Column) -> Column:
        kind, value = match["kind"], match["value"]
        entity = F.xxhash64(
            kind,
            F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
                F.lower(value)
            ),
        )
        contexts = trim_context(match["before"], rf"\A{TERM_CHARACTER}+"), trim_context(
            match["after"], rf"{TERM_CHARACTER}+\z"
        )
        context_terms = _extract_terms(F.concat_ws(" ", *contexts))
        return F.struct(entity.alias("entity"), context_terms.alias("close"))

    def tag_terms(terms: Column, is_outside: bool) -> Column:
        return F.transform(
            terms,
            lambda term: F.struct(
                term.alias("term"), F.lit(is_outside).alias("is_outside")
            ),
        )

    text = F.col("text")
    nonempty_matches = F.filter(
        F.array(find_identifiers(text, context_chars + 1)),
        lambda found: F.size(found) > 0,
    )
    masked_text = replace_spans(
        text,
        F.transform("found", lambda match: match.withField("replacement", F.lit(" "))),
    )
    pii_texts = texts.select("text", F.explode(nonempty_matches).alias("found")).select(
        F.xxhash64(text).alias("text_hash"),
        F.transform("found", build_mention).alias("mentions"),
        _extract_terms(text).alias("whole"),
        _extract_terms(masked_text).alias("rest"),
    )
    terms = F.concat(
        tag_terms(F.array_intersect("whole", "rest"), True),
        tag_terms(F.array_except("whole", "rest"), False),
    )
    return (
        pii_texts.select("text_hash", "mentions", terms.alias("terms"))
        .groupBy("text_hash")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("mentions", "terms")),
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"{TERM_CHARACTER}+"), 0)
    )
