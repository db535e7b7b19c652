"""License detection using sentence-matching rules (German et al., 2010) in pure Spark SQL.

Each text is split into sentences, which are normalized and mapped to the ids of known license sentences. Rules are then
matched in order against the id sequence. Matching ignores line wrapping, comment markers, case and punctuation.
Licenses that are only mentioned, or whose grant is negated, are not reported.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from segmentry.bounded import nested_literal
from segmentry.llm.license_catalogue import (
    ALTERNATIVE_PATTERN,
    CATEGORIES,
    CLAUSE_PATTERNS,
    LICENSE_KEYWORDS,
    GRANT_PATTERN,
    NAMED_LICENSES,
    RULES,
    LicenseRule,
)
from segmentry.operators.columns import with_columns_evaluated_once

UNKNOWN_SENTENCE_ID = "?"
NO_LICENSE = "none"
# Matches a sentence end (but not "v. 2.0", an initial or "Inc."), or a line of only whitespace and comment markers.
SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?:[a-z]|inc|ltd|co|corp)\.)[\"')]*\s|\n[ \t\r#*/;%-]*\n"
)
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}]++(?:(?<!\d\.)|(?!\d))"
START_OF_WORD = r"(?<![^ ])"
END_OF_WORD = r"(?![^ ])"
AFTER_LAST_MATCH = r"\G(?!^)"


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Detect licenses in each row's full ``text`` and return the results with its ``doc_id``.

    ``sentences`` lists the matched sentence ids in order, ``licenses`` lists the distinct licenses detected, and
    ``category`` is the most restrictive of their categories. If nothing matches, as with null or empty text, the lists
    are empty and the category is ``none``. Duplicate rows are preserved.
    """
    lowered = replace(lower("text"), lit("licenc"), lit("licens"))
    texts = with_columns_evaluated_once(
        documents.select("doc_id", "text"), {"lowered": lowered}
    )
    with_sentence_ids = with_columns_evaluated_once(
        texts, {"ids": _sentence_ids(col("lowered"))}
    )
    with_licenses = with_columns_evaluated_once(
        with_sentence_ids, {"licenses": _match_rules("ids", rules)}
    )
    severity = nested_literal(
        {rule.license: CATEGORIES.index(rule.category) for rule in rules},
        "map<string, int>",
    )
    max_severity = coalesce(
        array_max(transform("licenses", lambda name: severity[name])), lit(-1)
    )
    category = lit([NO_LICENSE, *CATEGORIES])[max_severity + 1]
    known_ids = array_remove("ids", UNKNOWN_SENTENCE_ID)
    return with_licenses.select(
        "doc_id", "licenses", category.alias("category"), known_ids.alias("sentences")
    )


def _sentence_ids(lowered: Column) -> Column:
    """Map a text's sentences to ids, skipping list markers. Each yields one id per match, or ``?`` if it has none."""
    any_license_name = "|".join(pattern for _, pattern in NAMED_LICENSES.values())
    any_grant = f"(?:{START_OF_WORD}{GRANT_PATTERN}|{AFTER_LAST_MATCH}{ALTERNATIVE_PATTERN})(?:{any_license_name})"
    any_phrase = f"(?:{any_grant}|{START_OF_WORD}(?:{'|'.join(CLAUSE_PATTERNS.values())})){END_OF_WORD}"
    grant_patterns = {
        f"under-{name}": f"(?:{GRANT_PATTERN}|{ALTERNATIVE_PATTERN})(?:{pattern})"
        for name, (_, pattern) in NAMED_LICENSES.items()
    }
    patterns = grant_patterns | CLAUSE_PATTERNS

    def identify_phrase(phrase: Column) -> Column:
        return coalesce(
            *[
                when(phrase.rlike(f"^(?:{pattern})$"), sentence_id)
                for sentence_id, pattern in patterns.items()
            ]
        )

    def extract_phrases(sentence: Column) -> Column:
        normalized = trim(regexp_replace(sentence, PUNCTUATION_PATTERN, " "))
        return when(
            _has_license_keyword(sentence),
            regexp_extract_all(normalized, lit(any_phrase), 0),
        )

    def map_to_ids(phrases: Column) -> Column:
        return when(size(phrases) > 0, transform(phrases, identify_phrase)).otherwise(
            array(lit(UNKNOWN_SENTENCE_ID))
        )

    segments = when(
        _has_license_keyword(lowered), split(lowered, SENTENCE_END_PATTERN)
    ).otherwise(array())
    sentences = F.filter(segments, lambda segment: segment.rlike(r"\p{L}{2}"))
    return flatten(transform(transform(sentences, extract_phrases), map_to_ids))


def _match_rules(sentence_ids: Column | str, rules: Sequence[LicenseRule]) -> Column:
    """Return the distinct licenses matched by a sequence of sentence ids, in order of appearance."""

    def apply_rule(sequence: Column, rule: Column) -> Column:
        rewritten = regexp_replace(sequence, rule["pattern"], rule["result"])
        return when(sequence.contains(rule["needed"]), rewritten).otherwise(sequence)

    def extract_licenses(sequence: Column) -> Column:
        marker_pattern = when(sequence.contains("<"), "<([^>]+)>").otherwise(
            r"\{([^}]+)\}"
        )
        return array_distinct(regexp_extract_all(sequence, marker_pattern, 1))

    compiled_rules = nested_literal(
        list(map(_compile_rule, rules)),
        "array<struct<pattern string, needed string, result string>>",
    )
    licenses = aggregate(
        compiled_rules,
        concat(lit("["), array_join(sentence_ids, "]["), lit("]")),
        apply_rule,
        extract_licenses,
    )
    return when(
        size(array_remove(sentence_ids, UNKNOWN_SENTENCE_ID)) > 0, licenses
    ).otherwise(array())


def _compile_rule(rule: LicenseRule) -> dict[str, str]:
    """Compile a rule to a ``pattern`` over ``[id][id]``, a required id (``needed``) and a replacement (``result``)."""
    tokens = [
        (f"[{token.rstrip('?')}]", token.endswith("?"))
        for token in rule.sentences.split()
    ]
    return {
        "pattern": "".join(
            f"(?:{re.escape(token)}){'?' * is_optional}"
            for token, is_optional in tokens
        ),
        "needed": next((token for token, is_optional in tokens if not is_optional), ""),
        "result": f"{{{rule.license}}}" if rule.fallback else f"<{rule.license}>",
    }


def _has_license_keyword(text: Column) -> Column:
    return reduce(
        operator.or_, [text.contains(keyword) for keyword in LICENSE_KEYWORDS]
    )
