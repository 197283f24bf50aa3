"""Licence detection by sentence matching (German et al., 2010), with Spark built-ins and no shuffle.

Each text is split into sentences, which are normalised and mapped to the ids of known licence
sentences. The sequence is encoded as ``<a><><b>``, where ``<>`` marks an unknown sentence. Rules
are then applied in order, each replacing its required ids with ``<=licence>``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import text_or_empty
from fleetgauge.llm.license_rules import STANDARD_RULEBOOK, Rulebook

# Notices are wrapped, so a line break ends a sentence only before a blank line or a licence field.
_SENTENCE_END_PATTERN = (
    r"(?<!\bv)[.!?;](?=\s)|\n[ \t\r#*/-]*\n|\n(?=[ \t#*/-]{0,9}licen[cs]e:)"
)
_MAX_SENTENCES_BETWEEN = 3


def scan_licenses(docs: DataFrame, rulebook: Rulebook = STANDARD_RULEBOOK) -> DataFrame:
    """Scan each row's full ``text`` and add ``license_sentences`` and ``licenses`` columns.

    Both are arrays in order of appearance, and overwrite existing columns with the same names. Each
    licence is listed once, by its SPDX identifier if the text specifies a version. Null or empty
    text yields empty arrays. Known sentences that satisfy no rule are worth reviewing manually.
    """
    text = F.lower(text_or_empty("text"))
    sentence_ids = F.transform(
        F.split(text, _SENTENCE_END_PATTERN), lambda s: _match_sentence_ids(s, rulebook)
    )
    sequence = F.when(
        _has_keyword(text, rulebook), F.array_join(sentence_ids, "")
    ).otherwise("")
    encoded_docs = docs.withColumn("license_sentences", sequence)
    sequence = F.col("license_sentences")

    matched = F.when(
        sequence.rlike("<[^>]"), _apply_rules(sequence, rulebook)
    ).otherwise("")
    return encoded_docs.withColumns(
        {
            "license_sentences": F.regexp_extract_all(sequence, F.lit("<([^>]+)>")),
            "licenses": F.array_distinct(
                F.regexp_extract_all(matched, F.lit("<=([^>]+)>"))
            ),
        }
    )


def _has_keyword(text: Column, rulebook: Rulebook) -> Column:
    return text.rlike("|".join(map(re.escape, rulebook.keywords)))


def _match_sentence_ids(sentence: Column, rulebook: Rulebook) -> Column:
    """Return all ids that match a sentence, which may contain several clauses or licence names."""

    def match_patterns(normalised: Column) -> Column:
        matches = [
            F.when(normalised.rlike(p), f"<{name}>")
            for name, p in rulebook.sentences.items()
        ]
        return F.concat_ws("", *matches)

    def default_to_unknown(matched_ids: Column) -> Column:
        return F.when(matched_ids != "", matched_ids).otherwise("<>")

    words = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
    normalised = F.array(F.replace(words, F.lit("licenc"), F.lit("licens")))
    # Aggregate over a single-element array so the sentence is normalised once for all patterns.
    matched_ids = F.aggregate(
        normalised, F.lit(""), lambda _, x: match_patterns(x), default_to_unknown
    )
    is_list_marker = ~sentence.rlike(r"\p{L}{2}")
    return (
        F.when(_has_keyword(sentence, rulebook), matched_ids)
        .when(is_list_marker, "")
        .otherwise("<>")
    )


def _apply_rules(sequence: Column, rulebook: Rulebook) -> Column:
    gap = f"((?:<[^>]*>){{0,{_MAX_SENTENCES_BETWEEN}}}?)"
    rules = [
        F.struct(
            F.lit(f"<{required_ids[0]}>").alias("first"),
            F.lit(gap.join(re.escape(f"<{name}>") for name in required_ids)).alias(
                "pattern"
            ),
            F.lit(
                f"<={license_id}>"
                + "".join(f"${n}" for n in range(1, len(required_ids)))
            ).alias("result"),
        )
        for license_id, required_ids in rulebook.rules
    ]

    def apply_rule(acc: Column, rule: Column) -> Column:
        replaced = F.regexp_replace(acc, rule["pattern"], rule["result"])
        return F.when(acc.contains(rule["first"]), replaced).otherwise(acc)

    return F.aggregate(F.array(*rules), sequence, apply_rule)
