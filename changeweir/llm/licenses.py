"""Sentence-based licence detection using only built-in Spark functions, with no shuffle.

As in Ninka (German, Manabe and Inoue, 2010), text is split into sentences, each sentence is
normalised and mapped to the identifier of a known licence sentence, and ordered rules match the
identifier sequence to licences. Related licences are thus distinguished by their clauses, and
merely mentioning a licence's name does not count as a match.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from changeweir.functions.rows import any_of
from changeweir.llm import license_catalog as catalog
from changeweir.llm.columns import quoted_col, sanitised_text_col, with_struct_fields
from changeweir.llm.license_catalog import KnownSentence, LicenseRule

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:/[/*]++|[*#;%]++/?|--++|<!--)[ \t*]*+"
# An SPDX expression can combine licences with AND and OR. Each operand is given its own tag so
# that it becomes a separate sentence.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERAND = rf"((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*+[\w.+-]++(?: (?i:with) [\w.+-]++)?[ \t)]++)(?i:and|or)\b"
# Sentences end at terminal punctuation, at a blank line, or before a line that starts a notice.
_SENTENCE_END = (
    r"""(?<!\bv|\bInc|\bLtd)[.!?]["')]?\s|\n[ \t\r]*+\n|:\s++(?=(?:\d\W|\W)?\s*Redistributions)"""
    r"|\n[ \t]*+(?=Copyright|SPDX|Licen[sc]e[d:]|Released|Distributed|Permission|This |All )"
)
_NON_WORD_CHARS = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a sentence to the form used by the catalog patterns."""
    us_spelling = replace(lower(sentence), lit("licence"), lit("license"))
    return trim(regexp_replace(us_spelling, _NON_WORD_CHARS, " "))


def _append_suffix(separator: str, name: Column, suffix: Column) -> Column:
    return when(suffix == "", name).otherwise(concat_ws(separator, name, suffix))


def _sequence_pattern(rule: LicenseRule) -> str:
    """Convert a rule to a regex over identifiers serialised as ``<name:captured>``."""
    steps = (
        re.fullmatch(r"(.+?)(\??)", step).groups() for step in rule.sequence.split()
    )
    return "".join(
        f"(?:<{re.escape(name)}(?::[^>]*)?>){optional}" for name, optional in steps
    )


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licences using known ``sentences`` and ordered ``rules``.

    ``cues`` are prefilter keywords: a sentence must contain at least one to be matched.
    """

    sentences: Sequence[KnownSentence] = catalog.SENTENCES
    rules: Sequence[LicenseRule] = catalog.RULES
    cues: Sequence[str] = catalog.LICENSE_KEYWORDS

    def scan(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``license``, ``category``, ``licenses`` and ``sentence_ids``.

        ``licenses`` lists the distinct licences in order of appearance. ``license`` is the first
        one in the most restrictive category. Unrecognised or negated grants are reported as
        ``Unknown``. Null or empty text, or text with no licence wording, yields nulls and empty
        arrays. Duplicate rows are preserved, other columns are ignored, and empty input produces
        empty output. Every licence in an SPDX expression is reported, including OR alternatives.
        """
        text = sanitised_text_col(text_col)
        df = docs.select(quoted_col(id_col).alias("id"), text.alias("text"))
        df = df.withColumn("lower", lower("text"))
        spdx_expanded = regexp_replace("text", _SPDX_OPERAND, f"$1\n{_SPDX_TAG}")
        spdx_expanded = when(col("text").contains(_SPDX_TAG), spdx_expanded).otherwise(
            col("text")
        )
        segments = split(
            regexp_replace(spdx_expanded, _COMMENT_MARKS, ""), _SENTENCE_END
        )
        sentences = F.filter(segments, lambda sentence: sentence.rlike(r"\p{L}{2}"))
        identifiers = transform(transform(sentences, lower), self._normalised_if_cued)
        identifiers = when(
            self._cued(col("lower")), transform(identifiers, self._identifier)
        )
        identifiers = coalesce(identifiers, array().cast("array<string>"))
        identified_df = with_struct_fields(
            df, struct(identifiers.alias("identifiers")), ["identifiers"]
        )

        licenses = array_distinct(
            transform(self._statements(col("identifiers")), self._finding)
        )
        matched_df = with_struct_fields(
            identified_df, struct(licenses.alias("found")), ["found"]
        )
        most_restrictive = get(
            "found", array_position("found.rank", array_max("found.rank")) - 1
        )
        return matched_df.select(
            col("id").alias(id_col),
            most_restrictive["license"].alias("license"),
            get(lit(list(catalog.CATEGORIES)), most_restrictive["rank"]).alias(
                "category"
            ),
            col("found.license").alias("licenses"),
            array_remove("identifiers", catalog.PROSE).alias("sentence_ids"),
        )

    def _cued(self, lowercase_text: Column) -> Column:
        return any_of(lowercase_text.contains(keyword) for keyword in self.cues)

    def _normalised_if_cued(self, lowercase_text: Column) -> Column:
        return when(self._cued(lowercase_text), normalise_sentence(lowercase_text))

    def _identifier(self, sentence: Column) -> Column:
        identifier = when(sentence.isNull(), catalog.PROSE)
        for known_sentence in self.sentences:
            pattern = rf"\b{known_sentence.pattern}"
            name = lit(known_sentence.name)
            if re.compile(pattern).groups:
                name = _append_suffix(":", name, regexp_extract(sentence, pattern, 1))
            identifier = identifier.when(sentence.rlike(pattern), name)
        return identifier.otherwise(catalog.PROSE)

    def _statements(self, identifiers: Column) -> Column:
        """Extract the identifier subsequences that match a rule. Rules are tried in order."""
        sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
        rules_pattern = "|".join(map(_sequence_pattern, self.rules))
        return regexp_extract_all(
            sequence, lit(f"(?:<{catalog.PREAMBLE}>)?({rules_pattern})"), 1
        )

    def _finding(self, statement: Column) -> Column:
        version = regexp_replace(
            regexp_extract(statement, ":([^>]*)", 1), r"^(\d)$", "$1.0"
        )
        rule_matches = (
            when(
                statement.rlike(f"^{_sequence_pattern(rule)}$"),
                struct(
                    _append_suffix("-", lit(rule.license), version).alias("license"),
                    lit(catalog.CATEGORIES.index(rule.category)).alias("rank"),
                ),
            )
            for rule in self.rules
        )
        return coalesce(*rule_matches)
