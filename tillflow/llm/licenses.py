"""Rule-based license detection (German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010), using only built-in Spark functions and no shuffle.

Each text is split into sentences. Those containing a legal term are normalized and mapped to the IDs of known license
sentences, and rules are then matched in order against the ID sequence. A rule consumes the IDs it matches, so a longer
license is not also reported as a shorter one that it contains.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Keyword prefilter: every license sentence contains at least one of these stems.
LEGAL_TERMS = (
    r"licen[cs]|copyright|©|rights\s+reserved|permi(?:ssion|tted)|redistribut|warrant|liab(?:le|ility)"
    r"|public\s+domain|creative\s*commons|cc[ -]by|cc0|gpl|advertising\s+materials|endorse"
)

# Normalized names and versions of the GNU licenses, followed by the Creative Commons terms and versions.
_GNU_LICENSES = {
    "AGPL": ("gnu affero general public license|agpl", ("3",)),
    "LGPL": ("gnu (?:lesser|library) general public license|lgpl", ("2", "2.1", "3")),
    "GPL": ("gnu general public license|gnu gpl|gpl", ("1", "2", "3")),
}
_CC_TERMS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Regex replacements that canonicalize spelling variants, applied after lowercasing and stripping punctuation.
_SYNONYMS = {
    r"\blicenc": "licens",
    r"(?<![a-km-z])v(?:er|ersion)? ?(?=\d)": " ",
    "creative commons attribution": "cc by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:ative)?s": "nd",
    " +": " ",
}

_LICENSED_UNDER_PATTERN = r"(?:under|subject to|governed by|license|identifier)(?: the terms of)?(?: the| an?)? "
_MAJOR_VERSION_END_PATTERN = r"(?:\.0)?(?![.\d])"

# Maps each sentence ID to a regex that is searched for in the normalized sentence.
SENTENCE_PATTERNS = {
    "Copyright": r"(?:copyright|©)(?: c| ©)? \d{4}",
    "AllRightsReserved": "all rights reserved",
    "MitNotice": rf"{_LICENSED_UNDER_PATTERN}mit\b",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "the above copyright notice and this permission notice shall be included",
    "IscPermission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "NoWarranty": "provided as is|without any warranty|without warranties or conditions|warranties .{0,160}disclaimed",
    "NoLiability": "in no event shall .{0,80}be liable",
    "BsdPermission": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features",
    "BsdEndorsement": "be used to endorse or promote products",
    "Bsd2Notice": f"{_LICENSED_UNDER_PATTERN}(?:bsd 2 clause|2 clause bsd)",
    "Bsd3Notice": f"{_LICENSED_UNDER_PATTERN}(?:bsd 3 clause|3 clause bsd)",
    "ApacheNotice": rf"{_LICENSED_UNDER_PATTERN}apache(?: software)?(?: license)? 2{_MAJOR_VERSION_END_PATTERN}",
    "MozillaNotice": rf"{_LICENSED_UNDER_PATTERN}(?:mozilla public license|mpl) 2{_MAJOR_VERSION_END_PATTERN}",
    "SeeLicense": "(?:obtain|received) a copy of the .{0,40}license|see the .{0,40}license for",
    "PublicDomainWaiver": r"\bcc0\b",
    "PublicDomain": "(?:released|dedicated|placed|is) (?:into|to|in) the public domain",
    "OrLater": r"any later version|\d or later",
    **{
        f"{family}Notice": rf"{_LICENSED_UNDER_PATTERN}(?:{names})\b"
        for family, (names, _) in _GNU_LICENSES.items()
    },
    **{
        f"{family}Version{version}": rf"(?<=\b(?:{names}))[a-z ]{{1,80}}{version}{_MAJOR_VERSION_END_PATTERN}"
        for family, (names, versions) in _GNU_LICENSES.items()
        for version in versions
    },
    **{
        f"CC-{terms}": rf"\bcc {terms.lower().replace('-', ' ')}\b(?! (?:nc|nd|sa)\b)"
        for terms in _CC_TERMS
    },
    **{
        f"CCVersion{version}": rf"(?<= (?:by|nc|nd|sa)) {version}(?![.\d])"
        for version in _CC_VERSIONS
    },
}

# Maps each license (by SPDX identifier, if it has one) to its sentence ID sequences. Rules are applied in order.
LICENSE_RULES = {
    "BSD-4-Clause": (
        "BsdPermission BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    "BSD-3-Clause": ("BsdPermission BsdSource BsdBinary BsdEndorsement", "Bsd3Notice"),
    "BSD-2-Clause": ("BsdPermission BsdSource BsdBinary", "Bsd2Notice"),
    "MIT": ("MitPermission MitCondition", "MitNotice"),
    "MIT-0": ("MitPermission NoWarranty",),
    "ISC": ("IscPermission",),
    "Apache-2.0": ("ApacheNotice",),
    "MPL-2.0": ("MozillaNotice",),
    **{
        f"{family}-{float(version)}-{scope}": (
            f"{family}Notice {family}Version{version}{clause}",
        )
        for family, (_, versions) in _GNU_LICENSES.items()
        for version in versions
        for scope, clause in (("or-later", " OrLater"), ("only", ""))
    },
    **{family: (f"{family}Notice",) for family in _GNU_LICENSES},
    **{
        f"CC-{terms}-{version}": (f"CC-{terms} CCVersion{version}",)
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
    **{f"CC-{terms}": (f"CC-{terms}",) for terms in _CC_TERMS},
    "CC0-1.0": ("PublicDomainWaiver",),
    "Public-Domain": ("PublicDomain",),
    "All-Rights-Reserved": ("AllRightsReserved",),
}

# Matches whitespace after terminal punctuation (except in abbreviations), or a line without words. A single newline
# is not a boundary, because license notices are often hard-wrapped.
_SENTENCE_END_PATTERN = (
    r"(?i)\s(?<=[.!?]\s)(?<!\b(?:v|ver|inc|ltd)\.\s)|\n[^\p{L}\p{N}\n]*+\n"
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Mapping[str, tuple[str, ...]] = LICENSE_RULES,
    legal_terms: str = LEGAL_TERMS,
) -> DataFrame:
    """Add ``sentence_ids`` (the IDs of the legal sentences, in text order), ``licenses`` (the matching licenses, in
    rule order) and ``license`` (the first match, or null).

    An unrecognized legal sentence gets the ID ``Unknown`` and breaks a rule's sequence, so a license with an inserted
    clause is not mistaken for the original. Null and empty texts have no sentences and no license.
    """
    sentence_ids = F.when(
        F.lower("text").rlike(legal_terms),
        F.flatten(
            F.transform(
                _extract_legal_sentences(legal_terms),
                lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
            )
        ),
    ).otherwise(_empty_string_array())
    tagged_docs = docs.withColumn("sentence_ids", sentence_ids)
    licenses = F.when(
        F.size("sentence_ids") > 0, _apply_rules(F.col("sentence_ids"), rules)
    ).otherwise(_empty_string_array())
    return tagged_docs.withColumn("licenses", licenses).withColumn(
        "license", F.get("licenses", 0)
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lowercase, strip punctuation except dots in version numbers, collapse whitespace and canonicalize synonyms."""
    normalized = F.regexp_replace(
        F.lower(sentence), r"[^\p{L}\p{N}©.]+|(?<!\d)\.|\.(?!\d)", " "
    )
    normalized = F.regexp_replace(normalized, " +", " ")
    for pattern, replacement in _SYNONYMS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.trim(normalized)


def _extract_legal_sentences(legal_terms: str) -> Column:
    legal_sentences = F.filter(
        F.split("text", _SENTENCE_END_PATTERN),
        lambda sentence: F.lower(sentence).rlike(legal_terms),
    )
    return F.transform(legal_sentences, normalize_sentence)


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs of the patterns found in a normalized sentence, ordered by position, or ``Unknown`` if none."""
    match_positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in sentence_patterns.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*match_positions), lambda match: match["place"] > 0)
    )["name"]
    return F.split(F.regexp_replace(F.array_join(matched_ids, " "), "^$", UNKNOWN), " ")


def _apply_rules(sentence_ids: Column, rules: Mapping[str, tuple[str, ...]]) -> Column:
    """Return the licenses whose rules match. IDs are wrapped in angle brackets to prevent partial matches."""

    def make_state(remaining: Column, licenses: Column) -> Column:
        return F.struct(remaining.alias("rest"), licenses.alias("licenses"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, licenses = acc["rest"], acc["licenses"]
        updated = make_state(
            F.replace(remaining, rule["sequence"], F.lit("<>")),
            F.concat(licenses, F.array(rule["license"])),
        )
        return F.when(remaining.contains(rule["sequence"]), updated).otherwise(acc)

    rule_structs = [
        F.struct(
            F.lit(name).alias("license"),
            F.lit(f"<{sequence.replace(' ', '><')}>").alias("sequence"),
        )
        for name, sequences in rules.items()
        for sequence in sequences
    ]
    initial_state = make_state(
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")),
        _empty_string_array(),
    )
    return F.array_distinct(
        F.aggregate(F.array(*rule_structs), initial_state, apply_rule)["licenses"]
    )


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")
