"""Known licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns come from the licence texts and their standard notices, in normalised form: lowercase,
"licence" spelled "license", and all punctuation except the dot in a version number replaced by
single spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "unknown", "restricted")


@dataclass(frozen=True)
class KnownSentence:
    """Assigns the identifier ``name`` to sentences that contain ``pattern``.

    The pattern may have one capture group, e.g. for a version. A non-empty capture is appended to
    the identifier after a colon.
    """

    name: str
    pattern: str


@dataclass(frozen=True)
class LicenseRule:
    """Maps consecutive sentences with the identifiers in ``sequence`` to ``license``.

    An identifier ending in ``?`` is optional. The first captured value in the matched sentences is
    appended to the licence name.
    """

    license: str
    category: str
    sequence: str


# Prefilter: every known sentence contains one of these keywords, so text with none can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "rights",
    "domain",
    "commons",
    "cc0",
    "cc by",
    "cc-by",
    "gpl",
    "bsd",
    " mpl",
    " epl",
    "advertising",
)

# Identifiers for an unrecognised or negated licence grant, and for ordinary prose.
UNKNOWN, PROSE = "unknown", "-"

_GRANTING = r"(?:under|subject to|governed by|license(?: identifier)?)"
_UNDER = rf"{_GRANTING}(?: the terms of)?(?: the| an?)? "
_NUMBER = r"(?:version |v ?)?(\d(?:\.\d)?)\b"
_VERSION = rf"(?: license)?(?: ?{_NUMBER})?"
_PUBLISHER = r"(?: as published by the free software foundation(?: either)?)?"
_GNU_VERSION = rf"(?: [al]?gpl\b)?(?:{_PUBLISHER} ?{_NUMBER})?"

_GNU_FAMILY = {"AGPL": "affero ", "LGPL": "(?:lesser|library) ", "GPL": ""}
_CC_TERMS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:ative)?s",
}
# Creative Commons licences and their categories, longest name first.
_CC_FAMILY = {
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-ND": "restricted",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}


def _gnu_pattern(name: str) -> str:
    titles = f"{_GNU_FAMILY[name]}general public license|{name.lower()}"
    return rf"(?:^|{_UNDER})(?:gnu )?(?:{titles}){_GNU_VERSION}"


def _creative_commons_pattern(name: str) -> str:
    terms = "".join(
        f" (?:{term}|{_CC_TERMS[term]})" for term in name.lower().split("-")[2:]
    )
    return rf"(?:cc by|creative commons attribution){terms}\b{_VERSION}"


# Clauses from licence texts and their standard headers.
_CLAUSES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "the above copyright notice and this permission notice .{0,40}shall be",
    "mit-disclaimer": "the software is provided as is without warranty of any kind",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-disclaimer": "as is and any express or implied warranties including but not limited to",
    "isc-grant": "permission to use copy modify and(?: or)? distribute .{0,40}with or without fee",
    "isc-disclaimer": "as is and the authors? disclaims? all warranties with regard to this",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-disclaimer": "distributed under the license is distributed on an as is basis",
    "apache-details": "see the license for the specific language governing permissions",
    "gnu-disclaimer": "in the hope that it will be useful but without any warranty",
    "gnu-details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
}

# Notices that grant a licence by name.
_NOTICES = {
    "apache": rf"(?:^|{_UNDER})apache(?: software)?(?= license| v?\d){_VERSION}",
    **{name.lower(): _gnu_pattern(name) for name in _GNU_FAMILY},
    "gfdl": rf"{_UNDER}gnu free documentation license{_VERSION}",
    "mpl": rf"{_UNDER}(?:mozilla public license|mpl\b){_VERSION}",
    "epl": rf"{_UNDER}(?:eclipse public license|epl\b){_VERSION}",
    "mit": (
        rf"(?:^(?:the )?mit license(?: mit)?(?:$| copyright)|{_UNDER}mit(?: style)? license"
        r"|license(?:d under| identifier)? mit\b|mit licensed)"
    ),
    "bsd-3": rf"{_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd-2": rf"{_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd": rf"{_UNDER}bsd(?: style)? license",
    "isc": rf"(?:{_UNDER}isc license|license(?: identifier)? isc\b)",
    "unlicense": rf"(?:unencumbered software released into the public domain|{_UNDER}unlicense)",
    **{name.lower(): _creative_commons_pattern(name) for name in _CC_FAMILY},
    "cc0": rf"(?:{_UNDER}cc0|cc0 1\.0|creative commons zero)\b",
    "public-domain": "(?:is|are|released|dedicated|placed) (?:in|into|to) the public domain",
    "reserved": "all rights reserved",
}

# Order matters: the first matching pattern determines the identifier.
SENTENCES = (
    KnownSentence(
        UNKNOWN, r"(?:not|never|no longer) (?:be |been )?(?:\w+ed|available) under"
    ),
    *[KnownSentence(name, pattern) for name, pattern in (_CLAUSES | _NOTICES).items()],
    KnownSentence(
        UNKNOWN, r"(?:licensed under|under (?:\S+ ){1,6}license\b|license identifier)"
    ),
)

_BSD = "bsd-grant bsd-source bsd-binary"
_APACHE_HEADER = "apache-compliance? apache-copy? apache-disclaimer? apache-details?"
_GNU_HEADER = "gnu-disclaimer? gnu-details? gnu-copy?"

# Order matters: at each sentence, the first matching rule applies and consumes what it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorsement?"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement bsd-disclaimer?"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} bsd-disclaimer?"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd-3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-2"),
    LicenseRule("BSD", "permissive", "bsd"),
    LicenseRule("MIT", "permissive", "mit-grant mit-condition mit-disclaimer?"),
    LicenseRule("MIT-0", "permissive", "mit-grant mit-disclaimer"),
    LicenseRule("MIT", "permissive", "mit-grant"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc-grant isc-disclaimer?"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("Zlib", "permissive", "zlib-grant"),
    LicenseRule("Apache", "permissive", f"apache {_APACHE_HEADER}"),
    *[
        LicenseRule(name, "copyleft", f"{name.lower()} {_GNU_HEADER}")
        for name in _GNU_FAMILY
    ],
    *[LicenseRule(name, "copyleft", name.lower()) for name in ("GFDL", "MPL", "EPL")],
    *[
        LicenseRule(name, category, name.lower())
        for name, category in _CC_FAMILY.items()
    ],
    LicenseRule("CC0-1.0", "public-domain", "cc0"),
    LicenseRule("Unlicense", "public-domain", "unlicense"),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
    LicenseRule("Unknown", "unknown", UNKNOWN),
    LicenseRule("Unknown", "unknown", "bsd-grant"),
    LicenseRule("All-Rights-Reserved", "restricted", "reserved"),
)

# Directly before a grant, "all rights reserved" is part of the copyright line, not a restriction.
PREAMBLE = "reserved"
