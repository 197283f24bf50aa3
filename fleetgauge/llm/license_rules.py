"""Sentence patterns for licence notices, and the rules that map them to licences.

Patterns are matched against *normalised* sentences: lower-cased, with "license" spelt with an s,
and with each run of characters other than ASCII letters and digits replaced by a single space.
For example, ``2.0`` becomes ``2 0``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Rulebook:
    """Patterns keyed by sentence id, and rules listing the ordered ids that each licence requires.

    Rules are applied in order and consume the sentences they match. Every known sentence must
    contain one of the lower-case ``keywords`` before normalisation, because texts and sentences
    without a keyword are skipped.
    """

    keywords: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, Sequence[str]]]


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches a licence grant, but not a plain mention or a negated grant.

    A licence name binds to the nearest preceding grant phrase, at any distance. Each part of the
    sentence is therefore scanned only once, and a match cannot extend into a later negated grant.
    """
    verbs = (
        "licensed|released|distributed|available|published|provided|offered|modify it"
    )
    grant = rf"(?:{verbs})(?: to you)? under|subject to the terms|governed by|license identifier"
    gap = rf"(?:(?! (?:{grant})\b).)*?"
    return rf"(?:(?<!not |never |longer |n t )\b(?:{grant})\b{gap}|^license )\b(?:{name_pattern})\b"


def _versioned_name_pattern(name_pattern: str, version: str) -> str:
    return rf"(?:{name_pattern})(?: license)? ?(?:version |v ?)?{_version_pattern(version)}"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0)?\b(?! [1-9]\b)" if minor == "0" else rf"{major} {minor}\b"


# Name patterns for licences that a single sentence can identify, keyed by SPDX identifier.
_LICENSE_NAME_PATTERNS = {
    "Apache-2.0": _versioned_name_pattern("apache(?: software)?", "2.0"),
    "Artistic-2.0": _versioned_name_pattern("artistic", "2.0"),
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd",
    "BSL-1.0": "boost software license|bsl 1 0",
    "CC0-1.0": "cc0|creative commons zero",
    "EPL-1.0": _versioned_name_pattern("eclipse public|epl", "1.0"),
    "EPL-2.0": _versioned_name_pattern("eclipse public|epl", "2.0"),
    "ISC": "isc",
    "MIT": "mit",
    "MPL-1.1": _versioned_name_pattern("mozilla public|mpl", "1.1"),
    "MPL-2.0": _versioned_name_pattern("mozilla public|mpl", "2.0"),
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

# Name pattern and versions for each GNU licence.
_GNU_LICENSES = {
    "AGPL": (r"affero general public license|agpl(?:v\d)?", ("3.0",)),
    "GFDL": ("free documentation license|gfdl", ("1.2", "1.3")),
    "GPL": (
        r"(?<!lesser |library |affero )general public license|gpl(?:v\d)?",
        ("2.0", "3.0"),
    ),
    "LGPL": (
        r"(?:lesser|library) general public license|lgpl(?:v\d)?",
        ("2.0", "2.1", "3.0"),
    ),
}
_GNU_VERSION_PREFIX = (
    r"(?:gpl|gfdl|(?:general public|documentation) license|foundation|\beither)"
)

# Creative Commons conditions, the licences that combine them, and their versions.
_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w*",
    "SA": "sa|share ?alike",
}
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC_BY = "(?:cc by|creative commons (?:by|attribution))"


def _cc_name_pattern(code: str) -> str:
    terms = "".join(f" (?:{_CC_TERMS[term]})" for term in code.split("-")[1:])
    return rf"{_CC_BY}{terms}\b(?! (?:{'|'.join(_CC_TERMS.values())})\b)"


# Phrases that identify each clause, in the order the clauses appear in the licence texts.
_CLAUSE_PATTERNS = {
    "rights-reserved": "all rights reserved",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "boost-grant": "permission is hereby granted free of charge to any person or organization",
    "boost-notice": "the copyright notices in the software and this entire statement",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc-notice": "copyright notice and this permission notice appear in all copies",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice.{0,40} shall be included",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "public-domain": r"(?<!not |software )\b(?:is|placed|released|dedicated) (?:in|into|to) the "
    "public domain",
}

STANDARD_RULEBOOK = Rulebook(
    keywords=(
        "licen",
        "under",
        "terms",
        "governed",
        "version",
        "reserved",
        "redistribution",
        "software",
        "permission",
        "domain",
    ),
    sentences={
        **_CLAUSE_PATTERNS,
        **{
            f"under-{code}": _grant_pattern(name)
            for code, name in _LICENSE_NAME_PATTERNS.items()
        },
        **{
            f"under-{code}": _grant_pattern(name)
            for code, (name, _) in _GNU_LICENSES.items()
        },
        **{
            f"gnu-{version}": rf"{_GNU_VERSION_PREFIX} ?(?:version |v ?)?{_version_pattern(version)}"
            for version in sorted(
                {v for _, versions in _GNU_LICENSES.values() for v in versions}
            )
        },
        "or-later": r"any later version|\d or (?:later|newer)\b",
        **{
            f"under-CC-{code}": _grant_pattern(_cc_name_pattern(code))
            for code in _CC_LICENSES
        },
        **{
            f"cc-{v}": rf"{_CC_BY}[a-z ]{{1,60}}{_version_pattern(v)}"
            for v in _CC_VERSIONS
        },
    },
    rules=(
        ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
        ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
        ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
        ("BSL-1.0", ("boost-grant", "boost-notice")),
        ("ISC", ("isc-grant", "isc-notice")),
        ("MIT", ("mit-grant", "mit-notice")),
        ("Unlicense", ("unlicense-grant",)),
        ("Zlib", ("zlib-grant", "zlib-origin")),
        *[
            (
                f"{code}-{version}-{scope}",
                (f"under-{code}", f"gnu-{version}", *extra_ids),
            )
            for code, (_, versions) in _GNU_LICENSES.items()
            for version in versions
            for scope, extra_ids in (("or-later", ["or-later"]), ("only", []))
        ],
        *[
            (f"CC-{code}-{version}", (f"under-CC-{code}", f"cc-{version}"))
            for code in _CC_LICENSES
            for version in _CC_VERSIONS
        ],
        *[
            (code, (f"under-{code}",))
            for code in (*_LICENSE_NAME_PATTERNS, *_GNU_LICENSES)
        ],
        *[(f"CC-{code}", (f"under-CC-{code}",)) for code in _CC_LICENSES],
        ("Public-Domain", ("public-domain",)),
        ("All-Rights-Reserved", ("rights-reserved",)),
    ),
)
