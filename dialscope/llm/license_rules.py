"""Licence detection rules: sentence patterns for licence notices, and the sequences that identify each licence.

Patterns are Java regular expressions over normalised sentences: lowercased, "license" spelt with an s, punctuation
replaced by single spaces (except dots in numbers), and versions written as `v2` or `v2.1`.
"""

from typing import NamedTuple

# A sentence is treated as legal text if it contains any of these keywords. Every sentence pattern below contains one.
LEGAL_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "©",
    "rights reserved",
    "warrant",
    "redistribut",
    "permission",
    "liable",
    "public domain",
    "creative commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

_GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it|and or modified) (?:to you )?under"
    r"|governed by|subject to|spdx license identifier|^license) (?:[\w.]+ ){0,16}?"
)
_FSF = r"(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?later"
_CC = r"(?:cc|creative commons) (?:by|attribution)"
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv\\w*)",
    "SA": "(?:sa|share ?alike)",
}

_GNU_NAMES = {
    "AGPL": "(?:agpl|affero general public license)",
    "LGPL": "(?:lgpl|(?:lesser|library) general public license)",
    "GPL": "(?:gpl|gnu general public license)",
    "GFDL": "(?:gfdl|free documentation license)",
}
_GNU_VERSIONS = {
    "AGPL": ["3.0"],
    "LGPL": ["2.0", "2.1", "3.0"],
    "GPL": ["2.0", "3.0"],
    "GFDL": ["1.2", "1.3"],
}


def _version_pattern(version: str) -> str:
    return " v?" + version.removesuffix(".0").replace(".", r"\.") + r"(?![\w.])"


def _build_gnu_patterns() -> dict[str, str]:
    return {
        f"{family}-{version}-{suffix}": _GNU_NAMES[family]
        + _FSF
        + _version_pattern(version)
        + suffix_pattern
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for suffix, suffix_pattern in (
            ("or-later", _OR_LATER),
            ("only", f"(?!{_OR_LATER})"),
        )
    }


def _build_creative_commons_patterns() -> dict[str, str]:
    return {
        "-".join(["CC-BY", *terms, version]): " ".join(
            [_CC, *map(_CC_TERMS.get, terms)]
        )
        + _version_pattern(version)
        for terms in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
        for version in ("3.0", "4.0")
    }


# Patterns for the licence name in a grant sentence, keyed by SPDX identifier.
LICENSE_NAME_PATTERNS = {
    "MIT": r"mit\b",
    "ISC": r"isc\b",
    "Apache-2.0": r"apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "MPL-2.0": r"(?:mpl|mozilla public license)" + _version_pattern("2.0"),
    "EPL-2.0": r"(?:epl|eclipse public license)" + _version_pattern("2.0"),
    "BSL-1.0": r"(?:bsl|boost software license)" + _version_pattern("1.0"),
    "Unlicense": r"unlicense\b",
    "CC0-1.0": r"(?:cc0|creative commons zero)\b",
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
}

# Patterns taken from the licence texts, keyed by sentence identifier.
SENTENCE_PATTERNS = {
    "copyright": r"(?:copyright(?: c)?|©) \d{4}",
    "rights_reserved": r"all rights reserved",
    "denial": r"\b(?:not|never|no longer) (?:been |be )?(?=\w+ under)",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"copyright notice and this permission notice shall be included in all copies",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd_preamble": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the",
    "bsd_binary": r"redistributions in binary form must reproduce the",
    "bsd_endorsement": r"to endorse or promote products derived from this software without specific prior written",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "unlicense_release": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"(?:is|are|placed|dedicated) (?:in|into|to) the public domain",
    "as_is": r"(?:is provided|distributed on an)(?: by [\w ]{1,80}?)? as is",
    "no_warranty": r"in the hope that it will be useful but without any warranty",
    "no_liability": r"in no event (?:shall|will) .{1,80}? liable",
    **{
        f"grants:{name}": _GRANT + pattern
        for name, pattern in LICENSE_NAME_PATTERNS.items()
    },
}

UNKNOWN = "unknown"


class LicenseRule(NamedTuple):
    """Matches a licence when `sentences` appear consecutively, unless immediately preceded by `unless_after`."""

    license: str
    sentences: tuple[str, ...]
    unless_after: str = "denial"


# Rules are applied in order. Each match consumes its sentences, so a longer licence does not also match a shorter one.
RULES = (
    LicenseRule(
        "BSD-3-Clause", ("bsd_preamble", "bsd_source", "bsd_binary", "bsd_endorsement")
    ),
    LicenseRule("BSD-2-Clause", ("bsd_preamble", "bsd_source", "bsd_binary")),
    LicenseRule("BSD-1-Clause", ("bsd_preamble", "bsd_source", "as_is")),
    LicenseRule("MIT", ("mit_permission", "mit_condition")),
    LicenseRule("MIT-0", ("mit_permission", "as_is")),
    LicenseRule("ISC", ("isc_permission", "as_is")),
    LicenseRule("Zlib", ("as_is", "no_liability", "zlib_permission")),
    LicenseRule("Unlicense", ("unlicense_release",)),
    *(LicenseRule(name, (f"grants:{name}",)) for name in LICENSE_NAME_PATTERNS),
    LicenseRule("LicenseRef-Public-Domain", ("public_domain",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", ("rights_reserved",)),
)

# Categories of licence terms, strictest first, as patterns over a document's licence identifiers.
TERMS = {
    "restricted": r"-(?:NC|ND)-",
    "copyleft": r"GPL|GFDL|MPL|EPL|-SA-",
    "permissive": r"^(?!LicenseRef-All-Rights-Reserved)",
    "reserved": r"All-Rights-Reserved",
}
