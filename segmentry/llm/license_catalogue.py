"""Patterns for known license sentences, and the rules that map sentence sequences to licenses.

Sentence patterns expect normalized text: lowercase, with the American spelling of "license", and with all punctuation
replaced by single spaces, except for dots inside numbers.
"""

from __future__ import annotations

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """Maps an ordered sequence of consecutive sentence ids to a license. ``id?`` marks an optional sentence.

    A ``fallback`` rule consumes its sentences like any other, but is reported only if no regular rule matches the text.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


def _version_pattern(version: str) -> str:
    return "(?: license)?(?: version | ?v ?| )?" + version.replace(".", r"\.").replace(
        r"\.0", r"(?:\.0)?"
    )


# Grant phrases that precede a license name, such as "licensed under the".
GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|provided|available|modify it)(?: to you)? under"
    r"|subject to|governed by|covered by|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?(?: the| an?)? "
)
# The conjunction between license names in a multi-license grant.
ALTERNATIVE_PATTERN = (
    r" (?:licenses? |only )?(?:and or|or|and)(?: under)?(?: the| an?)? "
)
# The issue date, which follows the name only in the header of the full license text.
ISSUE_DATE_PATTERN = (
    r" (?:\d{1,2} )?"
    r"(?:january|february|march|april|may|june|july|august|september|october|november|december) \d{4}"
)

# SPDX names of license families, with their common spellings and their versions or categories.
GNU_FAMILIES = {
    "GPL": ("general public license|gpl", ("1.0", "2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "GFDL": ("free documentation license|gfdl", ("1.2", "1.3")),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv(?:ative)?s",
    "SA": "sa|share ?alike",
}
CREATIVE_COMMONS_FAMILIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _gnu_pattern(spellings: str) -> str:
    return f"(?:gnu )?(?:{spellings})(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"


def _creative_commons_pattern(family: str) -> str:
    return "(?:cc|creative commons)" + "".join(
        f" (?:{CREATIVE_COMMONS_TERMS[term]})" for term in family.split("-")
    )


# Maps each SPDX identifier to its category and the name pattern that follows GRANT_PATTERN.
# Order matters: longer names must come before their prefixes.
NAMED_LICENSES = {
    "MIT": (
        "permissive",
        "(?:mit|expat)(?: style)?(?= license| licensing| and | or |$)|(?<=identifier )mit",
    ),
    "ISC": ("permissive", "isc"),
    "Apache-2.0": ("permissive", "apache(?: software)?" + _version_pattern("2.0")),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "BSD": ("permissive", "bsd(?: style)?(?= license| and | or |$)"),
    "Artistic-2.0": ("permissive", "artistic" + _version_pattern("2.0")),
    "BSL-1.0": ("permissive", "(?:boost software|bsl)" + _version_pattern("1.0")),
    "Zlib": ("permissive", "zlib"),
    "MPL-1.1": ("copyleft", "(?:mozilla public|mpl)" + _version_pattern("1.1")),
    "MPL-2.0": ("copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
    "EPL-1.0": ("copyleft", "(?:eclipse public|epl)" + _version_pattern("1.0")),
    "EPL-2.0": ("copyleft", "(?:eclipse public|epl)" + _version_pattern("2.0")),
    "CC0-1.0": ("public-domain", "cc0|creative commons (?:cc0|zero)"),
    "Unlicense": ("public-domain", "unlicense"),
    **{
        f"{family}-{version}": (
            "copyleft",
            _gnu_pattern(spellings) + _version_pattern(version),
        )
        for family, (spellings, versions) in GNU_FAMILIES.items()
        for version in versions
    },
    **{
        family: ("copyleft", _gnu_pattern(spellings))
        for family, (spellings, _) in GNU_FAMILIES.items()
    },
    **{
        f"CC-{family}-{version}": (
            category,
            _creative_commons_pattern(family) + _version_pattern(version),
        )
        for family, category in CREATIVE_COMMONS_FAMILIES.items()
        for version in CREATIVE_COMMONS_VERSIONS
    },
    **{
        f"CC-{family}": (category, _creative_commons_pattern(family))
        for family, category in reversed(CREATIVE_COMMONS_FAMILIES.items())
    },
}

# Licenses whose full text starts with their name and issue date.
DATED_LICENSES = (
    "Apache-2.0",
    *(
        f"{name}-{version}"
        for name, (_, versions) in GNU_FAMILIES.items()
        for version in versions
    ),
)

# Distinctive phrases from license texts and notices, keyed by sentence id.
CLAUSE_PATTERNS = {
    **{
        f"title-{name}": f"^{NAMED_LICENSES[name][1]}{ISSUE_DATE_PATTERN}"
        for name in DATED_LICENSES
    },
    "copyright": r"copyright (?:c|\d{4})",
    "all-rights-reserved": "all rights reserved",
    "or-later": r"or (?:at your option )?any later version|(?<![a-z] )or later",
    "public-domain": "(?<!not )(?:released|dedicated|placed) (?:into|to|in) the public domain",
    "unlicense-freedom": "anyone is free to copy modify publish use compile sell or distribute this software",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "as-is": "(?:the|this) software is provided(?: by [a-z0-9 ]{1,80}?)? as is",
}

# Prefilter: every grant and clause contains one of these keywords, so other sentences skip normalization and matching.
LICENSE_KEYWORDS = tuple(
    "under subject governed covered licens reserved later domain permission redistribution software copyright".split()
)

# Rules are applied in order, and each consumes the sentences it matches. This prevents the "all rights reserved" in a
# BSD header from also marking the text as proprietary. The fallback rule does the same when that phrase only ends a
# copyright notice in a text that grants a license.
_BSD_CLAUSES = "all-rights-reserved? bsd-permission bsd-source bsd-binary"
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CLAUSES} bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd-endorsement as-is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_CLAUSES} as-is?"),
    LicenseRule(
        "MIT", "permissive", "all-rights-reserved? mit-permission mit-notice as-is?"
    ),
    LicenseRule("MIT-0", "permissive", "all-rights-reserved? mit-permission as-is"),
    LicenseRule("ISC", "permissive", "all-rights-reserved? isc-permission as-is?"),
    LicenseRule("Unlicense", "public-domain", "public-domain unlicense-freedom"),
    *(
        LicenseRule(
            f"{family}-{version}-or-later",
            "copyleft",
            f"under-{family}-{version} or-later",
        )
        for family, (_, versions) in GNU_FAMILIES.items()
        for version in versions
    ),
    *(
        LicenseRule(name, NAMED_LICENSES[name][0], f"title-{name}")
        for name in DATED_LICENSES
    ),
    *(
        LicenseRule(name, category, f"under-{name}")
        for name, (category, _) in NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
    LicenseRule(
        "All-Rights-Reserved",
        "proprietary",
        "copyright all-rights-reserved",
        fallback=True,
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "all-rights-reserved"),
)
