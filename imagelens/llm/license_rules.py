"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns are Java regular expressions matched against normalised sentences: lower-case words and numbers separated by
single spaces, with "licence" spelt "license". The wording comes from the published licence texts and standard notices.
"""

from typing import NamedTuple

# Ordered from most to least restrictive; "proprietary" is last so that any explicit grant takes precedence.
CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "proprietary",
)

# Keyword prefilter: every known sentence contains one of these, so other sentences can skip regex matching.
CUE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "under",
    "subject",
    "governed",
)


class LicenseRule(NamedTuple):
    """A licence matching rule. `sequence` lists consecutive sentence IDs; a trailing ? makes an ID optional."""

    license: str
    category: str
    sequence: str


_LICENSED_UNDER_PATTERN = (
    "(?:(?<!not |never |longer |not be |n t )(?:licensed|released|distributed|available|published|provided|shared)"
    " under|redistribute it and or modify it under|subject to|governed by|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_PUBLISHER_PATTERN = "(?: as published by the free software foundation)?(?: either)?"
_CREATIVE_COMMONS_PATTERN = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"


def _version_pattern(major_version: int) -> str:
    return f"{_PUBLISHER_PATTERN} ?(?:version |v ?)?{major_version}"


# Single-sentence notices, named by SPDX ID where the version is known. The more specific of two patterns comes first.
_LICENSE_STATEMENTS = (
    ("AGPL-3.0", "copyleft", "(?:gnu )?(?:affero general public license|agpl(?:v3)?)"),
    (
        "LGPL-3.0",
        "copyleft",
        f"(?:gnu )?(?:lesser general public license|lgpl){_version_pattern(3)}",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        f"(?:gnu )?(?:lesser general public license|lgpl){_version_pattern(2)} 1",
    ),
    ("LGPL", "copyleft", "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"),
    (
        "GPL-3.0",
        "copyleft",
        f"(?:gnu )?(?:general public license|gpl){_version_pattern(3)}",
    ),
    (
        "GPL-2.0",
        "copyleft",
        f"(?:gnu )?(?:general public license|gpl){_version_pattern(2)}",
    ),
    ("GPL", "copyleft", "(?:gnu )?(?:general public license|gpl)"),
    ("GFDL", "copyleft", "(?:gnu free documentation license|gfdl)"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public license|mpl){_version_pattern(2)}"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public license|epl){_version_pattern(2)}"),
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?(?: license)?{_version_pattern(2)}",
    ),
    ("MIT", "permissive", "(?:mit|expat)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD", "permissive", "bsd"),
    ("ISC", "permissive", "isc"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:zero|cc0))"),
    ("Unlicense", "public_domain", "unlicense"),
    *(
        (
            f"CC-BY{variant}{version}",
            category,
            f"{_CREATIVE_COMMONS_PATTERN}{variant_pattern}{version_pattern}",
        )
        for variant, category, variant_pattern in (
            ("-NC-ND", "noncommercial", f" {_NC} {_ND}"),
            ("-NC-SA", "noncommercial", f" {_NC} {_SA}"),
            ("-NC", "noncommercial", f" {_NC}"),
            ("-ND", "no_derivatives", f" {_ND}"),
            ("-SA", "copyleft", f" {_SA}"),
            ("", "permissive", ""),
        )
        for version, version_pattern in (
            ("-4.0", "(?: license)? 4 0"),
            ("-3.0", "(?: license)? 3 0"),
            ("", ""),
        )
    ),
)

# Each sentence is assigned the ID of the first pattern that matches anywhere in it.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-no-endorsement": "used to endorse or promote products derived from this software without .{0,40}permission",
    "unlicense-dedication": "this is free and unencumbered software released into the public domain",
    **{
        f"under-{name}": _LICENSED_UNDER_PATTERN + pattern
        for name, _, pattern in _LICENSE_STATEMENTS
    },
    "public-domain": "(?<!not |never )(?:is in|(?:released|placed) in(?:to)?|dedicated to) the public domain",
    "as-is": "software is provided (?:by .{0,80})?as is .{0,60}warrant(?:y|ies)",
    "rights-reserved": "all rights reserved",
}

# Rules are applied in order, and each consumes the sentences it matches. This keeps BSD-3-Clause from matching as
# BSD-2-Clause, and an "all rights reserved" at the start of a licence text from being classified as proprietary.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-no-endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary as-is",
    ),
    LicenseRule("BSD", "permissive", "rights-reserved? bsd-grant bsd-source"),
    LicenseRule("MIT", "permissive", "rights-reserved? mit-grant mit-keep-notice"),
    LicenseRule("MIT-0", "permissive", "rights-reserved? mit-grant as-is"),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-grant as-is"),
    LicenseRule("Unlicense", "public_domain", "unlicense-dedication"),
    *(
        LicenseRule(name, category, f"under-{name}")
        for name, category, _ in _LICENSE_STATEMENTS
    ),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
