"""Catalog of name and notice templates for common licenses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    text: str


# Names and standard notices of software licenses, keyed by (SPDX identifier, terms).
_NOTICES = {
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    ("MIT", "permissive"): (
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("BSD-2-Clause", "permissive"): (
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    ("ISC", "permissive"): (
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("BSL-1.0", "permissive"): ("Boost Software License, Version 1.0",),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    ("EPL-2.0", "copyleft"): (
        "Eclipse Public License 2.0",
        "Eclipse Public License v. 2.0",
    ),
    ("Unlicense", "public-domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "public-domain"): ("CC0 1.0",),
}

# GNU licenses as (identifier, name, version).
_GNU = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Creative Commons licenses as (abbreviation, name, terms).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)


def _common_licenses() -> tuple[LicenseTemplate, ...]:
    notices = dict(_NOTICES)
    for identifier, name, version in _GNU:
        notices[identifier, "copyleft"] = (
            f"GNU {name} Public License, version {version}",
            f"GNU {name} Public License v{version}",
        )
    # The standard GNU license headers are too similar to distinguish, so they share one template.
    notices["GPL-family", "copyleft"] = (
        "General Public License as published by the Free Software Foundation",
    )
    for abbreviation, name, terms in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            notices[f"CC-{abbreviation}-{version}", terms] = (
                f"CC {abbreviation} {version}",
                f"Creative Commons {name} {version}",
            )
    spdx_tags = [
        LicenseTemplate(identifier, terms, f"SPDX-License-Identifier: {identifier}")
        for identifier, terms in notices
        if not identifier.startswith(("CC", "GPL-family"))
    ]
    notices["All-Rights-Reserved", "reserved"] = ("All rights reserved.",)
    return (
        *(
            LicenseTemplate(*key, text)
            for key, texts in notices.items()
            for text in texts
        ),
        *spdx_tags,
    )


COMMON_LICENSES = _common_licenses()
