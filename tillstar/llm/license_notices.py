"""Licence names and notice text used as training data and matching templates for the licence scan."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's known names and distinctive clauses from its standard text."""

    names: tuple[str, ...]
    clauses: tuple[str, ...] = ()


def _build_creative_commons_family(code: str, *titles: str) -> LicenseFamily:
    names = (
        f"CC {code}",
        f"creativecommons.org/licenses/{code}",
        *(f"Creative Commons {title}" for title in titles),
    )
    return LicenseFamily(names)


def _build_gnu_family(code: str, title: str) -> LicenseFamily:
    short_names = (
        f"GNU {code}",
        f"{code} license",
        f"{code}-2.0",
        f"{code}-2.1",
        f"{code}-3.0",
        f"{code}v2",
        f"{code}v3",
    )
    grant_clause = (
        f"you can redistribute it and/or modify it under the terms of the GNU {title}"
    )
    return LicenseFamily((f"GNU {title}", *short_names), (grant_clause,))


# Public licence names, SPDX identifiers and opening clauses, using the publishers' wording.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "License: MIT",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Licence", "Apache Software License", "Apache-2.0"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "License: ISC",
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "GPL": _build_gnu_family("GPL", "General Public License"),
    "LGPL": _build_gnu_family("LGPL", "Lesser General Public License"),
    "AGPL": _build_gnu_family("AGPL", "Affero General Public License"),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family(
        "BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"
    ),
    "CC-BY-NC": _build_creative_commons_family(
        "BY-NC", "Attribution-NonCommercial", "Attribution-Non Commercial"
    ),
    "CC-BY-ND": _build_creative_commons_family(
        "BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"
    ),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "released into the public domain",
            "dedicated to the public domain",
            "This work is in the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ),
    ),
}

VERSION_SUFFIXES = (
    "",
    "",
    "",
    " 4.0",
    " 3.0",
    ", Version 2.0",
    ", version 3",
    " v2 or later",
    " 4.0 International License",
)

# Sentences that grant the named licence.
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Released under {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is published under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {}.",
    "Except where otherwise noted, content on this site is provided under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Sentences that mention a licence without granting it.
MENTION_TEMPLATES = (
    "The {} is popular among developers.",
    "Critics argue that the {} is hard to read.",
    "What is the difference between the {} and other licenses?",
    "This work is not licensed under the {}.",
    "We compared the {} with several alternatives.",
    "A talk about the history of the {} was given last year.",
    "Should I choose the {} for my project?",
    "the {}",
    "and the {}",
)

# Negative examples: licences outside the supported families, and legal-sounding sentences that grant no licence.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License",
    "European Union Public Licence",
    "Artistic License",
    "Open Font License",
    "Open Government Licence",
    "GNU Free Documentation License",
    "same license as the original",
    "commercial license agreement",
)
HARD_NEGATIVES = (
    "The general public may apply for a driving license.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "The prisoner was released under the supervision of the court.",
    "The pub is licensed under the local act.",
    "The Apache helicopter was shown to the public.",
    "She studied at MIT and works on free software.",
    "Permission is granted to leave early.",
    "The domain was sold by a creative agency.",
)
