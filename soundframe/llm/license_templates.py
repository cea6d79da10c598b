"""Texts by which common licences are given or declared, under their SPDX names."""

from __future__ import annotations

from pathlib import Path

PHRASES = ["under the {}", "under {}", "under a {}", "under the terms of the {}", "License: {}"]

NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2", "Apache-2.0"],
    "Artistic-1.0-Perl": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2", "GFDL 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3", "GFDL 1.3"],
    "GPL-1.0-or-later": ["GNU General Public License"],
    "ISC": ["ISC License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}

GNU = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "Affero General Public License", ["3"]),
]
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, {}"
)

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
REGIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

NOTICES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("all-rights-reserved", "All rights reserved."),
]

# The Affero licence is the GNU GPL with another title and this section.
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge.
"""


def affero(gpl: str) -> str:
    start, end = gpl.index("  13. Use with"), gpl.index("  14. Revised")
    return (gpl[:start] + AFFERO_SECTION + gpl[end:]).replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")


def license_templates() -> list[tuple[str, str]]:
    """``(name, text)`` of full licences, of the notices that projects put into files, and of short declarations."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    texts["AGPL-3.0"] = affero(texts["GPL-3.0"])
    names = [(license_id, name) for license_id, found in NAMES.items() for name in found]
    notices = [*NOTICES]
    for short, long, versions in GNU:
        for v in versions:
            license_id = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            forms = ["GNU {1}, version {2}", "GNU {1} v{2}", "GNU {1} {2}", "GNU {0} version {2}", "{0} {2}", "{0}v{2}"]
            names += [(license_id, f.format(short, long, n)) for f in forms for n in dict.fromkeys([v, license_id.split("-")[1]])]
            for terms in (f"either version {v} of the License, or (at your option) any later version.", f"version {v} of the License."):
                notices.append((license_id, GNU_NOTICE.format(long, terms)))
    for short, long in CREATIVE_COMMONS.items():
        for v, region in REGIONS.items():
            forms = [f"Creative Commons {long} {v} {region} License", f"Creative Commons {long} {v}", f"CC {short} {v}"]
            names += [(f"CC-{short}-{v}", name) for name in forms]
    identifiers = [(i, f"SPDX-License-Identifier: {i}") for i in sorted({i for i, _ in names} | set(texts))]
    return [*texts.items(), *notices, *identifiers, *((i, p.format(name)) for i, name in names for p in PHRASES)]
