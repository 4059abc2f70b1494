"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

# Short names and standard notices, taken from the license texts.
_NOTICES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation, either"
        " version 3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "provided with the distribution. THIS SOFTWARE IS PROVIDED",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "may be used to endorse or promote products derived from this software without specific"
        " prior written permission",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License as published by the Free Software Foundation; either"
        " version 2.1",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either"
        " version 3",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software',
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
# Creative Commons license conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_LICENSE_VARIANTS = _NOTICES | {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"Creative Commons {name} {version}",
    ]
    for code, name in _CREATIVE_COMMONS.items()
    for version in ("3.0", "4.0")
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx_id, variant)
        for spdx_id, variants in _LICENSE_VARIANTS.items()
        for variant in variants
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _NOTICES),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
