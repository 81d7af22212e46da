"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text passage that identifies a license. ``license`` is the SPDX identifier where one exists."""

    license: str
    text: str


# Short notices and the opening passages of published license texts and standard headers.
_LICENSE_PASSAGES = {
    "All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "MIT": [
        "Released under the MIT License",
        "under the MIT License",
        "under the terms of the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "under the Apache 2.0 License",
        "under the Apache License 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": [
        "under the BSD 2-Clause License",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer""",
    ],
    "BSD-3-Clause": [
        "under the BSD 3-Clause License",
        """nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission""",
    ],
    "ISC": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": [
        "Eclipse Public License v2.0",
        "Eclipse Public License 2.0",
        "Eclipse Public License v. 2.0",
    ],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
}

# GNU license families and their versions.
_GNU_FAMILIES = {
    "GPL": ("General", ["2", "3"]),
    "LGPL": ("Lesser General", ["2.1", "3"]),
    "AGPL": ("Affero General", ["3"]),
}

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def _build_gnu_templates(family: str, name: str, version: str) -> list[Template]:
    variants = [
        f"GNU {name} Public License, version {version}",
        f"GNU {name} Public License v{version}",
        f"GNU {name} Public License v{float(version)}",
        f"""under the terms of the GNU {name} Public License as published by the Free Software Foundation, either
        version {version} of the License""",
    ]
    return [
        Template(f"{family}-{float(version)}", text) for text in dict.fromkeys(variants)
    ]


def _build_cc_templates(combination: str, version: str) -> list[Template]:
    full_name = "-".join(
        _CC_CONDITIONS[condition] for condition in combination.split("-")
    )
    variants = [
        f"CC {combination} {version}",
        f"Creative Commons {full_name} {version}",
    ]
    if "ND" in combination:
        variants.append(variants[-1].replace("NoDerivatives", "NoDerivs"))
    return [Template(f"CC-{combination}-{version}", text) for text in variants]


_NOTICES = (
    *(
        Template(license_id, text)
        for license_id, texts in _LICENSE_PASSAGES.items()
        for text in texts
    ),
    *(
        template
        for family, (name, versions) in _GNU_FAMILIES.items()
        for version in versions
        for template in _build_gnu_templates(family, name, version)
    ),
    *(
        template
        for combination in _CC_COMBINATIONS
        for version in ("2.0", "3.0", "4.0")
        for template in _build_cc_templates(combination, version)
    ),
)
_SPDX_IDENTIFIERS = sorted(
    {notice.license for notice in _NOTICES} - {"All-Rights-Reserved"}
)

TEMPLATES = (
    *_NOTICES,
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
)
