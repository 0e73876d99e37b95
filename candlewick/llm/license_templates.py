"""Templates for license detection: license names, short references and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text that identifies the license ``label``.

    ``tolerance`` is the maximum word-level edit distance from ``text``, as a fraction of its word
    count. A match must contain all ``key_phrases`` exactly. ``weight`` is the score of an exact
    match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    tolerance: float = 0.0
    weight: float = 0.5


def _make_notice_template(label: str, text: str, *key_phrases: str) -> Template:
    return Template(label, text, key_phrases, tolerance=0.2, weight=1.0)


# License family names. A match means the license is mentioned, not necessarily that it applies.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_CREATIVE_COMMONS = [
    f"cc-by{terms}-{version}"
    for terms in ("", "-sa", "-nd", "-nc", "-nc-sa", "-nc-nd")
    for version in ("3.0", "4.0")
]

# SPDX identifiers of the licenses that have a notice below.
_SPDX_IDS = (
    "agpl-3.0",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "gpl-2.0",
    "gpl-3.0",
    "isc",
    "lgpl-2.1",
    "lgpl-3.0",
    "mit",
    "mpl-2.0",
    "unlicense",
)

# Short statements that reference a specific license version or reserve all rights.
REFERENCES = tuple(
    Template(label, text, weight=0.8)
    for label, text in [
        ("all-rights-reserved", "All rights reserved"),
        ("apache-2.0", "Apache License, Version 2.0"),
        ("cc0-1.0", "CC0 1.0"),
        ("gpl-2.0", "GNU General Public License, version 2"),
        ("gpl-3.0", "GNU General Public License, version 3"),
        ("mit", "under the MIT License"),
        *[(name, name) for name in _CREATIVE_COMMONS],
        *[(name, f"SPDX-License-Identifier: {name}") for name in _SPDX_IDS],
    ]
)

# Standard notices published by each license's steward for inclusion in licensed works.
NOTICES = (
    *[
        _make_notice_template(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version {version} of the "
            f"License, or (at your option) any later version.",
            name,
            f"version {version} of the License",
        )
        for label, name, version in [
            ("agpl-3.0", "GNU Affero General Public License", "3"),
            ("gpl-2.0", "GNU General Public License", "2"),
            ("gpl-3.0", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3.0", "GNU Lesser General Public License", "3"),
        ]
    ],
    _make_notice_template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0",
        "may not use",
    ),
    *[
        _make_notice_template(
            label,
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met: 1. Redistributions of "
            "source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. 2. Redistributions in binary form must reproduce the above "
            "copyright notice, this list of conditions and the following disclaimer in the "
            f"documentation and/or other materials provided with the distribution. {ending}",
            "are permitted",
            key_phrase,
        )
        for label, ending, key_phrase in [
            (
                "bsd-2-clause",
                "THIS SOFTWARE IS PROVIDED",
                "distribution. THIS SOFTWARE",
            ),
            (
                "bsd-3-clause",
                "3. Neither the name of the copyright holder nor the names of its contributors may "
                "be used to endorse or promote products derived from this software without "
                "specific prior written permission.",
                "endorse or promote",
            ),
        ]
    ],
    _make_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        "with or without fee is hereby granted",
    ),
    _make_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        "is hereby granted, free of charge",
        "without restriction",
    ),
    _make_notice_template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        "Mozilla Public License, v. 2.0",
    ),
    _make_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        "into the public domain",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *REFERENCES, *NOTICES)
