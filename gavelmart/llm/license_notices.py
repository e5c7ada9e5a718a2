"""Default phrases, identifiers and templates for license scans, as (label, text) pairs."""

from collections.abc import Iterator

# Phrases that match wherever their words appear consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Creative Commons license conditions, their valid combinations, and versions.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_LICENSES = ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Full name and versions of each GNU license family.
_GNU_LICENSES = {
    "agpl": ("GNU Affero General Public License", ["3"]),
    "gpl": ("GNU General Public License", ["2", "3"]),
    "lgpl": ("GNU Lesser General Public License", ["2.1", "3"]),
}

# SPDX identifier prefix for each label.
_SPDX = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "bsl-1": "BSL-1.0",
    "cc0": "CC0-1.0",
    "epl-1": "EPL-1.0",
    "epl-2": "EPL-2.0",
    "gfdl": "GFDL",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}


def _creative_commons_names() -> Iterator[tuple[str, str]]:
    for code in _CC_LICENSES:
        conditions = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        for version in _CC_VERSIONS:
            full_name = (
                conditions
                if version == "4.0"
                else conditions.replace("Derivatives", "Derivs")
            )
            yield f"cc-{code}", f"CC {code} {version}"
            yield f"cc-{code}", f"Creative Commons {full_name} {version}"
            yield f"cc-{code}", f"creativecommons.org/licenses/{code}/{version}"


def _gnu_names() -> Iterator[tuple[str, str]]:
    for family, (name, versions) in _GNU_LICENSES.items():
        yield family, name
        for version in versions:
            yield f"{family}-{version}", f"{name}, version {version}"
            yield f"{family}-{version}", f"{name} v{version}"


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            grant = (
                "This program is free software: you can redistribute it and/or modify it under the"
                f" terms of the [{name}] as published by the Free Software Foundation, either"
                f" [version {version} of] the License, or (at your option) any later version."
            )
            disclaimer = (
                "This program is distributed in the hope that it will be useful, but WITHOUT ANY"
                " WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A"
                f" PARTICULAR PURPOSE. See the {name} for more details."
            )
            yield f"{family}-{version}", grant
            yield f"{family}-{version}", f"{grant} {disclaimer}"


# License names. These are too short for fuzzy matching, so they must match word for word.
IDENTIFIERS = (
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Apache License 2.0"),
    ("bsl-1", "Boost Software License, Version 1.0"),
    ("cc0", "CC0 1.0"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("mit", "MIT License"),
    ("mpl-2", "Mozilla Public License, Version 2.0"),
    *_creative_commons_names(),
    *_gnu_names(),
    *((label, f"SPDX-License-Identifier: {name}") for label, name in _SPDX.items()),
)

_APACHE_GRANT = (
    'Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:"
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction,"
)

# Standard notices of common licenses, plus opening sentences that often appear on their own. Words
# in square brackets distinguish a license from similar ones, so they are required for a match.
TEMPLATES = (
    ("apache-2", _APACHE_GRANT),
    (
        "apache-2",
        f"{_APACHE_GRANT} You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License.",
    ),
    ("bsd", _BSD_GRANT),
    (
        "bsd",
        f"{_BSD_GRANT} Redistributions of source code must retain the above copyright notice, this"
        " list of conditions and the following disclaimer. Redistributions in binary form must"
        " reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission.",
    ),
    (
        "cc0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related"
        " and neighboring rights to this software to the [public domain] worldwide.",
    ),
    (
        "epl-2",
        "This program and the accompanying materials are made available under the terms of the"
        " [Eclipse Public License 2.0] which is available at",
    ),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU [Free Documentation] License, Version 1.3 or any later version published by the"
        " Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no"
        " Back-Cover Texts.",
    ),
    *_gnu_notices(),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("mit", _MIT_GRANT),
    (
        "mit",
        f"{_MIT_GRANT} including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,"
        " either in source code form or as a compiled binary, for any purpose, commercial or"
        " non-commercial, and by any means.",
    ),
    (
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event"
        " will the authors be held liable for any damages arising from the use of this software."
        " Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to alter it and redistribute it freely, subject to the"
        " following restrictions:",
    ),
)
