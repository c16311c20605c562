"""Default templates for the licence scan: notices and full texts of common licences."""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A reference text for a licence, labelled with its SPDX identifier where one exists.

    Short notices are mostly generic wording, so a passage must contain every bigram of ``naming`` to match.
    """

    licence: str
    category: str
    text: str
    naming: str = ""


# Standard texts of short licences, and the recommended headers of longer ones.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. {third_clause} THIS SOFTWARE IS
PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
the {name} for more details."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""

# Identifier, full name and version of the GNU licences.
_GNU_LICENCES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Short name, full name and category of the Creative Commons licences.
_CREATIVE_COMMONS_LICENCES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def build_licence_templates(
    licence: str, category: str, *names: str, full_text: str | None = None
) -> list[LicenceTemplate]:
    """Build the templates for one licence: its SPDX tag, standard notices for each name, and its full text if given."""
    spdx_tag = (f"SPDX-License-Identifier: {licence}", f"Identifier: {licence}")
    notices = [
        (f"Licensed under {prefix}{name}", name)
        for name in names
        for prefix in ("", "the terms of ")
    ]
    full_texts = [(full_text, "")] if full_text else []
    return [
        LicenceTemplate(licence, category, text, required_phrase)
        for text, required_phrase in (spdx_tag, *notices, *full_texts)
    ]


def _build_common_templates() -> tuple[LicenceTemplate, ...]:
    templates = [
        *build_licence_templates(
            "MIT", "permissive", "the MIT License", full_text=_MIT_TEXT
        ),
        *build_licence_templates(
            "ISC", "permissive", "the ISC License", full_text=_ISC_TEXT
        ),
        *build_licence_templates(
            "Apache-2.0",
            "permissive",
            "the Apache License, Version 2.0",
            full_text=_APACHE_NOTICE,
        ),
        *build_licence_templates(
            "Apache-2.0",
            "permissive",
            "the Apache License 2.0",
            "the Apache 2.0 License",
        ),
        *build_licence_templates(
            "MPL-2.0",
            "copyleft",
            "the Mozilla Public License 2.0",
            full_text=_MOZILLA_NOTICE,
        ),
        *build_licence_templates("GPL", "copyleft", "the GNU General Public License"),
        *build_licence_templates(
            "Unlicense", "public_domain", "the Unlicense", full_text=_UNLICENSE_TEXT
        ),
        *build_licence_templates("CC0-1.0", "public_domain", "CC0 1.0"),
        LicenceTemplate(
            "All-Rights-Reserved",
            "proprietary",
            "All rights reserved.",
            "All rights reserved",
        ),
    ]
    # Other long licences are detected by their closing notice. These two have none, so load their full texts.
    for licence, category in (("LGPL-3.0", "copyleft"), ("CC0-1.0", "public_domain")):
        licence_file = resources.files(__package__) / "licence_texts" / f"{licence}.txt"
        templates.append(
            LicenceTemplate(licence, category, licence_file.read_text(encoding="utf-8"))
        )
    for n_clauses, third_clause in ((2, ""), (3, _BSD_THIRD_CLAUSE)):
        name = f"the BSD {n_clauses}-Clause License"
        text = _BSD_TEXT.format(third_clause=third_clause)
        templates += build_licence_templates(
            f"BSD-{n_clauses}-Clause", "permissive", name, full_text=text
        )
    for licence, name, version in _GNU_LICENCES:
        names = f"the {name}, version {version}", f"the {name} v{licence[-3:]}"
        templates += build_licence_templates(
            licence,
            "copyleft",
            *names,
            full_text=_GNU_NOTICE.format(name=name, version=version),
        )
    for short_name, name, category in _CREATIVE_COMMONS_LICENCES:
        for version in ("3.0", "4.0"):
            names = f"CC {short_name} {version}", f"a Creative Commons {name} {version}"
            templates += build_licence_templates(
                f"CC-{short_name}-{version}", category, *names
            )
    return tuple(dict.fromkeys(templates))


COMMON_TEMPLATES = _build_common_templates()
