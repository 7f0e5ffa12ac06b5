"""Text templates for common licences and licence notices, labelled with their SPDX identifiers.

Templates cover both full licence texts and the notices that apply a licence to a work. Long texts are stored as files
in ``license_texts``. Licences in ``_SIGNATURES`` have no full text here: they match the template of a similar licence
and are then identified by name.
"""

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


class Phrase(Template):
    """A template that must match word for word, but may appear anywhere in a sentence."""


class Signature(Phrase):
    """A phrase in which a licence text names itself. It overrides the licence of a matched passage containing it."""


# Full name and version of each GNU licence.
_GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Creative Commons condition combinations, followed by each version's jurisdiction label and spelling of "ND".
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-{nd}",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-{nd}",
}
_CC_VERSIONS = {
    "2.0": ("Generic", "NoDerivs"),
    "2.5": ("Generic", "NoDerivs"),
    "3.0": ("Unported", "NoDerivs"),
    "4.0": ("International", "NoDerivatives"),
}
_OR_LATER = [
    "or later",
    "or any later version",
    "or (at your option) any later version",
]

# The names used for each licence in one-sentence notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT No Attribution License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSD-4-Clause": ["the BSD 4-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    **{
        f"{base_id}-only": [
            f"the {name}, version {version}",
            f"the {name} v{base_id[-3:]}",
        ]
        for base_id, (name, version) in _GNU.items()
    },
    **{
        f"{base_id}-or-later": [
            f"the {name}, version {version} {suffix}" for suffix in _OR_LATER
        ]
        + [f"the {name} v{base_id[-3:]} or later"]
        for base_id, (name, version) in _GNU.items()
    },
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {conditions.format(nd=nd)} {version} {jurisdiction} License",
        ]
        for code, conditions in _CC_CONDITIONS.items()
        for version, (jurisdiction, nd) in _CC_VERSIONS.items()
    },
}
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "This project is licensed under",
]
# The words directly before the licence name in a notice, regardless of how the notice begins.
_NOTICE_CONNECTORS = ["under", "under the terms of"]
_SIGNATURES = {
    "AGPL-3.0-only": '"This License" refers to version 3 of the GNU Affero General Public License',
    "CC-BY-4.0": "this Creative Commons Attribution 4.0 International Public License",
    "CC-BY-NC-4.0": "this Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "CC-BY-ND-4.0": "this Creative Commons Attribution-NoDerivatives 4.0 International Public License",
    "CC-BY-NC-SA-4.0": "this Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License",
    "CC-BY-NC-ND-4.0": "this Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, {versions}."""
# Version clauses that can end a GNU header, each paired with its SPDX identifier suffix.
_GNU_VERSIONS = [
    (
        "or-later",
        "either version {} of the License, or (at your option) any later version",
    ),
    ("or-later", "either version {}, or any later version"),
    ("only", "version {} of the License"),
    ("only", "version {}"),
]

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD.format(third_clause="")),
    Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    Template("Apache-2.0", _APACHE_HEADER),
    *(
        Template(
            f"{base_id}-{suffix}",
            _GNU_HEADER.format(work=work, name=name, versions=clause.format(version)),
        )
        for base_id, (name, version) in _GNU.items()
        for suffix, clause in _GNU_VERSIONS
        for work in ("program", "library")
    ),
    *(
        Template(
            f"{base_id}-only",
            _GNU_HEADER.format(
                work="program", name=f"{name} version {version}", versions=""
            ),
        )
        for base_id, (name, version) in _GNU.items()
    ),
    Template("MPL-2.0", _MPL_HEADER),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        Template(license, f"{prefix} {name}.")
        for license, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        Template(license, f"SPDX-License-Identifier: {license}")
        for license in _LICENSE_NAMES
    ),
    *(
        Phrase(license, f"{connector} {name}")
        for license, names in _LICENSE_NAMES.items()
        for name in names
        for connector in _NOTICE_CONNECTORS
    ),
    *(Signature(license, text) for license, text in _SIGNATURES.items()),
    *sorted(
        Template(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in (files(__package__) / "license_texts").iterdir()
        if file.name.endswith(".txt")
    ),
)
