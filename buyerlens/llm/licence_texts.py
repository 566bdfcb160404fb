"""Texts, standard headers and short notices of common licences, as they stand in files."""

from __future__ import annotations

from importlib.resources import files

#: How texts name a licence in a sentence. Close relatives and versions must all be here, or one passes for another.
NAMES: list[tuple[str, str]] = [
    *((f"Apache-{v}", f"Apache License, Version {v}") for v in ("1.0", "1.1", "2.0")),
    ("Apache-2.0", "Apache 2.0 License"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("Unlicense", "Unlicense"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSD", "BSD License"),
    *((f"BSD-{n}-Clause", f"BSD {n}-Clause License") for n in (2, 3, 4)),
    *((f"BSD-{n}-Clause", f"{n}-Clause BSD License") for n in (2, 3, 4)),
    ("GPL", "GNU General Public License"),
    *((f"GPL-{v}.0", f"GNU General Public License, version {v}") for v in (1, 2, 3)),
    *((f"GPL-{v}.0", f"GNU GPL v{v}") for v in (1, 2, 3)),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL-2.0", "GNU Library General Public License, version 2"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    *((f"LGPL-{v}", f"GNU LGPL v{v}") for v in ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU AGPL v3"),
    *((f"GFDL-{v}", f"GNU Free Documentation License, Version {v}") for v in ("1.1", "1.2", "1.3")),
    *((f"MPL-{v}", f"Mozilla Public License, version {v}") for v in ("1.0", "1.1", "2.0")),
    *((f"EPL-{v}", f"Eclipse Public License, version {v}") for v in ("1.0", "2.0")),
    *((f"CDDL-{v}", f"Common Development and Distribution License, version {v}") for v in ("1.0", "1.1")),
    *((f"Artistic-{v}", f"Artistic License {v}") for v in ("1.0", "2.0")),
    *((f"OFL-{v}", f"SIL Open Font License, Version {v}") for v in ("1.0", "1.1")),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
]
#: Sentences that name a licence.
SENTENCES = [f"{start} under the {{}}" for start in ("Licensed", "This work is licensed", "Released", "Distributed", "Available")]

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
PORTS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

_GNU_HEADER = """This {what} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation{stop} either version {version} of the License, or (at your option) any later
    version."""


def _gnu_header(version: str, name: str, what: str = "program") -> str:
    mark, stop = (":", ",") if version == "3" else (";", ";")
    return _GNU_HEADER.format(what=what, mark=mark, name=name, stop=stop, version=version)


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_ADVERTISING = """ {}All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization."""
_BSD_NAMES = """ {}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
    LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
    EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = {
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NAMES,
    "BSD-4-Clause": _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES,
}


def _bsd(text: str, numbered: bool) -> str:
    return text.format(*(f"{n}. " if numbered else "" for n in range(1, 5)))


_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_DISCLAIMER = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
    AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
    THIS SOFTWARE."""

#: Short licences and the headers that files carry.
HEADERS: list[tuple[str, str]] = [
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
        FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    ("ISC", _ISC_GRANT),
    ("ISC", _ISC_GRANT + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT.partition(", provided")[0] + "." + _ISC_DISCLAIMER),
    *((name, _bsd(text, numbered)) for name, text in _BSD.items() for numbered in (False, True)),
    *((name, _bsd(text + _BSD_DISCLAIMER, numbered)) for name, text in _BSD.items() for numbered in (False, True)),
    (
        "Zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
        any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
        is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
        original software. 3. This notice may not be removed or altered from any source distribution.""",
    ),
    *((f"GPL-{v}.0", _gnu_header(v, "General Public License")) for v in "123"),
    *(("LGPL-2.0", _gnu_header("2", "Library General Public License", what)) for what in ("program", "library")),
    *((f"LGPL-{v}", _gnu_header(v.removesuffix(".0"), "Lesser General Public License", w)) for v in ("2.1", "3.0") for w in ("program", "library")),
    ("AGPL-3.0", _gnu_header("3", "Affero General Public License")),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    (
        "EPL-1.0",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
        which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html""",
    ),
    (
        "EPL-2.0",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at https://www.eclipse.org/legal/epl-2.0/""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work.""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to
        this software to the public domain worldwide. This software is distributed without any warranty.""",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
]


def _creative_commons() -> list[tuple[str, str]]:
    made = []
    for short, name in CREATIVE_COMMONS.items():
        for version, port in PORTS.items():
            licence = f"CC-{short}-{version}"
            made.append((licence, f"Licensed under CC {short} {version}."))
            made.append((licence, f"This work is licensed under a Creative Commons {name} {version} {port} License."))
    return made


def _whole_texts() -> list[tuple[str, str]]:
    found = sorted(files("buyerlens.llm").joinpath("whole_licences").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in found if file.name.endswith(".txt")]


def _notices() -> list[tuple[str, str]]:
    made = [(licence, sentence.format(name)) for licence, name in NAMES for sentence in SENTENCES]
    made += HEADERS + _creative_commons() + _whole_texts()
    return made + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in made})]


#: Licences and the texts by which they are known.
LICENCE_NOTICES: list[tuple[str, str]] = _notices()
