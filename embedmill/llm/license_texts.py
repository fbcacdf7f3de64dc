"""Reference texts of licences and standard licence notices, by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources

# In a long licence, this line is followed by instructions for applying it, which many copies omit.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {kind} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Each entry is (SPDX identifier, titles that may precede the text, licence text).
LICENSE_TEXTS = [
    ("MIT", ["MIT License", "The MIT License", "The MIT License (MIT)"], _MIT),
    ("BSD-2-Clause", ["BSD 2-Clause License"], _BSD.format(third_clause="")),
    (
        "BSD-3-Clause",
        ["BSD 3-Clause License"],
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    ("ISC", ["ISC License", "The ISC License"], _ISC.format(condition=_ISC_CONDITION)),
    ("0BSD", ["BSD Zero Clause License", "Zero-Clause BSD"], _ISC.format(condition="")),
    ("Zlib", ["zlib License"], _ZLIB),
    ("Apache-2.0", [], _APACHE_HEADER),
    ("Apache-2.0", [], _APACHE_HEADER.partition("\n\n")[0]),
    ("GPL-2.0-or-later", [], _GNU_HEADER.format(kind="General", version=2)),
    ("GPL-3.0-or-later", [], _GNU_HEADER.format(kind="General", version=3)),
    ("LGPL-3.0-or-later", [], _GNU_HEADER.format(kind="Lesser General", version=3)),
    ("AGPL-3.0-or-later", [], _GNU_HEADER.format(kind="Affero General", version=3)),
    ("MPL-2.0", [], _MPL_HEADER),
    (
        "Unlicense",
        [],
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", [], "All rights reserved."),
]

# A one-line notice consists of a subject, verb, connector and name: "Released under the MIT License".
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
]
NOTICE_VERBS = ["licensed", "released", "distributed", "available"]
NOTICE_CONNECTORS = ["under", "under the", "under the terms of the"]
NOTICE_NAMES = {
    "MIT": ["MIT", "MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache 2.0", "Apache 2.0 License", "Apache License, Version 2.0"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License, Version 2.0"],
    "GPL-2.0-only": ["GPLv2", "GNU General Public License, version 2"],
    "GPL-3.0-only": ["GPLv3", "GNU General Public License, version 3"],
    "LGPL-2.1-only": ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["LGPLv3", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["AGPLv3", "GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    **{
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"Creative Commons {terms} 4.0 International License",
            f"a Creative Commons {terms} 4.0 International License",
        ]
        for code, terms in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
    },
}


def iter_long_license_texts() -> Iterator[tuple[str, str]]:
    """Yield variants of each licence in `long_licenses`: verbatim, single-line and terms only."""
    for file in resources.files(__package__).joinpath("long_licenses").iterdir():
        text = file.read_text("utf-8")
        terms, end_marker, _ = text.partition(END_OF_TERMS)
        for variant in dict.fromkeys(
            [text, " ".join(text.split()), terms, terms + end_marker]
        ):
            yield file.name.removesuffix(".txt"), variant
