"""Built-in license reference data: full texts, standard headers and one-line notices.

Custom licenses, such as an organization's own, can be passed to ``licenses.scan_licenses`` as a
DataFrame.
"""

from __future__ import annotations

import itertools

# License and header texts by SPDX identifier, without the title and copyright line.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

TEXTS = {
    "0BSD": _ISC.format(""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "ISC": _ISC.format(_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# The ``licenses.canonical_digest`` of each long license's official text. A second entry covers the
# text up to "END OF TERMS AND CONDITIONS", without the appendix on how to apply the license.
FULL_TEXT_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "BSD-3-Clause",
        "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
    ),
    ("CC0-1.0", "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a"),
    ("GFDL-1.2", "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"),
    ("GFDL-1.3", "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47"),
    ("GPL-1.0", "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8"),
    ("GPL-1.0", "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "09fb4a195c833a43053ea9dffa72534a6b514ad2697c7e30e5968ed889e3682b"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)

# Maps each license ID to its category and the aliases used in titles and notices.
_LICENSE_NAMES = {
    "0BSD": ("permissive", ["BSD Zero Clause License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "Artistic-1.0-Perl": ("copyleft", ["Artistic License"]),
    "BSD-2-Clause": ("permissive", ["Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["New BSD License"]),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-NC-ND-4.0": ("restricted", []),
    "CC-BY-NC-SA-4.0": ("restricted", []),
    "CC-BY-ND-4.0": ("restricted", []),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC0-1.0": ("permissive", ["CC0", "CC0 1.0 Universal"]),
    "GFDL-1.2": ("copyleft", ["GNU Free Documentation License, version 1.2"]),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "GPL-1.0": ("copyleft", ["GNU General Public License, version 1"]),
    "GPL-2.0": ("copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    "ISC": ("permissive", []),
    "LGPL-2.0": ("copyleft", ["GNU Library General Public License, version 2"]),
    "LGPL-2.1": ("copyleft", ["GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    "MIT": ("permissive", ["MIT License (MIT)"]),
    "MPL-1.1": ("copyleft", ["Mozilla Public License, Version 1.1"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    ),
    "Unlicense": ("permissive", []),
}

# Fragments that are combined to generate one-line notices.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_GRANT_PHRASES = (
    "available under",
    "distributed under",
    "licensed under",
    "released under",
)
_ARTICLES = ("", "a", "the")


def known_license_texts() -> list[tuple[str, str, str]]:
    """Return a (license ID, category, text) tuple for every known license text and notice."""
    rows = [("LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved.")]
    for license_id, (category, aliases) in _LICENSE_NAMES.items():
        names = [license_id, f"{license_id} License", *aliases]
        texts = [f"SPDX-License-Identifier: {license_id}"]
        texts += map(
            " ".join, itertools.product(_SUBJECTS, _GRANT_PHRASES, _ARTICLES, names)
        )
        if license_id in TEXTS:
            titles = ["", *names, *(f"The {name}" for name in names)]
            texts += (f"{title}\n\n{TEXTS[license_id]}" for title in titles)
        rows += ((license_id, category, text) for text in texts)
    return rows


def known_digests() -> list[tuple[str, str, str]]:
    """Return a (license ID, category, digest) tuple for each entry in ``FULL_TEXT_DIGESTS``."""
    return [
        (license_id, _LICENSE_NAMES[license_id][0], digest)
        for license_id, digest in FULL_TEXT_DIGESTS
    ]
