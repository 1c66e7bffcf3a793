"""The default licence catalogue for licence scans, keyed by SPDX identifier."""

from __future__ import annotations

from itertools import product

# The full text of short public licences, and the standard headers of long ones, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version.
"""
LICENCE_TEXTS = {
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GPL_GRANT.format(2),
    "GPL-3.0-or-later": _GPL_GRANT.format(3),
    "ISC": _ISC,
    "MIT": _MIT,
    "LicenseRef-all-rights-reserved": "All rights reserved.",
}

# Licence aliases used in titles and notices.
_GNU_NAMES = {
    "GPL": ("GNU General Public License", "2.0", "3.0"),
    "LGPL": ("GNU Lesser General Public License", "2.1", "3.0"),
    "AGPL": ("GNU Affero General Public License", "3.0"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_OTHER_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD License"],
    "BSD-3-Clause": ["New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}

# The parts of a one-line notice that precede the licence's name.
_SUBJECTS = ("", "This work is", "This software is", "This project is", "Text is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")


def _licence_aliases() -> dict[str, list[str]]:
    aliases = {
        licence: [licence, f"{licence} License", *extra_names]
        for licence, extra_names in _OTHER_NAMES.items()
    }
    for abbrev, (full_name, *versions) in _GNU_NAMES.items():
        for version in versions:
            version_forms = dict.fromkeys([version, version.removesuffix(".0")])
            prefixes = (
                f"{full_name}, version ",
                f"{full_name} v",
                f"{abbrev}v",
                f"{abbrev} v",
                f"{abbrev}-",
            )
            names = [
                prefix + version_form
                for prefix, version_form in product(prefixes, version_forms)
            ]
            aliases[f"{abbrev}-{version}-only"] = names
            aliases[f"{abbrev}-{version}-or-later"] = [
                f"{name} or later" for name in names
            ]
    for variant in _CC_VARIANTS:
        full_name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in variant.split('-'))}"
        for version, edition in (("3.0", "Unported"), ("4.0", "International")):
            names = [
                f"CC {variant} {version}",
                f"{full_name} {version} License",
                f"{full_name} {version} {edition} License",
            ]
            aliases[f"CC-{variant}-{version}"] = names
    return aliases


def known_licence_texts() -> list[tuple[str, str]]:
    """Return ``(licence, text)`` pairs for each licence's text (with and without a title), SPDX tag and notices."""
    aliases = _licence_aliases()
    texts = list(LICENCE_TEXTS.items())
    for licence, names in aliases.items():
        texts.append((licence, f"SPDX-License-Identifier: {licence}"))
        texts += [
            (licence, " ".join(parts))
            for parts in product(_SUBJECTS, _VERBS, _ARTICLES, names)
        ]
        if licence in LICENCE_TEXTS:
            texts += [
                (licence, f"{article} {title}\n{LICENCE_TEXTS[licence]}")
                for article, title in product(("", "The"), names)
            ]
    return texts
