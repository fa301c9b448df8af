"""Texts of common licences and one-line licence notices, by SPDX identifier.

Long texts are files in the folder ``licenses``, named by identifier; what follows a ``_``
tells wordings of one licence apart. All full texts are also known in the
forms in which they are often copied: without their title or under another one, without
the advice that follows the terms, and with former addresses or list marks.
"""

import re
from pathlib import Path

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

LICENSE_TEXTS = [
    (
        "MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

"""
        + _WARRANTY,
    ),
    (
        "ISC",
        """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

"""
        + _ISC_WARRANTY,
    ),
    (
        "0BSD",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted.

"""
        + _ISC_WARRANTY,
    ),
    (
        "Zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]

# Titles that short licences are known by; each text may also stand without one.
_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "Zlib": ["zlib License", "The zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License"],
}
# Paragraphs before the text proper, where it is not one.
_TITLE_PARAGRAPHS = {"0BSD": 0, "Zlib": 0, "Unlicense": 0, "CC0-1.0": 2}
_N_SHORT = 4  # full texts at the start of LICENSE_TEXTS
_FORMER = [
    (r"https://", "http://"),
    (r"51 Franklin (?:Street|St), Fifth Floor, Boston,\s+MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
    (r"COPYRIGHT HOLDER OR CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS"),
]


def _forms(license_id: str, text: str) -> set[str]:
    """The forms in which a full text is known."""
    forms, rest = {text}, text.strip()
    for _ in range(_TITLE_PARAGRAPHS.get(license_id, 1)):
        rest = re.split(r"\n\s*\n", rest, maxsplit=1)[1]
        forms.add(rest)
    forms |= {f"{title}\n\n{rest}" for title in _TITLES.get(license_id, [])}
    end = "END OF TERMS AND CONDITIONS"
    forms |= {form[: form.index(end) + shown] for form in forms if end in form for shown in (0, len(end))}
    for pattern, former in _FORMER:
        forms |= {re.sub(pattern, former, form) for form in forms}
    if license_id.startswith("BSD"):
        forms |= {re.sub(r"(?m)^\d\. ", "* ", form) for form in forms}
    return forms


def known_texts() -> list[tuple[str, str]]:
    """(identifier, text) of every notice and of every form of the full texts."""
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    full = LICENSE_TEXTS[:_N_SHORT] + [(file.stem.split("_")[0], file.read_text("utf-8")) for file in files]
    return LICENSE_TEXTS[_N_SHORT:] + [(name, form) for name, text in full for form in sorted(_forms(name, text))]
