"""Default license name and notice templates for the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license `label`.

    A template without a `key` is a phrase and must match word for word. One with a `key` is a notice and
    allows fuzzy matches, but the key must match exactly because it distinguishes related licenses.
    """

    label: str
    text: str
    key: str | None = None


BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Common names and SPDX tags of public licenses.
NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("isc", "ISC License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} Public License "
    "as published by the Free Software Foundation"
)

# Opening sentences of each license's standard notice.
_NOTICE_OPENINGS = (
    Template("agpl", _GNU_NOTICE.format("GNU Affero General"), "GNU Affero General"),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "the Apache License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "source and binary",
    ),
    Template("gpl", _GNU_NOTICE.format("GNU General"), "GNU General Public"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "or without fee",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "free of charge",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        "the Mozilla Public",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        "the public domain",
    ),
)

_GNU_PARAGRAPHS = (
    "{} Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} Public License for more "
    "details.",
    "You should have received a copy of the {} Public License along with this program. If not, see "
    "<https://www.gnu.org/licenses/>.",
)
_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

# Remaining sections of each notice, as separate templates because a document may contain any one on its own.
_NOTICE_CONTINUATIONS = (
    *(
        Template("agpl", text.format("GNU Affero General"), "GNU Affero General")
        for text in _GNU_PARAGRAPHS
    ),
    *(
        Template("gpl", text.format("GNU General"), "GNU General Public")
        for text in _GNU_PARAGRAPHS
    ),
    Template(
        "apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "www.apache.org",
    ),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "distributed under the License",
    ),
    Template(
        "apache-2.0",
        "See the License for the specific language governing permissions and limitations under the License.",
        "language governing permissions",
    ),
    Template(
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "code must retain",
    ),
    Template(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "form must reproduce",
    ),
    Template(
        "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        "endorse or promote",
    ),
    Template(
        "bsd",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED.",
        "any express or implied",
    ),
    Template(
        "bsd",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
        "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
        "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
        "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        "procurement of substitute",
    ),
    Template(
        "isc",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
        "warranties with regard",
    ),
    Template(
        "isc",
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
        "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS "
        "SOFTWARE.",
        "other tortious action",
    ),
    Template(
        "mit",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "modify, merge, publish",
    ),
    Template(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "shall be included",
    ),
    Template(
        "mit", _NO_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS"), "holders be liable"
    ),
    Template(
        "mpl",
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "mozilla.org/MPL",
    ),
    Template(
        "mpl",
        'This Source Code Form is "Incompatible With Secondary Licenses", as defined by the Mozilla Public License, '
        "v. 2.0.",
        "With Secondary Licenses",
    ),
    Template(
        "unlicense",
        "either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means.",
        "a compiled binary",
    ),
    Template(
        "unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and "
        "all copyright interest in the software to the public domain. We make this dedication for the benefit of "
        "the public at large and to the detriment of our heirs and successors. We intend this dedication to be an "
        "overt act of relinquishment in perpetuity of all present and future rights to this software under "
        "copyright law.",
        "this software dedicate",
    ),
    Template("unlicense", _NO_WARRANTY.format("AUTHORS"), "the authors be liable"),
    Template(
        "unlicense",
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to "
        "<https://unlicense.org/>",
        "https://unlicense.org",
    ),
    Template(
        "unlicense",
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to "
        "<http://unlicense.org/>",
        "http://unlicense.org",
    ),
)

NOTICES = _NOTICE_OPENINGS + _NOTICE_CONTINUATIONS
TEMPLATES = BASE_PHRASES + NAMES + NOTICES
