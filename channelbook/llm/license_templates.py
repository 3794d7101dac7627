"""Built-in licence templates and a loader for custom ones."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from channelbook.errors import InputError
from channelbook.sources.folders import Folder


class Template(NamedTuple):
    """A reference text for a licence. ``terms`` is one of ``TERMS``."""

    license: str
    terms: str
    text: str


# Ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "non_commercial", "proprietary")

# Maps each SPDX identifier to its terms and the name used in one-line notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "the Apache License, Version 2.0"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("copyleft", "CC BY-SA 4.0"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-NC-4.0": ("non_commercial", "CC BY-NC 4.0"),
    "CC-BY-NC-SA-4.0": ("non_commercial", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("non_commercial", "CC BY-NC-ND 4.0"),
}
_NOTICES = (
    "Licensed under {name}.",
    "Released under {name}.",
    "Distributed under {name}.",
    "This work is licensed under {name}.",
    "SPDX-License-Identifier: {identifier}",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

# Full texts of the short licences and standard headers of the long ones.
STANDARD_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
}

TEMPLATES = (
    *(Template(key, _LICENSES[key][0], text) for key, text in STANDARD_TEXTS.items()),
    *(
        Template(identifier, terms, notice.format(name=name, identifier=identifier))
        for identifier, (terms, name) in _LICENSES.items()
        for notice in _NOTICES
    ),
    Template("All-Rights-Reserved", "proprietary", "All rights reserved."),
)


def read_templates(spark: SparkSession, template_dir: str) -> list[Template]:
    """Read templates from subdirectories named after their terms, e.g. ``copyleft/GFDL-1.3.txt``.

    Raises:
        InputError: The directory contains no template files.
    """
    root = Folder(spark, template_dir)
    folders = {terms: Folder(spark, root.child(terms)) for terms in TERMS}
    templates = [
        Template(name.removesuffix(".txt"), terms, folder.read_text(name))
        for terms, folder in folders.items()
        for name in folder.names()
        if name.endswith(".txt")
    ]
    if not templates:
        raise InputError(f"{root.path} has no .txt file in any of {', '.join(TERMS)}")
    return templates
