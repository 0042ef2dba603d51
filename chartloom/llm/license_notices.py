"""Standard license notices used as templates for license detection."""

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the `label` assigned to texts that match it and contain its full `name`.

    Notices in the same `family` differ by only a few words.
    """

    family: str
    label: str
    text: str
    name: str = ""


def read_templates(directory: str) -> list[LicenseTemplate]:
    """Read one template per file from a local directory of full license texts, labelled by file name."""
    files = {
        file.name.removesuffix(".txt").lower(): file
        for file in sorted(Path(directory).iterdir())
        if file.is_file()
    }
    return [
        LicenseTemplate(label.partition("-")[0], label, file.read_text("utf-8"))
        for label, file in files.items()
    ]


# License names that label a text on an exact phrase match.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_NOTICES = {
    "mit": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "under the BSD License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "isc": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "mpl": (
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "epl": ("the Eclipse Public License", "SPDX-License-Identifier: EPL"),
    "gfdl": ("the GNU Free Documentation License",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "cc0": ("CC0 1.0", "creativecommons.org/publicdomain/zero"),
    "all-rights-reserved": ("All rights reserved",),
}

# If a notice includes one of these names, a match must too. Otherwise the wording could refer to another license.
_LICENSE_NAMES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "mpl": "Mozilla Public License",
}

# Full texts of short licenses, so they are detected even when the first sentence has been reworded.
_FULL_LICENSE_TEXTS = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
        OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
        "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
        CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
        (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
        BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
        OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
        ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}

_GNU_LICENSES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICES = (
    "{name}",
    "SPDX-License-Identifier: {label}",
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the"
    " Free Software Foundation",
)

_CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-{no_derivatives}",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-{no_derivatives}",
}
# Maps each version to its spelling of the no-derivatives term.
_CC_VERSIONS = {
    **dict.fromkeys(("1.0", "2.0", "2.5", "3.0"), "NoDerivs"),
    "4.0": "NoDerivatives",
}
_CC_NOTICES = (
    "CC {code} {version}",
    "Creative Commons {name} {version}",
    "creativecommons.org/licenses/{code}/{version}",
)

TEMPLATES = (
    *(
        LicenseTemplate(label, label, text, name if name in text else "")
        for label, texts in _NOTICES.items()
        for name in [_LICENSE_NAMES.get(label, "")]
        for text in texts
    ),
    *(
        LicenseTemplate(label, label, text)
        for label, text in _FULL_LICENSE_TEXTS.items()
    ),
    *(
        LicenseTemplate(
            "gnu",
            label,
            text.format(name=name, label=label),
            name if "{name}" in text else "",
        )
        for label, name in _GNU_LICENSES.items()
        for text in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(
            "cc",
            f"cc-{code}",
            text.format(
                code=code, name=name.format(no_derivatives=nd_term), version=version
            ),
        )
        for code, name in _CC_LICENSES.items()
        for text in _CC_NOTICES
        for version, nd_term in _CC_VERSIONS.items()
    ),
)
