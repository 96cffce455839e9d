"""Default text templates for licence detection.

Covers the usual one-line notices, standard headers or opening grants, and full-text titles of common licences, each
paired with its SPDX identifier. To detect other licences, pass an extended list in the same format.
"""

PROPRIETARY = "LicenseRef-Proprietary"

_CREATIVE_COMMONS_TEMPLATE = "Creative Commons Attribution{} 4.0 International License"
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", _CREATIVE_COMMONS_TEMPLATE.format("")],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", _CREATIVE_COMMONS_TEMPLATE.format("-ShareAlike")],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial"),
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NoDerivatives"),
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial-ShareAlike"),
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial-NoDerivatives"),
    ],
}
_NOTICE_TEMPLATES = [
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under the {}",
]
_SPDX_TAG_TEMPLATE = "SPDX-License-Identifier: {}"
# Optional version suffixes for GNU licences.
_VERSION_RANGES = ["only", "or later"]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_HEADERS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0": _GNU_HEADER.format("", "2"),
    "GPL-3.0": _GNU_HEADER.format("", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser ", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero ", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

# Titles of the full licence texts. Projects often omit the appendix, leaving only the title to identify the version.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1",
}

TEMPLATES: list[tuple[str, str]] = [
    *(
        (license_id, template.format(name))
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for template in _NOTICE_TEMPLATES
    ),
    *(
        (license_id, _SPDX_TAG_TEMPLATE.format(license_id))
        for license_id in _LICENSE_NAMES
    ),
    *(
        (license_id, f"{notice} {version_range}")
        for license_id, names in _LICENSE_NAMES.items()
        if "GPL" in license_id
        for notice in [*names, _SPDX_TAG_TEMPLATE.format(license_id)]
        for version_range in _VERSION_RANGES
    ),
    *_HEADERS.items(),
    *_TITLES.items(),
]
