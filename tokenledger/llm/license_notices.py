"""Default notice templates for the license scan.

A license is declared by its SPDX tag, a "licensed under" statement, its standard header, or its text.
The license name alone does not count as a declaration. Templates are taken from the public licenses.
Short licenses are included in full, and long ones by the opening passage common to every copy.
"""

# SPDX identifiers mapped to the names used for each license in declarations.
_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0"),
    "Artistic-1.0-Perl": (),
    "Unlicense": (),
    "CC0-1.0": ("CC0 1.0",),
}

# Title and version of each GNU license.
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
}

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Phrases that precede the license name in a declaration.
_DECLARATION_PREFIXES = ("under", "under the", "under a", "terms of the")

_GNU_HEADER = """is free software; you can redistribute it and/or modify it under the terms of the {0} as
published by the Free Software Foundation; either version {1} of the License, or (at your option) any later
version."""
_GNU_SINGLE_VERSION = (
    "terms of the {0} as published by the Free Software Foundation, version {1}"
)
_GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the
{0}, Version {1} or any later version published by the Free Software Foundation"""
_GNU_OPENING = """{0} Version {1}, {2} Copyright (C) {3} Free Software Foundation, Inc. Everyone is permitted
to copy and distribute verbatim copies of this license document, but changing it is not allowed."""

# Release date and copyright years from the opening of each GNU license.
_GNU_DATES = {
    "GPL-1.0": ("February 1989", "1989"),
    "GPL-2.0": ("June 1991", "1989, 1991"),
    "GPL-3.0": ("29 June 2007", "2007"),
    "LGPL-2.0": ("June 1991", "1991"),
    "LGPL-2.1": ("February 1999", "1991, 1999"),
    "LGPL-3.0": ("29 June 2007", "2007"),
    "AGPL-3.0": ("19 November 2007", "2007"),
    "GFDL-1.2": ("November 2002", "2000, 2001, 2002"),
    "GFDL-1.3": ("3 November 2008", "2000, 2001, 2002, 2007, 2008"),
}

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE"""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

# Standard headers and texts of the remaining licenses.
_LICENSE_TEXTS = {
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    ),
    "BSD-2-Clause": (_BSD_TEXT.format(""),),
    "BSD-3-Clause": (_BSD_TEXT.format(_BSD_THIRD_CLAUSE),),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        """TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean
        the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9
        of this document.""",
    ),
    "MPL-1.1": (
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
        you may not use this file except in compliance with the License.""",
        """MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means distribution or
        otherwise making the Covered Code available to a third party.""",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
        """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal
        entity that creates, contributes to the creation of, or owns Covered Software.""",
    ),
    "Artistic-1.0-Perl": (
        """The "Artistic License" Preamble The intent of this document is to state the conditions under which
        a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control
        over the development of the package""",
    ),
    "Unlicense": (
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    "CC0-1.0": (
        """Statement of Purpose The laws of most jurisdictions throughout the world automatically confer
        exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)""",
    ),
}


def _build_declarations(*names: str) -> list[str]:
    return [f"{prefix} {name}" for name in names for prefix in _DECLARATION_PREFIXES]


def _build_notices() -> dict[str, tuple[str, ...]]:
    templates = {
        spdx_id: [*_build_declarations(*names), *_LICENSE_TEXTS.get(spdx_id, ())]
        for spdx_id, names in _LICENSE_NAMES.items()
    }
    for abbreviation, full_name in _CREATIVE_COMMONS.items():
        templates[f"CC-{abbreviation}-4.0"] = _build_declarations(
            f"CC {abbreviation} 4.0", f"Creative Commons {full_name} 4.0"
        )
    for spdx_id, (title, version) in _GNU_LICENSES.items():
        headers = (
            (_GFDL_HEADER,)
            if spdx_id.startswith("GFDL")
            else (_GNU_HEADER, _GNU_SINGLE_VERSION)
        )
        texts = [
            text.format(title, version, *_GNU_DATES[spdx_id])
            for text in (*headers, _GNU_OPENING)
        ]
        templates[spdx_id] = [
            *_build_declarations(f"{title}, version {version}", f"{title} v{version}"),
            *texts,
        ]

    with_spdx_tags = {
        spdx_id: (*texts, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, texts in templates.items()
    }
    unversioned = {
        spdx_id.split("-")[0]: tuple(_build_declarations(title))
        for spdx_id, (title, _) in _GNU_LICENSES.items()
    }
    return (
        with_spdx_tags
        | unversioned
        | {"LicenseRef-All-Rights-Reserved": ("All rights reserved",)}
    )


NOTICES = _build_notices()
