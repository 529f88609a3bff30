"""Text templates for common licenses and license notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. A match must contain all ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


# Each entry is (SPDX identifier, license name as written in notices, required distinguishing words).
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
)

# Creative Commons license codes and the full names of their terms.
_CC_LICENSE_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at"""

_GPL_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at"""


def _build_cc_templates(
    code: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    terms = " ".join(_CC_TERMS[term] for term in code.split("-"))
    return (
        LicenseTemplate(
            f"CC-{code}-{version}",
            f"Licensed under CC {code} {version}",
            f"CC {code} {version}",
        ),
        LicenseTemplate(
            f"CC-{code}-{version}",
            f"Creative Commons {terms} {version}",
            f"Commons {terms} {version}",
        ),
    )


TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} under {name}", required)
        for spdx_id, name, required in _LICENSE_NAMES
        for prefix in ("Licensed", "Released", "This work is licensed")
    ),
    *(
        template
        for code in _CC_LICENSE_CODES
        for version in ("3.0", "4.0")
        for template in _build_cc_templates(code, version)
    ),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache"),
    LicenseTemplate("GPL-2.0", _GPL_HEADER.format("General", "2"), "2"),
    LicenseTemplate("GPL-3.0", _GPL_HEADER.format("General", "3"), "3"),
    LicenseTemplate(
        "LGPL-2.1", _GPL_HEADER.format("Lesser General", "2.1"), "Lesser 2"
    ),
    LicenseTemplate("LGPL-3.0", _GPL_HEADER.format("Lesser General", "3"), "Lesser 3"),
    LicenseTemplate("AGPL-3.0", _GPL_HEADER.format("Affero General", "3"), "Affero"),
    LicenseTemplate("MPL-2.0", _MPL_HEADER, "Mozilla"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
)
