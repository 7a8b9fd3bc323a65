"""Text templates and phrases used to detect common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a licence. ``key`` distinguishes it from similar licences and must match.

    Commas separate non-contiguous segments of the key.
    """

    label: str
    key: str
    text: str


# Phrases matched anywhere in a text, mapped to the licence family they indicate.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licence names used in one-line notices, as (label, key, name).
_CREATIVE_COMMONS_NAME = "a Creative Commons {} 4.0 International License"
_LICENSE_NAMES = (
    ("agpl", "affero", "the GNU Affero General Public License"),
    ("apache-2.0", "apache license", "the Apache License, Version 2.0"),
    ("bsd-2-clause", "bsd 2", "the BSD 2-Clause License"),
    ("bsd-3-clause", "bsd 3", "the BSD 3-Clause License"),
    ("cc-by", "cc by", "CC BY"),
    ("cc-by", "commons attribution", _CREATIVE_COMMONS_NAME.format("Attribution")),
    ("cc-by-nc", "by nc", "CC BY-NC"),
    (
        "cc-by-nc",
        "noncommercial",
        _CREATIVE_COMMONS_NAME.format("Attribution-NonCommercial"),
    ),
    ("cc-by-nc-nd", "nc nd", "CC BY-NC-ND"),
    ("cc-by-nc-sa", "nc sa", "CC BY-NC-SA"),
    ("cc-by-nd", "by nd", "CC BY-ND"),
    ("cc-by-sa", "by sa", "CC BY-SA"),
    ("cc-by-sa", "sharealike", _CREATIVE_COMMONS_NAME.format("Attribution-ShareAlike")),
    ("cc0-1.0", "cc0", "CC0 1.0"),
    ("gpl", "gnu general public", "the GNU General Public License"),
    ("isc", "isc", "the ISC License"),
    ("lgpl", "lesser", "the GNU Lesser General Public License"),
    ("mit", "mit license", "the MIT License"),
    ("mpl-2.0", "mozilla", "the Mozilla Public License, Version 2.0"),
)
# A licence name without one of these verbs is only a mention, not a notice.
_VERBS = ("Licensed", "Released", "Distributed", "Available", "Published", "Provided")

# The machine-readable SPDX tag in source files, and the labels that prefix its identifiers.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_LABELS = sorted(
    {label for label, _, _ in _LICENSE_NAMES} | {"artistic", "gfdl", "unlicense"}
)

# The standard file header recommended by the GNU licences.
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version."""

# The conditions common to the BSD licences.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""

# One-line notices, followed by the licences' official grant clauses and file headers.
TEMPLATES = (
    LicenseTemplate("reserved", "all rights reserved", "All rights reserved."),
    *(
        LicenseTemplate(label, f"{verb} under, {key}", f"{verb} under {name}")
        for label, key, name in _LICENSE_NAMES
        for verb in _VERBS
    ),
    *(
        LicenseTemplate(label, f"{_SPDX_TAG} {label}", f"{_SPDX_TAG} {label}")
        for label in _SPDX_LABELS
    ),
    LicenseTemplate("agpl", "affero", _GNU_NOTICE.format("Affero General")),
    LicenseTemplate(
        "apache-2.0",
        "apache license",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "artistic",
        "artistic control",
        """The intent of this document is to state the conditions under which a Package may be
        copied, such that the Copyright Holder maintains some semblance of artistic control over the
        development of the package""",
    ),
    LicenseTemplate("bsd-2-clause", "source and binary forms", _BSD_CONDITIONS),
    LicenseTemplate(
        "bsd-3-clause",
        "endorse or promote",
        f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    LicenseTemplate(
        "cc0-1.0",
        "affirmer hereby",
        """To the greatest extent permitted by, but not in contravention of, applicable law,
        Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives,
        abandons, and surrenders all of Affirmer's Copyright and Related Rights""",
    ),
    LicenseTemplate(
        "gfdl",
        "permission is granted, free documentation",
        """Permission is granted to copy, distribute and/or modify this document under the terms of
        the GNU Free Documentation License""",
    ),
    LicenseTemplate("gpl", "gnu general public", _GNU_NOTICE.format("General")),
    LicenseTemplate(
        "isc",
        "with or without fee",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate("lgpl", "lesser", _GNU_NOTICE.format("Lesser General")),
    LicenseTemplate(
        "mit",
        "without restriction",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mozilla",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
)
