"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. ``license`` is the SPDX identifier, if one exists."""

    license: str
    terms: str
    text: str


# Maps (license identifier, license category) to the names used for that license in notices.
_LICENSE_NAMES = {
    ("MIT", "permissive"): ["the MIT License"],
    ("Apache-2.0", "permissive"): [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ],
    ("BSD-2-Clause", "permissive"): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", "permissive"): ["the BSD 3-Clause License"],
    ("ISC", "permissive"): ["the ISC License"],
    ("MPL-2.0", "copyleft"): ["the Mozilla Public License, version 2.0"],
    ("GPL-2.0", "copyleft"): ["the GNU General Public License, version 2"],
    ("GPL-3.0", "copyleft"): ["the GNU General Public License, version 3"],
    ("LGPL-3.0", "copyleft"): ["the GNU Lesser General Public License, version 3"],
    ("AGPL-3.0", "copyleft"): ["the GNU Affero General Public License, version 3"],
    ("CC0-1.0", "public domain"): ["CC0 1.0"],
    ("Unlicense", "public domain"): ["the Unlicense"],
    ("CC-BY-4.0", "permissive"): ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    ("CC-BY-SA-4.0", "copyleft"): [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ],
    ("CC-BY-NC-4.0", "restricted"): [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    ("CC-BY-ND-4.0", "restricted"): [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    ("CC-BY-NC-SA-4.0", "restricted"): [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
}

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version."
)

# Excerpts from the license texts and their recommended file headers.
_PASSAGES = [
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved."),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate("GPL-2.0", "copyleft", _GNU_HEADER.format("General", 2)),
    LicenseTemplate("GPL-3.0", "copyleft", _GNU_HEADER.format("General", 3)),
    LicenseTemplate("LGPL-3.0", "copyleft", _GNU_HEADER.format("Lesser General", 3)),
    LicenseTemplate("AGPL-3.0", "copyleft", _GNU_HEADER.format("Affero General", 3)),
    LicenseTemplate(
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
]

NOTICES = (
    *(
        LicenseTemplate(license, terms, f"{verb} under {name}")
        for (license, terms), names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("licensed", "released", "distributed", "available")
    ),
    *_PASSAGES,
)
