"""Default notice templates for the license scanner."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template. A match must include its distinguishing ``key_words``."""

    license: str
    key_words: str
    text: str


# Standard headers and grant clauses of common licenses, with their SPDX identifiers.
_HEADERS = (
    Notice(
        "MIT",
        "sublicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    Notice(
        "Apache-2.0",
        "Apache 2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Notice(
        "ISC",
        "fee provided",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Notice(
        "MPL-2.0",
        "Mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Notice(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    Notice("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."),
)

_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{kind} Public License as published by the Free Software Foundation, either version {version} "
    "of the License"
)

# GNU licenses as (SPDX identifier, kind, version).
_GNU = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Creative Commons license elements, their valid combinations and current versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("3.0", "4.0")


def _standard_notices() -> list[Notice]:
    notices = [
        *_HEADERS,
        Notice("BSD-2-Clause", "binary", _BSD_TWO_CLAUSES),
        Notice("BSD-3-Clause", "endorse", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    ]
    # License titles as they appear in one-line statements such as "Licensed under ...".
    titles = [
        Notice("MIT", "MIT", "the MIT License"),
        Notice("Apache-2.0", "Apache 2", "the Apache License, Version 2.0"),
        Notice("BSD-2-Clause", "BSD 2", "the BSD 2-Clause License"),
        Notice("BSD-3-Clause", "BSD 3", "the BSD 3-Clause License"),
        Notice("CC0-1.0", "CC0", "CC0 1.0"),
    ]
    for spdx_id, kind, version in _GNU:
        key_words = f"GNU {kind} {version}"
        notices.append(
            Notice(spdx_id, key_words, _GNU_HEADER.format(kind=kind, version=version))
        )
        titles.append(
            Notice(
                spdx_id, key_words, f"the GNU {kind} Public License, version {version}"
            )
        )
    for kind in _CC_KINDS:
        full_kind = "-".join(_CC_ELEMENTS[element] for element in kind.split("-"))
        for version in _CC_VERSIONS:
            spdx_id = f"CC-{kind}-{version}"
            short_name = f"{kind} {version}"
            full_name = f"{full_kind} {version}"
            titles.append(Notice(spdx_id, f"CC {short_name}", f"CC {short_name}"))
            titles.append(Notice(spdx_id, full_name, f"a Creative Commons {full_name}"))
    for verb in ("Licensed", "Released"):
        notices += [
            title._replace(text=f"{verb} under {title.text}") for title in titles
        ]
    return notices


STANDARD_NOTICES = tuple(_standard_notices())
