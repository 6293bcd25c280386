"""Notice templates and phrases for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice template.

    Licences in a ``family`` have similar wording, so a block keeps only its best match per family.
    """

    label: str
    family: str
    text: str


# Phrases matched as exact word sequences anywhere in a document.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The standard notice lines of each licence, and the most distinctive line of its full text.
_NOTICES = {
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "all-rights-reserved": ["All rights reserved"],
}
# Name and version of each GNU licence.
_GNU_LICENSES = {
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}
# Conditions of each Creative Commons licence.
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    *(
        LicenseTemplate(label, label, line)
        for label, lines in _NOTICES.items()
        for line in lines
    ),
    *(
        LicenseTemplate(
            label, "gnu", f"under the GNU {name} Public License, version {version}"
        )
        for label, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, "creative-commons", line)
        for label, conditions in _CREATIVE_COMMONS_LICENSES.items()
        for line in (
            f"Licensed under {label}",
            f"under a Creative Commons {conditions} License",
        )
    ),
)
