"""License notice templates used by the license scanner."""

import math
import re
from dataclasses import dataclass
from fractions import Fraction

# Matches a run of digits, letters and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """The wording of a license notice. Phrases in square brackets are required.

    A text matches where at least ``min_share`` of the template's words appear at their relative
    positions and all required phrases occur. Case, punctuation and line breaks are ignored.
    """

    label: str
    wording: str
    min_share: float = 0.75

    def __post_init__(self) -> None:
        if not self.words or not 0 < self.min_share <= 1:
            raise ValueError(
                f"{self.label}: a template needs words and a share in (0, 1]"
            )

    @property
    def words(self) -> list[str]:
        return _tokenize(self.wording)

    @property
    def key_phrases(self) -> list[str]:
        return [
            " ".join(_tokenize(phrase))
            for phrase in re.findall(r"\[(.*?)\]", self.wording)
        ]

    @property
    def min_words(self) -> int:
        return math.ceil(Fraction(str(self.min_share)) * len(self.words))


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


# Phrases that identify a license family. Every word must match.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "[CC BY]", min_share=1),
    LicenseTemplate("gpl", "[General Public License]", min_share=1),
    LicenseTemplate("reserved", "[All rights reserved]", min_share=1),
)

# Standard short notices of common public licenses, and distinctive sentences from their texts.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "under the [GNU Affero General Public License]"),
    LicenseTemplate(
        "agpl", "the terms of the [GNU Affero General Public License] as published by"
    ),
    LicenseTemplate("apache-2.0", "under the [Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    LicenseTemplate("apache-2.0", "SPDX-License-[Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "SPDX-License-[Identifier: BSD]"),
    LicenseTemplate("bsl-1.0", "under the [Boost Software License], Version 1.0"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl", "the terms of the [Eclipse Public License]"),
    LicenseTemplate("gfdl", "the [GNU Free Documentation License]"),
    LicenseTemplate("gpl-2.0", "under the [GNU General Public License, version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software"
        " Foundation; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-2.0", "SPDX-License-[Identifier: GPL-2.0]"),
    LicenseTemplate("gpl-3.0", "under the [GNU General Public License, version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software"
        " Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("gpl-3.0", "SPDX-License-[Identifier: GPL-3.0]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    LicenseTemplate("lgpl", "the [GNU Lesser General Public License]"),
    LicenseTemplate("mit", "under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    LicenseTemplate("mit", "SPDX-License-[Identifier: MIT]"),
    LicenseTemplate("mpl-2.0", "the [Mozilla Public License], v. [2.0]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to [alter it and redistribute it freely]",
    ),
)
