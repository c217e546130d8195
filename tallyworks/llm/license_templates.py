"""Text templates for common license notices."""

import re
from typing import NamedTuple


class Template(NamedTuple):
    """A labelled license notice. Square brackets mark key phrases, which must match word for word."""

    label: str
    wording: str

    def parts(self) -> list[str]:
        """Split ``wording`` on square brackets, leaving the key phrases at odd indices."""
        return re.split(r"[\[\]]", self.wording)


# Names of four license families, matched regardless of the surrounding text.
FAMILY_NAMES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)


def _gnu_notices(label: str, name: str, version: str) -> tuple[Template, ...]:
    return (
        Template(label, f"licensed under the [{name}, version {version}]"),
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the [{name} as published by the Free "
            f"Software Foundation], either [version {version}] of the License, or (at your option) any later version",
        ),
    )


def _creative_commons_notices(code: str, name: str) -> tuple[Template, ...]:
    return tuple(
        Template(f"cc-{code}-{version}", wording)
        for version in ("2.0", "3.0", "4.0")
        for wording in (
            f"[CC {code} {version}]",
            f"[Creative Commons {name} {version}]",
        )
    )


# Standard notices and opening grant clauses of widely used licenses, labelled with lowercase SPDX identifiers.
NOTICES = (
    *_gnu_notices("gpl-2.0", "GNU General Public License", "2"),
    *_gnu_notices("gpl-3.0", "GNU General Public License", "3"),
    *_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_notices("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_notices("agpl-3.0", "GNU Affero General Public License", "3"),
    *_creative_commons_notices("by", "Attribution"),
    *_creative_commons_notices("by-sa", "Attribution-ShareAlike"),
    *_creative_commons_notices("by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_notices("by-nc", "Attribution-NonCommercial"),
    *_creative_commons_notices("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_notices("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "epl-2.0", "available under the terms of the [Eclipse Public License] [2.0]"
    ),
    Template(
        "bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"
    ),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        '[associated documentation files] (the "Software"), to deal in the Software [without restriction]',
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose with or without fee] "
        "is hereby granted, provided that the above copyright notice and this permission notice [appear in all copies]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "bsd-3-clause",
        "[Neither the name of] the copyright holder nor the names of its contributors may be used to [endorse or "
        "promote products derived from this software] without specific prior written permission",
    ),
    Template(
        "zlib",
        "[Permission is granted to anyone to use this software for any purpose], including commercial applications, "
        "and to [alter it and redistribute it freely]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
)
