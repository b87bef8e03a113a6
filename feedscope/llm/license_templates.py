"""Default license notice templates, written in SPDX template markup."""

from typing import NamedTuple


class Template(NamedTuple):
    name: str
    label: str
    markup: str


def optional(markup: str) -> str:
    """Wrap `markup` in an optional region."""
    return f"<<beginOptional>>{markup}<<endOptional>>"


def one_of(*alternatives: str) -> str:
    """Return markup for a region that must match one of the given alternatives."""
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


def replaceable(name: str) -> str:
    """Return markup for a wildcard region, such as a year or a copyright holder."""
    return f'<<var;name="{name}";match=".*">>'


# Short phrases that identify a license regardless of the surrounding text.
PHRASES = (
    Template("mit-phrase", "mit", "under the MIT license"),
    Template("apache-2-phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

_LICENSE = one_of("license", "licence")
_UNDER = (
    f"{one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} under "
    f"{optional('the terms of')} {optional(one_of('the', 'a'))}"
)
_COPYRIGHT = optional(f"Copyright {replaceable('years and holder')}")
_SPDX_PREFIX = "SPDX-License-Identifier:"

# Label, full name, short name and version of the GNU licenses.
_GNU_LICENSES = (
    ("gpl-2", "General Public", "GPL", "2"),
    ("gpl-3", "General Public", "GPL", "3"),
    ("lgpl-2.1", "Lesser General Public", "LGPL", "2 1"),
    ("lgpl-3", "Lesser General Public", "LGPL", "3"),
    ("agpl-3", "Affero General Public", "AGPL", "3"),
)

# Short and full names of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)


def _gnu_templates(
    label: str, full_name: str, short_name: str, version: str
) -> tuple[Template, ...]:
    title = f"{optional('GNU')} {one_of(f'{full_name} License', f'{full_name} Licence', short_name)}"
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{title} as published by the Free Software Foundation, {optional('either')} version {version}"
    )
    return (
        Template(
            f"{label}-notice",
            label,
            f"{_UNDER} {title} {one_of(f'version {version}', f'v{version}', version)}",
        ),
        Template(f"{label}-header", label, header),
        Template(f"{label}-tag", label, f"{_SPDX_PREFIX} {short_name} {version}"),
    )


def _creative_commons_template(short_name: str, full_name: str) -> Template:
    # The required suffix prevents a license name from matching a prefix of a longer one.
    suffix = one_of("2 0", "2 5", "3 0", "4 0", "license", "licence")
    title = one_of(f"CC {short_name}", f"Creative Commons {full_name}")
    return Template(
        f"cc-{short_name}-notice",
        f"cc-{short_name}",
        f"{optional(_UNDER)} {title} {suffix}",
    )


# Standard text prescribed by each license, plus common one-line notices.
NOTICES = (
    Template("mit-notice", "mit", f"{_UNDER} MIT {_LICENSE}"),
    Template("mit-tag", "mit", f"{_SPDX_PREFIX} MIT"),
    Template(
        "mit-grant",
        "mit",
        f"{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of "
        f"{replaceable('the work')} to deal in the {one_of('Software', 'Materials')} without restriction",
    ),
    Template(
        "apache-2-notice",
        "apache-2",
        f"{_UNDER} Apache {optional(_LICENSE)} {one_of('version 2', 'v2', '2')}",
    ),
    Template("apache-2-tag", "apache-2", f"{_SPDX_PREFIX} Apache-2.0"),
    Template(
        "bsd-grant",
        "bsd",
        f"{_COPYRIGHT} Redistribution and use {optional('of ' + replaceable('the work'))} in source and binary forms, "
        "with or without modification, are permitted provided that the following conditions are met",
    ),
    Template(
        "bsd-notice",
        "bsd",
        f"{_UNDER} BSD {optional(one_of('2 Clause', '3 Clause'))} {_LICENSE}",
    ),
    Template(
        "isc-grant",
        "isc",
        f"{_COPYRIGHT} Permission to use, copy, modify, and {optional('or')} distribute this software for any purpose "
        "with or without fee is hereby granted, provided that the above copyright notice",
    ),
    Template(
        "mpl-2-header",
        "mpl-2",
        f"is subject to the terms of the Mozilla Public {_LICENSE}, {one_of('v', 'version')} 2.0",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "cc0-notice",
        "cc0",
        f"{_UNDER} {optional('Creative Commons')} CC0 {optional('1.0')}",
    ),
    Template(
        "rights-reserved", "all-rights-reserved", f"{_COPYRIGHT} All rights reserved"
    ),
    *(template for entry in _GNU_LICENSES for template in _gnu_templates(*entry)),
    *(_creative_commons_template(*entry) for entry in _CREATIVE_COMMONS_LICENSES),
)
