"""Templates for common licences and licence notices, with optional and variable regions."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies the licence ``label``. ``kind`` is phrase, notice or text."""

    label: str
    kind: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(name: str, *choices: str) -> str:
    return f'<<var;name="{name}";original="{choices[0]}";match="{"|".join(choices)}">>'


def _wildcard(name: str, original: str) -> str:
    return f'<<var;name="{name}";original="{original}";match=".*">>'


_LICENSE = _one_of("spelling", "License", "Licence")
_GRANTED = _one_of(
    "verb", "licensed", "released", "distributed", "available", "published"
)
_SOFTWARE = _one_of("subject", "Software", "Materials", "Work")
_HOLDERS = _wildcard("holders", "the authors or copyright holders")
_BULLET = _optional(_one_of("bullet", "1", "2", "3", "a", "b", "c"))

PHRASES = (
    Template("mit", "phrase", "under the MIT license"),
    Template("apache-2", "phrase", "Apache License, Version 2"),
    Template("cc-by-nc", "phrase", "CC BY-NC"),
)

_GNU_LICENSES = {
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2 1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSION = f"{_one_of('version', '4', '3', '2', '1')}.0"
_SPDX_IDS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "unlicense": "Unlicense",
}

NOTICES = (
    *(
        Template(
            label,
            "notice",
            f"""GNU {name} Public {_LICENSE}
            {_optional(f"as published by the Free Software Foundation, {_optional('either')}")}
            {_one_of("version", "version", "v")} {version}""",
        )
        for label, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        Template(label, "notice", f"{name} {_CC_VERSION}")
        for label, terms in _CREATIVE_COMMONS.items()
        for name in (label, f"Creative Commons {terms}")
    ),
    *(
        Template(label, "notice", f"SPDX-License-Identifier: {name}")
        for label, name in _SPDX_IDS.items()
    ),
    Template(
        "mit",
        "notice",
        f"under the terms {_optional('and conditions')} of the MIT License",
    ),
    Template(
        "apache-2",
        "notice",
        f"""Licensed under the Apache {_LICENSE}, {_optional("Version")} 2.0
        {_optional("(the License)")}; you may not use {_wildcard("subject", "this file")}
        except in compliance with the License""",
    ),
    Template(
        "mpl-2",
        "notice",
        f"""subject to the terms of the Mozilla Public {_LICENSE},
        {_one_of("version", "v", "version")} 2.0""",
    ),
    Template(
        "unlicense",
        "notice",
        f"This is free and unencumbered {_SOFTWARE} {_GRANTED} into the public domain",
    ),
    Template("cc0", "notice", "CC0 1.0"),
    Template(
        "all-rights-reserved", "notice", f"All rights {_optional('are')} reserved"
    ),
)

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = f"""{_BULLET} Neither the {_one_of("number", "name", "names")} of {_HOLDERS}
    nor the names of {_one_of("owner", "its", "their", "the")} contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""This software is provided {_optional(f"by {_HOLDERS}")} "as is" and any
    {_one_of("express", "express", "expressed")} or implied warranties, including, but not limited
    to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall {_HOLDERS} be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however
    caused and on any theory of liability, whether in contract, strict liability, or tort (including
    negligence or otherwise) arising in any way out of the use of this software, even if advised of
    the possibility of such damage."""

TEXTS = (
    Template(
        "mit",
        "text",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_wildcard("subject", "this software and associated documentation files (the Software)")},
        to deal in the {_SOFTWARE} without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} {_one_of("verb", "is", "are")}
        furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        {_optional("(including the next paragraph)")} shall be included in all copies or substantial
        portions of the {_SOFTWARE}.
        The {_SOFTWARE} {_one_of("verb", "is", "are")} provided "as is", without warranty of any
        kind, express or implied, including but not limited to the warranties of merchantability,
        fitness for a particular purpose and
        {_one_of("spelling", "noninfringement", "non infringement")}. In no event shall {_HOLDERS}
        be liable for any claim, damages or other liability, whether in an action of contract, tort
        or otherwise, arising from, out of or in connection with the {_SOFTWARE} or the use or other
        dealings in the {_SOFTWARE}.""",
    ),
    Template("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template(
        "isc",
        "text",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.
        The software is provided "as is" and {_HOLDERS} {_one_of("verb", "disclaims", "disclaim")}
        all warranties with regard to this software including all implied warranties of
        merchantability and fitness. In no event shall {_HOLDERS} be liable for any special, direct,
        indirect, or consequential damages or any damages whatsoever resulting from loss of use,
        data or profits, whether in an action of contract, negligence or other tortious action,
        arising out of or in connection with the use or performance of this software.""",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES, *TEXTS)
