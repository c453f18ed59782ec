"""Signatures of licenses, hand-written, in order of precedence among equals.

One rule per line: label | priority | opening | rest. A rule is tried where
its opening, a plain phrase, stands in the normalised text (lower case, words
separated by one space); ``rest`` is a regular expression for what follows.
Priority 4: identifiers and sentences of a license's own text; 3: a grant that
names the license; 2: a name with its version; 1: a bare name.
"""

from __future__ import annotations

from typing import NamedTuple

#: Every opening contains one of these, so a text without any needs no further look.
KEYWORDS = ("licen", "copyright", "cc by", "cc0", "creative commons", "public domain", "rights reserved", "permission",
            "warrant", "redistribut", "gpl")

#: No signature is longer than this number of words.
MAX_WORDS = 40


class Rule(NamedTuple):
    order: int
    label: str
    priority: int
    opening: str
    pattern: str


_RULES = r"""
gpl-1.0-only | 4 | spdx license identifier gpl 1 0 | (?: only)?
gpl-1.0-or-later | 4 | spdx license identifier gpl 1 0 or later |
gpl-2.0-only | 4 | spdx license identifier gpl 2 0 | (?: only)?
gpl-2.0-or-later | 4 | spdx license identifier gpl 2 0 or later |
gpl-3.0-only | 4 | spdx license identifier gpl 3 0 | (?: only)?
gpl-3.0-or-later | 4 | spdx license identifier gpl 3 0 or later |
lgpl-2.1-only | 4 | spdx license identifier lgpl 2 1 | (?: only)?
lgpl-2.1-or-later | 4 | spdx license identifier lgpl 2 1 or later |
lgpl-3.0-only | 4 | spdx license identifier lgpl 3 0 | (?: only)?
lgpl-3.0-or-later | 4 | spdx license identifier lgpl 3 0 or later |
agpl-3.0-only | 4 | spdx license identifier agpl 3 0 | (?: only)?
agpl-3.0-or-later | 4 | spdx license identifier agpl 3 0 or later |
apache-1.1 | 4 | spdx license identifier apache 1 1 |
apache-2.0 | 4 | spdx license identifier apache 2 0 |
mit | 4 | spdx license identifier mit |
mit-0 | 4 | spdx license identifier mit 0 |
bsd-2-clause | 4 | spdx license identifier bsd 2 clause |
bsd-3-clause | 4 | spdx license identifier bsd 3 clause |
bsd-4-clause | 4 | spdx license identifier bsd 4 clause |
0bsd | 4 | spdx license identifier 0bsd |
isc | 4 | spdx license identifier isc |
zlib | 4 | spdx license identifier zlib |
mpl-1.1 | 4 | spdx license identifier mpl 1 1 |
mpl-2.0 | 4 | spdx license identifier mpl 2 0 |
epl-1.0 | 4 | spdx license identifier epl 1 0 |
epl-2.0 | 4 | spdx license identifier epl 2 0 |
eupl-1.2 | 4 | spdx license identifier eupl 1 2 |
cddl-1.0 | 4 | spdx license identifier cddl 1 0 |
cddl-1.1 | 4 | spdx license identifier cddl 1 1 |
bsl-1.0 | 4 | spdx license identifier bsl 1 0 |
busl-1.1 | 4 | spdx license identifier busl 1 1 |
artistic-2.0 | 4 | spdx license identifier artistic 2 0 |
unlicense | 4 | spdx license identifier unlicense |
wtfpl | 4 | spdx license identifier wtfpl |
cc0-1.0 | 4 | spdx license identifier cc0 1 0 |
cc-by-4.0 | 4 | spdx license identifier cc by 4 0 |
cc-by-sa-4.0 | 4 | spdx license identifier cc by sa 4 0 |
ofl-1.1 | 4 | spdx license identifier ofl 1 1 |
postgresql | 4 | spdx license identifier postgresql |
ncsa | 4 | spdx license identifier ncsa |
mit | 4 | permission is hereby granted free of charge to any person obtaining a copy | of this software and associated documentation files(?: the software)?
bsl-1.0 | 4 | permission is hereby granted free of charge to any person or organization | obtaining a copy of the software
isc | 4 | permission to use copy modify and or distribute this software | for any purpose with or without fee is hereby granted(?: provided that)?
isc | 4 | permission to use copy modify and distribute this software | for any purpose with or without fee is hereby granted(?: provided that)?
postgresql | 4 | permission to use copy modify and distribute this software and its documentation | for any purpose without fee(?: and without a written agreement)?
hpnd | 4 | permission to use copy modify distribute and sell this software | and its documentation for any purpose
ofl-1.1 | 4 | permission is hereby granted free of charge to any person obtaining a copy of the font software |
bsd | 4 | redistribution and use in source and binary forms with or without modification | are permitted(?: provided that the following conditions are met)?
bsd | 4 | redistributions of source code must retain the above copyright notice | (?: this list of conditions and the following disclaimer)?
bsd | 4 | redistributions in binary form must reproduce the above copyright notice | (?: this list of conditions and the following disclaimer)?
bsd-3-clause | 4 | neither the name of the copyright holder | nor the names of its contributors may be used to endorse or promote
bsd-4-clause | 4 | redistributions of any form whatsoever must retain |
public-domain | 4 | released into the public domain | (?: by (?:the|its) authors?)?
unlicense | 4 | free and unencumbered software released into the public domain |
zlib | 4 | warranty in no event will the authors be held liable for any damages |
gpl | 4 | free software foundation either version 1 of the license | or at your option any later version
gpl-2.0-or-later | 4 | free software foundation either version 2 of the license | or at your option any later version
gpl-3.0-or-later | 4 | free software foundation either version 3 of the license | or at your option any later version
apache-2.0 | 4 | you may not use this file except in compliance with the license | (?: you may obtain a copy of the license at)?
apache-2.0 | 4 | www apache org licenses license 2 0 | (?: html| txt)?
gpl | 4 | www gnu org licenses gpl | (?: \d)?(?: \d)?(?: html| txt)?
lgpl | 4 | www gnu org licenses lgpl | (?: \d)?(?: \d)?(?: html| txt)?
agpl-3.0 | 4 | www gnu org licenses agpl | (?: \d)?(?: \d)?(?: html| txt)?
gfdl | 4 | www gnu org licenses fdl | (?: \d)?(?: \d)?(?: html| txt)?
mit | 4 | opensource org licenses mit | (?: license)?(?: php)?
bsd | 4 | opensource org licenses bsd | (?: license)?(?: php)?
cc-by | 4 | creativecommons org licenses by | \d \d
cc-by-sa | 4 | creativecommons org licenses by sa | \d \d
cc-by-nd | 4 | creativecommons org licenses by nd | \d \d
cc-by-nc | 4 | creativecommons org licenses by nc | \d \d
cc-by-nc-sa | 4 | creativecommons org licenses by nc sa | \d \d
cc-by-nc-nd | 4 | creativecommons org licenses by nc nd | \d \d
cc0-1.0 | 4 | cc0 1 0 universal | (?: public domain dedication)?
gpl-1.0 | 3 | licensed under the gnu general public license | (?: \(?gpl\)?)? (?:version |v ?)1(?: 0)?
gpl-2.0-or-later | 3 | licensed under the gnu general public license | (?: gpl)? (?:version |v ?)2(?: 0)? or(?: at your option)?(?: any)? later(?: version)?
gpl-2.0 | 3 | licensed under the gnu general public license | (?: gpl)? (?:version |v ?)2(?: 0)?(?: only)?
gpl-3.0-or-later | 3 | licensed under the gnu general public license | (?: gpl)? (?:version |v ?)3(?: 0)? or(?: at your option)?(?: any)? later(?: version)?
gpl-3.0 | 3 | licensed under the gnu general public license | (?: gpl)? (?:version |v ?)3(?: 0)?(?: only)?
gpl | 3 | licensed under the gnu general public license | (?: gpl)?
gpl | 3 | licensed under the gpl | (?: license)?
gpl-2.0 | 3 | licensed under the gplv2 | (?: license)?
gpl-3.0 | 3 | licensed under the gplv3 | (?: license)?
lgpl-2.1 | 3 | licensed under the gnu lesser general public license | (?: lgpl)? (?:version |v ?)2 1(?: or later)?
lgpl-3.0 | 3 | licensed under the gnu lesser general public license | (?: lgpl)? (?:version |v ?)3(?: 0)?(?: or later)?
lgpl | 3 | licensed under the gnu lesser general public license | (?: lgpl)?
lgpl | 3 | licensed under the lgpl | (?: license)?
agpl-3.0 | 3 | licensed under the gnu affero general public license | (?: agpl)?(?: (?:version |v ?)3(?: 0)?)?(?: or later)?
agpl-3.0 | 3 | licensed under the agpl | (?: ?v ?3)?
gfdl | 3 | licensed under the gnu free documentation license | (?: (?:version |v ?)1 [123])?
apache-2.0 | 3 | licensed under the apache license | (?: version| v)? ?2(?: 0)?(?: the license)?
apache-1.1 | 3 | licensed under the apache license | (?: version| v)? ?1 1
apache | 3 | licensed under the apache license |
apache | 3 | licensed under the apache software license | (?: version \d \d)?
apache-2.0 | 3 | licensed under apache 2 0 | (?: license)?
mit | 3 | licensed under the mit license |
mit | 3 | licensed under the terms of the mit license |
mit | 3 | licensed under mit | (?: license)?
mit | 3 | released under the mit license |
mit | 3 | distributed under the mit license |
mit | 3 | available under the mit license |
apache-2.0 | 3 | released under the apache license | (?: version| v)? 2(?: 0)?
apache | 3 | released under the apache license |
apache-2.0 | 3 | distributed under the apache license | (?: version| v)? 2(?: 0)?
gpl | 3 | released under the gnu general public license | (?: (?:version |v ?)[123](?: 0)?)?(?: or later)?
gpl | 3 | distributed under the gnu general public license | (?: (?:version |v ?)[123](?: 0)?)?(?: or later)?
gpl | 3 | released under the gpl | (?: ?v ?[123])?(?: license)?
lgpl | 3 | released under the gnu lesser general public license | (?: (?:version |v ?)[23](?: \d)?)?
bsd-2-clause | 3 | licensed under the bsd 2 clause | (?: simplified)?(?: license)?
bsd-3-clause | 3 | licensed under the bsd 3 clause | (?: new| revised)?(?: license)?
bsd-4-clause | 3 | licensed under the bsd 4 clause | (?: original)?(?: license)?
bsd | 3 | licensed under the bsd license |
bsd | 3 | released under the bsd license |
bsd | 3 | distributed under the bsd license |
bsd | 3 | governed by a bsd style license |
mpl-2.0 | 3 | licensed under the mozilla public license | (?: mpl)?(?: version| v)? 2(?: 0)?
mpl-1.1 | 3 | licensed under the mozilla public license | (?: mpl)?(?: version| v)? 1 1
mpl | 3 | licensed under the mozilla public license |
mpl-2.0 | 3 | subject to the terms of the mozilla public license | v ?2 0
epl-2.0 | 3 | licensed under the eclipse public license | (?: version| v)? 2(?: 0)?
epl-1.0 | 3 | licensed under the eclipse public license | (?: version| v)? 1(?: 0)?
epl | 3 | licensed under the eclipse public license |
eupl | 3 | licensed under the eupl | (?: version| v)?(?: 1 [012])?(?: only| or later)?
cddl | 3 | licensed under the common development and distribution license | (?: cddl)?(?: version| v)?(?: 1 [01])?
isc | 3 | licensed under the isc license |
zlib | 3 | licensed under the zlib license |
unlicense | 3 | licensed under the unlicense |
wtfpl | 3 | licensed under the wtfpl | (?: version \d)?
bsl-1.0 | 3 | licensed under the boost software license | (?: version 1 0)?
busl-1.1 | 3 | licensed under the business source license | (?: (?:version |v ?)?1 1)?
sspl-1.0 | 3 | licensed under the server side public license | (?: (?:version |v ?)?1)?
elastic-2.0 | 3 | licensed under the elastic license | (?: (?:version |v ?)?2(?: 0)?)?
artistic | 3 | licensed under the artistic license | (?: (?:version )?[12] 0)?
ofl-1.1 | 3 | licensed under the sil open font license | (?: version 1 [01])?
odbl-1.0 | 3 | licensed under the open database license | (?: odbl)?(?: v?1 0)?
ogl | 3 | licensed under the open government licence | (?: v ?[123](?: 0)?)?
cc0-1.0 | 3 | licensed under cc0 | (?: 1 0)?(?: universal)?
cc-by | 3 | licensed under cc by | (?: [1234] [05])?(?: international| unported)?
cc-by-sa | 3 | licensed under cc by sa | (?: [1234] [05])?(?: international| unported)?
cc-by-nd | 3 | licensed under cc by nd | (?: [1234] [05])?(?: international| unported)?
cc-by-nc | 3 | licensed under cc by nc | (?: [1234] [05])?(?: international| unported)?
cc-by-nc-sa | 3 | licensed under cc by nc sa | (?: [1234] [05])?(?: international| unported)?
cc-by-nc-nd | 3 | licensed under cc by nc nd | (?: [1234] [05])?(?: international| unported)?
cc-by-nc-nd | 3 | creative commons attribution noncommercial noderivatives | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nc-sa | 3 | creative commons attribution noncommercial sharealike | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nc-nd | 3 | creative commons attribution non commercial no derivatives | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nc-sa | 3 | creative commons attribution non commercial share alike | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nc | 3 | creative commons attribution noncommercial | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nc | 3 | creative commons attribution non commercial | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nd | 3 | creative commons attribution noderivatives | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nd | 3 | creative commons attribution no derivatives | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-sa | 3 | creative commons attribution sharealike | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-sa | 3 | creative commons attribution share alike | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by | 3 | creative commons attribution | (?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc0-1.0 | 3 | creative commons zero | (?: v?1 0)?(?: universal)?(?: license)?
cc0-1.0 | 3 | creative commons cc0 | (?: 1 0)?(?: universal)?(?: license)?
public-domain | 3 | dedicated to the public domain |
public-domain | 3 | placed in the public domain |
gpl-1.0 | 2 | gnu general public license | (?: gpl)? (?:version |v ?)1(?: 0)?
gpl-2.0 | 2 | gnu general public license | (?: gpl)? (?:version |v ?)2(?: 0)?(?: or later)?
gpl-3.0 | 2 | gnu general public license | (?: gpl)? (?:version |v ?)3(?: 0)?(?: or later)?
gpl-2.0 | 2 | gnu gpl | (?: license)? ?(?:version |v ?)2(?: 0)?
gpl-3.0 | 2 | gnu gpl | (?: license)? ?(?:version |v ?)3(?: 0)?
gpl-2.0 | 2 | gplv2 | (?: or later| only)?(?: license)?
gpl-3.0 | 2 | gplv3 | (?: or later| only)?(?: license)?
gpl-2.0 | 2 | gpl 2 0 | (?: or later| only)?
gpl-3.0 | 2 | gpl 3 0 | (?: or later| only)?
lgpl-2.0 | 2 | gnu library general public license | (?: (?:version |v ?)2(?: 0)?)?
lgpl-2.1 | 2 | gnu lesser general public license | (?: lgpl)? (?:version |v ?)2 1
lgpl-3.0 | 2 | gnu lesser general public license | (?: lgpl)? (?:version |v ?)3(?: 0)?
lgpl-2.1 | 2 | lgplv2 | (?: 1)?(?: or later)?
lgpl-3.0 | 2 | lgplv3 | (?: or later)?
agpl-3.0 | 2 | gnu affero general public license | (?: agpl)? (?:version |v ?)3(?: 0)?
agpl-3.0 | 2 | agplv3 | (?: or later)?
gfdl-1.3 | 2 | gnu free documentation license | (?: gfdl)? (?:version |v ?)1 [123]
apache-2.0 | 2 | apache license | (?: version| v)? ?2(?: 0)?
apache-1.1 | 2 | apache license | (?: version| v)? ?1 1
apache-1.0 | 2 | apache license | (?: version| v)? ?1 0
apache-2.0 | 2 | apache 2 0 license |
mpl-2.0 | 2 | mozilla public license | (?: version| v)? ?2(?: 0)?
mpl-1.1 | 2 | mozilla public license | (?: version| v)? ?1 1
epl-2.0 | 2 | eclipse public license | (?: version| v)? ?2(?: 0)?
epl-1.0 | 2 | eclipse public license | (?: version| v)? ?1(?: 0)?
bsd-2-clause | 2 | bsd 2 clause license |
bsd-3-clause | 2 | bsd 3 clause license |
bsd-2-clause | 2 | simplified bsd license |
bsd-3-clause | 2 | modified bsd license |
bsd-4-clause | 2 | original bsd license |
cc-by-nc-nd | 2 | cc by nc nd | (?: [1234] [05])?
cc-by-nc-sa | 2 | cc by nc sa | (?: [1234] [05])?
cc-by-nc | 2 | cc by nc | (?: [1234] [05])?
cc-by-nd | 2 | cc by nd | (?: [1234] [05])?
cc-by-sa | 2 | cc by sa | (?: [1234] [05])?
cc-by | 2 | cc by | [1234] [05]
cc0-1.0 | 2 | cc0 1 0 |
gpl | 1 | gnu general public license |
lgpl | 1 | gnu lesser general public license |
agpl | 1 | gnu affero general public license |
gfdl | 1 | gnu free documentation license |
gpl | 1 | gnu gpl |
apache | 1 | apache license |
mit | 1 | mit license |
mit | 1 | x11 license |
cc-by | 1 | cc by |
cc0 | 1 | cc0 |
bsd | 1 | bsd license |
isc | 1 | isc license |
zlib | 1 | zlib license |
mpl | 1 | mozilla public license |
epl | 1 | eclipse public license |
cpl-1.0 | 1 | common public license |
eupl | 1 | european union public licence |
cddl | 1 | common development and distribution license |
bsl-1.0 | 1 | boost software license |
busl | 1 | business source license |
sspl-1.0 | 1 | server side public license |
artistic | 1 | artistic license |
ofl | 1 | open font license |
odbl | 1 | open database license |
psf-2.0 | 1 | python software foundation license |
ncsa | 1 | university of illinois ncsa open source license |
creative-commons | 1 | creative commons | (?: licen[cs]e)?
proprietary | 1 | all rights reserved |
"""


def license_rules() -> list[Rule]:
    rules = []
    for order, line in enumerate(_RULES.strip().splitlines()):
        label, priority, opening, rest = (part.strip() for part in line.split("|", 3))
        if rest and not rest.startswith("(?: "):
            rest = " " + rest
        rules.append(Rule(order, label, int(priority), opening, f"^{opening}{rest}(?= |$)"))
    return rules
