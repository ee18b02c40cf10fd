"""Signature rules for licenses and notices of rights.

Rules match texts in lower case of which only letters and digits are left, with one
space between words. A line of a table is ``label | keyword | pattern``: the pattern,
a regular expression for whole words, is only tried in texts that hold the keyword.
The tables go from strong evidence to weak; within one, earlier lines go first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Names with a version, and sentences that stand in one license only.
EXACT = r"""
apache-2 | apache | apache (software )?licen[sc]e (version |v ?)?2( 0)?
apache-2 | apache | apache 2( 0)? licen[sc]e
apache-2 | licenses license 2 0 | apache org licenses license 2 0
apache-1.1 | apache | apache (software )?licen[sc]e (version |v ?)?1 1
apache-1 | apache | apache (software )?licen[sc]e (version |v ?)?1 0
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | opensource org | opensource org licenses mit( license)?
mit-0 | mit no attribution | mit no attribution( licen[sc]e)?
x11 | x11 | x11 licen[sc]e
isc | permission to use copy | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc licen | isc licen[sc]e
bsd-0 | bsd | (0|zero) clause bsd( licen[sc]e)?
bsd-0 | bsd | bsd (0|zero) clause( licen[sc]e)?
bsd-2 | bsd | (2|two) clause bsd( licen[sc]e)?
bsd-2 | bsd | bsd (2|two) clause( licen[sc]e)?
bsd-2 | bsd | (simplified|freebsd) bsd licen[sc]e
bsd-3 | bsd | (3|three) clause bsd( licen[sc]e)?
bsd-3 | bsd | bsd (3|three) clause( licen[sc]e)?
bsd-3 | bsd | (new|modified|revised) bsd licen[sc]e
bsd-3 | neither the name | neither the name of .{1,120}? may be used to endorse or promote products derived from this software
bsd-4 | bsd | (4|four) clause bsd( licen[sc]e)?
bsd-4 | bsd | bsd (4|four) clause( licen[sc]e)?
bsd-4 | bsd | (original|old) bsd licen[sc]e
bsd-4 | advertising materials | all advertising materials mentioning features or use of this software
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
agpl-3 | affero | gnu affero general public licen[sc]e (version |v ?)?3( 0)?
agpl-3 | agpl | (gnu )?agpl ?(version |v ?)?3( 0)?
agpl-3 | licenses agpl | gnu org licenses agpl( 3 0)?
lgpl-3 | lesser general public | gnu lesser general public licen[sc]e (version |v ?)?3( 0)?
lgpl-2.1 | lesser general public | gnu lesser general public licen[sc]e (version |v ?)?2 1
lgpl-2 | library general public | gnu library general public licen[sc]e (version |v ?)?2( 0)?
lgpl-3 | lgpl | (gnu )?lgpl ?(version |v ?)?3( 0)?
lgpl-2.1 | lgpl | (gnu )?lgpl ?(version |v ?)?2 1
lgpl-2 | lgpl | (gnu )?lgpl ?(version |v ?)?2( 0)?
gpl-3 | general public | (gnu )?general public licen[sc]e (version |v ?)?3( 0)?
gpl-2 | general public | (gnu )?general public licen[sc]e (version |v ?)?2( 0)?
gpl-1 | general public | (gnu )?general public licen[sc]e (version |v ?)?1( 0)?
gpl-3 | general public | version 3 of the (gnu )?general public licen[sc]e
gpl-2 | general public | version 2 of the (gnu )?general public licen[sc]e
gpl-2 | general public | general public licen[sc]e as published by the free software foundation either version 2
gpl-3 | general public | general public licen[sc]e as published by the free software foundation either version 3
gpl-3 | gpl | (gnu )?gpl ?(version |v ?)?3( 0)?
gpl-2 | gpl | (gnu )?gpl ?(version |v ?)?2( 0)?
gfdl-1.3 | free documentation | gnu free documentation licen[sc]e (version |v ?)?1 3
gfdl-1.2 | free documentation | gnu free documentation licen[sc]e (version |v ?)?1 2
gfdl-1.1 | free documentation | gnu free documentation licen[sc]e (version |v ?)?1 1
mpl-2 | mozilla public | mozilla public licen[sc]e (version |v ?)?2( 0)?
mpl-1.1 | mozilla public | mozilla public licen[sc]e (version |v ?)?1 1
mpl-1 | mozilla public | mozilla public licen[sc]e (version |v ?)?1 0
mpl-2 | mozilla org mpl | mozilla org mpl 2 0
epl-2 | eclipse public | eclipse public licen[sc]e (version |v ?)?2( 0)?
epl-1 | eclipse public | eclipse public licen[sc]e (version |v ?)?1( 0)?
edl-1 | eclipse distribution | eclipse distribution licen[sc]e (version |v ?)?1( 0)?
eupl-1.2 | european union public | european union public licen[sc]e (version |v ?)?1 2
eupl-1.1 | european union public | european union public licen[sc]e (version |v ?)?1 1
eupl-1.2 | eupl | eupl (version |v ?)?1 2
cddl-1.1 | common development and distribution | common development and distribution licen[sc]e (version |v ?)?1 1
cddl-1 | common development and distribution | common development and distribution licen[sc]e (version |v ?)?1( 0)?
cddl-1 | cddl | cddl (version |v ?)?1( 0)?
cpl-1 | common public | common public licen[sc]e (version |v ?)?1( 0)?
cpal-1 | common public attribution | common public attribution licen[sc]e (version |v ?)?1( 0)?
osl-3 | open software licen | open software licen[sc]e (version |v ?)?3( 0)?
afl-3 | academic free licen | academic free licen[sc]e (version |v ?)?3( 0)?
artistic-2 | artistic licen | artistic licen[sc]e (version |v ?)?2( 0)?
artistic-1 | artistic licen | artistic licen[sc]e (version |v ?)?1( 0)?
ms-pl | microsoft public | microsoft public licen[sc]e( ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e( ms rl)?
bsl-1 | boost software | boost software licen[sc]e (version |v ?)?1( 0)?
busl-1.1 | business source | business source licen[sc]e (version |v ?)?1 1
sspl-1 | server side public | server side public licen[sc]e (version |v ?)?1
elastic-2 | elastic licen | elastic licen[sc]e (version |v ?)?2( 0)?
python-2 | python software foundation | python software foundation licen[sc]e( version 2)?
php-3.01 | php licen | php licen[sc]e (version |v ?)?3 01
zpl-2.1 | zope public | zope public licen[sc]e (version |v ?)?2 1
ofl-1.1 | open font | (sil )?open font licen[sc]e (version |v ?)?1 1
lppl-1.3c | latex project public | latex project public licen[sc]e (version |v ?)?1 3c?
zlib | this software is provided as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib | zlib | zlib( libpng)? licen[sc]e
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
unlicense | unlicense | (the )?unlicense
wtfpl | do what the | do what the f\w+ you want to public licen[sc]e
wtfpl | wtfpl | wtfpl
blueoak-1 | blue oak | blue oak model licen[sc]e( 1 0 0)?
mulan-2 | mulan | mulan (psl|permissive software licen[sc]e) ?(version |v ?)?2
ncsa | illinois ncsa | university of illinois ncsa open source licen[sc]e
postgresql | postgresql licen | postgresql licen[sc]e
curl | curl licen | curl licen[sc]e
openssl | openssl licen | openssl licen[sc]e
cc0-1 | cc0 | cc0( 1 0)?( universal)?
cc0-1 | publicdomain zero | creativecommons org publicdomain zero 1 0
cc-by-nc-sa | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc-nd | cc by nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc | cc by nc | cc by nc( [1-4] [05])?
cc-by-sa | cc by sa | cc by sa( [1-4] [05])?
cc-by-nd | cc by nd | cc by nd( [1-4] [05])?
cc-by | cc by | cc by( [1-4] [05])?
cc-by-nc-sa | noncommercial | (creative commons )?attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc-nd | noncommercial | (creative commons )?attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?
cc-by-nc | noncommercial | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nc | non commercial | creative commons attribution non commercial( [1-4] [05])?
cc-by-sa | creative commons | creative commons attribution share ?alike( [1-4] [05])?
cc-by-nd | creative commons | creative commons attribution no ?deriv(ative)?s( [1-4] [05])?
cc-by | creative commons | creative commons attribution( [1-4] [05])?( international| unported| generic)? licen[sc]e
cc-by | creative commons | creative commons attribution [1-4] [05]
cc-by-nc-sa | licenses by nc sa | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc-nd | licenses by nc nd | creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc | licenses by nc | creativecommons org licenses by nc( [1-4] [05])?
cc-by-sa | licenses by sa | creativecommons org licenses by sa( [1-4] [05])?
cc-by-nd | licenses by nd | creativecommons org licenses by nd( [1-4] [05])?
cc-by | licenses by | creativecommons org licenses by( [1-4] [05])?
odbl-1 | open database | (odc )?open database licen[sc]e( odbl)?( v?1 0)?
odc-by-1 | open data commons | open data commons attribution licen[sc]e( v?1 0)?
pddl-1 | public domain dedication | (odc |open data commons )?public domain dedication and licen[sc]e
cdla-permissive-2 | community data | community data licen[sc]e agreement permissive( version)?( 2 0)?
cdla-sharing-1 | community data | community data licen[sc]e agreement sharing( version)?( 1 0)?
ogl-uk-3 | open government | (uk )?open government licen[sc]e (version |v ?)?3( 0)?
etalab-2 | licence ouverte | licence ouverte( etalab)? (version |v ?)?2( 0)?
dl-de-by-2 | datenlizenz deutschland | datenlizenz deutschland namensnennung( version)?( 2 0)?
dl-de-zero-2 | datenlizenz deutschland | datenlizenz deutschland zero( version)?( 2 0)?
openrail-m | openrail | (creativeml |bigscience |bigcode )?open ?rail m?( licen[sc]e)?
"""

# Names without a version.
FAMILY = r"""
apache | apache | (the )?apache (software )?licen[sc]e
mit | mit licen | (the )?mit licen[sc]e
mit | mit lizenz | mit lizenz
mit | licence mit | licence mit
mit | licencia mit | licencia mit
bsd | bsd licen | (the )?bsd( style)? licen[sc]e
bsd | bsd lizenz | bsd lizenz
agpl | affero | (gnu )?affero general public licen[sc]e
agpl | agpl | (gnu )?agpl
lgpl | lesser general public | (gnu )?lesser general public licen[sc]e
lgpl | library general public | (gnu )?library general public licen[sc]e
lgpl | lgpl | (gnu )?lgpl
gpl | general public | (gnu )?general public licen[sc]e
gpl | gpl | (gnu )?gpl
gfdl | free documentation | (gnu )?free documentation licen[sc]e
mpl | mozilla public | mozilla public licen[sc]e
epl | eclipse public | eclipse public licen[sc]e
eupl | european union public | european union public licen[sc]e
cddl | common development and distribution | common development and distribution licen[sc]e
artistic | artistic licen | artistic licen[sc]e
ofl | open font | (sil )?open font licen[sc]e
sspl | server side public | server side public licen[sc]e
busl | business source | business source licen[sc]e
ogl | open government | open government licen[sc]e
etalab | licence ouverte | licence ouverte
creative-commons | creative commons | creative commons licen[sc]es?
creative-commons | creative commons | lizenz creative commons
creative-commons | creative commons | licence creative commons
creative-commons | creative commons | licencia creative commons
public-domain | public domain | (released|placed|dedicated) (in|into|to) the public domain
public-domain | gemeinfrei | gemeinfrei
public-domain | domaine public | (dans le )?domaine public
public-domain | dominio público | dominio público
"""

# Notices that restrict or grant rights without naming a license.
NOTICE = r"""
all-rights-reserved | all rights reserved | all rights reserved
all-rights-reserved | alle rechte vorbehalten | alle rechte vorbehalten
all-rights-reserved | tous droits réservés | tous droits réservés
all-rights-reserved | todos los derechos reservados | todos los derechos reservados
proprietary | proprietary and confidential | proprietary and confidential
proprietary | unauthorized copying | unauthorized copying of this (file|document|work)
proprietary | may not be reproduced | may not be reproduced .{0,80}?without( the)?( prior)? written permission
non-commercial | non commercial use only | (for )?non commercial use only
non-commercial | noncommercial use only | (for )?noncommercial use only
unnamed-license | licensed under | licensed under (the )?(terms|conditions) of
unnamed-license | license agreement | (end user )?license agreement
"""

# How sure a table's rules are, from 0 to 1.
TABLES = ((EXACT, 1.0), (FAMILY, 0.8), (NOTICE, 0.4))


@dataclass(frozen=True)
class LicenseRule:
    """A pattern for whole words that is tried where ``keyword`` occurs; a lower ``priority`` is stronger."""

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float

    def compiled(self) -> re.Pattern[bytes]:
        return re.compile(f"(?<= )(?:{self.pattern})(?= )".encode())


def license_rules() -> list[LicenseRule]:
    """All rules in order: identifier tags, then the tables.

    For every label there are rules for the tag that names it in a source file and for
    a field of a package description.
    """
    tables = [[line.split(" | ") for line in table.strip().splitlines()] for table, _ in TABLES]
    rules = []
    for label in dict.fromkeys(row[0] for row in tables[0] + tables[1]):
        name = re.sub("[^a-z0-9]", " ", label) + "( 0)?( only| or later| clause)?"
        rules.append(LicenseRule(label, "spdx license identifier", f"spdx license identifier {name}", 0, 1.0))
        rules.append(LicenseRule(label, "license expression", f"license expression {name}", 0, 1.0))
    for priority, (rows, (_, score)) in enumerate(zip(tables, TABLES), 1):
        rules += [LicenseRule(*row, priority, score) for row in rows]
    return rules
