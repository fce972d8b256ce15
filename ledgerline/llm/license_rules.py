"""Signatures of licenses, written for text in which single spaces part lowercase words.

Each line of a group is ``label | keyword | pattern``. The keyword is a word that every match
contains; it says whether a text is searched at all. Patterns match whole words. Groups come in order
of priority, and so do the lines of a group. The number is how sure a match makes it that the
license applies.
"""

from __future__ import annotations

from typing import NamedTuple


class Group(NamedTuple):
    name: str
    confidence: float
    rules: str


#: Short phrases that always count, whatever else stands around them.
PHRASES = Group("phrase", 0.9, r"""
mit | mit | under the mit license
apache-2 | apache | apache license version 2
cc-by-nc | nc | cc by nc
""")

#: Sentences that stand in the license itself.
TEXTS = Group("text", 1.0, r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0 | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software .{20,400} furnished to do so the software is provided as is
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | fee | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided
0bsd | fee | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd | fee | permission to use copy modify (and )?distribute (and sell )?this software and its documentation for any purpose (is hereby granted )?without fee
ntp | documentation | permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided
bsd-1-clause | redistributions | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer this software is provided
bsd-3-clause | contributors | neither the names? of (\S+ ){1,20}nor the names of (its|their|any) contributors may be used to endorse or promote
bsd-3-clause-clear | patent | no express or implied licenses to any party s patent rights are granted by this license
bsd-4-clause | acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
apache-1.1 | acknowledgment | the end user documentation included with the redistribution if any must include the following acknowledgment
apache-2 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce
apache-2 | compliance | licensed under the apache license version 2 0 the license you may not use this file except in compliance
gpl | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2-or-later | redistribute | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3-or-later | redistribute | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2 | redistribute | redistribute it and or modify it under the terms of the gnu general public license version 2 (only )?as published by the free software foundation
gpl-3 | redistribute | redistribute it and or modify it under the terms of the gnu general public license version 3 (only )?as published by the free software foundation
lgpl-2.1-or-later | lesser | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-2-or-later | library | under the terms of the gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
lgpl-3-or-later | lesser | under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3-or-later | affero | under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3 | interact | your modified version must prominently offer all users interacting with it remotely .{0,80}if your version supports such interaction|if you modify the program your modified version must prominently offer all users who interact with it remotely
gpl-classpath-exception | linking | linking this library statically or dynamically with other modules is making a combined work based on this library
gpl-gcc-exception | runtime | you have permission to propagate a work of target code formed by combining the runtime library with independent modules
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
npl-1.1 | netscape | the contents of this file are subject to the netscape public license version 1 1
epl-1 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-2 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license (v )?2 0
cddl-1 | cddl | the contents of this file are subject to the terms of the common development and distribution license (the license|version 1 0|cddl)( \S+){0,12} cddl
cpl-1 | accompanying | the accompanying program is provided under the terms of this common public license
ipl-1 | accompanying | the accompanying program is provided under the terms of this ibm public license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | verbatim | everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
cc0-1 | waives | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc-by-4 | attribution | by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons attribution 4 0 international public license
cc-by-sa-4 | sharealike | accept and agree to be bound by the terms and conditions of this creative commons attribution sharealike 4 0 international public license
cc-by-nc-4 | noncommercial | accept and agree to be bound by the terms and conditions of this creative commons attribution noncommercial 4 0 international public license
cc-by-nc-sa-4 | noncommercial | accept and agree to be bound by the terms and conditions of this creative commons attribution noncommercial sharealike 4 0 international public license
cc-by-nc-nd-4 | noncommercial | accept and agree to be bound by the terms and conditions of this creative commons attribution noncommercial noderivatives 4 0 international public license
cc-by-nd-4 | noderivatives | accept and agree to be bound by the terms and conditions of this creative commons attribution noderivatives 4 0 international public license
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng | libpng | the origin of this source code must not be misrepresented .{0,800}libpng|the png reference library is supplied as is .{0,800}libpng
bsl-1 | obtaining | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
artistic-1 | artistic | the intent of this document is to state the conditions under which a package may be copied .{0,4000}artistic
artistic-2 | package | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
ofl-1.1 | font | the ofl allows the licensed fonts to be used studied modified and redistributed freely .{0,300}font|this font software is licensed under the sil open font license version 1 1
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
ssleay | cryptographic | this product includes cryptographic software written by eric young
php-3 | php | this product includes php software freely available from
python-2 | psf | psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test
postgresql | regents | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted .{0,400}regents
ncsa | ncsa | permission is hereby granted free of charge .{0,800}neither the names of .{0,300}ncsa
curl | fee | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
vim | vim | there are no restrictions on distributing unmodified copies of vim
beerware | beer | if we meet some day and you think this stuff is worth it you can buy me a beer
json | evil | the software shall be used for good not evil
unicode-3 | unicode | permission is hereby granted free of charge to any person obtaining a copy of (the )?unicode data files
eupl-1.2 | eupl | this european union public licence the eupl applies to the work
cecill-2 | cecill | this software is governed by the cecill license under french law
cecill-b | cecill | this software is governed by the cecill b license under french law
cecill-c | cecill | this software is governed by the cecill c license under french law
ms-pl | contributor | if you use the software you accept this license if you do not accept the license do not use the software .{0,3000}each contributor grants you
afl-3 | academic | licensed under the academic free license version 3 0
osl-3 | open | licensed under the open software license version 3 0
gfdl | invariant | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license .{0,250}invariant
busl-1.1 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
sspl-1 | service | if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available
elastic-2 | managed | you may not provide the software to third parties as a hosted or managed service
polyform-noncommercial | noncommercial | any noncommercial purpose is a permitted purpose
all-rights-reserved | reproduced | no part of this (publication|book|work|document|website) may be reproduced( \S+){0,8} without( the)?( \S+){0,3} permission
""")

#: Identifiers that name a license without doubt.
IDENTIFIERS = Group("identifier", 1.0, r"""
apache-2 | spdx | spdx license identifier apache 2 0
apache-1.1 | spdx | spdx license identifier apache 1 1
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
isc | spdx | spdx license identifier isc
0bsd | spdx | spdx license identifier 0bsd
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
gpl-2-or-later | spdx | spdx license identifier gpl 2 0 or later
gpl-3-or-later | spdx | spdx license identifier gpl 3 0 or later
gpl-2 | spdx | spdx license identifier gpl 2 0( only)?
gpl-3 | spdx | spdx license identifier gpl 3 0( only)?
lgpl-2.1-or-later | spdx | spdx license identifier lgpl 2 1 or later
lgpl-3-or-later | spdx | spdx license identifier lgpl 3 0 or later
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1( only)?
lgpl-3 | spdx | spdx license identifier lgpl 3 0( only)?
agpl-3-or-later | spdx | spdx license identifier agpl 3 0 or later
agpl-3 | spdx | spdx license identifier agpl 3 0( only)?
mpl-1.1 | spdx | spdx license identifier mpl 1 1
mpl-2 | spdx | spdx license identifier mpl 2 0
epl-1 | spdx | spdx license identifier epl 1 0
epl-2 | spdx | spdx license identifier epl 2 0
cddl-1 | spdx | spdx license identifier cddl 1 0
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
cc0-1 | spdx | spdx license identifier cc0 1 0
cc-by-4 | spdx | spdx license identifier cc by 4 0
cc-by-sa-4 | spdx | spdx license identifier cc by sa 4 0
cc-by-nc-4 | spdx | spdx license identifier cc by nc 4 0
zlib | spdx | spdx license identifier zlib
bsl-1 | spdx | spdx license identifier bsl 1 0
artistic-2 | spdx | spdx license identifier artistic 2 0
ofl-1.1 | spdx | spdx license identifier ofl 1 1
python-2 | spdx | spdx license identifier psf 2 0
postgresql | spdx | spdx license identifier postgresql
ncsa | spdx | spdx license identifier ncsa
eupl-1.2 | spdx | spdx license identifier eupl 1 2
busl-1.1 | spdx | spdx license identifier busl 1 1
sspl-1 | spdx | spdx license identifier sspl 1 0
""")

#: Addresses of license texts.
ADDRESSES = Group("address", 0.95, r"""
apache-2 | apache | (www )?apache org licenses license 2 0
apache-1.1 | apache | (www )?apache org licenses license 1 1
mit | opensource | (www )?opensource org licenses? mit( license)?
bsd-2-clause | opensource | (www )?opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | (www )?opensource org licenses? bsd 3 clause
isc | opensource | (www )?opensource org licenses? isc
artistic-2 | opensource | (www )?opensource org licenses? artistic( license)? 2 0
gpl-2 | gnu | (www )?gnu org licenses (old licenses )?gpl 2 0
gpl-3 | gnu | (www )?gnu org licenses gpl 3 0
gpl | gnu | (www )?gnu org (licenses|copyleft) gpl
lgpl-2.1 | gnu | (www )?gnu org licenses (old licenses )?lgpl 2 1
lgpl-3 | gnu | (www )?gnu org licenses lgpl 3 0
lgpl | gnu | (www )?gnu org (licenses|copyleft) lgpl
agpl-3 | gnu | (www )?gnu org licenses agpl 3 0
gfdl | gnu | (www )?gnu org (licenses|copyleft) fdl
mpl-2 | mozilla | (www )?mozilla org mpl 2 0
mpl-1.1 | mozilla | (www )?mozilla org mpl mpl 1 1
epl-2 | eclipse | (www )?eclipse org legal epl (v )?2 0
epl-1 | eclipse | (www )?eclipse org legal epl v10
unlicense | unlicense | unlicense org
wtfpl | wtfpl | (www )?wtfpl net
bsl-1 | boost | (www )?boost org license 1 0
ofl-1.1 | ofl | scripts sil org ofl
php-3 | php | (www )?php net license 3 0[01]?
cc0-1 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-sa | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by | creativecommons | creativecommons org licenses by [1-4] [05]
elastic-2 | elastic | (www )?elastic co licensing elastic license
sspl-1 | mongodb | (www )?mongodb com licensing server side public license
""")

#: Names of licenses in running text. Longer names stand before those they contain.
NAMES = Group("name", 0.8, r"""
apache-2 | apache | apache (software )?licen[cs]e v?(ersion )?2( 0)?
apache-2 | apache | apache 2( 0)? licen[cs]ed?
apache-2 | apache | apache license v2( 0)?
apache-1.1 | apache | apache (software )?license (version )?1 1
apache | apache | licensed under the apache (software )?license
mit | mit | (the |an? )?mit licen[cs]ed?
mit | mit | licensed under (the )?mit
mit | expat | expat licen[cs]e
x11 | x11 | x11 licen[cs]e
isc | isc | isc licen[cs]ed?
bsd-2-clause | bsd | (simplified|freebsd|2 clause|two clause) bsd licen[cs]e
bsd-2-clause | bsd | bsd 2 clause( licen[cs]e)?
bsd-3-clause | bsd | (new|revised|modified|3 clause|three clause) bsd licen[cs]e
bsd-3-clause | bsd | bsd 3 clause( licen[cs]e)?
bsd-4-clause | bsd | (original|old|4 clause|four clause) bsd licen[cs]e
bsd | bsd | bsd (style )?licen[cs]ed?
agpl-3-or-later | affero | gnu affero general public licen[cs]e (version |v )?3 or( \S+){0,3} later
agpl-3 | affero | (gnu )?affero general public licen[cs]e (version |v )?3
agpl | affero | (gnu )?affero general public licen[cs]e
agpl-3 | agplv3 | (gnu )?agplv3
agpl-3 | agpl | (gnu )?agpl (version |v )?3( 0)?
lgpl-2.1 | lesser | (gnu )?lesser general public licen[cs]e (version |v )?2 1
lgpl-3 | lesser | (gnu )?lesser general public licen[cs]e (version |v )?3
lgpl | lesser | (gnu )?lesser general public licen[cs]e
lgpl-2 | library | gnu library general public licen[cs]e (version |v )?2
lgpl-3 | lgplv3 | (gnu )?lgplv3
lgpl-2.1 | lgplv2 | (gnu )?lgplv2( 1)?
lgpl-2.1 | lgpl | (gnu )?lgpl (version |v )?2 1
lgpl-3 | lgpl | (gnu )?lgpl (version |v )?3( 0)?
gpl-3-or-later | gnu | gnu general public licen[cs]e (version |v )?3 or( \S+){0,3} later
gpl-2-or-later | gnu | gnu general public licen[cs]e (version |v )?2 or( \S+){0,3} later
gpl-3 | gnu | gnu general public licen[cs]e (version |v )?3( 0)?
gpl-2 | gnu | gnu general public licen[cs]e (version |v )?2( 0)?
gpl-1 | gnu | gnu general public licen[cs]e (version |v )?1( 0)?
gpl | gnu | gnu general public licen[cs]e
gpl-3 | gplv3 | (gnu )?gplv3
gpl-2 | gplv2 | (gnu )?gplv2
gpl-3 | gpl | (gnu )?gpl (version |v )?3( 0)?
gpl-2 | gpl | (gnu )?gpl (version |v )?2( 0)?
gpl | gpl | (gnu gpl|gpl licen[cs]ed?)
gfdl | documentation | gnu free documentation licen[cs]e
mpl-2 | mozilla | mozilla public licen[cs]e (version |v )?2( 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e (version |v )?1 1
mpl | mozilla | mozilla public licen[cs]e
epl-2 | eclipse | eclipse public licen[cs]e (version |v )?2( 0)?
epl-1 | eclipse | eclipse public licen[cs]e (version |v )?1( 0)?
epl | eclipse | eclipse public licen[cs]e
cddl-1 | development | common development and distribution licen[cs]e
cpl-1 | common | common public licen[cs]e (version |v )?1 0
cc-by-nc-nd | nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | sa | cc by nc sa( [1-4] [05])?
cc-by-nc | nc | cc by nc [1-4] [05]
cc-by-nd | nd | cc by nd( [1-4] [05])?
cc-by-sa | sa | cc by sa( [1-4] [05])?
cc-by | cc | cc by [1-4] [05]
cc0-1 | cc0 | cc0( 1 0)?( universal)?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc | commons | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nd | commons | creative commons attribution no ?deriv(ative)?s( [1-4] [05])?
cc-by-sa | commons | creative commons attribution share ?alike( [1-4] [05])?
cc-by | commons | creative commons attribution( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc | commons | (under|with) an? creative commons licen[cs]e
odbl-1 | database | open (data commons )?database licen[cs]e
odc-by-1 | commons | open data commons attribution licen[cs]e
pddl-1 | dedication | public domain dedication and licen[cs]e
public-domain | domain | (released|dedicated|placed|is|are) (in|into|to) the public domain
ogl-3 | government | open government licen[cs]e v?(ersion )?3( 0)?
bsl-1 | boost | boost software licen[cs]e
zlib | zlib | zlib( libpng)? licen[cs]e
artistic-2 | artistic | (perl )?artistic licen[cs]e (version )?2( 0)?
artistic-1 | artistic | (perl )?artistic licen[cs]e
ofl-1.1 | font | (sil )?open font licen[cs]e
python-2 | python | python software foundation licen[cs]e
php-3 | php | php licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
eupl-1.2 | eupl | eupl (version |v )?1 2
eupl | european | european union public licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
afl-3 | academic | academic free licen[cs]e
osl-3 | open | open software licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa( open source)? licen[cs]e
busl-1.1 | business | business source licen[cs]e
sspl-1 | server | server side public licen[cs]e
elastic-2 | elastic | elastic licen[cs]e (2 0|v2)
openrail | openrail | (creativeml |bigscience )?openrail( m)?( licen[cs]e)?
llama | llama | llama [2-4]( [1-3])? community licen[cs]e
wtfpl | wtfpl | wtfpl
unlicense | unlicense | the unlicense
""")

#: Signs of terms that don't say which.
HINTS = Group("hint", 0.4, r"""
all-rights-reserved | reserved | all rights reserved
proprietary | proprietary | (proprietary and confidential|confidential and proprietary)
proprietary | unauthorized | unauthorized (copying|reproduction|distribution|use)( or distribution)? of this (file|work|document|software|program)
free-software | free | this (program|library|software) is free software
see-license | license | see (the )?(file )?license( txt| md)?( file)? for (more |further )?(details|information|terms)
see-license | copying | see (the )?(file )?copying( txt| lib)?( file)? for (more |further )?(details|information|terms)
""")

GROUPS = (PHRASES, TEXTS, IDENTIFIERS, ADDRESSES, NAMES, HINTS)
