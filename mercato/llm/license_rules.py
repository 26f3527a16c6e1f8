"""Signature rules for licence notices.

Rules match normalised text: words of letters and digits, A-Z folded, parted by single
spaces. A line holds the label, the priority (higher wins where detections overlap), the
keyword that must occur before the pattern is tried, and the pattern.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Phrases that are always reported, whatever else covers them.
BASE = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

SIGNATURES = r"""
adobe-2006 | 60 | adobe systems | adobe systems incorporated source code license agreement
adobe-utopia | 60 | utopia | permission to use reproduce display and distribute the listed typefaces .{0,40}?utopia
afl-2.1 | 60 | academic free | academic free license (v|version )?2 1
afl-3.0 | 60 | academic free | academic free license (v|version )?3( 0)?
agpl-1.0 | 70 | affero | affero general public license (v|version )?1( 0)?
agpl-3.0 | 70 | affero | (gnu )?affero general public license( as published by the free software foundation)?( either)? (v|version )?3( 0)?
agpl | 60 | affero | (gnu )?affero general public license
aladdin | 65 | aladdin | aladdin free public license( (v|version )?[89])?
apache-1.0 | 70 | apache | apache (software )?license (v|version )?1 0
apache-1.1 | 70 | apache | apache (software )?license (v|version )?1 1
apache-2.0 | 70 | apache | apache (software )?license (v|version )?2( 0)?
apache-2.0 | 70 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | 65 | apache | (www )?apache org licenses license 2 0
apache | 40 | apache | (under|subject to) (the )?apache license
apsl | 55 | apple public source | apple public source license
apsl-1.1 | 68 | apple public source | apple public source license (v|version |ver )?1 1
apsl-2.0 | 68 | apple public source | apple public source license (v|version |ver )?2( 0)?
arphic-1999 | 60 | arphic | arphic public license
artistic-1.0 | 60 | artistic | (perl )?artistic license (v|version )?1( 0)?
artistic-2.0 | 60 | artistic | artistic license (v|version )?2( 0)?
artistic | 40 | artistic | (the|perl) artistic license
beerware | 60 | beer | the beer ware license
beerware | 60 | beer | you can buy me a beer in return
bitstream-vera | 60 | bitstream vera | bitstream vera is a trademark of bitstream( inc)?
bittorrent-1.1 | 60 | bittorrent | bittorrent open source license( (v|version )?1 [01])?
blueoak-1.0 | 60 | blue oak | blue oak model license( (v|version )?1( 0)?( 0)?)?
bsd-1-clause | 70 | bsd | bsd (1|one) clause( license)?
bsd-2-clause | 70 | bsd | (simplified bsd license|bsd (2|two) clause( (license|simplified))?)
bsd-2-clause | 65 | freebsd | (the )?freebsd (license|copyright)
bsd-3-clause | 70 | bsd | ((new|revised|modified) bsd license|bsd (3|three) clause( (license|new))?)
bsd-3-clause | 60 | endorse or promote | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software
bsd-3-clause-clear | 72 | clear bsd | (the )?clear bsd license
bsd-3-clause-lbnl | 68 | lawrence berkeley | lawrence berkeley national labs? bsd( variant)? license
bsd-4-clause | 70 | bsd | (original bsd license|bsd (4|four) clause( license)?)
bsd-4-clause | 60 | advertising materials | all advertising materials mentioning features or use of this software
bsd | 40 | bsd | bsd (style )?licen[cs]ed?
bsd | 45 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
0bsd | 70 | bsd | (zero clause bsd|0bsd|bsd zero clause)( license)?
bsd-patent | 72 | patent | bsd (2 clause )?plus patent license
bsl-1.0 | 70 | boost | boost software license( (v|version )?1( 0)?)?
busl-1.1 | 70 | business source | business source license( (v|version )?1 1)?
c-uda-1.0 | 65 | computational use | computational use of data agreement( (v|version )?1( 0)?)?
cal-1.0 | 65 | cryptographic autonomy | cryptographic autonomy license( (v|version )?1( 0)?)?
catosl-1.1 | 65 | computer associates | computer associates trusted open source license( (v|version )?1 1)?
cc-by | 50 | creative commons | creative commons attribution( only)?( licen[cs]e)?
cc-by-2.0 | 60 | creative commons | creative commons attribution 2 0( generic)?
cc-by-2.5 | 60 | creative commons | creative commons attribution 2 5( generic)?
cc-by-2.5 | 60 | creativecommons | creativecommons org licenses by 2 5
cc-by-3.0 | 60 | creative commons | creative commons attribution 3 0( unported)?
cc-by-4.0 | 60 | creative commons | creative commons attribution 4 0( international)?
cc-by-4.0 | 55 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | 55 | creativecommons | creativecommons org licenses by 3 0
cc-by-2.0 | 55 | creativecommons | creativecommons org licenses by 2 0
cc-by-igo-3.0 | 72 | creative commons | creative commons attribution 3 0 igo
cc-by-sa | 65 | creative commons | creative commons attribution share ?alike
cc-by-sa-3.0 | 70 | creative commons | creative commons attribution share ?alike 3 0( unported)?
cc-by-sa-4.0 | 70 | creative commons | creative commons attribution share ?alike 4 0( international)?
cc-by-sa-3.0 | 60 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa-4.0 | 60 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-nc | 65 | creative commons | creative commons attribution non ?commercial
cc-by-nc-4.0 | 70 | creative commons | creative commons attribution non ?commercial 4 0( international)?
cc-by-nc-4.0 | 60 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nd | 65 | creative commons | creative commons attribution no ?deriv(ative)?s?( works)?
cc-by-nd-4.0 | 60 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nc-sa | 75 | creative commons | creative commons attribution non ?commercial share ?alike( 4 0| 3 0)?( international| unported)?
cc-by-nc-sa | 70 | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | 75 | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( 4 0| 3 0)?
cc-by-nc-nd | 70 | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc-by-sa | 45 | cc by | cc by sa( [1-4] [05])?
cc-by-nc | 45 | cc by | cc by nc( [1-4] [05])?
cc-by-nd | 45 | cc by | cc by nd( [1-4] [05])?
cc-by-nc-sa | 50 | cc by | cc by nc sa( [1-4] [05])?
cc-by-nc-nd | 50 | cc by | cc by nc nd( [1-4] [05])?
cc-by-4.0 | 45 | cc by | cc by 4 0
cc-by-3.0 | 45 | cc by | cc by 3 0
cc-sampling-plus | 65 | creative commons | creative commons sampling plus( 1 0)?
cc0-1.0 | 70 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | 70 | publicdomain | creativecommons org publicdomain zero 1 0
cc-pdm | 60 | publicdomain | creativecommons org publicdomain mark 1 0
cddl-1.0 | 70 | common development | common development and distribution license( cddl)?( (v|version )?1( 0)?)?
cddl-1.1 | 72 | common development | common development and distribution license( cddl)? (v|version )?1 1
cdla-permissive-1.0 | 70 | community data license | community data license agreement permissive( (v|version )?1( 0)?)?
cdla-permissive-2.0 | 72 | community data license | community data license agreement permissive (v|version )?2( 0)?
cdla-sharing-1.0 | 70 | community data license | community data license agreement sharing( (v|version )?1( 0)?)?
cecill-2.1 | 70 | cecill | cecill (free software license agreement )?(v|version )?2( 1)?
cecill-b | 70 | cecill | cecill b( free software license agreement)?
cecill-c | 70 | cecill | cecill c( free software license agreement)?
cecill | 50 | cecill | (under|governed by) the cecill license
cern-ohl | 60 | cern open hardware | cern open hardware licen[cs]e
cern-ohl-p-2.0 | 70 | cern open hardware | cern open hardware licen[cs]e (v|version )?2 permissive
cern-ohl-s-2.0 | 70 | cern open hardware | cern open hardware licen[cs]e (v|version )?2 strongly reciprocal
cern-ohl-w-2.0 | 70 | cern open hardware | cern open hardware licen[cs]e (v|version )?2 weakly reciprocal
commons-clause | 70 | commons clause | commons clause( license condition)?( (v|version )?1 0)?
condor-1.1 | 60 | condor public | condor public license( (v|version )?1 1)?
cpal-1.0 | 70 | common public attribution | common public attribution license( (v|version )?1( 0)?)?
cpl-1.0 | 65 | common public license | common public license( (v|version )?1( 0)?)?
curl | 65 | permission to use | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
dl-de-by-2.0 | 65 | datenlizenz | datenlizenz deutschland namensnennung( (v|version )?2 0)?
dl-de-zero-2.0 | 65 | datenlizenz | datenlizenz deutschland zero( (v|version )?2 0)?
ecl-2.0 | 70 | educational community | educational community license( (v|version )?2( 0)?)?
efl-2.0 | 60 | eiffel forum | eiffel forum license( (v|version )?[12])?
elastic-2.0 | 70 | elastic license | elastic license( (v|version )?2( 0)?)?
entessa | 60 | entessa | entessa public license( (v|version )?1 0)?
epl-1.0 | 70 | eclipse | eclipse public license( (v|version )?1( 0)?)?
epl-2.0 | 72 | eclipse | eclipse public license (v|version )?2( 0)?
edl-1.0 | 70 | eclipse | eclipse distribution license( (v|version )?1( 0)?)?
erlpl-1.1 | 60 | erlang public | erlang public license( (v|version )?1 1)?
etalab-2.0 | 65 | etalab | (etalab )?(licence ouverte|open licence)( open licence)?( (v|version )?2 0)? etalab
eupl-1.1 | 72 | european union | european union public licen[cs]e (v|version )?1 1
eupl-1.2 | 72 | european union | european union public licen[cs]e (v|version )?1 2
eupl | 60 | european union | european union public licen[cs]e
fair | 60 | fair license | usage of the works is permitted provided that this instrument is retained with the works .{0,400}?fair license
frameworx-1.0 | 60 | frameworx | frameworx (open )?license( 1 0)?
freeimage | 60 | freeimage | freeimage public license( (v|version )?1 0)?
freetype | 65 | freetype | (the )?freetype (project )?license
fsfap | 65 | in any medium without royalty | copying and distribution of this file with or without modification are permitted in any medium without royalty
gcc-exception-3.1 | 76 | runtime library exception | gcc runtime library exception( (v|version )?3 1)?
gfdl | 60 | free documentation | (gnu )?free documentation license
gfdl-1.2 | 70 | free documentation | (gnu )?free documentation license (v|version )?1 2
gfdl-1.3 | 70 | free documentation | (gnu )?free documentation license (v|version )?1 3
gpl-1.0 | 65 | general public license | (gnu )?general public license (v|version )1( 0)?
gpl-2.0 | 65 | general public license | (gnu )?general public license (v|version )2( 0)?
gpl-3.0 | 65 | general public license | (gnu )?general public license (v|version )3( 0)?
gpl-2.0 | 66 | general public license | general public license as published by the free software foundation( either)? version 2
gpl-3.0 | 66 | general public license | general public license as published by the free software foundation( either)? version 3
gpl-2.0 | 50 | gpl | (gnu )?gpl ?(v|version )?2( 0)?
gpl-3.0 | 50 | gpl | (gnu )?gpl ?(v|version )?3( 0)?
gpl | 30 | gpl | (under|of) the (gnu )?gpl
gpl-2.0-classpath | 75 | classpath | (with )?(the )?classpath exception
gpl-font-exception | 76 | font | as a special exception if you create a document which uses this font
gpl-linking-exception | 75 | linking | linking this library statically or dynamically with other modules
hippocratic | 65 | hippocratic | hippocratic license( (v|version )?[123]( [01])?)?
hpnd | 60 | permission to use | permission to use copy modify and distribute this software and its documentation for any purpose
icu | 60 | icu | icu license icu 1 8 1 and later
ijg | 60 | independent jpeg | this software is based in part on the work of the independent jpeg group
imagemagick | 65 | imagemagick | (the )?imagemagick license
intel-acpi | 60 | intel | intel acpi (software )?license( agreement)?
ipl-1.0 | 65 | ibm public | ibm public license( (v|version )?1( 0)?)?
isc | 70 | isc | isc license
isc | 65 | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
jasper-2.0 | 65 | jasper | jasper license (v|version )?2 0
jpl | 40 | good not evil | the software shall be used for good not evil
lgpl-2.0 | 75 | library general | (gnu )?library general public license( (v|version )?2( 0)?)?
lgpl-2.1 | 75 | lesser general | (gnu )?lesser general public license (v|version )?2 1
lgpl-3.0 | 75 | lesser general | (gnu )?lesser general public license (v|version )?3( 0)?
lgpl-2.1 | 76 | lesser general | lesser general public license as published by the free software foundation( either)? version 2 1
lgpl-3.0 | 76 | lesser general | lesser general public license as published by the free software foundation( either)? version 3
lgpl | 70 | lesser general | (gnu )?lesser general public license
lgpl-2.1 | 55 | lgpl | (gnu )?lgpl ?(v|version )?2 1
lgpl-3.0 | 55 | lgpl | (gnu )?lgpl ?(v|version )?3( 0)?
libpng-2.0 | 65 | png reference library | png reference library license (v|version )?[12]
libtiff | 60 | libtiff | libtiff license
liliq | 65 | libre du | licence libre du qu[eé]bec( (permissive|r[eé]ciprocit[eé]( forte)?))?
llama-community | 65 | llama | (meta )?llama( [234]( [0-9])?)? community license( agreement)?
lpl-1.02 | 60 | lucent public | lucent public license( (v|version )?1 02)?
lppl-1.3c | 65 | latex project | latex project public license( (v|version )?1 3c?)?
miros | 60 | miros | (the )?miros licen[cs]e
mit | 70 | mit | (the )?mit license( mit)?
mit | 60 | mit | (licensed|released|distributed|available) under (the )?(terms of the )?mit
mit | 68 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0 | 72 | mit no attribution | mit no attribution( license)?
motosoto | 60 | motosoto | motosoto open source license
mpl-1.0 | 70 | mozilla | mozilla public license (v|version )?1 0
mpl-1.1 | 70 | mozilla | mozilla public license (v|version )?1 1
mpl-2.0 | 70 | mozilla | mozilla public license (v|version )?2( 0)?
mpl-2.0 | 72 | mozilla | subject to the terms of the mozilla public license v 2 0
mpl | 50 | mozilla | mozilla public license
ms-pl | 65 | microsoft public | microsoft public license( ms pl)?
ms-rl | 65 | microsoft reciprocal | microsoft reciprocal license( ms rl)?
mulan-psl-2.0 | 65 | mulan | mulan (permissive software license|psl)( (v|version )?2)?
nasa-1.3 | 65 | nasa open source | nasa open source agreement( (v|version )?1 3)?
naumen | 60 | naumen | naumen public license
ncsa | 65 | ncsa | (university of illinois )?ncsa open source license
nokia | 60 | nokia open source | nokia open source license( (v|version )?1 0a?)?
npl-1.1 | 65 | netscape public | netscape public license( (v|version )?1 [01])?
oclc-2.0 | 60 | oclc research | oclc research public license( (v|version )?2 0)?
odbl-1.0 | 65 | open database | open (data commons open )?database license( odbl)?( (v|version )?1 0)?
odc-by-1.0 | 65 | open data commons | open data commons attribution license
ofl-1.1 | 70 | open font | (sil )?open font license( (v|version )?1 1)?
ogl-3.0 | 65 | open government | open government licen[cs]e (v|version )?3 0
ogl | 55 | open government | open government licen[cs]e
openldap-2.8 | 65 | openldap | (the )?openldap public license( (v|version )?2 [0-8])?
openrail | 65 | rail | (creativeml |bigscience |bigcode )?open ?rail( [ms]){0,2}( license)?
openssl | 60 | openssl | (openssl license|developed by the openssl project)
oset-pl-2.1 | 60 | oset | oset (foundation )?public license
osl-3.0 | 65 | open software license | open software license( (v|version )?3( 0)?)?
parity-7.0 | 65 | parity public | (the )?parity public license( (v|version )?[67] 0( 0)?)?
pddl-1.0 | 65 | public domain dedication | public domain dedication and license
php-3.01 | 65 | php license | (the )?php license( (v|version )?3 01?)?
postgresql | 65 | postgresql | postgresql licen[cs]e
psf-2.0 | 65 | python software | python software foundation license( (v|version )?2)?
polyform | 65 | polyform | polyform (noncommercial|shield|small business|strict|free trial|internal use) license
public-domain | 50 | public domain | (released|placed|dedicated|is|are) (in ?to|in|to) the public domain
qpl-1.0 | 60 | q public | q public license( (v|version )?1( 0)?)?
rpl-1.5 | 65 | reciprocal public | reciprocal public license( (v|version )?1 [15])?
rpsl-1.0 | 65 | realnetworks | realnetworks public source license( (v|version )?1 0)?
ruby | 60 | ruby | (ruby license|same terms as ruby)
perl | 60 | perl | same terms as perl( itself)?
sgi-b-2.0 | 65 | sgi free | sgi free software license b( (v|version )?[12] [01])?
simpl-2.0 | 65 | simple public | simple public license( simpl)?( (v|version )?2( 0)?)?
sissl | 60 | sun industry | sun industry standards source license( (v|version )?1 [12])?
sleepycat | 60 | sleepycat | sleepycat (public )?license
spl-1.0 | 60 | sun public | sun public license( (v|version )?1 0)?
sspl-1.0 | 70 | server side public | server side public license( (v|version )?1)?
tcl | 60 | tcl | tcl tk license
unicode | 60 | unicode | unicode (license agreement|inc license|terms of use)
unlicense | 70 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 65 | unlicense | (the )?unlicense( org)?
upl-1.0 | 65 | universal permissive | universal permissive license( (v|version )?1( 0)?)?
vim | 60 | vim license | (the )?vim license
w3c | 60 | w3c | w3c (software|document)( notice)?( and)? license
watcom-1.0 | 60 | watcom | sybase open watcom public license( (v|version )?1 0)?
wtfpl | 70 | what the fuck | do what the fuck you want to public license
wtfpl | 65 | wtfpl | wtfpl
wxwindows | 70 | wxwindows | wxwindows library licen[cs]e( (v|version )?3( 1)?)?
x11 | 60 | x11 | x11 license
xnet | 60 | x net | x net license
zlib | 65 | zlib | zlib( libpng)? license
zlib | 60 | as is without any express | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zpl-2.1 | 65 | zope | zope public license( (v|version )?2 [01])?
proprietary | 45 | proprietary | (proprietary and confidential|confidential and proprietary)
proprietary | 45 | unauthori | unauthori[sz]ed (copying|use|reproduction|distribution)( or distribution)? of this (file|software|work|document|material)
proprietary | 45 | written permission | (may not be )?reproduced .{0,60}?without (the )?(prior |express )*written permission
proprietary | 40 | license agreement | end user license agreement
proprietary | 45 | trade secret | contains (valuable )?(confidential information and )?trade secrets? of
proprietary | 40 | internal use | for internal use only
warranty-disclaimer | 20 | warrant | without warranty of any kind
warranty-disclaimer | 20 | as is | provided as is (and )?without
warranty-disclaimer | 20 | fitness | implied warranty of merchantability or fitness for a particular purpose
copyright-notice | 10 | copyright | copyright (c )?(19|20)[0-9][0-9]
"""

# Identifiers that stand after "SPDX-License-Identifier:", each found by one pattern.
SPDX = """
0bsd aal afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 blueoak-1.0.0 bsd-2-clause bsd-3-clause bsd-4-clause
bsl-1.0 busl-1.1 cc-by-3.0 cc-by-4.0 cc-by-nc-4.0 cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1
ecl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 mit mit-0
mpl-1.1 mpl-2.0 ms-pl ncsa odbl-1.0 ofl-1.1 osl-3.0 postgresql psf-2.0 ruby sspl-1.0 unlicense upl-1.0 wtfpl zlib
"""


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: re.Pattern


def _whole(pattern: str) -> re.Pattern:
    return re.compile(f"(?<= )(?:{pattern})(?= )")


def rules() -> list[Rule]:
    """All rules, highest priority first."""
    parts = [[p.strip() for p in line.split(" | ")] for line in SIGNATURES.strip().splitlines()]
    found = [Rule(label, int(priority), keyword, _whole(pattern)) for label, priority, keyword, pattern in parts]
    for label in SPDX.split():
        words = re.sub("[^a-z0-9]+", " ", label)
        found.append(Rule(label, 90, "spdx", _whole(f"spdx license identifier {words}( only| or later)?")))
    return sorted(found, key=lambda r: -r.priority)
