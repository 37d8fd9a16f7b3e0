"""Signatures of software and content licenses.

Patterns are regular expressions over lower-case words with one space between
them, so punctuation, line breaks and comment signs do not matter: "Apache-2.0"
reads "apache 2 0". They match whole words only. ``<2.0>`` stands for a version
in any common spelling ("2.0", "v2", "version 2"), and ``license`` also matches
"licence". A line holds label | keywords | pattern; a pattern is only tried on
texts that hold one of its keywords as a word.
"""

from __future__ import annotations

#: Phrases that are always reported, also inside other detections: label and words.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Names of licenses. Each is looked for as an identifier tag, in a grant ("licensed under ...") and alone.
NAMES = r"""
0bsd | 0bsd bsd | 0bsd|(?:bsd zero clause|zero clause bsd|free public)(?: license)?(?: 1 0 0)?
afl-2.1 | academic afl | (?:academic free license|afl)<2.1>
afl-3.0 | academic afl | (?:academic free license|afl)<3.0>
agpl-1.0 | affero agpl agplv1 | (?:affero general public license|agpl)<1.0>
agpl-3.0 | affero agpl agplv3 agpl3 | (?:(?:gnu )?affero (?:general public license|gpl)|(?:gnu )?agpl)<3.0>
agpl | affero agpl | (?:gnu )?(?:affero (?:general public license|gpl)|agpl)
apache-1.0 | apache | apache(?: software)?(?: license)?<1.0>
apache-1.1 | apache | apache(?: software)?(?: license)?<1.1>
apache-2.0 | apache apache2 | apache(?: software)?(?: license)?<2.0>
apache | apache asl | apache(?: software)? license|asl
apsl-2.0 | apple apsl | (?:apple public source license|apsl)<2.0>
artistic-1.0 | artistic | artistic(?: license)?<1.0>
artistic-2.0 | artistic | artistic(?: license)?<2.0>
artistic | artistic | (?:perl )?artistic license
beerware | beerware beer | (?:beerware|beer ware)(?: license)?
blueoak-1.0.0 | blueoak oak | (?:blue oak|blueoak)(?: model)?(?: license)?(?: 1 0 0)?
bsd-1-clause | bsd | (?:1|one) clause bsd(?: license)?|bsd 1 clause(?: license)?
bsd-2-clause | bsd freebsd | (?:(?:2|two) clause|simplified) bsd(?: license)?|bsd 2 clause(?: license)?|freebsd license
bsd-3-clause | bsd | (?:(?:3|three) clause|new|modified|revised) bsd(?: license)?|bsd 3 clause(?: license)?
bsd-3-clause-clear | bsd | (?:bsd 3 clause clear|clear bsd)(?: license)?
bsd-4-clause | bsd | (?:(?:4|four) clause|original|old) bsd(?: license)?|bsd 4 clause(?: license)?
bsd | bsd | bsd(?: style)? license
bsl-1.0 | boost bsl | boost(?: software license)?<1.0>|boost software license|bsl 1 0
busl-1.1 | business busl | business source license(?:<1.1>)?|busl 1 1
cal-1.0 | cryptographic | cryptographic autonomy license(?:<1.0>)?
cc-by-1.0 | cc commons | (?:cc by|creative commons attribution)<1.0>
cc-by-2.0 | cc commons | (?:cc by|creative commons attribution)<2.0>
cc-by-2.5 | cc commons | (?:cc by|creative commons attribution)<2.5>
cc-by-3.0 | cc commons | (?:cc by|creative commons attribution)<3.0>
cc-by-4.0 | cc commons | (?:cc by|creative commons attribution)(?: international)?<4.0>(?: international)?
cc-by-sa | cc commons | (?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?
cc-by-nd | cc commons | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [1-4] [05])?
cc-by-nc | cc commons | (?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?
cc-by-nc-sa | cc commons | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?
cc-by-nc-nd | cc commons | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4] [05])?
cc-by | commons | creative commons attribution(?: license)?
cc0-1.0 | cc0 cc commons | (?:cc0|cc zero|creative commons (?:zero|cc0|0))(?: universal)?(?:<1.0>)?(?: universal)?
cddl-1.0 | cddl common | (?:common development and distribution license|cddl)(?:<1.0>)?
cddl-1.1 | cddl common | (?:common development and distribution license|cddl)<1.1>
cecill-2.1 | cecill | cecill(?: free software license agreement)?<2.1>
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
cecill | cecill | cecill(?: license)?
cpal-1.0 | cpal attribution | (?:common public attribution license|cpal)(?:<1.0>)?
cpl-1.0 | common cpl | common public license(?:<1.0>)?|cpl 1 0
curl | curl | curl license
ecl-2.0 | educational ecl | (?:educational community license|ecl)(?:<2.0>)?
efl-2.0 | eiffel | eiffel forum license(?:<2.0>)?
elastic-2.0 | elastic elv2 | elastic license(?:<2.0>)?|elv2
epl-1.0 | eclipse epl | (?:eclipse public license|epl)<1.0>
epl-2.0 | eclipse epl | (?:eclipse public license|epl)<2.0>
epl | eclipse | eclipse public license
eupl-1.1 | eupl union | (?:european union public license|eupl)<1.1>
eupl-1.2 | eupl union | (?:european union public license|eupl)<1.2>
eupl | eupl union | european union public license|eupl
gfdl-1.2 | gfdl fdl documentation | (?:(?:gnu )?free documentation license|gfdl|gnu fdl)<1.2>
gfdl-1.3 | gfdl fdl documentation | (?:(?:gnu )?free documentation license|gfdl|gnu fdl)<1.3>
gfdl | gfdl fdl documentation | (?:gnu )?free documentation license|gfdl|gnu fdl
gpl-1.0 | general gpl gplv1 | (?:gnu )?(?:general public license|gpl)<1.0>
gpl-2.0 | general gpl gplv2 gpl2 | (?:gnu )?(?:general public license|gpl)<2.0>
gpl-3.0 | general gpl gplv3 gpl3 | (?:gnu )?(?:general public license|gpl)<3.0>
gpl | general gpl | (?:gnu )?(?:general public license|gpl)
hippocratic-2.1 | hippocratic | hippocratic license(?:<2.1>)?
hpnd | historical hpnd | historical permission notice and disclaimer|hpnd
icu | icu | icu license
ijg | ijg jpeg | independent jpeg group(?: license)?|ijg license
ipl-1.0 | ibm | ibm public license(?:<1.0>)?
isc | isc | isc license
lgpl-2.0 | library lgpl lgplv2 | (?:gnu )?library general public license(?:<2.0>)?|(?:gnu )?lgpl<2.0>
lgpl-2.1 | lesser lgpl | (?:gnu )?(?:lesser (?:general public license|gpl)|lgpl)<2.1>
lgpl-3.0 | lesser lgpl lgplv3 lgpl3 | (?:gnu )?(?:lesser (?:general public license|gpl)|lgpl)<3.0>
lgpl | lesser lgpl | (?:gnu )?(?:lesser (?:general public license|gpl)|lgpl)
libpng | libpng png | (?:libpng|png reference library)(?: license)?(?:<2.0>)?
lppl-1.3c | latex lppl | (?:latex project public license|lppl)(?: version)?(?: 1 3c?)?
mit-0 | mit | mit (?:no attribution|0)(?: license)?
mit | mit expat x11 | (?:mit|expat|x11|mit x11)(?: style)? license
mpl-1.0 | mozilla mpl | (?:mozilla public license|mpl)<1.0>
mpl-1.1 | mozilla mpl | (?:mozilla public license|mpl)<1.1>
mpl-2.0 | mozilla mpl | (?:mozilla public license|mpl)<2.0>
mpl | mozilla | mozilla public license
ms-pl | microsoft ms | microsoft public license|ms pl
ms-rl | microsoft ms | microsoft reciprocal license|ms rl
mulanpsl-2.0 | mulan mulanpsl | (?:mulan permissive software license|mulan psl|mulanpsl)(?:<2.0>)?
ncsa | ncsa illinois | (?:university of illinois )?ncsa(?: open source)?(?: license)?
odbl-1.0 | odbl database | (?:open data commons )?open database license(?:<1.0>)?|odbl
odc-by-1.0 | odc commons | open data commons attribution license(?:<1.0>)?|odc by
ofl-1.1 | ofl sil font | (?:sil )?open font license(?:<1.1>)?|ofl 1 1
openssl | openssl | openssl license
osl-3.0 | osl | (?:open software license|osl)<3.0>
pddl-1.0 | pddl commons | (?:open data commons )?public domain dedication and license|pddl
php-3.01 | php | php license(?: version)?(?: 3 01?)?
postgresql | postgresql | postgresql license
psf-2.0 | python psf | python software foundation license(?:<2.0>)?|psf license
python-2.0 | python | python license(?:<2.0>)?
qpl-1.0 | qpl | q public license(?:<1.0>)?|qpl 1 0
ruby | ruby | ruby license
sspl-1.0 | sspl server | server side public license(?:<1.0>)?|sspl
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | universal upl | universal permissive license(?:<1.0>)?
vim | vim | vim license
w3c | w3c | w3c (?:software|document)(?: notice and)?(?: license)?
wtfpl | wtfpl | wtfpl
zlib | zlib | zlib(?: libpng)? license
zpl-2.1 | zope zpl | (?:zope public license|zpl)(?:<2.1>)?
"""

#: Sentences that stand in the texts and notices of licenses themselves.
TEXTS = r"""
0bsd | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
afl-3.0 | academic | licensed under the academic free license version 3 0
agpl-3.0 | remotely | notwithstanding any other provision of this license if you modify the program your modified version must prominently offer all users interacting with it remotely
apache-2.0 | www | www apache org licenses license 2 0
apache-2.0 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0 | basis | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
artistic-2.0 | package | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
beerware | beer | you can buy me a beer in return
bsd | redistribution redistributions | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledg?e?ment
bsl-1.0 | boost | www boost org license 1 0 txt
bsl-1.0 | accompanying | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
cc | creativecommons | creativecommons org licenses (?:by|by sa|by nd|by nc|by nc sa|by nc nd)(?: [1-4] [05])?
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
cc0-1.0 | waived | has waived all copyright and related or neighboring rights
epl-2.0 | eclipse | www eclipse org legal epl 2 0
gfdl | invariant | with no invariant sections no front cover texts and no back cover texts
gpl | redistribute | (?:it|this program) is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | www gnu | www gnu org licenses(?: gpl(?: [23] 0)?(?: html| txt)?)?
gpl | warranty | (?:this program|this software|it) is distributed in the hope that it will be useful but without any warranty
gpl-2.0-only | version | gnu general public license version 2 only
gpl-2.0-or-later | later | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | later | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
mit | opensource | opensource org licenses mit(?: license)?(?: php)?
mpl-2.0 | source | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | contents | the contents of this file are subject to the mozilla public license version 1 1
ncsa | contributors | neither the names of .{1,80}? nor the names of its contributors may be used to endorse or promote products derived from this software
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
openssl | openssl | this product includes software developed by the openssl project
postgresql | written | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
public-domain | domain | (?:is|are|been|placed|released|dedicated)(?: in| into| to)?(?: the)? public domain
unlicense | unencumbered | this is free and unencumbered software released into the public domain
unlicense | unlicense | unlicense org
wtfpl | fuck | do what the fuck you want to(?: public license)?
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | arising | in no event will the authors be held liable for any damages arising from the use of this software
"""

#: Signs of a license or a claim that name none.
NOTICES = r"""
copyright | copyright | copyright(?: c)?(?: (?:19|20)[0-9][0-9])+(?: [^ ]+){0,3}
copyright | copyright | copyright (?:notice|holders?|owners?)
proprietary | proprietary | proprietary and confidential|confidential and proprietary|proprietary (?:software|license)
proprietary | eula | eula
proprietary | agreement | end user license agreement
proprietary | unauthorized unauthorised | unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: of this [^ ]+)? is (?:strictly )?(?:prohibited|forbidden)
proprietary | reproduced | (?:may|must) not be reproduced(?: [^ ]+){0,12}? without(?: the)?(?: [^ ]+)? (?:written )?permission
non-commercial | commercial noncommercial | for non ?commercial (?:use|purposes) only
see-license | license | see (?:the )?license(?: [^ ]+)?(?: file)? for (?:details|more information)
unnamed-license | licensed | licensed under (?:the )?(?:terms of )?(?:the|this|a) license
"""
