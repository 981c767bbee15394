"""Signatures of software and content licenses: what to look for, in which order, and how sure it makes us.

A signature is a regular expression over words in lower case with one blank between
them; punctuation is gone, so ``2.0`` is ``2 0``.  Its first word is plain text, by which
texts are searched for places to try it.
"""

from __future__ import annotations

import re

# Kinds of signatures, the surest last: a bare name, a name with its version, and a tag, notice or license text.
NAME, VERSION, NOTICE = 1, 2, 3

# Every signature holds one of these, so texts without any need no further look.
STEMS = ("licen", "gnu", "gpl", "permission", "redistribut", "domain", "commons", "warrant")

_L = r"licen[sc]e"
_V = r"(?:version |v )?"

# Kind, label and signature; of signatures that match the same words, the first one counts.
WRITTEN = rf"""
3 apache-2.0 apache {_L} {_V}2 0
3 apache-2.0 apache software {_L} {_V}2(?: 0)?
3 apache-2.0 apache org licenses {_L} 2 0
3 apache-2.0 licensed under the apache {_L} {_V}2(?: 0)?
2 apache-2.0 apache 2(?: 0)? {_L}
2 apache-2.0 asl 2 0 {_L}
2 apache-1.1 apache (?:software )?{_L} {_V}1 1
2 apache-1.0 apache (?:software )?{_L} {_V}1 0
1 apache apache (?:software )?{_L}
1 apache apache licensed
3 mit permission is hereby granted free of charge to any person obtaining a copy of this software
3 mit released under the mit {_L}
3 mit licensed under the mit {_L}
3 mit distributed under the mit {_L}
3 mit opensource org licenses mit
3 mit mit licen[sc]ed
2 mit expat {_L}
2 mit mit expat {_L}
2 mit mit x11 {_L}
1 mit mit (?:style |type )?{_L}
2 mit-0 mit no attribution {_L}
2 mit-0 mit 0 {_L}
2 x11 x11 {_L}
3 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
3 isc opensource org licenses isc
1 isc isc {_L}
2 0bsd zero clause bsd {_L}
2 0bsd 0bsd {_L}
3 bsd redistribution and use in source and binary forms with or without modification are permitted
3 bsd-3-clause neither the name of .{{1,80}} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission
3 bsd-3-clause opensource org licenses bsd 3 clause
3 bsd-2-clause opensource org licenses bsd 2 clause
2 bsd-2-clause bsd 2 clause {_L}
2 bsd-2-clause simplified bsd {_L}
2 bsd-2-clause freebsd {_L}
2 bsd-2-clause two clause bsd {_L}
2 bsd-2-clause 2 clause bsd {_L}
2 bsd-3-clause bsd 3 clause {_L}
2 bsd-3-clause new bsd {_L}
2 bsd-3-clause modified bsd {_L}
2 bsd-3-clause revised bsd {_L}
2 bsd-3-clause three clause bsd {_L}
2 bsd-3-clause 3 clause bsd {_L}
2 bsd-4-clause bsd 4 clause {_L}
2 bsd-4-clause original bsd {_L}
2 bsd-4-clause four clause bsd {_L}
1 bsd bsd (?:style |type )?{_L}
1 bsd bsd licensed
3 gpl program is free software you can redistribute it and or modify it under the terms of the gnu general public {_L}
3 gpl-2.0 gnu general public {_L} as published by the free software foundation either version 2
3 gpl-3.0 gnu general public {_L} as published by the free software foundation either version 3
3 gpl-3.0 gnu org licenses gpl 3 0
3 gpl-2.0 gnu org licenses gpl 2 0
3 gpl-2.0 gnu org licenses old licenses gpl 2 0
3 gpl gnu org licenses gpl
2 gpl-1.0 gnu general public {_L} {_V}1(?: 0)?
2 gpl-2.0 gnu general public {_L} {_V}2(?: 0)?
2 gpl-3.0 gnu general public {_L} {_V}3(?: 0)?
2 gpl-2.0 general public {_L} {_V}2(?: 0)?
2 gpl-3.0 general public {_L} {_V}3(?: 0)?
2 gpl-2.0 gnu gpl {_V}2(?: 0)?
2 gpl-3.0 gnu gpl {_V}3(?: 0)?
2 gpl-2.0 gnu gplv2
2 gpl-3.0 gnu gplv3
2 gpl-2.0 gpl {_V}2(?: 0)?
2 gpl-3.0 gpl {_V}3(?: 0)?
2 gpl-2.0 gpl v2
2 gpl-3.0 gpl v3
2 gpl-2.0 gplv2
2 gpl-3.0 gplv3
1 gpl gnu (?:general )?public {_L}
1 gpl gnu gpl
1 gpl gpl {_L}
1 gpl gpl licensed
3 lgpl library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public {_L}
3 lgpl gnu org licenses lgpl
3 lgpl-2.1 gnu org licenses lgpl 2 1
3 lgpl-3.0 gnu org licenses lgpl 3 0
2 lgpl-2.0 gnu library general public {_L} {_V}2(?: 0)?
2 lgpl-2.1 gnu lesser general public {_L} {_V}2 1
2 lgpl-3.0 gnu lesser general public {_L} {_V}3(?: 0)?
2 lgpl-2.1 lesser general public {_L} {_V}2 1
2 lgpl-3.0 lesser general public {_L} {_V}3(?: 0)?
2 lgpl-2.1 lgpl {_V}2 1
2 lgpl-3.0 lgpl {_V}3(?: 0)?
2 lgpl-2.1 lgpl v2 1
2 lgpl-2.1 lgplv2 1
2 lgpl-3.0 lgpl v3
2 lgpl-3.0 lgplv3
2 lgpl gnu (?:lesser|library) general public {_L}
1 lgpl lesser general public {_L}
1 lgpl library general public {_L}
1 lgpl gnu lgpl
1 lgpl lgpl {_L}
3 agpl gnu org licenses agpl
3 agpl-3.0 gnu org licenses agpl 3 0
2 agpl-3.0 gnu affero general public {_L} {_V}3(?: 0)?
2 agpl-3.0 affero general public {_L} {_V}3(?: 0)?
2 agpl-3.0 agpl {_V}3(?: 0)?
2 agpl-3.0 agpl v3
2 agpl-3.0 agplv3
2 agpl gnu affero general public {_L}
1 agpl affero general public {_L}
1 agpl gnu agpl
1 agpl agpl {_L}
3 gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation {_L}
2 gfdl-1.3 gnu free documentation {_L} {_V}1 3
2 gfdl-1.2 gnu free documentation {_L} {_V}1 2
1 gfdl gnu free documentation {_L}
1 gfdl free documentation {_L}
2 classpath-exception gnu classpath exception
2 gpl-all-permissive gnu all permissive {_L}
3 mpl-2.0 source code form is subject to the terms of the mozilla public {_L} {_V}2 0
3 mpl-2.0 mozilla public {_L} {_V}2 0
2 mpl-1.1 mozilla public {_L} {_V}1 1
2 mpl-1.0 mozilla public {_L} {_V}1 0
2 mpl-2.0 mpl 2 0 {_L}
1 mpl mozilla public {_L}
1 mpl mpl {_L}
3 epl-2.0 eclipse public {_L} {_V}2 0
3 epl-1.0 eclipse public {_L} {_V}1 0
1 epl eclipse public {_L}
2 edl-1.0 eclipse distribution {_L} {_V}1 0
1 edl eclipse distribution {_L}
2 cddl-1.1 common development and distribution {_L} {_V}1 1
2 cddl-1.0 common development and distribution {_L} {_V}1 0
1 cddl common development and distribution {_L}
1 cddl cddl {_L}
2 cpl-1.0 common public {_L} {_V}1 0
1 cpl common public {_L}
2 cpal-1.0 common public attribution {_L}
2 ipl-1.0 ibm public {_L}
2 eupl-1.2 european union public {_L} {_V}1 2
2 eupl-1.1 european union public {_L} {_V}1 1
1 eupl european union public {_L}
1 eupl eupl {_L}
2 osl-3.0 open software {_L} {_V}3 0
1 osl open software {_L}
2 afl-3.0 academic free {_L} {_V}3 0
1 afl academic free {_L}
2 artistic-2.0 artistic {_L} {_V}2 0
2 artistic-1.0 artistic {_L} {_V}1 0
1 artistic artistic {_L}
2 ms-pl microsoft public {_L}
2 ms-rl microsoft reciprocal {_L}
3 bsl-1.0 boost org license 1 0
2 bsl-1.0 boost software {_L}(?: {_V}1 0)?
2 busl-1.1 business source {_L}(?: {_V}1 1)?
2 elastic-2.0 elastic {_L} {_V}2(?: 0)?
1 elastic elastic {_L}
2 sspl-1.0 server side public {_L}
2 commons-clause commons clause {_L}
2 polyform polyform (?:noncommercial|small business|shield|strict|perimeter) {_L}
2 zlib zlib libpng {_L}
1 zlib zlib {_L}
2 libpng libpng {_L}
2 ijg independent jpeg group {_L}
2 openssl openssl {_L}
2 curl curl {_L}
2 python-2.0 python software foundation {_L}
1 python-2.0 python {_L}
2 php-3.01 php {_L}(?: {_V}3 01)?
2 ruby ruby {_L}
2 postgresql postgresql {_L}
2 ncsa university of illinois ncsa open source {_L}
1 ncsa ncsa {_L}
2 w3c w3c software (?:notice and )?{_L}
1 w3c w3c {_L}
2 unicode unicode (?:data files and software )?{_L}
2 icu icu {_L}
2 ofl-1.1 sil open font {_L}(?: {_V}1 1)?
2 ofl-1.1 open font {_L}(?: {_V}1 1)?
2 ecl-2.0 educational community {_L}(?: {_V}2 0)?
2 lppl latex project public {_L}
2 cecill cecill (?:b |c )?{_L}
2 mulan-psl-2.0 mulan permissive software {_L}
2 upl-1.0 universal permissive {_L}
2 vim vim {_L}
2 beerware beer ware {_L}
2 beerware beerware {_L}
2 wtfpl do what the fuck you want to public {_L}
1 wtfpl wtfpl {_L}
2 odbl-1.0 open (?:data commons open )?database {_L}
2 odc-by-1.0 open data commons attribution {_L}
2 pddl-1.0 public domain dedication and {_L}
2 cdla community data {_L} agreement
2 openrail openrail (?:m )?{_L}
2 openrail responsible ai {_L}
2 llama llama (?:2 |3 )?community {_L}
3 cc0-1.0 creative commons zero
3 cc0-1.0 creative commons cc0
3 cc0-1.0 cc0 1 0 (?:universal )?{_L}
1 cc0-1.0 cc0 {_L}
2 cc-by-nc-nd-4.0 creative commons attribution non ?commercial no ?deriv(?:ative)?s?
2 cc-by-nc-sa-4.0 creative commons attribution non ?commercial share ?alike
2 cc-by-nc-4.0 creative commons attribution non ?commercial
2 cc-by-nd-4.0 creative commons attribution no ?deriv(?:ative)?s?
2 cc-by-sa creative commons attribution share ?alike
2 cc-by-4.0 creative commons attribution 4 0
2 cc-by creative commons attribution
3 cc-by creativecommons org licenses by
3 cc-by-sa creativecommons org licenses by sa
3 cc-by-nc creativecommons org licenses by nc
3 cc-by-nd creativecommons org licenses by nd
3 cc-by-nc-sa creativecommons org licenses by nc sa
3 cc-by-nc-nd creativecommons org licenses by nc nd
1 cc creative commons {_L}
1 cc creative commons
3 unlicense free and unencumbered software released into the public domain
2 unlicense unlicense
2 public-domain released (?:in|into|to) the public domain
2 public-domain dedicated to the public domain
2 public-domain placed in the public domain
2 proprietary unauthorized (?:copying|use|redistribution) .{{1,80}} is strictly prohibited without (?:written |prior )*permission
2 proprietary no part of this .{{1,80}} may be reproduced .{{0,120}}permission
2 proprietary end user {_L} agreement
2 proprietary proprietary {_L}
2 proprietary commercial {_L}
2 shareware shareware {_L}
2 freeware freeware {_L}
1 copyleft copyleft {_L}
1 public-license public {_L}
3 warranty-disclaimer software is provided as is without warranty of any kind
3 warranty-disclaimer without warranties or conditions of any kind
"""

# The phrases that are counted wherever they stand.
COUNTED = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))


def signatures() -> list[dict]:
    """rank, label, kind and pattern of every signature: those written above, and the SPDX tag of each of their labels."""
    found = [line.split(" ", 2) for line in WRITTEN.strip().splitlines()]
    labels = dict.fromkeys(label for _, label, _ in found)
    found += [(str(NOTICE), label, f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', label)}(?: only| or later)?") for label in labels]
    return [{"rank": rank, "kind": int(kind), "label": label, "pattern": pattern} for rank, (kind, label, pattern) in enumerate(found)]
