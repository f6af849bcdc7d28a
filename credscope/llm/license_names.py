"""Names, identifiers and sentences of licenses, as lower-case words with one space between them."""

from __future__ import annotations

IDENTIFIERS = """
0bsd=bsd-0-clause aal abstyles adobe-2006 adobe-glyph adsl afl-1.1=afl afl-1.2=afl afl-2.0=afl afl-2.1=afl afl-3.0=afl
afmparse agpl-1.0=agpl agpl-1.0-only=agpl agpl-1.0-or-later=agpl agpl-3.0=agpl-3 agpl-3.0-only=agpl-3
agpl-3.0-or-later=agpl-3 aladdin amdplpa aml ampas antlr-pd apache-1.0 apache-1.1 apache-2.0 apafml apl-1.0 apsl-1.0
apsl-1.1 apsl-1.2 apsl-2.0 artistic-1.0 artistic-1.0-cl8 artistic-1.0-perl artistic-2.0 bahyph barr beerware
bittorrent-1.0 bittorrent-1.1 blessing blueoak-1.0.0 borceux bsd-1-clause bsd-2-clause bsd-2-clause-patent
bsd-2-clause-views bsd-3-clause bsd-3-clause-attribution bsd-3-clause-clear bsd-3-clause-lbnl bsd-4-clause
bsd-4-clause-uc bsd-protection bsd-source-code bsl-1.0=boost busl-1.1 bzip2-1.0.6 cal-1.0 caldera catosl-1.1 cc-by-1.0=cc-by
cc-by-2.0=cc-by cc-by-2.5=cc-by cc-by-3.0=cc-by cc-by-4.0=cc-by cc-by-nc-1.0=cc-by-nc cc-by-nc-2.0=cc-by-nc
cc-by-nc-2.5=cc-by-nc cc-by-nc-3.0=cc-by-nc cc-by-nc-4.0=cc-by-nc cc-by-nc-nd-1.0=cc-by-nc-nd cc-by-nc-nd-2.0=cc-by-nc-nd
cc-by-nc-nd-2.5=cc-by-nc-nd cc-by-nc-nd-3.0=cc-by-nc-nd cc-by-nc-nd-4.0=cc-by-nc-nd cc-by-nc-sa-1.0=cc-by-nc-sa
cc-by-nc-sa-2.0=cc-by-nc-sa cc-by-nc-sa-2.5=cc-by-nc-sa cc-by-nc-sa-3.0=cc-by-nc-sa cc-by-nc-sa-4.0=cc-by-nc-sa
cc-by-nd-1.0=cc-by-nd cc-by-nd-2.0=cc-by-nd cc-by-nd-2.5=cc-by-nd cc-by-nd-3.0=cc-by-nd cc-by-nd-4.0=cc-by-nd
cc-by-sa-1.0=cc-by-sa cc-by-sa-2.0=cc-by-sa cc-by-sa-2.5=cc-by-sa cc-by-sa-3.0=cc-by-sa cc-by-sa-4.0=cc-by-sa cc-pddc
cc0-1.0=cc0 cddl-1.0 cddl-1.1 cdla-permissive-1.0 cdla-permissive-2.0 cdla-sharing-1.0 cecill-1.0 cecill-1.1 cecill-2.0
cecill-2.1 cecill-b cecill-c cern-ohl-1.1 cern-ohl-1.2 cern-ohl-p-2.0 cern-ohl-s-2.0 cern-ohl-w-2.0 clartistic
cnri-jython cnri-python condor-1.1 cpal-1.0 cpl-1.0=cpl cpol-1.02 crossword cua-opl-1.0 cube curl d-fsl-1.0 diffmark doc
dotseqn dsdp ecl-1.0 ecl-2.0 efl-1.0 efl-2.0 egenix elastic-2.0 entessa epics epl-1.0 epl-2.0 erlpl-1.1 eudatagrid
eupl-1.0 eupl-1.1 eupl-1.2 eurosym fair frameworx-1.0 freeimage fsfap fsful fsfullr ftl gfdl-1.1=gfdl gfdl-1.2=gfdl
gfdl-1.3=gfdl gfdl-1.1-only=gfdl gfdl-1.1-or-later=gfdl gfdl-1.2-only=gfdl gfdl-1.2-or-later=gfdl gfdl-1.3-only=gfdl
gfdl-1.3-or-later=gfdl giftware gl2ps glide gnuplot gpl-1.0=gpl-1 gpl-1.0-only=gpl-1 gpl-1.0-or-later=gpl-1 gpl-2.0=gpl-2
gpl-2.0-only=gpl-2 gpl-2.0-or-later=gpl-2 gpl-3.0=gpl-3 gpl-3.0-only=gpl-3 gpl-3.0-or-later=gpl-3 gsoap-1.3b haskellreport
hippocratic-2.1 hpnd ibm-pibs icu ijg imagemagick imatix info-zip intel intel-acpi interbase-1.0 ipa ipl-1.0 isc jasper-2.0
jpnic json lal-1.2 lal-1.3 latex2e leptonica lgpl-2.0=lgpl lgpl-2.0-only=lgpl lgpl-2.0-or-later=lgpl lgpl-2.1
lgpl-2.1-only=lgpl-2.1 lgpl-2.1-or-later=lgpl-2.1 lgpl-3.0=lgpl-3 lgpl-3.0-only=lgpl-3 lgpl-3.0-or-later=lgpl-3 lgpllr
libpng libpng-2.0 libtiff liliq-p-1.1 liliq-r-1.1 liliq-rplus-1.1 linux-openib lpl-1.0 lpl-1.02 lppl-1.0 lppl-1.1 lppl-1.2
lppl-1.3a lppl-1.3c makeindex miros mit mit-0 mit-advertising mit-cmu mit-enna mit-feh mit-modern-variant mitnfa motosoto
mpich2 mpl-1.0 mpl-1.1 mpl-2.0 mpl-2.0-no-copyleft-exception ms-pl ms-rl mtll mulanpsl-1.0 mulanpsl-2.0 multics mup
nasa-1.3 naumen nbpl-1.0 ncsa net-snmp netcdf newsletr ngpl nlod-1.0 nlpl nokia nosl noweb npl-1.0 npl-1.1 nposl-3.0 nrl ntp
oclc-2.0 odbl-1.0=odbl odc-by-1.0=odc-by ofl-1.0=ofl ofl-1.1=ofl ogl-uk-1.0 ogl-uk-2.0 ogl-uk-3.0 ogtsl oldap-2.8 openssl
opl-1.0 oset-pl-2.1 osl-1.0=osl osl-1.1=osl osl-2.0=osl osl-2.1=osl osl-3.0=osl parity-6.0.0 parity-7.0.0 pddl-1.0=pddl php-3.0=php php-3.01=php
plexus polyform-noncommercial-1.0.0 polyform-small-business-1.0.0 postgresql psf-2.0=python psfrag psutils python-2.0=python
qhull qpl-1.0 rdisc rhecos-1.1 rpl-1.1 rpl-1.5 rpsl-1.0 rsa-md rscpl ruby saxpath scea sendmail sgi-b-1.0 sgi-b-1.1 sgi-b-2.0
simpl-2.0 sissl sissl-1.2 sleepycat smlnj smppl snia spencer-94 spl-1.0 sspl-1.0 sugarcrm-1.1.3 swl tcl tcp-wrappers tmate
torque-1.1 tosl ucl-1.0 unicode-dfs-2015 unicode-dfs-2016 unicode-3.0 unicode-tou unlicense upl-1.0 vim vostrom vsl-1.0 w3c
w3c-19980720 w3c-20150513 watcom-1.0 wsuipa wtfpl x11 xerox xfree86-1.1 xinetd xnet xpp xskat ypl-1.0 ypl-1.1 zed zend-2.0
zimbra-1.3 zimbra-1.4 zlib zlib-acknowledgement zpl-1.1 zpl-2.0 zpl-2.1
""".split()
"""SPDX identifiers in lower case, each with the label that it is reported under where that is another."""

FAMILIES = [
    # label, short name or "", full name, versions that have labels of their own
    ("mpl", "mpl", "mozilla public license", ("1.0", "1.1", "2.0")),
    ("epl", "epl", "eclipse public license", ("1.0", "2.0")),
    ("eupl", "eupl", "european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("cddl", "cddl", "common development and distribution license", ("1.0", "1.1")),
    ("sspl", "sspl", "server side public license", ("1.0",)),
    ("busl", "busl", "business source license", ("1.1",)),
    ("lppl", "lppl", "latex project public license", ("1.0", "1.1", "1.2", "1.3a", "1.3c")),
    ("cecill", "cecill", "cecill free software license agreement", ("1.0", "1.1", "2.0", "2.1")),
    ("apsl", "apsl", "apple public source license", ("1.0", "1.1", "1.2", "2.0")),
    ("elastic", "", "elastic license", ("2.0",)),
    ("ecl", "", "educational community license", ("1.0", "2.0")),
    ("upl", "", "universal permissive license", ("1.0",)),
    ("zpl", "", "zope public license", ("1.1", "2.0", "2.1")),
    ("mulanpsl", "mulanpsl", "mulan permissive software license", ("1.0", "2.0")),
    ("cpal", "cpal", "common public attribution license", ("1.0",)),
    ("rpl", "", "reciprocal public license", ("1.1", "1.5")),
    ("npl", "", "netscape public license", ("1.0", "1.1")),
    ("qpl", "", "q public license", ("1.0",)),
    ("ipl", "", "ibm public license", ("1.0",)),
    ("spl", "", "sun public license", ("1.0",)),
    ("cal", "", "cryptographic autonomy license", ("1.0",)),
    ("efl", "", "eiffel forum license", ("1.0", "2.0")),
    ("lpl", "", "lucent public license", ("1.0", "1.02")),
    ("oldap", "", "openldap public license", ("2.8",)),
    ("sgi-b", "", "sgi free software license b", ("1.0", "1.1", "2.0")),
    ("cern-ohl", "", "cern open hardware licen[cs]e", ("1.1", "1.2", "2.0")),
    ("ogl-uk", "", "open government licen[cs]e", ("1.0", "2.0", "3.0")),
    ("cdla-permissive", "", "community data license agreement permissive", ("1.0", "2.0")),
    ("cdla-sharing", "", "community data license agreement sharing", ("1.0",)),
    ("hippocratic", "", "hippocratic license", ("2.1",)),
    ("blueoak", "", "blue oak model license", ("1.0.0",)),
    ("parity", "", "parity public license", ("6.0.0", "7.0.0")),
    ("polyform-noncommercial", "", "polyform noncommercial license", ("1.0.0",)),
    ("polyform-small-business", "", "polyform small business license", ("1.0.0",)),
    ("rpsl", "", "realnetworks public source license", ("1.0",)),
    ("watcom", "", "sybase open watcom public license", ("1.0",)),
    ("ypl", "", "yahoo public license", ("1.0", "1.1")),
    ("zend", "", "zend license", ("2.0",)),
    ("nposl", "", "non profit open software license", ("3.0",)),
    ("lal", "", "free art license", ("1.2", "1.3")), ("lal", "", "licence art libre", ("1.2", "1.3")),
    ("vsl", "", "vovida software license", ("1.0",)),
    ("fair", "", "fair license", ()), ("ftl", "", "freetype (?:project )?license", ()), ("icu", "", "icu license", ()),
    ("ijg", "", "independent jpeg group license", ()), ("imagemagick", "", "imagemagick license", ()),
    ("info-zip", "", "info zip license", ()), ("json", "", "json license", ()), ("hpnd", "", "historical permission notice and disclaimer", ()),
    ("curl", "", "curl license", ()), ("vim", "", "vim license", ()), ("tcl", "", "tcl(?: tk)? license", ()),
    ("sleepycat", "", "sleepycat license", ()), ("w3c", "", "w3c software (?:notice and |and document )?license", ()),
    ("nasa", "", "nasa open source agreement", ()), ("naumen", "", "naumen public license", ()), ("ntp", "", "ntp license", ()),
    ("nokia", "", "nokia open source license", ()), ("intel", "", "intel open source license", ()),
    ("sissl", "", "sun industry standards source license", ()), ("aladdin", "", "aladdin free public license", ()),
    ("unicode", "", "unicode license(?: agreement)?", ()), ("miros", "", "miros licen[cs]e", ()),
    ("bittorrent", "", "bittorrent open source license", ()), ("clartistic", "", "clarified artistic license", ()),
    ("cpol", "", "code project open license", ()), ("qhull", "", "qhull license", ()), ("xnet", "", "x net license", ()),
    ("simpl", "", "simple public license", ()), ("multics", "", "multics license", ()), ("motosoto", "", "motosoto open source license", ()),
]
"""Licenses known by a name, with or without a version behind it."""

SENTENCES = [
    # label, keyword, pattern
    ("mit", "permission notice shall", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("bsd", "redistributions of source", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-3-clause", "endorse or promote", "names? of (?:its|the|their) contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("isc", "permission notice appear", "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and (?:the author|isc) disclaims all warranties"),
    ("apache-2.0", "apache org licenses", "you may obtain a copy of the license at https? www apache org licenses license 2 0(?: txt| html)?"),
    ("apache-2.0", "as is basis", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("apache", "apache software foundation", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("gpl", "copy of the gnu", "you should have received a copy of the gnu general public license along with this program"),
    ("lgpl", "copy of the gnu", "you should have received a copy of the gnu (?:lesser|library) general public license along with this (?:library|program)"),
    ("agpl", "copy of the gnu", "you should have received a copy of the gnu affero general public license along with this program"),
    ("lgpl", "library is free software", "this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "program is free software", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gpl-2", "freedom to share", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended to guarantee your freedom"),
    ("gpl-3", "free copyleft license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "free copyleft license", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("gfdl", "modify this document", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "copy of the mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl-1.1", "mozilla public", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "accompanying", "(?:this program and the accompanying materials are made available|the accompanying program is provided) under the terms of (?:the|this) eclipse public license"),
    ("cddl", "common development and", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("boost", "person or organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("zlib", "must not be misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "anyone is free to copy", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means"),
    ("wtfpl", "what the fuck you want", "do what the fuck you want to public license"),
    ("ofl", "font software is licensed", "this font software is licensed under the sil open font license version 1 1"),
]
"""Sentences of the license texts and of the notices that point to them."""
