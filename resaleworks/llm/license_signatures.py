"""Signature definitions for license detection.

Each pattern is a regular expression over lowercase words separated by single spaces, so
"v2.0" is normalized to "v2 0". The word in angle brackets is the keyword, which every match must
contain as a whole word. Except in the base phrases, "license" also matches "licence".
"""

import re
from typing import NamedTuple

HINT, NAME, VERSION, WORDING, TAG, DENIAL = range(6)
# Manually assigned confidence that the license applies to the document, by match priority.
CONFIDENCE = {HINT: 0.4, NAME: 0.7, VERSION: 0.85, WORDING: 0.95, TAG: 0.99}


class Signature(NamedTuple):
    """A license detection pattern. Unlabeled signatures only suppress other matches."""

    label: str
    priority: int
    keyword: str
    pattern: str
    is_base: bool = False


def parse_signatures(
    priority: int, table: str, prefix: str = "", is_base: bool = False
) -> tuple[Signature, ...]:
    """Parse one signature per line: a label ("-" for none) and a pattern containing a <keyword>."""
    signatures = []
    for line in table.strip().splitlines():
        label, raw_pattern = line.split(maxsplit=1)
        before, keyword, after = re.split(r"<(\w+)>", raw_pattern)
        pattern = prefix + before + keyword + after
        if not is_base:
            pattern = re.sub(r"\blicense", "licen[sc]e", pattern)
        signatures.append(
            Signature(label.strip("-"), priority, keyword, pattern, is_base)
        )
    return tuple(signatures)


# Phrases that are always reported, regardless of overlapping matches.
BASE_PHRASES = """
mit             under the <mit> license
apache-2        <apache> license version 2
cc-by-nc        cc by <nc>
"""

# Statements that mention a license without applying it, such as negations.
DENIALS = r"""
-               (?:not|never|no longer) (?:in|part of|dedicated to) the public <domain>
-               (?:not|never|no longer) (?:licensed|released) <under>(?: the| an?)?(?: gnu)? \w+
-               (?:not compatible|incompatible) with the (?:gnu )?<gpl>
-               <gpl> (?:in)?compatible
-               not (?:an )?open <source> licensed?
"""

# SPDX identifiers and license URLs.
TAGS = r"""
mit-0           <spdx> license identifier mit 0
mit             <spdx> license identifier mit
apache-2        <spdx> license identifier apache 2 0
apache-1.1      <spdx> license identifier apache 1 1
gpl-2           <spdx> license identifier gpl 2 0(?: only| or later)?
gpl-3           <spdx> license identifier gpl 3 0(?: only| or later)?
lgpl-2          <spdx> license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1        <spdx> license identifier lgpl 2 1(?: only| or later)?
lgpl-3          <spdx> license identifier lgpl 3 0(?: only| or later)?
agpl-3          <spdx> license identifier agpl 3 0(?: only| or later)?
gfdl            <spdx> license identifier gfdl 1 [123]
bsd-2           <spdx> license identifier bsd 2 clause
bsd-3           <spdx> license identifier bsd 3 clause
bsd-4           <spdx> license identifier bsd 4 clause
0bsd            <spdx> license identifier 0bsd
isc             <spdx> license identifier isc
mpl-1.1         <spdx> license identifier mpl 1 1
mpl-2           <spdx> license identifier mpl 2 0
epl-1           <spdx> license identifier epl 1 0
epl-2           <spdx> license identifier epl 2 0
cddl            <spdx> license identifier cddl 1 [01]
eupl            <spdx> license identifier eupl 1 [012]
boost           <spdx> license identifier bsl 1 0
busl            <spdx> license identifier busl 1 1
zlib            <spdx> license identifier zlib
unlicense       <spdx> license identifier unlicense
cc0             <spdx> license identifier cc0 1 0
artistic-2      <spdx> license identifier artistic 2 0
ofl             <spdx> license identifier ofl 1 [01]
python          <spdx> license identifier (?:python|psf) 2 0
apache-2        <apache> org licenses license 2 0
mit             <opensource> org licenses? mit(?: license)?
bsd-2           <opensource> org licenses? bsd 2 clause
bsd-3           <opensource> org licenses? bsd 3 clause
isc             <opensource> org licenses? isc
gpl-2           <gnu> org licenses (?:old licenses )?gpl 2 0
gpl-3           <gnu> org licenses gpl 3 0
lgpl-2.1        <gnu> org licenses (?:old licenses )?lgpl 2 1
lgpl-3          <gnu> org licenses lgpl 3 0
agpl-3          <gnu> org licenses agpl(?: 3 0)?
gfdl            <gnu> org (?:licenses|copyleft) fdl
mpl-2           <mozilla> org (?:en us )?mpl 2 0
epl-1           <eclipse> org legal epl v10
epl-2           <eclipse> org legal epl (?:2 0|v20)
boost           <boost> org license 1 0
unlicense       <unlicense> org
wtfpl           <wtfpl> net
ofl             scripts <sil> org ofl
odbl            <opendatacommons> org licenses odbl
odc-by          <opendatacommons> org licenses by
pddl            <opendatacommons> org licenses pddl
ogl-uk          <nationalarchives> gov uk doc open government license
cc0             <creativecommons> org publicdomain zero
public-domain   <creativecommons> org publicdomain mark
cc-by-nc-nd     <creativecommons> org licenses by (?:nc nd|nd nc)
cc-by-nc-sa     <creativecommons> org licenses by nc sa
cc-by-nc        <creativecommons> org licenses by nc
cc-by-nd        <creativecommons> org licenses by nd
cc-by-sa        <creativecommons> org licenses by sa
cc-by           <creativecommons> org licenses by
"""

# Excerpts from license texts and their standard notices.
GPL_PUBLISHED_BY_PATTERN = (
    "general public license as published by the free software foundation (?:either )?"
)
LICENSE_TEXTS = rf"""
gpl-2           <gnu> {GPL_PUBLISHED_BY_PATTERN}version 2
gpl-3           <gnu> {GPL_PUBLISHED_BY_PATTERN}version 3
lgpl-2          <library> {GPL_PUBLISHED_BY_PATTERN}version 2
lgpl-2.1        <lesser> {GPL_PUBLISHED_BY_PATTERN}version 2 1
lgpl-3          <lesser> {GPL_PUBLISHED_BY_PATTERN}version 3
agpl-3          <affero> {GPL_PUBLISHED_BY_PATTERN}version 3
gpl-3           gnu general public license is a free <copyleft> license for software and other kinds
gfdl            with no <invariant> sections no front cover texts and no back cover texts
mit             is <hereby> granted free of charge to any person obtaining a copy of this software
mit             this permission notice shall be included in all copies or <substantial> portions
isc             for any purpose with or without <fee> is hereby granted provided that
0bsd            for any purpose with or without <fee> is hereby granted the software is
bsd             <redistribution> and use in source and binary forms with or without modifications?
bsd-3           nor the names of (?:its|their) contributors may be used to <endorse> or promote
bsd-4           all <advertising> materials mentioning features or use of this software must display
apache-2        licensed to the <apache> software foundation (?:asf )?under one or more contributor
apache-2        by <applicable> law or agreed to in writing software distributed under the license
mpl-2           this source code form is subject to the terms of the <mozilla> public license v 2 0
mpl-1.1         contents of this file are subject to the <mozilla> public license version 1 1
cddl            are subject to the terms of the common <development> and distribution license
zlib            the origin of this software must not be <misrepresented>
zlib            altered source versions must be <plainly> marked as such
boost           any person or <organization> obtaining a copy of the software and accompanying
unlicense       this is free and <unencumbered> software released into the public domain
cc0             has <waived> all copyright and related or neighbou?ring rights
ofl             this <font> software is licensed under the sil open font license
python          this license agreement is between the <python> software foundation
postgresql      for any purpose without fee and without a written <agreement> is hereby granted
openssl         includes software developed by the <openssl> project for use in the openssl toolkit
json            the software shall be used for good not <evil>
beerware        you think this stuff is worth it you can buy me a <beer> in return
artistic        under the same terms as (?:the )?<perl>(?: 5 programming language system)? itself
ruby            under the same terms as <ruby>
public-domain   the authors? <disclaims> copyright to this source code
ogl-uk          contains public <sector> information licensed under the open government license
proprietary     no part of this (?:\w+ ){{1,3}}may be <reproduced>
proprietary     <unauthorized> (?:copying|reproduction) of (?:\w+ ){{1,9}}prohibited
proprietary     may not be (?:published broadcast rewritten|copied|reproduced) or <redistributed>
proprietary     (?:is|contains) (?:the )?confidential and <proprietary> information of
"""

# License names that specify a version or variant.
VERSIONS = r"""
apache-2        <apache> (?:software |public )?license (?:version |v ?)?2(?: 0)?
apache-2        <apache> v?2(?: 0)? licensed?
apache-2        (?:under(?: the)?|license) <apache> v?2(?: 0)?
apache-2        <apache> lizenz (?:version )?2(?: 0)?
apache-2        (?:licencia|licenza|licença) <apache> (?:vers\S+ )?2(?: 0)?
apache-1.1      <apache> (?:software )?license (?:version |v ?)?1 1
gpl-1           (?:gnu )?<general> public license (?:version |v ?)1
gpl-2           (?:gnu )?<general> public license (?:gpl )?(?:version |v ?)?2(?: 0)?
gpl-3           (?:gnu )?<general> public license (?:gpl )?(?:version |v ?)?3(?: 0)?
gpl-2           version 2 of the <gnu> general public license
gpl-3           version 3 of the <gnu> general public license
gpl-2           (?:gnu )?<gpl> (?:version |v ?)?2(?: 0)?
gpl-3           (?:gnu )?<gpl> (?:version |v ?)?3(?: 0)?
gpl-2           <gplv2>
gpl-3           <gplv3>
lgpl-2          (?:gnu )?<library> general public license (?:version |v ?)?2(?: 0)?
lgpl-2.1        (?:gnu )?<lesser> general public license (?:lgpl )?(?:version |v ?)?2(?: [01])?
lgpl-3          (?:gnu )?<lesser> general public license (?:lgpl )?(?:version |v ?)?3(?: 0)?
lgpl-2.1        <lgpl> (?:version |v ?)?2 1
lgpl-3          <lgpl> (?:version |v ?)?3(?: 0)?
lgpl-2.1        <lgplv2> 1
lgpl-3          <lgplv3>
agpl-3          (?:gnu )?<affero> general public license (?:agpl )?(?:version |v ?)?3(?: 0)?
agpl-3          (?:gnu )?<affero> gpl (?:version |v ?)?3(?: 0)?
agpl-3          <agpl> (?:version |v ?)?3(?: 0)?
agpl-3          <agplv3>
bsd-2           (?:2|two) clause (?:simplified )?<bsd>
bsd-2           <bsd> (?:2|two) clause
bsd-2           simplified <bsd> license
bsd-2           <freebsd> license
bsd-3           (?:3|three) clause (?:new |revised )?<bsd>
bsd-3           <bsd> (?:3|three) clause
bsd-3           (?:new|revised|modified) <bsd> license
bsd-4           (?:(?:4|four) clause|original) <bsd> license
bsd-4           <bsd> (?:4|four) clause
0bsd            (?:0|zero) clause <bsd>
0bsd            <bsd> zero clause
mit-0           <mit> no attribution
mpl-1.1         <mozilla> public license (?:version |v ?)?1 1
mpl-2           <mozilla> public license (?:version |v ?)?2(?: 0)?
mpl-1.1         <mpl> (?:version |v ?)?1 1
mpl-2           <mpl> (?:version |v ?)?2(?: 0)?
epl-1           <eclipse> public license (?:version |v ?)?1(?: 0)?
epl-2           <eclipse> public license (?:version |v ?)?2(?: 0)?
artistic-2      <artistic> license (?:version |v ?)?2(?: 0)?
elastic-2       <elastic> license (?:version |v ?)?2(?: 0)?
cc0             <cc0> 1 0(?: universal)?
cc0             creative <commons> (?:zero|cc0)
cc-by-nc-nd     <cc> by (?:nc nd|nd nc)
cc-by-nc-sa     <cc> by nc sa
cc-by-nd        <cc> by nd
cc-by-sa        <cc> by sa
cc-by           <cc> by [1-4] [05]
cdla-permissive <cdla> permissive
cdla-sharing    <cdla> sharing
polyform-nc     <polyform> noncommercial
"""

# Creative Commons variants in four languages, with an optional "creative commons" prefix.
CREATIVE_COMMONS_VARIANTS = r"""
cc-by-nc-nd     <attribution> non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa     <attribution> non ?commercial share ?alike
cc-by-nc        <attribution> non ?commercial
cc-by-nd        <attribution> no ?deriv(?:s|atives|ative works)
cc-by-sa        <attribution> share ?alike
cc-by           <attribution> [1-4] [05] (?:international|unported|generic)
cc-by-nc-nd     <namensnennung> nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa     <namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc        <namensnennung> nicht ?kommerziell
cc-by-nd        <namensnennung> keine ?bearbeitung(?:en)?
cc-by-sa        <namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc-nd     <attribution> pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-sa     <attribution> pas d(?: |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc        <attribution> pas d(?: |’)utilisation commerciale
cc-by-nd        <attribution> pas de modification
cc-by-sa        <attribution> partage dans les mêmes conditions
cc-by-nc-nd     (?:atribución|reconocimiento) <nocomercial> sin(?:derivadas|obraderivada)
cc-by-nc-sa     (?:atribución|reconocimiento) <nocomercial> compartirigual
cc-by-nc        (?:atribución|reconocimiento) <nocomercial>
cc-by-nd        (?:atribución|reconocimiento) <sinderivadas>
cc-by-sa        (?:atribución|reconocimiento) <compartirigual>
"""

# License names without a version.
NAMES = r"""
mit             <mit> (?:x11 |expat |style |open source )?licensed?
mit             (?:license|licencia|licenza|licença|licensed under(?: the)?) <mit>
mit             unter der mit <lizenz>
mit             <expat> license
x11             <x11> license
apache          <apache> (?:software |style )?licensed?
gpl             (?:gnu )?<general> public license
gpl             (?:gnu|under the|under) <gpl>
gpl             <gpl> licensed?
gpl             license publique générale <gnu>
gpl             licencia pública general (?:de )?<gnu>
lgpl            (?:gnu )?(?:lesser|library) <general> public license
lgpl            (?:gnu|under the|under) <lgpl>
agpl            (?:gnu )?<affero> (?:general public license|gpl)
agpl            (?:gnu|under the|under) <agpl>
gfdl            (?:gnu )?free <documentation> license
bsd             <bsd> (?:style |like )?licensed?
isc             <isc> licensed?
mpl             <mozilla> public license
epl             <eclipse> public license
edl             <eclipse> distribution license
cddl            common <development> and distribution license
cpl             <common> public license
eupl            <european> union public license
eupl            under the <eupl>
cecill          <cecill>(?: [bc])? (?:free software )?license
artistic        (?:perl|under the) <artistic> license
boost           <boost> software license
zlib            <zlib> (?:libpng )?license
unlicense       the <unlicense>
wtfpl           <wtfpl>
python          <python> software foundation license
php             <php> license
postgresql      <postgresql> license
openssl         <openssl> license
ncsa            <ncsa> open source license
afl             <academic> free license
osl             open <software> license
ecl             <educational> community license
upl             <universal> permissive license
ms-pl           <microsoft> public license
ms-rl           <microsoft> reciprocal license
apsl            <apple> public source license
lppl            <latex> project public license
w3c             <w3c> (?:software|document) (?:notice and |and document )?license
unicode         <unicode> (?:data files and software )?license
blue-oak        blue <oak> model license
mulan           <mulan> (?:permissive software license|psl)
ofl             open <font> license
sspl            <server> side public license
busl            <business> source license
commons-clause  <commons> clause
openrail        <openrail>(?: m)? license
odbl            open <database> license
odbl            <odbl>
odc-by          open data <commons> attribution license
pddl            public domain <dedication> and license
cdla            <community> data license agreement
ogl-uk          open <government> license
ogl-canada      open <government> license canada
etalab          license <ouverte>
dl-de           <datenlizenz> deutschland
free-art        free <art> license
cc0             <cc0>
cc-by           creative <commons> attribution
cc-by           (?:under(?: an?| the)?|license) <cc> by
public-domain   (?:released|placed|dedicated|is|are) (?:in|into|to) the public <domain>
proprietary     all rights <reserved>
proprietary     alle rechte <vorbehalten>
proprietary     tous <droits> r(?:é|É|e)serv(?:é|É|e)s
proprietary     todos los <derechos> reservados
proprietary     todos os <direitos> reservados
proprietary     tutti i <diritti> (?:sono )?riservati
proprietary     alle rechten <voorbehouden>
proprietary     end user license <agreement>
"""

# Phrases that suggest usage terms without identifying a specific license.
HINTS = r"""
cc              creative <commons>
gpl             <gpl>
lgpl            <lgpl>
agpl            <agpl>
gfdl            <gfdl>
copyleft        <copyleft>
open-source     open <source> licensed?
public-domain   public <domain>
public-domain   <gemeinfrei>
public-domain   <domaine> public
public-domain   <dominio> público
non-commercial  non <commercial> (?:use|purposes) only
non-commercial  not for <commercial> (?:use|purposes)
non-commercial  for <personal> use only
research-only   for (?:academic |non commercial )?<research> (?:use|purposes) only
no-training     not be used (?:to train|for training) (?:\w+ ){0,4}<models>
proprietary     <proprietary> and confidential
copyright       <copyright> (?:c |© )?(?:19|20)\d\d
"""

SIGNATURES = (
    *parse_signatures(VERSION, BASE_PHRASES, is_base=True),
    *parse_signatures(DENIAL, DENIALS),
    *parse_signatures(TAG, TAGS),
    *parse_signatures(WORDING, LICENSE_TEXTS),
    *parse_signatures(VERSION, VERSIONS),
    *parse_signatures(
        VERSION, CREATIVE_COMMONS_VARIANTS, prefix="(?:creative commons )?"
    ),
    *parse_signatures(NAME, NAMES),
    *parse_signatures(HINT, HINTS),
)
