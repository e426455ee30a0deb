"""Pattern rules for licence detection.

Each pattern is a regular expression matched against normalised text (lower-case words joined by
single spaces), so punctuation and line breaks are ignored: "CC BY-NC 4.0" becomes "cc by nc 4 0".
Patterns match whole words, and ``\\w+`` matches any single word. A rule's keyword must appear in
every match. Labels follow the SPDX identifiers, or name a licence family if no version is given.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence detection rule. When matches overlap, the higher ``priority`` takes precedence.

    A rule without a ``label`` reports no licence and only suppresses overlapping matches.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


def _make_rules(
    priority: int, confidence: float, *signatures: tuple[str | None, str, str]
) -> list[Rule]:
    return [Rule(*signature, priority, confidence) for signature in signatures]


_NEGATION_RULES = _make_rules(
    60,
    0.0,
    (None, "licensed", r"(not|never|no longer) licensed under (the |a )?\w+"),
    (None, "released", r"(not|never|no longer) released under (the |a )?\w+"),
    (None, "distributed", r"(not|never|no longer) distributed under (the |a )?\w+"),
    (None, "domain", r"not in the public domain"),
)

_SPDX_RULES = _make_rules(
    50,
    0.99,
    ("mit", "spdx", r"spdx license identifier mit"),
    ("mit-0", "spdx", r"spdx license identifier mit 0"),
    ("apache-2.0", "spdx", r"spdx license identifier apache 2 0"),
    ("bsd-2-clause", "spdx", r"spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx", r"spdx license identifier bsd 3 clause"),
    ("gpl-2.0", "spdx", r"spdx license identifier gpl 2 0( only| or later)?"),
    ("gpl-3.0", "spdx", r"spdx license identifier gpl 3 0( only| or later)?"),
    ("lgpl-2.1", "spdx", r"spdx license identifier lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "spdx", r"spdx license identifier lgpl 3 0( only| or later)?"),
    ("agpl-3.0", "spdx", r"spdx license identifier agpl 3 0( only| or later)?"),
    ("mpl-2.0", "spdx", r"spdx license identifier mpl 2 0"),
    ("epl-2.0", "spdx", r"spdx license identifier epl 2 0"),
    ("bsl-1.0", "spdx", r"spdx license identifier bsl 1 0"),
    ("isc", "spdx", r"spdx license identifier isc"),
    ("zlib", "spdx", r"spdx license identifier zlib"),
    ("unlicense", "spdx", r"spdx license identifier unlicense"),
)

# Phrases from the licence texts and their standard notices.
_LICENSE_TEXT_RULES = _make_rules(
    40,
    0.95,
    (
        "mit",
        "hereby",
        r"permission is hereby granted free of charge to any person obtaining",
    ),
    (
        "mit",
        "substantial",
        r"included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "fee",
        r"and (or )?distribute this software for any purpose with or without fee",
    ),
    (
        "hpnd",
        "fee",
        r"this software and its documentation for any purpose and without fee",
    ),
    (
        "bsd",
        "redistribution",
        r"redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        r"all advertising materials mentioning features or use",
    ),
    (
        "apache-2.0",
        "asf",
        r"licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        r"terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-3.0",
        "copyleft",
        r"gnu general public license is a free copyleft license for software",
    ),
    (
        "agpl-3.0",
        "cooperation",
        r"cooperation with the community in the case of network server",
    ),
    ("lgpl", "redistribute", r"this library is free software you can redistribute it"),
    ("gfdl", "invariant", r"with no invariant sections( with)? no front cover texts"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        r"accompanying program is provided under the terms of this eclipse public",
    ),
    (
        "bsl-1.0",
        "hereby",
        r"hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "zlib",
        "misrepresented",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        r"unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        r"has waived all copyright and related or neighbou?ring rights",
    ),
    ("ofl-1.1", "font", r"permission is hereby granted( \w+){9} of the font software"),
    ("beerware", "beer", r"you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("blessing", "blessing", r"in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        r"without modification are permitted in any medium without royalty",
    ),
    (
        "postgresql",
        "fee",
        r"for any purpose without fee and without a written agreement",
    ),
    ("artistic", "perl", r"under the same terms as perl itself"),
    ("unicode", "unicode", r"obtaining a copy of the unicode data files"),
    (
        "openssl",
        "openssl",
        r"developed by the openssl project for use in the openssl toolkit",
    ),
    ("ijg", "jpeg", r"based in part on the work of the independent jpeg group"),
    ("commons-clause", "commons", r"commons clause license condition"),
)

_URL_RULES = _make_rules(
    40,
    0.9,
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        r"creativecommons org licenses by (nc nd|nd nc)",
    ),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", r"creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("gpl", "gnu", r"gnu org (licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", r"gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", r"gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", r"gnu org licenses (old licenses )?lgpl"),
    ("agpl-3.0", "gnu", r"gnu org licenses agpl"),
    ("gfdl", "gnu", r"gnu org (licenses|copyleft) fdl"),
    ("mit", "opensource", r"opensource org licenses? mit"),
    ("isc", "opensource", r"opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", r"opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", r"mozilla org (en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", r"eclipse org legal epl (2 0|v20)"),
    ("bsl-1.0", "boost", r"boost org license 1 0 txt"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("wtfpl", "wtfpl", r"wtfpl net"),
    ("ofl-1.1", "sil", r"scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", r"opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", r"opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", r"opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        r"nationalarchives gov uk doc open government licence",
    ),
    ("lppl", "lppl", r"latex project org lppl"),
)

# A match on a versioned name contains the unversioned match and therefore suppresses it.
_LICENSE_NAME_RULES = _make_rules(
    30,
    0.8,
    ("mit", "mit", r"mit license"),
    ("mit", "mit", r"mit (licence|licen[sc]ed|style licen[sc]e|lizenz)"),
    ("mit", "mit", r"(licence|licencia|licenza|licença) mit"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("mit-0", "mit", r"mit no attribution"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("apache", "apache", r"apache license"),
    ("apache", "apache", r"apache (licence|software licen[sc]e|lizenz)"),
    ("apache", "apache", r"(licence|licencia|licenza|licença) apache"),
    ("apache-1.1", "apache", r"apache (software )?licen[sc]e (version |v ?)?1 1"),
    ("apache-2.0", "apache", r"apache (software )?licen[sc]e (version |v ?)?2( 0)?"),
    ("apache-2.0", "apache", r"apache v?2( 0)? licen[sc]ed?"),
    ("gpl", "public", r"general public license"),
    ("gpl", "gnu", r"gnu (general )?public licen[sc]e"),
    ("gpl", "gnu", r"licence publique g[ée]n[ée]rale gnu"),
    ("gpl", "gnu", r"licencia p[úu]blica general (de )?gnu"),
    ("gpl-1.0", "public", r"(gnu )?general public licen[sc]e (version |v ?)1"),
    ("gpl-2.0", "public", r"(gnu )?general public licen[sc]e (gpl )?(version |v ?)2"),
    ("gpl-3.0", "public", r"(gnu )?general public licen[sc]e (gpl )?(version |v ?)3"),
    (
        "gpl-2.0",
        "gnu",
        r"gnu general public license as published by( \w+){4,5} version 2",
    ),
    (
        "gpl-3.0",
        "gnu",
        r"gnu general public license as published by( \w+){4,5} version 3",
    ),
    ("gpl-2.0", "gnu", r"version 2 of the gnu general public licen[sc]e"),
    ("gpl-3.0", "gnu", r"version 3 of the gnu general public licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e (version |v ?)?2 0"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (version |v ?)?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e (version |v ?)?2 0"),
    ("bsd", "bsd", r"bsd (style |like )?(licen[sc]ed?|lizenz)"),
    ("0bsd", "bsd", r"(zero clause bsd|bsd zero clause)( licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"((2|two) clause bsd|bsd (2|two) clause)( licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"simplified bsd licen[sc]e"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[sc]e"),
    (
        "bsd-3-clause",
        "bsd",
        r"((3|three) clause bsd|bsd (3|three) clause)( licen[sc]e)?",
    ),
    ("bsd-3-clause", "bsd", r"(new|modified|revised) bsd licen[sc]e"),
    ("bsd-3-clause", "eclipse", r"eclipse distribution licen[sc]e"),
    ("bsd-3-clause-clear", "bsd", r"clear bsd licen[sc]e"),
    ("bsd-4-clause", "bsd", r"((4|four) clause bsd|bsd (4|four) clause)( licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"original bsd licen[sc]e"),
    ("cc", "commons", r"creative commons (licen[sc]e|lizenz)"),
    ("cc-by", "commons", r"creative commons (attribution|namensnennung)"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    (
        "cc-by-nd",
        "commons",
        r"creative commons attribution no ?deriv(s|atives|ative works)",
    ),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial"),
    (
        "cc-by-nc-sa",
        "commons",
        r"creative commons attribution non ?commercial share ?alike",
    ),
    (
        "cc-by-nc-nd",
        "commons",
        r"creative commons attribution non ?commercial no ?deriv(s|atives)",
    ),
    ("cc0-1.0", "commons", r"creative commons zero"),
    ("cc-by", "cc", r"cc by ([1-4] [05]|licen[sc]e)"),
    ("cc-by-sa", "cc", r"cc by sa"),
    ("cc-by-nd", "cc", r"cc by nd"),
    ("cc-by-nc", "cc", r"cc by nc"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd"),
    ("afl", "academic", r"academic free licen[sc]e"),
    ("apsl", "apple", r"apple public source licen[sc]e"),
    ("artistic", "artistic", r"artistic licen[sc]e (version |v ?)?1 0"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e (version |v ?)?2 0"),
    ("blueoak-1.0.0", "oak", r"blue oak model licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("busl-1.1", "business", r"business source licen[sc]e"),
    ("cddl", "distribution", r"common development and distribution licen[sc]e"),
    (
        "cdla-permissive",
        "permissive",
        r"community data licen[sc]e agreement permissive",
    ),
    ("cdla-sharing", "sharing", r"community data licen[sc]e agreement sharing"),
    ("cecill", "cecill", r"cecill( [bc])?( free software)? licen[sc]e|licence cecill"),
    ("cpal-1.0", "attribution", r"common public attribution licen[sc]e"),
    ("cpl-1.0", "public", r"common public licen[sc]e"),
    ("cpol", "project", r"code project open licen[sc]e"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("ecl", "educational", r"educational community licen[sc]e"),
    ("elastic", "elastic", r"elastic licen[sc]e"),
    ("etalab", "ouverte", r"licence ouverte"),
    ("eupl", "union", r"european union public licen[sc]e"),
    ("ftl", "freetype", r"freetype (project )?licen[sc]e"),
    ("gfdl", "documentation", r"(gnu )?free documentation licen[sc]e"),
    ("gfdl", "gnu", r"gnu lizenz f(ü|ue)r freie dokumentation"),
    ("hippocratic", "hippocratic", r"hippocratic licen[sc]e"),
    ("icu", "icu", r"icu licen[sc]e"),
    ("ipl-1.0", "ibm", r"ibm public licen[sc]e"),
    ("lal", "art", r"licence art libre|free art licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("lppl", "latex", r"latex project public licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("mulanpsl", "mulan", r"mulan (psl|permissive software licen[sc]e)"),
    ("nasa-1.3", "nasa", r"nasa open source agreement"),
    ("ncsa", "ncsa", r"ncsa (open source )?licen[sc]e"),
    ("npl", "netscape", r"netscape public licen[sc]e"),
    ("odbl-1.0", "database", r"open database licen[sc]e"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[sc]e"),
    ("ofl-1.1", "font", r"(sil )?open font licen[sc]e"),
    ("ogl", "government", r"open government licen[sc]e"),
    ("oldap", "openldap", r"openldap public licen[sc]e"),
    ("openrail", "rail", r"(creativeml|bigscience|bigcode) open rail"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("opl", "publication", r"open publication licen[sc]e"),
    ("osl", "software", r"open software licen[sc]e"),
    ("pddl-1.0", "dedication", r"public domain dedication and licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    (
        "polyform",
        "polyform",
        r"polyform (noncommercial|small business|strict|shield) licen[sc]e",
    ),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e"),
    ("qpl-1.0", "public", r"q public licen[sc]e"),
    ("rpl", "reciprocal", r"reciprocal public licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("sleepycat", "sleepycat", r"sleepycat (public )?licen[sc]e"),
    ("spl-1.0", "sun", r"sun public licen[sc]e"),
    ("sspl-1.0", "server", r"server side public licen[sc]e"),
    ("unicode", "unicode", r"unicode (inc )?licen[sc]e"),
    ("upl-1.0", "permissive", r"universal permissive licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c (software|document)( notice and| and document)? licen[sc]e"),
    ("wxwindows", "wxwindows", r"wxwindows (library )?licen[sc]e"),
    ("zlib", "zlib", r"zlib (libpng )?licen[sc]e"),
    ("zpl", "zope", r"zope public licen[sc]e"),
)

# These names contain the GPL's name, so they need a higher priority to override longer GPL matches.
_GPL_VARIANT_RULES = _make_rules(
    35,
    0.8,
    ("lgpl", "lesser", r"(gnu )?lesser (gnu )?(general )?public licen[sc]e"),
    ("lgpl-2.0", "library", r"(gnu )?library general public licen[sc]e"),
    (
        "lgpl-2.1",
        "lesser",
        r"(gnu )?lesser general public licen[sc]e (version |v ?)2 1",
    ),
    ("lgpl-3.0", "lesser", r"(gnu )?lesser general public licen[sc]e (version |v ?)3"),
    (
        "lgpl-2.1",
        "lesser",
        r"gnu lesser general public license as( \w+){6,7} version 2 1",
    ),
    (
        "lgpl-3.0",
        "lesser",
        r"gnu lesser general public license as( \w+){6,7} version 3",
    ),
    ("agpl", "affero", r"(gnu )?affero (gnu )?(general public licen[sc]e|gpl)"),
    ("agpl-3.0", "affero", r"(gnu )?affero general public licen[sc]e (version |v ?)3"),
    (
        "agpl-3.0",
        "affero",
        r"gnu affero general public license as( \w+){6,7} version 3",
    ),
)

_ABBREVIATION_RULES = _make_rules(
    20,
    0.6,
    ("gpl", "gpl", r"gnu gpl|gpl licen[sc]ed?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl (version |v ?)?2( 0)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl (version |v ?)?3( 0)?"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("lgpl", "lgpl", r"lgpl"),
    ("lgpl-2.1", "lgpl", r"lgpl (version |v ?)?2 1"),
    ("lgpl-3.0", "lgpl", r"lgpl (version |v ?)?3( 0)?"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1"),
    ("lgpl-3.0", "lgplv3", r"lgplv3"),
    ("agpl", "agpl", r"agpl"),
    ("agpl-3.0", "agpl", r"agpl (version |v ?)?3( 0)?"),
    ("agpl-3.0", "agplv3", r"agplv3"),
    ("gfdl", "gfdl", r"gfdl"),
    ("mpl-1.1", "mpl", r"mpl (version |v ?)?1 1"),
    ("mpl-2.0", "mpl", r"mpl (version |v ?)?2( 0)?"),
    ("epl-1.0", "epl", r"epl (version |v ?)?1 0"),
    ("epl-2.0", "epl", r"epl (version |v ?)?2 0"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cddl", "cddl", r"cddl( 1 [01])?"),
    ("eupl", "eupl", r"eupl( v?1 [012])?"),
    ("odbl-1.0", "odbl", r"odbl"),
    ("ofl-1.1", "ofl", r"sil ofl|ofl 1 1"),
    ("openrail", "openrail", r"openrail( m)?"),
    ("sspl-1.0", "sspl", r"sspl"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beerware", r"beerware"),
)

_NOTICE_RULES = _make_rules(
    10,
    0.5,
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("all-rights-reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", r"tous droits r[éÉe]serv[éÉe]s"),
    ("all-rights-reserved", "derechos", r"todos los derechos reservados"),
    ("all-rights-reserved", "direitos", r"todos os direitos reservados"),
    ("all-rights-reserved", "diritti", r"tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", r"alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        r"proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (copying|reproduction)( \w+){0,8} prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \w+ may be reproduced"),
    ("proprietary", "agreement", r"end user licen[sc]e agreement"),
    (
        "non-commercial",
        "commercial",
        r"for (personal )?non commercial (use|purposes) only",
    ),
    ("non-commercial", "commercial", r"not for commercial use"),
    ("research-only", "research", r"for (academic )?research (use|purposes) only"),
    (
        "public-domain",
        "domain",
        r"(released|placed|dedicated) (in|into|to) the public domain",
    ),
    ("public-domain", "domain", r"this \w+ is in the public domain"),
    ("public-domain", "gemeinfrei", r"(ist|sind) gemeinfrei"),
    ("public-domain", "domaine", r"dans le domaine public"),
)

RULES: tuple[Rule, ...] = (
    *_NEGATION_RULES,
    *_SPDX_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_GPL_VARIANT_RULES,
    *_LICENSE_NAME_RULES,
    *_ABBREVIATION_RULES,
    *_NOTICE_RULES,
)
