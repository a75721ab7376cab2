"""Find licence notices with an ordered list of signature rules.

The rules are regular expressions built from the table below: for each licence
its name and aliases, and for each name the ways that notices put it.  A rule
runs only on texts that hold one of its keywords, of which each alias has one.  Where detections overlap, one that
lies inside another is dropped, and of two on the same span the earlier rule's
stays.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vidcharts.llm.columns import add_text_columns, lists
from vidcharts.llm.words import LETTERS, Words, hash_words

#: Phrases whose words name a licence wherever they stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_VERSION = r"(?:,?[\s-]*\(?(?:version|v\.?|ver\.?)?\s*{})(?![\d])(?!\.\d)"
#: label | keyword | SPDX identifier | name and aliases as regular expressions; "@3" stands for "version 3" in any form.
SIGNATURES = r"""
gpl-1.0 | general gpl | GPL-1.0(?:-only|-or-later|\+)? | (?:GPL|GNU\s+GPL|GNU\s+General\s+Public\s+License)@1(?:\.0)?
gpl-2.0 | general gpl | GPL-2.0(?:-only|-or-later|\+)? | (?:GPL|GNU\s+GPL|GNU\s+General\s+Public\s+License)@2(?:\.0)?
gpl-3.0 | general gpl | GPL-3.0(?:-only|-or-later|\+)? | (?:GPL|GNU\s+GPL|GNU\s+General\s+Public\s+License)@3(?:\.0)?
lgpl-2.0 | library lgpl | LGPL-2.0(?:-only|-or-later|\+)? | (?:LGPL|GNU\s+LGPL|GNU\s+Library\s+General\s+Public\s+License)@2(?:\.0)?
lgpl-2.1 | lesser lgpl | LGPL-2.1(?:-only|-or-later|\+)? | (?:LGPL|GNU\s+LGPL|GNU\s+Lesser\s+General\s+Public\s+License)@2\.1
lgpl-3.0 | lesser lgpl | LGPL-3.0(?:-only|-or-later|\+)? | (?:LGPL|GNU\s+LGPL|GNU\s+Lesser\s+General\s+Public\s+License)@3(?:\.0)?
lgpl | lesser library lgpl | LGPL | (?:LGPL|GNU\s+LGPL|GNU\s+(?:Lesser|Library)\s+General\s+Public\s+License)
agpl-3.0 | affero agpl | AGPL-3.0(?:-only|-or-later|\+)? | (?:AGPL|GNU\s+AGPL|GNU\s+Affero\s+General\s+Public\s+License)@3(?:\.0)?
agpl | affero agpl | AGPL | (?:AGPL|GNU\s+AGPL|GNU\s+Affero\s+General\s+Public\s+License)
gfdl | documentation fdl gfdl | GFDL(?:-1\.[123])?(?:-only|-or-later)? | (?:GFDL|GNU\s+FDL|GNU\s+Free\s+Documentation\s+License)
gpl | general gpl | GPL | (?:GPL|GNU\s+GPL|GNU\s+General\s+Public\s+License)
apache-1.1 | apache | Apache-1\.1 | Apache\s+(?:Software\s+)?License@1\.1
apache-2.0 | apache | Apache-2\.0 | Apache\s+(?:Software\s+)?License@2(?:\.0)?
apache | apache | Apache | Apache\s+(?:Software\s+)?License
mit | mit expat | MIT | (?:MIT|Expat)\s+License
mit-0 | mit | MIT-0 | MIT\s+No\s+Attribution(?:\s+License)?
x11 | x11 | X11 | X11\s+License
bsd-2-clause | bsd freebsd | BSD-2-Clause | (?:(?:Simplified\s+BSD|FreeBSD)\s+License|(?:BSD\s+2-Clause|2-Clause\s+BSD)(?:\s+License)?)
bsd-3-clause | bsd | BSD-3-Clause | (?:(?:New\s+BSD|Modified\s+BSD)\s+License|(?:BSD\s+3-Clause|3-Clause\s+BSD)(?:\s+License)?)
bsd-4-clause | bsd | BSD-4-Clause | (?:Original\s+BSD\s+License|(?:BSD\s+4-Clause|4-Clause\s+BSD)(?:\s+License)?)
0bsd | 0bsd bsd | 0BSD | (?:Zero-Clause|0-Clause)\s+BSD(?:\s+License)?
bsd | bsd | BSD | BSD(?:-style)?\s+License
isc | isc | ISC | ISC\s+License
mpl-1.1 | mozilla mpl | MPL-1\.1 | Mozilla\s+Public\s+License@1\.1
mpl-2.0 | mozilla mpl | MPL-2\.0(?:-no-copyleft-exception)? | Mozilla\s+Public\s+License@2(?:\.0)?
mpl | mozilla mpl | MPL | Mozilla\s+Public\s+License
epl-1.0 | eclipse epl | EPL-1\.0 | Eclipse\s+Public\s+License@1(?:\.0)?
epl-2.0 | eclipse epl | EPL-2\.0 | Eclipse\s+Public\s+License@2(?:\.0)?
cddl | cddl distribution | CDDL-1\.[01] | Common\s+Development\s+and\s+Distribution\s+License
cpl-1.0 | cpl common | CPL-1\.0 | Common\s+Public\s+License
eupl | eupl european | EUPL-1\.[012] | European\s+Union\s+Public\s+Licen[cs]e
artistic-1.0 | artistic | Artistic-1\.0(?:-Perl|-cl8)? | Artistic\s+License@1(?:\.0)?
artistic-2.0 | artistic | Artistic-2\.0 | Artistic\s+License@2(?:\.0)?
boost-1.0 | boost bsl | BSL-1\.0 | Boost\s+Software\s+License
zlib | zlib | Zlib | zlib(?:/libpng)?\s+License
unlicense | unlicense | Unlicense | The\s+Unlicense
wtfpl | wtfpl | WTFPL | WTFPL
python-2.0 | python psf | (?:PSF|Python)-2\.0 | (?:Python\s+Software\s+Foundation|PSF)\s+License
postgresql | postgresql | PostgreSQL | PostgreSQL\s+License
openssl | openssl | OpenSSL | OpenSSL\s+License
php-3.01 | php | PHP-3\.01? | PHP\s+License
ruby | ruby | Ruby | Ruby\s+License
ofl-1.1 | font ofl | OFL-1\.[01](?:-RFN|-no-RFN)? | SIL\s+Open\s+Font\s+License
bsl-1.1 | business busl | BUSL-1\.1 | Business\s+Source\s+License
sspl-1.0 | sspl server | SSPL-1\.0 | Server\s+Side\s+Public\s+License
elastic-2.0 | elastic | Elastic-2\.0 | Elastic\s+License@2(?:\.0)?
odbl-1.0 | odbl database | ODbL-1\.0 | (?:ODC\s+)?Open\s+Database\s+License
odc-by | odc commons | ODC-By-1\.0 | (?:ODC|Open\s+Data\s+Commons)\s+Attribution\s+License
cc0-1.0 | cc0 zero | CC0-1\.0 | (?:CC0|Creative\s+Commons\s+Zero)
public-domain | domain | (?:PDDL-1\.0) | (?:dedicated\s+to|in|into)\s+the\s+public\s+domain
open-government | government ogl | OGL-UK-[123]\.0 | Open\s+Government\s+Licence
ms-pl | microsoft | MS-PL | Microsoft\s+Public\s+License
ms-rl | microsoft | MS-RL | Microsoft\s+Reciprocal\s+License
upl-1.0 | upl universal | UPL-1\.0 | Universal\s+Permissive\s+License
ecl-2.0 | ecl educational | ECL-2\.0 | Educational\s+Community\s+License
"""
#: Creative Commons terms, by the letters that name them.
_CC_TERMS = {"by": "Attribution", "sa": "Share-?\\s?Alike", "nc": "Non-?\\s?Commercial", "nd": "No-?\\s?Deriv(?:ative)?s"}
_CC_KINDS = ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
#: How notices put a licence's name, the surest first, with how sure each is.
_FORMS = (
    (r"\b(?:licen[cs]ed|released|distributed|available|published|provided|redistributed|covered|shared)\s+(?:\w+\s+)?under\s+(?:an?\s+|the\s+)?(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:an?\s+|the\s+)?{}", 1.0),
    (r"\b(?:subject\s+to|governed\s+by|according\s+to|(?:see|read|accept|under)\s+(?:the\s+terms\s+of\s+)?)\s*(?:the\s+)?{}", 0.9),
    (r"\b{}", 0.7),
)
#: Short names that mean a licence only where a notice puts them: "released under MIT", "Apache-2.0 license".
_SHORT_NAMES = r"""
apache-2.0 | apache | Apache@2(?:\.0)?
mpl-2.0 | mpl | MPL@2(?:\.0)?
epl-2.0 | epl | EPL@2(?:\.0)?
mit | mit | MIT
isc | isc | ISC
bsd | bsd | BSD
zlib | zlib | zlib
"""
_SHORT_FORMS = (
    (r"\b(?:licen[cs]ed|released|distributed|available|published|provided)\s+under\s+(?:the\s+)?{}(?=\s*(?:$|[.,;:)!\n\"']|(?:or|and)\b))", 0.9),
    (r"\b{}[\s-]licen[cs]ed?", 0.8),
)
#: GNU notices name the version last: "... either version 2 of the License".
_GNU_NOTICE = r"GNU\s+{}General\s+Public\s+License\s+as\s+published\s+by\s+the\s+Free\s+Software\s+Foundation[,;]?\s+(?:either\s+)?version\s+{}(?:\.0)?(?![\d.]\d)(?:\s+of\s+the\s+License)?"
_GNU_NOTICES = (("gpl", "", ("1", "2", "3")), ("lgpl", r"(?:Lesser|Library)\s+", ("2", r"2\.1", "3")), ("agpl", r"Affero\s+", ("3",)))
#: How standard licence texts open and what tells them apart; a comment's marks may stand between the words.
_MIT_TEXT = "permission is hereby granted, free of charge, to any person obtaining a copy of this software"
_BSD_TEXT = "redistribution and use in source and binary forms, with or without modification, are permitted"
_STANDARD_TEXTS = (
    ("bsd-4-clause", "redistribution", _BSD_TEXT, "all advertising materials mentioning"),
    ("bsd-3-clause", "redistribution", _BSD_TEXT, "endorse or promote products derived from this software"),
    ("bsd-2-clause", "redistribution", _BSD_TEXT, ""),
    ("mit", "hereby", _MIT_TEXT, ""),
)
#: Characters between the opening and what tells a text apart.
_TEXT_LENGTH = 2500
_OTHER_RULES = (
    ("all-rights-reserved", "reserved", r"\ball\s+rights\s+reserved\b", 0.5),
    ("copyright", "copyright", r"\bcopyright\s+(?:\(c\)\s*|©\s*)?(?:\d{4}|by\b)", 0.3),
    ("proprietary", "proprietary confidential", r"\bproprietary\s+and\s+confidential\b", 0.8),
    ("no-redistribution", "redistribution reproduction", r"\b(?:redistribution|reproduction)\s+(?:is\s+)?(?:strictly\s+)?(?:prohibited|forbidden|not\s+permitted)\b", 0.6),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    sureness: float


@cache
def rules() -> tuple[Rule, ...]:
    """All rules in order of priority."""
    table = [[x.strip() for x in line.split(" | ")] for line in SIGNATURES.strip().splitlines()]
    for version in ("4.0", "3.0", "2.5", "2.0", "1.0", ""):
        for kind in _CC_KINDS:
            words = r"[\s-]+".join(_CC_TERMS[t] for t in kind.split("-"))
            name = rf"(?:CC[\s-]+{kind.replace('-', '[ -]')}|Creative\s+Commons\s+{words})(?![- ]?(?:NC|ND|SA)\b)"
            number = re.escape(version)
            table.append([f"cc-{kind}" + f"-{version}" * bool(version), "cc creative", f"CC-{kind}-{number or '[0-9.]+'}", name + (rf"(?:\s+International|\s+Unported|\s+License)*,?\s*(?:v|version\s+)?{number}(?!\d)" if version else "")])
    found = []
    for form, sureness in _FORMS:
        for label, keywords, _, name in table:
            head, at, version = name.partition("@")
            found.append((label, keywords, form.format(f"(?:{head}{_VERSION.format(version) if at else ''})") + r"(?!\w)", sureness))
    for form, sureness in _SHORT_FORMS:
        for label, keywords, name in ([x.strip() for x in line.split(" | ")] for line in _SHORT_NAMES.strip().splitlines()):
            head, at, version = name.partition("@")
            found.append((label, keywords, form.format(f"(?:{head}{_VERSION.format(version) if at else ''})"), sureness))
    for label, kind, versions in _GNU_NOTICES:
        for version in versions:
            number = version.replace("\\", "")
            notice = _GNU_NOTICE.format(kind, version)
            found += [(f"{label}-{number}" + ".0" * ("." not in number), "foundation", form.format(notice), 1.0) for form, _ in _FORMS]
    for label, keyword, opening, mark in _STANDARD_TEXTS:
        opening, mark = (r"[\s*#/;]+".join(map(re.escape, x.split())) for x in (opening, mark))
        found.append((label, keyword, opening + (rf"[\s\S]{{0,{_TEXT_LENGTH}}}?{mark}" if mark else ""), 1.0))
    found += [(label, "spdx", rf"SPDX-License-Identifier:\s*(?:{spdx})(?![\w.+-])", 1.0) for label, _, spdx, _ in table]
    return tuple(Rule(label, tuple(k.split()), re.compile(pattern, re.I), s) for label, k, pattern, s in [*found, *_OTHER_RULES])


def phrase_places(words: Words, phrases: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words at which a phrase starts within one text, in order, and which phrase it is."""
    text_of, starts, which = words.text_of(), [], []
    for k, phrase in enumerate(phrases):
        own = hash_words([phrase]).hashes
        at = np.flatnonzero(words.hashes == own[0])
        at = at[at + len(own) <= len(words.hashes)]
        for j, h in enumerate(own):
            at = at[words.hashes[at + j] == h]
        at = at[text_of[at] == text_of[at + len(own) - 1]]
        starts.append(at)
        which.append(np.full(len(at), k))
    starts, which = np.concatenate(starts), np.concatenate(which)
    order = np.argsort(starts, kind="stable")
    return starts[order], which[order]


@cache
def _keywords() -> dict[int, list[int]]:
    """The rules that each keyword's hash lets run; a version may follow without a space, as in GPLv2."""
    gates: dict[int, list[int]] = {}
    for i, rule in enumerate(rules()):
        for word in rule.keywords:
            for version in ("", "v", "ver", "version"):
                gates.setdefault(int(hash_words([word.strip("0123456789") + version], LETTERS).hashes[0]), []).append(i)
    return gates


def detect(text: str, candidates: list[int]) -> list[tuple[str, int, int, float]]:
    """Label, first and end character and sureness of the detections that no other one covers, in text order."""
    found = [(m.start(), -m.end(), i) for i in candidates for m in rules()[i].pattern.finditer(text)]
    kept, reach = [], -1
    for start, end, i in sorted(found):
        if -end > reach:
            kept.append((rules()[i].label, start, -end, rules()[i].sureness))
            reach = -end
    return kept


def scan_licenses(docs: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Add what licence notices each whole text holds (NULL counts as empty).

    ``n_words`` counts its words; ``phrase_at`` holds the word places (from 0)
    at which a phrase of `PHRASES` starts and ``phrase_labels`` their labels;
    ``rule_labels``, ``rule_from`` and ``rule_to`` are the rules' detections
    with their first and end characters.  ``score`` is the surest one's
    sureness, 0 without any.
    """
    phrases, labels = list(PHRASES), np.array(list(PHRASES.values()), object)

    def compute(texts: list[str]):
        words = hash_words(texts)
        n = len(texts)
        at, which = phrase_places(words, phrases)
        text_of = words.text_of()
        owner = text_of[at]
        first = np.searchsorted(owner, np.arange(n + 1))
        gates = _keywords()
        plain = hash_words([t.encode("ascii", "replace").decode() for t in texts], LETTERS)  # quotes and wide spaces end a word
        hits, text_of = np.flatnonzero(np.isin(plain.hashes, np.array(list(gates), np.uint64))), plain.text_of()
        found: list[list] = [[] for _ in range(n)]
        for i in np.unique(text_of[hits]):
            own = {int(h) for h in plain.hashes[hits[np.searchsorted(text_of[hits], i) : np.searchsorted(text_of[hits], i, "right")]]}
            found[i] = detect(texts[i], sorted({r for h in own for r in gates[h]}))
        sure = np.where(np.diff(first) > 0, 0.7, 0.0)
        sure = np.maximum(sure, [max((s for *_, s in x), default=0.0) for x in found])
        ends = np.cumsum([0, *map(len, found)])
        flat = [x for own in found for x in own]
        return (
            np.diff(words.first), lists(at - words.first[owner], first), lists(pa.array(labels[which], pa.string()), first),
            lists(pa.array([x[0] for x in flat], pa.string()), ends), lists(pa.array([x[1] for x in flat], pa.int64()), ends), lists(pa.array([x[2] for x in flat], pa.int64()), ends), sure,
        )

    ddl = "n_words bigint, phrase_at array<bigint>, phrase_labels array<string>, rule_labels array<string>, rule_from array<bigint>, rule_to array<bigint>, score double"
    return add_text_columns(docs, text, ddl, compute, keep)
