"""Licences named or quoted in texts, recognised sentence by sentence.

A text is cut into sentences, and those that speak of licences are normalised and mapped to
the identifiers of known licence sentences. Ordered rules then match the sequence of
identifiers: the first rule that fits at a place wins, and its sentences are used up. Everything
is a DataFrame expression over one row, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import table, text_or_empty

# What may stand between a GNU licence's name and its version in a notice.
_GNU = r"(?:,? as published by the free software foundation[;,]? either)?,? (?:version|v) ?"
# A bare identifier is taken for a licence only in a licence tag or beside another one: "mit" is also a word.
_TAGGED = r"(?:identifier: \(?|licensed under (?:the )?|\bor |\band |license: )"
# Identifier and pattern of known sentences and names, normalised like the texts: lower case, single spaces, no slashes or quotes. Of those that fit at a place the first counts.
SENTENCES = {
    "apache-2-notice": r"licensed under the apache license,? version 2\.0",
    "apache-2-name": r"apache(?: software)? license,? (?:version )?2(?:\.0)?|\bapache-2(?:\.0)?\b",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"distributed under the license is distributed on an as is basis",
    "apache-limits": r"see the license for the specific language governing permissions and limitations",
    "mit-name": rf"\bmit licen[sc]e\b|{_TAGGED}mit\b|\bmit (?:or|and)\b",
    "boost-grant": r"permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": r"above copyright notice and this permission notice shall be included",
    "isc-name": rf"\bisc licen[sc]e\b|{_TAGGED}isc\b",
    "isc-grant": r"permission to use, copy, modify, and(?: or)? distribute this software for any purpose",
    "postgres-grant": r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose, including commercial applications",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "as-is": r"the software is provided as is, without warranty of any kind",
    "no-liability": r"in no event shall the (?:authors|copyright holders?|author)",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorse": r"neither the name of .+ may be used to endorse or promote products",
    "bsd-3-name": r"\bbsd[- ]3[- ]clause\b|\b(?:new |modified |3[- ]clause )bsd licen[sc]e",
    "bsd-2-name": r"\bbsd[- ]2[- ]clause\b|\b(?:simplified |2[- ]clause )bsd licen[sc]e",
    "0bsd-name": r"\b0bsd\b|zero[- ]clause bsd",
    "bsd-name": r"\bbsd licen[sc]e",
    "agpl-3": rf"gnu affero general public license{_GNU}3|\bagpl[- ]?v?3(?:\.0)?",
    "lgpl-3": rf"gnu lesser general public license{_GNU}3|\blgpl[- ]?v?3(?:\.0)?",
    "lgpl-2.1": rf"gnu lesser general public license{_GNU}2\.1|\blgpl[- ]?v?2\.1",
    "lgpl-2": rf"gnu library general public license{_GNU}2|\blgpl[- ]?v?2(?:\.0)?",
    "lgpl": r"gnu (?:lesser|library) general public license|\blgpl\b",
    "gpl-3": rf"gnu general public license{_GNU}3|\bgpl[- ]?v?3(?:\.0)?",
    "gpl-2": rf"gnu general public license{_GNU}2|\bgpl[- ]?v?2(?:\.0)?",
    "gpl-any": r"gnu general public license|\bgnu gpl\b",
    "gfdl": r"gnu free documentation license|\bgfdl\b",
    "mpl-2": r"mozilla public license,? (?:version |v\. ?)?2\.0|\bmpl[- ]?v?2(?:\.0)?\b",
    "mpl-1.1": r"mozilla public license,? (?:version |v\. ?)?1\.1|\bmpl[- ]?v?1\.1\b",
    "epl-2": r"eclipse public license(?: -)?,? (?:version |v\. ?|v ?)?2(?:\.0)?|\bepl[- ]?v?2(?:\.0)?\b",
    "epl-1": r"eclipse public license(?: -)?,? (?:version |v\. ?|v ?)?1(?:\.0)?|\bepl[- ]?v?1(?:\.0)?\b",
    "cddl": r"common development and distribution license|\bcddl\b",
    "eupl": r"european union public licen[sc]e|\beupl\b",
    "artistic-2": r"artistic license,? (?:version )?2(?:\.0)?|\bartistic-2(?:\.0)?\b",
    "artistic": r"artistic license",
    "boost": r"boost software license|\bbsl-1\.0\b",
    "zlib": rf"\bzlib(?: libpng)? license|{_TAGGED}zlib\b",
    "unlicense": r"\bthe unlicense\b|: unlicense\b|<http:unlicense\.org>",
    "wtfpl": r"do what the fuck you want to public license|\bwtfpl\b",
    "ofl": r"sil open font license|\bofl-1\.1\b",
    "ms-pl": r"microsoft public license|\bms-pl\b",
    "psf": r"python software foundation license|\bpsf-2\.0\b",
    "afl": r"academic free license|\bafl-3\.0\b",
    "postgres": r"\bpostgresql license",
    "cc0": r"\bcc0\b|creative commons zero",
    "cc-by-nc-nd": r"\bcc[- ]by-nc-nd\b|creative commons attribution-noncommercial-noderiv",
    "cc-by-nc-sa": r"\bcc[- ]by-nc-sa\b|creative commons attribution-noncommercial-sharealike",
    "cc-by-nc": r"\bcc[- ]by-nc\b|creative commons attribution-noncommercial",
    "cc-by-nd": r"\bcc[- ]by-nd\b|creative commons attribution-noderiv",
    "cc-by-sa": r"\bcc[- ]by-sa\b|creative commons attribution-sharealike",
    "cc-by": r"\bcc[- ]by\b|creative commons attribution",
    "reserved": r"all rights reserved",
    "copyright": r"copyright (?:\(c\) |© )?[0-9]{4}",
}
_BSD = ("bsd-3-name?", "bsd-2-name?", "bsd-name?", "copyright?", "reserved?", "bsd-grant", "bsd-source", "bsd-binary")
_NO_WARRANTY = ("as-is?", "no-liability?")
# Licence and its sequence of sentences; "?" marks those that may be missing. Earlier rules go first.
RULES = {
    "Apache-2.0": ("apache-2-notice", "apache-comply?", "apache-copy?", "apache-2-name?", "apache-as-is?", "apache-limits?"),
    "Apache-2.0 (named)": ("apache-2-name",),
    "MIT": ("mit-name?", "copyright?", "reserved?", "mit-grant", "mit-notice?", *_NO_WARRANTY),
    "MIT (named)": ("mit-name",),
    # Its text is that of ISC without a condition.
    "0BSD": ("0bsd-name", "copyright?", "reserved?", "isc-grant", *_NO_WARRANTY),
    "ISC": ("isc-name?", "copyright?", "reserved?", "isc-grant", *_NO_WARRANTY),
    "ISC (named)": ("isc-name",),
    "0BSD (named)": ("0bsd-name",),
    "PostgreSQL": ("postgres?", "copyright?", "postgres-grant"),
    "PostgreSQL (named)": ("postgres",),
    "BSD-4-Clause": (*_BSD, "bsd-advertising", "bsd-endorse?", *_NO_WARRANTY),
    "BSD-3-Clause": (*_BSD, "bsd-endorse", *_NO_WARRANTY),
    "BSD-2-Clause": (*_BSD, *_NO_WARRANTY),
    "BSD-3-Clause (named)": ("bsd-3-name",),
    "BSD-2-Clause (named)": ("bsd-2-name",),
    "BSD (named)": ("bsd-name",),
    "AGPL-3.0": ("agpl-3",),
    "LGPL-3.0": ("lgpl-3",),
    "LGPL-2.1": ("lgpl-2.1",),
    "LGPL-2.0": ("lgpl-2",),
    "LGPL": ("lgpl",),
    "GPL-3.0": ("gpl-3",),
    "GPL-2.0": ("gpl-2",),
    "GPL": ("gpl-any",),
    "GFDL": ("gfdl",),
    "MPL-2.0": ("mpl-2",),
    "MPL-1.1": ("mpl-1.1",),
    "EPL-2.0": ("epl-2",),
    "EPL-1.0": ("epl-1",),
    "CDDL": ("cddl",),
    "EUPL": ("eupl",),
    "Artistic-2.0": ("artistic-2",),
    "Artistic": ("artistic",),
    "BSL-1.0": ("boost?", "boost-grant"),
    "BSL-1.0 (named)": ("boost",),
    "Zlib": ("zlib?", "copyright?", "zlib-grant", "zlib-origin"),
    "Zlib (named)": ("zlib",),
    "Unlicense": ("unlicense?", "unlicense-grant", "as-is?", "no-liability?", "unlicense?"),
    "Unlicense (named)": ("unlicense",),
    "WTFPL": ("wtfpl",),
    "OFL-1.1": ("ofl",),
    "MS-PL": ("ms-pl",),
    "PSF-2.0": ("psf",),
    "AFL-3.0": ("afl",),
    "CC0-1.0": ("cc0",),
    "CC-BY-NC-ND": ("cc-by-nc-nd",),
    "CC-BY-NC-SA": ("cc-by-nc-sa",),
    "CC-BY-NC": ("cc-by-nc",),
    "CC-BY-ND": ("cc-by-nd",),
    "CC-BY-SA": ("cc-by-sa",),
    "CC-BY": ("cc-by",),
    "All rights reserved": ("copyright?", "reserved"),
}
UNKNOWN = "unknown"
_SPEAKS_OF_LICENCES = r"licen[sc]e|copyright|permission|redistribut|warranty|liable|in no event|endorse|rights reserved|public domain|creative commons|origin of this software|advertising materials|\b(?:cc0|cc[- ]by|[al]?gpl|mpl|epl|eupl|cddl|gfdl|wtfpl|bsd|0bsd|apache-2)"
# "v. 2.0", "; either version 2" and a licence tag go on with the sentence.
_SENTENCE_END = r"(?<=[.;:!?])(?<! v\.)(?<!identifier:)(?<!license:) (?!either version)|\n\n"


def _rule_pattern(rule: tuple[str, ...]) -> str:
    """A rule over identifiers that are each followed by a blank."""
    return "".join(f"(?:{s[:-1]} )?" if s.endswith("?") else f"{s} " for s in rule)


def _first_match(value: Column, patterns: dict[str, str], otherwise: Column) -> Column:
    return reduce(lambda rest, item: F.when(value.rlike(item[1]), F.lit(item[0])).otherwise(rest), reversed(patterns.items()), otherwise)


def _identifiers(sentence: Column) -> Column:
    """All known sentences and names that a sentence holds, in order."""
    parts = F.regexp_extract_all(sentence, F.lit("|".join(f"(?:{p})" for p in SENTENCES.values())), F.lit(0))
    known = F.transform(parts, lambda part: _first_match(part, {name: f"^(?:{p})$" for name, p in SENTENCES.items()}, F.lit(None)))
    unknown = F.when(sentence.rlike("licen[sc]e"), F.array(F.lit(UNKNOWN))).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(parts) > 0, F.array_distinct(known)).otherwise(unknown)


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and ``sentences`` (identifiers) of each text, both in order of appearance.

    A sentence that names a licence but is not known has the identifier ``unknown`` and matches no rule.
    A text without licence sentences, an empty and a null one have empty arrays. Repeated rows get equal results;
    other columns are ignored.
    """
    none = F.array().cast("array<string>")
    # Comment signs and quotes go; a line break within a sentence is a blank, an empty line ends it.
    clean = F.regexp_replace(F.lower(text_or_empty()), r"[*#/\"“”]+|\r", " ")
    clean = F.regexp_replace(F.regexp_replace(clean, r"\n\s*\n", "\n\n"), r"[ \t]+|(?<!\n)\n(?!\n)", " ")
    clean = F.regexp_replace(F.regexp_replace(clean, " +", " "), " (?=[,.;:])", "")
    spoken = F.filter(F.split(clean, _SENTENCE_END), lambda s: s.rlike(_SPEAKS_OF_LICENCES))
    known = F.flatten(F.transform(spoken, _identifiers))
    speaks = text_or_empty().rlike(f"(?i){_SPEAKS_OF_LICENCES}")
    found = docs.select("doc_id", F.when(speaks, F.filter(known, lambda s: s.isNotNull())).otherwise(none).alias("sentences"))

    rules = {name: _rule_pattern(rule) for name, rule in RULES.items()}
    sequence = F.concat(F.array_join("sentences", " "), F.lit(" "))
    uses = F.regexp_extract_all(sequence, F.lit("|".join(f"\\b{p}" for p in rules.values())), F.lit(0))
    licences = F.transform(uses, lambda used: _first_match(used, {n: f"^{p}$" for n, p in rules.items()}, F.lit(None)))
    return found.select("doc_id", F.when(F.size("sentences") > 0, licences).otherwise(none).alias("licences"), "sentences")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of all ``documents``."""
    return find_licences(table(spark, source_dir, "documents"))
