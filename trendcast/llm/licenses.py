"""Find license statements with ordered signature rules."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructType

from trendcast.llm.texts import ALPHANUMERIC, Words, blocks, map_texts

# Phrases whose every place is reported, whatever other rules say.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, keyword that a text must hold, and the license's name as a pattern.
# Patterns see lower-case words with one space between them; "v" stands for a
# version, which becomes part of the label.
FAMILIES = [
    ("mit", "mit", r"mit"),
    ("apache", "apache", r"apache(?: software)?(?: license)?(?: version)? v"),
    ("gpl", "general public", r"(?:gnu )?general public license(?: version)? v"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license(?: version)? v"),
    ("lgpl", "library general", r"(?:gnu )?library general public license(?: version)? v"),
    ("agpl", "affero", r"(?:gnu )?affero general public license(?: version)? v"),
    ("gpl", "gpl", r"(?:gnu )?gpl v"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl v"),
    ("agpl", "agpl", r"(?:gnu )?agpl v"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: version)? v"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("0bsd", "0bsd", r"0bsd"),
    ("isc", "isc", r"isc"),
    ("mpl", "mozilla", r"mozilla public license(?: version)? v"),
    ("mpl", "mpl", r"mpl v"),
    ("epl", "eclipse", r"eclipse public license(?: version)? v"),
    ("edl", "eclipse", r"eclipse distribution license(?: version)? v"),
    ("cddl", "common development", r"common development and distribution license(?: version)? v"),
    ("cpl", "common public", r"common public license(?: version)? v"),
    ("cpal", "common public attribution", r"common public attribution license(?: version)? v"),
    ("eupl", "european union public", r"european union public licen[cs]e(?: version)? v"),
    ("artistic", "artistic", r"artistic license(?: version)? v"),
    ("python", "python", r"python(?: software foundation)? license(?: version)? v"),
    ("php", "php", r"php license(?: version)? v"),
    ("ruby", "ruby", r"ruby license"),
    ("zlib", "zlib", r"zlib(?: libpng)?(?: license)?"),
    ("libpng", "libpng", r"libpng license(?: version)? v"),
    ("boost", "boost", r"boost software license(?: version)? v"),
    ("openssl", "openssl", r"openssl license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "open font", r"(?:sil )?open font license(?: version)? v"),
    ("odbl", "open database", r"open database license(?: version)? v"),
    ("odc-by", "open data commons", r"open data commons attribution license(?: version)? v"),
    ("pddl", "public domain dedication", r"public domain dedication and license(?: version)? v"),
    ("cc0", "cc0", r"cc0 v"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd v"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa v"),
    ("cc-by-nc", "cc by", r"cc by nc v"),
    ("cc-by-nd", "cc by", r"cc by nd v"),
    ("cc-by-sa", "cc by", r"cc by sa v"),
    ("cc-by", "cc by", r"cc by v"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s v"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike v"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial v"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s v"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike v"),
    ("cc-by", "creative commons", r"creative commons attribution v"),
    ("cc", "creative commons", r"creative commons"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("sspl", "server side", r"server side public license(?: version)? v"),
    ("busl", "business source", r"business source license(?: version)? v"),
    ("elastic", "elastic", r"elastic license v"),
]
# How a license is named: the surest form first. "{}" is the family's pattern.
FORMS = [
    (0.95, r"spdx license identifier {}"),
    (0.95, r"(?:licensed|released|distributed|published|available|provided)(?: to you)? under(?: the)?(?: terms of(?: the)?)? {}(?: licen[cs]e)?"),
    (0.85, r"(?:subject to|governed by|terms of|covered by)(?: the)? {}(?: licen[cs]e)?"),
    (0.7, r"{} licen[cs]e"),
    (0.7, r"{}"),  # only for names that say "license" themselves
]
# Statements that name no license.
NOTICES = [
    ("proprietary", "rights reserved", 0.6, r"all rights reserved"),
    ("proprietary", "proprietary", 0.6, r"(?:proprietary and confidential|confidential and proprietary)"),
    ("public-domain", "public domain", 0.7, r"(?:in|into|to) the public domain"),
    ("permission-notice", "permission is hereby", 0.8, r"permission is hereby granted free of charge to any person"),
    ("redistribution-notice", "redistribution and use", 0.8, r"redistribution and use in source and binary forms"),
    ("warranty-notice", "without warrant", 0.4, r"without warrant(?:y|ies)(?: or conditions)? of any kind"),
    ("copyright", "copyright", 0.4, r"copyright (?:c )?(?:19|20)\d\d"),
]
_VERSION = r"(?: ?v? ?(?P<v>\d+(?: \d+)?)(?! ?\d))?"


class Signature(NamedTuple):
    label: str
    keyword: str
    score: float
    pattern: re.Pattern


@lru_cache(1)
def signatures() -> list[Signature]:
    """All rules, the first of which wins where two find the same words."""
    rules = []
    for score, form in FORMS:
        for label, keyword, name in FAMILIES:
            if form == "{}" and " licen" not in re.sub(r"\(\?:[^()]*\)\?", "", name):
                continue
            name = re.sub(r" v$", lambda _: _VERSION, name)
            rules.append((label, keyword, score, form.replace("{}", f"(?:{name})")))
    return [Signature(label, keyword, score, re.compile(f"(?<= ){pattern}(?= )")) for label, keyword, score, pattern in [*rules, *NOTICES]]


def detect(line: str) -> list[tuple[int, int, str, float]]:
    """(first word, end word, label, score) of each detection in `` word word ... ``.

    Each rule runs only if its keyword is there. A detection inside the words of
    another is dropped; of two over the same words, that of the earlier rule stays.
    """
    found = []
    for order, rule in enumerate(signatures()):
        if rule.keyword in line:
            for match in rule.pattern.finditer(line):
                version = match.groupdict().get("v")
                label = rule.label + (f"-{version.replace(' ', '.')}" if version else "")
                found.append((match.start(), -match.end(), order, label, rule.score))
    kept, reach = [], 0
    for start, end, _, label, score in sorted(found):  # a containing one comes before what it contains
        if -end > reach:
            first = line.count(" ", 0, start) - 1
            kept.append((first, first + line.count(" ", start, -end) + 1, label, score))
            reach = -end
    return kept


def _base(line: str) -> list[tuple[int, int, str]]:
    """(first word, end word, label) of every place of a base phrase."""
    places = []
    for phrase, label in BASE_PHRASES.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            first = line.count(" ", 0, at)
            places.append((first, first + phrase.count(" ") + 1, label))
            at = line.find(f" {phrase} ", at + 1)
    return sorted(places)


_DETECTION = StructType().add("first_word", IntegerType()).add("end_word", IntegerType()).add("label", StringType()).add("score", DoubleType())
_RESULT = StructType().add("n_words", LongType()).add("base", ArrayType(_DETECTION)).add("detections", ArrayType(_DETECTION))
_ARROW_DETECTIONS = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("label", pa.string()), ("score", pa.float64())]))
_KEYWORDS = sorted({k.split(" ")[0].encode() for _, k, _ in FAMILIES} | {n[1].split(" ")[0].encode() for n in NOTICES} | {p.split(" ")[0].encode() for p in BASE_PHRASES})


def find_licenses(docs: DataFrame, result: str = "licenses", keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add the license statements of each text, as struct ``result``.

    It holds ``n_words``, every place of a base phrase (``base``), and what the
    signature rules find (``detections``): first word, end word, label and how
    sure the rule is. Words are runs of letters, digits and characters beyond
    ASCII, with A-Z as a-z. Only texts that hold the first word of some keyword
    are searched. Null and empty texts have no words and no detections.
    """
    keywords = re.compile(b"|".join(sorted(_KEYWORDS, key=len, reverse=True)))

    def scan(_: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        n_words, base, found = [], [], []
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        for block in blocks(texts):
            words = Words(block, ALPHANUMERIC)
            low = lower[block.data]
            n_words += words.counts().tolist()
            spaced = np.where(ALPHANUMERIC[low], low, 32).astype(np.uint8).tobytes()
            for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
                if not keywords.search(spaced, start, end):
                    base.append([])
                    found.append([])
                    continue
                line = re.sub(" +", " ", f" {spaced[start:end].decode()} ")
                base.append([{"first_word": a, "end_word": b, "label": label, "score": 0.7} for a, b, label in _base(line)])
                found.append([{"first_word": a, "end_word": b, "label": label, "score": s} for a, b, label, s in detect(line)])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(base, _ARROW_DETECTIONS), pa.array(found, _ARROW_DETECTIONS)], names=["n_words", "base", "detections"])

    return map_texts(docs, text, result, _RESULT, scan, keep)
