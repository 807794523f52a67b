"""Licence scans by canonical digests.

Case, punctuation, line breaks, copyright notices and equivalent spellings don't
change a licence. Texts are brought to one canonical form, and their digests are
looked up among those of known licence texts.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, by the words of the canonical form.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "noninfringement": "non infringement",
    "favour": "favor", "copyright owner": "copyright holder", "recognised": "recognized", "authorised": "authorized",
    "v": "version", "v2": "version 2", "v3": "version 3", "gpl": "gnu general public license",
    "creative commons": "cc", "attribution noncommercial": "by nc", "and or": "or", "https": "http",
}

#: Words that a licence goes on with after a copyright notice. They end the notice where no line break does.
AFTER_NOTICE = ["permission is hereby granted", "permission to use", "redistribution and use", "everyone is permitted", "licensed under",
                "released under", "this work is", "this program", "this library", "this software"]

#: A copyright notice in canonical text: the word with (c), a year or a placeholder, and the owners' names.
NOTICE = r"(?m)(?<![^ \n])copyright (?:c|\d{4}|year|yyyy)(?= |$).{0,1000}?(?=(?: (?:" + "|".join(AFTER_NOTICE) + r")(?= |$))|$)"

#: What licences are called in notices such as "Licensed under the MIT License".
CALLED = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "LGPL-2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

#: Headings that short licences have or lack.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
}


def known_texts() -> dict[str, list[str]]:
    """Short notices and whole texts of every licence, in the forms in which they are handed on."""
    known = {name: [f"{verb} {called}." for called in names for verb in (
        "Released under", "Licensed under", "This work is licensed under", "Distributed under")] for name, names in CALLED.items()}
    for file in files("kpiforge.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        # Long licences often end before the advice on how to apply them, and lists of conditions have numbers or bullets.
        forms = {text, re.sub(r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1", text)}
        if name in HEADINGS:
            forms |= {re.sub(r"(?m)^ *\d\. ", "* ", text)}
            forms |= {f"{heading}\n\n{form}" for heading in HEADINGS[name] for form in forms}
        known[name] += sorted(forms)
    return known


#: Known licence texts and the short notices that stand for a licence.
KNOWN_TEXTS = known_texts()


def canonical(text: Column, breaks: str = "") -> Column:
    """Lower-case words in single spaces, in common spellings and without copyright notices.

    Line breaks count as spaces, or stay between two spaces where ``breaks`` is a line break.
    """
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit(" copyright c ")), rf"[^\p{{L}}\p{{N}}{breaks}]+", " ")
    plain = F.replace(plain, F.lit("copyright copyright c"), F.lit("copyright c"))
    plain = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")) if breaks else plain, F.lit(" "))
    for spelling, common in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.when(plain.contains("copyright "), F.regexp_replace(plain, NOTICE, "")).otherwise(plain)


def digest(text: Column) -> Column:
    """Digest of canonical text."""
    return F.sha2(F.trim(F.regexp_replace(text, " {2,}", " ")), 256)


def scan_licenses(df: DataFrame, known: dict[str, list[str]] = KNOWN_TEXTS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, license, notices`` for every document.

    ``license`` is the licence that the whole text is, ``notices`` the sorted
    names of those that a single line of it is; a row has NULL or an empty
    array where there is none. NULL and empty texts have none. A text that
    several licences list goes to the first name in the alphabet.
    """
    spark = df.sparkSession
    listed = spark.createDataFrame([(name, own) for name, texts in known.items() for own in texts], "name string, own string")
    digests = F.broadcast(listed.groupBy(digest(canonical(F.col("own"))).alias("digest")).agg(F.min("name").alias("name")))

    own = F.coalesce(F.col(text), F.lit(""))
    plain = df.select(F.col(key).alias("id"), canonical(own).alias("plain"), F.split(canonical(own, "\n"), "\n").alias("lines"))
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("plain").alias("own"))),
                     F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("own"))))
    found = (plain.select("id", F.explode(parts).alias("part")).withColumn("digest", digest(F.col("part.own")))
             .join(digests, "digest", "left"))
    return found.groupBy("id").agg(
        F.min(F.when(F.col("part.whole"), F.col("name"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("part.whole"), F.col("name")))).alias("notices")).withColumnRenamed("id", key)
