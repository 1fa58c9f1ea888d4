"""Find documents that are a known licence text, word for word after normalisation.

Texts are brought to one canonical form (case, punctuation, white space, titles,
copyright lines, spelling variants), hashed whole, and the digests are joined
with those of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.llm.frames import small_side, stored
from shardshift.llm.license_texts import LICENSE_TEXTS

#: Spellings that count as equal in licence texts: variant, canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisation": "capitalization",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "colour": "color",
    "copyright owner": "copyright holder",
    "customise": "customize",
    "emphasised": "emphasized",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "fulfilment": "fulfillment",
    "https ": "http ",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: What may stand before the words of a line.
MARGIN = r"^[ \t>*#/;-]*"

#: Lines that name the holder, and those that only reserve all rights.
COPYRIGHT_LINE = (rf"(?m){MARGIN}(?:copyright[ \t]*(?:\(c\)|©|[0-9<\[{{]|by\b)|\(c\)[ \t]*[0-9<\[{{]|©)[^\n]*$"
                  rf"|{MARGIN}all rights reserved[^\p{{L}}\p{{N}}\n]*$")

#: A line of title words is a title if it has one of these.
TITLE_NAMES = "licen[sc]es?|unlicense|version|spdx|mit|bsd|0bsd|isc|zlib|apache|cc0|[al]?gpl|mpl|legal"

TITLE_WORDS = (f"{TITLE_NAMES}|the|a|an|and|or|of|no|for|this|file|full|text|software|identifier|only|later|attribution|terms|expat|x11|iscl|libpng"
               "|zero|one|two|three|clause|new|revised|modified|simplified|original|gnu|affero|lesser|library|general|public|free|documentation"
               "|mozilla|artistic|creative|commons|code|universal|https?|www|org|opensource|v?[0-9]+"
               "|january|february|march|april|may|june|july|august|september|october|november|december")

#: Lines above the licence itself, such as "The MIT License (MIT)", "Version 2.0, January 2004" or "Copyright Someone".
HEADING = (rf"\A(?:[^\p{{L}}\p{{M}}\p{{N}}]*+(?:copyright\b[^\n]*+|(?=[^\n]*\b(?:{TITLE_NAMES})\b)"
           rf"(?:[^\p{{L}}\p{{M}}\p{{N}}\n]*+(?:{TITLE_WORDS})(?![\p{{L}}\p{{M}}\p{{N}}])){{1,16}}+[^\p{{L}}\p{{M}}\p{{N}}\n]*+)(?:\n|\z)){{1,8}}+")

#: What follows this line in a licence tells how to apply it, and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower case, without titles, copyright lines and punctuation, one blank between words, one spelling; NULL as ''."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, " ")
    out = F.regexp_replace(out, HEADING, " ")
    out = F.regexp_replace(out, r"[^\p{L}\p{M}\p{N}]+", " ")
    # a blank on each side, so that every variant is looked for from a word's start
    out = F.concat(F.lit(" "), F.btrim(out), F.lit(" "))
    for variant, form in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {variant}"), F.lit(f" {form}"))
    return F.btrim(out)


def text_digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The bundled ``license_id, text`` rows; a text with an appendix comes with and without it."""
    terms = {(name, text.partition(END_OF_TERMS)[0] + END_OF_TERMS) for name, text in LICENSE_TEXTS.items() if END_OF_TERMS in text}
    return spark.createDataFrame(sorted(terms | set(LICENSE_TEXTS.items())), "license_id string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id, text_digest, license_id`` for every row of ``docs``; ``license_id`` is NULL if no licence matches.

    Where several licences have one canonical text, the least id is taken.
    Texts without a word match nothing.  Repeated rows are reported each.
    """
    known = (licenses.select(text_digest(F.col("text")).alias("known_digest"), "license_id",
                             (canonical(F.col("text")) != "").alias("worded"))
             .filter("worded").groupBy("known_digest").agg(F.min("license_id").alias("license_id")))
    known = small_side(stored(known, "licenses"))
    found = docs.select("doc_id", text_digest(F.col("text")).alias("text_digest"))
    return (found.join(known, F.col("text_digest") == F.col("known_digest"), "left")
            .select("doc_id", "text_digest", "license_id"))
