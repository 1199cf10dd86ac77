"""Name comparison forms, organisation-unit suffixes and acronyms as column
expressions over normalised names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German legal forms that say nothing about which organisation a name means.
LEGAL_FORMS = [
    "ev", "e v", "eingetragener verein", "rechtsfähiger verein",
    "gmbh", "ggmbh", "mbh", "gesellschaft mit beschränkter haftung", "gemeinnützige gesellschaft mit beschränkter haftung",
    "gmbh co kg", "gmbh und co kg", "gmbh co kgaa", "gmbh und co kgaa",
    "ug", "gug", "unternehmergesellschaft haftungsbeschränkt", "gemeinnützige unternehmergesellschaft haftungsbeschränkt",
    "ug co kg", "ug und co kg",
    "ag", "aktiengesellschaft", "ag co kg", "ag und co kg", "se", "societas europaea", "se co kg", "se und co kg",
    "kg", "kommanditgesellschaft", "kgaa", "kommanditgesellschaft auf aktien", "ohg", "offene handelsgesellschaft",
    "gbr", "egbr", "gesellschaft bürgerlichen rechts", "eingetragene gesellschaft bürgerlichen rechts",
    "partg", "partg mbb", "partnerschaft mbb", "partnerschaftsgesellschaft mbb", "mbb",
    "partnerschaftsgesellschaft mit beschränkter berufshaftung",
    "eg", "e g", "eingetragene genossenschaft", "sce", "europäische genossenschaft",
    "ewiv", "europäische wirtschaftliche interessenvereinigung",
    "vvag", "versicherungsverein auf gegenseitigkeit", "pvag", "pensionsfondsverein auf gegenseitigkeit",
    "ek", "e k", "eingetragener kaufmann", "eingetragene kauffrau", "einzelkaufmann", "einzelkauffrau",
    "stiftung bürgerlichen rechts", "stiftung des bürgerlichen rechts",
    "stiftung öffentlichen rechts", "stiftung des öffentlichen rechts",
    "aör", "adör", "anstalt des öffentlichen rechts", "kör", "kdör", "körperschaft des öffentlichen rechts",
    "eigenbetrieb", "kommunalunternehmen", "zweckverband",
]
LEGAL_FORM_RE = "(?U)\\b(?:" + "|".join(sorted(LEGAL_FORMS, key=len, reverse=True)) + ")\\b"

# Words that start an organisation-unit suffix (site, office, branch).
UNIT_WORDS = [
    "klinikum", "krankenhaus", "region", "standort", "geschäftsstelle",
    "beratungsstelle", "jugendhilfe", "niederlassung",
]
UNIT_RE = "(?U)\\b((?:" + "|".join(UNIT_WORDS) + ")\\b.*)$"

# Hyphen and dash characters deleted between two letters in the compact form.
DASHES = "-‐‑‒–—"


def _squeeze_trim(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, "(?U)\\s+", " "))


def comparison_form(norm_name: Column) -> Column:
    """Non-word runs -> blank, squeeze, legal forms removed, squeeze. May be ''."""
    c = _squeeze_trim(F.regexp_replace(norm_name, "(?U)\\W+", " "))
    c = F.regexp_replace(c, LEGAL_FORM_RE, " ")
    return _squeeze_trim(c)


def compact_comparison_form(norm_name: Column) -> Column:
    """comparison_form after deleting hyphens and dashes between two letters,
    so 'jugend-hilfe' and 'jugendhilfe' compare equal."""
    c = F.regexp_replace(norm_name, "(?U)(?<=\\p{L})[" + DASHES + "](?=\\p{L})", "")
    return comparison_form(c)


def org_unit(norm_name: Column) -> Column:
    """Unit suffix from the first unit word to the end, edges stripped of
    blanks, hyphens, en dashes and commas; NULL when absent or empty."""
    raw = F.regexp_extract(norm_name, UNIT_RE, 1)
    stripped = F.regexp_replace(raw, "^[ \\-–,]+|[ \\-–,]+$", "")
    return F.nullif(stripped, F.lit(""))


def token_array(c: Column) -> Column:
    """Space-separated words of a comparison form, empty strings dropped."""
    return F.filter(F.split(c, " "), lambda t: t != F.lit(""))
