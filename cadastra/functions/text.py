"""Text keys shared by both sides of a join, written as native Column expressions.

The register spells streets abbreviated in upper case (``AV DU GAL LECLERC``) while
certificates and user input spell them in full with accents (``Avenue du Général
Leclerc``). ``street_key`` maps both to one key, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

# Accented capitals and their base letters (ligatures such as Œ and Æ are kept).
UPPER_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸ"
UPPER_PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUYY"
LOWER_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
LOWER_PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"

# Street-word abbreviations of the register and their full spelling, applied as whole
# words in this order.
STREET_ABBREVIATIONS: list[tuple[str, str]] = [
    ("AV", "AVENUE"),
    ("BD", "BOULEVARD"),
    ("BLD", "BOULEVARD"),
    ("CHE", "CHEMIN"),
    ("CHEM", "CHEMIN"),
    ("IMP", "IMPASSE"),
    ("PL", "PLACE"),
    ("ALL", "ALLEE"),
    ("SQ", "SQUARE"),
    ("CRS", "COURS"),
    ("PAS", "PASSAGE"),
    ("PASS", "PASSAGE"),
    ("FG", "FAUBOURG"),
    ("RTE", "ROUTE"),
    ("VLA", "VILLA"),
    ("QU", "QUAI"),
    ("RPT", "ROND POINT"),
    ("SEN", "SENTIER"),
    ("RES", "RESIDENCE"),
    ("HAM", "HAMEAU"),
    ("LOT", "LOTISSEMENT"),
    ("PRV", "PARVIS"),
    ("PROM", "PROMENADE"),
    ("STE", "SAINTE"),
    ("ST", "SAINT"),
    ("GAL", "GENERAL"),
    ("MAL", "MARECHAL"),
    ("PDT", "PRESIDENT"),
    ("PROF", "PROFESSEUR"),
    ("DR", "DOCTEUR"),
    ("CDT", "COMMANDANT"),
    ("CPT", "CAPITAINE"),
    ("LT", "LIEUTENANT"),
    ("COL", "COLONEL"),
]

# Short words dropped from street keys.
STREET_STOP_WORDS = ["DE", "DU", "DES", "LA", "LE", "LES", "L", "D", "ET", "A", "AU", "AUX"]

# Characters that separate words in street names, besides the space.
STREET_SEPARATORS = "-'’.,/\t\n\x0b\f\r"


def strip_accents_upper(c) -> Column:
    return F.translate(F.upper(col_(c)), UPPER_ACCENTED, UPPER_PLAIN)


def strip_accents_lower(c) -> Column:
    return F.translate(F.lower(col_(c)), LOWER_ACCENTED, LOWER_PLAIN)


def collapse_spaces(c) -> Column:
    return F.trim(F.regexp_replace(col_(c), r"\s+", " "))


def street_key(c) -> Column:
    """Normalised street key: upper case, no accents, abbreviations expanded, stop words out.

    The name is cut into words once; each word is looked up in one map, which holds the
    abbreviations and, as empty words, the stop words. No expansion is itself an abbreviation
    or a stop word, so this single pass gives the same key as applying them one after another.
    """
    plain = F.translate(F.upper(col_(c)), UPPER_ACCENTED + STREET_SEPARATORS, UPPER_PLAIN + " " * len(STREET_SEPARATORS))
    replaced = [*STREET_ABBREVIATIONS, *[(w, "") for w in STREET_STOP_WORDS]]
    spelled = F.create_map(*[F.lit(x) for pair in replaced for x in pair])
    words = F.transform(F.split(plain, " "), lambda w: F.coalesce(F.try_element_at(spelled, w), w))
    return F.array_join(F.filter(words, lambda w: w != ""), " ")


def strip_house_number(c) -> Column:
    """Remove a leading house number and its suffix (bis, ter, quater or one letter)."""
    return F.regexp_replace(F.trim(col_(c)), r"(?i)^\d+\s*(bis|ter|quater|[a-z])?\b\s*", "")


def strip_postal_tail(c) -> Column:
    """Remove a five-digit postal code and everything after it."""
    return F.regexp_replace(col_(c), r"\s*\b\d{5}\b.*$", "")


def leading_number(c) -> Column:
    """Leading digits of the trimmed text, NULL when it does not start with a digit."""
    n = F.regexp_extract(F.trim(col_(c)), r"^(\d+)", 1)
    return F.when(n == "", None).otherwise(n)


def commune_key(c) -> Column:
    """Commune name key: lower case, no accents, non-alphanumerics as single spaces."""
    s = F.regexp_replace(strip_accents_lower(c), r"[^a-z0-9]+", " ")
    return F.trim(s)


def commune_search_key(c) -> Column:
    """Commune key of user input, with a leading 'st'/'ste' read as 'saint'/'sainte'."""
    s = commune_key(c)
    s = F.regexp_replace(s, r"^ste ", "sainte ")
    return F.regexp_replace(s, r"^st ", "saint ")


def place_key(c) -> Column:
    """Commune key that also reads city districts alike: 'Paris 15', 'Paris 15e' and 'Paris 15e Arrondissement'."""
    return F.regexp_replace(commune_search_key(c),
                            r"^(paris|lyon|marseille) 0*(\d{1,2}) ?(er|e|eme|nd|nde)?( arrondissement)?$", "$1 $2")


def last_postal_code(c) -> Column:
    """Last five-digit block of a free text, NULL when there is none."""
    arr = F.regexp_extract_all(col_(c), F.lit(r"(?<!\d)(\d{5})(?!\d)"), 1)
    return F.when(F.size(arr) > 0, F.element_at(arr, -1))
