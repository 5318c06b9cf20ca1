"""Name normalisation expressions, all JVM-side column functions.

Four keys are used to compare names:

* ``strip``: remove leading and trailing Unicode whitespace (tabs and
  no-break spaces included);
* ``registry_key``: the exact-lookup key of a registry name;
* ``fuzzy_key``: letters and digits only, lower case, the input of the
  similarity scorer;
* ``legal_base_name``: a name with trailing legal-form suffixes removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode whitespace.
STRIP_PATTERN = r"(?U)^\s+|\s+$"
# A '(' with everything up to the next ')' and the whitespace just before it.
PARENS_PATTERN = r"(?U)\s*\([^)]*\)"
# Any character that is not a Unicode letter or digit.
NON_ALNUM_PATTERN = r"[^\p{L}\p{N}]"
# Legal-form suffixes, removed once each in this order when the text ends with them.
LEGAL_SUFFIXES = (" as", " asa", " ab", " oy", " oyj")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def registry_key(c: Column | str) -> Column:
    """NULL to empty, drop every parenthesised clause with the space before it, strip, lower-case."""
    no_parens = F.regexp_replace(F.coalesce(_col(c), F.lit("")), PARENS_PATTERN, "")
    return F.lower(strip(no_parens))


def fuzzy_key(c: Column | str) -> Column:
    """Every non-letter, non-digit becomes a space; trim spaces; lower-case.  Inner runs stay."""
    spaced = F.regexp_replace(_col(c), NON_ALNUM_PATTERN, " ")
    return F.lower(F.regexp_replace(spaced, r"^ +| +$", ""))


def legal_base_name(c: Column | str) -> Column:
    """Lower-case, remove each legal suffix once in order if the text ends with it, then strip."""
    out = F.lower(F.coalesce(_col(c), F.lit("")))
    for suffix in LEGAL_SUFFIXES:
        out = F.regexp_replace(out, f"{suffix}\\z", "")
    return strip(out)


def tokens(c: Column | str) -> Column:
    """Space-separated tokens of a fuzzy key, empty tokens dropped."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")
