"""Text rules for matching searches to tracked terms and naming wide columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters and the plain letters they fold to when a term becomes a
# column name ("Nilda Farrú" -> "nilda_farru"). Matching keeps accents.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüýÿñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÝÑÇ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuyyncAAAAAAEEEEIIIIOOOOOUUUUYNC"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_query(c: str | Column) -> Column:
    """Matching form of a search text.

    Runs of white space become one space, the ends are trimmed and letters are
    lower-cased; accents are kept. Blank text becomes '' and NULL stays NULL.
    A search matches a term when both normalise to the same string.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def term_column_name(c: str | Column) -> Column:
    """Name of a term's column in the wide history tables.

    Lower-cased, accents dropped, surrounding space trimmed and each inner
    space turned into an underscore: "Oriana del Vesco" -> "oriana_del_vesco".
    """
    folded = F.translate(F.trim(_col(c)), ACCENTED, UNACCENTED)
    return F.regexp_replace(F.lower(folded), " ", "_")


def python_column_name(term: str) -> str:
    """The same rule as :func:`term_column_name`, for names known up front."""
    table = str.maketrans(ACCENTED, UNACCENTED)
    return term.strip().translate(table).lower().replace(" ", "_")
