"""Action-label keys and header-name normalization.

A label key folds a text to ASCII (Unicode NFKD decomposition, non-ASCII
dropped), lower-cases it and keeps only ``[a-z0-9]``. Spark has no Unicode
normalization function, so the fold is a ``translate`` whose table is built
here from Python's ``unicodedata`` for every character that decomposes to at
most one ASCII character. It runs on the JVM inside codegen.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from faktura.conf.constants import UNKNOWN_ACTION


def fold_ascii(text: str) -> str:
    """NFKD decomposition with non-ASCII characters dropped."""
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def label_key_py(text: str | None) -> str:
    """Python form of the label key, used for the small catalog on the driver."""
    if text is None:
        return ""
    return re.sub(r"[^a-z0-9]", "", fold_ascii(text).lower())


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    mapped_from, mapped_to = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        folded = fold_ascii(ch)
        if len(folded) == 1:
            mapped_from.append(ch)
            mapped_to.append(folded)
    return "".join(mapped_from), "".join(mapped_to)


@lru_cache(maxsize=1)
def _expansions() -> tuple[str, list[str]]:
    """Characters that fold to several ASCII letters, and all foldable ones above
    U+FFFF, with what each folds to."""
    folds = {chr(cp): fold_ascii(chr(cp)) for cp in (*range(0x80, 0xD800), *range(0xE000, 0x20000))}
    folds = {c: t for c, t in folds.items() if len(t) > 1 or (t and ord(c) > 0xFFFF)}
    return "".join(folds), list(folds.values())


def fold_ascii_col(col) -> Column:
    """Column form of ``fold_ascii``. Characters that stand for several letters
    are written out one by one, in the few texts that hold any. ASCII texts, whose
    bytes are as many as their characters, stay as they are."""
    src, dst = _fold_table()
    c = F.col(col) if isinstance(col, str) else col
    wide, texts = _expansions()
    written = F.split(F.lit("\n".join(texts)), "\n")
    place = lambda x: F.position(x, F.lit(wide))
    expanded = F.array_join(F.transform(
        F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0)), lambda x: F.when(place(x) > 0, F.get(written, place(x) - 1)).otherwise(x)), "")
    folded = F.translate(F.when(F.translate(c, wide, "") != c, expanded).otherwise(c), src, dst)
    # the many characters that fold to nothing are a range here: translate() compares its whole table for every text
    return F.when(F.octet_length(c) == F.char_length(c), c).otherwise(F.regexp_replace(folded, r"[\x{80}-\x{FFFF}]", ""))


def label_key(col) -> Column:
    """Label key of a text column: ASCII fold, lower-case, only [a-z0-9]."""
    return F.regexp_replace(F.lower(fold_ascii_col(col)), "[^a-z0-9]", "")


def canonical_label(col, catalog_labels: list[str]) -> Column:
    """Canonical action of a free-text label, ``Unbekannt`` when none matches.

    ``catalog_labels`` is the fixed action catalog (17 labels), so the lookup
    is a literal map evaluated per row without a join.
    """
    entries = []
    for lbl in catalog_labels:
        entries += [F.lit(label_key_py(lbl)), F.lit(lbl)]
    lookup = F.create_map(*entries)
    return F.coalesce(F.try_element_at(lookup, label_key(col)), F.lit(UNKNOWN_ACTION))


def normalize_header(name: str) -> str:
    """Header to an identifier: NFKD, ASCII only, line breaks to space, trim,
    white-space runs to ``_``, characters outside [0-9A-Za-z_] dropped."""
    s = fold_ascii(str(name))
    s = s.replace("\r", " ").replace("\n", " ").strip()
    s = re.sub(r"\s+", "_", s)
    return re.sub(r"[^0-9A-Za-z_]", "", s)


def normalise_class_name(col) -> Column:
    """Class-name comparison form: trim, lower, single spaces, no space after '('."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(F.lower(F.trim(F.coalesce(c, F.lit("")))), r"\s+", " ")
    return F.replace(s, F.lit("( "), F.lit("("))


def label_array(labels: list[str]) -> Column:
    """Literal array of labels; element i is the label of class index i."""
    return F.array(*[F.lit(lbl) for lbl in labels])


def pick(arr: Column, index: Column) -> Column:
    """Element at a 1-based index, null when the index is null.

    The null guard is explicit: a computed null index must never select an
    element.
    """
    return F.when(index.isNotNull(), F.element_at(arr, index))
