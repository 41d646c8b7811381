"""Text clean-up used to make dirty keys join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Letters whose upper case is several characters (ß, ŉ, ᾳ, ...), and what each
# becomes on its own: its title case if that is one character, else itself.
_LONGER = [c for c in map(chr, range(0x80, 0x110000)) if len(c.upper()) > 1]
_ALONE = [c.title() if len(c.title()) == 1 else c for c in _LONGER]
# Characters for private use that stand for them while the rest is upper-cased.
_STAND_INS = "".join(chr(0xF0000 + i) for i in range(len(_LONGER)))


def _is_ascii(c: Column) -> Column:
    return F.octet_length(c) == F.length(c)


def simple_upper(c: Column) -> Column:
    """Upper case character by character, which never changes the length:
    ``ß`` stays."""
    rest = F.upper(F.translate(c, "".join(_LONGER), _STAND_INS))
    return F.when(_is_ascii(c), F.upper(c)).otherwise(F.translate(rest, _STAND_INS, "".join(_ALONE)))


def simple_lower(c: Column) -> Column:
    """Lower case character by character, regardless of its neighbours."""
    # Of these two, the first depends on its place and the second becomes two characters.
    return F.when(_is_ascii(c), F.lower(c)).otherwise(F.lower(F.translate(c, "Σİ", "σi")))


def norm_key(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces and upper-case; null stays null.

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break spaces
    survive and still distinguish keys.
    """
    return simple_upper(F.trim(_col(c)))


def lower_key(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces and lower-case; null stays null."""
    return simple_lower(F.trim(_col(c)))


def clean_recipe_tag(c: ColumnOrName) -> Column:
    """A recipe tag as recipes and surveys compare it: every double quote
    removed, then outer spaces trimmed, then lower-cased."""
    return simple_lower(F.trim(F.replace(_col(c), F.lit('"'), F.lit(""))))
