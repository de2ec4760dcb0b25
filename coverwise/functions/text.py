"""Text helpers that stay inside Spark's code-generated expressions."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written as an optional sign and a decimal, such as -95.5, 7 or .5.
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same with at most a leading minus sign, as the negative-keeping cleaner accepts.
MINUS_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Tokens that make the measurement cleaner drop a text value: a hyphen, 'n.a.', a
# slash or any capital letter. The hyphen also catches every negative number.
CLEANER_TOKENS = r"-|n\.a\.|/|[A-Z]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c) -> Column:
    """Render a double as the shortest decimal text, never in exponent form.

    Spark prints ``5.0E-4`` and ``1.0E7``; this gives ``0.0005`` and ``10000000.0``.
    Values without an exponent keep Spark's shortest round-trip text (``51.5``).
    """
    s = _col(c).cast("double").cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]*)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    # significant digits without the point, trailing zeros removed (at least one digit)
    digits = F.regexp_replace(F.concat(F.regexp_extract(s, pattern, 2), F.regexp_extract(s, pattern, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    nd = F.length(digits)
    # negative exponent: 0.000ddd
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # positive exponent: the first exp+1 digits, zero-padded, form the integer part
    padded = F.rpad(digits, F.greatest(exp + 1, nd), F.lit("0"))
    int_part = padded.substr(F.lit(1), exp + 1)
    frac_part = F.when(nd > exp + 1, digits.substr(exp + 2, nd)).otherwise(F.lit("0"))
    large = F.concat(sign, int_part, F.lit("."), frac_part)
    expanded = F.when(exp < 0, small).otherwise(large)
    return F.when(s.contains("E"), expanded).otherwise(s)


def geo_point_label(lat, lon) -> Column:
    """The text ``{lat, lon}`` used by open-data portals; NULL if either is NULL."""
    return F.concat(F.lit("{"), plain_decimal(lat), F.lit(", "), plain_decimal(lon), F.lit("}"))


def string_list(c, sep: str = "\n") -> Column:
    """Aggregate: distinct non-NULL values, sorted and joined by ``sep``; NULL if none."""
    values = F.sort_array(F.collect_set(_col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def standard_postcode(c) -> Column:
    """A postcode with a-z as capitals and without white space."""
    return F.translate(F.regexp_replace(_col(c), r"(?U)\s", ""), ascii_lowercase, ascii_uppercase)


def quoted(name: str) -> str:
    """A column name as it stands in expressions, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def free_names(names: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """A column name for each of ``names``: itself, or with a number behind it where a column has it already.

    Spark compares column names without regard to case.
    """
    used, found = {name.lower() for name in taken}, {}
    for name in names:
        found[name] = next(n for n in chain([name], (f"{name}_{k}" for k in count(2))) if n.lower() not in used)
        used.add(found[name].lower())
    return found


def decimal_or_null(c) -> Column:
    """Text read as a signed decimal number, else NULL."""
    col = _col(c)
    return F.when(col.rlike(SIGNED_DECIMAL), col.cast("double"))


def has_cleaner_token(c) -> Column:
    return _col(c).rlike(CLEANER_TOKENS)
