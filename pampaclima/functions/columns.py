"""Scalar column expressions.

Every function here takes and returns a ``pyspark.sql.Column`` built from
built-in functions only, so it stays inside whole-stage code generation and
runs on the executors next to the data.  ANSI mode is assumed: all parsing
goes through ``try_*`` functions or is guarded by a pattern first.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# A plain decimal number, optionally signed and padded with white space.  No
# exponent, NaN or infinity can match.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# The same with an optional exponent, as JSON texts may have.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The characters that ``\s`` matches in Java and RE2 regular expressions.
WHITESPACE = " \t\n\x0b\f\r"

# Season names by month group, in calendar order of their start.
SEASONS = ("Verano", "Otoño", "Invierno", "Primavera")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: ColumnLike) -> Column:
    r"""Strip leading and trailing white space, tabs and line breaks included.

    ``F.trim`` removes spaces only; ``btrim`` with the white-space set of
    ``\s`` in regular expressions (space, tab, line feed, vertical tab, form
    feed, carriage return) strips them all without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def _accent_table() -> tuple[str, str]:
    """Characters that decompose to one other character and combining marks,
    paired with that character."""
    src, dst = [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        base = "".join(
            part for part in unicodedata.normalize("NFD", ch) if not unicodedata.combining(part)
        )
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def strip_accents(c: ColumnLike) -> Column:
    """Remove combining marks as a canonical decomposition would.

    Precomposed letters map to their base letter; combining marks that are
    already separate characters are deleted.
    """
    return F.regexp_replace(F.translate(_col(c), _ACCENTED, _UNACCENTED), r"\p{M}+", "")


def fold_names(c: ColumnLike) -> Column:
    """Upper-case, trim and drop accents, so that 'Maíz ' and 'MAIZ' compare equal."""
    return F.upper(strip_accents(trim_ws(c)))


def slug_crops(c: ColumnLike, compat: bool = False) -> Column:
    """Crop name to a column-safe slug: 'Trigo total' -> trigo_total, 'Maíz' -> maiz.

    ``compat=True`` skips the accent folding, giving 'ma_z' as a plain
    lower-case-and-replace rule would.
    """
    lowered = F.lower(trim_ws(c))
    if not compat:
        lowered = strip_accents(lowered)
    return F.regexp_replace(F.regexp_replace(lowered, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")


def parse_decimal(c: ColumnLike) -> Column:
    """Text to double when it is a plain decimal, else null.

    ``try_cast`` alone would also accept 'NaN', 'Infinity' and '1d'.  The
    cast itself ignores the surrounding white space the pattern allows.  A
    number beyond the range of a double is null.
    """
    text = _col(c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_number(c: ColumnLike) -> Column:
    """A number as JSON and Spark write it, exponent included, to double.

    Any other text, 'NaN' and 'Infinity' among it, is null, and so is a number
    beyond the range of a double.
    """
    text = _col(c)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_locale_numbers(c: ColumnLike) -> Column:
    """Numbers written with '.' thousands and ',' decimals: '1.234,5' -> 1234.5.

    Every '.' is deleted and ',' becomes '.', so '1.5' reads as 15.  Any other
    text ('SD') is null.
    """
    return parse_decimal(F.translate(F.translate(_col(c), ".", ""), ",", "."))


def coerce_numbers(c: ColumnLike) -> Column:
    """Text or number to double, null on failure and for NaN."""
    return parse_number(_col(c).cast("string"))


def _repair_stages(c: ColumnLike, limit: float, p: str) -> list[tuple[str, Column]]:
    """The repair rule as a chain of named steps, each reading the previous
    ones by name, so no step's text functions are evaluated twice."""
    t, s, v, k0, k1, k = (f"{p}_{n}" for n in ("t", "s", "v", "k0", "k1", "k"))
    lim = F.lit(limit)
    mag = F.abs(F.col(v))
    several_dots = F.length(t) - F.length(F.translate(F.col(t), ".", "")) > 1
    digits_only = F.concat(
        F.when(F.col(t).startswith("-"), F.lit("-")).otherwise(F.lit("")),
        F.regexp_replace(F.col(t), r"[^0-9]", ""),
    )
    return [
        (t, F.translate(trim_ws(c), ",", ".")),
        (s, F.when(several_dots, digits_only).otherwise(F.col(t))),
        (v, parse_decimal(s)),
        # Smallest k >= 0 with |v| / 10^k <= limit: a logarithm, then one
        # corrective step either way against its rounding.
        (k0, F.when(mag <= lim, F.lit(0)).otherwise(F.ceil(F.log10(mag / lim)).cast("int"))),
        (k1, F.when((F.col(k0) > 0) & (mag / F.pow(F.lit(10.0), F.col(k0) - 1) <= lim), F.col(k0) - 1)
         .otherwise(F.col(k0))),
        (k, F.when(mag / F.pow(F.lit(10.0), F.col(k1)) > lim, F.col(k1) + 1).otherwise(F.col(k1))),
    ]


def with_repaired_coordinates(df, specs: dict[str, tuple[str, float]]):
    """Add repaired coordinate columns: ``{out: (text column, limit)}``.

    Trims, turns ',' into '.', and when several dots remain keeps only a
    leading '-' and the digits.  The number is then divided by ten until its
    magnitude is within the limit (90 for latitude, 180 for longitude) and
    rounded to 6 places: '-378.930.802' -> -37.89308, '-58,25' -> -58.25.
    Unreadable text is null.  Each step is its own projection, so the
    optimizer keeps the text functions from being repeated.
    """
    out = df
    helpers = []
    for i, (name, (col, limit)) in enumerate(specs.items()):
        prefix = f"_rc{i}"
        for step, expr in _repair_stages(col, limit, prefix):
            out = out.withColumn(step, expr)
            helpers.append(step)
        out = out.withColumn(name, F.round(F.col(f"{prefix}_v") / F.pow(F.lit(10.0), F.col(f"{prefix}_k")), 6))
    return out.drop(*helpers)


def harvest_year(c: ColumnLike, compat: bool = False) -> Column:
    """Harvest year of a crop season: '2020/21' and '2020/2021' give 2021.

    Two-digit second years take the century of the first year and roll over
    when they are smaller than its last two digits ('1999/00' gives 2000).
    ``compat=True`` always prefixes '20' instead.  A bare four-digit year
    passes through; other text is null.
    """
    text = trim_ws(c)
    first = F.regexp_extract(text, r"^(\d{4})/(\d{2}|\d{4})$", 1)
    second = F.regexp_extract(text, r"^(\d{4})/(\d{2}|\d{4})$", 2)
    first_year = first.try_cast("int")
    short = second.try_cast("int")
    if compat:
        from_short = F.lit(2000) + short
    else:
        century = F.floor(first_year / 100).cast("int") * 100
        from_short = century + short + F.when(short < first_year % 100, F.lit(100)).otherwise(0)
    return (
        F.when(F.length(second) == 4, second.try_cast("int"))
        .when(F.length(second) == 2, from_short.cast("int"))
        .when(text.rlike(r"^\d{4}$"), text.try_cast("int"))
    )


DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy", "yyyyMMdd", "yyyyMM")


def parse_dates(c: ColumnLike, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text to date, trying each format in order; null when none fits."""
    text = trim_ws(_col(c).cast("string"))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def month_start(c: ColumnLike) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def days_in_month(c: ColumnLike) -> Column:
    return F.dayofmonth(F.last_day(_col(c)))


def rate_to_monthly_total(rate: ColumnLike, date: ColumnLike) -> Column:
    """A daily rate (mm/day) times the number of days of that month."""
    return _col(rate) * days_in_month(date)


def assign_season(date: ColumnLike) -> Column:
    """Southern-hemisphere season of a date: Dec-Feb Verano, Mar-May Otoño,
    Jun-Aug Invierno, Sep-Nov Primavera."""
    m = F.month(_col(date))
    return (
        F.when(m.isin(12, 1, 2), F.lit(SEASONS[0]))
        .when(m.isin(3, 4, 5), F.lit(SEASONS[1]))
        .when(m.isin(6, 7, 8), F.lit(SEASONS[2]))
        .otherwise(F.lit(SEASONS[3]))
    )


def seasonal_year(date: ColumnLike) -> Column:
    """Year a season is counted in: December belongs to the next summer."""
    d = _col(date)
    return (F.year(d) + F.when(F.month(d) == 12, F.lit(1)).otherwise(F.lit(0))).cast("int")


def wrap_longitude(lon: ColumnLike, grid_max_lon: ColumnLike) -> Column:
    """A -180..180 longitude expressed on the grid's own convention: when the
    grid runs 0..360, negative longitudes get 360 added."""
    lon_c, gmax = _col(lon), _col(grid_max_lon)
    return F.when((gmax > 180) & (lon_c < 0), lon_c + 360).otherwise(lon_c)


def unwrap_longitude(lon: ColumnLike, grid_max_lon: ColumnLike) -> Column:
    """A grid longitude back on -180..180 when the grid runs 0..360."""
    lon_c, gmax = _col(lon), _col(grid_max_lon)
    return F.when((gmax > 180) & (lon_c > 180), lon_c - 360).otherwise(lon_c)


def positive_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator, null unless the denominator is positive."""
    d = _col(denominator)
    return F.when(d > 0, _col(numerator) / d)


def null_guarded_floor(mean: ColumnLike, sd: ColumnLike) -> Column:
    """max(0, mean - sd), null when either side is null.

    ``F.greatest`` skips nulls, so it would return 0 for a null SD.
    """
    m, s = _col(mean), _col(sd)
    return F.when(m.isNotNull() & s.isNotNull(), F.greatest(F.lit(0.0), m - s))


def two_decimals_or_na(c: ColumnLike) -> Column:
    """Value with exactly two decimals and no thousands separator, or 'NA'."""
    v = _col(c).cast("double")
    return F.when(v.isNull(), F.lit("NA")).otherwise(F.format_string("%.2f", v))


def marker_radius(total: ColumnLike) -> Column:
    """Map marker size for a seasonal total: 4% of the total, held to 6..35."""
    return F.least(F.greatest(_col(total) * 0.04, F.lit(6.0)), F.lit(35.0))


def map_popup(loc: ColumnLike, dpto: ColumnLike, total: ColumnLike, months: ColumnLike) -> Column:
    """Map popup text of a seasonal total: locality, department, total to one
    decimal and month count, with 'NA' for missing parts."""
    def text(c: ColumnLike) -> Column:
        return F.coalesce(_col(c).cast("string"), F.lit("NA"))

    total_text = F.coalesce(F.format_string("%.1f", _col(total).cast("double")), F.lit("NA"))
    return F.concat(
        text(loc), F.lit(" ("), text(dpto), F.lit("): "), F.when(_col(total).isNull(), F.lit("NA")).otherwise(total_text),
        F.lit(" mm, "), text(months), F.lit(" meses"),
    )
