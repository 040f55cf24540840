"""Column-cleaning steps built from native Spark expressions.

Every function maps Columns to a Column, so cleaning stays inside whole-stage
code generation and never calls Python.  Regular expressions use Java's
Unicode mode ``(?U)`` where the rules speak of Unicode whitespace, digits or
word characters, and explicit ASCII classes where they speak of ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary text pattern of both job boards: optional "от"/"до", a digit-or-space
# run, an optional hyphen, a second digit-or-space run and a currency tail.
SALARY_PATTERN = r"(?U)(от|до)?\s*([\d\s]+)(-?)([\d\s]+)\s*([\w$\s.]*)"

# Vacancy id inside a link: the first run of five or more ASCII digits that
# starts with 1-9.
LINK_ID_PATTERN = r"([1-9][0-9]{4,})"

# Offset added to superjob ids so the two boards never share an id.
SUPERJOB_ID_OFFSET = 10**15

# A story byline: agency text, whitespace, then a time such as 9:07.
BYLINE_PATTERN = r"(?dU)(.+)\s+(\d+:\d+)"

# Host of an absolute link: word characters and dots between the scheme and
# the first slash.
LINK_HOST_PATTERN = r"(?U)^https?://([\w.]+)/"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c) -> Column:
    """ASCII digits of the text, in order; NULL stays NULL, none gives ''."""
    return F.regexp_replace(col_(c), "[^0-9]", "")


def digits_to_long(c) -> Column:
    """ASCII digits of the text read as an integer; none gives 0."""
    d = digits_only(c)
    return F.when(d == "", F.lit(0).cast("long")).otherwise(d.try_cast("long"))


def parse_salary(c) -> Column:
    """Split a salary text into a struct (min, max, currency) by the boards' pattern.

    No match gives three NULLs; "от" sets only the minimum, "до" only the
    maximum, a hyphenated pair both, anything else neither.
    """
    s = col_(c)
    matched = s.rlike(SALARY_PATTERN)

    def group(i: int) -> Column:
        return F.regexp_extract(s, SALARY_PATTERN, i)

    prefix, first, hyphen, second = group(1), group(2), group(3), group(4)
    lo = F.when(prefix == "от", digits_to_long(first)).when(
        (prefix == "") & (hyphen == "-"), digits_to_long(first)
    )
    hi = F.when(prefix == "до", digits_to_long(first)).when(
        (prefix == "") & (hyphen == "-"), digits_to_long(second)
    )
    null_long = F.lit(None).cast("long")
    return F.struct(
        F.when(matched, lo).otherwise(null_long).alias("min_compensation"),
        F.when(matched, hi).otherwise(null_long).alias("max_compensation"),
        F.when(matched, group(5)).otherwise(F.lit(None).cast("string")).alias(
            "compensation_currency"
        ),
    )


def id_from_link(c) -> Column:
    """First run of five or more ASCII digits starting with 1-9 in the link, else 0.

    A missing link and a run of digits too long for a bigint give 0 too.
    """
    found = F.regexp_extract(col_(c), LINK_ID_PATTERN, 1)
    return F.coalesce(found.try_cast("long"), F.lit(0).cast("long"))


def namespace_id(id_col, source_col) -> Column:
    """Add the superjob offset to ids of that board."""
    return F.when(
        col_(source_col) == "superjob", col_(id_col) + F.lit(SUPERJOB_ID_OFFSET)
    ).otherwise(col_(id_col))


def normalize_spaces(c) -> Column:
    """Each Unicode whitespace character (NBSP included) becomes one space; runs stay."""
    return F.regexp_replace(col_(c), r"(?U)\s", " ")


def strip_spaces(c) -> Column:
    """Remove leading and trailing Unicode whitespace, newlines and NBSP included."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def collapse_spaces(c) -> Column:
    """Each run of Unicode whitespace becomes one space, ends trimmed."""
    return strip_spaces(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def utc_wall_clock(c) -> Column:
    """The timestamp as UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), col_(c).cast("timestamp_ntz")
    )


def utc_date(c) -> Column:
    return F.to_date(utc_wall_clock(c))


def split_byline(byline, fetched_at) -> Column:
    """Struct (source, stamp) from 'agency HH:MM': the agency and the capture date with the time."""
    b = col_(byline)
    matched = b.rlike(BYLINE_PATTERN)
    stamp = F.concat(
        F.date_format(utc_wall_clock(fetched_at), "yyyy-MMM-dd"),
        F.lit(" "),
        F.regexp_extract(b, BYLINE_PATTERN, 2),
    )
    null_str = F.lit(None).cast("string")
    return F.struct(
        F.when(matched, F.regexp_extract(b, BYLINE_PATTERN, 1)).otherwise(null_str).alias("source"),
        F.when(matched, stamp).otherwise(null_str).alias("stamp"),
    )


def source_from_link(href, own_name) -> Column:
    """A '/'-led link gets the site's own name; an absolute one its host, if plain."""
    h = col_(href)
    host = F.regexp_extract(h, LINK_HOST_PATTERN, 1)
    return F.when(h.startswith("/"), col_(own_name)).otherwise(F.nullif(host, F.lit("")))


def prefix_relative(href, base) -> Column:
    """Prepend the site base to links starting with '/'; others stay as written."""
    h = col_(href)
    return F.when(h.startswith("/"), F.concat(col_(base), h)).otherwise(h)


def drop_fragment(c) -> Column:
    return F.regexp_replace(col_(c), r"(?s)#.*$", "")


def canonical_url(c) -> Column:
    """URL without fragment, query parameters sorted, scheme and host lower-cased."""
    u = drop_fragment(c)
    has_query = F.instr(u, "?") > 0
    base = F.when(has_query, F.substring_index(u, "?", 1)).otherwise(u)
    query = F.when(has_query, F.substring(u, F.instr(u, "?") + 1, F.lit(1 << 30)))
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    authority = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)", 1)
    rest = F.substring(base, F.length(authority) + 1, F.lit(1 << 30))
    lowered = F.concat(F.lower(authority), rest)
    return F.when(has_query & (query != ""), F.concat(lowered, F.lit("?"), sorted_query)).otherwise(
        lowered
    )


def slug(c, lower: bool = False) -> Column:
    """Each maximal run of characters other than letters, digits and '_' becomes '_'."""
    s = F.regexp_replace(col_(c), r"[^\p{L}\p{N}_]+", "_")
    return F.lower(s) if lower else s


def photo_url(c) -> Column:
    """Full-size photo URL: every '_82' becomes '_1200', a leading '//' gets 'http:'."""
    u = F.replace(col_(c), F.lit("_82"), F.lit("_1200"))
    return F.when(u.startswith("//"), F.concat(F.lit("http:"), u)).otherwise(u)


def image_path(search_slug, title_slug, url) -> Column:
    """Stored photo file path: full/<search slug>/<title slug>_<sha1 of url>.jpg."""
    return F.concat(
        F.lit("full/"), col_(search_slug), F.lit("/"), col_(title_slug), F.lit("_"),
        F.sha1(col_(url)), F.lit(".jpg"),
    )


def price_kept(c) -> Column:
    """Price text with everything but ASCII digits, '.' and ',' removed."""
    return F.regexp_replace(col_(c), r"[^0-9.,]", "")


def price_to_double(c) -> Column:
    """Kept price digits read as a decimal number; NULL when a comma or no digits."""
    kept = price_kept(c)
    readable = kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(readable, kept.try_cast("double"))


def take_first(arr) -> Column:
    """First element that is neither NULL nor ''."""
    return F.get(F.filter(col_(arr), lambda x: x.isNotNull() & (x != "")), 0)


def status_ok(status, body) -> Column:
    return (col_(status) == 200) & col_(body).isNotNull()
