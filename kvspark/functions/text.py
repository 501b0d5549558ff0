"""Column functions for the text handling that the map and reduce jobs rely on.

Every function takes and returns a :class:`~pyspark.sql.Column`, so it runs
inside Spark's generated code and never leaves the JVM.  Two notions of "word"
live side by side on purpose:

* :func:`tokenize` splits on runs of space, tab, LF, CR and form feed, the five
  characters a whitespace tokenizer treats as delimiters.  Vertical tab and
  no-break space stay inside tokens.
* :func:`phrase_length` counts the pieces between single spaces (U+0020) and
  drops trailing empty pieces only, so a run of spaces yields empty words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvspark.functions.columns import as_column

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Host of a URL: a scheme, '://', optional user info up to an '@' before any
# '/', '?' or '#', then a bracketed literal or the run up to '/', '?', '#', ':'.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"

# Scheme, authority, and the rest up to a fragment.
URL_PARTS_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^#]*)"

# Ports that an address may leave out.
DEFAULT_PORTS = {"http": 80, "https": 443, "ftp": 21}

# Host suffixes of the government filter, matched case-sensitively and with no
# dot boundary.
GOVERNMENT_SUFFIXES = ("gov", "gov.uk")


def tokenize(s: Column | str) -> Column:
    """Array of the whitespace tokens of ``s``; never holds an empty token."""
    return F.regexp_extract_all(as_column(s), F.lit(TOKEN_PATTERN), 0)


def phrase_length(s: Column | str) -> Column:
    """Number of pieces between single spaces, trailing empty pieces dropped.

    An empty string has one (empty) piece and a string of spaces has none;
    otherwise it is one more than the number of spaces left after removing the
    trailing ones.  Computed by counting spaces, with no array in between.
    """
    s = as_column(s)
    trimmed = F.rtrim(s)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return (
        F.when(s == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(spaces + 1)
        .cast("bigint")
    )


def split_fields(s: Column | str, sep: str) -> Column:
    """Split at every ``sep`` (a single character), dropping trailing empty fields."""
    quoted = "\\" + sep if sep in r"\.^$|?*+()[]{}" else sep
    stripped = F.regexp_replace(as_column(s), F.lit(f"(?:{quoted})+\\z"), F.lit(""))
    return F.split(stripped, quoted, -1)


def delimited_field(s: Column | str, index: int = 1, sep: str = "|", strict: bool = False) -> Column:
    """Field ``index`` (from 0) of a delimited line, trailing empty fields dropped.

    Gives null where the field is absent, or raises at run time when ``strict``.
    """
    field = F.get(split_fields(s, sep), index)
    if not strict:
        return field
    return F.coalesce(field, F.raise_error(F.concat(F.lit(f"missing field {index} in line: "), as_column(s))))


def to_delimited_line(*cols: Column | str, sep: str = "|") -> Column:
    """Join the columns with ``sep``, unescaped; null if any of them is null.

    ``concat`` rather than ``concat_ws`` so a null never shifts the fields.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(as_column(c))
    return F.concat(*parts)


def url_host(u: Column | str) -> Column:
    """Host of a URL with its case kept and user info and port dropped.

    Null for a null address and '' where the address has no scheme and '://'.
    """
    u = as_column(u)
    return F.when(u.isNotNull(), F.regexp_extract(u, URL_HOST_PATTERN, 1))


def normalized_url(u: Column | str) -> Column:
    """One spelling for all addresses of a URL that differ only in ways that never matter.

    ASCII capitals of the scheme and host become small, a default or empty
    port and the fragment go, and an empty path becomes '/'.  User info, path and
    query stay, and so does an address without a scheme and '://'.
    """
    u = as_column(u)
    small = lambda c: F.translate(c, ascii_uppercase, ascii_lowercase)
    scheme, authority, rest = (F.regexp_extract(u, URL_PARTS_PATTERN, i) for i in (1, 2, 3))
    scheme = small(scheme)
    user, host = F.regexp_extract(authority, "^[^@]*@", 0), small(F.regexp_replace(authority, "^[^@]*@", ""))
    port = F.lit(None).cast("string")
    for name, default in DEFAULT_PORTS.items():
        port = F.when(scheme == name, F.regexp_replace(host, rf":({default})?\z", "")).otherwise(port)
    host = F.coalesce(port, F.regexp_replace(host, r":\z", ""))
    slash = F.when(F.startswith(rest, F.lit("/")), "").otherwise("/")
    return F.when(u.rlike(URL_PARTS_PATTERN), F.concat(scheme, F.lit("://"), user, host, slash, rest)).otherwise(u)


def host_has_suffix(u: Column | str, suffixes=GOVERNMENT_SUFFIXES) -> Column:
    """True where the URL host ends with one of ``suffixes`` (case-sensitive)."""
    host = url_host(u)
    cond = None
    for sfx in suffixes:
        c = F.endswith(host, F.lit(sfx))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def is_decimal_long(s: Column | str) -> Column:
    """True where ``s`` is an optional sign and ASCII digits within 64 bits."""
    s = as_column(s)
    return s.rlike(r"^[+-]?[0-9]+\z") & s.try_cast("bigint").isNotNull()


def tsv_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value`` with no quoting; fails for keys holding a tab, LF or CR,
    for values holding LF or CR, and for null keys or values, which would break the line format."""
    key = as_column(key)
    value = as_column(value)
    checked_key = (
        F.when(key.isNull(), F.raise_error(F.lit("null key in key<TAB>value output")))
        .when(key.rlike("[\t\n\r]"), F.raise_error(F.concat(F.lit("key holds a tab or line break: "), key)))
        .otherwise(key)
    )
    value = value.cast("string")
    checked_value = (
        F.when(value.isNull(), F.raise_error(F.lit("null value in key<TAB>value output")))
        .when(value.rlike("[\n\r]"), F.raise_error(F.concat(F.lit("value holds a line break, key "), key.cast("string"))))
        .otherwise(value)
    )
    return F.concat(checked_key, F.lit("\t"), checked_value)


def star_bar(n: Column | str, max_width: int = 80) -> Column:
    """``min(n, max_width)`` asterisks."""
    return F.repeat(F.lit("*"), F.least(as_column(n), F.lit(max_width)).cast("int"))
