"""Column expressions for the scalar listing rules.

Every function here takes and returns Columns, so the rules stay inside
whole-stage code generation.  Regular expressions run on the JVM with
``(?U)`` so that ``\\s`` and ``\\d`` follow Unicode, as the scraped Thai and
Latin text needs.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Textual spellings of a missing value, as pandas' CSV reader treats them.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null"]

# Unicode white space plus the four information separators U+001C..U+001F,
# which Python's str.strip and \s also treat as white space.
WS = "[\\s\\x{1c}-\\x{1f}]"
WS_RUN = f"(?U){WS}+"
TRIM_WS = f"(?U)^{WS}+|{WS}+$"

PRICE_NOT_LISTED = "Price Not Listed"
UNKNOWN_LOCATION = "Unknown"

# Characters deleted from price text before the first digit run is read.
PRICE_STRIP = f"(?U)[฿,THB]|{WS}"


def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value."""
    native, ascii_ = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            native.append(ch)
            ascii_.append(str(unicodedata.decimal(ch)))
    return "".join(native), "".join(ascii_)


# Digits of other scripts (Thai among them) and the ASCII digits they stand for.
NATIVE_DIGITS, ASCII_DIGITS = _decimal_digits()

# Phone model rules, applied to the lower-cased clean title.
IPHONE_PATTERN = "(?U)iphone\\s*(\\d+\\s*(?:pro\\s*max|pro|plus)?)"
SAMSUNG_PATTERN = "(?U)(?:galaxy\\s*)?([sa]\\d+)"

# Price bands: upper bounds (exclusive) and labels; the last band is open.
PRICE_BANDS = [(5000, "Budget (<5K)"), (15000, "Mid-Range (5K-15K)"),
               (30000, "Premium (15K-30K)")]
TOP_BAND = "Luxury (>30K)"
UNKNOWN_BAND = "Unknown"

# The two scrape time layouts.
ISO_MICROS = "^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{6}$"
PLAIN_SECONDS = "^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$"

CASED = "\\p{Lu}\\p{Ll}\\p{Lt}"


def col_of(c: Column | str) -> Column:
    """A Column for a column name or Column."""
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: list[str] | None = None) -> Column:
    """NULL when the whole value is one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~c.isin(tokens if tokens is not None else MISSING_TOKENS), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), TRIM_WS, "")


def normalize_title(c: Column | str) -> Column:
    """Trimmed title with each white-space run collapsed to one space."""
    return F.regexp_replace(strip_ws(c), WS_RUN, " ")


@cache
def title_letters() -> dict[str, str]:
    """Letters whose title case is not their upper case, such as digraphs and ligatures."""
    letters = map(chr, range(0x10000))
    return {a: a.title() for a in letters if a.title() != a.upper()}


def title_letter(letter: Column) -> Column:
    """One letter in title case."""
    special = title_letters()
    table = F.map_from_arrays(F.lit(list(special)), F.lit(list(special.values())))
    return F.when(letter.isin(list(special)), F.element_at(table, letter)).otherwise(F.upper(letter))


def title_case(c: Column | str) -> Column:
    """Python-style title case: a cased letter after an uncased one starts a word."""
    pieces = F.split(col_of(c), f"(?<![{CASED}])(?=[{CASED}])", -1)
    cased = F.transform(pieces, capitalized)
    return F.array_join(cased, "")


def capitalized(c: Column | str) -> Column:
    """The text with its first character in title case and all others in lower case."""
    c = col_of(c)
    return F.concat(title_letter(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def titlecase_location(c: Column | str) -> Column:
    """Trimmed, title-cased location text."""
    return title_case(strip_ws(c))


def parse_price(c: Column | str) -> Column:
    """Whole baht from free price text; NULL without digits.

    Currency marks, commas and white space are deleted, then the first run of
    decimal digits (any script) is read as a whole number, so decimals are cut
    and adjacent prices fuse.
    """
    c = col_of(c)
    stripped = F.regexp_replace(c, PRICE_STRIP, "")
    digits = F.regexp_extract(stripped, "(?U)(\\d+)", 1)
    ascii_digits = F.translate(digits, NATIVE_DIGITS, ASCII_DIGITS)
    value = F.when(ascii_digits != "", ascii_digits).try_cast("double")
    return F.when(c.isNotNull() & (c != PRICE_NOT_LISTED), value)


def phone_model_parts(title_lower: Column | str) -> dict[str, Column]:
    """The two pattern captures the phone model rules look at."""
    t = col_of(title_lower)
    return {"_iphone": F.regexp_extract(t, IPHONE_PATTERN, 1),
            "_samsung": F.regexp_extract(t, SAMSUNG_PATTERN, 1)}


def phone_model_from_parts(title_lower: Column | str, iphone: Column | str,
                           samsung: Column | str) -> Column:
    """``iPhone <n>``, ``Samsung <S|A n>`` or ``Other`` from a title and its captures."""
    t, ip, ss = col_of(title_lower), col_of(iphone), col_of(samsung)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t.contains("iphone") & (ip != ""), F.concat(F.lit("iPhone "), strip_ws(ip)))
            .when((t.contains("samsung") | t.contains("galaxy")) & (ss != ""),
                  F.concat(F.lit("Samsung "), F.upper(ss)))
            .otherwise(F.lit("Other")))


def phone_model(title_lower: Column | str) -> Column:
    """Phone model label of a lower-cased title, as one expression."""
    parts = phone_model_parts(title_lower)
    return phone_model_from_parts(title_lower, parts["_iphone"], parts["_samsung"])


def with_phone_model(df, title_lower: Column | str, name: str = "phone_model"):
    """Add the phone model column, evaluating each pattern once per row.

    The captures are projected first; an expensive expression used twice is
    not inlined again by the optimizer, so each regular expression runs once.
    """
    parts = phone_model_parts(title_lower)
    staged = df.withColumns({"_title_lower": col_of(title_lower), **parts})
    return staged.withColumn(name, phone_model_from_parts("_title_lower", "_iphone", "_samsung")).drop(
        "_title_lower", "_iphone", "_samsung")


def price_category(price_numeric: Column | str) -> Column:
    """Price band of a parsed price; a missing price is 'Unknown'."""
    p = col_of(price_numeric)
    expr = F.when(p.isNull(), F.lit(UNKNOWN_BAND))
    for bound, label in PRICE_BANDS:
        expr = expr.when(p < bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def coerce_timestamp(c: Column | str) -> Column:
    """Naive timestamp from either scrape layout; anything else is NULL."""
    c = col_of(c)
    parts = [F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2),
             F.substring(c, 12, 2), F.substring(c, 15, 2)]
    nums = [p.try_cast("int") for p in parts]
    seconds = F.when(c.rlike(ISO_MICROS), F.substring(c, 18, 9)).otherwise(F.substring(c, 18, 2))
    ts = F.try_make_timestamp_ntz(*nums, seconds.try_cast("decimal(16,6)"))
    shaped = c.rlike(ISO_MICROS) | c.rlike(PLAIN_SECONDS)
    return F.when(shaped & (F.substring(c, 18, 2) < "60"), ts)


def days_since(ts: Column | str, as_of: dt.datetime | Column) -> Column:
    """Whole days from ``ts`` to ``as_of``, floored (negative in the future).

    Computed on the naive clock, independent of the session time zone: the
    calendar-day difference, less one when ``ts`` is later in its day than
    ``as_of`` is in its own.
    """
    t = col_of(ts)
    now = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    days = F.datediff(now.cast("date"), t.cast("date"))
    later_in_day = naive_format(t, "HH:mm:ss.SSSSSS") > naive_format(now, "HH:mm:ss.SSSSSS")
    return (days - F.when(later_in_day, 1).otherwise(0)).cast("int")


def timestamp_literal(value: dt.datetime) -> Column:
    """A naive timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def run_time(run_id: Column | str) -> Column:
    """A run stamp ``yyyyMMdd_HHmmss`` as a naive timestamp; NULL if it is not one."""
    r = col_of(run_id)
    parts = [F.substring(r, 1, 4), F.substring(r, 5, 2), F.substring(r, 7, 2),
             F.substring(r, 10, 2), F.substring(r, 12, 2), F.substring(r, 14, 2)]
    ts = F.try_make_timestamp_ntz(*[p.try_cast("int") for p in parts])
    return F.when(r.rlike("^[0-9]{8}_[0-9]{6}$") & (F.substring(r, 14, 2) < "60"), ts)


def keyword_slug(c: Column | str) -> Column:
    """Keyword as a folder name: every space becomes an underscore."""
    return F.replace(col_of(c), F.lit(" "), F.lit("_"))


_LAYOUT_TOKENS = ["SSSSSS", "yyyy", "MM", "dd", "HH", "mm", "ss"]


def naive_format(ts: Column | str, layout: str) -> Column:
    """Format a naive timestamp from its fields, whatever the session time zone.

    ``date_format`` reads a naive value through the session zone, which moves
    times that fall into a daylight-saving gap; field extraction does not.
    ``layout`` uses ``yyyy MM dd HH mm ss SSSSSS``; other characters are kept.
    """
    t = col_of(ts)

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")
    text = t.cast("string")
    fields = {
        "yyyy": F.lpad(F.year(t).cast("string"), 4, "0"), "MM": two(F.month(t)), "dd": two(F.dayofmonth(t)),
        "HH": two(F.hour(t)), "mm": two(F.minute(t)), "ss": two(F.second(t)),
        "SSSSSS": F.when(text.contains("."), F.rpad(F.substring_index(text, ".", -1), 6, "0"))
                   .otherwise(F.lit("000000")),
    }
    pieces, i = [], 0
    while i < len(layout):
        token = next((k for k in _LAYOUT_TOKENS if layout.startswith(k, i)), None)
        if token:
            pieces.append(fields[token])
            i += len(token)
        else:
            pieces.append(F.lit(layout[i]))
            i += 1
    return F.when(t.isNotNull(), F.concat(*pieces))


def run_key(ts: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` run stamp of a naive timestamp."""
    return naive_format(ts, "yyyyMMdd_HHmmss")


def hour_key(ts: Column | str) -> Column:
    """``yyyyMMdd_HH`` key of a naive timestamp."""
    return naive_format(ts, "yyyyMMdd_HH")


def day_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` key of a naive timestamp."""
    return naive_format(ts, "yyyyMMdd")


def day_of_run(run_id: Column | str) -> Column:
    """``yyyyMMdd`` part of a run stamp ``yyyyMMdd_HHmmss``."""
    return F.substring(col_of(run_id), 1, 8)


def hour_of_run(run_id: Column | str) -> Column:
    """``yyyyMMdd_HH`` part of a run stamp."""
    return F.substring(col_of(run_id), 1, 11)


def canonical_url(href: Column | str, origin: str = "https://www.market.example") -> Column:
    """Cut the query string; relative links get the site origin."""
    cut = F.substring_index(col_of(href), "?", 1)
    return F.when(cut.startswith("/"), F.concat(F.lit(origin), cut)).otherwise(cut)


def snapshot_file_date(key: Column | str, marker: str = "marketplace_raw_") -> Column:
    """Date in a raw snapshot name ``.../marketplace_raw_yyyyMMdd_HHmmss.csv``."""
    name = F.substring_index(col_of(key), "/", -1)
    bare = F.replace(F.replace(name, F.lit(marker), F.lit("")), F.lit(".csv"), F.lit(""))
    head = F.substring(bare, 1, 8)
    return F.when(name.contains(marker) & head.rlike("^[0-9]{8}$"),
                  F.try_to_date(head, "yyyyMMdd"))


def shift_day(day: Column | str, days: int) -> Column:
    """A ``yyyyMMdd`` key moved by ``days`` calendar days."""
    d = F.try_to_date(col_of(day), "yyyyMMdd")
    return F.date_format(F.date_add(d, days), "yyyyMMdd")


def shift_hour(hour: Column | str, hours: int) -> Column:
    """A ``yyyyMMdd_HH`` key moved by ``hours`` hours, on the naive clock."""
    h = col_of(hour)
    start = F.try_make_timestamp_ntz(
        F.substring(h, 1, 4).try_cast("int"), F.substring(h, 5, 2).try_cast("int"),
        F.substring(h, 7, 2).try_cast("int"), F.substring(h, 10, 2).try_cast("int"),
        F.lit(0), F.lit(0))
    return hour_key(F.timestamp_add("HOUR", F.lit(hours), start))
