"""Parse manually entered, day-first dates and format dates as reporting periods."""

from orderloom.functions.rule import rule
from orderloom.functions.text import is_filled

# Month names are always English, regardless of the cluster locale.
MONTH_NAMES = (
    "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER"
).split()
MAX_DATE_BYTES = 30

# These character classes are ASCII-only in Spark's regular expressions.
_SEPARATOR = r"\P{Alnum}"
_DAY = r"\d\d?"
_MONTH = r"\d\d?|\p{Alpha}+"
_YEAR = r"(?!0000)\d{4}"
_SEPARATED = f"{_DAY}{_SEPARATOR}+(?:{_MONTH}){_SEPARATOR}+{_YEAR}"
_COMPACT = r"\d\d(?:\d\d|\p{Alpha}{3})" + _YEAR
_MONTH_EXTRACT_PATTERN = (
    rf"^(?=(?:{_SEPARATED}|{_COMPACT})\z){_DAY}{_SEPARATOR}*({_MONTH})"
)

_MONTH_BY_SPELLING = ", ".join(
    f"'{spelling}', '{number}'"
    for number, name in enumerate(MONTH_NAMES, start=1)
    for spelling in dict.fromkeys([name[:3], f"{number:02}", str(number), name])
)


@rule(returns="date")
def clean_date(text: str) -> str:
    """Parse a day-first date such as `5/2/2022`, `05-feb-2022`, `5 February 2022` or `05022022`.

    Returns null for year-first dates, two-digit years, nonexistent dates and any other input. A
    single regex matches all supported formats, avoiding the cost of trying each in turn.
    """
    trimmed = f"trim({text})"
    month_token = f"upper(regexp_extract({trimmed}, r'{_MONTH_EXTRACT_PATTERN}', 1))"
    month = f"try_element_at(map({_MONTH_BY_SPELLING}), {month_token})"
    day = f"regexp_extract({trimmed}, r'^{_DAY}', 0)"
    return f"""CASE WHEN octet_length({trimmed}) <= {MAX_DATE_BYTES}
        THEN try_cast(concat(substr({trimmed}, -4), '-', {month}, '-', {day}) AS date)
    END"""


def invalid_date(text: str, day: str) -> str:
    """Build a SQL predicate for non-blank `text` whose cleansed value, `day`, is null."""
    return f"({day} IS NULL AND {is_filled.sql(text)})"


@rule(takes="date")
def period_text(day: str) -> str:
    """Format a date as a reporting period, e.g. `JAN-2022`."""
    months = ", ".join(f"'{name[:3]}-'" for name in MONTH_NAMES)
    return f"concat(elt(month({day}), {months}), lpad(CAST(year({day}) AS string), 4, '0'))"
