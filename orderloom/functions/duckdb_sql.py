"""DuckDB implementations of the row-level rules, used to build the cross-check queries.

They intentionally share no code with the Spark rules.
"""

RAW_COLUMNS = """order_ref order_date order_description order_status order_total_amount
    order_line_amount supplier_name supp_contact_name supp_address supp_contact_number supp_email
    invoice_reference invoice_date invoice_status invoice_hold_reason invoice_amount
    invoice_description""".split()
_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in RAW_COLUMNS)
_MONTHS = (
    "january february march april may june july august september october november december"
).split()

STAGING = f"(SELECT src_seq, extract_id, {_EMPTY_AS_NULL} FROM order_staging)"
FEED = f"(SELECT DISTINCT entry_id, entered_at, received_at, {_EMPTY_AS_NULL} FROM order_feed)"
ROW_KIND = """CASE WHEN length(order_ref) = 5 THEN 'header'
    WHEN length(order_ref) > 5 THEN 'line' ELSE 'unrouted' END"""
ORDER_STATUS_ID = (
    "list_position(['Open', 'Closed', 'Cancelled', 'Received'], order_status)::BIGINT"
)
INVOICE_STATUS_ID = "list_position(['Paid', 'Pending'], invoice_status)::BIGINT"


def is_filled(text: str) -> str:
    return f"coalesce(trim({text}, ' ') <> '', false)"


def _normalize_amount_text(text: str) -> str:
    return f"trim(replace(translate({text}, 'sSlIoO', '551100'), ',', ''), ' ')"


def is_number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"coalesce(regexp_full_match({_normalize_amount_text(text)}, '{pattern}'), false)"


def amount(text: str) -> str:
    unrounded = f"TRY_CAST({_normalize_amount_text(text)} AS DECIMAL(38,20))"
    return f"""CASE WHEN {is_number(text)} AND abs({unrounded}) < 99999999.995
        THEN round({unrounded}, 2)::DECIMAL(10,2) END"""


def is_overflow(text: str) -> str:
    return f"({is_number(text)} AND {amount(text)} IS NULL)"


def day(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    separated_pattern = r"^(\d\d?)[^A-Za-z0-9]+(\d\d?|[A-Za-z]+)[^A-Za-z0-9]+(\d{4})$"
    compact_pattern = r"^(\d\d)(\d\d|[A-Za-z]{3})(\d{4})$"
    d, m, y = (
        f"(regexp_extract({trimmed}, '{separated_pattern}', {group})"
        f" || regexp_extract({trimmed}, '{compact_pattern}', {group}))"
        for group in (1, 2, 3)
    )
    month = f"""coalesce(list_position({_MONTHS}, lower({m})),
        list_position({[name[:3] for name in _MONTHS]}, lower({m})), TRY_CAST({m} AS INTEGER))"""
    return f"""CASE WHEN strlen({trimmed}) <= 30 AND {y} NOT IN ('', '0000')
        THEN TRY_CAST({y} || '-' || {month} || '-' || {d} AS DATE) END"""


def is_invalid_date(text: str) -> str:
    return f"({is_filled(text)} AND {day(text)} IS NULL)"


def repaired_contact(text: str) -> str:
    return f"""CASE WHEN strlen({text}) > 50 THEN 'INVALID CONTACT'
        ELSE translate({text}, 'sSlIoO', '551100') END"""


def phone(position: int) -> str:
    phones = f"regexp_extract_all({repaired_contact('supp_contact_number')}, '[^,]+')"
    return f"nullif(regexp_replace({phones}[{position}], '[ .]', '', 'g'), '')"


SUPPLIER_COLUMNS = "supplier_name, supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email"
CLEANSED_SUPPLIER_COLUMNS = f"""supplier_name, supp_contact_name, supp_address,
    {phone(1)} AS supp_contact_1, {phone(2)} AS supp_contact_2, supp_email"""


def display_phone(text: str) -> str:
    return f"""CASE length({text}) WHEN 7 THEN left({text}, 3) || '-' || right({text}, 4)
        WHEN 8 THEN left({text}, 4) || '-' || right({text}, 4) END"""


def is_email(text: str) -> str:
    return rf"regexp_full_match({text}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z][A-Za-z]+')"


def money_text(value: str) -> str:
    int_part = f"CASE WHEN abs({value}) >= 1 THEN format('{{:,}}', trunc(abs({value}))::BIGINT) END"
    return f"""CASE WHEN abs({value}) >= 1000000000 THEN repeat('#', 15)
        ELSE concat(CASE WHEN {value} < 0 THEN '-' END, {int_part}) || right({value}::VARCHAR, 3)
    END"""


def period_text(value: str) -> str:
    return f"upper(strftime({value}, '%b-%Y'))"


def title_case(text: str) -> str:
    tokens = rf"regexp_extract_all(lower({text}), '[\pL\pN]+|[^\pL\pN]+')"
    return (
        f"array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || w[2:]), '')"
    )


def order_number(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '\d+') AS BIGINT)"


def order_status(code: str) -> str:
    return f"""CASE {code} WHEN 1 THEN 'Open' WHEN 2 THEN 'Closed' WHEN 3 THEN 'Cancelled'
        WHEN 4 THEN 'Received' END"""


def total(value: str, where: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER (WHERE {where}), 0)::DECIMAL(20,2)"
