"""Likely corrections for the dates, amounts, statuses and references that do not load.

A suggestion comes from one or both of two sources.

* A *reading* interprets the typed text more generously than the migration does, as when
  `2022-06-14` is read year first. It counts only if it is plausible beside the values that load.
* An *inference* takes the value from elsewhere, as when a line's amount is taken from its
  invoice. Every inference is tried on the rows that load, and how often it is right there is
  its confidence.

What was typed comes first: an inference never overrides a reading, replaces a status that was
filled in, or moves a row whose reference is well formed. Suggestions are for a person to approve,
and `apply_repairs` then writes them into the rows. One that rests only on a guessed status or line
number `needs_review`, however confident it is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.functions.amounts import (
    LOOK_ALIKE_DIGITS,
    LOOK_ALIKE_LETTERS,
    clean_amount,
)
from orderloom.functions.dates import clean_date
from orderloom.functions.references import header_ref, is_header, is_line
from orderloom.functions.text import ascii_upper, is_filled
from orderloom.model import (
    HEADER_REF_LENGTH,
    INVOICE_STATUSES,
    MONEY,
    ORDER_STATUSES,
    RAW_AMOUNT_COLUMNS,
    RAW_DATE_COLUMNS,
)
from orderloom.operators.joins import get_latest_per_key, lookup, union_all
from orderloom.operators.numbering import get_max_abs, with_previous
from orderloom.sources.scratch import materialize

# A value that is right up to case and outer spaces is certain. Other readings are trusted less.
PARSE_CONFIDENCE = 0.9
SPELLING_CONFIDENCE = 0.97
# An inference that is right less often than this on the rows that load is not used.
MIN_CONFIDENCE = 0.5
# A misspelt status may differ in one of this many letters, so `Unpaid` is no slip for `Paid`.
LETTERS_PER_EDIT = 4


@dataclass(frozen=True)
class RepairMethod:
    """A way to arrive at `value` where `applies` holds. Without a confidence it is an inference."""

    name: str
    value: str
    confidence: float | None = None
    applies: str = "true"
    is_guess: bool = False


@dataclass(frozen=True)
class RepairSpec:
    """How to repair one staging column. All strings are SQL over a row of `_in_context`.

    `needed` says in which rows the migration uses the column, and `value` is what it loads as.
    """

    column: str
    needed: str
    methods: Sequence[RepairMethod]
    as_text: str = "CAST({} AS string)"
    is_ranged: bool = False

    @property
    def value(self) -> str:
        return f"{self.column}_value"

    @property
    def inferences(self) -> list[RepairMethod]:
        return [method for method in self.methods if method.confidence is None]


def _build_methods(
    readings: Mapping[str, str], inferences: Mapping[str, str]
) -> list[RepairMethod]:
    read = [
        RepairMethod(name, value, PARSE_CONFIDENCE) for name, value in readings.items()
    ]
    return read + [RepairMethod(name, value) for name, value in inferences.items()]


def _date_spec(column: str, needed: str, **inferences: str) -> RepairSpec:
    untimed = rf"regexp_replace({column}, r'([ T]+\d\d?(:\d\d)+)?\W*$', '')"
    tidied = rf"regexp_replace({untimed}, r'\W+', '-')"

    def rearranged(layout: str, day_first: str) -> str:
        return clean_date.sql(
            f"regexp_replace({tidied}, r'^(?:{layout}|.+)$', '{day_first}')"
        )

    digits = f"translate({column}, '{LOOK_ALIKE_LETTERS}', '{LOOK_ALIKE_DIGITS}')"
    serial = rf"try_cast(regexp_substr({column}, r'^ *\d{{5}} *$') AS int)"
    readings = {
        "look_alike_letters": clean_date.sql(digits),
        "surplus_text": rearranged(
            r"(\d+)-(\d+|[A-Za-z]{3})[A-Za-z]*-(\d{4})", "$1-$2-$3"
        ),
        "year_first": rearranged(r"(\d{4})-(\w+)-(\d+)", "$3-$2-$1"),
        "month_first": rearranged(r"(\w+)-(1[3-9]|[23]\d)-(\d{4})", "$2-$1-$3"),
        "two_digit_year": rearranged(r"(\d\d?)-(\w+)-(\d\d)", "$1-$2-20$3"),
        "spreadsheet_day": f"date_add(DATE '1899-12-30', {serial})",
    }
    as_text = "date_format({}, 'dd-MM-yyyy')"
    return RepairSpec(
        column, needed, _build_methods(readings, inferences), as_text, is_ranged=True
    )


def _amount_spec(column: str, needed: str, **inferences: str) -> RepairSpec:
    narrow = f"translate({column}, '０１２３４５６７８９', '0123456789')"
    # A leading currency, spaces and underscores, and every point but the last.
    bare = rf"regexp_replace({narrow}, r'^(\p{{L}}{{2,3}}\.? |\p{{Sc}})|[ _]|\.(?=[^.]*\.)', '')"
    signed = rf"regexp_replace({bare}, r'^\((.+)\)$|^(.+)-$', '-$1$2')"
    readings = {"number_layout": clean_amount.sql(f"translate({signed}, 'iL', '11')")}
    as_money = {
        method: f"try_cast({value} AS {MONEY})" for method, value in inferences.items()
    }
    return RepairSpec(
        column, needed, _build_methods(readings, as_money), is_ranged=True
    )


def _status_spec(column: str, statuses: Mapping[int, str], needed: str) -> RepairSpec:
    typed = ascii_upper.sql(f"trim({column})")
    same = " ".join(
        f"WHEN '{name.upper()}' THEN '{name}'" for name in statuses.values()
    )
    near = " ".join(
        f"WHEN levenshtein({typed}, '{name.upper()}', {len(name) // LETTERS_PER_EDIT}) > 0 "
        f"THEN '{name}'"
        for name in statuses.values()
    )
    is_blank = f"({is_filled.sql(column)}) IS NOT TRUE"
    methods = [
        RepairMethod("case_and_spaces", f"CASE {typed} {same} END", 1.0),
        RepairMethod("spelling", f"CASE {near} END", SPELLING_CONFIDENCE),
        RepairMethod("usual", f"usual_{column}", applies=is_blank, is_guess=True),
    ]
    return RepairSpec(column, needed, methods)


def _reference_spec() -> RepairSpec:
    """A broken reference takes its header from its invoice or from the row above.

    It keeps its own line number if that has survived. Otherwise the number is a guess too.
    """
    tidied = ascii_upper.sql("trim(order_ref)")
    is_broken = f"({tidied} RLIKE {_VALID_REF_PATTERN}) IS NOT TRUE"
    own_number = f"IF(order_line_amount IS NULL, NULL, {_LINE_NUMBER})"
    header_above = "IF(above.supplier_name = supplier_name, above.header, NULL)"
    sources = {
        "invoice_reference": ("billed_header", "billed_number"),
        "row_above": (header_above, "coalesce(above.line_number, 0) + 1"),
    }
    methods = [RepairMethod("case_and_spaces", tidied, 1.0)]
    for name, (header, number) in sources.items():
        is_unnumbered = (
            f"{is_broken} AND order_line_amount IS NOT NULL AND {own_number} IS NULL"
        )
        guessed = (
            f"IF(order_line_amount IS NULL, NULL, concat({header}, '-', {number}))"
        )
        methods += [
            RepairMethod(
                name, f"concat({header}, '-', {own_number})", applies=is_broken
            ),
            RepairMethod(
                f"{name}_and_number", guessed, applies=is_unnumbered, is_guess=True
            ),
        ]
    return RepairSpec("order_ref", "true", methods)


_VALID_REF_PATTERN = rf"r'^[A-Z0-9]{{{HEADER_REF_LENGTH}}}(-\d+)?\z'"
_LINE_NUMBER = r"try_cast(regexp_extract(order_ref, r'\W(\d{1,9}) *$') AS bigint)"
_HEADER = is_header.sql("order_ref")
_LINE = is_line.sql("order_ref")
_OTHER_LINES_TOTAL = "lines_total - coalesce(order_line_amount_value, 0)"
_OTHER_LINES_VALID = "unread_lines = IF(order_line_amount_value IS NULL, 1, 0)"

REPAIR_SPECS = (
    _date_spec("order_date", _HEADER, first_invoice="first_invoiced"),
    _date_spec(
        "invoice_date",
        is_filled.sql("invoice_date"),
        other_invoice="above.invoice_date",
    ),
    _amount_spec(
        "order_total_amount",
        _HEADER,
        sum_of_lines="IF(unread_lines = 0, lines_total, NULL)",
    ),
    _amount_spec(
        "order_line_amount",
        _LINE,
        own_invoice="invoice_amount_value",
        rest_of_total=f"IF({_OTHER_LINES_VALID}, header_total - coalesce({_OTHER_LINES_TOTAL}, 0), NULL)",
    ),
    _amount_spec(
        "invoice_amount",
        is_filled.sql("invoice_amount"),
        own_line="order_line_amount_value",
    ),
    _status_spec("order_status", ORDER_STATUSES, f"{_HEADER} OR {_LINE}"),
    _status_spec("invoice_status", INVOICE_STATUSES, "invoice_status IS NOT NULL"),
    _reference_spec(),
)
REPAIRED_COLUMNS = [cell.column for cell in REPAIR_SPECS]


def suggest_repairs(staging: DataFrame) -> DataFrame:
    """One row per value that the migration needs and cannot use, with the best suggestion.

    `suggested_value` is text that would load, or null if nothing could be suggested. `methods`
    lists what led to it. Inferences tend to fail together, so only the best one counts towards
    `confidence`; if a reading agrees with it, that is the chance that not both are wrong.
    """
    rows, orders = _build_repair_context(staging)
    lessons = _compute_calibration_stats(rows)
    faulty = " OR ".join(
        f"({cell.needed}) AND {cell.value} IS NULL" for cell in REPAIR_SPECS
    )
    broken = materialize(rows.filter(faulty), "broken-rows")
    proposals = union_all(
        _propose_repairs(broken, cell, lessons, orders) for cell in REPAIR_SPECS
    )

    key = ["src_seq", "column_name"]
    read, inferred = (
        F.expr(f"max(confidence) FILTER (WHERE is_reading = {kind})")
        for kind in (True, False)
    )
    suggestions = proposals.groupBy(*key, "typed_value", "suggested_value").agg(
        F.expr("listagg(method, '+') WITHIN GROUP (ORDER BY method) AS methods"),
        F.round(F.coalesce(1 - (1 - read) * (1 - inferred), read, inferred), 4).alias(
            "confidence"
        ),
        F.expr("bool_and(is_guess) AS needs_review"),
        F.expr("bool_or(is_reading) AS is_read"),
    )
    best = get_latest_per_key(
        suggestions, key, ["is_read", "confidence", "suggested_value"]
    )
    return best.drop("is_read")


def apply_repairs(staging: DataFrame, approved: DataFrame) -> DataFrame:
    """`staging` with the `approved` rows of `suggest_repairs` in place of the typed values."""
    fixes = approved.groupBy("src_seq").agg(
        *(
            F.expr(
                f"max(suggested_value) FILTER (WHERE column_name = '{name}') AS fixed_{name}"
            )
            for name in REPAIRED_COLUMNS
        )
    )
    # Once their size is known, a few fixes are joined without shuffling the staging table.
    return (
        staging.join(materialize(fixes, "fixes"), "src_seq", "left")
        .withColumns(
            {name: F.coalesce(f"fixed_{name}", name) for name in REPAIRED_COLUMNS}
        )
        .select(staging.columns)
    )


def _build_repair_context(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row with what its values load as and with its surroundings, and the facts per order."""
    statuses = {"order_status": ORDER_STATUSES, "invoice_status": INVOICE_STATUSES}
    billed = (
        f"regexp_extract(invoice_reference, '_([A-Za-z0-9]{{{HEADER_REF_LENGTH}}})[.]')"
    )
    parsed = staging.select(
        "src_seq",
        "supplier_name",
        *REPAIRED_COLUMNS,
        *(clean_amount(name).alias(f"{name}_value") for name in RAW_AMOUNT_COLUMNS),
        *(clean_date(name).alias(f"{name}_value") for name in RAW_DATE_COLUMNS),
        *(
            F.when(F.col(name).isin(*known.values()), F.col(name)).alias(
                f"{name}_value"
            )
            for name, known in statuses.items()
        ),
        header_ref("order_ref").alias("header"),
        F.expr(f"nullif({billed}, '') AS billed_header"),
        F.expr(
            "nullif(regexp_extract(invoice_reference, '[.]([0-9]+)$'), '') AS billed_number"
        ),
        F.expr(
            f"concat_ws(' ', {_HEADER}, invoice_reference IS NULL, invoice_hold_reason IS NULL)"
        ).alias("situation"),
    )
    above = f"""struct(
        header, {_LINE_NUMBER} AS line_number, supplier_name, invoice_date_value AS invoice_date)"""
    in_sequence = with_previous(
        parsed, "src_seq", above, "above", get_max_abs(staging, "src_seq")
    )
    parsed = materialize(in_sequence, "parsed-staging")

    orders = parsed.groupBy("header").agg(
        F.expr(f"bool_or({_HEADER}) AS has_header"),
        F.expr(f"bool_or({_LINE}) AS has_lines"),
        F.expr(
            f"min(order_total_amount_value) FILTER (WHERE {_HEADER}) AS header_total"
        ),
        F.expr(f"sum(order_line_amount_value) FILTER (WHERE {_LINE}) AS lines_total"),
        F.expr(
            f"count_if({_LINE} AND order_line_amount_value IS NULL) AS unread_lines"
        ),
        F.expr("min(invoice_date_value) AS first_invoiced"),
    )
    # There are at most twelve situations.
    habits = parsed.groupBy("situation").agg(
        *(
            F.mode(f"{name}_value", deterministic=True).alias(f"usual_{name}")
            for name in statuses
        )
    )
    rows = lookup(parsed, orders, ["header"]).join(F.broadcast(habits), "situation")
    # A well-formed line whose header is absent is not mistyped; an odd header without lines may be.
    sound = f"IF(order_ref RLIKE {_VALID_REF_PATTERN} OR has_header AND has_lines, order_ref, NULL)"
    return rows.withColumn("order_ref_value", F.expr(sound)), orders


def _compute_calibration_stats(rows: DataFrame) -> Row:
    """From the values that load: the hit rate of every inference, and each column's usual range."""
    measures = []
    for cell in REPAIR_SPECS:
        for method in cell.inferences:
            hit = f"IF({cell.needed}, {method.value} = {cell.value}, NULL)"
            rate = f"(count_if({hit}) + 1) / (count({hit}) + 2)"
            measures.append(f"{rate} AS {cell.column}_{method.name}")
        if cell.is_ranged:
            measures.append(
                f"CAST(percentile_approx({cell.value}, array(0.001, 0.999)) AS array<string>) "
                f"AS {cell.column}_range"
            )
    return rows.selectExpr(*measures).first()


def _propose_repairs(
    broken: DataFrame, cell: RepairSpec, lessons: Row, orders: DataFrame
) -> DataFrame:
    """A row per unusable value of a column and method; without a suggestion, the rest is null."""
    offers = ", ".join(
        f"'{method.name}', IF({method.applies}, {method.value}, NULL), "
        f"{method.confidence or lessons[f'{cell.column}_{method.name}']}D, "
        f"{method.confidence is not None}, {method.is_guess}"
        for method in cell.methods
    )
    fields = "method, candidate, confidence, is_reading, is_guess"
    proposals = broken.filter(f"({cell.needed}) AND {cell.value} IS NULL").selectExpr(
        "src_seq",
        f"{cell.column} AS typed_value",
        f"stack({len(cell.methods)}, {offers}) AS ({fields})",
    )
    holds = f"candidate IS NOT NULL AND confidence >= {MIN_CONFIDENCE}"
    if cell.is_ranged and (usual := lessons[f"{cell.column}_range"]):
        holds += (
            f" AND (NOT is_reading OR candidate BETWEEN '{usual[0]}' AND '{usual[1]}')"
        )
    if cell.column == "order_ref":
        # A line needs a header that exists, and a header needs lines that are missing theirs.
        proposals = proposals.withColumn("header", header_ref("candidate"))
        proposals = lookup(proposals, orders, ["header"])
        holds += f" AND has_header = {is_line.sql('candidate')}"
    return proposals.selectExpr(
        "src_seq",
        f"'{cell.column}' AS column_name",
        "typed_value",
        f"IF({holds}, {cell.as_text.format('candidate')}, NULL) AS suggested_value",
        *(
            f"IF({holds}, {name}, NULL) AS {name}"
            for name in ("method", "confidence", "is_reading", "is_guess")
        ),
    )
