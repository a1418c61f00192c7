"""Generate a small dataset with a high rate of edge cases and invalid values.

All values are synthetic, and the malformed ones are intentional. They are sampled from small
domains to produce duplicate keys, tied totals and orphaned rows. IDs span the bigint range.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from orderloom.model import INVOICES, LEDGER_TABLES, RAW_COLUMNS

VALID_AMOUNTS = [
    "1",
    "2,SO0",
    " l2.345 ",
    "-.5",
    "99,999,999.994",
    "1e3",
    "4,5",
    "0",
    "+7.",
]
INVALID_AMOUNTS = [
    "",
    " ",
    None,
    "n/a",
    "1 000",
    "99999999.995",
    "1e9",
    "5\n",
    "1_0",
    "NaN",
    "１",
    "1d",
]
VALID_DATES = [
    *(
        "03-JAN-2022",
        "31/08/2022",
        "1.1.2022",
        " 5 february 2022 ",
        "01sep2022",
        "29022020",
    ),
    *("1–3—2022", "01-01-0001", "10-10-1582", "31-12-9999", "7_7_2021"),
]
INVALID_DATES = [
    *("", "  ", None, "2022-01-03", "29-02-2022", "03-JAN-22", "1-1-0000"),
    *("1SEP2022", "1-SEPT-2022"),
    *(
        "01-012022",
        "1-1-2022\n",
        "1-1-2022.",
        "1" + " " * 24 + "1-2022",
        "1-ſep-2022",
        "0-1-2022",
    ),
]
PHONE_NUMBERS = [
    *(
        None,
        "",
        "4O6 1938",
        "406.1938,",
        ",4061938,,624O1938",
        " ,6240 1938",
        "1,2,3",
        ",,",
        ".",
    ),
    *("7" * 16, "é" * 26, "5550001", "5550002, 5550001", "5550003,5550002", "123456\n"),
]
EMAILS = [
    None,
    "",
    "a@x.example",
    "A@X.example",
    "a@x.example\n",
    "b@x",
    "é" * 51,
    "c..d@x..yz",
]
NAMES = [
    "d'ARVO-tek 3D",
    "ÉCOLE  du nord ",
    "Alpha",
    "alpha",
    "Alpha ",
    "倉庫 𝐀",
    " ",
    "a\\'$1\"b",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain ",
    "two\nlines",
    "2 x small bolts",
    "é" * 500,
    "é" * 501,
]
STATUSES = ["Open", "Closed", "Cancelled", "Received"]
REFERENCES = [
    None,
    "",
    "INV_A0001.1",
    "inv a0001-1",
    "INV_A0001.10",
    "--",
    "ÿ",
    "𝐀",
    "￮",
    "x|y",
]
AMOUNTS = "0 0.5 -0.5 800 800 9500 250000 -1234.5 99999999.99 1 2 3".split()
DRAFT_AMOUNTS = [
    "1.005",
    "-1.005",
    "99999999.995",
    "-99999999.9949",
    "12.34",
    "0.0001",
    "1e13",
]
DAYS = [
    *(
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2022, 2, 28),
        date(2022, 8, 31),
        date(2022, 9, 1),
    ),
    *(date(2022, 12, 30), date(2022, 12, 31), date(2023, 1, 30), date(2023, 3, 1)),
    *(date(2023, 4, 1), date(1969, 12, 31), date(1582, 10, 10)),
]


class _RandomDataGenerator(Random):
    def mostly(
        self, common_values: list, rare_values: list, common_probability: float = 0.85
    ):
        return self.choice(
            common_values if self.random() < common_probability else rare_values
        )

    def ids(self, count: int) -> list[int]:
        edge_case_ids = [-(2**63), -70_000, -1, 0, 2**31, 2**40 + 1, 2**62]
        ids = edge_case_ids + self.sample(range(1, 60_000), count - len(edge_case_ids))
        self.shuffle(ids)
        return ids

    def header(self) -> str:
        return self.mostly(
            [f"A{n:04}" for n in range(90)], ["ABCDE", "É𝐀001", "a0001", "     "]
        )

    def moment(self) -> datetime:
        offset_hours = self.choice([0, 0, 1, 23, 24, 167, 168, 169, 336, 2000])
        start = self.mostly([datetime(2023, 3, 26, 2, 30)], [datetime(1969, 12, 28)])
        return start + timedelta(
            hours=offset_hours, microseconds=self.choice([0, 0, 1])
        )

    def arrival(self, event_time: datetime) -> datetime:
        delay_hours = self.choice([-1, 0, 24, 9000])
        return event_time + timedelta(hours=delay_hours, microseconds=self.randrange(2))

    def typed_row(self) -> dict:
        supplier_index = self.randrange(12)
        order_ref = self.header() + self.choice(["", "-1", "-1", "-2"])
        return {
            "order_ref": self.mostly(
                [order_ref], [None, "", "É001", "A0001" + "é" * 23]
            ),
            "order_date": self.mostly(VALID_DATES, INVALID_DATES),
            "order_description": self.mostly(TEXTS[:-1], TEXTS),
            "order_status": self.mostly(STATUSES, [None, "", "open", "Open "]),
            "order_total_amount": self.mostly(VALID_AMOUNTS, INVALID_AMOUNTS),
            "order_line_amount": self.mostly(VALID_AMOUNTS, INVALID_AMOUNTS),
            "invoice_reference": self.mostly(REFERENCES, ["é" * 15, "é" * 16]),
            "invoice_date": self.mostly(VALID_DATES, INVALID_DATES),
            "invoice_status": self.choice(
                ["Paid", "Paid", "Pending", "paid", "", None]
            ),
            "invoice_hold_reason": self.mostly(TEXTS, ["x" * 2001], 0.97),
            "invoice_amount": self.mostly(VALID_AMOUNTS, INVALID_AMOUNTS),
            "invoice_description": self.mostly(TEXTS[:-1], TEXTS),
        } | self.mostly(
            [
                {
                    "supplier_name": f"Firm {supplier_index}",
                    "supp_email": f"firm{supplier_index}@x.example",
                }
            ],
            [
                {
                    "supplier_name": self.choice(
                        [*NAMES, None, "", "é" * 76, "Firm 0"]
                    ),
                    "supp_contact_name": self.mostly([None, ""], ["Ana", "é" * 26]),
                    "supp_address": self.mostly([None], ["1 Quay St", "é" * 101]),
                    "supp_contact_number": self.choice(PHONE_NUMBERS),
                    "supp_email": self.choice(EMAILS),
                }
            ],
            0.75,
        )

    def csv_line(self) -> str | None:
        valid_fields = [
            "",
            '""',
            "a",
            " a ",
            '"a,b"',
            '"a""b"',
            '""""',
            "\\",
            '"\\"',
            "é\x00",
            '"a\nb"',
        ]
        malformed_fields = ['a"b', '"a', '"a"b', ' "a"', "a,b", '"a" ', "a\r"]
        line = ",".join(
            self.mostly(valid_fields, malformed_fields, 0.97) for _ in RAW_COLUMNS
        )
        return self.mostly([line], [None, "", " ", "," * 16, "," * 15, line + "\n"])

    def invoice(self, invoice_id: int | None, line_ids: list) -> dict:
        values = (
            invoice_id,
            self.choice(REFERENCES),
            self.mostly(DAYS, [None]),
            self.mostly([1, 1, 1, 2], [None, 0, 3]),
            self.choice(
                [None, "", "  ", "On hold", " ON HOLD ", "on  hold", "Écart", "\thold"]
            ),
            self.mostly([Decimal(self.choice(AMOUNTS))], [None]),
            self.choice(TEXTS),
            self.mostly(line_ids + line_ids[:1] * (len(line_ids) // 2), [None, 77_777]),
        )
        return dict(zip(INVOICES.columns, values))

    def ledger(self) -> dict[str, list[dict]]:
        supplier_ids, order_ids, line_ids, invoice_ids = (
            self.ids(count) for count in (24, 90, 160, 260)
        )
        supplier_names = [f"Firm {n}" for n in (0, 1, 2, 3, 3, 4, 5, 6)] + NAMES * 2
        return {
            "suppliers": [
                {
                    "supplier_id": supplier_id,
                    "supplier_name": self.mostly([name], ["", f"Only {supplier_id}"]),
                    "supp_contact_name": self.mostly([None], ["", "Ana"]),
                    "supp_contact_1": self.mostly(
                        [None], ["", "4061938", "abcdé𝐀gh", "123"], 0.5
                    ),
                    "supp_contact_2": self.mostly(
                        [None], ["62401938", "       ", "9" * 16]
                    ),
                    "supp_email": self.mostly(
                        [f"firm{name[-1]}@x.example"], EMAILS, 0.7
                    ),
                }
                for supplier_id, name in zip(supplier_ids, supplier_names)
            ],
            "purchase_orders": [
                {
                    "order_id": order_id,
                    "order_ref": self.mostly([self.header()], ["", "9" * 20, "٣x07y8"]),
                    "order_description": self.choice(TEXTS),
                    "order_total_amount": Decimal(
                        self.mostly(AMOUNTS, [f"9999{order_id % 997}"])
                    ),
                    "supplier_id": self.mostly(
                        supplier_ids + supplier_ids[:1] * 12, [77_777]
                    ),
                    "order_date": self.choice(DAYS),
                    "status_id": self.mostly([1, 2, 3, 4], [0, 5]),
                }
                for order_id in order_ids
            ],
            "order_lines": [
                {
                    "order_line_id": line_id,
                    "order_id": self.mostly(order_ids + order_ids[:1] * 30, [77_777]),
                    "order_description": self.choice(TEXTS),
                    "order_line_amount": Decimal(self.choice(AMOUNTS)),
                    "status_id": self.mostly([1, 2, 3, 4], [9]),
                    "order_line_ref": self.mostly(
                        [self.header() + "-1"], ["", "A0001", "É001"]
                    ),
                }
                for line_id in line_ids
            ],
            "invoices": [
                self.invoice(invoice_id, line_ids) for invoice_id in invoice_ids
            ],
        }

    def drafts(self) -> dict[str, list[dict]]:
        ledger, drafts = self.ledger(), {}
        for table in LEDGER_TABLES:
            rows = ledger[table.name] + self.sample(ledger[table.name][1:], 3)
            if table.amount:
                rows = [
                    row | {table.amount: Decimal(self.choice(DRAFT_AMOUNTS))}
                    for row in rows
                ]
            drafts[table.draft_name] = [
                {
                    name: self.mostly([value], [None], 0.97)
                    for name, value in row.items()
                }
                | {"row_id": row_id}
                for row_id, row in zip(self.ids(len(rows)), rows)
            ]
        return drafts

    def resent(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    ledger = rng.ledger()
    line_ids = [line["order_line_id"] for line in ledger["order_lines"]]
    cdc_invoice_ids = [invoice["invoice_id"] for invoice in ledger["invoices"][:70]] + [
        88_888,
        99_999,
    ]
    entries = [(entry_id, rng.moment()) for entry_id in rng.ids(400)]
    changes = [(change_id, rng.moment()) for change_id in rng.ids(200)]
    return {
        **ledger,
        **rng.drafts(),
        "order_staging": [
            {
                "src_seq": src_seq,
                "extract_id": rng.randrange(-5, 300),
                **rng.typed_row(),
            }
            for src_seq in rng.ids(500)
        ],
        "staging_csv": [
            (row_id, rng.choice(["a.csv", ""]), rng.randrange(9), rng.csv_line())
            for row_id in rng.ids(150)
        ],
        "order_feed": rng.resent(
            [
                {
                    "entry_id": entry_id,
                    "entered_at": entered_at,
                    "received_at": rng.arrival(entered_at),
                }
                | rng.typed_row()
                for entry_id, entered_at in entries
            ]
        ),
        "invoice_changes": rng.resent(
            [
                {
                    "change_id": change_id,
                    "changed_at": changed_at,
                    "received_at": rng.arrival(changed_at),
                }
                | {"op": rng.mostly(["I", "U", "U", "D"], ["d", ""])}
                | rng.invoice(rng.choice(cdc_invoice_ids), line_ids)
                for change_id, changed_at in changes
            ]
        ),
    }
