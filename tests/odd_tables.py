"""Input tables with low-cardinality keys and many unusual values, covering every rule's edge cases.

All data, including the malformed text, is synthetic.
"""

import random
from datetime import timedelta

from tests.builders import DELIVERED_AT, EXPORTED_AT, alias, invoice

MISSING_VALUES = [None, "", "nan", "NaN"]
SITES = [
    *(
        f"{key}{suffix}"
        for key in ("ABC1", "DEF2", "GHI3")
        for suffix in ("", "X1", "X2")
    ),
    *(f"S{number:03}" for number in range(12)),
    *(
        "AB",
        "abc1",
        "ABC1 ",
        "\u00c9T\u00c91",
        "\uff21BC1",
        "\U0001f3edBC1",
        "A - B",
        "A",
    ),
]
PO_NUMBERS = [
    *(f"PO{number}" for number in range(9)),
    "po1",
    "PO1.5",
    "B - PO1",
    "NOBOOK",
]
EDGE_CASE_DATES = [
    *(
        "2/16/2024",
        "2/15/2024 23:59:59",
        "3/15/2024",
        "3/15/2024 0:01",
        "3/10/2024 2:30",
    ),
    *(
        "2024-03-01 9:00",
        " 03/01/2024 ",
        "2/30/2024",
        "2024-3-1",
        "3/1/2024 24:00",
        "soon",
        " ",
    ),
    *(
        "2/1/2024 8:00",
        "02/29/2024 23:59",
        "2024-02-29",
        "3/1/2024\n",
        "3/1/2024 1:00:60",
    ),
]
EDGE_CASE_AMOUNTS = [
    *(
        "0",
        "$0.00",
        "-$5",
        "($100.00)",
        "(50",
        "1,2,3",
        "0.005",
        "-0.004",
        " $7.129 ",
        "$ 5",
    ),
    *(
        "(-5)",
        "5)",
        "#REF!",
        "$",
        ".5",
        "5.",
        "1e3",
        "+5",
        "\uff15",
        "$99,999,999,999,999,999.00",
    ),
    *("$800.00", "$1.00", "$3.00", "$9,000.00", "($50.00)"),
]
DESCRIPTIONS = [
    *(
        "Cleaning",
        " cleaning ",
        "Caf\u00c9",
        "caf\u00e9",
        'Liners 40" x 46", boxed',
        "Two\r\nlines",
    ),
    *(
        "Overflow PARKING LOTS",
        "Parking-lot",
        "par\u212aing lot",
        "Quarterly Sweeping, parking lot",
    ),
]
MONTH_RANGES = [
    ("9/1/2023", "9/30/2023"),
    ("11/1/2023", "11/30/2023"),
    ("12/1/2023", "12/31/2023"),
]


def generate_edge_case_rows(seed=7, size=700):
    rng = random.Random(seed)

    def maybe_replace(value, alternatives, probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else value

    def generate_invoice():
        amount = rng.choice(["$50.00", "$100.00", "$100.00", "$250.10"])
        row = invoice(
            rng.randrange(4 * size),
            maybe_replace(amount, EDGE_CASE_AMOUNTS + MISSING_VALUES, 0.25),
            maybe_replace(
                rng.choice(SITES),
                [*MISSING_VALUES, "ABC2", " s001", "S00", "DEF2X12", " "],
                0.08,
            ),
            maybe_replace(rng.choice(PO_NUMBERS), MISSING_VALUES),
            description=maybe_replace("Cleaning", DESCRIPTIONS + MISSING_VALUES, 0.4),
            billing_group=rng.choice(["Depot", "Office/Lab", None, "nan"]),
            parent_account=maybe_replace(
                "P100 North", ["x P2001", "p100", "P300", *MISSING_VALUES], 0.1
            ),
            tax_amount=maybe_replace(
                "$0.00", EDGE_CASE_AMOUNTS[:9] + ["$1.00", None], 0.2
            ),
            exported_at=EXPORTED_AT + timedelta(days=rng.choice([0, 0, 30])),
        )
        row["subtotal"] = maybe_replace(row["subtotal"], ["0", "$800.00", None], 0.1)
        row["document_number"] = maybe_replace(
            row["document_number"], ["INV1", "inv1", *MISSING_VALUES], 0.15
        )
        if rng.random() < 0.3:
            row["contract_start"], row["contract_end"] = rng.choice(MONTH_RANGES)
            row["invoice_date"] = row["contract_end"]
        for name in ("invoice_date", "contract_start", "contract_end"):
            row[name] = maybe_replace(
                row[name],
                EDGE_CASE_DATES + MISSING_VALUES,
                0.15 if "date" in name else 0.04,
            )
        return row

    invoices = [generate_invoice() for _ in range(size)]
    invoices += rng.sample(invoices, size // 10)
    invoices += [
        row | {"exported_at": DELIVERED_AT} for row in rng.sample(invoices, size // 20)
    ]
    invoices += [
        invoice(-number, site="S000", po_number="PO0") for number in range(size // 8)
    ]

    def generate_po_line(po_number, row_number):
        site = rng.choice(SITES)
        balance = rng.choice(["100.00", "150", "350.10", "2,000.00", "90000.005"])
        edge_case_balances = [
            "Available: -$5.00",
            "Available: $0",
            "Available: $ Available: $75",
            None,
        ]
        return {
            "src_file": f"{po_number}.xlsx",
            "src_row": row_number,
            "po_line": maybe_replace(rng.randrange(4), [None], 0.2),
            "line_description": maybe_replace(
                f"{site} - Work",
                [None, "- Work", f"\t{site}\u00a0 night", f"{site}-Work"],
                0.2,
            ),
            "item_amount": maybe_replace(
                f"$9.00 Available: ${balance}", edge_case_balances, 0.15
            ),
        }

    consolidated_numbers = [f"CON{number}" for number in range(25)]
    return {
        "invoices": invoices,
        "site_master": [
            {
                "site": site,
                "site_type": rng.choice(["Depot", "Yard", "", None]),
                "district": rng.choice(["East", "West", None]),
            }
            for site in [
                *SITES[1:],
                *rng.sample(SITES[1:], 8),
                None,
                None,
                "nan",
                "IDLE",
            ]
        ],
        "site_aliases": [
            *(
                alias(a, b)
                for a, b in ("S001 S002".split(), "S002 S001".split(), ("S003", "S001"))
            ),
            *(alias(*rng.choices([*SITES, None, "AWAY"], k=2)) for _ in range(22)),
            alias("S009", "S009"),
        ],
        "po_lines": [
            generate_po_line(po, row_number)
            for po in [*PO_NUMBERS[:-1], "IDLE"]
            for row_number in range(1, 22)
        ],
        "consolidation_map": [
            {
                "group_key": maybe_replace(
                    f"{rng.choice(SITES)} - {rng.choice(PO_NUMBERS)}", [None]
                ),
                "consolidated_number": maybe_replace(
                    rng.choice(consolidated_numbers), [None], 0.15
                ),
            }
            for _ in range(160)
        ],
        "portal_echo": [
            {
                "invoice_number": number,
                "received_at": DELIVERED_AT + timedelta(hours=index),
            }
            for index, number in enumerate(
                rng.choices([*consolidated_numbers, None, "con1", "CON1 "], k=40)
                + [row["document_number"] for row in rng.sample(invoices, size // 4)]
                + [
                    typo
                    for number in consolidated_numbers[::2]
                    for typo in (number.lower(), f"{number} ")
                ]
            )
        ],
    }
