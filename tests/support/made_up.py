"""Generate small synthetic test tables that are far dirtier than real data.

IDs have low cardinality, so multiple versions, ties and duplicate claim keys are common. The data
is skewed: one beneficiary accounts for a third of the claims.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from random import Random

from claimloom.sources.schemas import (
    CLAIM_TABLES,
    DELIVERED_TABLES,
    DIAGNOSIS_COLUMNS,
    RAW_COLUMNS,
)
from tests.support.folders import Rows, Tables

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

BENEFICIARY_IDS = [f"P{number:02d}" for number in range(40)]
EDGE_CASE_BENEFICIARY_IDS = [None, "", "p01", " P02", "P00|1"]
EDGE_CASE_CLAIM_IDS = [None, "", "1", "1|1", "1|"]
EDGE_CASE_DATES = [
    None,
    "",
    "UNKNOWN",
    "99999999",
    "20090230",
    "2009-03-04",
    "00000101",
    "20090101\n",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-0.5",
    "98.50",
    " 12 ",
    "1e2",
    "N/A",
    "$40.00",
    "40,00",
    "-9000000",
]
EDGE_CASE_CODES = [
    None,
    " ",
    "-",
    "???",
    "\t4001",
    "400.1",
    " v102 ",
    "straße",
    'a "note", too',
    "7777",
]

ICD9_CODES = [*(f"40{number:02d}" for number in range(24)), "V102", "E8000", "0010"]
ICD10_CODES = [f"A{number:03d}" for number in range(30)]
RISK_CATEGORIES = ["1", "2", "6", "10", "17", "17 ", "38", "92", "100", "226", "", None]
CLINICAL_CATEGORIES = [
    "CIR001",
    "CIR002",
    "END003",
    "NEO010",
    "RSP002",
    "UNMAPPED",
    "",
    " ",
    None,
]

_ROW_COUNTS = {
    "beneficiary_summary": 70,
    "claims_inpatient": 160,
    "claims_outpatient": 240,
    "claims_carrier": 300,
    "icd10_codes": 50,
    "ccs_mappings": 60,
    "hcc_crosswalk": 40,
    "icd9_to_icd10_gem": 70,
    "hcc_coefficients": 25,
}


def generate_dirty_tables(seed: int) -> Tables:
    """Generate dirty data for all input tables from a random seed."""
    rng = Random(seed)
    tables = {
        name: _generate_rows(rng, name, count) for name, count in _ROW_COUNTS.items()
    }
    # Add a key collision: four claims whose IDs all concatenate to 'P00|1|1'.
    for table, beneficiary_id, claim_id in (
        ("claims_inpatient", "P00", "1"),
        ("claims_outpatient", "P00", "1"),
        ("claims_carrier", "P00", "1|1"),
        ("claims_carrier", "P00|1", "1"),
    ):
        overrides = {
            "desynpuf_id": beneficiary_id,
            "clm_id": claim_id,
            "segment": "1",
            "clm_thru_dt": "ZZZ",
        }
        row = (
            _generate_row(rng, table)
            | overrides
            | {"icd9_dgns_cd_2": rng.choice(ICD9_CODES)}
        )
        tables[table].append({name: row[name] for name in RAW_COLUMNS[table]})
    # Duplicate one beneficiary's claims under a second ID.
    for table in CLAIM_TABLES.values():
        beneficiary_claims = [
            row for row in tables[table] if row["desynpuf_id"] == "P01"
        ]
        tables[table] += [row | {"desynpuf_id": "TWIN"} for row in beneficiary_claims]
    files = {
        "code_file_lines": _generate_code_files(rng),
        "claim_file_lines": _generate_deliveries(rng),
    }
    rules = _generate_rows(rng, "hcc_hierarchies", 40)
    return (
        tables
        | files
        | {"hcc_hierarchies": rules, "claim_receipts": _generate_receipts(rng, tables)}
    )


def make_claim(
    beneficiary_id: str | None,
    claim_id: str | None,
    day: str,
    *codes: str,
    **overrides: str,
) -> dict:
    """Build a raw claim row for a single date of service."""
    row = {
        "desynpuf_id": beneficiary_id,
        "clm_id": claim_id,
        "clm_from_dt": day,
        "clm_thru_dt": day,
    }
    return row | {"segment": "1"} | dict(zip(DIAGNOSIS_COLUMNS[1:], codes)) | overrides


def make_code_tables(risk_categories: dict[str, str | None]) -> Tables:
    """Build crosswalks that map each ICD-9 code to ICD-10 and to its risk category, if not None."""
    return {
        "icd9_to_icd10_gem": [
            {"icd9_code": code, "icd10_code": f"A{code}", "no_map": "0"}
            for code in risk_categories
        ],
        "hcc_crosswalk": [
            {"diagnosis_code": f"A{code}", "cms_hcc_model_category_v28": category}
            for code, category in risk_categories.items()
            if category is not None
        ],
    }


def make_delivery(delivery_id: int, table: str, lines: Iterable[str]) -> Rows:
    """Build the rows of one delivered file, with gaps in line numbers and an arrival time near midnight."""
    received_at = datetime(2010, 7, 1, 22, 30, tzinfo=UTC) + timedelta(
        hours=delivery_id % 4
    )
    metadata = {
        "delivery_id": delivery_id,
        "target_table": table,
        "received_at": received_at,
    }
    return [
        metadata | {"line_no": 2 * index + 2, "line": line}
        for index, line in enumerate(lines)
    ]


def _generate_rows(rng: Random, table: str, count: int) -> Rows:
    rows = [_generate_row(rng, table) for _ in range(count)]
    return rows + rng.sample(rows, count // 10)


def _generate_row(rng: Random, table: str) -> dict:
    def sample_value(
        values: Sequence,
        edge_cases: Sequence = (None, "", " "),
        edge_case_rate: float = 0.12,
    ) -> str | None:
        return rng.choice(edge_cases if rng.random() < edge_case_rate else values)

    def sample_date(min_date: date, num_days: int) -> str | None:
        return sample_value(
            [f"{min_date + timedelta(rng.randrange(num_days)):%Y%m%d}"], EDGE_CASE_DATES
        )

    start_date = date(2008, 1, 1) + timedelta(rng.randrange(1080))
    is_claim = table.startswith("claims")

    def generate_value(column: str) -> str | None:
        match column:
            case "desynpuf_id":
                return (
                    "P00"
                    if is_claim and rng.random() < 1 / 3
                    else sample_value(BENEFICIARY_IDS, EDGE_CASE_BENEFICIARY_IDS)
                )
            case "clm_id":
                return sample_value(
                    [str(number) for number in range(60)], EDGE_CASE_CLAIM_IDS, 0.2
                )
            case "segment" | "bene_sex_ident_cd" | "bene_race_cd" | "sp_state_code":
                return sample_value(["1", "1", "2"])
            case "clm_from_dt":
                return sample_date(start_date, 2)
            case "clm_thru_dt":
                return sample_date(start_date, 15)
            case "bene_birth_dt":
                return sample_date(date(1915, 1, 1), rng.choice([9000, 35000]))
            case "bene_death_dt":
                return sample_date(start_date, 1) if rng.random() < 0.2 else ""
            case "clm_pmt_amt":
                return sample_value(
                    [f"{rng.randrange(5000)}.00"], EDGE_CASE_AMOUNTS, 0.2
                )
            case _ if column in DIAGNOSIS_COLUMNS:
                fill_rate = 0.8 if column == "icd9_dgns_cd_1" else 0.15
                return (
                    sample_value(ICD9_CODES, EDGE_CASE_CODES)
                    if rng.random() < fill_rate
                    else ""
                )
            case "icd9_code":
                return sample_value(ICD9_CODES, [None, "", "400.1", " v102", "A001"])
            case "icd10_code" | "icd_10_cm_code" | "diagnosis_code":
                return sample_value(
                    ICD10_CODES, [None, "", "a001", "A002 ", "A003\n", "A0.04", "A0"]
                )
            case "no_map":
                return sample_value(["0"], [None, "", "1", "0.4", "x"])
            case "approximate" | "combination" | "scenario" | "choice_list":
                return sample_value(["0", "1"], [None, "", " 1", "1.0", "x", "10", "2"])
            case "payment_year":
                return sample_value(["2008", "2009", "2010"])
            case "hcc_coefficient":
                return sample_value(
                    ["0.302", "0.25", "0.45", "1.4"],
                    [None, "", " 0.7 ", "n/a", "0"],
                    0.3,
                )
            case _ if "description" in column:
                return sample_value(
                    ["Alpha", "alpha", 'Beta, "so-called"', "Émile's", "two\nlines"]
                )
            case _ if "hcc" in column:
                return rng.choice(RISK_CATEGORIES)
            case _ if "ccsr" in column:
                return rng.choice(CLINICAL_CATEGORIES)
        return sample_value(["01", "02", "03"])

    return {column: generate_value(column) for column in RAW_COLUMNS[table]}


def _generate_receipts(rng: Random, tables: Tables) -> Rows:
    """Generate up to two receipts per claim row. Some dates are malformed or precede the service date."""
    receipts = []
    for claim_type, table in CLAIM_TABLES.items():
        for row in tables[table]:
            claim_key = {"claim_type": claim_type} | {
                key: row[key] for key in ("desynpuf_id", "clm_id")
            }
            dates = (
                date(2008, 1, 1) + timedelta(rng.randrange(1200)) for _ in range(30)
            )
            date_strings = [*(f"{day:%Y%m%d}" for day in dates), *EDGE_CASE_DATES]
            received_dates = rng.sample(date_strings, rng.randrange(3))
            receipts += [
                claim_key | {"received_dt": received_date}
                for received_date in received_dates
            ]
    return receipts


def _format_csv_record(
    fields: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
    return buffer.getvalue()[:-1]


def _generate_code_files(rng: Random) -> Rows:
    def generate_records(table: str) -> list[list[str]]:
        return [
            [cell or "" for cell in row.values()]
            for row in _generate_rows(rng, table, _ROW_COUNTS[table])
        ]

    def format_single_quoted(cells: Iterable[str]) -> str:
        return _format_csv_record(f"'{cell}'" for cell in cells)

    hcc_header = [
        name.replace("_", "\n", 1).title() for name in RAW_COLUMNS["hcc_crosswalk"]
    ]
    files = {
        "icd10_codes.txt": [
            *(
                f"{code:7} {description}"
                for code, description in generate_records("icd10_codes")
            ),
            *(
                "",
                "A01",
                "        no code",
                "\tB01\N{NO-BREAK SPACE}   padded\t",
                "C012345",
            ),
        ],
        "ccsr.csv": [
            BOM
            + format_single_quoted(
                name.replace("_", "-") for name in RAW_COLUMNS["ccs_mappings"]
            ),
            *map(format_single_quoted, generate_records("ccs_mappings")),
            *("", "'A999',',''x''", "," * 19),
        ],
        "hcc.csv": [
            *(BOM + '"A title\non two lines",,', "Made up,,", ",,"),
            _format_csv_record([*hcc_header, "Payment / Year*"]),
            *(
                _format_csv_record([*row, "Yes"])
                for row in generate_records("hcc_crosswalk")
            ),
            *("", '"* A footnote, with a\n\ngap"', "," * 10),
        ],
        "gem.csv": [
            _format_csv_record(RAW_COLUMNS["icd9_to_icd10_gem"]),
            *map(_format_csv_record, generate_records("icd9_to_icd10_gem")),
            *("", "0010", "," * 7),
        ],
        "notes.txt": ["not a code file"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, records in files.items()
        for line_no, line in enumerate("\n".join(records).split("\n"), start=1)
    ]


def _generate_deliveries(rng: Random) -> Rows:
    files = []
    for table in DELIVERED_TABLES:
        columns = list(RAW_COLUMNS[table])
        layouts = [
            (columns, str.upper),
            (columns[-2::-1], lambda name: f" {name.replace('_', ' - ').title()}*"),
            ([*columns, "extra", columns[1]], lambda name: name.replace("_", "/")),
        ]
        for layout, format_name in layouts:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            header = rng.choice(["", BOM]) + _format_csv_record(
                map(format_name, layout), quoting
            )
            records = (
                _format_csv_record(map(row.get, layout), quoting)
                for row in _generate_rows(rng, table, 15)
            )
            malformed_lines = [
                "",
                "P03,7",
                "," * len(layout),
                'P04,"open',
                'P04,a"b',
                '"P04"x,1',
            ]
            files.append(
                (
                    table,
                    [
                        header,
                        *(line.replace("\n", "") for line in records),
                        *malformed_lines,
                    ],
                )
            )
    files += [
        ("claims_carrier", ["DESYNPUF_ID,CLM_ID"]),
        ("claims_carrier", ['"DESYNPUF_ID,CLM_ID', "P05,1"]),
        ("pharmacy", ["DRUG", "aspirin"]),
    ]
    return [
        row
        for delivery_id, file in enumerate(files)
        for row in make_delivery(delivery_id, *file)
    ]
