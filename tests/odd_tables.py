"""Sample tables extended with edge-case rows. All added rows are synthetic test data."""

import json
import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from churnlens.models.trees import Node
from churnlens.schemas import RAW_TABLES, TABLES
from tests.support import AS_OF, utc

IDS = [
    "",
    " ",
    "NA",
    "null",
    "#comment",
    'quote " and, comma',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn\r\n",
    "\N{BOM}marked",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
    "\N{GRINNING FACE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "churn:features:nested",
    "long " * 9_000,
]
MOST, LEAST = 2**31 - 1, -(2**31)
FEBRUARY = date(2024, 2, 29)
MOMENT = utc(2024, 3, 5, 23, 59, 59, 999999)
SCORES = [
    math.nan,
    math.inf,
    -0.0,
    0.0,
    5e-324,
    0.29,
    0.3,
    0.7,
    math.nextafter(0.7, 1),
    1.0,
]
DOCUMENTS = [
    "",
    "null",
    "[]",
    '{"age": 1} trailing',
    '{"age": -0.0, "city": "\\u00e9", "gender": "\\tMALE\\n"}',
    '{"age": "1e2 ", "total_secs_30d": 1e999, "city": -7, "gender": false, "had_cancel": [1]}',
    '{"AGE": 1, "extra": {"x": 1, "x": 2}, "service_months": -2.675, "city": "all"}',
    '{"\\u0061ge": 44, "listen_days_30d": "0x10", "dominant_payment_method": 1e1}',
]
ONLINE_STORE_FIELDS = [
    {},
    {"unrelated": None},
    {"age": None, "city": None, "snapshot_date": "0000-01-01"},
    {"age": " ", "had_cancel": "1f", "city": " ", "snapshot_date": "2024-02-29"},
    {"AGE": "1", "age": "+.5E+2", "snapshot_date": "9999-12-31"},
]
REQUEST_BODIES = [
    json.dumps({"msno": msno}, ensure_ascii=len(msno) % 2 == 0) for msno in IDS
]


def _make_csv_delivery(table: str, *records: str) -> tuple:
    return table, utc(2024, 4, 4), "\n".join([",".join(RAW_TABLES[table]), *records])


def _pair_ids_with_values(values: list) -> list[tuple]:
    return [(msno, values[index % len(values)]) for index, msno in enumerate(IDS)]


def _add_negative_ids(rows) -> list[tuple]:
    return [(-row_number, *row) for row_number, row in enumerate(rows, start=1)]


EDGE_CASE_ROWS = {
    "train_label": [
        *_pair_ids_with_values([0, 1, 1]),
        ("", 2),
        ("", LEAST),
        (None, None),
    ],
    "members": [
        *((msno, LEAST, 100, msno, 0, 10000101) for msno in IDS),
        ("", MOST, LEAST, "FEMALE", MOST, 99991231),
        (None,),
    ],
    "billing_transactions": [
        *((msno, LEAST, 1, -0.0, 1e-7, 7, 20240229, 20240229, None) for msno in IDS),
        ("", MOST, MOST, 1e20, 1e20, -1, 20240331, 99991231, 0),
        ("", None, 0, None, None, None, 20221130, 20221231, 0),
        (" ", 0, -30, 1.0, 1.0, 1, 10000101, LEAST, -1),
        (None,),
    ],
    "user_logs": [
        *((msno, 20240331, MOST, MOST, 0, 0, 1, LEAST, 1e-300) for msno in IDS),
        *(
            ("", day, -1, 0, 0, 0, -1, 0, -0.0)
            for day in (10000101, 19691231, 99991231, MOST)
        ),
        (None,),
    ],
    "csv_deliveries": _add_negative_ids(
        [
            ("", MOMENT, "\n"),
            ("members", MOMENT, "\N{BOM}"),
            _make_csv_delivery(
                "members", '" ",-0,+7,"a,""b""", 1 ,00010101', '"",1', " "
            ),
            _make_csv_delivery("members", "too large,2147483648"),
            _make_csv_delivery(
                "user_logs", 'late,20240309,1.,.5,-1E+2,"",NA,"3"', "short"
            ),
            _make_csv_delivery("user_logs", "overflow,20240401,1e999"),
            _make_csv_delivery("user_logs", "lone\rreturn,20240401,1\r"),
            _make_csv_delivery(
                "billing_transactions", '"",1,1,1e-10,-.0000000005,"",0,,1'
            ),
        ]
    ),
    "prediction_requests": _add_negative_ids(
        (utc(1969, 12, 31, 23, 30), "", body)
        for body in [*REQUEST_BODIES, "", "null", '"msno"']
    ),
    "feature_snapshots": _add_negative_ids(
        (msno, day, text, None, MOMENT)
        for day, texts in ((date(2023, 11, 30), DOCUMENTS[::-1]), (FEBRUARY, DOCUMENTS))
        for msno, text in _pair_ids_with_values(texts)
    ),
    "online_features": [
        (f"churn:features:{msno}", fields)
        for msno, fields in _pair_ids_with_values(ONLINE_STORE_FIELDS)
    ],
    "prediction_log": _add_negative_ids(
        (msno, FEBRUARY, score, 7, "", None, MOMENT)
        for msno, score in _pair_ids_with_values(SCORES) * 2
    ),
    "label_feedback": _add_negative_ids(
        (-index, msno, FEBRUARY, outcome, AS_OF, MOMENT)
        for index, (msno, outcome) in enumerate(_pair_ids_with_values([0, 1, 1]) * 3)
    ),
    "monitoring_log": _add_negative_ids(
        [(MOMENT.date(), "auc", None, None, False, "", MOMENT)]
    ),
    "model_trees": [
        (-1, 1, []),
        (6, 999, [Node("city", category=""), None, Node(leaf_value=0.1)]),
    ],
}


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write each sample table to `output_dir` as Parquet, with its edge-case rows appended."""
    for name, columns in TABLES.items():
        sample_table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        extra_rows = [dict(zip(columns, row)) for row in EDGE_CASE_ROWS[name]]
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(extra_rows, sample_table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
    return str(output_dir)
