"""Test feeds sampled from small pools of values, so that edge cases often occur together.

All data is synthetic, and much of it is intentionally malformed.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.samples import make_carrier_rows, make_message_rows, utc

_CALLERS = [
    *map(str, range(3125550101, 3125550109)),
    " 3125550101 ",
    "3125550102.0",
    "13125550101",
]
_TOLLS = [*map(str, range(8005550100, 8005550105)), "08005550100"]
_ACCOUNTS = ["1000", "1000", "2000", " 2000.0"]
_BAD_NUMBERS = [
    None,
    "",
    "x",
    "-5",
    "+5",
    "1e3",
    "5.00",
    "5.",
    "1" * 19,
    "5\n",
    "\t5",
    "٥",
    "N/A",
]
_TEXTS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "é",
    "é",
    "～",
    "😀",
    'a"b\\',
    "a\nb",
    "NA",
]
_LABELS = [
    None,
    "",
    "north",
    "North ",
    "nort",
    "south",
    "A & B",
    "A &amp; B",
    "&lt;",
    "far away",
]
_PRACTICES = [None, 0, 10, 10, 10, 20, 20, 30, 99]
_BAD_TIMES = [
    *(
        None,
        "",
        "null",
        "2023-02-29",
        "13/1/2022",
        "2022-1-5",
        "1/5/22",
        "2022-11-05 24:00",
    ),
    *(
        "2022-11-05 0:30 AM",
        "2022-11-05 13:00 PM",
        "2022-11-05  1:00",
        "2022-11-05 1:00 pm",
    ),
]
# Boundary timestamps: the cutover, both DST transitions, month end and lookback window limits.
_MOMENTS = [
    *("2022-11-04", "2022-11-06 01:00", "2022-11-06 02:00", "2023-02-01", "2023-03-01"),
    *("2023-03-08", "2023-03-12 02:00", "2023-03-12 03:00", "2023-03-22", "2023-03-25"),
]
_OFFSETS = [0, 0, 1, -1, 5, -5, 60, 899, 900, 901, -900, 1800, 1801, -1800, 3600, 86400]


class _RandomDataGenerator(Random):
    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(common_values if self.random() < 0.9 else edge_cases)

    def number(self, pool: list):
        return self.mostly(pool, _BAD_NUMBERS)

    def moment(self) -> datetime:
        base_time = datetime.fromisoformat(self.choice(_MOMENTS))
        return base_time + timedelta(seconds=self.choice(_OFFSETS))

    def exact_moment(self) -> datetime | None:
        ts = self.moment() + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 500_000])
        )
        return self.mostly([ts], [None])

    def date_text(self, ts: datetime) -> str:
        return self.choice(
            [f"{ts:%Y-%m-%d}", f"{ts:%m/%d/%Y}", f"{ts.month}/{ts.day}/{ts.year}"]
        )

    def time_text(self) -> str | None:
        ts = self.moment()
        time_suffixes = [
            "",
            f" {ts:%H:%M:%S}",
            f"T{ts.hour}:{ts:%M}",
            f" {ts:%I:%M %p} ",
        ]
        return self.mostly(
            [self.date_text(ts) + suffix for suffix in time_suffixes], _BAD_TIMES
        )

    def call(self) -> dict:
        ts = self.moment()
        edge_case_times = [" 1:30:00", "1:30", "24:00:00", None]
        return {
            "connected_date": self.mostly(
                [self.date_text(ts)], ["TOTAL", " ", "  ", *_BAD_TIMES]
            ),
            "connected_time": self.mostly([f"{ts:%H:%M:%S}"], edge_case_times),
            "number_orig": self.number(_CALLERS[:5] + _CALLERS[8:]),
            "number_dial": self.number(_TOLLS),
            "number_term": self.number(["1", "2"]),
            "duration": self.mostly(
                ["0:00:00", "0:00:01", "0:15", " 25:00:00 "], ["100:00", None]
            ),
            "dispo_code": self.number(["0", "1"]),
            "state": self.choice([None, "TX", "tx", ""]),
        }

    def message(self) -> dict:
        text_columns = (
            "caller_name",
            "addr_city",
            "email",
            "dispo",
            "history",
            "client",
        )
        return {name: self.choice(_TEXTS) for name in text_columns} | {
            "connected": self.exact_moment(),
            "recording_id": self.choice([None, *range(200)]),
            "callerid": self.number(_CALLERS),
            "call_for_ad": self.choice(["Yes", "No", "yes", None]),
            "phone": self.phone(),
            "practice_id": self.choice(_PRACTICES),
            "statecheck": self.choice([None, "TX", "UM", "tx", "TX ", ""]),
            "zipcode": self.number(["00501"]),
        }

    def phone(self) -> str | None:
        if self.random() < 0.02:
            return self.choice(["+1 312 555 0103", "(312) 555-0177", "212.555.0100"])
        return self.choice(
            [None, "", "same", "112-555-0101", "2 312 555 0101", "312-555-0101 x1"]
        )

    def log_record(self) -> str:
        times = ["2023.03.12/02.30.00", "2023.03.13/00.00.00"]
        levels = [
            "[ERROR]",
            "[CRITICAL]",
            "[WARNING]",
            "ERROR",
            "[INFO",
            "[]",
            "[[A]]",
            "[",
        ]
        fields = [
            self.mostly(
                times, ["2023.02.30/01.00.00", "2023.3.12/02.30.00", "", "%(asctime)s"]
            ),
            "nightly",
            self.choice(["calls", "Calls", ""]),
            self.number(["1", "2", " 3", "4.0"]) or "",
            self.number(["7"]) or "",
            "main",
            self.choice(levels),
            self.choice(
                ["", "a|b", "a\nb", "a ==>> b", "ends ==>>", "\x1b[0m", "a==>>\r\nb"]
            ),
        ]
        return "|".join(fields[: self.mostly([8], [0, 1, 3, 7])]) + "==>>\n"


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw input table except the inbox."""
    rng = _RandomDataGenerator(seed)
    choice = rng.choice

    calls = [rng.call() for _ in range(500)]
    names = [
        "1000 - a",
        "2000 - b",
        "x 9991000 - c",
        "d+%20",
        "É",
        "😀",
        "～",
        "100 - e",
    ]
    reports = [
        f"{folder}/{name}.tab.gz" for folder in ("3000 - a", "B") for name in names
    ]
    carrier_rows = []
    for i, path in enumerate(reports):
        lines = [
            line | choice([{}, {}, {"duration": "0:02"}])
            for line in rng.choices(calls, k=60)
        ]
        title = "** No records found for report 7" if i % 7 == 0 else "Calls"
        carrier_rows += make_carrier_rows(path, *lines, title=title)[
            1 if i == 7 else 0 :
        ]

    names = [
        "messages_1000",
        "messages_2000",
        "messages_.x_1000.v_2",
        "messages",
        "~$messages_1",
    ]
    workbooks = [
        f"{folder}/{name}.xlsx" for folder in ("a_3000.d", "b") for name in names
    ]
    arrivals = [
        "2022-12-01 03:00",
        "2023-02-01 06:00",
        "2023-02-01 05:59:59.9",
        "2023-04-01 08:00",
    ]
    arrivals += ["2023-04-02 04:59:59", "2023-04-02 05:00"]
    log_header = "%(asctime)s|%(name)s|[%(levelname)s]==>>\n"
    ledger = [
        {
            "entry_id": entry_id,
            "batch_date": choice(
                [date(2023, 1, 7), date(2023, 1, 31), date(2023, 2, 1)]
            ),
            "client_callerid": rng.mostly([3125550101, 3125550102, 3125550199], [None]),
            "toll_dialed": rng.mostly([1], [None]),
            "campaign_id": 1,
            "practice_id": choice(_PRACTICES),
            "names": choice([None, [], ["b", None, "a"]]),
            "lead_delivery_date": rng.exact_moment(),
            "lead_delivery_code": rng.mostly(["AF", "BB", "DT"], ["IH", "af", None]),
        }
        for entry_id in range(-5, 70)
    ]
    forms = [
        {
            "date_submitted": rng.time_text(),
            "af_acct": rng.number(_ACCOUNTS),
            "lead_name": choice(_TEXTS),
            "lead_phone": rng.phone(),
            "practice": choice(_LABELS),
            "af_msg_id": rng.number([*_CALLERS, "(312) 555-0103", "+1 312 555 0104"]),
        }
        for _ in range(150)
    ]
    history = [
        {
            "callerid": rng.number(_CALLERS),
            "delivery_code": choice(["AF", "af", "BB", "null", None]),
            "caller_name": choice(_TEXTS),
            "toll": rng.number(_TOLLS),
            "call_date": rng.time_text(),
            "lead_delivery_date": choice(
                [rng.time_text(), rng.time_text(), "1/31/2021", None]
            ),
            "processed": rng.time_text(),
            "af_acct": rng.number(_ACCOUNTS),
            "af_prac_id": choice(_PRACTICES),
        }
        for _ in range(80)
    ]
    toll_accounts = ["2000", "2000", "1000", "1000", None, "1000", "x"]
    return {
        "carrier_rows": carrier_rows,
        "message_rows": [
            row
            for path in workbooks
            for row in make_message_rows(path, *(rng.message() for _ in range(30)))
        ],
        "form_leads": rng.choices(forms, k=200),
        "history_rows": rng.choices(history, k=100),
        "ledger_entries": rng.choices(ledger, k=110),
        "practice_sheet": [{"row_no": 50}, {"row_no": 51, "af_acct": "x"}]
        + [
            {
                "row_no": row_no,
                "af_prac_id": practice_id,
                "af_practice": choice(_TEXTS[:5]),
                "af_acct": rng.number(_ACCOUNTS),
                "lead_ref_id": choice([None, 1, -2]),
                "lead_company": choice(_TEXTS),
                "status": choice([None, "Active ", "closed"]),
                "lead_email_form": choice(_LABELS),
            }
            for row_no, practice_id in enumerate(
                [10, 20, None, 10, 30, 0, 20, 40, 40, 10]
            )
        ],
        "toll_sheet": [
            {"row_no": row_no, "toll": toll, "af_acct": toll_accounts[row_no]}
            for row_no, toll in enumerate([*_TOLLS[:4], _TOLLS[3], _TOLLS[5], None])
        ],
        "inbound_calls": [
            {
                "id": call_id,
                "connected": rng.exact_moment(),
                "duration": choice([None, 0, 61]),
                "number_orig": rng.number(_CALLERS[:2]),
                "number_dial": rng.number(_TOLLS),
                "created": rng.exact_moment(),
            }
            for call_id in range(400)
        ],
        "lake_files": [
            {"file_path": path, "modified": utc(choice(arrivals)), "size_bytes": 0}
            for path in [
                *reports[2:],
                *workbooks[1:],
                "messages/a.xlsx",
                "a.TAB.GZ",
                "a.tab.gz\n",
            ]
        ],
        "log_files": [
            {
                "file_path": f"logs/{i}.log",
                "log_text": choice(["", log_header])
                + "".join(rng.log_record() for _ in range(choice([0, 30, 30])))
                + choice(["", "cut off==>>"]),
            }
            for i in range(10)
        ],
        "form_pages": [{"page_id": 0}]
        + [
            {
                "page_id": page_id,
                "fetched": choice([None, *map(utc, arrivals)]),
                "html": "".join(
                    f'<{choice(["option", "option", "OPTION"])} value="{value}" selected>x</option>'
                    for value in rng.choices(
                        [*_LABELS[1:], " ", "&amp;lt;", "a\nb"], k=8
                    )
                ),
            }
            for page_id in range(1, 8)
        ],
    }
