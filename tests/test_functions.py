"""Column expressions, value by value."""

from datetime import date, datetime, timedelta
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from ringledger.functions import clock, filenames, markup, names, text
from tests import brute_force
from tests.compare import assert_same_rows, records
from tests.samples import utc

CASES = {
    text.read_number: {
        " 007 ": 7,
        "3125550100.0": 3125550100,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            ["", "1" * 19, "-1", "+1", "1.", "1.00", "1e3", "1\n", "\t1", "١", None]
        ),
    },
    text.read_phone_digits: {
        "(312) 555-0101": 3125550101,
        "+1 312 555 0101 ext. 2": 131255501012,
        **dict.fromkeys(["none", "312-555-0101 or 312-555-0102"]),
    },
    text.read_national_number: {
        "+1 312 555 0101": 3125550101,
        **dict.fromkeys(
            ["112-555-0101", "2 312 555 0101", "312-555-0101 x1", "000-000-0000"]
        ),
    },
    text.read_date: {
        "2024-02-29": date(2024, 2, 29),
        " 1/2/2023 ": date(2023, 1, 2),
        "12/31/0099": date(99, 12, 31),
        **dict.fromkeys(
            ["2023-02-29", "2023-1-2", "1/2/23", "13/1/2023", "0000-01-01", "2023"]
        ),
    },
    text.read_time: {
        "0:00:00": 0,
        " 23:59:59 ": 86399,
        **dict.fromkeys(["24:00:00", "1:60:00", "1:00", "1:00:00.5", "001:00:00"]),
    },
    text.read_duration: {
        "0:02:16": 136,
        " 2:16 ": 8160,
        "99:59:59": 359999,
        **dict.fromkeys(["100:00:00", "1:5", "--", "90"]),
    },
    text.read_date_time: {
        "1/2/2023": datetime(2023, 1, 2),
        "2023-01-02T3:04": datetime(2023, 1, 2, 3, 4),
        "3/12/2023 2:30:00": datetime(2023, 3, 12, 2, 30),
        "12/12/2012 12:12 AM": datetime(2012, 12, 12, 0, 12),
        "12/12/2012 12:12 PM": datetime(2012, 12, 12, 12, 12),
        " 2012-12-12 1:12:12 PM ": datetime(2012, 12, 12, 13, 12, 12),
        **dict.fromkeys(
            ["1/2/2023 0:30 AM", "1/2/2023 13:00 PM", "1/2/2023 PM", "2/30/2023 1:00"]
        ),
    },
    filenames.report_account: {
        "a/4100 - calls.tab.gz": 4100,
        "Fwd+1% 1234567 - 4100 - calls.tab.gz": 34567,
        **dict.fromkeys(["4100 - folder/calls.tab.gz", "410 - calls.tab.gz"]),
    },
    filenames.workbook_account: {
        "messages_.x_4100.rev_2.xlsx": 4100,
        **dict.fromkeys(["batch_2022.10/messages.xlsx", f"messages_{'1' * 19}.xlsx"]),
    },
    markup.option_values: {
        '<option value="">x</option><option value=" " id="a"><option value="A &amp; B">': [
            " ",
            "A &amp; B",
        ],
        '<select value="a"><OPTION value="b"></select>': [],
    },
    markup.decode_entities: {
        "&amp;lt; &lt; &quot;&#39;&gt; &nbsp;": "&lt; < \"'> &nbsp;"
    },
    names.name_key: {
        **dict.fromkeys(["Díaz, Ana", " ANA  DÍAZ ", "ana-diaz"], "ana diaz"),
        **dict.fromkeys(["", "?", None]),
    },
    names.one_letter_shorter: {"ana": ["na", "aa", "an"], None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_values(spark, function):
    given = spark.createDataFrame(
        [(value,) for value in CASES[function]], "given string"
    )
    rows = records(given.withColumn("result", function(col("given"))))
    assert {row["given"]: row["result"] for row in rows} == CASES[function]


@pytest.mark.parametrize(
    ("reader", "plain"),
    [
        (text.read_number, brute_force.number),
        (text.read_date_time, brute_force.moment),
        (text.read_duration, brute_force.duration),
    ],
    ids=lambda function: function.__name__,
)
def test_readers_agree_with_plain_python_on_mangled_text(spark, reader, plain):
    # The valid examples above, corrupted on purpose for this test.
    draw = Random(8)
    valid = [given for given, result in CASES[reader].items() if result]

    def mangled(value):
        for _ in range(draw.randint(1, 3)):
            place = draw.randrange(len(value) + 1)
            inserted = draw.choice(["", *"0123456789" * 2, *" :/-.+TAPMZ\n"])
            value = value[:place] + inserted + value[place + draw.randint(0, 1) :]
        return value

    values = {mangled(draw.choice(valid)) for _ in range(30_000)}
    given = spark.createDataFrame([(value,) for value in values], "given string")
    read = given.withColumn("result", reader(col("given")))
    assert_same_rows(read, [(value, plain(value)) for value in values])


@pytest.mark.parametrize("zone", ["America/Chicago", "Europe/Berlin", "Asia/Kolkata"])
def test_zone_conversions_agree_with_zoneinfo_over_a_year(spark, zone):
    start = clock.timestamp_ntz_literal(datetime(2022, 7, 1, 0, 0, 0, 250))
    walls = spark.range(365 * 48).select(
        (start + clock.seconds_interval(col("id") * 1800)).alias("wall")
    )
    instant = clock.to_instant(col("wall"), zone)
    converted = walls.withColumns(
        {
            "instant": instant,
            "back": clock.to_local_timestamp(instant, zone),
            "text": clock.format_to_second(col("wall")),
            "hour": clock.truncate_to_hour(col("wall")),
        }
    )
    for row in records(converted):
        wall = row["wall"]
        offsets = {
            wall.replace(tzinfo=ZoneInfo(zone), fold=fold).utcoffset()
            for fold in (0, 1)
        }
        if len(offsets) == 1:
            assert row["instant"] == utc((wall - offsets.pop()).isoformat())
            assert row["back"] == wall
        else:
            assert row["instant"] is None
        assert row["text"] == f"{wall:%Y-%m-%d %H:%M:%S}"
        assert timedelta(0) < wall - row["hour"] < timedelta(hours=1)
        assert row["hour"].minute == 0
