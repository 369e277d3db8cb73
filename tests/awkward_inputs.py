"""Small raw inputs for all feeds, covering the edge cases of each rule.

All data here is synthetic, including the corrupted text and the placeholder keys.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_data_dir, parse_utc

EARLY = parse_utc("2025-03-02")
EDGE = parse_utc("2025-03-15")
LATE = parse_utc("2025-03-20 10:30")
MICROSECOND = timedelta(microseconds=1)
HUGE_ID = 2**63 - 10
LONG_TEXT = 'long "text", \\ 荷物 ' * 3000
UNUSUAL_WHITESPACE = "a\N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c\x85d\x0ce"
LOG_TEXTS = [
    "",
    "\n",
    "\r\r\n\n",
    "a",
    " a\t\n\nb\r",
    LONG_TEXT,
    UNUSUAL_WHITESPACE,
    "a\0b",
]
FILE_NAMES = [
    "same.txt",
    "same.txt",
    "_hidden",
    ".dot.gz",
    "../up/a b%20[1]*:x",
    "",
    "é" * 300,
]

_TIME_COLUMNS = ("msg_ts", "arrived_at", "committed_at", "called_at")


def write_edge_case_inputs(output_dir: Path) -> str:
    return _write(output_dir, _all_rows())


def write_late_inputs(output_dir: Path) -> str:
    """Write inputs where every first run is empty and the initial films have null cursors."""
    tables = {
        name: [
            row
            for row in rows
            if all(row.get(column, EDGE) >= EDGE for column in _TIME_COLUMNS)
        ]
        for name, rows in _all_rows().items()
    }
    tables["films"] = [{**film, "last_update": None} for film in tables["films"]]
    return _write(output_dir, tables)


def write_empty_inputs(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(_all_rows(), []))


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _all_rows() -> dict[str, list[dict]]:
    films, films_later = _films()
    return {
        "topic_records": _topic_records(),
        "shipment_files": _files(_shipment_texts()),
        "tariff_files": _files(_tariff_texts()),
        "booking_files": _files(_booking_texts()),
        "meter_files": _files(_meter_texts()),
        "log_files": _files(LOG_TEXTS),
        "manifests": _manifests(),
        "films": films,
        "films_later": films_later,
        "rentals": _rentals(),
        "api_calls": _api_calls(),
    }


def _files(texts: list[str]) -> list[dict]:
    """Build two file records per text, with descending ids that do not follow arrival order."""
    return [
        {
            "file_id": len(texts) - i,
            "file_name": FILE_NAMES[i % len(FILE_NAMES)],
            "arrived_at": [EARLY, EDGE, LATE, EDGE - MICROSECOND, LATE][i % 5],
            "file_content": text,
        }
        for i, text in enumerate(texts * 2)
    ]


def _shipment_texts() -> list[str]:
    valid_row = "S1,A,ROAD,2025-03-01,007,1,2.50,true,fine"
    type_mismatch_rows = [
        f"S{i},A,AIR,{ship_date},1,{pieces},{total},{insured},x"
        for i, (ship_date, pieces, total, insured) in enumerate(
            [
                ("2025-02-30", "1.5", "$4.50", "0"),
                ("31/02/2025", "1", "1", "TRUE"),
                ("20250301", "1", "1", "fAlSe"),
                ("0001-01-01", "99999999999", "1", "true"),
                ("9999-12-31", "-2147483648", "12345678901.00", "true"),
                ('"2024-02-29"', '"7"', '"-0.10"', "yes"),
                ("", "007", "n/a", '""'),
                ("today", "", "", ""),
            ]
        )
    ]
    quoting_rows = [
        '"S,2","a ""b""","""",,,,,,"ends with \\"',
        '#S3,\\,\\N,,null,,,,"""a"",""b"""',
        ",,,,,,,,",
        '"","","","","","","","",""',
        '""',
        "S1 , a ,\t,,,,,, ",
        "s1,,,,,,,," + '"' + LONG_TEXT.replace('"', '""') + '"',
        "S4,,,,,,,," + UNUSUAL_WHITESPACE,
    ]
    return [
        "",
        " \t\n\r\n",
        valid_row,
        valid_row + "\n",
        "Ship Ref,Account#,Ship-Mode,Ship Date,Post Code,Pieces,Total ($),Insured?,Remarks\r"
        + valid_row,
        f"\n\n{valid_row},surplus\r\n \t \r\nS1\rS1,B\n{valid_row},",
        "\r\n".join(type_mismatch_rows),
        "\n".join(quoting_rows),
    ]


def _tariff_texts() -> list[str]:
    header = "Lane ID|Carrier-Name|Zone#|Max Weight (kg)|Rate ($)|Valid From|Express?"
    return [
        "",
        "\n \t\n",
        header,
        f'\r\n \n{header}\r1|"a|""b"""|2|0.5|1.25|2025-03-01|TRUE\r\n\n2| x \n{header}',
        f"{header}\n4000000000||-3|7|free|2025-02-30|false|surplus|9",
        "FUEL %|Zone|ZONE#|###||2nd  Leg\tNo.|Région|lane id\n1.5|x|3||||é|9\n|4\n||||||||",
        'a|b|c|d|e|f\n2147483647|2147483648|1|true|2025-01-01|\n-2147483648|1|-0.5|1|true|""',
        " Lane ID|Carrier-Name\n1|#b",
        "#\n#\n",
    ]


def _booking_texts() -> list[str]:
    full_booking = {
        "Booking Ref": "B1",
        "Priority": "high",
        "booked_at": "2025-03-01T01:02:03.000004+05:30",
        "sender": {
            "account": "A",
            "name": LONG_TEXT,
            "address": {"city": "", "Post Code": "007"},
        },
        "parcels": [
            {"sku": "a", "qty": 2147483647, "price": 99999999.99},
            None,
            {},
            {"sku": "b", "qty": [1, {"sku": "z"}], "price": 3},
            {"qty": 2, "price": 123456789012, "sku": "c"},
            {"qty": -2, "price": "$4.50"},
        ],
        "tags": ["x", None, "x"],
        "attrs": {"channel": None, "Channel": "web", "a`b OBJECT<": ""},
    }
    type_mismatches = {
        "priority": "wrong case",
        "booked_at": "2025-02-30T00:00:00Z",
        "sender": {"address": [{"city": "z"}], "name": "after the bad one"},
        "parcels": [],
        "tags": None,
        "attrs": {},
        "extra": {
            "never": {},
            "mixed": [1, ""],
            "numbers": [[1], [2.0]],
            "VOID": None,
            "A": 1,
        },
    }
    case_variant = {"Priority": "", "parcels": None, "tags": [], "extra": {"a": True}}
    return [
        "",
        " \r\n",
        "[]",
        "{}",
        "\n" + json.dumps(full_booking, indent=2),
        json.dumps([type_mismatches, full_booking, case_variant, {}]),
        json.dumps([full_booking, full_booking])[:-1],
        '[{"Priority":"cut","parcels":[{"qty":1x},{"qty":2}],"tags":[]},{"Priority":"lost"}]',
        '{"Priority":"raw\nline break"}',
        "<html>",
    ]


def _meter_texts() -> list[str]:
    lines = [
        '{"Meter ID":"m","read_at":"2025-03-01T00:00:00.000001-08:00","Temp (°C)":4}',
        '{"volts":[1,null,2]}',
        '{"meter id":"m","read_at":"soon","Temp (°C)":"4","door_open":0,"volts":"none"}',
        '{"volts":{"a":[1]},"door_open":true}',
        '{"Meter ID":"cut","volts":[1,',
        '{"Meter ID":"typo","volts":[1x],"door_open":true}',
        " \t",
        '  {"volts":[]}  ',
        '{"volts":[null]}',
        "{}",
        "not json",
    ]
    return ["", "\n".join(lines), "\r".join(lines) + "\r\n"]


def _topic_records() -> list[dict]:
    scan = {
        "event_id": "e",
        "Ship Ref": "S1",
        "Scan-Type": "IN",
        "scanned_at": "2025-03-01T00:00:00Z",
    }
    scans = [
        scan,
        scan,
        {
            **scan,
            "Scan-Type": "tie",
            "scanned_at": "2025-03-01T01:00:00+01:00",
            "damaged": True,
        },
        {**scan, "event_id": "", "scanned_at": None, "Pieces": "3", "note": LONG_TEXT},
        {**scan, "event_id": None, "Ship Ref": "", "Weight (kg)": 2, "app_build": 7},
        {"Ship Ref": "S9", "Scan-Type": "", "scanned_at": ""},
        {"app_build": "7", "geo": {"x": 1.5, "y": 2}},
        {"device": {"battery": "low", "id": "d"}, "Pieces": 4, "pieces": 5},
        {"device": [{"id": "d"}], "Pieces": {"Pieces": 1}, "damaged": False, "geo": 3},
        {"Pieces": 99999999999},
        {"Weight (kg)": ""},
        {"": [], "a.b": {}, "_rejected_text": "x", "big": 1e300},
        {},
        [scan],
        "text",
        None,
    ]
    malformed = [None, b"", b" ", b"\xff\xfe", b'{"event_id":"\xff"}']
    malformed += [b'{"event_id":"cut","device":{"id"']
    malformed += [
        b'{"event_id":"typo","device":{"battery":1x},"note":"n"}',
        b'{"note":"a\nb"}',
    ]
    states = [{"State": "a", "Depot No": 1}, {"State": "b", "Depot No": "2"}, {}, []]
    payloads_by_topic = {
        "parcel_scans": [json.dumps(message).encode() for message in scans] + malformed,
        "shipment_states": [json.dumps(message).encode() for message in states]
        + malformed[:3],
    }
    payloads_by_topic["return_scans"] = payloads_by_topic["parcel_scans"][:7]
    payloads_by_topic["Parcel_Scans"] = payloads_by_topic["parcel_scans"][:2]
    keys = [b"k", None, b"", b"\xff", b"K", b"k ", b"k", "é".encode()]
    timestamps = [
        LATE,
        EARLY,
        EDGE,
        EDGE - MICROSECOND,
        parse_utc("2025-03-21"),
        parse_utc("1969-12-31 23:59:59.5"),
    ]
    return [
        {
            "topic": topic,
            "msg_partition": i % 2,
            "msg_offset": [i // 2, 61 + i // 2, 2**40 + i**4][i // 2 % 3]
            + 1000 * (i // 60),
            "msg_key": keys[i // 2 % len(keys)],
            "msg_value": payload,
            "msg_ts": timestamps[i // 3 % len(timestamps)],
            "msg_ts_type": 0,
        }
        for topic, payloads in payloads_by_topic.items()
        for i, payload in enumerate(payloads * 7)
    ]


def _manifests() -> list[dict]:
    notes = [
        None,
        "",
        " padded ",
        "null",
        '"',
        "\\",
        "a\rb",
        "a\r\nb",
        "\n",
        "#",
        '\\"',
        "a,b",
    ]
    notes += ["\t", LONG_TEXT, UNUSUAL_WHITESPACE, '""', '"a"\r', "a\0b"]
    max_charge = {"kind": "fee", "amount": Decimal("99999999.99")}
    legs = [
        None,
        [],
        [None],
        [
            {"port": "p", "charges": [max_charge, None, {}, max_charge]},
            {"charges": None},
            {"charges": []},
        ],
        [{"dwell": 1, "charges": [{"kind": "free"}]}],
    ]
    carriers = [
        None,
        {},
        {"code": "c", "name": "n", "office": {"city": "", "region": "r"}},
    ]
    return [
        {
            "manifest_id": [1, 1, HUGE_ID, -1][i % 4],
            "created_at": [
                None,
                LATE + MICROSECOND,
                parse_utc("1500-01-01 00:00:00.5"),
            ][i % 3],
            "sail_date": [date(2025, 3, 1), None, date(1, 1, 1), date(9999, 12, 31)][
                i % 4
            ],
            "carrier": carriers[i % 3],
            "legs": legs[i % 5],
            "seals": [None, [], ["s", None, "s"]][i // 2 % 3],
            "stowage": [[[1, 2], [], None, [None, 3]], None, [], [[]]][i % 4],
            "declared_value": [Decimal("-999999999999.99"), None, Decimal("0.00")][
                i % 3
            ],
            "gross_tons": [0.1 + 0.2, None, 1e-320, float("inf"), -1e22][i % 5],
            "hazardous": [True, None, False][i % 3],
            "notes": note,
        }
        for i, note in enumerate(notes * 2)
    ]


def _films() -> tuple[list[dict], list[dict]]:
    def make_film(film_id: int, last_update: datetime | None, **overrides) -> dict:
        defaults = {"film_id": film_id, "title": "t", "rental_rate": Decimal("0.99")}
        return {**defaults, "last_update": last_update, **overrides}

    initial_snapshot = [
        make_film(film_id, EARLY, rating="G") for film_id in range(9, 19)
    ]
    initial_snapshot += [make_film(19, EDGE), make_film(20, None), make_film(21, None)]
    initial_snapshot += [make_film(HUGE_ID, EARLY, description="")]
    later_snapshot = [
        make_film(9, LATE),
        make_film(11, EARLY, rating="G"),
        make_film(12, EARLY, rating="G "),
        make_film(13, EDGE, rating="g"),
        make_film(14, None, rating="G"),
        make_film(15, LATE, rating="G"),
        make_film(16, EDGE + MICROSECOND, description=LONG_TEXT, title=""),
        make_film(17, LATE, rental_rate=Decimal("-99.99")),
        make_film(20, None),
        make_film(21, LATE, release_year=1999, title="📦 "),
        make_film(22, None),
        make_film(23, EDGE),
        make_film(24, parse_utc("1890-01-01")),
        make_film(25, LATE),
        make_film(HUGE_ID, EARLY),
    ]
    return initial_snapshot, later_snapshot


def _rentals() -> list[dict]:
    watermark = datetime(2025, 3, 9, 2, 30, 0, 1)
    day_before = watermark - timedelta(days=1)
    cursors_by_commit = {
        EARLY: [watermark, None, datetime(1850, 1, 1)],
        EDGE - MICROSECOND: [watermark, day_before],
        EDGE: [
            watermark,
            watermark + MICROSECOND,
            day_before,
            day_before - MICROSECOND,
            None,
        ],
        LATE: [datetime(2025, 3, 20), datetime(2025, 3, 15)],
        parse_utc("2025-04-02"): [datetime(2025, 3, 30, 2, 30), datetime(2025, 3, 20)],
    }
    checkouts = [
        (committed_at, rented_at)
        for committed_at, cursors in cursors_by_commit.items()
        for rented_at in cursors * 3
    ]
    amounts = [Decimal("9999.99"), None, Decimal("5.00"), Decimal("5.01"), None]
    return [
        {
            "rental_id": [-i, HUGE_ID - 100 + i, i][i % 3],
            "film_id": [11, 11, None, HUGE_ID, 11, -HUGE_ID, 12][i % 7],
            "store_no": [1, None, 2, 1][i % 4],
            "amount": amounts[i % 5],
            "rental_date": rented_at and rented_at.date(),
            "rented_at": rented_at,
            "committed_at": committed_at,
        }
        for i, (committed_at, rented_at) in enumerate(checkouts)
    ]


def _api_calls() -> list[dict]:
    location = {
        "name": "",
        "region": ' "r",\n',
        "postcode": "007",
        "lat": "n/a",
        "lon": 2,
    }
    hours = [
        {"time": "00:00", "temp_c": 1},
        None,
        {"time": "00:00", "condition": {"text": "later"}},
        {"time": "", "temp_c": "n/a", "condition": {"code": 1.5, "text": "t"}},
        {"temp_c": 3},
    ]
    days = [
        {"date": "2025-03-20", "summary": {"max_c": 1.5}, "hours": hours},
        {"date": "2025-02-30", "summary": 3, "hours": hours},
        {"date": "3", "hours": "none"},
        {"date": "2025-03-20", "hours": [{"time": "", "temp_c": 9}]},
        None,
    ]
    response = {
        **location,
        "location": location,
        "current": {
            "observed_at": "2025-03-01T00:00:00.000001Z",
            "humidity": "3",
            "is_day": True,
        },
        "forecast": {"days": days},
        "alerts": [{"event": "gale"}, None],
    }
    minimal_response = {"forecast": {"days": []}, "alerts": {}}
    payloads = [response, [response, {}, response], [], {}, minimal_response, 3, "a"]
    bodies = [json.dumps(payload) for payload in payloads]
    bodies += [None, "", " ", "null", "<html>", bodies[0][:-1], bodies[1][:-1]]
    params = ['{"key":"made-up","q":"a&b","Key":"é","a":"","a-b":"1","Z":"z"}']
    params += [None, "", "[]", "{oops"]
    outcomes = [(200, body) for body in bodies]
    outcomes += [(status, bodies[0]) for status in (None, 204, 403)]
    return [
        {
            "call_id": 1000 * endpoint_index - i,
            "url": f"https://weather.example/v1/{endpoint}.json",
            "params": params[i % 5],
            "headers": ['{"a":"1","A":"2"}', None, "{}", '{"a":1}'][i % 4],
            "called_at": [EARLY, EDGE, LATE, LATE][i % 4],
            "status": status,
            "body": body,
        }
        for endpoint_index, endpoint in enumerate(
            ["current", "history", "forecast", "search", "xsearch"]
        )
        for i, (status, body) in enumerate(outcomes * 4)
    ]
