"""A small synthetic test archive with ties, duplicates, skewed keys and malformed records."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from feedwright.sources.archive import SCHEMAS
from feedwright.specs import COVID, COVID_FLAGS, WEEKDAYS
from tests.samples import (
    make_arrow_table,
    to_json_line,
    timestamp_at,
    make_business,
    make_notice,
    make_review,
    drop_keys,
)

_FILE_NAMES = [
    "2020-08-01/a.json",
    "2020-08-12/b c+d%20.json",
    "2020-08-15/[x]{y,z}.json",
    "_late/é=1:2.json",
    "top",
]
_COORDINATES = [
    (10.0, 20.0),
    (0.0, 179.9995),
    (0.0, -179.9995),
    (89.9995, 40.0),
    (-45.0, 0.0),
]
_HOURS = [
    "9:0-17:30",
    "18:0-2:0",
    "0:0-0:0",
    "1:30-1:45",
    "23:59-0:1",
    "09:05-9:5",
    "24:0-1:0",
    "9:0-17:0\n",
    "",
    None,
]
_FLAG_VALUES = [
    "TRUE",
    "FALSE",
    "TRUE",
    "FALSE",
    "true",
    "False",
    " TRUE",
    "",
    "maybe",
    None,
]
_INVALID_CLOSURES = ["2020-02-30T00:00:00", "2020-09-15 04:00:00", "", None]
_CLOSURES = ["FALSE", "2020-09-15T04:00:00", "2020-10-01T00:00:00", *_INVALID_CLOSURES]
_CATEGORIES = [
    "Cafes, Food",
    "food ,CAFES,,cafes",
    "Food",
    "Bars,Crêpes,it's ${x}",
    "bars, food",
    " , ",
    None,
]
_HIGHLIGHTS = [
    '[{"identifier": "pickup"}, {"identifier": "Pickup"}, {"identifier": "pickup"}]',
    '[{"identifier": 7}, {"identifier": null}, 3, null, [{"identifier": "nested"}], {"identifier": "🙂"}]',
    '["{\\"identifier\\": \\"quoted\\"}", {"identifier": "first", "identifier": "last"}, {"identifier": ""}]',
    '[{"identifier": "cut',
    '[{"identifier": "trailing"}] junk',
    '{"identifier": "bare"}',
    "FALSE",
    None,
]


def write_archive(output_dir: Path, tables: dict[str, list]) -> str:
    """Write each archive table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list]:
        covid_lines = self._lines("covid", [self._notice() for _ in range(60)])
        return {
            "review_lines": self._lines(
                "review",
                [self._review(self.random.randrange(300, 550)) for _ in range(400)],
            ),
            "business_lines": self._lines(
                "business", [self._edit(self._business_id()) for _ in range(200)]
            ),
            "covid_lines": covid_lines,
            "covid_messages": self._messages([line for *_, line in covid_lines[::2]]),
            "stored_reviews": self._with_copies(
                [self._stored(self._review(number)) for number in range(400)]
            ),
            "stored_businesses": self._with_copies(
                [self._stored(self._business(f"b{n}")) for n in range(0, 900, 3)]
            ),
            "stored_covid": self._with_copies(
                [tuple(self._notice().values()) for _ in range(60)]
            ),
            "load_requests": [
                (5, "*/*/*.json", "mart.business_listing", None),
                (
                    1,
                    "review/2020-08-15/[x]{y,z}.json",
                    "test.review",
                    "test.other_error",
                ),
                (2, "review/*", "test.review", None),
                (3, None, None, None),
                (4, "business/2020-08-0?/a.json", None, None),
                (6, "*/*/*", "test.business_review", None),
                (7, "*/*/* c+d%20.json", "", None),
                (8, "*/_late/é=*", None, None),
                (0, "review/*/*", "reviews", "test.other_error"),
                (9, "review/*", "my-data.review", "my-project:Logs.errors"),
                (10, "review/*", "t.Business_review", ""),
                (11, "business/*", "t.business_Review", None),
            ],
            "erasure_requests": list(
                enumerate(["u0", "u0", "u7", "U3", " u1", "", None, "nobody", "b0"])
            ),
        }

    def _business_id(self) -> str:
        default = self.pick(
            ["b0", f"b{self.random.randrange(40)}", f"b{self.random.randrange(12)}"]
        )
        return self._rarely(["", " b0", "B0", "🙂"], default)

    def _rarely(self, edge_cases: list, default):
        return self.pick(edge_cases) if self.random.random() < 0.07 else default

    def _moment(self):
        default = timestamp_at(
            days=self.pick([0, 2, 9, 14, 19]),
            minutes=self.pick([0, 0, 15, 30, 60, 61, 90, 120, 150, 1439]),
        )
        return self._rarely(
            [
                timestamp_at(days=-20_000, microseconds=-1),
                timestamp_at(days=900_000),
                timestamp_at(microseconds=1),
            ],
            default,
        )

    def _review(self, number: int) -> dict:
        valid_dates = [
            f"{self._moment():%Y-%m-%d %H:%M:%S}",
            f"{self.pick([2019, 2020])}-0{self.pick('3478')}-15 00:00:00",
        ]
        invalid_dates = [
            "2019-02-29 00:00:00",
            "2020-08-01 24:00:00",
            "2020-08-01 00:00:00\n",
            "2020-8-1 0:0:0",
            "",
            None,
        ]
        return make_review(
            review_id=f"r{number}",
            user_id=self.pick(
                ["u0", f"u{self.random.randrange(40)}", f"U{self.random.randrange(9)}"]
            ),
            business_id=self._business_id(),
            stars=self.pick([1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 5.0, 0.0, 6.0, None]),
            date=self.pick(
                [
                    *valid_dates,
                    *valid_dates,
                    self.pick(invalid_dates),
                    "1969-12-31 23:59:59",
                ]
            ),
            text=self.pick(
                [
                    "Très BON café",
                    "soup, soup\nand 2soups",
                    'it\'s "ok" 🙂',
                    "小さな店 e\u0301",
                    "",
                    None,
                ]
            ),
            useful=self.pick([0, 1, 1, 5, -1, None]),
        )

    def _business(self, business_id: str) -> dict:
        latitude, longitude = self.pick([_COORDINATES[0], self.pick(_COORDINATES)])
        jitter = self.pick([0, 1e-5, 1e-5, 4e-4, 4e-3])
        return make_business(
            business_id=business_id,
            name=self.pick(
                [
                    "Corner Cafe",
                    " corner   CAFE ",
                    "Éclair",
                    "éclair",
                    "Motors\u2028",
                    "  ",
                    None,
                ]
            ),
            city=self.pick(["Springfield", " SPRINGFIELD", "", None]),
            state=self.pick(["XA", "xa", "XB", None]),
            latitude=self.pick(
                [latitude + self.random.uniform(-jitter, jitter)] * 20 + [None, 91.0]
            ),
            longitude=self.pick(
                [longitude + self.random.uniform(-jitter, jitter)] * 20 + [None]
            ),
            stars=self.pick([1.0, 3.5, 4.5, 7.0, None]),
            review_count=self.pick([0, 12, -1, None]),
            is_open=self.pick([1, 1, 1, 0, 2, None]),
            categories=self.pick(_CATEGORIES),
            hours=self.pick([None, {}, {day: self.pick(_HOURS) for day in WEEKDAYS}]),
        )

    def _edit(self, business_id: str) -> dict:
        default = make_business(
            business_id=business_id, hours=self.pick([None, None, {}])
        )
        return self.pick([default, default, self._business(business_id)])

    def _notice(self) -> dict:
        return make_notice(
            business_id=self.pick([self._business_id()] * 9 + [None]),
            highlights=self.pick(_HIGHLIGHTS),
            Covid_Banner=self.pick(["FALSE", "false", "", "Back soon\n🙂", None]),
            Temporary_Closed_Until=self.pick(_CLOSURES),
            Virtual_Services_Offered=self.pick(
                ["tours; classes;;tours", "False ;Tours", "FALSE", None]
            ),
            **{flag: self.pick(_FLAG_VALUES) for flag in COVID_FLAGS},
        )

    def _stored(self, record: dict) -> dict:
        """Occasionally set stars to a special float value, since tables can hold numbers that JSON cannot."""
        return record | {
            "stars": self._rarely([math.nan, math.inf, -0.0], record["stars"])
        }

    def _with_copies(self, rows: list) -> list:
        rows_with_duplicates = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def _text(self, record: dict) -> str:
        key = self.pick(list(record))
        line = to_json_line(record)
        mutated_lines = [
            json.dumps(
                record
                | {"extra key": {"b": ["🙂", 1.5, None], "a": {"a.b": True}}, "": None}
            ),
            to_json_line(
                record
                | {
                    key: self.pick(
                        [None, "7", 7, 7.5, True, ["🙂"], "{}", {"Monday": 9}]
                    )
                }
            ),
            to_json_line(drop_keys(record, key)),
            to_json_line(
                drop_keys(record, key)
                | {key.upper(): "upper", key.replace(" ", "_").title(): "title"}
            ),
            f'{{\r"{key}": "overridden", {line[1:]} \r',
            self.pick(
                [
                    line[:-9],
                    line + line,
                    f"{line}] x",
                    f"[{line}]",
                    repr(record),
                    json.dumps(line),
                    "",
                    "null",
                ]
            ),
        ]
        return self.pick([line, line, self.pick(mutated_lines)])

    def _lines(self, feed: str, records: list[dict]) -> list[tuple]:
        lines = []
        for record in records:
            index = self.random.randrange(len(_FILE_NAMES))
            landed_at = timestamp_at(
                days=[0, 9, 14, 19, 19][index], microseconds=self.pick([0, 0, 999_999])
            )
            lines.append(
                (f"{feed}/{_FILE_NAMES[index]}", landed_at, self._text(record))
            )
        first_file = [line for path, _, line in lines if path.endswith(_FILE_NAMES[0])]
        lines += [
            (f"{feed}/again/{name}", timestamp_at(days=0), line)
            for name in "xy"
            for line in reversed(first_file)
        ]
        lines += [
            (f"{feed}/again/nearly", timestamp_at(days=3), line)
            for line in first_file + first_file[:1]
        ]
        line_ids = self.random.sample(range(-(10**15), 10**15), len(lines))
        return [(line_id, *line) for line_id, line in zip(line_ids, lines, strict=True)]

    def _messages(self, archived_lines: list[str]) -> list[tuple]:
        texts = archived_lines + [self._text(self._notice()) for _ in range(300)]
        texts.append(
            to_json_line(dict(zip(COVID.columns, self._notice().values(), strict=True)))
        )
        payloads = [
            (text + self.pick(["", "\n", "\n", "\n\n"])).encode() for text in texts
        ]
        payloads += [
            None,
            b"",
            b"a\xff",
            b'{"a": "\xed\xa0\x80"}',
            b"\xef\xbb\xbf" + payloads[-2],
        ]
        self.random.shuffle(payloads)
        return self._with_copies(
            [(7 * i, self._moment(), payload) for i, payload in enumerate(payloads)]
        )
