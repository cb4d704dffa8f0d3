"""Generate edge-case input tables that still conform to their schemas.

Values are sampled from small pools to produce frequent key collisions, duplicate rows and nulls.
All names, files and responses are synthetic, and some are deliberately malformed.
"""

import csv
import io
import json
import random
from datetime import timedelta

from lapledger.schemas import INPUT_SCHEMAS
from tests.tables import START

SEASONS = [7, 7, 8, 2**40]
# The last two names sort differently by code point and by UTF-16 code unit.
DRIVERS = 'Ada|ada|Ada |Bo|Cy|D"i, Jr|AD|Zoé|Zoé|\U0001f3c1|Ａ'.split("|")
TEAMS = ["Red", "Red", "red", "Blue", "Blue", " ", "", 'Grün, "A"', "Long " * 90]
TRACKS = ["Monaco", "Monaco", "monaco", "Monaco ", "Alpha", "Béta", "Gamma"]
CODES = ["AD", "AD ", "BO", "CY", "DI", "EL", "FA", "Red", "UNKNOWN", "", None]
CAR_NUMBERS = ["1", "2", "3", "04", "5", "x"]
POSITIONS = "1|2|3|4|5|6|10|11|007|0|NC|NC|DQ|nc| 1|1\n|12345|٣".split("|")
GRID_SLOTS = (
    "1|2|3|4|5|6|7|8|9| 4 |+5|-1|000000000000000000007|PL|-||1.0|\t2|2147483648".split(
        "|"
    )
)
POINTS = ["0", "25", "26", "0.5"]
LAP_TIMES = (
    "1:22.400|01:22.4|1:22:40|1:21.999|12:00.05|0:59.001|1:23.5|"
    "1:60.000|123:00.0|1:22.4000| 1:22.4|1:22.4\n|0.00095|DNF|"
).split("|")
FINISHES = (
    "1:35:26.931|12:35:26.931|59:01.002|1:02.003|1:60:00.000|+1.500|+12345.678|+123456.000|"
    "+1.5|+1 lap|+12 laps|+1234 laps|DNF|DNS (ill)|DSQ|dnf|"
).split("|")
FILE_NAMES = [
    "Formula1_2022.csv",
    "x_Formula1_2023_Formula1_2024.csv",
    "Formula1_20245.csv",
    "Formula1_99_Formula1_2022.csv",
    "formula1_2025.csv",
]
SESSION_NAMES = [
    "Qualifying",
    "Race",
    "Sprint Qualifying",
    "Race 2",
    "Qualifying Race",
    "race",
]
TIMESTAMPS = [
    "2030-03-01T12:00:00.123456+05:30",
    "2030-03-01T12:00:00Z",
    "2030-03-01T12:00:00",
    "2030-02-30T12:00:00Z",
    "soon",
]
SHORT_GAPS_MICROS = [0, 0, 1, 250_000, 500_000, 1_000_000, 1_000_001, -3_000_000]
LONG_GAPS_MICROS = [31_000_000, 600_000_000, 600_000_001]

MALFORMED_JSON = [
    "",
    "null",
    "<html>",
    '{"driver_id":1}',
    '[{"driver_id":1},{"dri',
    "[] []",
    "[1]]",
]
EDGE_CASE_ELEMENTS = [
    None,
    None,
    3,
    "text",
    [1],
    {},
    '{"driver_id":1,"driver_number":1}',
]
EDGE_CASE_NUMBERS = [None, "2", " 2", 1.0, 2.5, True, [1], {"id": 1}, 2**63]

_COMMON_CSV_COLUMNS = {
    "Track": TRACKS,
    "Position": POSITIONS,
    "Driver": DRIVERS[:5],
    "Team": TEAMS,
}
CSV_COLUMNS = {
    "qualifying": {**_COMMON_CSV_COLUMNS, "Q1": LAP_TIMES},
    "race": {
        **_COMMON_CSV_COLUMNS,
        "Starting Grid": GRID_SLOTS,
        "+1 Pt": ["No"],
        "Fastest Lap Time": LAP_TIMES,
    },
    "driver_codes": {"Unique Code": [*CODES, "NEW"], "Driver Name": DRIVERS},
    "constructor_codes": {"Unique Code": CODES, "Constructor Name": TEAMS},
    "track_codes": {"Unique Code": CODES, "Track Name": TRACKS, "Driver Name": DRIVERS},
    "weather": {"Rain": ["yes"]},
}
REQUEST_KEYS = {
    **{kind: [None] for kind in CSV_COLUMNS},
    "race": [None, None, "again"],
    "drivers": [None, "1"],
    "meetings": [None],
    "sessions": ["100", "101", "102", "0103", None],
    "position": ["1", "2", "+3", None],
}


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.choose = self.random.choice

    def all(self):
        return {name: getattr(self, name)() for name in INPUT_SCHEMAS}

    def chance(self, probability):
        return self.random.random() < probability

    def maybe(self, values):
        return None if self.chance(0.07) else self.choose(values)

    def numbered(self, rows):
        """Prepend a unique ID to each row, with small and large gaps between IDs, then shuffle."""
        rows_with_ids, last_id = [], -50
        for row in rows:
            last_id += self.choose([1, 1, 7, 2**45])
            rows_with_ids.append((last_id, *row))
        self.random.shuffle(rows_with_ids)
        return rows_with_ids

    def _lines(self, *pools):
        pools = (TRACKS, POSITIONS, CAR_NUMBERS, DRIVERS, TEAMS, *pools)

        def make_line():
            cells = [] if self.chance(0.03) else map(self.maybe, pools)
            return self.choose([*SEASONS, 9]), self.choose(FILE_NAMES), *cells

        return self.numbered(make_line() for _ in range(400))

    def qualifying_lines(self):
        return self._lines(LAP_TIMES, LAP_TIMES, LAP_TIMES, ["9"])

    def race_lines(self):
        return self._lines(GRID_SLOTS, ["50"], FINISHES, POINTS, ["No"], LAP_TIMES)

    def code_lines(self):
        pools = {
            "driver": DRIVERS,
            "constructor": TEAMS,
            "track": TRACKS,
            "tyre": TEAMS,
        }
        return self.numbered(
            (kind, self.choose(CODES), self.maybe(names))
            for _ in range(18)
            for kind, names in pools.items()
        )

    def _record(self, feed):
        pools = {
            "drivers": {
                "driver_number": range(1, 7),
                "full_name": DRIVERS,
                "team_name": TEAMS,
                "country_code": ["XL", ""],
            },
            "meetings": {
                "year": [2023, 2024],
                "meeting_key": range(100, 108),
                "circuit_key": [10, 20, 30],
                "circuit_short_name": TRACKS,
                "country_name": ["Xland", "Ýland"],
                "location": ["Town"],
                "date_start": ["2030-03-01", "2030-04-01"],
            },
            "sessions": {"session_key": [1, 2, 3], "session_name": SESSION_NAMES},
            "position": {
                "driver_number": range(1, 7),
                "position": [1, 2, 3, 5, 0, 2**31],
                "date": TIMESTAMPS,
            },
            "ranked list": {"driver_id": range(1, 9), "constructor_id": range(1, 6)},
        }
        return {field: self.maybe(values) for field, values in pools[feed].items()}

    def feed_drivers(self):
        return self.numbered(
            (self.choose(SEASONS), *self._record("drivers").values()) for _ in range(50)
        )

    def feed_meetings(self):
        return self.numbered(
            (self.choose([*SEASONS, 5]), *self._record("meetings").values())
            for _ in range(40)
        )

    def feed_sessions(self):
        return self.numbered(
            (
                self.choose(range(101, 110)),
                self.maybe(range(1, 11)),
                self.maybe(SESSION_NAMES),
            )
            for _ in range(45)
        )

    def feed_positions(self):
        rows = [(20, None, 1, START), (21, 1, None, None)]
        for session_key, count in enumerate(
            [900, 80, 80, 40, 40, 20, 9, 3, 1, 1, 1], start=2
        ):
            event_time = START
            for _ in range(count):
                event_time += timedelta(
                    microseconds=self.choose(SHORT_GAPS_MICROS * 4 + LONG_GAPS_MICROS)
                )
                position = self.maybe([1, 1, 2, 2, 2, 3, 3, 4, 6, 12, 0, -1])
                rows.append(
                    (
                        session_key,
                        self.maybe(range(1, 8)),
                        position,
                        self.maybe([event_time]),
                    )
                )
        rows = self.numbered(rows)
        return rows + self.random.choices(rows, k=150)

    def _csv(self, pools):
        headers = [header for header in pools if self.chance(0.93)] + ["Checked"]
        self.random.shuffle(headers)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choose(["\n", "\r\n"]))
        writer.writerow(headers)
        for _ in range(self.choose([0, 12, 25, 25])):
            row = [
                self.maybe(pools.get(header, ["two\nlines", ""])) for header in headers
            ]
            writer.writerow(
                self.choose([row] * 9 + [row[:2], [], ["", ""], [*row, "extra"]])
            )
        return buffer.getvalue().rstrip(self.choose(["", "\r\n"]))

    def _json(self, feed):
        def maybe_corrupt(value):
            should_corrupt = isinstance(value, int) and self.chance(0.08)
            return self.choose(EDGE_CASE_NUMBERS) if should_corrupt else value

        def make_element():
            if self.chance(0.1):
                return self.choose(EDGE_CASE_ELEMENTS)
            fields = self._record(feed).items()
            return {
                field: maybe_corrupt(value)
                for field, value in fields
                if self.chance(0.97)
            }

        if self.chance(0.12):
            return self.choose(MALFORMED_JSON)
        elements = [make_element() for _ in range(self.choose([0, 5, 8, 13, 13]))]
        return json.dumps(elements, indent=self.choose([None, 1]))

    def landed_files(self):
        def make_download(season, kind, key):
            body = (
                self._csv(CSV_COLUMNS[kind])
                if kind in CSV_COLUMNS
                else self._json(kind)
            )
            status = self.maybe([200] * 5 + [404])
            return (
                season,
                kind,
                key,
                self.choose(FILE_NAMES),
                status,
                START,
                self.maybe([body]),
            )

        rows = [
            make_download(season, kind, key)
            for season in [*SEASONS, 1, 2]
            for kind, keys in REQUEST_KEYS.items()
            for key in keys * self.choose([1, 2])
        ]
        self.random.shuffle(rows)
        return self.numbered(rows)

    def _per_season(self, count, make_row):
        seasons = [1, 2, 3, 7, 2**41]
        row_ids = range(1, count + 1)
        return [
            (season, row_id, *make_row()) for season in seasons for row_id in row_ids
        ]

    def archive_constructors(self):
        return self._per_season(4, lambda: [self.choose(TEAMS)])

    def archive_drivers(self):
        unmatched_drivers = [
            (4, 1, "Ed", "Solo"),
            (4, 2, "Flo", "Solo"),
            (4, 3, "Gus", ""),
        ]
        return unmatched_drivers + self._per_season(
            7, lambda: [self.choose(DRIVERS), self.maybe(TEAMS)]
        )

    def archive_tracks(self):
        circuits = ["10", "20", "30", "010"]
        return self._per_season(
            6,
            lambda: [self.choose(TRACKS), self.choose(circuits), self.maybe(["Xland"])],
        )

    def archive_results(self):
        def make_meeting():
            keys = self.choose(["100", "101", "102"]), self.choose(
                ["10", "20", "30", "40"]
            )
            year = self.choose([2014, 2015, 2018])
            rankings = self._json("ranked list"), self._json("ranked list")
            return *keys, f"{year}-0{self.choose([3, 4])}-01", year, *rankings

        meeting_fields = ("1", "10", "2014", 2014)
        single_driver_rows = [
            (5, race, *meeting_fields, "[]", '[{"driver_id":1}]') for race in (1, 2, 3)
        ]
        return [
            *self._per_season(9, make_meeting),
            *single_driver_rows,
            (6, 1, *meeting_fields, "", "[null]"),
        ]
