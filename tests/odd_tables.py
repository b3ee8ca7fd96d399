"""Generate input tables that consist mostly of edge cases.

All data is synthetic, and much of the text is deliberately malformed. Values are drawn from small
pools so that ties, duplicates and conflicts are common. The data is skewed: one hot event ID
accounts for a third of the mentions and facts.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from newsgauge.model import DIMENSIONS, EVENT_FEED, LOCATION, MENTION_FEED, UNKNOWN
from tests.tables import (
    KNOWN_CODES,
    event,
    fact,
    listing,
    mention,
    format_raw_line,
    staging_line,
)

HOT_ID = "5000000007"
EDGE_CASE_IDS = [
    None,
    "007",
    "7",
    " 7",
    "7?",
    "-7",
    "9" * 18,
    "9" * 19,
    UNKNOWN,
    "7\u2028",
    "٧",
]
EDGE_CASE_DAYS = [
    None,
    "20190230",
    "2019011",
    "2019-1-1",
    " 2019011",
    "20181231",
    "20190604",
    "00000101",
]
EDGE_CASE_TIMES = [
    None,
    "20190230100000",
    "20190205240000",
    "20190205100060",
    "2019020510000",
    "soon",
]
RATINGS = [
    "-10.0",
    "-9",
    "-7.5",
    "-5.0",
    "-5",
    "-0.1",
    "0",
    "0.1",
    "1.0",
    "3.4",
    "7",
    "7.0",
]
EDGE_CASE_RATINGS = [
    None,
    "n/a",
    "3,4",
    "12.5",
    "-100.0",
    "+1.0",
    "1.25",
    ".5",
    "-0.0",
    "1.0 ",
    "1e1",
]
EDGE_CASE_COUNTS = [None, "-1", "9" * 9, "9" * 10, "3.0", UNKNOWN]
EDGE_CASE_CODES = [None, None, "aaa", "AAA ", "10", "NEW", "NEW/2=%", UNKNOWN]
NAMES = [
    f"{region} {organization}"
    for region in ("NORTH", "SOUTH", "EAST")
    for organization in ("BANK", "FLEET")
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    " ",
    ' "open',
    '"open',
    'a "b" c',
    "back\\",
    "é",
    "e\u0301",
    "ß",
    "İ",
    "ｚ",
    "𝐚",
]
EDGE_CASE_NAMES = [*EDGE_CASE_TEXTS, " north bank ", "unkwn", UNKNOWN, "LONG " * 70]
OUTLETS = [f"outlet{number}.example" for number in range(14)]
EDGE_CASE_OUTLETS = [*EDGE_CASE_TEXTS, " OUTLET1.example ", "É.example", "é.example"]
EDGE_CASE_LABELS = [*EDGE_CASE_TEXTS, "", "tab\there", "a|b", "europe"]
# Covers a two-day gap, a month boundary and the start of daylight saving time in many time zones.
FILE_DAYS = [
    "01-13",
    "01-14",
    "01-15",
    "01-18",
    "01-31",
    "02-01",
    "02-09",
    "02-15",
    "03-10",
]


class _RandomDataGenerator(Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.12
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def event_id(self, hot_key_rate: float) -> str | None:
        if self.random() < hot_key_rate:
            return HOT_ID
        return self.mostly([str(5_000_000_100 + self.randrange(70))], EDGE_CASE_IDS)

    def stamp(self, days: list[str]) -> datetime:
        midnight = datetime.fromisoformat(f"2019-{self.choice(days)}")
        quarter_hour = self.choice([0, 1, 4, 5, 9, 10, 24, 27, 28, 50, 95])
        return midnight + timedelta(
            minutes=15 * quarter_hour, seconds=self.mostly([0], [1, 899])
        )

    def details(self) -> dict:
        return {
            **{
                column: self.mostly(codes, EDGE_CASE_CODES, 0.08)
                for column, codes in KNOWN_CODES.items()
            },
            "actorname": self.mostly(NAMES, EDGE_CASE_NAMES, 0.3),
            "day": self.mostly(
                ["20190101", "20190205", "20190228", "20190603"], EDGE_CASE_DAYS
            ),
            "goldsteinscale": self.mostly(RATINGS, EDGE_CASE_RATINGS),
            "nummentions": self.mostly(["1", "04", "12"], EDGE_CASE_COUNTS),
        }

    def event(self, days: list[str]) -> dict:
        return event(
            self.event_id(0.02),
            self.stamp(days).isoformat(),
            **self.details(),
            month=self.mostly(["201901", "201902"], [None, "2019", "20191", "2019/=x"]),
            year=self.mostly(["2019"], [None, "19", "20/19"]),
            actor2name=self.mostly(NAMES, EDGE_CASE_NAMES, 0.3),
            actor2countrycode=self.mostly(KNOWN_CODES["cntrycd"], EDGE_CASE_CODES, 0.4),
            actor2type1code=self.choice([None, "MIL"]),
            actor2religion1code=self.choice([None, "SUN"]),
            quadclass=self.mostly(["1", "4"], [None, "5", "04"]),
            isrootevent=self.mostly(["0", "1"], [None, "yes"]),
        )

    def mention(self, days: list[str]) -> dict:
        file_ts = self.stamp(days)
        mention_ts = file_ts + timedelta(
            seconds=self.choice([-3601, -3600, -30, 0, 30, 3600])
        )
        return mention(
            self.mostly([self.event_id(1 / 3)], ["5999999999"], 0.02),
            file_ts.isoformat(),
            tbrmved1=self.mostly([f"{self.stamp(days):%Y%m%d%H%M%S}"], EDGE_CASE_TIMES),
            tbrmved2=self.mostly([f"{mention_ts:%Y%m%d%H%M%S}"], EDGE_CASE_TIMES),
            tbrmved3=self.mostly(["1", "2"], [None]),
            newsource=self.mostly(OUTLETS, EDGE_CASE_OUTLETS),
            evntname=self.mostly(
                [f"https://a.example/{self.randrange(4000)}"], EDGE_CASE_NAMES, 0.03
            ),
        )

    def listing(self, dimension, code: str | None) -> dict:
        typical_labels = (
            ["Europe", "Asia"] if dimension is LOCATION else ["one", "two", "three"]
        )
        labels = {
            name: self.mostly(typical_labels, EDGE_CASE_LABELS, 0.3)
            for name in dimension.labels
        }
        return listing(dimension, code, **labels)

    def fact(self) -> dict:
        day = datetime(2019, 1, 1) + timedelta(
            days=self.choice([*range(52), *range(92, 110)])
        )
        row = fact(
            int(HOT_ID) if self.random() < 1 / 3 else self.randrange(60),
            self.mostly(
                [int(f"{day:%Y%m%d}")],
                [20190230, 20190100, 20181231, 20190604, -1],
                0.03,
            ),
            self.mostly(RATINGS, [None, "99.9", "-99.9"], 0.03),
            evntname=self.mostly(
                ["a", "b", "c"],
                [*EDGE_CASE_NAMES, *EDGE_CASE_LABELS, "two\r\nlines\n"],
                0.3,
            ),
            actorname=self.mostly(NAMES, [*EDGE_CASE_NAMES, *EDGE_CASE_LABELS], 0.5),
            num_mentions=self.mostly([3], [None, -1]),
            evnt_cnt=self.mostly([1], [None, 2]),
        )
        return {
            **row,
            **{d.key: self.mostly([0, 3, 6, 9], [12, 15, 1], 0.06) for d in DIMENSIONS},
        }

    def staging_line(self) -> str:
        labels = {
            name: self.mostly(["plain"], EDGE_CASE_LABELS, 0.3)
            for name in ("cntry", "relcat")
        }
        line = staging_line(self.event_id(0.1), **self.details(), **labels)
        prefix = line.rpartition("\t")[0]
        misquoted_lines = ['"' + line, f'{prefix}\t"x"y', f'{prefix}\t"""']
        malformed_lines = ["", " ", line[:40], line + "\t", prefix, *misquoted_lines]
        return self.mostly([line], malformed_lines)

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    mention_days = [day for day in FILE_DAYS if day != "02-09"]
    tables = {
        "event_feed": rng.with_repeats([rng.event(FILE_DAYS) for _ in range(300)]),
        "mention_feed": rng.with_repeats(
            [rng.mention(mention_days) for _ in range(900)]
        ),
        "event_fact": rng.with_repeats([rng.fact() for _ in range(1500)]),
        "landed_lines": _generate_landed_lines(rng),
    }
    tables["event_fact"] += [
        row for row in tables["event_fact"] if row["date_key"] == 20190110
    ]
    for dimension in DIMENSIONS:
        codes = KNOWN_CODES[dimension.code]
        code_rows = [
            rng.listing(dimension, c) for c in (*codes, codes[0], None, "NEW", "X", "X")
        ]
        tables[dimension.code_table.name] = rng.with_repeats(code_rows)
        members = [
            code_rows[1],
            *(rng.listing(dimension, code) for code in (*codes, "OLD", "aaa")),
        ]
        tables[dimension.stored.name] = [
            {dimension.key: 3 * n, **m} for n, m in enumerate(members)
        ]
    return tables


def _generate_landed_lines(rng: _RandomDataGenerator) -> list[dict]:
    files = [
        "staging/run-1.csv",
        "staging/run 2+%41.csv",
        "staging/more/3.csv",
        "staging2/x.csv",
    ]
    files += ["staging/_late.csv", "staging/.kept/a=[b]:c.csv"]
    lines = [(rng.choice(files), rng.staging_line()) for _ in range(400)]
    for feed, folder, suffix, make_row, n_lines in (
        (EVENT_FEED, "events", "export", rng.event, 120),
        (MENTION_FEED, "articles", "mentions", rng.mention, 240),
    ):
        edge_case_filenames = [
            f"{timestamp}.{suffix}.{extension}"
            for timestamp, extension in (
                ("20190602000000", "CSV"),
                ("20190602000000", "csv.tmp"),
                ("20190602", "csv"),
                ("20190631000000", "csv"),
                ("20190602la te!", "csv"),
            )
        ]
        for _ in range(n_lines):
            row = make_row(["06-01", "06-02"])
            filename = rng.mostly(
                [f"{row['file_ts']:%Y%m%d%H}0000.{suffix}.csv"], edge_case_filenames
            )
            line = format_raw_line(row, feed)
            malformed_lines = ["", " \t ", line[:25], '"' + line, "#" + line]
            lines.append((f"{folder}/{filename}", rng.mostly([line], malformed_lines)))
    return [
        {"line_id": line_id, "path": path, "line": line}
        for line_id, (path, line) in enumerate(rng.with_repeats(lines))
    ]
