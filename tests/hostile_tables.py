"""Small synthetic test tables with a high proportion of edge cases and malformed rows."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nthwise.jobs.inputs import ATTRIBUTES
from tests.helpers import INF, NAN

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
EXTREME_IDS = [-(2**63), 2**63 - 1]
NUMBER_TEXTS = [
    *(
        "7",
        "7.",
        ".5",
        "-0",
        "+1e3",
        " 1.5E-3\t",
        "NaN",
        "-NaN",
        "+Infinity",
        "1e999",
        "10",
        "9",
        "0" * 40 + "3",
    ),
    *("", " ", ".", "nan", "inf", "1d", "0x1p3", "1e", "1 2", "٣", "4 ", "5 ", "12 km"),
]
WORDS = [
    "otter",
    "Otter",
    "FERN",
    "moss",
    "dew",
    "é",
    "é",
    "İz",
    "ΟΔΟΣ",
    "ß",
    "猫",
    "🦦",
    "a b",
    "x,",
    "lynx",
]


def write_adversarial_tables(data_dir: Path, seed: int = 7) -> None:
    generator = _TableGenerator(random.Random(seed))
    for name in (name for name in dir(generator) if not name.startswith("_")):
        fields, rows = getattr(generator, name)()
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )


class _TableGenerator:
    def __init__(self, rng: random.Random):
        self._rng = rng

    def animals(self):
        fields = {
            "animal_id": LONG,
            "name": TEXT,
            **dict.fromkeys(ATTRIBUTES, DOUBLE),
            "site": TEXT,
            "species": INT,
        }
        rows = []
        for key in self._ids(150):
            attributes = [
                *(self._number() for _ in range(5)),
                self._one(0.0, -0.0),
                self._number(),
                None,
            ]
            site = self._one("a", "a", "A", "", None)
            species = self._one(0, 0, 2, 99, 100, -1, None)
            rows.append((key, self._one("Pip", "", None), *attributes, site, species))
        return fields, rows

    def scorecards(self):
        fields = {"card_id": LONG, **{f"s{i:03d}": DOUBLE for i in range(120)}}
        return fields, [
            (key, None, 4.0, *(self._number() for _ in range(118)))
            for key in self._ids(8)
        ]

    def readings(self):
        fields = {
            "reading_id": LONG,
            "animal_id": LONG,
            "value": DOUBLE,
            "station": TEXT,
        }
        rows = []
        for key in self._ids(400):
            measured_at = self._one(
                *[self._instant()] * 8,
                None,
                datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
            )
            station = self._one("north", "north", "north", "North", "", None)
            rows.append(
                (
                    key,
                    self._animal(),
                    self._number(),
                    station,
                    measured_at,
                    self._instant(),
                )
            )
        valid_row = next(row for row in rows if None not in row and abs(row[2]) < INF)
        duplicates = [valid_row] * 200 + self._rng.sample(rows, 40)
        return fields | {
            "measured_at": INSTANT,
            "received_at": INSTANT,
        }, self._shuffled(rows + duplicates)

    def reading_fixes(self):
        rows = [
            (key, self._one(1, 9999, self._rng.randint(-60, 60)), self._number())
            for key in self._ids(120)
        ]
        return {"fix_id": LONG, "reading_id": LONG, "value": DOUBLE}, self._shuffled(
            rows + rows[:20]
        )

    def tallies(self):
        counts = [self._one(1, 2, 7, 2**55, 0, -1, None) for _ in range(200)]
        rows = [
            (self._rng.randint(-5, 5), self._one(2, 2, -7, None), self._number(), count)
            for count in counts
        ]
        return {
            "batch_id": LONG,
            "col_index": INT,
            "value": DOUBLE,
            "n": LONG,
        }, rows + rows[:30] + [(9, 5, 1.0, 0)]

    def applications(self):
        fields = {
            "application_id": LONG,
            "date_of_application": TEXT,
            "household_size": INT,
            "income_cents": LONG,
        }
        fields |= {
            "yard_hectares": pa.float32(),
            "pledge": pa.decimal128(12, 2),
            "distance_km": TEXT,
        }
        rows = [
            (
                i // 2,
                self._one("2/30/2025", " 1/6/2025", "", None),
                self._one(1, -(2**31), None),
                self._one(2**53 + 1, -1, 2**63 - 1, None),
                self._one(0.1, -0.0, 1.2345679e10, 1e-30, NAN, -INF, None),
                self._one(Decimal("0.10"), Decimal("-9999999999.99"), None),
                text,
            )
            for i, text in enumerate([*NUMBER_TEXTS, None] * 2)
        ]
        return fields, rows

    def logger_lines(self):
        keys = [
            "1",
            " +2 ",
            "-2147483648",
            "2147483648",
            "0" * 30 + "7",
            "1.0",
            "",
            '"3"',
        ]
        lines = [f"{key},{number}" for key in keys for number in NUMBER_TEXTS]
        lines += [
            None,
            "",
            "channel,value",
            "1",
            "1,2,3",
            "1,2,",
            "1,2\r",
            "1," + "9" * 50_000 + "x",
        ]
        return {"line_id": LONG, "line": TEXT}, list(enumerate(lines))

    def rank_requests(self):
        rank_lists = [
            None,
            [],
            [0, 1],
            [1, None],
            [3, 1, 3],
            [2**63 - 1],
            [1, 2**40],
            list(range(200, 0, -1)),
        ]
        rows = [
            (ranks, largest_first)
            for ranks in rank_lists
            for largest_first in (True, False, None)
        ]
        fields = {
            "request_id": LONG,
            "ranks": pa.list_(LONG),
            "largest_first": pa.bool_(),
        }
        return fields, [(request_id, *row) for request_id, row in enumerate(rows)]

    def rank_lookups(self):
        def sample_rank():
            return self._one(None, 0, 1, 1, 2, self._rng.randint(1, 300), *EXTREME_IDS)

        fields = {"lookup_id": LONG, "animal_id": LONG, "target_rank": LONG}
        return fields, [(key, self._animal(), sample_rank()) for key in self._ids(300)]

    def trait_sheets(self):
        rows = []
        for key in self._ids(400):
            label = self._one(0, 0, 1, 3)
            probabilities = [0.6 if i % 4 == label else 0.3 for i in range(32)]
            bits = [
                1.0 if self._rng.random() < p else self._one(0.0, -0.0)
                for p in probabilities
            ]
            edge_cases = [
                None,
                [],
                bits[:31],
                [*bits, 0.0],
                *([invalid, *bits[1:]] for invalid in (None, NAN, 0.5)),
                [0.0] * 32,
            ]
            noisy_label = self._one(
                *[label] * 12, None, None, None, None, -0.0, -1, 1.5, 100, NAN, INF
            )
            rows.append(
                (
                    key,
                    noisy_label,
                    self._one(*[bits] * 40, *edge_cases),
                    self._instant(),
                )
            )
        return {
            "sheet_id": LONG,
            "label": DOUBLE,
            "features": pa.list_(DOUBLE),
            "received_at": INSTANT,
        }, rows

    def marker_panels(self):
        edge_cases = [
            (4096, [], []),
            (None, [1], [1]),
            (4096, None, [1]),
            (4096, [1], None),
            (4096, [0, None], [1, 1]),
        ]
        edge_cases += [
            (4096, [1], [None]),
            (8, [2, 1], [1, 1]),
            (4096, [2, 1], [1, 2]),
            (4096, [1, 1], [1, 1]),
        ]
        edge_cases += [
            (4096, [-1], [1]),
            (4096, [4096], [1]),
            (4096, [], [1]),
            (4096, [1], [NAN]),
            None,
        ]
        rows = []
        for key in self._ids(250):
            label = self._one(0, 2, 99)
            indices = sorted(
                {0, 4095, *(self._rng.randint(label, label + 30) for _ in range(6))}
            )
            valid_vector = (4096, indices, [self._one(1.0, 1.0, 0.0) for _ in indices])
            rows.append(
                (
                    key,
                    self._one(*[label] * 9, None, -1, 100),
                    self._one(*[valid_vector] * 40, *edge_cases),
                )
            )
        vector_type = pa.struct(
            {"size": INT, "indices": pa.list_(INT), "values": pa.list_(DOUBLE)}
        )
        return {"panel_id": LONG, "label": INT, "features": vector_type}, rows

    def listings(self):
        rows = [
            (key, self._text(), self._one(0, 1, 4, None, -1, 100))
            for key in self._ids(150)
        ]
        long_text = " ".join(f"w{i}" for i in range(3000))
        return {"listing_id": LONG, "name": TEXT, "label": INT}, [
            *rows,
            (1001, long_text, 1),
        ]

    def documents(self):
        rows = [
            (key, self._text(), self._one("de", "en", "fr", "EN", None))
            for key in self._ids(120)
        ]
        return {"doc_id": LONG, "text": TEXT, "lang": TEXT}, rows

    def lineitem(self):
        fields = dict.fromkeys(
            ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"], LONG
        )
        fields |= dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], DOUBLE
        )
        rows = [
            (1, 1, 1, 1, self._number(), self._one(NAN, None), -0.0, self._one(1, NAN))
            for _ in range(1100)
        ]
        return fields, rows

    def _one(self, *choices):
        return self._rng.choice(choices)

    def _shuffled(self, rows):
        return self._rng.sample(rows, len(rows))

    def _ids(self, count):
        return [*range(-count // 2, count // 2), *EXTREME_IDS]

    def _animal(self):
        return self._one(
            3,
            3,
            3,
            None,
            self._one(*EXTREME_IDS),
            self._rng.randint(-4, 4),
            self._rng.randint(-200, 200),
        )

    def _number(self):
        if self._rng.random() < 0.15:
            return self._one(None, NAN, INF, -INF, 1e100, -1e100, 5e-324)
        samples = (
            self._rng.randint(-3, 12),
            self._rng.gauss(3, 2),
            self._rng.lognormvariate(1, 2),
        )
        return self._one(0.0, -0.0, 3.0, *samples)

    def _instant(self):
        day_offset = self._one(0, 0, 1, 2, 6, 7, 9, 21, 22, 23)
        return datetime(2025, 2, 2, tzinfo=UTC) + timedelta(
            days=day_offset, seconds=self._one(0, 3599, 3600, 86_399)
        )

    def _text(self):
        fragments = [
            self._one(*WORDS) + self._one(" ", " ", "  ", "\t", "\r\n", "\x0b", "　")
            for _ in range(6)
        ]
        return self._one(*["".join(fragments)] * 8, " " + fragments[0], "", " \n", None)
