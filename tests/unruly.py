"""Generate a small warehouse of dirty data that still satisfies its key constraints.

All data is synthetic, including the malformed CSV and JSON. The movement log is skewed: one ISBN and
one login each account for a third of its rows. Timestamps are out of order, and some fall in the
Europe/Paris daylight saving gap.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfstream.schemas import CATALOGUE_COLUMNS
from shelfstream.sources.tables import TABLE_SCHEMAS, get_table_path

HOT_ISBN = "9780000000002"
ISBNS = [f"97800000001{suffix:02}" for suffix in range(14)] + [
    *(
        None,
        "",
        " ",
        "null",
        "N/A",
        "007",
        "7",
        "080442957X",
        "080442957x",
        "0-8044-2957-X",
    ),
    *(f" {HOT_ISBN} ", "978-0000000002", 'a"b\\c'),
]
MISTYPED_ISBNS = [
    "9780000000020",
    "978000000002",
    "97800000000022",
    "9780000000114",
    "978 0000000002",
    "123456",
]
LOGINS = [None, "", "user1", "USER1", *(f"reader{i}" for i in range(14))]
ACTIONS = ["pret"] * 8 + ["retour"] * 7 + [None, "", "PRET", "retour "]
QUANTITIES = [1] * 8 + [None, None, 0, -2, 2, 2, 3, 11]
TEXTS = {
    "titre": [
        None,
        "",
        "Brume",
        "brume ",
        "La  BRUME",
        "la brume",
        'Été "bleu", tome 1',
        "Givre\\",
        "🙂 ～ 🙂",
    ],
    "auteur": [
        None,
        "",
        "\t",
        "Anne Roy",
        "Roy, Anne",
        "Anne Roi",
        "Ane Roi",
        " Blin ",
        "Élie",
        "Elie",
        ",",
    ],
    "categorie": [None, "", "Roman", "Roman", "Roman ", "Essai", "Arts, métiers"],
    "date_publication": [
        None,
        "",
        "2001-03-04",
        "1999-12-31",
        "2004-02-30",
        " 2001-03-04",
        "0001-01-01",
        "1999",
    ],
    "nb_exemplaires": ["1"] * 4
    + ["2", "3", "0", "-1", "+02", " 2", "2.0", "", None, "2147483647", "2147483648"],
    "bibliotheque": [None, "", "Nord", "Nord　", "Sud", "Est", "Ouest"],
}
EDGE_CASE_JSON = [
    None,
    "",
    "ping",
    "null",
    "[1]",
    "{}",
    '{"isbn":',
    '{"isbn":"7"} x',
    '{"isbn":"7"}{"isbn":"8"}',
]
EDGE_CASE_VALUES = [
    None,
    "",
    0,
    0.0,
    False,
    True,
    [],
    {},
    [2],
    7,
    2.9,
    "3",
    " 4 ",
    "2.9",
    5_000_000_000,
    2**64,
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_warehouse(warehouse_dir, tables):
    """Write `{table name: row tuples}` as a Parquet warehouse. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            get_table_path(str(warehouse_dir), name),
        )
    return str(warehouse_dir)


def write_dirty_warehouse(warehouse_dir, seed=0):
    generator = _DirtyDataGenerator(seed)
    tables = {name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    for rows in tables.values():
        generator.shuffle(rows)
    return write_warehouse(warehouse_dir, tables)


class _DirtyDataGenerator(random.Random):
    def ids(self, count):
        return self.sample(range(-50, 20 * count), count - 1) + [2**62]

    def isbn(self):
        return (
            HOT_ISBN if self.random() < 1 / 3 else self.choice(ISBNS + MISTYPED_ISBNS)
        )

    def login(self):
        return "glutton" if self.random() < 1 / 3 else self.choice(LOGINS)

    def time(self, year=2025):
        day_offset = self.choice(
            [0, 0, 1, 27, 28, 29, 70, 160, 190, 215, 260, -28, -60]
        )
        return datetime(year, 3, 30, 2) + timedelta(
            day_offset, minutes=self.choice([0, 10, 30, 60, 61, 125])
        )

    def holding(self):
        isbn = HOT_ISBN if self.random() < 1 / 3 else self.choice(ISBNS)
        return {"isbn": isbn} | {
            name: self.choice(values) for name, values in TEXTS.items()
        }

    def event(self):
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_JSON)
        timestamps = [
            "2026-03-29T02:30:00",
            "2026-01-02T03:04:05.5",
            "2026-02-30T00:00:00",
            "2026-01-02T24:00:00",
        ]
        fields = {
            "isbn": self.isbn(),
            "action": self.choice(ACTIONS),
            "login": self.login(),
        }
        fields |= {
            "quantite": self.choice(QUANTITIES + EDGE_CASE_VALUES),
            "timestamp": self.choice(timestamps),
        }
        fields[self.choice([*fields, *["note"] * 12])] = self.choice(EDGE_CASE_VALUES)
        fields["borne"] = {"isbn": "nested", "action": "pret"}
        return json.dumps(
            {name: value for name, value in fields.items() if self.random() > 0.05}
        )

    def prose(self):
        vocabulary = [
            "le",
            "le",
            "le",
            "Le",
            "le,",
            '"dit"',
            "\\n",
            "é",
            "é",
            "a​b",
            "🙂",
            "～",
            "#",
        ]
        return "".join(
            self.choice(vocabulary) + self.choice("   \t  \x1c\x85\r") for _ in range(8)
        )

    def catalogue(self):
        return [(row_seq, *self.holding().values()) for row_seq in self.ids(110)]

    def catalogue_lines(self):
        standard_header = list(CATALOGUE_COLUMNS)
        headers = {
            "a.csv": standard_header,
            "B 100%+é.csv": [*reversed(standard_header), "cote"],
            "_sub/dir=1.csv": [*standard_header, "titre"],
            "short.csv": ["isbn", " titre", "nb_exemplaires"],
            "blank_header.csv": [],
            "no_header.csv": None,
        }
        rows = [
            ("only_header.csv", 1, ",".join(f'"{name}"' for name in standard_header)),
            ("", 1, ""),
        ]
        for file_name, header in headers.items():
            if header is not None:
                rows.append((file_name, 1, ",".join(header)))
            for line_no in [
                *range(2, 50 if file_name == "a.csv" else 12),
                700_000,
                700_009,
            ]:
                rows.append(
                    (file_name, line_no, self.csv_line(header or standard_header))
                )
        return rows

    def csv_line(self, header):
        values = [self.holding().get(name) or "" for name in header]
        quoted = ['"' + value.replace('"', '""') + '"' for value in values]
        line = ",".join(
            q if set(v) & set(',"') or self.random() < 0.4 else v
            for v, q in zip(values, quoted)
        )
        return self.choice(
            [line] * 12
            + [
                "",
                " ",
                line + ",x",
                line[: self.randrange(len(line))],
                ",".join(header),
            ]
        )

    def opening_stock(self):
        stock_levels = [None, -4, -1, 0, 1, 1, 2, 5]
        isbns = [
            HOT_ISBN,
            "orphan",
            *self.sample([isbn for isbn in ISBNS if isbn is not None], 20),
        ]
        return [
            (isbn, self.choice(stock_levels), self.choice(stock_levels))
            for isbn in isbns
        ]

    def stock_files(self):
        def make_stock_entry():
            stock_levels = [0, 1, 2, 3, -2, None, 2.0, "3", True, 2**63]
            full_entry = {
                "stock_initial": self.choice(stock_levels),
                "stock_actuel": self.choice(stock_levels),
                "x": [1],
            }
            return self.choice(
                [full_entry] * 6
                + [{}, None, 5, {"stock_actuel": 4}, json.dumps(full_entry)]
            )

        isbns = [HOT_ISBN, *(isbn for isbn in ISBNS if isbn is not None)]
        snapshots = [
            json.dumps(
                {isbn: make_stock_entry() for isbn in self.sample(isbns, 9)}, indent=2
            )
            for _ in range(6)
        ]
        contents = [
            *snapshots[:4],
            snapshots[4][:-1],
            snapshots[5] + "}",
            "",
            "{}",
            "[]",
        ]
        file_names = [
            "s1.json",
            "s10.json",
            "s2 é.json",
            "_s%41.json",
            "t.json",
            "u.json",
            "v.json",
            "w.json",
            "x.json",
        ]
        return list(zip(file_names, contents))

    def movements(self):
        payloads = [
            (
                self.isbn(),
                self.choice(ACTIONS),
                self.login(),
                self.choice(QUANTITIES),
                self.time(),
            )
            for _ in range(500)
        ]
        payloads += [
            (*payload[:4], self.choice([None, self.time(2015)]))
            for payload in payloads[:20]
        ]
        payloads += self.sample(payloads, 30) + payloads[-20:]
        return [
            (seq, *payload, self.time())
            for seq, payload in zip(self.ids(len(payloads)), payloads)
        ]

    def terminal_movements(self):
        return self.movements()

    def topic_messages(self):
        seqs = sorted(self.ids(250))
        rows = [
            (
                seq,
                self.isbn(),
                self.event(),
                self.time(2026 if seq < seqs[150] else 2027),
            )
            for seq in seqs
        ]
        return rows + self.sample(rows, 20)

    def submissions(self):
        return [
            (submission_id, self.time(), self.event())
            for submission_id in self.ids(250)
        ]

    def desk_requests(self):
        routes = (
            ["emprunter"] * 4
            + ["retourner"] * 3
            + ["stock", "livre", "livres", "livres", "autre"]
        )
        int_values = [None, None, 1, 1, 2, 3, 8, 0, -1, 2**31 - 1]
        return [
            (
                request_id,
                self.time(),
                self.choice(routes),
                self.isbn(),
                self.login(),
                *self.choices(int_values, k=2),
            )
            for request_id in self.ids(300)
        ]

    def text_lines(self):
        return [("a.txt", 1, ""), ("a.txt", 2, " ")] + [
            ("b.txt", line_no, self.prose()) for line_no in range(1, 30)
        ]

    def documents(self):
        texts = [None, "", *(f"{self.prose()}\n{self.prose()}" for _ in range(20))]
        return [
            (doc_id, self.choice([None, "fr", "en"]), text)
            for doc_id, text in enumerate(texts * 2)
        ]
