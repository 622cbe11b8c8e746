"""A small test dataset of edge cases. All texts, addresses and files in it are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfkin.sources.schemas import TABLE_SCHEMAS

WORDS = [
    "red",
    "blue",
    "white",
    "metal",
    "lantern",
    "mug",
    "cup",
    "tin",
    "lamp",
    "glass",
    "large",
    "你好",
    "2.75",
    "unk",
]
TEXTS = [
    None,
    "",
    "   ",
    "!!!",
    "The A",
    "zzz qqq",
    "void",
    "red mug",
    "red mug",
    "MUG red",
    "red red mug",
    "red\tmug",
    "red\nmug",
    "red mug.\nBlue cup",
    " blue  cup\x1c",
    "<b>white</b> metal&nbsp;lantern &quot;tin&quot; a<b",
    "see https://shop.example/p?id=1&v=2 or mail nobody@shop.example for a glass lamp",
    "café İSTANBUL Kelvin_2 ٣٤ 你好 2.75 (new)?",
    "the. large Small mini tin cup",
    "glass lamp 🕯 twin",
    "blue opposite",
    "x" * 3000 + " lamp",
    *["white metal lantern"] * 8,
]
DATES = [
    "4/1/21 6:24",
    "04/02/21 06:24",
    "12/31/21 23:59",
    "1/1/22 0:00",
    "3/9/22 14:05",
    "3/9/22 14:05",
    "2/30/22 9:05",
    "1/1/22 24:00",
    "1/1/2022 9:05",
    "1/1/22 9:5",
    " 1/1/22 9:05",
    "unknown",
    "",
]
INVOICE_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
TRIP_HEADER = ",tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,pickup_zip,dropoff_zip"
UPLOADS = {
    ("invoices", "a b+c%20é.csv"): [
        INVOICE_HEADER,
        '1,A,"RED, ""BIG"" MUG",2,4/1/21 6:24,1.5,7,X',
        "",
        "   ",
        '2, b ,back\\slash,"",,NA,null,X,surplus',
        "3,C",
        "3,C",
        "#4,D,你好,1,1,1,1,1",
        INVOICE_HEADER,
        ",,,,,,,",
    ],
    ("invoices", "_hidden[1].csv.gz"): ["other,names", '5,E,"ends with \\",1,2,3,4,5'],
    ("invoices", "only_header.csv"): [INVOICE_HEADER],
    ("trips", "one.csv"): [
        TRIP_HEADER,
        "0,2022-01-01 00:00:00,2022-01-01 00:10:00,1.5,7.0,1,2",
        "1,2022-03-13 02:30:00,2022-03-13 02:40:00,-1e1,1000000.25,1,2,checked",
        "2,2022-02-30 00:00:00,soon,NA,7f,1.5,x",
        "",
        "3,2022-01-01 00:00:00",
    ],
    ("trips", "two.csv"): [TRIP_HEADER, "0,,2022-01-02 00:00:00,2,3,4,5"],
    ("vectors_plain", "plain.txt"): [
        "red 1 2e-1  ",
        "mug 1e39 0",
        "mug .5 -3.",
        "mug 9 9",
        "",
        " 1 2",
        "Red +1 2",
        '"q 1  2',
        '"q" 1 2',
        "nan NaN 1",
        "hex 0x1p3 1f",
        "dash - 1e",
        "long 1 2 3",
    ],
    ("vectors_plain", "wordless.txt"): ["", "red 1"],
    ("vectors_headed", "headed.txt"): ["99 1 ", "7 1", "红 2", "red", "7 3"],
    ("vectors_headed", "unheaded.txt"): ["red 1", "mug 2"],
}


def _make_word_vectors() -> list[tuple]:
    vectors = dict(zip(WORDS, np.random.default_rng(1).normal(size=(len(WORDS), 100))))
    edge_cases = {
        "void": 0 * vectors["red"],
        "twin": vectors["lamp"],
        "opposite": -vectors["blue"],
        "WHITE": vectors["cup"] / 3,
    }
    unexportable = {
        "two words": vectors["tin"] * 1e-20,
        "line\nbreak": vectors["mug"] * 1e20,
    }
    return [
        (word, vector.tolist())
        for word, vector in (vectors | edge_cases | unexportable).items()
    ]


def _make_invoice_lines(rng: random.Random) -> list[tuple]:
    stock_codes = [
        *(f"P{i}" for i in range(len(TEXTS) - 5)),
        "p1",
        "P1 ",
        "",
        "￮",
        "😀",
    ]
    lines = []
    for line_id in rng.sample(range(-50, 5000), 400):
        product_index = rng.randrange(len(stock_codes))
        description = rng.choice(TEXTS) if rng.random() < 0.15 else TEXTS[product_index]
        customer_id = rng.choice(
            ["big"] * 4 + ["a", "A", "b", "c", "d", "", None, f"once{line_id}"]
        )
        lines.append(
            (
                line_id,
                rng.choice(["1", "C2", None, "3", "4"]),
                stock_codes[product_index],
                description,
                "1",
                rng.choice(DATES),
                "",
                customer_id,
                "X",
            )
        )
    return [
        *lines,
        (6000, *[None] * 8),
        (6001, "9", "unknown only", "zzz", "1", DATES[0], "1", "lost", "X"),
    ]


def _make_trips(rng: random.Random) -> list[tuple]:
    boundaries = [
        "2021-12-31 23:45",
        "2022-01-15 00:00",
        "2022-01-31 23:50",
        "2022-02-22 00:00",
        "2022-03-14 03:30",
        "2022-03-15 00:00",
    ]
    trips = []
    for trip_id in range(150):
        boundary = datetime.fromisoformat(rng.choice(boundaries)).replace(tzinfo=UTC)
        pickup = boundary + timedelta(
            seconds=rng.choice(
                [0, -0.000001, 900, -1800, -3599, rng.uniform(-9000, 9000)]
            )
        )
        dropoff = pickup + timedelta(seconds=rng.choice([0, -60, 600.5, 1800]))
        distance = rng.choice(
            [0.0, 400.0, math.nan, math.inf, *(rng.uniform(0.1, 20) for _ in range(16))]
        )
        fare = rng.choice(
            [0.0, 1000.0, -5.0, math.nan, *(rng.uniform(3, 60) for _ in range(16))]
        )
        fields = [
            pickup,
            dropoff,
            distance,
            fare,
            rng.choice([1, 1, 2, 3]),
            rng.choice([1, 2]),
        ]
        received_at = pickup + timedelta(days=rng.choice([0, 0, 14]))
        trips.append(
            (
                trip_id,
                *(None if rng.random() < 0.04 else field for field in fields),
                received_at,
            )
        )
    return trips + trips[:20]


def _rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    np_rng = np.random.default_rng(7)
    asked_at = datetime(2022, 1, 1, tzinfo=UTC)
    token_states = [
        (
            text_id,
            position,
            "t",
            (
                (np_rng.normal(size=32) / 4 + text_id % 2).tolist()
                if text_id
                else [0.0] * 32
            ),
        )
        for text_id in range(8)
        for position in (5, text_id % 3, 9)
    ]
    regression_evals = [
        (
            i,
            *(
                rng.choice([None, math.nan, math.inf, 0.0, -2.0, *range(1, 9)])
                for _ in range(3)
            ),
        )
        for i in range(80)
    ]
    classifier_evals = [
        (
            i,
            rng.choice("ab"),
            rng.choice([None, 0, 0, 1, 1, 2]),
            rng.choice([None, 0, 1, 5]),
            rng.choice([None, math.nan, 0.0, 0.25, 0.25, 0.6, 1.0, 1.5]),
        )
        for i in range(120)
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
        [-1.0, -2.0],
        *[[1.0, 2.0]] * 7,
    ]
    return {
        "invoice_lines": _make_invoice_lines(rng),
        "taxi_trips": _make_trips(rng),
        "upload_lines": [
            (file_name, line_no, folder, line)
            for (folder, file_name), lines in UPLOADS.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "stop_words": [
            (word,)
            for word in (
                "the",
                "a",
                "a",
                None,
                "RED",
                "large ",
                " ",
                "it's",
                '"x, y"',
                "or",
            )
        ],
        "listings": [(100 - i, 2 + i % 3, text) for i, text in enumerate(TEXTS)]
        + [(200, 1, None)],
        "search_queries": [
            (i, asked_at if i % 5 else None, text) for i, text in enumerate(TEXTS)
        ]
        * 2,
        "category_texts": list(
            enumerate(
                [None, "the a", "red mug cup", "lamp lantern glass", "red mug cup"]
            )
        ),
        "text_pairs": [(i, rng.choice(TEXTS), text) for i, text in enumerate(TEXTS * 2)]
        + [(99, "", "!")],
        "token_states": token_states + token_states[:4],
        "regression_evals": regression_evals + regression_evals[:10],
        "classifier_evals": [
            *classifier_evals,
            *classifier_evals[:10],
            (500, "no positives", 0, 0, 0.5),
            (501, "no rows", None, None, None),
        ],
        "embeddings": list(enumerate(vectors + np_rng.normal(size=(12, 3)).tolist())),
        "documents": list(enumerate(TEXTS * 2)),
        "pages": list(
            enumerate([*TEXTS, "<script>a<b</script>&amp; <p\nclass=x>Text</p>"])
        ),
    }


def write_tables(output_dir: Path, with_rows: bool = True, files: int = 1) -> str:
    """Write each input table as ``files`` Parquet files. If ``with_rows`` is false, only word vectors are populated."""
    schemas = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()}
    schemas["embeddings"] = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    schemas["documents"] = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    schemas["pages"] = pa.schema({"page_id": pa.int64(), "html": pa.string()})
    rows_by_table = {
        "word_vectors": _make_word_vectors(),
        **(_rows() if with_rows else {}),
    }
    for name, schema in schemas.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        table_path = output_dir / f"{name}.parquet"
        for part in range(files):
            file_path = table_path / f"part-{part}.parquet" if files > 1 else table_path
            file_path.parent.mkdir(exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(records[part::files], schema), file_path
            )
    return str(output_dir)
