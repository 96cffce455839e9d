"""Synthetic test rows covering easily overlooked edge cases found in production data."""

import csv
import struct
from datetime import date, datetime
from math import inf, nan
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq

from featureworks.sources.tables import SCHEMAS, table_path

_EDGE_CASE_DATES = [
    "29/02/00",
    "29/02/01",
    "31/12/68",
    "01/01/69",
    "1/02/18",
    "01/02/18\n",
    " 01/02/18",
    "٠١/٠٢/١٨",
]
_EDGE_CASE_DATES += [
    "2018-2-3",
    "2018-002-3",
    "0000-1-1",
    "1500-2-28",
    "2018-2-30",
    "",
    'a "quoted", text',
    None,
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    '"',
    'a,"b"\\',
    "cr\ronly",
    "crlf\r\nend\r\n",
    "\ufeff#mark",
    "nul\0byte",
    "\\N",
]
_EDGE_CASE_TEXTS += [
    "cats cat catss its it",
    "don't 42 é a\x0bb a\u00a0b 😀",
    "null",
    '""',
    "  padded  ",
    "word " * 30_000,
]
_EDGE_CASE_PRODUCTS = ["", "😀", "\uffff"]
_POS_TAGS = "JJ JJ NN NN DT DT JJ NN JJ VB DT NNS JJ DT NN JJ".split()


def encode_bitmap(pixels: np.ndarray, top_down: bool = False, bits: int = 24) -> bytes:
    height, width, _ = pixels.shape
    rows = pixels if top_down else pixels[::-1]
    pixel_data = b"".join(
        row[:, ::-1].astype(np.uint8).tobytes().ljust(-(-3 * width // 4) * 4, b"\0")
        for row in rows
    )
    info_header = struct.pack(
        "<IiiHHI20x", 40, width, -height if top_down else height, 1, bits, 0
    )
    return (
        b"BM"
        + struct.pack("<I4xI", 54 + len(pixel_data), 54)
        + info_header
        + pixel_data
    )


_SAMPLE_IMAGE = np.random.default_rng(0).integers(0, 256, (5, 7, 3))
_EDGE_CASE_FILES = [
    None,
    b"",
    b"BM",
    encode_bitmap(_SAMPLE_IMAGE)[:-1],
    encode_bitmap(_SAMPLE_IMAGE, bits=32),
    encode_bitmap(_SAMPLE_IMAGE[:0]),
]
_EDGE_CASE_FILES += [
    encode_bitmap(_SAMPLE_IMAGE),
    encode_bitmap(_SAMPLE_IMAGE, top_down=True),
    encode_bitmap(_SAMPLE_IMAGE[:1, :1]),
    encode_bitmap(_SAMPLE_IMAGE) + b"tail",
]
_DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

EDGE_CASE_ROWS = {
    "user_logs": [
        *[
            {
                "date_time": _DST_GAP_TIMESTAMP,
                "user_id": -1,
                "product": name,
                "user_action": "",
            }
            for name in _EDGE_CASE_PRODUCTS
        ],
        *[
            {
                "date_time": datetime(2023, 4, 20),
                "user_id": -1,
                "product": "P0001",
                "user_action": "view",
            }
        ]
        * 900,
        {"date_time": _DST_GAP_TIMESTAMP},
    ],
    "ad_impressions": [
        {
            "session_id": -n,
            "date_time": _DST_GAP_TIMESTAMP,
            "user_id": -1,
            "product": "",
            "campaign_id": -n % 2 - 2,
        }
        | {"is_click": is_click}
        for n, is_click in enumerate([0, 1, 2, -1, None], start=1)
    ]
    + [{"session_id": 2**62, "date_time": _DST_GAP_TIMESTAMP}],
    "campaigns": [
        {
            "campaign_id": -1,
            "communication_type": "",
            "topics": "::home:Home:a.b`c",
            "subject": "x²\u00a0😀e\u0301",
        },
        {"campaign_id": -2},
    ],
    "loans": [
        *[
            {
                "loan_id": -n,
                "date_of_birth": text and text.replace("/", "-"),
                "disbursal_date": "01-08-70",
            }
            for n, text in enumerate(_EDGE_CASE_DATES, start=1)
        ],
        {
            "loan_id": 1,
            "ltv": nan,
            "asset_cost": -inf,
            "emi": inf,
            "existing_emi": nan,
            "loan_default": 1,
        },
        {
            "loan_id": 2,
            "ltv": 0.0,
            "asset_cost": -0.0,
            "monthly_income": 250_000.0,
            "loan_default": 7,
        },
        {
            "loan_id": 3,
            "branch_id": 1,
            "employee_id": 23,
            "emi": 1.0,
            "employment_type": "",
            "loan_default": 0,
        },
        {"loan_id": 4, "branch_id": 12, "employee_id": 3, "disbursed_amount": -5.0},
    ],
    "reservations": [
        *[
            {
                "reservation_id": f"odd,{n}",
                "booking_date": "01/01/69",
                "checkin_date": text,
                "checkout_date": text,
            }
            | {"roomnights": n - 1}
            for n, text in enumerate(_EDGE_CASE_DATES)
        ],
        {
            "reservation_id": "",
            "memberid": "",
            "roomnights": -(2**31),
            "amount_spent": inf,
        },
        {"reservation_id": ' "a"\r\nb ', "memberid": "", "amount_spent": nan},
    ],
    "daily_cases": [
        {
            "application_date": date(2019, 3, day),
            "segment": segment,
            "branch_id": branch,
            "case_count": count,
        }
        for segment, branch, day, count in [
            *[
                (1, -1, 1, 5.0),
                (1, -1, 9, nan),
                (1, -2, 1, inf),
                (1, None, 2, 3.0),
                (2, -1, 5, 4.0),
            ],
            *[
                (1, -3, 1, 0.0),
                (1, -3, 4, 0.0),
                (2, -3, 1, 2.0),
                (2, -3, 1, -2.0),
                (2, -3, 9, -1.0),
            ],
            *[(1, -4, day, float(day**2)) for day in (1, 4, 9)],
            *[(1, -5, day, float(day % 5)) for day in (1, 3, 9, 20)],
        ]
    ],
    "monthly_volumes": [
        {
            "agency": "",
            "sku": sku,
            "year_month": 201701 + month,
            "item_type": "",
            "outlet_type": sku or None,
        }
        | {
            "price": price,
            "net_price": 0.0,
            "avg_max_temp": 0.1 * month if sku else 0.1,
            "volume": volume,
        }
        for sku in ["", "x", "x"]
        for month, (price, volume) in enumerate(
            [(210.0, 0.1), (380.0, 0.1), (nan, 0.1), (-1.0, inf)]
        )
    ]
    + [
        {
            "agency": "y",
            "sku": "y",
            "year_month": 201612,
            "price": 9.0,
            "avg_population": 1,
            "volume": -0.5,
        }
    ],
    "chat_users": [{"node_id": -1}, {"node_id": -2, "f1": 2**31 - 1}],
    "chat_pairs": [
        {"pair_id": -n, "node1_id": node1_id, "node2_id": node2_id, "is_chat": is_chat}
        for n, (node1_id, node2_id, is_chat) in enumerate(
            [(-1, -1, 1), (-1, -2, 2), (-2, -2, None), (-1, -9, 0)], start=1
        )
    ],
    "policy_scores": [
        {
            "policy_id": -n,
            "model_name": model,
            "fold": n % 2,
            "renewal": renewal,
            "premium": premium,
            "score": score,
        }
        for model in ["m1", "m1", "m2", "M1"]
        for n, (renewal, premium, score) in enumerate(
            [
                (1, 1e4, 0.5),
                (1, -5.0, 0.5),
                (2, nan, 0.5),
                (None, 1.0, nan),
                (0, 1e9, -inf),
            ],
            start=1,
        )
    ],
    "word_tokens": [
        {
            "token_id": -7 * n - doc,
            "doc_id": -doc,
            "sent_id": n // 11,
            "word": f"a {pos_tag}",
            "pos_label": pos_tag,
        }
        for doc in (1, 2)
        for n, pos_tag in enumerate(reversed(_POS_TAGS))
    ]
    + [{"token_id": -999, "doc_id": -3, "sent_id": 1, "tag_label": "stray"}],
    "image_files": [
        {
            "image": f"../odd {n}.bmp",
            "listed_in": "train",
            "category": n % 7,
            "file_bytes": content,
        }
        for n, content in enumerate(_EDGE_CASE_FILES, start=2)
    ],
    "documents": [
        {"doc_id": -n, "text": text, "lang": text, "source": ""}
        for n, text in enumerate(_EDGE_CASE_TEXTS, start=1)
    ],
    "labels": [
        {"doc_id": -1, "toxic": 1},
        {"doc_id": -11, "toxic": 2},
        {"doc_id": -12},
        {"doc_id": -99, "toxic": 0},
    ],
    "lineitem": [
        *[{"l_orderkey": -1}] * 2,
        {"l_orderkey": -2, "l_quantity": nan, "l_shipdate": _DST_GAP_TIMESTAMP},
        *[
            {"l_orderkey": order_key, "l_partkey": part_key}
            for order_key, part_key in [
                (-1, -7),
                (-2, -8),
                (-3, -1),
                (-3, -1),
                (-3, None),
                (-4, -2),
                (-4, -9),
            ]
        ],
    ],
    "orders": [
        {"o_orderkey": -2, "o_orderpriority": ""},
        *[{"o_orderkey": -n, "o_custkey": -n} for n in (3, 4, 5)],
    ],
    "part": [
        {"p_partkey": -n, "p_name": name}
        for n, name in enumerate(
            [" 😀  \uffff Red red red\tx ", None, "unsold"], start=1
        )
    ],
}
CSV_TABLES = ["campaigns", "loans", "monthly_volumes", "reservations"]


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), table_path(str(target_dir), name)
        )
    _write_mailing_log(
        pq.read_table(table_path(str(target_dir), "ad_impressions")),
        target_dir / "mailing_log",
    )
    _write_image_folders(
        pq.read_table(table_path(str(target_dir), "image_files")),
        target_dir / "image_folders",
    )
    _write_images_with_manifests(
        pq.read_table(table_path(str(target_dir), "image_files")), target_dir
    )
    for name in CSV_TABLES:
        _write_csv(
            pq.read_table(table_path(str(target_dir), name)),
            target_dir / "csv_tables" / f"{name}.csv",
        )


def _write_csv(table: pa.Table, path: Path) -> None:
    def format_cell(value):
        non_finite_literals = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
        return (
            non_finite_literals.get(repr(value), value)
            if isinstance(value, float)
            else value
        )

    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                table.column_names,
                *(map(format_cell, row.values()) for row in table.to_pylist()),
            ]
        )


def _write_images_with_manifests(images: pa.Table, target_dir: Path) -> None:
    (target_dir / "pictures").mkdir()
    for row in images.filter(pc.is_valid(images["file_bytes"])).to_pylist():
        name = (
            quote(row["image"], safe="").replace(".", "%2E")
            if "../" in row["image"]
            else row["image"]
        )
        (target_dir / "pictures" / name).write_bytes(row["file_bytes"])
    for name, columns in {"train": ["image", "category"], "test": ["image"]}.items():
        _write_csv(
            images.filter(pc.field("listed_in") == name).select(columns),
            target_dir / "manifests" / f"{name}.csv",
        )


def _write_mailing_log(impressions: pa.Table, target_dir: Path) -> None:
    target_dir.mkdir()
    log = impressions.set_column(
        1, "send_date", pc.strftime(impressions["date_time"], "%d-%m-%Y %H:%M")
    )
    pyarrow.csv.write_csv(log, target_dir / "log.csv")


def _write_image_folders(images: pa.Table, target_dir: Path) -> None:
    for row in images.filter(pc.is_valid(images["file_bytes"])).to_pylist():
        has_train_label = row["listed_in"] == "train" and row["category"] in range(1, 6)
        if has_train_label or row["listed_in"] == "test":
            image_dir = target_dir / (
                f"train/images_{row['category']}" if has_train_label else "test"
            )
            image_dir.mkdir(parents=True, exist_ok=True)
            (
                image_dir / quote(row["image"], safe=" ").replace("..", "%2E.")
            ).write_bytes(row["file_bytes"])
