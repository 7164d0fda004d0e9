"""Generate a small synthetic fleet dataset with deliberately malformed values and duplicate timestamps."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from meterloom.models.model import Node, Tree, VoltageModel
from meterloom.schema import HEADER, MEASURES, SOURCE_FIELDS
from tests.support import date_time_fields, make_model_row, make_reading, write_tables

INVALID_NUMBERS = (
    *(
        None,
        "",
        "  ",
        "?",
        " ? ",
        "NaN",
        "Infinity",
        "-inf",
        "ERR",
        "231,400",
        "231.4 V",
        "２３０",
        "1e999",
    ),
    *(
        "1.5f",
        "1d",
        "0x1p3",
        "1_000",
        "1.2.3",
        ".",
        "+",
        "e5",
        "1e",
        "\t1.5",
        "1.5\n",
        "1 5",
        "9" * 400,
    ),
)
BAD_DATES = (
    None,
    "",
    "?",
    "0/0/0000",
    "31/2/2023",
    "29/2/2023",
    "5/3/23",
    "2023-03-05",
    " 5/3/2023",
    'a,"b"\n',
)
BAD_TIMES = (
    None,
    "",
    "?",
    "24:00:00",
    "07:05",
    "7:05:00",
    "12:60:00",
    "12:00:60",
    "12:00:00 ",
    "12:00:00\n",
)

# Evenings before a year boundary, a leap day, both DST transitions, and the forecast start.
_START_TIMES = [
    datetime(*day, 22)
    for day in (
        (2023, 3, 25),
        (2023, 10, 28),
        (2023, 12, 31),
        (2024, 2, 28),
        (2024, 6, 30),
    )
]
_GAP_SECONDS = (
    0,
    1,
    59,
    60,
    60,
    60,
    60,
    120,
    120,
    600,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
)
_DELAYS = (
    timedelta(0),
    timedelta(minutes=1),
    timedelta(hours=-1),
    timedelta(hours=26),
    timedelta(days=9),
)
_SAVED_AT = (
    datetime(2023, 10, 29),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1),
    datetime(2023, 12, 1),
)


def _random_number_text(rng: random.Random, value: float) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(INVALID_NUMBERS)
    return rng.choice(
        (
            f"{value:.3f}",
            f"{value:.3f}",
            f" {value:.3f} ",
            f"{value:+.3f}",
            f"{value:.6e}",
        )
    )


def _fields(
    rng: random.Random, timestamp: datetime, supply_voltage: float = 230
) -> dict:
    power = (
        rng.choice((1.0, 3.0, -0.25, 12.0))
        if rng.random() < 0.1
        else round(rng.expovariate(0.8), 2)
    )
    values = (
        power,
        rng.randrange(8) / 16,
        round(supply_voltage - power + rng.gauss(0, 2)),
        4.4 * power + rng.random(),
    )
    fields = date_time_fields(timestamp) | {
        name: _random_number_text(rng, value) for name, value in zip(MEASURES, values)
    }
    fields |= {
        name: rng.choice(("0", "1", "17", "2.", ".5", "?")) for name in MEASURES[4:]
    }
    if rng.random() < 0.3:
        fields["reading_date"] = f"{timestamp:%d/%m/%Y}"
    for name, bad_values in (("reading_date", BAD_DATES), ("reading_time", BAD_TIMES)):
        if rng.random() < 0.03:
            fields[name] = rng.choice(bad_values)
    return fields


def _readings(rng: random.Random) -> list[dict]:
    rows = []
    for meter_id, readings_per_evening in (
        (1, 160),
        (2, 60),
        (3, 60),
        (4, 40),
        (5, 40),
        (6, 8),
        (-7, 1),
    ):
        for timestamp in _START_TIMES:
            supply_voltage, in_outage = 230, False
            for _ in range(readings_per_evening):
                timestamp += timedelta(
                    seconds=rng.choice(
                        _GAP_SECONDS[:9] if meter_id == 1 else _GAP_SECONDS
                    )
                )
                supply_voltage = (
                    rng.choice((200, 208, 230, 230, 254, 262))
                    if rng.random() < 0.15
                    else supply_voltage
                )
                in_outage = rng.random() < (0.8 if in_outage else 0.03)
                row = make_reading(timestamp, meter_id) | _fields(
                    rng, timestamp, supply_voltage
                )
                row |= dict.fromkeys(MEASURES, "?") if in_outage else {}
                row |= (
                    {"voltage": "?"}
                    if meter_id == 5
                    else {"global_active_power": None} if meter_id == 6 else {}
                )
                row["received_at"] = timestamp.replace(minute=0, second=0) + rng.choice(
                    _DELAYS
                )
                rows += [row] * rng.choice((1, 1, 1, 1, 1, 2))
    rng.shuffle(rows)
    return rows


def _generate_corrections(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    targets = rng.sample(readings, 60) + [
        make_reading(datetime(2022, 5, day), 9) for day in (1, 2, 3)
    ]
    for correction_id in range(150):
        target = rng.choice(targets)
        row = _fields(rng, _START_TIMES[0]) | {
            name: target[name] for name in ("meter_id", *SOURCE_FIELDS[:2])
        }
        kind = rng.choice(
            ("upsert", "upsert", "upsert", "delete", "delete", "review", "UPSERT", None)
        )
        issued_at = datetime(2023, rng.randint(1, 3), 1)
        rows += [
            row
            | {
                "correction_id": correction_id,
                "change_kind": kind,
                "issued_at": issued_at,
            }
        ] * rng.randint(1, 2)
    return rows


def _generate_export_lines(rng: random.Random) -> list[dict]:
    headers = (
        HEADER,
        HEADER,
        "\ufeff" + HEADER,
        "\ufeff\ufeff" + HEADER,
        HEADER.replace(";", ","),
        HEADER + ";",
    )
    lines = []
    for file_id, header in enumerate(
        (*headers, HEADER.lower(), "", None, "absent", HEADER, HEADER), start=1
    ):
        texts = [header]
        for minute in range(0 if file_id == 2 else 90):
            fields = _fields(
                rng, _START_TIMES[file_id % 5] + timedelta(minutes=3 * minute)
            )
            text = ";".join(fields[name] or "" for name in SOURCE_FIELDS).replace(
                "\n", ""
            )
            corrupt_lines = (
                None,
                "",
                "   ",
                text[:20],
                text + ";7",
                text + text,
                texts[-1],
                HEADER,
                '"logger" #1; \\',
            )
            texts.append(rng.choice(corrupt_lines) if rng.random() < 0.12 else text)
        numbered_lines = list(enumerate(texts, start=1))[header == "absent" :]
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]
    for copy_file_id, max_line_no in ((21, 91), (22, 91), (23, 60)):
        lines += [
            line | {"file_id": copy_file_id}
            for line in lines
            if line["file_id"] == 3 and line["line_no"] <= max_line_no
        ]
    lines.append({"file_id": 20, "line_no": 1, "line_text": "whole;exponent;unused"})
    lines.append({"file_id": 20, "line_no": 2, "line_text": " -3 ;1E2;"})
    rng.shuffle(lines)
    return lines


def random_tree(
    rng: random.Random, max_depth: int, leaf_mean: float, weight: float
) -> Tree:
    """Build an unbalanced tree that stores right subtrees first and whose thresholds often equal reading values."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(Node(leaf_value=leaf_mean + rng.gauss(0, 3)))
        if remaining_depth and rng.random() < 0.9:
            feature = rng.randrange(3)
            threshold = (
                rng.choice((1.0, 3.0, rng.random())),
                rng.randrange(8) / 16,
                20 * rng.random(),
            )[feature]
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = Node(
                feature, threshold, build_subtree(remaining_depth - 1), right
            )
        return node_index

    build_subtree(max_depth)
    return Tree(weight, tuple(nodes))


def _generate_saved_models(rng: random.Random) -> list[dict]:
    rows = []
    for saved_at in _SAVED_AT:
        models = {
            "lr": VoltageModel(
                rng.gauss(230, 1), tuple(rng.gauss(0, 1) for _ in range(3))
            ),
            "rf": VoltageModel(
                trees=tuple(random_tree(rng, 6, 230, 1 / 3) for _ in range(3))
            ),
            "gbt": VoltageModel(
                trees=(
                    random_tree(rng, 0, 230, 1.0),
                    *(random_tree(rng, 3, 0, 0.1),) * 2,
                )
            ),
        }
        for kind, model in models.items():
            rows.append(make_model_row(len(rows) + 1, kind, model, saved_at))
    return rows[:-1]


def write(data_dir: Path, seed: int = 7) -> str:
    """Write the fleet's five tables, three files each, and return the data directory."""
    rng = random.Random(seed)
    readings = _readings(rng)
    export_files = [
        {"file_id": f, "meter_id": f % 3, "announced_at": _START_TIMES[0]}
        for f in (1, *range(1, 12), 30)
    ]
    return write_tables(
        data_dir,
        parts=3,
        meter_readings=readings,
        reading_corrections=_generate_corrections(rng, readings),
        export_files=export_files,
        export_lines=_generate_export_lines(rng),
        saved_models=_generate_saved_models(rng),
    )
