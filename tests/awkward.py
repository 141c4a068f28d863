"""Small input tables of edge cases and malformed rows. All data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    EXPORT_DATE,
    CAPTURED_AT,
    make_archive,
    device,
    make_manifest_page,
    raw_row,
    make_report,
    partition_url,
    make_zip,
)
from vigilake.names import DESCRIPTION_TEXT_TYPE, EVENTS
from vigilake.operators.classify import TAXONOMIES

MISSING = object()
WEEK = timedelta(days=7)

# Partition IDs that must round-trip through a directory name.
PARTITIONS = [
    "2024q1-0001",
    "2024q1-0002",
    "2015q4-0001",
    "all_other-0001",
    "007",
    "a b/c=%:*",
    "",
]

PHRASES = [
    "THE SEAL WAS LEAKING.",
    "the patient died on (B)(6).",
    "No leak or crack (b) (4).",
    "DEVICE MIGRATION after 3 weeks,\nerror code e7.",
    "Gehäuse 装置 😟 pilot A1, lot #b22.",
    "urgent surgery; battery died",
    "-- . . . . . . . . . . . --",
    "",
]
NAMES = ["ALPHA", "alpha", "BETA ", "Ärzte", "😟", "￮", "UNK", "", None, MISSING]
KINDS = [
    "Infusion Pump",
    "INSULIN PUMP",
    "coronary stent",
    "SURGICAL STAPLER",
    "STENT",
    None,
]


def _drop_missing_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not MISSING}


def _random_report(rng: random.Random, key: str | None) -> dict:
    choice = rng.choice

    def random_array(factory, max_size: int):
        if rng.random() < 0.15:
            return choice([MISSING, None, "", 7, {"text": "no list"}, []])
        invalid = [None, "stray", 3, ["nested"]]
        return [
            factory() if rng.random() < 0.9 else choice(invalid)
            for _ in range(rng.randint(1, max_size))
        ]

    def random_date():
        if rng.random() < 0.15:
            return choice(
                [MISSING, None, "", "20230230", "2023011", "20240101\n", 20250102]
            )
        return choice(
            ["20230630", "20230701", "20250301", "20250315", "20260630", "19920229"]
        )

    def random_codes():
        return random_array(
            lambda: choice([" Death ", "Other", "", ["Burn", ["deep"], None], "é😟"]), 3
        )

    def random_device() -> dict:
        openfda = {
            "device_class": choice(["3", 3, ""]),
            "medical_specialty_description": choice(KINDS),
        }
        return _drop_missing_fields(
            device_sequence_number=choice(["1", "2", "10", 1, "", None]),
            brand_name=choice(NAMES),
            generic_name=choice(KINDS),
            manufacturer_d_name=choice(NAMES),
            lot_number=choice(NAMES),
            device_report_product_code=choice(["AAA", "AAA", "BBB", "", MISSING]),
            openfda=choice(
                [openfda, openfda, {"medical_specialty_description": "Unknown"}, "", []]
            ),
        )

    def random_patient() -> dict:
        return _drop_missing_fields(
            patient_sequence_number=choice(["1", 2, MISSING]),
            patient_sex=choice(["Male", "Female", "female", "", None, MISSING]),
            patient_problems=random_codes(),
            sequence_number_outcome=random_codes(),
        )

    def random_segment() -> dict:
        text = " ".join(rng.choices(PHRASES, k=rng.randint(1, 4)))
        return _drop_missing_fields(
            mdr_text_key=choice([str(rng.randrange(400))] * 9 + [None]),
            text_type_code=choice([DESCRIPTION_TEXT_TYPE] * 4 + ["Note", "", MISSING]),
            text=choice([text] * 12 + [None, MISSING]),
        )

    return _drop_missing_fields(
        mdr_report_key=key,
        report_number=choice(["R-1", "R-2", "", MISSING]),
        event_type=choice(
            ["Death", "Injury", *["Malfunction"] * 3, "death", "", None, True]
        ),
        report_source_code=choice(["Maker", "(blank)", "", {"a": [1, "b"]}, MISSING]),
        manufacturer_name=choice(NAMES),
        number_devices_in_event=choice(
            [" 2 ", "-2.5", "+.5", "3.", "1e3", "NI", "9" * 30, 4]
        ),
        date_received=random_date(),
        date_of_event=random_date(),
        source_type=random_array(lambda: choice(["Foreign", ""]), 3),
        product_problems=random_array(lambda: choice(["Leak", "Crack", "LEAK", ""]), 4),
        device=random_array(random_device, 3),
        patient=random_array(random_patient, 2),
        mdr_text=random_array(random_segment, 3),
    )


def _build_raw_rows(rng: random.Random) -> list[dict]:
    keys = [
        rng.choice([str(rng.randrange(150))] * 6 + ["hot", "hot", None])
        for _ in range(180)
    ]
    rows = [
        raw_row(_random_report(rng, key), rng.choice(PARTITIONS)) for key in [*keys, ""]
    ]
    invalid_payloads = [
        "",
        "null",
        "17",
        '"text"',
        '[{"event_type":"Death"}]',
        '{"event_type":"Dea',
    ]
    rows += [
        raw_row(text, report_key=f"odd{i}") for i, text in enumerate(invalid_payloads)
    ]
    linked_reports = [
        make_report(f"c{n}", device=[device(f"L{n}"), device(f"L{n + 1}")])
        for n in range(12)
    ]
    long_report = make_report(
        "long", ("long", "filler word " * 900 + "device migration, lot z9")
    )
    return [*rows, *rows[:5], *map(raw_row, [*linked_reports, long_report])]


def _build_archives(
    rng: random.Random, raw_rows: list[dict]
) -> dict[str, tuple[int, bytes | None]]:
    def get_reports(partition: str) -> list:
        rows = [row for row in raw_rows if row["_partition"] == partition]
        return [
            json.loads(row["payload"])
            for row in rows
            if row["payload"].startswith('{"mdr')
        ]

    amended = [
        {**report, "report_number": "R-9"} for report in get_reports(PARTITIONS[0])[:3]
    ]
    changed = [
        *amended,
        *get_reports(PARTITIONS[0])[6:],
        _random_report(rng, "new"),
        None,
        "stray",
    ]
    valid_json = json.dumps(
        {"results": get_reports("007"), "meta": {"results": []}}, ensure_ascii=False
    )
    return {
        partition_url(PARTITIONS[0]): (
            200,
            make_archive(changed, indent=2, sort_keys=True),
        ),
        partition_url(PARTITIONS[1]): (200, make_archive([])),
        partition_url(PARTITIONS[2]): (
            200,
            make_archive(get_reports(PARTITIONS[2]))[:-30],
        ),
        partition_url(PARTITIONS[3]): (
            200,
            make_zip({"a.json": '{"results": [{"a": 1}, {"b": ]}'}),
        ),
        "https://bulk.example/007.json.zip": (
            302,
            make_zip({"x": "", "A.JSON": valid_json, "b.json": ""}),
        ),
        "https://bulk.example/folder/": (
            200,
            make_archive([_random_report(rng, "nameless")]),
        ),
        partition_url("2021q1-0001"): (200, make_zip({"notice.txt": "rebuilding"})),
        partition_url("2022q1-0001"): (500, make_archive([make_report("unseen")])),
        partition_url("2022q2-0001"): (200, None),
        partition_url("2023q1-0001"): (
            200,
            make_zip({"a.json": '{"results": {"not": "a list"}}'}),
        ),
        partition_url("1999q1-0001"): (200, make_archive([make_report("unlisted")])),
    }


def _build_manifest_pages(urls: list[str]) -> list[dict]:
    counts = [3, 0, None, 9, 25, 1, 1, 1, 1, 0]
    entries = [{"file": url, "records": count} for url, count in zip(urls, counts)]
    edge_cases = [
        None,
        "stray",
        {"records": 4},
        {"file": partition_url("2025q1-0001")},
        {"file": urls[0]},
    ]
    return [
        make_manifest_page(entries[:4], 1, CAPTURED_AT - 3 * WEEK, total=900),
        {"page_id": 2, "captured_at": CAPTURED_AT - 2 * WEEK, "raw_manifest": "<html>"},
        make_manifest_page(
            [{"file": urls[0], "records": 8}, {"file": urls[-1]}], 3, CAPTURED_AT - WEEK
        ),
        make_manifest_page(entries[:5], -4, total=37),
        make_manifest_page([*entries[5:], *edge_cases], 2**40, total=4),
        make_manifest_page(
            [{"file": partition_url("2025q2-0001")}], 5, export="soon", total=None
        ),
        {
            "page_id": 6,
            "captured_at": CAPTURED_AT,
            "raw_manifest": '{"results": {"device": []}}',
        },
    ]


def _build_staged_lines(rng: random.Random) -> list[dict]:
    def make_lines(*keys: str | None) -> list[str]:
        return [json.dumps(_random_report(rng, key)) for key in keys]

    duplicates = make_lines("twice") * 2
    deliveries = {
        (PARTITIONS[0], 0): [
            *make_lines("1", "hot", None),
            "  ",
            '{\r\n"mdr_report_key": 5}',
            *duplicates,
        ],
        (PARTITIONS[0], 1): [*make_lines("2"), '{"mdr_report_key": "3"} trailing'],
        (PARTITIONS[1], 0): make_lines("4"),
        (PARTITIONS[1], 1): [""],
        (PARTITIONS[2], 0): ["[{}]"],
        (PARTITIONS[3], 0): ["{}", "\t"],
        (PARTITIONS[4], 0): ["{}{}"],
        (PARTITIONS[5], 0): make_lines("7", "8"),
        (PARTITIONS[6], 0): ["{}"],
        ("2030q1-0001", 0): [" "],
        ("2030q1-0002", 0): make_lines("9"),
    }
    return [
        {
            "partition_id": partition,
            "export_date": EXPORT_DATE + week_offset * WEEK,
            "src_file": ["", "a b.zip"][line_no % 2],
            "line_no": line_no,
            "line_text": text,
        }
        for (partition, week_offset), texts in deliveries.items()
        for line_no, text in enumerate(texts, start=1)
    ]


def _ledger_row(partition: str, status: str, records: int, **overrides) -> dict:
    return {
        "partition_id": partition,
        "file_url": "https://bulk.example/old.zip",
        "manifest_records": records,
        "loaded_records": records,
        "export_date": EXPORT_DATE,
        "status": status,
        "error_message": "earlier error" if status == "FAILED" else None,
        "load_ts": CAPTURED_AT,
        **overrides,
    }


def _random_vectors(rng: random.Random, count: int) -> list:
    valid_vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(count // 2)]
    edge_cases = [None, [], [1.0], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64]
    edge_cases += [[float("-inf")] + [1.0] * 63, [1e30] * 64, [1e-30] * 64]
    return [*edge_cases, *rng.choices(valid_vectors, k=count - len(edge_cases))]


def _build_search_requests(rng: random.Random) -> list[dict]:
    def make_filters(*pairs) -> list:
        return [
            pair and {"attribute_name": pair[0], "wanted": pair[1]} for pair in pairs
        ]

    texts = [
        "seal LEAKING seal",
        "gehäuse 装置",
        None,
        "",
        "unheard",
        "the",
        "battery died",
    ]
    filters = [
        None,
        [],
        make_filters(
            ("event_type", "Death"),
            ("event_type", "Injury"),
            ("redaction_flag", "true"),
        ),
        make_filters(("report_year", "2025"), ("report_year", None)),
        make_filters(("brand_name", "")),
        make_filters(("product_code", None)),
        make_filters(("narrative_text", PHRASES[0])),
        make_filters((None, "x")),
        make_filters(None, ("event_type", "Death")),
    ]
    return [
        {
            "request_id": i - 3,
            "query_text": texts[i % len(texts)],
            "filters": filters[i % len(filters)],
            "embedding": vector,
        }
        for i, vector in enumerate(_random_vectors(rng, 24))
    ]


def _build_label_cues() -> list[dict]:
    mode, severity = TAXONOMIES
    rows = [
        ("leak", mode, "Material or Component Failure", 2),
        ("leak", mode, "Material or Component Failure", 2),
        ("LEAK", mode, "Material or Component Failure", 1),
        ("no leak", mode, "Material or Component Failure", -3),
        ("migration", mode, "Patient Injury", 3),
        ("GEHÄUSE", mode, "Use Error", 3),
        (". . .", mode, "No Clear Failure", 4),
        ("seal", mode, "Death", 9),
        ("seal", mode, None, 9),
        (None, mode, "Use Error", 9),
        ("seal", None, "Use Error", 9),
        ("died", severity, "Death", 2),
        ("battery died", severity, "Death", -2),
        ("urgent", severity, "Serious Injury", 2),
        ("urgent", severity, "Unclear", None),
        ("", severity, "Malfunction Only", 1),
    ]
    return [dict(zip(("cue", "taxonomy", "label_name", "weight"), row)) for row in rows]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all input tables."""
    rng = random.Random(seed)
    choice = rng.choice
    raw_rows = _build_raw_rows(rng)
    archives = _build_archives(rng, raw_rows)
    outcomes = [
        _ledger_row(
            choice(PARTITIONS), choice(["LOADED", "FAILED", "loaded"]), i, **overrides
        )
        for i in range(14)
        for overrides in [
            {"outcome_id": i - 5, "load_ts": choice([CAPTURED_AT, CAPTURED_AT - WEEK])}
        ]
    ]
    outcomes.append(_ledger_row("no rows", "LOADED", 0, outcome_id=99))
    return {
        "raw_device_event": raw_rows,
        "manifest_pages": _build_manifest_pages(list(archives)),
        "report_archives": [
            {"file_url": url, "http_status": status, "content": content}
            for url, (status, content) in archives.items()
        ],
        "staged_lines": _build_staged_lines(rng),
        "load_control": [
            _ledger_row(PARTITIONS[0], "LOADED", 3, load_ts=datetime(2099, 1, 1)),
            _ledger_row(PARTITIONS[1], "LOADED", 0, export_date=date(2026, 7, 27)),
            _ledger_row(PARTITIONS[2], "LOADED", 0),
            _ledger_row(PARTITIONS[3], "FAILED", 9),
            _ledger_row(PARTITIONS[4], "loaded", 25),
            _ledger_row(PARTITIONS[5], "LOADED", 1),
        ],
        "load_outcomes": [*outcomes, *outcomes[:3]],
        "event_enrichment": [
            {
                "mdr_text_key": choice(
                    [str(rng.randrange(450)), str(rng.randrange(40)), None]
                ),
                "mdr_report_key": choice(["1", "2", None]),
                **{
                    name: choice([*labels, "Other", None])
                    for name, labels in TAXONOMIES.items()
                },
                "enriched_at": choice([datetime(2026, 5, 31), datetime(2026, 6, 1)]),
            }
            for _ in range(200)
        ],
        "narrative_embeddings": [
            {"mdr_text_key": str(key), "embedding": vector}
            for key, vector in enumerate(_random_vectors(rng, 100) * 3)
        ],
        "search_requests": _build_search_requests(rng),
        "label_cues": _build_label_cues(),
        "monitor_results": [
            {
                "measurement_time": datetime(2026, 7, choice([20, 25, 26, 27, 28]), 14),
                "table_name": choice([EVENTS, EVENTS, EVENTS.upper()]),
                "metric_name": choice(["row_count", "null_count"]),
                "column_name": choice([None, "event_type", ""]),
                "metric_value": choice([None, rng.randrange(99)]),
            }
            for _ in range(90)
        ],
    }
