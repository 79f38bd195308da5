"""Random test feeds sampled from small pools of values, many of them edge cases.

All data is synthetic, including the corrupted text.
"""

import json
from datetime import datetime, timedelta
from random import Random

from storepulse.operators.strict import DRIFTED_COLUMN_MAPPING

NAN, INFINITY = float("nan"), float("inf")

APP_IDS = [
    *(f"app.{n}" for n in range(12)),
    "app.0",
    "app.0",
    "APP.1",
    "app.1 ",
    "",
    "NULL",
    '#é,"\n',
    "😀",
    "～",
    None,
]
UNLISTED_APP_IDS = ["gone.1", "gone.2"]
USERS = [
    *(f"user {n}" for n in range(70)),
    "Anonymous",
    "anonymous",
    "None",
    "",
    " ",
    None,
]
TITLES = [
    "Notes",
    "notes",
    'Plan, "Pro"',
    " padded ",
    "",
    "NULL",
    "メモ",
    "two\r\nlines",
    None,
]
DEVELOPERS = [*(f"Dev {n}" for n in range(9)), "dev 0", "Dev 0 ", "", None]
GENRES = [
    ("Tools", "TOOLS"),
    ("Utilities", "TOOLS"),
    (None, "TOOLS"),
    ("Study", "STUDY"),
    ("Odd", "unknown"),
    ("No id", None),
]
PRICES = [0.0, 0.0, 0.99, 1.0005, 1.0014, -1.0, NAN, INFINITY, None]
TEXTS = [
    "Great app, love it",
    "not good",
    "good good bad",
    "DEBUG the async crash",
    "slow but nice and clean",
    "bad sync, bad sync",
    "Stürzt ab",
    "HİÇ AÇILMIYOR",
    "заметки пропали",
    "👎",
    "",
    " \t",
    "\u00a0",
    "NULL",
    "None",
    'say "hi",\r\nthen\rgo\\',
    "\\",
    '"',
    " edges ",
    "worst " * 3000 + "great",
    None,
]
NUMBERS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "1",
    "2",
    "5",
    " 4\t",
    "+4",
    "3.5",
    ".5e1",
    "5.",
    "5.01",
    "0",
    "-2.7",
    "4d",
    "4,5",
    "0x4",
    "٤",
    "inf",
    "NaN",
    "1e999",
    "9223372036854775808",
    "four",
    "",
    "NULL",
    None,
]
INSTALL_LABELS = [
    "10,000+",
    " 1,000+ ",
    "2.5m",
    "4.1M",
    "5B+",
    "1.2K fans",
    "10 000+",
    "-7",
    "8.6",
    "1e3",
    ".5",
    "5 +",
    "5KK",
    "99999999999B",
    "9" * 25,
    "not shown",
    "",
    None,
]
HISTOGRAMS = [
    [1, 2, 3, 4, 5],
    [5, 0, 0, 0, 1],
    [0] * 5,
    [1, 2, 3],
    [1, None, 3, 4, 5],
    [-1, 2, 3, 4, 7],
    [],
    None,
]
VERSIONS = [
    "1",
    "1.0",
    "1.00",
    "01.0",
    "1.9",
    "1.10",
    "2.0.1",
    "1.2 ",
    "1..2",
    "1.2\n",
    "1234567890",
    "v3",
    "",
    None,
]

CRAWL_TIMES = [
    datetime(2024, 12, 1),
    datetime(2024, 12, 31),
    datetime(2025, 1, 2, 6),
    datetime(2025, 7, 1),
    datetime(2025, 10, 25),
]
BOUNDARY_TIMES = [
    datetime(2025, 1, 1),
    datetime(2025, 1, 30),
    datetime(2025, 7, 1),
    datetime(2025, 11, 1),
]


def _random_boundary_time(rng: Random) -> datetime:
    """Return a timestamp near, and often exactly on, a day, period or load boundary."""
    offset = timedelta(
        days=rng.choice([-30, -14, -1, 0, 0, 0, 0, 7]),
        hours=rng.choice([-6, 0, 0, 6, 12, 19]),
    )
    return (
        rng.choice(BOUNDARY_TIMES)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    )


def _random_iso_text(rng: Random, timestamp: datetime) -> str | None:
    text = timestamp.isoformat()
    variants = [
        f"{text}Z",
        f"{text}+05:30",
        f"{text}-08:00",
        f" {text}\t",
        timestamp.isoformat(" "),
        text[:10],
        text[:16],
        f"{text[:19]}.123456789",
        f"{text} UTC",
        "2025-02-30T10:00:00",
        "2025-01-01T24:00:00",
        "2025-1-5 8:0:0",
        "1969-12-31T23:59:59.5",
        "soon",
        "",
        None,
    ]
    return text if rng.random() < 0.7 else rng.choice(variants)


def _random_delivery_time(rng: Random) -> str | None:
    timestamp = _random_boundary_time(rng)
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%Y/%m/%d %H:%M",
        " %Y/%m/%d %H:%M\n",
        "%Y-2-5 8:0:0",
        "%Y/%m/%d %H:%M:%S",
        "%Y-%m-%d %H:%M",
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S+00:00",
        "%Y-02-30 08:00:00",
        "%Y-%m-%d 24:00:00",
        "NULL",
    ]
    return rng.choice([*map(timestamp.strftime, formats), None])


def _random_review_id(rng: Random) -> str | None:
    return (
        f"r{rng.randrange(700)}"
        if rng.random() < 0.95
        else rng.choice(["", "NA", "R1", None])
    )


def _random_review(rng: Random) -> dict:
    timestamp = _random_boundary_time(rng)
    delay = timedelta(
        days=rng.choice([-1, 0, 0, 0, 7, 200]), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "reviewId": _random_review_id(rng),
        "app_id": rng.choice(APP_IDS + UNLISTED_APP_IDS + ["app.0"] * 8),
        "app_name": rng.choice(TITLES),
        "userName": rng.choice(USERS),
        "score": rng.choice([1, 1, 2, 3, 4, 5, 5, 5, 0, 6, None]),
        "content": rng.choice(TEXTS),
        "thumbsUpCount": rng.choice([0, 0, 1, 7, -3, None]),
        "reviewCreatedVersion": rng.choice(VERSIONS),
        "at": _random_iso_text(rng, timestamp),
        "landed_at": timestamp + delay,
    }


def _random_app(rng: Random) -> dict:
    genre, genre_id = rng.choice(GENRES)
    categories = [
        {"name": "Tools", "id": "TOOLS"},
        {"name": "tools", "id": None},
        {"name": "", "id": ""},
        {"name": None, "id": None},
        None,
    ]
    return {
        "appId": rng.choice([*APP_IDS, "unreviewed"]),
        "title": rng.choice(TITLES),
        "developer": rng.choice(DEVELOPERS),
        "developerId": rng.choice(["d1", "", None]),
        "developerEmail": rng.choice(
            [
                f"{rng.randrange(40)}@mail.example",
                " 1@MAIL.example\t",
                "same",
                " ",
                "",
                None,
                None,
            ]
        ),
        "developerWebsite": rng.choice(
            [f"https://{rng.randrange(40)}.example", "", None]
        ),
        "genre": genre,
        "genreId": genre_id,
        "free": rng.choice([True, False, None]),
        "price": rng.choice(PRICES),
        "score": rng.choice([4.830139, 4.0005, 3.5625, NAN, -INFINITY, None]),
        "ratings": rng.choice([15, 6, 0, None]),
        "installs": rng.choice(INSTALL_LABELS),
        "minInstalls": rng.choice([0, 1000, None]),
        "realInstalls": rng.choice([999, 1000, 5_000_000_000, None]),
        "histogram": rng.choice(HISTOGRAMS),
        "categories": rng.choice([rng.choices(categories, k=rng.randrange(5)), None]),
    }


def _random_crawl(rng: Random, crawled_at: datetime) -> dict:
    def default_or_random(default, alternatives):
        return default if rng.random() < 0.8 else rng.choice(alternatives)

    return {
        "crawled_at": crawled_at,
        "appId": rng.choice(APP_IDS),
        "title": default_or_random("Notes", TITLES),
        "developer": default_or_random(None, DEVELOPERS),
        "genre": default_or_random("Tools", ["tools", None]),
        "free": rng.choice([True, False, None]),
        "price": rng.choice([1.0005] * 6 + PRICES),
        "score": rng.choice([4.830139, 3.0, NAN, None]),
    }


def _random_pages(rng: Random) -> list[dict]:
    def random_page_review():
        review = _random_review(rng)
        fields = {
            name: review[name]
            for name in ("reviewId", "userName", "score", "content", "thumbsUpCount")
        }
        timestamp = _random_boundary_time(rng) + timedelta(days=rng.randrange(20))
        return rng.choice([{**fields, "at": timestamp}] * 6 + [fields, {}, None])

    pages = [
        {
            "page_id": page_id,
            "fetch_id": rng.randrange(2),
            "app_id": rng.choice([*filter(None, APP_IDS), *UNLISTED_APP_IDS]),
            "page_no": rng.choice([0, 1, 1, 2, 2, 4]),
            "fetched_at": datetime(2026, 1, 1),
            "next_token": rng.choice(["next", "", None]),
            "reviews": rng.choice(
                [[random_page_review() for _ in range(rng.randrange(9))]] * 5 + [None]
            ),
        }
        for page_id in range(80)
    ]
    return pages + rng.sample(pages, 8)


def _random_json_files(
    rng: Random, record_factory, optional_keys: list[str], loose_keys: list[str]
) -> list[dict]:
    mixed_type_values = [*NUMBERS, 4, -7, 2.7, 5.0, 1e30, True, [4], {"n": 4}]
    malformed_lines = [
        '{"cut": ',
        '{"a": 1}{"a": 2}',
        '{"a": 1} x',
        '{"a": 1},5',
        '{"a": 1}]',
        "[]",
        "[{}]",
        "null",
        "4",
        "{'a': 1}",
        "\u00a0",
    ]
    rows = []
    for file_number in range(40):
        omitted_keys = [key for key in optional_keys if rng.random() < 0.5]
        lines = ["", " \t", "{}"]
        for _ in range(6):
            record = {
                key: value
                for key, value in record_factory().items()
                if key not in omitted_keys and rng.random() < 0.9
            }
            record = {
                key: None if value in (NAN, INFINITY, -INFINITY) else value
                for key, value in record.items()
            }
            record.update(
                {
                    key: rng.choice(mixed_type_values)
                    for key in loose_keys
                    if key in record and rng.random() < 0.4
                }
            )
            text = json.dumps(record, ensure_ascii=rng.random() < 0.5, default=str)
            lines.append(rng.choice([text, text, f" \v{text}\r"]))
        lines += malformed_lines[file_number : file_number + 1]
        rows += [
            {"file_name": f"file-{file_number:02d}.jsonl", "line": line}
            for line in rng.sample(lines, len(lines))
        ]
    return rows


def _random_delivered_review(rng: Random) -> dict:
    review = _random_review(rng)
    return {
        **{
            name: review[name]
            for name in ("app_id", "app_name", "reviewId", "userName", "content")
        },
        "score": rng.choice(NUMBERS),
        "thumbsUpCount": rng.choice(NUMBERS),
        "at": _random_delivery_time(rng),
    }


def _random_catalog_line(rng: Random) -> str:
    def random_field(values):
        text = (rng.choice(values) or "").replace("\r", "").replace("\n", "")
        needs_quotes = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < (0.9 if needs_quotes else 0.2)
            else text
        )

    ids = [*APP_IDS, "gone.1", *(f"new.{n}" for n in range(40))]
    prices = ["0", "$0.99", "$ 2", "$1,049.00", "Free", None]
    line = ",".join(
        map(
            random_field,
            [
                ids,
                TITLES,
                DEVELOPERS,
                NUMBERS,
                NUMBERS,
                INSTALL_LABELS,
                ["Tools", None],
                prices,
            ],
        )
    )
    return rng.choice(
        [line] * 8
        + [
            f"{line},",
            f'"{line}',
            f'"x" {line}',
            line.rsplit(",", 3)[0],
            ",",
            "",
            " \t",
        ]
    )


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate the ordered rows of every feed, keyed by feed name."""
    rng = Random(seed)
    batch_rows = [
        {"file_name": f"batch-{n // 100}.csv", **_random_delivered_review(rng)}
        for n in range(700)
    ]
    drifted_rows = [_random_delivered_review(rng) for _ in range(400)]
    return {
        "raw_reviews": [_random_review(rng) for _ in range(1200)],
        "raw_apps": [_random_app(rng) for _ in range(60)],
        "review_pages": _random_pages(rng),
        "app_crawls": [
            _random_crawl(rng, crawled_at)
            for crawled_at in CRAWL_TIMES
            for _ in range(30)
        ],
        "sentiment_labels": [
            {
                "line_no": 3 * n,
                "sentiment": rng.choice(["positive", "negative", "Neutral", None]),
            }
            for n in range(500)
        ],
        "app_json_lines": _random_json_files(
            rng,
            lambda: {**_random_app(rng), "app_id": rng.choice(APP_IDS)},
            optional_keys=[
                "appId",
                "realInstalls",
                "minInstalls",
                "installs",
                "free",
                "price",
            ],
            loose_keys=[
                "score",
                "ratings",
                "price",
                "installs",
                "minInstalls",
                "realInstalls",
                "free",
            ],
        ),
        "review_json_lines": _random_json_files(
            rng,
            lambda: {**_random_review(rng), "Score": 1},
            optional_keys=["score", "app_name"],
            loose_keys=["score", "thumbsUpCount", "at"],
        ),
        "review_batches": [
            *batch_rows,
            {**batch_rows[0], "file_name": "only-a-copy.csv"},
        ],
        "drifted_reviews": [
            {
                drifted: row[standard]
                for drifted, standard in DRIFTED_COLUMN_MAPPING.items()
            }
            for row in drifted_rows + drifted_rows[:20]
        ],
        "catalog_update_lines": [
            {"line": _random_catalog_line(rng)} for _ in range(150)
        ],
    }
