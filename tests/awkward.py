"""Small edge-case tables with hot keys, duplicates, nulls and malformed values.

All names and values, including the deliberately corrupted ones, are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

# The last two values on the next line sort differently by code point than by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "Ana",
    " Ana ",
    "ana",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "null",
    "Ａ",
    "😀",
]
TEXTS += [
    "carriage\rreturn",
    "both\r\nends\n",
    '"',
    '""',
    "#hash",
    "\ttab",
    "e\u0301",
    "é",
    "long " * 2_000,
]

NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1,204",
    "0,45",
    "two",
    "1f",
    "0x10",
    "١٢",
    "\t3",
    "4\n",
]
NUMBERS += [
    "3.7",
    "-3.7",
    " 2 ",
    "+5",
    "5.",
    ".5",
    "1e2",
    "1E-1",
    "-0",
    "400",
    "101",
    "2147483647.9",
    "2147483648",
]

PRICES = [
    None,
    "",
    "$",
    "€90",
    "A$140.00",
    "n/a",
    "NaN",
    "1e999",
    "-$25.00",
    "0",
    "-0",
    "$ 80",
    " $1,234.50 ",
    "1e2",
]

ROUNDS = [
    "Round Robin",
    "RR",
    "group stage",
    "Barrage",
    "Round-Robin",
    "Finals",
    " Finals",
    "Round of 32",
    "",
    None,
]


def generate_tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(7)
    return {
        **_generate_finals_tables(rng),
        **_generate_tour_tables(rng),
        **_generate_listing_tables(rng),
        "listing_lines": _generate_listing_lines(),
    }


def _generate_finals_tables(rng: Random) -> dict[str, list]:
    known_ids = [-(2**63), -4, 0, 2**63 - 1, *range(10, 70)]
    id_pool = [*known_ids[:24], 900, 901]
    stages = ["G1", "G1", "G2", "G2", "S", "F", "B", "g1", " F", None]

    def make_match(event: int, winner: int, loser: int) -> tuple:
        return (
            event,
            winner,
            loser,
            rng.choice(stages),
            rng.choice([0, 1, 1, 5, 11, -2, 2**31 - 1]),
            1,
        )

    hot_key_rows = [
        make_match(1, rng.choice(id_pool), rng.choice(id_pool)) for _ in range(120)
    ]
    duplicates = [(2, 10, 11, "G1", 1, 1)] * 120
    small_events = [
        make_match(rng.randrange(3, 15), *rng.choices(id_pool, k=2)) for _ in range(80)
    ]
    chain = [make_match(20 + player, player, player + 1) for player in range(35, 60)]
    edge_cases = [
        make_match(200, 900, 901),
        make_match(201, 62, 62),
        make_match(202, 900, 63),
        (203, 64, 65, "F", -1, 1),
    ]
    return {
        "finals_players": [
            (player, rng.choice(TEXTS), rng.choice(["QRA", None]))
            for player in known_ids
        ],
        "finals_matches": hot_key_rows + duplicates + small_events + chain + edge_cases,
    }


def _generate_tour_tables(rng: Random) -> dict[str, list]:
    known_ids = ["", "Zed", "Ａ", "😀", *(f"p{number:02d}" for number in range(60))]
    id_pool = [*known_ids[:30], None, "bye", "P01", " p01"]
    birthdates = [
        "1990.05.01",
        "2000.02.29",
        "1900.02.29",
        "1990.02.30",
        "1990-05-01",
        " 1990.05.01",
        "1990.05.01\n",
    ]
    birthdates += [
        "1990.5.1",
        "0000.01.01",
        "0001.01.01",
        "1582.10.10",
        "9999.12.31",
        "unknown",
        "",
        None,
    ]
    profiles = [
        (
            player,
            *rng.choices(TEXTS, k=2),
            birthdates[index % len(birthdates)],
            TEXTS[index % len(TEXTS)],
            rng.choice(TEXTS),
        )
        for index, player in enumerate(known_ids)
    ]

    tournament_names = {
        1: {
            2020: "Velmorra Tour Finals",
            2021: "Velmorra Tour Finals",
            2022: "Velmorra Finals",
        },
        2: {2020: "Quillmark Open", 2021: "Quillmark Masters"},
        3: {2020: "Quillmark Open"},
        4: {2020: "North Masters", 2021: "North Masters", 2022: "North Open"},
        5: {2021: "North Masters", 2024: "Postmasters Cup"},
        6: {2020: "Jubilee 1500 (Suspended)", 2021: None},
        7: {2020: None},
        8: {2020: 'The "Grand Slam", Unplayed'},
    }
    tournament_types = [
        "Grand Slam",
        "Masters 1000",
        "Tour 500",
        "MASTERS",
        "Tour 250",
        None,
    ]
    calendar = [
        (
            rng.choice(tournament_types),
            name,
            tourn_id,
            rng.choice(TEXTS),
            year,
            rng.choice(["Hard", "hard", "", None]),
        )
        for tourn_id, editions in tournament_names.items()
        for year, name in editions.items()
    ]

    def make_match(
        match_id: int,
        tourn_id: int | None,
        season: int | None,
        round_name: str | None,
        *players: str,
    ) -> tuple:
        event_time = datetime(
            rng.choice([2020, 2021]),
            *rng.choice([(12, 31, 23), (9, 26, 12), (4, 4, 2)]),
        )
        delay = timedelta(
            hours=rng.choice([0, 24, 24, 900]), microseconds=rng.choice([0, 1])
        )
        played_at = rng.choice([event_time] * 9 + [None])
        round_order = rng.choice([1, 2, 3, None])
        return (
            match_id,
            tourn_id,
            season,
            round_name,
            round_order,
            *players,
            rng.choice(TEXTS),
            played_at,
            event_time + delay,
        )

    seasons = [2020, 2020, 2021, 2021, 2022, 2024, 2**31 - 1, None]
    random_matches = [
        make_match(
            rng.randrange(200),
            rng.choice([2, 2, 3, 4, 4, 5, 6, 7, 99, None]),
            rng.choice(seasons),
            rng.choice(ROUNDS),
            *rng.choices(id_pool, k=2),
        )
        for _ in range(260)
    ]
    group_matches = [
        make_match(
            300 + index,
            1,
            rng.choice([2020, 2021]),
            rng.choice(ROUNDS),
            *rng.choices(group, k=2),
        )
        for index, group in enumerate(
            [known_ids[start : start + 4] + ["bye"] for start in range(0, 32, 4)] * 12
        )
    ]
    chain = [
        make_match(
            500 + index, 7, 2020, "Challenge", known_ids[index], known_ids[index + 1]
        )
        for index in range(36, 58)
    ]
    unique_versions = {
        (row[0], row[-1]): row for row in random_matches + group_matches + chain
    }
    duplicates = [make_match(999, 4, 2020, "Finals", "p01", "p02")] * 180
    return {
        "player_overviews": profiles,
        "tournaments": calendar,
        "match_scores": [*unique_versions.values(), *duplicates],
    }


def _generate_listing_tables(rng: Random) -> dict[str, list]:
    def make_listing(listing_id: int, neighbourhoods: list[str | None]) -> dict:
        return {
            "id": listing_id,
            "name": rng.choice(TEXTS),
            "host_id": rng.choice([None, 7, -1, 2**40]),
            "host_name": rng.choice(TEXTS),
            "neighbourhood": rng.choice(neighbourhoods),
            "room_type": rng.choice(
                ["Entire home", "Entire home", "Private room", "private room", "", None]
            ),
            "price": rng.choice(
                [rng.choice(PRICES), "$85.00", f"{rng.uniform(20, 400):.2f}", "120"]
            ),
            "minimum_nights": rng.choice(NUMBERS),
            "number_of_reviews": rng.choice(NUMBERS),
            "reviews_per_month": rng.choice(NUMBERS),
            "calculated_host_listings_count": rng.choice(NUMBERS),
            "availability_365": rng.choice([None, 0, 12, 365, -1]),
            "latitude": rng.choice(["36.5", "36.5", "north"]),
            "longitude": rng.choice([None, "44.7 W"]),
        }

    neighbourhoods = ["Harbour"] * 5 + [
        "harbour",
        "Harbour ",
        "",
        "__unknown",
        "it's",
        "e\u0301",
        "é",
        None,
    ]
    tied = [
        {**make_listing(-number, [name]), "room_type": "", "price": "50"}
        for number, name in ((1, "😀"), (2, "Ａ"))
    ]
    snapshot = [
        make_listing(listing_id, neighbourhoods) for listing_id in range(400)
    ] + tied
    updates = [
        make_listing(listing_id, [*neighbourhoods, "Newtown", "😀"])
        for listing_id in range(360, 480)
    ] + snapshot[:3]
    return {"listings": snapshot, "listing_updates": updates}


def _generate_listing_lines() -> list[tuple]:
    files = {
        "plain.csv": [
            "id,name,host_id,price,availability_365",
            '1,"Loft, ""The Lantern""",7,"$1,200",30',
            '"2","",+8,, 5',
            "-3, spaced ,9223372036854775808,9,2147483648",
            "",
            " ",
            "4,too,few",
            "5,one,too,many,fields,here",
            '6,stray "quote",7,9,1',
            '7,"opened and never closed,7,9,1',
            '8,"closed"late,7,9,1',
            ",no id,7,9,1",
            "9.0,not an integer,7,9,1",
            '10,"' + '""long"", ' * 20_000 + '",7,9,1',
            '11,"""",7,\\,1',
            *["12,copy,7,9,1"] * 40,
        ],
        "reordered.csv": [
            'room_type,"id",name,name,,Price',
            "Shared room,20,first,second,x,1",
            "a,b,c,d,e,f",
        ],
        "types.csv": [
            "small,large,huge,decimal,padded,day,bad_day,mixed,blank",
            "+1,1,1,1,1,2020-02-29,2020-02-29,1,",
            '-2147483648,2147483648,9223372036854775808,.5e3, 2,0001-01-01,2021-02-29,2020-01-01,""',
        ],
        "broken_header.csv": ['id,"name', "30,lost"],
        "only_header.csv": ["unused"],
        "blank_header.csv": ["", "31"],
    }
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return [*rows, ("no_header.csv", 2, "40,orphan")]
