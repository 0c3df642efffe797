"""Small versions of all input tables, with many nulls, ties, duplicates and extreme values.

All rows, including the corrupted text, are synthetic test data.
"""

import random
from datetime import datetime, timezone

from tests.support import NAN

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NEW_YEAR_EPOCH = 1_704_067_200
SECONDS_PER_DAY = 86_400

GENRES = ["Drama", "Comedy", "Kids' Tale", "Sci-Fi"]
USER_IDS = [*range(60), -1, 2**40, LARGEST, SMALLEST]
MOVIE_IDS = [*range(36), -1, 2**40, LARGEST, SMALLEST]
GUEST_USER_ID = 7

EDGE_CASE_RATINGS = [None, NAN, -1.0, 0.0, 0.5, 1.5, 4.5, 5.5, 10.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1,
    4_102_444_799,
    4_102_444_800,
    NEW_YEAR_EPOCH * 1000,
    LARGEST,
    SMALLEST,
]
TITLES = [
    *(
        None,
        "",
        "   ",
        "(1999)",
        " (1999) ",
        "No Year",
        "Half (19??)",
        "Twice (1990) (2001)",
    ),
    *(
        "Early (1990) Cut",
        "Tab (1999)\t",
        "Break (1999)\n",
        "Digits (١٩٩٩)",
        "Zero (0000)",
    ),
    *(
        "Harbor (1999)",
        "HARBOR  (1999) ",
        " harbor (1999)",
        "Harbor(1999)",
        "Harbor (2000)",
    ),
    *(
        "Arbor (1999)",
        "Barbor (1999)",
        "Harbors (1999)",
        "Habror (1999)",
        "Härbor (1999)",
    ),
    *(
        "HÄRBOR (1999)",
        "Har🎬bor (1999)",
        "Har🎞bor (1999)",
        "Harr bor (1999)",
        "A (1999)",
    ),
    *("B (1999)", "AA (1999)", "ｚ (1999)", "🎬 (1999)", "ab" * 700 + " (1999)"),
    *("ab" * 300 + "b" + "ab" * 399 + " (1999)", "ab" * 699 + "ax (1999)"),
]
GENRE_LISTS = [
    *(
        None,
        "",
        " ",
        "|",
        "Drama|",
        "Drama|Drama",
        " Drama |Comedy",
        "drama",
        "Dramma|Sci-Fi",
    ),
    *("Drama", "Comedy", "Kids' Tale|Comedy", "Sci-Fi|Drama|Comedy", "Drama\t"),
]

INTEGER_TEXTS = [
    *("", "007", "+7", "-7", " 7", "7 ", "7.0", "1e3", "id7", "+", "0x1F", '"7"', '""'),
    *(str(2**31), str(LARGEST), str(LARGEST + 1), str(SMALLEST), "2023-01-01"),
]
RATING_TEXTS = [
    "",
    "4.0",
    "4.",
    ".5",
    "+3",
    "-1",
    "3,5",
    "four",
    "NaN",
    "nan",
    ".",
    '"5"',
    "10",
]
TITLE_TEXTS = [
    *(
        "",
        " Padded ",
        "Colon:",
        "A: B, C|D",
        '"Quoted::Title"',
        'Say "Hi" (1999)',
        '""',
    ),
    *("Back\\slash", "Ünï 🎬", "NULL", "#1", "long " * 3000),
]
EDGE_CASE_LINES = [
    *("", "   ", "\t", "::", "::::::"),
    *("user::movie::stars::time", "1\t2\t3\t4", "12", "#1::2"),
]


def make_edge_case_tables():
    """Return deterministically generated rows, keyed by table name."""
    rng = random.Random(11)

    def maybe_replace(value, alternatives, probability=0.1):
        return rng.choice(alternatives) if rng.random() < probability else value

    def make_rating(start_epoch):
        timestamp = start_epoch + rng.choice([0, 1, 6, 7, 28, 29, 45]) * SECONDS_PER_DAY
        timestamp += rng.choice([0, 1800, 3600, 3601, 5401, SECONDS_PER_DAY - 1])
        return (
            maybe_replace(rng.choice(USER_IDS), [GUEST_USER_ID] * 9 + [None], 0.35),
            maybe_replace(rng.choice(MOVIE_IDS), [1, 1, 1, 2, None, 900, 901], 0.2),
            maybe_replace(float(rng.choice([1, 2, 3, 4, 4, 5, 5])), EDGE_CASE_RATINGS),
            maybe_replace(timestamp, EDGE_CASE_TIMESTAMPS),
        )

    def make_rating_update(update_id):
        user_id, movie_id, rating, timestamp = make_rating(
            NEW_YEAR_EPOCH - rng.choice([0, 45 * SECONDS_PER_DAY])
        )
        sent_at = NEW_YEAR_EPOCH if timestamp in EDGE_CASE_TIMESTAMPS else timestamp
        delay = rng.choice(
            [
                0,
                5,
                5,
                4000,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 0.999,
                SECONDS_PER_DAY + 1,
                -SECONDS_PER_DAY,
                -SECONDS_PER_DAY - 0.001,
            ]
        )
        return (
            update_id,
            maybe_replace(user_id, [500, 501]),
            movie_id,
            rating,
            timestamp,
            _to_utc_datetime(sent_at + delay),
        )

    def make_movie(movie_id):
        return movie_id, rng.choice(TITLES), rng.choice(GENRE_LISTS)

    def make_lines(num_lines, *field_edge_cases):
        def make_line():
            fields = [
                maybe_replace(str(rng.randint(1, 5)), edge_cases, 0.3)
                for edge_cases in field_edge_cases
            ]
            return maybe_replace(
                "::".join(maybe_replace(fields, [fields[:-1], [*fields, ""]])),
                EDGE_CASE_LINES,
            )

        return [(3 * index, make_line()) for index in range(num_lines)]

    ratings = [make_rating(NEW_YEAR_EPOCH - 45 * SECONDS_PER_DAY) for _ in range(4000)]
    ratings += [
        (700, 700, None, None),
        (701, 700, NAN, 5),
        (702, 702, 3.0, None),
        (None,) * 4,
    ]
    ratings += [(703, movie_id, 3.0, NEW_YEAR_EPOCH) for movie_id in range(20)]
    ratings += [
        (704, movie_id, 1.0 + movie_id % 2 * 4, NEW_YEAR_EPOCH)
        for movie_id in range(20)
    ]
    movies = [
        make_movie(movie_id)
        for movie_id in [*MOVIE_IDS, *MOVIE_IDS[:8], None, None, 700]
    ]
    movies += [(100 + index, title, "Drama") for index, title in enumerate(TITLES)]
    updates = [make_rating_update(update_id) for update_id in range(-5, 900)]
    updated_movie_ids = [*MOVIE_IDS[:10], 800, 801, None]
    legacy_titles = ['"Open', '"Whole"', "Caf\xe9\\", "\xa0", "\x85\xff", "Colon:", ""]
    return {
        "ratings": ratings + rng.sample(ratings, 200),
        "movies": movies + movies[:3],
        "user_profiles": [
            (
                user_id,
                maybe_replace(
                    rng.choice("MF"), [None, "", "m", " F ", "F\t", "?"], 0.3
                ),
                maybe_replace(rng.choice([1, 25, 56]), [None, 0, 999], 0.2),
                maybe_replace(rng.choice([0, 7, 20]), [None, -1, 21], 0.2),
                rng.choice(
                    [None, "", "01234", " 01234-5678 ", "1234", "01234-56", "01234\n"]
                ),
            )
            for user_id in [*USER_IDS[3:], 600]
        ],
        "rating_updates": updates + rng.sample(updates, 150),
        "movie_updates": [
            (
                edit_id,
                *make_movie(rng.choice(updated_movie_ids)),
                rng.choice([True, False, None]),
                _to_utc_datetime(NEW_YEAR_EPOCH + rng.randrange(3)),
            )
            for edit_id in range(60)
        ],
        "genre_names": [(genre,) for genre in GENRES],
        "rating_lines": make_lines(
            1500, INTEGER_TEXTS, INTEGER_TEXTS, RATING_TEXTS, INTEGER_TEXTS
        ),
        "movie_lines": make_lines(200, INTEGER_TEXTS, TITLE_TEXTS, TITLE_TEXTS),
        "user_lines": make_lines(
            300, INTEGER_TEXTS, ["", "f "], INTEGER_TEXTS, INTEGER_TEXTS, ["007"]
        ),
        "legacy_movie_lines": [
            (line_number, line.encode("latin-1"))
            for line_number, line in [
                *make_lines(200, INTEGER_TEXTS, legacy_titles, [""]),
                (1, "\xa0"),
            ]
        ],
    }


def _to_utc_datetime(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)
