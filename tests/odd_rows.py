"""Edge-case rows for the input tables. All data is synthetic, including the malformed lines and pages."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

from playlens.schemas import TABLE_SCHEMAS
from tests.support import read_table, write_table

NAN = float("nan")
HUGE_ID = 2**62
ORPHAN_ID = 900_100
SAMPLE_TIMESTAMP = datetime(2017, 3, 26, 2, 30)

PAGE_HTML = """<div id="appHubAppName">Iron Vale, Again</div><div class="date">5 Nov, 2011</div>
<span data-panel='{"flow-children":"row"}'><a>Action</a>, <a>Q&amp;amp;A</a></span>
<div class="glance_tags popular_tags"><a> Co-op </a><a> Puzzle </a></div>
<div id="developers_list"><a>Acme</a><a>Other</a></div>
<div class="discount_original_price">ARS$ 1.299,00</div>"""

TEXTS = [
    None,
    "",
    "1",
    " 1",
    "NA",
    "!!!",
    '  "Quoted", back\\slash\r\nnext\rline\t',
    "GREAT great Great, 7 7 it's it's",
    "bula, NOBO\u2003шоме!",
    "Bula bula Gorgeous",
    "great " * 510,
    "great " * 510 + "word",
    "word " * 1020 + "broken",
]


def _game(
    id,
    title,
    genres,
    tags,
    price=1.0,
    developer="Acme",
    released=date(2011, 1, 1),
    url=None,
) -> dict:
    return dict(
        id=id,
        title=title,
        url=url,
        genres=genres,
        tags=tags,
        price=price,
        developer=developer,
        release_date=released,
    )


def _review(
    text="good!", item="10", posted="Posted March 4, 2013.", **overrides
) -> dict:
    return {
        "item_id": item,
        "posted": posted,
        "recommend": True,
        "review": text,
        **overrides,
    }


def _game_line(**fields) -> str:
    return json.dumps(
        {
            "app_name": "a",
            "publisher": "p",
            "early_access": False,
            "specs": [],
            **fields,
        }
    )


def _dump_lines(*lines) -> list[dict]:
    malformed_lines = (
        None,
        "",
        "  ",
        "[1, 2]",
        "{'user_id': 'cut",
        "__import__('os').getcwd()",
        "{} {}",
    )
    texts = [
        line if line is None or isinstance(line, str) else repr(line)
        for line in (*lines, *malformed_lines)
    ]
    return [{"line_no": 10_000 + 7 * i, "line": text} for i, text in enumerate(texts)]


def _page(fetch_id, item, html, status=200, fetched_at=SAMPLE_TIMESTAMP) -> dict:
    url = f"https://store.example/app/{item}"
    return dict(
        fetch_id=900_000 + fetch_id,
        url=url,
        fetched_at=fetched_at,
        status=status,
        html=html,
    )


_REVIEWED_IDS = [
    900_001,
    900_002,
    900_003,
    900_004,
    900_005,
    900_006,
    900_007,
    HUGE_ID,
    ORPHAN_ID,
    ORPHAN_ID + 1,
    None,
]

EDGE_CASE_ROWS = {
    "games": [
        _game(
            900_001,
            " garden's RPG-2x ",
            ["RPG", "RPG", "rpg", " ", "\u2003", "", None],
            ["it's", 'a "b"', "\\"],
        ),
        _game(900_002, "Twin", ["Solo"], None, price=NAN, developer="Twin Works"),
        _game(900_003, "Twin", None, ["Solo"], price=None),
        _game(900_004, "TWIN", [], ["Solo"], price=0.0, developer="Twin Works"),
        _game(
            900_005,
            "900002",
            [],
            [],
            developer="",
            released=None,
            url=f"https://store.example/app/{ORPHAN_ID}",
        ),
        _game(
            900_006,
            None,
            None,
            None,
            None,
            None,
            None,
            url=f"https://store.example/app/{ORPHAN_ID}",
        ),
        _game(
            900_007,
            "77",
            ["Tied"],
            ["both ' and \"", "line\nbreak"],
            released=date(2012, 1, 1),
        ),
        _game(HUGE_ID, "", ["Tied", "Unplayed"], ["the"], released=date(2010, 1, 1)),
        _game(900_008, "Unreviewed", ["Solo", "Unheardof"], None, developer=None),
    ],
    "user_items": [
        dict(id=item_id, item_name=name, playtime_forever=playtime, user_id=user_id)
        for item_id, name, playtime, user_id in [
            *[(900_001, "Garden", 51, "007")] * 3,
            (900_001, "Garden", 153, "7"),
            (900_001, None, 99, "Ann"),
            (900_002, "Twin", 50, "ann"),
            (900_002, "Twin", 2**40, None),
            (900_002, "Twin", None, ""),
            (900_007, "77", 0, "b"),
            (HUGE_ID, "Huge", 0, "B"),
            (ORPHAN_ID + 1, "z name", 60, "007"),
            (ORPHAN_ID + 1, " padded name ", 60, "7"),
            (None, None, None, None),
        ]
    ],
    "reviews": [
        dict(
            review_id=900_000 + i,
            user_id=("007", "7", "", None, "007")[i % 5],
            posted=(date(2009, 5, 1), date(2009, 5, 1), None)[i % 3],
            item_id=_REVIEWED_IDS[i % len(_REVIEWED_IDS)],
            recommend=(False, True, None, False)[i % 4],
            review=TEXTS[i % len(TEXTS)],
            sentiment_analysis=(2, 2, 0, None, 2, 1, 5)[i % 7],
            loaded_at=SAMPLE_TIMESTAMP,
        )
        for i in range(60)
    ],
    "store_pages": [
        _page(1, ORPHAN_ID, PAGE_HTML.replace("Iron", "Older")),
        _page(2, ORPHAN_ID, PAGE_HTML),
        _page(
            3,
            ORPHAN_ID,
            PAGE_HTML.replace("Iron", "Oldest"),
            fetched_at=datetime(2016, 1, 1),
        ),
        _page(
            4,
            ORPHAN_ID,
            "<html>Gone</html>",
            status=404,
            fetched_at=datetime(2018, 1, 1),
        ),
        _page(5, ORPHAN_ID + 1, None, status=500),
        _page(6, ORPHAN_ID + 1, None, status=None),
        _page(7, f"0{ORPHAN_ID + 1}", PAGE_HTML),
        _page(8, 900_003, PAGE_HTML),
        _page(9, 900_200, None),
    ],
    "chunk_scores": [
        dict(review_id=900_000 + review_offset, chunk=chunk, neg=neg, neu=neu, pos=pos)
        for review_offset, chunk, neg, neu, pos in [
            *[(1, 0, 0.1, 0.2, 0.7)] * 2,
            (1, 1, None, None, None),
            (2, 0, 0.4, 0.4, 0.2),
            (3, 0, 0.9, NAN, 0.0),
            (4, 0, 0.2, 0.4, 0.4),
        ]
    ],
    "api_requests": [
        dict(
            request_id=900_000 + i,
            requested_at=SAMPLE_TIMESTAMP,
            endpoint=endpoint,
            argument=argument,
        )
        for i, (endpoint, argument) in enumerate(
            (endpoint, argument)
            for endpoint in (
                "peak_year_by_genre",
                "sentiment_by_year",
                "recommend_similar_items",
                "recommend_for_user",
            )
            for argument in (
                None,
                "",
                "\u2003Rpg ",
                "02009",
                "+2009",
                "9" * 30,
                "900002",
                "77",
                " twin",
                "007",
                " 007",
            )
        )
        for _ in range(2)
    ],
    "embeddings": [
        dict(vec_id=900_000 + i, embedding=vector)
        for i, vector in enumerate(
            [
                None,
                [],
                [1.0] * 63,
                [None] * 64,
                [NAN] * 64,
                [float("inf")] * 64,
                [0.0] * 64,
                *[[0.25] * 64] * 7,
            ]
        )
    ],
    "review_dump": _dump_lines(
        {
            "user_id": "007",
            "reviews": [_review(), _review("good?"), _review(), _review(item="010")],
        },
        {
            "user_id": "007",
            "reviews": [
                _review(posted="Posted May 1."),
                _review('It\'s "True":\xa0None :) \\x41'),
            ],
        },
        {
            "user_id": None,
            "reviews": [
                _review(None, None, None),
                {},
                _review("!!!", "9" * 20, "Posted February 30."),
            ],
        },
        {
            "user_id": 7,
            "reviews": [_review(5, 10, "Posted February 29.", recommend=1, extra=[1])],
        },
        {"user_id": "", "reviews": [_review(" été,\r\nПривет ", " 10")]},
        {"user_id": "7", "reviews": [_review("", "900002")]},
        {"reviews": []},
        {"user_id": "mixed", "reviews": [_review(), None]},
        {"user_id": "tuple", "reviews": (_review(),)},
    ),
    "library_dump": _dump_lines(
        {
            "user_id": "007",
            "items": [{"item_id": "10", "item_name": "Old", "playtime_forever": 1}],
        },
        {
            "user_id": "007",
            "items": [{"item_id": "11", "item_name": "New", "playtime_forever": 2}] * 2,
        },
        {"user_id": "7", "items": []},
        {
            "user_id": "ANN",
            "items": [
                {"item_id": "-1", "playtime_forever": True},
                {"playtime_forever": 2**63},
            ],
        },
        {
            "user_id": None,
            "items": [{"item_id": 12, "item_name": "", "playtime_forever": "3"}],
        },
        {"user_id": "b", "items": None},
    ),
    "game_dump": _dump_lines(
        _game_line(
            url="https://store.example/app/10/Iron__Vale___2/",
            price="Starting at $1,249.00",
        ),
        _game_line(id="010", title="Listed twice"),
        _game_line(
            id=11,
            title="  ",
            url=f"https://store.example/app/{ORPHAN_ID}",
            release_date="Soon..",
            price=NAN,
        ),
        _game_line(
            id="12",
            title="   ",
            genres=["&amp;amp;", None, ""],
            price=" 1e1 ",
            release_date="30 Feb 2011",
        ),
        _game_line(id="x", url="https://store.example/app/13/"),
        _game_line(
            id="14",
            title=True,
            genres="Action",
            price="NaN",
            release_date=" NOVEMBER 2011 ",
        ),
        _game_line(
            id="900002",
            title="Twin",
            genres=["Solo"],
            developer="Twin Works",
            release_date="2011",
        ),
        _game_line(
            id="900004",
            title="TWIN",
            genres=[],
            tags=["Solo"],
            developer="Twin Works",
            release_date="2011",
        ),
        _game_line(id="15").replace("}", ', "price": 4.50}'),
        _game_line(),
    ),
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy every table from ``source_dir`` to ``output_dir``, prepending its edge-case rows."""
    for name in TABLE_SCHEMAS:
        write_table(
            output_dir,
            name,
            [*EDGE_CASE_ROWS.get(name, []), *read_table(source_dir, name)],
        )
