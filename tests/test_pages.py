"""Tests for parsing store pages. All pages, including the malformed ones, are synthetic."""

from playlens.cli import JOBS
from playlens.functions.markup import select_elements, unescape_all
from playlens.plans.pages import SELECTORS, page_attributes
from playlens.schemas import TABLE_SCHEMAS
from tests.odd_rows import SAMPLE_TIMESTAMP, PAGE_HTML
from tests.support import evaluate, write_table

TITLE_HTML = '<div id="appHubAppName">'
TAGS_HTML = '<div class="glance_tags popular_tags">'
GENRES_HTML = """<span data-panel='{"flow-children":"row"}'>"""


def read(spark, pages, column):
    fetches = [
        (fetch_id, f"url {fetch_id}", SAMPLE_TIMESTAMP, 200, html)
        for fetch_id, html in enumerate(pages)
    ]
    attributes = page_attributes(
        spark.createDataFrame(fetches, TABLE_SCHEMAS["store_pages"])
    )
    return dict(
        zip(
            pages,
            [
                value
                for _, value in sorted(
                    attributes.selectExpr("fetch_id", column).collect()
                )
            ],
        )
    )


def test_extracts_attributes_from_complete_page(spark):
    actual = read(
        spark,
        [PAGE_HTML],
        "struct(title, release_date, developer, tags, genres, discounted, price)",
    )[PAGE_HTML]
    assert actual == (
        "Iron Vale, Again",
        "5 Nov, 2011",
        "Acme",
        ["Co-op", "Puzzle"],
        ["Action", "Q&amp;A"],
        True,
        12.99,
    )


def test_title_is_full_text_of_first_matching_element(spark):
    titles = {
        f"{TITLE_HTML} A <b>&amp;</b><div>B</div><br>C </div>D{TITLE_HTML}second</div>": " A &BC ",
        "<DIV class=name ID=appHubAppName>upper</DIV>": "upper",
        f"<!-- {TITLE_HTML}no</div> --><script>'{TITLE_HTML}no</div>'</script>{TITLE_HTML}yes<style>p{{}}</style></div>": "yes",
        f"<b>{TITLE_HTML}mis</b>nested</span></div>after": "misnested",
        f"<section>{TITLE_HTML}unclosed</section>after": "unclosed",
        f"<![if old]><![odd {TITLE_HTML}{TITLE_HTML}marked</div>": "marked",
        f"{TITLE_HTML}</div>": "",
        '<span id="appHubAppName">no</span><div id="apphubappname">no</div><div id>no</div>': None,
        "": None,
        None: None,
    }
    assert read(spark, titles, "title") == titles


def test_truncated_pages_return_partial_text(spark):
    titles = {
        f"{TITLE_HTML}Q&A": "Q&A",
        f'{TITLE_HTML}half<a href="/x': "half",
        f"<!-- {TITLE_HTML}no</div>": None,
        "<div id=": None,
    }
    assert read(spark, titles, "title") == titles


def test_parses_page_truncated_inside_multibyte_character(spark):
    def extract_title(page):
        return select_elements(page.cast("string"), SELECTORS)["title"]["text"]

    assert evaluate(
        spark, extract_title, [f"{TITLE_HTML}Café".encode()[:-1]], "binary"
    ) == ["Caf\ufffd"]


def test_extracts_tags_and_genres(spark):
    tags = {
        f"{TAGS_HTML}</div><a>no</a>": [],
        f"{TAGS_HTML}<a>\xa0a<a><i>b</i></a> no <div><a></a></div></div>": [
            "a",
            "b",
            "",
        ],
    }
    assert read(spark, tags, "tags") == tags
    genres = {
        f"{GENRES_HTML}<a> RPG </a></span>": [" RPG "],
        f"{GENRES_HTML}<a>Under ARS$ 70</a></span>": ["Under ARS$ 70"],
        f"{GENRES_HTML}<a>\nUnder ARS$ 70\n</a><a>RPG</a></span>": None,
        f"{GENRES_HTML}</span>": None,
    }
    assert read(spark, genres, "genres") == genres


def test_extracts_prices(spark):
    purchase = '<div class="x game_purchase_action_bg">'
    discount = '<div class="discount_original_price">'
    prices = {
        f"{purchase} ARS$&nbsp;649,50 Buy</div>": (False, 6.495),
        f"{purchase}Free To Play</div>": (False, 0.0),
        f"{purchase}Free</div>": (False, None),
        f"{purchase}{discount}Was higher</div> 5</div>": (True, None),
        None: (False, None),
    }
    assert read(spark, prices, "struct(discounted, price)") == prices


def test_labels_are_unescaped_once(spark):
    lists = [
        ["Art &amp; Design", "&amp;amp;", "Na&#239;ve", "", None],
        ["plain"],
        [],
        None,
    ]
    expected = [["Art & Design", "&amp;", "Naïve", "", None], ["plain"], [], None]
    assert evaluate(spark, unescape_all, lists, "array<string>") == expected


def test_jobs_accept_custom_page_prefix_and_price_divisor(spark, tmp_path):
    # Synthetic page for a game that is missing from the catalog.
    html = """<div id="appHubAppName">Far</div><div id="developers_list"><a>Studio</a></div>
    <div class="glance_tags popular_tags"><a>Indie</a></div><div class="discount_original_price">EUR 12,50</div>"""
    prefix = "https://shop.example/g/"
    write_table(
        tmp_path,
        "store_pages",
        [dict(fetch_id=1, url=f"{prefix}5", status=200, html=html)],
    )
    write_table(
        tmp_path,
        "reviews",
        [dict(review_id=1, item_id=5), dict(review_id=2, item_id=6)],
    )
    data_dir = write_table(tmp_path, "games", [])
    interactions = JOBS["build_interactions"](
        spark, data_dir, page_prefix=prefix, price_divisor=1
    )
    assert interactions.select("title", "price").collect() == [("Far", 12.5)]
    assert (
        JOBS["extract_page_prices"](spark, data_dir, price_divisor=10).first().price
        == 1.25
    )
    worklist = JOBS["page_fetch_worklist"](spark, data_dir, page_prefix=prefix)
    assert [row.url for row in worklist.collect()] == [f"{prefix}6"]
