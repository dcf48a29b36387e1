"""Declared columns and types of the input tables."""

DUMP_LINES_SCHEMA = "line_no bigint, line string"

TABLE_SCHEMAS = {
    "review_dump": DUMP_LINES_SCHEMA,
    "library_dump": DUMP_LINES_SCHEMA,
    "game_dump": DUMP_LINES_SCHEMA,
    "store_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "games": (
        "id bigint, title string, url string, genres array<string>, tags array<string>, price double, "
        "developer string, release_date date"
    ),
    "user_items": "id bigint, item_name string, playtime_forever bigint, user_id string",
    "reviews": (
        "review_id bigint, user_id string, posted date, item_id bigint, recommend boolean, review string, "
        "sentiment_analysis int, loaded_at timestamp_ntz"
    ),
    "chunk_scores": "review_id bigint, chunk int, neg double, neu double, pos double",
    "api_requests": "request_id bigint, requested_at timestamp_ntz, endpoint string, argument string",
    "glossary": "token string, lang string, english string",
    "sentiment_lexicon": "token string, neg int, neu int, pos int",
    "stop_words": "token string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# CSV is untyped, so the columns added by cleaning and labelling also need declared types.
CSV_TABLE_SCHEMAS = TABLE_SCHEMAS | {
    "reviews": f"line_no bigint, position int, {TABLE_SCHEMAS['reviews']}",
    "user_items": f"line_no bigint, position int, {TABLE_SCHEMAS['user_items']}",
    "review_sentiment": TABLE_SCHEMAS["reviews"],
}
