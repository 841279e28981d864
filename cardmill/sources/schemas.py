"""Declared schemas, join keys and sort orders of the input tables."""

PAGE_KEY = ("crawl_id", "page_no")
CARD_KEY = ("crawl_id", "page_no", "pos")
FETCH_ORDER = ("fetched_at", "page_id")
TIME_ORDER = ("seen_at", *CARD_KEY)

# The seven fields of a listing, in sheet column order.
RECORD_FIELDS = (
    "name",
    "price",
    "shipping_cost",
    "condition",
    "url",
    "time_left",
    "seller_name",
)
RECORD_SCHEMA = ", ".join(f"{field} string" for field in RECORD_FIELDS)
CARD_KEY_SCHEMA = "crawl_id bigint, page_no int, pos int"

SCHEMAS = {
    "crawls": """
        crawl_id bigint, account_id bigint, started_at timestamp_ntz, search_query string, lang string,
        country string, time_zone string, category string, ram array<int>, screen_size array<string>,
        cpu array<string>, condition array<string>, price_order string, page_limit int, new_table boolean,
        dataset_id string, sheet_name string""",
    "listing_pages": """
        page_id bigint, crawl_id bigint, page_no int, fetched_at timestamp_ntz, saved_at timestamp_ntz,
        url string, ship_to string, category_path array<string>, html string""",
    "listing_texts": f"{CARD_KEY_SCHEMA}, seen_at timestamp_ntz, saved_at timestamp_ntz, {RECORD_SCHEMA}",
    "listing_attrs": f"""
        {CARD_KEY_SCHEMA}, ram string, screen_size string, cpu string, listed_at timestamp_ntz,
        saved_at timestamp_ntz""",
    "listings_raw": f"""
        {CARD_KEY_SCHEMA}, name array<string>, price array<string>, shipping_cost array<string>,
        condition array<string>, url string, time_left array<string>, seller_name array<string>""",
    "sheet_lines": "line_id bigint, dataset_id string, sheet_name string, line string",
    "tagged_titles": """
        title_id bigint, title string, tokens array<string>, tags array<string>, is_laptop boolean,
        held_out boolean""",
    "tagged_cards": """
        card_id bigint, text string, entities array<struct<label: string, first_char: int, n_chars: int>>,
        held_out boolean""",
    "lexicon": "word string, tag string",
    "exchange_rates": "rate_date date, currency string, per_usd decimal(18,6)",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
}
