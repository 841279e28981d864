"""Learn replacement selectors from items observed in both an old and a new page layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from cardmill.functions.listing import item_number
from cardmill.functions.text import all_matches, strip
from cardmill.operators.grouping import join_lookup
from cardmill.operators.parsing import (
    ELEMENT_DETAILS,
    explode_cards,
    inner_elements,
    parse_pages,
    visible_texts,
)
from cardmill.operators.records import (
    FIELDS,
    Field,
    get_fields_by_name,
    build_visible_extractors,
)
from cardmill.workspace import scratch_table

_CARD_KEY = ["page_id", "pos"]
_CANDIDATE_KEY = ["field", "new_selector"]


def learn_selectors(
    fetches: DataFrame, fields: Sequence[Field] = FIELDS, min_agreement: float = 0.25
) -> DataFrame:
    """Propose a ``new_selector`` for each layout in which a text field is missing.

    Candidates are class selectors, optionally scoped by a parent class, that are overrepresented on cards missing the
    field. A candidate agrees on a card if it yields a value that the old selector returned for the same item elsewhere.
    Prices change between observations, so even a correct candidate does not always agree. Each card missing the field
    then votes for its highest-scoring candidate, leaving one selector per layout.
    """
    selectors = {field.name: field.selector for field in fields if not field.attribute}
    cards = scratch_table(_extract_card_elements(fetches, selectors))
    known_values = (
        cards.select("item_no", explode("shown").alias("field", "value"))
        .dropna()
        .distinct()
    )
    elements = cards.select(
        *_CARD_KEY,
        "fetched_at",
        "item_no",
        "missing",
        posexplode("elements").alias("place", "element"),
    )
    elements = elements.select("*", "element.*").drop("element")
    candidate_values = scratch_table(
        join_lookup(
            elements,
            scratch_table(_candidates(cards, elements)),
            ["classes", "outer_classes"],
        )
        .where(array_contains("missing", col("field")))
        .groupBy(*_CARD_KEY, "fetched_at", "item_no", *_CANDIDATE_KEY)
        .agg(strip(min_by("displayed_text", "place")).alias("value"))
    )

    known_keys = known_values.select(
        "item_no", "field", lit(True).alias("checked")
    ).distinct()
    flagged = join_lookup(candidate_values, known_keys, ["item_no", "field"], "left")
    scores = (
        join_lookup(
            flagged,
            known_values.withColumn("agrees", lit(True)),
            ["item_no", "field", "value"],
            "left",
        )
        .groupBy(_CANDIDATE_KEY)
        .agg(count("checked").alias("n_checked"), count("agrees").alias("n_agreeing"))
        .withColumn("agreement", try_divide("n_agreeing", "n_checked"))
        .where(col("agreement") >= min_agreement)
    )

    # Break ties by preferring the candidate with the same number of steps as the old selector.
    old_selector = create_map(
        *(lit(text) for entry in selectors.items() for text in entry)
    )[col("field")]
    has_same_depth = col("new_selector").contains(" ") == old_selector.contains(" ")
    metric_columns = ["n_checked", "n_agreeing", "agreement"]
    vote = F.max(
        struct(
            col("n_agreeing") * col("agreement"),
            has_same_depth,
            "new_selector",
            *metric_columns,
        )
    )
    return (
        join_lookup(candidate_values, scores, _CANDIDATE_KEY)
        .groupBy(*_CARD_KEY, "fetched_at", "field")
        .agg(vote.alias("vote"))
        .select("field", old_selector.alias("old_selector"), "fetched_at", "vote.*")
        .groupBy("field", "old_selector", "new_selector", *metric_columns)
        .agg(
            count("*").alias("n_recovered"), F.min("fetched_at").alias("first_fetched")
        )
    )


def _extract_card_elements(
    fetches: DataFrame, selectors: Mapping[str, str]
) -> DataFrame:
    """Return each card's item number, ``shown`` field values, ``missing`` fields and ``elements`` with a CSS class."""
    extractors = {name: visible_texts(selector) for name, selector in selectors.items()}
    extractors |= build_visible_extractors(get_fields_by_name("url"))
    extractors["card_classes"] = ELEMENT_DETAILS["classes"]
    extractors["elements"] = inner_elements(
        "classes", "outer_classes", "visible", "displayed_text"
    )
    parsed = parse_pages(
        fetches.select("page_id", "fetched_at", "html"), per_card=extractors
    )

    def is_candidate_element(element: Column) -> Column:
        return (
            element["visible"]
            & element["classes"].isNotNull()
            & (element["displayed_text"] != "")
        )

    def nullify_card_classes(element: Column) -> Column:
        return element.withField(
            "outer_classes", nullif(element["outer_classes"], col("card_classes"))
        )

    return explode_cards(parsed, "page_id", "fetched_at").select(
        *_CARD_KEY,
        "fetched_at",
        item_number(col("url")).alias("item_no"),
        map_from_arrays(
            lit(list(selectors)), array(*(strip(get(name, 0)) for name in selectors))
        ).alias("shown"),
        array_compact(
            array(*(when(col(name).isNull(), name) for name in selectors))
        ).alias("missing"),
        transform(
            F.filter("elements", is_candidate_element), nullify_card_classes
        ).alias("elements"),
    )


def _candidates(cards: DataFrame, elements: DataFrame) -> DataFrame:
    """Return selectors at least twice as frequent per card when a field is missing, with the classes they match."""

    def build_class_selectors(classes_col: str) -> Column:
        names = all_matches(coalesce(classes_col, lit("")), r"(?<!\S)[\w-]+(?!\S)")
        return transform(names, lambda name: concat(lit("."), name))

    counts = scratch_table(
        elements.groupBy("classes", "outer_classes", "missing")
        .count()
        .withColumn(
            "outer",
            explode(
                array_append(
                    build_class_selectors("outer_classes"), lit(None).cast("string")
                )
            ),
        )
        .withColumn("own", explode(build_class_selectors("classes")))
        .withColumn("new_selector", concat_ws(" ", "outer", "own"))
    )
    field = explode("missing").alias("field")
    broken_card_counts = (
        cards.select(field).groupBy("field").agg(count("*").alias("n_broken"))
    )
    broken_hits = (
        counts.select(field, "new_selector", "count")
        .groupBy(_CANDIDATE_KEY)
        .agg(F.sum("count").alias("on_broken"))
    )
    total_hits = counts.groupBy("new_selector").agg(F.sum("count").alias("on_all"))
    baseline_rate = try_divide(
        col("on_all") - col("on_broken"), cards.count() - col("n_broken")
    )
    overrepresented = join_lookup(
        broken_hits.join(total_hits, "new_selector"), broken_card_counts, ["field"]
    ).where(col("on_broken") / col("n_broken") >= 2 * baseline_rate)
    return (
        counts.join(overrepresented, "new_selector")
        .select("classes", "outer_classes", *_CANDIDATE_KEY)
        .distinct()
    )
