"""Extract laptop models from free-form titles without a reference list of brands or models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    forall,
    get,
    left,
    levenshtein,
    lit,
    log2,
    lower,
    max_by,
    overlay,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
)

from cardmill.functions.text import all_matches, fold
from cardmill.operators.grouping import join_lookup
from cardmill.operators.keywords import char_ngrams
from cardmill.workspace import scratch_table

# Lowercase patterns for non-model terms, which are removed from titles before model extraction.
PROCESSORS = (
    r"(?:intel|amd|core|ultra [579]|(?:i[3579]|ryzen(?: [3579])?|celeron|pentium|xeon|athlon)"
    r"(?:[ -]\p{L}?[0-9]{3,5}(?! ?[gt]b)\p{L}{0,2}[0-9]?)?)|[0-9]+(?:st|nd|rd|th) gen|series"
)
MEASURES = r"""[0-9]+(?:[.,][0-9]+)? ?(?:[gmt]b|ghz|hz|w(?!/)|wh|mah|kg|lbs|inch|in|zoll|["”%])|[0-9]+[.,][0-9.]+|[0-9]+p"""
COMPONENTS = r"(?:rtx|gtx|mx|gpu \p{L}*|(?:lp)?ddr|win(?:dows)?|usb|wi-?fi) ?[0-9]+\p{L}*|ram|ssd|hdd|nvme|[fqu]?hd|4k"
OTHER_NUMBERS = (
    r"20[12][0-9]|[0-9]-in-1|lot of [0-9]+|(?:#|sku ?)\S+|[0-9]{6,}|v[0-9]+\.[0-9.]+"
)
LAPTOP_TERMS = r"laptops?|notebook|ultrabook|ноутбук|pc|computer|model|gaming|business|touch(?:screen)?"
FILLER_WORDS = r"with(?:out)?|incl(?:udes|uding)?|and|by|new|used|refurbished|black|silver|gr[ae]y|white|blue|red"
COMPARISONS = r"similar to|like an?|better than|instead of|replaces|not an?"
ACCESSORIES = r"adapter|bag|battery|board|charger|dock|hinges?|keyboard cover|sleeve"
# These parts also appear in laptop titles, so they only mark an accessory at the end of a title with no laptop indicator.
PARTS = r"\p{L}*board|screen|display|panel|bezel|case|cover|lid|fan|cable|touchpad|palmrest|assembly|replacement"
# Terms that mark an accessory as a laptop's component or bundled extra rather than the item for sale. Openers apply
# to the rest of their phrase; the others directly precede or follow the accessory.
BUNDLING_OPENERS = (
    r"w/o?|(?:with|without|no|and|plus|missing|incl(?:udes|uding)?)\b\.?|[+&]"
)
BUNDLING_WORDS = r"new|good|great|bad|weak|dead"
BUNDLING_SUFFIXES = r"included|life|health|holds"

# Minimum mean score for a word to count as part of a model name. An occurrence before a code scores the fraction of
# offers with the same series and code that also use the word. All other occurrences score zero.
MIN_AGREEMENT = 0.25
# Minimum fraction of a word's occurrences that must directly follow a code for it to be a variant, as in "x1 yoga".
MIN_VARIANT_SHARE = 0.8

_MIN_MISSPELLING_LENGTH = 5
_BLOCKING_KEY_LENGTH = 4
_LAPTOP_INDICATOR = rf"\b(?:{PROCESSORS}|{LAPTOP_TERMS}|[0-9]+ ?[gt]b)\b"
_NON_MODEL_TERMS = "|".join(
    [OTHER_NUMBERS, PROCESSORS, MEASURES, COMPONENTS, LAPTOP_TERMS, FILLER_WORDS]
)
_MODEL_DELIMITER = rf"(?<![\p{{L}}\p{{N}}'-])(?:{_NON_MODEL_TERMS})(?![\p{{L}}\p{{N}}])|[^\p{{L}}\p{{N}}' -]"
_TOKEN_WITH_DIGIT = r"[\p{L}-]*+[0-9][\p{L}0-9-]*+"
_MODEL_MENTION = rf"\A([^0-9]*?)(?<![^ ])((?:\p{{L}} )?{_TOKEN_WITH_DIGIT}(?: {_TOKEN_WITH_DIGIT})*+)([^0-9|]*)"
_WORD = r"\p{L}[\p{L}']++"


def with_models(offers: DataFrame) -> DataFrame:
    """Add the ``model`` that ``name`` mentions, as in ``hp elitebook 840 g5``, and whether it ``is_accessory`` for it.

    Sizes, processors, the words of the offer's own ``cpu`` and the like are taken out of the title. The first run of
    numbered words that is left is the model's code. Which of the words around it are brand, series or variant is
    learnt from all offers together. Order, hyphens and spacing do not matter, and an offer that leaves out the brand
    or a letter gets the fullest well-attested name that contains its words.
    """
    mentions = scratch_table(_with_mentions(offers))
    mention_key = ["before", "code", "after"]
    mention_counts = mentions.where(col("code") != "").groupBy(mention_key).count()
    mention_words = mention_counts.withColumn(
        "word", explode(array_union("before", "after"))
    )
    names = join_lookup(
        mention_words,
        _find_model_name_words(mentions.where(~col("is_accessory"))),
        ["word"],
    )
    names = names.groupBy(*mention_key, "count").agg(
        sort_array(collect_list("word")).alias("words")
    )
    label = concat_ws(
        " ",
        array_intersect("before", "words"),
        "code",
        array_intersect("after", "words"),
    )
    names = scratch_table(
        names.withColumns({"label": label, "bare_code": translate("code", " -", "")})
    )
    models = join_lookup(
        names, _resolve_canonical_names(names), ["bare_code", "words"]
    ).select(*mention_key, "model")
    return join_lookup(mentions, models, mention_key, "left").select(
        *offers.columns, "model", "is_accessory"
    )


def _with_mentions(offers: DataFrame) -> DataFrame:
    """Add the model ``code``, the words ``before`` and directly ``after`` it, ``all_words`` and ``is_accessory``."""
    title = col("title")
    cpu = coalesce("cpu", lit("")) if "cpu" in offers.columns else lit("")
    cpu_pattern = array_join(
        array_append(all_matches(lower(cpu), r"\p{L}++[0-9][\p{L}0-9]*+"), "(?!)"), "|"
    )
    without_comparisons = regexp_replace(title, rf"(?<=.) (?:{COMPARISONS}) .*", "")
    cleaned = regexp_replace(without_comparisons, _MODEL_DELIMITER, " | ")
    cleaned = regexp_replace(
        cleaned, concat(lit(r"\b(?:"), cpu_pattern, lit(r")\b")), lit("|")
    )
    before, code, after = (
        regexp_extract("cleaned", _MODEL_MENTION, group) for group in (1, 2, 3)
    )
    has_compatibility_prefix = before.rlike(r"\b(?:for|fits|from an?) [^|]*\z")
    unbundled = regexp_replace(title, rf"(?<=. )(?:{BUNDLING_OPENERS})[^,;:|()]*", ",")
    is_standalone = unbundled.rlike(
        rf"\b(?=(?:{ACCESSORIES})\b(?! (?:{BUNDLING_SUFFIXES})))(?<!(?:{BUNDLING_WORDS}) )"
    )
    is_standalone |= unbundled.rlike(rf"\b(?:{PARTS})\z") & ~title.rlike(
        _LAPTOP_INDICATOR
    )
    return (
        offers.withColumn("title", fold(coalesce("name", lit(""))))
        .withColumn("cleaned", cleaned)
        .withColumns(
            {
                "before": _words(before),
                "code": code,
                "after": _words(after),
                "all_words": _words(title),
            }
        )
        .withColumn("is_accessory", has_compatibility_prefix | is_standalone)
        .drop("title", "cleaned")
    )


def _words(text: Column) -> Column:
    return array_distinct(all_matches(text, _WORD))


def _find_model_name_words(mentions: DataFrame) -> DataFrame:
    """Return the ``word`` values that name a brand, series or variant, excluding marketing terms and seller notes."""
    family_key = ["series", "code"]
    with_code = mentions.where(col("code") != "").withColumn(
        "series", try_element_at("before", lit(-1))
    )
    with_code = with_code.withColumn("code", translate("code", " -", ""))
    word_counts = (
        with_code.select(*family_key, explode("before").alias("word"))
        .groupBy(*family_key, "word")
        .count()
    )
    family_sizes = with_code.groupBy(family_key).agg(count("*").alias("n_offers"))
    agreement = (col("count") * col("count") / col("n_offers")).alias("agreement")
    prefix_scores = join_lookup(word_counts, family_sizes, family_key).select(
        "word", agreement
    )

    occurrences = mentions.select(
        explode("all_words").alias("word"), get("after", 0).alias("after_code")
    )
    by_word = occurrences.unionByName(prefix_scores, allowMissingColumns=True).groupBy(
        "word"
    )
    n_occurrences = count_if(col("agreement").isNull())
    meets_min_agreement = F.sum("agreement") >= MIN_AGREEMENT * n_occurrences
    is_variant = (
        count_if(col("after_code") == col("word")) >= MIN_VARIANT_SHARE * n_occurrences
    )
    return (
        by_word.agg((meets_min_agreement | is_variant).alias("is_name"))
        .where("is_name")
        .select("word")
    )


def _resolve_canonical_names(names: DataFrame) -> DataFrame:
    """Map each ``bare_code`` and set of ``words`` to a canonical ``model``.

    The model is the most common spelling of the highest-weighted name containing those words. Names are weighted by
    offer count, multiplied by four for each additional word.
    """
    name_counts = (
        names.groupBy("bare_code", "words", "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("bare_code", "words")
        .agg(
            max_by("label", struct("count", "label")).alias("model"),
            F.sum("count").alias("count"),
        )
    )
    compact_model = translate("model", " ", "")
    model_words = _words(col("model"))

    def deletion_keys(pos: int) -> Column:
        return transform(
            model_words,
            lambda word: left(
                overlay(word, lit(""), pos, 1), lit(_BLOCKING_KEY_LENGTH)
            ),
        )

    # Blocking keys: a matching word's prefix is an n-gram of the name, or a prefix of one of its words minus a letter.
    ngrams = (
        char_ngrams(compact_model, lit(length))
        for length in range(2, _BLOCKING_KEY_LENGTH + 1)
    )
    blocking_keys = array_distinct(
        concat(*ngrams, *map(deletion_keys, range(1, _BLOCKING_KEY_LENGTH + 1)))
    )
    weight = (log2("count") + 2 * size("words")).alias("weight")
    candidates = name_counts.select(
        "bare_code", explode(blocking_keys).alias("clue"), "model", weight
    )

    def is_in_model(word: Column) -> Column:
        longer_words = F.filter(
            model_words, lambda other: F.length(other) > F.length(word)
        )
        is_deletion_match = exists(
            longer_words, lambda other: levenshtein(other, word) == 1
        )
        return compact_model.contains(word) | (
            (F.length(word) >= _MIN_MISSPELLING_LENGTH) & is_deletion_match
        )

    longest_word = array_max(
        transform("words", lambda word: struct(F.length(word), word.alias("word")))
    )["word"]
    queries = name_counts.select(
        "bare_code",
        "words",
        left(longest_word, lit(_BLOCKING_KEY_LENGTH)).alias("clue"),
    )
    return (
        join_lookup(queries, candidates, ["bare_code", "clue"])
        .where(forall("words", is_in_model))
        .groupBy("bare_code", "words")
        .agg(max_by("model", struct("weight", "model")).alias("model"))
    )
