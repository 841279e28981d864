"""A persistent bitmap index of current offers, updated incrementally from batches of cards.

Each item is assigned a sequential ID, its *slot*. A *label* is a facet value or a whitespace-delimited token (*piece*)
of a lowercased title. The index consists of four keyed tables:

- ``slots`` maps each item to its slot, and ``offers`` maps each slot to its current offer;
- ``bitmaps`` maps each label to its slots, with one 64-bit bitmap per non-empty *block* of 64 slots;
- ``grams`` maps each character n-gram of length one to three to the tokens that contain it.

A search term has no whitespace, so it can only match within a single token. The posting lists of its n-grams are
intersected, the candidate tokens are verified with a substring check, and the OR of their bitmaps gives exactly the
matching offers. A facet filter is the OR of its selected labels, and a search is the AND of all terms and facets.
Titles of non-matching offers are never read.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_and,
    bit_or,
    bit_xor,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    getbit,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardmill.functions.money import MONEY_TYPE
from cardmill.functions.text import terms
from cardmill.operators.grouping import (
    deduplicate_by_key,
    join_lookup,
    get_latest_by_key,
)
from cardmill.operators.keywords import char_ngrams, match_terms_to_tokens
from cardmill.operators.offers import get_current_offers, with_amounts, with_attributes
from cardmill.operators.search import count_matches
from cardmill.operators.sequences import with_global_row_number
from cardmill.options import ATTRIBUTE_FACETS, FACETS
from cardmill.sources.schemas import CARD_KEY, CARD_KEY_SCHEMA, TIME_ORDER
from cardmill.sources.stores import FileLayout, KeyedTable
from cardmill.workspace import materialize, run_concurrently

_TITLE_FIELD = "name"
_NGRAM_SIZE = 3
_SLOTS_PER_BLOCK = 64
_OFFER_SCHEMA = f"""
    slot bigint, item_no string, seen_at timestamp_ntz, {CARD_KEY_SCHEMA}, name string, ram string, screen_size string,
    cpu string, condition string, price {MONEY_TYPE}, shipping_cost {MONEY_TYPE}, total decimal(19,2)"""


class OfferIndex:
    """Index of each item's latest card and attributes, searchable by keywords and facets.

    Call ``update`` with increasing batch numbers. Results are unaffected by duplicates, replays, late-arriving cards
    or batch boundaries. Searches read a snapshot as of the last completed update, and an interrupted update is
    completed by the next one.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: FileLayout = FileLayout()
    ) -> None:
        def open_table(name: str, schema: str, *key: str) -> KeyedTable:
            return KeyedTable(spark, f"{path}/{name}", schema, key, layout)

        self.spark = spark
        self._slots = open_table("slots", "item_no string, slot bigint", "item_no")
        self._offers = open_table("offers", _OFFER_SCHEMA, "slot")
        # Hashing labels keeps keys short. Labels with colliding hashes keep separate rows, so results stay exact.
        bitmap_schema = (
            "field string, label_id bigint, block bigint, label string, bits bigint"
        )
        self._bitmaps = open_table(
            "bitmaps", bitmap_schema, "field", "label_id", "block"
        )
        self._grams = open_table(
            "grams", "gram string, label_id bigint", "gram", "label_id"
        )

    def last_batch(self) -> int:
        """Return the number of the last batch visible to searches, or ``NO_BATCH``."""
        return min(self._bitmaps.last_batch(), self._grams.last_batch())

    def update(
        self,
        texts: DataFrame,
        attributes: DataFrame,
        batch_no: int,
        late: DataFrame | None = None,
    ) -> None:
        """Upsert offers from a batch of card texts. ``attributes`` must include all known attributes of these cards.

        ``late`` holds late-arriving attributes that may belong to cards from earlier batches. They backfill an offer
        that has no attributes, provided its card is still the item's latest.
        """
        self._index_changes()
        if batch_no > self._offers.last_batch():
            offers = self._newer_offers(texts, attributes)
            if late is not None:
                offers = get_latest_by_key(
                    offers.unionByName(self._completed_offers(late)),
                    ["slot"],
                    TIME_ORDER,
                )
            self._offers.replace(offers, batch_no)
            self._index_changes()

    def search(
        self,
        query: str | None = None,
        facets: Mapping[str, Sequence[str]] | None = None,
    ) -> DataFrame:
        """Return offers whose title contains every query term (case-insensitive) and that match the facet filters.

        ``facets`` maps columns to selected labels. An empty selection matches everything; any other excludes nulls.
        """
        if unknown_facets := set(facets or ()) - set(FACETS):
            raise ValueError(
                f"unknown facets {sorted(unknown_facets)}; choose from {list(FACETS)}"
            )
        as_of = self.last_batch()
        single_row = self.spark.range(1, numPartitions=1)
        query_terms = single_row.select(explode(terms(lit(query))).alias("term"))
        active_facets = {
            facet: labels for facet, labels in (facets or {}).items() if labels
        }
        matches = None
        if n_terms := query_terms.count():
            matches = materialize(
                _intersect_bitmaps(
                    self._term_bitmaps(query_terms, as_of), "term", n_terms
                )
            )
        if active_facets:
            labels = [
                _label(facet, lit(label))
                for facet in active_facets
                for label in set(active_facets[facet])
            ]
            # With a keyword query, look up facets only for the blocks that still have a match.
            keys = (single_row if matches is None else matches).select(
                "*", inline(array(*labels))
            )
            is_selected = array_contains(
                array(*labels), struct("field", "label_id", "label")
            )
            bitmaps = self._bitmaps.read(keys, as_of).where(is_selected)
            if matches is not None:
                bitmaps = bitmaps.unionByName(
                    matches.withColumn("field", lit(_TITLE_FIELD)),
                    allowMissingColumns=True,
                )
            matches = materialize(
                _intersect_bitmaps(bitmaps, "field", len(active_facets) + bool(n_terms))
            )
        return self._offers.read(
            None if matches is None else _explode_slots(matches), as_of
        ).drop("slot")

    def answer(self, searches: DataFrame) -> DataFrame:
        """Evaluate ``saved_searches`` rows in bulk, adding ``n_items``, ``min_total`` and ``cheapest_item``.

        A large set of searches touches most of the index, so this scans all bitmaps once, joins the term and token
        vocabularies directly, and reads only the amounts from the offers.
        """
        as_of = self.last_batch()
        bitmaps = self._bitmaps.read(as_of=as_of)
        is_title_token = col("field") == _TITLE_FIELD
        tokens = (
            bitmaps.where(is_title_token).select(col("label").alias("piece")).distinct()
        )
        hits = match_terms_to_tokens(
            searches.select(explode("terms").alias("term")).distinct(), tokens
        )
        lookup = hits.select(
            lit(_TITLE_FIELD).alias("field"),
            col("piece").alias("label"),
            col("term").alias("value"),
        )
        facet_map = create_map(
            *(expr for facet in FACETS for expr in (lit(facet), col(f"wanted_{facet}")))
        )
        selected = searches.select(
            explode(facet_map).alias("field", "labels")
        ).withColumn("label", explode("labels"))
        lookup = lookup.union(
            selected.select("field", "label", col("label").alias("value")).distinct()
        )

        slot_matches = _explode_slots(
            join_lookup(bitmaps, lookup, ["field", "label"])
        ).select("slot", "field", "value")
        amounts = self._offers.read(as_of=as_of).select("slot", "item_no", "total")
        grouped_by_slot = slot_matches.unionByName(
            amounts, allowMissingColumns=True
        ).groupBy("slot")
        return count_matches(
            searches,
            grouped_by_slot.agg(
                sort_array(collect_set(when(is_title_token, col("value")))).alias(
                    "held"
                ),
                *(
                    F.max(when(col("field") == facet, col("value"))).alias(facet)
                    for facet in FACETS
                ),
                *(F.max(column).alias(column) for column in ("item_no", "total")),
            ),
        )

    def _newer_offers(self, texts: DataFrame, attributes: DataFrame) -> DataFrame:
        """Return each item's latest card in the batch, with its slot and attributes, if newer than the stored offer."""
        latest = materialize(
            with_amounts(
                get_current_offers(
                    texts, _TITLE_FIELD, "condition", "price", "shipping_cost"
                )
            )
        )
        new_items = latest.select("item_no", _TITLE_FIELD).join(
            self._slots.read(latest), "item_no", "left_anti"
        )
        # Assign slots in title order so that similar titles are adjacent and their labels span few blocks.
        numbered = with_global_row_number(new_items, [_TITLE_FIELD, "item_no"], "slot")
        slot = col("slot") - 1 + self._slots.count()
        self._slots.replace(
            numbered.withColumn("slot", slot), self._slots.last_batch() + 1
        )

        incoming = materialize(latest.join(self._slots.read(latest), "item_no"))
        stored = self._offers.read(incoming).select(
            "slot", struct(*TIME_ORDER).alias("stored")
        )
        is_newer = col("stored").isNull() | (struct(*TIME_ORDER) > col("stored"))
        updates = incoming.join(stored, "slot", "left").where(is_newer).drop("stored")
        return with_attributes(
            updates, attributes.where(_crawl_range_filter(incoming)), *ATTRIBUTE_FACETS
        )

    def _completed_offers(self, attributes: DataFrame) -> DataFrame:
        """Backfill attributes for stored offers that have none. Both filters are pushed down to the scan."""
        has_no_attributes = reduce(
            and_, (col(facet).isNull() for facet in ATTRIBUTE_FACETS)
        )
        pending = (
            self._offers.read()
            .where(has_no_attributes & _crawl_range_filter(attributes))
            .drop(*ATTRIBUTE_FACETS)
        )
        deduped_attributes = deduplicate_by_key(
            attributes.select(*CARD_KEY, *ATTRIBUTE_FACETS), CARD_KEY
        )
        return pending.join(deduped_attributes.hint("merge"), list(CARD_KEY))

    def _index_changes(self) -> None:
        """Sync the bitmap and n-gram tables with the offers table, which is at most one batch ahead."""
        before = self.last_batch()
        batch_no = self._offers.last_batch()
        if before == batch_no:
            return
        changed = self._offers.changed_in(batch_no).select(self._offers.columns)
        # Unchanged labels cancel out under XOR, so a price-only change updates no bitmaps.
        deltas = materialize(
            _xor_bitmaps(
                _build_label_bitmaps(changed.union(self._offers.read(changed, before)))
            ).where("bits != 0")
        )
        steps = self._flip_bits, self._add_grams
        run_concurrently(
            self.spark, [partial(step, deltas, before, batch_no) for step in steps]
        )

    def _flip_bits(self, deltas: DataFrame, before: int, batch_no: int) -> None:
        bitmaps = _xor_bitmaps(self._bitmaps.read(deltas, before).unionByName(deltas))
        self._bitmaps.replace(
            bitmaps.withColumn("withdrawn", col("bits") == 0), batch_no
        )

    def _add_grams(self, deltas: DataFrame, before: int, batch_no: int) -> None:
        """Add n-gram postings for new title tokens. Stale postings are not removed, but resolve to no bitmap."""
        tokens = materialize(
            deltas.where(col("field") == _TITLE_FIELD)
            .select("field", "label_id", "label")
            .distinct()
        )
        new_tokens = tokens.join(
            self._bitmaps.read(tokens, before).select("label").distinct(),
            "label",
            "left_anti",
        )
        ngrams = concat(
            *(
                char_ngrams(col("label"), lit(length + 1))
                for length in range(_NGRAM_SIZE)
            )
        )
        self._grams.replace(
            new_tokens.withColumn("gram", explode(array_distinct(ngrams))), batch_no
        )

    def _term_bitmaps(self, wanted: DataFrame, as_of: int) -> DataFrame:
        """For each ``term`` of a single query, return the bitmaps of all tokens containing it, tagged with the term."""
        term_ngrams = array_distinct(
            char_ngrams(col("term"), least(F.length("term"), lit(_NGRAM_SIZE)))
        )
        ngrams = wanted.select(
            "term",
            size(term_ngrams).alias("n_grams"),
            explode(term_ngrams).alias("gram"),
        )
        postings = self._grams.read(ngrams, as_of).join(broadcast(ngrams), "gram")
        matches = (
            postings.groupBy("term", "n_grams", "label_id")
            .count()
            .where(col("count") >= col("n_grams"))
        )
        candidates = materialize(
            matches.select(lit(_TITLE_FIELD).alias("field"), "label_id", "term")
        )
        bitmaps = join_lookup(
            self._bitmaps.read(candidates, as_of), candidates, ["field", "label_id"]
        )
        return bitmaps.where(col("label").contains(col("term")))


def _crawl_range_filter(rows: DataFrame) -> Column:
    """Build a predicate on the min/max ``crawl_id`` of ``rows`` to enable data skipping."""
    return col("crawl_id").between(
        *rows.agg(F.min("crawl_id"), F.max("crawl_id")).first()
    )


def _label(field: str, label: Column) -> Column:
    text = label.cast("string")
    return struct(
        lit(field).alias("field"), xxhash64(text).alias("label_id"), text.alias("label")
    )


def _build_label_bitmaps(offers: DataFrame) -> DataFrame:
    """Build XOR masks that toggle each offer's bit for all of its labels, partitioned by block.

    Offers are repartitioned by block before being exploded into labels, so the labels are never shuffled. An offer
    that appears twice with the same title and facets cancels out before the explode.
    """
    title_labels = transform(
        terms(col(_TITLE_FIELD)), lambda token: _label(_TITLE_FIELD, token)
    )
    labels = concat(
        title_labels, array(*(_label(facet, col(facet)) for facet in FACETS))
    )
    position_exprs = (
        f"slot div {_SLOTS_PER_BLOCK} AS block",
        f"shiftleft(1L, int(slot % {_SLOTS_PER_BLOCK})) AS bits",
    )
    partitioned = offers.select(
        _TITLE_FIELD, *FACETS, *map(F.expr, position_exprs)
    ).repartition("block")
    masks = (
        partitioned.groupBy("block", _TITLE_FIELD, *FACETS)
        .agg(bit_xor("bits").alias("bits"))
        .where("bits != 0")
    )
    return masks.select(inline(labels), "block", "bits").where(col("label").isNotNull())


def _xor_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("field", "label_id", "block", "label").agg(
        bit_xor("bits").alias("bits")
    )


def _intersect_bitmaps(
    bitmaps: DataFrame, clause_col: str, n_clauses: int
) -> DataFrame:
    """Per block, OR the bitmaps for each ``clause_col`` value, then AND across all clauses. Drop empty blocks."""
    clause_bitmaps = bitmaps.groupBy("block", clause_col).agg(
        bit_or("bits").alias("bits")
    )
    intersection = when(count("*") == n_clauses, bit_and("bits"))
    return (
        clause_bitmaps.groupBy("block")
        .agg(intersection.alias("bits"))
        .where("bits != 0")
    )


def _explode_slots(bitmaps: DataFrame) -> DataFrame:
    """Explode bitmaps into one row per set bit, with the corresponding ``slot``."""
    set_bits = bitmaps.withColumn(
        "bit", explode(lit(list(range(_SLOTS_PER_BLOCK))))
    ).where(getbit("bits", "bit") == 1)
    return set_bits.withColumn("slot", col("block") * _SLOTS_PER_BLOCK + col("bit"))
