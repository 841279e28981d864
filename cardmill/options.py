"""Run options: search filters, page limit and output destination."""

from collections.abc import Sequence
from dataclasses import dataclass

# Facet filter columns. Condition is displayed on the card; the others are card attributes.
ATTRIBUTE_FACETS = ("ram", "screen_size", "cpu")
FACETS = (*ATTRIBUTE_FACETS, "condition")

# The marketplace's own labels for languages, facet values and sort orders.
LANGUAGES = ("en-EN", "ru-RU", "de-DE")
RAM_SIZES = (4, 8, 12, 16, 20, 24, 32, 64, 128)
RAM_SUFFIX = " GB"
SCREEN_SIZES = ("13-13.9 in", "14-14.9 in", "15-15.9 in", "16-16.9 in")
PROCESSORS = (
    "Intel Core i3 12th Gen.",
    "Intel Core i3 13th Gen.",
    "Intel Core i5 11th Gen.",
    "Intel Core i5 12th Gen.",
    "Intel Core i5 13th Gen.",
    "Intel Core i7 11th Gen.",
    "Intel Core i7 12th Gen.",
    "Intel Core i7 13th Gen.",
    "Intel Core i9 10th Gen.",
    "Intel Core i9 11th Gen.",
    "Intel Core i9 12th Gen.",
    "Intel Core i9 13th Gen.",
    "AMD Ryzen 5",
    "AMD Ryzen 7",
    "AMD Ryzen 9",
    "AMD Ryzen 9 5000 Series",
    "AMD Ryzen 9 7000 Series",
)
# Ordered from best to worst.
CONDITIONS = (
    "New",
    "Open box",
    "Certified - Refurbished",
    "Excellent - Refurbished",
    "Very Good - Refurbished",
    "Good - Refurbished",
    "Used",
)
LOWEST_TOTAL = "Price + Shipping: lowest first"
HIGHEST_TOTAL = "Price + Shipping: highest first"
LOWEST_PRICE = "Price: lowest first"
HIGHEST_PRICE = "Price: highest first"
ENDING_SOONEST = "Ending soonest"
NEWLY_LISTED = "Newly listed"
SORT_ORDERS = (
    LOWEST_TOTAL,
    HIGHEST_TOTAL,
    LOWEST_PRICE,
    HIGHEST_PRICE,
    ENDING_SOONEST,
    NEWLY_LISTED,
)


@dataclass(frozen=True)
class RunOptions:
    """Options for a single run. Field names match the columns of the ``crawls`` table.

    An empty facet list applies no filter. An invalid ``lang``, ``ram`` or ``price_order`` raises ``ValueError`` on init.
    """

    search_query: str = ""
    lang: str = "en-EN"
    country: str = "United States"
    time_zone: str = "US/Eastern"
    category: str = "PC Laptops & Netbooks"
    ram: Sequence[int] = RAM_SIZES
    screen_size: Sequence[str] = SCREEN_SIZES
    cpu: Sequence[str] = PROCESSORS
    condition: Sequence[str] = CONDITIONS
    price_order: str = LOWEST_TOTAL
    page_limit: int | None = None
    new_table: bool = False
    dataset_id: str | None = None
    sheet_name: str = "Laptops"

    def __post_init__(self) -> None:
        for option, values, allowed in (
            ("lang", [self.lang], LANGUAGES),
            ("ram", self.ram, RAM_SIZES),
            ("price_order", [self.price_order], SORT_ORDERS),
        ):
            if invalid := [value for value in values if value not in allowed]:
                raise ValueError(
                    f"{option} does not allow {invalid}; choose from {list(allowed)}"
                )

    @property
    def facets(self) -> dict[str, list[str]]:
        """The selected labels for each facet, keyed by column name."""
        return {
            "ram": [f"{size}{RAM_SUFFIX}" for size in self.ram],
            "screen_size": list(self.screen_size),
            "cpu": list(self.cpu),
            "condition": list(self.condition),
        }


DEFAULTS = RunOptions()
